"""Shared fixtures that load public vocabularies and check the dependencies of serialized tasks."""

import io
import re

import pytest
import tiktoken
from hypothesis import settings
from pyspark.cloudpickle import CloudPickler
from pyspark.serializers import CloudPickleSerializer

from coursepulse.llm.pre_tokens import SPLIT_PATTERN
from coursepulse.llm.vocabularies import (
    BYTE_BPE_FILE,
    read_ranks,
    resolve_tokenizer_path,
)

settings.register_profile("corpus", deadline=None, derandomize=True, database=None)
settings.load_profile("corpus")


class SelfContainedPickler(CloudPickler):
    def persistent_id(self, obj):
        # Nested functions are always pickled by value, regardless of their defining module.
        if "<locals>" not in getattr(obj, "__qualname__", ""):
            module = getattr(obj, "__module__", None) or ""
            assert not re.match(
                r"coursepulse\.(?!llm)", module
            ), f"executors would import {module}"


@pytest.fixture(autouse=True)
def tasks_need_no_installed_library(monkeypatch):
    original_dumps = CloudPickleSerializer.dumps

    def validate_and_serialize(serializer, task):
        SelfContainedPickler(io.BytesIO()).dump(task)
        return original_dumps(serializer, task)

    monkeypatch.setattr(CloudPickleSerializer, "dumps", validate_and_serialize)


@pytest.fixture(scope="session")
def ranks() -> dict[bytes, int]:
    return read_ranks(resolve_tokenizer_path(BYTE_BPE_FILE))


@pytest.fixture(scope="session")
def tiktoken_ids(ranks):
    bpe = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return bpe.encode_ordinary

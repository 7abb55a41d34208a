"""Test that the prefix encoder matches tiktoken, including after edits, and decodes losslessly."""

import hashlib
import random
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from coursepulse.llm.bpe import (
    ByteBpe,
    decoder,
    encode_documents,
    prefix_encoder,
    splicer,
)
from coursepulse.llm.corpus import read_documents
from coursepulse.llm.pre_tokens import SPLIT_PATTERN, PatternSplitter, PreTokenCache
from coursepulse.llm.queries import bpe_round_trip
from tests.llm.support import EDGE_CASE_ROWS, row_multiset, documents, physical_plan

FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\t",
    "\xa0",
    "\x1c",
    "\x85",
    "'",
    "s",
    "ll",
    "the",
    "12",
    "é",
    "-",
]
EDGE_CASE_TEXT = st.lists(st.sampled_from([*FRAGMENTS, "🙂", "東"]), max_size=30).map(
    "".join
)


def packed(ids):
    return np.array(ids, "<u4").tobytes()


def library_encoder(tokens):
    ranks = {
        token: rank
        for rank, token in enumerate([*(bytes([b]) for b in range(256)), *tokens])
    }
    bpe = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return ranks, lambda text: packed(bpe.encode_ordinary(text))


@pytest.fixture(scope="module")
def codec(ranks):
    def wrap_as_scalar(batch_fn):
        return lambda *values: pa.array(batch_fn(*(pa.array([v]) for v in values)))[
            0
        ].as_py()

    batch_fns = prefix_encoder(ranks, max_nodes=50), decoder(ranks), splicer(ranks)
    return list(map(wrap_as_scalar, batch_fns))


def test_pre_tokens_are_computed_once_until_cache_is_full():
    misses, split = [], PatternSplitter()
    cache = PreTokenCache(
        lambda tokens: misses.extend(tokens.to_pylist()) or tokens, max_bytes=40
    )
    for text in ("a b b", "a b cccccccccccccccccccc", "a"):
        assert b"".join(cache(split(pa.array([text])))[0].as_py()) == text.encode()
    assert misses == [b"a", b" b", b" cccccccccccccccccccc", b"a"]


def test_batch_splitting_matches_per_text_regex():
    rng = random.Random(0)
    fragments = [*FRAGMENTS, *"''lredvtmS"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 8))) for _ in range(30_000)
    ]
    expected = [
        [part.encode() for part in regex.findall(SPLIT_PATTERN, text)] for text in texts
    ]
    assert PatternSplitter()(pa.array(texts)[7:]).to_pylist() == expected[7:]


@given(text=EDGE_CASE_TEXT | st.text())
def test_encoding_matches_tiktoken_and_round_trips(codec, tiktoken_ids, text):
    encode, decode, _ = codec
    assert encode(text) == packed(tiktoken_ids(text))
    assert decode(encode(text)) == text.encode()


@pytest.mark.parametrize("seed", range(5))
def test_vocabularies_with_unreachable_and_out_of_order_tokens(seed):
    rng = random.Random(seed)
    tokens = [
        bytes(token) for size in (2, 3, 4, 5) for token in product(b"ab", repeat=size)
    ]
    ranks, reference_encode = library_encoder(rng.sample(tokens, 30))
    texts = ["".join(rng.choices("ab", k=rng.randint(1, 25))) for _ in range(1000)]
    assert prefix_encoder(ranks)(pa.array(texts)).to_pylist() == list(
        map(reference_encode, texts)
    )


def test_unicode_splitting_matches_tiktoken():
    # These tokens reveal whether a character merges with the preceding letter, digit or punctuation.
    ranks, reference_encode = library_encoder(map(bytes, product(b"a1!", range(256))))
    texts = [
        f"a{c} 1{c} !{c}" for c in map(chr, (*range(0xD800), *range(0xE000, 0x40000)))
    ]
    encoded = prefix_encoder(ranks)(pa.array(texts)).to_pylist()
    assert [
        text for text, ids in zip(texts, encoded) if ids != reference_encode(text)
    ] == []


@given(
    text=EDGE_CASE_TEXT,
    start=st.integers(0, 40),
    length=st.integers(0, 6),
    replacement=EDGE_CASE_TEXT,
)
def test_splicing_matches_full_reencoding(
    codec, tiktoken_ids, text, start, length, replacement
):
    encode, _, splice = codec
    edited = text[:start] + replacement + text[start + length :]
    assert splice(encode(text), start, start + length, replacement) == packed(
        tiktoken_ids(edited)
    )


def test_decoder_rejects_unknown_ids(codec):
    with pytest.raises(IndexError):
        codec[1](packed([10**6]))


def test_edge_case_rows_round_trip_and_support_append(spark, ranks, tiktoken_ids):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "unbroken" * 10_000 + "-" * 10_000),
        (2, "many words " * 100_000),
    ]
    corpus_df = documents(spark, rows)
    expected = Counter()
    for doc_id, text in rows:
        ids = tiktoken_ids(text or "")
        expected[doc_id, packed(ids), len(ids), (text or "").encode(), True] += 1
    assert row_multiset(encode_documents(corpus_df, ranks)) == expected
    bpe = ByteBpe(spark, ranks)
    appended_df = corpus_df.select(
        bpe.append(bpe.encode(col("text")), lit("ish end")).alias("ids")
    )
    assert row_multiset(appended_df) == Counter(
        (packed(tiktoken_ids(f"{t or ''}ish end")),) for _, t in rows
    )
    assert encode_documents(documents(spark, []), ranks).collect() == []


def test_sample_digests(spark, sample_dir, tiktoken_ids):
    result_df = bpe_round_trip(spark, sample_dir)
    expected = Counter()
    assert (
        "Exchange" not in physical_plan(result_df)
        and physical_plan(result_df).count("in_python(") == 1
    )
    for row in read_documents(spark, sample_dir).collect():
        ids = tiktoken_ids(row.text)
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (packed(ids), row.text.encode())
        )
        expected[row.doc_id, len(ids), *digests] += 1
    assert row_multiset(result_df) == expected

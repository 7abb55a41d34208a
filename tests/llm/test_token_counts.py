"""Test trie-based unigram token counts against brute force and Hugging Face tokenizers."""

from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from coursepulse.llm.corpus import read_documents
from coursepulse.llm.prefixes import PrefixTrie
from coursepulse.llm.queries import unigram_token_counts
from coursepulse.llm.token_counts import count_tokens, make_unigram_counter
from coursepulse.llm.vocabularies import (
    SENTENCEPIECE_FILE,
    read_piece_scores,
    resolve_tokenizer_path,
)
from tests.llm.support import EDGE_CASE_ROWS, row_multiset, documents, physical_plan

PIECE_SCORES = {
    " ": -2,
    "a": -2,
    "b": -3,
    "  ": -3,
    " a": -3,
    "ab": -5,
    "ba": -4,
    "aba": -9,
    "bbab": -6,
}


def segmentations(text):
    if not text:
        yield []
    for piece in PIECE_SCORES:
        if text.startswith(piece):
            yield from ([piece, *rest] for rest in segmentations(text[len(piece) :]))


@pytest.fixture(scope="module")
def scores():
    return read_piece_scores(resolve_tokenizer_path(SENTENCEPIECE_FILE))


@pytest.fixture(scope="module")
def library_count(scores):
    min_score = min(scores.values())
    byte_fallbacks = [(f"<0x{byte:02X}>", min_score) for byte in range(256)]
    model = models.Unigram(
        [("<unk>", min_score), *byte_fallbacks, *scores.items()], 0, byte_fallback=True
    )
    tokenizer = Tokenizer(model)
    return lambda text: len(tokenizer.encode(f" {text}").ids) if text else 0


@given(
    st.lists(st.text("ab ", max_size=12), min_size=1, max_size=8),
    st.sampled_from([3, 1000]),
)
def test_counts_match_optimal_segmentation(texts, max_nodes):
    for text, counts in zip(
        texts, make_unigram_counter(PIECE_SCORES, max_nodes)(pa.array(texts))
    ):
        candidates = segmentations(text)
        best_score, neg_token_count = max(
            (sum(map(PIECE_SCORES.get, pieces)), -len(pieces)) for pieces in candidates
        )
        assert counts[1:] == (-neg_token_count, best_score)


def test_each_shared_prefix_is_computed_once():
    computed_prefixes = []
    trie = PrefixTrie(
        None, lambda word, path: computed_prefixes.append(word[: len(path)])
    )
    for word in (b"tea", b"team", b"ten", b"tea", b"t"):
        assert len(trie.insert(word)) == len(word) + 1
    assert computed_prefixes == [b"t", b"te", b"tea", b"team", b"ten"]


def test_edge_case_rows_match_reference_tokenizer(spark, scores, library_count):
    rows = [*EDGE_CASE_ROWS, (1, "unbroken" * 80_000), (2, "𓀀𓀁 x")]
    counts_df = count_tokens(documents(spark, rows), scores)
    expected = Counter((doc_id, library_count(text)) for doc_id, text in rows)
    assert row_multiset(counts_df, "doc_id", "n_tokens") == expected
    assert count_tokens(documents(spark, []), scores).collect() == []


def test_sample_is_counted_in_one_pass(spark, sample_dir, library_count):
    counts_df = unigram_token_counts(spark, sample_dir)
    assert (
        "Exchange" not in physical_plan(counts_df)
        and physical_plan(counts_df).count("in_python(") == 1
    )
    rows = read_documents(spark, sample_dir).collect()
    expected = Counter((row.doc_id, library_count(row.text)) for row in rows)
    assert row_multiset(counts_df, "doc_id", "n_tokens") == expected

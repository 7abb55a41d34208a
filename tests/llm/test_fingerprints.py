"""Test that fingerprints identify multisets of paragraphs and support incremental updates."""

import random

import pytest
from pyspark.sql.functions import col, concat_ws, lit

from coursepulse.llm.fingerprints import (
    EMPTY_FINGERPRINT,
    update_fingerprint,
    compare_revisions,
    fingerprint,
    estimate_similarity,
)
from tests.llm.support import EDGE_CASE_ROWS, documents, physical_plan, prose
from tests.support import make_df

REVISION_SCHEMA = "text string, edited_text string, other_text string"


def paragraphs(numbers):
    return "\n".join(prose(random.Random(seed), 8) for seed in numbers)


def test_fingerprint_ignores_paragraph_order_but_not_duplicates(spark):
    texts = ["a\nb\nc", "c\r\n\na\nb\n", "a\nb\nc\nc", "a\nb\nC", "a b\nc", None, "\n"]
    corpus_df = documents(spark, enumerate(texts))
    fingerprints = dict(corpus_df.select("doc_id", fingerprint(col("text"))).collect())
    assert (
        fingerprints[0] == fingerprints[1]
        and fingerprints[5] == fingerprints[6] == EMPTY_FINGERPRINT
    )
    assert len(set(fingerprints.values())) == 5


def test_incremental_update_matches_full_recomputation(spark):
    corpus_df = documents(spark, [*EDGE_CASE_ROWS, (1, paragraphs(range(10_000)))])
    text = col("text")
    old_text, new_text = (
        concat_ws("\n", lit(line), text) for line in ("old", "new\nnew")
    )
    checks_df = corpus_df.select(
        update_fingerprint(fingerprint(old_text), lit("old"), lit("new\nnew"))
        == fingerprint(new_text),
        update_fingerprint(lit(None), lit(None), text) == fingerprint(text),
        estimate_similarity(
            update_fingerprint(fingerprint(text), text, lit("")), lit(None)
        )
        == 1,
    )
    assert [all(row) for row in checks_df.collect()] == [True] * (
        len(EDGE_CASE_ROWS) + 1
    )


@pytest.mark.parametrize("size", [4, 2000])
def test_similarity_estimates_paragraph_overlap(spark, size):
    seed_ranges = [
        range(size),
        range(size // 2, size + size // 2),
        range(2 * size, 3 * size),
    ]
    revisions_df = make_df(
        spark, REVISION_SCHEMA, [tuple(map(paragraphs, seed_ranges))]
    )
    comparison_df = compare_revisions(
        revisions_df.withColumn("fingerprint", lit("extra"))
    )
    assert physical_plan(comparison_df).count("in_python(") == 1
    row = comparison_df.withColumn("afresh", fingerprint(col("edited_text"))).first()
    assert row.edited_fingerprint == row.afresh != row.fingerprint
    assert (row.near_edited, row.near_other) == pytest.approx((1 / 3, 0), abs=0.12)


def test_null_texts_and_empty_tables(spark):
    row = compare_revisions(
        make_df(spark, REVISION_SCHEMA, [(None, "", "other")])
    ).first()
    assert (row.fingerprint, row.near_edited, row.near_other) == (
        EMPTY_FINGERPRINT,
        1.0,
        0.0,
    )
    assert compare_revisions(make_df(spark, REVISION_SCHEMA, [])).collect() == []

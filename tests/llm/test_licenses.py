"""Test the filtered similarity join against a brute-force comparison of blocks and templates."""

import random
import re
from collections import Counter

import pytest

from coursepulse.llm.corpus import read_documents
from coursepulse.llm.license_templates import BASE_PHRASES, LicenseTemplate
from coursepulse.llm.licenses import match_templates, scan_licenses
from coursepulse.llm.queries import license_report
from tests.llm.support import (
    EDGE_CASE_ROWS,
    row_multiset,
    documents,
    physical_plan,
    prose,
)

BASE_COLUMNS = ("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels")


def tokenize_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def base_summary(doc_id, text):
    words = tokenize_words(text)
    phrases = [(label, tokenize_words(phrase)) for label, phrase in BASE_PHRASES]
    matches = [
        (start, label)
        for start in range(len(words))
        for label, phrase in phrases
        if words[start : start + len(phrase)] == phrase
    ]
    first_offset, last_offset = (
        (matches[0][0], matches[-1][0]) if matches else (None, None)
    )
    labels = ",".join(sorted({label for _, label in matches}))
    return doc_id, len(words), len(matches), first_offset, last_offset, labels


@pytest.mark.parametrize("tenths", [6, 10])
def test_similarity_join_matches_brute_force(spark, tenths):
    rng = random.Random(tenths)
    vocabulary = [f"w{i}" for i in range(30)]
    weights = [1 / (i + 1) for i in range(30)]
    texts = [rng.choices(vocabulary, weights, k=rng.randint(0, 60)) for _ in range(60)]
    template_words = [
        rng.choices(vocabulary, weights, k=length) for length in [1, 2, 3, 5, 8, 10] * 3
    ]
    expected = Counter(
        (doc_id, start, template_id, overlap / len(tokens))
        for doc_id, words in enumerate(texts)
        for start in range(0, len(words), 10)
        for template_id, tokens in enumerate(map(set, template_words))
        if 10 * (overlap := len(tokens & set(words[start : start + 20])))
        >= tenths * len(tokens)
    )
    corpus_df = documents(spark, enumerate(map(" ".join, texts)))
    matches_df = match_templates(
        corpus_df,
        [LicenseTemplate("t", " ".join(w)) for w in template_words],
        tenths / 10,
    )
    assert expected
    assert (
        row_multiset(matches_df, "doc_id", "block_start", "template_id", "containment")
        == expected
    )


def test_finds_base_phrases_in_edge_case_rows_and_at_every_block_offset(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *((offset, "x " * offset + "Under the\nMIT_License") for offset in range(70)),
        *[(100, "CC-BY-NC cc by nc; Apache License, Version 2.0")] * 2,
        (None, "cc by nc"),
        (101, "the license under mit, ccé by nc, cc by nc, apache license version 20"),
        (102, "word cc by nc " * 30_000),
    ]
    expected = Counter(base_summary(*row) for row in rows)
    assert (
        row_multiset(scan_licenses(documents(spark, rows)), *BASE_COLUMNS) == expected
    )


def test_labels_reworded_notices_in_addition_to_base_phrases(spark):
    filler = prose(random.Random(0), 200)
    reworded_notice = (
        "Permission is granted, free of charge, to any person who is obtaining a copy of this\n"
        "software and the associated documentation, to deal in it without restriction."
    )
    rows = [
        (1, f"{filler} {reworded_notice} {filler}"),
        (2, f"Version 3 of the GNU General Public License. {filler} CC BY-NC"),
        (3, f"All {filler} rights {filler} reserved"),
    ]
    report_df = scan_licenses(documents(spark, rows))
    assert row_multiset(report_df, "doc_id", "base_labels", "labels", "score") == {
        (1, "", "mit", 22 / 24): 1,
        (2, "cc-by-nc", "cc-by-nc,gpl-3", 1.0): 1,
        (3, "", "", 0.0): 1,
    }


def test_sample_report_uses_only_built_in_functions(spark, sample_dir):
    report_df = license_report(spark, sample_dir)
    assert not re.search("Python|Pandas|Arrow", physical_plan(report_df))
    rows = read_documents(spark, sample_dir).select("doc_id", "text").collect()
    assert row_multiset(report_df, *BASE_COLUMNS) == Counter(
        base_summary(*row) for row in rows
    )


def test_empty_table_and_invalid_parameters(spark):
    empty_df = documents(spark, [])
    assert scan_licenses(empty_df).count() == 0
    with pytest.raises(ValueError, match="threshold"):
        match_templates(empty_df, threshold=0)
    with pytest.raises(ValueError, match="no words"):
        match_templates(empty_df, [LicenseTemplate("blank", "...")])

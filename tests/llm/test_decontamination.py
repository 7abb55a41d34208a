"""Test that the pigeonhole search finds every match that exhaustive dynamic programming finds."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from coursepulse.llm.corpus import read_corpus_table, read_documents
from coursepulse.llm.decontamination import ItemIndex, decontaminate, find_contamination
from coursepulse.llm.edit_distance import find_best_match
from coursepulse.llm.queries import benchmark_leaks
from tests.llm.support import (
    EDGE_CASE_ROWS,
    row_multiset,
    documents,
    physical_plan,
    prose,
)
from tests.support import make_df

ITEM_SCHEMA = "item_id bigint, text string"
# A synthetic benchmark item.
QUESTION = "Which river flows through the Straße der Gärten before it reaches the northern sea?"


def substring_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, pattern_char in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_char != text_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row)


def mutate_text(rng, text, num_edits):
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "é", "é" + text[pos]]) + text[pos + 1 :]
    return text


@given(st.text("ab🙂", min_size=1, max_size=80), st.text("ab🙂", max_size=80))
def test_bit_parallel_distance_matches_dynamic_programming(pattern, text):
    distance, start, end = find_best_match(pattern, text, len(pattern))
    assert distance == substring_distance(pattern, text)
    assert distance == substring_distance(pattern, text[start:end])
    assert find_best_match(pattern, text, distance - 1) is None


@pytest.mark.parametrize("error_rate", [0, 0.02, 0.1, 0.25])
def test_index_matches_brute_force_near_distance_threshold(error_rate):
    rng = random.Random(error_rate)
    items = [
        "".join(rng.choices("abc!", k=length)) for length in (9, 20, 31, 64, 65, 130)
    ]
    items.append(items[-1][:70])
    texts = [
        "".join(rng.choices("abc", k=rng.choice([0, 20])))
        + mutate_text(rng, item, max(0, int(len(item) * error_rate) + extra_edits))
        for item in items
        for extra_edits in (-1, 0, 0, 0, 1, 3)
    ]
    index = ItemIndex(
        [(item, [item_id]) for item_id, item in enumerate(items)], error_rate
    )
    for text, matches in zip(texts, index.search(texts)):
        distances = enumerate(substring_distance(item, text) for item in items)
        expected = [
            (i, dist) for i, dist in distances if dist <= len(items[i]) * error_rate
        ]
        assert sorted(match[:2] for match in matches) == expected


def test_reports_match_spans_for_edge_case_rows_and_items(spark):
    uppercase_question = QUESTION.upper().replace(" ", " \n ")
    long_text = prose(random.Random(0), 200_000)
    contaminated_rows = [
        (1, f"  İß\t{uppercase_question} The end."),
        *[
            (
                None,
                f"{QUESTION.replace('river', 'rivr')} {QUESTION.replace('sea', 'see')}",
            )
        ]
        * 2,
        (904, f"{long_text} {QUESTION}"),
    ]
    clean_rows = [*EDGE_CASE_ROWS, (2, QUESTION[:50]), (3, "Yes.")]
    items = [
        (7, QUESTION),
        (7, QUESTION),
        (None, uppercase_question),
        (8, None),
        (9, ""),
        (10, "Yes."),
    ]
    corpus_df = documents(spark, contaminated_rows + clean_rows)
    benchmark_df = make_df(spark, ITEM_SCHEMA, items)
    expected_matches = {
        (1, 0, 5, 5 + len(uppercase_question)): 1,
        (None, 1, 0, len(QUESTION) - 1): 2,
        (904, 0, len(long_text) + 1, len(contaminated_rows[-1][1])): 1,
    }
    assert row_multiset(
        find_contamination(corpus_df, benchmark_df),
        "item_id",
        "doc_id",
        "distance",
        "start",
        "end",
    ) == {
        (item_id, *match): count
        for item_id in (7, None)
        for match, count in expected_matches.items()
    } | {
        (10, 3, 0, 0, 4): 1
    }
    assert row_multiset(decontaminate(corpus_df, benchmark_df)) == row_multiset(
        documents(spark, clean_rows)
    )


def test_short_items_are_matched_exactly_and_flagged(spark):
    # The items and texts are synthetic.
    question = "哪条河流经北方的花园城市？"
    benchmark_df = make_df(spark, ITEM_SCHEMA, [(1, question), (2, "Name the river.")])
    clean_rows = [
        (2, question.replace("北", "南")),
        (3, "So NAME the river."),
        (4, "Name the rivr."),
    ]
    corpus_df = documents(spark, [(1, f"问：{question}"), *clean_rows])
    leaks = row_multiset(
        find_contamination(corpus_df, benchmark_df),
        "doc_id",
        "item_id",
        "start",
        "end",
        "is_short",
    )
    assert leaks == {(1, 1, 2, 15, False): 1, (3, 2, 3, 18, True): 1}
    assert row_multiset(decontaminate(corpus_df, benchmark_df)) == row_multiset(
        documents(spark, clean_rows)
    )


def test_empty_tables(spark):
    corpus_df = documents(spark, EDGE_CASE_ROWS)
    benchmark_df = make_df(spark, ITEM_SCHEMA, [(1, QUESTION)])
    assert row_multiset(
        decontaminate(corpus_df, make_df(spark, ITEM_SCHEMA, []))
    ) == row_multiset(corpus_df)
    assert decontaminate(documents(spark, []), benchmark_df).count() == 0


def test_leak_detection_avoids_shuffle_and_is_independent_of_block_size(
    spark, sample_dir
):
    corpus_df = read_documents(spark, sample_dir)
    benchmark_df = read_corpus_table(spark, sample_dir, "benchmark")
    leaks_df = benchmark_leaks(spark, sample_dir)
    assert (
        "Exchange" not in physical_plan(leaks_df)
        and physical_plan(leaks_df).count("ArrowEvalPython") == 1
    )
    items = benchmark_df.collect()
    exact_matches = {
        (d.doc_id, i.item_id)
        for d in corpus_df.collect()
        for i in items
        if i.text in d.text
    }
    assert exact_matches and exact_matches <= set(
        row_multiset(leaks_df, "doc_id", "item_id")
    )
    assert row_multiset(
        find_contamination(corpus_df, benchmark_df, block_chars=3000), *leaks_df.columns
    ) == row_multiset(leaks_df)


def test_decontamination_avoids_shuffle_and_is_independent_of_block_size(
    spark, sample_dir
):
    corpus_df = read_documents(spark, sample_dir)
    benchmark_df = read_corpus_table(spark, sample_dir, "benchmark")
    clean_df = decontaminate(corpus_df, benchmark_df)
    assert (
        "Exchange" not in physical_plan(clean_df)
        and physical_plan(clean_df).count("ArrowEvalPython") == 1
    )
    assert row_multiset(clean_df) == row_multiset(
        corpus_df.join(
            find_contamination(corpus_df, benchmark_df), "doc_id", "left_anti"
        )
    )
    assert row_multiset(clean_df) == row_multiset(
        decontaminate(corpus_df, benchmark_df, block_chars=3000)
    )

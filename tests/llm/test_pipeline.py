"""Test that each corpus pipeline stage handles its target rows and preserves clean documents."""

import random

import numpy as np
import pytest

import corpus_pipeline
from coursepulse.llm.corpus import SCHEMAS
from tests.llm.support import EDGE_CASE_ROWS, row_multiset, prose

RNG = random.Random(0)
BENCHMARK_ITEM = prose(RNG, 40)
CLEAN_DOCS = [(doc_id, prose(RNG, 150)) for doc_id in range(200)]
# The toxic term and the email address are synthetic.
TOXIC_DOCS = [
    (doc_id, f"{prose(RNG, 70)} zorbish {prose(RNG, 70)}") for doc_id in range(200, 250)
]
DUPLICATE_DOCS = [(300, CLEAN_DOCS[0][1]), (301, CLEAN_DOCS[1][1].upper())]
CONTAMINATED_DOC = (
    302,
    f"{prose(RNG, 50)} {BENCHMARK_ITEM[:70]}x{BENCHMARK_ITEM[70:]}",
)
PII_DOC = (303, "Write to someone@example.org soon.")


def write_data_folder(spark, data_dir, rows):
    tables = {
        "documents": [
            (doc_id, text, None, "web", len(text or "")) for doc_id, text in rows
        ],
        "labels": [(doc_id, None, int(doc_id >= 200)) for doc_id in range(240) if rows],
        "benchmark": [(1, BENCHMARK_ITEM)] if rows else [],
    }
    for name, table_rows in tables.items():
        df = spark.createDataFrame(table_rows, SCHEMAS[name])
        df.coalesce(2).write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


@pytest.fixture(scope="module")
def finished(spark, tmp_path_factory):
    rows = [
        *CLEAN_DOCS,
        *TOXIC_DOCS,
        *DUPLICATE_DOCS,
        CONTAMINATED_DOC,
        PII_DOC,
        *EDGE_CASE_ROWS,
    ]
    data_dir = write_data_folder(spark, tmp_path_factory.mktemp("corpus"), rows)
    output_dir = tmp_path_factory.mktemp("stages")
    return data_dir, output_dir, corpus_pipeline.run(spark, data_dir, str(output_dir))


def test_each_stage_produces_expected_output(spark, finished, tiktoken_ids):
    data_dir, output_dir, tokens_df = finished
    stage_dirs = [
        output_dir / name / "attempt-1"
        for name, _ in corpus_pipeline.PIPELINE_STAGES[:4]
    ]
    dfs = [
        spark.read.parquet(str(path))
        for path in [f"{data_dir}/documents.parquet", *stage_dirs]
    ]
    assert all(df.dtypes == dfs[0].dtypes for df in dfs)
    source, non_toxic, deduplicated, decontaminated, masked = (
        row_multiset(df, "doc_id", "text") for df in dfs
    )
    assert set(source - non_toxic) == set(TOXIC_DOCS)
    assert set(non_toxic - deduplicated) == {
        *DUPLICATE_DOCS,
        *(EDGE_CASE_ROWS[i] for i in (1, 2, 4, 5)),
    }
    assert deduplicated - decontaminated == {CONTAMINATED_DOC: 1}
    assert decontaminated - masked == {PII_DOC: 1}
    # The first and last words are unique to this document, so either could re-identify the email.
    assert masked - decontaminated == {(303, "[NAME] to [EMAIL] [WORD]."): 1}
    assert dfs[4].filter("n_chars != length(text)").count() == 0
    assert row_multiset(tokens_df, "doc_id", "ids", "is_lossless") == {
        (doc_id, np.array(tiktoken_ids(text or ""), "<u4").tobytes(), True): 1
        for doc_id, text in masked
    }


def test_rerun_skips_completed_stages(spark, finished):
    data_dir, output_dir, tokens_df = finished
    (output_dir / "byte_bpe" / "attempt-1" / "_SUCCESS").unlink()
    assert row_multiset(
        corpus_pipeline.run(spark, data_dir, str(output_dir))
    ) == row_multiset(tokens_df)
    assert list(output_dir.glob("*/attempt-2")) == [
        output_dir / "byte_bpe" / "attempt-2"
    ]


def test_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_data_folder(spark, tmp_path, [])).count() == 0
    )

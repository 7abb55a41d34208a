"""Prepare a corpus for training: filter, deduplicate, decontaminate, sanitise and tokenise it.

Each stage reads the output of the previous one. The data directory ``sf_dir`` supplies the
training and reference data: the labelled documents and the benchmark.

Every stage treats null text as empty, accepts null or duplicate ids, and returns an empty table
for empty input. All but the last preserve every column, regardless of its name. Duplicate rows
are removed in the second stage.

Run it as ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR``.
"""

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession

from coursepulse.llm.bpe import encode_documents
from coursepulse.llm.corpus import read_corpus_table, read_documents
from coursepulse.llm.decontamination import decontaminate
from coursepulse.llm.queries import toxicity_model
from coursepulse.llm.sanitisation import SanitisationPolicy, sanitise
from coursepulse.llm.simhash import drop_near_duplicates
from coursepulse.llm.toxicity import drop_toxic
from coursepulse.llm.vocabularies import (
    BYTE_BPE_FILE,
    read_ranks,
    resolve_tokenizer_path,
)
from coursepulse.session import build_session
from coursepulse.storage import Folder, shared_folder


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate group; texts without words form one group."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or near match of a benchmark item in ``sf_dir``."""
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal identifiers and terms that reveal them; texts with neither are unchanged."""
    return sanitise(docs, SanitisationPolicy(everywhere=True))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's BPE ``ids``, ``n_tokens`` and ``is_lossless`` round-trip flag."""
    return encode_documents(
        docs, read_ranks(resolve_tokenizer_path(BYTE_BPE_FILE))
    ).drop("decoded")


PIPELINE_STAGES = [
    ("toxicity", reject_toxic),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("byte_bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each stage is written as Parquet under ``output_dir``, by default a new directory in shared
    storage. Reusing the directory of an interrupted run resumes it, skipping completed stages.
    """
    output_dir = (
        output_dir or f"{shared_folder(spark)}/corpus_pipeline-{uuid.uuid4().hex}"
    )
    docs = read_documents(spark, sf_dir)
    for name, stage in PIPELINE_STAGES:
        stage_dir = Folder(spark, f"{output_dir}/{name}")
        attempts = stage_dir.names()
        # Leave incomplete attempts in place, so nothing in the output directory is ever deleted.
        attempt = next(
            filter(stage_dir.has_table, attempts), f"attempt-{len(attempts) + 1}"
        )
        if not stage_dir.has_table(attempt):
            stage(spark, docs, sf_dir).write.parquet(stage_dir.child(attempt))
        docs = spark.read.parquet(stage_dir.child(attempt))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "data_dir", help="holds the tables documents, labels and benchmark"
    )
    parser.add_argument("output_dir", help="gets a Parquet table per stage")
    args = parser.parse_args()
    tokens_df = run(build_session("corpus pipeline"), args.data_dir, args.output_dir)
    tokens_df.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()

"""Jobs that run the corpus operators on a data directory's tables with production parameters."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    expr,
    sha2,
    size,
    transform,
)

from coursepulse.llm.bpe import encode_documents
from coursepulse.llm.corpus import read_corpus_table, read_documents
from coursepulse.llm.decontamination import find_contamination
from coursepulse.llm.extraction import extract_main_text
from coursepulse.llm.identifiers import IDENTIFIERS
from coursepulse.llm.licenses import scan_licenses
from coursepulse.llm.sanitisation import SanitisationPolicy, find_personal_data
from coursepulse.llm.shards import write_training_shards
from coursepulse.llm.simhash import near_duplicates
from coursepulse.llm.token_counts import count_tokens
from coursepulse.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from coursepulse.llm.vocabularies import (
    BYTE_BPE_FILE,
    SENTENCEPIECE_FILE,
    read_piece_scores,
    read_ranks,
    resolve_tokenizer_path,
)
from coursepulse.storage import shared_folder

IS_HELD_OUT = "coalesce(crc32(string(doc_id)) % 5 = 0, false)"


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses detected in each document, to decide if it can be used for training."""
    return scan_licenses(read_documents(spark, data_dir))


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing boilerplate."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages"))


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the labels table, holding out 20% by a checksum of ``doc_id``."""
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(
        f"NOT {IS_HELD_OUT}"
    )
    return fit_toxicity(read_documents(spark, data_dir), train_labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and flag the ``held_out`` rows for model evaluation."""
    scores = score_toxicity(
        read_documents(spark, data_dir), toxicity_model(spark, data_dir)
    )
    return scores.selectExpr(
        "doc_id", f"{IS_HELD_OUT} AS held_out", "score", "predicted"
    )


def _filter_spans_by_kind(*kinds: str) -> Column:
    return F.filter("spans", lambda span: span["kind"].isin(*kinds))


def _format_spans(spans: Column) -> Column:
    entries = transform(
        spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return array_join(entries, ",")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the PII in each document without exposing its values.

    Returns a count per identifier kind, all ``spans`` as ``kind:start:end``, and a digest of only
    the identifier spans, which is independent of the rest of the corpus. Disclosing terms supported
    by multiple texts are reported in all documents, including those without an identifier.
    """
    kinds = [identifier.kind for identifier in IDENTIFIERS]
    return find_personal_data(
        read_documents(spark, data_dir), SanitisationPolicy(everywhere=True)
    ).select(
        "doc_id",
        *(
            size(_filter_spans_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ),
        sha2(_format_spans(_filter_spans_by_kind(*kinds)), 256).alias("base_sha256"),
        _format_spans(col("spans")).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contaminated (document, benchmark item) pair with the position of the match."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(read_documents(spark, data_dir), benchmark).drop(
        "text_key"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and its near-duplicate group."""
    groups = near_duplicates(read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def unigram_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document's most likely SentencePiece segmentation."""
    scores = read_piece_scores(
        resolve_tokenizer_path(SENTENCEPIECE_FILE, tokenizer_dir)
    )
    return count_tokens(read_documents(spark, data_dir), scores)


def training_shards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as shuffled token shards and return the shard index.

    ``output_dir`` defaults to a new directory in shared storage.
    """
    ranks = read_ranks(resolve_tokenizer_path(BYTE_BPE_FILE, tokenizer_dir))
    output_dir = (
        output_dir or f"{shared_folder(spark)}/training_shards-{uuid.uuid4().hex}"
    )
    return write_training_shards(read_documents(spark, data_dir), ranks, output_dir)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count, with digests of its token ids and decoded bytes."""
    ranks = read_ranks(resolve_tokenizer_path(BYTE_BPE_FILE, tokenizer_dir))
    return encode_documents(read_documents(spark, data_dir), ranks).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )

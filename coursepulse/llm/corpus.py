"""Corpus table readers, plus hash-based keys and sampling that do not rely on unique ids."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    lower,
    make_valid_utf8,
    regexp_extract_all,
    sha2,
    struct,
    substring,
    unhex,
)

from coursepulse.operators.reuse import broadcast_if_small, checkpoint
from coursepulse.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}

TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table."""
    return read_corpus_table(spark, data_dir, "documents")


def whole_text(column: Column | str = "text") -> Column:
    """Return the text, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(column), lit(""))


def terms(text: Column) -> Column:
    """Extract lower-cased terms: runs of Unicode letters and digits."""
    return regexp_extract_all(lower(text), lit(TERM_PATTERN), 0)


def text_key(text: Column) -> Column:
    """Hash ``text`` into a 16-byte join key."""
    # A nullable key would make a join hash each text a second time for its not-null filter.
    return coalesce(unhex(substring(sha2(text, 256), 1, 32)), lit(b""))


def row_key() -> Column:
    """Hash a document's id and text into a 16-byte key, since ids may be null or duplicated."""
    doc_id = coalesce(col("doc_id").cast("string"), lit(""))
    return text_key(concat(doc_id, lit(":"), whole_text()))


def attach_documents(documents: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Join each row of ``keys_df`` to one ``document``, a struct of all the document's columns.

    ``keys_df`` has one row per ``row_key``, with its row count in ``copies``. Only keys with
    multiple copies are deduplicated; no other text is shuffled if ``keys_df`` can be broadcast.
    """
    keys_df = checkpoint(keys_df)
    keyed_docs_df = documents.select(
        row_key().alias("row_key"), struct("*").alias("document")
    )
    unique_df = keyed_docs_df.join(
        broadcast_if_small(keys_df.filter("copies = 1")), "row_key"
    )
    duplicate_keys_df = keys_df.filter("copies > 1")
    if duplicate_keys_df.isEmpty():
        return unique_df
    duplicates_df = keyed_docs_df.join(broadcast_if_small(duplicate_keys_df), "row_key")
    return unique_df.unionByName(duplicates_df.dropDuplicates(["row_key"]))


def sample_by_hash(df: DataFrame, size: int) -> DataFrame:
    """Sample the rows whose ``draw`` hash is among the ``size`` lowest distinct values.

    The sample is deterministic regardless of partitioning. Only the hashes are sorted; the other
    columns are read only for the sampled rows.
    """
    threshold_df = (
        df.select("draw").distinct().orderBy("draw").limit(size).agg(F.max("draw"))
    )
    return df.filter(col("draw") <= lit(threshold_df.first()[0]))

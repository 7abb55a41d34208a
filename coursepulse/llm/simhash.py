"""Group near-duplicate documents by their SimHash fingerprints (Charikar, STOC 2002)."""

from itertools import islice, repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr

from coursepulse.llm.batches import map_rows
from coursepulse.llm.corpus import attach_documents, row_key, whole_text
from coursepulse.llm.pivots import find_similarity_edges
from coursepulse.operators.graph import connected_components
from coursepulse.operators.reuse import checkpoint, prepare_lookup_for_join

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
SHINGLE_BATCH_SIZE = 2**16 - 1


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(width))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a bigint fingerprint as the bitwise majority of the text's XXH64 shingle hashes.

    Text is split on ASCII whitespace, with A-Z lowercased. Every occurrence of a shingle counts,
    and tied bits are 0. Text shorter than ``shingle_words`` words forms a single shingle; text with
    no words hashes to 0.
    """
    if shingle_words < 1:
        raise ValueError(f"shingle_words must be positive: {shingle_words}")

    def compute_fingerprint(value: bytes) -> int:
        return _simhash(value, shingle_words)

    return map_rows(
        lambda: compute_fingerprint, "bigint", whole_text(text).cast("binary")
    )


def _assign_components(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``doc_id``, ``row_key``, ``fingerprint`` and connected ``component`` label.

    Fingerprints are deduplicated before the similarity search, so duplicates add no search cost.
    """
    fingerprint = simhash(col("text"), shingle_words).alias("fingerprint")
    hashed = checkpoint(
        documents.select("doc_id", row_key().alias("row_key"), fingerprint)
    )
    edges = find_similarity_edges(
        checkpoint(hashed.select("fingerprint").distinct()), max_distance
    )
    labels = connected_components(edges).withColumnRenamed("node", "fingerprint")
    members = hashed.join(prepare_lookup_for_join(labels), "fingerprint", "left")
    return members.withColumn("component", coalesce("component", "fingerprint"))


def near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint``, ``component_id`` and ``component_size``.

    Fingerprints within Hamming distance ``max_distance`` are connected, with no false negatives.
    ``component_id`` is the smallest id in the connected component, null only if all ids are null.
    Null text and text with no words get fingerprint 0, which is matched like any other. Duplicate
    rows are preserved. Other columns are ignored, and empty input produces no rows.
    """
    members = _assign_components(documents, shingle_words, max_distance)
    duplicate_groups = (
        members.groupBy("component")
        .agg(F.min("doc_id").alias("smallest"), count("*").alias("size"))
        .filter("size > 1")
    )
    return members.join(
        prepare_lookup_for_join(duplicate_groups), "component", "left"
    ).selectExpr(
        "doc_id",
        "fingerprint",
        "coalesce(smallest, doc_id) AS component_id",
        "coalesce(size, 1) AS component_size",
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per ``near_duplicates`` component, preserving all columns.

    The row with the smallest id is kept. Null ids sort last, and a hash of the text breaks ties.
    """
    representatives = (
        _assign_components(documents, shingle_words, max_distance)
        .groupBy("component", "doc_id", "row_key")
        .agg(count("*").alias("copies"))
        .groupBy("component")
        .agg(expr("min(struct(isnull(doc_id), doc_id, row_key, copies)) AS first"))
        .select("first.row_key", "first.copies")
    )
    return attach_documents(documents, representatives).select("document.*")

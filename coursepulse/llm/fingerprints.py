"""Fingerprint a text as the multiset of its paragraphs, using a homomorphic hash.

Each paragraph is hashed to a high-dimensional vector, and a fingerprint is the sum of these vectors
modulo 2**16 (Bellare and Micciancio, EUROCRYPT 1997). Fingerprints are therefore independent of
paragraph order and can be updated incrementally by adding or subtracting a paragraph's vector.

The vectors have small, zero-centred entries, so the sum is also a random projection of the
paragraph counts. Two fingerprints can thus be used to estimate their texts' paragraph overlap.
"""

from collections import Counter
from hashlib import shake_128
from itertools import islice

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit

from coursepulse.llm.batches import map_rows
from coursepulse.llm.corpus import whole_text

NUM_LANES = 256
LANE_DTYPE = np.dtype("<i2")
EMPTY_FINGERPRINT = bytes(NUM_LANES * LANE_DTYPE.itemsize)
PARAGRAPH_BATCH_SIZE = 4096


def _count_paragraphs(text: str) -> Counter[str]:
    """Count exact occurrences of each non-empty line, splitting on LF or CRLF."""
    return Counter(filter(None, text.replace("\r\n", "\n").split("\n")))


def _update_fingerprint(fingerprint: bytes, deleted: str, inserted: str) -> bytes:
    deltas = _count_paragraphs(inserted)
    deltas.subtract(_count_paragraphs(deleted))
    nonzero_deltas = (entry for entry in deltas.items() if entry[1])
    total = np.frombuffer(fingerprint, LANE_DTYPE).astype(np.int64)
    while batch := dict(islice(nonzero_deltas, PARAGRAPH_BATCH_SIZE)):
        hashes = b"".join(
            shake_128(paragraph.encode()).digest(NUM_LANES) for paragraph in batch
        )
        total += np.array(list(batch.values())) @ np.frombuffer(
            hashes, np.int8
        ).reshape(-1, NUM_LANES)
    return total.astype(LANE_DTYPE).tobytes()


def _compute_fingerprint(text: str) -> bytes:
    return _update_fingerprint(EMPTY_FINGERPRINT, "", text)


def _estimate_similarity(first: bytes, second: bytes) -> float:
    if first == second:
        return 1.0
    a, b = (
        np.frombuffer(fingerprint, LANE_DTYPE).astype(float)
        for fingerprint in (first, second)
    )
    return max(0.0, float(a @ b / (a @ a + b @ b - a @ b)))


def fingerprint(text: Column) -> Column:
    """Compute a text's 512-byte fingerprint; all zeros if the text is null or has no paragraphs.

    Occurrences of each paragraph are counted modulo 2**16.
    """
    return map_rows(lambda: _compute_fingerprint, "binary", whole_text(text))


def update_fingerprint(existing: Column, deleted: Column, inserted: Column) -> Column:
    """Remove the ``deleted`` paragraphs from a fingerprint and add the ``inserted`` ones.

    The original text is not required. A null in any argument is treated as empty text.
    """
    inputs = (
        coalesce(existing, lit(EMPTY_FINGERPRINT)),
        whole_text(deleted),
        whole_text(inserted),
    )
    return map_rows(lambda: _update_fingerprint, "binary", *inputs)


def estimate_similarity(first: Column, second: Column) -> Column:
    """Estimate the Jaccard similarity of two fingerprints' paragraphs, to within about 0.1.

    Returns 1 if and only if the fingerprints are equal. Repeated paragraphs carry more weight, as
    in the Tanimoto coefficient. Hundreds of repeats overflow the lanes and degrade the estimate.
    """
    inputs = (coalesce(column, lit(EMPTY_FINGERPRINT)) for column in (first, second))
    return map_rows(lambda: _estimate_similarity, "double", *inputs)


def _compare_revision(
    text: str, edited_text: str, other_text: str
) -> tuple[bytes, bytes, float, float]:
    original = _compute_fingerprint(text)
    edited = _update_fingerprint(original, text, edited_text)
    other = _compute_fingerprint(other_text)
    return (
        original,
        edited,
        _estimate_similarity(original, edited),
        _estimate_similarity(original, other),
    )


def compare_revisions(revisions_df: DataFrame) -> DataFrame:
    """Compare each row's ``text`` with its ``edited_text`` and with a baseline ``other_text``.

    Adds ``fingerprint``, ``edited_fingerprint``, and the original's similarity to the edited and
    other texts as ``near_edited`` and ``near_other``. The edited fingerprint is computed
    incrementally from the original, hashing only the paragraphs that changed.

    Null text is treated as empty. All rows are preserved, including duplicates. Existing columns
    with these four names are overwritten and the rest pass through. Empty input produces an empty
    result.
    """
    fields = {
        "fingerprint": "binary",
        "edited_fingerprint": "binary",
        "near_edited": "double",
        "near_other": "double",
    }
    result = map_rows(
        lambda: _compare_revision,
        ", ".join(map(" ".join, fields.items())),
        *map(whole_text, ("text", "edited_text", "other_text")),
    )
    return revisions_df.withColumns({name: result[name] for name in fields})

"""Test SimHash against a reference implementation and pivot search against brute force."""

import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from coursepulse.llm.corpus import read_documents
from coursepulse.llm.pivots import (
    choose_block_count,
    find_similarity_edges,
    compute_pivot_distances,
    find_candidate_pairs,
)
from coursepulse.llm.queries import near_duplicate_groups
from coursepulse.llm.simhash import drop_near_duplicates, near_duplicates
from coursepulse.operators import reuse
from tests.llm.support import EDGE_CASE_ROWS, row_multiset, documents, prose
from tests.support import make_df


def reference_simhash(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingle_starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in shingle_starts
    ]
    bit_counts = ((np.array(hashes, np.uint64) >> bit & 1).sum() for bit in range(64))
    return sum(
        1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes)
    )


def reference_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if a not in components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return components


def pairs_within_hamming_radius(fingerprints, radius):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def reference_groups(rows):
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    components = reference_components(
        fingerprints, pairs_within_hamming_radius(fingerprints, 4)
    )
    for doc_id, fingerprint in doc_fingerprints:
        member_ids = [
            other_id
            for other_id, other_fp in doc_fingerprints
            if other_fp in components[fingerprint]
        ]
        yield doc_id, fingerprint, min(set(member_ids) - {None}, default=None), len(
            member_ids
        )


@pytest.mark.parametrize(
    ("radius", "cell_rows", "tile_rows"),
    [(4, 256, 2048), (4, 256, 20), (4, 256, 2), (3, 0.001, 100)],
    ids=["whole cells", "tiles", "finer cells for a crowd", "large corpus"],
)
def test_connected_components_match_brute_force(spark, radius, cell_rows, tile_rows):
    rng = random.Random(radius)
    values = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(100))]
    for i in range(700):
        base_value = values[0] if i % 2 else rng.choice(values)
        values.append(
            base_value
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(2, 6)))
        )
    fingerprints = np.unique(np.array(values, np.uint64)).view(np.int64).tolist()
    fingerprints_df = make_df(spark, "fingerprint bigint", zip(fingerprints))
    edges = find_similarity_edges(
        fingerprints_df, radius, cell_rows, tile_rows
    ).collect()
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, pairs_within_hamming_radius(fingerprints, radius)
    )


def test_pivots_prune_nearly_all_distant_pairs():
    distances = compute_pivot_distances(
        np.random.default_rng(1).integers(0, 2**64, 1000, np.uint64)
    )
    assert len(find_candidate_pairs(distances[:, :500], distances[:, 500:], 4)[0]) < 50


def test_block_count_grows_with_corpus_size():
    assert [
        choose_block_count(row_count, 4) for row_count in (0, 10**6, 10**8, 10**10)
    ] == [5, 5, 6, 7]


def test_edge_case_rows_match_reference(spark):
    text = prose(random.Random(0), 70_000)
    rows = [
        *EDGE_CASE_ROWS,
        (1, text),
        (2, f"{text.upper()} more"),
        (3, "a b"),
        (4, "a b c d e"),
    ]
    groups = near_duplicates(documents(spark, rows)).collect()
    unsigned_groups = Counter(
        (doc_id, fingerprint % 2**64, *rest) for doc_id, fingerprint, *rest in groups
    )
    assert unsigned_groups == Counter(reference_groups(rows))
    assert (2, reference_simhash(f"{text} more"), 1, 2) in unsigned_groups


@pytest.mark.parametrize("broadcast_limit", [reuse.BROADCAST_BYTE_LIMIT, -1])
def test_deduplication_keeps_one_row_per_group(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(reuse, "BROADCAST_BYTE_LIMIT", broadcast_limit)
    text = prose(random.Random(0), 2000)
    rows = [
        *EDGE_CASE_ROWS,
        (None, text),
        *((doc_id, f"{text} {doc_id}") for doc_id in range(1, 50)),
    ]
    expected = [EDGE_CASE_ROWS[i] for i in (0, 3, 5, 7, 8)] + [(1, f"{text} 1")]
    assert row_multiset(drop_near_duplicates(documents(spark, rows))) == row_multiset(
        documents(spark, expected)
    )


def test_empty_table(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_sample_matches_reference(spark, sample_dir):
    rows = read_documents(spark, sample_dir).select("doc_id", "text").collect()
    expected = (
        (doc_id, f"{fingerprint:016x}", *rest)
        for doc_id, fingerprint, *rest in reference_groups(rows)
    )
    assert row_multiset(near_duplicate_groups(spark, sample_dir)) == Counter(expected)

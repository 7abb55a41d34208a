"""Link 64-bit fingerprints within a Hamming radius using pivot distance tables.

By the triangle inequality, the distance between two fingerprints is at least the difference between
their distances to any pivot (Micó, Oncina and Vidal, 1994). Each fingerprint's distances to a set
of pivots are precomputed, a pair is pruned if its distances to any pivot differ by more than the
radius, and only the remaining candidates are verified.

A single table over all fingerprints would still compare every pair. Rows are therefore bucketed
into cells so that every pair within the radius shares a cell (Manku, Jain and Das Sarma, WWW 2007).
A skewed cell is split into tiles of bounded size, or rebucketed into finer cells if that requires
less row replication. Each tile emits a spanning forest instead of all its edges.
"""

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, count, explode, expr, lit, split

from coursepulse.llm.batches import use_small_batches
from coursepulse.operators.reuse import checkpoint, prepare_lookup_for_join

PIVOTS = np.random.default_rng(0).integers(0, 2**64, 24, np.uint64)
CELL_ROWS = 256
TILE_ROWS = 2048
STRIP_ROWS = 64


def choose_block_count(num_rows: int, radius: int, cell_rows: int = CELL_ROWS) -> int:
    """Return the fewest ``cell_masks`` blocks for a mean of at most ``cell_rows`` rows per cell.

    Assumes uniformly distributed fingerprints.
    """
    min_bits = min(math.log2(max(num_rows / cell_rows, 1)), 32)
    return next(n for n in range(radius + 1, 65) if 64 * (n - radius) / n >= min_bits)


def cell_masks(num_blocks: int, radius: int) -> list[int]:
    """Return bit masks such that any two fingerprints within ``radius`` match under at least one.

    The 64 bits are split into blocks, of which at most ``radius`` may differ. More blocks produce
    more masks, each covering more bits.
    """
    block_masks = [
        sum(1 << bit for bit in range(block, 64, num_blocks))
        for block in range(num_blocks)
    ]
    masks = [sum(subset) for subset in combinations(block_masks, num_blocks - radius)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def compute_pivot_distances(fingerprints: np.ndarray) -> np.ndarray:
    """Return the Hamming distances between the pivots (rows) and uint64 fingerprints (columns)."""
    return np.bitwise_count(PIVOTS[:, None] ^ fingerprints).view(np.int8)


def find_candidate_pairs(
    left: np.ndarray, right: np.ndarray, radius: int
) -> tuple[np.ndarray, ...]:
    """Return the column index pairs whose pivot distances all differ by at most ``radius``."""
    return np.nonzero(
        np.abs(left[:, :, None] - right[:, None, :]).max(axis=0) <= radius
    )


def _union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union the sets of each pair; ``roots`` maps each element to its set's smallest member."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    return roots


def _tile_spanning_forest(
    left: np.ndarray, right: np.ndarray, radius: int
) -> np.ndarray:
    """Return a forest with the same components as the left-right pairs within ``radius``.

    If ``right`` is empty, ``left`` is compared with itself.
    """
    nodes = np.concatenate([left, right]).view(np.uint64)
    distances = compute_pivot_distances(nodes)
    roots = np.arange(len(nodes))
    for left_start in range(0, len(left), STRIP_ROWS):
        strip = distances[:, left_start : min(left_start + STRIP_ROWS, len(left))]
        right_start = len(left) if len(right) else left_start + 1
        a, b = find_candidate_pairs(strip, distances[:, right_start:], radius)
        a, b = a + left_start, b + right_start
        is_within_radius = np.bitwise_count(nodes[a] ^ nodes[b]) <= radius
        roots = _union_sets(roots, a[is_within_radius], b[is_within_radius])
    return np.array([nodes, nodes[roots]])[:, nodes != nodes[roots]].view(np.int64)


def _assign_cells(
    fingerprints: DataFrame, num_blocks: int, radius: int, tile_rows: int
) -> DataFrame:
    """Assign each ``fingerprint`` to its cells and add the number of ``slices`` per ``cell``."""
    masks = split(lit(",".join(map(str, cell_masks(num_blocks, radius)))), ",")
    with_masks = fingerprints.withColumn("mask", explode(masks.cast("array<bigint>")))
    cells = with_masks.selectExpr(
        "fingerprint", f"xxhash64({num_blocks}, mask, fingerprint & mask) cell"
    )
    skewed_cells = prepare_lookup_for_join(
        cells.groupBy("cell")
        .agg(ceil(count("*") / tile_rows).cast("int").alias("slices"))
        .filter("slices > 1")
    )
    assignments = cells.join(skewed_cells, "cell", "left").fillna({"slices": 1})
    # Tiling replicates a row once per slice; rebucketing into finer cells does so once per mask.
    needs_rebucketing = col("slices") > math.comb(num_blocks + 1, radius)
    if num_blocks == 64 or skewed_cells.filter(needs_rebucketing).isEmpty():
        return assignments
    to_rebucket = checkpoint(
        assignments.filter(needs_rebucketing).select("fingerprint").distinct()
    )
    return assignments.filter(~needs_rebucketing).unionByName(
        _assign_cells(to_rebucket, num_blocks + 1, radius, tile_rows)
    )


def _build_tiles(cells: DataFrame) -> DataFrame:
    """Build ``left`` and ``right`` fingerprint arrays for each pair of slices in a cell.

    ``right`` is empty when a slice is paired with itself.
    """
    return (
        cells.withColumn("own", expr("pmod(hash(fingerprint), slices)"))
        .withColumn("other", expr("explode(sequence(0, slices - 1))"))
        .groupBy(expr("struct(cell, least(own, other), greatest(own, other))"))
        .agg(
            expr("collect_list(fingerprint) FILTER (WHERE own <= other) AS left"),
            expr("collect_list(fingerprint) FILTER (WHERE own > other) AS right"),
        )
        .filter("size(left) + size(right) > 1")
        .select("left", "right")
    )


def find_similarity_edges(
    fingerprints: DataFrame,
    radius: int,
    cell_rows: int = CELL_ROWS,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as all pairs within ``radius``.

    ``fingerprints`` must contain distinct bigint ``fingerprint`` values. It is read several times.
    """
    if not 0 <= radius < 32:
        raise ValueError(f"radius must lie in [0, 32): {radius}")

    def build_spanning_forests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = (
                (side.values.to_numpy() for side in column) for column in batch.columns
            )
            a, b = np.hstack(
                [
                    _tile_spanning_forest(left, right, radius)
                    for left, right in zip(*sides)
                ]
            )
            yield pa.record_batch({"a": a, "b": b})

    use_small_batches(fingerprints.sparkSession)
    num_blocks = choose_block_count(fingerprints.count(), radius, cell_rows)
    tiles = _build_tiles(_assign_cells(fingerprints, num_blocks, radius, tile_rows))
    return tiles.mapInArrow(build_spanning_forests, "a bigint, b bigint")

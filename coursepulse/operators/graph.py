"""Iterative connected components and PageRank, checkpointed to shared storage to truncate lineage."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from coursepulse.operators.reuse import (
    broadcast_if_small,
    cached,
    checkpoint,
    fits_broadcast,
    prepare_lookup_for_join,
    estimate_size_in_bytes,
)

MAX_IN_MEMORY_EDGES = 1_000_000
EDGES_PER_TASK = 100_000
STEPS_PER_CHECKPOINT = 8


def _contract_local_edges(
    edges: DataFrame, seed: int, edges_in_memory: int
) -> DataFrame:
    """Contract each partition's components into star graphs rooted at their lowest-ranked node."""

    # Nested so that Spark serialises them by value and executors need not import this package.
    def build_star_edges(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        a, b, a_rank, b_rank = (
            c.to_numpy() for c in pa.Table.from_batches(batches).columns
        )
        _, first_indices, endpoints = np.unique(
            np.r_[a_rank, b_rank], return_index=True, return_inverse=True
        )
        nodes = np.r_[a, b][first_indices]
        endpoints = endpoints.reshape(2, -1)
        parent = np.arange(len(nodes))
        while not np.array_equal(*(roots := parent[endpoints])):
            np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
            while not np.array_equal(parent, parent[parent]):
                parent = parent[parent]
        is_leaf = nodes != nodes[parent]
        return pa.record_batch({"a": nodes[is_leaf], "b": nodes[parent][is_leaf]})

    def contract_in_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk: list[pa.RecordBatch] = []
        for batch in batches:
            chunk.append(batch)
            if sum(map(len, chunk)) >= edges_in_memory:
                yield build_star_edges(chunk)
                chunk = []
        if chunk:
            yield build_star_edges(chunk)

    ranked_edges = edges.selectExpr(
        "a",
        "b",
        f"{_random_rank_expr('a', seed)} a_rank",
        f"{_random_rank_expr('b', seed)} b_rank",
    )
    return ranked_edges.mapInArrow(contract_in_chunks, "a bigint, b bigint")


def _random_rank_expr(node_column: str, seed: int) -> str:
    """Return SQL for a pseudorandom node rank. The hash is collision-free for a single bigint."""
    return f"xxhash64({seed}, {node_column})"


def connected_components(
    edges: DataFrame, edges_in_memory: int = MAX_IN_MEMORY_EDGES
) -> DataFrame:
    """Assign a ``component`` label to each ``node`` of the undirected bigint edges ``(a, b)``.

    Uses randomised contraction (Bögeholz, Brand and Todor, ICDE 2020): each node merges into its
    lowest-ranked neighbour until no edges remain. Each iteration shrinks any graph by a constant
    factor in expectation, so even a long chain needs only a logarithmic number of iterations.
    """
    remaining_edges = checkpoint(edges.filter("a != b").distinct())
    mappings: list[DataFrame] = []
    while edge_count := remaining_edges.count():
        seed = len(mappings)
        # Larger partitions let each task contract more edges locally.
        coalesced_edges = remaining_edges.coalesce(edge_count // edges_in_memory + 1)
        star_edges = checkpoint(
            _contract_local_edges(coalesced_edges, seed, edges_in_memory)
        )
        mapping = checkpoint(
            star_edges.selectExpr("stack(2, a, b, b, b) AS (node, neighbour)")
            .groupBy("node")
            .agg(
                expr(
                    f"min_by(neighbour, {_random_rank_expr('neighbour', seed)}) AS component"
                )
            )
        )
        mappings.append(mapping)
        component_lookup = broadcast_if_small(mapping)
        remaining_edges = checkpoint(
            star_edges.join(component_lookup.toDF("a", "new_a"), "a")
            .join(component_lookup.toDF("b", "new_b"), "b")
            .selectExpr("new_a AS a", "new_b AS b")
            .filter("a != b")
            .distinct()
        )
    labels = mappings.pop() if mappings else remaining_edges.toDF("node", "component")
    for mapping in reversed(mappings):
        final_labels = prepare_lookup_for_join(labels.toDF("component", "final"))
        labels = mapping.join(final_labels, "component", "left").selectExpr(
            "node", "coalesce(final, component) AS component"
        )
    return labels


def _page_rank_step(
    links: DataFrame, scores: DataFrame, damping: float, teleport_score: float
) -> DataFrame:
    """Run one PageRank iteration, keeping each node's previous score in ``before``."""
    incoming_score = expr("coalesce(sum(try_divide(score * weight, outflow)), 0)")
    return (
        links.join(scores, "source")
        .groupBy(col("target").alias("source"))
        .agg(
            (incoming_score * damping + teleport_score).alias("score"),
            expr("max(if(weight = 0, outflow, null)) AS outflow"),
            expr("max(if(weight = 0, score, null)) AS before"),
        )
    )


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute the weighted PageRank ``score``, ``inflow`` and ``outflow`` of each ``node``.

    ``edges`` has one row per ``source`` and ``target`` pair, with its ``weight``. Dangling nodes
    distribute their score uniformly. Scores sum to 1, with a total error of at most
    ``tolerance``. Iterations need no shuffle when the scores are small enough to broadcast.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"damping must lie in [0, 1): {damping}")
    # Zero-weight self-loops keep every node in each iteration and carry its state forward.
    self_loops = nodes.selectExpr("node AS source", "node AS target", "0L AS weight")
    links = checkpoint(edges.unionByName(self_loops))
    flows = checkpoint(
        links.selectExpr(
            "stack(2, source, 0L, weight, target, weight, 0L) AS (node, came, left)"
        )
        .groupBy("node")
        .agg(F.sum("came").alias("inflow"), F.sum("left").alias("outflow"))
    )
    node_count = flows.count()
    can_broadcast = fits_broadcast(estimate_size_in_bytes(flows))
    scores = flows.selectExpr("node AS source", "outflow", "1d AS score")
    teleport_score = 1 - damping
    total_score = 1.0
    error = float("inf")
    with cached(
        links.repartition(links.count() // EDGES_PER_TASK + 1, "target")
    ) as links_by_target:
        while node_count and error > tolerance:
            for _ in range(STEPS_PER_CHECKPOINT):
                score_lookup = broadcast(scores) if can_broadcast else scores
                scores = _page_rank_step(
                    links_by_target, score_lookup, damping, teleport_score
                )
            scores = checkpoint(scores)
            total_score, dangling_score, delta_stddev = scores.selectExpr(
                "sum(score)",
                "sum(if(outflow = 0, score, 0))",
                "stddev_pop(score - before)",
            ).first()
            teleport_score = (
                (1 - damping) * total_score + damping * dangling_score
            ) / node_count
            # A uniform change across nodes only rescales the scores, so it does not count as error.
            error = node_count * delta_stddev / ((1 - damping) * total_score)
    normalised_scores = scores.select(
        col("source").alias("node"), (col("score") / total_score).alias("score")
    )
    return flows.join(normalised_scores, "node")

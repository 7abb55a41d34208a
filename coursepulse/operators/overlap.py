"""Exact nearest neighbours of courses by the Jaccard similarity of their user sets.

Generating all course pairs per user is quadratic for a guest account or crawler that visits every
course. Pairs are therefore generated only for *narrow* users, who have at most ``pair_limit``
courses. The remaining *wide* users are encoded in a bitmap per course, which is used to add them to
the pair counts. Pairs that share only wide users are never fully materialised: batches of bitmaps
(*packs*) are compared in memory, and only for courses whose current top N such a pair could enter.
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    collect_list,
    count,
    desc,
    expr,
    inline,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from coursepulse.operators.ordering import BlockedOrdering, to_block_id, top_n_per_group
from coursepulse.operators.reuse import checkpoint, prepare_lookup_for_join
from coursepulse.schema import LEARNER_KEY

PAIR_KEYS = ("course_id", "other_course_id")
NEIGHBOUR_SCHEMA = (
    "course_id string, other_course_id string, shared_users bigint, jaccard double"
)
PACK_COURSES = 1024


def _count_narrow_user_pairs(learners: DataFrame) -> DataFrame:
    return (
        learners.groupBy("user_id")
        .agg(collect_list("course_id").alias("courses"))
        .selectExpr("courses", "explode(courses) AS course_id")
        .selectExpr("course_id", "explode(courses) AS other_course_id")
        .filter("course_id < other_course_id")
        .groupBy(*PAIR_KEYS)
        .agg(count("*").alias("shared_users"))
    )


def _build_user_bitmaps(learners: DataFrame, wide_users: DataFrame) -> DataFrame:
    """Build a sparse bitmap of each course's wide users, with one row per non-zero 64-bit word."""
    indexed_users = BlockedOrdering([], ["user_id"]).with_running(
        wide_users.select("user_id", to_block_id("user_id")), "number", F.sum, lit(1)
    )
    return (
        learners.join(prepare_lookup_for_join(indexed_users), "user_id")
        .groupBy("course_id", shiftright("number", 6).alias("word"))
        .agg(expr("bit_or(shiftleft(1L, int(number & 63))) AS bits"))
    )


def _add_wide_user_overlap(
    pairs_with_sizes: DataFrame, bitmaps: DataFrame
) -> DataFrame:
    """Add each pair's shared wide users to ``shared_users``, scanning the smaller course's bitmap."""
    oriented_pairs = pairs_with_sizes.selectExpr(
        "*",
        "if(users <= other_users, course_id, other_course_id) AS smaller",
        "if(users <= other_users, other_course_id, course_id) AS larger",
    )
    shared_users_sql = (
        "max(shared_users) + coalesce(sum(bit_count(bits & other_bits)), 0)"
    )
    return (
        oriented_pairs.join(bitmaps.toDF("smaller", "word", "bits"), "smaller", "left")
        .join(bitmaps.toDF("larger", "word", "other_bits"), ["larger", "word"], "left")
        .groupBy(*PAIR_KEYS, "users", "other_users")
        .agg(expr(f"{shared_users_sql} AS shared_users"))
    )


def _top_neighbours(neighbours: DataFrame, top_n: int) -> DataFrame:
    return top_n_per_group(
        neighbours, ["course_id"], [desc("jaccard"), "other_course_id"], top_n
    )


def _pack_courses(profiles: DataFrame, size_col: str) -> tuple[DataFrame, DataFrame]:
    """Batch courses by similar ``size_col``; return each pack's ``courses`` and per-word bounds."""
    # Salt with a hash to spread the many courses of equal size over several blocks.
    block = struct(size_col, pmod(xxhash64("course_id"), lit(64)))
    ranked = BlockedOrdering([], ["block", "course_id"]).with_running(
        profiles.withColumn("block", block), "rank", F.sum, lit(1)
    )
    packed = checkpoint(
        ranked.withColumn("pack", expr(f"(rank - 1) div {PACK_COURSES}"))
    )
    courses = expr(
        "sort_array(collect_list(struct(course_id, users, words))) AS courses"
    )
    bounds = (
        packed.select("pack", size_col, inline("words"))
        .groupBy("pack", "word")
        .agg(bit_or("bits"), F.min(size_col), F.max(size_col))
    )
    return packed.groupBy("pack").agg(courses), bounds


def _compare_packs(pack_pairs: DataFrame, top_n: int) -> DataFrame:
    """Return the top candidates (``offers``) per query course (``seekers``) by wide-user overlap."""

    # Nested so that Spark serialises them by value and executors need not import this package.
    def unpack_courses(
        courses: list[dict],
    ) -> tuple[np.ndarray, np.ndarray, dict[int, np.ndarray]]:
        by_word = defaultdict(list)
        for index, course in enumerate(courses):
            for word in course["words"]:
                by_word[word["word"]].append((index, word["bits"]))
        ids = np.array([course["course_id"] for course in courses], object)
        words = {
            word: np.array(entries).view(np.uint64).T
            for word, entries in by_word.items()
        }
        return ids, np.array([course["users"] for course in courses]), words

    def score_candidates(queries: list[dict], candidates: list[dict]) -> pa.RecordBatch:
        (ids, users, words), (other_ids, other_users, other_words) = map(
            unpack_courses, (queries, candidates)
        )
        overlap = np.zeros((len(ids), len(other_ids)), np.int64)
        for word in words.keys() & other_words.keys():
            (rows, bits), (columns, other_bits) = words[word], other_words[word]
            overlap[np.ix_(rows, columns)] += np.bitwise_count(
                bits[:, None] & other_bits
            )
        jaccard = overlap / (users[:, None] + other_users - overlap)
        # Take one extra to allow for a self-match. The stable sort breaks ties by course id.
        top_indices = np.argsort(-jaccard, kind="stable")[:, : top_n + 1]
        cells = (
            np.repeat(np.arange(len(ids)), top_indices.shape[1]),
            top_indices.ravel(),
        )
        columns = [ids[cells[0]], other_ids[cells[1]], overlap[cells], jaccard[cells]]
        return pa.record_batch(columns, [*PAIR_KEYS, "shared_users", "jaccard"])

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for queries, candidates in zip(*batch.columns):
                yield score_candidates(queries.as_py(), candidates.as_py())

    scored = pack_pairs.select("seekers", "offers").mapInArrow(
        score_batches, NEIGHBOUR_SCHEMA
    )
    return _top_neighbours(
        scored.filter("shared_users > 0 AND course_id != other_course_id"), top_n
    )


def _find_wide_user_neighbours(
    bitmaps: DataFrame,
    course_sizes: DataFrame,
    current_neighbours: DataFrame,
    top_n: int,
) -> DataFrame:
    """Find neighbours that could enter the current top N through shared wide users alone.

    A course is queried only if its wide users could displace its Nth neighbour, and only against
    candidates small enough to do so (at most ``reach`` users). Among courses with identical
    bitmaps, only the smallest are kept as candidates.
    """
    profiles = checkpoint(
        bitmaps.groupBy("course_id")
        .agg(
            expr("sort_array(collect_list(struct(word, bits))) AS words"),
            expr("sum(bit_count(bits)) AS wide"),
        )
        .join(course_sizes, "course_id")
    )
    thresholds = current_neighbours.filter(col("place") == top_n).select(
        "course_id", "jaccard"
    )
    query_courses = (
        profiles.join(thresholds, "course_id", "left")
        .filter("jaccard IS NULL OR wide / users >= jaccard")
        .withColumn(
            "reach", expr(f"coalesce(ceil(wide / jaccard) + wide - users, {2**62})")
        )
    )
    query_packs, query_bounds = _pack_courses(query_courses, "reach")
    candidate_packs, candidate_bounds = _pack_courses(
        top_n_per_group(profiles, ["words"], ["users", "course_id"], top_n + 1), "users"
    )
    pack_pairs = (
        query_bounds.toDF("pack", "word", "bits", "least_reach", "reach")
        .join(
            prepare_lookup_for_join(
                candidate_bounds.toDF("other", "word", "other_bits", "fewest", "most")
            ),
            "word",
        )
        .filter("bits & other_bits != 0 AND fewest <= reach")
        .select("pack", "other")
        .distinct()
        .join(prepare_lookup_for_join(candidate_packs.toDF("other", "offers")), "other")
        # Co-locate each query pack's pairs so that a course's top N is selected before the shuffle.
        .repartition(profiles.count() // PACK_COURSES + 1, "pack")
        .join(query_packs.toDF("pack", "seekers"), "pack")
    )
    return _compare_packs(pack_pairs, top_n)


def find_similar_courses(
    events: DataFrame, top_n: int, pair_limit: int = 128
) -> DataFrame:
    """Return each course's ``top_n`` neighbours by highest ``jaccard``, breaking ties by lowest id.

    ``pair_limit`` only affects performance; the result is exact for any value. Set it above the
    course count of a highly active real user, because a wide user costs more than generating pairs.
    """
    learners = checkpoint(events.select(*LEARNER_KEY).distinct())
    course_sizes = prepare_lookup_for_join(
        learners.groupBy("course_id").agg(count("*").alias("users"))
    )
    courses_per_user = learners.groupBy("user_id").agg(count("*").alias("courses"))
    wide_users = prepare_lookup_for_join(
        courses_per_user.filter(col("courses") > pair_limit)
    )
    pairs = (
        _count_narrow_user_pairs(learners.join(wide_users, "user_id", "left_anti"))
        .join(course_sizes, "course_id")
        .join(course_sizes.toDF("other_course_id", "other_users"), "other_course_id")
    )
    bitmaps = (
        None
        if wide_users.isEmpty()
        else prepare_lookup_for_join(_build_user_bitmaps(learners, wide_users))
    )
    symmetric_pairs = (
        pairs if bitmaps is None else _add_wide_user_overlap(pairs, bitmaps)
    ).selectExpr(
        "stack(2, course_id, other_course_id, other_course_id, course_id) AS (one, other)",
        "shared_users",
        "shared_users / (users + other_users - shared_users) AS jaccard",
    )
    neighbours = _top_neighbours(
        symmetric_pairs.toDF(*PAIR_KEYS, "shared_users", "jaccard"), top_n
    )
    if bitmaps is not None:
        neighbours = checkpoint(neighbours)
        # Wide users alone undercount a pair that also shares narrow users, so take the maximum.
        merged = (
            neighbours.unionByName(
                _find_wide_user_neighbours(bitmaps, course_sizes, neighbours, top_n)
            )
            .groupBy(*PAIR_KEYS)
            .agg(
                F.max("shared_users").alias("shared_users"),
                F.max("jaccard").alias("jaccard"),
            )
        )
        neighbours = _top_neighbours(merged, top_n)
    return neighbours.select(
        "course_id", "place", "other_course_id", "shared_users", "jaccard"
    )

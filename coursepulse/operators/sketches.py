"""Mergeable HyperLogLog sketches, a few kilobytes each, for approximate distinct user counts."""

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg, hll_sketch_estimate, hll_union

# 2^12 registers give a standard error of about 1.6%.
PRECISION_BITS = 12


def user_sketch() -> Column:
    """Return an aggregate expression that builds an HLL sketch of ``user_id``."""
    return hll_sketch_agg("user_id", PRECISION_BITS)


def estimate_users(sketch_col: str) -> Column:
    """Estimate the number of distinct users in a sketch.

    The estimate of an unmerged sketch depends on insertion order. A union with itself removes that
    dependency, so duplicates and row order cannot change the estimate.
    """
    return hll_sketch_estimate(hll_union(sketch_col, sketch_col))

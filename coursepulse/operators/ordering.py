"""Skew-resistant window functions for ordered groups that may be too large for one task.

A plain ``Window.partitionBy(key)`` sorts all rows for a key in one task, which stalls on hot keys
such as a guest account or a stuck player. These helpers split each group into blocks of adjacent
rows and sort the blocks in parallel. Only one or two rows per block are shuffled by the group key.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    desc_nulls_last,
    first,
    lag,
    lead,
    lit,
    shiftright,
    struct,
)

BLOCK_BITS = 14


def to_block_id(order_column: str) -> Column:
    """Bucket an integer sort column into a ``block`` ID, with 16,384 consecutive values per block."""
    return shiftright(order_column, BLOCK_BITS).alias("block")


@dataclass(frozen=True)
class BlockedOrdering:
    """A window partitioned by ``keys`` and sorted by ``order``, which must be unique per group.

    ``block`` names a column that is non-decreasing in that order, such as a timestamp truncated to
    the minute. It controls how the work is partitioned and does not affect the result.
    """

    keys: Sequence[str]
    order: Sequence[str]
    block: str = "block"

    def with_next(self, df: DataFrame, *columns: str) -> DataFrame:
        """Add ``next_<column>`` from the following row; null in a group's last row."""
        return self.with_neighbours(df, before=(), after=columns)

    def with_previous(self, df: DataFrame, *columns: str) -> DataFrame:
        """Add ``previous_<column>`` from the preceding row; null in a group's first row."""
        return self.with_neighbours(df, before=columns, after=())

    def with_neighbours(
        self, df: DataFrame, before: Sequence[str], after: Sequence[str]
    ) -> DataFrame:
        """Add lag values for the ``before`` columns and lead values for the ``after`` columns.

        Interior rows are resolved within their block. Only its first and last rows are reshuffled.
        """
        offset_exprs = {f"previous_{name}": lag(struct(name)) for name in before}
        offset_exprs |= {f"next_{name}": lead(struct(name)) for name in after}
        block_window = Window.partitionBy(*self.keys, self.block).orderBy(*self.order)
        group_window = Window.partitionBy(*self.keys).orderBy(*self.order)
        is_interior = lag(lit(True)).over(block_window) & lead(lit(True)).over(
            block_window
        )
        block_results = df.select(
            "*",
            is_interior.alias("_inside"),
            *(
                expr.over(block_window).alias(name)
                for name, expr in offset_exprs.items()
            ),
        )
        boundary_rows = block_results.filter("_inside IS NULL").withColumns(
            {
                name: coalesce(name, expr.over(group_window))
                for name, expr in offset_exprs.items()
            }
        )
        # Unwrap the structs used to distinguish a missing neighbour from one with a null value.
        value_exprs = (
            f"{name}.{source} AS {name}"
            for name, source in zip(offset_exprs, [*before, *after])
        )
        return (
            block_results.filter("_inside")
            .unionByName(boundary_rows)
            .selectExpr(*df.columns, *value_exprs)
        )

    def with_running(
        self,
        df: DataFrame,
        output_column: str,
        agg_func: Callable[[str], Column],
        value: Column,
        total: str | None = None,
    ) -> DataFrame:
        """Add ``output_column``: the group's running aggregate of ``value`` through the current row.

        ``agg_func`` must be able to merge its own partial results, like ``F.sum`` or ``F.max``.
        If set, ``total`` names an additional column holding the aggregate over the whole group.
        """
        rows_with_value = df.withColumn(output_column, value)
        group_window = Window.partitionBy(*self.keys).orderBy(self.block)
        preceding_blocks_window = group_window.rowsBetween(
            Window.unboundedPreceding, -1
        )
        all_blocks_window = group_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        # Prepend a carry row to each block, holding the aggregate of all preceding blocks.
        carry_rows = (
            rows_with_value.groupBy(*self.keys, self.block)
            .agg(agg_func(output_column).alias("_part"))
            .select(
                *self.keys,
                self.block,
                agg_func("_part").over(preceding_blocks_window).alias(output_column),
                agg_func("_part").over(all_blocks_window).alias("_total"),
                lit(True).alias("_carry"),
            )
        )
        running_window = (
            Window.partitionBy(*self.keys, self.block)
            .orderBy(desc_nulls_last("_carry"), *self.order)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        output_exprs = {output_column: agg_func(output_column).over(running_window)}
        if total:
            output_exprs[total] = first("_total").over(running_window)
        return (
            rows_with_value.unionByName(carry_rows, allowMissingColumns=True)
            .withColumns(output_exprs)
            .filter("_carry IS NULL")
            .drop("_carry", "_total")
        )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence, n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their row number in ``place``.

    Spark applies this limit in each task before the shuffle, so no task receives a whole large group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(f"place <= {n:d}")

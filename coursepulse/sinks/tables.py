"""Parquet tables that are written incrementally, one batch at a time.

Each batch is written to a directory named after its ID. A batch retried after a failure overwrites
its own directory, so writes are idempotent and their cost is proportional to the batch size.
"""

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import StructType

from coursepulse.sinks.warehouse import overwrite_writer
from coursepulse.storage import Folder

Transform = Callable[[DataFrame], DataFrame]
SortKeys = Sequence[Column | str]

MAX_FOLDERS = 16
# One day of ten-second batches. Batches are grouped as file systems limit entries per directory.
BATCHES_PER_GROUP = 8640
# Predicate pushdown skips whole pages of a sorted file, so small pages reduce unnecessary reads.
SORTED_PAGE_ROWS = 1024


class _BatchTable:
    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def _write(self, rows: DataFrame, name: str, sort_by: SortKeys = ()) -> None:
        rows = rows.select(*self.schema.names)
        writer = overwrite_writer(
            rows.sortWithinPartitions(*sort_by) if sort_by else rows
        )
        if sort_by:
            writer = writer.option("parquet.page.row.count.limit", SORTED_PAGE_ROWS)
        writer.parquet(self.folder.child(name))

    def _read(self, names: Iterable[str]) -> DataFrame:
        paths = [self.folder.child(name) for name in names]
        if not paths:
            null_cols = (
                lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            )
            return self.spark.range(0).select(*null_cols).limit(0)
        return self.spark.read.schema(self.schema).parquet(*paths)


class AppendTable(_BatchTable):
    """An append-only table, Hive-partitioned by ``batch_group`` and ``batch_id`` for any reader."""

    _SEED = -1

    def seed(self, rows: DataFrame) -> None:
        """Write the initial rows that precede the first batch, unless already seeded."""
        if not self.has_batch(self._SEED):
            self.append(rows.to(self.schema), self._SEED)

    def has_batch(self, batch_id: int) -> bool:
        return self.folder.has_table(self._name(batch_id))

    def append(self, rows: DataFrame, batch_id: int) -> None:
        self._write(rows, self._name(batch_id))

    def next_batch_id(self) -> int:
        latest_group = self._highest(self.folder, "batch_group=")
        group_folder = Folder(
            self.spark, self.folder.child(f"batch_group={latest_group}")
        )
        return max(
            self._highest(group_folder, "batch_id=") + 1,
            latest_group * BATCHES_PER_GROUP,
        )

    def read_batches(self, batch_ids: Iterable[int]) -> DataFrame:
        return self._read(map(self._name, filter(self.has_batch, batch_ids)))

    def read(self) -> DataFrame:
        return self._read([""] if self.folder.has("") else []).select(
            *self.schema.names
        )

    @staticmethod
    def _name(batch_id: int) -> str:
        return f"batch_group={batch_id // BATCHES_PER_GROUP}/batch_id={batch_id}"

    @staticmethod
    def _highest(folder: Folder, prefix: str) -> int:
        names = (name for name in folder.names() if name.startswith(prefix))
        return max((int(name.removeprefix(prefix)) for name in names), default=-1)


class _BatchRange(NamedTuple):
    """An inclusive range of batch IDs whose changes are stored in one directory."""

    first: int
    last: int

    @property
    def name(self) -> str:
        return f"batches_{self.first}_{self.last}"


def _list_batch_ranges(folder: Folder) -> list[_BatchRange]:
    matches = (
        re.fullmatch(r"batches_(-?\d+)_(-?\d+)", name) for name in folder.names()
    )
    return [_BatchRange(int(match[1]), int(match[2])) for match in matches if match]


def _active_batch_ranges(
    folder: Folder, before: int | None = None
) -> list[_BatchRange]:
    """Return the committed batch ranges not superseded by compaction, oldest first."""
    active_ranges: list[_BatchRange] = []
    for batch_range in sorted(
        _list_batch_ranges(folder), key=lambda r: (r.first, -r.last)
    ):
        is_superseded = (
            bool(active_ranges) and batch_range.last <= active_ranges[-1].last
        )
        is_before_cutoff = before is None or batch_range.last < before
        if (
            is_before_cutoff
            and not is_superseded
            and folder.has_table(batch_range.name)
        ):
            active_ranges.append(batch_range)
    return active_ranges


def find_superseded_folders(
    spark: SparkSession, path: str, depth: int = 3
) -> Iterator[str]:
    """Yield the directories superseded by compaction in every ``MergeTable`` under ``path``.

    Tables are found up to ``depth`` levels down. A job only deletes directories that it wrote
    itself, so each restart leaves a few orphaned.
    """
    folder = Folder(spark, path)
    active_ranges = _active_batch_ranges(folder)
    for candidate in sorted(set(_list_batch_ranges(folder)).difference(active_ranges)):
        if any(
            r.first <= candidate.first and candidate.last <= r.last
            for r in active_ranges
        ):
            yield folder.child(candidate.name)
    if depth and not active_ranges:
        for name in filter(str.isidentifier, folder.subfolders()):
            yield from find_superseded_folders(spark, folder.child(name), depth - 1)


class MergeTable(_BatchTable):
    """A merge-on-read table whose per-batch changes are combined by ``merge`` into one row per key.

    ``merge`` must preserve the schema and accept its own output as input, and each batch must
    already be merged when written. ``merge`` runs on read and during compaction, which triggers at
    ``MAX_FOLDERS`` directories. Files are sorted by ``sort_by`` to enable data skipping.
    """

    _SEED = -1

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        merge: Transform,
        sort_by: SortKeys = (),
    ):
        super().__init__(spark, path, schema)
        self._merge = merge
        self._sort_by = sort_by
        self._made: set[_BatchRange] = set()

    def seed(self, rows: DataFrame) -> None:
        """Write the initial rows that precede the first batch, unless any batch already exists."""
        if not self.has_batches():
            self.write(rows, self._SEED)

    def has_batches(self, before: int | None = None) -> bool:
        return bool(self._current(before))

    def write(self, changes: DataFrame, batch_id: int) -> None:
        self._compact(self._current(before=batch_id))
        self._write_batches(changes, _BatchRange(batch_id, batch_id))

    def next_batch_id(self) -> int:
        return max((r.last for r in self._current()), default=-1) + 1

    def changes(self, since: int, before: int | None = None) -> DataFrame:
        """Read unmerged changes from batch ``since`` on; compacted ranges may add earlier ones."""
        return self._read(r.name for r in self._current(before) if r.last >= since)

    def read(
        self, before: int | None = None, select: Transform | None = None
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot prior to batch ``before``.

        ``select`` filters to the relevant keys before the merge, to avoid shuffling the rest.
        """
        active_ranges = self._current(before)
        rows = self._read(r.name for r in active_ranges)
        if select and active_ranges:
            rows = select(rows)
        return (
            self._merge(rows).select(*self.schema.names)
            if len(active_ranges) > 1
            else rows
        )

    def _current(self, before: int | None = None) -> list[_BatchRange]:
        return _active_batch_ranges(self.folder, before)

    def _write_batches(self, rows: DataFrame, batch_range: _BatchRange) -> None:
        self._write(rows, batch_range.name, self._sort_by)
        self._made.add(batch_range)

    def _compact(self, active_ranges: list[_BatchRange]) -> None:
        """Compact the newest ranges, skipping old ones that span more batches than all later ones.

        Each rewrite at least doubles the span of a row's range, which bounds write amplification.
        Directories written by this instance are deleted one compaction after they were merged, to
        give in-flight reads time to finish.
        """
        if len(active_ranges) < MAX_FOLDERS:
            return
        for batch_range in self._made.difference(active_ranges):
            self.folder.remove(batch_range.name)
        self._made.intersection_update(active_ranges)
        latest_batch_id = active_ranges[-1].last
        for i, start_range in enumerate(active_ranges):
            if (
                start_range.last - start_range.first
                < latest_batch_id - start_range.last
            ):
                merged = self._merge(self._read(r.name for r in active_ranges[i:]))
                self._write_batches(
                    merged, _BatchRange(start_range.first, latest_batch_id)
                )
                return


class KeyedTable:
    """A table that supports upserts and deletes by key.

    Each key resolves to its row from the latest batch. If ``version`` names a column, the highest
    version takes precedence, so a replayed or out-of-order refresh cannot restore a stale value.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        version: str | None = None,
        sort_by: SortKeys = (),
    ):
        storage_schema = f"{schema}, batch_id bigint, deleted boolean"
        self._table = MergeTable(spark, path, storage_schema, self._latest, sort_by)
        self._keys = list(keys)
        self._columns = self._table.schema.names[:-2]
        self._values = [name for name in self._columns if name not in keys]
        self._order = [version, "batch_id"] if version else ["batch_id"]

    def seed(self, rows: DataFrame) -> None:
        """Write the initial rows that precede the first batch, unless any batch already exists."""
        self._table.seed(rows.selectExpr("*", "-1L AS batch_id", "false AS deleted"))

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Upsert ``rows``, which must be unique by key. All other keys are left unchanged."""
        self._write(rows.selectExpr("*", "false AS deleted"), batch_id)

    def revise(self, old_rows: DataFrame, new_rows: DataFrame, batch_id: int) -> None:
        """Replace ``old_rows`` with ``new_rows``, writing only changed rows and tombstones."""
        if not self._table.has_batches(before=batch_id):
            self.upsert(new_rows, batch_id)
            return
        row_expr = f"struct({', '.join(self._values)})"
        changes = (
            new_rows.selectExpr(*self._keys, f"{row_expr} AS new")
            .unionByName(
                old_rows.selectExpr(*self._keys, f"{row_expr} AS old"),
                allowMissingColumns=True,
            )
            .groupBy(*self._keys)
            .agg(F.max("old").alias("old"), F.max("new").alias("new"))
            .filter("NOT old <=> new")
            .selectExpr(
                *self._keys, "coalesce(new, old) AS kept", "new IS NULL AS deleted"
            )
        )
        self._write(changes.select(*self._keys, "kept.*", "deleted"), batch_id)

    def next_batch_id(self) -> int:
        return self._table.next_batch_id()

    def written_in(self, batch_id: int) -> DataFrame:
        """Return the rows upserted by ``batch_id``, which must be the latest batch."""
        return (
            self._table.changes(since=batch_id)
            .filter("NOT deleted")
            .select(*self._columns)
        )

    def read(
        self, before: int | None = None, select: Transform | None = None
    ) -> DataFrame:
        """Read the table, excluding deleted rows. See ``MergeTable.read`` for the arguments."""
        return (
            self._table.read(before, select)
            .filter("NOT deleted")
            .select(*self._columns)
        )

    def _write(self, changes: DataFrame, batch_id: int) -> None:
        self._table.write(changes.selectExpr("*", f"{batch_id}L AS batch_id"), batch_id)

    def _latest(self, changes: DataFrame) -> DataFrame:
        latest = max_by(
            struct(*self._values, "batch_id", "deleted"), struct(*self._order)
        )
        return (
            changes.groupBy(*self._keys)
            .agg(latest.alias("kept"))
            .select(*self._keys, "kept.*")
        )

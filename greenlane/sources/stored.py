"""Crash-safe result tables on plain Parquet.

A table is a directory of numbered loads. Each load is a single Spark write to a new subdirectory,
and is committed only once its success marker exists. Data is never overwritten or deleted, so
readers always see a consistent snapshot, and writes are idempotent per load number.
Concurrent writers are not supported.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import StructType

from greenlane.sources.files import Folder, with_success_marker
from greenlane.sources.schemas import TEXT, extend_schema, empty_dataframe

# Compaction threshold for tables that receive one load per micro-batch.
MAX_LOADS = 32

LOAD_COLUMN = "load"
_LOAD_FOLDER_PATTERN = re.compile(
    rf"{LOAD_COLUMN}=(?P<number>\d+)-(?P<extent>whole|part)-\w+"
)

# A partition value, or its string representation.
Block = int | str


class Load(NamedTuple):
    """A committed write. If ``whole`` is set, it is a full snapshot superseding earlier loads."""

    number: int
    whole: bool
    folder: Folder


class StoredTable:
    """A table that supports appends and full replacement.

    The table is compacted when an append leaves it with more than ``max_loads`` active loads.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
        max_loads: int | None = None,
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = schema
        self.partition_by = partition_by
        self.max_loads = max_loads
        self._known: dict[int, Load] = {}

    def read(self, before: int | None = None) -> DataFrame:
        """Read the table, optionally as it was prior to load ``before``. Empty without loads."""
        return self._scan(load.folder for load in self._live_loads(before)).drop(
            LOAD_COLUMN
        )

    def append(self, df: DataFrame, number: int | None = None) -> None:
        """Append ``df`` as load ``number``, which defaults to the next load number."""
        self._write(df, number, whole=False)
        if (
            self.max_loads
            and len(self._live_loads(max(self._known) + 1)) > self.max_loads
        ):
            self.compact()

    def replace(self, df: DataFrame, number: int | None = None) -> None:
        """Replace the table's contents with ``df``."""
        self._write(df, number, whole=True)

    def compact(self) -> None:
        """Rewrite the table as a single rebalanced load, reusing the latest load number."""
        loads = self._live_loads()
        if len(loads) > 1:
            df = self.read().hint("rebalance", *self.partition_by)
            self._write_folder(df, loads[-1].number, whole=True)

    def next_number(self) -> int:
        """Return the number that follows the latest committed load."""
        return max(self._loads(), default=-1) + 1

    def has_load(self, number: int) -> bool:
        """Return whether load ``number`` has been committed."""
        return number in self._loads(number)

    def unused_folders(self) -> list[str]:
        """List superseded and uncommitted load paths for a retention job to delete between runs."""
        active = {load.folder.path for load in self._live_loads()}
        names = filter(_LOAD_FOLDER_PATTERN.fullmatch, self.folder.names())
        return [
            path
            for name in names
            if (path := f"{self.folder.path}/{name}") not in active
        ]

    def _loads(self, next_load: int | None = None) -> dict[int, Load]:
        """Return the committed loads in order.

        Streaming callers pass ``next_load``. If the preceding load is cached, so are all the loads
        they need, and the directory listing is skipped.
        """
        if next_load is None or next_load - 1 not in self._known:
            committed_paths = {load.folder.path for load in self._known.values()}
            self._known = {}
            for match in filter(
                None, map(_LOAD_FOLDER_PATTERN.fullmatch, self.folder.names())
            ):
                number = int(match["number"])
                folder = self.folder / match[0]
                if folder.path in committed_paths or folder.is_complete():
                    # A compacted load sorts after the load with the same number and replaces it.
                    self._known[number] = Load(
                        number, match["extent"] == "whole", folder
                    )
        return self._known

    def _live_loads(self, before: int | None = None) -> list[Load]:
        loads = [
            load
            for n, load in self._loads(before).items()
            if before is None or n < before
        ]
        return loads[
            max((i for i, load in enumerate(loads) if load.whole), default=0) :
        ]

    def _scan(self, folders: Iterable[Folder]) -> DataFrame:
        """Read load directories, including ``LOAD_COLUMN``, whose values sort in load order."""
        schema = extend_schema(self.schema, **{LOAD_COLUMN: TEXT})
        paths = [folder.path for folder in folders]
        if not paths:
            return empty_dataframe(self.spark, schema)
        df = (
            self.spark.read.schema(schema)
            .option("basePath", self.folder.path)
            .parquet(*paths)
        )
        return df.select(*schema.names)

    def _write(
        self,
        df: DataFrame,
        number: int | None,
        whole: bool,
        subfolders: Iterable[str] = (),
    ) -> None:
        if number is None:
            number = self.next_number()
        if not self.has_load(number):
            self._write_folder(df, number, whole, subfolders)

    def _write_folder(
        self, df: DataFrame, number: int, whole: bool, subfolders: Iterable[str] = ()
    ) -> None:
        extent = "whole" if whole else "part"
        target = (
            self.folder
            / f"{LOAD_COLUMN}={number:016d}-{extent}-{uuid.uuid4().hex[:12]}"
        )
        for name in subfolders:
            (target / name).create()
        writer = with_success_marker(df.select(*self.schema.names).write)
        writer.mode("append").partitionBy(*self.partition_by).parquet(target.path)
        self._known[number] = Load(number, whole, target)

    def _latest(self, versions: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Deduplicate by ``keys``, keeping the row from the latest load."""
        values = struct(*(name for name in self.schema.names if name not in keys))
        latest = versions.groupBy(*keys).agg(
            max_by(values, LOAD_COLUMN).alias("_values")
        )
        return latest.select(*keys, "_values.*").select(*self.schema.names)


class KeyedTable(StoredTable):
    """A merge-on-read table with one row per key, where each load is an upsert.

    A load contains only the changed rows. The table is compacted once it exceeds ``max_loads``
    loads, which bounds the number of versions per key that a read has to merge.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        max_loads: int = MAX_LOADS,
    ) -> None:
        super().__init__(spark, path, schema, max_loads=max_loads)
        self.keys = list(keys)

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest row for each key, applying filters before deduplication.

        Args:
            before: Exclusive upper bound on the load numbers to read.
            matching: Key values to filter on, given as a subset of the key columns.
        """
        loads = self._live_loads(before)
        versions = self._scan(load.folder for load in loads)
        if matching is not None:
            versions = versions.join(matching.distinct(), matching.columns, "left_semi")
        if len(loads) > 1:
            return self._latest(versions, self.keys)
        return versions.select(*self.schema.names)

    def written(self, since: int = 0) -> DataFrame:
        """Read the active loads from ``since`` onward, including superseded row versions."""
        loads = (load for load in self._live_loads() if load.number >= since)
        return self._scan(load.folder for load in loads).drop(LOAD_COLUMN)

    def make_room(self) -> None:
        """Compact early if at ``max_loads``, so that the next load can be read on its own."""
        if len(self._live_loads()) >= self.max_loads:
            self.compact()

    def upsert(self, df: DataFrame, number: int | None = None) -> None:
        """Upsert ``df``, which must have at most one row per key."""
        self.append(df, number)


class BlockPartitionedTable(StoredTable):
    """Stream history, partitioned into blocks by an integer or date ``column``.

    A micro-batch reads only the blocks it affects, so a late row triggers a scan of its own block
    only. Writing to a block that already spans ``max_parts`` loads compacts it into the new load.
    If ``keys`` are given, they must determine the block, and rows are upserted as in ``KeyedTable``.
    """

    _MERGED = "_merged-"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str] = (),
        max_parts: int = 8,
        column: str = "block",
    ) -> None:
        super().__init__(spark, path, schema, [column])
        self.keys = keys
        self.max_parts = max_parts
        self._added = f"{column}="
        self._contents: dict[str, set[str]] = {}

    @staticmethod
    def blocks_of(df: DataFrame, block_col: Column | str = "block") -> list[Block]:
        """Collect the distinct blocks to the driver. The caller must keep their range bounded."""
        return sorted(value for (value,) in df.select(block_col).distinct().collect())

    def read(
        self, before: int | None = None, blocks: Iterable[Block] | None = None
    ) -> DataFrame:
        """Read ``blocks`` (all by default), optionally as they were prior to load ``before``."""
        loads = self._live_loads(before)
        if blocks is None:
            names = (
                name.partition(self._added)
                for load in loads
                for name in self._names(load)
            )
            blocks = {block for _, is_block, block in names if is_block}
        df = self._scan(part for block in blocks for part in self._parts(loads, block))
        return self._latest(df, self.keys) if self.keys else df.drop(LOAD_COLUMN)

    def extend(self, df: DataFrame, number: int, blocks: Iterable[Block]) -> None:
        """Write ``df`` as load ``number``. Every row must belong to one of ``blocks``."""
        loads = self._live_loads(number)
        to_merge = [
            block
            for block in blocks
            if len(self._parts(loads, block)) >= self.max_parts
        ]
        if to_merge:
            existing = self.read(number, to_merge)
            cols = self.schema.names
            combined = existing.withColumn(LOAD_COLUMN, lit(0)).union(
                df.select(*cols, lit(1))
            )
            df = self._latest(combined, self.keys) if self.keys else combined
        merge_markers = [f"{self._MERGED}{block}" for block in to_merge]
        rebalanced = df.hint("rebalance", *self.partition_by)
        self._write(rebalanced, number, whole=False, subfolders=merge_markers)

    def read_back(self, df: DataFrame, number: int) -> DataFrame:
        """Read back ``df``, just written as load ``number``, to avoid recomputing it.

        If that load also compacted older rows, the new ones cannot be isolated, so ``df`` is
        returned unchanged.
        """
        load = self._loads(number + 1)[number]
        if any(name.startswith(self._MERGED) for name in self._names(load)):
            return df
        return self._scan([load.folder]).drop(LOAD_COLUMN)

    def _names(self, load: Load) -> set[str]:
        if load.folder.path not in self._contents:
            self._contents[load.folder.path] = set(load.folder.names())
        return self._contents[load.folder.path]

    def _parts(self, loads: Sequence[Load], block: int) -> list[Folder]:
        """Return the block's partition directories, back to the load that last compacted it."""
        parts = []
        for load in reversed(loads):
            if f"{self._added}{block}" in self._names(load):
                parts.append(load.folder / f"{self._added}{block}")
            if f"{self._MERGED}{block}" in self._names(load):
                break
        return parts


class DatePartitionedTable(StoredTable):
    """A date-partitioned table where each load replaces only the partitions it contains."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, column: str
    ) -> None:
        super().__init__(spark, path, schema, [column])
        self._prefix = f"{column}="

    def read(self, before: int | None = None) -> DataFrame:
        """Read each date partition from the latest load that contains it."""
        return self._scan(self._date_folders(self._live_loads(before)).values()).drop(
            LOAD_COLUMN
        )

    def dates(self, since: int = 0) -> set[date]:
        """Return the dates written from load ``since`` onward, including empty partitions."""
        return set(
            self._date_folders(
                load for load in self._live_loads() if load.number >= since
            )
        )

    def replace_dates(self, df: DataFrame, dates: Iterable[date]) -> None:
        """Replace the partitions for ``dates`` with ``df``. Dates with no rows become empty."""
        self._write(
            df, None, whole=False, subfolders=[f"{self._prefix}{day}" for day in dates]
        )

    def _date_folders(self, loads: Iterable[Load]) -> dict[date, Folder]:
        return {
            date.fromisoformat(name.removeprefix(self._prefix)): load.folder / name
            for load in loads
            for name in load.folder.names()
            if name.startswith(self._prefix)
        }

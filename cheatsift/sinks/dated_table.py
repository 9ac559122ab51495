"""A Parquet table partitioned by the date column ``d``, with exactly-once loads.

Each load writes to its own folder, then commits a small manifest listing the folders for each date
and the committed load IDs. A load that fails before the commit is invisible to readers, and files
are never modified or deleted. Only one writer may run at a time.

Keyed tables are merge-on-read: a load writes only the changed rows, and readers take the latest row
per key. Once a date partition has too many folders, the small recent ones are compacted.
"""

import uuid
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cheatsift.runtime import fits_broadcast, create_local_df, union_all
from cheatsift.sources.files import Folder

MAX_FOLDERS_PER_DATE = 8

# Metadata columns: the row's write folder (sorts in commit order) and its tombstone flag.
_WRITE, _REMOVED = "write", "_removed"

FoldersByDate = dict[str, list[str]]


def collect_distinct_dates(rows: DataFrame) -> list[str]:
    """Collect the distinct dates in ``d``. The log timestamp format caps them at about 10,000."""
    return sorted(row.d for row in rows.select("d").distinct().collect())


@dataclass(frozen=True)
class _Manifest:
    """Table snapshot after ``version`` commits. ``loads`` holds inclusive ranges of load IDs."""

    version: int = 0
    schema: str | None = None
    folders: FoldersByDate = field(default_factory=dict)
    loads: list[list[int]] = field(default_factory=list)
    key: list[str] = field(default_factory=list)

    @property
    def next_name(self) -> str:
        return f"{self.version + 1:010d}"

    def loads_with(self, load_id: int | None) -> list[list[int]]:
        if load_id is None:
            return self.loads
        if self.loads and self.loads[-1][1] == load_id - 1:
            return [*self.loads[:-1], [self.loads[-1][0], load_id]]
        return [*self.loads, [load_id, load_id]]


class DatePartitionedTable:
    """A table at ``path``, empty until the first load. Only a new table needs a ``schema``.

    ``key`` identifies a row within its date partition. Files are sorted by ``order`` to enable data
    skipping for filters on those columns. A write is skipped if its ``load_id`` is already
    committed. Idempotent writes need no load ID.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        key: Sequence[str] = (),
        order: Sequence[str] = (),
    ) -> None:
        self._spark = spark
        self._data = f"{path}/data"
        self._order = order
        self._manifests = Folder(spark, f"{path}/manifests")
        self._known = _Manifest()
        self._schema = schema or self._latest().schema
        if self._schema is None:
            raise FileNotFoundError(f"There is no table at {path}")
        self._columns = StructType.fromDDL(self._schema)
        self._key = list(key) if schema else self._latest().key

    def has_load(self, load_id: int | None) -> bool:
        """Return whether ``load_id`` is already committed."""
        load_ranges = [] if load_id is None else self._latest().loads
        return any(first <= load_id <= last for first, last in load_ranges)

    def dates(self) -> list[str]:
        """Return the table's partition dates in sorted order."""
        return sorted(self._latest().folders)

    def read(
        self, dates: Collection[str] | None = None, where: Column | None = None
    ) -> DataFrame:
        """Read the current snapshot of some or all dates. Later loads do not change the result.

        ``where`` is applied in the scan. In a keyed table, it may only reference key columns.
        """
        folders = self._folders_of(dates)
        raw_df = self._scan(folders)
        return self._current(raw_df if where is None else raw_df.where(where), folders)

    def lookup(self, keys_df: DataFrame, dates: Collection[str]) -> DataFrame:
        """Return the current rows of ``dates`` matching ``keys_df``, a materialized set of keys.

        If ``keys_df`` is small enough to broadcast, unmatched rows are scanned but never shuffled.
        """
        folders = self._folders_of(dates)
        if folders and fits_broadcast(keys_df):
            keys_df = F.broadcast(keys_df)
        return self._current(
            self._scan(folders).join(keys_df, keys_df.columns, "left_semi"), folders
        )

    def append(
        self, load_id: int | None, rows: DataFrame, rebalance: bool = True
    ) -> None:
        """Append ``rows``. Input already evenly range-partitioned by date needs no ``rebalance``."""
        if not self.has_load(load_id):
            self._write(load_id, rows, in_place_of={}, rebalance=rebalance)
        self._merge_crowded_dates()

    def upsert(
        self, load_id: int | None, rows: DataFrame, removed: DataFrame | None = None
    ) -> None:
        """Upsert ``rows`` by key and delete the keys in ``removed``. The two must not overlap."""
        if removed is not None:
            tombstones = removed.select("d", *self._key, F.lit(True).alias(_REMOVED))
            rows = union_all([rows.select(self._columns.names), tombstones])
        self.append(load_id, rows)

    def replace(
        self, load_id: int | None, rows: DataFrame, dates: Collection[str]
    ) -> None:
        """Overwrite the partitions for ``dates`` with ``rows``."""
        if not self.has_load(load_id):
            self._write(load_id, rows, in_place_of=self._folders_of(dates))

    def superseded_folders(self) -> list[str]:
        """List unreferenced folders, which can be deleted while no reader or writer is active."""
        referenced = {
            folder for folders in self._latest().folders.values() for folder in folders
        }
        existing = Folder(self._spark, self._data).names(f"{_WRITE}=*/d=*")
        return [
            f"{self._data}/{folder}" for folder in existing if folder not in referenced
        ]

    def _folders_of(self, dates: Collection[str] | None) -> FoldersByDate:
        folders = self._latest().folders
        return (
            folders
            if dates is None
            else {date: folders[date] for date in dates if date in folders}
        )

    def _scan(self, folders: FoldersByDate) -> DataFrame:
        schema = f"{self._schema}, {_REMOVED} boolean, {_WRITE} string"
        if not folders:
            return create_local_df(self._spark, [], schema)
        paths = [
            f"{self._data}/{folder}"
            for date_folders in folders.values()
            for folder in date_folders
        ]
        return (
            self._spark.read.schema(schema)
            .option("basePath", self._data)
            .parquet(*paths)
        )

    def _latest_per_key(self, df: DataFrame) -> DataFrame:
        if not self._key:
            return df
        row_num = F.row_number().over(
            Window.partitionBy(*self._key, "d").orderBy(F.desc(_WRITE))
        )
        return df.withColumn("_age", row_num).where(F.col("_age") == 1)

    def _current(self, df: DataFrame, folders: FoldersByDate) -> DataFrame:
        if any(len(date_folders) > 1 for date_folders in folders.values()):
            df = self._latest_per_key(df)
        return df.where(F.col(_REMOVED).isNull()).select(self._columns.names)

    def _write(
        self,
        load_id: int | None,
        rows: DataFrame,
        in_place_of: FoldersByDate,
        rebalance: bool = True,
    ) -> None:
        manifest = self._latest()
        write_folder = f"{_WRITE}={manifest.next_name}-{uuid.uuid4().hex[:12]}"
        columns = [F.col(column.name).cast(column.dataType) for column in self._columns]
        typed_df = rows.select(*columns, *{_REMOVED}.intersection(rows.columns))
        # Rebalancing coalesces small date partitions into few files and splits large ones across tasks.
        balanced_df = typed_df.hint("rebalance", "d") if rebalance else typed_df
        sorted_df = balanced_df.sortWithinPartitions("d", *self._order)
        sorted_df.write.partitionBy("d").parquet(f"{self._data}/{write_folder}")

        retained = (
            folder
            for date, date_folders in manifest.folders.items()
            for folder in date_folders
            if folder not in in_place_of.get(date, ())
        )
        folders: FoldersByDate = {}
        for folder in [
            *retained,
            *Folder(self._spark, self._data).names(f"{write_folder}/d=*"),
        ]:
            folders.setdefault(folder.rpartition("=")[2], []).append(folder)
        load_ranges = manifest.loads_with(load_id)
        new_manifest = _Manifest(
            manifest.version + 1, self._schema, folders, load_ranges, self._key
        )
        self._manifests.create_json(f"{manifest.next_name}.json", asdict(new_manifest))
        self._known = new_manifest

    def _merge_crowded_dates(self) -> None:
        """Compact a date's newest folders, including an older one once newer ones have 2x its rows.

        This keeps a few late-arriving rows from triggering a rewrite of a large partition.
        """
        folders = self._latest().folders
        fragmented = {
            date: paths
            for date, paths in folders.items()
            if len(paths) > MAX_FOLDERS_PER_DATE
        }
        if not fragmented:
            return
        folder_name = F.concat_ws("", F.lit(f"{_WRITE}="), _WRITE, F.lit("/d="), "d")
        n_rows = dict(self._scan(fragmented).groupBy(folder_name).count().collect())
        to_compact = {}
        for date, paths in fragmented.items():
            while len(paths) > 2 and 2 * n_rows[paths[0]] > sum(
                n_rows[folder] for folder in paths[1:]
            ):
                paths = paths[1:]
            to_compact[date] = paths
        # A tombstone must be retained as long as an older folder may still contain its key.
        partially_compacted = [
            date for date in fragmented if to_compact[date] != fragmented[date]
        ]
        should_retain = F.col(_REMOVED).isNull() | F.col("d").isin(partially_compacted)
        self._write(
            None,
            self._latest_per_key(self._scan(to_compact)).where(should_retain),
            to_compact,
        )

    def _latest(self) -> _Manifest:
        """Return the latest manifest, listing the directory only if the cache is empty or stale."""
        if not self._known.version or self._manifests.has(
            f"{self._known.next_name}.json"
        ):
            if name := self._manifests.last_name("[0-9]*.json"):
                self._known = _Manifest(**self._manifests.read_json(name))
        return self._known

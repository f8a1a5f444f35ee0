"""A versioned Parquet table with atomic commits.

Spark's overwrite mode clears the target before writing, so a failed job loses the existing data,
and renaming a staging folder copies every byte on an object store. Instead, each load is written
to its own folder, and a small manifest file lists the folders that make up the table::

    <table>/data/load=<id>/[<partition>=<value>/]part-*.parquet
    <table>/versions/0000000007.json

Readers use the latest version. A table supports one writer at a time; a commit is rejected if
another writer has committed since the write began.
"""

import json
import time
from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import asdict, dataclass, field
from datetime import timedelta

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    StructType,
    TimestampNTZType,
)

from lodgemart.operators.rows import top_per_key
from lodgemart.sinks.folder import Folder, OwnedFolder
from lodgemart.sinks.layouts import PartitionLayout

# Partition values as strings, or None for the whole table.
Partitions = Collection[str] | None
# Identifies a write: a zero-based sequence number, a name, or None if it is not tracked.
Batch = int | str | None

# The folder name that Spark uses for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Keep Parquet pages small, because a lookup in a sorted file reads whole pages.
_ROWS_PER_SORTED_PAGE = 1024
# Metadata columns of a keyed table: the row's revision and its tombstone flag.
_REVISION, REMOVED = "_revision", "_removed"
# Spark can use hash aggregation for values of these types.
_FIXED_WIDTH = (BooleanType, DateType, NumericType, TimestampNTZType)


class WriteConflictError(RuntimeError):
    """The table changed while a load was being written, so the load may be stale."""


@dataclass(frozen=True)
class StagedLoad:
    """Data that is written but not yet committed, and the table version it is based on."""

    folder: OwnedFolder
    schema: StructType
    follows: int


@dataclass(frozen=True)
class _TableVersion:
    number: int = 0
    schema: dict = field(default_factory=dict)
    layout: str | None = None
    folders: list[str] = field(default_factory=list)
    next_batch: int = 0
    batch_names: list[str] = field(default_factory=list)
    keys: list[str] = field(default_factory=list)


@dataclass
class _WrittenFolder:
    """A folder written by this run, and the time it was first found to be unreferenced."""

    load: OwnedFolder
    replaced_at: float | None = None


# Keyed by table path, then by folder. Only these folders are eligible for expiration.
_WRITTEN_IN_THIS_RUN: dict[str, dict[str, _WrittenFolder]] = defaultdict(dict)


class Table:
    """A versioned table. Only writers need to specify ``layout`` and ``keys``.

    Each write commits its ``batch`` together with its data, which lets callers apply each batch
    exactly once (see ``has_batch``). Use ``revise`` to modify a keyed table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: PartitionLayout | None = None,
        keys: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.layout = layout
        self.keys = list(keys)
        self._data = f"{self.path}/data"
        self._versions = Folder(spark, f"{self.path}/versions")
        self._last_seen = _TableVersion()
        self._pinned = False

    @contextmanager
    def pinned(self) -> Iterator[None]:
        """Pin all checks and reads in the block to one snapshot, and reject conflicting writes."""
        self._current()
        was_pinned, self._pinned = self._pinned, True
        try:
            yield
        finally:
            self._pinned = was_pinned

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._current().number > 0

    def read(self, partitions: Partitions = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions. Later writes do not affect it."""
        version = self._current()
        if not version.number:
            raise FileNotFoundError(f"Nothing has been published at {self.path}")
        df = self._read(
            version,
            [name for name in version.folders if _is_in_partitions(name, partitions)],
        )
        return (
            df.filter(~F.col(REMOVED)).drop(_REVISION, REMOVED) if version.keys else df
        )

    def read_by_key(
        self, partitions: Partitions, key_filter: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Read the current rows in the given partitions of a keyed table, shuffling once by key.

        ``key_filter`` is applied before the shuffle and must depend only on the key columns.
        """
        version = self._current()
        folders = [
            name for name in version.folders if _is_in_partitions(name, partitions)
        ]
        df = _get_latest_revisions(
            key_filter(self._scan(version, folders)), version.keys
        )
        return df.filter(~F.col(REMOVED)).drop(_REVISION, REMOVED)

    def locations(self) -> list[str]:
        """Return the current version's data folders, for tools that read plain Parquet."""
        return [f"{self._data}/{folder}" for folder in self._current().folders]

    def unused_locations(self) -> list[str]:
        """Return unreferenced load folders, for a retention job to delete while no job writes."""
        referenced = {folder.partition("/")[0] for folder in self._current().folders}
        loads = Folder(self.spark, self._data).names()
        return [f"{self._data}/{load}" for load in loads if load not in referenced]

    def expire(self, grace_period: timedelta) -> None:
        """Delete folders written by this run that have been unreferenced for ``grace_period``.

        The period starts at the first call that finds them unreferenced, and lets readers finish.
        """
        referenced = set(self._current().folders)
        now = time.monotonic()
        written_folders = _WRITTEN_IN_THIS_RUN[self.path]
        for name in written_folders.keys() - referenced:
            if written_folders[name].replaced_at is None:
                written_folders[name].replaced_at = now
            if now - written_folders[name].replaced_at >= grace_period.total_seconds():
                load = written_folders.pop(name).load
                partition = name.partition("/")[2]
                if partition:
                    load.remove_part(partition)
                else:
                    load.remove()

    def partitions(self) -> set[str]:
        """Return the non-empty partitions of a partitioned table."""
        return set(map(partition_of, self._current().folders))

    def partitions_of(self, df: DataFrame) -> Partitions:
        """Collect the distinct partition values of ``df``. The layout bounds their number."""
        if self.layout is None:
            return None
        values = df.select(self.layout.value().cast("string")).distinct().collect()
        return {_NULL_PARTITION if value is None else value for (value,) in values}

    def sizes(self, partitions: Partitions = None) -> dict[str | None, int]:
        """Return each partition's size in bytes, keyed by its string value (None for null)."""
        sizes = Counter()
        for location in self.locations():
            if _is_in_partitions(location, partitions):
                name = partition_of(location)
                folder = Folder(self.spark, location)
                sizes[None if name == _NULL_PARTITION else name] += folder.size()
        return sizes

    def next_batch(self) -> int:
        """Return the next expected batch number."""
        return self._current().next_batch

    def batch_names(self) -> list[str]:
        """Return the named batches in commit order."""
        return list(self._current().batch_names)

    def has_batch(self, batch: Batch) -> bool:
        """Return whether a batch is committed. Raise ``ValueError`` on a gap in batch numbers."""
        if not isinstance(batch, int):
            return batch in self.batch_names()
        expected = self.next_batch()
        if batch > expected:
            raise ValueError(f"{self.path} needs batch {expected} before batch {batch}")
        return batch < expected

    def replace(self, df: DataFrame, batch: Batch = None) -> None:
        """Overwrite the whole table with ``df``."""
        self.commit(self.stage(df), batch)

    def replace_partitions(
        self, df: DataFrame, partitions: Partitions, batch: Batch = None
    ) -> None:
        """Overwrite the given partitions with ``df``, keeping the files of all other partitions."""
        self._commit(
            self.stage(df),
            batch,
            keeps=lambda folder: not _is_in_partitions(folder, partitions),
        )

    def append(self, df: DataFrame, batch: Batch = None, placed: bool = False) -> None:
        """Append ``df``. Set ``placed`` to skip the shuffle if it already follows the layout."""
        self._commit(self.stage(df, placed), batch, keeps=lambda folder: True)

    def revise(self, df: DataFrame, batch: Batch = None) -> None:
        """Upsert one row per key, or delete the key where the optional ``REMOVED`` column is true.

        Uses merge-on-read: rows are appended and readers take the latest revision of each key, so
        no existing file is rewritten.
        """
        with self.pinned():
            metadata_cols = {_REVISION: F.lit(self._current().number).cast("long")}
            metadata_cols[REMOVED] = (
                F.col(REMOVED) if REMOVED in df.columns else F.lit(False)
            )
            self.append(
                df.withColumns(metadata_cols).select(
                    *df.drop(REMOVED).columns, *metadata_cols
                ),
                batch,
            )

    def unite(self, locations: Collection[str]) -> None:
        """Compact the given ``locations`` into a single load without changing the table's rows."""
        with self.pinned():
            folders = {
                location.removeprefix(f"{self._data}/") for location in locations
            }
            load = self.stage(self._read(self._current(), sorted(folders)))
            self._commit(load, None, keeps=lambda folder: folder not in folders)

    def stage(self, df: DataFrame, placed: bool = False) -> StagedLoad:
        """Write ``df`` without committing it. Partial output is deleted if the write fails."""
        # The "x" prefix stops Spark from inferring a numeric type for an id that looks numeric.
        folder = OwnedFolder(self.spark, self._data, "load=x")
        load = StagedLoad(
            folder, df.schema.toNullable(), follows=self._current().number
        )
        try:
            _writer(df, self.layout, placed).mode("append").parquet(load.folder.path)
        except Exception:
            load.folder.remove()
            raise
        return load

    def commit(self, load: StagedLoad, batch: Batch = None) -> None:
        """Commit a staged load, overwriting the whole table."""
        self._commit(load, batch, keeps=lambda folder: False)

    def _read(self, version: _TableVersion, folders: list[str]) -> DataFrame:
        """Read the latest row per key, shuffling only the partitions that span multiple folders."""
        partition_by_folder = {
            name: partition_of(name) if version.layout else None for name in folders
        }
        load_counts = Counter(partition_by_folder.values())
        uncompacted_folders = [
            name for name in folders if load_counts[partition_by_folder[name]] > 1
        ]
        if not (version.keys and uncompacted_folders):
            return self._scan(version, folders)
        latest_df = _get_latest_revisions(
            self._scan(version, uncompacted_folders), version.keys
        )
        compacted_folders = [
            name for name in folders if load_counts[partition_by_folder[name]] == 1
        ]
        return (
            latest_df.unionByName(self._scan(version, compacted_folders))
            if compacted_folders
            else latest_df
        )

    def _scan(self, version: _TableVersion, folders: list[str]) -> DataFrame:
        schema = StructType.fromJson(version.schema)
        reader = self.spark.read.schema(schema).option("basePath", self._data)
        return reader.parquet(*(f"{self._data}/{name}" for name in folders)).to(schema)

    def _commit(
        self, load: StagedLoad, batch: Batch, keeps: Callable[[str], bool]
    ) -> None:
        current = self._latest()
        if current.number != load.follows or self.has_batch(batch):
            load.folder.remove()
            raise WriteConflictError(
                f"Another run has written to {self.path}; run this one again"
            )
        retained_folders = list(filter(keeps, current.folders))
        layout = self.layout.name if self.layout else None
        if retained_folders and (
            layout != current.layout or not _schemas_match(load.schema, current.schema)
        ):
            load.folder.remove()
            raise ValueError(
                f"{self.path} has other columns or another layout; replace it whole"
            )
        name = load.folder.name
        added_folders = (
            [f"{name}/{partition}" for partition in load.folder.names()]
            if layout
            else [name]
        )
        version = _TableVersion(
            number=current.number + 1,
            schema=load.schema.jsonValue(),
            layout=layout,
            folders=retained_folders + added_folders,
            next_batch=batch + 1 if isinstance(batch, int) else current.next_batch,
            batch_names=current.batch_names
            + ([batch] if isinstance(batch, str) else []),
            keys=self.keys,
        )
        self._versions.add_text(
            _version_filename(version.number), json.dumps(asdict(version))
        )
        self._last_seen = version
        _WRITTEN_IN_THIS_RUN[self.path].update(
            {folder: _WrittenFolder(load.folder) for folder in added_folders}
        )
        if not added_folders:
            load.folder.remove()

    def _current(self) -> _TableVersion:
        return self._last_seen if self._pinned else self._latest()

    def _latest(self) -> _TableVersion:
        """Return the latest version, relisting manifests only if another writer has committed."""
        cached_number = self._last_seen.number
        if not cached_number or self._versions.has(
            _version_filename(cached_number + 1)
        ):
            filenames = self._versions.names()
            if filenames:
                self._last_seen = _TableVersion(
                    **json.loads(self._versions.read_text(filenames[-1]))
                )
        return self._last_seen


def replace_together(dfs_by_table: Mapping[Table, DataFrame]) -> None:
    """Overwrite multiple tables, staging all of them before committing any."""
    loads = {}
    with ExitStack() as on_failure:
        for table, df in dfs_by_table.items():
            loads[table] = table.stage(df)
            on_failure.callback(loads[table].folder.remove)
        on_failure.pop_all()
    for table, load in loads.items():
        table.commit(load)


def partition_of(location: str) -> str:
    """Extract the partition value from a folder path of a partitioned table."""
    return location.rpartition("=")[2]


def _get_latest_revisions(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    value_cols = [name for name in df.columns if name not in (*keys, _REVISION)]
    if not all(
        isinstance(df.schema[name].dataType, _FIXED_WIDTH) for name in value_cols
    ):
        return top_per_key(df, keys, [_REVISION, *value_cols]).select(df.columns)
    # Keys are unique within a revision, so a per-column max_by finds the latest row without a sort.
    latest_values = (F.max_by(name, _REVISION).alias(name) for name in value_cols)
    return (
        df.groupBy(*keys)
        .agg(F.max(_REVISION).alias(_REVISION), *latest_values)
        .select(df.columns)
    )


def _writer(
    df: DataFrame, layout: PartitionLayout | None, placed: bool
) -> DataFrameWriter:
    if layout is None:
        return df.write
    # Rebalancing writes a small partition as one file and splits a large one across tasks.
    distribution_cols = {layout.name: layout.value(), "_writer": layout.writer()}
    df = df.withColumns(distribution_cols)
    balanced_df = (df if placed else df.hint("rebalance", *distribution_cols)).drop(
        "_writer"
    )
    if layout.order is None:
        return balanced_df.write.partitionBy(layout.name)
    writer = balanced_df.sortWithinPartitions(
        layout.name, layout.order
    ).write.partitionBy(layout.name)
    return writer.option("parquet.page.row.count.limit", _ROWS_PER_SORTED_PAGE)


def _version_filename(number: int) -> str:
    return f"{number:010d}.json"


def _is_in_partitions(folder: str, partitions: Partitions) -> bool:
    return partitions is None or partition_of(folder) in partitions


def _schemas_match(schema: StructType, stored_schema: dict) -> bool:
    return schema.simpleString() == StructType.fromJson(stored_schema).simpleString()

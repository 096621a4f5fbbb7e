"""Parquet tables with atomic day-level commits, for merges that must be crash-safe."""

import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, collect_set, concat, lit, spark_partition_id

from siltworks.operators.frames import empty_frame, union_all
from siltworks.operators.keyed import latest_per_key
from siltworks.sources.files import Location, CommitLog

_NULL_DAY_KEY = "none"

# A day with more writes than this is compacted into a single write.
_WRITES_PER_DAY = 16

# Delete callbacks for data directories written by this process, keyed by path. No other directory is ever deleted.
_WRITTEN_HERE: dict[str, Callable[[], None]] = {}


class Batch(NamedTuple):
    """Idempotency key for a write. A one-off batch needs only a name; a stream adds its batch number and ID."""

    name: str
    number: int = 0
    stream_id: str | None = None


class DayPartitionedTable:
    """A table logically partitioned by day, with a commit log that maps each day to its current directories.

    Each write creates new directories and then publishes a commit. A failure before the commit leaves
    the table unchanged, and the commit records the batch so that it is applied only once. A batch
    either overwrites days or appends to them; `fold` merges a day's appended rows on read.
    Directories are split by size: small days share one, while a large day spans several. Concurrent
    writers are not supported. Only days and partition IDs are collected to the driver.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        day: Column,
        fold: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ):
        self.spark = spark
        self.location = location.rstrip("/")
        self.schema = schema
        self.day = day
        self._fold = fold
        self._empty = empty_frame(spark, schema)
        self._markers = CommitLog(Location(spark, location) / "markers")

    def read(self, days: Iterable[date | None] | None = None) -> DataFrame:
        """Return the current rows, optionally limited to `days`. Days with a single write skip the merge."""
        manifest = _build_table_state(self._markers)["days"]
        if days is not None:
            manifest = {
                label: manifest[label]
                for label in map(_label, days)
                if label in manifest
            }
        single_write_df = self._stored(
            {label: writes for label, writes in manifest.items() if len(writes) == 1}
        )
        to_merge = {
            label: writes for label, writes in manifest.items() if len(writes) > 1
        }
        return (
            single_write_df.unionByName(self._fold(self._stored(to_merge)))
            if to_merge
            else single_write_df
        )

    def versions(self) -> dict[date | None, set[str]]:
        """Return the IDs of the writes that make up each stored day."""
        return {
            _day(label): set(writes)
            for label, writes in _build_table_state(self._markers)["days"].items()
        }

    def commits(self) -> int:
        """Return the number of commits."""
        return self._markers.last()

    def days_of(self, rows: DataFrame) -> set[date | None]:
        """Return the distinct days in `rows`."""
        return {day for (day,) in rows.select(self.day).distinct().collect()}

    def has_applied(self, batch: Batch) -> bool:
        """Return whether `batch` is already committed. Raise on a stream ID mismatch, as numbering is per stream."""
        last_number, stream_id = _build_table_state(self._markers)["batches"].get(
            batch.name, (-1, batch.stream_id)
        )
        if stream_id != batch.stream_id:
            raise ValueError(
                f"{self.location} belongs to a stream with another checkpoint; use that or a new output."
            )
        return last_number >= batch.number

    def replace_days(
        self,
        rows: DataFrame,
        days: Iterable[date | None] = (),
        batch: Batch | None = None,
    ) -> None:
        """Overwrite every day present in `rows`, and clear any other day listed in `days`."""
        base_version = self.commits()
        cleared_days = set(map(_label, days))
        retained = {
            label: writes
            for label, writes in _build_table_state(self._markers)["days"].items()
            if label not in cleared_days
        }
        self._publish(base_version, retained | self._write(rows), batch)

    def append(self, rows: DataFrame, batch: Batch | None = None) -> None:
        """Append `rows`, which must already be merged within the batch. An already committed `batch` is skipped.

        Only the new rows are written, unless a day exceeds the compaction threshold.
        """
        if batch and self.has_applied(batch):
            return
        base_version = self.commits()
        manifest = _build_table_state(self._markers)["days"]
        updates = {
            label: manifest.get(label, {}) | writes
            for label, writes in self._write(rows).items()
        }
        self._publish(base_version, manifest | updates, batch)
        self._rewrite(
            [
                day
                for day, writes in self.versions().items()
                if len(writes) > _WRITES_PER_DAY
            ]
        )

    def compact(self) -> list[str]:
        """Rewrite days so that active directories hold only current, merged rows, and delete unreferenced ones.

        Only directories written by this process are deleted; those from earlier runs are returned for
        the table's owner to clean up. All earlier reads must have finished.
        """
        state = _build_table_state(self._markers)
        manifest = state["days"]
        compacted_counts = _count_days_per_folder(
            {label: writes for label, writes in manifest.items() if len(writes) == 1}
        )
        dirty_folders = {
            folder
            for folder, day_count in state["folders"].items()
            if compacted_counts[folder] < day_count
        }
        self._rewrite(
            [
                _day(label)
                for label in manifest
                if dirty_folders
                & _count_days_per_folder({label: manifest[label]}).keys()
            ]
        )
        for folder in _WRITTEN_HERE.keys() & self.unused_folders():
            _WRITTEN_HERE.pop(folder)()
        return self.unused_folders()

    def unused_folders(self) -> list[str]:
        """Return the data directories not referenced by the latest commit."""
        data_dir = Location(self.spark, self.location) / "data"
        write_dirs = [data_dir / name for name in data_dir.names()]
        part_paths = {
            (write_dir / name).path
            for write_dir in write_dirs
            for name in write_dir.names()
            if name.startswith("_part=")
        }
        return sorted(
            part_paths.difference(
                self._paths(_build_table_state(self._markers)["days"])
            )
        )

    def records(self) -> DataFrame:
        """Return the raw contents of the data files, including superseded and unmerged rows."""
        return self.spark.read.schema(self.schema).parquet(
            f"{self.location}/data", recursiveFileLookup=True
        )

    def _rewrite(self, days: list[date | None]) -> None:
        if days:
            self.replace_days(self.read(days), days)

    def _paths(self, manifest: dict[str, dict]) -> list[str]:
        return [
            f"{self.location}/data/{folder}"
            for folder in sorted(_count_days_per_folder(manifest))
        ]

    def _stored(self, manifest: dict[str, dict]) -> DataFrame:
        if not manifest:
            return self._empty
        # A shared directory may also contain days that were not requested or have since been overwritten.
        stamps = ", ".join(
            f"'{write_id}/{label}'"
            for label, writes in manifest.items()
            for write_id in writes
        )
        stored_df = self.spark.read.schema(f"{self.schema}, _stamp string").parquet(
            *self._paths(manifest)
        )
        return stored_df.filter(f"_stamp IN ({stamps})").drop("_stamp")

    def _write(self, rows: DataFrame) -> dict[str, dict]:
        """Write `rows` to new directories and return the manifest entry for each day written."""
        write_id = uuid.uuid4().hex[:16]
        write_dir = Location(self.spark, self.location) / "data" / write_id
        delete = write_dir.create_removable()
        (
            rows.to(self._empty.schema)
            .withColumn(
                "_stamp",
                concat(
                    lit(f"{write_id}/"),
                    coalesce(self.day.cast("string"), lit(_NULL_DAY_KEY)),
                ),
            )
            .hint("rebalance", "_stamp")
            .withColumn("_part", spark_partition_id())
            .write.partitionBy("_part")
            .parquet(write_dir.path, mode="append")
        )
        written_df = self.spark.read.schema("_stamp string, _part int").parquet(
            write_dir.path
        )
        stamp_partitions = (
            written_df.groupBy("_stamp").agg(collect_set("_part")).collect()
        )
        for name in {
            f"_part={part}" for _, parts in stamp_partitions for part in parts
        }:
            _WRITTEN_HERE[(write_dir / name).path] = partial(delete, name)
        return {
            stamp.removeprefix(f"{write_id}/"): {write_id: parts}
            for stamp, parts in stamp_partitions
        }

    def _publish(
        self, base_version: int, manifest: dict[str, dict], batch: Batch | None
    ) -> None:
        state = _build_table_state(self._markers)
        batches = state["batches"] | (
            {batch.name: [batch.number, batch.stream_id]} if batch else {}
        )
        folders = {
            folder: state["folders"].get(folder, day_count)
            for folder, day_count in _count_days_per_folder(manifest).items()
        }
        self._markers[base_version + 1].publish_json(
            {"days": manifest, "folders": folders, "batches": batches}
        )


class KeyedTable:
    """A `DayPartitionedTable` with one row per key, where each batch appends only its inserts, updates and deletes."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        day: Column,
        keys: Sequence[str],
    ):
        def merge_changes(changes_df: DataFrame) -> DataFrame:
            latest_df = latest_per_key(
                changes_df.withColumn("_day", day),
                ["_day", *keys],
                ["_commit", "_present"],
            )
            return latest_df.filter("_present").drop("_day")

        self.changes = DayPartitionedTable(
            spark,
            location,
            f"{schema}, _commit bigint, _present boolean",
            day,
            merge_changes,
        )

    def read(self, days: Iterable[date | None] | None = None) -> DataFrame:
        """Return the current rows, optionally limited to `days`."""
        return self.changes.read(days).filter("_present").drop("_commit", "_present")

    def upsert(
        self,
        rows: DataFrame,
        batch: Batch | None = None,
        removed: DataFrame | None = None,
    ) -> None:
        """Delete the rows in `removed`, then upsert `rows` by day and key.

        A row that moves to another day must appear in `removed` with its previous day; only the key
        and day columns are required there. Existing rows are not looked up.
        """
        dfs_by_presence = (
            {True: rows} if removed is None else {True: rows, False: removed}
        )
        changes_df = union_all(
            df.withColumn("_present", lit(present))
            for present, df in dfs_by_presence.items()
        )
        self.changes.append(
            changes_df.withColumn("_commit", lit(self.changes.commits())), batch
        )


def _build_table_state(commit_log: CommitLog) -> dict:
    """Return the table state: partition IDs by day and write, day counts by directory, and last batch numbers."""
    return commit_log.latest() or {"days": {}, "folders": {}, "batches": {}}


def _count_days_per_folder(manifest: dict[str, dict]) -> Counter:
    return Counter(
        f"{write_id}/_part={part}"
        for writes in manifest.values()
        for write_id, parts in writes.items()
        for part in parts
    )


def _label(day: date | None) -> str:
    return _NULL_DAY_KEY if day is None else day.isoformat()


def _day(label: str) -> date | None:
    return None if label == _NULL_DAY_KEY else date.fromisoformat(label)

"""Versioned Parquet tables with atomic commits.

Each write creates a table version (an ``edition``) in a new numbered subfolder and commits it with a marker file.
Nothing is overwritten or deleted, so a failed write leaves the table unchanged and concurrent readers are unaffected.
Each table supports only one writer at a time.
"""

import json
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import lru_cache, partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimtally.operators.latest import (
    latest_per_key,
    latest_with_counts,
    compute_upsert_diff,
    to_change_feed,
)
from claimtally.sources.folders import COMPRESSION, Folder

_COMMIT_MARKER = "_PUBLISHED"
_BATCH = "batch"
_OPEN_COST_KEY = "spark.sql.files.openCostInBytes"

Step = Callable[[DataFrame], DataFrame]


@contextmanager
def files_apart(spark: SparkSession) -> Iterator[None]:
    """Limit each read task to one file. Spark would otherwise bin-pack files by size, mixing non-adjacent ranges."""
    original_open_cost = spark.conf.get(_OPEN_COST_KEY)
    spark.conf.set(_OPEN_COST_KEY, spark.conf.get("spark.sql.files.maxPartitionBytes"))
    try:
        yield
    finally:
        spark.conf.set(_OPEN_COST_KEY, original_open_cost)


@dataclass(frozen=True)
class TableVersion:
    """A single committed write."""

    number: int
    label: str
    folder: Folder

    def note(self) -> str:
        """Return the metadata stored in this version's commit marker."""
        return _read_commit_marker(self.folder)


@lru_cache
def _read_commit_marker(edition: Folder) -> str:
    # Safe to cache: version folder names are unique and commit markers are immutable.
    return edition.read_text(_COMMIT_MARKER)


class VersionedFolder:
    """A folder with one subfolder per table version."""

    def __init__(self, folder: Folder):
        self.folder = folder

    def editions(self) -> list[TableVersion]:
        """List the committed table versions, oldest first."""
        committed = (
            (child, child.name.split("-"))
            for child in self.folder.children_with(_COMMIT_MARKER)
        )
        return [
            TableVersion(int(number), label, child)
            for child, (number, label, _attempt) in committed
        ]

    def exists(self) -> bool:
        return bool(self.editions())

    def newest(self) -> TableVersion:
        return self._require(self.editions())[-1]

    def superseded(self) -> list[Folder]:
        """List the folders needed only by readers of older table versions. Cleanup is left to the operator."""
        return [version.folder for version in self.editions()[:-1]]

    @contextmanager
    def publishing(self, label: str, metadata: str = "") -> Iterator[TableVersion]:
        """Yield a new table version to write to, and commit it if the context exits without an error."""
        version = self._next(label)
        yield version
        version.folder.write_text(_COMMIT_MARKER, metadata)

    def publish_note(self, label: str, metadata: str = "") -> None:
        """Commit a metadata-only table version."""
        self._next(label).folder.write_text(_COMMIT_MARKER, metadata)

    def _next(self, label: str) -> TableVersion:
        number = max((version.number for version in self.editions()), default=0) + 1
        return TableVersion(
            number, label, self.folder / f"{number:010d}-{label}-{uuid4().hex[:8]}"
        )

    def _require(self, table_versions: list[TableVersion]) -> list[TableVersion]:
        if not table_versions:
            raise FileNotFoundError(f"nothing has been written to {self.folder.path}")
        return table_versions


class _Table(VersionedFolder):
    """A versioned table, range-partitioned by ``cluster_by`` so that lookups can skip most files."""

    def __init__(self, folder: Folder, cluster_by: Sequence[str] = ()):
        super().__init__(folder)
        self._cluster_by = list(cluster_by)

    def last_batch(self) -> int | None:
        """Return the highest committed batch ID, if any."""
        labels = (version.label for version in self.editions())
        return max(
            (
                int(label.removeprefix(_BATCH))
                for label in labels
                if label.startswith(_BATCH)
            ),
            default=None,
        )

    def _write(
        self,
        df: DataFrame,
        label: str,
        transform: Step = lambda df: df,
        ranges: Sequence[str] = (),
    ) -> TableVersion:
        if self._cluster_by != list(ranges[: len(self._cluster_by)]):
            df = df.repartitionByRange(*self._cluster_by, *self._tie_break())
            df = df.sortWithinPartitions(*self._cluster_by)
        df = transform(df)
        with self.publishing(
            label, json.dumps(df.schema.jsonValue() | {"ranges": self._cluster_by})
        ) as version:
            df.write.parquet(version.folder.path, compression=COMPRESSION)
        return version

    def _tie_break(self) -> list[Column | str]:
        """Return extra range-partitioning columns that let a skewed clustering value span multiple partitions.

        Rows without a key may be identical in every column, so use the partition ID, which is stable across task
        retries.
        """
        return [F.spark_partition_id()]

    def _write_once(
        self, df: DataFrame, batch_id: int | None, ranges: Sequence[str] = ()
    ) -> DataFrame:
        write = partial(self._write, df, ranges=ranges)
        if batch_id is None:
            return self._scan([write("rows")])
        label = f"{_BATCH}{batch_id}"
        return self._scan(
            [version for version in self.editions() if version.label == label]
            or [write(label)]
        )

    def _scan(self, table_versions: list[TableVersion]) -> DataFrame:
        schema = StructType.fromJson(
            json.loads(self._require(table_versions)[-1].note())
        )
        return self.folder.spark.read.schema(schema).parquet(
            *(version.folder.path for version in table_versions)
        )


class ReplacedTable(_Table):
    """A table whose contents are fully replaced by each write."""

    def replace(
        self, df: DataFrame, batch_id: int | None = None, ranges: Sequence[str] = ()
    ) -> DataFrame:
        """Replace the table contents with ``df`` and return the stored rows. Writes are idempotent per ``batch_id``.

        ``ranges`` lists the columns by which ``df`` is already range-partitioned and sorted, to avoid another shuffle.
        """
        return self._write_once(df, batch_id, ranges)

    def read(self) -> DataFrame:
        return self._scan([self.newest()])

    def ranges(self) -> list[str]:
        """Return the columns by which :meth:`read` is range-partitioned and sorted under :func:`files_apart`."""
        return _ranges(self.newest())

    def location(self) -> Folder:
        """Return the Parquet folder that contains only the current rows."""
        return self.newest().folder


class AppendOnlyTable(_Table):
    """A table that supports only appends."""

    def append(self, df: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Append ``df`` and return its rows as stored. Writes are idempotent per ``batch_id``."""
        return self._write_once(df, batch_id)

    def read(self) -> DataFrame:
        return self._scan(self.editions())

    def superseded(self) -> list[Folder]:
        return []


class UpsertTable(_Table):
    """A merge-on-read table with one current row per key, chosen by :func:`~claimtally.operators.latest.latest_per_key`.

    Claim IDs are uniformly distributed, so even a small batch touches every file of a large table. An upsert therefore
    writes only a delta (labeled ``delivery``), which readers merge with the latest snapshot. Deltas are compacted into
    a new snapshot once they reach ``COMPACT_AT_SHARE`` of its size, which keeps write cost proportional to the
    incoming data. Upserts are idempotent.

    If the SQL condition ``present`` is given, a record for which it is false is a tombstone that deletes its key.
    Snapshots do not retain tombstones, so such a table must receive its updates in order.
    """

    COMPACT_AT_SHARE = 0.5
    COMPACT_AT_COUNT = 100
    BROADCAST_UP_TO_BYTES = 32 * 2**20

    def __init__(
        self,
        folder: Folder,
        keys: Sequence[str],
        sequence_by: str,
        cluster_by: Sequence[str] = (),
        present: str | None = None,
    ):
        super().__init__(folder, cluster_by)
        self.keys = list(keys)
        self.sequence_by = sequence_by
        self._present = present

    @property
    def merge_ranges(self) -> list[str]:
        """The clustering columns if the first is a key, so one shuffle can both merge and cluster; otherwise empty."""
        return (
            self._cluster_by
            if self._cluster_by and self._cluster_by[0] in self.keys
            else []
        )

    def upsert(self, updates: DataFrame) -> DataFrame:
        """Merge ``updates`` into the table and return the latest update for each key."""
        return self.deliver(latest_per_key(updates, self.keys, self.sequence_by))

    def deliver(
        self,
        latest: DataFrame,
        transform: Step = lambda df: df,
        ranges: Sequence[str] = (),
    ) -> DataFrame:
        """Like :meth:`upsert`, for input already deduplicated by key. ``transform`` runs in the write tasks.

        See :meth:`ReplacedTable.replace` for ``ranges``.
        """
        if not self.exists():
            return self._scan(
                [
                    self._write(
                        self._without_deleted(latest), "snapshot", transform, ranges
                    )
                ]
            )
        delta = self._write(latest, "delivery", transform, ranges)
        if self._needs_compaction():
            self.compact()
        return self._scan([delta])

    def compact(self) -> None:
        """Compact pending deltas into a snapshot so that reads need no shuffle."""
        if len(self._live()) == 1:
            return
        if ranges := self.merge_ranges:
            record_versions = self.versions()
            latest = latest_with_counts(
                record_versions, self.keys, self.sequence_by, F.lit(True), [], ranges
            )
            self._write(
                self._without_deleted(latest.drop("_counts", "_has_winner")),
                "snapshot",
                ranges=ranges,
            )
        else:
            self._write(self.read(), "snapshot")

    def settle(self) -> None:
        """Compact if reading would shuffle the whole table, so the shuffle runs once instead of on every read."""
        if (
            self.exists()
            and _total_size_bytes(self._live()[1:]) > self.BROADCAST_UP_TO_BYTES
        ):
            self.compact()

    def read(self, edition: int | None = None) -> DataFrame:
        """Read the current rows, or the rows as of table version ``edition``.

        If the pending deltas are small, their keys are broadcast and only the matching rows are shuffled.
        """
        snapshot, *deltas = active_versions = self._live(edition)
        if not deltas:
            return self._scan(active_versions)
        if _total_size_bytes(deltas) > self.BROADCAST_UP_TO_BYTES:
            return self._current(self._scan(active_versions))
        updates = self._scan(deltas)
        join_key = F.struct(*self.keys)
        snapshot_df = self._scan([snapshot]).to(updates.schema)
        join_updated_keys = partial(
            snapshot_df.join,
            F.broadcast(updates.select(join_key.alias("_key"))),
            join_key == F.col("_key"),
        )
        return join_updated_keys("left_anti").union(
            self._current(join_updated_keys("left_semi").union(updates))
        )

    def ranges(self) -> list[str]:
        """Like :meth:`ReplacedTable.ranges`, but empty while deltas are pending."""
        snapshot, *deltas = self._live()
        return [] if deltas else _ranges(snapshot)

    def versions(self) -> DataFrame:
        """Return the stored rows before deduplication, for callers that filter to a few keys first."""
        return self._scan(self._live())

    def effect_of(self, updates: DataFrame) -> DataFrame:
        """Preview the diff from upserting ``updates``; see :func:`~claimtally.operators.latest.compute_upsert_diff`."""
        existing = self.versions() if self.exists() else updates.limit(0)
        return compute_upsert_diff(existing, updates, self.keys, self.sequence_by)

    def effect_between(self, start_version: int, end_version: int) -> DataFrame:
        """Return the net diff of the upserts after ``start_version``, up to and including ``end_version``."""
        before = self._scan(self._live(start_version))
        deltas = [
            v
            for v in self.editions()
            if start_version < v.number <= end_version and v.label == "delivery"
        ]
        return compute_upsert_diff(
            before,
            self._scan(deltas) if deltas else before.limit(0),
            self.keys,
            self.sequence_by,
        )

    def changes(
        self, start_version: int, end_version: int, columns: Sequence[str]
    ) -> DataFrame:
        """Return the change feed between two table versions for the keys and ``columns``."""
        return to_change_feed(
            self.effect_between(start_version, end_version), self.keys, columns
        )

    def superseded(self) -> list[Folder]:
        table_versions = self.editions()
        return (
            [version.folder for version in table_versions[: -len(self._live())]]
            if table_versions
            else []
        )

    def _tie_break(self) -> list[Column | str]:
        return [key for key in self.keys if key not in self._cluster_by]

    def _current(self, record_versions: DataFrame) -> DataFrame:
        return self._without_deleted(
            latest_per_key(record_versions, self.keys, self.sequence_by)
        )

    def _without_deleted(self, df: DataFrame) -> DataFrame:
        return df.filter(self._present) if self._present else df

    def _live(self, max_version: int | None = None) -> list[TableVersion]:
        """Return the latest snapshot and the deltas committed after it, up to ``max_version`` if given."""
        table_versions = self._require(
            [
                v
                for v in self.editions()
                if max_version is None or v.number <= max_version
            ]
        )
        snapshot_index = max(
            index
            for index, version in enumerate(table_versions)
            if version.label == "snapshot"
        )
        return table_versions[snapshot_index:]

    def _needs_compaction(self) -> bool:
        snapshot, *deltas = self._live()
        return len(deltas) >= self.COMPACT_AT_COUNT or _total_size_bytes(
            deltas
        ) >= self.COMPACT_AT_SHARE * _total_size_bytes([snapshot])


def _ranges(edition: TableVersion) -> list[str]:
    return json.loads(edition.note()).get("ranges", [])


def _total_size_bytes(table_versions: Sequence[TableVersion]) -> int:
    return sum(version.folder.size() for version in table_versions)

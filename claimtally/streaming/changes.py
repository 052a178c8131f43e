"""Change data capture for current-state tables: a downstream change feed, and merge outcomes for payment posting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimtally.functions.money import zero_if_null
from claimtally.sources.folders import Folder
from claimtally.sources.stored import AppendOnlyTable, UpsertTable


class ChangeFeed:
    """Row-level change feed over a table's ``columns``, starting from table version ``start``.

    Changes are computed by diffing table versions and stored under the resulting version. A crash between a merge
    and its publication therefore loses no changes, and publishing is idempotent.
    """

    def __init__(
        self, folder: Folder, table: UpsertTable, columns: Sequence[str], start: int = 1
    ):
        self._changes = AppendOnlyTable(folder)
        self._table = table
        self._columns = columns
        self._start = start

    def publish(self) -> None:
        """Append the net changes since the last published version as one change set."""
        published_version = self._changes.last_batch() or self._start
        latest_version = self._table.newest().number
        changes = self._table.changes(published_version, latest_version, self._columns)
        self._changes.append(
            changes.withColumn("edition", F.lit(latest_version)),
            batch_id=latest_version,
        )

    def read(self, since: int = 0) -> DataFrame:
        """Return the change sets after table version ``since``. Consumers must apply them in ``edition`` order."""
        return self._changes.read().filter(F.col("edition") > since)

    def latest(self) -> DataFrame:
        """Return the latest non-empty change set, which has at most one row per key and ``change_type``."""
        latest_version = self.read().agg(F.max("edition")).first()[0]
        return self.read().filter(F.col("edition") == latest_version).drop("edition")


def classify_merge_outcomes(
    merge_diff: DataFrame, compare_columns: Sequence[str]
) -> DataFrame:
    """Classify each key in a remittance merge as ``inserted``, ``stale``, ``unchanged`` or ``updated``.

    A key is unchanged if none of its ``compare_columns`` differ. ``paid_delta`` is the net change in posted cash.
    """
    before, after = (
        F.struct(*(f"{side}.{name}" for name in compare_columns))
        for side in ("before", "after")
    )
    outcome = (
        F.when(F.col("before").isNull(), "inserted")
        .when(F.col("incoming._source_ts") < F.col("before._source_ts"), "stale")
        .when(before.eqNullSafe(after), "unchanged")
        .otherwise("updated")
    )
    return merge_diff.select(
        "claim_id",
        "eob_id",
        outcome.alias("outcome"),
        "incoming_count",
        F.col("before.adjudication_status").alias("status_before"),
        F.col("after.adjudication_status").alias("status_after"),
        (zero_if_null("after.paid_amount") - zero_if_null("before.paid_amount"))
        .cast("decimal(20,2)")
        .alias("paid_delta"),
    )

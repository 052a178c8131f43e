"""Monitor payer responses to claims against the response SLA."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimtally.sources.folders import Folder
from claimtally.sources.scratch import briefly_materialized
from claimtally.sources.stored import UpsertTable, VersionedFolder, ReplacedTable
from claimtally.streaming.triggers import for_each_batch, state_off_heap

RESPONSE_SLA = timedelta(hours=720)


class ResponseMonitor:
    """Tracks each claim's first-seen time, first response time and ``response_state``.

    A claim with a response is ``on_time`` or ``late``. A claim without one is ``waiting`` until stream time (the
    maximum ``_source_ts`` across all records) passes its deadline, and ``overdue`` after that.

    The two timestamps come from a streaming aggregation, which keeps one small row per claim in RocksDB, whereas a
    stream-stream join would keep every record. Waiting claims are also stored in a separate table, so only they
    need re-evaluating when stream time advances.
    """

    def __init__(self, folder: Folder, response_sla: timedelta = RESPONSE_SLA):
        self._checkpoint = folder / "checkpoint"
        self._states = UpsertTable(folder / "states", ["claim_id"], "_batch_id")
        self._waiting = ReplacedTable(folder / "waiting")
        self._clock = VersionedFolder(folder / "clock")
        self._allowed_micros = response_sla // timedelta(microseconds=1)

    def follow(self, claims: DataFrame, eobs: DataFrame) -> None:
        """Incrementally process both streams. Records whose ``is_valid`` is false only advance stream time."""

        def to_events(records: DataFrame, ts_column: str) -> DataFrame:
            claim_id = F.when(F.col("is_valid"), F.col("claim_id")).alias("claim_id")
            return records.select(
                claim_id, "_source_ts", F.col("_source_ts").alias(ts_column)
            )

        events = to_events(claims, "seen").unionByName(
            to_events(eobs, "answered"), allowMissingColumns=True
        )
        claim_timestamps = events.groupBy("claim_id").agg(
            F.min("seen").alias("first_seen_ts"),
            F.min("answered").alias("first_response_ts"),
            F.max(F.unix_micros("_source_ts")).alias("_clock"),
        )
        with state_off_heap(claim_timestamps.sparkSession):
            for_each_batch(claim_timestamps, self._checkpoint, self._apply, "update")

    def read(self) -> DataFrame:
        return self._states.read().drop("_batch_id")

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with briefly_materialized(batch_df) as updates:
            self._revise(updates, batch_id)

    def _revise(self, updates: DataFrame, batch_id: int) -> None:
        stream_time = self._advance_clock(updates)
        claims = updates.dropna(subset=["claim_id", "first_seen_ts"]).drop("_clock")
        if self._waiting.exists():
            claims = claims.unionByName(
                self._waiting.read().join(claims, "claim_id", "left_anti")
            )

        deadline = F.unix_micros("first_seen_ts") + self._allowed_micros
        state = (
            F.when(F.unix_micros("first_response_ts") <= deadline, "on_time")
            .when(F.col("first_response_ts").isNotNull(), "late")
            .when(deadline < F.lit(stream_time), "overdue")
            .otherwise("waiting")
        )
        self._states.upsert(
            claims.withColumns(
                {"response_state": state, "_batch_id": F.lit(batch_id).cast("long")}
            )
        )
        self._waiting.replace(claims.filter(state == "waiting"), batch_id)

    def _advance_clock(self, updates: DataFrame) -> int | None:
        """Advance stream time and return it in microseconds, or None if no record has arrived yet."""
        previous_time = (
            int(self._clock.newest().note()) if self._clock.exists() else None
        )
        batch_max_time = updates.agg(F.max("_clock")).first()[0]
        if batch_max_time is None or (
            previous_time is not None and batch_max_time <= previous_time
        ):
            return previous_time
        self._clock.publish_note("time", str(batch_max_time))
        return batch_max_time

"""Deduplicate a stream, regardless of how often or how late records are redelivered."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimtally.operators.sieve import prefilter_by_keys
from claimtally.sources.folders import Folder
from claimtally.sources.scratch import briefly_materialized
from claimtally.sources.stored import AppendOnlyTable
from claimtally.streaming.triggers import for_each_batch


class DeduplicatedTable:
    """Append-only table of the distinct values of ``columns``.

    The table doubles as the deduplication state: each row has a SHA-256 digest, and only that column is read to
    detect duplicates. Streaming ``dropDuplicates`` would instead keep every record in the state store indefinitely,
    and shuffle all copies of a record to one task before dropping any.
    """

    def __init__(self, folder: Folder, columns: Sequence[str]):
        self._checkpoint = folder / "checkpoint"
        self._records = AppendOnlyTable(folder / "records")
        self._columns = list(columns)

    def follow(self, records: DataFrame) -> None:
        """Append the stream's records that are not already in the table."""
        for_each_batch(records.select(*self._columns), self._checkpoint, self._append)

    def read(self) -> DataFrame:
        return self._records.read().drop("_digest")

    def _append(self, batch_df: DataFrame, batch_id: int) -> None:
        hashed_df = batch_df.distinct().withColumn(
            "_digest", F.unhex(F.sha2(F.to_json(F.struct(*self._columns)), 256))
        )
        if not self._records.exists():
            self._records.append(hashed_df, batch_id)
            return
        with briefly_materialized(hashed_df) as incoming:
            seen_digests = prefilter_by_keys(
                self._records.read().select("_digest"), incoming.select("_digest")
            )
            self._records.append(
                incoming.join(seen_digests, "_digest", "left_anti").select(
                    *incoming.columns
                ),
                batch_id,
            )

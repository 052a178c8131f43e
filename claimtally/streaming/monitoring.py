"""Daily record counts per feed, for detecting data quality and latency problems."""

from collections.abc import Mapping
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimtally.sources.folders import Folder
from claimtally.sources.stored import ReplacedTable
from claimtally.streaming.triggers import for_each_batch

LATE_ARRIVAL_THRESHOLD = timedelta(hours=24)


class FeedMonitor:
    """Counts of received, rejected and late records per feed and source file date (UTC).

    There is no watermark, because files that arrive months late must still be counted. State is one row per feed
    and day.
    """

    def __init__(self, folder: Folder):
        self._checkpoint = folder / "checkpoint"
        self._counts = ReplacedTable(folder / "counts")

    def follow(self, feeds: Mapping[str, DataFrame]) -> None:
        """Incrementally update the counts from each feed's stream, which must have lineage columns and ``is_valid``."""
        tagged_streams = (
            records.select(
                F.lit(name).alias("feed"), "_source_ts", "_ingest_ts", "is_valid"
            )
            for name, records in feeds.items()
        )
        lag_micros = F.unix_micros("_ingest_ts") - F.unix_micros("_source_ts")
        counts = (
            reduce(DataFrame.unionByName, tagged_streams)
            .groupBy(
                "feed", F.window("_source_ts", "1 day")["start"].alias("window_start")
            )
            .agg(
                F.count("*").alias("received_count"),
                F.count_if(~F.col("is_valid")).alias("rejected_count"),
                F.count_if(
                    lag_micros > LATE_ARRIVAL_THRESHOLD // timedelta(microseconds=1)
                ).alias("late_count"),
            )
        )
        for_each_batch(
            counts,
            self._checkpoint,
            lambda batch_df, _batch_id: self._counts.replace(batch_df),
            "complete",
        )

    def read(self) -> DataFrame:
        return self._counts.read()

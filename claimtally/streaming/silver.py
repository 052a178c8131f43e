"""Silver layer: one typed, validated row per key, maintained by incremental upserts."""

from contextlib import nullcontext

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from claimtally.operators.latest import latest_with_counts
from claimtally.plans.definitions import SilverDefinition
from claimtally.plans.silver import conform_to_schema, enforce_not_null
from claimtally.sources.folders import Folder
from claimtally.sources.scratch import briefly_materialized
from claimtally.sources.stored import AppendOnlyTable, UpsertTable
from claimtally.streaming.triggers import for_each_batch


class SilverTable:
    """Current-state table driven entirely by its definition, with no table-specific merge logic.

    ``rows`` is the underlying table, and ``rule_counts`` holds the result of each quality rule for each merge.
    """

    def __init__(self, folder: Folder, definition: SilverDefinition):
        self.definition = definition
        self.rows = UpsertTable(
            folder / "rows",
            definition.keys,
            definition.sequence_by,
            definition.cluster_by,
        )
        self.rule_counts = AppendOnlyTable(folder / "rule_counts")
        self._folder = folder

    def follow(self, versions: DataFrame) -> None:
        """Incrementally merge a stream of record versions."""
        for_each_batch(
            conform_to_schema(versions, self.definition),
            self._folder / "checkpoint",
            self._merge_typed,
        )

    def merge(self, versions: DataFrame) -> None:
        """Merge a single batch of record versions."""
        self._merge_typed(conform_to_schema(versions, self.definition))

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame before the first merge."""
        return (
            self.rows.read()
            if self.rows.exists()
            else conform_to_schema(self._folder.spark.range(0), self.definition)
        )

    def ranges(self) -> list[str]:
        """Return :meth:`UpsertTable.ranges`, or an empty list before the first merge."""
        return self.rows.ranges() if self.rows.exists() else []

    def location(self) -> Folder:
        """Compact pending upserts and return the Parquet directory that contains exactly the current rows."""
        self.rows.compact()
        return self.rows.newest().folder

    def _merge_typed(self, versions: DataFrame, batch_id: int | None = None) -> None:
        """Merge a batch and collect its quality metrics in one pass.

        Only ``fail`` mode validates first, since a violation must leave the table unchanged.
        """
        definition = self.definition
        quality = self.definition.quality
        if quality.mode == "fail":
            quality.enforce(self._record(quality.tally(versions), batch_id))
            self.rows.upsert(enforce_not_null(versions, definition))
            return

        # Observe metrics in the write tasks, the only ones that Spark counts exactly once even if they are retried.
        conditions = quality.counted()
        observation = Observation()
        totals = (
            F.sum(F.col("_counts")[i]).alias(str(i)) for i in range(len(conditions))
        )

        def observe_and_filter(latest_df: DataFrame) -> DataFrame:
            return enforce_not_null(
                latest_df.observe(observation, *totals).filter("_has_winner"),
                definition,
            )

        # Computing range bounds takes an extra pass. A Parquet copy to read from is far smaller than a second shuffle.
        ranges = self.rows.merge_ranges
        with (
            briefly_materialized(versions, self._folder)
            if ranges
            else nullcontext(versions)
        ) as batch_df:
            # Filter before merging, so a newer but invalid version never overwrites a valid one.
            latest_df = latest_with_counts(
                batch_df,
                definition.keys,
                definition.sequence_by,
                quality.keeps(),
                conditions,
                ranges,
            )
            self.rows.deliver(latest_df, observe_and_filter, ranges)
        counts = F.lit(
            [observation.get[str(i)] or 0 for i in range(len(conditions))]
        ).cast("array<bigint>")
        single_row_df = self._folder.spark.range(1, numPartitions=1)
        self._record(
            quality.tally_of(single_row_df.withColumn("counts", counts)), batch_id
        )

    def _record(self, metrics: DataFrame, batch_id: int | None) -> DataFrame:
        return self.rule_counts.append(
            metrics.withColumn("checked_at", F.current_timestamp()), batch_id
        )

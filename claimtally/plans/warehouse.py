"""Persisted bronze, silver and gold tables, with their incremental update and full refresh jobs."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import partial, reduce
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimtally.functions.money import TOTAL_TYPE
from claimtally.plans.definitions import (
    DEFAULT_NAMESPACE,
    BronzeDefinition,
    GoldDefinition,
    SilverDefinition,
    TableDefinition,
    standard_definitions,
)
from claimtally.plans.publishing import create_namespace, publish_table
from claimtally.plans.transforms import (
    TRANSFORMS,
    TransformInputs,
    RangePartitionedTransform,
    Transform,
)
from claimtally.session import run_concurrently
from claimtally.sources.folders import Folder
from claimtally.sources.landing import LandingSource
from claimtally.sources.stored import VersionedFolder, ReplacedTable, files_apart
from claimtally.streaming.bronze import BronzeTable
from claimtally.streaming.silver import SilverTable


@dataclass(frozen=True)
class Deliveries:
    """Sources to ingest: a landing area and, per bronze table, a Parquet table of externally ingested records.

    A table that defines its own path needs neither. Every update of a warehouse must use the same sources. To change
    them, run a full refresh.
    """

    landing: LandingSource | None = None
    history: Mapping[str, str] = field(default_factory=dict)


class Warehouse:
    """All tables defined in a ``namespace``, stored under one root folder."""

    def __init__(
        self,
        folder: Folder,
        definitions: Mapping[str, TableDefinition] | None = None,
        transforms: Mapping[str, Transform] = TRANSFORMS,
        namespace: str = DEFAULT_NAMESPACE,
    ):
        self.namespace = namespace
        self.definitions = (
            standard_definitions() if definitions is None else definitions
        )
        self._folder = folder
        self._spark = folder.spark
        self._transforms = transforms
        self._generations = VersionedFolder(folder / "tables")
        self._validate()

    def update(self, sources: Deliveries, as_of: date | None = None) -> None:
        """Run one incremental update: ingest new files, merge their records into silver and overwrite gold.

        Aging in gold is relative to ``as_of``, which defaults to today. Safe to rerun after an interruption at any point.
        """
        self._advance(self._current_generation(), sources, as_of)

    def full_refresh(self, sources: Deliveries, as_of: date | None = None) -> None:
        """Rebuild every table from all source data. Readers see the old tables until all new ones are complete."""
        with self._generations.publishing("generation") as generation:
            self._advance(generation.folder, sources, as_of)

    def follow(self, name: str, bronze: DataFrame) -> DataFrame:
        """Update one silver table from an external stream of bronze records and return its rows."""
        self._follow(self._current_generation(), self.definitions[name], bronze)
        return self.read(name)

    def exists(self) -> bool:
        return self._generations.exists()

    def table(self, name: str) -> BronzeTable | SilverTable | ReplacedTable:
        return self._table(self._generations.newest().folder, name)

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def publish(self) -> None:
        """Register every table in the Spark catalog as ``namespace.table``, with its comments and layer.

        Silver and gold are published as snapshots, so call this again after an update.
        """
        create_namespace(self.namespace, self._folder / "catalog" / self.namespace)
        publish = partial(publish_table, self.namespace)
        tables = self.definitions.values()
        run_concurrently(
            self._spark,
            [partial(publish, table, self.table(table.name)) for table in tables],
        )

    def register_views(self) -> None:
        """Register the current snapshot of each table as a temporary view with the same name."""
        for name in self.definitions:
            table = self.table(name)
            df = (
                table.read_widened() if isinstance(table, BronzeTable) else table.read()
            )
            df.createOrReplaceTempView(name)

    def superseded(self) -> list[Folder]:
        """Return the folders of earlier full refreshes and of superseded silver and gold data."""
        silver_stores = (
            self.table(name).rows for name in self._layer(SilverDefinition)
        )
        stores = (
            self._generations,
            *silver_stores,
            *map(self.table, self._layer(GoldDefinition)),
        )
        return [folder for store in stores for folder in store.superseded()]

    def rule_counts(self) -> DataFrame:
        """Return cumulative counts of passed and failed record versions per silver table and quality rule."""
        stores = {
            name: self.table(name).rule_counts for name in self._layer(SilverDefinition)
        }
        merge_counts = (
            store.read().select(
                F.lit(name), "rule_name", "passed_count", "failed_count"
            )
            for name, store in stores.items()
            if store.exists()
        )
        empty_df = self._spark.createDataFrame(
            [], "table_name string, rule_name string, passed long, failed long"
        )
        by_rule = reduce(DataFrame.union, merge_counts, empty_df).groupBy(
            "table_name", "rule_name"
        )
        return by_rule.agg(
            F.sum("passed").alias("passed_count"), F.sum("failed").alias("failed_count")
        )

    def control_totals(self) -> DataFrame:
        """Return each table's row count, distinct claim count and the sum of its ``control_total`` column."""
        return reduce(
            DataFrame.unionByName, map(self._control_total, self.definitions.values())
        )

    def _control_total(self, table: TableDefinition) -> DataFrame:
        df = self.read(table.name)
        claim_count = (
            F.count_distinct("claim_id") if "claim_id" in df.columns else F.lit(None)
        )
        amount_total = (
            F.sum(table.control_total) if table.control_total else F.lit(None)
        )
        return df.agg(
            F.lit(table.name).alias("table_name"),
            F.count("*").alias("row_count"),
            claim_count.cast("bigint").alias("claim_count"),
            amount_total.cast(TOTAL_TYPE).alias("amount_total"),
        )

    def _layer[T: TableDefinition](self, definition_type: type[T]) -> dict[str, T]:
        return {
            name: table
            for name, table in self.definitions.items()
            if isinstance(table, definition_type)
        }

    def _gold_order(self) -> TopologicalSorter:
        tables = self._layer(GoldDefinition)
        sorter = TopologicalSorter(
            {name: tables.keys() & table.reads for name, table in tables.items()}
        )
        sorter.prepare()
        return sorter

    def _validate(self) -> None:
        """Fail fast on missing transforms, unknown input tables and dependency cycles."""
        silver = self._layer(SilverDefinition)
        gold = self._layer(GoldDefinition)
        if missing := (silver | gold).keys() - self._transforms.keys():
            raise LookupError(f"no transform for {', '.join(sorted(missing))}")
        unknown = {table.source for table in silver.values()} - self._layer(
            BronzeDefinition
        ).keys()
        unknown |= {
            name for table in gold.values() for name in table.reads
        } - self.definitions.keys()
        if unknown:
            raise LookupError(
                f"no table to read under the name {', '.join(sorted(unknown))}"
            )
        self._gold_order()

    def _current_generation(self) -> Folder:
        if not self._generations.exists():
            self._generations.publish_note("generation")
        return self._generations.newest().folder

    def _table(
        self, generation: Folder, name: str
    ) -> BronzeTable | SilverTable | ReplacedTable:
        match self.definitions[name]:
            case BronzeDefinition() as table:
                # Keep the backlog across full refreshes, which would otherwise treat every ingested file as backlog.
                return BronzeTable(
                    generation / name,
                    table,
                    self.namespace,
                    self._folder / "backlog" / name,
                )
            case SilverDefinition() as table:
                return SilverTable(generation / name, table)
            case table:
                return ReplacedTable(generation / name, table.cluster_by)

    def _advance(
        self, generation: Folder, sources: Deliveries, as_of: date | None
    ) -> None:
        feeds = self._layer(BronzeDefinition).values()
        run_concurrently(
            self._spark,
            [
                partial(self._advance_feed, generation, table, sources)
                for table in feeds
            ],
        )
        sorter = self._gold_order()
        with files_apart(self._spark):
            while ready := sorter.get_ready():
                run_concurrently(
                    self._spark,
                    [
                        partial(self._replace_gold, generation, name, as_of)
                        for name in ready
                    ],
                )
                sorter.done(*ready)

    def _advance_feed(
        self, generation: Folder, definition: BronzeDefinition, sources: Deliveries
    ) -> None:
        bronze = self._table(generation, definition.name)
        bronze.ingest(sources.landing, sources.history.get(definition.name))
        downstream = [
            table
            for table in self._layer(SilverDefinition).values()
            if table.source == definition.name
        ]
        jobs = [
            partial(self._follow, generation, table, bronze.stream())
            for table in downstream
        ]
        run_concurrently(
            self._spark,
            [*jobs, bronze.learn_new_fields] if definition.infer_new_fields else jobs,
        )
        run_concurrently(
            self._spark,
            [self._table(generation, table.name).rows.settle for table in downstream],
        )

    def _follow(
        self, generation: Folder, table: SilverDefinition, bronze: DataFrame
    ) -> None:
        versions = self._transforms[table.name](
            TransformInputs(self._spark, table, {table.source: bronze})
        )
        self._table(generation, table.name).follow(versions)

    def _replace_gold(self, generation: Folder, name: str, as_of: date | None) -> None:
        table = self.definitions[name]
        transform = self._transforms[name]
        input_tables = {
            source: self._table(generation, source).read() for source in table.reads
        }
        df = transform(
            TransformInputs(self._spark, table, input_tables, as_of, stored=True)
        )
        self._table(generation, name).replace(
            df, ranges=self._ranges(generation, transform)
        )

    def _ranges(self, generation: Folder, transform: Transform) -> Sequence[str]:
        """Return the range partitioning columns of a transform's output, given the current layout of its input."""
        if not isinstance(transform, RangePartitionedTransform):
            return ()
        if not transform.following:
            return transform.columns
        source = self._table(generation, transform.following)
        range_columns = [] if isinstance(source, BronzeTable) else source.ranges()
        return (
            transform.columns
            if range_columns[: len(transform.columns)] == list(transform.columns)
            else ()
        )

"""Silver and gold DataFrames derived directly from bronze, for reports that run without a materialized warehouse."""

from dataclasses import dataclass, replace
from datetime import UTC, date, datetime
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimtally.operators.latest import latest_per_key
from claimtally.plans import gold, silver
from claimtally.plans.definitions import (
    BronzeDefinition,
    SilverDefinition,
    standard_definitions,
)
from claimtally.sources.inputs import stream_parquet, table_path
from claimtally.sources.landing import LandingArchive

# Period close dates for the built-in queries: the fiscal year end, one month before it and two months after it.
YEAR_END = date(2025, 6, 30)
MAY_CLOSE = date(2025, 5, 31)
MAY_CUTOFF = datetime(2025, 6, 1, tzinfo=UTC)
AUGUST_CLOSE = date(2025, 8, 31)

# Maps each bronze table to its raw input table in the data directory.
RAW_TABLES = {"bronze_claims": "raw_claims", "bronze_eobs": "raw_eobs"}


@dataclass(frozen=True, eq=False)
class Feed:
    """A source feed at each processing stage: raw, typed, validated and deduplicated."""

    raw: DataFrame
    bronze: BronzeDefinition
    silver: SilverDefinition

    @property
    def name(self) -> str:
        return self.bronze.feed

    @property
    def content_columns(self) -> list[str]:
        """The non-key source columns."""
        return [name for name in self.bronze.fields if name not in self.silver.keys]

    @cached_property
    def typed(self) -> DataFrame:
        """The records with no missing keys, cast to the silver schema."""
        return silver.typed_versions(self.raw, self.silver)

    @cached_property
    def valid(self) -> DataFrame:
        """The typed records retained after applying the quality rules."""
        return self.silver.quality.kept(self.typed)

    def judged(self) -> DataFrame:
        """Return all records cast to the silver schema, flagging those that pass the quality rules in ``is_valid``."""
        return silver.conform_to_schema(self.raw, self.silver).withColumn(
            "is_valid", self.silver.quality.broken() == ""
        )

    def current(self, *columns: str) -> DataFrame:
        """Return the latest valid record per key. Pass the non-key ``columns`` needed to enable column pruning."""
        output_cols = (
            list(dict.fromkeys([*self.silver.keys, *columns])) if columns else None
        )
        return latest_per_key(
            self.valid, self.silver.keys, self.silver.sequence_by, output_cols
        )


@dataclass(frozen=True, eq=False)
class Books:
    """The claim and remittance feeds in a data directory. Each table is loaded lazily when its feed is accessed."""

    spark: SparkSession
    data_dir: str
    streaming: bool = False
    ingested_before: datetime | None = None

    @cached_property
    def claims(self) -> Feed:
        return self._feed("silver_claims")

    @cached_property
    def eobs(self) -> Feed:
        return self._feed("silver_eobs")

    @property
    def feeds(self) -> tuple[Feed, Feed]:
        return self.claims, self.eobs

    @property
    def raw_paths(self) -> dict[str, str]:
        """The raw input path for each bronze table."""
        return {
            bronze_name: table_path(self.data_dir, raw_name)
            for bronze_name, raw_name in RAW_TABLES.items()
        }

    @property
    def landing(self) -> LandingArchive:
        """The landing files pending ingestion. Their records are not yet in either feed."""
        return LandingArchive(self.spark, table_path(self.data_dir, "landing_files"))

    def known_at(self, cutoff: datetime) -> Self:
        """Return a point-in-time view containing only the records ingested before ``cutoff``."""
        return replace(self, ingested_before=cutoff)

    def charges(self) -> DataFrame:
        """Return the current claims with fiscal year and period, excluding clinical codes and lineage columns."""
        party_cols = (
            "patient_id",
            "provider_npi",
            "provider_organization",
            "payer_id",
            "payer_name",
        )
        billing_cols = (
            "claim_type",
            "service_date",
            "submission_date",
            "billed_amount",
        )
        return gold.with_fiscal_period(self.claims.current(*party_cols, *billing_cols))

    def exceptions(self, as_of: date | None, *denial_reason_cols: str) -> DataFrame:
        """Return the reconciliation exceptions, including the requested ``denial_reason_cols``."""
        eobs_df = self.eobs.current(
            "paid_amount", "denied_amount", "adjudication_status", *denial_reason_cols
        )
        return gold.find_exceptions(self.charges(), eobs_df, as_of)

    def _feed(self, table_name: str) -> Feed:
        silver_definition = standard_definitions()[table_name]
        bronze_definition = standard_definitions()[silver_definition.source]
        path = self.raw_paths[bronze_definition.name]
        if self.streaming:
            raw_df = stream_parquet(self.spark, path, bronze_definition.schema)
        else:
            raw_df = self.spark.read.schema(bronze_definition.schema).parquet(path)
        if self.ingested_before:
            raw_df = raw_df.filter(F.col("_ingest_ts") < self.ingested_before)
        return Feed(raw_df, bronze_definition, silver_definition)

"""Entry points that run the ingestion and streaming jobs on a data directory.

Each returns the persisted result. If ``target`` is given, tables and checkpoints are stored there and later calls
process only new data; otherwise they are written to a scratch directory.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimtally.plans.books import YEAR_END, Books, Feed
from claimtally.plans.definitions import (
    OPTIONAL_TABLES_DIR,
    STANDARD_TABLES_DIR,
    load_definitions,
    standard_definitions,
)
from claimtally.plans.silver import typed_versions
from claimtally.plans.warehouse import Warehouse
from claimtally.session import run_concurrently
from claimtally.sources.folders import Folder
from claimtally.sources.landing import infer_schemas, filter_malformed_lines
from claimtally.sources.scratch import materialize, target_folder
from claimtally.sources.stored import AppendOnlyTable, ReplacedTable
from claimtally.streaming.bronze import (
    NEW_FIELDS_COLUMN,
    BronzeTable,
    new_field_usage,
    to_bronze,
)
from claimtally.streaming.cash import DailyCashTotals
from claimtally.streaming.changes import ChangeFeed, classify_merge_outcomes
from claimtally.streaming.exceptions import OpenExceptionsTable
from claimtally.streaming.monitoring import FeedMonitor
from claimtally.streaming.redelivery import DeduplicatedTable
from claimtally.streaming.responses import ResponseMonitor
from claimtally.streaming.silver import SilverTable


def _ingest_bronze(name: str, data_dir: str, folder: Folder) -> BronzeTable:
    table = BronzeTable(folder / name, standard_definitions()[name])
    table.ingest(Books(folder.spark, data_dir).landing)
    return table


def bronze_claims_ingest(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Append each claim file to bronze exactly once, with lineage columns."""
    return (
        _ingest_bronze("bronze_claims", data_dir, target_folder(spark, target))
        .read()
        .drop(NEW_FIELDS_COLUMN)
    )


def bronze_eobs_ingest(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Append each remittance file to bronze exactly once, with lineage columns."""
    return (
        _ingest_bronze("bronze_eobs", data_dir, target_folder(spark, target))
        .read()
        .drop(NEW_FIELDS_COLUMN)
    )


def bronze_schema_evolution(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Ingest both feeds and report the new source fields captured in bronze for each file."""
    folder = target_folder(spark, target)

    def ingest_and_profile(name: str) -> DataFrame:
        table = _ingest_bronze(name, data_dir, folder)
        table.learn_new_fields()
        return new_field_usage(table.read()).select(
            F.lit(table.definition.feed).alias("feed"), "*"
        )

    claims, eobs = run_concurrently(
        spark,
        [
            partial(ingest_and_profile, "bronze_claims"),
            partial(ingest_and_profile, "bronze_eobs"),
        ],
    )
    return claims.union(eobs)


def landing_schema_inference(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Infer and persist each feed's schema from all of its landing files."""
    schemas = ReplacedTable(target_folder(spark, target) / "feed_schemas")
    return schemas.replace(infer_schemas(Books(spark, data_dir).landing.lines()))


def landing_malformed_quarantine(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Quarantine malformed landing lines so that senders can be asked to resend them."""
    quarantine = ReplacedTable(target_folder(spark, target) / "malformed_lines")
    return quarantine.replace(
        filter_malformed_lines(Books(spark, data_dir).landing.lines())
    )


def silver_claims_upsert(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert the claim stream into silver, keeping one typed, valid row per claim."""
    records = Books(spark, data_dir, streaming=True).claims.raw
    return Warehouse(target_folder(spark, target)).follow("silver_claims", records)


def silver_eobs_upsert(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert the remittance stream into silver, keeping one typed row per claim and remittance advice."""
    records = Books(spark, data_dir, streaming=True).eobs.raw
    return Warehouse(target_folder(spark, target)).follow("silver_eobs", records)


def configured_provider_table(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Maintain the provider directory, a table configured entirely by a definition file and a named transform."""
    warehouse = Warehouse(
        target_folder(spark, target),
        load_definitions(STANDARD_TABLES_DIR, OPTIONAL_TABLES_DIR),
    )
    return warehouse.follow(
        "silver_providers", Books(spark, data_dir, streaming=True).claims.raw
    )


def _load_silver_and_updates(
    feed: Feed, data_dir: str, folder: Folder
) -> tuple[SilverTable, DataFrame]:
    """Return a feed's silver table, seeded from its raw table if new, and the typed updates from its landing files."""
    table = SilverTable(folder / feed.silver.name, feed.silver)
    lines = (
        Books(folder.spark, data_dir).landing.lines().filter(F.col("feed") == feed.name)
    )
    tasks: list[Callable] = [
        lambda: materialize(typed_versions(to_bronze(lines, feed.bronze), feed.silver))
    ]
    if not table.rows.exists():
        tasks.append(lambda: table.merge(feed.typed))
    return table, run_concurrently(folder.spark, tasks)[0]


def claims_change_feed(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge the landing files into the current claims, and publish the resulting inserts and updates."""
    folder = target_folder(spark, target)
    claims = Books(spark, data_dir).claims
    table, updates = _load_silver_and_updates(claims, data_dir, folder)
    table.merge(updates)
    change_feed = ChangeFeed(
        folder / "claim_changes", table.rows, [*claims.content_columns, "_source_ts"]
    )
    change_feed.publish()
    return change_feed.latest()


def eobs_merge_outcomes(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge the landing files into the current remittances, and report each key's outcome and posted cash delta."""
    folder = target_folder(spark, target)
    eobs = Books(spark, data_dir).eobs
    table, updates = _load_silver_and_updates(eobs, data_dir, folder)
    outcomes = classify_merge_outcomes(
        table.rows.effect_of(updates), eobs.content_columns
    )
    saved_outcomes = AppendOnlyTable(folder / "merge_outcomes").append(outcomes)
    table.merge(updates)
    return saved_outcomes


def stream_exception_maintenance(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Open, update and close exceptions as claims and remittances stream in."""
    books = Books(spark, data_dir, streaming=True)
    exceptions = OpenExceptionsTable(target_folder(spark, target) / "exceptions")
    exceptions.follow(books.claims.valid, books.eobs.valid)
    amount_columns = (
        "billed_amount",
        "paid_amount",
        "denied_amount",
        "variance_amount",
    )
    return exceptions.read(YEAR_END).select(
        "claim_id",
        "eob_id",
        "payer_id",
        *amount_columns,
        "adjudication_status",
        "ar_aging_bucket"
    )


def stream_daily_cash(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Maintain daily totals per payer from the remittance stream, retracting amounts superseded by corrections."""
    daily_totals = DailyCashTotals(target_folder(spark, target) / "daily_cash")
    daily_totals.follow(Books(spark, data_dir, streaming=True).eobs.valid)
    return daily_totals.read()


def stream_quality_windows(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Count received, rejected and late records per feed and source file date."""
    monitor = FeedMonitor(target_folder(spark, target) / "feed_monitor")
    monitor.follow(
        {
            feed.name: feed.judged()
            for feed in Books(spark, data_dir, streaming=True).feeds
        }
    )
    return monitor.read()


def stream_redelivery_dedup(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Deduplicate the remittance stream on its raw string values, emitting each distinct record exactly once."""
    eobs = Books(spark, data_dir, streaming=True).eobs
    dedup_table = DeduplicatedTable(
        target_folder(spark, target) / "distinct_eobs", eobs.bronze.fields
    )
    dedup_table.follow(eobs.raw.dropna(subset=eobs.silver.keys))
    return dedup_table.read()


def stream_first_response(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Match the claim stream with the remittance stream, and flag claims with no response within 30 days."""
    books = Books(spark, data_dir, streaming=True)
    monitor = ResponseMonitor(target_folder(spark, target) / "responses")
    monitor.follow(books.claims.judged(), books.eobs.judged())
    return monitor.read()

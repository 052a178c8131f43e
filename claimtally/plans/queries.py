"""Query entry points that run the type casting, data quality and gold steps on a data directory.

Queries that write tables return the persisted data. They write under ``target`` if set, or else to a scratch directory.
"""

from collections.abc import Callable
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimtally.functions.money import TOTAL_TYPE
from claimtally.operators.quality import RuleViolationError
from claimtally.plans import gold, silver
from claimtally.plans.books import AUGUST_CLOSE, YEAR_END, Books, Feed
from claimtally.plans.definitions import DEFAULT_NAMESPACE, standard_definitions
from claimtally.plans.publishing import build_data_dictionary
from claimtally.plans.warehouse import Deliveries, Warehouse
from claimtally.session import run_concurrently
from claimtally.sources.scratch import target_folder
from claimtally.sources.stored import AppendOnlyTable, ReplacedTable
from claimtally.streaming.silver import SilverTable


def recon_full_refresh(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: date | None = AUGUST_CLOSE,
) -> DataFrame:
    """Rebuild the bronze, silver and gold tables from all source data and return their control totals."""
    books = Books(spark, data_dir)
    warehouse = Warehouse(target_folder(spark, target))
    warehouse.full_refresh(Deliveries(books.landing, books.raw_paths), as_of)
    return warehouse.control_totals()


def namespace_publish(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    namespace: str = DEFAULT_NAMESPACE,
    as_of: date | None = YEAR_END,
) -> DataFrame:
    """Build all tables from the raw records, register them under ``namespace``, and return the data dictionary."""
    warehouse = Warehouse(target_folder(spark, target) / namespace, namespace=namespace)
    warehouse.full_refresh(Deliveries(history=Books(spark, data_dir).raw_paths), as_of)
    warehouse.publish()
    return build_data_dictionary(
        spark, [f"{namespace}.{name}" for name in warehouse.definitions]
    )


def claims_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claim records that have an id, with dates and amount cast. Unparseable values become null."""
    return Books(spark, data_dir).claims.typed


def eobs_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return remittance records that have both ids, with date and amounts cast. Unparseable values become null."""
    return Books(spark, data_dir).eobs.typed


def claims_quarantine(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write accepted and rejected claim records to separate tables and return the rejects with their failed rules."""
    folder = target_folder(spark, target)
    claims = Books(spark, data_dir).claims
    tables = {
        "claims_accepted": claims.valid,
        "claims_rejected": silver.rejected_records(claims.raw, claims.silver),
    }
    writes = [
        partial(ReplacedTable(folder / name).replace, df) for name, df in tables.items()
    ]
    _accepted, rejected = run_concurrently(spark, writes)
    return rejected


def eobs_quarantine(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Quarantine remittance records with a null key, or with a date or amount that would silently cast to null."""
    eobs = Books(spark, data_dir).eobs
    quarantine = ReplacedTable(target_folder(spark, target) / "eobs_damaged")
    return quarantine.replace(silver.find_malformed_records(eobs.raw, eobs.silver))


def _union_feed_results(books: Books, job: Callable[[Feed], DataFrame]) -> DataFrame:
    return reduce(
        DataFrame.unionByName,
        run_concurrently(books.spark, [partial(job, feed) for feed in books.feeds]),
    )


def feed_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, empty, padded and unparseable values per feed, month and field to detect upstream data drift."""

    def profile_feed(feed: Feed) -> DataFrame:
        counts = silver.profile_fields(feed.raw, feed.silver, feed.bronze.fields)
        return counts.select(F.lit(feed.name).alias("feed"), "*")

    return _union_feed_results(Books(spark, data_dir), profile_feed)


def rules_record_mode(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Run the quality rules without dropping rows: write every typed record and count violations per rule."""
    folder = target_folder(spark, target)

    def record_violations(feed: Feed) -> DataFrame:
        rules = standard_definitions("record_breaches")[feed.silver.name].quality
        checked_records = ReplacedTable(folder / f"{feed.name}_checked").replace(
            rules.kept(feed.typed)
        )
        counts = rules.tally(checked_records).select(
            F.lit(feed.name).alias("feed"), "*"
        )
        return AppendOnlyTable(folder / f"{feed.name}_rule_counts").append(counts)

    return _union_feed_results(Books(spark, data_dir), record_violations)


def rules_fail_mode(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Update each silver table only if all records pass the quality rules, and return the outcome per feed."""
    folder = target_folder(spark, target)

    def try_merge(feed: Feed) -> DataFrame:
        strict_definition = standard_definitions("fail_on_breach")[feed.silver.name]
        table = SilverTable(folder / strict_definition.name, strict_definition)
        violated_rule = None
        try:
            table.merge(feed.typed)
        except RuleViolationError as error:
            violated_rule = error.rule
        return table.read().agg(
            F.lit(feed.name).alias("feed"),
            F.lit("failed" if violated_rule else "published").alias("outcome"),
            F.count("*").alias("stored_rows"),
            F.lit(violated_rule).cast("string").alias("broken_rule"),
        )

    return _union_feed_results(Books(spark, data_dir), try_merge)


def silver_clustered_write(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write both silver tables sorted by their clustering keys and return monthly totals of the written rows."""
    folder = target_folder(spark, target)

    def write_and_summarize(feed: Feed) -> DataFrame:
        table = SilverTable(folder / feed.silver.name, feed.silver)
        table.merge(feed.typed)
        month = F.trunc(feed.silver.cluster_by[-1], "month")
        by_month = table.read().groupBy(
            F.lit(feed.silver.name).alias("table_name"), month.alias("month_start")
        )
        return by_month.agg(
            F.count("*").alias("row_count"),
            F.count_distinct("claim_id").alias("claim_count"),
            F.sum(feed.silver.control_total).cast(TOTAL_TYPE).alias("amount_total"),
        )

    return _union_feed_results(Books(spark, data_dir), write_and_summarize)


def gold_claims_fiscal(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the current claims with the fiscal year and period of their service date."""
    claims = gold.with_fiscal_period(Books(spark, data_dir).claims.current())
    return ReplacedTable(target_folder(spark, target) / "gold_claims").replace(claims)


def gold_eobs_variance(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the current remittances that match a claim, enriched with claim attributes and payment variance."""
    books = Books(spark, data_dir)
    variances = gold.eob_variances(books.charges(), books.eobs.current())
    return ReplacedTable(target_folder(spark, target) / "gold_eobs").replace(variances)


def gold_recon_exceptions(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: date | None = YEAR_END,
) -> DataFrame:
    """Write the claims and remittances that need follow-up, with their variance and receivables aging."""
    books = Books(spark, data_dir)
    exceptions = gold.build_recon_exceptions(
        books.charges(), books.eobs.current(*books.eobs.bronze.fields), as_of
    )
    return ReplacedTable(target_folder(spark, target) / "gold_exceptions").replace(
        exceptions
    )

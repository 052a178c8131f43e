"""Predefined metric view deployments and queries over a data folder.

Views, pre-aggregates and watermarks are stored under ``target`` if it is given, otherwise in a scratch folder.
"""

from collections.abc import Callable
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimtally.metrics.dashboard import answer_requests
from claimtally.metrics.definitions import (
    OPTIONAL_VIEWS_DIR,
    STANDARD_VIEWS_DIR,
    find_definition_files,
)
from claimtally.metrics.governance import MetricViewReconciler, TagPoller
from claimtally.metrics.layer import MetricLayer
from claimtally.metrics.questions import Question, isin_filter
from claimtally.metrics.sources import DerivedTables
from claimtally.plans import gold
from claimtally.plans.books import YEAR_END, Books
from claimtally.plans.definitions import DEFAULT_NAMESPACE
from claimtally.sources.inputs import read_table
from claimtally.sources.scratch import target_folder
from claimtally.sources.stored import ReplacedTable

INITIAL_WATERMARK = datetime(2025, 1, 1, tzinfo=UTC)

_VARIANCE_VIEW = "claim_payment_variance"
_DENIALS_VIEW = "denial_rate_by_payer"
_AGING_VIEW = "recon_exception_aging"
_RECEIVABLES_VIEW = "ar_aging_by_provider"


def _deployed(
    spark: SparkSession,
    data_dir: str,
    view: str | None,
    target: str | None = None,
    as_of: date = YEAR_END,
    namespace: str = DEFAULT_NAMESPACE,
) -> MetricLayer:
    """Create a metric layer over the data folder and deploy ``view``, or all standard views if it is None."""
    layer = MetricLayer(
        target_folder(spark, target),
        namespace,
        DerivedTables(Books(spark, data_dir), as_of),
    )
    if view:
        layer.deploy(STANDARD_VIEWS_DIR, OPTIONAL_VIEWS_DIR, only=[view])
    else:
        layer.deploy(STANDARD_VIEWS_DIR)
    return layer


def _query_all_measures(
    layer: MetricLayer, view: str, *dimensions: str, subtotals: str | None = None
) -> DataFrame:
    return layer.ask(
        view, Question(dimensions, list(layer.view(view).measures), subtotals=subtotals)
    )


def metric_views_deploy(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    namespace: str = DEFAULT_NAMESPACE,
    as_of: date = YEAR_END,
) -> DataFrame:
    """Create or replace every standard view in ``namespace`` and return their grand totals as a smoke test."""
    layer = _deployed(spark, data_dir, None, target, as_of, namespace)
    return layer.grand_totals(find_definition_files(STANDARD_VIEWS_DIR))


def daily_variance_refresh(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Refresh the pre-aggregate of billed, paid and variance amounts by service date, payer and claim type."""
    return _deployed(spark, data_dir, _VARIANCE_VIEW, target).refresh(_VARIANCE_VIEW)[
        "daily_variance"
    ]


def daily_denial_refresh(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Refresh the pre-aggregate of denials by payer, fiscal period and claim type."""
    return _deployed(spark, data_dir, _DENIALS_VIEW, target).refresh(_DENIALS_VIEW)[
        "daily_denial_by_payer"
    ]


def daily_aging_refresh(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: date = YEAR_END,
) -> DataFrame:
    """Refresh the pre-aggregate of open exceptions by aging bucket, payer and fiscal year."""
    return _deployed(spark, data_dir, _AGING_VIEW, target, as_of).refresh(_AGING_VIEW)[
        "daily_aging"
    ]


def daily_provider_ar_refresh(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: date = YEAR_END,
) -> DataFrame:
    """Refresh the pre-aggregate of receivables by provider organisation, aging bucket and fiscal year."""
    return _deployed(spark, data_dir, _RECEIVABLES_VIEW, target, as_of).refresh(
        _RECEIVABLES_VIEW
    )["daily_ar_by_provider"]


def variance_by_payer_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return billed, paid and denied amounts by payer and provider organisation."""
    return _query_all_measures(
        _deployed(spark, data_dir, _VARIANCE_VIEW),
        _VARIANCE_VIEW,
        "payer_name",
        "provider_organization",
    )


def variance_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payment variance by fiscal year and adjudication status (null for claims without a remittance)."""
    return _query_all_measures(
        _deployed(spark, data_dir, _VARIANCE_VIEW),
        _VARIANCE_VIEW,
        "fiscal_year",
        "adjudication_status",
    )


def denial_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return denials by payer, reason code and full reason description."""
    return _query_all_measures(
        _deployed(spark, data_dir, _DENIALS_VIEW),
        _DENIALS_VIEW,
        "payer_name",
        *gold.DENIAL_REASON
    )


def exception_aging_cube(
    spark: SparkSession, data_dir: str, as_of: date = YEAR_END
) -> DataFrame:
    """Return a drill-down cube of the aging measures by aging bucket, payer and status."""
    dimensions = ("ar_aging_bucket", "payer_name", "adjudication_status")
    return _query_all_measures(
        _deployed(spark, data_dir, _AGING_VIEW, as_of=as_of),
        _AGING_VIEW,
        *dimensions,
        subtotals="cube"
    )


def provider_ar_subtotals(
    spark: SparkSession, data_dir: str, as_of: date = YEAR_END
) -> DataFrame:
    """Return receivables by provider NPI, with organisation subtotals and a grand total."""
    layer = _deployed(spark, data_dir, _RECEIVABLES_VIEW, as_of=as_of)
    rollup_df = _query_all_measures(
        layer,
        _RECEIVABLES_VIEW,
        "provider_organization",
        "provider_npi",
        subtotals="rollup",
    )
    row_level = F.get(F.lit(["npi", "organization", "total"]), F.bit_count("rolled_up"))
    return rollup_df.select(
        row_level.alias("row_level"), *rollup_df.drop("rolled_up").columns
    )


def preaggregate_rollup(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Roll up the daily variance pre-aggregate by payer and fiscal year, without rescanning the claims."""
    layer = _deployed(spark, data_dir, _VARIANCE_VIEW, target)
    layer.refresh(_VARIANCE_VIEW)
    measures = ["total_billed", "total_paid", "total_variance", "variance_rate"]
    return layer.ask(_VARIANCE_VIEW, Question(["payer_name", "fiscal_year"], measures))


def preaggregate_fallback(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return aging measures for pending and partial exceptions by payer.

    The pre-aggregate has no status dimension, so the query falls back to the source rows.
    """
    layer = _deployed(spark, data_dir, _AGING_VIEW, target)
    layer.refresh(_AGING_VIEW)
    status_filter = {"adjudication_status": isin_filter("pending", "partial")}
    return layer.ask(
        _AGING_VIEW,
        Question(["payer_name"], list(layer.view(_AGING_VIEW).measures), status_filter),
    )


def added_metric_view(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return remittance yield by payer and month, using a view configured entirely by its definition file."""
    layer = _deployed(spark, data_dir, "remittance_yield", target)
    return _query_all_measures(layer, "remittance_yield", "payer_name", "payment_month")


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: date = YEAR_END,
) -> DataFrame:
    """Run all saved dashboard queries and store the results. Shared source rows are computed once."""
    layer = _deployed(spark, data_dir, None, target, as_of)
    dashboard = answer_requests(layer, read_table(spark, data_dir, "metric_requests"))
    return ReplacedTable(target_folder(spark, target) / "dashboard").replace(
        dashboard.answers
    )


def audit_tag_poll(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    deliver: Callable[[DataFrame], object] | None = None,
) -> DataFrame:
    """Poll the audit log for semantic tag assignments since the stored watermark.

    The watermark advances only after they are appended to a persistent table and passed to ``deliver``.
    """
    poller = TagPoller(target_folder(spark, target) / "tag_poll", INITIAL_WATERMARK)
    with poller.poll(read_table(spark, data_dir, "audit_log")) as assignments:
        if deliver:
            deliver(assignments)
    return assignments


def governed_views_redeploy(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Create or replace the views whose tags were newly assigned, and summarise the assignments per view."""
    folder = target_folder(spark, target)
    reconciler = MetricViewReconciler(
        folder / "governance", MetricLayer(folder), INITIAL_WATERMARK
    )
    audit_log, tag_view_map = (
        read_table(spark, data_dir, name) for name in ("audit_log", "tag_view_map")
    )
    return reconciler.redeploy(audit_log, tag_view_map, STANDARD_VIEWS_DIR)

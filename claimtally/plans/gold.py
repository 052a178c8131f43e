"""Gold transformations: fiscal periods, payment variance, reconciliation exceptions and the fiscal calendar.

Variance is computed per remittance against the claim's full billed amount, so a claim paid in two instalments shows a
variance on both. See :func:`claimtally.reports.balances.claim_balances` for claim-level balances.

Where supported, ``in_ranges`` range-partitions and sorts the output by claim ID and remittance ID; see
:func:`~claimtally.operators.skew.join_one_to_many`.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimtally.functions.dates import (
    aging_bucket,
    days_outstanding,
    fiscal_period,
    fiscal_quarter,
    fiscal_year,
)
from claimtally.functions.money import TOLERANCE, zero_if_null, variance
from claimtally.operators.skew import join_one_to_many

EOB_KEY = ("claim_id", "eob_id")
DENIAL_REASON = ("denial_reason_code", "denial_reason_desc")

# Statuses that need follow-up even when the amounts reconcile, and the default when the payer has provided no status.
OPEN_STATUSES = ("pending", "partial", "denied")
NO_STATUS = "unsubmitted"

# Date range of the fiscal calendar.
CALENDAR_START = date(2020, 7, 1)
CALENDAR_END = date(2030, 6, 30)

# Claim columns used to enrich each remittance.
_CLAIM_CONTEXT = """
    billed_amount provider_npi provider_organization payer_name claim_type service_date fiscal_year fiscal_period
""".split()

# Output columns of the exception table.
_EXCEPTION_COLUMNS = """
    claim_id patient_id provider_npi provider_organization payer_id payer_name claim_type service_date submission_date
    fiscal_year fiscal_period billed_amount paid_amount denied_amount variance_amount adjudication_status
    denial_reason_code denial_reason_desc days_outstanding ar_aging_bucket
""".split()


def with_fiscal_period(claims_df: DataFrame) -> DataFrame:
    """Add the ``fiscal_year`` and ``fiscal_period`` of each claim's service date."""
    return claims_df.withColumns(
        {
            "fiscal_year": fiscal_year("service_date"),
            "fiscal_period": fiscal_period("service_date"),
        }
    )


def with_ar_aging(claims_df: DataFrame, as_of: date | None) -> DataFrame:
    """Add ``days_outstanding`` and ``ar_aging_bucket`` as of the given date, or today if ``as_of`` is None."""
    aged_df = claims_df.withColumn(
        "days_outstanding", days_outstanding("service_date", as_of)
    )
    return aged_df.withColumn(
        "ar_aging_bucket", aging_bucket(F.col("days_outstanding"))
    )


def eob_variances(
    fiscal_claims_df: DataFrame, eobs_df: DataFrame, in_ranges: bool = False
) -> DataFrame:
    """Inner join remittances to their claims, adding the claim context columns and ``variance_amount``."""
    claim_context_df = fiscal_claims_df.select("claim_id", *_CLAIM_CONTEXT)
    joined_df = join_one_to_many(
        claim_context_df, eobs_df, ["claim_id"], EOB_KEY, in_ranges=in_ranges
    )
    return joined_df.select(
        *eobs_df.columns, *_CLAIM_CONTEXT, variance().alias("variance_amount")
    )


def reconcile_claims(
    claims_df: DataFrame, eobs_df: DataFrame, in_ranges: bool = False
) -> DataFrame:
    """Left join claims to their remittances and flag the rows that need follow-up in ``is_exception``.

    Keeps all claim columns and adds the remittance ID, amounts, status and any denial reason columns in ``eobs_df``.
    """
    denial_reason_cols = [name for name in DENIAL_REASON if name in eobs_df.columns]
    remittances_df = eobs_df.select(
        *EOB_KEY,
        "paid_amount",
        "denied_amount",
        "adjudication_status",
        *denial_reason_cols
    )
    status = F.coalesce("adjudication_status", F.lit(NO_STATUS))
    return join_one_to_many(
        claims_df, remittances_df, ["claim_id"], EOB_KEY, "left", in_ranges
    ).withColumns(
        {
            "paid_amount": zero_if_null("paid_amount"),
            "denied_amount": zero_if_null("denied_amount"),
            "variance_amount": variance(),
            "adjudication_status": status,
            "is_exception": F.col("eob_id").isNull()
            | status.isin(*OPEN_STATUSES)
            | (F.abs(variance()) > TOLERANCE),
        }
    )


def find_exceptions(
    claims_df: DataFrame,
    eobs_df: DataFrame,
    as_of: date | None = None,
    in_ranges: bool = False,
) -> DataFrame:
    """Return the rows that :func:`reconcile_claims` flags as exceptions, with AR aging columns."""
    return with_ar_aging(
        reconcile_claims(claims_df, eobs_df, in_ranges)
        .filter("is_exception")
        .drop("is_exception"),
        as_of,
    )


def build_recon_exceptions(
    fiscal_claims_df: DataFrame,
    eobs_df: DataFrame,
    as_of: date | None = None,
    in_ranges: bool = False,
) -> DataFrame:
    """Build the reconciliation exception table, with the refresh timestamp in ``_gold_ts``."""
    claims_df = fiscal_claims_df.select(
        *(name for name in fiscal_claims_df.columns if name in _EXCEPTION_COLUMNS)
    )
    exceptions_df = find_exceptions(claims_df, eobs_df, as_of, in_ranges)
    return exceptions_df.select(
        *_EXCEPTION_COLUMNS, F.current_timestamp().alias("_gold_ts")
    )


def build_fiscal_calendar(
    spark: SparkSession,
    start_date: date = CALENDAR_START,
    end_date: date = CALENDAR_END,
) -> DataFrame:
    """Return one row per day from ``start_date`` to ``end_date`` inclusive. ``day_of_week`` starts at 1 for Sunday."""
    offsets_df = spark.range((end_date - start_date).days + 1, numPartitions=1)
    calendar_date = F.date_add(F.lit(start_date), F.col("id").cast("int"))
    return offsets_df.select(
        calendar_date.alias("calendar_date"),
        F.year(calendar_date).alias("calendar_year"),
        F.month(calendar_date).alias("calendar_month"),
        fiscal_year(calendar_date).alias("fiscal_year"),
        fiscal_period(calendar_date).alias("fiscal_period"),
        F.format_string("P%02d", fiscal_period(calendar_date)).alias(
            "fiscal_period_label"
        ),
        fiscal_quarter(calendar_date).alias("fiscal_quarter"),
        F.date_format(calendar_date, "MMMM yyyy").alias("month_name"),
        F.dayofweek(calendar_date).alias("day_of_week"),
        (F.weekday(calendar_date) >= 5).alias("is_weekend"),
    )

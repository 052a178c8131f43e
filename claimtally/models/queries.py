"""Predefined model runs over a data folder. Trained models are stored under ``target``, or in a scratch folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimtally.models import forecast, segments, yields
from claimtally.plans.books import Books
from claimtally.reports.balances import (
    AMOUNT_COLUMNS,
    claim_balances,
    days_to_pay,
    first_payment_date,
    with_outcome,
)
from claimtally.sources.scratch import materialize, target_folder

# Claims with a service date before this cutoff are used for training; the rest are scored.
SCORING_START_DATE = date(2024, 10, 1)

# Start dates of the payment history and the forecast, both Mondays.
HISTORY_START_DATE = date(2022, 7, 4)
FORECAST_START_DATE = date(2025, 3, 31)
FORECAST_WEEKS = 8


def _get_claim_balances(books: Books, *claim_columns: str) -> DataFrame:
    return claim_balances(
        books.claims.current("billed_amount", *claim_columns),
        books.eobs.current(*AMOUNT_COLUMNS),
    )


def cash_forecast(
    spark: SparkSession,
    data_dir: str,
    history_start: date = HISTORY_START_DATE,
    first_week: date = FORECAST_START_DATE,
    weeks: int = FORECAST_WEEKS,
) -> DataFrame:
    """Return forecast and actual weekly payments for each payer."""
    eobs = Books(spark, data_dir).eobs.current(
        "payer_id", "payment_date", "paid_amount"
    )
    return forecast.weekly_cash_forecast(eobs, history_start, first_week, weeks)


def provider_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster providers into five segments by collection performance."""
    return segments.segment_providers(
        _get_claim_balances(Books(spark, data_dir), "provider_npi")
    )


def payer_yield_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate payer and procedure yield factors, each adjusted for the other's effect."""
    return yields.fit_yield_factors(
        _get_claim_balances(Books(spark, data_dir), "payer_id", "procedure_code")
    )

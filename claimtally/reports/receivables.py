"""Accounts receivable (AR) and cash reports over time.

Remittances are pre-aggregated by claim and month before being joined to claims, and every window runs over daily or
monthly totals. The number of rows per join key or window partition is therefore bounded by the calendar.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimtally.functions.dates import (
    aging_bucket,
    days_outstanding,
    fiscal_year,
    month_number,
    utc_date,
)
from claimtally.functions.money import (
    TOLERANCE,
    TOTAL_TYPE,
    applied_amount,
    cast_to_total,
    percent,
    rounded_quotient,
    share,
    total,
)
from claimtally.reports.balances import AMOUNT_COLUMNS, TOTAL_COLUMNS

TRAILING_DAYS = 30
RECOVERY_DAYS = 365


def _posting_date() -> Column:
    """Return a remittance's payment date, falling back to the UTC date of its source file."""
    return F.coalesce("payment_date", utc_date("_source_ts"))


def _month_offset(first_month: date, date_col: Column | str) -> Column:
    return month_number(date_col) - month_number(F.lit(first_month))


def rollforward(
    claims: DataFrame, eobs: DataFrame, first_month: date, months: int
) -> DataFrame:
    """Compute opening balance, activity and closing balance per billed payer for ``months`` months from ``first_month``."""

    def month_index(date_col: Column | str) -> Column:
        # Clamp dates before the reporting period to month -1, and dates after it to one past the last month.
        return F.least(
            F.greatest(_month_offset(first_month, date_col), F.lit(-1)), F.lit(months)
        ).alias("month")

    sum_exprs = (
        F.sum(amount).alias(name)
        for amount, name in zip(AMOUNT_COLUMNS, TOTAL_COLUMNS, strict=True)
    )
    postings = eobs.groupBy("claim_id", month_index(_posting_date())).agg(*sum_exprs)
    credits = postings.join(claims.select("claim_id", "payer_id"), "claim_id").drop(
        "claim_id"
    )
    charges = claims.select(
        "payer_id",
        month_index("service_date"),
        F.col("billed_amount").alias("billed_total"),
    )
    month_spine = (
        claims.select("payer_id")
        .distinct()
        .withColumn("month", F.explode(F.sequence(F.lit(0), F.lit(months - 1))))
    )

    activity = charges.unionByName(credits, allowMissingColumns=True).unionByName(
        month_spine, allowMissingColumns=True
    )
    monthly = activity.groupBy("payer_id", "month").agg(
        *(total(c).alias(c) for c in ("billed_total", *TOTAL_COLUMNS))
    )
    net_change = (
        F.col("billed_total")
        - F.col("paid_total")
        - F.col("denied_total")
        - F.col("adjusted_total")
    )
    balances = monthly.withColumn(
        "closing",
        F.sum(net_change).over(Window.partitionBy("payer_id").orderBy("month")),
    )
    return balances.filter(F.col("month").between(0, months - 1)).select(
        "payer_id",
        F.add_months(F.lit(first_month.replace(day=1)), "month").alias("month_start"),
        (F.col("closing") - net_change).cast(TOTAL_TYPE).alias("opening_balance"),
        "billed_total",
        *TOTAL_COLUMNS,
        F.col("closing").cast(TOTAL_TYPE).alias("closing_balance"),
    )


def collection_metrics(balances: DataFrame, trailing_months: int = 3) -> DataFrame:
    """Compute two standard collection metrics from a :func:`rollforward`, over a window of ``trailing_months`` months.

    ``days_in_receivables`` is the closing balance divided by average daily charges. ``net_collection_rate`` is
    payments as a percentage of charges net of contractual adjustments.
    """
    window = (
        Window.partitionBy("payer_id")
        .orderBy("month_start")
        .rowsBetween(1 - trailing_months, 0)
    )
    billed, paid, adjusted = (
        F.sum(name).over(window)
        for name in ("billed_total", "paid_total", "adjusted_total")
    )
    days_in_window = F.sum(F.day(F.last_day("month_start"))).over(window)
    return balances.select(
        "payer_id",
        "month_start",
        "closing_balance",
        rounded_quotient(F.col("closing_balance") * days_in_window, billed, 2)
        .cast(TOTAL_TYPE)
        .alias("days_in_receivables"),
        percent(paid, billed - adjusted).alias("net_collection_rate"),
    )


def credit_balances(
    claims: DataFrame, eobs: DataFrame, as_of: date | None, refund_days: int = 60
) -> DataFrame:
    """Return claims that are overpaid on ``as_of``, with the date each most recently went into credit.

    Overpayments have a refund deadline; ``refund_overdue`` flags those older than ``refund_days``.
    """
    posted = eobs.filter(days_outstanding(_posting_date(), as_of) >= 0)
    daily = posted.groupBy("claim_id", _posting_date().alias("day")).agg(
        F.sum(applied_amount()).alias("applied")
    )
    credit = F.sum("applied").over(
        Window.partitionBy("claim_id").orderBy("day")
    ) - F.col("billed_amount")
    running_balances = daily.join(claims, "claim_id").withColumn("credit", credit)
    enters_credit = (F.col("credit") > TOLERANCE) & (
        F.col("credit") - F.col("applied") <= TOLERANCE
    )
    latest_balances = running_balances.groupBy("claim_id", "payer_id").agg(
        F.max_by("credit", "day").cast(TOTAL_TYPE).alias("credit_amount"),
        F.max(F.when(enters_credit, F.col("day"))).alias("in_credit_since"),
    )
    days_in_credit = days_outstanding("in_credit_since", as_of)
    overpaid = latest_balances.filter(F.col("credit_amount") > TOLERANCE)
    return overpaid.withColumns(
        {
            "days_in_credit": days_in_credit,
            "refund_overdue": days_in_credit > refund_days,
        }
    )


def month_end_aging(
    claims: DataFrame, eobs: DataFrame, first_month: date, months: int
) -> DataFrame:
    """Aggregate open claims and balances by aging bucket at each month end, for ``months`` months from ``first_month``.

    A claim's balance only changes in months with a posting, so it is computed for those months and forward-filled
    until the next posting. Intervals in which the claim is settled are never exploded.
    """

    def month_index(date_col: Column | str) -> Column:
        return F.greatest(_month_offset(first_month, date_col), F.lit(0)).alias("month")

    charges = claims.select(
        "claim_id",
        month_index("service_date"),
        F.col("billed_amount").alias("net"),
        "service_date",
    )
    credits = eobs.select(
        "claim_id", month_index(_posting_date()), (-applied_amount()).alias("net")
    )
    activity = charges.unionByName(credits, allowMissingColumns=True).filter(
        F.col("month") < months
    )
    monthly = activity.groupBy("claim_id", "month").agg(
        F.sum("net").alias("net"), F.max("service_date").alias("served")
    )

    window = Window.partitionBy("claim_id").orderBy("month")
    intervals = monthly.select(
        F.sum("net").over(window).alias("balance"),
        F.max("served").over(window).alias("service_date"),
        F.col("month").alias("start"),
        F.lead("month", default=months).over(window).alias("stop"),
    )
    balance = F.col("balance")
    open_intervals = intervals.filter(
        F.col("service_date").isNotNull() & (F.abs(balance) > TOLERANCE)
    )
    snapshots = open_intervals.withColumn(
        "month", F.explode(F.sequence("start", F.col("stop") - 1))
    ).withColumn("month_end", F.last_day(F.add_months(F.lit(first_month), "month")))
    bucket = aging_bucket(F.datediff("month_end", "service_date"))
    return snapshots.groupBy("month_end", bucket.alias("ar_aging_bucket")).agg(
        F.count("*").alias("open_claim_count"),
        total(F.when(balance > 0, balance)).alias("debit_balance"),
        total(F.when(balance < 0, balance)).alias("credit_balance"),
    )


def estimate_doubtful_allowance(
    claims: DataFrame, eobs: DataFrame, as_of: date, first_month: date, months: int
) -> DataFrame:
    """Compute open balances on ``as_of`` and their allowance for doubtful accounts, per payer and aging bucket.

    Loss rates come from month-end balances for the same payer and bucket over ``months`` months from
    ``first_month``. Any part of such a balance not paid within ``RECOVERY_DAYS`` counts as a loss.
    """
    month_ends = F.transform(
        F.sequence(F.lit(0), F.lit(months - 1)),
        lambda offset: F.last_day(F.add_months(F.lit(first_month), offset)),
    )

    # Bound each claim's postings array: clamp early postings to one date and drop those too late to affect the result.
    posting_day = F.greatest(_posting_date(), F.lit(min(first_month, as_of))).alias(
        "day"
    )
    eobs_in_range = eobs.filter(
        posting_day
        <= F.greatest(F.date_add(F.array_max(month_ends), RECOVERY_DAYS), F.lit(as_of))
    )
    daily = eobs_in_range.groupBy("claim_id", posting_day).agg(
        total(applied_amount()).alias("applied"), total("paid_amount").alias("paid")
    )
    postings = daily.groupBy("claim_id").agg(
        F.collect_list(F.struct("day", "applied", "paid")).alias("postings")
    )

    def sum_postings(
        amount_field: str, predicate: Callable[[Column], Column]
    ) -> Column:
        """Sum the claim's postings whose offset in days from the close date satisfies ``predicate``."""
        filtered = F.filter(
            "postings", lambda posting: predicate(F.datediff(posting["day"], "close"))
        )
        zero = F.lit(0).cast(TOTAL_TYPE)
        return cast_to_total(
            F.aggregate(
                filtered, zero, lambda acc, posting: acc + posting[amount_field]
            )
        )

    close_dates = F.posexplode(F.array_prepend(month_ends, F.lit(as_of))).alias(
        "number", "close"
    )
    balance = F.col("balance")
    is_historical = F.col("number") > 0
    snapshots = (
        claims.join(postings, "claim_id", "left")
        .select("*", close_dates)
        .filter("service_date <= close")
        .withColumn(
            "balance",
            F.col("billed_amount") - sum_postings("applied", lambda days: days <= 0),
        )
        .filter(balance > TOLERANCE)
    )
    recovery = F.least(
        F.greatest(
            sum_postings("paid", lambda days: days.between(1, RECOVERY_DAYS)), F.lit(0)
        ),
        balance,
    )
    buckets = snapshots.groupBy(
        "payer_id",
        aging_bucket(F.datediff("close", "service_date")).alias("ar_aging_bucket"),
    ).agg(
        F.count_if(~is_historical).alias("open_claim_count"),
        total(F.when(~is_historical, balance)).alias("open_balance"),
        total(F.when(is_historical, balance)).alias("history_balance"),
        total(F.when(is_historical, recovery)).alias("history_recovered"),
    )
    loss_rate = share(
        F.col("history_balance") - F.col("history_recovered"), F.col("history_balance")
    )
    metrics = {"loss_share": loss_rate, "allowance": F.col("open_balance") * loss_rate}
    return buckets.filter("open_claim_count > 0").withColumns(metrics)


def cash_calendar(calendar: DataFrame, eobs: DataFrame) -> DataFrame:
    """Compute posted cash for every day of the fiscal calendar, with trailing 30-day and fiscal year-to-date totals."""
    daily_cash = eobs.groupBy(F.col("payment_date").alias("calendar_date")).agg(
        F.count("*").alias("eobs"), F.sum("paid_amount").alias("paid")
    )
    # The window is partitioned by fiscal year, so replicate each year's last days into the next for the trailing total.
    window_years = F.sequence(
        "fiscal_year", fiscal_year(F.date_add("calendar_date", TRAILING_DAYS - 1))
    )
    days = calendar.join(daily_cash, "calendar_date", "left").withColumn(
        "window_year", F.explode(window_years)
    )
    is_same_year = F.col("window_year") == F.col("fiscal_year")
    window = Window.partitionBy("window_year").orderBy(F.unix_date("calendar_date"))
    metrics = {
        "eob_count": F.coalesce("eobs", F.lit(0)),
        "paid_total": cast_to_total("paid"),
        "paid_last_30_days": cast_to_total(
            F.sum("paid").over(window.rangeBetween(1 - TRAILING_DAYS, 0))
        ),
        "paid_fiscal_ytd": cast_to_total(
            F.sum(F.when(is_same_year, F.col("paid"))).over(window)
        ),
    }
    calendar_columns = (
        "calendar_date",
        "fiscal_year",
        "fiscal_period_label",
        "is_weekend",
    )
    return (
        days.withColumns(metrics)
        .filter(is_same_year)
        .select(*calendar_columns, *metrics)
    )


def charge_calendar(calendar: DataFrame, claims: DataFrame) -> DataFrame:
    """Return the full fiscal calendar and its attributes, with claim counts and charges by service date."""
    daily_charges = claims.groupBy(F.col("service_date").alias("calendar_date")).agg(
        F.count("*").alias("claim_count"), F.sum("billed_amount").alias("billed_total")
    )
    days = calendar.join(daily_charges, "calendar_date", "left")
    return days.fillna({"claim_count": 0}).withColumn(
        "billed_total", cast_to_total("billed_total")
    )


def year_over_year(fiscal_claims: DataFrame) -> DataFrame:
    """Compute each provider organisation's charges by fiscal period and year to date, with year-over-year growth."""
    periods = fiscal_claims.groupBy(
        "provider_organization", "fiscal_year", "fiscal_period"
    ).agg(total("billed_amount").alias("billed_total"))
    # Replicate each period into the following year to serve as its prior-year comparison.
    both_years = periods.withColumn(
        "report_year", F.explode(F.array("fiscal_year", F.col("fiscal_year") + 1))
    )
    is_same_year = F.col("report_year") == F.col("fiscal_year")
    billed = F.col("billed_total")
    ytd_window = Window.partitionBy("provider_organization", "report_year").orderBy(
        "fiscal_period"
    )
    ytd_totals = {
        "billed_ytd": cast_to_total(
            F.sum(F.when(is_same_year, billed)).over(ytd_window)
        ),
        "prior_billed_ytd": cast_to_total(
            F.sum(F.when(~is_same_year, billed)).over(ytd_window)
        ),
    }
    growth = percent(
        F.col("billed_ytd") - F.col("prior_billed_ytd"), F.col("prior_billed_ytd")
    )
    return (
        both_years.withColumns(ytd_totals)
        .filter(is_same_year)
        .select(*periods.columns, *ytd_totals, growth.alias("growth_rate"))
    )


def lag_triangle(claims: DataFrame, eobs: DataFrame) -> DataFrame:
    """Aggregate payments by service month and lag in months, with cumulative totals and their share of charges."""
    cohorts = claims.select(
        "claim_id",
        F.trunc("service_date", "month").alias("service_month"),
        "billed_amount",
    )
    dated_eobs = eobs.filter("payment_date IS NOT NULL")
    payments = dated_eobs.groupBy(
        "claim_id", month_number("payment_date").alias("paid_in")
    ).agg(F.sum("paid_amount").alias("paid"))
    lag_months = F.greatest(F.col("paid_in") - month_number("service_month"), F.lit(0))
    by_cohort_and_lag = payments.join(cohorts, "claim_id").groupBy(
        "service_month", lag_months.alias("lag_months")
    )
    cumulative = F.sum("paid_total").over(
        Window.partitionBy("service_month").orderBy("lag_months")
    )
    triangle = by_cohort_and_lag.agg(total("paid").alias("paid_total")).withColumn(
        "cumulative_paid", cumulative
    )
    cohort_totals = cohorts.groupBy("service_month").agg(
        total("billed_amount").alias("cohort_billed")
    )
    collected_share = share(F.col("cumulative_paid"), F.col("cohort_billed"))
    return triangle.join(cohort_totals, "service_month").withColumn(
        "collected_share", collected_share
    )

"""Report entry points over a data directory. Each selects the input columns and reporting dates for its report."""

from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimtally.plans import gold
from claimtally.plans.books import MAY_CLOSE, MAY_CUTOFF, YEAR_END, Books, Feed
from claimtally.reports import (
    balances,
    billing,
    denials,
    duplicates,
    history,
    matching,
    parties,
    receivables,
    sketches,
    timelines,
    worklists,
)
from claimtally.reports.balances import AMOUNT_COLUMNS
from claimtally.sources.scratch import target_folder
from claimtally.sources.stored import ReplacedTable

# Monthly reports cover three fiscal years by default. The first two are mature: they have had a year to be paid.
FIRST_MONTH = date(2022, 7, 1)
MONTHS = 36
MATURED_MONTHS = 24

_OUTCOME_INPUTS = ("payment_date", "paid_amount", "adjudication_status")


def claim_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each claim as open, overpaid, settled or unanswered, based on the total of its remittances."""
    books = Books(spark, data_dir)
    claims = books.claims.current(
        "payer_id", "provider_npi", "service_date", "billed_amount"
    )
    return balances.claim_balances(claims, books.eobs.current(*AMOUNT_COLUMNS))


def claim_payment_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each claim's remittances in order, with the running balance."""
    books = Books(spark, data_dir)
    return balances.payment_ledger(
        books.claims.current("billed_amount"),
        books.eobs.current("payment_date", *AMOUNT_COLUMNS),
    )


def eob_variance_as_billed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each remittance with its point-in-time claim version, to separate underpayment from later rebilling."""
    books = Books(spark, data_dir)
    eobs = books.eobs.current("_source_ts", "paid_amount", "denied_amount")
    return balances.variance_as_billed(books.claims.valid, eobs)


def underpayments_against_norm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find claims paid well below the payer's typical payment for the same procedure."""
    books = Books(spark, data_dir)
    claims = books.claims.current("payer_id", "procedure_code", "billed_amount")
    return balances.find_underpayments(claims, books.eobs.current("paid_amount"))


def unsubmitted_claims(
    spark: SparkSession, data_dir: str, as_of: date | None = YEAR_END
) -> DataFrame:
    """Return current claims that have no remittance, with AR aging."""
    books = Books(spark, data_dir)
    claims = books.claims.current(
        "provider_npi",
        "payer_id",
        "payer_name",
        "service_date",
        "submission_date",
        "billed_amount",
    )
    return matching.find_claims_without_remittance(claims, books.eobs.valid, as_of)


def orphan_eobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return remittances excluded from the gold layer because their claim is unknown or was dropped."""
    books = Books(spark, data_dir)
    eobs = books.eobs.current(
        "payer_id", "payment_date", "paid_amount", "adjudication_status"
    )
    return matching.find_orphan_remittances(books.claims.judged(), eobs)


def orphan_eob_rematch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match orphan remittances to claims on the normalized claim ID, to recover unapplied cash."""
    books = Books(spark, data_dir)
    eobs = books.eobs.current("paid_amount", "denied_amount")
    return matching.rematch_orphans(books.claims.current("billed_amount"), eobs)


def remittance_deposits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the expected bank deposit for each remittance advice, and the amount not applied to any claim."""
    books = Books(spark, data_dir)
    return matching.expected_deposits(
        books.claims.valid,
        books.eobs.current("payer_id", "payment_date", "paid_amount"),
    )


def payer_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate remittances sent by a payer other than the billed payer."""
    books = Books(spark, data_dir)
    return matching.payer_mismatches(
        books.claims.current("payer_id"), books.eobs.current("payer_id", "paid_amount")
    )


def payment_reversal_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each reversal to its original payment."""
    return matching.match_reversals(
        Books(spark, data_dir).eobs.current("payment_date", "paid_amount")
    )


def duplicate_claim_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find visits billed under more than one claim ID, with the amount paid on each."""
    books = Books(spark, data_dir)
    claims = books.claims.current(
        *duplicates.VISIT_KEY, "submission_date", "billed_amount"
    )
    return duplicates.find_duplicate_claims(claims, books.eobs.current("paid_amount"))


def duplicate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments with the same claim, date and amount but different remittance IDs."""
    return duplicates.find_duplicate_payments(
        Books(spark, data_dir).eobs.current("payer_id", "payment_date", "paid_amount")
    )


def claims_version_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 claim history, with the validity interval of each version."""
    claims = Books(spark, data_dir).claims
    claim_history = history.build_scd2_history(
        claims.valid, claims.silver.keys, claims.content_columns
    )
    return ReplacedTable(target_folder(spark, target) / "claim_history").replace(
        claim_history
    )


def out_of_order_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records in both feeds that were ingested after a newer version of the same key."""
    timestamp_columns = ("_ingest_ts", "_source_ts")
    claims, eobs = (
        feed.valid.select(
            F.lit(feed.name).alias("feed"), *feed.silver.keys, *timestamp_columns
        )
        for feed in Books(spark, data_dir).feeds
    )
    return history.find_late_arrivals(
        claims.unionByName(eobs, allowMissingColumns=True), ["feed", *gold.EOB_KEY]
    )


def source_file_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count received records by outcome for each feed and source file."""
    feed_counts = (
        history.reconcile_source_files(
            feed.judged(), feed.current(), feed.silver.keys
        ).select(F.lit(feed.name).alias("feed"), "*")
        for feed in Books(spark, data_dir).feeds
    )
    return reduce(DataFrame.union, feed_counts)


def ar_aging_matrix(
    spark: SparkSession, data_dir: str, as_of: date | None = YEAR_END
) -> DataFrame:
    """Build the AR aging report: one row per payer, with outstanding amounts pivoted by aging bucket."""
    return worklists.build_aging_matrix(Books(spark, data_dir).exceptions(as_of))


def exception_worklist_top(
    spark: SparkSession, data_dir: str, as_of: date | None = YEAR_END
) -> DataFrame:
    """Return each payer's top 25 claims by outstanding amount, for follow-up."""
    return worklists.build_worklist(Books(spark, data_dir).exceptions(as_of))


def exception_audit_sample(
    spark: SparkSession, data_dir: str, as_of: date | None = YEAR_END, seed: int = 0
) -> DataFrame:
    """Draw a reproducible stratified sample of exception claims for manual audit: ten per payer and aging bucket."""
    return worklists.audit_sample(Books(spark, data_dir).exceptions(as_of), seed)


def exceptions_point_in_time(
    spark: SparkSession,
    data_dir: str,
    cut_off: datetime = MAY_CUTOFF,
    as_of: date | None = MAY_CLOSE,
) -> DataFrame:
    """Return the exceptions as of an earlier close, using only records ingested before ``cut_off``."""
    exceptions = Books(spark, data_dir).known_at(cut_off).exceptions(as_of)
    amount_columns = (
        "billed_amount",
        "paid_amount",
        "denied_amount",
        "variance_amount",
    )
    return exceptions.select(
        *gold.EOB_KEY,
        "payer_id",
        *amount_columns,
        "adjudication_status",
        "days_outstanding",
        "ar_aging_bucket"
    )


def exception_bucket_migration(
    spark: SparkSession,
    data_dir: str,
    cut_off: datetime = MAY_CUTOFF,
    earlier_close: date = MAY_CLOSE,
    as_of: date | None = YEAR_END,
) -> DataFrame:
    """Report claim transitions between aging buckets since an earlier close, including opened and resolved claims."""
    books = Books(spark, data_dir)
    return worklists.bucket_migration(
        books.known_at(cut_off).exceptions(earlier_close), books.exceptions(as_of)
    )


def exception_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each claim became an exception, was resolved and was reopened."""
    books = Books(spark, data_dir)
    return timelines.exception_episodes(books.claims.valid, books.eobs.valid)


def closed_month_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late and corrected records changed each month's charges and cash between closes."""

    def build_restatements(feed: Feed, date_col: str) -> DataFrame:
        changes = timelines.restatements(
            feed.valid, feed.silver.keys, date_col, feed.silver.control_total
        )
        return changes.select(F.lit(feed.name).alias("feed"), "*")

    books = Books(spark, data_dir)
    return build_restatements(books.claims, "service_date").union(
        build_restatements(books.eobs, "payment_date")
    )


def ar_rollforward(
    spark: SparkSession,
    data_dir: str,
    first_month: date = FIRST_MONTH,
    months: int = MONTHS,
) -> DataFrame:
    """Roll AR forward by payer and month: opening balance, charges, payments, denials, adjustments, closing balance."""
    books = Books(spark, data_dir)
    claims = books.claims.current("payer_id", "service_date", "billed_amount")
    eobs = books.eobs.current("payment_date", "_source_ts", *AMOUNT_COLUMNS)
    return receivables.rollforward(claims, eobs, first_month, months)


def days_in_receivables(
    spark: SparkSession,
    data_dir: str,
    first_month: date = FIRST_MONTH,
    months: int = MONTHS,
) -> DataFrame:
    """Compute days in AR and the net collection rate by payer and month."""
    return receivables.collection_metrics(
        ar_rollforward(spark, data_dir, first_month, months)
    )


def credit_balance_aging(
    spark: SparkSession, data_dir: str, as_of: date | None = YEAR_END
) -> DataFrame:
    """Return overpaid claims with the age of the credit balance and an overdue refund flag."""
    books = Books(spark, data_dir)
    eobs = books.eobs.current("payment_date", "_source_ts", *AMOUNT_COLUMNS)
    return receivables.credit_balances(
        books.claims.current("payer_id", "billed_amount"), eobs, as_of
    )


def ar_month_end_aging(
    spark: SparkSession,
    data_dir: str,
    first_month: date = FIRST_MONTH,
    months: int = MONTHS,
) -> DataFrame:
    """Compute AR aging at each month end, over three fiscal years by default."""
    books = Books(spark, data_dir)
    claims = books.claims.current("service_date", "billed_amount")
    eobs = books.eobs.current("payment_date", "_source_ts", *AMOUNT_COLUMNS)
    return receivables.month_end_aging(claims, eobs, first_month, months)


def receivables_allowance(
    spark: SparkSession,
    data_dir: str,
    as_of: date = YEAR_END,
    first_month: date = FIRST_MONTH,
    months: int = MATURED_MONTHS,
) -> DataFrame:
    """Estimate the allowance for doubtful accounts from historical loss rates by payer and aging bucket."""
    books = Books(spark, data_dir)
    claims = books.claims.current("payer_id", "service_date", "billed_amount")
    eobs = books.eobs.current("payment_date", "_source_ts", *AMOUNT_COLUMNS)
    return receivables.estimate_doubtful_allowance(
        claims, eobs, as_of, first_month, months
    )


def daily_cash_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report posted cash for every day of the fiscal calendar, with trailing and year-to-date totals."""
    eobs = Books(spark, data_dir).eobs.current("payment_date", "paid_amount")
    return receivables.cash_calendar(gold.build_fiscal_calendar(spark), eobs)


def daily_charge_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full fiscal calendar and its attributes, with claim counts and charges by service date."""
    claims = Books(spark, data_dir).claims.current("service_date", "billed_amount")
    return receivables.charge_calendar(gold.build_fiscal_calendar(spark), claims)


def fiscal_year_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each provider organisation's fiscal year-to-date charges with the same period of the prior year."""
    return receivables.year_over_year(Books(spark, data_dir).charges())


def charge_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each payer's change in charges between fiscal years into volume, price and procedure mix effects."""
    claims = Books(spark, data_dir).claims.current(
        "payer_id", "procedure_code", "service_date", "billed_amount"
    )
    return billing.charge_bridge(claims)


def filing_lag_denials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each payer's denials by the lag from service to submission, to show the cost of late filing."""
    books = Books(spark, data_dir)
    claims = books.claims.current(
        "payer_id", "service_date", "submission_date", "billed_amount"
    )
    return billing.filing_lags(
        claims, books.eobs.current("adjudication_status", *AMOUNT_COLUMNS)
    )


def claim_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields each provider organisation corrects after billing, and the effect on its charges."""
    claims = Books(spark, data_dir).claims
    return billing.summarize_corrections(claims.valid, claims.content_columns)


def patient_care_spells(
    spark: SparkSession, data_dir: str, gap_days: int = 30
) -> DataFrame:
    """Group each patient's claims into episodes of care, with one statement balance per episode."""
    books = Books(spark, data_dir)
    claims = books.claims.current("patient_id", "service_date", "billed_amount")
    return billing.build_care_episodes(
        claims, books.eobs.current(*AMOUNT_COLUMNS), gap_days
    )


def collection_lag_triangle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lag triangle showing how quickly each month's charges are collected."""
    books = Books(spark, data_dir)
    claims = books.claims.current("service_date", "billed_amount")
    return receivables.lag_triangle(
        claims, books.eobs.current("payment_date", "paid_amount")
    )


def denial_reason_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each payer's denial reasons by denied amount, with their cumulative share."""
    return denials.reason_pareto(
        Books(spark, data_dir).exceptions(YEAR_END, "denial_reason_code")
    )


def denial_overturns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report overturned denials and the time to overturn, by denial reason."""
    return denials.overturns(Books(spark, data_dir).eobs.typed)


def denial_spike_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag months in which a payer's denials spike relative to the previous six months."""
    return denials.flag_denial_spikes(
        Books(spark, data_dir).eobs.current(
            "payer_id", "payment_date", "adjudication_status"
        )
    )


def approx_frequent_denials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the combinations of payer, procedure and reason that account for at least 0.2% of all denials."""
    books = Books(spark, data_dir)
    eobs = books.eobs.current("adjudication_status", "denial_reason_code")
    return denials.frequent_denials(
        books.claims.current("payer_id", "procedure_code"), eobs
    )


def denial_pattern_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine combinations of claim attributes associated with denial, as candidates for pre-billing checks."""
    books = Books(spark, data_dir)
    claims = books.claims.current(*denials.PATTERN_ATTRIBUTES, "submission_date")
    return denials.mine_denial_patterns(
        balances.with_outcome(claims, books.eobs.current(*_OUTCOME_INPUTS))
    )


def payer_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare payers across all their claims by denial rate, first-pass payment rate and days to pay."""
    books = Books(spark, data_dir)
    claims = books.claims.current("payer_id", "submission_date")
    return parties.build_payer_scorecard(
        balances.with_outcome(claims, books.eobs.current(*_OUTCOME_INPUTS))
    )


def payer_unpaid_curves(
    spark: SparkSession, data_dir: str, as_of: date | None = YEAR_END
) -> DataFrame:
    """Estimate each payer's share of unpaid claims by days since submission, including right-censored claims."""
    books = Books(spark, data_dir)
    claims = books.claims.current("payer_id", "submission_date")
    return parties.payment_survival_curves(
        balances.with_outcome(claims, books.eobs.current(*_OUTCOME_INPUTS)), as_of
    )


def provider_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up receivables to groups of provider NPIs that share organisation names."""
    books = Books(spark, data_dir)
    claims = books.claims.current(
        "provider_npi", "provider_organization", "billed_amount"
    )
    eobs = books.eobs.current("paid_amount", "denied_amount", "adjudication_status")
    return parties.provider_groups(gold.reconcile_claims(claims, eobs))


def approx_distinct_rollup(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write fine-grained exception sketches, then estimate distinct claims and patients per payer and fiscal year."""
    grain = ["payer_name", "fiscal_year", "fiscal_period", "adjudication_status"]
    distinct_sketches = sketches.build_distinct_sketches(
        Books(spark, data_dir).exceptions(YEAR_END), grain
    )
    stored_sketches = ReplacedTable(
        target_folder(spark, target) / "exception_sketches"
    ).replace(distinct_sketches)
    return sketches.roll_up_distinct(stored_sketches, ["payer_name", "fiscal_year"])


def approx_outstanding_quantiles(
    spark: SparkSession, data_dir: str, as_of: date | None = YEAR_END
) -> DataFrame:
    """Estimate percentiles of variance amount and days outstanding for each payer's exceptions."""
    return sketches.outstanding_quantiles(Books(spark, data_dir).exceptions(as_of))

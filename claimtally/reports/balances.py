"""Claim-level reconciliation, where each charge is counted once against all of its remittances."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimtally.functions.money import (
    TOLERANCE,
    TOTAL_TYPE,
    applied_amount,
    cast_to_total,
    percent,
    variance,
)
from claimtally.operators.latest import latest_per_key
from claimtally.operators.ordered import (
    SlicedWindow,
    count_before,
    max_before,
    max_overall,
    nulls_last,
    lag_value,
    sum_before,
)
from claimtally.operators.ranking import exact_percentiles
from claimtally.operators.skew import join_summary
from claimtally.plans.gold import EOB_KEY
from claimtally.sources.scratch import materialize

AMOUNT_COLUMNS = ("paid_amount", "denied_amount", "adjusted_amount")
TOTAL_COLUMNS = ("paid_total", "denied_total", "adjusted_total")


def first_payment_date() -> Column:
    """Return an aggregate expression for the date of a claim's first payment."""
    return F.min(F.when(F.col("paid_amount") > 0, F.col("payment_date"))).alias(
        "first_paid"
    )


def days_to_pay() -> Column:
    """Return the days from a claim's submission to its :func:`first_payment_date`, or null if unknown or negative."""
    days = F.datediff("first_paid", "submission_date")
    return F.when(days >= 0, days)


def claim_balances(
    claims: DataFrame, eobs: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Add remittance totals, the remaining ``balance`` and a ``balance_state`` to each claim.

    The state is ``unsubmitted`` without remittances; otherwise ``open``, ``overpaid`` or, within a cent, ``settled``.
    ``extra_aggs`` are additional aggregates over a claim's remittances, computed in the same pass.
    """
    sums = (
        F.sum(amount).alias(name)
        for amount, name in zip(AMOUNT_COLUMNS, TOTAL_COLUMNS, strict=True)
    )
    eob_totals = eobs.groupBy("claim_id").agg(
        F.count("*").alias("eob_count"), *sums, *extra_aggs
    )
    zero_filled = {"eob_count": F.coalesce("eob_count", F.lit(0))} | {
        name: cast_to_total(name) for name in TOTAL_COLUMNS
    }
    variance_amount = (
        F.col("billed_amount") - F.col("paid_total") - F.col("denied_total")
    )
    balance = variance_amount - F.col("adjusted_total")
    state = (
        F.when(F.col("eob_count") == 0, "unsubmitted")
        .when(F.col("balance") > TOLERANCE, "open")
        .when(F.col("balance") < -TOLERANCE, "overpaid")
        .otherwise("settled")
    )
    return (
        claims.join(eob_totals, "claim_id", "left")
        .withColumns(zero_filled)
        .withColumns(
            {
                "variance_amount": variance_amount.cast(TOTAL_TYPE),
                "balance": balance.cast(TOTAL_TYPE),
            }
        )
        .withColumn("balance_state", state)
    )


def with_paid_total(claims: DataFrame, eobs: DataFrame) -> DataFrame:
    """Add the net ``paid_total`` of each claim's remittances, or 0.00 if it has none."""
    paid_totals = eobs.groupBy("claim_id").agg(F.sum("paid_amount").alias("paid_total"))
    return claims.join(paid_totals, "claim_id", "left").withColumn(
        "paid_total", cast_to_total("paid_total")
    )


def with_outcome(claims: DataFrame, eobs: DataFrame) -> DataFrame:
    """Add adjudication outcome columns to each claim. They are all null for claims with no remittance.

    ``was_denied`` is true if any remittance denied the claim, and ``first_pass`` if its only remittance paid it.
    Also adds ``first_paid`` (see :func:`first_payment_date`) and :func:`days_to_pay`.
    """
    status = F.col("adjudication_status")
    outcomes = eobs.groupBy("claim_id").agg(
        (F.count_if(status == "denied") > 0).alias("was_denied"),
        ((F.count("*") == 1) & (F.count_if(status == "paid") == 1)).alias("first_pass"),
        first_payment_date(),
    )
    return claims.join(outcomes, "claim_id", "left").withColumn(
        "days_to_pay", days_to_pay()
    )


def payment_ledger(claims: DataFrame, eobs: DataFrame) -> DataFrame:
    """Return each known claim's remittances with a running balance, sequenced by payment date with nulls last.

    The charge is unioned in as the first entry of each claim's ledger to avoid a join.
    """
    postings = eobs.select(
        *EOB_KEY, "payment_date", applied_amount().alias("applied_amount")
    )
    entries = claims.select("claim_id", "billed_amount").unionByName(
        postings, allowMissingColumns=True
    )
    is_posting = F.col("eob_id").isNotNull()
    window = SlicedWindow(
        postings,
        ["claim_id"],
        [is_posting, *nulls_last("payment_date"), "eob_id"],
        identity=EOB_KEY,
    )
    ledger = window.annotate(
        entries,
        entry_no=count_before(),
        charge=max_before(F.col("billed_amount")),
        applied_before=sum_before(F.col("applied_amount")),
        previous_date=lag_value(F.col("payment_date")),
    )
    balance = F.col("charge") - F.col("applied_before") - F.col("applied_amount")
    return ledger.filter(F.col("charge").isNotNull()).select(
        *EOB_KEY,
        "entry_no",
        "payment_date",
        "applied_amount",
        balance.cast(TOTAL_TYPE).alias("running_balance"),
        F.datediff("payment_date", "previous_date").alias("days_since_previous"),
    )


def variance_as_billed(claim_versions: DataFrame, eobs: DataFrame) -> DataFrame:
    """Split each remittance's variance into its point-in-time variance and the amount restated since.

    This is an as-of join: claim versions and remittances are unioned into one timeline per claim, and each remittance
    takes the latest charge at or before its ``_source_ts``. The point-in-time values are null if there is none.
    """
    version_key = ["claim_id", "_source_ts"]
    charges = latest_per_key(
        claim_versions, version_key, "_source_ts", [*version_key, "billed_amount"]
    )
    postings = eobs.select(*EOB_KEY, "_source_ts", "paid_amount", "denied_amount")
    # Claim versions have a null eob_id, so they sort before remittances with the same timestamp.
    events = charges.unionByName(postings, allowMissingColumns=True)
    event_keys = claim_versions.select(*version_key).unionByName(
        postings, allowMissingColumns=True
    )
    window = SlicedWindow(event_keys, ["claim_id"], ["_source_ts", "eob_id"])
    version = F.when(F.col("eob_id").isNull(), F.struct("_source_ts", "billed_amount"))
    timeline = window.annotate(
        events, then=max_before(version), now=max_overall(version)
    )
    return timeline.filter(
        F.col("eob_id").isNotNull() & F.col("now").isNotNull()
    ).select(
        *EOB_KEY,
        variance("now.billed_amount").alias("variance_amount"),
        F.col("then.billed_amount").alias("billed_then"),
        variance("then.billed_amount").alias("variance_then"),
        (F.col("now.billed_amount") - F.col("then.billed_amount"))
        .cast("decimal(20,2)")
        .alias("restated_amount"),
    )


def find_underpayments(
    claims: DataFrame, eobs: DataFrame, threshold: Fraction = Fraction(4, 5)
) -> DataFrame:
    """Return paid claims whose payment rate is below ``threshold`` times the median for their payer and procedure."""
    peer_key = ["payer_id", "procedure_code"]
    eligible_claims = claims.select("claim_id", *peer_key, "billed_amount").dropna(
        subset=peer_key
    )
    paid_claims = with_paid_total(eligible_claims, eobs).filter("paid_total > 0")
    paid_rates = materialize(
        paid_claims.withColumn(
            "paid_rate", percent(F.col("paid_total"), F.col("billed_amount"))
        )
    )
    median_rates = exact_percentiles(
        paid_rates, peer_key, "paid_rate", {"usual_rate": 50}
    )
    joined = join_summary(median_rates, paid_rates, peer_key, ["claim_id"])
    underpaid = joined.filter(
        F.col("paid_rate") * threshold.denominator
        < F.col("usual_rate") * threshold.numerator
    )
    return underpaid.select(
        *paid_rates.columns, "usual_rate", F.col("value_count").alias("peer_count")
    )

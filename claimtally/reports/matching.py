"""Claim and remittance matching: unmatched records, expected deposits, payer mismatches and reversals."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimtally.functions.money import total, variance
from claimtally.operators.ordered import SlicedWindow, count_before, nulls_last
from claimtally.operators.skew import join_one_to_many
from claimtally.plans.gold import EOB_KEY, with_ar_aging


def find_claims_without_remittance(
    claims: DataFrame, eobs: DataFrame, as_of: date | None
) -> DataFrame:
    """Return claims that have no remittance, with AR aging. ``eobs`` may contain multiple versions of a remittance."""
    return with_ar_aging(
        claims.join(eobs.select("claim_id").distinct(), "claim_id", "left_anti"), as_of
    )


def find_orphan_remittances(claim_records: DataFrame, eobs: DataFrame) -> DataFrame:
    """Return remittances that have no current claim, given all claim records with their ``is_valid`` flag.

    ``orphan_reason`` is ``claim_dropped`` if only invalid versions of the claim were received, else ``claim_unknown``.
    """
    received_claims = claim_records.groupBy("claim_id").agg(
        F.bool_or("is_valid").alias("is_current")
    )
    joined = join_one_to_many(received_claims, eobs, ["claim_id"], EOB_KEY, "right")
    reason = F.when(F.col("is_current").isNull(), "claim_unknown").otherwise(
        "claim_dropped"
    )
    return joined.filter("is_current IS NOT TRUE").select(
        *eobs.columns, reason.alias("orphan_reason")
    )


def expected_deposits(claims: DataFrame, eobs: DataFrame) -> DataFrame:
    """Compute the expected bank deposit and its unapplied amount per remitting payer and remittance advice.

    Payments with no matching claim are unapplied. ``claims`` may contain multiple versions of a claim.
    """
    known_claim_ids = (
        claims.select("claim_id").distinct().withColumn("is_known", F.lit(True))
    )
    eob_lines = join_one_to_many(known_claim_ids, eobs, ["claim_id"], EOB_KEY, "right")
    paid = F.col("paid_amount")
    is_orphan = F.col("is_known").isNull()
    return eob_lines.groupBy("payer_id", "eob_id").agg(
        F.max("payment_date").alias("last_payment_date"),
        F.count("*").alias("line_count"),
        F.count_if(is_orphan).alias("orphan_count"),
        total(F.when(paid < 0, -paid)).alias("taken_back_total"),
        total(paid).alias("deposit_amount"),
        total(F.when(is_orphan, paid)).alias("unapplied_amount"),
    )


def _normalize_claim_id(col_name: str) -> Column:
    """Keep only an ID's ASCII letters and digits, in upper case. Return null if there are none."""
    return F.nullif(F.upper(F.regexp_replace(col_name, "[^A-Za-z0-9]", "")), F.lit(""))


def rematch_orphans(claims: DataFrame, eobs: DataFrame) -> DataFrame:
    """Match orphan remittances to claims on the normalized claim ID, ignoring case, whitespace and punctuation.

    Ambiguous IDs are left unmatched; ``candidate_count`` is the number of claims with the same normalized ID.
    """
    claim_lookup = claims.groupBy(
        _normalize_claim_id("claim_id").alias("plain_id")
    ).agg(
        F.count("*").alias("candidates"),
        F.max(F.struct("claim_id", "billed_amount")).alias("claim"),
    )
    eob_claim_ids = eobs.select("claim_id").distinct()
    orphan_ids = eob_claim_ids.join(claims, "claim_id", "left_anti").withColumn(
        "plain_id", _normalize_claim_id("claim_id")
    )
    candidate_matches = join_one_to_many(
        claim_lookup, orphan_ids, ["plain_id"], ["claim_id"], "right"
    )
    is_unique_match = F.col("candidates") == 1
    return join_one_to_many(candidate_matches, eobs, ["claim_id"], EOB_KEY).select(
        *EOB_KEY,
        "paid_amount",
        F.coalesce("candidates", F.lit(0)).alias("candidate_count"),
        F.when(is_unique_match, F.col("claim.claim_id")).alias("matched_claim_id"),
        F.when(is_unique_match, variance("claim.billed_amount")).alias(
            "variance_amount"
        ),
    )


def payer_mismatches(claims: DataFrame, eobs: DataFrame) -> DataFrame:
    """Aggregate remittance count, claim count and amount paid per mismatched pair of billed and remitting payer."""
    remittance_totals = eobs.groupBy(
        "claim_id", F.col("payer_id").alias("remitting_payer_id")
    ).agg(F.count("*").alias("eobs"), F.sum("paid_amount").alias("paid"))
    billed_payers = claims.select(
        "claim_id", F.col("payer_id").alias("billed_payer_id")
    )
    return (
        billed_payers.join(remittance_totals, "claim_id")
        .filter("billed_payer_id != remitting_payer_id")
        .groupBy("billed_payer_id", "remitting_payer_id")
        .agg(
            F.sum("eobs").alias("eob_count"),
            F.count("*").alias("claim_count"),
            total("paid").alias("paid_total"),
        )
    )


def match_reversals(eobs: DataFrame) -> DataFrame:
    """Match reversals one-to-one to their original payments.

    For each claim and amount, the nth reversal by date is paired with the nth payment, if there is one.
    """
    transactions = eobs.select(*EOB_KEY, "payment_date", "paid_amount").filter(
        "paid_amount != 0"
    )
    window = SlicedWindow(
        transactions,
        ["claim_id", "paid_amount"],
        [*nulls_last("payment_date"), "eob_id"],
        identity=EOB_KEY,
    )
    numbered = window.annotate(transactions, nth=count_before())
    transaction = F.struct("eob_id", "paid_amount", "payment_date")
    amount = F.col("paid_amount")
    pairs = numbered.groupBy("claim_id", F.abs(amount), "nth").agg(
        F.max(F.when(amount < 0, transaction)).alias("reversal"),
        F.max(F.when(amount > 0, transaction)).alias("payment"),
    )
    return pairs.filter("reversal IS NOT NULL").select(
        "claim_id",
        "reversal.eob_id",
        "reversal.paid_amount",
        F.col("payment.eob_id").alias("matched_eob_id"),
        F.datediff("reversal.payment_date", "payment.payment_date").alias(
            "days_to_reversal"
        ),
    )

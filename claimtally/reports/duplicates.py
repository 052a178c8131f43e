"""Detect duplicate claims and payments. Duplicate groups are aggregated, never expanded into pairs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimtally.functions.money import TOTAL_TYPE
from claimtally.operators.ordered import nulls_last
from claimtally.operators.skew import join_one_to_many
from claimtally.reports.balances import with_paid_total

VISIT_KEY = ("patient_id", "provider_npi", "service_date", "procedure_code")


def find_duplicate_claims(claims: DataFrame, eobs: DataFrame) -> DataFrame:
    """Return claims that share a visit key, each with its paid total and the id of the earliest submitted claim."""
    visits = claims.select(
        "claim_id", *VISIT_KEY, "submission_date", "billed_amount"
    ).dropna(subset=list(VISIT_KEY))
    first_submitted = F.min(F.struct(*nulls_last("submission_date"), "claim_id"))[
        "claim_id"
    ]
    groups = visits.groupBy(*VISIT_KEY).agg(
        first_submitted.alias("original_claim_id"), F.count("*").alias("group_size")
    )
    duplicates = join_one_to_many(
        groups.filter("group_size > 1"), visits, VISIT_KEY, ["claim_id"]
    )
    return with_paid_total(
        duplicates.select(
            "claim_id", "original_claim_id", "group_size", "billed_amount"
        ),
        eobs,
    )


def find_duplicate_payments(eobs: DataFrame) -> DataFrame:
    """Return groups of remittances with the same claim, payer, payment date and amount, with the excess paid."""
    payments = eobs.filter("paid_amount > 0 AND payment_date IS NOT NULL")
    groups = payments.groupBy(
        "claim_id", "payer_id", "payment_date", "paid_amount"
    ).agg(F.count("*").alias("payment_count"), F.min("eob_id").alias("first_eob_id"))
    excess = F.col("paid_amount") * (F.col("payment_count") - 1)
    return groups.filter("payment_count > 1").withColumn(
        "excess_amount", excess.cast(TOTAL_TYPE)
    )

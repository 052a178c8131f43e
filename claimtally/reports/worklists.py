"""Reports on the exception table for the staff who resolve exceptions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimtally.functions.money import TOTAL_TYPE, percent, total
from claimtally.operators.ranking import top_per_group
from claimtally.sources.scratch import materialize

_BUCKET_COLUMNS = {
    "0-30": "days_0_30",
    "31-60": "days_31_60",
    "61-90": "days_61_90",
    "91-120": "days_91_120",
    "120+": "days_over_120",
}


def _aggregate_by_claim(exceptions: DataFrame, *claim_columns: str) -> DataFrame:
    return exceptions.groupBy("claim_id", *claim_columns).agg(
        total("variance_amount").alias("outstanding"),
        F.count("*").alias("exception_rows"),
    )


def build_aging_matrix(exceptions: DataFrame) -> DataFrame:
    """Return one row per payer with its outstanding balance per aging bucket and the percentage over 90 days."""
    bucket_totals = (
        total(
            F.when(F.col("ar_aging_bucket") == bucket, F.col("variance_amount"))
        ).alias(name)
        for bucket, name in _BUCKET_COLUMNS.items()
    )
    matrix = exceptions.groupBy("payer_name").agg(
        *bucket_totals, total("variance_amount").alias("total_outstanding")
    )
    over_90 = F.col("days_91_120") + F.col("days_over_120")
    return matrix.withColumn(
        "over_90_rate", percent(over_90, F.col("total_outstanding"))
    )


def build_worklist(exceptions: DataFrame, size: int = 25) -> DataFrame:
    """Return each payer's top ``size`` claims by outstanding balance, ranking older claims first on ties."""
    outstanding_claims = _aggregate_by_claim(
        exceptions, "payer_id", "days_outstanding"
    ).filter("outstanding > 0")
    order_by = [F.desc("outstanding"), F.desc("days_outstanding"), "claim_id"]
    ranked = top_per_group(
        outstanding_claims, ["payer_id"], order_by, size, rank="work_rank"
    )
    return ranked.select(
        "payer_id",
        "work_rank",
        "claim_id",
        "outstanding",
        "days_outstanding",
        "exception_rows",
    )


def audit_sample(exceptions: DataFrame, seed: int, size: int = 10) -> DataFrame:
    """Return a stratified sample of up to ``size`` claims per payer and aging bucket; weights sum to the claim count.

    Sampling uses a hash of the seed and claim ID, so it is deterministic regardless of row order or partitioning.
    """
    stratum_columns = ["payer_id", "ar_aging_bucket"]
    claims = materialize(_aggregate_by_claim(exceptions, *stratum_columns)).withColumn(
        "stratum", F.struct(*stratum_columns)
    )
    sampled = top_per_group(
        claims,
        stratum_columns,
        [F.xxhash64(F.lit(seed), "claim_id"), "claim_id"],
        size,
        rank="draw_no",
    )
    stratum_sizes = claims.groupBy("stratum").agg(F.count("*").alias("stratum_size"))
    weight = F.col("stratum_size") / F.least("stratum_size", F.lit(size))
    return sampled.join(stratum_sizes, "stratum").select(
        *stratum_columns,
        "draw_no",
        "claim_id",
        "outstanding",
        "stratum_size",
        weight.alias("sample_weight")
    )


def bucket_migration(before: DataFrame, after: DataFrame) -> DataFrame:
    """Summarize aging bucket transitions between two exception snapshots; ``none`` means no exception."""

    def aggregate_snapshot(
        exceptions: DataFrame, bucket_alias: str, amount_alias: str
    ) -> DataFrame:
        return exceptions.groupBy("claim_id").agg(
            F.max("ar_aging_bucket").alias(bucket_alias),
            F.sum("variance_amount").cast(TOTAL_TYPE).alias(amount_alias),
        )

    claims = aggregate_snapshot(before, "from_bucket", "before").join(
        aggregate_snapshot(after, "to_bucket", "after"), "claim_id", "full"
    )
    return (
        claims.fillna("none", ["from_bucket", "to_bucket"])
        .groupBy("from_bucket", "to_bucket")
        .agg(
            F.count("*").alias("claim_count"),
            total("before").alias("outstanding_before"),
            total("after").alias("outstanding_after"),
        )
    )

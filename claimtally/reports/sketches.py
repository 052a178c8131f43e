"""Bounded-size sketches for approximating non-additive metrics: distinct counts and quantiles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2**14 registers give distinct counts a standard error of about 0.8%.
_HLL_BITS = 14

# This sketch size keeps the quantile rank error within about 0.07% of the row count.
_KLL_SIZE = 4096

_DISTINCT_COLUMNS = {"claims": "claim_id", "patients": "patient_id"}


def build_distinct_sketches(
    exceptions: DataFrame, dimensions: Sequence[str]
) -> DataFrame:
    """Compute the ``exception_rows`` count and HyperLogLog sketches of ``claims`` and ``patients`` for each group."""

    def build_hll_sketch(col_name: str) -> Column:
        # Hash first because the sketch ignores empty strings, which are valid IDs here.
        return F.hll_sketch_agg(
            F.when(F.col(col_name).isNotNull(), F.xxhash64(col_name)), _HLL_BITS
        )

    sketches = (
        build_hll_sketch(column).alias(name)
        for name, column in _DISTINCT_COLUMNS.items()
    )
    return exceptions.groupBy(*dimensions).agg(
        F.count("*").alias("exception_rows"), *sketches
    )


def roll_up_distinct(sketches: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Estimate distinct claims and patients by any subset of the dimensions of :func:`build_distinct_sketches`."""
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"approx_{name}")
        for name in _DISTINCT_COLUMNS
    )
    return sketches.groupBy(*dimensions).agg(
        F.sum("exception_rows").alias("exception_rows"), *estimates
    )


def outstanding_quantiles(
    exceptions: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate the given percentiles of variance amount and days outstanding for each payer's exceptions.

    The sketches store integer cents and days, so every estimate is a value present in the data.
    """
    ranks = F.lit([percentile / 100 for percentile in percentiles])

    def estimate_quantiles(value: Column) -> Column:
        return F.kll_sketch_get_quantile_bigint(
            F.kll_sketch_agg_bigint(value.cast("bigint"), _KLL_SIZE), ranks
        )

    payer_quantiles = exceptions.groupBy("payer_name").agg(
        F.count("*").alias("exception_rows"),
        F.lit(list(percentiles)).alias("level"),
        estimate_quantiles(F.col("variance_amount") * 100).alias("cents"),
        estimate_quantiles(F.col("days_outstanding")).alias("days"),
    )
    return payer_quantiles.withColumn(
        "at", F.explode(F.arrays_zip("level", "cents", "days"))
    ).select(
        "payer_name",
        F.col("at.level").alias("percent_level"),
        "exception_rows",
        (F.col("at.cents").cast("decimal(20,0)") / 100)
        .cast("decimal(20,2)")
        .alias("variance_amount"),
        F.col("at.days").cast("int").alias("days_outstanding"),
    )

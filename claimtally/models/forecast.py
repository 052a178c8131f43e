"""Forecast weekly cash receipts by payer."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimtally.functions.money import cast_to_total, total

HALF_LIFE_WEEKS = 26


def weekly_cash_forecast(
    eobs: DataFrame,
    history_start: date,
    first_week: date,
    weeks: int,
    half_life: float = HALF_LIFE_WEEKS,
) -> DataFrame:
    """Return forecast and actual payments for ``weeks`` weeks from ``first_week``, for each payer with history.

    The forecast is an exponentially weighted mean from ``history_start`` to ``first_week`` (exclusive), with a
    half-life of ``half_life`` weeks. Missing weeks after a payer's first remittance count as 0. A few large claims
    make weekly totals very noisy, so the mean is taken over signed square roots and then transformed back.
    """
    week_offset = F.floor(F.datediff("payment_date", F.lit(first_week)) / 7).cast("int")
    payments = eobs.filter(
        F.col("payer_id").isNotNull()
        & (F.col("payment_date") >= history_start)
        & (week_offset < weeks)
    )
    weekly_totals = payments.groupBy("payer_id", week_offset.alias("week")).agg(
        total("paid_amount").alias("paid")
    )

    week = F.col("week")
    paid = F.col("paid")
    decay = 0.5 ** (1 / half_life)
    weighted_sqrt_sum = F.sum(
        F.when(week < 0, F.pow(decay, -1 - week) * F.signum(paid) * F.sqrt(F.abs(paid)))
    )
    total_weight = (1 - F.pow(decay, -F.min(F.when(week < 0, week)))) / (1 - decay)
    payer_stats = weekly_totals.groupBy("payer_id").agg(
        (weighted_sqrt_sum / total_weight).alias("root"),
        F.map_from_entries(
            F.collect_list(F.when(week >= 0, F.struct(week, paid)))
        ).alias("actual"),
    )
    forecast_df = payer_stats.filter("root IS NOT NULL").withColumn(
        "week", F.explode(F.sequence(F.lit(0), F.lit(weeks - 1)))
    )
    return forecast_df.select(
        "payer_id",
        F.date_add(F.lit(first_week), week * 7).alias("week_start"),
        cast_to_total(F.try_element_at("actual", "week")).alias("actual_paid"),
        (F.col("root") * F.abs("root")).alias("forecast_paid"),
    )

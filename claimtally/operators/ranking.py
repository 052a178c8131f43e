"""Top-N rows and exact percentiles per group, without shuffling an entire group to one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimtally.operators.ordered import SlicedWindow, sum_before, sum_overall


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in the column named by ``rank``.

    Spark applies the limit within each input partition before the shuffle, for limits up to
    ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000 by default).
    """
    ranked_df = df.withColumn(
        rank, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.filter(F.col(rank) <= limit)


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Return ``value_count`` and one column per entry in ``percentiles`` for each group, ignoring null values.

    Percentile p is the smallest value greater than or equal to at least p percent of the group's values (nearest rank).

    Spark's built-in exact percentile holds all of a group's distinct values in memory. This function instead builds a
    histogram and computes its cumulative counts slice by slice.
    """
    non_null_df = df.filter(F.col(value_col).isNotNull())
    histogram_df = non_null_df.groupBy(*keys, value_col).agg(
        F.count("*").alias("_times")
    )
    frequency = F.col("_times")
    window = SlicedWindow(histogram_df, keys, [value_col])
    cumulative_df = window.annotate(
        histogram_df, _below=sum_before(frequency), _all=sum_overall(frequency)
    )
    scaled_cumulative_count = (F.col("_below") + frequency) * 100
    percentile_exprs = (
        F.min(
            F.when(scaled_cumulative_count >= F.col("_all") * percent, F.col(value_col))
        ).alias(name)
        for name, percent in percentiles.items()
    )
    return cumulative_df.groupBy(*keys).agg(
        F.sum(frequency).alias("value_count"), *percentile_exprs
    )

"""Skew-resistant window functions: running aggregates, lag and lead over groups of any size.

A window partitioned by claim sends all of a claim's rows to one task. :class:`SlicedWindow` instead splits large
groups into consecutive slices at sampled boundaries, evaluates the window within each slice, and merges in
summaries of the group's other slices. The result is the same as that of a regular window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from claimtally.operators.skew import get_max_salt_buckets, sample_by_hash

ROWS_PER_SLICE = 1_000

# Oversample, because using every sampled row as a boundary would produce very uneven slices.
_SAMPLES_PER_SLICE = 8


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function that can be computed slice by slice.

    ``across`` applies the function, first to the rows of a slice and then to a group's slice summaries.
    ``summarise`` aggregates a slice, given the value and the sort key. ``merge`` combines the within-slice result
    (``near``) with the cross-slice result (``far``).
    """

    value: Column
    across: Callable[[Column, WindowSpec], Column]
    summarise: Callable[[Column, Column], Column]
    merge: Callable[[Column, Column], Column]


def _build_window_aggregate(
    value: Column,
    agg_func: Callable[[Column], Column],
    merge_func: Callable[[Column, Column], Column],
    last_row: int,
) -> SlicedWindowFunction:
    return SlicedWindowFunction(
        value,
        across=lambda values, window: agg_func(values).over(
            window.rowsBetween(Window.unboundedPreceding, last_row)
        ),
        summarise=lambda values, _sort_key: agg_func(values),
        merge=merge_func,
    )


def _null_safe_add(near: Column, far: Column) -> Column:
    return F.coalesce(near, F.lit(0)) + F.coalesce(far, F.lit(0))


def sum_before(value: Column) -> SlicedWindowFunction:
    """Sum ``value`` over the preceding rows in the group, defaulting to 0."""
    return _build_window_aggregate(value, F.sum, _null_safe_add, last_row=-1)


def sum_overall(value: Column) -> SlicedWindowFunction:
    """Sum ``value`` over the entire group, defaulting to 0."""
    return _build_window_aggregate(
        value,
        F.sum,
        lambda near, far: F.coalesce(far, near, F.lit(0)),
        last_row=Window.unboundedFollowing,
    )


def count_before() -> SlicedWindowFunction:
    """Count the preceding rows in the group."""
    return sum_before(F.lit(1))


def max_before(value: Column) -> SlicedWindowFunction:
    """Compute the maximum non-null ``value`` over the preceding rows in the group."""
    return _build_window_aggregate(value, F.max, F.greatest, last_row=-1)


def max_overall(value: Column) -> SlicedWindowFunction:
    """Compute the maximum non-null ``value`` over the entire group."""
    return _build_window_aggregate(
        value, F.max, F.greatest, last_row=Window.unboundedFollowing
    )


def _build_offset_function(
    value: Column,
    offset_func: Callable[[Column], Column],
    summary_func: Callable[[Column, Column], Column],
) -> SlicedWindowFunction:
    # Wrap the value in a struct to distinguish a null value from a missing adjacent row in this slice.
    return SlicedWindowFunction(
        F.struct(value.alias("value")),
        across=lambda values, window: offset_func(values).over(window),
        summarise=summary_func,
        merge=lambda near, far: F.coalesce(near, far)["value"],
    )


def lag_value(value: Column) -> SlicedWindowFunction:
    """Get ``value`` from the previous row in the group (lag)."""
    return _build_offset_function(value, F.lag, F.max_by)


def following(value: Column) -> SlicedWindowFunction:
    """Get ``value`` from the next row in the group (lead)."""
    return _build_offset_function(value, F.lead, F.min_by)


def nulls_last(col_name: str) -> list[Column]:
    """Return sort expressions that order a column with nulls last."""
    return [F.col(col_name).isNull(), F.col(col_name)]


class SlicedWindow:
    """A window ordered ascending (nulls first), with boundaries that split large groups into slices.

    The constructor runs one small job that samples ``df`` for boundaries. ``identity`` lists the columns to hash
    (see :func:`~claimtally.operators.skew.sample_by_hash`) and defaults to ``keys`` plus ``order_by``. Boundaries only
    affect how work is distributed, so an instance can be reused for any DataFrame with these columns. ``order_by``
    must be unique within each group.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[Column | str],
        identity: Sequence[str] | None = None,
        rows_per_slice: int = ROWS_PER_SLICE,
    ):
        self._keys = list(keys)
        self._order = list(order_by)
        self._group = F.struct(*keys)
        self._position = F.struct(
            self._group.alias("group"), F.struct(*order_by).alias("place")
        )

        # Keeping one sample per hash bucket yields at most ``get_max_salt_buckets`` boundaries, which bounds the
        # data collected or broadcast.
        sample_df = sample_by_hash(
            df, identity or [*keys, *order_by], rows_per_slice // _SAMPLES_PER_SLICE
        )
        bucket = F.pmod(
            F.hash(self._position), F.lit(get_max_salt_buckets(df) * _SAMPLES_PER_SLICE)
        )
        candidates_df = sample_df.groupBy(bucket).agg(
            F.min_by(self._position, F.hash(F.xxhash64(self._position))).alias("cut")
        )
        row_number = F.row_number().over(Window.partitionBy("cut.group").orderBy("cut"))
        selected_df = candidates_df.withColumn("nth", row_number).filter(
            F.col("nth") % _SAMPLES_PER_SLICE == 0
        )
        boundaries_df = selected_df.agg(
            F.sort_array(F.collect_list("cut")).alias("cuts")
        )
        arrow_table = boundaries_df.toArrow()
        self._cut_count = len(arrow_table["cuts"][0])
        self._cuts = df.sparkSession.createDataFrame(arrow_table, boundaries_df.schema)

    def annotate(self, df: DataFrame, **columns: SlicedWindowFunction) -> DataFrame:
        """Evaluate each window function over ``df`` and add the result as a column named after its keyword."""
        if not self._cut_count:
            group_window = Window.partitionBy(*self._keys).orderBy(*self._order)
            return df.withColumns(
                {
                    name: func.merge(func.across(func.value, group_window), F.lit(None))
                    for name, func in columns.items()
                }
            )

        sliced_df = self._sliced(df)
        slice_window = Window.partitionBy(*self._keys, "_slice").orderBy(*self._order)
        partial_df = sliced_df.withColumns(
            {
                name: func.across(func.value, slice_window)
                for name, func in columns.items()
            }
        )
        join_condition = self._group.eqNullSafe(F.col("_group")) & (
            F.col("_slice") == F.col("_into")
        )
        joined_df = partial_df.join(
            F.broadcast(self._carried(sliced_df, columns)), join_condition, "left"
        )
        merged_cols = (
            func.merge(F.col(name), F.col("_far")[name]).alias(name)
            for name, func in columns.items()
        )
        return joined_df.select(*df.columns, *merged_cols)

    def _sliced(self, df: DataFrame) -> DataFrame:
        """Add ``_slice``, the number of boundaries at or before each row, by binary search (one projection per step)."""
        boundaries = self._cuts.scalar()
        slice_index = F.col("_slice")
        df = df.withColumns({"_position": self._position, "_slice": F.lit(0)})
        for bit in reversed(range(self._cut_count.bit_length())):
            candidate_index = slice_index + 2**bit
            reached_boundary = F.try_element_at(boundaries, candidate_index) <= F.col(
                "_position"
            )
            df = df.withColumn(
                "_slice",
                F.when(reached_boundary, candidate_index).otherwise(slice_index),
            )
        return df.drop("_position")

    def _carried(
        self, sliced_df: DataFrame, columns: dict[str, SlicedWindowFunction]
    ) -> DataFrame:
        """Compute the cross-slice results for each slice of a split group. Returns at most two rows per boundary."""
        split_groups_df = F.broadcast(
            self._cuts.select(F.explode("cuts.group").alias("_group"))
        )
        summaries_df = (
            sliced_df.join(
                split_groups_df, self._group.eqNullSafe(F.col("_group")), "left_semi"
            )
            .groupBy(*self._keys, "_slice")
            .agg(
                *(
                    func.summarise(func.value, self._position).alias(name)
                    for name, func in columns.items()
                )
            )
        )
        summary_window = Window.partitionBy(*self._keys).orderBy("_slice")
        cross_slice_results = F.struct(
            *(
                func.across(F.col(name), summary_window).alias(name)
                for name, func in columns.items()
            )
        )
        return summaries_df.select(
            self._group.alias("_group"),
            F.col("_slice").alias("_into"),
            cross_slice_results.alias("_far"),
        )

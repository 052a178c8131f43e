"""Deduplicate to the latest record per key. Every current-state table is built on this logic."""

from collections.abc import Sequence
from functools import partial, reduce
from itertools import takewhile
from operator import and_

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from claimtally.operators.sieve import prefilter_by_keys
from claimtally.operators.skew import find_skewed_keys


def _get_ordering_columns(
    df: DataFrame, keys: Sequence[str], sequence_by: str
) -> list[str]:
    return [
        sequence_by,
        *(name for name in df.columns if name not in (*keys, sequence_by)),
    ]


def prune_version_columns(
    df: DataFrame, keys: Sequence[str], sequence_by: str, columns: Sequence[str]
) -> DataFrame:
    """Drop the columns that :func:`latest_per_key` does not need to compute ``columns``.

    Columns after the last requested one only break ties between records that would produce the same output.
    """
    ordering_cols = _get_ordering_columns(df, keys, sequence_by)
    last_index = max(
        (ordering_cols.index(name) for name in columns if name in ordering_cols),
        default=0,
    )
    return df.drop(*ordering_cols[last_index + 1 :])


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    sequence_by: str,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Return the record with the highest ``sequence_by`` for each key, optionally selecting only ``columns``.

    Ties are broken by the highest value in the remaining columns, from left to right, with nulls lowest. As a max
    aggregate, the result is independent of row order, duplicates and batch boundaries. Partial aggregation means
    each key shuffles one row per input partition, however many versions it has.
    """
    output_cols = list(columns or df.columns)
    ordering_cols = _get_ordering_columns(
        prune_version_columns(df, keys, sequence_by, output_cols), keys, sequence_by
    )
    latest_df = _group_by_key(df, keys).agg(
        F.max(F.struct(*ordering_cols)).alias("_latest")
    )
    return latest_df.selectExpr(*_unpack_latest_columns(output_cols, keys))


def latest_with_counts(
    df: DataFrame,
    keys: Sequence[str],
    sequence_by: str,
    is_eligible: Column,
    count_conditions: Sequence[Column],
    ranges: Sequence[str] = (),
) -> DataFrame:
    """Like :func:`latest_per_key` over the records matching ``is_eligible``, but count all records in the same pass.

    ``_counts`` holds the number of records per key that satisfy each of the ``count_conditions``. A key with no
    eligible record gets a row of nulls with ``_has_winner`` set to false.

    If ``ranges`` is given, the same shuffle range-partitions and sorts the output by those columns, the first of which
    must be a key. ``df`` is then scanned more than once and must be read directly from Parquet files.
    """
    version = F.when(
        is_eligible, F.struct(*_get_ordering_columns(df, keys, sequence_by))
    )
    # Most records satisfy every condition, so leave their flags null to reduce the data shuffled and sorted.
    matches = [condition.eqNullSafe(True) for condition in count_conditions]
    match_flags = F.when(
        ~reduce(and_, matches, F.lit(True)), F.array(*matches).cast("array<bigint>")
    )
    packed_df = df.select(*keys, version.alias("_latest"), match_flags.alias("_counts"))
    counts = F.array(
        *(
            F.sum(F.coalesce(F.col("_counts")[i], F.lit(1)))
            for i in range(len(count_conditions))
        )
    )
    agg_exprs = [F.max("_latest").alias("_latest"), counts.alias("_counts")]
    if ranges:
        prefix_keys = list(takewhile(lambda name: name in keys, ranges))
        skewed_keys_df = find_skewed_keys(
            df, prefix_keys, [*keys, "_metadata.row_index"]
        ).select(*prefix_keys)
        latest_df = _aggregate_by_key_range(
            packed_df, keys, agg_exprs, ranges, skewed_keys_df
        )
    else:
        latest_df = _group_by_key(packed_df, keys).agg(*agg_exprs)
    return latest_df.selectExpr(
        *_unpack_latest_columns(df.columns, keys),
        "_counts",
        "_latest IS NOT NULL AS _has_winner",
    )


def _aggregate_by_key_range(
    df: DataFrame,
    keys: Sequence[str],
    agg_exprs: Sequence[Column],
    ranges: Sequence[str],
    skewed_keys_df: DataFrame,
) -> DataFrame:
    """Aggregate by key after range-partitioning on a key prefix, which colocates all versions of a key.

    The prefixes in ``skewed_keys_df`` would overload a task, so their rows are pre-aggregated. Each resulting row gets
    a unique ``_place``, which allows a partition boundary between any two of them.
    """
    prefix_keys = skewed_keys_df.columns
    prefix = F.struct(*prefix_keys)
    join_skewed_keys = partial(
        df.join,
        F.broadcast(skewed_keys_df.select(prefix.alias("_busy"))),
        prefix == F.col("_busy"),
    )
    remaining_cols = [
        name for name in dict.fromkeys([*ranges, *keys]) if name not in prefix_keys
    ]
    split_key = F.struct(*map(F.expr, _unpack_latest_columns(remaining_cols, keys)))
    preaggregated_df = (
        _group_by_key(join_skewed_keys("left_semi"), keys)
        .agg(*agg_exprs)
        .select(*df.columns, split_key.alias("_place"))
    )
    combined_df = join_skewed_keys("left_anti").unionByName(
        preaggregated_df, allowMissingColumns=True
    )
    latest_df = (
        combined_df.repartitionByRange(*prefix_keys, "_place")
        .groupBy(*keys, "_place")
        .agg(*agg_exprs)
    )
    # Columns after the full key cannot affect the order. Omitting them lets Spark skip a redundant sort.
    return latest_df.sortWithinPartitions(
        *map(
            F.expr,
            _unpack_latest_columns(
                prefix_keys if set(prefix_keys) == set(keys) else ranges, keys
            ),
        )
    )


def _group_by_key(df: DataFrame, keys: Sequence[str]) -> GroupedData:
    # Spark uses a sort aggregate here, which is slow when many rows share the first key. A leading hash avoids that.
    # Skip the hash for a single key so that a join on that key can reuse the partitioning.
    hash_prefix = [F.xxhash64(*keys)] if len(keys) > 1 else []
    return df.groupBy(*hash_prefix, *keys)


def _unpack_latest_columns(columns: Sequence[str], keys: Sequence[str]) -> list[str]:
    return [f"`{name}`" if name in keys else f"_latest.`{name}`" for name in columns]


def compute_upsert_diff(
    target_df: DataFrame, incoming_df: DataFrame, keys: Sequence[str], sequence_by: str
) -> DataFrame:
    """Compute the state of each incoming key before and after upserting ``incoming_df`` into ``target_df``.

    Returns the keys, ``incoming_count``, and three structs of the non-key columns: ``before`` (null for a new key),
    ``incoming`` (the latest incoming version) and ``after``. Either input may contain multiple versions of a key.
    """
    version = F.struct(*_get_ordering_columns(target_df, keys, sequence_by))
    latest_incoming_df = incoming_df.groupBy(*keys).agg(
        F.count("*").alias("incoming_count"), F.max(version).alias("incoming")
    )
    latest_target_df = (
        prefilter_by_keys(target_df, incoming_df.select(*keys))
        .groupBy(*keys)
        .agg(F.max(version).alias("before"))
    )
    return latest_incoming_df.join(latest_target_df, list(keys), "left").withColumn(
        "after", F.greatest("before", "incoming")
    )


def to_change_feed(
    diff_df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Convert the output of :func:`compute_upsert_diff` to a change feed over ``columns``.

    New keys emit an ``insert``. Keys whose columns changed emit an ``update_preimage`` and an
    ``update_postimage``. Unchanged keys emit no rows.
    """
    before, after = (
        F.struct(*(F.col(side)[name].alias(name) for name in columns))
        for side in ("before", "after")
    )
    images = F.when(
        F.col("before").isNull(), F.create_map(F.lit("insert"), after)
    ).when(
        ~before.eqNullSafe(after),
        F.create_map(
            F.lit("update_preimage"), before, F.lit("update_postimage"), after
        ),
    )
    changes_df = diff_df.select(*keys, F.explode(images).alias("change_type", "image"))
    return changes_df.select("change_type", *keys, "image.*")

"""One-to-many joins that distribute the rows of a skewed key across tasks.

A single standing claim can account for a third of all remittances. Adaptive query execution splits a skewed partition
only when both sides come directly from a shuffle and nothing downstream reuses the join's partitioning. Neither holds
between a latest-per-key aggregate and a distinct count of claims, so this module salts skewed keys explicitly.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimtally.sources.scratch import materialize_sized

# Maximum size at which a materialized summary is broadcast.
MAX_BROADCAST_BYTES = 8 * 2**20

# Maximum number of keys to salt, which bounds the broadcast size. Any other key has less than 1/MAX_SKEWED_KEYS of the
# rows and is joined without salting.
MAX_SKEWED_KEYS = 10_000

# Maximum number of salt buckets per key, regardless of the number of shuffle partitions.
MAX_SALT_BUCKETS = 32_000

_SALT_BUCKETS_PER_PARTITION = 16
_ROWS_PER_SAMPLE = 100
_SAMPLES_PER_SALT_BUCKET = 10


def get_max_salt_buckets(df: DataFrame) -> int:
    """Return the salt bucket limit per key, sized to spread a key evenly across the shuffle partitions."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return min(num_partitions * _SALT_BUCKETS_PER_PARTITION, MAX_SALT_BUCKETS)


def sample_by_hash(
    df: DataFrame, identity: Sequence[Column | str], rows_per_sample: int
) -> DataFrame:
    """Sample about one in ``rows_per_sample`` rows. Use only to choose a partitioning, never to compute results.

    Rows are selected by a hash of ``identity``. This is deterministic across task retries and lets Catalyst push
    the filter below an aggregate on those columns, so sampling shuffles very little data.
    """
    return df.filter(F.xxhash64(*identity).between(0, 2**64 // rows_per_sample))


def find_skewed_keys(
    df: DataFrame, keys: Sequence[str], identity: Sequence[str]
) -> DataFrame:
    """Return up to ``MAX_SKEWED_KEYS`` skewed keys, each with its salt bucket count in ``_pieces``."""
    sample_counts_df = (
        sample_by_hash(df, identity, _ROWS_PER_SAMPLE)
        .groupBy(*keys)
        .agg(F.count("*").alias("_probes"))
    )
    skewed_keys_df = (
        sample_counts_df.filter(F.col("_probes") > _SAMPLES_PER_SALT_BUCKET)
        .orderBy(F.desc("_probes"), *keys)
        .limit(MAX_SKEWED_KEYS)
    )
    num_buckets = F.least(
        F.ceil(F.col("_probes") / _SAMPLES_PER_SALT_BUCKET),
        F.lit(get_max_salt_buckets(df)),
    )
    return skewed_keys_df.select(*keys, num_buckets.cast("int").alias("_pieces"))


def join_one_to_many(
    one_df: DataFrame,
    many_df: DataFrame,
    on: Sequence[str],
    identity: Sequence[str],
    how: Literal["inner", "left", "right"] = "inner",
    in_ranges: bool = False,
) -> DataFrame:
    """Return the same rows as ``one_df.join(many_df, on, how)``, distributing skewed keys across tasks.

    ``identity`` lists the columns that uniquely identify a row of ``many_df``. Rows with a skewed key are salted by a
    hash of these columns, and the matching row of ``one_df`` is replicated to every salt bucket. ``many_df`` must be
    deterministic.

    With ``in_ranges``, the join's shuffle also range-partitions and sorts the output by ``on`` and then ``identity``,
    ready to be written. Computing the range boundaries rescans both sides, so this is intended for stored tables.
    """
    if how not in ("inner", "left", "right"):
        raise ValueError(f"a one-to-many join is inner, left or right, not {how!r}")
    join_keys = list(on)
    skewed_keys_df = F.broadcast(find_skewed_keys(many_df, join_keys, identity))
    if in_ranges:
        return _join_by_key_range(
            one_df, many_df, join_keys, identity, how, skewed_keys_df
        )
    num_buckets = F.coalesce("_pieces", F.lit(1))
    replicated_df = one_df.join(skewed_keys_df, join_keys, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )

    # Null join keys never match, so those rows can go to any salt bucket.
    has_null_key = reduce(or_, (F.col(key).isNull() for key in join_keys))
    salt = F.pmod(
        F.hash(*identity),
        F.when(has_null_key, get_max_salt_buckets(many_df)).otherwise(num_buckets),
    )
    salted_df = (
        many_df.join(skewed_keys_df, join_keys, "left")
        .withColumns({"_salt": salt, "_matched": F.lit(True)})
        .drop("_pieces")
    )

    # Force a sort-merge for left joins: Spark could only broadcast ``many_df``, which would defeat the salting.
    joined_df = replicated_df.join(
        salted_df.hint("merge") if how == "left" else salted_df,
        [*join_keys, "_salt"],
        how,
    )
    if how == "left":
        # A skewed key always has matches, so drop replicas in empty salt buckets rather than report them as unmatched.
        joined_df = joined_df.filter(
            F.col("_pieces").isNull() | F.col("_matched").isNotNull()
        )
    return joined_df.drop("_salt", "_pieces", "_matched")


def _join_by_key_range(
    one_df: DataFrame,
    many_df: DataFrame,
    join_keys: list[str],
    identity: Sequence[str],
    how: str,
    skewed_keys_df: DataFrame,
) -> DataFrame:
    """Join by range-partitioning the union of both sides and matching rows in a window over each key.

    Skewed keys are matched first with a broadcast join. Each of their rows gets a unique ``_place``, which allows a
    partition boundary between any two of them.
    """
    has_null_key = reduce(or_, (F.col(key).isNull() for key in join_keys))
    packed_one_df = one_df.select(
        *join_keys,
        F.struct(*(f"`{name}`" for name in one_df.drop(*join_keys).columns)).alias(
            "_one"
        ),
    )
    many_struct = F.struct(
        *(f"`{name}`" for name in many_df.drop(*join_keys).columns)
    ).alias("_many")
    split_key = F.when(
        has_null_key | F.col("_pieces").isNotNull(), F.struct(*identity)
    ).alias("_place")
    packed_many_df = many_df.join(skewed_keys_df, join_keys, "left").select(
        *join_keys, split_key, many_struct
    )
    prejoined_df = packed_many_df.join(
        F.broadcast(packed_one_df.join(skewed_keys_df, join_keys, "left_semi")),
        join_keys,
        "left",
    )
    combined_df = packed_one_df.join(
        skewed_keys_df, join_keys, "left_anti"
    ).unionByName(prejoined_df, allowMissingColumns=True)

    sort_cols = (F.col("_many")[name] for name in identity if name not in join_keys)
    ordered_window = Window.partitionBy(*join_keys, "_place").orderBy(*sort_cols)
    is_one_side = F.col("_many").isNull()
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    one_side_rows = F.collect_list(
        F.when(is_one_side & ~has_null_key, F.col("_one"))
    ).over(unbounded_window)
    windowed_df = combined_df.repartitionByRange(*join_keys, "_place").select(
        *join_keys,
        "_many",
        F.when(F.col("_one").isNull(), one_side_rows)
        .otherwise(F.array("_one"))
        .alias("_partners"),
        F.every(is_one_side).over(unbounded_window).alias("_unmatched"),
    )
    matched_row = (F.explode_outer if how == "right" else F.explode)("_partners")
    filtered_df = windowed_df.filter(
        ~is_one_side | F.col("_unmatched") if how == "left" else ~is_one_side
    )
    return filtered_df.withColumn("_one", matched_row).select(
        *join_keys, "_one.*", "_many.*"
    )


def join_summary(
    summary_df: DataFrame,
    many_df: DataFrame,
    on: Sequence[str],
    identity: Sequence[str],
    how: Literal["inner", "right"] = "inner",
) -> DataFrame:
    """Like :func:`join_one_to_many`, for a per-group ``summary_df`` that is usually, but not always, small.

    The summary is materialized eagerly to measure its size. A small summary is broadcast to avoid shuffling ``many_df``.
    """
    materialized_df, size_bytes = materialize_sized(summary_df)
    if size_bytes <= MAX_BROADCAST_BYTES:
        return F.broadcast(materialized_df).join(many_df, list(on), how)
    return join_one_to_many(materialized_df, many_df, on, identity, how)

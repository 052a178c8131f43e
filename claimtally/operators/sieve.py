"""Prefilter a large table to the rows that may match an incoming batch, before any shuffle."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum number of 64-bit words per bitmap. This bounds the broadcast size regardless of the number of keys.
BITMAP_WORDS = 2**20


def prefilter_by_keys(df: DataFrame, *key_dfs: DataFrame) -> DataFrame:
    """Return the rows matching any of ``key_dfs`` on its columns, plus false positives from hash collisions.

    Each key set is broadcast as a bitmap of its hashes, similar to a Bloom filter. With a million keys, the false
    positive rate is about 1 in 67.
    """
    flagged_df = df
    for i, keys_df in enumerate(key_dfs):
        word_index = F.pmod(F.xxhash64(*keys_df.columns), F.lit(BITMAP_WORDS))
        bit_mask = F.call_function(
            "shiftleft",
            F.lit(1).cast("long"),
            F.pmod(F.hash(*keys_df.columns), F.lit(64)),
        )
        bitmap_df = keys_df.groupBy(word_index.alias("_word")).agg(
            F.bit_or(bit_mask).alias("_bits")
        )
        flagged_df = flagged_df.join(
            F.broadcast(bitmap_df), word_index == F.col("_word"), "left"
        )
        flagged_df = flagged_df.withColumn(
            f"_near{i}", F.col("_bits").bitwiseAND(bit_mask) != 0
        ).drop("_word", "_bits")
    flag_cols = [f"_near{i}" for i in range(len(key_dfs))]
    return flagged_df.filter(reduce(or_, map(F.col, flag_cols))).drop(*flag_cols)

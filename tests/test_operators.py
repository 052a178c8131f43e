"""Test that skew-aware operators match their native equivalents and distribute large groups across partitions."""

from collections import defaultdict
from math import ceil
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from claimtally.operators import ordered, skew
from claimtally.operators.components import connected_components
from claimtally.operators.latest import (
    latest_per_key,
    compute_upsert_diff,
    to_change_feed,
)
from claimtally.operators.ranking import exact_percentiles
from claimtally.operators.sieve import prefilter_by_keys
from claimtally.operators.skew import join_one_to_many, join_summary
from tests.support import assert_same_rows, rows, settings

_NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}
_SKEWED_ROW_COUNT = 60_000


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where half the rows share one key, a quarter have a null key, and some values are null."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 4 = 1 THEN id % 1001 END AS key"
    return spark.range(_SKEWED_ROW_COUNT).selectExpr(
        "id", key_expr, "nullif(hash(id) % 7, 0) AS value"
    )


def _largest_partition_share(df):
    return (
        max(
            row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
        )
        / _SKEWED_ROW_COUNT
    )


def test_latest_per_key_breaks_ties_by_value_with_nulls_lowest(spark):
    rng = Random(2)
    texts = ["a", "B", "\uff5e", "\U0001f600", "", None]
    versions = [
        (rng.randrange(40), *rng.choices(texts, k=2), rng.randrange(2))
        for _ in range(400)
    ]
    sorted_versions = sorted(
        versions,
        key=lambda row: (row[3], *((text is not None, text) for text in row[1:3])),
    )
    expected = sorted({row[0]: row for row in sorted_versions}.values())
    df = spark.createDataFrame(
        versions, "key int, first string, second string, sent int"
    )
    assert rows(latest_per_key(df, ["key"], "sent")) == expected
    assert rows(latest_per_key(df, ["key"], "sent", ["key", "second"])) == [
        row[::2] for row in expected
    ]
    assert rows(latest_per_key(df, ["key"], "sent", ["key", "first"])) == [
        row[:2] for row in expected
    ]


def test_change_feed_contains_only_new_and_changed_keys(spark):
    schema = "key string, value int, sent int"
    existing = spark.createDataFrame(
        [("changed", None, 1), ("same", None, 1), ("stale", 1, 1), ("quiet", 1, 1)],
        schema,
    )
    incoming = spark.createDataFrame(
        [("changed", 2, 2), ("same", None, 2), ("stale", 9, 0), ("new", None, 0)],
        schema,
    )
    assert rows(
        to_change_feed(
            compute_upsert_diff(existing, incoming, ["key"], "sent"), ["key"], ["value"]
        )
    ) == [
        ("insert", "new", None),
        ("update_postimage", "changed", 2),
        ("update_preimage", "changed", None),
    ]


@pytest.mark.parametrize("how", ["inner", "left", "right"])
@pytest.mark.parametrize("first_key", [0, 1])
def test_salted_join_matches_native_join(spark, skewed, how, first_key):
    one_df = spark.range(first_key, 1_500, 2).selectExpr(
        "nullif(id, 1400) AS key", "id AS label"
    )
    assert_same_rows(
        join_one_to_many(one_df, skewed, ["key"], ["id"], how),
        one_df.join(skewed, "key", how),
    )


def test_salted_join_distributes_hot_and_null_keys(spark, skewed):
    one_df = spark.range(1_500).toDF("key")
    with settings(spark, _NO_BROADCAST_CONF):
        assert _largest_partition_share(one_df.join(skewed, "key", "right")) > 0.5
        assert (
            _largest_partition_share(
                join_one_to_many(one_df, skewed, ["key"], ["id"], "right")
            )
            < 0.25
        )


@pytest.mark.parametrize("largest_broadcast", [0, skew.MAX_BROADCAST_BYTES])
def test_join_summary_matches_native_join_with_and_without_broadcast(
    skewed, monkeypatch, largest_broadcast
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", largest_broadcast)
    key_counts = skewed.groupBy("key").count()
    assert_same_rows(
        join_summary(key_counts, skewed, ["key"], ["id"], "right"),
        key_counts.join(skewed, "key", "right"),
    )


@pytest.mark.parametrize("rows_per_slice", [100, 10**9])
def test_sliced_windows_match_native_windows(skewed, rows_per_slice):
    value = F.col("value")
    window = Window.partitionBy("key").orderBy(F.asc_nulls_last("value"), "id")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    group_window = Window.partitionBy("key")
    expr_pairs = {
        "count_before": (ordered.count_before(), F.row_number().over(window) - 1),
        "sum_before": (
            ordered.sum_before(value),
            F.coalesce(F.sum(value).over(preceding_window), F.lit(0)),
        ),
        "sum_overall": (
            ordered.sum_overall(value),
            F.coalesce(F.sum(value).over(group_window), F.lit(0)),
        ),
        "max_before": (
            ordered.max_before(-value),
            F.max(-value).over(preceding_window),
        ),
        "max_overall": (ordered.max_overall(value), F.max(value).over(group_window)),
        "previous": (ordered.lag_value(value), F.lag(value).over(window)),
        "following": (ordered.following(value), F.lead(value).over(window)),
    }
    sliced_window = ordered.SlicedWindow(
        skewed,
        ["key"],
        [*ordered.nulls_last("value"), "id"],
        rows_per_slice=rows_per_slice,
    )
    assert_same_rows(
        sliced_window.annotate(
            skewed, **{name: sliced for name, (sliced, _native) in expr_pairs.items()}
        ),
        skewed.withColumns(
            {name: native for name, (_sliced, native) in expr_pairs.items()}
        ),
    )


def test_sliced_windows_distribute_large_group_across_partitions(spark, skewed):
    with settings(spark, _NO_BROADCAST_CONF):
        numbered = ordered.SlicedWindow(skewed, ["key"], ["id"]).annotate(
            skewed, earlier=ordered.count_before()
        )
        assert _largest_partition_share(numbered.filter("earlier >= 0")) < 0.3


def test_exact_percentiles_match_nearest_rank_reference(skewed):
    groups = defaultdict(list)
    for key, value in rows(skewed.dropna(subset="value"), "key", "value"):
        groups[key].append(value)
    expected = [
        (
            key,
            len(values),
            *(
                values[ceil(len(values) * percentile / 100) - 1]
                for percentile in (50, 90)
            ),
        )
        for key, values in groups.items()
    ]
    assert (
        rows(exact_percentiles(skewed, ["key"], "value", {"median": 50, "high": 90}))
        == expected
    )


@pytest.mark.parametrize("edges_in_memory", [1, 100, 1_000])
def test_connected_components_handles_long_chains(spark, edges_in_memory):
    rng = Random(3)
    chain = rng.sample(range(300), 300)
    edges = [*zip(chain, chain[1:], strict=False), (900, 900), (901, 902), (902, 901)]
    edges += [(rng.randrange(400, 600), rng.randrange(400, 600)) for _ in range(120)]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    expected = sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )
    actual = connected_components(
        spark.createDataFrame(edges, "a int, b int"), "a", "b", edges_in_memory
    )
    assert rows(actual) == expected


def test_prefilter_keeps_all_matches_with_few_false_positives(spark, skewed):
    keys = spark.createDataFrame([(1,), (None,)], "key long")
    ids = spark.range(0, _SKEWED_ROW_COUNT, 7)
    matches = skewed.filter("key = 1 OR key IS NULL OR id % 7 = 0")
    filtered = prefilter_by_keys(skewed, keys, ids)
    assert (
        matches.exceptAll(filtered).isEmpty()
        and filtered.count() < matches.count() + 50
    )

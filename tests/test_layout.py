"""Test that range partitioning a table adds no shuffles beyond those needed to compute it."""

from itertools import pairwise
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from claimtally.operators.skew import join_one_to_many
from claimtally.plans.books import YEAR_END, Books
from claimtally.plans.definitions import standard_definitions
from claimtally.plans.warehouse import Deliveries, Warehouse
from claimtally.streaming.silver import SilverTable
from tests.support import (
    assert_same_rows,
    claim,
    day,
    deliver,
    eob,
    rows,
    settings,
    measure_row_io,
)

_CLAIM_COUNT = 1_000


@pytest.fixture(autouse=True)
def several_ranges(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture
def deliveries(spark, tmp_path):
    ids = [f"C{i}" for i in range(_CLAIM_COUNT)]
    data_dir = deliver(
        tmp_path,
        raw_claims=list(map(claim, ids)),
        raw_eobs=[eob(id_, paid_amount="1") for id_ in ids],
    )
    return Deliveries(history=Books(spark, data_dir).raw_paths)


def _input_file_paths(df):
    return [urlparse(uri).path for uri in df.inputFiles()]


def _assert_range_partitioned(df, *columns):
    rows_per_file = (
        pq.read_table(path, columns=list(columns)).to_pylist()
        for path in _input_file_paths(df)
    )
    ranges = sorted(
        [tuple(row.values()) for row in file_rows]
        for file_rows in rows_per_file
        if file_rows
    )
    assert all(values == sorted(values) for values in ranges)
    assert all(previous[-1] <= current[0] for previous, current in pairwise(ranges))
    assert max(map(len, ranges)) < sum(map(len, ranges)) / 4


@pytest.mark.parametrize("how", ["inner", "left", "right"])
def test_range_partitioned_join_matches_native_join_and_distributes_hot_keys(
    spark, how
):
    one_df = spark.range(120).selectExpr(
        "nullif(id % 100, 7) AS key", "nullif(id, 3) AS name"
    )
    key_expr = "CASE WHEN id < 150 THEN id % 50 * 3 WHEN id % 3 = 0 THEN 1 WHEN id % 3 = 1 THEN -1 END"
    many_df = spark.range(15_000).selectExpr(f"{key_expr} AS key", "id")
    joined = join_one_to_many(one_df, many_df, ["key"], ["id"], how, in_ranges=True)
    assert_same_rows(joined, one_df.join(many_df, "key", how))
    partition_sizes = [
        size
        for _partition_id, size in rows(joined.groupBy(F.spark_partition_id()).count())
    ]
    assert max(partition_sizes) < 15_000 / 4


def test_gold_table_clustering_reuses_join_shuffle(spark, folder, deliveries):
    warehouse = Warehouse(folder)
    warehouse.update(deliveries, YEAR_END)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        _rows_read, rows_shuffled = measure_row_io(
            spark, lambda: warehouse.update(deliveries, YEAR_END)
        )
    assert rows_shuffled < 5.5 * _CLAIM_COUNT
    _assert_range_partitioned(warehouse.read("gold_eobs"), "claim_id", "eob_id")
    _assert_range_partitioned(warehouse.read("gold_exceptions"), "claim_id")
    for source, column in [
        ("gold_claims", "claim_id"),
        ("gold_claims", "payer_name"),
        ("silver_eobs", "payer_id"),
    ]:
        assert (
            warehouse.read("gold_eobs").schema[column].metadata
            == warehouse.read(source).schema[column].metadata
        )


def test_silver_is_merged_and_clustered_in_one_shuffle(
    spark, folder, deliveries, tmp_path
):
    claims = Books(spark, str(tmp_path)).claims
    table = SilverTable(folder, claims.silver)
    (_, initial_shuffle), (_, compaction_shuffle) = (
        measure_row_io(spark, lambda: table.merge(claims.typed)) for _batch in range(2)
    )
    assert [version.label for version in table.rows.editions()] == [
        "snapshot",
        "delivery",
        "snapshot",
    ]
    assert (
        initial_shuffle < 1.2 * _CLAIM_COUNT and compaction_shuffle < 3.2 * _CLAIM_COUNT
    )
    assert_same_rows(table.read(), claims.current())
    assert [child.name for child in folder.children()] == ["rows", "rule_counts"]


def test_skewed_claim_is_clustered_by_payment_date_of_latest_eob_versions(
    spark, folder, tmp_path
):
    records = [
        eob(
            "busy" if i % 5 else f"C{i}",
            f"E{i}",
            sent_day,
            payment_date=f"{day(i * sent_day % 97):%F}",
        )
        for i in range(3_000)
        for sent_day in (1, 2)
    ]
    eobs = Books(spark, deliver(tmp_path, raw_eobs=records)).eobs
    table = SilverTable(folder, eobs.silver)
    for _batch in range(2):
        table.merge(eobs.typed)
        assert_same_rows(table.read(), eobs.current())
        _assert_range_partitioned(table.read(), "claim_id", "payment_date")
        assert all(field.metadata["comment"] for field in table.read().schema)
    assert set(rows(table.rule_counts.read(), "passed_count", "failed_count")) == {
        (len(records), 0)
    }


def test_all_layers_use_zstd_compression(folder, deliveries):
    warehouse = Warehouse(folder)
    warehouse.full_refresh(deliveries, YEAR_END)
    footers = [
        pq.read_metadata(path)
        for name in warehouse.definitions
        for path in _input_file_paths(warehouse.read(name))
    ]
    assert {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    } == {"ZSTD"}


def test_gold_claims_reuse_silver_range_partitioning_when_available(
    spark, folder, deliveries, tmp_path
):
    warehouse = Warehouse(
        folder,
        {
            name: table
            for name, table in standard_definitions().items()
            if "claims" in name
        },
    )
    with settings(
        spark,
        {"spark.sql.files.openCostInBytes": "1", "spark.sql.shuffle.partitions": "40"},
    ):
        _rows_read, rows_shuffled = measure_row_io(
            spark, lambda: warehouse.update(deliveries)
        )
        assert spark.conf.get("spark.sql.files.openCostInBytes") == "1"
    assert rows_shuffled < 1.2 * _CLAIM_COUNT
    _assert_range_partitioned(warehouse.read("gold_claims"), "claim_id")

    deliver(tmp_path, raw_claims=[claim("C5", sent=1), claim("C55a")])
    warehouse.update(deliveries)
    assert warehouse.table("silver_claims").rows.newest().label == "delivery"
    assert warehouse.read("gold_claims").count() == _CLAIM_COUNT + 1
    _assert_range_partitioned(warehouse.read("gold_claims"), "claim_id")

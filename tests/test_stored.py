"""Tests for atomic, idempotent writes to stored tables."""

from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException

from claimtally.plans.books import Books
from claimtally.sources.scratch import materialize
from claimtally.sources.stored import AppendOnlyTable, UpsertTable, ReplacedTable
from claimtally.streaming.silver import SilverTable
from tests.support import rows, settings


def _make_versions(spark, *records):
    return spark.createDataFrame(records, "key long, value string, sent long")


def test_failed_write_leaves_table_unchanged(spark, folder):
    table = ReplacedTable(folder)
    with pytest.raises(FileNotFoundError):
        table.read()
    initial_df = table.replace(spark.range(1))
    with pytest.raises(SparkRuntimeException):
        table.replace(
            spark.range(100).selectExpr("if(id < 99, id, raise_error('stop')) AS id")
        )
    assert rows(table.read()) == [(0,)]
    table.replace(spark.range(5, 6))
    assert (rows(table.read()), rows(initial_df)) == ([(5,)], [(0,)])


def test_replayed_batch_is_appended_once(spark, folder):
    table = AppendOnlyTable(folder)
    for batch_id in (0, 1, 1):
        table.append(spark.range(batch_id, batch_id + 1), batch_id)
    assert (rows(table.read()), table.last_batch()) == ([(0,), (1,)], 1)


@pytest.mark.parametrize("largest_broadcast", [0, UpsertTable.BROADCAST_UP_TO_BYTES])
def test_small_upsert_writes_only_incoming_rows(
    spark, folder, monkeypatch, largest_broadcast
):
    monkeypatch.setattr(UpsertTable, "BROADCAST_UP_TO_BYTES", largest_broadcast)
    table = UpsertTable(folder, ["key"], "sent")
    table.upsert(
        spark.range(20_000).selectExpr("id AS key", "'old' AS value", "1L AS sent")
    )
    for _replay in range(2):
        table.upsert(
            _make_versions(spark, (0, "new", 2), (1, "late", 0), (-1, None, 0))
        )
    expected = [(-1, None, 0), (0, "new", 2), (1, "old", 1)]
    assert [version.label for version in table.editions()] == [
        "snapshot",
        "delivery",
        "delivery",
    ]
    assert rows(table.read().filter("key < 2")) == expected

    table.compact()
    assert table.versions().count() == 20_001
    assert rows(table.read().filter("key < 2")) == expected
    assert rows(table.read(edition=1).filter("key < 2")) == [
        (0, "old", 1),
        (1, "old", 1),
    ]
    assert rows(table.changes(1, 4, ["value"])) == [
        ("insert", -1, None),
        ("update_postimage", 0, "new"),
        ("update_preimage", 0, "old"),
    ]


def test_tombstone_deletes_key(spark, folder):
    table = UpsertTable(folder, ["key"], "sent", present="value IS NOT NULL")
    table.upsert(_make_versions(spark, (1, "a", 1), (2, "b", 1)))
    table.upsert(_make_versions(spark, (1, None, 2)))
    assert rows(table.read()) == [(2, "b", 1)]


def test_uncompacted_upsert_updates_or_deletes_null_key(spark, folder):
    table = UpsertTable(folder, ["key"], "sent", present="value IS NOT NULL")
    table.upsert(
        spark.range(20_000).selectExpr(
            "nullif(id, 0) AS key", "'old' AS value", "1L AS sent"
        )
    )
    table.upsert(_make_versions(spark, (None, "new", 2)))
    assert rows(table.read().filter("key IS NULL")) == [(None, "new", 2)]
    table.upsert(_make_versions(spark, (None, None, 3)))
    assert table.newest().label == "delivery"
    assert table.read().count() == 19_999


def test_silver_files_are_range_partitioned_and_preserve_column_comments(
    spark, folder, awkward_dir
):
    eobs = Books(spark, awkward_dir).eobs
    table = SilverTable(folder, eobs.silver)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        table.merge(eobs.typed)
    files = sorted(Path(table.rows.newest().folder.path).glob("*.parquet"))
    ids_per_file = [pq.read_table(file)["claim_id"].to_pylist() for file in files]
    assert all(ids == sorted(ids) for ids in ids_per_file)
    assert all(
        prev_ids[-1] <= next_ids[0] for prev_ids, next_ids in pairwise(ids_per_file)
    )
    assert max(map(len, ids_per_file)) < sum(map(len, ids_per_file)) / 4
    assert table.read().schema["paid_amount"].metadata == {
        "comment": eobs.silver.columns["paid_amount"].comment
    }


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialize(spark.range(3)).inputFiles()
    )

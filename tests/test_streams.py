"""Tests that streaming jobs match batch results regardless of micro-batch boundaries or crash points."""

import json

import pytest

from claimtally.session import STATE_STORE_PROVIDER_KEY
from claimtally.streaming import queries
from claimtally.streaming.changes import ChangeFeed
from claimtally.streaming.exceptions import OpenExceptionsTable
from tests import awkward
from tests.support import (
    assert_matches_sql,
    claim,
    day,
    deliver,
    eob,
    rows,
    run_with_crashes,
    settings,
    measure_row_io,
)

_BATCH_COUNT = 3


@pytest.mark.parametrize(
    "query",
    [
        queries.silver_claims_upsert,
        queries.silver_eobs_upsert,
        queries.stream_exception_maintenance,
        queries.stream_daily_cash,
        queries.stream_quality_windows,
        queries.stream_redelivery_dedup,
        queries.stream_first_response,
    ],
)
def test_result_is_independent_of_batching_and_crashes(spark, folder, tmp_path, query):
    tables, data_dir = awkward.tables(), str(tmp_path)
    for batch_index in range(_BATCH_COUNT):
        deliver(
            tmp_path,
            **{
                name: tables[name][batch_index::_BATCH_COUNT]
                for name in ("raw_claims", "raw_eobs")
            },
        )
        assert run_with_crashes(lambda: query(spark, data_dir, folder.path)) > 0
        assert_matches_sql(query(spark, data_dir, folder.path), query, data_dir)


def test_exception_is_opened_updated_and_closed(spark, folder, tmp_path):
    def run_batch(claims=(), eobs=()):
        deliver(tmp_path, raw_claims=list(claims), raw_eobs=list(eobs))
        exceptions_df = queries.stream_exception_maintenance(
            spark, str(tmp_path), folder.path
        )
        return rows(exceptions_df, "claim_id", "eob_id", "variance_amount")

    assert run_batch([claim("A")], [eob("early", paid_amount="30")]) == [
        ("A", None, 100)
    ]
    assert run_batch([claim("early")], [eob("A", paid_amount="80")]) == [
        ("A", "E1", 20),
        ("early", "E1", 70),
    ]
    assert run_batch([claim("A", sent=1, billed_amount="80")]) == [("early", "E1", 70)]
    assert rows(
        OpenExceptionsTable(folder / "exceptions").pairs.read(), "claim_id", "_batch_id"
    ) == [("early", 1)]


def test_correction_reassigns_daily_cash_and_removes_empty_group(
    spark, folder, tmp_path
):
    for record in (
        eob("A"),
        eob("A", sent=1, payer_id=None, paid_amount="70"),
        eob("A", sent=-1, paid_amount="5"),
    ):
        cash_df = queries.stream_daily_cash(
            spark, deliver(tmp_path, raw_eobs=[record]), folder.path
        )
    assert rows(cash_df, "payer_id", "eob_count", "paid_total") == [(None, 1, 70)]


def test_first_response_state_transitions(spark, folder, tmp_path):
    def run_batch(claims=(), eobs=()):
        deliver(tmp_path, raw_claims=list(claims), raw_eobs=list(eobs))
        return rows(
            queries.stream_first_response(spark, str(tmp_path), folder.path),
            "claim_id",
            "response_state",
        )

    assert run_batch([claim("A")], [eob(None, sent=30)]) == [("A", "waiting")]
    assert run_batch([claim("invalid", sent=30.01, billed_amount="0")]) == [
        ("A", "overdue")
    ]
    assert run_batch(eobs=[eob("A", sent=31)]) == [("A", "late")]
    assert run_batch(eobs=[eob("A", sent=30)]) == [("A", "on_time")]


def test_changes_are_published_exactly_once_across_crashes_and_reruns(
    spark, folder, awkward_dir
):
    assert (
        run_with_crashes(
            lambda: queries.claims_change_feed(spark, awkward_dir, folder.path)
        )
        > 0
    )
    rerun_df = queries.claims_change_feed(spark, awkward_dir, folder.path)
    assert_matches_sql(rerun_df, queries.claims_change_feed, awkward_dir)


def test_eob_merge_is_idempotent(spark, folder, awkward_dir):
    queries.eobs_merge_outcomes(spark, awkward_dir, folder.path)
    rerun_df = queries.eobs_merge_outcomes(spark, awkward_dir, folder.path)
    assert set(rows(rerun_df, "outcome", "paid_delta")) == {
        ("stale", 0),
        ("unchanged", 0),
    }


def test_each_batch_produces_separate_change_set(spark, folder, tmp_path):
    deliver(tmp_path, raw_claims=[claim("A")])
    for sent_day, (old_amount, new_amount) in enumerate([(100, 200), (200, 300)], 1):
        record = json.dumps(
            {"claim_id": "A", "service_date": "2025-01-01", "billed_amount": new_amount}
        )
        file = {
            "file_path": str(sent_day),
            "feed": "claims",
            "modified_at": day(sent_day),
            "content": record,
        }
        changes_df = queries.claims_change_feed(
            spark, deliver(tmp_path, landing_files=[file]), folder.path
        )
        change_rows = rows(changes_df, "billed_amount", "change_type")
        assert change_rows == [
            (old_amount, "update_preimage"),
            (new_amount, "update_postimage"),
        ]

    feed = ChangeFeed(folder / "claim_changes", table=None, columns=[])
    assert [amount for _, amount in rows(feed.read(), "edition", "billed_amount")] == [
        100,
        200,
        200,
        300,
    ]
    assert rows(
        feed.read(since=rows(feed.read(), "edition")[0][0]), "billed_amount"
    ) == [(200,), (300,)]


@pytest.mark.parametrize(
    ("query", "state_tables"),
    [
        (queries.stream_exception_maintenance, 2),
        (queries.stream_daily_cash, 1),
        (queries.stream_redelivery_dedup, 1),
    ],
)
def test_small_batch_scans_state_once_with_minimal_shuffle(
    spark, folder, tmp_path, query, state_tables
):
    ids = [f"C{i}" for i in range(20_000)]
    query(
        spark,
        deliver(
            tmp_path, raw_claims=list(map(claim, ids)), raw_eobs=list(map(eob, ids))
        ),
        folder.path,
    )
    deliver(tmp_path, raw_eobs=[eob("C7", sent=1, paid_amount="5")])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        rows_read, rows_shuffled = measure_row_io(
            spark, lambda: query(spark, str(tmp_path), folder.path)
        )
    assert rows_read < state_tables * len(ids) + 100 and rows_shuffled < 100


def test_first_response_uses_rocksdb_and_restores_session_provider(
    spark, folder, tmp_path
):
    default_provider = (
        "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    )
    with settings(spark, {STATE_STORE_PROVIDER_KEY: default_provider}):
        queries.stream_first_response(
            spark, deliver(tmp_path, raw_claims=[claim("A")], raw_eobs=[]), folder.path
        )
        assert spark.conf.get(STATE_STORE_PROVIDER_KEY) == default_provider
    assert "RocksDB" in (folder / "responses/checkpoint/offsets").read_text("0")

"""Test data builders and result assertions. All people, providers and payers are fictional."""

import json
import os
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from claimtally.crosscheck import get_reference_sql
from claimtally.plans.definitions import standard_definitions
from claimtally.sources.folders import Folder

_TEXT = pa.string()
_INSTANT = pa.timestamp("us", "UTC")


def _raw_schema(bronze_table: str) -> pa.Schema:
    fields = dict.fromkeys(standard_definitions()[bronze_table].fields, _TEXT)
    return pa.schema(
        fields | {"_ingest_ts": _INSTANT, "_source_ts": _INSTANT, "_source_file": _TEXT}
    )


SCHEMAS = {
    "raw_claims": _raw_schema("bronze_claims"),
    "raw_eobs": _raw_schema("bronze_eobs"),
    "landing_files": pa.schema(
        {"file_path": _TEXT, "feed": _TEXT, "modified_at": _INSTANT, "content": _TEXT}
    ),
    "audit_log": pa.schema(
        {
            "event_id": pa.int64(),
            "event_time": _INSTANT,
            "action_name": _TEXT,
            "request_params": _TEXT,
        }
    ),
    "tag_view_map": pa.schema({"tag_key": _TEXT, "metric_view": _TEXT}),
    "metric_requests": pa.schema(
        {
            "request_id": pa.int64(),
            "metric_view": _TEXT,
            "dimension_names": pa.list_(_TEXT),
            "measure_names": pa.list_(_TEXT),
            "filter_dimension": _TEXT,
            "filter_value": _TEXT,
        }
    ),
}


def day(offset: float) -> datetime:
    """Return the timestamp ``offset`` days after 2025-01-01 UTC."""
    return datetime(2025, 1, 1, tzinfo=UTC) + timedelta(days=offset)


def _lineage(sent: float) -> dict:
    return {
        "_ingest_ts": day(sent),
        "_source_ts": day(sent),
        "_source_file": f"day{sent}.json",
    }


def claim(claim_id: str | None, sent: float = 0, **values) -> dict:
    """Build a valid raw claim record billing 100.00. ``sent`` is a :func:`day` offset."""
    defaults = {
        "payer_id": "P1",
        "payer_name": "First Payer",
        "service_date": "2025-01-01",
        "billed_amount": "100.00",
    }
    return {"claim_id": claim_id} | defaults | _lineage(sent) | values


def eob(
    claim_id: str | None, eob_id: str | None = "E1", sent: float = 0, **values
) -> dict:
    """Build a raw remittance record paying 100.00. ``sent`` is a :func:`day` offset."""
    defaults = {
        "payer_id": "P1",
        "payment_date": "2025-02-01",
        "paid_amount": "100.00",
        "adjudication_status": "paid",
    }
    return {"claim_id": claim_id, "eob_id": eob_id} | defaults | _lineage(sent) | values


def deliver(data_dir: Path, **tables: list[dict]) -> str:
    """Append one Parquet file of records to each named table in ``data_dir``."""
    for name, records in tables.items():
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            pa.Table.from_pylist(records, SCHEMAS[name]),
            table_dir / f"{len(os.listdir(table_dir))}.parquet",
        )
    return str(data_dir)


def write_landing_file(
    landing_dir: Path, relative_path: str, content: str, sent: float = 0
) -> None:
    """Write a file to the landing directory. ``relative_path`` includes the feed subdirectory."""
    path = landing_dir / relative_path
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode())
    os.utime(path, (day(sent).timestamp(),) * 2)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted in ascending order with nulls first."""
    collected = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, collected),
        key=lambda row: [(value is not None, value) for value in row],
    )


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    assert sorted(actual.columns) == sorted(expected.columns)
    assert Counter(actual.collect()) == Counter(
        expected.select(*actual.columns).collect()
    )


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in ``data_dir``. Missing tables are registered as empty."""
    connection = duckdb.connect()
    for name, schema in SCHEMAS.items():
        if (path := Path(data_dir, f"{name}.parquet")).exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        else:
            connection.register(name, schema.empty_table())
    return connection


def assert_matches_sql(result: DataFrame, query: Callable, data_dir: str) -> None:
    """Assert that ``result`` matches the reference SQL for ``query`` on the columns the SQL returns."""
    with connect_duckdb(data_dir) as connection:
        connection.execute(f"CREATE TABLE expected AS {get_reference_sql(query)}")
        connection.register("actual", result.toArrow())
        expected = connection.table("expected")
        assert set(result.columns) - set(expected.columns) <= {"_ingest_ts", "_gold_ts"}
        columns = ", ".join(
            f'round("{name}", 7) + 0' if str(dtype) == "DOUBLE" else f'"{name}"'
            for name, dtype in zip(expected.columns, expected.types, strict=True)
        )

        def except_all(left: str, right: str) -> list[tuple]:
            return connection.sql(
                f"SELECT {columns} FROM {left} EXCEPT ALL SELECT {columns} FROM {right}"
            ).fetchall()

        extra = except_all("actual", "expected")
        missing = except_all("expected", "actual")
    assert (
        not extra and not missing
    ), f"{len(extra)} extra {extra[:3]}, {len(missing)} missing {missing[:3]}"


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def task_metrics(spark: SparkSession, job: Callable[[], object]) -> list[dict]:
    """Run ``job`` and return its per-task metrics from the Spark event log."""
    context = spark.sparkContext
    listener_bus = context._jsc.sc().listenerBus()
    with Path(
        context.getConf().get("spark.eventLog.dir"),
        f"{context.applicationId}.inprogress",
    ).open() as log:
        listener_bus.waitUntilEmpty()
        log.seek(0, os.SEEK_END)
        job()
        listener_bus.waitUntilEmpty()
        task_end_events = [
            json.loads(line)
            for line in log
            if line.startswith('{"Event":"SparkListenerTaskEnd"')
        ]
    return [
        event["Task Metrics"] for event in task_end_events if "Task Metrics" in event
    ]


def measure_row_io(spark: SparkSession, job: Callable[[], object]) -> tuple[int, int]:
    """Run ``job`` and return the number of rows read from files and the number shuffled."""
    tasks = task_metrics(spark, job)
    rows_read = sum(task["Input Metrics"]["Records Read"] for task in tasks)
    return rows_read, sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks
    )


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


def run_with_crashes(job: Callable[[], object]) -> int:
    """Retry a job until it completes, injecting a crash before its first commit, then its second, and so on.

    Returns the number of crashes. Each retry sees the state left by the failed runs.
    """
    original_write = Folder.write_text
    for allowed_writes in count():
        permits = iter(range(allowed_writes))

        def write_or_crash(*args, permits=permits):
            if next(permits, None) is None:
                raise SimulatedCrash
            original_write(*args)

        try:
            with patch.object(Folder, "write_text", write_or_crash):
                job()
        except SimulatedCrash:
            continue
        return allowed_writes

"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest

from claimtally.metrics.queries import variance_by_status
from claimtally.plans.books import Books
from claimtally.reports import queries
from claimtally.streaming.bronze import to_bronze
from tests.support import settings


@pytest.fixture
def plan_of(spark, awkward_dir, capsys):
    def explain(query):
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            query(spark, awkward_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def _scanned_columns(plan):
    return [
        set(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]


def test_deduplication_uses_partial_aggregation_before_shuffle(plan_of):
    plan = plan_of(lambda spark, data_dir: Books(spark, data_dir).eobs.current())
    assert plan.count("hashpartitioning") == 1
    assert plan.index("partial_max") < plan.index("hashpartitioning")


@pytest.mark.parametrize("query", [queries.ar_aging_matrix, variance_by_status])
def test_claim_eob_join_prunes_unused_columns(plan_of, query):
    scans = _scanned_columns(plan_of(query))
    assert not set.union(*scans) & {
        "denial_reason_desc",
        "diagnosis_code",
        "_source_file",
    }
    assert len([columns for columns in scans if columns != {"claim_id", "eob_id"}]) == 2


def test_cutoff_filter_is_pushed_down_to_every_scan(plan_of):
    filters = re.findall(
        r"PushedFilters: (.*)", plan_of(queries.exceptions_point_in_time)
    )
    assert filters and all(
        "LessThan(_ingest_ts" in scan_filters for scan_filters in filters
    )


def test_landing_line_json_is_validated_once(plan_of):
    def build_bronze_claims(spark, data_dir):
        books = Books(spark, data_dir)
        return to_bronze(books.landing.lines(), books.claims.bronze)

    assert plan_of(build_bronze_claims).count("from_json(StructField(items") == 1


@pytest.mark.parametrize(
    "query",
    [queries.claim_payment_ledger, queries.ar_month_end_aging, queries.ar_rollforward],
)
def test_time_series_reports_avoid_cross_joins_and_python_udfs(plan_of, query):
    assert not re.search("Cartesian|NestedLoop|Python", plan_of(query))

"""Cross-check every query that has reference SQL against the DuckDB result of that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from claimtally.catalog import discover_queries
from claimtally.crosscheck import get_reference_sql
from tests.support import SCHEMAS, assert_matches_sql, deliver, rows, settings

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]

# Disable auto-broadcast to get large-table join plans, and use a time zone whose date boundaries differ from UTC.
_ALTERNATE_SPARK_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "Pacific/Auckland",
}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return deliver(tmp_path_factory.mktemp("empty"), **{name: [] for name in SCHEMAS})


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def comparisons(request, spark, samples, awkward_dir, empty_dir):
    """Yield a comparison future per selected query. They run concurrently because planning dominates small queries."""
    data_dir = {
        "sample": str(samples / "sf0.01"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }[request.param]
    selected_queries = (
        test.callspec.params["name"]
        for test in request.session.items
        if "comparisons" in test.fixturenames
    )

    def compare(name):
        assert_matches_sql(QUERIES[name](spark, data_dir), QUERIES[name], data_dir)

    with settings(
        spark, _ALTERNATE_SPARK_CONF if request.param == "awkward" else {}
    ), ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(compare, name) for name in dict.fromkeys(selected_queries)
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_result_matches_reference_sql(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_SQL]
)
def test_queries_without_reference_sql_accept_empty_tables(spark, empty_dir, name):
    published = [("claims", "published", 0, None), ("eob", "published", 0, None)]
    result = QUERIES[name](spark, empty_dir)
    calendar_days = 3652
    if name == "namespace_publish":
        assert (
            rows(result, "row_count", "filled_count")
            == [(0, 0)] * 119 + [(calendar_days, calendar_days)] * 10
        )
    else:
        assert rows(result) == (published if name == "rules_fail_mode" else [])

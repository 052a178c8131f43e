"""Test metric view deployment, querying and pre-aggregate selection."""

from functools import cache

import pytest
import yaml
from pyspark.sql import functions as F

from claimtally.metrics import queries
from claimtally.metrics.dashboard import answer_requests
from claimtally.metrics.definitions import (
    OPTIONAL_VIEWS_DIR,
    STANDARD_VIEWS_DIR,
    UnknownNameError,
)
from claimtally.metrics.layer import MetricLayer
from claimtally.metrics.questions import Question, isin_filter
from claimtally.plans import gold
from claimtally.plans.books import YEAR_END, Books
from claimtally.sources.folders import Folder
from claimtally.sources.inputs import read_table
from claimtally.sources.scratch import materialize
from tests.support import (
    assert_same_rows,
    claim,
    deliver,
    eob,
    rows,
    task_metrics,
    measure_row_io,
)

VARIANCE = "claim_payment_variance"
AGING = "recon_exception_aging"
_AGING_GRAIN = ["ar_aging_bucket", "payer_name", "fiscal_year"]


@pytest.fixture(scope="module")
def tables(spark, awkward_dir):
    books = Books(spark, awkward_dir)
    claims = gold.with_fiscal_period(books.claims.current())
    eobs = books.eobs.current()
    exceptions = gold.build_recon_exceptions(claims, eobs, YEAR_END)
    sources = {
        "gold_claims": claims,
        "silver_eobs": eobs,
        "gold_exceptions": exceptions,
    }
    return cache(lambda name: materialize(sources[name]))


@pytest.fixture(scope="module")
def layer(spark, tables, tmp_path_factory):
    """Deploy the standard views and materialize the variance and aging pre-aggregates."""
    metric_layer = MetricLayer(
        Folder(spark, str(tmp_path_factory.mktemp("metrics"))), tables=tables
    )
    metric_layer.deploy(STANDARD_VIEWS_DIR)
    metric_layer.refresh(VARIANCE)
    metric_layer.refresh(AGING)
    return metric_layer


def _write_definition(tmp_path, **view_config):
    (tmp_path / "visits.yml").write_text(
        yaml.safe_dump({"source": "{namespace}.visits"} | view_config)
    )
    return tmp_path


def _request(request_id, view, dimensions, measure):
    return {
        "request_id": request_id,
        "metric_view": view,
        "dimension_names": dimensions,
        "measure_names": [measure],
    }


@pytest.mark.parametrize(
    ("view", "question"),
    [
        (VARIANCE, Question([], ["total_paid", "variance_rate"])),
        (
            VARIANCE,
            Question(
                ["payer_name"], ["total_variance"], {"fiscal_year": isin_filter("2025")}
            ),
        ),
        (
            VARIANCE,
            Question([], ["total_billed"], {"claim_type": isin_filter("none such")}),
        ),
        (
            VARIANCE,
            Question(["payer_name", "claim_type"], ["variance_rate"], subtotals="cube"),
        ),
        (
            AGING,
            Question(_AGING_GRAIN[::-1], ["exception_count", "avg_days_outstanding"]),
        ),
    ],
)
def test_query_served_from_preaggregate_matches_source_query(layer, view, question):
    result = layer.ask(view, question)
    assert all("/preaggregates/" in path for path in result.inputFiles())
    assert_same_rows(result, layer.ask(view, question, fresh=True))


@pytest.mark.parametrize(
    ("view", "question"),
    [
        (VARIANCE, Question(["payer_name"], ["claim_count"])),
        (VARIANCE, Question(["payer_name"], ["total_denied"])),
        (VARIANCE, Question(["provider_organization"], ["total_paid"])),
        (AGING, Question(["payer_name"], ["avg_days_outstanding"])),
        (AGING, Question(_AGING_GRAIN, ["exception_count"], subtotals="rollup")),
        (
            AGING,
            Question(
                ["payer_name"],
                ["total_outstanding"],
                {"adjudication_status": isin_filter("pending")},
            ),
        ),
        ("ar_aging_by_provider", Question([], ["net_ar"])),
    ],
)
def test_skips_incompatible_or_missing_preaggregate(layer, view, question):
    assert layer.preaggregate_for(view, question) is None


def test_every_view_returns_all_fields_with_metadata(layer):
    views = layer.views().values()
    assert (
        sum(len(view.dimensions) for view in views),
        sum(len(view.measures) for view in views),
    ) == (25, 20)
    for view in views:
        result = layer.ask(
            view.name, Question(list(view.dimensions), list(view.measures))
        )
        assert not result.isEmpty()
        assert all(
            field.metadata["display_name"] and field.metadata["synonyms"]
            for field in result.schema
        )
        assert all(result.schema[name].metadata["format"] for name in view.measures)


def test_view_and_dimension_names_require_exact_match(layer):
    with pytest.raises(UnknownNameError, match="dimension Payer_Name"):
        layer.ask(AGING, Question(["Payer_Name"], ["exception_count"]))
    with pytest.raises(UnknownNameError, match="no view"):
        layer.ask("aging", Question([], ["exception_count"]))


def test_dashboard_rejects_invalid_requests_and_works_without_preaggregates(
    spark, layer, tables, folder, awkward_dir
):
    requests = read_table(spark, awkward_dir, "metric_requests")
    source_only_layer = MetricLayer(folder, tables=tables)
    source_only_layer.deploy(STANDARD_VIEWS_DIR)
    dashboard = answer_requests(layer, requests)
    assert sorted(dashboard.rejected) == [7, 8, 9, 10]
    assert_same_rows(
        dashboard.answers, answer_requests(source_only_layer, requests).answers
    )


def test_redeploying_or_adding_view_preserves_existing_views(folder):
    MetricLayer(folder, "finance.recon").deploy(STANDARD_VIEWS_DIR)
    reopened_layer = MetricLayer(folder, "finance.recon")
    original_views = reopened_layer.views()
    reopened_layer.deploy(STANDARD_VIEWS_DIR, OPTIONAL_VIEWS_DIR)
    assert reopened_layer.views() == original_views | {
        "remittance_yield": reopened_layer.view("remittance_yield")
    }
    assert original_views[VARIANCE].joins["eob"].source == "finance.recon.silver_eobs"


@pytest.mark.parametrize(
    ("measures", "complaint"),
    [
        (
            {"a": {"sql": "MEASURE(b)"}, "b": {"sql": "1", "per": "measure( a )"}},
            "cycle",
        ),
        ({"a": {"sql": "MEASURE(b) + 1"}}, "no measure b"),
        ({"a": {"sql": "avg(x)", "rolls_up_by": "avg"}}, "rolls_up_by"),
    ],
)
def test_invalid_view_aborts_entire_deployment(folder, tmp_path, measures, complaint):
    with pytest.raises(ValueError, match=complaint):
        MetricLayer(folder).deploy(
            STANDARD_VIEWS_DIR, _write_definition(tmp_path, measures=measures)
        )
    assert not MetricLayer(folder).views()


def test_changing_view_definition_invalidates_preaggregate(spark, folder, tmp_path):
    layer = MetricLayer(folder, tables=lambda _name: spark.range(4))
    preaggregates = {"all": {"dimensions": [], "measures": ["total"]}}
    layer.deploy(
        _write_definition(
            tmp_path,
            measures={"total": {"sql": "sum(id)"}},
            preaggregates=preaggregates,
        )
    )
    layer.refresh("visits")
    layer.deploy(
        _write_definition(
            tmp_path,
            measures={"total": {"sql": "sum(id * 10)"}},
            preaggregates=preaggregates,
        )
    )
    assert rows(layer.ask("visits", Question([], ["total"]))) == [(60,)]


def test_view_joins_catalog_tables_on_arbitrary_condition(spark, folder, tmp_path):
    spark.range(4).createOrReplaceGlobalTempView("visits")
    spark.createDataFrame(
        [(1, "odd")], "id long, kind string"
    ).createOrReplaceGlobalTempView("kinds")
    joins = {
        "parity": {
            "source": "{namespace}.kinds",
            "condition": "source.id % 2 = parity.id",
        }
    }
    layer = MetricLayer(folder, "global_temp")
    layer.deploy(
        _write_definition(
            tmp_path,
            joins=joins,
            dimensions={"kind": None},
            measures={"sum": {"sql": "sum(source.id)"}},
        )
    )
    assert rows(layer.ask("visits", Question(["kind"], ["sum"]))) == [
        (None, 2),
        ("odd", 4),
    ]


def test_views_deployed_on_data_dir_are_queryable_after_reopening(
    spark, layer, folder, awkward_dir
):
    queries.metric_views_deploy(spark, awkward_dir, folder.path)
    for view in layer.views().values():
        query = Question(list(view.dimensions), list(view.measures))
        assert_same_rows(
            MetricLayer(folder).ask(view.name, query), layer.ask(view.name, query)
        )


def test_new_view_accepts_any_source_column_and_rejects_unknown_references(
    spark, folder, tmp_path
):
    data_dir = deliver(
        tmp_path,
        raw_claims=[claim("A", procedure_code="X1")],
        raw_eobs=[eob("A", payer_id="P2")],
    )
    queries.metric_views_deploy(spark, data_dir, folder.path)

    def deploy_and_query(table, dimension, measure):
        fields = {
            "dimensions": {dimension: None},
            "measures": {"value": {"sql": measure}},
        }
        MetricLayer(folder).deploy(
            _write_definition(tmp_path, source=f"{{namespace}}.{table}", **fields)
        )
        return rows(MetricLayer(folder).ask("visits", Question([dimension], ["value"])))

    assert deploy_and_query("gold_eobs", "payer_id", "count(*)") == [("P2", 1)]
    assert deploy_and_query(
        "gold_claims", "Procedure_Code", "max(source._source_file)"
    ) == [("X1", "day0.json")]
    assert deploy_and_query(
        "gold_claims", "claim_id", "max(to_json(struct(*)) LIKE '%X1%')"
    ) == [("A", True)]
    with pytest.raises(ValueError, match="no_such_column"):
        deploy_and_query("gold_claims", "payer_id", "sum(no_such_column)")
    with pytest.raises(ValueError, match="no table gold_visits"):
        deploy_and_query("gold_visits", "payer_id", "count(*)")


def test_dashboard_skips_stale_preaggregate(spark, folder, tmp_path):
    requests = [
        _request(len(dims), VARIANCE, dims, "total_billed")
        for dims in ([], ["provider_organization"])
    ]
    data_dir = deliver(
        tmp_path, raw_claims=[claim("A")], raw_eobs=[], metric_requests=requests
    )
    queries.daily_variance_refresh(spark, data_dir, folder.path)
    assert (
        MetricLayer(folder).preaggregate_for(VARIANCE, Question([], ["total_billed"]))
        == "daily_variance"
    )
    deliver(tmp_path, raw_claims=[claim("B")])
    assert rows(
        queries.dashboard_refresh(spark, data_dir, folder.path), "measure_value"
    ) == [(200,), (200,)]


def test_requests_to_same_view_share_one_join(spark, tmp_path):
    ids = [f"C{i}" for i in range(1_000)]
    requests = [_request(i, VARIANCE, ["payer_name"], "total_paid") for i in range(6)]
    claims = list(map(claim, ids))
    eobs = list(map(eob, ids))
    data_dir = deliver(
        tmp_path, raw_claims=claims, raw_eobs=eobs, metric_requests=requests
    )
    _rows_read, rows_shuffled = measure_row_io(
        spark, lambda: queries.dashboard_refresh(spark, data_dir)
    )
    assert rows_shuffled < 5 * len(ids)


def test_failed_request_does_not_affect_other_requests(spark, folder, tmp_path):
    measures = {
        "fine": "count(*)",
        "unresolved": "sum(gone)",
        "raising": "max(raise_error('bad row'))",
    }
    MetricLayer(folder).deploy(
        _write_definition(
            tmp_path, measures={name: {"sql": sql} for name, sql in measures.items()}
        )
    )
    deliver(
        tmp_path,
        metric_requests=[
            _request(i, "visits", [], name) for i, name in enumerate(measures)
        ],
    )
    layer = MetricLayer(folder, tables=lambda _name: spark.range(4))
    dashboard = answer_requests(
        layer, read_table(spark, str(tmp_path), "metric_requests")
    )
    assert rows(dashboard.answers) == [(0, "", "fine", 4)] and sorted(
        dashboard.rejected
    ) == [1, 2]


@pytest.mark.parametrize("subtotals", ["cube", "rollup"])
def test_distinct_count_subtotals_do_not_multiply_shuffle_rows_per_task(
    spark, folder, tmp_path, subtotals
):
    dims = ["ward", "shift", "kind"]
    columns = (
        "nullif(id % 3, 0) AS ward",
        "id % 5 AS shift",
        "id % 2 AS kind",
        "nullif(id % 1499, 0) AS patient",
    )
    visits = spark.range(2_000, numPartitions=1).selectExpr("id", *columns)
    measures = {
        "patients": "count(DISTINCT patient)",
        "early_patients": "count(DISTINCT patient) FILTER (WHERE shift IN (0, 1))",
        "total": "sum(id)",
    }
    layer = MetricLayer(folder, tables=lambda _name: visits)
    actual = []
    layer.deploy(
        _write_definition(
            tmp_path,
            dimensions=dict.fromkeys(dims),
            measures={n: {"sql": s} for n, s in measures.items()},
        )
    )
    result = layer.ask("visits", Question(dims, list(measures), subtotals=subtotals))
    tasks = task_metrics(
        spark, lambda: actual.extend(rows(result, *dims, "rolled_up", *measures))
    )
    assert actual == rows(
        getattr(visits, subtotals)(*dims).agg(
            F.grouping_id(), *map(F.expr, measures.values())
        )
    )
    assert (
        max(task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks)
        <= 2_000
    )

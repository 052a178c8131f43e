"""End-to-end CLI tests, from landing file ingestion to query results."""

import json
from decimal import Decimal
from itertools import count

import pytest
from pyspark.errors import AnalysisException

from claimtally.cli import main
from tests.support import write_landing_file, rows

# The --transforms option loads this by name, so the string passed to it below must match.
MORE_TRANSFORMS = {
    "gold_payers": lambda inputs: inputs["gold_claims"].groupBy("payer_name").count()
}


@pytest.fixture
def run(spark, tmp_path):
    output_paths = (str(tmp_path / f"output{index}") for index in count())

    def run_and_read(*args):
        output_path = next(output_paths)
        main([*map(str, args), "--output", output_path], spark)
        return spark.read.parquet(output_path)

    return run_and_read


def test_cli_commands_end_to_end(run, tmp_path, awkward_dir):
    warehouse = tmp_path / "warehouse"
    landing = tmp_path / "landing"
    claim = {
        "claim_id": "A",
        "payer_name": "Oak",
        "service_date": "2025-01-01",
        "billed_amount": 100.5,
    }
    write_landing_file(landing, "claims/1.json", json.dumps(claim))
    write_landing_file(
        landing,
        "eob/1.json",
        json.dumps({"claim_id": "A", "eob_id": "E", "paid_amount": "60"}),
    )
    (tmp_path / "gold_payers.yml").write_text("{layer: gold, reads: gold_claims}")
    extension_args = (
        "--tables",
        tmp_path,
        "--transforms",
        f"{__name__}:MORE_TRANSFORMS",
    )

    rule_counts = run(
        "update", warehouse, landing, "--as-of", "2025-03-01", *extension_args
    )
    assert ("silver_claims", "billed_amount_positive", 1, 0) in rows(rule_counts)
    assert ("gold_exceptions", 1, 1, Decimal("40.50")) in rows(run("totals", warehouse))
    assert rows(
        run("sql", warehouse, "SELECT * FROM gold_payers", *extension_args)
    ) == [("Oak", 1)]
    assert run("superseded", warehouse).isEmpty()

    audit_paths = (
        f"{awkward_dir}/audit_log.parquet",
        f"{awkward_dir}/tag_view_map.parquet",
    )
    assert ("recon_exception_aging",) in rows(
        run("govern", warehouse, *audit_paths, "--since", "2025-01-01"), "metric_view"
    )
    query_args = (
        "--by",
        "ar_aging_bucket",
        "--where",
        "payer_name=Elm",
        "--where",
        "payer_name=Oak",
    )
    assert rows(run("ask", warehouse, "recon_exception_aging", *query_args)) == [
        ("31-60", 1, Decimal("40.50"), 59.0, 59)
    ]

    assert run("deploy", warehouse).count() == 20
    assert (1, "", "claim_count", 1) in rows(
        run("dashboard", warehouse, f"{awkward_dir}/metric_requests.parquet")
    )

    write_landing_file(landing, "claims/2.json", json.dumps(claim | {"claim_id": "B"}))
    run("update", warehouse, landing)
    assert rows(
        run("ask", warehouse, "claim_payment_variance", "--measures", "total_billed")
    ) == [(201,)]
    metric_rows = rows(
        run("refresh", warehouse, f"{awkward_dir}/metric_requests.parquet")
    )
    assert (1, "", "claim_count", 2) in metric_rows and (
        None,
        "preaggregate",
        "net_ar",
        141,
    ) in metric_rows
    data_dictionary = run("publish", warehouse, "--namespace", "north")
    assert ("north.gold_claims", 2) in rows(
        data_dictionary, "qualified_name", "row_count"
    )


def test_predefined_query_accepts_only_supported_options(run, awkward_dir):
    assert set(
        rows(
            run("query", "unsubmitted_claims", awkward_dir, "--as-of", "2040-01-01"),
            "ar_aging_bucket",
        )
    ) == {("120+",)}
    with pytest.raises(SystemExit):
        run("query", "claim_balances", awkward_dir, "--seed", "1")


def test_report_covers_requested_months(run, awkward_dir):
    report_df = run(
        "query",
        "ar_rollforward",
        awkward_dir,
        "--first-month",
        "2031-05-01",
        "--months",
        "2",
    )
    assert {str(month) for (month,) in rows(report_df, "month_start")} == {
        "2031-05-01",
        "2031-06-01",
    }


def test_next_poll_redelivers_events_after_write_failure(
    spark, run, tmp_path, awkward_dir
):
    poll_args = (
        "query",
        "audit_tag_poll",
        awkward_dir,
        "--target",
        str(tmp_path / "target"),
    )
    with pytest.raises(AnalysisException, match="already exists"):
        main([*poll_args, "--output", str(tmp_path)], spark)
    assert rows(run(*poll_args)) == rows(run(*poll_args[:3])) != []
    assert rows(run(*poll_args)) == []

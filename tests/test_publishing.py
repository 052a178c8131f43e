"""Tests for publishing warehouse tables to a catalog namespace."""

import json

import pytest
from pyspark.sql import functions as F

from claimtally.plans.queries import namespace_publish
from claimtally.plans.warehouse import Deliveries, Warehouse
from claimtally.sources.landing import LandingFolder
from tests.support import claim, deliver, eob, write_landing_file, rows, settings


@pytest.fixture(scope="module")
def dictionary(spark, tmp_path_factory):
    claims = [claim(f"C{i:03}", patient_id="" if i < 10 else None) for i in range(200)]
    data_dir = deliver(
        tmp_path_factory.mktemp("books"),
        raw_claims=claims * 2,
        raw_eobs=[eob("C001"), eob("orphan")],
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        return namespace_publish(spark, data_dir, namespace="billing")


def test_data_dictionary_matches_published_tables(spark, dictionary):
    assert dictionary.count() == 129
    assert all(
        row.table_comment and (row.column_comment or row.layer != "silver")
        for row in dictionary.collect()
    )
    patient_id_df = dictionary.filter("column_name = 'patient_id'")
    assert rows(
        patient_id_df,
        "qualified_name",
        "layer",
        "data_type",
        "row_count",
        "filled_count",
    ) == [
        ("billing.bronze_claims", "bronze", "string", 400, 20),
        ("billing.gold_claims", "gold", "string", 200, 10),
        ("billing.gold_exceptions", "gold", "string", 199, 9),
        ("billing.silver_claims", "silver", "string", 200, 10),
    ]
    assert rows(
        spark.sql("SELECT claim_id, variance_amount FROM billing.gold_eobs")
    ) == [("C001", 0)]


@pytest.mark.parametrize("table", ["gold_claims", "gold_exceptions"])
def test_claim_id_falls_in_range_of_exactly_one_gold_file(spark, dictionary, table):
    ranges_df = (
        spark.table(f"billing.{table}")
        .groupBy(F.input_file_name())
        .agg(F.min("claim_id"), F.max("claim_id"))
    )
    in_range = [min_id <= "C100" <= max_id for _, min_id, max_id in ranges_df.collect()]
    assert sum(in_range) == 1 < len(in_range)


def test_republish_reflects_updates_without_affecting_other_namespaces(
    spark, dictionary, folder, tmp_path
):
    warehouse = Warehouse(folder, namespace="clinic")
    for sent_day, amount in enumerate([100, 80]):
        record = {
            "claim_id": "A",
            "service_date": "2025-01-01",
            "billed_amount": amount,
        }
        write_landing_file(
            tmp_path, f"landing/claims/{sent_day}.json", json.dumps(record), sent_day
        )
        warehouse.update(Deliveries(LandingFolder(spark, str(tmp_path / "landing"))))
        warehouse.publish()
        assert rows(spark.table("clinic.silver_claims"), "billed_amount") == [(amount,)]
    assert (
        rows(spark.table("clinic.silver_eobs"))
        == rows(spark.table("clinic.bronze_eobs"), "eob_id")
        == []
    )
    assert spark.table("billing.silver_claims").count() == 200

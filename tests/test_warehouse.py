"""Tests for table definitions and bronze-to-gold warehouse updates."""

import json
import shutil
from dataclasses import replace
from datetime import date
from graphlib import CycleError

import pytest

from claimtally.plans.books import AUGUST_CLOSE, YEAR_END, Books
from claimtally.plans.definitions import (
    STANDARD_TABLES_DIR,
    load_definitions,
    standard_definitions,
)
from claimtally.plans.queries import recon_full_refresh
from claimtally.plans.transforms import TRANSFORMS
from claimtally.plans.warehouse import Deliveries, Warehouse
from claimtally.sources.landing import LandingFolder
from claimtally.sources.stored import UpsertTable
from tests import awkward
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    assert_same_rows,
    deliver,
    write_landing_file,
    rows,
    run_with_crashes,
)


def _claim_line(claim_id):
    return json.dumps(
        {"claim_id": claim_id, "service_date": "2025-01-01", "billed_amount": 100}
    )


def test_table_config_is_merged_with_defaults(tmp_path):
    (tmp_path / "_defaults.yml").write_text("silver: {strict_types: true}")
    (tmp_path / "silver_payers.yml").write_text(
        "{layer: silver, source: bronze_claims, keys: payer_id, columns: {payer_id: {type: string}},"
        " quality: {rules: {named: payer_id != ''}}}"
    )
    definitions = load_definitions(STANDARD_TABLES_DIR, tmp_path)
    payers = definitions["silver_payers"]
    assert (payers.keys, payers.sequence_by, payers.quality.mode) == (
        ["payer_id"],
        "_source_ts",
        "record",
    )
    assert payers.strict_types and not definitions["silver_claims"].strict_types


def test_config_without_layer_extends_existing_definition(tmp_path):
    (tmp_path / "silver_eobs.yml").write_text(
        "quality: {rules: {dated: payment_date IS NOT NULL}}"
    )
    standard = standard_definitions()["silver_eobs"]
    merged_rules = replace(
        standard.quality,
        rules={**standard.quality.rules, "dated": "payment_date IS NOT NULL"},
    )
    assert load_definitions(STANDARD_TABLES_DIR, tmp_path)["silver_eobs"] == replace(
        standard, quality=merged_rules
    )


@pytest.mark.parametrize(
    "text", ["layer: platinum", "{layer: gold, cluster: [a]}", "layer: silver", ""]
)
def test_invalid_definition_error_includes_file_name(tmp_path, text):
    (tmp_path / "faulty.yml").write_text(text)
    with pytest.raises(ValueError, match="faulty.yml"):
        load_definitions(tmp_path)


def test_rejects_missing_transforms_unknown_inputs_and_cycles(folder):
    def make_definitions(*inputs):
        return {
            **standard_definitions(),
            "gold_claims": replace(standard_definitions()["gold_claims"], reads=inputs),
        }

    with pytest.raises(LookupError, match="no transform for gold_eobs"):
        Warehouse(
            folder,
            transforms={
                name: func for name, func in TRANSFORMS.items() if name != "gold_eobs"
            },
        )
    with pytest.raises(LookupError, match="silver_visits"):
        Warehouse(folder, make_definitions("silver_visits"))
    with pytest.raises(CycleError):
        Warehouse(folder, make_definitions("gold_eobs"))


def test_incremental_updates_with_crashes_match_full_refresh(spark, folder, tmp_path):
    tables = awkward.tables()
    data_dir = deliver(
        tmp_path,
        raw_claims=tables["raw_claims"],
        raw_eobs=tables["raw_eobs"],
        landing_files=[],
    )
    books = Books(spark, data_dir)
    incremental = Warehouse(folder / "updated")
    rebuilt = Warehouse(folder / "rebuilt")
    sources = Deliveries(books.landing, books.raw_paths)

    incremental.update(sources, YEAR_END)
    deliver(tmp_path, landing_files=tables["landing_files"])
    assert run_with_crashes(lambda: incremental.update(sources, AUGUST_CLOSE)) > 0
    rebuilt.full_refresh(sources, AUGUST_CLOSE)
    assert len(incremental.superseded()) >= 4
    for stale_dir in incremental.superseded():
        shutil.rmtree(stale_dir.path)

    assert_matches_sql(incremental.control_totals(), recon_full_refresh, data_dir)
    assert_same_rows(
        *(
            warehouse.read("gold_exceptions").drop("_gold_ts")
            for warehouse in (incremental, rebuilt)
        )
    )


def test_empty_feed_is_allowed_and_failed_refresh_is_not_committed(
    spark, folder, tmp_path
):
    def simulate_crash(_inputs):
        raise SimulatedCrash

    sources = Deliveries(LandingFolder(spark, str(tmp_path / "landing")))
    write_landing_file(tmp_path, "landing/claims/1.json", _claim_line("A"))
    Warehouse(folder).update(sources, date(2025, 1, 31))
    write_landing_file(tmp_path, "landing/claims/2.json", _claim_line("B"))
    with pytest.raises(SimulatedCrash):
        Warehouse(
            folder, transforms={**TRANSFORMS, "gold_eobs": simulate_crash}
        ).full_refresh(sources)
    assert rows(
        Warehouse(folder).read("gold_exceptions"), "claim_id", "days_outstanding"
    ) == [("A", 30)]


def test_full_refresh_reloads_files_added_after_initial_backlog(
    spark, folder, tmp_path
):
    warehouse = Warehouse(folder, standard_definitions("new_files_only"))
    sources = Deliveries(LandingFolder(spark, str(tmp_path / "landing")))
    for claim_id in ("backlog", "new"):
        write_landing_file(
            tmp_path, f"landing/claims/{claim_id}.json", _claim_line(claim_id)
        )
        warehouse.update(sources)
    warehouse.full_refresh(sources)
    assert rows(warehouse.read("gold_claims"), "claim_id") == [("new",)]


def test_large_batch_is_compacted_instead_of_merged_on_read(
    spark, folder, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(UpsertTable, "BROADCAST_UP_TO_BYTES", 0)
    monkeypatch.setattr(UpsertTable, "COMPACT_AT_SHARE", 100)
    for claim_id in "AB":
        write_landing_file(
            tmp_path, f"landing/claims/{claim_id}.json", _claim_line(claim_id)
        )
        Warehouse(folder).update(
            Deliveries(LandingFolder(spark, str(tmp_path / "landing")))
        )
    Warehouse(folder).read("silver_claims").explain()
    assert "Exchange" not in capsys.readouterr().out
    assert rows(Warehouse(folder).read("gold_claims"), "claim_id") == [("A",), ("B",)]

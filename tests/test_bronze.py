"""Tests for bronze file ingestion: exactly-once processing regardless of file age, and automatic schema evolution."""

import json
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from claimtally.plans.books import Books
from claimtally.plans.definitions import load_definitions, standard_definitions
from claimtally.sources.landing import (
    LandingFolder,
    infer_schemas,
    filter_malformed_lines,
)
from claimtally.streaming.bronze import BronzeTable
from tests.support import day, deliver, write_landing_file, rows


@pytest.fixture
def area(tmp_path):
    return tmp_path / "landing"


def _table(folder, **overrides):
    return BronzeTable(
        folder, replace(standard_definitions()["bronze_claims"], **overrides)
    )


def test_ingests_each_file_exactly_once_regardless_of_age(spark, folder, area):
    landing = LandingFolder(spark, str(area), files_per_batch=1)
    # The second line is deliberately truncated.
    write_landing_file(
        area,
        "claims/new.json",
        '{"claim_id":"A"}\r\n{"claim_id":"cut\n \t\n{"claim_id":"A"}',
        sent=200,
    )
    write_landing_file(area, "eob/other.json", '{"claim_id":"other feed"}')
    _table(folder).ingest(landing)
    write_landing_file(
        area, "claims/2023/08/straggler.json", '{"claim_id":"B"}\n', sent=-500
    )
    write_landing_file(area, "claims/empty.json", "")
    for _restart in range(2):
        _table(folder).ingest(landing)

    bronze = _table(folder).read().filter("_ingest_ts IS NOT NULL")
    lineage = (F.unix_seconds("_source_ts"), F.substring_index("_source_file", "/", -1))
    assert rows(bronze.select("claim_id", *lineage)) == [
        ("A", day(200).timestamp(), "new.json"),
        ("A", day(200).timestamp(), "new.json"),
        ("B", day(-500).timestamp(), "straggler.json"),
    ]
    assert rows(filter_malformed_lines(landing.lines()), "feed", "line_text") == [
        ("claims", '{"claim_id":"cut')
    ]


def test_crash_before_batch_commit_creates_no_duplicates(spark, folder, area, tmp_path):
    write_landing_file(area, "claims/one.json", '{"claim_id":"A"}')
    _table(folder).ingest(LandingFolder(spark, str(area)))
    for commit in (tmp_path / "stored" / "checkpoint" / "commits").iterdir():
        commit.unlink()
    _table(folder).ingest(LandingFolder(spark, str(area)))
    assert rows(_table(folder).read(), "claim_id") == [("A",)]


def test_excludes_only_files_existing_at_first_start(spark, folder, area):
    landing = LandingFolder(spark, str(area))
    write_landing_file(area, "claims/back log.json", '{"claim_id":"backlog"}', sent=10)
    _table(folder, include_existing_files=False).ingest(landing)
    write_landing_file(
        area, "claims/later.json", '{"claim_id":"older but later"}', sent=1
    )
    _table(folder, include_existing_files=False).ingest(landing)
    assert rows(_table(folder).read(), "claim_id") == [("older but later",)]


def test_schema_evolution_adds_columns_and_widens_types_across_restarts(
    spark, folder, area
):
    landing = LandingFolder(spark, str(area))
    payloads = [
        '{"claim_id":"A"}',
        '{"claim_id":"B","units":2,"note":null,"Claim_Id":"no column"}',
        '{"claim_id":"C","units":0.5,"note":true,"codes.used":["x"]}',
    ]
    for index, content in enumerate(payloads):
        write_landing_file(area, f"claims/{index}.json", content)
        _table(folder).ingest(landing)
        _table(folder).learn_new_fields()

    assert rows(
        _table(folder).read_widened(), "claim_id", "units", "note", "`codes.used`"
    ) == [
        ("A", None, None, None),
        ("B", 2.0, None, None),
        ("C", 0.5, True, '["x"]'),
    ]
    batch_inferred_fields = (
        infer_schemas(landing.lines()).filter("field_name != 'claim_id'").drop("feed")
    )
    assert rows(_table(folder).learned_fields.read()) == rows(batch_inferred_fields)


def test_allows_late_feed_but_requires_landing_directory(spark, folder, area):
    with pytest.raises(FileNotFoundError):
        _table(folder).ingest(LandingFolder(spark, str(area)))
    for name in ("eob/first.json", "claims/first.json"):
        write_landing_file(area, name, '{"claim_id":"A"}')
        _table(folder, include_existing_files=False).ingest(
            LandingFolder(spark, str(area))
        )
    assert rows(_table(folder).read(), "claim_id") == [("A",)]


def test_duplicate_json_keys_preserve_record_and_new_fields(spark, folder, area):
    write_landing_file(
        area,
        "claims/1.json",
        '{"claim_id":"A","extra":1,"extra":1}\n{"claim_id":"B","extra":{"a":1,"a":2}}',
    )
    _table(folder).ingest(LandingFolder(spark, str(area)))
    _table(folder).learn_new_fields()
    assert rows(_table(folder).read_widened(), "claim_id", "extra") == [
        ("A", "1"),
        ("B", '{"a":1,"a":2}'),
    ]
    assert rows(_table(folder).learned_fields.read()) == [("extra", "string", 2)]


def test_duplicate_nested_keys_do_not_affect_inferred_types(spark, folder, area):
    duplicate_key_json = '{"a":"x","a":2}'
    scalars = r'"units":4,"ok":false,"rate":1.5,"code": "4","code":"5","say\":":"\":\"","none":null'
    write_landing_file(
        area,
        "claims/1.json",
        f'{{{scalars},"meta":{duplicate_key_json},"list":[{duplicate_key_json}]}}',
    )
    assert dict(
        rows(
            infer_schemas(LandingFolder(spark, str(area)).lines()),
            "field_name",
            "inferred_type",
        )
    ) == {
        **{
            "units": "bigint",
            "ok": "boolean",
            "rate": "double",
            "meta": "struct",
            "list": "array",
        },
        **dict.fromkeys(["code", 'say":', "none"], "string"),
    }
    _table(folder).ingest(LandingFolder(spark, str(area)))
    _table(folder).learn_new_fields()
    assert rows(_table(folder).read_widened(), "units", "code", "meta", "list") == [
        (4, "4", duplicate_key_json, f"[{duplicate_key_json}]")
    ]


def test_read_widened_returns_all_new_fields_or_raises_over_limit(
    spark, folder, area, monkeypatch
):
    fields = {f"field{index}": index for index in range(600)}
    write_landing_file(area, "claims/1.json", json.dumps(fields))
    _table(folder).ingest(LandingFolder(spark, str(area)))
    _table(folder).learn_new_fields()
    assert rows(_table(folder).read_widened(), *fields) == [tuple(fields.values())]

    monkeypatch.setattr("claimtally.streaming.bronze.MAX_NEW_COLUMNS", 599)
    with pytest.raises(ValueError, match="name those that you need"):
        _table(folder).read_widened()
    assert rows(_table(folder).read_widened(["field599"]), "field599") == [(599,)]


@pytest.mark.parametrize("most_named", [0, 10])
def test_excludes_existing_archive_files_regardless_of_count(
    spark, folder, tmp_path, monkeypatch, most_named
):
    monkeypatch.setattr("claimtally.sources.landing.MAX_NAMED_FILES", most_named)
    for name in ("backlog", "new"):
        file = {
            "file_path": name,
            "feed": "claims",
            "modified_at": day(0),
            "content": json.dumps({"claim_id": name}),
        }
        landing = Books(spark, deliver(tmp_path, landing_files=[file])).landing
        _table(folder, include_existing_files=False).ingest(landing)
    assert rows(_table(folder).read(), "claim_id") == [("new",)]


def test_excluded_existing_files_are_never_opened(spark, folder, area):
    # Deliberately corrupt: reading this file would fail.
    write_landing_file(area, "claims/old.json.gz", "not compressed")
    for name in ("eob/other.json", "claims/new.json"):
        write_landing_file(area, name, '{"claim_id":"A"}')
        _table(folder, include_existing_files=False).ingest(
            LandingFolder(spark, str(area))
        )
    assert rows(_table(folder).read(), "claim_id") == [("A",)]


@pytest.mark.parametrize("file_format", ["json", "csv", "parquet"])
def test_ingests_configured_path_and_format_exactly_once(
    spark, folder, tmp_path, file_format
):
    source = {"format": file_format, "path": str(tmp_path / "{namespace}" / "in")}
    definition = {
        "layer": "bronze",
        "feed": "notes",
        "fields": ["id", "note"],
        **source,
    }
    (tmp_path / "bronze_notes.yml").write_text(json.dumps(definition))
    table = BronzeTable(
        folder, load_definitions(tmp_path)["bronze_notes"], namespace="east"
    )
    records = [(None, ""), ("007", None), ("x", ' a,"b"\\\nc ')]
    write_options = {
        "header": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    for record in records:
        batch_df = spark.createDataFrame([record], "id string, note string").coalesce(1)
        batch_df.write.save(
            str(tmp_path / "east" / "in"), file_format, "append", **write_options
        )
        table.ingest()
    table.ingest()
    assert (
        rows(
            table.read().dropna(subset=["_ingest_ts", "_source_ts", "_source_file"]),
            "id",
            "note",
        )
        == records
    )


def test_rejects_csv_with_mismatched_header(folder, area):
    write_landing_file(area, "1.csv", "note,id\na,1\n")
    with pytest.raises(StreamingQueryException):
        _table(folder, fields=["id", "note"], path=str(area), format="csv").ingest()

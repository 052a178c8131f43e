"""Tests for data quality rules in each mode, both standalone and within a silver table."""

from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from claimtally.operators.quality import RuleViolationError, RuleSet
from claimtally.plans.books import Books
from claimtally.plans.definitions import standard_definitions
from claimtally.plans.queries import claims_quarantine, rules_fail_mode
from claimtally.sources.stored import ReplacedTable
from claimtally.streaming.silver import SilverTable
from tests.support import claim, deliver, eob, rows, run_with_crashes

RULES = {"positive": "amount > 0", "small": "amount < 10"}


def _claims_table(folder, mode="drop", **overrides):
    definition = standard_definitions()["silver_claims"]
    return SilverTable(
        folder,
        replace(
            definition, quality=replace(definition.quality, mode=mode), **overrides
        ),
    )


@pytest.mark.parametrize(("mode", "kept"), [("record", 4), ("warn", 4), ("drop", 1)])
def test_null_violates_rules_and_only_drop_mode_removes_rows(spark, mode, kept):
    df = spark.createDataFrame([(5,), (0,), (20,), (None,)], "amount int")
    rules = RuleSet(RULES, mode)
    assert rules.kept(df).count() == kept
    assert rows(rules.tally(df)) == [("positive", 2, 2, kept), ("small", 2, 2, kept)]
    assert [row[0] for row in df.select(rules.broken()).collect()] == [
        "",
        "positive",
        "small",
        "positive,small",
    ]


def test_mode_defaults_to_record_and_rejects_unknown_values():
    assert RuleSet(RULES).mode == "record"
    with pytest.raises(ValueError, match="dorp"):
        RuleSet(RULES, "dorp")


def test_newer_invalid_version_does_not_overwrite_valid_version(
    spark, folder, tmp_path
):
    table = _claims_table(folder)
    for record in (claim("A", sent=1), claim("A", sent=2, billed_amount="0")):
        table.follow(
            Books(
                spark, deliver(tmp_path, raw_claims=[record]), streaming=True
            ).claims.typed
        )
    assert rows(table.read(), "claim_id", "billed_amount") == [("A", Decimal(100))]
    violations_df = table.rule_counts.read().filter("failed_count > 0")
    assert rows(violations_df, "rule_name", "failed_count") == [
        ("billed_amount_positive", 1)
    ]


@pytest.mark.parametrize(("mode", "kept"), [("drop", 2), ("record", 4)])
def test_batch_is_read_once_and_rule_counts_are_idempotent(
    spark, folder, tmp_path, mode, kept
):
    rows_read = spark.sparkContext.accumulator(0)
    count_reads_udf = F.udf(
        lambda claim_id: rows_read.add(1) or claim_id
    ).asNondeterministic()
    records = [
        claim("A"),
        claim("A"),
        claim("A", sent=1, billed_amount="0"),
        claim("B", billed_amount=None),
    ]
    typed_df = Books(
        spark, deliver(tmp_path, raw_claims=records), streaming=True
    ).claims.typed

    _claims_table(folder / "once", mode).follow(
        typed_df.withColumn("claim_id", count_reads_udf("claim_id"))
    )
    assert rows_read.value == len(records)

    table = _claims_table(folder / "stopped", mode)
    assert run_with_crashes(lambda: table.follow(typed_df)) > 1
    assert rows(table.rule_counts.read().drop("checked_at")) == [
        ("billed_amount_positive", 2, 2, kept),
        ("claim_id_not_null", 4, 0, kept),
        ("service_date_not_null", 4, 0, kept),
    ]


def test_fail_mode_rejects_entire_batch_even_after_restart(spark, folder, tmp_path):
    table = _claims_table(folder, "fail")
    books = Books(spark, deliver(tmp_path, raw_claims=[claim("A")]), True)
    table.follow(books.claims.typed)
    deliver(tmp_path, raw_claims=[claim("B"), claim("C", service_date="unknown")])
    for _attempt in range(2):
        with pytest.raises(RuleViolationError, match="service_date_not_null"):
            table.follow(books.claims.typed)
        assert rows(table.read(), "claim_id") == [("A",)]


def test_failed_feed_does_not_block_other_feed(spark, tmp_path):
    claims = [claim("A", sent=1, billed_amount=None), claim("A", sent=2)]
    data_dir = deliver(
        tmp_path,
        raw_claims=claims,
        raw_eobs=[eob("A"), eob("A"), eob("B"), eob("A", None)],
    )
    assert rows(rules_fail_mode(spark, data_dir)) == [
        ("claims", "failed", 0, "billed_amount_positive"),
        ("eob", "published", 2, None),
    ]


def test_accepted_and_rejected_counts_sum_to_input_count(spark, folder, awkward_dir):
    rejected_df = claims_quarantine(spark, awkward_dir, folder.path)
    accepted_df = ReplacedTable(folder / "claims_accepted").read()
    assert (
        accepted_df.count() + rejected_df.count()
        == Books(spark, awkward_dir).claims.raw.count()
    )


def test_strict_types_raises_on_failed_cast(spark, folder, tmp_path):
    raw_df = Books(
        spark, deliver(tmp_path, raw_claims=[claim("A", submission_date="soon")])
    ).claims.raw
    with pytest.raises(
        SparkRuntimeException, match="submission_date holds a value that is not a date"
    ):
        _claims_table(folder, strict_types=True).merge(raw_df)


def test_required_column_rejects_null_even_in_record_mode(spark, folder, tmp_path):
    raw_df = Books(spark, deliver(tmp_path, raw_claims=[claim(None)])).claims.raw
    with pytest.raises(SparkRuntimeException, match="claim_id is required"):
        _claims_table(folder, "record").merge(raw_df)

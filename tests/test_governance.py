"""Test audit log polling and redeployment of views affected by tag assignments, using synthetic events."""

import json

import pytest

from claimtally.metrics.definitions import STANDARD_VIEWS_DIR
from claimtally.metrics.governance import MetricViewReconciler, TagPoller
from claimtally.metrics.layer import MetricLayer
from claimtally.sources.inputs import read_table
from tests.support import SimulatedCrash, day, deliver, rows


def _make_audit_log(spark, tmp_path, *tags_by_day):
    events = [
        {
            "event_id": day_offset,
            "event_time": day(day_offset),
            "action_name": "updateEntityTagAssignment",
            "request_params": json.dumps({"tag_key": tag}),
        }
        for day_offset, tag in tags_by_day
    ]
    return read_table(spark, deliver(tmp_path, audit_log=events), "audit_log")


def test_watermark_advances_only_after_events_are_processed(spark, folder, tmp_path):
    def poll_event_ids(audit_log):
        with TagPoller(folder, start=day(1)).poll(audit_log) as events:
            return rows(events, "event_id")

    audit_log = _make_audit_log(
        spark,
        tmp_path,
        (1, "semantic_a"),
        (2, "semantic_a"),
        (2, "semantic_a"),
        (9, "semanticXa"),
    )
    with pytest.raises(SimulatedCrash), TagPoller(folder, start=day(1)).poll(audit_log):
        raise SimulatedCrash
    assert poll_event_ids(audit_log) == [(2,)]
    assert poll_event_ids(audit_log) == []
    assert poll_event_ids(_make_audit_log(spark, tmp_path, (3, "semantic_b"))) == [(3,)]


def test_redeploys_only_affected_views_and_reports_unknown_views_and_unmapped_tags(
    spark, folder, tmp_path
):
    audit_log = _make_audit_log(
        spark, tmp_path, (1, "semantic_aging"), (2, "semantic_old"), (3, "semantic_new")
    )
    mappings = [
        ("semantic_aging", "recon_exception_aging"),
        ("semantic_old", "retired"),
        ("idle", "denial_rate_by_payer"),
    ]
    layer = MetricLayer(folder)
    reconciler = MetricViewReconciler(folder / "governance", layer, start=day(0))
    reconciler.redeploy(
        audit_log,
        spark.createDataFrame(mappings, "tag_key string, metric_view string"),
        STANDARD_VIEWS_DIR,
    )
    assert list(layer.views()) == ["recon_exception_aging"]
    assert rows(reconciler.findings.read(), "problem", "name") == [
        ("unknown view", "retired"),
        ("unmapped tag", "semantic_new"),
    ]

"""Redeploy metric views in response to semantic tag assignments in the audit log."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimtally.functions.json_text import json_object
from claimtally.metrics.definitions import find_definition_files
from claimtally.metrics.layer import MetricLayer
from claimtally.operators.skew import join_summary
from claimtally.sources.folders import Folder
from claimtally.sources.stored import AppendOnlyTable, VersionedFolder, ReplacedTable

_log = logging.getLogger(__name__)

# Audit actions that assign a tag, and the prefix of tag keys that apply to metric views.
TAG_ACTIONS = (
    "CreateSecurableTagAssignment",
    "UpdateTagSecurableAssignments",
    "createEntityTagAssignment",
    "updateEntityTagAssignment",
)
SEMANTIC_PREFIX = "semantic_"

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def extract_tag_assignments(
    audit_log: DataFrame, after: datetime, prefix: str = SEMANTIC_PREFIX
) -> DataFrame:
    """Return semantic tag assignments strictly later than ``after``, deduplicating redelivered events."""
    events_df = audit_log.filter(
        (F.col("event_time") > after) & F.col("action_name").isin(*TAG_ACTIONS)
    )
    parsed_df = events_df.withColumn(
        "params", F.explode(json_object(F.col("request_params")))
    )
    param_cols = (
        F.col("params")[name].alias(name)
        for name in ("tag_key", "tag_value", "securable_name")
    )
    assignments_df = parsed_df.select(
        "event_id", "event_time", "action_name", *param_cols
    )
    return assignments_df.filter(F.col("tag_key").startswith(prefix)).distinct()


class TagPoller:
    """Polls the audit log from a persisted watermark, which is ``start`` until the first events are processed.

    ``events`` stores the results of every poll, so a consumer that missed a batch can still catch up.
    """

    def __init__(self, folder: Folder, start: datetime):
        self.events = AppendOnlyTable(folder / "events")
        self._watermarks = VersionedFolder(folder / "watermark")
        self._start = start

    def watermark(self) -> datetime:
        versions = self._watermarks.editions()
        return datetime.fromisoformat(versions[-1].note()) if versions else self._start

    @contextmanager
    def poll(self, audit_log: DataFrame) -> Iterator[DataFrame]:
        """Yield new assignments. If the block raises, the watermark is not advanced and the next poll replays them."""
        watermark = self.watermark()
        completed_polls = len(self._watermarks.editions())
        events_df = self.events.append(
            extract_tag_assignments(audit_log, watermark), batch_id=completed_polls
        )
        yield events_df
        if (
            max_event_micros := events_df.agg(
                F.max(F.unix_micros("event_time"))
            ).first()[0]
        ) is not None:
            watermark = _EPOCH + timedelta(microseconds=max_event_micros)
        self._watermarks.publish_note("time", watermark.isoformat())


def summarise_assignments_by_view(
    assignments_df: DataFrame, tag_view_map: DataFrame
) -> DataFrame:
    """Aggregate tag assignments by the metric view each tag certifies. Unmapped tags are grouped under a null view."""
    per_securable_df = assignments_df.groupBy("tag_key", "securable_name").agg(
        F.count("*").alias("events"), F.max("event_time").alias("last")
    )
    mapping_df = tag_view_map.select("tag_key", "metric_view").distinct()
    return (
        join_summary(
            mapping_df,
            per_securable_df,
            ["tag_key"],
            ["tag_key", "securable_name"],
            "right",
        )
        .groupBy("metric_view")
        .agg(
            F.sum("events").alias("event_count"),
            F.count_distinct("tag_key").alias("tag_count"),
            F.count_distinct("securable_name").alias("securable_count"),
            F.max("last").alias("last_event_time"),
        )
    )


class MetricViewReconciler:
    """Keeps a metric layer in sync with the tags assigned since ``start``.

    ``findings`` records tags and views that could not be processed, with columns ``problem`` (``unmapped tag`` or
    ``unknown view``), ``name`` and ``found_at``.
    """

    def __init__(self, folder: Folder, layer: MetricLayer, start: datetime):
        self.poller = TagPoller(folder, start)
        self.findings = AppendOnlyTable(folder / "findings")
        self._reached = ReplacedTable(folder / "views_reached")
        self._layer = layer

    def redeploy(
        self, audit_log: DataFrame, tag_view_map: DataFrame, *folders: Path | str
    ) -> DataFrame:
        """Redeploy each view affected by new assignments once, using the definitions in ``folders``.

        Returns the output of :func:`summarise_assignments_by_view`.
        """
        is_defined = F.col("metric_view").isin(*find_definition_files(*folders))
        with self.poller.poll(audit_log) as assignments_df:
            affected_df = self._reached.replace(
                summarise_assignments_by_view(assignments_df, tag_view_map)
            )
            self._layer.deploy(
                *folders,
                only=[
                    row.metric_view for row in affected_df.filter(is_defined).collect()
                ],
            )
            unmapped_tags_df = (
                assignments_df.select("tag_key")
                .distinct()
                .join(tag_view_map, "tag_key", "left_anti")
            )
            self._report(
                unmapped_tags_df,
                affected_df.filter(~is_defined).select("metric_view").dropna(),
            )
        return affected_df

    def _report(self, unmapped_tags_df: DataFrame, unknown_views_df: DataFrame) -> None:
        tag_findings_df = unmapped_tags_df.select(F.lit("unmapped tag"), "*")
        findings_df = tag_findings_df.union(
            unknown_views_df.select(F.lit("unknown view"), "*")
        )
        appended_df = self.findings.append(
            findings_df.toDF("problem", "name").withColumn(
                "found_at", F.current_timestamp()
            )
        )
        if count := appended_df.count():
            _log.warning(
                "%d tags or views were not acted on; see %s",
                count,
                self.findings.folder.path,
            )

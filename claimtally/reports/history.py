"""History that the current tables do not retain: SCD2 versions, late arrivals and per-file record counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimtally.operators.latest import latest_per_key
from claimtally.operators.ordered import (
    SlicedWindow,
    count_before,
    following,
    max_before,
    lag_value,
)


def build_scd2_history(
    versions: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 history with one row per interval in which a key's ``columns`` were unchanged.

    ``version_no`` starts at 1. Each row is valid from ``valid_from`` until ``valid_to``, which is null for the latest.
    """
    deduped = latest_per_key(
        versions, [*keys, "_source_ts"], "_source_ts", [*keys, *columns, "_source_ts"]
    )
    window = SlicedWindow(deduped, keys, ["_source_ts"])
    tracked_values = F.struct(*columns)
    changes = window.annotate(deduped, before=lag_value(tracked_values)).filter(
        ~tracked_values.eqNullSafe(F.col("before"))
    )
    intervals = window.annotate(
        changes.drop("before"),
        earlier=count_before(),
        valid_to=following(F.col("_source_ts")),
    )
    version_no = (F.col("earlier") + 1).cast("int").alias("version_no")
    return intervals.select(
        *keys, *columns, version_no, F.col("_source_ts").alias("valid_from"), "valid_to"
    )


def find_late_arrivals(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return versions ingested after a newer version of the same key, with the ``newer_source_ts`` seen by then."""
    arrivals = versions.select(*keys, "_ingest_ts", "_source_ts").distinct()
    # Within one ingest, older versions sort first, so a newer version can only come from a strictly earlier ingest.
    window = SlicedWindow(arrivals, keys, ["_ingest_ts", "_source_ts"])
    with_prior_max = window.annotate(
        arrivals, newer_source_ts=max_before(F.col("_source_ts"))
    )
    return with_prior_max.filter("newer_source_ts > _source_ts")


def reconcile_source_files(
    records: DataFrame, current: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Count each source file's records by outcome: null key, failed validation, superseded or current.

    ``records`` holds all of a feed's records with their ``is_valid`` flag, and ``current`` is its silver table.
    """
    has_null_key = F.expr(" OR ".join(f"`{key}` IS NULL" for key in keys))
    file_counts = records.groupBy("_source_file").agg(
        F.count("*").alias("received_count"),
        F.count_if(has_null_key).alias("keyless_count"),
        F.count_if(~has_null_key & ~F.col("is_valid")).alias("dropped_count"),
        F.max("_ingest_ts").alias("last_ingest_ts"),
    )
    current_count = F.coalesce("count", F.lit(0))
    superseded_count = (
        F.col("received_count")
        - F.col("keyless_count")
        - F.col("dropped_count")
        - current_count
    )
    return file_counts.join(
        current.groupBy("_source_file").count(), "_source_file", "left"
    ).select(
        *file_counts.drop("last_ingest_ts").columns,
        superseded_count.alias("superseded_count"),
        current_count.alias("current_count"),
        "last_ingest_ts",
    )

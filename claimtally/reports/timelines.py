"""Point-in-time reports, reconstructed from the record versions that the current tables overwrite.

Rather than rebuilding the tables at each timestamp, these reports convert each version to a delta and take running sums.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimtally.functions.dates import utc_date
from claimtally.functions.money import TOLERANCE, TOTAL_TYPE, zero_if_null, total
from claimtally.operators.latest import latest_per_key, prune_version_columns
from claimtally.operators.ordered import (
    SlicedWindow,
    count_before,
    following,
    sum_before,
)
from claimtally.plans.gold import EOB_KEY, OPEN_STATUSES
from claimtally.sources.scratch import materialize

_COUNT_COLUMNS = ("charged", "answers", "settling")


def restatements(
    versions: DataFrame, keys: Sequence[str], date_col: str, amount_col: str
) -> DataFrame:
    """Compute how the total of ``amount_col`` for each month of ``date_col`` changed between monthly closes.

    A close includes the versions ingested up to its end. Returns one row per period and close where the total changed.
    """
    value_columns = (
        prune_version_columns(versions, keys, "_source_ts", [date_col, amount_col])
        .drop(*keys, "_source_ts")
        .columns
    )
    close_month = F.trunc(utc_date("_ingest_ts"), "month").alias("close_month")
    monthly_latest = versions.groupBy(*keys, close_month).agg(
        F.max(F.struct("_source_ts", *value_columns)).alias("best")
    )

    prior_closes = (
        Window.partitionBy(*keys)
        .orderBy("close_month")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    signed_versions = F.explode(
        F.create_map(F.lit(-1), "before", F.lit(1), F.greatest("before", "best"))
    )
    deltas = (
        monthly_latest.withColumn("before", F.max("best").over(prior_closes))
        .select("close_month", signed_versions.alias("sign", "version"))
        .groupBy(
            F.trunc(F.col("version")[date_col], "month").alias("period_month"),
            "close_month",
        )
        .agg(total(F.col("sign") * F.col("version")[amount_col]).alias("change_amount"))
        .filter("change_amount != 0")
    )
    closing_total = F.sum("change_amount").over(
        Window.partitionBy("period_month").orderBy("close_month")
    )
    return deltas.select(
        "period_month",
        "close_month",
        (closing_total - F.col("change_amount"))
        .cast(TOTAL_TYPE)
        .alias("previous_total"),
        closing_total.cast(TOTAL_TYPE).alias("closing_total"),
        "change_amount",
        (F.col("close_month") > F.col("period_month"))
        .eqNullSafe(True)
        .alias("is_restatement"),
    )


def exception_episodes(claim_versions: DataFrame, eob_versions: DataFrame) -> DataFrame:
    """Return each contiguous ``_source_ts`` interval in which a claim was an exception, numbered chronologically.

    A claim has no exceptions only while it has remittances and all of them settle its billed amount. Three running
    counts are enough to determine this, which avoids joining claim versions to remittances.
    """
    deltas = materialize(
        _changes_per_claim(
            materialize(_changes_per_charge(claim_versions, eob_versions))
        )
    )
    claim_window = SlicedWindow(deltas, ["claim_id"], ["instant"])
    running_counts = claim_window.annotate(
        deltas, **{f"{name}_before": sum_before(F.col(name)) for name in _COUNT_COLUMNS}
    )

    def is_exception(
        charge_count: Column, remittance_count: Column, settling_count: Column
    ) -> Column:
        return (charge_count > 0) & (
            (remittance_count == 0) | (settling_count < remittance_count)
        )

    before = [F.col(f"{name}_before") for name in _COUNT_COLUMNS]
    after = [F.col(f"{name}_before") + F.col(name) for name in _COUNT_COLUMNS]
    transitions = materialize(
        running_counts.filter(is_exception(*before) != is_exception(*after)).select(
            "claim_id", "instant"
        )
    )

    # A claim's state transitions alternate between opening and resolving an exception.
    numbered = claim_window.annotate(
        transitions, earlier=count_before(), resolved_ts=following(F.col("instant"))
    )
    return numbered.filter("earlier % 2 = 0").select(
        "claim_id",
        (F.col("earlier") / 2 + 1).cast("int").alias("episode_no"),
        F.col("instant").alias("opened_ts"),
        "resolved_ts",
        F.datediff(utc_date("resolved_ts"), utc_date("instant")).alias(
            "days_to_resolve"
        ),
    )


def _changes_per_charge(
    claim_versions: DataFrame, eob_versions: DataFrame
) -> DataFrame:
    """Compute deltas per claim, candidate ``charge`` and ``instant`` for: whether the charge is the billed amount
    (``charged``), the remittance count (``answers``), and the count of remittances that would settle it (``settling``).
    """
    claim_version_key = ["claim_id", "_source_ts"]
    eob_version_key = [*EOB_KEY, "_source_ts"]
    charges = latest_per_key(
        claim_versions,
        claim_version_key,
        "_source_ts",
        [*claim_version_key, "billed_amount"],
    )
    adjudication_columns = ["paid_amount", "denied_amount", "adjudication_status"]
    remittances = latest_per_key(
        eob_versions,
        eob_version_key,
        "_source_ts",
        [*eob_version_key, *adjudication_columns],
    )
    is_open = F.col("adjudication_status").isin(*OPEN_STATUSES).eqNullSafe(True)
    explained_amount = zero_if_null("paid_amount") + zero_if_null("denied_amount")
    versions = materialize(
        remittances.select(
            *eob_version_key,
            explained_amount.alias("amount"),
            (~is_open).alias("is_decided"),
        ).unionByName(
            charges.withColumnRenamed("billed_amount", "amount"),
            allowMissingColumns=True,
        )
    )
    intervals = SlicedWindow(versions, EOB_KEY, ["_source_ts"]).annotate(
        versions, until=following(F.col("_source_ts"))
    )

    endpoints = F.explode(
        F.create_map(F.lit(1), "_source_ts", F.lit(-1), "until")
    ).alias("sign", "instant")
    tolerance_cents = F.when(F.col("is_decided"), int(TOLERANCE * 100)).otherwise(0)
    sign = F.col("sign")
    is_remittance = F.col("eob_id").isNotNull()
    is_exact = F.col("gap") == 0
    conditions = (~is_remittance, is_remittance & is_exact, F.col("is_decided"))
    return (
        intervals.select("*", endpoints)
        .filter("instant IS NOT NULL")
        .withColumn("gap", F.explode(F.sequence(-tolerance_cents, tolerance_cents)))
        .groupBy(
            "claim_id",
            (F.col("amount") * 100 + F.col("gap")).alias("charge"),
            "instant",
        )
        .agg(
            *(
                F.sum(F.when(cond, sign).otherwise(0)).alias(name)
                for name, cond in zip(_COUNT_COLUMNS, conditions, strict=True)
            )
        )
    )


def _changes_per_claim(deltas: DataFrame) -> DataFrame:
    """Aggregate deltas per claim and ``instant``, counting ``settling`` against the charge in effect at that time."""
    charged = F.col("charged")
    settling = F.col("settling")
    charge_window = SlicedWindow(deltas, ["claim_id", "charge"], ["instant"])
    running_counts = charge_window.annotate(
        deltas, was_charged=sum_before(charged), were_settling=sum_before(settling)
    )
    prev_charged = F.col("was_charged")
    prev_settling = F.col("were_settling")
    settling_delta = (prev_charged + charged) * (
        prev_settling + settling
    ) - prev_charged * prev_settling
    return running_counts.groupBy("claim_id", "instant").agg(
        F.sum(charged).alias("charged"),
        F.sum("answers").alias("answers"),
        F.sum(settling_delta).alias("settling"),
    )

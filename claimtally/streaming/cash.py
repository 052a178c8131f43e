"""Daily remittance totals per payer, updated incrementally as newer record versions supersede older ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimtally.functions.money import total
from claimtally.operators.latest import prune_version_columns
from claimtally.plans.gold import EOB_KEY
from claimtally.sources.folders import Folder
from claimtally.sources.stored import UpsertTable, ReplacedTable
from claimtally.streaming.triggers import for_each_batch

_GROUP_KEYS = ("payer_id", "payment_date")
_TOTALS = {
    "paid_total": "paid_amount",
    "denied_total": "denied_amount",
    "adjusted_total": "adjusted_amount",
}


class DailyCashTotals:
    """Incremental totals over the current remittances. Each batch adds new versions and retracts superseded ones."""

    def __init__(self, folder: Folder):
        self._checkpoint = folder / "checkpoint"
        self._eobs = UpsertTable(folder / "eobs", EOB_KEY, "_source_ts")
        self._totals = ReplacedTable(folder / "totals")

    def follow(self, eob_versions: DataFrame) -> None:
        """Incrementally update the totals from a stream of valid remittance versions."""
        versions = prune_version_columns(
            eob_versions, EOB_KEY, "_source_ts", [*_GROUP_KEYS, *_TOTALS.values()]
        )
        for_each_batch(versions, self._checkpoint, self._apply)

    def read(self) -> DataFrame:
        return self._totals.read()

    def _apply(self, batch_df: DataFrame, _batch_id: int) -> None:
        # Totals are tagged with the remittance table version they reflect, so no upsert is missed or double-counted.
        self._eobs.upsert(batch_df)
        applied_version = self._totals.last_batch()
        latest_version = self._eobs.newest().number
        if applied_version is None:
            deltas = _to_cash_deltas(self._eobs.read().withColumn("sign", F.lit(1)))
        else:
            signed_versions = _to_signed_versions(
                self._eobs.effect_between(applied_version, latest_version)
            )
            deltas = _to_cash_deltas(signed_versions).unionByName(self._totals.read())
        totals = deltas.groupBy(*_GROUP_KEYS).agg(
            F.sum("eob_count").alias("eob_count"),
            *(total(name).alias(name) for name in _TOTALS)
        )
        self._totals.replace(totals.filter("eob_count > 0"), latest_version)


def _to_signed_versions(merge_diff: DataFrame) -> DataFrame:
    """Return each affected key's pre-merge row with ``sign`` -1 and its post-merge row with ``sign`` 1."""
    signed = F.explode(F.create_map(F.lit(-1), "before", F.lit(1), "after")).alias(
        "sign", "version"
    )
    return (
        merge_diff.select(signed)
        .filter("version IS NOT NULL")
        .select("sign", "version.*")
    )


def _to_cash_deltas(signed_versions: DataFrame) -> DataFrame:
    amounts = (
        (F.col("sign") * F.col(amount)).alias(name) for name, amount in _TOTALS.items()
    )
    return signed_versions.select(
        *_GROUP_KEYS, F.col("sign").alias("eob_count"), *amounts
    )

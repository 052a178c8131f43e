"""Reconciliation exceptions, maintained incrementally from the claim and remittance streams."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimtally.operators.latest import latest_per_key, prune_version_columns
from claimtally.operators.sieve import prefilter_by_keys
from claimtally.plans.gold import EOB_KEY, reconcile_claims, with_ar_aging
from claimtally.session import run_concurrently
from claimtally.sources.folders import Folder
from claimtally.sources.scratch import briefly_materialized
from claimtally.sources.stored import UpsertTable
from claimtally.streaming.triggers import for_each_batch

_CLAIM_COLUMNS = ("claim_id", "payer_id", "service_date", "billed_amount")
_EOB_COLUMNS = (*EOB_KEY, "paid_amount", "denied_amount", "adjudication_status")


class OpenExceptionsTable:
    """Open reconciliation exceptions, keyed by claim and remittance.

    Each batch re-evaluates only its own remittances and all claim-remittance pairs of its own claims, so a new
    payment on a claim with many remittances recomputes a single pair. Every step is a latest-wins upsert, so
    replaying a batch after a failure is idempotent.
    """

    def __init__(self, folder: Folder):
        self._checkpoint = folder / "checkpoint"
        self._claims = UpsertTable(folder / "claims", ["claim_id"], "_source_ts")
        self._eobs = UpsertTable(folder / "eobs", EOB_KEY, "_source_ts")
        self.pairs = UpsertTable(
            folder / "pairs", EOB_KEY, "_batch_id", present="is_exception"
        )

    def follow(self, claim_versions: DataFrame, eob_versions: DataFrame) -> None:
        """Incrementally update the exceptions from streams of valid claim and remittance versions."""
        claims = prune_version_columns(
            claim_versions, ["claim_id"], "_source_ts", _CLAIM_COLUMNS
        )
        eobs = prune_version_columns(eob_versions, EOB_KEY, "_source_ts", _EOB_COLUMNS)
        combined = claims.select(F.struct("*").alias("claim")).unionByName(
            eobs.select(F.struct("*").alias("eob")), allowMissingColumns=True
        )
        for_each_batch(combined, self._checkpoint, self._apply)

    def read(self, as_of: date | None = None) -> DataFrame:
        """Return the open exceptions. AR aging is computed at read time so it stays current for unchanged claims."""
        return with_ar_aging(self.pairs.read().drop("is_exception", "_batch_id"), as_of)

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with briefly_materialized(batch_df) as materialized_df:
            upserts = [
                partial(
                    self._claims.upsert,
                    materialized_df.filter("claim IS NOT NULL").select("claim.*"),
                ),
                partial(
                    self._eobs.upsert,
                    materialized_df.filter("eob IS NOT NULL").select("eob.*"),
                ),
            ]
            claims, eobs = run_concurrently(batch_df.sparkSession, upserts)
        if batch_id == 0:
            self.pairs.upsert(
                _reconcile_batch(claims, eobs, batch_id).filter("is_exception")
            )
        else:
            self._revise(claims.select("claim_id"), eobs.select(*EOB_KEY), batch_id)

    def _revise(self, claim_ids: DataFrame, eob_keys: DataFrame, batch_id: int) -> None:
        """Re-evaluate the pairs for the given keys, scanning each stored table once with a key prefilter."""
        affected_ids = claim_ids.union(eob_keys.select("claim_id")).distinct()
        claims = prefilter_by_keys(self._claims.versions(), affected_ids).join(
            affected_ids, "claim_id"
        )
        candidate_eobs = prefilter_by_keys(self._eobs.versions(), claim_ids, eob_keys)

        # Prefilter false positives also resolve to their current version, so re-evaluating them is harmless.
        with briefly_materialized(
            latest_per_key(candidate_eobs, EOB_KEY, "_source_ts", _EOB_COLUMNS)
        ) as eobs:
            pairs = _reconcile_batch(
                latest_per_key(claims, ["claim_id"], "_source_ts"), eobs, batch_id
            )
            self.pairs.upsert(_add_unmatched_claim_tombstones(pairs))


def _reconcile_batch(claims: DataFrame, eobs: DataFrame, batch_id: int) -> DataFrame:
    return reconcile_claims(claims.select(*_CLAIM_COLUMNS), eobs).withColumn(
        "_batch_id", F.lit(batch_id).cast("long")
    )


def _add_unmatched_claim_tombstones(pairs: DataFrame) -> DataFrame:
    """For each matched pair, add a tombstone row that closes the claim's missing-remittance exception."""
    is_tombstone = F.explode(
        F.when(F.col("eob_id").isNull(), F.lit([False])).otherwise(F.lit([False, True]))
    )
    is_original = ~F.col("_closes")
    overrides = {
        "eob_id": F.when(is_original, F.col("eob_id")),
        "is_exception": is_original & F.col("is_exception"),
    }
    return (
        pairs.withColumn("_closes", is_tombstone).withColumns(overrides).drop("_closes")
    )

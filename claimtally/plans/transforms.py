"""Registry of silver and gold transforms, keyed by table name."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from claimtally.plans import gold, silver
from claimtally.plans.definitions import TableDefinition


@dataclass(frozen=True)
class TransformInputs:
    """Inputs to a transform. ``inputs[name]`` is a streaming DataFrame for silver and a batch DataFrame for gold.

    ``stored`` indicates that the inputs are backed by files and are therefore cheap to scan more than once.
    """

    spark: SparkSession
    definition: TableDefinition
    tables: Mapping[str, DataFrame]
    as_of: date | None = None
    stored: bool = False

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]


Transform = Callable[[TransformInputs], DataFrame]


@dataclass(frozen=True)
class RangePartitionedTransform:
    """A gold transform whose output is range-partitioned and sorted by ``columns`` when its inputs are file-backed.

    Such output needs no further clustering. A row-wise transform sets ``following`` to its source table, and its
    output is range-partitioned this way only as long as that table is.
    """

    transform: Transform
    columns: Sequence[str]
    following: str | None = None

    def __call__(self, inputs: TransformInputs) -> DataFrame:
        return self.transform(inputs)


def typed_records(inputs: TransformInputs) -> DataFrame:
    """Apply the standard silver transform: drop records with a null key and cast to the declared types."""
    return silver.typed_versions(inputs[inputs.definition.source], inputs.definition)


def provider_sightings(inputs: TransformInputs) -> DataFrame:
    """Select the provider columns from every claim record, including invalid claims."""
    return inputs["bronze_claims"].select(
        "provider_npi", "provider_organization", "_source_ts"
    )


def _build_fiscal_claims(inputs: TransformInputs) -> DataFrame:
    return gold.with_fiscal_period(inputs["silver_claims"])


def _build_eob_variances(inputs: TransformInputs) -> DataFrame:
    return gold.eob_variances(
        inputs["gold_claims"], inputs["silver_eobs"], in_ranges=inputs.stored
    )


def _build_recon_exceptions(inputs: TransformInputs) -> DataFrame:
    return gold.build_recon_exceptions(
        inputs["gold_claims"],
        inputs["silver_eobs"],
        inputs.as_of,
        in_ranges=inputs.stored,
    )


TRANSFORMS: Mapping[str, Transform] = {
    "silver_claims": typed_records,
    "silver_eobs": typed_records,
    "silver_providers": provider_sightings,
    "gold_claims": RangePartitionedTransform(
        _build_fiscal_claims, ["claim_id"], following="silver_claims"
    ),
    "gold_eobs": RangePartitionedTransform(_build_eob_variances, gold.EOB_KEY),
    "gold_exceptions": RangePartitionedTransform(_build_recon_exceptions, ["claim_id"]),
    "gold_calendar": lambda inputs: gold.build_fiscal_calendar(inputs.spark),
}

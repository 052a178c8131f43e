"""Infer the schema of JSON records. The result is a mergeable aggregate, so it can be updated incrementally."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimtally.functions.json_text import value_type


def explode_fields(
    df: DataFrame, field_map: Column, keep: Sequence[str] = ()
) -> DataFrame:
    """Explode a map of field names to variant values into one row per record and field.

    Returns the ``keep`` columns plus ``field_name``, ``inferred_type`` and ``filled_count``, which is 0 for a null
    value and 1 otherwise. If a record has duplicate field names, the first occurrence is used.
    """
    records = df.select(*keep, field_map.alias("_fields"))
    exploded_df = records.select(
        "*",
        F.explode_outer(F.array_distinct(F.map_keys("_fields"))).alias("field_name"),
    )
    field_type = value_type(F.try_element_at("_fields", "field_name")).alias(
        "inferred_type"
    )
    typed_df = exploded_df.filter("field_name IS NOT NULL").select(
        *keep, "field_name", field_type
    )
    return typed_df.withColumn(
        "filled_count", F.col("inferred_type").isNotNull().cast("bigint")
    )


def merge_field_types(fields: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Aggregate the output of :func:`explode_fields`, or earlier results of this function, to one row per field.

    A mix of ``bigint`` and ``double`` widens to ``double``; any other mix widens to ``string``. An all-null field
    keeps a null type so that it can still be inferred from later values.
    """
    inferred_type = F.col("inferred_type")
    common_type = (
        F.when(
            F.min(inferred_type).eqNullSafe(F.max(inferred_type)), F.min(inferred_type)
        )
        .when(F.bool_and(inferred_type.isin("bigint", "double")), "double")
        .otherwise("string")
    )
    type_counts = fields.groupBy(*keys, "field_name", "inferred_type").agg(
        F.sum("filled_count").alias("filled_count")
    )
    return type_counts.groupBy(*keys, "field_name").agg(
        common_type.alias("inferred_type"), F.sum("filled_count").alias("filled_count")
    )

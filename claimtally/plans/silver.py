"""Cast and validate raw bronze records to produce the typed versions merged into silver tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimtally.functions.dates import utc_date
from claimtally.functions.parsing import parse_column
from claimtally.operators.quality import concat_matching_names
from claimtally.plans.definitions import SilverDefinition


def _cast_expressions(df: DataFrame, table: SilverDefinition) -> dict[str, Column]:
    """Return a cast expression for each column of ``df`` whose type differs from the declared type."""
    types = (
        (name, dtype, table.columns[name].type.lower())
        for name, dtype in df.dtypes
        if name in table.columns
    )
    return {
        name: (
            parse_column(name, target_type)
            if source_type == "string"
            else F.col(name).try_cast(target_type)
        )
        for name, source_type, target_type in types
        if source_type != target_type
    }


def _cast_failure_flags(df: DataFrame, table: SilverDefinition) -> dict[str, Column]:
    """Return a flag for each column that needs a cast, true where a non-null value casts to null."""
    return {
        name: F.col(name).isNotNull() & expr.isNull()
        for name, expr in _cast_expressions(df, table).items()
    }


def _apply_declared_schema(df: DataFrame, table: SilverDefinition) -> DataFrame:
    schema = StructType.fromDDL(
        ", ".join(f"`{name}` {column.type}" for name, column in table.columns.items())
    )
    for field in schema:
        field.metadata = {"comment": table.columns[field.name].comment}
    return df.to(schema)


def conform_to_schema(df: DataFrame, table: SilverDefinition) -> DataFrame:
    """Return ``df`` with exactly the declared columns, types and comments. Missing columns are filled with null."""
    casts = _cast_expressions(df, table)
    if table.strict_types:
        for name, cast_failed in _cast_failure_flags(df, table).items():
            cast_error = F.raise_error(
                f"{table.name}.{name} holds a value that is not a {table.columns[name].type}"
            )
            casts[name] = F.when(cast_failed, cast_error).otherwise(casts[name])
    return _apply_declared_schema(df.withColumns(casts), table)


def enforce_not_null(df: DataFrame, table: SilverDefinition) -> DataFrame:
    """Add not-null checks that fail any job that reads a null from a ``required`` column."""
    required = (name for name, column in table.columns.items() if column.required)
    null_checks = {
        name: F.coalesce(name, F.raise_error(f"{table.name}.{name} is required"))
        for name in required
    }
    return _apply_declared_schema(df.withColumns(null_checks), table)


def typed_versions(bronze: DataFrame, table: SilverDefinition) -> DataFrame:
    """Drop records with a null key and cast the rest. Unparseable values become null and their rows are kept."""
    return conform_to_schema(
        bronze.filter(" AND ".join(f"`{key}` IS NOT NULL" for key in table.keys)), table
    )


def rejected_records(bronze: DataFrame, table: SilverDefinition) -> DataFrame:
    """Return the raw records that violate a quality rule after casting, with their ``broken_rules``."""
    typed_df = bronze.withColumn("_delivered", F.struct("*")).withColumns(
        _cast_expressions(bronze, table)
    )
    return typed_df.select(
        "_delivered.*", table.quality.broken().alias("broken_rules")
    ).filter("broken_rules != ''")


def find_malformed_records(bronze: DataFrame, table: SilverDefinition) -> DataFrame:
    """Return the raw records that have a null key or a value that fails to cast.

    ``bad_columns`` lists the affected columns. ``is_dropped`` flags records with a null key; the others are loaded
    with nulls that the quality rules would not detect.
    """
    null_key_flags = {key: F.col(key).isNull() for key in table.keys}
    error_flags = _cast_failure_flags(bronze, table) | null_key_flags
    diagnostic_columns = {
        "bad_columns": concat_matching_names(
            {name: error_flags[name] for name in table.columns if name in error_flags}
        ),
        "is_dropped": concat_matching_names(null_key_flags) != "",
    }
    return bronze.withColumns(diagnostic_columns).filter("bad_columns != ''")


def profile_fields(
    bronze: DataFrame, table: SilverDefinition, fields: Sequence[str]
) -> DataFrame:
    """Count null, empty, padded and unparseable values per UTC delivery month and string field.

    Quality rules only catch anticipated problems. A spike in one of these counts indicates an upstream change.
    """
    cast_failures = _cast_failure_flags(bronze, table)

    def build_field_metrics(name: str) -> Column:
        raw_value = F.col(name)
        return F.struct(
            F.lit(name).alias("field_name"),
            F.count("*").alias("record_count"),
            F.count_if(raw_value.isNull()).alias("missing_count"),
            F.count_if(raw_value == "").alias("empty_count"),
            F.count_if(raw_value.startswith(" ") | raw_value.endswith(" ")).alias(
                "padded_count"
            ),
            F.count_if(cast_failures.get(name, F.lit(False))).alias("unreadable_count"),
        )

    by_month = bronze.groupBy(
        F.trunc(utc_date("_source_ts"), "month").alias("month_start")
    )
    return by_month.agg(
        F.array(*map(build_field_metrics, fields)).alias("fields")
    ).select("month_start", F.inline("fields"))

"""Register stored tables in the Spark catalog and build a data dictionary for them."""

from collections.abc import Iterable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimtally.plans.definitions import TableDefinition
from claimtally.session import run_concurrently
from claimtally.sources.folders import Folder
from claimtally.sources.stored import ReplacedTable
from claimtally.streaming.bronze import NEW_FIELDS_COLUMN, BronzeTable
from claimtally.streaming.silver import SilverTable


def _quote_identifier(*parts: str) -> str:
    return ".".join(f"`{part.replace('`', '``')}`" for part in parts)


def _quote_literal(text: str) -> str:
    escaped = text.replace("\\", r"\\").replace("'", r"\'")
    return f"'{escaped}'"


def create_namespace(namespace: str, location: Folder) -> None:
    quoted_name = _quote_identifier(*namespace.split("."))
    location.spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {quoted_name} LOCATION {_quote_literal(location.path)}"
    )


def publish_table(
    namespace: str,
    definition: TableDefinition,
    table: BronzeTable | SilverTable | ReplacedTable,
) -> None:
    """Register a view over the table's files under its qualified name.

    A view is used because it can be replaced in a single statement and dropping it never deletes data.
    """
    df = table.read()
    if df.inputFiles():
        query = f"SELECT * FROM {_quote_identifier('parquet', table.location().path)}"
    else:
        null_exprs = (
            f"CAST(NULL AS {dtype}) AS {_quote_identifier(name)}"
            for name, dtype in df.dtypes
        )
        query = f"SELECT {', '.join(null_exprs)} WHERE false"
    comments = {
        name: column.comment
        for name, column in getattr(definition, "columns", {}).items()
        if column.comment
    }
    column_specs = (
        (
            f"{_quote_identifier(name)} COMMENT {_quote_literal(comments[name])}"
            if name in comments
            else _quote_identifier(name)
        )
        for name in df.columns
    )
    df.sparkSession.sql(
        f"CREATE OR REPLACE VIEW {_quote_identifier(*namespace.split('.'), definition.name)} ({', '.join(column_specs)}) "
        f"COMMENT {_quote_literal(definition.description)} TBLPROPERTIES (layer = {_quote_literal(definition.layer)}) AS {query}"
    )


def build_data_dictionary(
    spark: SparkSession, qualified_names: Iterable[str]
) -> DataFrame:
    """Return one row per column of the given published tables, with its catalog metadata and non-null count.

    Excludes the map column in which bronze tables store undeclared fields.
    """
    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, [partial(_describe_table, spark, name) for name in qualified_names]
        ),
    )


def _describe_table(spark: SparkSession, qualified_name: str) -> DataFrame:
    quoted_name = _quote_identifier(*qualified_name.split("."))
    df = spark.table(quoted_name).drop(NEW_FIELDS_COLUMN)
    column_profiles = (
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.lit(field.metadata.get("comment")).cast("string").alias("column_comment"),
            F.count("*").alias("row_count"),
            F.count(_quote_identifier(field.name)).alias("filled_count"),
        )
        for field in df.schema
    )
    return df.agg(F.array(*column_profiles).alias("columns")).select(
        F.lit(qualified_name).alias("qualified_name"),
        F.lit(
            spark.sql(f"SHOW TBLPROPERTIES {quoted_name} (layer)").first().value
        ).alias("layer"),
        F.lit(spark.catalog.getTable(quoted_name).description).alias("table_comment"),
        F.inline("columns"),
    )

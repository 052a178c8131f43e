"""Run Python text-processing functions on the executors as Arrow UDFs."""

from collections.abc import Callable
from io import BytesIO
from pathlib import Path
from threading import Lock
from zipfile import ZipFile

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

from claimtally.sources.scratch import scratch_folder

_PACKAGE_DIR = Path(__file__).parents[1]
_ARCHIVE_NAME = "claimtally-sources.zip"
_SHIP_LOCK = Lock()


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors once per application, so they don't need it installed."""
    with _SHIP_LOCK:
        if any(path.endswith(_ARCHIVE_NAME) for path in spark.sparkContext.listFiles):
            return
        buffer = BytesIO()
        with ZipFile(buffer, "w") as archive:
            for source in _PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    str(source.relative_to(_PACKAGE_DIR.parent)), source.read_bytes()
                )
        folder = scratch_folder(spark)
        folder.write_bytes(_ARCHIVE_NAME, buffer.getvalue())
        spark.sparkContext.addPyFile((folder / _ARCHIVE_NAME).path)


def apply_text_udf(
    spark: SparkSession,
    func: Callable[[str], object],
    return_type: str,
    text: str = "text",
) -> Column:
    """Apply ``func`` to the column named by ``text``, returning a column of the DDL type ``return_type``.

    Nulls are passed as empty strings, and invalid UTF-8 bytes as replacement characters. The function is broadcast,
    so each worker unpickles it once and its caches persist across tasks.
    """
    ship_library(spark)
    broadcast_func = spark.sparkContext.broadcast(func)
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    @F.arrow_udf(spark_type)
    def apply(texts: pa.Array) -> pa.Array:
        worker_func = broadcast_func.value
        return pa.array(
            [
                worker_func((raw.as_py() or b"").decode(errors="replace"))
                for raw in texts
            ],
            arrow_type,
        )

    # Mark as nondeterministic, or Catalyst would inline the UDF into every filter on its result and evaluate it twice.
    return apply.asNondeterministic()(F.col(text).cast("string").cast("binary"))


def with_text_columns(
    docs: DataFrame, func: Callable[[str], tuple], columns: str
) -> DataFrame:
    """Apply ``func`` to each row's text and add the results as the columns in the DDL schema ``columns``."""
    column_names = StructType.fromDDL(columns).names
    temp_col = "_" * (1 + max(map(len, docs.columns)))
    result_df = docs.withColumn(
        temp_col, apply_text_udf(docs.sparkSession, func, columns)
    )
    return result_df.withColumns(
        {name: F.col(temp_col)[name] for name in column_names}
    ).drop(temp_col)

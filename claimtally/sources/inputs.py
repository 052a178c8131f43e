"""Batch and streaming readers for Parquet input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from claimtally.sources.folders import Folder

# By default a file stream silently skips files a week older than the newest one seen. Late-arriving files are far older.
_MAX_FILE_AGE = "365000d"

# Process a backlog in micro-batches of this size, so an interruption loses at most one batch of work.
_BYTES_PER_BATCH = 2**40


def table_path(data_dir: str, table: str) -> str:
    """Return the file or folder path of the named input table."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a reader that reads each file once regardless of age, limiting micro-batches by bytes or file count."""
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": _BYTES_PER_BATCH}
    )
    return spark.readStream.options(maxFileAge=_MAX_FILE_AGE, **rate_limit)


def to_literal_glob(location: Folder) -> str:
    """Return a glob matching only ``location``. File streams accept any glob, but a plain path must be a folder."""
    return f"{location.path.removesuffix(location.name)}{{{location.name}}}"


def stream_parquet(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a Parquet table that is either a growing folder or a single file."""
    location = Folder(spark, path)
    reader = file_stream_reader(spark, files_per_batch).schema(schema)
    return reader.parquet(to_literal_glob(location) if location.is_file() else path)

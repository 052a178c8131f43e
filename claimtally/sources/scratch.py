"""Scratch storage shared by all executors, for intermediate results that must survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from claimtally.sources.folders import COMPRESSION, Folder

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(_CHECKPOINT_DIR_KEY, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="claimtally-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession) -> Folder:
    """A new folder below ``spark.checkpoint.dir`` that lasts as long as the application."""
    return Folder(spark, _get_checkpoint_dir(spark)).temporary_child("claimtally")


def target_folder(spark: SparkSession, target: str | None) -> Folder:
    """Return the output folder for a job's tables: ``target`` if given, otherwise a scratch folder."""
    return Folder(spark, target) if target else scratch_folder(spark)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and read them back, so they are computed only once.

    This truncates lineage and survives executor loss. Unlike a checkpoint, the Parquet copy also supports
    column pruning and gives the optimizer accurate size statistics.
    """
    return _write_and_read_back(rows, scratch_folder(rows.sparkSession) / "rows")


def materialize_sized(rows: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return the table size in bytes."""
    table_dir = scratch_folder(rows.sparkSession) / "rows"
    return _write_and_read_back(rows, table_dir), table_dir.size()


@contextmanager
def briefly_materialized(
    rows: DataFrame, below: Folder | None = None
) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the table on context exit so streams do not leak one per micro-batch.

    If ``below`` is given, the table is written to a new subfolder there instead of to shared scratch storage.
    """
    spark = rows.sparkSession
    with (below or Folder(spark, _get_checkpoint_dir(spark))).short_lived_child(
        "claimtally"
    ) as folder:
        yield _write_and_read_back(rows, folder / "rows", COMPRESSION)


def _write_and_read_back(
    rows: DataFrame, table_dir: Folder, compression: str | None = None
) -> DataFrame:
    rows.write.parquet(table_dir.path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(table_dir.path)

"""Helpers for running streaming queries with the ``availableNow`` trigger."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from claimtally.session import SETTINGS, STATE_STORE_PROVIDER_KEY
from claimtally.sources.folders import Folder


@contextmanager
def state_off_heap(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB for new queries instead of the default state store, which keeps all state on the executor heap."""
    original_provider = spark.conf.get(STATE_STORE_PROVIDER_KEY)
    if original_provider.endswith(".HDFSBackedStateStoreProvider"):
        spark.conf.set(STATE_STORE_PROVIDER_KEY, SETTINGS[STATE_STORE_PROVIDER_KEY])
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE_PROVIDER_KEY, original_provider)


def run_available_now(writer: DataStreamWriter, checkpoint: Folder) -> None:
    """Process all new data since ``checkpoint``, then stop the query."""
    query = (
        writer.option("checkpointLocation", checkpoint.path)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def for_each_batch(
    stream: DataFrame,
    checkpoint: Folder,
    handler: Callable[[DataFrame, int], object],
    output_mode: str = "append",
) -> None:
    """Call ``handler`` with each new micro-batch and its ID. It must be idempotent, as the last batch may be replayed.

    Exceptions from ``handler`` are re-raised unchanged, instead of as text inside a ``StreamingQueryException``.
    """
    errors = []

    def run_and_capture_error(batch_df: DataFrame, batch_id: int) -> None:
        try:
            handler(batch_df, batch_id)
        except Exception as error:
            errors.append(error)
            raise

    try:
        run_available_now(
            stream.writeStream.outputMode(output_mode).foreachBatch(
                run_and_capture_error
            ),
            checkpoint,
        )
    except StreamingQueryException:
        if errors:
            raise errors[0] from None
        raise

"""Bounded, deterministic samples for model training. Hash-based sampling is unaffected by partitioning and retries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NUM_HASH_BUCKETS = 2**52


def deterministic_uniform() -> Column:
    """Return a uniform value in [0, 1) derived from the hash of ``doc_id``."""
    return (
        F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(_NUM_HASH_BUCKETS))
        / _NUM_HASH_BUCKETS
    )


def sample_rows(df: DataFrame, size: int) -> DataFrame:
    """Sample approximately ``size`` rows, never more. Return all rows if there are at most ``size``.

    Rows are filtered within their input partitions, so only the sample is shuffled.
    """
    sampled_df = df.filter(deterministic_uniform() < size / max(df.count(), 1))
    return sampled_df.orderBy(deterministic_uniform(), *df.columns).limit(size)


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, size: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` of up to ``size`` docs with a non-null ``label_col`` in ``labels``.

    Rows are deduplicated by ``doc_id``, keeping the maximum label and text. Only the sampled texts are shuffled.
    """
    deduped_labels = (
        labels.filter(F.col(label_col).isNotNull())
        .groupBy("doc_id")
        .agg(F.max(label_col).alias("label"))
    )
    sampled_labels = sample_rows(
        deduped_labels.join(docs.select("doc_id").distinct(), "doc_id", "left_semi"),
        size,
    )
    labelled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return labelled_docs.groupBy("doc_id", "label").agg(F.max("text").alias("text"))

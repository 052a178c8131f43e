"""Segment providers by claim collection performance."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimtally.models.outcomes import paid_share
from claimtally.sources.scratch import materialize

FEATURE_COLUMNS = ["denied_share", "open_share", "paid_share"]


def segment_providers(
    balances: DataFrame, num_segments: int = 5, min_claims: int = 10, seed: int = 0
) -> DataFrame:
    """Cluster providers with at least ``min_claims`` claims using k-means on ``FEATURE_COLUMNS``.

    All features are proportions, so no scaling is needed.
    """
    provider_stats = balances.groupBy("provider_npi").agg(
        F.count("*").alias("claim_count"),
        F.avg((F.col("denied_total") > 0).cast("int")).alias("denied_share"),
        F.avg(F.col("balance_state").isin("open", "unsubmitted").cast("int")).alias(
            "open_share"
        ),
        F.avg(paid_share()).alias("paid_share"),
    )
    providers = materialize(
        provider_stats.filter(
            F.col("provider_npi").isNotNull() & (F.col("claim_count") >= min_claims)
        )
    )
    if providers.isEmpty():
        return providers.withColumn("segment", F.lit(0))
    features_df = VectorAssembler(
        inputCols=FEATURE_COLUMNS, outputCol="features"
    ).transform(providers)
    model = KMeans(k=num_segments, seed=seed, predictionCol="segment").fit(features_df)
    return model.transform(features_df).drop("features")

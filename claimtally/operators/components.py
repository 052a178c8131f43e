"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of steps is logarithmic
in the longest path length, and the edge count never increases. Before each pair of steps, every task also compresses
paths within its partition using union-find, which needs no shuffle.
"""

from collections.abc import Iterator
from itertools import batched

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimtally.operators.skew import join_one_to_many
from claimtally.sources.scratch import materialize

MAX_EDGES_IN_MEMORY = 200_000

_EDGE_COLUMNS = ["high", "low"]


def connected_components(
    df: DataFrame, src_col: str, dst_col: str, batch_size: int = MAX_EDGES_IN_MEMORY
) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by the component's minimum node ID.

    Component roots and isolated nodes are omitted from the result.
    """
    edges = df.select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    while True:
        edges = materialize(edges.where("high != low").distinct())

        # Larger partitions compress more paths locally, so use as few partitions as memory allows.
        num_partitions = edges.count() // batch_size + 1
        edges = materialize(
            _collapse_edge_batches(edges.coalesce(num_partitions), batch_size)
        )
        if _is_star_forest(edges):
            return edges.toDF("node", "component")
        edges = _small_star(materialize(_large_star(edges)))


def _collapse_edge_batches(edges: DataFrame, batch_size: int) -> DataFrame:
    """Use union-find to replace each batch of ``batch_size`` edges with a star forest of the same connectivity."""

    def collapse_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parents = {}

        def find_root(node):
            while node in parents:
                parents[node] = parents.get(parents[node], parents[node])
                node = parents[node]
            return node

        pairs = (
            pair
            for batch in batches
            for pair in batch.itertuples(index=False, name=None)
        )
        for edge_batch in batched(pairs, batch_size):
            parents.clear()
            for pair in edge_batch:
                low, high = sorted(map(find_root, pair))
                if low != high:
                    parents[high] = low
            yield pd.DataFrame(
                [(node, find_root(node)) for node in parents], columns=_EDGE_COLUMNS
            )

    return edges.mapInPandas(collapse_partition, edges.schema)


def _get_min_neighbour(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(node_col)).agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = join_one_to_many(
        _get_min_neighbour(edges, "low"), edges, ["low"], _EDGE_COLUMNS, "right"
    )
    return joined.select("high", F.coalesce("least", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = join_one_to_many(
        _get_min_neighbour(edges, "high"), edges, ["high"], _EDGE_COLUMNS
    )
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(new_high.alias("high"), F.col("least").alias("low"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("degree"), F.sum("is_high").alias("lesser_neighbours")
    )
    return degrees.where("lesser_neighbours > 0 AND degree > 1").isEmpty()

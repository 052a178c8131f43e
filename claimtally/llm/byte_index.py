"""Find near-duplicate 64-bit fingerprints using a byte-position inverted index with a count filter.

Fingerprints within Hamming distance ``d`` agree in at least ``8 - d`` of their eight bytes. The index has one posting
list per position and byte value. A pair that co-occurs in at least ``8 - d`` posting lists is a candidate, and is
verified by computing its Hamming distance.

A single index would have only 2,048 posting lists, each with 1/256 of the corpus, so it is sharded. A shard holds the
fingerprints that are equal outside a mask of *wildcard* bits. Any ``d`` bits are covered by one of the masks, so no
match is missed. At distance 3, each fingerprint is assigned to 8 of 134 million shards.

Near-duplicates of one text skew a few shards. An oversized shard is split recursively with narrower masks: by Spark
until it fits in a task, then within the task until it is small enough to index. A shard whose members are already
connected adds no edges and is skipped. This avoids all-pairs comparison within large clusters.
"""

from collections.abc import Iterator
from functools import cache, partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimtally.llm.workers import ship_library
from claimtally.operators.skew import join_summary
from claimtally.sources.scratch import materialize

SHARD_SIZE = 2**16

_MAX_HAMMING_DISTANCE = 6
_INDEX_SIZE = 2**_MAX_HAMMING_DISTANCE
_MAX_MEMBERS_PER_BATCH = 2**15
_SHARD_KEYS = ["mask", "name"]


def shard_masks(max_distance: int) -> list[int]:
    """Return the initial masks as signed integers. Matching fingerprints differ in at most ``max_distance // 2`` bytes
    in one of their halves, so each mask wildcards that many bytes of one half, and all of the other.
    """
    if not 0 <= max_distance <= _MAX_HAMMING_DISTANCE:
        raise ValueError(
            f"the count filter needs a distance of 0 to {_MAX_HAMMING_DISTANCE} bits"
        )
    fixed_byte_sets = (
        fixed
        for half in (range(4), range(4, 8))
        for fixed in combinations(half, 4 - max_distance // 2)
    )
    masks = (
        bytes(255 * (position not in fixed) for position in range(8))
        for fixed in fixed_byte_sets
    )
    return [int.from_bytes(mask, "little", signed=True) for mask in masks]


@cache
def narrower_masks(mask: int, max_distance: int) -> list[int]:
    """Split a ``mask`` of more than ``max_distance`` bits so that any ``max_distance`` of them fall in one submask."""
    bits = np.left_shift(
        1, [position for position in range(64) if mask >> position & 1]
    )
    blocks = [
        int(block.sum())
        for block in np.array_split(bits, min(max_distance + 2, len(bits)))
    ]
    return list(map(sum, combinations(blocks, max_distance)))


def find_fingerprint_edges(
    distinct_df: DataFrame, max_distance: int, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Return ``(node, other)`` edges with the same connected components as all pairs within ``max_distance`` bits.

    ``distinct_df`` has one ``node`` for each value of ``bits``. ``shard_size`` bounds task memory and does not affect
    connectivity. Each shard emits at most one edge per member.
    """
    members_agg = F.collect_list(F.struct("bits", "node")).alias("members")
    shards_df = (
        assign_shards(distinct_df, max_distance, shard_size)
        .groupBy(*_SHARD_KEYS)
        .agg(members_agg)
        .filter("size(members) > 1")
    )
    search = partial(_search_shards, max_distance=max_distance)
    return shards_df.select("mask", "members").mapInArrow(
        search, "node long, other long"
    )


def assign_shards(
    distinct_df: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    """Return one row per fingerprint (``bits``, ``node``) and assigned shard (``mask``, ``name``). Each shard
    holds at most ``max(shard_size, 2**max_distance)`` fingerprints."""
    ship_library(distinct_df.sparkSession)

    def explode_to_shards(df: DataFrame, masks: Column) -> DataFrame:
        fixed_bits = F.col("bits").bitwiseAND(F.bitwise_not("mask"))
        return df.select("bits", "node", F.explode(masks).alias("mask")).withColumn(
            "name", fixed_bits
        )

    @F.arrow_udf("array<long>")
    def split_masks(masks: pa.Array) -> pa.Array:
        return pa.array(
            [narrower_masks(mask, max_distance) for mask in masks.to_pylist()],
            pa.list_(pa.int64()),
        )

    pending_df = explode_to_shards(
        distinct_df, F.lit(shard_masks(max_distance)).cast("array<long>")
    )
    assigned_dfs = []
    while True:
        oversized_df = materialize(
            pending_df.groupBy(*_SHARD_KEYS)
            .count()
            .filter(F.col("count") > max(shard_size, 2**max_distance))
        )
        if oversized_df.isEmpty():
            return reduce(DataFrame.unionByName, assigned_dfs, pending_df)
        submasks_df = oversized_df.select(
            *_SHARD_KEYS, split_masks("mask").alias("narrower")
        )
        joined_df = join_summary(
            submasks_df, pending_df, _SHARD_KEYS, ["bits"], "right"
        )
        assigned_dfs.append(joined_df.filter("narrower IS NULL").drop("narrower"))
        pending_df = materialize(
            explode_to_shards(joined_df, F.col("narrower")).distinct()
        )


def _search_shards(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for shards in _split_batches(batches):
        entries = shards["members"].flatten()
        masks = shards["mask"].take(shards["members"].value_parent_indices())
        bits, first_indices, members = np.unique(
            entries.field("bits").to_numpy(), return_index=True, return_inverse=True
        )
        union_find = _UnionFind(bits, max_distance)
        masks = masks.to_numpy()
        for mask in np.unique(masks).tolist():
            union_find.connect(np.unique(members[masks == mask]), mask)
        nodes = entries.field("node").to_numpy()[first_indices]
        root_nodes = nodes[union_find.roots(np.arange(len(bits)))]
        yield pa.record_batch({"node": nodes, "other": root_nodes}).filter(
            nodes != root_nodes
        )


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with at most ``_MAX_MEMBERS_PER_BATCH`` members, not counting each slice's first shard."""
    for batch in batches:
        slice_ids = (
            np.cumsum(batch["members"].value_lengths().to_numpy())
            // _MAX_MEMBERS_PER_BATCH
        )
        _, starts, lengths = np.unique(slice_ids, return_index=True, return_counts=True)
        yield from map(batch.slice, starts, lengths)


class _UnionFind:
    """Disjoint-set forest over distinct fingerprints, identified by their indices in ``bits``."""

    def __init__(self, bits: np.ndarray, max_distance: int):
        self._bits = bits
        self._max_distance = max_distance
        self._parents = np.arange(len(bits))

    def roots(self, members: np.ndarray) -> np.ndarray:
        while (
            (parents := self._parents[members])
            != (grandparents := self._parents[parents])
        ).any():
            self._parents[members] = grandparents
        return parents

    def connect(self, members: np.ndarray, mask: int) -> None:
        """Merge the components of ``members`` that are equal outside ``mask`` and within the maximum distance."""
        _, first_indices, shard_ids, sizes = np.unique_all(self._bits[members] & ~mask)
        roots = self.roots(members)
        is_disconnected = (
            np.bincount(shard_ids, roots != roots[first_indices][shard_ids]) > 0
        )
        is_small = (is_disconnected & (sizes <= _INDEX_SIZE))[shard_ids]
        is_oversized = (is_disconnected & (sizes > _INDEX_SIZE))[shard_ids]

        pairs = members[is_small][
            _find_matching_pairs(
                self._bits[members[is_small]],
                shard_ids[is_small],
                mask,
                self._max_distance,
            )
        ]
        while pairs.size:
            pairs = self.roots(pairs)
            pairs = pairs[:, pairs[0] != pairs[1]]
            np.minimum.at(self._parents, pairs.max(axis=0), pairs.min(axis=0))
        if is_oversized.any():
            for submask in narrower_masks(mask, self._max_distance):
                self.connect(members[is_oversized], submask)


def _find_matching_pairs(
    bits: np.ndarray, shard_ids: np.ndarray, mask: int, max_distance: int
) -> np.ndarray:
    """Return a ``(2, n)`` array of index pairs that share a shard and pass the count filter and distance check.

    Bytes with no wildcard bits are identical within a shard, so they count as matches without being indexed. At least
    ``max_distance + 1`` bytes are still indexed, so that every matching pair co-occurs in a posting list.
    """
    has_wildcard = np.array([mask], "<i8").view(np.uint8) > 0
    indexed_positions = np.argsort(~has_wildcard)[
        : max(has_wildcard.sum(), max_distance + 1)
    ]
    columns = bits.view(np.uint8).reshape(-1, 8).T[indexed_positions]
    pairs, counts = np.unique_counts(
        np.concatenate(
            [_generate_candidate_pairs(shard_ids * 256 + column) for column in columns]
        )
    )
    shared_bytes = counts + 8 - len(indexed_positions)
    left, right = candidates = np.array(
        np.divmod(pairs[shared_bytes >= 8 - max_distance], len(bits))
    )
    return candidates[
        :, np.bitwise_count((bits[left] ^ bits[right]).view(np.uint64)) <= max_distance
    ]


def _generate_candidate_pairs(posting_keys: np.ndarray) -> np.ndarray:
    """Return all index pairs ``i < j`` in the same posting list, encoded as ``i * len(posting_keys) + j``."""
    order = np.argsort(posting_keys, kind="stable")
    indices = np.arange(len(posting_keys))
    pair_counts = (
        np.searchsorted(posting_keys[order], posting_keys[order], side="right")
        - indices
        - 1
    )
    left = np.repeat(indices, pair_counts)
    right = (
        left
        + 1
        + np.arange(len(left))
        - np.repeat(np.cumsum(pair_counts) - pair_counts, pair_counts)
    )
    return order[left] * len(posting_keys) + order[right]

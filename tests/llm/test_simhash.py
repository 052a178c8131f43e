import random
import re
import string
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from claimtally.llm.byte_index import (
    SHARD_SIZE,
    find_fingerprint_edges,
    narrower_masks,
    assign_shards,
    shard_masks,
)
from claimtally.llm.queries import document_near_duplicates
from claimtally.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    near_duplicate_groups,
)
from claimtally.operators import skew
from tests.llm.corpus import make_documents, generate_prose, with_extra_columns
from tests.support import rows


def _reference_fingerprint(text):
    lowered = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[n : n + 3])
        for n in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def _reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def _brute_force_clusters(fingerprints, distance):
    edges = (
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and (fingerprints[a] ^ fingerprints[b]).bit_count() <= distance
    )
    return _reference_components(fingerprints, edges)


def _table(spark, fingerprints):
    signed = [
        (node, value - (value >> 63 << 64)) for node, value in fingerprints.items()
    ]
    return spark.createDataFrame(signed, "node long, bits long")


def _near_duplicate_fingerprints(count):
    """Simulate distinct fingerprints for near-duplicates of one text. Edits flip bits with vote sums near zero."""
    noise = np.random.default_rng(0).normal
    votes = noise(0, 10, 64) + noise(0, 3.5, (count, 64))
    return dict(enumerate(np.unique(np.packbits(votes > 0).view(np.uint64)).tolist()))


@given(st.text(alphabet="aAbÉé \t\n\x0b\x1c\xa0", max_size=30))
def test_fingerprint_matches_reference(text):
    assert fingerprint(text) % 2**64 == _reference_fingerprint(text)


@pytest.mark.parametrize(
    ("distance", "shard_size"),
    [(3, 256), (3, 8), (1, 256), (6, 32), (0, 1), (4, SHARD_SIZE)],
)
def test_connected_components_match_brute_force(spark, distance, shard_size):
    rng = random.Random(distance)
    values = [rng.getrandbits(64) for _ in range(4)] + [0, 2**64 - 1]
    for _ in range(700):
        values.append(
            rng.choice(values)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 7)))
        )
    fingerprints = dict(enumerate(set(values)))
    edges = find_fingerprint_edges(
        _table(spark, fingerprints), distance, shard_size
    ).collect()
    assert _reference_components(fingerprints, edges) == _brute_force_clusters(
        fingerprints, distance
    )


@pytest.mark.parametrize("shard_size", [SHARD_SIZE, 200])
def test_splitting_oversized_shards_preserves_components(spark, shard_size):
    fingerprints = _near_duplicate_fingerprints(4_000)
    fingerprints_df = _table(spark, fingerprints)
    sizes = (
        assign_shards(fingerprints_df, 3, shard_size).groupBy("mask", "name").count()
    )
    assert sizes.filter(f"count > {shard_size}").isEmpty()
    assert _reference_components(
        fingerprints, find_fingerprint_edges(fingerprints_df, 3, shard_size).collect()
    ) == _brute_force_clusters(fingerprints, 3)


def test_large_cluster_yields_fewer_edges_than_shard_entries(spark):
    fingerprints = _near_duplicate_fingerprints(40_000)
    assert find_fingerprint_edges(_table(spark, fingerprints), 3).count() < len(
        shard_masks(3)
    ) * len(fingerprints)


@pytest.mark.parametrize("distance", range(7))
def test_near_duplicates_share_an_initial_shard(distance):
    for byte_positions in combinations(range(8), distance):
        diff_bits = sum(255 << 8 * position for position in byte_positions)
        assert any(not diff_bits & ~mask for mask in shard_masks(distance))


@given(st.sets(st.integers(0, 63), max_size=6))
def test_near_duplicates_share_a_shard_after_repeated_splits(bit_positions):
    distance = len(bit_positions)
    diff_bits = sum(1 << position for position in bit_positions)
    masks, width = shard_masks(distance), 64
    while width > distance:
        mask = next(mask for mask in masks if not diff_bits & ~mask)
        assert (mask % 2**64).bit_count() < width
        if (width := (mask % 2**64).bit_count()) > distance:
            masks = narrower_masks(mask, distance)


def test_sample_data_matches_brute_force(spark, samples):
    docs = spark.read.parquet(str(samples / "sf0.01" / "documents.parquet")).collect()
    fingerprints = {doc.doc_id: _reference_fingerprint(doc.text) for doc in docs}
    component_ids = _brute_force_clusters(fingerprints, 3)
    expected = sorted(
        (doc_id, f"{value:016x}", component_ids[doc_id])
        for doc_id, value in fingerprints.items()
    )
    assert rows(document_near_duplicates(spark, str(samples / "sf0.01"))) == expected


def test_handles_edge_case_rows(spark):
    long_text = generate_prose(1, 200_000)
    records = [
        (9, None),
        (8, ""),
        (7, " \n"),
        (6, long_text),
        (5, f"{long_text} end"),
        (4, "x"),
        (4, "x"),
        (None, "x"),
        (None, ""),
    ]
    docs = with_extra_columns(
        spark.createDataFrame(records, "doc_id long, text string"),
        "bits",
        "row",
        "nth",
        "component_id",
    )
    groups = rows(near_duplicate_groups(docs), "doc_id", "component_id")
    assert groups == [
        (None, None),
        (None, None),
        (4, 4),
        (4, 4),
        (5, 5),
        (6, 5),
        (7, 7),
        (8, 7),
        (9, 7),
    ]
    assert rows(drop_near_duplicates(docs)) == rows(
        docs.filter("doc_id IS NULL OR doc_id IN (4, 5, 7)").distinct()
    )


def test_handles_empty_input(spark):
    assert (
        rows(near_duplicate_groups(make_documents(spark, [])))
        == rows(drop_near_duplicates(make_documents(spark, [])))
        == []
    )


def test_deduplicates_large_group_to_one_row(spark):
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 'the same text', string(id)) AS text"
    )
    assert drop_near_duplicates(docs).count() == 20_001


def test_shuffles_texts_only_when_duplicates_exceed_broadcast_limit(spark, monkeypatch):
    records = [
        (1, generate_prose(1)),
        (2, generate_prose(1)),
        (3, generate_prose(2)),
        (None, generate_prose(2)),
    ]
    docs = spark.createDataFrame(records, "doc_id long, text string")
    deduplicated = drop_near_duplicates(docs)
    assert rows(deduplicated, "doc_id") == [(None,), (1,), (3,)]
    assert (
        "hashpartitioning"
        not in deduplicated._jdf.queryExecution().executedPlan().toString()
    )

    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    assert rows(drop_near_duplicates(docs.union(docs)), "doc_id") == [
        (None,),
        (None,),
        (1,),
        (3,),
    ]

import random

import duckdb
import pytest

from claimtally.llm.queries import NEAREST_EMBEDDINGS_SQL, nearest_embeddings
from claimtally.llm.search import find_top_matches
from tests.llm.corpus import with_extra_columns
from tests.support import rows


def _make_vectors(spark, records):
    return spark.createDataFrame(
        records, "id long, terms array<struct<term: long, weight: long>>"
    )


def _run_reference_sql(parquet_path):
    with duckdb.connect() as connection:
        connection.read_parquet(str(parquet_path)).create_view("embeddings")
        return sorted(connection.sql(NEAREST_EMBEDDINGS_SQL).fetchall())


def test_sample_data_matches_reference_sql(spark, samples):
    data_dir = samples / "sf0.01"
    assert rows(nearest_embeddings(spark, str(data_dir))) == _run_reference_sql(
        data_dir / "embeddings.parquet"
    )


def test_edge_case_embeddings_match_reference_sql(spark, tmp_path):
    edge_cases = [
        None,
        [],
        [0.0, 0.0],
        [None, 1.0],
        [float("nan"), 1.0],
        [float("-inf")],
    ]
    edge_cases += [[-0.001, 0.5], [0.5, 0.5, 3e4], [0.5]]
    records = [
        (20 * n - 40 + offset, vector)
        for n, vector in enumerate(edge_cases)
        for offset in (0, 1)
    ]
    embeddings = spark.createDataFrame(records, "vec_id long, embedding array<float>")
    with_extra_columns(embeddings, "id", "terms", "score").write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    actual = rows(nearest_embeddings(spark, str(tmp_path)))
    assert actual == _run_reference_sql(tmp_path / "embeddings.parquet" / "*.parquet")
    assert len(actual) == 5 * 9


@pytest.mark.parametrize(
    ("k", "scale", "postings"), [(5, 1, 2**20), (5, 1, 150), (500, 10**6, 400)]
)
def test_sparse_vectors_with_ties_match_brute_force(spark, k, scale, postings):
    rng = random.Random(k)
    entries = [
        (int(rng.paretovariate(0.4)), scale * rng.randint(-2, 2)) for _ in range(600)
    ]
    records = [(n, entries[5 * n : 5 * n + 5]) for n in range(120)]
    expected = []
    for query_id, query_terms in records[:40]:
        scores = [
            (
                -sum(
                    w * v for t, w in query_terms for u, v in candidate_terms if t == u
                ),
                n,
            )
            for n, candidate_terms in records
            if n != query_id
        ]
        expected += [
            (query_id, rank, n, -score)
            for rank, (score, n) in enumerate(sorted(scores)[:k], 1)
        ]
    actual = find_top_matches(
        _make_vectors(spark, records[:40]),
        _make_vectors(spark, records),
        k,
        True,
        postings,
        postings,
    )
    assert rows(actual) == expected


def test_handles_nulls_duplicates_and_score_overflow(spark):
    records = [
        (1, [(0, 2**40)]),
        (1, [(0, 2**40)]),
        (2, [(0, -3)]),
        (None, [(0, 1)]),
        (3, None),
        (4, [(0, None)]),
    ]
    vectors = with_extra_columns(_make_vectors(spark, records), "query_block", "rank")
    actual = rows(
        find_top_matches(vectors.filter("id = 1"), vectors, 5, exclude_self=False)
    )
    assert actual == [(1, 1, 1, 2**63 - 1), (1, 2, 2, -3 * 2**40)]
    assert (
        rows(find_top_matches(vectors.limit(0), vectors, 5))
        == rows(find_top_matches(vectors, vectors.limit(0), 5))
        == []
    )

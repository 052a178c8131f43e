"""Exact top-k search by integer inner product, using term-at-a-time scoring.

Queries and candidates are each partitioned into blocks with a bounded number of postings. For every pair of blocks, a
task builds an inverted index of the candidates, accumulates each query's weighted posting lists into a dense score
array, and selects the top k. Spark then merges the per-block results. Nothing is broadcast or collected, so both sides
may be large.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimtally.llm.workers import ship_library
from claimtally.operators.ranking import top_per_group
from claimtally.sources.scratch import materialize

_INT64_INFO = np.iinfo(np.int64)


def quantize_vector(vector_col: str, scale: int) -> Column:
    """Quantize a dense vector to sparse ``terms``: pairs of position and ``floor(scale * x)``, omitting zero weights.

    Return null if the vector is null or contains a null or non-finite component.
    """
    all_finite = F.forall(vector_col, lambda x: F.abs(x) < float("inf"))
    terms = F.transform(
        vector_col,
        lambda x, position: F.struct(
            position.alias("term"), F.floor(x.cast("double") * scale).alias("weight")
        ),
    )
    return F.when(all_finite, F.filter(terms, lambda entry: entry["weight"] != 0))


def find_top_matches(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    exclude_self: bool = True,
    query_postings: int = 2**18,
    candidate_postings: int = 2**20,
) -> DataFrame:
    """Return each query's top ``k`` candidates (all, if fewer) as ``query_id``, ``rank``, ``id`` and ``score``.

    Both inputs have an integer ``id`` and ``terms``, an array of integer ``term`` and ``weight``; other columns are
    ignored. Ties go to the smaller ``id``, and a candidate with no shared terms scores 0. With ``exclude_self``, a
    query never matches the candidate with the same ``id``. Rows containing nulls are dropped, and the rest are
    deduplicated by ``id``, keeping the maximum ``terms``. If either input is empty, so is the result. Scores are
    clamped to the int64 range.
    """
    queries, num_query_blocks = _prepare_search_rows(queries, query_postings)
    candidates, num_candidate_blocks = _prepare_search_rows(
        candidates, candidate_postings
    )

    def group_by_block_pair(
        df: DataFrame,
        block_col: str,
        num_blocks: int,
        other_block_col: str,
        num_other_blocks: int,
    ):
        replicated_df = df.withColumn(
            other_block_col,
            F.explode(F.sequence(F.lit(0), F.lit(num_other_blocks - 1))),
        )
        return replicated_df.withColumn(
            block_col, F.pmod(F.hash("id"), F.lit(num_blocks))
        ).groupBy("query_block", "candidate_block")

    ship_library(queries.sparkSession)
    search = partial(_search_block, k=k, exclude_self=exclude_self)
    block_matches = (
        group_by_block_pair(
            queries,
            "query_block",
            num_query_blocks,
            "candidate_block",
            num_candidate_blocks,
        )
        .cogroup(
            group_by_block_pair(
                candidates,
                "candidate_block",
                num_candidate_blocks,
                "query_block",
                num_query_blocks,
            )
        )
        .applyInArrow(
            lambda left, right: search(left, right),
            "query_id long, id array<long>, score array<long>",
        )
        .select("query_id", F.inline(F.arrays_zip("id", "score")))
    )
    top_matches = top_per_group(
        block_matches, ["query_id"], [F.desc("score"), "id"], k, "rank"
    )
    return top_matches.select("query_id", "rank", "id", "score")


def _prepare_search_rows(
    df: DataFrame, postings_per_block: int
) -> tuple[DataFrame, int]:
    """Return the valid rows, deduplicated by ``id``, and the number of blocks needed to hold them."""
    has_valid_terms = F.forall(
        "terms", lambda entry: entry["term"].isNotNull() & entry["weight"].isNotNull()
    )
    valid_df = df.filter(F.col("id").isNotNull() & has_valid_terms)
    deduped_df = materialize(
        valid_df.groupBy(F.col("id").cast("long").alias("id")).agg(
            F.max("terms").alias("terms")
        )
    )
    num_postings = deduped_df.agg(F.sum(F.size("terms") + 1)).first()[0] or 0
    return deduped_df, num_postings // postings_per_block + 1


def _flatten_block(block: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten a block into parallel arrays of row indices, terms and weights."""
    term_lists = block["terms"].combine_chunks()
    entries = term_lists.flatten()
    return (
        term_lists.value_parent_indices().to_numpy(),
        entries.field("term").to_numpy(),
        entries.field("weight").to_numpy(),
    )


def _build_posting_lists(
    rows: np.ndarray, terms: np.ndarray, weights: np.ndarray, row_count: int
) -> dict[int, tuple]:
    """Build an inverted index that maps each term to the rows containing it and their weights.

    Frequent terms get a dense, zero-padded list covering all rows, since adding to a slice is faster than by index.
    """
    order = np.argsort(terms, kind="stable")
    unique_terms, offsets = np.unique(terms[order], return_index=True)
    posting_lists = {}
    for term, entries in zip(
        unique_terms.tolist(), np.split(order, offsets)[1:], strict=True
    ):
        is_frequent = len(entries) * 8 > row_count
        row_indices = np.arange(row_count) if is_frequent else np.unique(rows[entries])
        posting_weights = np.zeros(len(row_indices), weights.dtype)
        np.add.at(
            posting_weights, row_indices.searchsorted(rows[entries]), weights[entries]
        )
        posting_lists[term] = (
            slice(None) if is_frequent else row_indices
        ), posting_weights
    return posting_lists


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` highest scores, highest first, with ties going to the lower index."""
    cutoff_index = max(len(scores) - k, 0)
    candidate_indices = np.flatnonzero(
        scores >= np.partition(scores, cutoff_index)[cutoff_index]
    )
    return candidate_indices[np.argsort(-scores[candidate_indices], kind="stable")[:k]]


def _search_block(
    queries: pa.Table, candidates: pa.Table, k: int, exclude_self: bool
) -> pa.Table:
    schema = pa.schema(
        {
            "query_id": pa.int64(),
            "id": pa.list_(pa.int64()),
            "score": pa.list_(pa.int64()),
        }
    )
    if not len(queries) or not len(candidates):
        return schema.empty_table()
    candidates = candidates.sort_by("id")
    ids = candidates["id"].to_numpy()
    rows, terms, weights = _flatten_block(candidates)
    query_rows, query_terms, query_weights = _flatten_block(queries)

    # For speed, use the narrowest dtype that no score can overflow. Fall back to arbitrary-precision Python integers.
    max_query_l1_norm = np.bincount(
        query_rows, np.abs(query_weights.astype(float))
    ).max(initial=1)
    score_bound = max_query_l1_norm * np.abs(weights.astype(float)).max(initial=1)
    dtype = (
        np.int32 if score_bound < 2**30 else np.int64 if score_bound < 2**62 else object
    )
    posting_lists = _build_posting_lists(rows, terms, weights.astype(dtype), len(ids))

    results = []
    offsets = query_rows.searchsorted(np.arange(len(queries) + 1))
    for query_id, start, end in zip(
        queries["id"].to_pylist(), offsets[:-1], offsets[1:], strict=True
    ):
        scores = np.zeros(len(ids), dtype)
        for term, weight in zip(
            query_terms[start:end].tolist(),
            query_weights[start:end].tolist(),
            strict=True,
        ):
            if term in posting_lists:
                row_indices, posting_weights = posting_lists[term]
                scores[row_indices] += weight * posting_weights
        if dtype is object:
            scores = scores.clip(_INT64_INFO.min, _INT64_INFO.max)
        top_indices = _top_k_indices(scores, k + 1)
        top_indices = (
            top_indices[ids[top_indices] != query_id] if exclude_self else top_indices
        )[:k]
        results.append(
            {
                "query_id": query_id,
                "id": ids[top_indices].tolist(),
                "score": scores[top_indices].tolist(),
            }
        )
    return pa.Table.from_pylist(results, schema)

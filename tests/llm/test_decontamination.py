import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from claimtally.llm import decontamination
from claimtally.llm.decontamination import (
    BenchmarkIndex,
    drop_contaminated,
    find_contamination,
)
from claimtally.llm.edit_lsh import closest_passage, walks_for_recall
from claimtally.llm.queries import benchmark_contamination
from tests.llm.corpus import column, make_documents, generate_prose, with_extra_columns
from tests.support import rows

BENCHMARK_ITEMS = [
    generate_prose(1000 + n, num_words)
    for n, num_words in enumerate([5, 9, 12, 15, 20, 23, 30, 34, 45, 60, 90, 700])
]


def _make_benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def _edit_distance(source, target):
    row = list(range(len(target) + 1))
    for source_word in source:
        prev_row, row = row, [row[0] + 1]
        for n, target_word in enumerate(target):
            row.append(
                min(
                    prev_row[n] + (source_word != target_word),
                    prev_row[n + 1] + 1,
                    row[n] + 1,
                )
            )
    return row[-1]


def _apply_edits(text, num_edits, rng):
    words = text.split()
    for n in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + 1] = rng.choice(
            [[], [f"new{n}"], [f"new{n}", words[position]]]
        )
    return " ".join(words)


@given(
    st.lists(st.integers(2, 4), min_size=1, max_size=6),
    st.lists(st.integers(1, 4), max_size=9),
)
def test_closest_passage_matches_brute_force(item, words):
    distance, start, end = closest_passage(np.array(item), np.array(words))
    spans = [(a, b) for a in range(len(words) + 1) for b in range(a, len(words) + 1)]
    assert (
        distance
        == _edit_distance(item, words[start:end])
        == min(_edit_distance(item, words[a:b]) for a, b in spans)
    )


def test_maintains_recall_at_max_edit_distance():
    index = BenchmarkIndex(enumerate(BENCHMARK_ITEMS), 0.2, 0.99)
    rng = random.Random(0)
    hits = []
    for trial in range(440):
        item = BENCHMARK_ITEMS[trial % len(BENCHMARK_ITEMS)]
        text = f"{generate_prose(trial, 20)} {_apply_edits(item, len(item.split()) // 5, rng)} {generate_prose(-trial, trial % 3)}"
        hits.append(trial % len(BENCHMARK_ITEMS) in [match[0] for match in index(text)])
    assert np.mean(hits) >= 0.97


def test_large_common_word_benchmark_maintains_recall_with_few_wasted_alignments(
    monkeypatch,
):
    rng, alignment_calls = random.Random(0), []
    monkeypatch.setattr(
        decontamination,
        "closest_passage",
        lambda *args: alignment_calls.append(1) or closest_passage(*args),
    )

    def generate_common_words(count):
        return " ".join(f"w{int(2_000 ** rng.random())}" for _ in range(count))

    items = [generate_common_words(rng.randint(15, 60)) for _ in range(8_000)]
    index = BenchmarkIndex(enumerate(items), 0.2, 0.99)
    hits = []
    for item_id, item in enumerate(items[:200]):
        text = f"{generate_common_words(200)} {_apply_edits(item, len(item.split()) // 5, rng)} {generate_common_words(200)}"
        hits.append([match[0] for match in index(text)] == [item_id])
    assert np.mean(hits) >= 0.97
    assert len(alignment_calls) < 1.5 * len(hits)


def test_walk_count_increases_with_recall_and_is_one_for_exact_search():
    assert len(walks_for_recall(30, 0, 0.99)) == 1
    assert 1 < len(walks_for_recall(30, 6, 0.5)) < len(walks_for_recall(30, 6, 0.99))


def test_reports_spans_and_distances_and_excludes_near_misses(spark):
    words = BENCHMARK_ITEMS[4].split()
    texts = [
        f"İ {generate_prose(1)} {BENCHMARK_ITEMS[4]} {generate_prose(2)} {BENCHMARK_ITEMS[4]}",
        " | ".join(words).upper(),
        " ".join(words[:7] + ["other"] + words[8:]),
        " ".join(words[:15]),
        generate_prose(3, 500),
        "前言今天天气很好我们去公园散步吧结束",
    ]
    benchmark_df = _make_benchmark(
        spark, [*enumerate(BENCHMARK_ITEMS), (99, "今天天气很好,我们去公园跑步吧")]
    )
    matches = column(
        find_contamination(make_documents(spark, texts), benchmark_df), "matches"
    )
    assert [[match[:2] for match in doc_matches] for doc_matches in matches] == [
        [(4, 0)],
        [(4, 0)],
        [(4, 1)],
        [],
        [],
        [(99, 1)],
    ]
    assert matches[0][0][2:] == (
        texts[0].index(BENCHMARK_ITEMS[4]),
        texts[0].index(BENCHMARK_ITEMS[4]) + len(BENCHMARK_ITEMS[4]) - 1,
    )


def test_sharded_benchmark_matches_unsharded_results(spark):
    docs_df = make_documents(spark, [" and ".join(BENCHMARK_ITEMS), None])
    benchmark_df = _make_benchmark(spark, list(enumerate(BENCHMARK_ITEMS)))
    sharded_matches = column(
        find_contamination(docs_df, benchmark_df, shard_bytes=2_500), "matches.item_id"
    )
    assert (
        sharded_matches
        == column(find_contamination(docs_df, benchmark_df), "matches.item_id")
        == [list(range(len(BENCHMARK_ITEMS))), []]
    )


def test_handles_edge_case_rows(spark):
    long_text = f"{generate_prose(7, 300_000)} {BENCHMARK_ITEMS[6]}"
    data = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, BENCHMARK_ITEMS[6]),
        (4, BENCHMARK_ITEMS[6]),
        (None, "..."),
        (5, "a"),
        (5, "a"),
    ]
    docs_df = with_extra_columns(
        spark.createDataFrame(data, "doc_id long, text string"),
        "matches",
        "row",
        "item_id",
    )
    benchmark_df = _make_benchmark(
        spark,
        [
            (6, BENCHMARK_ITEMS[6]),
            (6, BENCHMARK_ITEMS[6]),
            (7, None),
            (8, "?!"),
            (None, BENCHMARK_ITEMS[6]),
        ],
    )
    actual = rows(
        find_contamination(docs_df, benchmark_df).filter("size(matches) > 0"),
        "doc_id",
        "matches.item_id",
    )
    assert actual == [(3, [None, 6]), (4, [None, 6]), (4, [None, 6])]
    assert rows(drop_contaminated(docs_df, benchmark_df)) == rows(
        docs_df.filter("doc_id IS NULL OR doc_id NOT IN (3, 4)")
    )
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == len(data)
    assert drop_contaminated(docs_df.limit(0), benchmark_df).count() == 0


def test_rejects_unachievable_recall(spark):
    with pytest.raises(ValueError, match="recall"):
        find_contamination(
            make_documents(spark, []), _make_benchmark(spark, []), recall=1
        )


def test_finds_all_exact_matches_in_sample_data(spark, samples):
    data_dir = samples / "sf0.01"
    items = spark.read.parquet(str(data_dir / "benchmark.parquet")).collect()
    texts = column(spark.read.parquet(str(data_dir / "documents.parquet")), "text")
    exact_matches = [
        {item.item_id for item in items if item.text in text} for text in texts
    ]
    actual = [
        set(ids)
        for ids in column(benchmark_contamination(spark, str(data_dir)), "item_ids")
    ]
    assert all(
        exact_ids <= actual_ids
        for exact_ids, actual_ids in zip(exact_matches, actual, strict=True)
    )
    assert 0 < sum(map(len, actual)) <= 1.1 * sum(map(len, exact_matches))

import pytest

from corpus_pipeline import STAGES, run
from tests.llm.corpus import generate_prose, with_extra_columns
from tests.support import rows

_DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
_BENCHMARK_ITEM = generate_prose(5000, 30)

# Synthetic text, deliberately corrupted.
_LOW_QUALITY_TEXTS = [
    " ".join(f"{word.upper()}$$$" for word in generate_prose(n).split())
    for n in range(100, 130)
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    clean = [
        (n, generate_prose(n, lang=lang), lang, f"src{n % 5}")
        for n, lang in enumerate(["aa", "bb"] * 30)
    ]
    low_quality = [
        (n, text, "aa", "src0") for n, text in enumerate(_LOW_QUALITY_TEXTS, 100)
    ]
    edge_cases = [
        (200, None, None, None),
        (201, "", "aa", "src0"),
        (
            202,
            generate_prose(1).translate(dict.fromkeys(range(65, 123), "§")),
            "aa",
            "src0",
        ),
        (203, generate_prose(0), "aa", "src1"),
        (204, f"{generate_prose(204)} {_BENCHMARK_ITEM}", "aa", "src1"),
        (205, generate_prose(205, 100_000), None, None),
        (None, generate_prose(206), "aa", "src1"),
        clean[2],
    ]
    docs = with_extra_columns(
        spark.createDataFrame(clean + low_quality + edge_cases, _DOCUMENT_SCHEMA),
        "row",
        "keep",
        "score",
        "matches",
        "a.b",
    )
    labels = [(row[0], int(row in clean)) for row in clean + low_quality]
    docs.write.parquet(str(corpus_dir / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        str(corpus_dir / "labels.parquet")
    )
    spark.createDataFrame(
        [(1, _BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(str(corpus_dir / "benchmark.parquet"))
    return str(corpus_dir)


def test_each_stage_removes_only_expected_rows(spark, data_dir, tmp_path):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    removed_ids_by_stage = [[*range(100, 130), 200, 201], [202], [2, 203], [204]]
    for (name, stage), doc_ids in zip(STAGES[:-1], removed_ids_by_stage, strict=True):
        expected = rows(docs)
        for doc_id in doc_ids:
            expected.remove(next(row for row in expected if row[0] == doc_id))
        stage(spark, docs, data_dir).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        assert rows(docs) == expected, name
    assert (
        [] != rows(STAGES[-1][1](spark, docs, data_dir)) == rows(run(spark, data_dir))
    )


@pytest.mark.parametrize("name", dict(STAGES))
def test_handles_empty_input(spark, data_dir, name):
    assert (
        rows(
            dict(STAGES)[name](
                spark, spark.createDataFrame([], _DOCUMENT_SCHEMA), data_dir
            )
        )
        == []
    )


@pytest.mark.parametrize(
    ("name", "count"), list(zip(dict(STAGES), [0, 3, 2, 3, 0], strict=True))
)
def test_handles_all_null_or_empty_texts(spark, data_dir, name, count):
    docs = spark.createDataFrame(
        [(None, None, None, None), (1, None, None, None), (2, "", None, None)],
        _DOCUMENT_SCHEMA,
    )
    assert dict(STAGES)[name](spark, docs, data_dir).count() == count

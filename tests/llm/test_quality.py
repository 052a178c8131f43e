import random

import numpy as np
import pytest

from claimtally.llm.quality import grade_quality, train_quality_model
from claimtally.llm.queries import document_quality
from claimtally.llm.samples import sample_labelled_docs
from tests.llm.corpus import column, make_documents, generate_prose, with_extra_columns
from tests.support import rows

GRADES = [1, 2, 3, 4, 5]


def _make_ratings(spark, grades):
    return spark.createDataFrame(list(enumerate(grades)), "doc_id long, stars int")


def _corrupted_text(seed, grade):
    """Generate deliberately corrupted text, replacing more words with spam at lower grades."""
    rng = random.Random(seed)
    return " ".join(
        "BUY$$$" if rng.random() < (5 - grade) / 5 else word
        for word in generate_prose(seed, 200).split()
    )


@pytest.fixture(scope="module")
def model(spark):
    docs = make_documents(
        spark,
        [_corrupted_text(n, grade) for n, grade in enumerate(GRADES * 60)]
        + [None, "unrated"],
    )
    ratings = _make_ratings(spark, GRADES * 60 + [5, None, 3])
    return train_quality_model(
        with_extra_columns(docs.union(docs), "label", "stars"),
        ratings.union(ratings),
        "stars",
    )


def test_predicts_held_out_grades_with_ordered_thresholds(spark, model):
    assert list(model.grades) == GRADES and (np.diff(model.thresholds) > 0).all()
    graded = grade_quality(
        make_documents(
            spark,
            [_corrupted_text(1000 + n, grade) for n, grade in enumerate(GRADES * 20)],
        ),
        model,
        4,
    )
    assert (
        np.abs(np.subtract(column(graded, "expected_grade"), GRADES * 20)).mean() < 0.3
    )
    assert np.mean(np.equal(column(graded, "keep"), np.array(GRADES * 20) >= 4)) >= 0.97


def test_tail_probabilities_decrease_and_sum_to_expected_grade(model):
    expected_grades, tail_probs = zip(
        *(model.assess(_corrupted_text(2000, 3), grade) for grade in range(1, 7)),
        strict=True,
    )
    assert (
        tail_probs[0] == 1
        and tail_probs[-1] == 0
        and list(tail_probs) == sorted(tail_probs, reverse=True)
    )
    assert expected_grades[0] == pytest.approx(sum(tail_probs))


def test_handles_edge_case_rows(spark, model):
    spam_with_clean_prefix = (
        f"{generate_prose(1, 20_000)} {_corrupted_text(1, 1) * 1500}"
    )
    docs = with_extra_columns(
        make_documents(
            spark,
            [
                None,
                "",
                " \n",
                spam_with_clean_prefix,
                generate_prose(3),
                generate_prose(3),
            ],
        ),
        "keep",
        "expected_grade",
    )
    graded = [
        row[1:]
        for row in rows(
            grade_quality(docs, model, 4), "doc_id", "expected_grade", "keep"
        )
    ]
    assert graded[:3] == [(1.0, False)] * 3
    assert not graded[3][1] and graded[4][1] and graded[4] == graded[5]
    assert rows(grade_quality(make_documents(spark, []), model, 4)) == []


@pytest.mark.parametrize(
    ("grades", "expected"), [([], (None, None, True)), ([2, 2], (2.0, 0.0, False))]
)
def test_training_with_fewer_than_two_distinct_grades(spark, grades, expected):
    model = train_quality_model(
        make_documents(spark, ["one", "two"]), _make_ratings(spark, grades), "stars"
    )
    assert rows(
        grade_quality(make_documents(spark, ["three"]), model, 4).drop("doc_id", "text")
    ) == [expected]


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    docs = make_documents(spark, list(map(str, range(2000))))
    ratings = _make_ratings(spark, [1] * 3000)
    sample = rows(sample_labelled_docs(docs, ratings, "stars", 100))
    assert 70 <= len(sample) <= 100
    assert sample == rows(
        sample_labelled_docs(docs.repartition(5), ratings.repartition(3), "stars", 100)
    )


def test_accuracy_on_held_out_sample_data(spark, samples, tmp_path):
    labels = spark.read.parquet(str(samples / "sf0.01" / "labels.parquet"))
    labels.filter("doc_id % 2 = 0").write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(
        samples / "sf0.01" / "documents.parquet"
    )
    held_out = document_quality(spark, str(tmp_path)).join(
        labels.filter("doc_id % 2 = 1"), "doc_id"
    )
    assert held_out.selectExpr("avg(int(int(keep) = quality))").first()[0] >= 0.98

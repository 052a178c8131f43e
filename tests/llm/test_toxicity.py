"""Tests for toxicity scoring. The insults are synthetic test data and do not target anyone."""

import random
from functools import cache
from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st

from claimtally.llm.queries import document_toxicity
from claimtally.llm.spelling import FuzzyLexicon
from claimtally.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from tests.llm.corpus import column, make_documents, generate_prose, with_extra_columns
from tests.support import rows

FIXED_MODEL = ToxicityModel({"nitwit": 1.0, "blockhead": 1.0, "oaf": 1.0})


@cache
def _reference_edit_distance(one, other):
    if not one or not other:
        return len(one + other)
    substitution_cost = _reference_edit_distance(one[1:], other[1:]) + (
        one[0] != other[0]
    )
    return min(
        substitution_cost,
        _reference_edit_distance(one[1:], other) + 1,
        _reference_edit_distance(one, other[1:]) + 1,
    )


def _make_labels(spark, values):
    return spark.createDataFrame(list(enumerate(values)), "doc_id long, toxic int")


@given(
    st.dictionaries(
        st.text("abc", min_size=1, max_size=6), st.integers(0, 2), max_size=6
    ),
    st.lists(st.text("abcd", max_size=7), max_size=8),
)
def test_fuzzy_lexicon_matches_brute_force(max_edits, words):
    lexicon = FuzzyLexicon(max_edits)
    for word in words:
        matches = [
            (_reference_edit_distance(word, term), term)
            for term in max_edits
            if _reference_edit_distance(word, term) <= max_edits[term]
        ]
        assert lexicon.nearest(word) == min(matches, default=None)


def test_detects_misspellings_but_requires_exact_match_for_short_terms():
    score, terms = FIXED_MODEL.assess("What a N1TWIT, what a bl*ckhed, what an oak.")
    assert terms == ["blockhead", "nitwit"] and score > 0.5


def test_context_separates_quotation_from_abuse():
    texts = [
        'The word "nitwit" and the word "blockhead" are old.',
        'It read "you nitwit, you blockhead" in red.',
        "Somebody called them nitwit and blockhead.",
        "Such a nitwit and blockhead.",
        'So "kind" of you, nitwit and blockhead, so "kind".',
    ]
    scores = [FIXED_MODEL.assess(text)[0] for text in texts]
    assert scores == sorted(set(scores)) and scores[1] < 0.3 < scores[3]


def test_learned_lexicon_excludes_lookalikes_and_words_from_near_duplicates(spark):
    abusive = [
        f"{generate_prose(n, 30)} nitwit {generate_prose(-n, 9)} dunce {generate_prose(500 + n, 9)}"
        for n in range(1, 41)
    ]
    clean = [f"{generate_prose(1000 + n, 40)} dance" for n in range(300)]
    near_duplicates = [f"nitwit aardvark zebra dunce {n}" for n in range(30)]
    labels = _make_labels(spark, [1] * 70 + [0] * 300 + [1, None])
    model = train_toxicity_model(
        make_documents(spark, abusive + near_duplicates + clean + [None, "unlabelled"]),
        labels,
        "toxic",
    )
    assert {term for term, weight in model.terms.items() if weight > 0.8} == {
        "nitwit",
        "dunce",
    }

    texts = [
        "nitwit dunce",
        "nitw1t dunse nittwit",
        "dance dance dance",
        "aardvark zebra",
    ]
    scores = column(
        score_toxicity(
            make_documents(spark, [f"{generate_prose(9000)} {text}" for text in texts]),
            model,
        ),
        "score",
    )
    assert [score >= 0.3 for score in scores] == [True, True, False, False]


def test_generalizes_from_rare_to_unseen_forms_of_a_stem(spark):
    abusive = [
        f"{generate_prose(n, 20)} blockh{n}xx {generate_prose(-n, 9)} blockh{n}yyyy {generate_prose(500 + n, 9)}"
        for n in range(1, 13)
    ]
    docs = make_documents(
        spark, abusive + [generate_prose(1000 + n, 40) for n in range(100)]
    )
    model = train_toxicity_model(
        docs, _make_labels(spark, [1] * 12 + [0] * 100), "toxic"
    )
    assert (
        model.assess(f"{generate_prose(9000)} blockheaded blockheads")[0]
        > 0.5
        > 0.3
        > model.assess(generate_prose(9000))[0]
    )


def test_large_lexicon_retains_all_terms_and_lookalikes(spark):
    terms = ["".join(letters) for letters in product("bcdfghjkl", repeat=4)]
    lookalikes = [term + suffix for term in terms for suffix in "0123456789qrvwxz"]
    abusive = [" ".join(random.Random(n).sample(terms, len(terms))) for n in range(8)]
    docs = make_documents(
        spark, abusive + [" ".join(lookalikes[n::80]) for n in range(80)]
    )
    model = train_toxicity_model(docs, _make_labels(spark, [1] * 8 + [0] * 80), "toxic")
    assert (len(model.terms), len(model.harmless)) == (6_561, 104_976)
    assert model.assess(f"{terms[-1]} {lookalikes[-1]}")[1] == [terms[-1]]


def test_handles_edge_case_rows(spark):
    texts = [
        None,
        "",
        "fine",
        f"{generate_prose(1, 200_000)} you nitwit, you oaf",
        "oaf",
        "oaf",
    ]
    scored = rows(
        score_toxicity(
            with_extra_columns(make_documents(spark, texts), "score", "terms"),
            FIXED_MODEL,
        ).drop("text")
    )
    scores = [score for _, score, _ in scored]
    assert (
        0 < scores[0] == scores[1] == scores[2] < 0.1
        and scores[3] > 0.9
        and scores[4] == scores[5]
    )
    assert rows(score_toxicity(make_documents(spark, []), FIXED_MODEL)) == []


@pytest.mark.parametrize("values", [[], [0, 0]])
def test_scores_are_low_without_toxic_training_examples(spark, values):
    docs = make_documents(spark, ["one", "two"])
    assert (
        max(
            column(
                score_toxicity(
                    docs,
                    train_toxicity_model(docs, _make_labels(spark, values), "toxic"),
                ),
                "score",
            )
        )
        < 0.1
    )


def test_predicts_held_out_sample_data_without_label_leakage(spark, samples, tmp_path):
    labels = spark.read.parquet(str(samples / "sf0.1" / "labels.parquet"))
    flipped_labels = labels.selectExpr(
        "doc_id", "if(crc32(string(doc_id)) % 4 = 2, 1 - toxic, toxic) AS toxic"
    )
    flipped_labels.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(samples / "sf0.1" / "documents.parquet")
    scored = document_toxicity(spark, str(samples / "sf0.1"))
    f1_expr = "2 * sum(toxic * predicted) / sum(toxic + predicted)"
    assert (
        scored.join(labels, "doc_id").filter("held_out").selectExpr(f1_expr).first()[0]
        >= 0.9
    )
    assert column(document_toxicity(spark, str(tmp_path)), "score") == pytest.approx(
        column(scored, "score")
    )

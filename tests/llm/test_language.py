import random
from itertools import combinations

import numpy as np
import pytest

from claimtally.llm import linear
from claimtally.llm.language import (
    generate_codewords,
    identify_languages,
    letter_features,
    train_language_model,
)
from claimtally.llm.queries import document_languages
from tests.llm.corpus import (
    SYLLABLES,
    column,
    make_documents,
    generate_prose,
    with_extra_columns,
)
from tests.support import rows

_LABELLED_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    data = [
        (n, generate_prose(n, lang=lang), lang)
        for n, lang in enumerate(list(SYLLABLES) * 30)
    ]
    edge_cases = [
        (None, generate_prose(0), "aa"),
        (200, None, "aa"),
        (201, "12", "digits"),
        (202, generate_prose(0), None),
        *data[:3],
    ]
    return train_language_model(
        with_extra_columns(
            spark.createDataFrame(data + edge_cases, _LABELLED_SCHEMA), "label", "count"
        )
    )


@pytest.mark.parametrize(
    ("count", "distance"), [(2, 1), (4, 4), (6, 16), (7, 12), (50, 17)]
)
def test_codewords_meet_min_hamming_distance(count, distance):
    assert (
        min(
            (left != right).sum()
            for left, right in combinations(generate_codewords(count), 2)
        )
        >= distance
    )


def test_decoding_corrects_bit_errors(model):
    for class_index, codeword in enumerate(model.code):
        for flipped_bits in combinations(range(len(codeword)), 3):
            margins = 4.0 * codeword
            margins[list(flipped_bits)] *= -1
            assert model.decode(margins).argmax() == class_index


def test_classifies_unseen_text_and_flags_mixed_or_unknown_languages_as_ambiguous(
    spark, model
):
    texts = [generate_prose(900, 12, lang) for lang in SYLLABLES] + [
        f"{generate_prose(1, 300, 'bb')} {generate_prose(1, 340, 'dd')}",
        "未知の文字",
    ]
    predictions = identify_languages(
        make_documents(spark, texts), model, min_lead=0.8
    ).collect()
    assert [(row.lang_pred, row.ambiguous) for row in predictions[:5]] == [
        (lang, False) for lang in SYLLABLES
    ]
    assert {predictions[5].lang_pred, predictions[5].runner_up} == {"bb", "dd"}
    assert predictions[5].ambiguous and predictions[6].ambiguous


def test_handles_edge_case_rows(spark, model):
    long_mixed_text = f"{generate_prose(1, 20_000)} {generate_prose(1, 200_000, 'ee')}"
    texts = [
        None,
        "",
        "12 ?! _ ²",
        long_mixed_text,
        generate_prose(5),
        generate_prose(5),
    ]
    predictions_df = identify_languages(
        with_extra_columns(make_documents(spark, texts), "score", "lang", "_"), model
    )
    actual = [
        row[1:] for row in rows(predictions_df, "doc_id", "lang_pred", "score", "_")
    ]
    assert actual[:3] == [("und", 0.0, "extra")] * 3
    assert actual[3][0] == "ee" and actual[4] == actual[5]
    assert rows(identify_languages(make_documents(spark, []), model)) == []


def test_counts_ngrams_across_chunk_boundaries(monkeypatch):
    expected = letter_features(generate_prose(1), 10)
    monkeypatch.setattr(linear, "_SYMBOLS_AT_ONCE", 7)
    assert np.array_equal(letter_features(generate_prose(1), 10), expected)


@pytest.mark.parametrize(
    ("table", "expected"), [([], ("und", 0.0)), ([(1, "word", "aa")], ("aa", 1.0))]
)
def test_handles_fewer_than_two_training_languages(spark, table, expected):
    model = train_language_model(spark.createDataFrame(table, _LABELLED_SCHEMA))
    assert rows(
        identify_languages(make_documents(spark, ["text"]), model), "lang_pred", "score"
    ) == [expected]


def test_learns_all_languages_despite_class_imbalance(spark):
    def generate_text(seed, language):
        letters = random.Random(language).sample("abcdefghijklmnopqrstuvwxyz", 8)
        return "".join(random.Random(seed).choices([*letters, " "], k=150))

    data = [
        (n, generate_text(n, language), f"l{language}")
        for n, language in enumerate([0] * 3000 + list(range(1, 20)) * 4)
    ]
    model = train_language_model(
        spark.createDataFrame(data, _LABELLED_SCHEMA), sample_size=200
    )
    predictions_df = identify_languages(
        make_documents(
            spark, [generate_text(-5000, language) for language in range(20)]
        ),
        model,
    )
    assert column(predictions_df, "lang_pred") == [
        f"l{language}" for language in range(20)
    ]


def test_predicts_held_out_samples_without_label_leakage(spark, samples, tmp_path):
    docs_df = spark.read.parquet(str(samples / "sf0.01" / "documents.parquet"))
    predictions_df = document_languages(spark, str(samples / "sf0.01"))
    assert (
        predictions_df.join(docs_df, "doc_id")
        .filter("held_out")
        .selectExpr("avg(int(lang = lang_pred))")
        .first()[0]
        >= 0.98
    )

    masked_df = docs_df.selectExpr(
        "doc_id", "text", "if(crc32(string(doc_id)) % 5 = 0, 'xx', lang) AS lang"
    )
    masked_df.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    assert column(document_languages(spark, str(tmp_path)), "score") == pytest.approx(
        column(predictions_df, "score")
    )

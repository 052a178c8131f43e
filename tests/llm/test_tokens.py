import os
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from claimtally.llm.queries import document_tokens
from claimtally.llm.tokens import (
    TokenCounter,
    Vocabulary,
    count_tokens,
    compute_frequent_token_lengths,
)
from tests.llm.corpus import column, make_documents, generate_prose, with_extra_columns
from tests.support import rows

BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"

_FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0.,!'_²é7文🙂",
    "  ",
    "'s",
    "'ll",
    "the",
    " of",
    "<|endoftext|>",
    "<|",
    "\N{EM SPACE}",
]


def _tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def _reference_counter(name):
    if name.endswith(".model"):
        processor = SentencePieceProcessor(model_file=_tokenizer_path(name))
        return lambda text: len(processor.encode(text))
    tokenizer = Tokenizer.from_file(_tokenizer_path(name))
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)


@cache
def _counter_with_a_tiny_cache():
    return TokenCounter(
        Vocabulary.read(_tokenizer_path(BYTE_LEVEL_TOKENIZER)), {" of": 1}, cache_size=3
    )


@settings(max_examples=1500, deadline=None)
@given(
    st.lists(
        st.sampled_from(_FRAGMENTS) | st.characters(codec="utf-8"), max_size=12
    ).map("".join)
)
def test_pre_token_lengths_sum_to_total_token_count(text):
    assert _counter_with_a_tiny_cache()(text) == (
        _reference_counter(BYTE_LEVEL_TOKENIZER)(text),
    )


@pytest.mark.parametrize(
    "name", [BYTE_LEVEL_TOKENIZER, "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_handles_edge_case_rows(spark, name):
    texts = [
        None,
        "",
        "  ",
        "a  <|endoftext|>b </s>\n",
        "same",
        "same",
        generate_prose(1, 60_000, "ee"),
        "x" * 20_000,
    ]
    token_counts = count_tokens(
        with_extra_columns(
            make_documents(spark, texts), "n_tokens", "n_bytes", "piece"
        ),
        _tokenizer_path(name),
    )
    expected = [
        (n, len((text or "").encode()), _reference_counter(name)(text or ""), "extra")
        for n, text in enumerate(texts)
    ]
    assert rows(token_counts, "doc_id", "n_bytes", "n_tokens", "piece") == expected


def test_handles_empty_input(spark):
    assert (
        rows(
            count_tokens(
                make_documents(spark, []), _tokenizer_path(BYTE_LEVEL_TOKENIZER)
            )
        )
        == []
    )


def test_broadcast_table_contains_only_most_frequent_pre_tokens(spark):
    docs = make_documents(
        spark, [f"x common common common usual usual rare{n}" for n in range(50)]
    )
    assert compute_frequent_token_lengths(
        docs, Vocabulary.read(_tokenizer_path(BYTE_LEVEL_TOKENIZER)), 2, 100
    ) == {" common": 1, " usual": 1}


def test_sample_data_matches_reference_tokenizer_without_shuffle(spark, samples):
    texts = column(
        spark.read.parquet(str(samples / "sf0.01" / "documents.parquet")), "text"
    )
    expected_counts = list(map(_reference_counter(BYTE_LEVEL_TOKENIZER), texts))
    result = document_tokens(spark, str(samples / "sf0.01"))
    assert [row[1:] for row in rows(result, "doc_id", "n_tokens", "over_limit")] == [
        (n, n > 512) for n in expected_counts
    ]
    assert "Exchange" not in result._jdf.queryExecution().executedPlan().toString()

"""Grade documents with an ordinal cumulative-link model (McCullagh, "Regression Models for Ordinal Data", 1980).

A single weight vector over hashed text features gives each document a latent score. Ordered thresholds divide the
scores into grades: the probability of exceeding the k-th grade is ``sigmoid(score - threshold[k])``.
"""

import string
from dataclasses import dataclass
from functools import partial
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimtally.llm.linear import (
    minimise,
    count_hashed_ngrams,
    sqrt_normalise,
    sigmoid,
    collect_training_matrix,
)
from claimtally.llm.samples import sample_labelled_docs
from claimtally.llm.workers import with_text_columns

# Shape features preserve punctuation and whitespace, and map every other byte to its character class.
_CHAR_SHAPE_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
    + bytes(range(128, 256)),
    b"A" * 26 + b"0" * 10 + b"a" * (26 + 128),
)
_SHAPE_BITS = 9


def text_features(text: str, bits: int) -> np.ndarray:
    """Build a feature vector of hashed word unigrams and bigrams, hashed shape n-grams, and repetition rates."""
    text_bytes = text.encode().strip()
    word_hashes = np.fromiter(map(crc32, text_bytes.lower().split()), np.uint64)
    bigram_hashes = np.sort(word_hashes[:-1] << 32 | word_hashes[1:])
    repeat_counts = np.array(
        [
            np.count_nonzero(hashes[1:] == hashes[:-1])
            for hashes in (word_hashes, bigram_hashes)
        ],
        np.float32,
    )
    shape_counts = count_hashed_ngrams(
        np.frombuffer(text_bytes.translate(_CHAR_SHAPE_TABLE), np.uint8), 3, _SHAPE_BITS
    )
    ngram_counts = count_hashed_ngrams(word_hashes, 2, bits)
    return np.concatenate(
        [
            sqrt_normalise(ngram_counts),
            sqrt_normalise(shape_counts),
            repeat_counts / max(len(word_hashes), 1),
        ]
    )


@dataclass(frozen=True)
class QualityModel:
    """An ordinal regression model: ascending ``grades``, the thresholds between them, and shared feature weights."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray
    bits: int

    def assess(self, text: str, min_grade: float) -> tuple[float | None, float | None]:
        """Return the expected grade and the probability of a grade of at least ``min_grade``."""
        if not text.strip():
            return (float(self.grades[0]) if len(self.grades) else None), 0.0
        if not len(self.grades):
            return None, None
        score = text_features(text, self.bits) @ self.weights
        tail_probs = np.concatenate([[1.0], sigmoid(score - self.thresholds), [0.0]])
        expected_grade = self.grades @ (tail_probs[:-1] - tail_probs[1:])
        return float(expected_grade), float(
            tail_probs[self.grades.searchsorted(min_grade)]
        )


def train_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    grade_col: str,
    sample_size: int = 4_000,
    bits: int = 12,
    l2_penalty: float = 0.05,
) -> QualityModel:
    """Fit the model to the numeric column ``grade_col`` of ``ratings``, which is keyed by ``doc_id``.

    At most ``sample_size`` rated documents are used, each taking about ``4 * 2**bits`` bytes of features. Null grades,
    blank texts and ratings of unknown documents are ignored. ``l2_penalty`` is the weights' L2 regularisation strength.
    """
    sample = sample_labelled_docs(docs, ratings, grade_col, sample_size)
    features, labels = collect_training_matrix(
        sample, partial(text_features, bits=bits)
    )
    grades, ranks = np.unique(labels.astype(float), return_inverse=True)
    if len(grades) < 2:
        return QualityModel(grades, np.zeros(0), text_features("", bits), bits)
    return QualityModel(
        grades, *_fit_cumulative_link(features, ranks, l2_penalty), bits
    )


def _fit_cumulative_link(
    features: np.ndarray, ranks: np.ndarray, l2_penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit thresholds and weights by maximum likelihood. Threshold gaps are fitted in log space to stay positive."""
    num_thresholds = ranks.max()

    def unpack(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.cumsum([params[0], *np.exp(params[1:num_thresholds])]), params[
            num_thresholds:
        ].astype(np.float32)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        thresholds, weights = unpack(params)
        edges = np.array([-np.inf, *thresholds, np.inf])
        scores = features @ weights
        lower = edges[ranks] - scores
        upper = edges[ranks + 1] - scores
        width = -np.expm1(lower - upper)
        loss = np.sum(np.logaddexp(0, lower) + np.logaddexp(0, -upper) - np.log(width))
        grad_lower = sigmoid(lower) + (1 / width - 1)
        grad_upper = -sigmoid(-upper) - (1 / width - 1)
        grad_thresholds = (
            np.bincount(ranks, grad_lower)[1:] + np.bincount(ranks, grad_upper)[:-1]
        )
        grad_gaps = np.cumsum(grad_thresholds[::-1])[::-1] * [1, *np.diff(thresholds)]
        grad_weights = (
            l2_penalty * weights
            - (grad_lower + grad_upper).astype(np.float32) @ features
        )
        return loss + l2_penalty / 2 * (weights @ weights), np.concatenate(
            [grad_gaps, grad_weights]
        )

    return unpack(minimise(objective, np.zeros(num_thresholds + features.shape[1])))


def grade_quality(
    docs: DataFrame, model: QualityModel, min_grade: float, min_probability: float = 0.5
) -> DataFrame:
    """Add ``expected_grade``, ``tail_probability`` (of ``min_grade`` or better) and ``keep`` to every row.

    A document is kept if its tail probability is at least ``min_probability``. Texts are never truncated, and
    identical texts get identical results. A null or blank text gets the lowest grade and is never kept. A model trained
    on no ratings returns null scores for all other texts and keeps them.
    """
    graded_df = with_text_columns(
        docs,
        partial(model.assess, min_grade=min_grade),
        "expected_grade double, tail_probability double",
    )
    return graded_df.withColumn(
        "keep", F.coalesce(F.col("tail_probability") >= min_probability, F.lit(True))
    )

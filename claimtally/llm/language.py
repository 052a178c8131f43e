"""Identify languages with error-correcting output codes.

Each language has a codeword of +1 and -1 (Dietterich and Bakiri, 1995). For every bit, a logistic classifier over
hashed letter n-grams is trained to separate the +1 languages from the rest. A text is assigned the language whose
codeword minimises the classifiers' loss, with each bit weighted by its accuracy on that language (Escalera, Pujol and
Radeva, "Loss-Weighted Decoding for Error-Correcting Output Coding", 2008).
"""

import sys
from dataclasses import dataclass
from functools import cache, partial
from itertools import product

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
from claimtally.llm.samples import deterministic_uniform
from claimtally.llm.workers import with_text_columns
from claimtally.operators.ranking import top_per_group

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 4
_MAX_EXHAUSTIVE_CODE_LANGUAGES = 6


@cache
def _build_letter_table() -> np.ndarray:
    """Build a code point lookup table that maps letters to themselves and everything else to a space."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    return np.where(np.char.isalpha(code_points.view("U1")), code_points, ord(" "))


def letter_features(text: str, bits: int) -> np.ndarray:
    """Return hashed n-grams of the lowercased words, with one space around each; all zeros if there are no letters."""
    code_points = _build_letter_table()[
        np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    ]
    is_letter = code_points != ord(" ")
    keep_mask = np.concatenate([[is_letter.any()], is_letter[1:] | is_letter[:-1]])
    return sqrt_normalise(
        count_hashed_ngrams(code_points[keep_mask], _MAX_NGRAM_LENGTH, bits)
    )


def generate_codewords(n_languages: int) -> np.ndarray:
    """Return one +1/-1 codeword per language: an exhaustive code for a few languages, otherwise the best-separated of
    several random codes."""
    if n_languages <= _MAX_EXHAUSTIVE_CODE_LANGUAGES:
        splits = [
            split
            for split in product((1, -1), repeat=n_languages)
            if -1 in split and split[0] == 1
        ]
        return np.array(splits, int).reshape(len(splits), n_languages).T
    balanced_code = np.tile(
        np.resize([1, -1], (n_languages, 1)), int(10 * np.log2(n_languages))
    )
    rng = np.random.default_rng(0)
    candidates = (rng.permuted(balanced_code, axis=0) for _ in range(200))
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(n_languages, 1)].max(),
    )


@dataclass(frozen=True)
class LanguageModel:
    """``code`` and ``reliability`` have a row per language and a column per bit; ``weights`` has a row per bit."""

    languages: list[str]
    code: np.ndarray
    reliability: np.ndarray
    weights: np.ndarray
    bits: int

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert the bit classifiers' margins into a softmax score per language."""
        losses = (self.reliability * np.logaddexp(0, -self.code * margins)).sum(axis=1)
        likelihoods = np.exp(losses.min() - losses)
        return likelihoods / likelihoods.sum()

    def identify(
        self, text: str, min_lead: float
    ) -> tuple[str, float, str | None, bool]:
        """Return the predicted language, its score, the runner-up, and whether the prediction is ambiguous."""
        features = letter_features(text, self.bits)
        if not self.languages or not features.any():
            return UNDETERMINED, 0.0, None, False
        if len(self.languages) == 1:
            return self.languages[0], 1.0, None, False
        scores = self.decode(self.weights @ features)
        best, runner_up = np.argsort(-scores, kind="stable")[:2]
        is_ambiguous = bool(scores[best] - scores[runner_up] < min_lead)
        return (
            self.languages[best],
            float(scores[best]),
            self.languages[runner_up],
            is_ambiguous,
        )


def train_language_model(
    docs: DataFrame, sample_size: int = 4_000, bits: int = 12, penalty: float = 0.05
) -> LanguageModel:
    """Train on rows with a non-null ``lang`` and at least one letter in ``text``.

    At most ``sample_size`` documents are sampled, with an equal quota per language, and each takes ``4 * 2**bits``
    bytes of features. Increase both parameters for dozens of languages. ``penalty`` is the L2 regularisation strength.
    """
    features, labels = collect_training_matrix(
        _sample_per_language(docs, sample_size), partial(letter_features, bits=bits)
    )
    languages, label_ids = np.unique(labels, return_inverse=True)
    code = generate_codewords(len(languages))
    if len(languages) < 2:
        return LanguageModel(
            languages.tolist(), code, code, np.zeros((0, 2**bits)), bits
        )
    weights = _fit_bit_classifiers(features, code[label_ids].T, penalty)
    is_correct = features @ weights.T * code[label_ids] > 0
    correct_by_language = (
        is_correct[label_ids == label_id] for label_id in range(len(languages))
    )
    accuracy = np.array(
        [(rows.sum(axis=0) + 1) / (len(rows) + 2) for rows in correct_by_language]
    )
    return LanguageModel(
        languages.tolist(),
        code,
        accuracy / accuracy.mean(axis=1, keepdims=True),
        weights,
        bits,
    )


def _sample_per_language(docs: DataFrame, size: int) -> DataFrame:
    labelled = docs.select("doc_id", "text", F.col("lang").alias("label")).filter(
        F.col("label").isNotNull()
    )
    counts = labelled.groupBy("label").count()
    quota = size // max(counts.count(), 1)
    if not quota:
        raise ValueError(
            f"a sample of {size} documents cannot hold one of every language"
        )
    sampled = labelled.join(F.broadcast(counts), "label").filter(
        deterministic_uniform() < quota / F.col("count")
    )
    return top_per_group(
        sampled, ["label"], [deterministic_uniform(), "text"], quota, "nth"
    )


def _fit_bit_classifiers(
    features: np.ndarray, targets: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit an independent L2-regularised logistic regression per bit, sharing the passes over the features."""

    def unpack(params: np.ndarray) -> np.ndarray:
        return params.reshape(len(targets), -1).astype(np.float32)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        margins = targets * (unpack(params) @ features.T)
        gradient = (-targets * sigmoid(-margins)).astype(np.float32) @ features
        return (
            np.logaddexp(0, -margins).sum() + penalty / 2 * (params @ params),
            gradient.ravel() + penalty * params,
        )

    return unpack(minimise(objective, np.zeros(len(targets) * features.shape[1])))


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_lead: float = 0.2
) -> DataFrame:
    """Add ``lang_pred``, its ``score`` from 0 to 1, the ``runner_up`` and ``ambiguous`` to every row.

    Predictions use only the text, without truncation, so identical texts get identical results. A prediction is
    ambiguous if it leads the runner-up by less than ``min_lead``, and ties are broken alphabetically. Texts that are
    null or have no letters get ``und`` with score 0, as do all texts if the model has no languages.
    """
    schema = "lang_pred string, score double, runner_up string, ambiguous boolean"
    return with_text_columns(docs, partial(model.identify, min_lead=min_lead), schema)

"""Score document toxicity by fuzzy-matching lexicon terms and weighting each match by its context.

A match's score is its term weight, discounted for misspellings, times the score of its context window. The context
score is low when the term is quoted or discussed, and high when it is directed at the reader. A logistic calibration
curve maps a document's total match score to a probability. The lexicon and curve can be supplied or learned from labels.
"""

import math
import re
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from functools import cached_property, lru_cache

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimtally.llm.linear import minimise, sigmoid
from claimtally.llm.samples import sample_labelled_docs
from claimtally.llm.spelling import FuzzyLexicon
from claimtally.llm.workers import apply_text_udf, with_text_columns
from claimtally.sources.scratch import materialize

# Words may contain symbols substituted for letters. This pattern must be valid in both Python and Spark.
_WORD_PATTERN = re.compile(r"\w++(?:[@$*!]\w++)*+")
_QUOTATION_PATTERN = re.compile(
    r'"[^"\n]*"|[“„][^“„”\n]*[”“]|«[^«»\n]*»|^>.*', re.MULTILINE
)

# English, German, French and Spanish words that signal reported or discussed speech, and second-person address.
_MENTION_WORDS = frozenset(
    "said says wrote called calls calling quote quoted word words term slur insult "
    "sagte schrieb nannte wort dit écrit traité mot insulte dijo escribió llamó palabra insulto".split()
)
_SECOND_PERSON_WORDS = frozenset(
    "you your yourself du dich dein tu toi vous tú usted eres".split()
)

_CONTEXT_WINDOW = 5
_STEM_LENGTH = 5
_QUOTED, _MENTIONED, _ADDRESSED = 0.25, 0.4, 1.5
_WEIGHT_FACTOR_PER_EDIT = 0.85
_EXPECTED_TERMS = 100
_WORD_CACHE_SIZE = 2**18


def _context_score(window: list[str], is_quoted: bool) -> float:
    if not _MENTION_WORDS.isdisjoint(window):
        return _MENTIONED * (_QUOTED if is_quoted else 1)
    if is_quoted:
        return _QUOTED
    return 1 if _SECOND_PERSON_WORDS.isdisjoint(window) else _ADDRESSED


def _build_fuzzy_lexicon(terms: Mapping[str, float]) -> FuzzyLexicon:
    """Build a lexicon allowing one edit for terms of 4+ characters, and two for terms of 8+ with weight above 0.9."""
    return FuzzyLexicon(
        {
            term: (len(term) >= 4) + (len(term) >= 8 and weight > 0.9)
            for term, weight in terms.items()
        }
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon-based toxicity classifier.

    ``terms`` maps lowercase words to weights from 0 to 1, and ``stems`` does the same for five-character prefixes.
    ``harmless`` is an allowlist of words that only resemble misspelled terms, and ``doubt`` is the expected fraction of
    false positives among each term's remaining fuzzy matches. ``curve`` holds the logistic intercept and the
    coefficients for total match score and match score density.
    """

    terms: Mapping[str, float]
    stems: Mapping[str, float] = field(default_factory=dict)
    harmless: frozenset[str] = frozenset()
    doubt: Mapping[str, float] = field(default_factory=dict)
    curve: tuple[float, float, float] = (-4.0, 5.5, 0.0)

    @cached_property
    def _lookup(self) -> Callable[[str], tuple[str, float] | None]:
        lexicon = _build_fuzzy_lexicon(self.terms)

        @lru_cache(_WORD_CACHE_SIZE)
        def lookup(word: str) -> tuple[str, float] | None:
            if word in self.harmless:
                return None
            matches = (
                [(word, self.stems[stem])]
                if (stem := word[:_STEM_LENGTH]) in self.stems
                else []
            )
            if nearest := lexicon.nearest(word):
                edits, term = nearest
                matches.append(
                    (
                        term,
                        self.terms[term]
                        * (_WEIGHT_FACTOR_PER_EDIT * (1 - self.doubt.get(term, 0)))
                        ** edits,
                    )
                )
            return max(matches, key=lambda match: match[1], default=None)

        return lookup

    def __getstate__(self) -> dict:
        return {name: value for name, value in vars(self).items() if name != "_lookup"}

    def evidence(self, text: str) -> tuple[list[float], list[str]]:
        """Return the feature vector and matched terms. Each repeat of a term counts half as much as the previous one."""
        text = text.lower()
        words = _WORD_PATTERN.findall(text)
        matches = list(map(self._lookup, words))
        term_scores = defaultdict(list)
        if any(matches):
            quote_boundaries = [
                pos
                for quotation in _QUOTATION_PATTERN.finditer(text)
                for pos in quotation.span()
            ]
            for index, (match, word) in enumerate(
                zip(matches, _WORD_PATTERN.finditer(text), strict=True)
            ):
                if match:
                    term, weight = match
                    window = words[
                        max(index - _CONTEXT_WINDOW, 0) : index + _CONTEXT_WINDOW + 1
                    ]
                    is_quoted = bisect_right(quote_boundaries, word.start()) % 2 == 1
                    term_scores[term].append(weight * _context_score(window, is_quoted))
        total = sum(
            score * 0.5**n
            for scores in term_scores.values()
            for n, score in enumerate(sorted(scores, reverse=True))
        )
        return [
            1.0,
            math.log1p(total),
            math.log1p(100 * total / (len(words) + 100)),
        ], sorted(term_scores)

    def assess(self, text: str) -> tuple[float, list[str]]:
        """Return the probability that the text is toxic, and the matched terms."""
        features, terms = self.evidence(text)
        return float(sigmoid(np.dot(self.curve, features))), terms


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, label_col: str, sample_size: int = 40_000
) -> ToxicityModel:
    """Train a model on the ``label_col`` column (1 for toxic, 0 for clean) of ``labels``, keyed by ``doc_id``.

    Uses at most ``sample_size`` labelled documents, and keeps every term, stem and allowlisted word learned from them.
    Null labels are ignored, and no terms are learned without a toxic example.
    """
    sample_df = materialize(sample_labelled_docs(docs, labels, label_col, sample_size))

    # A lexicon overfits its training data, so calibrate on a 25% holdout using a lexicon trained on the rest.
    is_holdout = F.pmod(F.xxhash64("text"), F.lit(4)) == 0
    doc_freq_df = materialize(
        _count_document_frequencies(sample_df.withColumn("spare", is_holdout))
    )
    doc_count, toxic_count = sample_df.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    base_rate = (toxic_count + 1) / (doc_count + 2)
    train_split_model = _learn_lexicon(doc_freq_df.filter("NOT spare"), base_rate)
    total_freq_df = doc_freq_df.groupBy("word").agg(
        F.sum("abusive").alias("abusive"), F.sum("clean").alias("clean")
    )
    return replace(
        _learn_lexicon(total_freq_df, base_rate),
        curve=_fit_calibration_curve(train_split_model, sample_df.filter(is_holdout)),
    )


def _count_document_frequencies(sample_df: DataFrame) -> DataFrame:
    """Count the ``abusive`` and ``clean`` documents containing each ``word``, split by the holdout flag ``spare``.

    Every word in a heavily duplicated toxic document would otherwise look toxic. Duplicates repeat the same bigrams, so
    a word's toxic document count is capped at its number of distinct next words in those documents. Stems are counted
    as words ending in ``*``, pooling inflections and compounds that may be too rare to learn individually.
    """

    def extract_stem(word: Column) -> Column:
        return F.when(
            F.length(word) >= _STEM_LENGTH,
            F.concat(F.left(word, F.lit(_STEM_LENGTH)), F.lit("*")),
        )

    words = F.regexp_extract_all(
        F.lower("text"), F.lit(f"(?U){_WORD_PATTERN.pattern}"), 0
    )
    tokenized_df = sample_df.select("doc_id", "label", "spare", words.alias("words"))
    bigrams = F.arrays_zip(
        F.col("words").alias("word"),
        F.slice("words", 2, F.size("words")).alias("follower"),
    )
    doc_count = F.count_distinct("doc_id")
    next_word_count = F.count_distinct(F.hash("follower"))
    toxic_counts_df = (
        tokenized_df.filter("label = 1")
        .select("doc_id", "spare", F.inline_outer(bigrams))
        .withColumn("word", F.explode(F.array("word", extract_stem(F.col("word")))))
        .groupBy("word", "spare")
        .agg(F.least(doc_count, next_word_count).alias("abusive"))
    )
    clean_counts_df = (
        tokenized_df.filter("label = 0")
        .select(
            "spare",
            F.explode_outer(
                F.array_union("words", F.transform("words", extract_stem))
            ).alias("word"),
        )
        .groupBy("word", "spare")
        .agg(F.count("*").alias("clean"))
    )
    return (
        toxic_counts_df.join(clean_counts_df, ["word", "spare"], "full")
        .dropna(subset="word")
        .fillna(0)
    )


def _learn_lexicon(doc_freq_df: DataFrame, base_rate: float) -> ToxicityModel:
    """Weight each word by the probability that it is a toxic term, times the fraction of its documents that are toxic.

    Assumes a toxic term appears in clean documents at a tenth of the rate expected by chance. The prior odds decrease
    with vocabulary size, since a larger vocabulary has more words that occur in toxic documents only by chance.
    """
    toxic_count = F.col("abusive")
    clean_count = F.col("clean")
    prior = math.log(_EXPECTED_TERMS / (doc_freq_df.count() + 10 * _EXPECTED_TERMS))
    log_odds = (
        prior
        + toxic_count * math.log((0.9 + 0.1 * base_rate) / base_rate)
        + clean_count * math.log(0.1)
    )
    weights_df = doc_freq_df.select(
        "word",
        (
            (toxic_count + 1) / (toxic_count + clean_count + 2) / (1 + F.exp(-log_odds))
        ).alias("weight"),
    )
    word_weights = sorted(weights_df.filter("weight >= 0.1").collect())
    terms = {word: weight for word, weight in word_weights if not word.endswith("*")}
    stems = {word[:-1]: weight for word, weight in word_weights if word.endswith("*")}

    nearest_col = apply_text_udf(
        doc_freq_df.sparkSession,
        _build_fuzzy_lexicon(terms).nearest,
        "edits int, term string",
        text="word",
    )
    fuzzy_matches_df = (
        doc_freq_df.filter("clean > 0 AND word NOT LIKE '%*'")
        .withColumn("nearest", nearest_col)
        .filter("nearest.edits > 0")
    )
    false_positives = fuzzy_matches_df.select("word", "nearest.term").collect()
    error_rates = {
        term: count / (count + 10)
        for term, count in Counter(term for _, term in false_positives).items()
    }
    return ToxicityModel(
        terms, stems, frozenset(word for word, _ in false_positives), error_rates
    )


def _fit_calibration_curve(
    model: ToxicityModel, holdout_df: DataFrame
) -> tuple[float, float, float]:
    """Fit a logistic regression with an L2 penalty centred on the model's current coefficients."""
    evidence_col = apply_text_udf(
        holdout_df.sparkSession,
        model.evidence,
        "inputs array<double>, terms array<string>",
    )
    rows = sorted(holdout_df.select(evidence_col["inputs"], "label").collect())
    signed_features = np.array(
        [np.multiply(features, 2 * label - 1) for features, label in rows]
    ).reshape(-1, len(model.curve))

    def objective(coefficients: np.ndarray) -> tuple[float, np.ndarray]:
        margins = signed_features @ coefficients
        delta = coefficients - model.curve
        return (
            np.logaddexp(0, -margins).sum() + delta @ delta / 2,
            delta - sigmoid(-margins) @ signed_features,
        )

    return tuple(minimise(objective, np.array(model.curve)).tolist())


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` column (0 to 1, higher is more toxic) and a ``terms`` column of matched lexicon terms.

    Results depend only on the text, which is never truncated, so identical texts get identical results. Null or empty
    text is scored like any text with no matches. Ties between equally close terms are broken alphabetically.
    """
    return with_text_columns(docs, model.assess, "score double, terms array<string>")

"""Detect paragraphs that contain a licence notice, using only built-in Spark functions.

A multinomial logistic regression over sparse word unigrams and bigrams scores each paragraph against the licence
families. The ``unknown`` class is learned from the corpus itself and calibrated on held-out examples. Each family that
scores higher than ``unknown`` is then confirmed by template matching against that family's notices.
"""

import json
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass
from itertools import groupby, product

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimtally.llm.license_notices import UNKNOWN, Notice, standard_notices
from claimtally.llm.samples import sample_rows
from claimtally.sources.scratch import materialize

# Cap the total notice size, because the model grows with the notices and is broadcast.
MAX_NOTICE_BYTES = 2**20

# A paragraph ends at a blank line, or at a newline that follows the end of a sentence. Other newlines are line wraps.
_PARAGRAPH_BREAK = r"\n(?:(?<=[.!?]\r?\n)\s*|\s*\n)"

# Common English words that carry no signal for licence classification.
_STOP_WORDS = (
    "a an and are as at be by for has in is it of on or the this to with".split()
)

_LETTER, _GAP = r"[\p{L}\p{N}]", r"[^\p{L}\p{N}]"

_VARIANTS_PER_NOTICE = 8
_MIN_SIMILARITY = 0.7
_EXAMPLES_PER_TASK = 20_000


def _tokenize(text: Column | str) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(f"{_LETTER}+"), 0)


def _build_trie_regex(words: Iterable[str]) -> str:
    """Build a regex that matches any of the words, nested by common prefix so that mismatches fail fast."""
    if len(words := sorted(set(words))) < 2:
        return words[0] if words else "(?!)"
    by_prefix = groupby(words, lambda word: word[:1])
    return f"(?:{'|'.join(prefix + _build_trie_regex(word[1:] for word in group) for prefix, group in by_prefix)})"


def _extract_word_runs(words: Sequence[str], text_col: str) -> Column:
    """Extract the text spans that start with one of ``words`` and contain only those words and stop words."""
    first_word, next_word = (
        f"{_build_trie_regex(allowed)}(?!{_LETTER})"
        for allowed in (words, [*words, *_STOP_WORDS])
    )
    skip_pattern = f"{_GAP}*+(?:(?!{first_word}){_LETTER}++{_GAP}*+)*+"
    return F.regexp_extract_all(
        F.lower(text_col),
        F.lit(rf"\G{skip_pattern}({first_word}(?:{_GAP}++{next_word})*+)"),
        1,
    )


def _extract_ngrams(words: Column) -> Column:
    """Return the distinct unigrams and bigrams after removing stop words."""

    def add_bigrams(tokens: Column) -> Column:
        bigrams = F.zip_with(
            tokens,
            F.slice(tokens, 2, F.size(tokens)),
            lambda left, right: F.concat(left, F.lit(" "), right),
        )
        return F.array_distinct(F.concat(tokens, F.array_compact(bigrams)))

    # Wrap the filtered words in a one-element array so that they are evaluated only once.
    return F.transform(
        F.array(F.filter(words, lambda word: ~word.isin(_STOP_WORDS))), add_bigrams
    )[0]


def _softmax(scores: Column, class_score: Column) -> Column:
    """Return the softmax probability of the class whose score is ``class_score``."""
    return 1 / F.aggregate(
        scores, F.lit(0.0), lambda acc, score: acc + F.exp(score - class_score)
    )


def _find_closest_template(templates: Column, ngrams: Column) -> Column:
    """Return the ``template`` whose n-grams are best covered by ``ngrams``, with its ``similarity`` and n-grams."""

    def score_template(template: Column) -> Column:
        overlap = F.size(F.array_intersect(template["grams"], ngrams))
        similarity = F.try_divide(overlap, F.size(template["grams"]))
        template_fields = template["text"].alias("template"), template["grams"].alias(
            "grams"
        )
        return F.struct(
            similarity.alias("similarity"), overlap.alias("shared"), *template_fields
        )

    return F.array_max(F.transform(templates, score_template))


def _explode_literal_rows(rows: list[dict], columns: str) -> Column:
    """Generate rows from a JSON literal, which avoids starting a Python worker."""
    return F.inline(F.from_json(F.lit(json.dumps(rows)), f"array<struct<{columns}>>"))


def _create_literal_df(
    spark: SparkSession, rows: list[dict], columns: str
) -> DataFrame:
    return materialize(
        spark.range(0, 1, 1, 1).select(_explode_literal_rows(rows, columns))
    )


@dataclass(frozen=True)
class LicenseModel:
    """A trained licence classifier. ``weights`` maps each ``gram`` to a ``weights`` array aligned with ``families``
    and ``intercepts``. ``templates`` maps each ``family`` to its ``templates``."""

    families: list[str]
    intercepts: list[float]
    words: list[str]
    weights: DataFrame
    templates: DataFrame


def train_license_model(
    docs: DataFrame, notices: Sequence[Notice] | None = None, sample_size: int = 2_000
) -> LicenseModel:
    """Train a licence family classifier on ``notices`` (default: the standard ones), augmented with 10% word dropout.

    Negative examples are one paragraph from each of at most ``sample_size`` documents, excluding paragraphs that
    match a template. ``docs`` may be empty.
    """
    spark, notices = docs.sparkSession, [
        *(notices or standard_notices()),
        Notice(UNKNOWN, ""),
    ]
    if sum(len(notice.text.encode()) for notice in notices) > MAX_NOTICE_BYTES:
        raise ValueError(f"the notices hold more than {MAX_NOTICE_BYTES} bytes")
    families = sorted(
        {notice.family for notice in notices},
        key=lambda family: (family != UNKNOWN, family),
    )
    notices_df = _create_literal_df(
        spark, list(map(asdict, notices)), "family: string, text: string"
    )
    notices_df = notices_df.withColumn("grams", _extract_ngrams(_tokenize("text")))
    vocabulary = notices_df.agg(
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("grams"))))
    ).first()[0]
    templates_agg = F.collect_list(F.struct("text", "grams")).alias("templates")
    templates = materialize(
        notices_df.filter(F.col("family") != UNKNOWN)
        .groupBy("family")
        .agg(templates_agg)
        .coalesce(1)
    )

    num_partitions = (
        len(notices) * _VARIANTS_PER_NOTICE + sample_size
    ) // _EXAMPLES_PER_TASK + 1
    examples = materialize(
        _augment_notices(notices_df).unionByName(
            _sample_negative_examples(docs, templates, sample_size)
        )
    ).coalesce(num_partitions)
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, "grams", "features", binary=True
    )
    examples = vectorizer.transform(examples).withColumn(
        "label", F.array_position(F.lit(families), F.col("family")) - 1
    )
    estimator = LogisticRegression(
        family="multinomial", regParam=1e-4, standardization=False, tol=1e-3
    )
    lr_model = estimator.fit(examples.filter("NOT held_out"))
    logit_scale, unknown_bias = _fit_calibration(
        lr_model.transform(examples.filter("held_out"))
    )

    ngram_weights = zip(
        vocabulary,
        (lr_model.coefficientMatrix.toArray().T * logit_scale).round(4).tolist(),
        strict=True,
    )
    weights = [{"gram": ngram, "weights": row} for ngram, row in ngram_weights]
    intercepts = (lr_model.interceptVector.toArray() * logit_scale).tolist()
    intercepts[0] += unknown_bias
    words = [ngram for ngram in vocabulary if " " not in ngram]
    return LicenseModel(
        families,
        intercepts,
        words,
        _create_literal_df(spark, weights, "gram: string, weights: array<double>"),
        templates,
    )


def _augment_notices(notices_df: DataFrame) -> DataFrame:
    """Return each original notice plus several variants with word dropout."""
    variant = F.col("variant")
    retained_tokens = F.filter(
        _tokenize("text"),
        lambda _, i: (variant == 0) | (F.xxhash64("text", variant, i) % 10 != 0),
    )
    variants_df = notices_df.withColumn(
        "variant", F.explode(F.sequence(F.lit(0), F.lit(_VARIANTS_PER_NOTICE - 1)))
    )
    return variants_df.select(
        "family",
        _extract_ngrams(retained_tokens).alias("grams"),
        (variant % 4 == 3).alias("held_out"),
    )


def _sample_negative_examples(
    docs: DataFrame, templates: DataFrame, size: int
) -> DataFrame:
    paragraphs = F.split("text", _PARAGRAPH_BREAK)
    sampled_paragraph = F.get(paragraphs, F.pmod(F.hash("doc_id"), F.size(paragraphs)))
    sample = sample_rows(
        docs.select("doc_id", sampled_paragraph.alias("text")), size
    ).select(
        F.lit(UNKNOWN).alias("family"),
        _extract_ngrams(_tokenize("text")).alias("grams"),
        (F.xxhash64("doc_id") % 4 == 0).alias("held_out"),
    )
    all_templates = templates.agg(F.flatten(F.collect_list("templates"))).scalar()
    candidates = sample.withColumn("templates", all_templates).filter(
        F.col("grams").isNotNull()
    )
    similarity = _find_closest_template(F.col("templates"), F.col("grams"))[
        "similarity"
    ]
    return candidates.filter(similarity < _MIN_SIMILARITY).drop("templates")


def _fit_calibration(predictions: DataFrame) -> tuple[float, float]:
    """Grid-search the logit scale and the ``unknown`` class bias that minimise log loss."""
    grid = [
        {"sharpness": 1.25**step, "bias": bias / 2}
        for step, bias in product(range(-3, 4), range(-4, 5))
    ]
    grid_df = predictions.select(
        "label",
        vector_to_array("rawPrediction").alias("raw"),
        _explode_literal_rows(grid, "sharpness: double, bias: double"),
    )
    scores = F.transform(
        "raw",
        lambda logit, i: logit * F.col("sharpness")
        + F.when(i == 0, F.col("bias")).otherwise(0),
    )
    loss = F.sum(
        -F.log(
            _softmax(F.col("scores"), F.col("scores")[F.col("label").cast("int")])
            + 1e-12
        )
    )
    losses = (
        grid_df.withColumn("scores", scores)
        .groupBy("sharpness", "bias")
        .agg(loss.alias("loss"))
    )
    return tuple(losses.orderBy("loss", "sharpness", "bias").first()[:2])


def classify_license_paragraphs(
    docs: DataFrame, model: LicenseModel, min_similarity: float = _MIN_SIMILARITY
) -> DataFrame:
    """Return one row per paragraph and family that outscores ``unknown``: ``doc_id``, zero-based ``paragraph``,
    ``family``, ``probability``, the closest ``template``, its ``similarity``, and whether the family is ``confirmed``.

    Related licences have similar wording, so a family is dropped if stronger matches in the paragraph already cover
    its n-grams. Probabilities are normalised across the families of each paragraph.

    Every paragraph is classified, regardless of text length. Null and empty texts produce no rows. Ties with
    ``unknown`` resolve to ``unknown``. Duplicate rows are reported once, and other columns are ignored.
    """
    paragraphs = docs.select(
        "doc_id",
        F.posexplode(F.split("text", _PARAGRAPH_BREAK)).alias("paragraph", "text"),
    )

    # Every weighted n-gram lies within a run of vocabulary words. A paragraph without such a run is unknown.
    word_runs = F.explode(_extract_word_runs(model.words, "text")).alias("run")
    runs_df = paragraphs.select(
        "doc_id", "paragraph", F.xxhash64("text").alias("wording"), "text"
    ).select("*", word_runs)
    ngrams = runs_df.select(
        "doc_id",
        "paragraph",
        "wording",
        F.explode(_extract_ngrams(_tokenize("run"))).alias("gram"),
    )

    # Sum as decimals so that the result does not depend on row order.
    logits = (
        F.sum(F.col("weights")[i].cast("decimal(8, 4)")) + bias
        for i, bias in enumerate(model.intercepts)
    )
    scored_df = (
        ngrams.join(F.broadcast(model.weights.select("gram")), "gram", "left_semi")
        .groupBy("doc_id", "paragraph", "wording")
        .agg(F.collect_set("gram").alias("grams"))
        .select("doc_id", "paragraph", "wording", F.explode("grams").alias("gram"))
        .join(F.broadcast(model.weights), "gram")
        .groupBy("doc_id", "paragraph", "wording")
        .agg(F.collect_list("gram").alias("grams"), F.array(*logits).alias("scores"))
    )
    scores, score = F.col("scores"), F.col("score")
    candidates = (
        scored_df.select("*", F.posexplode(scores).alias("label", "score"))
        .filter(score > scores[0])
        .withColumn("family", F.get(F.lit(model.families), "label"))
        .withColumns(
            {
                "probability": _softmax(scores, score),
                "likeliest": score == F.array_max(scores),
            }
        )
        .join(F.broadcast(model.templates), "family")
        .withColumn(
            "closest", _find_closest_template(F.col("templates"), F.col("grams"))
        )
    )
    return _drop_redundant_candidates(candidates, min_similarity).select(
        "doc_id",
        "paragraph",
        "family",
        "probability",
        "closest.template",
        "closest.similarity",
        "confirmed",
    )


def _drop_redundant_candidates(
    candidates: DataFrame, min_similarity: float
) -> DataFrame:
    """Drop candidates whose n-grams are all covered by higher-ranked families in the paragraph, and add ``confirmed``.

    Full template matches rank first, then the most probable family, then the rest by similarity. If any family other
    than the most probable reaches ``min_similarity`` only by counting the n-grams of higher-ranked families, it is
    confirmed only if all the distinguishing n-grams of its template match.
    """
    ngrams = F.col("grams")
    similarity = F.col("closest.similarity")
    template_ngrams = F.col("closest.grams")
    rank_order = (similarity == 1).desc(), *map(
        F.desc, ("likeliest", "closest.similarity", "closest.shared", "score")
    )
    rank_window = Window.partitionBy("doc_id", "paragraph", "wording").orderBy(
        *rank_order, "family"
    )
    covered_ngrams = F.flatten(
        F.collect_list("evidence").over(
            rank_window.rowsBetween(Window.unboundedPreceding, -1)
        )
    )
    distinguishing_ngrams = F.array_except(template_ngrams, "explained")
    match_count = F.size(F.array_intersect(distinguishing_ngrams, ngrams))
    is_independent_match = (
        F.try_divide(match_count, F.size(template_ngrams)) >= min_similarity
    )
    is_distinguishable = F.col("likeliest") | (
        (match_count > 0) & (match_count == F.size(distinguishing_ngrams))
    )
    return (
        candidates.withColumn(
            "evidence", F.array_intersect(F.flatten("templates.grams"), ngrams)
        )
        .withColumn("explained", covered_ngrams)
        .filter(F.size(F.array_except("evidence", "explained")) > 0)
        .withColumn(
            "confirmed",
            is_independent_match
            | (is_distinguishable & (similarity >= min_similarity)),
        )
    )


def scan_licenses(
    docs: DataFrame, model: LicenseModel, min_similarity: float = _MIN_SIMILARITY
) -> DataFrame:
    """Aggregate :func:`classify_license_paragraphs` to one row per ``doc_id``, including a null ``doc_id``.

    ``license`` is the family of the most probable confirmed match, with ties going to the earliest paragraph. It is
    followed by that match's ``paragraph``, ``probability``, ``template`` and ``similarity``. With no confirmed match,
    ``license`` is ``unknown`` and those columns are null.
    ``families`` lists all confirmed families, and ``unconfirmed`` lists those that were only predicted.
    """
    confirmed = F.col("confirmed")
    family = F.col("family")
    match_struct = F.struct(
        "family", "paragraph", "probability", "template", "similarity"
    )
    rank_key = F.when(
        confirmed, F.struct("probability", -F.col("paragraph"), match_struct)
    )
    matches = classify_license_paragraphs(docs, model, min_similarity).unionByName(
        docs.select("doc_id"), allowMissingColumns=True
    )
    summary_df = matches.groupBy("doc_id").agg(
        F.max_by(match_struct, rank_key).alias("surest"),
        F.sort_array(F.collect_set(F.when(confirmed, family))).alias("families"),
        F.sort_array(F.collect_set(family)).alias("predicted"),
    )
    return summary_df.select(
        "doc_id",
        F.coalesce("surest.family", F.lit(UNKNOWN)).alias("license"),
        *(
            f"surest.{name}"
            for name in ("paragraph", "probability", "template", "similarity")
        ),
        "families",
        F.array_except("predicted", "families").alias("unconfirmed"),
    )

"""Queries that run each operator with its production settings on a directory of tables.

The directory contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic), ``benchmark``
(item_id, text) and ``embeddings`` (vec_id, embedding), each as ``NAME.parquet``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimtally.llm.decontamination import find_contamination
from claimtally.llm.language import identify_languages, train_language_model
from claimtally.llm.licenses import scan_licenses, train_license_model
from claimtally.llm.mixing import MixLevel, MixRecipe, mix_sources
from claimtally.llm.quality import grade_quality, train_quality_model
from claimtally.llm.search import quantize_vector, find_top_matches
from claimtally.llm.simhash import near_duplicate_groups
from claimtally.llm.tokens import count_tokens
from claimtally.llm.toxicity import score_toxicity, train_toxicity_model
from claimtally.sources.inputs import read_table

PASSING_GRADE = 1
TOXICITY_THRESHOLD = 0.3
CONTEXT_TOKENS = 512

# Sources for each curated domain. All other sources are treated as web text.
DOMAINS = {
    "knowledge": ["src1", "src2", "src3"],
    "books": ["src4", "src5"],
    "forums": ["src6", "src7", "src8", "src9"],
}

RECIPE = MixRecipe(
    levels=[
        MixLevel("domain", {"web": 45, "knowledge": 25, "books": 20, "forums": 10}),
        MixLevel("lang", {"en": 40, "de": 20, "fr": 20, "es": 20}, default=5),
        MixLevel("source"),
    ],
    share=0.8,
    max_epochs=3,
    seed=42,
)

NEAREST_EMBEDDINGS_SQL = """
    WITH vectors AS (
        SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)::BIGINT) AS weights
        FROM embeddings
        WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
    ), scores AS (
        SELECT q.vec_id AS query_id, c.vec_id,
            coalesce(list_sum(list_transform(list_zip(q.weights, c.weights), lambda p: p[1] * p[2])), 0) AS score
        FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
        WHERE q.vec_id % 20 = 0
    )
    SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id,
        score::BIGINT AS score
    FROM scores QUALIFY rank <= 20
"""


def _in_fold(num_folds: int, fold: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold


def with_domain(docs: DataFrame) -> DataFrame:
    """Add the ``domain`` of each document's source."""
    domain_cases = (
        F.when(F.col("source").isin(sources), domain)
        for domain, sources in DOMAINS.items()
    )
    return docs.withColumn("domain", F.coalesce(*domain_cases, F.lit("web")))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark contamination flag, matching item IDs and match locations."""
    contamination_df = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    contaminated = (F.size("matches") > 0).alias("contaminated")
    return contamination_df.select(
        "doc_id", contaminated, F.col("matches.item_id").alias("item_ids"), "matches"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per document and epoch in the training mix defined by ``RECIPE``."""
    mixed_df = mix_sources(
        with_domain(read_table(spark, data_dir, "documents")), RECIPE
    )
    return mixed_df.select("doc_id", "domain", "lang", "source", "epoch", "n_tokens")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of every 20th embedding by inner product, after quantizing to steps of 1/64."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        F.col("vec_id").alias("id"), quantize_vector("embedding", 64).alias("terms")
    )
    return find_top_matches(
        vectors.filter("id % 20 = 0"), vectors, 20
    ).withColumnRenamed("id", "vec_id")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. A quarter of the labels are held out for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(4, 2)
    model = train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out), "toxic"
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "terms"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licence declared in each document, if any."""
    docs = read_table(spark, data_dir, "documents")
    return scan_licenses(docs, train_license_model(docs))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language. A fifth of the documents are held out for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(5, 0)
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        "runner_up",
        "ambiguous",
    )


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash over three-word shingles and its near-duplicate group (Hamming distance <= 3)."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=3
    )


def document_tokens(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, by default with the byte-level BPE tokenizer in ``TOKENIZER_DIR``."""
    tokenizer = tokenizer or os.path.join(
        os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )
    token_counts = count_tokens(read_table(spark, data_dir, "documents"), tokenizer)
    return token_counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade, probability of a passing grade, and ``keep`` flag."""
    docs = read_table(spark, data_dir, "documents")
    model = train_quality_model(docs, read_table(spark, data_dir, "labels"), "quality")
    return grade_quality(docs, model, PASSING_GRADE).select(
        "doc_id", "expected_grade", "tail_probability", "keep"
    )

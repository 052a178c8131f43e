"""From raw documents to a training mix, in five stages of ``claimtally.llm``.

Run with ``spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA OUTPUT``, where ``DATA`` is a
directory containing the Parquet tables ``documents``, ``labels`` and ``benchmark``.

Every stage processes the full text, accepts empty input and passes extra columns through. The first four are filters
that return the retained rows unchanged, regardless of their column names.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimtally.llm.decontamination import drop_contaminated
from claimtally.llm.language import (
    UNDETERMINED,
    identify_languages,
    train_language_model,
)
from claimtally.llm.mixing import mix_sources
from claimtally.llm.quality import grade_quality, train_quality_model
from claimtally.llm.queries import PASSING_GRADE, RECIPE, with_domain
from claimtally.llm.simhash import drop_near_duplicates
from claimtally.session import build_session
from claimtally.sources.inputs import read_table
from claimtally.sources.scratch import materialize


def _pack_row_struct(docs: DataFrame) -> DataFrame:
    """Select ``text`` and pack all columns into a ``row`` struct, so operator output cannot overwrite them."""
    return docs.select("text", F.struct("*").alias("row"))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are more likely than not to meet the quality threshold.

    The model is trained on the labeled documents in ``sf_dir``. Null and blank texts are dropped, and duplicate rows
    are kept or dropped together. If there are no labels, all other documents are kept.
    """
    model = train_quality_model(
        read_table(spark, sf_dir, "documents"),
        read_table(spark, sf_dir, "labels"),
        "quality",
    )
    return (
        grade_quality(_pack_row_struct(docs), model, PASSING_GRADE)
        .filter("keep")
        .select("row.*")
    )


def keep_clear_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language is identified unambiguously by a model trained on their ``lang`` column.

    Ambiguous texts and texts with no letters are dropped, and duplicate rows are kept or dropped together. A null
    ``lang`` only excludes a row from training. If every ``lang`` is null, no model can be trained and all documents
    are kept.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs
    predictions = identify_languages(_pack_row_struct(docs), model)
    return predictions.filter(
        (F.col("lang_pred") != UNDETERMINED) & ~F.col("ambiguous")
    ).select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping one row with the lowest ``doc_id`` in each cluster.

    Null and blank texts form a single cluster. Rows with a null ``doc_id`` are always kept.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``.

    Null and empty texts are kept, and duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document occurrence in the mix, adding or replacing ``domain``, ``n_tokens`` and ``epoch``.

    Null and blank texts are dropped. A null ``lang`` or ``source`` gets the default weight, and duplicate rows are
    sampled identically.
    """
    return mix_sources(with_domain(docs), RECIPE)


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_clear_language),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, materializing intermediate results to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for index, (_, stage) in enumerate(STAGES):
        docs = stage(spark, materialize(docs) if index else docs, sf_dir)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("data", help="the folder of input tables")
    parser.add_argument("output", help="a new folder for the mix")
    arguments = parser.parse_args()
    run(build_session(), arguments.data).write.parquet(arguments.output)

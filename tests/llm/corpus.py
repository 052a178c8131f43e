"""Helpers for building small test corpora. All text is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = {
    "aa": "th er an ing ou st wh ed".split(),
    "bb": "sch ung keit ü ge ach pf ie".split(),
    "cc": "eau é oi que ment ç ai è".split(),
    "dd": "ción ñ os ado ll rr í ue".split(),
    "ee": "ов ск ий на пр ть ще ю".split(),
}


def generate_prose(seed: int, num_words: int = 80, lang: str = "aa") -> str:
    """Generate deterministic sentences in a synthetic language."""
    rng = random.Random(f"{lang}{seed}")
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    return " ".join(
        f"{' '.join(words[start : start + 9]).capitalize()}."
        for start in range(0, num_words, 9)
    )


def make_documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a DataFrame of documents with sequential ``doc_id`` values starting at 0."""
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add placeholder columns to test for name collisions with an operator's own columns."""
    return df.withColumns(dict.fromkeys(names, F.lit("extra")))


def column(df: DataFrame, name: str) -> list:
    """Collect a column's values, ordered by ``doc_id``."""
    return [
        value
        for _, value in sorted(
            df.select("doc_id", name).collect(), key=lambda row: row[0]
        )
    ]

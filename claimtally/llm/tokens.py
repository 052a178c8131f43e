"""Compute exact token counts map-side, using a two-tier cache of pre-token lengths.

A byte-level BPE tokenizer encodes each pre-token (roughly a word with its leading space) independently, so a text's
token count is the sum of its pre-token lengths. The first tier is a broadcast lookup table of the most frequent
pre-tokens, and the second is a per-worker cache. Only pre-tokens that miss both are encoded, and none are shuffled.
"""

import json
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from claimtally.llm.workers import ship_library, with_text_columns

# The characters with Unicode's White_Space property.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

# Split only where the byte-level pre-tokenizer is guaranteed to: before whitespace, and between letters and
# punctuation. More complex sequences stay in one piece, which the tokenizer splits further itself.
_PRE_TOKEN = re.compile(
    rf" ?[^\W\d_]++(?=[ \n.,;:!?])|[{_SPACE}]*+[^{_SPACE}]++|[{_SPACE}]++"
)
_UNDELIMITED_RUN = re.compile(rf"[^{_SPACE}.,;:!?]+")

_MAX_CACHED_LENGTH = 48
_NUM_COUNT_TASKS = 4


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a tokenizer file. Serialized to the executors, so the file only needs to exist on the driver."""

    content: bytes
    is_json: bool

    @classmethod
    def read(cls, path: str) -> "Vocabulary":
        """Read a tokenizers ``.json`` file. Any other extension is treated as a SentencePiece model."""
        return cls(Path(path).read_bytes(), path.endswith(".json"))

    def encoder(self) -> Callable[[str], int]:
        """Return a function that counts tokens with the underlying library, without special tokens or truncation."""
        if not self.is_json:
            processor = SentencePieceProcessor(model_proto=self.content)
            return lambda text: len(processor.encode(text))
        tokenizer = Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda text: len(tokenizer.encode(text, add_special_tokens=False))

    @cached_property
    def sums_over_pre_tokens(self) -> bool:
        """Whether this is plain byte-level BPE, where no token spans a ``_PRE_TOKEN`` boundary."""
        config = json.loads(self.content) if self.is_json else {}
        pre_tokenizer = config.get("pre_tokenizer") or {}
        return (
            (
                pre_tokenizer.get("type"),
                pre_tokenizer.get("add_prefix_space"),
                pre_tokenizer.get("use_regex", True),
            )
            == ("ByteLevel", False, True)
            and not config.get("normalizer")
            and all(
                _UNDELIMITED_RUN.fullmatch(token["content"])
                and not (token["lstrip"] or token["rstrip"] or token["single_word"])
                for token in config.get("added_tokens", ())
            )
        )


class _TokenLengthCache(dict):
    """Precomputed lengths of frequent pre-tokens, with a fallback cache that is cleared when full."""

    def __init__(
        self,
        frequent_lengths: dict[str, int],
        encode: Callable[[str], int],
        cache_size: int,
    ):
        super().__init__(frequent_lengths)
        self._encode = encode
        self._cache = {}
        self._cache_size = cache_size

    def __missing__(self, piece: str) -> int:
        if (length := self._cache.get(piece)) is None:
            length = self._encode(piece)
            if len(self._cache) >= self._cache_size:
                self._cache.clear()
            if len(piece) <= _MAX_CACHED_LENGTH:
                self._cache[piece] = length
        return length


@dataclass(frozen=True)
class TokenCounter:
    vocabulary: Vocabulary
    frequent: dict[str, int]
    cache_size: int

    @cached_property
    def _lengths(self) -> _TokenLengthCache:
        return _TokenLengthCache(
            self.frequent, self.vocabulary.encoder(), self.cache_size
        )

    def __call__(self, text: str) -> tuple[int]:
        pieces = (
            _PRE_TOKEN.findall(text) if self.vocabulary.sums_over_pre_tokens else [text]
        )
        return (sum(map(self._lengths.__getitem__, pieces)),)


def compute_frequent_token_lengths(
    docs: DataFrame, vocabulary: Vocabulary, size: int, sample_size: int
) -> dict[str, int]:
    """Return token counts for up to ``size`` frequent pre-tokens from a sample of about ``sample_size`` documents.

    A fixed number of tasks each emit their top ``size`` pre-tokens, which bounds the data collected to the driver.
    """
    ship_library(docs.sparkSession)
    sample_df = docs.select(F.col("text").cast("binary")).sample(
        min(1.0, sample_size / max(docs.count(), 1)), seed=0
    )
    count_fn = partial(_count_pre_tokens, vocabulary=vocabulary, size=size)
    counts_df = (
        sample_df.dropna()
        .repartition(_NUM_COUNT_TASKS)
        .mapInArrow(count_fn, "piece string, length long, times long")
    )
    totals = (
        counts_df.toArrow().group_by(["piece", "length"]).aggregate([("times", "sum")])
    )
    most_frequent = totals.sort_by([("times_sum", "descending")]).slice(0, size)
    return dict(
        zip(
            most_frequent["piece"].to_pylist(),
            most_frequent["length"].to_pylist(),
            strict=True,
        )
    )


def _count_pre_tokens(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, size: int
) -> Iterator[pa.RecordBatch]:
    counts = Counter()
    for batch in batches:
        for raw in batch["text"]:
            counts.update(_PRE_TOKEN.findall(raw.as_py().decode(errors="replace")))
            if len(counts) > 4 * size:
                counts = Counter(dict(counts.most_common(size)))
    if frequent := {
        piece: n
        for piece, n in counts.most_common(size)
        if n > 1 and len(piece) <= _MAX_CACHED_LENGTH
    }:
        lengths = list(map(vocabulary.encoder(), frequent))
        yield pa.record_batch(
            {
                "piece": list(frequent),
                "length": lengths,
                "times": list(frequent.values()),
            }
        )


def count_tokens(
    docs: DataFrame,
    tokenizer: str,
    table_size: int = 2**17,
    sample_size: int = 20_000,
    cache_size: int = 2**19,
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` columns, using the tokenizer file at path ``tokenizer``.

    Texts are never truncated, and null text is treated as empty. The three size parameters affect only performance,
    never the counts. Tokenizers other than plain byte-level BPE fall back to encoding each text in one piece.
    """
    vocabulary = Vocabulary.read(tokenizer)
    frequent_lengths = {}
    if vocabulary.sums_over_pre_tokens:
        frequent_lengths = compute_frequent_token_lengths(
            docs, vocabulary, table_size, sample_size
        )
    with_bytes_df = docs.withColumn(
        "n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    )
    return with_text_columns(
        with_bytes_df,
        TokenCounter(vocabulary, frequent_lengths, cache_size),
        "n_tokens long",
    )

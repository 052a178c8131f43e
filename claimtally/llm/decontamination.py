"""Detect benchmark items in documents, allowing for word substitutions, insertions and deletions.

Items are grouped by length, and each document is scanned with a sliding window of each group's width. Windows and items
are embedded and hashed by :mod:`~claimtally.llm.edit_lsh`. Signature collisions are verified using the exact edit
distance between the full item and the text around the window. Documents are searched map-side, without a shuffle.

The embedding's distortion is quadratic in the number of edits, so long items are indexed in chunks. If an item is
within the allowed edit ratio, then so is at least one of its chunks.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import islice, pairwise, repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimtally.llm.edit_lsh import closest_passage, walks_for_recall
from claimtally.llm.workers import apply_text_udf
from claimtally.operators.skew import join_summary
from claimtally.sources.scratch import materialize

# Kana and the common Chinese characters are written without spaces, so each counts as a word.
_WORD_PATTERN = re.compile(r"[^\W_\u3040-\u9fff]+|[\u3040-\u9fff]")

_MATCHES_SCHEMA = "array<struct<item_id: long, distance: int, start: int, end: int>>"
_OOV_WORD_ID = 1
_MAX_CHUNK_WIDTH = 64
_WIDTH_GROWTH_FACTOR = 1.2
_MAX_NGRAM_LENGTH = 4
_MAX_CELLS_PER_BATCH = 2**18


def _tokenize(text: str) -> list[str]:
    # The dotted capital I is the only letter that gets longer when lowercased, which would shift all later offsets.
    return _WORD_PATTERN.findall(text.replace("İ", "i").lower())


def _hash_adjacent_pairs(values: np.ndarray) -> np.ndarray:
    """Hash each pair of adjacent values. Applied to n-gram hashes, this produces (n+1)-gram hashes."""
    return (values[..., :-1] * 0x9E3779B1 + values[..., 1:]) * 0x2545F4914F6CDD1D >> 32


def _min_shared_ngrams(n_words: int, length: int, edits: int) -> int:
    """Return a lower bound on the number of n-grams left intact, as each edit changes at most ``length`` of them."""
    return n_words - length + 1 - length * edits


def _count_distinct_words(windows: np.ndarray) -> np.ndarray:
    """Count the distinct words in each window. An edit reduces the count by at most one."""
    return 1 + np.count_nonzero(np.diff(np.sort(windows)), axis=1)


class _WidthGroup:
    """LSH index from signatures to chunk ids, for chunks at least ``width`` words long and less than 20% longer."""

    def __init__(self, chunks: dict[int, np.ndarray], edit_share: float, recall: float):
        self.width = min(map(len, chunks.values()))
        self._edits = int(edit_share * max(map(len, chunks.values())))
        self._walks = walks_for_recall(self.width, self._edits, recall)
        windows = np.array(
            [word_ids[: self.width] for word_ids in chunks.values()], np.int64
        )
        signatures = self._walks.signatures(windows).ravel()
        order = signatures.argsort()
        self._signatures = signatures[order]
        self._owners = np.array(list(chunks), np.int32)[order % len(chunks)]
        self._least_variety = _count_distinct_words(windows).min() - self._edits
        self._gram_tables, ngrams = {}, windows
        for length in range(2, _MAX_NGRAM_LENGTH + 1):
            if _min_shared_ngrams(self.width, length, self._edits) > 0:
                ngrams = _hash_adjacent_pairs(ngrams)
                table = self._gram_tables[length] = np.zeros(
                    2 ** (16 * windows.size).bit_length(), bool
                )
                table[ngrams & (len(table) - 1)] = True

    def _viable_starts(self, bigrams: np.ndarray, count: int) -> np.ndarray:
        """Return the start offsets of windows that share enough n-grams of each length with the chunks to match."""
        starts, ngrams = np.arange(count), bigrams
        for length, table in self._gram_tables.items():
            n_ngrams = self.width - length + 1
            min_shared = _min_shared_ngrams(self.width, length, self._edits)
            (hits,) = table[ngrams & (len(table) - 1)].nonzero()
            span_ends = hits[min_shared - 1 :]
            if not (span_ends - hits[: len(span_ends)] < n_ngrams).any():
                return starts[:0]
            starts = starts[
                hits.searchsorted(starts + n_ngrams) - hits.searchsorted(starts)
                >= min_shared
            ]
            ngrams = _hash_adjacent_pairs(ngrams)
        return starts

    def collisions(
        self, word_ids: np.ndarray, bigrams: np.ndarray, count: int
    ) -> Iterator[tuple[int, int]]:
        """Yield the chunk id and window start of each signature collision in the first ``count`` windows.

        Windows ruled out by their shared n-gram count or distinct word count are pruned before embedding.
        """
        candidates = self._viable_starts(bigrams, count)
        batch_size = 1 + _MAX_CELLS_PER_BATCH // (self.width + len(self._walks))
        for batch_start in range(0, len(candidates), batch_size):
            starts = candidates[batch_start : batch_start + batch_size]
            windows = word_ids[starts[:, None] + np.arange(self.width)]
            if not (
                has_enough_distinct := _count_distinct_words(windows)
                >= self._least_variety
            ).any():
                continue
            starts = starts[has_enough_distinct]
            signatures = self._walks.signatures(windows[has_enough_distinct]).ravel()
            lows = self._signatures.searchsorted(signatures)
            (hits,) = (self._signatures.take(lows, mode="clip") == signatures).nonzero()
            highs = self._signatures.searchsorted(signatures[hits], side="right")
            for start, low, high in zip(
                starts[hits % len(starts)].tolist(), lows[hits], highs, strict=True
            ):
                yield from zip(self._owners[low:high].tolist(), repeat(start))


class BenchmarkIndex:
    """Searchable index of benchmark items. Call it with a text to get the items that match."""

    def __init__(
        self, items: Iterable[tuple[int | None, str]], edit_share: float, recall: float
    ):
        self._edit_share = edit_share
        self._numbers = {}
        self._items = []
        self._pieces = []
        chunks_by_width = defaultdict(dict)
        for item_id, text in items:
            if not (
                encoded := [
                    self._numbers.setdefault(word, len(self._numbers) + 2)
                    for word in _tokenize(text)
                ]
            ):
                continue
            word_ids, offset = np.array(encoded, np.int32), 0
            for chunk in np.array_split(
                word_ids, math.ceil(len(word_ids) / _MAX_CHUNK_WIDTH)
            ):
                chunks_by_width[int(math.log(len(chunk), _WIDTH_GROWTH_FACTOR))][
                    len(self._pieces)
                ] = chunk
                self._pieces.append((len(self._items), offset))
                offset += len(chunk)
            self._items.append((item_id, word_ids))
        self._groups = [
            _WidthGroup(group, edit_share, recall) for group in chunks_by_width.values()
        ]
        self._padding = [""] * max((group.width for group in self._groups), default=0)

    def __call__(self, text: str) -> list[tuple[int | None, int, int, int]]:
        tokens = _tokenize(text)
        word_ids = np.fromiter(
            map(self._numbers.get, tokens + self._padding, repeat(_OOV_WORD_ID)),
            np.int64,
        )
        bigrams = _hash_adjacent_pairs(word_ids)
        candidates = defaultdict(set)
        for group in self._groups:
            for chunk_id, start in group.collisions(word_ids, bigrams, len(tokens)):
                item_index, offset = self._pieces[chunk_id]
                candidates[item_index].add(start - offset)

        matches = []
        for item_index, starts in candidates.items():
            item_id, item = self._items[item_index]
            max_edits = int(self._edit_share * len(item))
            if passages := list(
                _find_matching_passages(
                    item, word_ids[: len(tokens)], sorted(starts), max_edits
                )
            ):
                distance, match_start, match_end = min(passages)
                passage = list(
                    islice(_WORD_PATTERN.finditer(text), match_start, match_end)
                )
                matches.append(
                    (item_id, distance, passage[0].start(), passage[-1].end())
                )
        return matches


def _find_matching_passages(
    item: np.ndarray, word_ids: np.ndarray, starts: list[int], max_edits: int
) -> Iterator[tuple[int, int, int]]:
    """Yield the closest passage to ``item`` around each cluster of window starts, if it is within ``max_edits``.

    Most collisions are false positives, so alignment is skipped when the context lacks too many of the item's words.
    """
    boundaries = [
        i for i in range(1, len(starts)) if starts[i] - starts[i - 1] > len(item)
    ]
    for low, high in pairwise([0, *boundaries, len(starts)]):
        offset = max(starts[low] - len(item), 0)
        context = word_ids[offset : starts[high - 1] + 2 * len(item) + max_edits]
        if len(set(item.tolist()).difference(context.tolist())) <= max_edits:
            distance, start, end = closest_passage(item, context)
            if distance <= max_edits:
                yield distance, offset + start, offset + end


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    edit_share: float = 0.2,
    recall: float = 0.99,
    shard_bytes: int = 2**22,
) -> DataFrame:
    """Add ``matches`` to every row: the ``item_id`` of each benchmark item in its text, with the word-level edit
    ``distance`` and the zero-based ``start`` and ``end`` character offsets of the closest passage.

    An item matches if at most ``edit_share`` of its words need editing, ignoring case, whitespace and punctuation.
    Exact matches are always found, matches at the edit limit are found with probability ``recall``, and there are no
    false positives. Ties go to the earliest passage. Texts are searched in full, regardless of length. Null or wordless
    texts and items produce no matches, nor does an empty benchmark. Duplicate items are reported once.

    The benchmark is split into shards of at most about ``shard_bytes`` of text, which are indexed and broadcast one at
    a time. Each shard requires a separate pass over the documents.
    """
    if not (0 <= edit_share <= 1 / 3 and 0 < recall < 1):
        raise ValueError("edit_share must be from 0 to 1/3, and recall between 0 and 1")
    items = (
        benchmark.select(F.col("item_id").cast("long"), "text")
        .filter(F.col("text").isNotNull())
        .distinct()
    )
    n_shards = (
        items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // shard_bytes + 1
    shard_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards))
    indexes = (
        BenchmarkIndex(items.filter(shard_id == i).collect(), edit_share, recall)
        for i in range(n_shards)
    )
    match_exprs = (
        apply_text_udf(docs.sparkSession, index, _MATCHES_SCHEMA) for index in indexes
    )
    if n_shards == 1:
        return docs.withColumn("matches", F.sort_array(next(match_exprs)))

    keyed = docs.select(
        "doc_id", "text", F.sha1("text").alias("digest"), F.struct("*").alias("row")
    )
    shard_matches = (
        materialize(keyed.select("digest", F.explode(expr).alias("match")))
        for expr in match_exprs
    )
    matches = (
        reduce(DataFrame.union, shard_matches)
        .groupBy("digest")
        .agg(F.collect_set("match").alias("matches"))
    )
    output_row = F.col("row").withField(
        "matches", F.sort_array(F.coalesce("matches", F.array()))
    )
    return (
        join_summary(matches, keyed, ["digest"], ["doc_id"], "right")
        .select(output_row.alias("row"))
        .select("row.*")
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Return the rows with no benchmark matches, unchanged. ``options`` are passed to :func:`find_contamination`."""
    annotated = find_contamination(
        docs.select("text", F.struct("*").alias("row")), benchmark, **options
    )
    return annotated.filter(F.size("matches") == 0).select("row.*")

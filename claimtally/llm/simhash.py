"""Group near duplicates by SimHash (Charikar, 2002).

Fingerprints are computed map-side. Only distinct fingerprints are compared, using the byte-position index in
:mod:`~claimtally.llm.byte_index`. Each connected component of the resulting graph is a near-duplicate group.
"""

from functools import partial
from itertools import islice, repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from claimtally.llm.byte_index import find_fingerprint_edges
from claimtally.llm.workers import apply_text_udf
from claimtally.operators.components import connected_components
from claimtally.operators.ranking import top_per_group
from claimtally.operators.skew import join_one_to_many, join_summary
from claimtally.sources.scratch import materialize

_SEED = 42
_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    float
)
_POSTING_LIST_OFFSETS = np.arange(8, dtype=np.uint16) * 256


def fingerprint(text: str, shingle_words: int = 3) -> int:
    """Return the signed 64-bit SimHash: the bits set in the XXH64 hashes of more than half of the word shingles.

    Words are split on ASCII whitespace, and only ASCII letters are lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle, and a text with no words returns 0.
    """
    words = text.encode().lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        ),
        strict=False
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
    )
    byte_counts = np.bincount(
        (hashes.view(np.uint8).reshape(-1, 8) + _POSTING_LIST_OFFSETS).ravel(),
        minlength=8 * 256,
    )
    bit_counts = byte_counts.reshape(8, 256) @ _BITS_OF_BYTE
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) / 2), "little", signed=True
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, a hexadecimal ``fingerprint`` and ``component_id`` for each row. ``component_id`` is the
    smallest ``doc_id`` reachable through fingerprints within Hamming distance ``max_distance`` of each other.

    Texts are never truncated. Null and blank texts have fingerprint 0 and are matched like any other. Duplicate rows
    are preserved, and each ``doc_id`` is assumed to identify one text. Rows with a null ``doc_id`` are not matched and
    get a null ``component_id``. Other columns are ignored, and empty input returns an empty result.
    """
    fingerprint_col = apply_text_udf(
        docs.sparkSession, partial(fingerprint, shingle_words=shingle_words), "long"
    )
    fingerprints_df = materialize(
        docs.select(F.col("doc_id").cast("long"), fingerprint_col.alias("bits"))
    )
    nodes_df = materialize(
        fingerprints_df.dropna().groupBy("bits").agg(F.min("doc_id").alias("node"))
    )
    components_df = connected_components(
        find_fingerprint_edges(nodes_df, max_distance), "node", "other"
    )
    min_ids_df = nodes_df.join(components_df, "node", "left").select(
        "bits", F.coalesce("component", "node").alias("least")
    )
    return join_one_to_many(
        min_ids_df, fingerprints_df, ["bits"], ["doc_id"], "right"
    ).select(
        "doc_id",
        F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("least")).alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` in each :func:`near_duplicate_groups` group, with all columns.

    If several rows share that ``doc_id``, keep one whose text sorts first. All rows with a null ``doc_id`` are kept.
    Texts are joined only to the ids that have rows to drop, so they are not shuffled as long as those ids are small
    enough to broadcast.
    """
    by_doc_id = (
        near_duplicate_groups(docs, shingle_words, max_distance)
        .dropna(subset="doc_id")
        .groupBy("doc_id")
    )
    counts_df = by_doc_id.agg(
        F.count("*").alias("rows"),
        F.bool_or(F.col("doc_id") == F.col("component_id")).alias("leads"),
    )
    duplicate_ids_df = materialize(
        counts_df.filter("rows > 1 OR NOT leads").drop("rows")
    )
    packed_df = docs.select(
        "doc_id", F.hash("text").alias("wording"), F.struct("*").alias("row")
    )
    flagged_df = join_summary(
        duplicate_ids_df, packed_df, ["doc_id"], ["doc_id", "wording"], "right"
    )
    unique_df = flagged_df.filter("leads IS NULL").select("row.*")
    if duplicate_ids_df.filter("leads").isEmpty():
        return unique_df
    return unique_df.union(
        top_per_group(
            flagged_df.filter("leads"), ["doc_id"], ["row.text"], 1, "nth"
        ).select("row.*")
    )

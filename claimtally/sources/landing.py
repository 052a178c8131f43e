"""Readers for landing areas, where upstream systems deliver JSON Lines files.

Both source types return one row per non-blank line: ``feed``, ``file_path``, ``modified_at`` and ``line_text``.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimtally.functions.json_text import json_object, parse_variant_fields
from claimtally.operators.inference import merge_field_types, explode_fields
from claimtally.sources.folders import Folder
from claimtally.sources.inputs import (
    to_literal_glob,
    file_stream_reader,
    stream_parquet,
)

ARCHIVE_SCHEMA = "file_path string, feed string, modified_at timestamp, content string"

# Up to this many excluded files are inlined in a filter, which lets a file source prune them without opening them.
MAX_NAMED_FILES = 100_000

_LINE_SCHEMA = "feed string, file_path string, modified_at timestamp, line_text string"
_TEXT_READ_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": True}


def _repartition_nonblank_lines(lines: DataFrame) -> DataFrame:
    """Drop blank lines and rebalance partitions, so large files are parsed in parallel and small ones are coalesced."""
    return lines.filter(F.col("line_text").rlike(r"[^ \t]")).hint("rebalance")


def list_files_recursive(folder: Folder) -> DataFrame:
    """Recursively list the ``file_path`` of every file currently in ``folder``; empty if the folder does not exist."""
    if not folder.exists():
        return folder.spark.createDataFrame([], "file_path string")
    return folder.spark.read.load(
        folder.path, "binaryFile", recursiveFileLookup=True
    ).select("_metadata.file_path")


def with_file_metadata(df: DataFrame) -> DataFrame:
    """Add the ``file_path`` and ``modified_at`` of each row's source file."""
    return df.select(
        "*",
        F.col("_metadata.file_path").alias("file_path", metadata={}),
        F.col("_metadata.file_modification_time").alias("modified_at", metadata={}),
    )


def exclude_files(df: DataFrame, excluded: DataFrame | None) -> DataFrame:
    """Return the rows whose ``file_path`` is not in ``excluded``."""
    if excluded is None or not (count := excluded.count()):
        return df
    if count > MAX_NAMED_FILES:
        return df.join(excluded, "file_path", "left_anti")
    digests = ", ".join(
        f"'{digest}'" for (digest,) in excluded.select(F.sha1("file_path")).collect()
    )
    return df.filter(f"sha1(file_path) NOT IN ({digests})")


def stream_folder_lines(
    folder: Folder, excluded: DataFrame | None, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from the files under ``folder``, using the folder name as the feed."""
    text_df = file_stream_reader(folder.spark, files_per_batch).text(
        to_literal_glob(folder), **_TEXT_READ_OPTIONS
    )
    return _to_landing_lines(
        exclude_files(with_file_metadata(text_df), excluded), folder.name
    )


def _to_landing_lines(text_df: DataFrame, feed: str) -> DataFrame:
    line = F.regexp_replace("value", r"\r\z", "").alias("line_text")
    return _repartition_nonblank_lines(
        text_df.select(F.lit(feed).alias("feed"), "file_path", "modified_at", line)
    )


@dataclass(frozen=True)
class LandingFolder:
    """A landing area of raw files, read recursively from one subfolder per feed. Spark splits large files across tasks.

    The subfolder may be missing for a feed that has not delivered any files yet.
    """

    spark: SparkSession
    path: str
    files_per_batch: int | None = None

    def file_paths(self, feed: str) -> DataFrame:
        """List the ``file_path`` of every file currently in the feed."""
        return list_files_recursive(self._root / feed)

    def lines(self) -> DataFrame:
        """Read the lines of all files across all feeds."""
        text_by_feed = {
            feed.name: self.spark.read.text(feed.path, **_TEXT_READ_OPTIONS)
            for feed in self._root.children()
        }
        feed_dfs = (
            _to_landing_lines(with_file_metadata(text_df), feed)
            for feed, text_df in text_by_feed.items()
        )
        return reduce(
            DataFrame.union, feed_dfs, self.spark.createDataFrame([], _LINE_SCHEMA)
        )

    def stream_lines(self, feed: str, excluded: DataFrame | None = None) -> DataFrame:
        """Stream lines from one feed, skipping files whose ``file_path`` is in ``excluded``."""
        return stream_folder_lines(self._root / feed, excluded, self.files_per_batch)

    @property
    def _root(self) -> Folder:
        root = Folder(self.spark, self.path)
        if not root.exists():
            raise FileNotFoundError(f"there is no landing area at {self.path}")
        return root


@dataclass(frozen=True)
class LandingArchive:
    """A landing area archived as a Parquet table with one row per file, using ``ARCHIVE_SCHEMA``."""

    spark: SparkSession
    path: str
    files_per_batch: int | None = None

    def file_paths(self, feed: str) -> DataFrame:
        """List the ``file_path`` of every file currently in the feed."""
        return self._files().filter(F.col("feed") == feed).select("file_path")

    def lines(self) -> DataFrame:
        """Read the lines of all files across all feeds."""
        return self._split(self._files())

    def stream_lines(self, feed: str, excluded: DataFrame | None = None) -> DataFrame:
        """Stream lines from one feed, skipping files whose ``file_path`` is in ``excluded``."""
        files = stream_parquet(
            self.spark, self.path, ARCHIVE_SCHEMA, self.files_per_batch
        )
        return self._split(exclude_files(files.filter(F.col("feed") == feed), excluded))

    def _files(self) -> DataFrame:
        return self.spark.read.schema(ARCHIVE_SCHEMA).parquet(self.path)

    @staticmethod
    def _split(files: DataFrame) -> DataFrame:
        line = F.explode(
            F.split(F.replace("content", F.lit("\r\n"), F.lit("\n")), "\n")
        ).alias("line_text")
        return _repartition_nonblank_lines(
            files.select("feed", "file_path", "modified_at", line)
        )


LandingSource = LandingFolder | LandingArchive


def parse_records(lines: DataFrame) -> DataFrame:
    """Return the lines that parse as a single JSON object, with their top-level values in the ``fields`` map."""
    return lines.select("*", F.explode(json_object(F.col("line_text"))).alias("fields"))


def filter_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that do not parse as a single JSON object, such as truncated records and plain-text trailers."""
    parsed = lines.select(
        "*", F.explode_outer(json_object(F.col("line_text"))).alias("fields")
    )
    return parsed.filter("fields IS NULL").drop("fields")


def infer_schemas(lines: DataFrame) -> DataFrame:
    """Infer each feed's schema, returning the type and non-null record count of every field."""
    fields = explode_fields(
        parse_records(lines), parse_variant_fields(F.col("line_text")), keep=["feed"]
    )
    return merge_field_types(fields, ["feed"]).fillna({"inferred_type": "string"})

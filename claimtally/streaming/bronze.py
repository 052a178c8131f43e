"""Bronze layer: ingest each raw record exactly once, as strings, with lineage columns."""

from collections import Counter
from collections.abc import Collection
from functools import partial, reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimtally.functions.json_text import (
    VARIANT_MAP_TYPE,
    preserve_number_literals,
    parse_variant_fields,
    unwrap_raw_json,
)
from claimtally.operators.inference import merge_field_types, explode_fields
from claimtally.plans.definitions import DEFAULT_NAMESPACE, BronzeDefinition
from claimtally.sources.folders import COMPRESSION, Folder
from claimtally.sources.inputs import (
    to_literal_glob,
    file_stream_reader,
    stream_parquet,
)
from claimtally.sources.landing import (
    LandingSource,
    list_files_recursive,
    parse_records,
    stream_folder_lines,
    with_file_metadata,
    exclude_files,
)
from claimtally.sources.stored import ReplacedTable
from claimtally.streaming.triggers import for_each_batch, run_available_now

NEW_FIELDS_COLUMN = "_new_fields"

# Using IDs as field names would grow the schema without bound, so above this limit callers must select fields.
MAX_NEW_COLUMNS = 5_000

_SCALAR_TYPES = ("bigint", "double", "boolean")

# RFC 4180 CSV whose header must match the table's fields. The random nullValue ensures only missing values are null.
_CSV_OPTIONS = {
    "header": True,
    "enforceSchema": False,
    "multiLine": True,
    "escape": '"',
    "nullValue": uuid4().hex,
}


class BronzeTable:
    """Append-only bronze table for a single feed.

    Fields missing from the definition are stored in the ``_new_fields`` map, keyed by exact name, as variants of
    their JSON type. Schema drift therefore neither stops the stream nor changes the Parquet schema.
    :meth:`learn_new_fields` infers their types, after which :meth:`read_widened` exposes them as columns.

    If the definition excludes existing files, they are listed on the first run. Pass ``backlog`` to store that list
    in a location that outlives the table.
    """

    def __init__(
        self,
        folder: Folder,
        definition: BronzeDefinition,
        namespace: str = DEFAULT_NAMESPACE,
        backlog: Folder | None = None,
    ):
        self.definition = definition
        self.learned_fields = ReplacedTable(folder / "learned_fields")
        self._folder = folder
        self._rows = folder / "rows"
        self._schema = f"{definition.schema}, {NEW_FIELDS_COLUMN} {VARIANT_MAP_TYPE}"
        self._backlog = ReplacedTable(backlog or folder / "backlog")
        self._own_source = definition.path and Folder(
            folder.spark, definition.path.replace("{namespace}", namespace)
        )

    def ingest(
        self, landing: LandingSource | None = None, backfill_path: str | None = None
    ) -> None:
        """Append the records from unprocessed files, skipping malformed lines.

        Files are read from the definition's path if it has one, otherwise from ``landing``. ``backfill_path`` points
        to a Parquet table of records that were ingested elsewhere and already have lineage columns.
        """
        streams = [self._arriving(landing)] if self._own_source or landing else []
        if backfill_path:
            streams.append(
                stream_parquet(
                    self._folder.spark, backfill_path, self.definition.schema
                )
            )
        if not streams:
            raise ValueError(
                f"{self.definition.name} has no path of its own, so it needs a landing area or a history"
            )
        df = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), streams)
        if NEW_FIELDS_COLUMN not in df.columns:
            df = df.withColumn(NEW_FIELDS_COLUMN, F.lit(None).cast(VARIANT_MAP_TYPE))
        writer = df.writeStream.format("parquet").options(
            path=self._rows.path, compression=COMPRESSION
        )
        run_available_now(writer, self._folder / "checkpoint")

    def location(self) -> Folder:
        """Return the Parquet directory that contains exactly this table's rows."""
        return self._rows

    def read(self) -> DataFrame:
        return self._folder.spark.read.schema(self._schema).parquet(self._rows.path)

    def stream(self) -> DataFrame:
        return stream_parquet(self._folder.spark, self._rows.path, self._schema)

    def learn_new_fields(self) -> None:
        """Update ``learned_fields`` with the field types inferred from rows appended since the last call."""

        def merge_batch(field_types: DataFrame, batch_id: int) -> None:
            if self.learned_fields.exists():
                field_types = field_types.unionByName(self.learned_fields.read())
            self.learned_fields.replace(merge_field_types(field_types), batch_id)

        field_stream = explode_fields(self.stream(), F.col(NEW_FIELDS_COLUMN))
        for_each_batch(field_stream, self._folder / "learning_checkpoint", merge_batch)

    def read_widened(self, fields: Collection[str] | None = None) -> DataFrame:
        """Read the table with an extra column per inferred field, optionally limited to ``fields``.

        Missing values are null, and arrays and objects are JSON strings. Names that collide case-insensitively stay
        in the map, since such columns would be ambiguous in Spark. Raises ValueError if there are more than
        ``MAX_NEW_COLUMNS`` fields.
        """
        df = self.read()
        if not self.learned_fields.exists():
            return df
        inferred_fields = self.learned_fields.read()
        if fields is not None:
            inferred_fields = inferred_fields.filter(F.col("field_name").isin(*fields))
        types = dict(
            inferred_fields.select("field_name", "inferred_type").take(
                MAX_NEW_COLUMNS + 1
            )
        )
        if len(types) > MAX_NEW_COLUMNS:
            raise ValueError(
                f"{self.definition.name} has over {MAX_NEW_COLUMNS} new fields; name those that you need"
            )
        name_counts = Counter(name.lower() for name in (*df.columns, *types))
        new_columns = (
            new_field(name)
            .try_cast(types[name] if types[name] in _SCALAR_TYPES else "string")
            .alias(name)
            for name in sorted(types)
            if name_counts[name.lower()] == 1
        )
        return df.select("*", *new_columns)

    def _arriving(self, landing: LandingSource | None) -> DataFrame:
        definition = self.definition
        excluded_files = self._excluded_files(landing)
        if not self._own_source:
            return to_bronze(
                landing.stream_lines(definition.feed, excluded_files), definition
            )
        if definition.format == "json":
            return to_bronze(
                stream_folder_lines(self._own_source, excluded_files), definition
            )
        options = {
            "recursiveFileLookup": True,
            **(_CSV_OPTIONS if definition.format == "csv" else {}),
            **definition.options,
        }
        df = file_stream_reader(self._folder.spark).load(
            to_literal_glob(self._own_source),
            definition.format,
            definition.field_schema,
            **options,
        )
        return exclude_files(with_file_metadata(df), excluded_files).select(
            *definition.fields, *_lineage_columns()
        )

    def _excluded_files(self, landing: LandingSource | None) -> DataFrame | None:
        if self.definition.include_existing_files:
            return None
        if not self._backlog.exists():
            source = self._own_source
            self._backlog.replace(
                list_files_recursive(source)
                if source
                else landing.file_paths(self.definition.feed)
            )
        return self._backlog.read()


def new_field(name: str) -> Column:
    """Return a field that is not in the bronze definition as a variant, for a silver transform to cast."""
    return unwrap_raw_json(F.try_element_at(NEW_FIELDS_COLUMN, F.lit(name)))


def _lineage_columns() -> list[Column]:
    return [
        F.current_timestamp().alias("_ingest_ts"),
        F.col("modified_at").alias("_source_ts"),
        F.col("file_path").alias("_source_file"),
    ]


def to_bronze(lines: DataFrame, definition: BronzeDefinition) -> DataFrame:
    """Parse a batch or streaming DataFrame of landing lines into bronze rows."""
    known_fields = list(definition.fields)
    line = F.col("line_text")
    parsed = parse_records(
        lines.withColumns(
            {"delivered": line, "line_text": preserve_number_literals(line)}
        )
    )
    has_new_fields = F.exists(
        F.map_keys("fields"), lambda name: ~name.isin(known_fields)
    )
    new_fields = F.map_filter(
        parse_variant_fields(F.col("delivered")),
        lambda name, _value: ~name.isin(known_fields),
    )
    return parsed.select(
        *(F.try_element_at("fields", F.lit(name)).alias(name) for name in known_fields),
        *_lineage_columns(),
        F.when(has_new_fields, new_fields).alias(NEW_FIELDS_COLUMN),
    )


def file_counts(bronze: DataFrame) -> DataFrame:
    """Count the records and distinct claims in each ingested file."""
    return bronze.groupBy("_source_file", "_source_ts").agg(
        F.count("*").alias("record_count"),
        F.count_distinct("claim_id").alias("claim_count"),
    )


def new_field_usage(bronze: DataFrame) -> DataFrame:
    """Count the non-null values of each populated new field per file, alongside the file's total record count."""
    non_null = F.map_filter(
        NEW_FIELDS_COLUMN,
        lambda _name, value: value.isNotNull() & ~F.is_variant_null(value),
    )
    fields = bronze.select(
        "_source_file",
        F.explode(F.array_distinct(F.map_keys(non_null))).alias("field_name"),
    )
    new_fields = fields.filter(
        ~F.col("field_name").isin(bronze.drop(NEW_FIELDS_COLUMN).columns)
    )
    usage = new_fields.groupBy("_source_file", "field_name").agg(
        F.count("*").alias("value_count")
    )
    return usage.join(
        bronze.groupBy("_source_file").agg(F.count("*").alias("record_count")),
        "_source_file",
    )

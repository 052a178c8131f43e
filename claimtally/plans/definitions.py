"""Table definitions, read from one YAML file per table."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cache
from pathlib import Path
from typing import ClassVar

import yaml

from claimtally.operators.quality import RuleSet

STANDARD_TABLES_DIR = Path(__file__).with_name("tables")
OPTIONAL_TABLES_DIR = Path(__file__).with_name("optional_tables")
AMENDMENTS_DIR = Path(__file__).with_name("amendments")

DEFAULT_NAMESPACE = "recon"
FILE_FORMATS = ("json", "csv", "parquet")

LINEAGE_SCHEMA = "_ingest_ts timestamp, _source_ts timestamp, _source_file string"

_DEFAULTS_FILE = "_defaults.yml"


@dataclass(frozen=True)
class ColumnDefinition:
    type: str
    comment: str = ""
    required: bool = False


@dataclass(frozen=True, kw_only=True)
class TableDefinition:
    """Base table definition. ``control_total`` names the amount column that is summed to validate a refresh."""

    layer: ClassVar[str]

    name: str
    description: str = ""
    control_total: str | None = None


@dataclass(frozen=True, kw_only=True)
class BronzeDefinition(TableDefinition):
    """An append-only copy of one feed. ``fields`` lists the declared fields, all stored as strings.

    The feed is read as JSON Lines from the landing area unless it sets ``path``, which may contain a ``{namespace}``
    placeholder. A custom path allows any supported ``format``; ``options`` are passed to Spark's CSV or Parquet reader.
    """

    layer = "bronze"

    feed: str
    fields: Sequence[str]
    include_existing_files: bool
    infer_new_fields: bool
    path: str | None
    format: str
    options: Mapping[str, str | bool]

    def __post_init__(self):
        if self.format not in FILE_FORMATS:
            raise ValueError(f"format must be one of {', '.join(FILE_FORMATS)}")
        if self.format != "json" and not self.path:
            raise ValueError(f"a feed of {self.format} files needs a path of its own")

    @property
    def field_schema(self) -> str:
        """The DDL schema of the declared fields."""
        return ", ".join(f"`{name}` string" for name in self.fields)

    @property
    def schema(self) -> str:
        """The DDL schema of the declared fields and the lineage columns."""
        return f"{self.field_schema}, {LINEAGE_SCHEMA}"


@dataclass(frozen=True, kw_only=True)
class SilverDefinition(TableDefinition):
    """A table with one typed, validated row per key, upserted from the bronze table ``source``.

    With ``strict_types``, a value that cannot be cast to its column's type raises an error instead of becoming null.
    """

    layer = "silver"

    source: str
    keys: Sequence[str]
    sequence_by: str
    columns: Mapping[str, ColumnDefinition]
    cluster_by: Sequence[str]
    quality: RuleSet
    strict_types: bool


@dataclass(frozen=True, kw_only=True)
class GoldDefinition(TableDefinition):
    """A table computed from the upstream tables in ``reads`` and overwritten on every refresh."""

    layer = "gold"

    reads: Sequence[str]
    cluster_by: Sequence[str]


_DEFINITION_CLASS_BY_LAYER = {
    cls.layer: cls for cls in (BronzeDefinition, SilverDefinition, GoldDefinition)
}


def load_definitions(*directories: Path | str) -> dict[str, TableDefinition]:
    """Load the table definitions in ``directories``, naming each table after its file.

    A file that sets ``layer`` defines a table from scratch; any other file is merged into the same-named definition from
    an earlier directory. A ``_defaults.yml`` overrides the defaults for its own directory and all later ones.
    """
    defaults = _read_yaml(STANDARD_TABLES_DIR / _DEFAULTS_FILE)
    settings_by_table, definitions = {}, {}
    for directory in map(Path, directories):
        files = {
            path.name: path
            for path in sorted(directory.iterdir())
            if path.suffix == ".yml"
        }
        if _DEFAULTS_FILE in files:
            defaults = _merge_settings(defaults, _read_yaml(files.pop(_DEFAULTS_FILE)))
        for path in files.values():
            overrides = _read_yaml(path)
            inherited = (
                defaults.get(overrides["layer"], {})
                if "layer" in overrides
                else settings_by_table.get(path.stem, {})
            )
            settings_by_table[path.stem] = _merge_settings(inherited, overrides)
            definitions[path.stem] = _build_definition(
                path, **settings_by_table[path.stem]
            )
    return definitions


@cache
def standard_definitions(*amendments: str) -> Mapping[str, TableDefinition]:
    """Return the eight built-in table definitions, with overrides from the named ``AMENDMENTS_DIR`` subdirectories."""
    return load_definitions(
        STANDARD_TABLES_DIR, *(AMENDMENTS_DIR / name for name in amendments)
    )


def _read_yaml(path: Path) -> dict:
    return yaml.safe_load(path.read_text(encoding="utf-8")) or {}


def _merge_settings(defaults: dict, overrides: dict) -> dict:
    nested = {
        key: _merge_settings(defaults[key], value)
        for key, value in overrides.items()
        if isinstance(value, dict) and isinstance(defaults.get(key), dict)
    }
    return defaults | overrides | nested


def _build_definition(
    path: Path, /, layer: str | None = None, **settings
) -> TableDefinition:
    if layer not in _DEFINITION_CLASS_BY_LAYER:
        raise ValueError(
            f"{path}: layer must be one of {', '.join(_DEFINITION_CLASS_BY_LAYER)}"
        )
    settings |= {
        key: [settings[key]]
        for key in ("keys", "cluster_by", "reads")
        if isinstance(settings.get(key), str)
    }
    try:
        if layer == "silver":
            settings["columns"] = {
                name: ColumnDefinition(**column)
                for name, column in settings["columns"].items()
            }
            settings["quality"] = RuleSet(**settings["quality"])
        return _DEFINITION_CLASS_BY_LAYER[layer](name=path.stem, **settings)
    except (KeyError, TypeError, ValueError) as error:
        raise ValueError(f"{path} is not a valid {layer} table: {error}") from error

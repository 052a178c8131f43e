"""Metric view definitions: sources, dimensions, measures and materialized pre-aggregates."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from graphlib import CycleError, TopologicalSorter
from pathlib import Path
from typing import Self

import yaml

STANDARD_VIEWS_DIR = Path(__file__).with_name("views")
OPTIONAL_VIEWS_DIR = Path(__file__).with_name("optional_views")

MEASURE_CALL = re.compile(r"\bMEASURE\(\s*(\w+)\s*\)", re.IGNORECASE)
ROLLUPS = ("sum", "count", "min", "max")


class UnknownNameError(LookupError):
    """Raised when a referenced view, dimension or measure is not defined."""


@dataclass(frozen=True, kw_only=True)
class Field:
    """A SQL expression with display metadata. ``format`` is a number or date pattern."""

    sql: str
    display_name: str | None = None
    synonyms: Sequence[str] = ()
    format: str | None = None

    @property
    def metadata(self) -> dict:
        properties = {
            "display_name": self.display_name,
            "synonyms": list(self.synonyms),
            "format": self.format,
        }
        return {key: value for key, value in properties.items() if value}


@dataclass(frozen=True, kw_only=True)
class Measure(Field):
    """An aggregate over source rows, or a derived measure that references others as ``MEASURE(name)``.

    If ``per`` is set, the measure is the exact ratio of ``sql`` to ``per``, rounded to ``decimals`` and null where
    ``per`` is 0. ``type`` is the SQL type of the result. ``rolls_up_by`` is the aggregation used to roll values up
    to a coarser grain; distinct counts and averages cannot be rolled up.
    """

    per: str | None = None
    decimals: int = 2
    type: str | None = None
    rolls_up_by: str | None = None

    def __post_init__(self):
        if self.rolls_up_by not in (None, *ROLLUPS):
            raise ValueError(f"rolls_up_by must be one of {', '.join(ROLLUPS)}")

    @property
    def inputs(self) -> list[str]:
        """The names of the measures this measure depends on."""
        return MEASURE_CALL.findall(f"{self.sql} {self.per or ''}")


@dataclass(frozen=True, kw_only=True)
class Join:
    """A join to another table, on either the join keys in ``using`` or an arbitrary SQL ``condition``.

    For skewed joins, where one source row can match very many rows, set ``row_key`` to the joined table's key.
    A ``using`` join then distributes those rows across tasks.
    """

    source: str
    using: Sequence[str] = ()
    condition: str | None = None
    row_key: Sequence[str] = ()
    how: str = "left"

    def __post_init__(self):
        if bool(self.using) == bool(self.condition) or self.how not in (
            "left",
            "inner",
        ):
            raise ValueError(
                "a join is left or inner, and has either using or condition"
            )


@dataclass(frozen=True, kw_only=True)
class Preaggregate:
    """A materialized aggregate. ``control_total`` names the measure that is summed to validate a refresh."""

    dimensions: Sequence[str]
    measures: Sequence[str]
    control_total: str | None = None

    def __post_init__(self):
        if self.control_total not in (None, *self.measures):
            raise ValueError(
                f"the control total {self.control_total} is not among the pre-aggregate's measures"
            )


@dataclass(frozen=True, kw_only=True)
class MetricView:
    """A metric view definition. In SQL, the source table's alias is ``source`` and a joined table's is its join name."""

    name: str
    source: str
    joins: Mapping[str, Join]
    dimensions: Mapping[str, Field]
    measures: Mapping[str, Measure]
    preaggregates: Mapping[str, Preaggregate]
    description: str = ""

    def __post_init__(self):
        if conflicts := self.dimensions.keys() & self.measures.keys():
            raise ValueError(
                f"{', '.join(sorted(conflicts))} names both a dimension and a measure"
            )
        for preaggregate in self.preaggregates.values():
            self.check_names(preaggregate.dimensions, preaggregate.measures)
        for measure in self.measures.values():
            self.check_names((), measure.inputs)
        self.measure_order()

    @classmethod
    def from_settings(cls, name: str, settings: Mapping) -> Self:
        """Build a view from the contents of its definition file. A dimension's ``sql`` defaults to its name."""

        def get_section(section_name: str) -> list[tuple[str, dict]]:
            return [
                (key, entry or {})
                for key, entry in settings.get(section_name, {}).items()
            ]

        try:
            sections = {
                "joins": {key: Join(**entry) for key, entry in get_section("joins")},
                "dimensions": {
                    key: Field(**{"sql": key} | entry)
                    for key, entry in get_section("dimensions")
                },
                "measures": {
                    key: Measure(**entry) for key, entry in get_section("measures")
                },
                "preaggregates": {
                    key: Preaggregate(**entry)
                    for key, entry in get_section("preaggregates")
                },
            }
            return cls(name=name, **{**settings, **sections})
        except (TypeError, ValueError, UnknownNameError) as error:
            raise ValueError(f"{name} is not a valid metric view: {error}") from error

    def check_names(self, dimensions: Sequence[str], measures: Sequence[str]) -> None:
        """Raise :class:`UnknownNameError` if any dimension or measure is undefined. Names are case-sensitive."""
        unknown = [
            f"dimension {name}" for name in dimensions if name not in self.dimensions
        ]
        unknown += [f"measure {name}" for name in measures if name not in self.measures]
        if unknown:
            raise UnknownNameError(f"{self.name} has no {', no '.join(unknown)}")

    @property
    def tables(self) -> list[str]:
        return [self.source, *(join.source for join in self.joins.values())]

    @property
    def row_source(self) -> str:
        """A key shared by views with the same source table and joins."""
        return repr((self.source, self.joins))

    def measure_order(self) -> list[str]:
        """Return all measure names in topological order, dependencies first."""
        try:
            return list(
                TopologicalSorter(
                    {name: measure.inputs for name, measure in self.measures.items()}
                ).static_order()
            )
        except CycleError as error:
            raise ValueError(
                f"measures form a cycle: {' -> '.join(error.args[1])}"
            ) from None


def find_definition_files(*folders: Path | str) -> dict[str, Path]:
    """Map view names (file stems) to their definition files in ``folders``. Later folders take precedence."""
    return {
        path.stem: path
        for folder in folders
        for path in sorted(Path(folder).iterdir())
        if path.suffix == ".yml"
    }


def read_settings(path: Path, namespace: str) -> dict:
    """Load a definition file and substitute ``{namespace}`` in its table names."""
    settings = yaml.safe_load(path.read_text(encoding="utf-8")) or {}
    for table in (settings, *settings.get("joins", {}).values()):
        if "source" in table:
            table["source"] = table["source"].replace("{namespace}", namespace)
    return settings

"""Run metric view queries against source rows or a pre-aggregate."""

import re
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimtally.functions.money import rounded_quotient
from claimtally.metrics.definitions import (
    MEASURE_CALL,
    Measure,
    MetricView,
    Preaggregate,
)
from claimtally.operators.skew import join_one_to_many

Condition = Callable[[Column], Column]

_ROLLUP_FUNCTIONS = {
    "sum": F.sum,
    "count": lambda name: F.coalesce(F.sum(name), F.lit(0)),
    "min": F.min,
    "max": F.max,
}

_COUNT_STAR_PATTERN = re.compile(r"count\(\s*\*\s*\)")
_WILDCARD_PATTERN = re.compile(r"([(,.]|distinct)\s*\*")
_COUNT_DISTINCT_PATTERN = re.compile(
    r"count\(\s*DISTINCT\s+(?P<column>[\w.]+)\s*\)(?P<filter>\s*FILTER\s*\((?:[^()]|\([^()]*\))*\)|)",
    re.IGNORECASE,
)


@dataclass(frozen=True)
class Question:
    """A query for ``measures`` grouped by ``dimensions``, with dimension ``filters`` applied before aggregation.

    A query without dimensions returns a single grand total. ``subtotals`` adds the grouping sets of a cube or rollup
    and a ``rolled_up`` grouping ID column, with a bit set for each dimension that a row aggregates over. The last
    dimension is the least significant bit.
    """

    dimensions: Sequence[str]
    measures: Sequence[str]
    filters: Mapping[str, Condition] = field(default_factory=dict)
    subtotals: Literal["cube", "rollup"] | None = None

    def __post_init__(self):
        if not self.measures:
            raise ValueError("a question needs at least one measure")

    @property
    def dimensions_used(self) -> list[str]:
        return list(dict.fromkeys([*self.dimensions, *self.filters]))


def isin_filter(*values: str | None) -> Condition:
    """Build a filter that checks whether a column, cast to string, is in ``values``. Nulls never match."""
    return lambda column: column.cast("string").isin(*values)


def read_source_rows(
    view: MetricView, read_table: Callable[[str], DataFrame]
) -> DataFrame:
    """Read the view's source table and apply its joins, using ``read_table`` to load tables by name."""
    df = read_table(view.source).alias("source")
    for name, join in view.joins.items():
        right_df = read_table(join.source).alias(name)
        if join.using and join.row_key:
            df = join_one_to_many(df, right_df, join.using, join.row_key, join.how)
        else:
            df = df.join(right_df, list(join.using) or F.expr(join.condition), join.how)
    return df


def collect_sql_expressions(view_queries: Iterable[tuple[MetricView, Question]]) -> str:
    """Return all SQL expressions that these queries evaluate on source rows, as one lowercase string."""
    expressions = []
    for view, query in view_queries:
        measures = [
            view.measures[name]
            for name in _resolve_measure_dependencies(view, query, ())
        ]
        expressions += [view.dimensions[name].sql for name in query.dimensions_used]
        expressions += [f"{measure.sql} {measure.per or ''}" for measure in measures]
        expressions += [
            join.condition or " ".join(join.using) for join in view.joins.values()
        ]
    return " ".join(expressions).lower()


def extract_referenced_columns(sql: str) -> frozenset[str] | None:
    """Extract candidate column names from the output of :func:`collect_sql_expressions`.

    Return None if quoted identifiers or wildcards could reference other columns.
    """
    if "`" in sql or _WILDCARD_PATTERN.search(_COUNT_STAR_PATTERN.sub("", sql)):
        return None
    return frozenset(re.findall(r"\w+", sql))


def prune_source_columns(view: MetricView, df: DataFrame, sql: str) -> DataFrame:
    """Prune the output of :func:`read_source_rows` to the columns referenced in ``sql``, ready to be materialized.

    Materializing drops table aliases, so columns referenced as ``alias.column`` are nested in a struct named ``alias``.
    """
    source_columns = [name.lower() for name in df.columns]
    unqualified = sorted(
        name
        for name in extract_referenced_columns(sql)
        if source_columns.count(name) == 1
    )
    qualified = {
        alias: sorted(set(re.findall(rf"\b{alias.lower()}\s*\.\s*(\w+)", sql)))
        for alias in ("source", *view.joins)
    }
    structs = (
        F.struct(*(f"{alias}.{n}" for n in names)).alias(alias)
        for alias, names in qualified.items()
        if names
    )
    return df.select(F.lit(True).alias("_present"), *unqualified, *structs)


def query_source(view: MetricView, query: Question, df: DataFrame) -> DataFrame:
    """Run the query against the output of :func:`read_source_rows`."""
    dimensions = {
        name: F.expr(view.dimensions[name].sql) for name in query.dimensions_used
    }
    base_measures = [
        name for name, measure in view.measures.items() if not measure.inputs
    ]
    required = _resolve_measure_dependencies(view, query, base_measures)
    aggregates = {
        name: _build_measure_column(view.measures[name])
        for name in required
        if name in base_measures
    }
    matches = {
        name: _COUNT_DISTINCT_PATTERN.fullmatch(view.measures[name].sql.strip())
        for name in aggregates
    }
    distinct_counts = {
        name: match
        for name, match in matches.items()
        if match and not view.measures[name].per
    }
    return _compute_measures(
        view,
        query,
        df,
        dimensions,
        aggregates,
        distinct_counts if query.subtotals else {},
    )


def can_use_preaggregate(
    view: MetricView, query: Question, preagg: Preaggregate
) -> bool:
    """Return whether the pre-aggregate gives exactly the same query result as the source rows."""
    usable = _get_usable_measures(view, query, preagg)
    derivable = all(
        name in usable or view.measures[name].inputs
        for name in _resolve_measure_dependencies(view, query, usable)
    )
    return derivable and set(query.dimensions_used) <= set(preagg.dimensions)


def query_preaggregate(
    view: MetricView, query: Question, preagg: Preaggregate, df: DataFrame
) -> DataFrame:
    """Run the query against the pre-aggregated ``df``. ``preagg`` must satisfy :func:`can_use_preaggregate`."""
    usable = _get_usable_measures(view, query, preagg)
    required = [
        name
        for name in _resolve_measure_dependencies(view, query, usable)
        if name in usable
    ]
    # A measure without a rollup function is usable only when each group is a single row, so max returns its value.
    aggregates = {
        name: _ROLLUP_FUNCTIONS[view.measures[name].rolls_up_by or "max"](name)
        for name in required
    }
    return _compute_measures(
        view,
        query,
        df,
        {name: F.col(name) for name in query.dimensions_used},
        aggregates,
        {},
    )


def _get_usable_measures(
    view: MetricView, query: Question, preagg: Preaggregate
) -> list[str]:
    same_grain = set(query.dimensions) == set(preagg.dimensions) and not query.subtotals
    return [
        name
        for name in preagg.measures
        if same_grain or view.measures[name].rolls_up_by
    ]


def _resolve_measure_dependencies(
    view: MetricView, query: Question, available: Collection[str]
) -> list[str]:
    """Return the requested measures and their dependencies in topological order, stopping at ``available`` measures."""
    required = set(query.measures)
    order = view.measure_order()
    for name in reversed(order):
        if name in required and name not in available:
            required.update(view.measures[name].inputs)
    return [name for name in order if name in required]


def _build_measure_column(measure: Measure) -> Column:
    def parse_expression(sql: str) -> Column:
        return F.expr(MEASURE_CALL.sub(r"`\1`", sql))

    value = parse_expression(measure.sql)
    return (
        rounded_quotient(value, parse_expression(measure.per), measure.decimals)
        if measure.per
        else value
    )


def _count_distinct_by_level(
    df: DataFrame, keys: list[str], subtotals: str, count_match: re.Match
) -> DataFrame:
    """Compute the ``_distinct`` count for each cube or rollup ``_group``, a struct of ``rolled_up`` and ``keys``.

    Counting inside a cube would make a task hold each value once per grouping set, along with all other measures.
    Instead, deduplicate the values once at the finest grain and count each grouping set in separate tasks.
    """
    occurrences = F.expr(
        f"count({count_match['column']}){count_match['filter']}"
    ).alias("_rows")
    distinct_df = (
        df.groupBy(*keys, F.expr(count_match["column"]).alias("_value"))
        .agg(occurrences)
        .filter("_rows > 0")
    )

    def count_grouping_set(grouping_id: int) -> DataFrame:
        grouping_set = [
            name
            for bit, name in enumerate(reversed(keys))
            if not grouping_id >> bit & 1
        ]
        counts = distinct_df.groupBy(*grouping_set).agg(
            F.count_distinct("_value").alias("_distinct")
        )
        return counts.withColumn("rolled_up", F.lit(grouping_id))

    grouping_ids = (
        range(2 ** len(keys))
        if subtotals == "cube"
        else [2**level - 1 for level in range(len(keys) + 1)]
    )
    all_counts = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        map(count_grouping_set, grouping_ids),
    )
    return all_counts.select(F.struct("rolled_up", *keys).alias("_group"), "_distinct")


def _compute_measures(
    view: MetricView,
    query: Question,
    df: DataFrame,
    dimensions: dict[str, Column],
    aggregates: dict[str, Column],
    distinct_counts: dict[str, re.Match],
) -> DataFrame:
    def cast_measure(name: str, value: Column) -> Column:
        return (
            value.cast(view.measures[name].type) if view.measures[name].type else value
        )

    # Prefix dimension aliases so they cannot shadow source columns used by the measures.
    df = df.select(
        "*", *(value.alias(f"_by_{name}") for name, value in dimensions.items())
    )
    for name, condition in query.filters.items():
        df = df.filter(condition(F.col(f"_by_{name}")))

    dimension_names = list(dict.fromkeys(query.dimensions))
    group_by = {None: df.groupBy, "cube": df.cube, "rollup": df.rollup}[query.subtotals]
    columns = {
        name: cast_measure(name, value)
        for name, value in aggregates.items()
        if name not in distinct_counts
    }
    grouping_id_column = (
        {"rolled_up": F.grouping_id().cast("int")} if query.subtotals else {}
    )
    keys = [f"_by_{name}" for name in dimension_names]
    result = group_by(*keys).agg(
        *(value.alias(name) for name, value in (grouping_id_column | columns).items())
    )
    for name, count_match in distinct_counts.items():
        counts = _count_distinct_by_level(df, keys, query.subtotals, count_match)
        joined = result.join(
            counts, F.struct("rolled_up", *keys) == F.col("_group"), "left"
        )
        result = joined.withColumn(
            name, cast_measure(name, F.coalesce("_distinct", F.lit(0)))
        ).drop("_group", "_distinct")

    for name in _resolve_measure_dependencies(view, query, aggregates):
        if name not in aggregates:
            result = result.withColumn(
                name, cast_measure(name, _build_measure_column(view.measures[name]))
            )
    return result.select(
        *grouping_id_column,
        *(
            F.col(f"_by_{name}").alias(name, metadata=view.dimensions[name].metadata)
            for name in dimension_names
        ),
        *(
            F.col(name).alias(name, metadata=view.measures[name].metadata)
            for name in dict.fromkeys(query.measures)
        ),
    )

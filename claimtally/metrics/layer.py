"""Deploy and query a namespace's metric views and their materialized pre-aggregates."""

import json
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Sequence
from contextlib import suppress
from copy import copy
from functools import cache, partial, reduce
from hashlib import sha256
from pathlib import Path
from typing import Self

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimtally.functions.money import TOTAL_TYPE
from claimtally.metrics.definitions import (
    MetricView,
    UnknownNameError,
    find_definition_files,
    read_settings,
)
from claimtally.metrics.questions import (
    Question,
    query_preaggregate,
    query_source,
    can_use_preaggregate,
    extract_referenced_columns,
    prune_source_columns,
    read_source_rows,
    collect_sql_expressions,
)
from claimtally.metrics.sources import DerivedTables
from claimtally.plans.definitions import DEFAULT_NAMESPACE
from claimtally.plans.warehouse import Warehouse
from claimtally.session import run_concurrently
from claimtally.sources.folders import Folder
from claimtally.sources.scratch import materialize
from claimtally.sources.stored import VersionedFolder, ReplacedTable

TableReader = Callable[[str], DataFrame]


class MetricLayer:
    """Deploys and queries metric views. Deployments are stored under ``folder`` and persist across sessions.

    ``tables`` reads the namespace's tables by unqualified name, like :meth:`Warehouse.read`. It defaults to the data
    folder the views were deployed against, or to the warehouse in ``folder``. All other tables are resolved through
    the Spark catalog.
    """

    def __init__(
        self,
        folder: Folder,
        namespace: str = DEFAULT_NAMESPACE,
        tables: TableReader | None = None,
    ):
        self.namespace = namespace
        self._folder = folder / "metrics" / namespace
        self._deployments = VersionedFolder(self._folder / "views")
        self._bindings = VersionedFolder(self._folder / "data_folder")
        self._tables = tables or self._recorded_tables(folder)
        self._shared_rows: dict[str, DataFrame] = {}

    def deploy(
        self, *definition_dirs: Path | str, only: Collection[str] | None = None
    ) -> list[str]:
        """Create or replace the views in ``definition_dirs``, optionally limited to ``only``, and return their names.

        Each view is validated against its tables if they already exist. An invalid definition aborts the whole
        deployment. Other deployed views are left unchanged.
        """
        files = {
            name: path
            for name, path in find_definition_files(*definition_dirs).items()
            if only is None or name in only
        }
        new_definitions = {
            name: read_settings(path, self.namespace) for name, path in files.items()
        }
        views = [MetricView.from_settings(*entry) for entry in new_definitions.items()]
        get_empty_table = cache(self._shape)
        for view in views:
            if all(map(self._can_open, view.tables)):
                _validate_view(view, get_empty_table)
        if isinstance(self._tables, DerivedTables):
            _publish_metadata_if_changed(self._bindings, self._tables.note())
        _publish_metadata_if_changed(
            self._deployments, json.dumps(self._deployed() | new_definitions, indent=1)
        )
        return list(new_definitions)

    def views(self) -> dict[str, MetricView]:
        return {
            name: MetricView.from_settings(name, settings)
            for name, settings in self._deployed().items()
        }

    def view(self, name: str) -> MetricView:
        if settings := self._deployed().get(name):
            return MetricView.from_settings(name, settings)
        raise UnknownNameError(f"no view {name} is deployed in {self.namespace}")

    def refresh(self, name: str) -> dict[str, DataFrame]:
        """Rebuild a view's pre-aggregates from its source rows and return them by name."""
        view = self.view(name)
        tables = self._preaggregate_tables(view)
        return {
            preagg_name: tables[preagg_name].replace(
                self._from_source(view, Question(preagg.dimensions, preagg.measures))
            )
            for preagg_name, preagg in view.preaggregates.items()
        }

    def preaggregate_for(self, name: str, query: Question) -> str | None:
        """Return the name of the coarsest up-to-date pre-aggregate that can serve the query, or None."""
        view = self.view(name)
        preaggs_by_grain = sorted(
            view.preaggregates.items(), key=lambda entry: len(entry[1].dimensions)
        )
        candidates = [
            preagg_name
            for preagg_name, preagg in preaggs_by_grain
            if can_use_preaggregate(view, query, preagg)
        ]
        if not candidates or not (self._folder / "preaggregates" / name).exists():
            return None
        tables = self._preaggregate_tables(view)
        return next(
            (preagg_name for preagg_name in candidates if tables[preagg_name].exists()),
            None,
        )

    def ask(self, name: str, query: Question, fresh: bool = False) -> DataFrame:
        """Run the query on a pre-aggregate if that gives an identical result, otherwise on the source rows.

        Set ``fresh`` to bypass pre-aggregates.
        """
        view = self.view(name)
        view.check_names(query.dimensions_used, query.measures)
        if not fresh and (preagg_name := self.preaggregate_for(name, query)):
            preagg_df = self._preaggregate_tables(view)[preagg_name].read()
            return query_preaggregate(
                view, query, view.preaggregates[preagg_name], preagg_df
            )
        return self._from_source(view, query)

    def prepared_for(self, queries: Iterable[tuple[str, Question]]) -> Self:
        """Return a copy of this layer prepared to run only the given ``(view name, query)`` pairs.

        Joined or derived sources shared by several queries are pruned to the referenced columns and eagerly
        materialized once. Invalid queries are skipped here and fail when they are run.
        """
        queries_by_source = defaultdict(list)
        for name, query in queries:
            with suppress(LookupError, AnalysisException):
                view = self.view(name)
                view.check_names(query.dimensions_used, query.measures)
                is_expensive = view.joins or isinstance(self._tables, DerivedTables)
                if is_expensive and not self.preaggregate_for(name, query):
                    queries_by_source[view.row_source].append((view, query))
        prepared = copy(self)
        prepared._shared_rows = {}

        def materialize_source(view_queries: list[tuple[MetricView, Question]]) -> None:
            view = view_queries[0][0]
            sql = collect_sql_expressions(view_queries)
            if len(view_queries) > 1 and extract_referenced_columns(sql) is not None:
                with suppress(LookupError, AnalysisException):
                    prepared._shared_rows[view.row_source] = materialize(
                        prune_source_columns(view, self._rows(view, sql), sql)
                    )

        run_concurrently(
            self._folder.spark,
            [
                partial(materialize_source, group)
                for group in queries_by_source.values()
            ],
        )
        return prepared

    def grand_totals(self, names: Iterable[str]) -> DataFrame:
        """Compute grand totals from the source rows, with one output row per view and measure."""
        totals = run_concurrently(
            self._folder.spark, [partial(self._grand_totals, name) for name in names]
        )
        return reduce(DataFrame.union, totals)

    def _grand_totals(self, name: str) -> DataFrame:
        measures = list(self.view(name).measures)
        totals = self.ask(name, Question([], measures), fresh=True)
        return totals.select(
            F.lit(name).alias("metric_view"), unpivot_measures(measures)
        )

    def _deployed(self) -> dict[str, dict]:
        versions = self._deployments.editions()
        return json.loads(versions[-1].note()) if versions else {}

    def _recorded_tables(self, folder: Folder) -> TableReader | None:
        if self._bindings.exists():
            return DerivedTables.from_note(folder.spark, self._bindings.newest().note())
        warehouse = Warehouse(folder, namespace=self.namespace)
        return warehouse.read if warehouse.exists() else None

    def _from_source(self, view: MetricView, query: Question) -> DataFrame:
        if (source_df := self._shared_rows.get(view.row_source)) is None:
            source_df = self._rows(view, collect_sql_expressions([(view, query)]))
        return query_source(view, query, source_df)

    def _rows(self, view: MetricView, sql: str) -> DataFrame:
        return read_source_rows(
            view, partial(self._table, columns=extract_referenced_columns(sql))
        )

    def _preaggregate_tables(self, view: MetricView) -> dict[str, ReplacedTable]:
        """Return the view's pre-aggregate tables by name. Their paths include a fingerprint of the view definition
        and source files, so a stale pre-aggregate is never read."""
        fingerprint = sha256(
            repr((view, [self._version(name) for name in view.tables])).encode()
        ).hexdigest()[:16]
        folder = self._folder / "preaggregates" / view.name
        return {
            preagg_name: ReplacedTable(folder / f"{preagg_name}_{fingerprint}")
            for preagg_name in view.preaggregates
        }

    def _version(self, name: str) -> str | list[str]:
        if self._is_own(name) and isinstance(self._tables, DerivedTables):
            return self._tables.note()
        return sorted(self._table(name).inputFiles())

    def _is_own(self, name: str) -> bool:
        return self._tables is not None and name.rpartition(".")[0] == self.namespace

    def _can_open(self, name: str) -> bool:
        try:
            return self._is_own(name) or self._folder.spark.catalog.tableExists(name)
        except AnalysisException:
            return False

    def _table(self, name: str, columns: frozenset[str] | None = None) -> DataFrame:
        if not self._is_own(name):
            return self._folder.spark.table(name)
        read_table = (
            self._tables.needing(columns)
            if isinstance(self._tables, DerivedTables)
            else self._tables
        )
        return read_table(name.rpartition(".")[2])

    def _shape(self, name: str) -> DataFrame:
        """Return an empty DataFrame with the table's schema, since analysis does not need its query plan."""
        return self._folder.spark.read.schema(self._table(name).schema).parquet()


def _validate_view(view: MetricView, read_table: TableReader) -> None:
    try:
        query_source(
            view,
            Question(list(view.dimensions), list(view.measures)),
            read_source_rows(view, read_table),
        )
    except (AnalysisException, LookupError) as error:
        raise ValueError(f"{view.name} does not fit its tables: {error}") from error


def _publish_metadata_if_changed(store: VersionedFolder, metadata: str) -> None:
    if not store.exists() or store.newest().note() != metadata:
        store.publish_note(store.folder.name, metadata)


def unpivot_measures(measures: Sequence[str]) -> Column:
    """Unpivot measure columns into rows of ``measure_name`` and ``measure_value``."""
    pairs = (
        F.struct(
            F.lit(name).alias("measure_name"),
            F.col(name).cast(TOTAL_TYPE).alias("measure_value"),
        )
        for name in dict.fromkeys(measures)
    )
    return F.inline(F.array(*pairs))

"""Run a table of saved dashboard queries, standalone or as the final step of a metric layer update."""

import logging
from contextlib import suppress
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched
from pathlib import Path

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from claimtally.functions.money import TOTAL_TYPE
from claimtally.metrics.layer import MetricLayer, unpivot_measures
from claimtally.metrics.questions import Question, isin_filter
from claimtally.session import run_concurrently
from claimtally.sources.scratch import scratch_folder

_log = logging.getLogger(__name__)

# Number of requests fetched per batch. Requests in a batch share their source rows.
_REQUEST_BATCH_SIZE = 1_000

_ANSWER_SCHEMA = f"request_id bigint, group_label string, measure_name string, measure_value {TOTAL_TYPE}"


@dataclass(frozen=True)
class Dashboard:
    """Query results. ``answers`` has a row per request, group and measure; ``rejected`` maps request ids to errors."""

    answers: DataFrame
    rejected: dict[int, str]


def update_semantic_layer(
    layer: MetricLayer, requests: DataFrame, *folders: Path | str
) -> Dashboard:
    """Deploy the views in ``folders``, refresh their pre-aggregates and run ``requests``. Call after a data update.

    Appends a row for each stored pre-aggregate that defines a ``control_total``, with a null request id and the label
    ``preaggregate``. If any view is invalid, nothing is refreshed or queried.
    """
    view_names = layer.deploy(*folders)
    control_total_dfs = []
    refreshed = run_concurrently(
        requests.sparkSession, [partial(layer.refresh, name) for name in view_names]
    )
    for view_name, preaggregate_dfs in zip(view_names, refreshed, strict=True):
        for name, preaggregate in layer.view(view_name).preaggregates.items():
            if measure := preaggregate.control_total:
                label_cols = map(F.lit, (None, "preaggregate", measure))
                control_total_dfs.append(
                    preaggregate_dfs[name].select(
                        *label_cols, F.sum(measure).cast(TOTAL_TYPE)
                    )
                )
    dashboard = answer_requests(layer, requests)
    return Dashboard(
        reduce(DataFrame.union, control_total_dfs, dashboard.answers),
        dashboard.rejected,
    )


def answer_requests(layer: MetricLayer, requests: DataFrame) -> Dashboard:
    """Run saved requests against the deployed views. Invalid or failed requests are reported without stopping the rest.

    A request has a ``request_id``, a ``metric_view``, lists of ``dimension_names`` and ``measure_names``, and an
    optional ``filter_dimension`` that must equal ``filter_value``. Group labels are the dimension values joined by '|'.

    Requests use a matching up-to-date pre-aggregate if one exists. The rest share one join of their view's sources.
    """
    spark, rejected = requests.sparkSession, {}
    output_dir = scratch_folder(spark)

    def write_result(prepared_layer: MetricLayer, request: Row) -> None:
        try:
            _execute_request(prepared_layer, request).write.parquet(
                (output_dir / str(request.request_id)).path
            )
        except (LookupError, ValueError, PySparkException, Py4JJavaError) as error:
            rejected[request.request_id] = str(error)
            _log.warning(
                "request %s is not answered: %.500s", request.request_id, error
            )

    for batch in batched(requests.toLocalIterator(), _REQUEST_BATCH_SIZE):
        queries = []
        for request in batch:
            with suppress(ValueError):
                queries.append((request.metric_view, _parse_request(request)))
        prepared_layer = layer.prepared_for(queries)
        run_concurrently(
            spark, [partial(write_result, prepared_layer, request) for request in batch]
        )
    return Dashboard(
        spark.read.schema(_ANSWER_SCHEMA).parquet(
            output_dir.path, recursiveFileLookup=True
        ),
        rejected,
    )


def _parse_request(request: Row) -> Question:
    filters = (
        {}
        if request.filter_dimension is None
        else {request.filter_dimension: isin_filter(request.filter_value)}
    )
    return Question(request.dimension_names, request.measure_names, filters)


def _execute_request(layer: MetricLayer, request: Row) -> DataFrame:
    result_df = layer.ask(request.metric_view, _parse_request(request))
    dimension_cols = (
        F.coalesce(F.col(name).cast("string"), F.lit("(null)"))
        for name in request.dimension_names
    )
    return result_df.select(
        F.lit(request.request_id).cast("bigint").alias("request_id"),
        F.concat_ws("|", *dimension_cols).alias("group_label"),
        unpivot_measures(request.measure_names),
    )

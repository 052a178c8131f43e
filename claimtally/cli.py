"""The command line: one subcommand for each job that a scheduler or an analyst starts."""

import inspect
import logging
import pkgutil
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from claimtally.catalog import discover_queries
from claimtally.metrics.dashboard import answer_requests, update_semantic_layer
from claimtally.metrics.definitions import STANDARD_VIEWS_DIR
from claimtally.metrics.governance import MetricViewReconciler
from claimtally.metrics.layer import MetricLayer
from claimtally.metrics.questions import Question, isin_filter
from claimtally.plans.definitions import (
    DEFAULT_NAMESPACE,
    STANDARD_TABLES_DIR,
    load_definitions,
)
from claimtally.plans.publishing import build_data_dictionary
from claimtally.plans.transforms import TRANSFORMS
from claimtally.plans.warehouse import Deliveries, Warehouse
from claimtally.session import build_session
from claimtally.sources.folders import Folder
from claimtally.sources.landing import LandingArchive, LandingFolder
from claimtally.sources.stored import ReplacedTable

_PREVIEW_ROWS = 50


def _create_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    transforms = {
        **TRANSFORMS,
        **(pkgutil.resolve_name(args.transforms) if args.transforms else {}),
    }
    definitions = load_definitions(STANDARD_TABLES_DIR, *args.tables)
    return Warehouse(
        Folder(spark, args.warehouse), definitions, transforms, args.namespace
    )


def _create_metric_layer(spark: SparkSession, args: Namespace) -> MetricLayer:
    return MetricLayer(
        Folder(spark, args.warehouse),
        args.namespace,
        _create_warehouse(spark, args).read,
    )


def update(spark: SparkSession, args: Namespace) -> DataFrame:
    """Bring bronze, silver and gold up to date with a landing area, and report on the quality rules."""
    kind = LandingArchive if args.archive else LandingFolder
    landing = kind(spark, args.landing, args.files_per_batch) if args.landing else None
    warehouse = _create_warehouse(spark, args)
    run = warehouse.full_refresh if args.full else warehouse.update
    run(Deliveries(landing, dict(args.history)), args.as_of)
    return warehouse.rule_counts()


def totals(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read every table in full and report its rows, claims and money."""
    return _create_warehouse(spark, args).control_totals()


def publish(spark: SparkSession, args: Namespace) -> DataFrame:
    """Enter every table in Spark's catalog as NAMESPACE.TABLE, and report their data dictionary."""
    warehouse = _create_warehouse(spark, args)
    warehouse.publish()
    return build_data_dictionary(
        spark, [f"{args.namespace}.{name}" for name in warehouse.definitions]
    )


def sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a SQL query over the warehouse's tables."""
    _create_warehouse(spark, args).register_views()
    return spark.sql(args.statement)


def superseded(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the folders of replaced table contents, which may be removed once no job reads them any more."""
    return spark.createDataFrame(
        [(folder.path,) for folder in _create_warehouse(spark, args).superseded()],
        "path string",
    )


def deploy(spark: SparkSession, args: Namespace) -> DataFrame:
    """Create or replace the metric views, refresh their pre-aggregates, and report their grand totals."""
    layer = _create_metric_layer(spark, args)
    names = layer.deploy(STANDARD_VIEWS_DIR, *args.views)
    for name in names:
        layer.refresh(name)
    return layer.grand_totals(names)


def ask(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ask a metric view for some of its measures by some of its dimensions."""
    layer = _create_metric_layer(spark, args)
    filters = {
        name: isin_filter(*(value for key, value in args.where if key == name))
        for name, _value in args.where
    }
    measures = args.measures or list(layer.view(args.view).measures)
    return layer.ask(
        args.view, Question(args.by, measures, filters, args.subtotals), args.fresh
    )


def dashboard(spark: SparkSession, args: Namespace) -> DataFrame:
    """Answer a table of saved questions from the deployed views, and store the answers."""
    answers = answer_requests(
        _create_metric_layer(spark, args), spark.read.parquet(args.requests)
    ).answers
    return ReplacedTable(Folder(spark, args.warehouse) / "dashboard").replace(answers)


def refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """After an update: deploy the metric views, refresh their pre-aggregates, then answer and store the dashboard."""
    layer = _create_metric_layer(spark, args)
    requests = spark.read.parquet(args.requests)
    answers = update_semantic_layer(
        layer, requests, STANDARD_VIEWS_DIR, *args.views
    ).answers
    return ReplacedTable(Folder(spark, args.warehouse) / "dashboard").replace(answers)


def govern(spark: SparkSession, args: Namespace) -> DataFrame:
    """Redeploy the views whose semantic tags the audit log shows as newly assigned."""
    governor = MetricViewReconciler(
        Folder(spark, args.warehouse) / "governance",
        _create_metric_layer(spark, args),
        args.since,
    )
    audit_log = spark.read.parquet(args.audit_log)
    tag_map = spark.read.parquet(args.tag_map)
    return governor.redeploy(audit_log, tag_map, STANDARD_VIEWS_DIR, *args.views)


def query(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Run a ready-made report, stream or model over a folder of input tables."""
    function = discover_queries()[args.name]
    options = {
        name: getattr(args, name)
        for name in _QUERY_OPTIONS
        if getattr(args, name, None) is not None
    }
    if "deliver" not in inspect.signature(function).parameters:
        return function(spark, args.data, **options)

    # This job records its progress, which it may do only once its result is out.
    function(spark, args.data, deliver=partial(_put_out, output=args.output), **options)
    return None


def _put_out(result: DataFrame, output: str | None) -> None:
    if output:
        result.write.parquet(output)
    else:
        result.show(_PREVIEW_ROWS, truncate=False)


def _assignment(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not equals:
        raise ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _instant(text: str) -> datetime:
    instant = datetime.fromisoformat(text)
    return instant if instant.tzinfo else instant.replace(tzinfo=UTC)


# The optional parameters that ready-made queries take, with how each is read and what it means.
_QUERY_OPTIONS = {
    "target": (
        str,
        "folder in which tables, checkpoints and models are kept between runs",
    ),
    "as_of": (date.fromisoformat, "day on which ages are measured"),
    "cut_off": (_instant, "use only the records ingested before this time (UTC)"),
    "earlier_close": (date.fromisoformat, "day of the close to compare with"),
    "first_month": (date.fromisoformat, "a day in the first month to cover"),
    "months": (int, "number of months to cover"),
    "history_start": (date.fromisoformat, "first day of the cash to learn from"),
    "first_week": (date.fromisoformat, "day on which the first forecast week begins"),
    "weeks": (int, "number of weeks to forecast"),
    "scored_from": (
        date.fromisoformat,
        "claims for care before this day train the model; the others are scored",
    ),
    "hash_bits": (
        int,
        "the model has 2 to this power weights; allow a few per provider",
    ),
    "seed": (int, "seed of the draw"),
    "gap_days": (int, "most days between two services of one spell of care"),
    "namespace": (str, "namespace of the tables and metric views"),
}


def _get_help_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("%", "%%")


def _build_parser() -> ArgumentParser:
    result = ArgumentParser(add_help=False)
    result.add_argument(
        "--output",
        help="write the whole result to this new Parquet folder instead of previewing it",
    )

    stored = ArgumentParser(add_help=False, parents=[result])
    stored.add_argument("warehouse", help="folder that holds the tables")
    stored.add_argument(
        "--tables",
        action="append",
        default=[],
        metavar="FOLDER",
        help="more or amended tables",
    )
    stored.add_argument(
        "--transforms",
        metavar="MODULE:NAME",
        help="a mapping of their transforms by table name",
    )
    stored.add_argument(
        "--namespace",
        default=DEFAULT_NAMESPACE,
        help="namespace of the tables and metric views",
    )

    deploying = ArgumentParser(add_help=False, parents=[stored])
    deploying.add_argument(
        "--views",
        action="append",
        default=[],
        metavar="FOLDER",
        help="more view definitions",
    )

    parser = ArgumentParser(
        prog="claimtally",
        description="Reconcile medical claims with payer remittances.",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run: Callable, *parents: ArgumentParser) -> ArgumentParser:
        added = commands.add_parser(
            run.__name__, parents=parents, help=_get_help_summary(run)
        )
        added.set_defaults(run=run)
        return added

    add = command(update, stored).add_argument
    add(
        "landing",
        nargs="?",
        help="folder with a subfolder of JSON-lines files per feed that has no path of its own",
    )
    add(
        "--archive",
        action="store_true",
        help="the landing area is a Parquet table with one row per file",
    )
    add(
        "--history",
        action="append",
        default=[],
        type=_assignment,
        metavar="TABLE=PATH",
        help="earlier bronze records",
    )
    add(
        "--files-per-batch",
        type=int,
        help="take in at most this many files per micro-batch",
    )
    add(
        "--as-of",
        type=date.fromisoformat,
        help="day on which ages are measured; today by default",
    )
    add("--full", action="store_true", help="rebuild every table from all deliveries")

    command(totals, stored)
    command(publish, stored)
    command(sql, stored).add_argument("statement")
    command(superseded, stored)
    command(deploy, deploying)

    add = command(ask, stored).add_argument
    add("view")
    add(
        "--by",
        nargs="+",
        default=[],
        metavar="DIMENSION",
        help="none gives the grand total",
    )
    add("--measures", nargs="+", metavar="MEASURE", help="all by default")
    add(
        "--where",
        action="append",
        default=[],
        type=_assignment,
        metavar="DIMENSION=VALUE",
    )
    add("--subtotals", choices=["cube", "rollup"])
    add(
        "--fresh",
        action="store_true",
        help="read the source rows even where a pre-aggregate could answer",
    )

    command(dashboard, stored).add_argument(
        "requests", help="Parquet table of saved questions"
    )
    command(refresh, deploying).add_argument(
        "requests", help="Parquet table of saved questions"
    )

    add = command(govern, deploying).add_argument
    add("audit_log", help="Parquet table of audit events")
    add("tag_map", help="Parquet table of the views that each tag certifies")
    add(
        "--since",
        type=_instant,
        required=True,
        help="where the first poll starts (UTC)",
    )

    names = command(query).add_subparsers(dest="name", required=True, metavar="NAME")
    for name, function in discover_queries().items():
        add = names.add_parser(
            name, parents=[result], help=_get_help_summary(function)
        ).add_argument
        add("data", help="folder that holds the input tables")
        for option, (reader, meaning) in _QUERY_OPTIONS.items():
            if option in inspect.signature(function).parameters:
                add(f"--{option.replace('_', '-')}", type=reader, help=meaning)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one subcommand, in ``spark`` if it is given."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    if (result := args.run(spark or build_session(), args)) is not None:
        _put_out(result, args.output)

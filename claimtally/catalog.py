"""Registry of built-in queries. Each takes a SparkSession and a folder of input tables, and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from claimtally.metrics import queries as metrics
from claimtally.models import queries as models
from claimtally.plans import queries as plans
from claimtally.reports import queries as reports
from claimtally.streaming import queries as streaming


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    return {
        name: function
        for module in (plans, streaming, metrics, reports, models)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }

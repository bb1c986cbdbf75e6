"""Registry of named queries: the public functions of each package's ``queries`` module."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hourwise.models import queries as models
from hourwise.operators import queries as steps
from hourwise.plans import queries as jobs
from hourwise.reports import queries as reports
from hourwise.streaming import queries as streams

Query = Callable[[SparkSession, str], DataFrame]


def get_query_registry() -> dict[str, Query]:
    """Return all queries keyed by name. Each takes a session and the input table directory."""
    return {
        name: func
        for module in (jobs, streams, reports, models, steps)
        for name, func in inspect.getmembers(module, inspect.isfunction)
        if func.__module__ == module.__name__ and not name.startswith("_")
    }

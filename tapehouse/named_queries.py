"""Discovery of named queries, the public functions in each package's ``queries`` module."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tapehouse.analytics import queries as analytics
from tapehouse.ingest import queries as ingest
from tapehouse.learning import queries as learning
from tapehouse.models import queries as models
from tapehouse.plans import queries as plans
from tapehouse.quality import queries as quality
from tapehouse.streaming import queries as streaming


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all queries by name. Each takes a SparkSession and the input data directory."""
    return {
        name: function
        for module in (ingest, models, quality, plans, streaming, analytics, learning)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }

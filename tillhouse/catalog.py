"""Registry of built-in queries by name. Each takes a session and an extract folder and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import queries as analytics
from tillhouse.cleaning import queries as cleaning
from tillhouse.models import queries as models
from tillhouse.plans import queries as plans
from tillhouse.quality import queries as quality
from tillhouse.sources import queries as sources
from tillhouse.streaming import queries as streaming
from tillhouse.warehouse import queries as warehouse

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        plans,
        sources,
        cleaning,
        quality,
        warehouse,
        analytics,
        streaming,
        models,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}

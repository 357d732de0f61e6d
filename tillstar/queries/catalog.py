"""Registry of the predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillstar.queries import (
    cleaning,
    dashboard,
    insights,
    intake,
    loading,
    modelling,
    quality,
    reporting,
    serving,
    statistics,
    streams,
    studies,
)

Query = Callable[[SparkSession, str], DataFrame]

_PREPARATION_MODULES = (intake, cleaning, quality, loading, streams, serving)
_ANALYSIS_MODULES = (reporting, dashboard, statistics, insights, studies, modelling)

# Every public function defined in these modules is registered as a query.
QUERIES: dict[str, Query] = {
    name: member
    for module in (*_PREPARATION_MODULES, *_ANALYSIS_MODULES)
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}

"""Registry of all plans, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from aislecast.plans import (
    accuracy,
    estimates,
    features,
    feed,
    journeys,
    live,
    logs,
    scoring,
    snapshots,
    training,
)

_MODULES = (
    feed,
    journeys,
    logs,
    snapshots,
    features,
    training,
    scoring,
    accuracy,
    estimates,
    live,
)

PLANS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
    and not name.startswith("_")
    and "data_dir" in inspect.signature(function).parameters
}

"""Registry of all predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from strandfront.queries import (
    counting,
    designs,
    fronts,
    populations,
    sequences,
    sorts,
    studies,
    traffic,
    trials,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (
        sequences,
        counting,
        traffic,
        sorts,
        studies,
        fronts,
        designs,
        trials,
        populations,
    )
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}

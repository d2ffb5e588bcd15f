"""Registry of all named queries, used by the CLI and the tests."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from nightledger.queries import (
    days,
    evaluation,
    ingest,
    learning,
    profiles,
    serving,
    signals,
    streams,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        ingest,
        signals,
        days,
        profiles,
        learning,
        evaluation,
        serving,
        streams,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

"""Catalog of built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallygrad.queries import bayes, factorization, logistic, matrix, text


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by names like `bayes.top_words`."""
    return {
        f"{module.__name__.rpartition('.')[2]}.{name}": function
        for module in (text, bayes, logistic, matrix, factorization)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }

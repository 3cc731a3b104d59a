"""Helpers that prevent repeated evaluation of expensive expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, transform


def evaluate_once(expr: Column) -> Column:
    """Wrap a ``withColumn`` expression so that it is evaluated once per row.

    Predicate pushdown inlines a column's expression into every filter that references it, so the same
    string gets parsed repeatedly. Spark cannot inline the output of a generator such as ``explode``.
    """
    return explode(array(expr))


def let(expr: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(expr)``, evaluating ``expr`` once no matter how often ``body`` references it."""
    return transform(array(expr), body)[0]

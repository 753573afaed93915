"""Helpers that avoid rebuilding or re-evaluating expensive column expressions."""

from collections.abc import Callable
from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, binding ``value`` to a lambda variable so it is evaluated once."""
    return transform(array(value), lambda bound: body(bound))[0]


def with_column_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like ``withColumn``, but prevent downstream filters from re-evaluating it.

    Predicate pushdown inlines a projected expression into the filter, which would parse a response
    once per condition. A filter on a generator's output can't be pushed below the generator.
    """
    return df.withColumn(name, explode(array(value)))


@lru_cache(maxsize=16)
def built_once(
    context: SparkContext, build: Callable[[Column], Column], column: str
) -> Column:
    """Return ``build(col(column))``, cached per ``context``.

    Building a decoder takes hundreds of JVM calls, which is significant overhead for a small batch.
    """
    return build(col(column))

"""Helpers that prevent repeated evaluation of expensive expressions."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, get, inline_outer, struct, transform


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it repeatedly."""
    return get(transform(array(value), func), 0)


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add new columns like ``withColumns``, but prevent downstream filters from recomputing them.

    Predicate pushdown inlines a projection's expressions into the filter, which re-parses every
    document for each condition. Spark does not push these predicates through a generator.
    """
    struct_col = struct(*(value.alias(name) for name, value in columns.items()))
    return df.select("*", inline_outer(array(struct_col)))

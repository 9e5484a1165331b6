"""Helpers for building array expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array, expr, get, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once no matter how often `body` references it."""
    return get(transform(array(value), body), 0)


def array_sum(values: Column, data_type: str = "double") -> Column:
    """Sum a numeric array, returning 0 if it is empty."""
    return aggregate(values, expr(f"cast(0 as {data_type})"), lambda acc, x: acc + x)

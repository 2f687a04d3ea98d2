"""Helpers for writing column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, call_function, coalesce, col, lit, transform

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def bind_once(value: ColumnOrName, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating an expensive ``value`` once even if ``func`` reuses it."""
    return transform(array(value), func)[0]


def is_true(condition: Column) -> Column:
    """Return the condition, treating null as false."""
    return coalesce(condition, lit(False))


def int_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, avoiding the floating-point conversion of ``/``."""
    return call_function("div", dividend, lit(divisor))

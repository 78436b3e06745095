"""Helpers for building column expressions and lists."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column, passing existing Columns through."""
    return F.col(column) if isinstance(column, str) else column


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Convert ``{name: expression}`` to aliased columns for ``select`` or ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def sum_columns(*names: str) -> list[Column]:
    """Sum each column, keeping its original name."""
    return [F.sum(name).alias(name) for name in names]


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for a group with no non-null values."""
    return F.coalesce(F.sum(column), F.lit(0))


def percentage(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``100 * numerator / denominator`` unrounded, or null if the denominator is zero."""
    return F.try_divide(as_column(numerator) * 100.0, denominator)


def rounded_percentage(fraction: Column, decimals: int) -> Column:
    """Round a fraction half up before scaling it to a percentage, as published in the reports."""
    return F.round(fraction, decimals) * 100

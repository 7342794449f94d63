"""Exact integer arithmetic and conditional sums."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, lit, pmod, when

ColumnOrNumber = Column | str | int | float


def as_column(value: ColumnOrNumber) -> Column:
    """Convert a value to a Column, treating strings as column names and numbers as literals."""
    if isinstance(value, Column):
        return value
    return col(value) if isinstance(value, str) else lit(value)


def trunc_div(dividend: ColumnOrNumber, divisor: ColumnOrNumber) -> Column:
    """Divide and truncate toward zero. Unlike `/`, this stays exact above 2^53."""
    return call_function("div", as_column(dividend), as_column(divisor))


def floor_div(dividend: ColumnOrNumber, divisor: int) -> Column:
    """Divide and round toward negative infinity, so that the resulting buckets all have the same width."""
    dividend = as_column(dividend)
    return trunc_div(dividend - pmod(dividend, lit(divisor)), divisor)


def to_indicator(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def total(amount: ColumnOrNumber, where: Column | None = None) -> Column:
    """Sum `amount` over the rows matching `where`, returning 0 instead of null if there are none."""
    amount = as_column(amount)
    return coalesce(F.sum(amount if where is None else when(where, amount)), lit(0))

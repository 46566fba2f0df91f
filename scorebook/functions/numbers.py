"""Strict parsing of numbers and flags, and arithmetic that avoids floating-point drift.

Numeric fields arrive as strings, with `-`, `NaN` or `n/a` for missing values. Spark's casts accept
more than plain decimals (`NaN`, `1e3`, `7d`), so each cast is guarded by a regex.

Typed tables store doubles. Sums and differences are computed as decimals, so equal totals compare
equal and results do not depend on the order in which partitions are aggregated. Anything that does
not fit the decimal type (over 18 integer digits, or digits past the tenth decimal place) is added
as a double residual: it may be rounded, but it is never dropped.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from scorebook.functions.columns import ColumnOrName, as_column

_NUMBER_PATTERN = r"\A *[+-]?(?:\d+(?:\.\d*)?|\.\d+) *\z"
_INTEGER_PATTERN = r"\A *[+-]?\d{1,9} *\z"
_DECIMAL_TYPE = "decimal(28,10)"
_DECIMAL_SUM_TYPE = "decimal(37,10)"


def number(text: ColumnOrName) -> Column:
    """Parse a plain decimal such as `-3`, `7.` or `.750` as a double; null for other input."""
    text = as_column(text)
    return F.when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def parse_numbers(texts: ColumnOrName) -> Column:
    """Parse each array element as `number` does. A single array cast runs as compiled code."""
    validated = F.transform(
        texts, lambda text: F.when(text.rlike(_NUMBER_PATTERN), text)
    )
    return validated.try_cast("array<double>")


def whole_number(text: ColumnOrName) -> Column:
    """Parse up to nine digits with an optional sign as an int; null for other input."""
    text = as_column(text)
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def flag(text: ColumnOrName) -> Column:
    """Parse `1` as true and `0` as false; null for other input."""
    text = as_column(text)
    return F.when(text == "1", True).when(text == "0", False)


def or_zero(value: ColumnOrName) -> Column:
    """Replace null with zero."""
    return F.coalesce(value, F.lit(0))


def _split_decimal_residual(value: ColumnOrName) -> tuple[Column, Column]:
    """Split a double into its decimal value and a residual, which is almost always zero."""
    value = as_column(value)
    decimal = or_zero(value.try_cast(_DECIMAL_TYPE))
    return decimal, value - decimal.cast("double")


def exact_plus(first: ColumnOrName, second: ColumnOrName) -> Column:
    """Add two values using decimal arithmetic; null if either is null."""
    (first, first_residual), (second, second_residual) = _split_decimal_residual(
        first
    ), _split_decimal_residual(second)
    return (first + second).cast("double") + (first_residual + second_residual)


def exact_minus(first: ColumnOrName, second: ColumnOrName) -> Column:
    """Subtract `second` from `first` using decimal arithmetic; null if either is null."""
    return exact_plus(first, -as_column(second))


def exact_times(first: ColumnOrName, second: ColumnOrName) -> Column:
    """Multiply two values, rounding to ten decimal places to remove floating-point error."""
    return F.round(as_column(first) * as_column(second), 10)


def exact_sum(value: ColumnOrName, over: WindowSpec | None = None) -> Column:
    """Sum the non-null values in a group, or in the window `over`; null if there are none."""
    sums = (F.sum(part) for part in _split_decimal_residual(value))
    decimal, residual = (
        sums if over is None else (part_sum.over(over) for part_sum in sums)
    )
    return decimal.cast("double") + residual


def exact_list_sum(values: ColumnOrName) -> Column:
    """Sum an array's non-null values; zero for a null or empty array."""

    def to_acc(decimal: Column, residual: Column) -> Column:
        return F.struct(
            decimal.cast(_DECIMAL_SUM_TYPE).alias("decimal"), residual.alias("rest")
        )

    def add(acc: Column, value: Column) -> Column:
        decimal, residual = _split_decimal_residual(value)
        return to_acc(acc.decimal + decimal, acc.rest + residual)

    def finish(acc: Column) -> Column:
        return acc.decimal.cast("double") + acc.rest

    return or_zero(
        F.aggregate(F.array_compact(values), to_acc(F.lit(0), F.lit(0.0)), add, finish)
    )


def total(value: ColumnOrName) -> Column:
    """Return a group's exact sum, or zero if it has no non-null values."""
    return or_zero(exact_sum(value))


def mean(value: ColumnOrName) -> Column:
    """Average a group's non-null values using `exact_sum`; null if there are none."""
    return F.try_divide(exact_sum(value), F.count(value))

"""Numeric expressions with explicit handling of nulls, NaN, zeros and rounding ties."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite(value: Column) -> Column:
    """Replace NaN and infinities with null. Relies on Spark ordering NaN above infinity."""
    return F.when(F.abs(value) < float("inf"), value)


def finite_or_zero(value: Column) -> Column:
    """Replace null, NaN and infinities with 0."""
    return F.coalesce(finite(value), F.lit(0.0))


def zero_to_null(value: Column) -> Column:
    """Replace 0 with null, for sources that use 0 to mean not reported."""
    return F.when(value != 0, value)


def positive_or_null(value: Column) -> Column:
    """Return the value if it is positive, otherwise null."""
    return F.when(value > 0, value)


def clip_lower(value: Column, bound: int = 0) -> Column:
    """Clip the value to a minimum of ``bound``. Unlike ``greatest``, this preserves nulls."""
    return F.when(value < bound, bound).otherwise(value)


def strict_least(*values: Column) -> Column:
    """Return the smallest value, or null if any input is null. Spark's ``least`` skips nulls."""
    return F.when(_all_not_null(values), F.least(*values))


def strict_greatest(*values: Column) -> Column:
    """Return the largest value, or null if any input is null."""
    return F.when(_all_not_null(values), F.greatest(*values))


def round_half_even(value: Column) -> Column:
    """Round to the nearest 64-bit integer, with ties to even."""
    return F.rint(value).cast("long")


def nth_root(value: Column, degree: int) -> Column:
    """Return the nth root of a value; null rather than NaN if the value is negative."""
    return F.when(value >= 0, F.pow(value, 1.0 / degree))


def _all_not_null(values: tuple[Column, ...]) -> Column:
    return reduce(operator.and_, (value.isNotNull() for value in values))

"""Column expressions for numeric arrays."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def literal_array(values: Iterable[object], element_type: str) -> Column:
    """Build an array literal of numbers or dates. Unlike ``lit``, this avoids a JVM call per element."""
    return F.array_remove(F.split(F.lit(",".join(map(str, values))), ","), "").cast(
        f"array<{element_type}>"
    )


def array_sum(values: Column, data_type: str = "double") -> Column:
    """Sum an array that contains no nulls. Returns 0 for an empty array."""
    return F.aggregate(values, F.lit(0).cast(data_type), lambda acc, x: acc + x)


def array_diff(values: Column) -> Column:
    """Return each element minus the previous one; null for the first element."""
    return F.transform(values, lambda x, i: x - F.get(values, i - 1))


def sorted_median(values: Column) -> Column:
    """Return the median of a sorted array, averaging the middle two for an even size; null if empty."""
    size = F.size(values)
    return (
        F.get(values, F.shiftright(size - 1, 1)) + F.get(values, F.shiftright(size, 1))
    ) / 2


def squared_distance(left: Column, right: Column) -> Column:
    """Return the squared Euclidean distance between two arrays of equal length."""
    return array_sum(F.zip_with(left, right, lambda a, b: (a - b) * (a - b)))

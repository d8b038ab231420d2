"""Approximate statistics used to balance work across tasks. They never affect query results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epipanel.functions.arrays import literal_array
from epipanel.session import get_shuffle_partitions

# Frequency sketch counters per requested value, and the maximum that Spark allows.
COUNTERS_PER_VALUE = 32
MAX_COUNTERS = 1_000_000

# A single task merges all partial sketches, which grow with the number of shuffle partitions.
# Above this partition count, the input is sampled to bound their total size.
MAX_UNSAMPLED_WIDTH = 64
SAMPLED_ROWS_PER_PARTITION = 400


def approx_frequent_values(
    df: DataFrame, exprs: list[Column], k: int
) -> tuple[float, list[dict[int, float]]]:
    """Estimate the total row count and, for each expression, the ``k`` most frequent values and their counts."""
    sample_df, fraction = _sample_rows(df, k)
    num_counters = min(k * COUNTERS_PER_VALUE, MAX_COUNTERS)
    sketches = [
        F.call_function("approx_top_k", expr, F.lit(k), F.lit(num_counters))
        for expr in exprs
    ]
    sample_size, *top_values = sample_df.agg(F.count("*"), *sketches).first()
    return sample_size / fraction, [
        {value: count / fraction for value, count in entries} for entries in top_values
    ]


def approx_quantiles(df: DataFrame, value: Column, num_ranges: int) -> list[float]:
    """Return sorted, distinct quantiles that split a numeric expression into ranges of roughly equal row count."""
    probabilities = literal_array(
        (i / num_ranges for i in range(1, num_ranges)), "double"
    )
    sample_df, _ = _sample_rows(df)
    (quantiles,) = sample_df.agg(
        F.percentile_approx(value, probabilities, 4 * num_ranges)
    ).first()
    return sorted(set(quantiles or []))


def _sample_rows(df: DataFrame, num_partitions: int = 1) -> tuple[DataFrame, float]:
    num_partitions = max(num_partitions, get_shuffle_partitions(df.sparkSession))
    if num_partitions <= MAX_UNSAMPLED_WIDTH:
        return df, 1.0
    fraction = min(
        num_partitions * SAMPLED_ROWS_PER_PARTITION / max(df.count(), 1), 1.0
    )
    return df.sample(fraction, seed=0), fraction

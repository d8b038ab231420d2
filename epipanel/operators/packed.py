"""Packed time series: one row per entity, with a sorted ``days`` array and parallel value arrays.

Wide tables already store one series per row. Keeping that layout through aggregations and joins
means an entity's keys are hashed and shuffled once rather than once per day. ``unpack`` explodes to
daily rows as the last step, without a shuffle. Row size depends on the date range, not data volume.

Series with different dates can share a row as struct columns of ``days`` and ``counts``.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unpack(
    series_df: DataFrame, keep: Sequence[str | Column], **values: str | Column
) -> DataFrame:
    """Explode to one row per series and day, with the ``keep`` columns, ``date`` and each named array's element."""
    arrays = [
        (F.col(array) if isinstance(array, str) else array).alias(name)
        for name, array in values.items()
    ]
    return series_df.select(
        *keep, F.inline(F.arrays_zip("days", *arrays)).alias("date", *values)
    )


def disable_broadcast(series_df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that packed series, or rows unpacked from them, are not broadcast.

    Spark's size estimate assumes one element per array, so it greatly underestimates these rows.
    """
    return series_df.hint("merge")


def day_index(days: Column, day: Column) -> Column:
    """Return the zero-based index of a day in a sorted array, or -1. Scans the array only if days are missing."""
    offset = F.datediff(day, F.get(days, 0))
    return F.when(F.get(days, offset) == day, offset).otherwise(
        F.array_position(days, day).cast("int") - 1
    )


def value_on(days: Column, values: Column, day: Column) -> Column:
    """Return the series value for a given day, or null if that day is missing."""
    return F.get(values, day_index(days, day))


def increase_over_span(end_date: Column, num_days: int) -> Column:
    """Return the increase in ``counts`` over ``num_days`` up to ``end_date``; 0 for a decrease or a missing day."""
    current, previous = (
        value_on(F.col("days"), F.col("counts"), day)
        for day in (end_date, F.date_sub(end_date, num_days))
    )
    return F.greatest(current - previous, F.lit(0))


def days_of(name: str) -> Column:
    """Return the ``days`` of a series struct column, or an empty array if the series is null."""
    return F.coalesce(F.col(name)["days"], F.array().cast("array<date>"))


def combined_days(series_cols: Sequence[str], how: str) -> Column:
    """Return the sorted intersection (``inner``) or union (``full``) of the series columns' days."""
    set_op = {"inner": F.array_intersect, "full": F.array_union}[how]
    first, *others = map(days_of, series_cols)
    all_equal = reduce(operator.and_, (first == other for other in others), F.lit(True))
    return F.when(all_equal, first).otherwise(
        F.sort_array(reduce(set_op, others, first))
    )


def unpivot_series(
    series_df: DataFrame, keys: Sequence[str], label_col: str
) -> DataFrame:
    """Unpivot series columns into rows of ``label_col`` (the series name), ``keys``, ``days`` and ``counts``."""
    series_cols = [name for name in series_df.columns if name not in keys]
    # Unlike ``unpivot``, a generator preserves the output partitioning.
    structs = F.array(
        *(
            F.struct(F.lit(name).alias(label_col), F.col(name).alias("_series"))
            for name in series_cols
        )
    )
    unpivoted_df = series_df.select(*keys, F.inline(structs)).filter(
        F.isnotnull("_series")
    )
    return unpivoted_df.select(label_col, *keys, "_series.*")


def align_series(
    series_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Align series columns to a shared ``days`` array, with one counts array per series.

    ``inner`` keeps the keys and days present in every series. ``full`` keeps those present in any
    series and fills missing counts with 0.
    """
    series_cols = [name for name in series_df.columns if name not in keys]

    def align_counts(name: str) -> Column:
        series_days = F.col(name)["days"]
        series_counts = F.col(name)["counts"]
        reindexed = F.transform(
            "days",
            lambda day: F.coalesce(value_on(series_days, series_counts, day), F.lit(0)),
        )
        return (
            F.when(series_days == F.col("days"), series_counts)
            .otherwise(reindexed)
            .alias(name)
        )

    df = series_df.dropna(subset=series_cols) if how == "inner" else series_df
    return df.withColumn("days", combined_days(series_cols, how)).select(
        *keys, "days", *map(align_counts, series_cols)
    )


def apply_deltas(
    series_df: DataFrame, deltas_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add deltas to each series column. New days, series and keys start from 0.

    ``deltas_df`` has one row per key and one nullable column per series, mapping day to delta.
    """
    series_cols = [name for name in series_df.columns if name not in keys]
    renamed_df = deltas_df.withColumnsRenamed(
        {name: f"{name}_changes" for name in series_cols}
    )
    all_days = {
        f"{name}_days": F.sort_array(
            F.array_union(days_of(name), F.map_keys(f"{name}_changes"))
        )
        for name in series_cols
    }

    def merge_deltas(name: str) -> Column:
        existing = F.col(name)
        deltas = F.col(f"{name}_changes")
        days = F.col(f"{name}_days")

        def add_delta(day: Column, index: Column) -> Column:
            count_at_index = F.when(
                F.get(existing["days"], index) == day, F.get(existing["counts"], index)
            )
            base_count = F.coalesce(
                count_at_index,
                value_on(existing["days"], existing["counts"], day),
                F.lit(0),
            )
            return base_count + F.coalesce(F.try_element_at(deltas, day), F.lit(0))

        merged = F.struct(
            days.alias("days"), F.transform(days, add_delta).alias("counts")
        )
        return F.when(deltas.isNotNull(), merged).otherwise(existing).alias(name)

    return (
        series_df.join(renamed_df, list(keys), "full")
        .withColumns(all_days)
        .select(*keys, *map(merge_deltas, series_cols))
    )

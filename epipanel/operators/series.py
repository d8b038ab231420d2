"""Lags and gap filling for any table with key columns, an ordering column and value columns.

Each operator takes the window spec that defines a series. Operators that share a window share one
shuffle and one sort. Aggregate to one row per key and day first, so that series length depends only
on the date range and not on the number of raw rows per key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from epipanel.functions.numbers import clip_lower, positive_or_null


def date_window(*keys: str) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by ``date``."""
    return Window.partitionBy(*keys).orderBy("date")


def position(window: WindowSpec) -> Column:
    """Return the row's zero-based index within its series."""
    return (F.row_number().over(window) - 1).cast("long")


def last_non_null(value: Column, window: WindowSpec) -> Column:
    """Return the latest non-null value up to the current row, with unbounded lookback; null if there is none."""
    return F.last(value, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def add_lags(
    df: DataFrame, window: WindowSpec, columns: Sequence[str], offsets: Sequence[int]
) -> DataFrame:
    """Add ``lag_<n>_<column>``: the value n rows (not days) earlier, or 0 if there is none."""
    return df.withColumns(
        {
            f"lag_{offset}_{name}": F.coalesce(
                F.lag(name, offset).over(window), F.lit(0)
            )
            for offset in offsets
            for name in columns
        }
    )


def forward_fill(
    df: DataFrame, window: WindowSpec, columns: Sequence[str]
) -> DataFrame:
    """Fill nulls in columns of any type with the last non-null value in the series."""
    return df.withColumns(
        {name: last_non_null(F.col(name), window) for name in columns}
    )


def add_relative_change(
    df: DataFrame, window: WindowSpec, value_col: str, output_col: str
) -> DataFrame:
    """Add the fractional change from the previous row, after forward-filling nulls.

    The result is null where the previous value is null or 0.
    """
    filled_df = df.withColumn("_filled", last_non_null(F.col(value_col), window))
    return filled_df.withColumn(
        output_col, F.try_divide("_filled", F.lag("_filled").over(window)) - 1
    ).drop("_filled")


def insert_missing_days(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add rows for missing days within each series' date range, with null values and ``inserted`` set to true."""
    last_day = F.coalesce(
        F.date_sub(F.lead("date").over(date_window(*keys)), 1), "date"
    )
    daily_df = df.withColumn("_until", last_day).withColumn(
        "_day", F.explode(F.sequence("date", "_until"))
    )
    is_inserted = F.col("_day") != F.col("date")
    values = [
        F.when(~is_inserted, F.col(name)).alias(name)
        for name in df.columns
        if name not in (*keys, "date")
    ]
    return daily_df.select(
        *keys, F.col("_day").alias("date"), is_inserted.alias("inserted"), *values
    )


def add_neighbours(
    df: DataFrame, window: WindowSpec, x: Column, y: Column, reach: int = 1
) -> DataFrame:
    """Add the nearest preceding and following points with a non-null ``y`` to each row.

    The new columns are structs of ``x`` and ``y``: ``here`` for the current row, and ``before_1``,
    ``after_1`` up to ``before_<reach>``, ``after_<reach>``. Lag and lead with IGNORE NULLS scan a
    series once, whereas an unbounded following frame would rescan it for every row.
    """
    point = F.struct(x.alias("x"), y.alias("y"))
    points_df = df.withColumn("here", point).withColumn(
        "_point", F.when(F.isnotnull("here.y"), F.col("here"))
    )
    neighbours = {
        f"{side}_{offset}": F.expr(f"{function}(_point, {offset}) IGNORE NULLS").over(
            window
        )
        for side, function in (("before", "lag"), ("after", "lead"))
        for offset in range(1, reach + 1)
    }
    return points_df.withColumns(neighbours).drop("_point")


def linear_value_at(first: Column, second: Column, x: Column) -> Column:
    """Evaluate the line through two points at ``x``; null if either point is missing."""
    # Keep this order of operations: floating-point error decides how estimates near .5 are rounded.
    return (second["y"] - first["y"]) / (second["x"] - first["x"]) * (
        x - first["x"]
    ) + first["y"]


def exponential_value_at(first: Column, second: Column, x: Column) -> Column:
    """Evaluate the exponential curve through two positive points at ``x``; null if either point is missing."""
    return first["y"] * F.pow(
        second["y"] / first["y"], (x - first["x"]) / (second["x"] - first["x"])
    )


def interpolate_linear(
    df: DataFrame, window: WindowSpec, x: Column, y: Column, output_col: str
) -> DataFrame:
    """Add ``y`` with interior gaps linearly interpolated. Leading and trailing gaps stay null."""
    interpolated = F.coalesce(
        "here.y", linear_value_at(F.col("before_1"), F.col("after_1"), F.col("here.x"))
    )
    return add_neighbours(df, window, x, y).select(
        *df.columns, interpolated.alias(output_col)
    )


def interpolate_exponential(
    df: DataFrame, window: WindowSpec, x: Column, y: Column, output_col: str
) -> DataFrame:
    """Add ``y`` with interior gaps interpolated at a constant growth rate. Non-positive values count as missing."""
    interpolated = F.coalesce(
        "here.y",
        exponential_value_at(F.col("before_1"), F.col("after_1"), F.col("here.x")),
    )
    return add_neighbours(df, window, x, positive_or_null(y)).select(
        *df.columns, interpolated.alias(output_col)
    )


def estimate_linear(
    df: DataFrame, window: WindowSpec, x: Column, y: Column, output_col: str
) -> DataFrame:
    """Add an estimate of ``y`` for every row of a series with two or more known points.

    Interior gaps are interpolated, the ends are extrapolated from the first two and last two
    points, and results are clipped at 0. A series with a single point is only forward-filled.
    """
    prev_1, prev_2, next_1, next_2 = map(
        F.col, ("before_1", "before_2", "after_1", "after_2")
    )
    fits = [
        linear_value_at(a, b, F.col("here.x"))
        for a, b in ((prev_1, next_1), (prev_2, prev_1), (next_1, next_2))
    ]
    has_neighbour = prev_1.isNotNull() | next_1.isNotNull()
    fitted = F.coalesce(F.when(has_neighbour, F.col("here.y")), *fits)
    estimate = F.coalesce(clip_lower(F.col("_fitted")), "here.y", prev_1["y"])
    neighbours_df = add_neighbours(df, window, x, y, reach=2)
    return neighbours_df.withColumn("_fitted", fitted).select(
        *df.columns, estimate.alias(output_col)
    )

"""Select the latest records per key, relative to a stored table, or across a whole table."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epipanel.operators.joins import union_copartitioned


def latest_per_key(
    df: DataFrame, key: Sequence[str], order_cols: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the latest row per key by ``order_cols``, appending any ``aggregates`` over all the key's rows.

    Uses an aggregation rather than a window, so rows are reduced before the shuffle and streaming
    DataFrames are supported.
    """
    value_cols = [name for name in df.columns if name not in (*key, *order_cols)]
    latest_df = df.groupBy(*key).agg(
        F.max(F.struct(*order_cols, *value_cols)).alias("_newest"), *aggregates
    )
    aggregate_cols = latest_df.columns[len(key) + 1 :]
    return latest_df.select(*key, "_newest.*", *aggregate_cols).select(
        *df.columns, *aggregate_cols
    )


def filter_newer_records(
    incoming_df: DataFrame,
    stored_df: DataFrame,
    key: Sequence[str],
    order_cols: Sequence[str],
) -> DataFrame:
    """Return incoming rows that have a new key or are newer than the stored row for their key.

    Both inputs must have one row per key. A stored row with a null first order column has never been
    revised, so any incoming row supersedes it and the scan skips it. Unlike a null-safe join, this does
    not shuffle co-partitioned inputs.
    """
    revised_df = stored_df.filter(F.col(order_cols[0]).isNotNull()).select(
        *key, F.struct(*order_cols).alias("_stored")
    )
    is_stale = F.max("_stored").over(Window.partitionBy(*key)) >= F.struct(*order_cols)
    flagged_df = union_copartitioned(incoming_df, revised_df).withColumn(
        "_beaten", is_stale.eqNullSafe(True)
    )
    return flagged_df.filter(F.isnull("_stored") & ~F.col("_beaten")).select(
        *incoming_df.columns
    )


def filter_to_max(df: DataFrame, column: str) -> DataFrame:
    """Return the rows where ``column`` equals its global maximum."""
    return df.filter(F.col(column) == df.agg(F.max(column)).scalar())


def get_max_timestamp(df: DataFrame, column: str) -> dt.datetime | None:
    """Return a column's maximum timestamp in UTC regardless of the system time zone, or None if there are no rows."""
    (micros,) = df.agg(F.unix_micros(F.max(column))).first()
    return (
        None
        if micros is None
        else dt.datetime.fromtimestamp(0, dt.UTC) + dt.timedelta(microseconds=micros)
    )

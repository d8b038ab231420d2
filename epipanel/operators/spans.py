"""Time intervals per key: validity intervals (SCD Type 2) and sessionisation."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epipanel.operators.ranking import Ranges


def build_validity_intervals(
    events_df: DataFrame, keys: Sequence[str], time_col: str, value_col: str
) -> DataFrame:
    """Return one row per change in a key's value, with ``version_no``, the value, ``valid_from`` and ``valid_to``.

    Each key must have at most one event per timestamp; a null timestamp marks its initial value.
    Keys and values must be non-null. A key may have any number of events: they are partitioned
    into time buckets, and only per-bucket summaries are compared across buckets.
    The input is scanned three times, so stage it if it is expensive to compute.
    """
    bucket_keys = [*keys, "_stretch"]
    bucket_window = Window.partitionBy(*bucket_keys).orderBy(time_col)
    epoch_micros = F.unix_micros(time_col)
    changes_df = (
        events_df.withColumn(
            "_stretch", Ranges.of(events_df, epoch_micros).index(epoch_micros)
        )
        .withColumn("_before", F.lag(value_col).over(bucket_window))
        .filter(~F.col(value_col).eqNullSafe(F.col("_before")))
        .withColumns(
            {
                "_place": F.row_number().over(bucket_window),
                "_next": F.lead(time_col).over(bucket_window),
            }
        )
    )
    summaries_df = changes_df.groupBy(*bucket_keys).agg(
        F.count("*").alias("_changes"),
        F.min_by(value_col, "_place").alias("_opening"),
        F.max_by(value_col, "_place").alias("_closing"),
        F.min_by(time_col, "_place").alias("_first_at"),
        F.min_by("_next", "_place").alias("_second_at"),
    )

    # A bucket's first event is not a change if the previous bucket ended with the same value.
    key_window = Window.partitionBy(*keys).orderBy("_stretch")
    is_repeat = F.col("_repeats")
    running_total = F.sum(F.col("_changes") - is_repeat.cast("int")).over(
        key_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    offsets_df = (
        summaries_df.withColumn(
            "_repeats", F.col("_opening").eqNullSafe(F.lag("_closing").over(key_window))
        )
        .withColumn(
            "_changed_at",
            F.when(is_repeat, F.col("_second_at")).otherwise(F.col("_first_at")),
        )
        .select(
            *bucket_keys,
            is_repeat,
            (running_total - F.col("_changes")).alias("_offset"),
            F.expr("lead(_changed_at) IGNORE NULLS").over(key_window).alias("_later"),
        )
    )
    # Use a sort-merge join: the changes are already sorted by bucket, and there can be as many offsets as changes.
    versions_df = changes_df.join(offsets_df.hint("merge"), bucket_keys).filter(
        (F.col("_place") > 1) | ~is_repeat
    )
    return versions_df.select(
        *keys,
        (F.col("_offset") + F.col("_place")).cast("int").alias("version_no"),
        value_col,
        F.col(time_col).alias("valid_from"),
        F.coalesce("_next", "_later").alias("valid_to"),
    )


def merge_close_spans(
    spans_df: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    max_gap: dt.timedelta,
    *aggs: Column
) -> DataFrame:
    """Merge each key's intervals that overlap or are at most ``max_gap`` apart."""
    window = Window.partitionBy(*keys).orderBy(start_col, end_col)
    prev_max_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_span = F.unix_micros(start_col) - F.unix_micros(
        prev_max_end
    ) > max_gap // dt.timedelta(microseconds=1)
    numbered_df = spans_df.withColumn("_opens", is_new_span).withColumn(
        "_span", F.count_if("_opens").over(window)
    )
    return (
        numbered_df.groupBy(*keys, "_span")
        .agg(F.min(start_col).alias(start_col), F.max(end_col).alias(end_col), *aggs)
        .drop("_span")
    )

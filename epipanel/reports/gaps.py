"""Reporting gap analysis: gap profiles, imputation methods and their backtests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epipanel.functions.numbers import (
    clip_lower,
    finite,
    positive_or_null,
    zero_to_null,
)
from epipanel.operators import series
from epipanel.operators.packed import unpack
from epipanel.operators.screening import first_matching_condition
from epipanel.plans.cases import LOCATION
from epipanel.plans.feed import (
    CODE_DAY_KEY,
    REPORTER_DAY_KEY,
    interpolate_tests_geometric,
    validate_feed,
)
from epipanel.plans.pipeline import Pipeline, detailed_rows
from epipanel.sources.inputs import Inputs, read_table

FEED_NUMBERS = ("total_tests", "total_cases", "hospital_patients")
FEED_TEXTS = ("tests_units", "source_note")


def forward_fill_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed with one row per reporter and day, forward-filling each column.

    Duplicate rows for a reporter and day are merged first, taking the maximum of each column. 0 and ''
    are not treated as missing.
    """
    valid_df = validate_feed(read_table(spark, data_dir, "testing_feed")).accepted
    cleaned_df = valid_df.withColumns(
        {name: finite(F.col(name)) for name in FEED_NUMBERS}
    )
    columns = [*FEED_NUMBERS, *FEED_TEXTS]
    daily_df = cleaned_df.groupBy(*REPORTER_DAY_KEY).agg(
        *(F.max(name).alias(name) for name in columns)
    )
    return series.forward_fill(
        daily_df, series.date_window("iso_code", "location_name"), columns
    )


def interpolate_geometric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate each ISO code's test counts at a constant growth rate and add their relative change.

    This fits the early phase of an outbreak better than linear interpolation. Nothing is extrapolated.
    """
    filled_df = interpolate_tests_geometric(
        Pipeline.from_folder(spark, data_dir).feed_series()
    ).select(*CODE_DAY_KEY, "tested_geometric")
    return series.add_relative_change(
        filled_df, series.date_window("iso_code"), "tested_geometric", "relative_change"
    )


def series_pct_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each province's daily relative change in confirmed cases, forward-filling missing counts."""
    totals_df = detailed_rows(Inputs(spark, data_dir), ["confirmed"]).sum_by(
        LOCATION, keep_empty=True
    )
    daily_df = unpack(
        totals_df.select(*LOCATION, "confirmed.*"), LOCATION, filled="counts"
    )
    window = series.date_window(*LOCATION)
    filled_df = series.forward_fill(daily_df, window, ["filled"])
    return series.add_relative_change(filled_df, window, "filled", "relative_change")


def calendar_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each ISO code's test counts to daily frequency, interpolating by date instead of row position.

    Inserts the missing dates that row-based interpolation would skip. Nothing is extrapolated or clipped.
    """
    totals_df = (
        Pipeline.from_folder(spark, data_dir)
        .feed_series()
        .select(*CODE_DAY_KEY, "tested_reported")
    )
    window = series.date_window("iso_code")
    reported_tests = zero_to_null(F.col("tested_reported"))
    last_report_date = series.last_non_null(
        F.when(reported_tests.isNotNull(), F.col("date")), window
    )
    daily_df = series.insert_missing_days(totals_df, ["iso_code"])
    filled_df = series.interpolate_linear(
        daily_df, window, F.unix_date("date"), reported_tests, "tested_daily"
    )
    days_since_report = (
        F.datediff("date", last_report_date).cast("long").alias("days_since_report")
    )
    return filled_df.select(
        *CODE_DAY_KEY, "inserted", "tested_daily", days_since_report
    )


def reporting_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each location's test reporting frequency, longest gap and applicable estimation rule.

    Indicates how reliable a location's estimated test counts are. Gaps are measured in feed rows.
    """
    pipeline = Pipeline.from_folder(spark, data_dir)
    window = series.date_window("iso_code")
    is_report = F.col("tested_reported") != 0
    last_report_index = F.coalesce(
        series.last_non_null(F.when(is_report, F.col("place")), window), F.lit(-1)
    )
    indexed_df = pipeline.feed_series().withColumn("place", series.position(window))
    gaps_df = indexed_df.withColumn("silent_rows", F.col("place") - last_report_index)
    code_stats_df = gaps_df.groupBy(F.col("iso_code").alias("iso3")).agg(
        F.count("*").alias("feed_days"),
        F.count_if(is_report).alias("reports"),
        F.min(F.when(is_report, F.col("date"))).alias("first_report"),
        F.max(F.when(is_report, F.col("date"))).alias("last_report"),
        F.max("silent_rows").alias("longest_gap_rows"),
    )
    profiles_df = pipeline.keys.iso3.join(
        pipeline.locations().select("lu_id", "iso3"), code_stats_df, ["lu_id"], "left"
    )
    rules = {
        "none": F.col("reports") == 0,
        "carry": F.col("reports") == 1,
        "linear": F.lit(True),
    }
    return profiles_df.fillna(0).select(
        "lu_id",
        *code_stats_df.columns,
        first_matching_condition(rules).alias("estimation_rule")
    )


def interpolation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest forward, linear and geometric filling by estimating each report from its neighbours.

    Errors are relative to the held-out report and grouped by the row distance between the neighbours.
    """
    prev_point, next_point, x = map(F.col, ("before_1", "after_1", "here.x"))
    span = next_point["x"] - prev_point["x"]
    errors_df = _relative_errors(
        _report_points(spark, data_dir, reach=1).dropna(subset=["before_1", "after_1"]),
        first_matching_condition(
            {"short": span <= 2, "medium": span <= 7, "long": F.lit(True)}
        ).alias("span_class"),
        carry=prev_point["y"],
        linear=series.linear_value_at(prev_point, next_point, x),
        geometric=series.exponential_value_at(prev_point, next_point, x),
    )
    return errors_df.groupBy("method", "span_class").agg(
        F.count("*").alias("trials"),
        F.avg(F.abs("error")).alias("mean_error"),
        F.max(F.abs("error")).alias("max_error"),
    )


def extrapolation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest forward fill and linear extrapolation by estimating each report from the previous two.

    Most test counts in the snapshot come after a series' last report, so they depend on extrapolation.
    ``mean_bias`` is positive when a method overestimates.
    """
    second_prev_point, prev_point, x = map(F.col, ("before_2", "before_1", "here.x"))
    horizon = x - prev_point["x"]
    errors_df = _relative_errors(
        _report_points(spark, data_dir, reach=2).dropna(subset=["before_2"]),
        first_matching_condition(
            {"next_row": horizon == 1, "week": horizon <= 7, "longer": F.lit(True)}
        ).alias("horizon"),
        carry=prev_point["y"],
        linear=clip_lower(series.linear_value_at(second_prev_point, prev_point, x)),
    )
    return errors_df.groupBy("method", "horizon").agg(
        F.count("*").alias("trials"),
        F.avg(F.abs("error")).alias("mean_error"),
        F.avg("error").alias("mean_bias"),
    )


def _report_points(spark: SparkSession, data_dir: str, reach: int) -> DataFrame:
    totals_df = Pipeline.from_folder(spark, data_dir).feed_series()
    window = series.date_window("iso_code")
    points_df = series.add_neighbours(
        totals_df,
        window,
        series.position(window),
        positive_or_null(F.col("tested_reported")),
        reach,
    )
    return points_df.filter(F.isnotnull("here.y"))


def _relative_errors(
    trials_df: DataFrame, label: Column, **estimates: Column
) -> DataFrame:
    """Return one row per trial and ``method`` with the estimate's signed relative ``error``."""
    actual = F.col("here.y")
    error_cols = (
        ((estimate - actual) / actual).alias(method)
        for method, estimate in estimates.items()
    )
    labelled_df = trials_df.select(label, *error_cols)
    return labelled_df.unpivot(
        labelled_df.columns[0], list(estimates), "method", "error"
    )

"""Per-location time series fits: monotonic repair, smoothing, growth trends and resolution delay."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epipanel.functions.arrays import array_diff
from epipanel.functions.numbers import clip_lower
from epipanel.operators.kernels import capped_ema, isotonic_fits
from epipanel.operators.packed import align_series, unpack
from epipanel.plans.cases import LOCATION
from epipanel.plans.history import RESOLUTION_ROWS
from epipanel.plans.pipeline import Pipeline, confirmed_series
from epipanel.sources.inputs import Inputs

# EMA smoothing factor and cap: each daily value is clipped to 3 times the smoothed level plus 10.
SMOOTHING_WEIGHT = 0.25
SMOOTHING_CAP = (3.0, 10.0)

MIN_TREND_POINTS = 7
HORIZONS = range(7, 36)


def monotone_series_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return confirmed cases with the closest non-decreasing series (isotonic regression).

    Each decreasing segment is replaced by its mean, which preserves the location's sum.
    """
    repaired = F.pandas_udf(isotonic_fits, "array<double>")("counts")
    series = confirmed_series(Inputs(spark, data_dir)).withColumn("fit", repaired)
    return unpack(series, LOCATION, cumulative="counts", repaired="fit")


def smooth_new_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily new cases with a capped exponential moving average that damps weekend dips and backlog spikes.

    The average has no lookahead, so later data never changes a previously reported value.
    """

    @F.arrow_udf("array<double>")
    def smooth(new_cases: pa.Array) -> pa.Array:
        return capped_ema(new_cases, SMOOTHING_WEIGHT, *SMOOTHING_CAP)

    def drop_first(values: Column) -> Column:
        return F.slice(values, 2, F.size("days"))

    new_cases = F.transform(
        drop_first(array_diff(F.col("counts"))), lambda delta: clip_lower(delta)
    )
    series = confirmed_series(Inputs(spark, data_dir)).withColumns(
        {"days": drop_first(F.col("days")), "counts": new_cases}
    )
    return unpack(
        series.withColumn("levels", smooth("counts")),
        LOCATION,
        new_cases="counts",
        smoothed="levels",
    )


def fit_growth_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an exponential trend per location and month, which is more stable than a ratio between two days.

    A ``daily_factor`` of 1 means no growth. Only positive counts are fitted, and a month needs at
    least seven of them.
    """
    daily_counts = unpack(
        confirmed_series(Inputs(spark, data_dir)), LOCATION, cumulative="counts"
    )
    points = daily_counts.where(F.col("cumulative") > 0).select(
        *LOCATION,
        F.trunc("date", "month").alias("month_start"),
        F.dayofmonth("date").alias("x"),
        F.log("cumulative").alias("y"),
    )
    slope = F.regr_slope("y", "x")
    fits = points.groupBy(*LOCATION, "month_start").agg(
        F.count("*").alias("points"),
        F.exp(slope).alias("daily_factor"),
        F.exp(F.regr_intercept("y", "x") + slope * F.max("x")).alias("fitted_last"),
    )
    return fits.where(F.col("points") >= MIN_TREND_POINTS)


def fit_resolution_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each location's best-fitting lag from confirmation to outcome and compare it with the fixed 21-row lag.

    A horizon's loss is the sum of absolute differences between confirmed cases lagged by that many rows
    and cumulative outcomes (recoveries plus deaths). Locations that report no recoveries are excluded.
    """
    cases = align_series(Pipeline.from_folder(spark, data_dir).series(), LOCATION)
    daily_rows = cases.select(
        *LOCATION,
        "confirmed",
        "deaths",
        F.posexplode("recovered").alias("slot", "recovered"),
    )
    resolved = F.col("recovered") + F.get("deaths", "slot")

    def l1_loss(horizon: int) -> Column:
        return F.sum(
            F.abs(
                F.coalesce(F.get("confirmed", F.col("slot") - horizon), F.lit(0))
                - resolved
            )
        )

    # Structs compare field by field: lowest loss, then closest to the fixed horizon, then shortest horizon.
    candidates = [
        F.struct(
            l1_loss(horizon).alias("loss"),
            F.lit(abs(horizon - RESOLUTION_ROWS)),
            F.lit(horizon).alias("horizon"),
        )
        for horizon in HORIZONS
    ]
    fits = daily_rows.groupBy(*LOCATION).agg(
        F.least(*candidates).alias("best"),
        l1_loss(RESOLUTION_ROWS).alias("fixed"),
        F.max("recovered").alias("most_recovered"),
    )
    return fits.where(F.col("most_recovered") > 0).select(
        *LOCATION,
        F.col("best.horizon").alias("best_horizon"),
        F.col("best.loss").alias("best_loss"),
        F.col("fixed").alias(f"loss_at_{RESOLUTION_ROWS}"),
    )

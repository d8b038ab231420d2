"""Segment each location's case curve into waves.

Daily new cases are smoothed into a level. A wave ends once the level has halved from its peak,
and the next starts at the trough before the level doubles again. Both changes must also exceed a
per-location threshold, so that noise at low case counts is not detected as a wave.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epipanel.functions.arrays import array_sum
from epipanel.operators.packed import unpack
from epipanel.operators.screening import with_pushdown_barrier
from epipanel.operators.series import date_window
from epipanel.plans.cases import LOCATION
from epipanel.plans.pipeline import confirmed_series
from epipanel.sources.inputs import Inputs

SWING_FACTOR = 2

# Minimum size of a rise or fall, in daily cases and as a fraction of the location's maximum level.
MIN_SWING_CASES = 1.0
MIN_SWING_SHARE = 0.1


def smooth_daily_cases(series: DataFrame) -> DataFrame:
    """Compute daily ``new_cases`` and their smoothed ``level``, excluding each location's first day.

    New cases are increases in the running maximum, which avoids double counting when a series resumes
    after a missing value. Two centred seven-day moving averages remove weekly seasonality and smooth
    out reporting backlogs.
    """
    location_window = date_window(*LOCATION)
    week_window = location_window.rowsBetween(-3, 3)
    running_max = F.greatest(
        F.max("cumulative").over(
            location_window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        F.lit(0),
    )
    return (
        unpack(series, LOCATION, cumulative="counts")
        .withColumn("highest", running_max)
        .withColumn(
            "new_cases", F.col("highest") - F.lag("highest").over(location_window)
        )
        .dropna(subset=["new_cases"])
        .withColumn("weekly_mean", F.avg("new_cases").over(week_window))
        .select(
            *LOCATION,
            "date",
            "new_cases",
            F.avg("weekly_mean").over(week_window).alias("level"),
        )
    )


def detect_waves(smoothed_df: DataFrame) -> DataFrame:
    """Return one row per wave. Waves cover all of a location's days; locations without new cases have none."""
    curves = smoothed_df.groupBy(*LOCATION).agg(
        F.sort_array(F.collect_list(F.struct("date", "new_cases", "level"))).alias(
            "curve"
        ),
        F.greatest(MIN_SWING_SHARE * F.max("level"), F.lit(MIN_SWING_CASES)).alias(
            "min_swing"
        ),
        F.sum("new_cases").alias("total"),
    )
    # Each wave is a slice of its location's curve, from its start index up to the next wave's.
    curves_with_starts = with_pushdown_barrier(
        curves.filter(F.col("total") > 0),
        starts=_starts(F.col("curve.level"), F.col("min_swing")),
    )
    wave_starts = curves_with_starts.select(
        "*", F.posexplode("starts").alias("wave", "start")
    )
    next_start = F.get("starts", F.col("wave") + 1)
    length = F.coalesce(next_start, F.size("curve")) - F.col("start")
    wave_slices = wave_starts.withColumn(
        "days", F.slice("curve", F.col("start") + 1, length)
    )
    wave_stats = wave_slices.withColumns(
        {
            "peak": F.array_max("days.level"),
            "cases": array_sum(F.col("days.new_cases"), "long"),
        }
    )
    last_day = F.element_at("days", -1)
    return wave_stats.select(
        *LOCATION,
        (F.col("wave") + 1).alias("wave_no"),
        F.get("days", 0)["date"].alias("start_date"),
        F.element_at("days", F.array_position("days.level", F.col("peak")).cast("int"))[
            "date"
        ].alias("peak_date"),
        last_day["date"].alias("end_date"),
        F.col("peak").alias("peak_daily_cases"),
        "cases",
        (F.col("cases") / F.col("total")).alias("share_of_cases"),
        (
            next_start.isNull() & (SWING_FACTOR * last_day["level"] > F.col("peak"))
        ).alias("ongoing"),
    )


def segment_epidemic_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's waves of confirmed cases with their start, peak, end and size."""
    return detect_waves(smooth_daily_cases(confirmed_series(Inputs(spark, data_dir))))


def _starts(levels: Column, min_swing: Column) -> Column:
    """Find the zero-based start index of each wave in a single pass over the levels.

    The accumulator tracks the running ``extreme``: a peak while ``low_at`` is null, otherwise the
    trough at that index.
    """
    no_trough = F.lit(None).cast("int")

    def make_state(extreme: Column, trough_index: Column, starts: Column) -> Column:
        return F.struct(
            extreme.alias("extreme"),
            trough_index.alias("low_at"),
            starts.alias("starts"),
        )

    def is_swing(low: Column, high: Column) -> Column:
        return (high >= SWING_FACTOR * low) & (high - low >= min_swing)

    def update_state(acc: Column, day: Column) -> Column:
        extreme = acc["extreme"]
        trough_index = acc["low_at"]
        starts = acc["starts"]
        level = day["level"]
        is_new_trough = F.when(
            trough_index.isNull(), is_swing(level, extreme)
        ).otherwise(level <= extreme)
        return (
            F.when(is_new_trough, make_state(level, day["place"], starts))
            .when(
                trough_index.isNull(),
                make_state(F.greatest(extreme, level), no_trough, starts),
            )
            .when(
                is_swing(extreme, level),
                make_state(level, no_trough, F.array_append(starts, trough_index)),
            )
            .otherwise(acc)
        )

    indexed_levels = F.arrays_zip(
        levels.alias("level"), F.sequence(F.lit(0), F.size(levels) - 1).alias("place")
    )
    return F.aggregate(
        indexed_levels,
        make_state(F.lit(0.0), no_trough, F.array(F.lit(0))),
        update_state,
    )["starts"]

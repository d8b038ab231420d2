"""Case trends independent of the testing feed: incidence, weekly totals, aligned outbreaks and backlog spikes."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epipanel.functions.arrays import array_diff, sorted_median
from epipanel.functions.dates import week_start
from epipanel.functions.measures import per_100k
from epipanel.operators.packed import align_series, disable_broadcast, unpack, value_on
from epipanel.operators.ranking import median_within, rank_within
from epipanel.operators.screening import with_pushdown_barrier
from epipanel.operators.series import date_window
from epipanel.plans.cases import LOCATION, METRICS
from epipanel.plans.pipeline import Pipeline, confirmed_series, detailed_rows
from epipanel.sources.inputs import Inputs
from epipanel.sources.scratch import stage

OUTBREAK_START_CASES = 100

# A spike has at least SPIKE_MIN_CASES new cases and exceeds SPIKE_FACTOR times the surrounding days' median.
SPIKE_MIN_CASES = 50
SPIKE_FACTOR = 5
SPIKE_CONTEXT_DAYS = 7


def rolling_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute new cases, seven-day averages and incidence per 100,000, ranked per country group and date.

    Windows are measured in calendar days. The highest seven-day incidence has rank 1, and ties share a rank.
    """
    pipeline = Pipeline.from_folder(spark, data_dir)
    locations_df = pipeline.locations("country_group").select(
        "lu_id", *LOCATION, "country_group", "population"
    )
    series_df = pipeline.keys.location.join(
        locations_df, disable_broadcast(confirmed_series(pipeline.inputs)), ["lu_id"]
    )
    daily_df = stage(series_df.drop(*LOCATION), "series").select(
        "*", F.posexplode("days").alias("slot", "date")
    )

    def compute_new_cases(window_days: int) -> Column:
        lagged_count = value_on(
            F.col("days"), F.col("counts"), F.date_sub("date", window_days)
        )
        return (F.get("counts", "slot") - lagged_count).alias(f"new_{window_days}")

    new_cases_df = daily_df.select(
        "lu_id",
        "date",
        "country_group",
        *map(compute_new_cases, (1, 7, 14)),
        "population",
    )
    incidence = {
        f"incidence_{window_days}": per_100k(
            F.col(f"new_{window_days}"), F.col("population")
        )
        for window_days in (7, 14)
    }
    rates_df = new_cases_df.withColumns(
        {
            "average_7": F.col("new_7") / 7,
            **incidence,
            "descending": -incidence["incidence_7"],
        }
    )
    ranked_df = rank_within(
        rates_df.drop("population"),
        ["country_group", "date"],
        "descending",
        ["lu_id"],
        "group_rank",
    )
    return ranked_df.drop("descending", "group_size")


def weekly_country_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute end-of-week counts and increases per country and Monday-to-Sunday week.

    Each week uses the counts from its last available date. In a country's first week, the full counts
    are reported as new.
    """
    key = ["country_region"]
    series_df = align_series(
        detailed_rows(Inputs(spark, data_dir)).sum_by(key), key, "full"
    )
    daily_df = unpack(series_df, key, **{metric: metric for metric in METRICS})
    weekly_df = daily_df.groupBy(
        *key, week_start(F.col("date")).alias("week_start")
    ).agg(
        F.count("*").alias("days"),
        *(F.max_by(metric, "date").alias(metric) for metric in METRICS),
    )
    window = Window.partitionBy(*key).orderBy("week_start")
    return weekly_df.withColumns(
        {
            f"new_{metric}": F.col(metric) - F.lag(metric, 1, 0).over(window)
            for metric in METRICS
        }
    )


def outbreak_aligned_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align countries by days since their 100th case and compare each with the cross-country median.

    Outbreaks start at different times; this compares them at the same stage. The median is exact.
    """
    key = ["country_region"]
    series_df = (
        detailed_rows(Inputs(spark, data_dir), ["confirmed"])
        .sum_by(key)
        .select(*key, "confirmed.*")
    )
    start_date = F.get(
        F.filter("days", lambda _, i: F.get("counts", i) >= OUTBREAK_START_CASES), 0
    )
    daily_df = unpack(
        stage(series_df.withColumn("start", start_date), "series"),
        [*key, "start"],
        confirmed="counts",
    )
    aligned_df = daily_df.select(
        *key, F.datediff("date", "start").alias("outbreak_day"), "date", "confirmed"
    )
    curves_df = aligned_df.filter(F.col("outbreak_day") >= 0)
    # Safe to broadcast: one row per outbreak day, at most 36,525 because date columns have two-digit years.
    medians_df = F.broadcast(
        median_within(curves_df, ["outbreak_day"], "confirmed", key)
    )
    return curves_df.join(medians_df, "outbreak_day").select(
        *curves_df.columns,
        F.col("group_size").alias("peers"),
        F.col("median").alias("peer_median"),
        F.try_divide("confirmed", "median").alias("ratio_to_median"),
    )


def backlog_spike_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect backlog spikes per location and count the consecutive days without change before each.

    Spikes distort the growth measures. ``baseline`` is the median of the seven days on each side.
    """
    prior_new_cases = F.slice("new", 1, F.col("slot"))
    stalled_days = F.aggregate(
        prior_new_cases, F.lit(0), lambda acc, x: F.when(x == 0, acc + 1).otherwise(0)
    )
    spikes_df = _flag_spike_days(Inputs(spark, data_dir)).filter("is_spike")
    return spikes_df.select(
        *LOCATION,
        "date",
        "new_cases",
        "baseline",
        stalled_days.cast("long").alias("stalled_days"),
    )


def spread_backlogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily new cases, raw and with each backlog averaged over its day and the preceding stalled days.

    A backlog is a spike as defined by ``backlog_spike_detection``. A count is considered stalled only if
    it is positive and at its running maximum, which excludes days before the first case and blank days
    before a rebound. Each location's total is preserved.
    """
    prev_count = F.get("counts", F.col("slot") - 1)
    was_at_running_max = (prev_count > 0) & (
        prev_count == F.array_max(F.slice("counts", 1, F.col("slot")))
    )
    flagged_df = _flag_spike_days(Inputs(spark, data_dir)).dropna(subset=["new_cases"])
    daily_df = flagged_df.select(
        *LOCATION,
        "date",
        "new_cases",
        (F.col("is_spike") & was_at_running_max).alias("is_dump"),
    )
    # Gaps and islands: group each run of unchanged days with the day that ends it.
    preceding_window = date_window(*LOCATION).rowsBetween(Window.unboundedPreceding, -1)
    runs_df = daily_df.withColumn(
        "stretch", F.count_if(F.col("new_cases") != 0).over(preceding_window)
    )
    run_window = Window.partitionBy(*LOCATION, "stretch")
    smoothed_cases = F.when(
        F.bool_or("is_dump").over(run_window), F.avg("new_cases").over(run_window)
    ).otherwise(F.col("new_cases"))
    return runs_df.select(
        *LOCATION, "date", "new_cases", smoothed_cases.alias("spread_cases")
    )


def _flag_spike_days(inputs: Inputs) -> DataFrame:
    """Return daily ``new_cases`` with an ``is_spike`` flag and the ``slot`` index into ``counts`` and ``new``."""
    series_df = with_pushdown_barrier(
        confirmed_series(inputs), new=array_diff(F.col("counts"))
    )
    daily_df = series_df.select("*", F.posexplode("new").alias("slot", "new_cases"))
    index = F.col("slot")
    new_cases = F.col("new_cases")
    neighbours = [
        F.get("new", index + offset)
        for offset in range(-SPIKE_CONTEXT_DAYS, SPIKE_CONTEXT_DAYS + 1)
        if offset
    ]

    # The minimum is a lower bound on the median, so checking it first rules out most days without a sort.
    is_candidate = (new_cases >= SPIKE_MIN_CASES) & (
        new_cases > SPIKE_FACTOR * F.least(*neighbours)
    )
    baseline = F.when(
        is_candidate, sorted_median(F.sort_array(F.array_compact(F.array(*neighbours))))
    )
    is_spike = F.coalesce(new_cases > SPIKE_FACTOR * F.col("baseline"), F.lit(False))
    return daily_df.withColumn("baseline", baseline).withColumns(
        {"date": F.get("days", index), "is_spike": is_spike}
    )

"""Data quality reports: key mismatches, decreasing cumulative counts and their impact on the history."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epipanel.functions.numbers import finite, round_half_even
from epipanel.operators.packed import (
    combined_days,
    disable_broadcast,
    unpivot_series,
    unpack,
)
from epipanel.operators.screening import first_matching_condition
from epipanel.operators.series import date_window
from epipanel.plans.cases import LOCATION, METRICS, located
from epipanel.plans.checks import lookup_problems, unshared_days
from epipanel.plans.feed import validate_feed
from epipanel.plans.pipeline import (
    Pipeline,
    collapsed_rows,
    confirmed_series,
    detailed_rows,
)
from epipanel.sources.inputs import Inputs
from epipanel.sources.scratch import stage

# The two grains at which the wide tables are checked: before and after provinces are collapsed.
STAGES = {"detailed": detailed_rows, "collapsed": collapsed_rows}

_union_allow_missing = partial(DataFrame.unionByName, allowMissingColumns=True)


def check_same_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find (location, date) keys missing from any of the three metric tables, before and after collapsing.

    The history keeps only days with all three metrics, so the collapsed findings are rows dropped from it.
    """
    inputs = Inputs(spark, data_dir)
    findings = [
        unshared_days(load_rows(inputs).days_by(LOCATION)).select(
            F.lit(name).alias("stage"), "*"
        )
        for name, load_rows in STAGES.items()
    ]
    return reduce(DataFrame.union, findings)


def check_lookup_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reporting locations that are missing or duplicated in the lookup, before and after collapsing.

    A missing location is dropped from the dashboard, and a duplicate is double-counted.
    """
    inputs = Inputs(spark, data_dir)
    location_dfs = [
        load_rows(inputs, ["confirmed"]).rows.select(
            F.lit(name).alias("stage"), *LOCATION
        )
        for name, load_rows in STAGES.items()
    ]
    return lookup_problems(
        reduce(DataFrame.union, location_dfs).distinct(), inputs["location_lookup"]
    )


def check_join_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate join keys that would cause fan-out or double counting in a refresh.

    The keys are country and province for the wide tables and the lookup, code and date for the feed,
    and the code alone for the groups and the dimension.
    """
    pipeline = Pipeline.from_folder(spark, data_dir)
    inputs = pipeline.inputs
    placeholder_key = F.lit("")
    location_keyed_tables = [
        *(f"wide_{metric}" for metric in METRICS),
        "location_lookup",
    ]
    keys_by_table = {
        **{
            name: located(inputs[name].select(*LOCATION))
            for name in location_keyed_tables
        },
        "country_groups": inputs["country_groups"].select("iso2", placeholder_key),
        "dimension": pipeline.locations()
        .filter(F.isnotnull("iso3"))
        .select("iso3", placeholder_key),
        "testing_feed": validate_feed(inputs["testing_feed"]).accepted.select(
            "iso_code", "report_date"
        ),
    }
    all_keys_df = reduce(
        DataFrame.union,
        (df.select(F.lit(name), "*") for name, df in keys_by_table.items()),
    )
    columns = ["relation", "key_1", "key_2"]
    return (
        all_keys_df.toDF(*columns)
        .groupBy(*columns)
        .agg(F.count("*").alias("row_count"))
        .filter(F.col("row_count") > 1)
    )


def profile_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of exact counts: rows, locations, dates, codes and maximum locations per code and country."""
    pipeline = Pipeline.from_folder(spark, data_dir)
    locations_df = stage(
        pipeline.locations().select("lu_id", "iso3", *LOCATION), "locations"
    )
    distinct_locations_df = locations_df.drop("lu_id").distinct()

    def get_max_locations_per(column: str) -> DataFrame:
        return (
            distinct_locations_df.dropna(subset=[column])
            .groupBy(column)
            .count()
            .agg(F.coalesce(F.max("count"), F.lit(0)))
        )

    confirmed_df = collapsed_rows(pipeline.inputs, ["confirmed"]).days_by(LOCATION)
    stats = {
        ("series_locations", "series_dates"): confirmed_df.agg(
            F.count("*"),
            F.coalesce(F.max(F.size("confirmed.days")), F.lit(0)).cast("long"),
        ),
        ("dimension_rows", "dimension_codes"): locations_df.agg(
            F.count("*"), F.count_distinct("iso3")
        ),
        ("max_locations_per_code",): get_max_locations_per("iso3"),
        ("max_locations_per_country",): get_max_locations_per("country_region"),
        ("feed_rows", "feed_codes"): pipeline.inputs["testing_feed"].agg(
            F.count("*"), F.count_distinct("iso_code")
        ),
        ("history_rows", "last_date"): pipeline.history(locations=locations_df).agg(
            F.count("*"), F.max("date")
        ),
    }
    stats_df = reduce(
        _union_allow_missing, (df.toDF(*names) for names, df in stats.items())
    )
    return stats_df.agg(*(F.max(name).alias(name) for name in stats_df.columns))


def falling_counts_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the dates on which a cumulative count decreased and when it returned to its previous level.

    A blank cell counts as 0, so it appears as a one-day decrease, whereas a real correction persists.
    """
    series_df = unpivot_series(
        Pipeline.from_folder(spark, data_dir).series(), LOCATION, "metric"
    )

    def detect_decrease(count: Column, index: Column) -> Column:
        prev_count = F.get("counts", index - 1)
        rebound_dates = F.filter(
            "days", lambda _, i: (i > index) & (F.get("counts", i) >= prev_count)
        )
        decrease = F.struct(
            F.get("days", index).alias("date"),
            count.alias("cumulative"),
            prev_count.alias("previous_cumulative"),
            (prev_count - count).alias("fall"),
            F.get(rebound_dates, 0).alias("regained_on"),
        )
        return F.when(count < prev_count, decrease)

    return series_df.select(
        "metric",
        *LOCATION,
        F.inline(F.array_compact(F.transform("counts", detect_decrease))),
    )


def fact_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each location's days lost to feed gaps and why it is missing from the history or snapshot.

    ``stretched_week_lags`` counts the rows whose seven-row lag spans more than seven days, which
    overstates their weekly growth.
    """
    pipeline = Pipeline.from_folder(spark, data_dir)
    week_span = F.datediff("date", F.lag("date", 7).over(date_window("iso3", "lu_id")))
    spans_df = pipeline.history("iso3").withColumn("week_span", week_span)
    location_stats_df = spans_df.groupBy("lu_id").agg(
        F.count("*").alias("history_rows"),
        F.max("date").alias("last_date"),
        F.count_if(F.col("week_span") > 7).alias("stretched_week_lags"),
    )
    coverage_df = stage(location_stats_df, "coverage")
    complete_days = (
        F.size(combined_days(METRICS, "inner")).cast("long").alias("series_days")
    )
    available_days_df = pipeline.series_days().select(*LOCATION, complete_days)
    audit_df = (
        pipeline.keys.location.join(pipeline.locations(), available_days_df, ["lu_id"])
        .join(coverage_df, "lu_id", "left")
        .fillna(0, ["history_rows", "stretched_week_lags"])
        .withColumn(
            "days_behind",
            F.datediff(coverage_df.agg(F.max("last_date")).scalar(), "last_date").cast(
                "long"
            ),
        )
    )
    statuses = {
        "no_code": F.isnull("iso3"),
        "no_history": F.col("history_rows") == 0,
        "stale": F.col("days_behind") > 0,
        "current": F.lit(True),
    }
    return audit_df.select(
        "lu_id",
        *LOCATION,
        "series_days",
        "history_rows",
        (F.col("series_days") - F.col("history_rows")).alias("lost_days"),
        "last_date",
        "days_behind",
        "stretched_week_lags",
        first_matching_condition(statuses).alias("status"),
    )


def shared_code_double_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure, per date, how much locations sharing a national test series inflate the global test total.

    The dashboard counts a code's tests once per location. This report compares that with counting them
    once per code.
    """
    history_df = Pipeline.from_folder(spark, data_dir).history("iso3")
    code_totals_df = history_df.groupBy("iso3", "date").agg(
        F.sum("confirmed").alias("confirmed"),
        F.max("tested").alias("tested"),
        F.count("*").alias("locations"),
    )
    confirmed = F.sum("confirmed")
    tested_summed = F.sum(F.col("tested") * F.col("locations"))
    tested_deduped = F.sum("tested")
    return code_totals_df.groupBy("date").agg(
        confirmed.alias("confirmed"),
        tested_summed.alias("tested_summed"),
        tested_deduped.alias("tested_once"),
        (tested_summed - tested_deduped).alias("overcount"),
        F.count_if(F.col("locations") > 1).alias("shared_codes"),
        F.try_divide(confirmed, tested_summed).alias("positivity_summed"),
        F.try_divide(confirmed, tested_deduped).alias("positivity_once"),
    )


def provider_case_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the two providers' cumulative cases per ISO code and count how often the feed lags by a day.

    A large difference suggests that the providers use the code for different areas, which makes its
    positivity rate unreliable.
    """
    pipeline = Pipeline.from_folder(spark, data_dir)
    locations_df = (
        pipeline.locations()
        .filter(F.isnotnull("iso3"))
        .select("iso3", *LOCATION)
        .distinct()
    )
    series_df = pipeline.keys.location.join(
        locations_df, disable_broadcast(confirmed_series(pipeline.inputs)), ["iso3"]
    )
    feed_df = validate_feed(pipeline.inputs["testing_feed"]).accepted.select(
        F.col("iso_code").alias("iso3"),
        "date",
        finite(F.col("total_cases")).alias("fed"),
    )
    totals_df = (
        _union_allow_missing(
            unpack(series_df, ["iso3"], counted="counts"),
            feed_df.dropna(subset=["fed"]),
        )
        .groupBy("iso3", "date")
        .agg(
            F.sum("counted").alias("counted"),
            round_half_even(F.sum("fed")).alias("fed"),
        )
        .dropna(subset=["counted"])
    )
    series_cases = F.col("counted")
    feed_cases = F.col("fed")
    window = date_window("iso3")
    prev_day_cases = F.when(
        F.lag("date").over(window) == F.date_sub("date", 1),
        F.lag(series_cases).over(window),
    )
    comparison_df = totals_df.withColumn("day_before", prev_day_cases).dropna(
        subset=["fed"]
    )
    difference = F.abs(feed_cases - series_cases)
    return comparison_df.groupBy("iso3").agg(
        F.count("*").alias("compared_days"),
        F.count_if(feed_cases == series_cases).alias("equal_days"),
        F.count_if(
            (feed_cases != series_cases) & (feed_cases == F.col("day_before"))
        ).alias("day_late_days"),
        F.max(difference).alias("max_difference"),
        F.min_by("date", F.struct(-difference, "date")).alias("worst_date"),
    )

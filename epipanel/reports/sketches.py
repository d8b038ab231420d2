"""Approximate aggregations using mergeable sketches, and a weighted sample for a lightweight extract."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epipanel.functions.dates import week_start
from epipanel.functions.numbers import finite
from epipanel.operators.ranking import rank_within
from epipanel.plans.feed import validate_feed
from epipanel.plans.pipeline import Pipeline
from epipanel.sources.inputs import read_table
from epipanel.sources.scratch import stage
from epipanel.sources.store import Store

# 2^14 registers give distinct counts a standard error of about 0.8%.
DISTINCT_SKETCH_BITS = 14

PERCENTILES = (5, 25, 50, 75, 95)
# The relative rank error is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1_000

HEAVY_HITTER_MIN_SHARE = 0.015
# Enough counters to keep each code's count error below 0.1% of all rows.
HEAVY_HITTER_SKETCH_COUNTERS = 10_000

SAMPLE_ONE_IN = 10


def daily_code_sketches(feed_df: DataFrame) -> DataFrame:
    """Return the ``report_rows`` count and a HyperLogLog sketch of the reporting ``codes`` per date."""
    reports_df = validate_feed(feed_df).accepted.filter(
        finite(F.col("total_tests")) > 0
    )
    # Hash the codes first because the sketch ignores empty strings.
    code_sketch = F.hll_sketch_agg(F.xxhash64("iso_code"), DISTINCT_SKETCH_BITS)
    return reports_df.groupBy("date").agg(
        F.count("*").alias("report_rows"), code_sketch.alias("codes")
    )


def approx_reporting_codes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate how many distinct codes report tests per day, per week and overall, from stored daily sketches."""
    sketches_df = daily_code_sketches(read_table(spark, data_dir, "testing_feed"))
    daily_df = (
        Store(spark, output_dir)
        .publish(code_sketches=sketches_df)
        .read("code_sketches")
    )
    periods = {
        "day": F.col("date"),
        "week": week_start(F.col("date")),
        "all": F.lit(None).cast("date"),
    }
    unpivoted_df = daily_df.withColumns(periods).unpivot(
        daily_df.columns, list(periods), "period_kind", "period"
    )
    merged_df = unpivoted_df.groupBy("period_kind", "period").agg(
        F.coalesce("period", F.min("date")).alias("period_start"),
        F.sum("report_rows").alias("report_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("codes")).alias("approx_codes"),
    )
    return merged_df.drop("period")


def approx_growth_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the weekly growth ratio of confirmed cases across locations for each date.

    Global growth is dominated by the largest outbreaks. Percentiles show growth in a typical location.
    """
    history_df = (
        Pipeline.from_folder(spark, data_dir)
        .history()
        .filter(F.col("lag_7_confirmed") > 0)
    )
    ratio = F.col("confirmed") / F.col("lag_7_confirmed")
    fractions = [percentile / 100 for percentile in PERCENTILES]
    quantiles_df = history_df.groupBy("date").agg(
        F.count("*").alias("locations"),
        F.percentile_approx(ratio, fractions, PERCENTILE_ACCURACY).alias("ratios"),
    )
    bands = F.inline(F.arrays_zip(F.lit(list(PERCENTILES)), "ratios")).alias(
        "percentile", "weekly_ratio"
    )
    return quantiles_df.select("*", bands).select(
        "date", "percentile", "locations", "weekly_ratio"
    )


def approx_heavy_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters (codes with about 1.5% or more of the feed's rows) in one pass without shuffling rows.

    These codes have many reporters, whose rows are all summed into one test total.
    """
    with_code_df = read_table(spark, data_dir, "testing_feed").filter(
        F.isnotnull("iso_code")
    )
    # Request twice the maximum possible number of heavy hitters so that none is missed.
    k = round(2 / HEAVY_HITTER_MIN_SHARE)
    top_k = F.call_function(
        "approx_top_k", F.col("iso_code"), F.lit(k), F.lit(HEAVY_HITTER_SKETCH_COUNTERS)
    )
    summary_df = with_code_df.agg(
        top_k.alias("frequent"), F.count("*").alias("total_rows")
    )
    code_counts_df = summary_df.select(
        F.inline("frequent").alias("iso_code", "approx_rows"), "total_rows"
    )
    return code_counts_df.filter(
        F.col("approx_rows") >= HEAVY_HITTER_MIN_SHARE * F.col("total_rows")
    )


def sample_whole_series(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Return a deterministic 10% sample of locations, stratified by country group, with full series and weights.

    Locations are selected in seeded hash order, so partitioning and retries do not affect the sample.
    """
    history_df = Pipeline.from_folder(spark, data_dir).history("country_group")
    staged_df = stage(
        history_df.select(
            "lu_id", "date", "country_group", "confirmed", "tested", "active"
        ),
        "history",
    )
    hashed_df = (
        staged_df.select("lu_id", "country_group")
        .distinct()
        .withColumn("ticket", F.xxhash64(F.lit(seed), "lu_id"))
    )
    ranked_df = rank_within(
        stage(hashed_df, "tickets"),
        ["country_group"],
        "ticket",
        ["lu_id"],
        "draw",
        share_ties=False,
    )
    sample_size = F.ceil(F.col("group_size") / SAMPLE_ONE_IN)
    sampled_df = ranked_df.filter(F.col("draw") <= sample_size).select(
        "lu_id", (F.col("group_size") / sample_size).alias("weight")
    )
    return staged_df.join(sampled_df, "lu_id")

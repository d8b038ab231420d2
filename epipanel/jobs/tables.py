"""Jobs that build the core tables: case panel, dimension, test estimates, history and snapshot.

Jobs that write take an ``output_dir`` for their store, which defaults to a scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epipanel.operators.packed import align_series, unpack
from epipanel.plans.cases import LOCATION, cells, fill_province
from epipanel.plans.feed import (
    daily_totals,
    estimate_tests,
    rekey_by_location,
    validate_feed,
)
from epipanel.plans.history import sparse_history
from epipanel.plans.pipeline import Pipeline, detailed_rows, read_wide_rows
from epipanel.sources.inputs import Inputs, read_table
from epipanel.sources.store import Store


def clean_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the three wide tables into one panel keyed by metric, location and date.

    Rows for the same location are summed, empty cells count as 0, and rows without a country are dropped.
    Countries on the collapse list are rolled up to country level, because the three tables list
    different provinces for them and tests are reported per country.
    """
    return cells(Pipeline.from_folder(spark, data_dir).series())


def clean_series_detailed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the three wide tables to one row per cell, without filtering or aggregation.

    Use this view to trace a value back to the provider's data. Empty cells stay null.
    """
    series = fill_province(read_wide_rows(Inputs(spark, data_dir)).packed())
    return unpack(
        series, [F.col("source").alias("metric"), *LOCATION], cumulative="counts"
    )


def build_dimension(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the location dimension: lookup rows that have a series, with their ids, map names and groups."""
    dimension = Pipeline.from_folder(spark, data_dir).dimension()
    return Store(spark, output_dir).publish(dimension=dimension).read("dimension")


def conform_test_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate the feed to one test total per code and day, quarantining rows without a code or a valid date.

    Totals are summed over all reporters of a code, including duplicate rows. A total of 0 does not count as a report.
    """
    valid, invalid = validate_feed(read_table(spark, data_dir, "testing_feed"))
    Store(spark, output_dir).publish(quarantined_feed=invalid)
    return daily_totals(valid).withColumn("is_report", F.col("tested_reported") != 0)


def build_test_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate cumulative tests for every location and feed day from the sparse reports.

    Most countries report tests irregularly, but the positivity rate needs a value for every day.
    """
    pipeline = Pipeline.from_folder(spark, data_dir)
    return rekey_by_location(
        pipeline.locations(), estimate_tests(pipeline.feed_series()), pipeline.keys
    )


def build_daily_fact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the 27-column daily history: cases, outcomes, test estimates and their lags.

    There is one row per location and day covered by both providers. The lags are stored so that every
    dashboard measure is a ratio of simple sums.
    """
    history = Pipeline.from_folder(spark, data_dir).history()
    return Store(spark, output_dir).publish(history=history).read("history")


def latest_snapshot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the dashboard snapshot: the history rows for the latest date."""
    snapshot = Pipeline.from_folder(spark, data_dir).snapshot()
    return Store(spark, output_dir).publish(snapshot=snapshot).read("snapshot")


def build_sparse_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 16-column province-level history without the testing feed, keeping only rows with cases."""
    pipeline = Pipeline.from_folder(spark, data_dir)
    cases = align_series(
        detailed_rows(pipeline.inputs).sum_by(LOCATION), LOCATION, "full"
    )
    return sparse_history(pipeline.locations(), cases)

"""Data-quality reports on provider deliveries: header drift, quarantined rows and late revisions."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epipanel.functions.dates import utc_date
from epipanel.operators.latest import latest_per_key
from epipanel.operators.ranking import rank_within
from epipanel.plans.cases import CELL_KEY, METRICS, cells, validate_wide_rows
from epipanel.plans.deliveries import (
    FEED_FILES,
    GROUP_FILES,
    LOOKUP_FILES,
    WIDE_FILES,
    FileFormat,
)
from epipanel.plans.feed import validate_feed
from epipanel.plans.pipeline import province_series
from epipanel.plans.revisions import (
    REVISION_ORDER,
    add_starting_value,
    validate_cell_revisions,
)
from epipanel.session import run_concurrently
from epipanel.sources.inputs import Inputs, read_table
from epipanel.sources.scratch import stage

FILE_FORMATS = {
    "wide_files": WIDE_FILES,
    "lookup_files": LOOKUP_FILES,
    "feed_files": FEED_FILES,
    "group_files": GROUP_FILES,
}


def header_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the date columns of each metric's consecutive wide files, and count invalid or duplicate headers.

    Dropped dates or reformatted headers are the first sign that a provider changed its file format.
    """
    empty_dates = F.array().cast("array<date>")
    header_dates = F.coalesce("days", empty_dates)
    header_summary = WIDE_FILES.files(
        read_table(spark, data_dir, "raw_file_lines")
    ).select(
        "file_id",
        F.col("file_kind").alias("metric"),
        F.size(header_dates).alias("headers"),
        F.array_distinct(F.array_compact(header_dates)).alias("own"),
    )
    # A lag window partitioned by metric would put a third of all files in one task. Self-join on rank instead.
    files = stage(header_summary, "headers")
    file_ranks = rank_within(
        files.select("metric", "file_id"), ["metric"], "file_id", ["file_id"], "place"
    )
    ranked_files = files.join(
        stage(file_ranks.select("file_id", "place"), "places"), "file_id"
    )
    previous_files = ranked_files.select(
        "metric", (F.col("place") + 1).alias("place"), F.col("own").alias("previous")
    )
    current_dates = F.col("own")
    previous_dates = F.coalesce("previous", empty_dates)
    return ranked_files.join(previous_files, ["metric", "place"], "left").select(
        "file_id",
        "metric",
        F.size(current_dates).cast("long").alias("days"),
        F.array_min(current_dates).alias("first_date"),
        F.array_max(current_dates).alias("last_date"),
        (F.col("headers") - F.size(current_dates)).cast("long").alias("bad_headers"),
        F.size(F.array_except(current_dates, previous_dates))
        .cast("long")
        .alias("days_added"),
        F.size(F.array_except(previous_dates, current_dates))
        .cast("long")
        .alias("days_removed"),
    )


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that the jobs would quarantine, by input and reason, without running a load."""
    inputs = Inputs(spark, data_dir)
    raw_lines = inputs["raw_file_lines"]

    def get_rejected_lines(file_format: FileFormat) -> DataFrame:
        return file_format.rows(
            raw_lines, stage(file_format.files(raw_lines), "files")
        ).rejected

    rejected_lines = run_concurrently(
        spark,
        *(
            partial(get_rejected_lines, file_format)
            for file_format in FILE_FORMATS.values()
        ),
    )
    rejected_by_source = {
        **{
            f"wide_{metric}": validate_wide_rows(inputs[f"wide_{metric}"]).rejected
            for metric in METRICS
        },
        **{
            name: validate_feed(inputs[name]).rejected
            for name in ("testing_feed", "feed_revisions")
        },
        "series_revisions": validate_cell_revisions(
            inputs["series_revisions"]
        ).rejected,
        **dict(zip(FILE_FORMATS, rejected_lines, strict=True)),
    }
    reasons = (
        df.select(F.lit(source).alias("source"), "reason")
        for source, df in rejected_by_source.items()
    )
    return (
        reduce(DataFrame.union, reasons)
        .groupBy("source", "reason")
        .agg(F.count("*").alias("rejected_rows"))
    )


def revision_maturity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the frequency and magnitude of revisions to published counts, by age in whole weeks.

    This shows how many recent weeks the dashboard should mark as provisional. ``published_cells`` counts
    the cells that had a given age at any point in the log's date range. Each revision is attributed to its
    cell's age when it was issued. ``revised_share`` is the fraction of those cells that were revised, and
    ``moved_share`` is their total absolute change from the published counts, relative to the total
    published count of all cells of that age.
    """
    inputs = Inputs(spark, data_dir)
    valid_revisions = validate_cell_revisions(
        inputs["series_revisions"]
    ).accepted.fillna({"cumulative": 0})
    issue_date = utc_date(F.col("issued_at"))
    series = stage(province_series(inputs), "series")

    def compute_age_weeks(as_of: Column) -> Column:
        return F.floor(F.datediff(as_of, "date") / 7)

    with_age = valid_revisions.distinct().withColumn(
        "age_weeks", compute_age_weeks(issue_date)
    )
    latest_revisions = latest_per_key(
        with_age,
        [*CELL_KEY, "age_weeks"],
        REVISION_ORDER,
        F.count("*").alias("revisions"),
    )
    change = F.col("cumulative") - F.col("starting_value")
    revised_cells = add_starting_value(latest_revisions, series).dropna(
        subset=["starting_value"]
    )
    group_columns = ["metric", "age_weeks"]
    revision_stats = revised_cells.groupBy(*group_columns).agg(
        F.sum("revisions").alias("revisions"),
        F.count("*").alias("revised_cells"),
        F.count_if(change > 0).alias("raised_cells"),
        F.count_if(change < 0).alias("lowered_cells"),
        F.sum(F.abs(change)).alias("moved"),
    )

    log_date_bounds = (
        F.lit(day).cast("date")
        for day in valid_revisions.agg(F.min(issue_date), F.max(issue_date)).first()
    )
    aggregates = F.count("*").alias("cells"), F.sum(F.abs("cumulative")).alias(
        "counted"
    )
    daily_stats = cells(series).groupBy("metric", "date").agg(*aggregates)
    exploded_by_age = daily_stats.withColumn(
        "age_weeks", F.explode(F.sequence(*map(compute_age_weeks, log_date_bounds)))
    )
    published_stats = exploded_by_age.groupBy(*group_columns).agg(
        F.sum("cells").alias("published_cells"), F.sum("counted").alias("counted")
    )
    rates = {
        "revised_share": F.col("revised_cells") / F.col("published_cells"),
        "moved_share": F.try_divide("moved", "counted"),
    }
    return (
        published_stats.join(revision_stats, group_columns, "left")
        .fillna(0)
        .withColumns(rates)
        .drop("moved", "counted")
    )

"""Validate and deduplicate both providers' revisions, and apply them to the pipeline's inputs."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epipanel.functions.dates import utc_date
from epipanel.functions.numbers import finite_or_zero
from epipanel.operators.latest import latest_per_key
from epipanel.operators.packed import apply_deltas, disable_broadcast, value_on
from epipanel.operators.screening import (
    ValidationResult,
    with_pushdown_barrier,
    validate_rows,
)
from epipanel.plans.cases import CELL_KEY, LOCATION, METRICS, collapse, fill_province
from epipanel.plans.feed import (
    REPORTER_DAY_KEY,
    add_hot_key_salt,
    repartition_by_code_day,
    code_bucket_columns,
    daily_totals,
    validate_feed,
    sum_tests,
)
from epipanel.plans.pipeline import Pipeline, read_rows_to_collapse
from epipanel.sources.inputs import Inputs
from epipanel.sources.scratch import stage_bucketed

# Ordering that determines the latest revision. It ignores arrival time, so results do not depend on batching.
REVISION_ORDER = ("issued_at", "revision_id")


def validate_cell_revisions(revisions: DataFrame) -> ValidationResult:
    """Accept series revisions with a valid cell key: a known metric, a country and a date."""
    rejection_rules = {
        "unknown_metric": F.isnull("metric") | ~F.col("metric").isin(*METRICS),
        "missing_country": F.isnull("country_region"),
        "missing_date": F.isnull("series_date"),
    }
    accepted, rejected = validate_rows(revisions, rejection_rules)
    valid_revisions = fill_province(accepted).withColumnRenamed("series_date", "date")
    return ValidationResult(
        valid_revisions.select(*CELL_KEY, "cumulative", *REVISION_ORDER), rejected
    )


def latest_cell_revisions(
    valid_revisions: DataFrame, *extra_aggregates: Column
) -> DataFrame:
    """Return the latest revision for each cell. A null value is treated as 0, like any empty cell."""
    return latest_per_key(
        valid_revisions.fillna({"cumulative": 0}),
        CELL_KEY,
        REVISION_ORDER,
        *extra_aggregates
    )


def latest_report_revisions(valid_revisions: DataFrame) -> DataFrame:
    """Return the latest revision per reporter-day. Withdrawals remain as tombstones to supersede older revisions."""
    total_tests = finite_or_zero(F.col("total_tests")).alias("total_tests")
    revisions = valid_revisions.select(
        *REPORTER_DAY_KEY, total_tests, "withdrawn", *REVISION_ORDER
    )
    return latest_per_key(revisions, REPORTER_DAY_KEY, REVISION_ORDER)


def aggregate_reporter_days(
    feed: DataFrame, width: int | None = None, hot_hashes: Sequence[int] = ()
) -> DataFrame:
    """Aggregate valid feed rows to the grain of their revisions: code, reporter and date.

    If ``width`` is set, aggregate in that many hash buckets, keyed by ``code_bucket_columns(hot_hashes)``.
    """
    valid_feed = add_hot_key_salt(validate_feed(feed).accepted, hot_hashes)
    bucket_columns = code_bucket_columns(hot_hashes)
    repartitioned = (
        repartition_by_code_day(valid_feed, feed, width, bucket_columns)
        if width
        else valid_feed
    )
    return repartitioned.groupBy(
        *dict.fromkeys([*REPORTER_DAY_KEY, *bucket_columns])
    ).agg(sum_tests().alias("total_tests"))


def add_empty_revision_columns(rows: DataFrame) -> DataFrame:
    """Add null ``issued_at`` and ``revision_id`` columns to mark baseline rows as unrevised."""
    return rows.withColumns(
        {
            "issued_at": F.lit(None).cast("timestamp"),
            "revision_id": F.lit(None).cast("long"),
        }
    )


def baseline_reports(
    feed: DataFrame, width: int | None = None, hot_hashes: Sequence[int] = ()
) -> DataFrame:
    """Return the feed's reporter-day totals with the same columns as ``latest_report_revisions``."""
    return add_empty_revision_columns(
        aggregate_reporter_days(feed, width, hot_hashes).withColumn(
            "withdrawn", F.lit(False)
        )
    )


def pick_starting_value(joined: DataFrame) -> DataFrame:
    """Replace the packed series columns joined to each cell with that cell's ``starting_value``."""
    metric_series = F.coalesce(
        *(F.when(F.col("metric") == metric, F.col(metric)) for metric in METRICS)
    )
    value = value_on(F.col("_own.days"), F.col("_own.counts"), F.col("date"))
    return with_pushdown_barrier(
        joined.withColumn("_own", metric_series), starting_value=value
    ).drop("_own", *METRICS)


def add_starting_value(distinct_cells: DataFrame, series: DataFrame) -> DataFrame:
    """Add ``starting_value`` (null if absent) to each distinct cell, without unpacking unrevised cells."""
    return pick_starting_value(
        distinct_cells.join(disable_broadcast(series), list(LOCATION), "left")
    )


def cell_changes(
    latest_revisions: DataFrame, series: DataFrame, previous_value: Column | None = None
) -> DataFrame:
    """Compute each revised cell's ``change`` from its previously revised value, or else its value in ``series``.

    A revision overwrites one province's cell. Deltas are additive like the cells themselves,
    so a collapsed country can be corrected without reading its other provinces.
    """
    old_value = F.coalesce(F.lit(previous_value), "starting_value", F.lit(0))
    return add_starting_value(latest_revisions, series).select(
        *CELL_KEY, (F.col("cumulative") - old_value).alias("change")
    )


def filter_to_first_issue_day(
    series_log: DataFrame, feed_log: DataFrame
) -> list[DataFrame]:
    """Filter both logs to revisions issued on or before the UTC date of the first series revision."""
    (first_day,) = series_log.agg(utc_date(F.min("issued_at"))).first()
    return [
        log.filter(utc_date(F.col("issued_at")) <= F.lit(first_day))
        for log in (series_log, feed_log)
    ]


def series_changes(changes: DataFrame) -> DataFrame:
    """Aggregate cell changes into a map from date to total ``change``, per location and metric."""
    daily_changes = changes.groupBy(*CELL_KEY).agg(F.sum("change").alias("change"))

    def build_change_map(metric: str) -> Column:
        entries = F.collect_list(
            F.when(F.col("metric") == metric, F.struct("date", "change"))
        )
        return F.when(F.size(entries) > 0, F.map_from_entries(entries)).alias(metric)

    return daily_changes.groupBy(*LOCATION).agg(*map(build_change_map, METRICS))


def location_changes(
    latest_revisions: DataFrame,
    series: DataFrame,
    provinces: DataFrame,
    listed: DataFrame,
    previous_value: Column | None = None,
) -> DataFrame:
    """Compute ``series_changes`` against ``provinces`` for the ``listed`` countries and ``series`` for the rest.

    Only cells of listed countries are re-keyed. The rest are aggregated using the partitioning of the series join.
    """
    listed_revisions, unlisted_revisions = (
        latest_revisions.join(listed, "country_region", how)
        for how in ("left_semi", "left_anti")
    )
    collapsed = series_changes(
        collapse(cell_changes(listed_revisions, provinces, previous_value), listed)
    )
    return series_changes(
        cell_changes(unlisted_revisions, series, previous_value)
    ).unionByName(collapsed)


@dataclass
class RevisedPipeline(Pipeline):
    """A pipeline that applies both providers' latest revisions to its inputs."""

    cell_winners: DataFrame
    report_winners: DataFrame

    @classmethod
    def from_logs(
        cls, inputs: Inputs, series_revisions: DataFrame, feed_revisions: DataFrame
    ) -> "RevisedPipeline":
        """Create a pipeline from raw revision logs, which may contain duplicate, out-of-order or invalid rows."""
        latest_revisions = latest_cell_revisions(
            validate_cell_revisions(series_revisions).accepted
        )
        return cls(
            inputs,
            latest_revisions,
            latest_report_revisions(validate_feed(feed_revisions).accepted),
        )

    def series(self) -> DataFrame:
        return self._revised_series

    def series_days(self) -> DataFrame:
        return self._revised_series

    def reporting(self) -> DataFrame:
        return self._revised_series.filter(F.isnotnull("confirmed.days")).select(
            *LOCATION
        )

    def feed_totals(self) -> DataFrame:
        feed = self.inputs["testing_feed"]
        baseline = validate_feed(feed).accepted.select(*REPORTER_DAY_KEY, "total_tests")
        revisions = self.report_winners.select(
            *REPORTER_DAY_KEY, "total_tests", "withdrawn"
        )
        combined = repartition_by_code_day(
            baseline.unionByName(revisions, allowMissingColumns=True),
            feed,
            self.feed_width,
        )
        revised_total = F.max(
            F.when(F.isnotnull("withdrawn"), finite_or_zero(F.col("total_tests")))
        )
        reports = combined.groupBy(*REPORTER_DAY_KEY).agg(
            F.coalesce(revised_total, sum_tests()).alias("total_tests"),
            F.max("withdrawn").alias("withdrawn"),
        )
        return daily_totals(reports.filter(~F.col("withdrawn").eqNullSafe(True)))

    def audit_tables(self) -> dict[str, DataFrame]:
        applied = {
            "applied_series_revisions": self.cell_winners,
            "applied_feed_revisions": self.report_winners,
        }
        return {**super().audit_tables(), **applied}

    @cached_property
    def _revised_series(self) -> DataFrame:
        series = super().series()
        provinces = read_rows_to_collapse(self.inputs).sum_by(LOCATION)
        num_buckets = self.cases_width
        changes = location_changes(
            self.cell_winners, series, provinces, self.inputs["collapse_list"]
        )
        revised = apply_deltas(
            series, changes.repartition(num_buckets, *LOCATION), LOCATION
        )
        return stage_bucketed(revised, "revised-series", LOCATION, num_buckets)

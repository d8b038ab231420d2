"""Build the derived tables from the input tables. This is the entry point for jobs and reports."""

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epipanel.operators.joins import measure_keys
from epipanel.operators.packed import align_series
from epipanel.operators.wide import WideRows, parse_day_columns
from epipanel.plans.cases import (
    LOCATION,
    METRICS,
    WIDE_TABLES,
    collapse,
    located,
    validate_wide_rows,
    drop_collapsed_provinces,
)
from epipanel.plans.dimension import (
    DIMENSION_COLUMNS,
    LookupKeys,
    add_country_group,
    add_map_name,
    assign_lookup_ids,
)
from epipanel.plans.feed import (
    repartition_by_code_day,
    daily_totals,
    estimate_tests,
    validate_feed,
)
from epipanel.plans.history import (
    HISTORY_COLUMNS,
    bucketed_history,
    daily_history,
    latest_snapshot,
)
from epipanel.session import (
    run_concurrently,
    get_shuffle_partitions,
    estimate_partitions,
)
from epipanel.sources.inputs import Inputs


def read_wide_rows(inputs: Inputs, metrics: Sequence[str] = METRICS) -> WideRows:
    """Read all raw rows from the wide tables of the given metrics."""
    return WideRows.stack(
        {metric: inputs[f"wide_{metric}"] for metric in metrics}, LOCATION
    )


def detailed_rows(inputs: Inputs, metrics: Sequence[str] = METRICS) -> WideRows:
    """Return the wide rows that have a location, at province grain."""
    return read_wide_rows(inputs, metrics).transform(located)


def collapsed_rows(inputs: Inputs, metrics: Sequence[str] = METRICS) -> WideRows:
    """Return the wide rows that have a location, treating each country in the collapse list as one location."""
    return detailed_rows(inputs, metrics).transform(collapse, inputs["collapse_list"])


def province_series(inputs: Inputs, width: int | None = None) -> DataFrame:
    """Return one row per province, with a packed series column per metric. No country is collapsed.

    If ``width`` is set, aggregate in that many hash buckets with a single shuffle, unless a province is a hot key.
    """
    wide = detailed_rows(inputs)
    if width and not measure_keys(wide.rows, LOCATION)[0].parts:
        wide = wide.transform(lambda df: df.repartition(width, *LOCATION))
    return wide.sum_by(LOCATION)


def read_rows_to_collapse(inputs: Inputs) -> WideRows:
    """Read the wide rows of the countries in the collapse list, still at province grain."""
    collapse_list = inputs["collapse_list"]
    return detailed_rows(inputs).transform(
        lambda df: df.join(collapse_list, "country_region", "left_semi")
    )


def confirmed_series(inputs: Inputs) -> DataFrame:
    """Return confirmed cases as one packed series per location, with the collapse list applied."""
    return (
        collapsed_rows(inputs, ["confirmed"])
        .sum_by(LOCATION)
        .select(*LOCATION, "confirmed.*")
    )


@dataclass
class Pipeline:
    """Builds the dashboard's tables from one set of inputs. Each table reads only the inputs it needs."""

    inputs: Inputs

    @staticmethod
    def from_folder(spark: SparkSession, data_dir: str) -> "Pipeline":
        """Create a pipeline over the Parquet tables in ``data_dir``."""
        return Pipeline(Inputs(spark, data_dir))

    def series(self) -> DataFrame:
        """Return one row per location, with a packed series column per metric."""
        return collapsed_rows(self.inputs).sum_in_buckets(LOCATION, self.cases_width)

    def series_days(self) -> DataFrame:
        """Like ``series``, for callers that need only the ``days``."""
        return collapsed_rows(self.inputs).days_by(LOCATION)

    def reporting(self) -> DataFrame:
        """Return the distinct locations that have a series of confirmed cases."""
        return (
            collapsed_rows(self.inputs, ["confirmed"]).rows.select(*LOCATION).distinct()
        )

    def feed_totals(self) -> DataFrame:
        """Sum reported tests per code and date, using more partitions than the session default if needed."""
        feed = self.inputs["testing_feed"]
        valid_feed = validate_feed(feed).accepted
        fits_default_partitions = self.feed_width <= get_shuffle_partitions(
            self.inputs.spark
        )
        return daily_totals(
            valid_feed
            if fits_default_partitions
            else repartition_by_code_day(valid_feed, feed, self.feed_width)
        )

    def feed_series(self) -> DataFrame:
        """Repartition ``feed_totals`` by code for window functions, with partitions sized to fit task memory."""
        return self.feed_totals().repartition(self.feed_width, "iso_code")

    def locations(self, *attributes: str) -> DataFrame:
        """Return the ``numbered_lookup`` rows that have a series, with map name and country group if requested."""
        lookup, keys, reporting = self._declare(
            lambda: self.numbered_lookup, lambda: self.keys, self.reporting
        )
        return self._describe(
            keys.location.join(lookup, reporting, ["uid"], "left_semi"), attributes
        )

    def dimension(self) -> DataFrame:
        """Return the full location dimension."""
        return self.locations(*DIMENSION_COLUMNS).select(*DIMENSION_COLUMNS)

    def history(
        self,
        *attributes: str,
        locations: DataFrame | None = None,
        width: int | None = None,
    ) -> DataFrame:
        """Build the daily history with dimension ``attributes``, for all or the given locations, in ``width`` partitions."""
        # The join with the cases already drops lookup rows that have no series.
        lookup, keys, cases, totals, num_partitions = self._declare(
            lambda: self.numbered_lookup if locations is None else locations,
            lambda: self.keys,
            lambda: align_series(self.series(), LOCATION),
            self.feed_totals,
            lambda: width or self.width,
        )
        estimates = estimate_tests(totals.repartition(num_partitions, "iso_code"))
        return daily_history(
            self._describe(lookup, attributes),
            cases,
            estimates,
            keys,
            num_partitions,
            attributes,
        )

    def history_in_buckets(self, dimension: DataFrame) -> DataFrame:
        """Build the daily history for a materialized dimension, in ``width`` hash buckets by ``lu_id``."""
        series, totals, num_buckets = self._declare(
            self.series, self.feed_totals, lambda: self.width
        )
        return bucketed_history(
            dimension, align_series(series, LOCATION), totals, self.keys, num_buckets
        )

    def snapshot(self, *attributes: str, until: dt.date | None = None) -> DataFrame:
        """Return the history rows for the latest date, or the latest date on or before ``until``."""
        history = self.history(*dict.fromkeys(["iso3", *attributes]))
        filtered = history.filter(F.col("date") <= until) if until else history
        return latest_snapshot(filtered).select(*HISTORY_COLUMNS, *attributes)

    def restricted_to(self, country: str | None, iso_code: str | None) -> "Pipeline":
        """Return a pipeline whose scans are filtered to one country and ISO code, with the same history for those."""
        tables = {
            name: self.inputs[name].filter(F.col("country_region") == country)
            for name in WIDE_TABLES
        }
        feed = self.inputs["testing_feed"].filter(F.col("iso_code") == iso_code)
        return replace(self, inputs=self.inputs.replacing(**tables, testing_feed=feed))

    def audit_tables(self) -> dict[str, DataFrame]:
        """Return the rejected input rows that a run stores alongside its outputs, keyed by table name."""
        return {
            "quarantined_feed": validate_feed(self.inputs["testing_feed"]).rejected,
            "quarantined_series": validate_wide_rows(
                read_wide_rows(self.inputs).packed()
            ).rejected,
        }

    @cached_property
    def numbered_lookup(self) -> DataFrame:
        """The lookup rows that could have a series, with ``lu_id`` assigned if the input lacks that column."""
        lookup = self.inputs["location_lookup"]
        with_ids = lookup if "lu_id" in lookup.columns else assign_lookup_ids(lookup)
        return drop_collapsed_provinces(with_ids, self.inputs["collapse_list"])

    @cached_property
    def keys(self) -> LookupKeys:
        """The skew-aware join keys for joining other tables to locations."""
        lookup = located(self.inputs["location_lookup"])
        return LookupKeys.measure(
            drop_collapsed_provinces(lookup, self.inputs["collapse_list"])
        )

    @cached_property
    def feed_width(self) -> int:
        """The number of partitions needed for the feed's row count."""
        return estimate_partitions(
            self.inputs.spark, self.inputs["testing_feed"].count()
        )

    @cached_property
    def cases_width(self) -> int:
        """The number of partitions needed for one row per location and date."""
        wide = self.inputs["wide_confirmed"]
        return estimate_partitions(
            self.inputs.spark, wide.count() * len(parse_day_columns(wide))
        )

    @property
    def width(self) -> int:
        """The number of partitions needed for the history."""
        return max(self._declare(lambda: self.feed_width, lambda: self.cases_width))

    def _declare(self, *builders: Callable[[], Any]) -> list[Any]:
        # Building a plan triggers small jobs that read schemas and count keys, so run the builders concurrently.
        return run_concurrently(self.inputs.spark, *builders)

    def _describe(self, locations: DataFrame, attributes: Sequence[str]) -> DataFrame:
        missing_attributes = set(attributes) - set(locations.columns)
        if "country_group" in missing_attributes:
            locations = add_country_group(
                locations, self.inputs["country_groups"], self.keys
            )
        if "country_region_map" in missing_attributes:
            locations = add_map_name(locations, self.inputs["map_aliases"])
        return locations

"""Dashboard measures for any filter and grouping, computed from a published version only."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epipanel.functions.measures import growth_measures, positivity_measures
from epipanel.jobs.refresh import write_tables
from epipanel.plans.cases import LOCATION
from epipanel.plans.history import HISTORY_COLUMNS
from epipanel.plans.pipeline import Pipeline
from epipanel.sources.store import Store, Version

# Predefined dashboard views as (table, filter, grouping columns).
SELECTIONS = {
    "map": ("history", None, ["country_region_map"]),
    "reported": ("history", "tested_is_extrapolated = 0", []),
    "large_now": ("snapshot", "population >= 1000000", ["country_group"]),
}


@dataclass(frozen=True)
class Published:
    """Adapter that exposes a published version's history and snapshot with the same interface as ``Pipeline``."""

    version: Version

    @property
    def width(self) -> int:
        """The number of partitions that the history needs."""
        return self.version.tables["history"].buckets

    def history(self, *attributes: str) -> DataFrame:
        """Return the daily history with the given dimension ``attributes``."""
        return self.described("history").select(*HISTORY_COLUMNS, *attributes)

    def snapshot(self, *attributes: str) -> DataFrame:
        """Return the history rows for the latest date."""
        return self.described("snapshot").select(*HISTORY_COLUMNS, *attributes)

    def described(self, table: str) -> DataFrame:
        """Return the history or snapshot table enriched with all dimension columns.

        Grouping the dimension by its key lets Spark eliminate the join when a query uses none of its columns.
        """
        dimension_df = self.version.read("dimension").drop(*LOCATION)
        attributes_df = dimension_df.groupBy("lu_id").agg(
            *(F.first(name).alias(name) for name in dimension_df.columns[1:])
        )
        return self.version.read_bucketed(table).join(attributes_df, "lu_id", "left")


def measures(
    version: Version,
    table: str,
    where: Column | str | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate the ``locations`` count and all growth and positivity measures per date and ``by`` columns.

    ``table`` is ``history`` or ``snapshot``, and ``where`` is any predicate on its columns or the
    dimension's. Lags are precomputed, so filtering does not affect them.
    """
    grouped = (
        Published(version)
        .described(table)
        .filter("true" if where is None else where)
        .groupBy(*by, "date")
    )
    return grouped.agg(
        F.count("*").alias("locations"), *growth_measures(), *positivity_measures()
    )


def measures_from_published(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the measures for the predefined dashboard views from the store's current version.

    If the store is empty, the dashboard tables are first built from the inputs, without validation.
    """
    store = Store(spark, output_dir)
    if store.current() is None:
        draft = store.begin()
        write_tables(Pipeline.from_folder(spark, data_dir), draft)
        draft.commit()
    version = store.latest()

    def query_selection(
        name: str, table: str, where: str | None, by: Sequence[str]
    ) -> DataFrame:
        measures_df = measures(version, table, where, by)
        member = F.concat_ws("", *by).alias("member")
        return measures_df.select(
            F.lit(name).alias("selection"), member, *measures_df.columns[len(by) :]
        )

    return reduce(
        DataFrame.union,
        (query_selection(name, *selection) for name, selection in SELECTIONS.items()),
    )

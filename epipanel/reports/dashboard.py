"""Dashboard reports: growth, positivity, outcomes, the map layer, rankings and the location drilldown.

By default, a report computes the history from the inputs. If ``published_dir`` is set, it reads that
store's current version instead and does not read the inputs.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epipanel.functions import measures
from epipanel.functions.numbers import positive_or_null
from epipanel.operators.series import date_window, position
from epipanel.operators.sums import group_for_sums
from epipanel.plans.cases import LOCATION
from epipanel.plans.pipeline import Pipeline
from epipanel.reports.published import Published
from epipanel.sources.scratch import stage
from epipanel.sources.store import Store

# Maps each aggregation level to the column that identifies its members. The global total has only one member.
LEVELS = {"total": None, "group": "country_group", "country": "country_region"}

# Growth rates based on fewer cases than this are too noisy to rank.
MIN_RANKED_CASES = 100
RANKED_COUNTRIES = 10


def aggregate_by_level(
    df: DataFrame, dimensions: Sequence[str], aggregates: Sequence[Column]
) -> DataFrame:
    """Aggregate per ``level``, ``member`` and the dimensions, for all levels in one pass and one shuffle."""
    return _explode_levels(df).groupBy("level", "member", *dimensions).agg(*aggregates)


def aggregate_daily_by_level(
    tables: Pipeline | Published,
    count_columns: Sequence[str],
    aggregates: Sequence[Column],
) -> DataFrame:
    """Like ``aggregate_by_level`` for every date of the history, with the partition count scaled to its size.

    The aggregates may only sum ``count_columns``: history columns, or ``locations``, which is 1 on each row.
    """
    exploded = _explode_levels(
        tables.history("country_group").withColumn("locations", F.lit(1).cast("long"))
    )
    return group_for_sums(
        exploded, ["level", "member", "date"], count_columns, tables.width
    ).agg(*aggregates)


def growth_latest(
    spark: SparkSession, data_dir: str, published_dir: str | None = None
) -> DataFrame:
    """Return the eight current growth measures for the world, each country group and each country."""
    snapshot = _tables(spark, data_dir, published_dir).snapshot("country_group")
    return aggregate_by_level(snapshot, [], measures.growth_measures())


def growth_history(
    spark: SparkSession, data_dir: str, published_dir: str | None = None
) -> DataFrame:
    """Return the eight growth measures per date for the world, each country group and each country."""
    tables = _tables(spark, data_dir, published_dir)
    return aggregate_daily_by_level(
        tables, _with_lag_names(*measures.GROWTH_METRICS), measures.growth_measures()
    )


def positivity_latest(
    spark: SparkSession, data_dir: str, published_dir: str | None = None
) -> DataFrame:
    """Return the three current test positivity rates for the world, each country group and each country."""
    snapshot = _tables(spark, data_dir, published_dir).snapshot("country_group")
    return aggregate_by_level(snapshot, [], measures.positivity_measures())


def positivity_history(
    spark: SparkSession, data_dir: str, published_dir: str | None = None
) -> DataFrame:
    """Return the three test positivity rates per date for the world, each country group and each country."""
    tables = _tables(spark, data_dir, published_dir)
    return aggregate_daily_by_level(
        tables, _with_lag_names("confirmed", "tested"), measures.positivity_measures()
    )


def outcome_breakdown_history(
    spark: SparkSession, data_dir: str, published_dir: str | None = None
) -> DataFrame:
    """Break confirmed cases down into active, recovered, probably recovered and deaths, per date and level.

    The four categories sum to the confirmed cases. A location only contributes to dates on which it has a row.
    """
    count_columns = [
        "locations",
        "confirmed",
        "active",
        "recovered",
        "probably_recovered",
        "deaths",
    ]
    fatality_ratio = F.try_divide(F.sum("deaths"), F.sum("confirmed")).alias(
        "fatality_ratio"
    )
    return aggregate_daily_by_level(
        _tables(spark, data_dir, published_dir),
        count_columns,
        [*_sums(*count_columns), fatality_ratio],
    )


def estimated_tests_share_history(
    spark: SparkSession, data_dir: str, published_dir: str | None = None
) -> DataFrame:
    """Return the modelled share of each group's test count, and a positivity rate from reported counts only.

    The ``solid_*`` columns cover rows with tests reported both on that row and seven rows earlier.
    """
    is_estimated = F.col("tested_is_extrapolated") == 1
    has_both_reports = (
        ~is_estimated
        & (F.col("lag_7_tested_is_extrapolated") == 0)
        & (F.col("lag_7_tested") > 0)
    )
    history = _tables(spark, data_dir, published_dir).history("country_group")
    return history.groupBy("country_group", "date").agg(
        F.count("*").alias("locations"),
        F.count_if(is_estimated).alias("estimated_locations"),
        *_sums("tested", "tested_extrapolated"),
        F.try_divide(F.sum("tested_extrapolated"), F.sum("tested")).alias(
            "extrapolated_share"
        ),
        F.count_if(has_both_reports).alias("solid_locations"),
        measures.aggregate_positivity_rate(7, where=has_both_reports).alias(
            "solid_positivity_week"
        ),
    )


def map_layer(
    spark: SparkSession, data_dir: str, published_dir: str | None = None
) -> DataFrame:
    """Return current counts and rates per 100,000 people, grouped by each country's map name.

    Locations with an unknown population are included in the counts but excluded from the rates.
    """
    count_columns = ("confirmed", "active", "deaths")
    population = F.sum(positive_or_null(F.col("population")))
    rates = [
        measures.per_100k(
            F.sum(F.when(F.col("population") > 0, F.col(name))), population
        ).alias(f"{name}_per_100k")
        for name in count_columns
    ]
    snapshot = _tables(spark, data_dir, published_dir).snapshot(
        "country_region_map", "population"
    )
    return snapshot.groupBy("country_region_map").agg(
        F.count("*").alias("locations"),
        *_sums(*count_columns),
        population.alias("population"),
        *rates,
    )


def location_drilldown(
    spark: SparkSession, data_dir: str, lu_id: int | None = None
) -> DataFrame:
    """Return one location's daily series with new cases, deaths and tests. Defaults to the largest outbreak.

    The first row reports its cumulative counts as new, so the new cases sum to the final cumulative count.
    """
    pipeline = Pipeline.from_folder(spark, data_dir)
    key_columns = ["lu_id", "iso3", *LOCATION]
    if lu_id is None:
        selected = (
            pipeline.history("iso3")
            .orderBy(F.desc("date"), F.desc("confirmed"), "lu_id")
            .limit(1)
        )
    else:
        selected = pipeline.numbered_lookup.filter(F.col("lu_id") == lu_id)
    location = stage(selected.select(*key_columns), "location")
    daily_deltas = [
        (F.col(name) - F.col(f"lag_1_{name}")).alias(f"new_{name}")
        for name in ("confirmed", "deaths", "tested")
    ]
    series_position = position(date_window("iso3", "lu_id")).alias("series_position")
    country, iso_code = location.select("country_region", "iso3").first() or (
        None,
        None,
    )
    history = pipeline.restricted_to(country, iso_code).history(
        "iso3", locations=location
    )
    value_columns = ["confirmed", "active", "tested", "tested_is_extrapolated"]
    return history.select(
        "lu_id", *LOCATION, "date", series_position, *value_columns, *daily_deltas
    )


def fastest_growing_countries(
    spark: SparkSession, data_dir: str, published_dir: str | None = None
) -> DataFrame:
    """Return the top ten countries per date by growth in confirmed cases over the past week.

    A country needs at least 100 cases at both the start and end of the week. Ties are broken by name.
    """
    current = F.col("confirmed")
    week_ago = F.col("lag_7_confirmed")
    history = _tables(spark, data_dir, published_dir).history()
    countries = history.groupBy("date", "country_region").agg(
        *_sums("confirmed", "lag_7_confirmed")
    )
    # Spark pushes the rank limit down into each task, before the shuffle by date.
    rank = F.row_number().over(
        Window.partitionBy("date").orderBy(
            (current / week_ago).desc(), "country_region"
        )
    )
    ranked = countries.filter(
        F.least(current, week_ago) >= MIN_RANKED_CASES
    ).withColumn("growth_rank", rank)
    return ranked.filter(F.col("growth_rank") <= RANKED_COUNTRIES).select(
        "date",
        "growth_rank",
        "country_region",
        current,
        week_ago,
        measures.growth_rate(current, week_ago, 7).alias("growth_week"),
        measures.doubling_days(current, week_ago, 7).alias("doubling_days"),
    )


def _tables(
    spark: SparkSession, data_dir: str, published_dir: str | None
) -> Pipeline | Published:
    return (
        Published(Store(spark, published_dir).latest())
        if published_dir
        else Pipeline.from_folder(spark, data_dir)
    )


def _explode_levels(df: DataFrame) -> DataFrame:
    memberships = [
        F.struct(
            F.lit(level).alias("level"),
            (F.col(column) if column else F.lit("")).alias("member"),
        )
        for level, column in LEVELS.items()
    ]
    return df.select("*", F.inline(F.array(*memberships)))


def _with_lag_names(*names: str) -> list[str]:
    return [
        *names,
        *(
            f"lag_{offset}_{name}"
            for offset in measures.PERIODS.values()
            for name in names
        ),
    ]


def _sums(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]

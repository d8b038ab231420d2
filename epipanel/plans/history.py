"""Build the dashboard's daily history, its latest snapshot, and the province-level variant."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from epipanel.functions.measures import PERIODS, active_cases, probably_recovered
from epipanel.operators.latest import filter_to_max
from epipanel.operators.packed import day_index, disable_broadcast
from epipanel.operators.series import add_lags, date_window
from epipanel.plans.cases import LOCATION, METRICS
from epipanel.plans.dimension import LookupKeys
from epipanel.plans.feed import CODE_DAY_KEY, TEST_COLUMNS, bucketed_estimates
from epipanel.sources.scratch import stage

# A case without a reported outcome counts as recovered after this many history rows.
RESOLUTION_ROWS = 21

LAG_ROWS = tuple(PERIODS.values())
LAGGED_COLUMNS = (*METRICS, "tested", "active", "tested_is_extrapolated")
VALUE_COLUMNS = (
    *METRICS,
    *TEST_COLUMNS,
    f"lag_{RESOLUTION_ROWS}_confirmed",
    "probably_recovered",
    "active",
    *(f"lag_{offset}_{name}" for offset in LAG_ROWS for name in LAGGED_COLUMNS),
)
HISTORY_COLUMNS = ("lu_id", *LOCATION, "date", *VALUE_COLUMNS)


def daily_history(
    locations: DataFrame,
    cases: DataFrame,
    estimates: DataFrame,
    keys: LookupKeys,
    num_partitions: int,
    attributes: Sequence[str] = (),
) -> DataFrame:
    """Return one row per location and date for which both providers have data.

    ``cases`` holds the three metrics as aligned, packed arrays, and ``estimates`` holds the test columns
    per code and date. ``attributes`` are columns of ``locations`` to retain, which avoids a later join.
    Extra columns of ``estimates`` are passed through too.

    The packed cases are shuffled to match the estimates' partitioning by code, and each estimate row
    looks up the counts for its date. The lag window reuses that partitioning, so history rows are only
    shuffled (into ``num_partitions``) if so many locations share one code that the key has to be split.
    """
    with_cases = keys.location.join(
        _locations_with_iso3(locations, attributes), disable_broadcast(cases), ["lu_id"]
    )
    joined = keys.iso3.join(
        with_cases, estimates.withColumnRenamed("iso_code", "iso3"), ["lu_id"]
    )
    daily = (
        _extract_daily_cases(joined).repartition(num_partitions, "lu_id")
        if keys.iso3.parts
        else _extract_daily_cases(joined)
    )
    extra_columns = [
        name for name in estimates.columns if name not in (*CODE_DAY_KEY, *TEST_COLUMNS)
    ]
    return add_outcomes_and_lags(daily, date_window("iso3", "lu_id")).select(
        *HISTORY_COLUMNS, *attributes, *extra_columns
    )


def bucketed_history(
    reporting: DataFrame,
    cases: DataFrame,
    totals: DataFrame,
    keys: LookupKeys,
    buckets: int,
) -> DataFrame:
    """Compute ``daily_history`` for locations that have a series, hash-bucketed by ``lu_id``.

    The packed cases and the feed's ``totals`` are shuffled into the buckets. They are much smaller than
    the resulting history, which can then be written without a shuffle.
    """
    locations = _locations_with_iso3(reporting)
    with_cases = keys.location.join(locations, disable_broadcast(cases), ["lu_id"])
    joined = disable_broadcast(with_cases).join(
        bucketed_estimates(locations, totals, keys, buckets), "lu_id"
    )
    return add_outcomes_and_lags(
        _extract_daily_cases(joined), date_window("lu_id")
    ).select(*HISTORY_COLUMNS)


def history_beside_cases(
    reporting: DataFrame,
    cases: DataFrame,
    totals: DataFrame,
    keys: LookupKeys,
    buckets: int,
) -> DataFrame:
    """Like ``bucketed_history``, but bucketed by country and province. Co-partitioned cases are not shuffled.

    Lookup rows with the same country and province share a bucket, so that key should not be skewed.
    """
    estimates = bucketed_estimates(
        _locations_with_iso3(reporting), totals, keys, buckets, LOCATION
    )
    joined = disable_broadcast(cases).join(estimates, list(LOCATION))
    return add_outcomes_and_lags(
        _extract_daily_cases(joined), date_window(*LOCATION, "lu_id")
    ).select(*HISTORY_COLUMNS)


def add_outcomes_and_lags(daily: DataFrame, window: WindowSpec) -> DataFrame:
    """Add ``probably_recovered``, ``active`` and the lag columns, in one pass over each series.

    ``active`` itself depends on a lag. Deriving its lagged values from the lagged counts gives
    the same result as lagging it directly, and avoids a second window.
    """
    lagged = add_lags(
        daily, window, [name for name in LAGGED_COLUMNS if name != "active"], LAG_ROWS
    )
    lagged = add_lags(
        lagged,
        window,
        ["confirmed"],
        [RESOLUTION_ROWS + offset for offset in (0, *LAG_ROWS)],
    )
    outcomes = {}
    for offset in (0, *LAG_ROWS):
        prefix = f"lag_{offset}_" if offset else ""
        confirmed, recovered, deaths = (F.col(prefix + metric) for metric in METRICS)
        probable_recoveries = probably_recovered(
            confirmed,
            F.col(f"lag_{RESOLUTION_ROWS + offset}_confirmed"),
            recovered,
            deaths,
        )
        outcomes[f"{prefix}probably_recovered"] = probable_recoveries
        outcomes[f"{prefix}active"] = active_cases(
            confirmed, deaths, recovered, probable_recoveries
        )
    return lagged.withColumns(outcomes).select(
        *dict.fromkeys([*daily.columns, *VALUE_COLUMNS])
    )


def latest_snapshot(history: DataFrame) -> DataFrame:
    """Return the rows for the latest date of a history with ``iso3``, excluding locations that end earlier.

    Only a location's last row can qualify. Those rows are found by reusing the lag window, and staging
    them yields both the latest date and its rows in one pass over the history.
    """
    flagged = history.withColumn(
        "_last", F.lead("date").over(date_window("iso3", "lu_id")).isNull()
    )
    return filter_to_max(
        stage(flagged.filter("_last").drop("_last"), "last-rows"), "date"
    )


def sparse_history(locations: DataFrame, cases: DataFrame) -> DataFrame:
    """Build a history without test columns for every series in ``cases``, keeping rows with a positive count.

    Series missing from ``locations`` get ``lu_id`` -1. Lags are read by index from each series' own
    arrays, so they never cross series and the daily rows need no sort.
    """
    location_ids = locations.groupBy(*LOCATION).agg(F.min("lu_id").alias("lu_id"))
    with_ids = cases.join(location_ids, list(LOCATION), "left").fillna({"lu_id": -1})
    daily = with_ids.select(
        "lu_id", *LOCATION, *METRICS, F.posexplode("days").alias("_slot", "date")
    )

    def get_lagged_counts(offset: int) -> dict[str, Column]:
        counts = {
            metric: F.coalesce(F.get(metric, F.col("_slot") - offset), F.lit(0))
            for metric in METRICS
        }
        return {
            **counts,
            "active": active_cases(
                counts["confirmed"], counts["deaths"], counts["recovered"]
            ),
        }

    count_columns = ("confirmed", "active", "deaths", "recovered")
    current_counts = get_lagged_counts(0)
    lags = [
        count.alias(f"lag_{offset}_{name}")
        for offset in LAG_ROWS
        for name, count in get_lagged_counts(offset).items()
    ]
    history = daily.select(
        "lu_id",
        *LOCATION,
        "date",
        *(current_counts[name].alias(name) for name in count_columns),
        *lags,
    )
    return history.filter(F.greatest(*count_columns) > 0)


def _locations_with_iso3(
    locations: DataFrame, attributes: Sequence[str] = ()
) -> DataFrame:
    return locations.filter(F.isnotnull("iso3")).select(
        *dict.fromkeys(["lu_id", "iso3", *LOCATION, *attributes])
    )


def _extract_daily_cases(joined: DataFrame) -> DataFrame:
    """Replace each row's packed cases with the counts for its ``date``, dropping rows with no matching date."""
    matched = joined.withColumn(
        "_slot", day_index(F.col("days"), F.col("date"))
    ).filter(F.col("_slot") >= 0)
    return matched.withColumns(
        {metric: F.get(metric, "_slot") for metric in METRICS}
    ).drop("days", "_slot")

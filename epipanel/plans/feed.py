"""Transform the second provider's raw testing feed into estimates per ISO code and feed date."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epipanel.functions.dates import parse_iso_day
from epipanel.functions.numbers import finite_or_zero, round_half_even, zero_to_null
from epipanel.operators.joins import PARTS_PER_SHARE, measure_keys
from epipanel.operators.packed import disable_broadcast, unpack
from epipanel.operators.screening import ValidationResult, validate_rows
from epipanel.operators.series import (
    date_window,
    last_non_null,
    estimate_linear,
    interpolate_exponential,
    position,
)
from epipanel.plans.dimension import LookupKeys

CODE_DAY_KEY = ("iso_code", "date")
REPORTER_DAY_KEY = ("iso_code", "location_name", "date")
TEST_COLUMNS = (
    "tested",
    "tested_reported",
    "tested_announced",
    "tested_extrapolated",
    "tested_is_extrapolated",
)


def validate_feed(feed: DataFrame) -> ValidationResult:
    """Accept rows with an ISO code and a valid ISO 8601 ``report_date``, which is parsed into ``date``."""
    parsed = feed.withColumn("date", parse_iso_day(F.col("report_date")))
    rejection_rules = {
        "missing_code": F.isnull("iso_code"),
        "bad_date": F.isnull("date"),
    }
    accepted, rejected = validate_rows(parsed, rejection_rules)
    return ValidationResult(accepted, rejected.drop("date"))


def repartition_by_code_day(
    df: DataFrame,
    feed: DataFrame,
    num_partitions: int,
    columns: Sequence[str] = CODE_DAY_KEY,
) -> DataFrame:
    """Repartition rows of ``feed`` by code and date, so the per-reporter and per-code sums share one shuffle.

    Custom ``columns`` must be functionally dependent on code and date. If any (code, date) key is hot,
    ``df`` is returned unchanged, and each sum does a partial aggregation before its own shuffle.
    """
    (key_stats,) = measure_keys(
        feed.dropna(subset=["iso_code", "report_date"]), ["iso_code", "report_date"]
    )
    return df if key_stats.parts else df.repartition(num_partitions, *columns)


def hot_codes(feed: DataFrame, num_buckets: int) -> list[int]:
    """Return the hashes of the ISO codes with too many rows to fit in one of ``num_buckets`` buckets."""
    (key_stats,) = measure_keys(
        feed.dropna(subset=["iso_code"]),
        ["iso_code"],
        width=PARTS_PER_SHARE * num_buckets,
    )
    return sorted(key_stats.parts)


def code_bucket_columns(hot_hashes: Sequence[int]) -> list[str]:
    """Return the bucket columns that co-locate all dates of each ISO code, except for hot codes.

    Co-located dates compress well. If they are distributed individually, storage grows with the bucket count.
    """
    return ["iso_code", "hot_day"] if hot_hashes else ["iso_code"]


def add_hot_key_salt(df: DataFrame, hot_hashes: Sequence[int]) -> DataFrame:
    """If any code is hot, add the salt used by ``code_bucket_columns``: the date for hot codes, otherwise null."""
    return (
        df.withColumn(
            "hot_day", F.when(F.xxhash64("iso_code").isin(*hot_hashes), F.col("date"))
        )
        if hot_hashes
        else df
    )


def sum_tests() -> Column:
    """Return an aggregate that sums ``total_tests``, treating null, NaN and infinite values as 0."""
    return F.sum(finite_or_zero(F.col("total_tests")))


def daily_totals(
    valid_feed: DataFrame, *extra_aggregates: Column, lying_by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate valid feed rows to one ``tested_reported`` per code and date; 0 means no report.

    All downstream steps use this grain, which removes the skew from codes with many reporters.
    Input already partitioned by ``lying_by`` (columns derived from code and date) is not shuffled again.
    """
    aggregates = sum_tests().alias("tested_reported"), F.count("*").alias("feed_rows")
    return valid_feed.groupBy(*dict.fromkeys([*CODE_DAY_KEY, *lying_by])).agg(
        *aggregates, *extra_aggregates
    )


def bucketed_totals(
    valid_feed: DataFrame, lying_by: Sequence[str], num_buckets: int
) -> DataFrame:
    """Return ``tested_reported`` from ``daily_totals``, hash-bucketed by code and shuffled as packed arrays."""
    packed = _pack_totals(
        daily_totals(valid_feed, lying_by=lying_by), lying_by
    ).repartition(num_buckets, "iso_code")
    return unpack(packed, ["iso_code"], tested_reported="reported")


def estimate_tests(
    totals: DataFrame,
    key_columns: Sequence[str] = ("iso_code",),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Compute the five test columns per series key and feed date, passing through the ``keep`` columns.

    ``tested`` is estimated by row position, not calendar date. It is the sum of the last
    announced value and a modelled remainder, which is negative where the series decreases.
    """
    window = date_window(*key_columns)
    reported = zero_to_null(F.col("tested_reported"))
    forward_filled = totals.withColumn(
        "tested_announced", last_non_null(reported, window)
    )
    estimated = estimate_linear(
        forward_filled, window, position(window), reported, "tested"
    )
    rounded_columns = {
        name: round_half_even(F.coalesce(name, F.lit(0.0)))
        for name in ("tested", "tested_reported", "tested_announced")
    }
    return (
        estimated.withColumns(
            {
                **rounded_columns,
                "tested_is_extrapolated": reported.isNull().cast("long"),
            }
        )
        .withColumn("tested_extrapolated", F.col("tested") - F.col("tested_announced"))
        .select(*key_columns, "date", *TEST_COLUMNS, *keep)
    )


def interpolate_tests_geometric(totals: DataFrame) -> DataFrame:
    """Add ``tested_geometric``, with interior gaps filled at a constant growth rate, and a ``reports`` count per code."""
    window = date_window("iso_code")
    report_count = F.count_if(F.col("tested_reported") != 0).over(
        Window.partitionBy("iso_code")
    )
    interpolated = interpolate_exponential(
        totals, window, position(window), F.col("tested_reported"), "tested_geometric"
    )
    return interpolated.withColumn("reports", report_count)


def rekey_by_location(
    locations: DataFrame,
    per_code: DataFrame,
    keys: LookupKeys,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Re-key rows from ``iso_code`` to ``lu_id``. Locations that share a code each get all its rows."""
    location_codes = locations.select(*dict.fromkeys(["lu_id", "iso3", *keep]))
    return keys.iso3.join(
        location_codes, per_code.withColumnRenamed("iso_code", "iso3"), ["lu_id"]
    ).drop("iso3")


def bucketed_estimates(
    locations: DataFrame,
    totals: DataFrame,
    keys: LookupKeys,
    num_buckets: int,
    bucket_by: Sequence[str] = ("lu_id",),
) -> DataFrame:
    """Compute the test columns per location and feed date, hash-bucketed by location. Totals are shuffled packed."""
    key_columns = list(dict.fromkeys([*bucket_by, "lu_id"]))
    packed = _pack_totals(totals.repartition(num_buckets, "iso_code"), ["iso_code"])
    repartitioned = rekey_by_location(
        locations, disable_broadcast(packed), keys, key_columns
    ).repartition(num_buckets, *bucket_by)
    return estimate_tests(
        unpack(repartitioned, key_columns, tested_reported="reported"), key_columns
    )


def _pack_totals(totals: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    entries = F.sort_array(F.collect_list(F.struct("date", "tested_reported")))
    return totals.groupBy(*key_columns).agg(
        entries["date"].alias("days"), entries["tested_reported"].alias("reported")
    )

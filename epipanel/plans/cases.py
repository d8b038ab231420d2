"""Location keys, validation and country-level rollups for the first provider's cumulative counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epipanel.operators.packed import unpivot_series, unpack
from epipanel.operators.screening import ValidationResult, validate_rows

METRICS = ("confirmed", "recovered", "deaths")
WIDE_TABLES = tuple(f"wide_{metric}" for metric in METRICS)

# Names are compared exactly: no trimming, case folding or Unicode normalisation.
LOCATION = ("country_region", "province_state")
CELL_KEY = ("metric", *LOCATION, "date")


def fill_province(rows: DataFrame) -> DataFrame:
    """Replace null provinces with '', since providers use both for country-level rows."""
    return rows.fillna({"province_state": ""})


def validate_wide_rows(rows: DataFrame) -> ValidationResult:
    """Reject rows with a null country and accept the rest."""
    return validate_rows(rows, {"missing_country": F.isnull("country_region")})


def located(rows: DataFrame) -> DataFrame:
    """Return rows with a non-null country, replacing null provinces with ''."""
    return fill_province(validate_wide_rows(rows).accepted)


def collapse(rows: DataFrame, collapse_list: DataFrame) -> DataFrame:
    """Set the province to '' for the listed countries, so that summing by location gives one series for each."""
    countries_df = collapse_list.select(
        "country_region", F.lit("").alias("_whole_country")
    )
    joined_df = rows.join(countries_df, "country_region", "left")
    return joined_df.withColumn(
        "province_state", F.coalesce("_whole_country", "province_state")
    ).drop("_whole_country")


def drop_collapsed_provinces(rows: DataFrame, collapse_list: DataFrame) -> DataFrame:
    """Drop province-level rows for the listed countries, which only have country-level series."""
    countries_df = collapse_list.select(F.col("country_region").alias("_listed"))
    is_collapsed_province = (F.col("country_region") == F.col("_listed")) & (
        F.col("province_state") != ""
    )
    return rows.join(countries_df, is_collapsed_province, "left_anti")


def cells(series_df: DataFrame) -> DataFrame:
    """Unpivot and explode the metric series into rows of ``metric``, location, ``date`` and ``cumulative``."""
    return unpack(
        unpivot_series(series_df, LOCATION, "metric"),
        ["metric", *LOCATION],
        cumulative="counts",
    )

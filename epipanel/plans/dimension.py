"""The location dimension: lookup rows with surrogate keys, map names and country groups."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epipanel.operators.joins import SaltedJoinKey, measure_keys
from epipanel.operators.ranking import add_row_numbers
from epipanel.plans.cases import LOCATION, fill_province
from epipanel.sources.scratch import stage

LOOKUP_COLUMNS = (
    "uid",
    "iso2",
    "iso3",
    "admin2",
    "province_state",
    "country_region",
    "lat",
    "lon",
    "combined_key",
    "population",
)
DIMENSION_COLUMNS = ("lu_id", *LOOKUP_COLUMNS, "country_region_map", "country_group")


class LookupKeys(NamedTuple):
    """Join keys of the lookup table. District rows share key values, so any of them may be skewed."""

    location: SaltedJoinKey
    iso2: SaltedJoinKey
    iso3: SaltedJoinKey

    @classmethod
    def measure(cls, lookup_df: DataFrame) -> "LookupKeys":
        """Measure skew for all three keys in one pass. The result can be reused for any subset of the rows."""
        return cls(*measure_keys(lookup_df, LOCATION, ["iso2"], ["iso3"]))


def assign_lookup_ids(lookup_df: DataFrame, start: int = 0) -> DataFrame:
    """Assign each lookup row a sequential ``lu_id`` in ``uid`` order, which matches the provider's file order.

    Ids are assigned before any filtering, so they stay stable when a location starts or stops reporting.
    """
    return add_row_numbers(fill_province(lookup_df), "uid", "lu_id", start).select(
        "lu_id", *lookup_df.columns
    )


def assign_delivered_ids(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Add ``lu_id`` and ``outcome`` to incoming rows (one per uid). Known uids keep their id; new ones get the next ids."""
    joined_df = stage(
        incoming_df.join(existing_df.select("uid", "lu_id"), "uid", "left"),
        "delivered-lookup",
    )
    updates_df = joined_df.filter(F.isnotnull("lu_id")).withColumn(
        "outcome", F.lit("replaced")
    )
    inserts_df = assign_lookup_ids(
        joined_df.filter(F.isnull("lu_id")).drop("lu_id"), start=existing_df.count()
    )
    return updates_df.unionByName(inserts_df.withColumn("outcome", F.lit("inserted")))


def add_map_name(locations_df: DataFrame, aliases_df: DataFrame) -> DataFrame:
    """Add ``country_region_map``: the country's map alias, falling back to ``country_region``."""
    joined_df = locations_df.join(aliases_df, "country_region", "left")
    return joined_df.withColumn(
        "country_region_map", F.coalesce("country_region_map", "country_region")
    )


def add_country_group(
    locations_df: DataFrame, groups_df: DataFrame, join_keys: LookupKeys
) -> DataFrame:
    """Add ``country_group`` with a null-safe join on ``iso2``, defaulting to '' for codes without a group.

    The group list is maintained manually. Duplicate codes resolve to their minimum group, so that
    no location is double-counted.
    """
    deduplicated_df = groups_df.groupBy("iso2").agg(
        F.min("country_group").alias("country_group")
    )
    joined_df = join_keys.iso2.join(
        locations_df, deduplicated_df, ["uid"], "left", match_nulls=True
    )
    return joined_df.fillna({"country_group": ""})

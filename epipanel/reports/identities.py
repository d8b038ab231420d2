"""Entity resolution reports: unmatched codes, names and reference entries, with candidate matches."""

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epipanel.operators.components import connected_components
from epipanel.operators.fuzzy import find_nearest_texts
from epipanel.operators.joins import skew_aware_join, full_join, unmatched
from epipanel.operators.screening import first_matching_condition
from epipanel.plans.cases import LOCATION
from epipanel.plans.dimension import assign_lookup_ids
from epipanel.plans.pipeline import Pipeline
from epipanel.session import run_concurrently
from epipanel.sources.inputs import Inputs
from epipanel.sources.scratch import stage

MISSING = "missing"
MAX_NAME_EDITS = 2


def unmatched_codes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report country codes and names found in only one provider, marking the other side as 'missing'.

    Tests with an unmatched code are dropped, and an unmatched location has no history. Findings do not
    block a refresh.
    """
    reporters_df, locations_df = read_reporters_and_locations(
        Pipeline.from_folder(spark, data_dir)
    )
    reporters_df = reporters_df.withColumn("code", F.col("iso_code")).fillna(
        MISSING, reporters_df.columns
    )
    with_code_df = locations_df.filter(F.isnotnull("iso3"))
    countries_df = with_code_df.select(
        "iso3", "country_region", F.col("iso3").alias("code")
    ).distinct()

    # Join only rows that produce findings to avoid fan-out: a code can have many rows on each side.
    incomplete_df = reporters_df.filter(
        (F.col("iso_code") == MISSING) | (F.col("location_name") == MISSING)
    )
    findings = [
        incomplete_df.join(countries_df, "code"),
        reporters_df.join(
            countries_df.filter(F.col("country_region") == MISSING), "code"
        ),
        unmatched(reporters_df, countries_df, ["code"]),
        unmatched(countries_df, reporters_df, ["code"]),
    ]
    combined_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), findings
    )
    return combined_df.drop("code").fillna(MISSING).distinct()


def lookup_outer_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join the lookup to the alias and group tables, keeping stale unmatched entries.

    ``origin`` identifies each row's source. Joins are null-safe, and a code listed twice produces two
    rows.
    """
    inputs = Inputs(spark, data_dir)
    lookup_df = stage(
        assign_lookup_ids(inputs["location_lookup"]).select("lu_id", "iso2", *LOCATION),
        "lookup",
    )
    aliased_df = stage(
        full_join(lookup_df, inputs["map_aliases"], ["country_region"]),
        "aliased-lookup",
    )
    origins = {
        "lookup": F.isnotnull("lu_id"),
        "alias_only": F.isnotnull("country_region"),
        "group_only": F.lit(True),
    }
    return full_join(aliased_df, inputs["country_groups"], ["iso2"]).select(
        first_matching_condition(origins).alias("origin"),
        *lookup_df.columns,
        F.coalesce("country_region_map", "country_region").alias("country_region_map"),
        F.coalesce("country_group", F.lit("")).alias("country_group"),
    )


def link_provider_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster codes and names linked by renames and code changes, using connected components.

    Each feed or lookup row is an edge between its code and name. A cluster is identified by its smallest
    code, and a cluster with several codes suggests a fix for an unmatched code.
    """
    inputs = Inputs(spark, data_dir)
    pairs_df = inputs["testing_feed"].select("iso_code", "location_name")
    pairs_df = pairs_df.union(
        inputs["location_lookup"].select("iso3", "country_region")
    ).dropna()
    # Prefix each node ID with its type. 'code' sorts before 'name', so every root is a code.
    edges_df = pairs_df.select(
        F.concat(F.lit("code"), "iso_code"), F.concat(F.lit("name"), "location_name")
    ).toDF("a", "b")
    nodes_df = connected_components(edges_df, "a", "b").select(
        F.left("node", F.lit(4)).alias("node_kind"),
        F.substr("node", F.lit(5)).alias("node_text"),
        F.substr("root", F.lit(5)).alias("cluster_code"),
    )
    cluster_sizes_df = nodes_df.groupBy("cluster_code").agg(
        *(
            F.count_if(F.col("node_kind") == kind).alias(f"cluster_{kind}s")
            for kind in ("code", "name")
        )
    )
    joined_df = skew_aware_join(
        nodes_df, cluster_sizes_df, ["cluster_code"], ["node_text"]
    )
    return joined_df.select(*nodes_df.columns, "cluster_codes", "cluster_names")


def match_unmatched_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match by name each feed code missing from the lookup to a location without test data.

    Allows an edit distance of up to two, ignoring surrounding spaces and ASCII case. Ties are broken by
    the lowest ``lu_id``, and the location is null if nothing matches.
    """
    return nearest_locations(
        *read_reporters_and_locations(Pipeline.from_folder(spark, data_dir))
    )


def nearest_locations(reporters_df: DataFrame, locations_df: DataFrame) -> DataFrame:
    """Compute the ``match_unmatched_names`` report from the output of ``read_reporters_and_locations``."""
    location_name = F.when(
        F.col("province_state") == "", F.col("country_region")
    ).otherwise(F.col("province_state"))
    location_names_df = locations_df.select(
        "lu_id", F.col("iso3").alias("iso_code"), location_name.alias("matched_name")
    )

    def stage_unmatched(df: DataFrame, other_df: DataFrame, name_col: str) -> DataFrame:
        return stage(
            unmatched(df, other_df, ["iso_code"]).withColumn(
                "text", _normalize_name(name_col)
            ),
            "unmatched",
        )

    unmatched_df, candidates_df = run_concurrently(
        reporters_df.sparkSession,
        lambda: stage_unmatched(
            reporters_df.dropna(), location_names_df, "location_name"
        ),
        lambda: stage_unmatched(location_names_df, reporters_df, "matched_name"),
    )
    deduped_candidates_df = candidates_df.groupBy(
        F.col("text").alias("right_text")
    ).agg(F.min(F.struct("lu_id", "matched_name")).alias("location"))
    best_matches_df = (
        find_nearest_texts(unmatched_df, candidates_df, MAX_NAME_EDITS)
        .join(deduped_candidates_df, "right_text")
        .groupBy(F.col("left_text").alias("text"))
        .agg(F.min(F.struct("distance", "location")).alias("best"))
    )
    joined_df = skew_aware_join(
        unmatched_df, best_matches_df, ["text"], ["iso_code", "location_name"], "left"
    )
    return joined_df.select(
        "iso_code",
        "location_name",
        "best.location.*",
        F.col("best.distance").alias("edit_distance"),
    )


def read_reporters_and_locations(pipeline: Pipeline) -> list[DataFrame]:
    """Stage the feed's distinct codes and names and the dimension's locations, reading each source once."""
    reporters_df = (
        pipeline.inputs["testing_feed"].select("iso_code", "location_name").distinct()
    )
    return run_concurrently(
        pipeline.inputs.spark,
        lambda: stage(reporters_df, "reporters"),
        lambda: stage(
            pipeline.locations().select("lu_id", "iso3", *LOCATION), "locations"
        ),
    )


def _normalize_name(name_col: str) -> Column:
    """Trim a name and lowercase only ASCII letters, so the result is locale-independent."""
    return F.translate(F.trim(name_col), string.ascii_uppercase, string.ascii_lowercase)

"""Recover test counts that the feed reports under codes missing from the lookup."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epipanel.operators.joins import skew_aware_join, unmatched
from epipanel.operators.packed import align_series
from epipanel.operators.screening import (
    ValidationResult,
    first_matching_condition,
    validate_rows,
)
from epipanel.plans.cases import LOCATION
from epipanel.plans.feed import estimate_tests
from epipanel.plans.history import daily_history
from epipanel.plans.pipeline import Pipeline
from epipanel.reports.identities import nearest_locations, read_reporters_and_locations
from epipanel.sources.scratch import stage
from epipanel.sources.store import Store


def map_unknown_codes(reporters: DataFrame, locations: DataFrame) -> ValidationResult:
    """Map each unknown ``iso_code`` that matches exactly one ``known_code``, with the match type in ``evidence``.

    Candidates are the known codes that report under one of the same location names. If there are
    none, the codes of the locations with the most similar names are used instead. Comparing the min
    and max candidate checks for a unique match without generating code pairs.
    """
    known_codes = locations.select(F.col("iso3").alias("iso_code")).dropna().distinct()
    unmatched_reporters = stage(
        unmatched(reporters.dropna(subset="iso_code"), known_codes, ["iso_code"]),
        "strangers",
    )
    known_reporters = skew_aware_join(
        reporters.filter(F.col("location_name") != ""),
        known_codes,
        ["iso_code"],
        ["location_name"],
    )
    codes_by_name = known_reporters.groupBy("location_name").agg(
        F.min("iso_code").alias("least"), F.max("iso_code").alias("greatest")
    )
    similar_locations = (
        nearest_locations(reporters, locations).select("iso_code", "lu_id").dropna()
    )
    location_codes = locations.select(
        "lu_id", F.col("iso3").alias("least"), F.col("iso3").alias("greatest")
    ).dropna()

    def aggregate_candidates(matches: DataFrame, name: str) -> DataFrame:
        bounds = F.struct(
            F.min("least").alias("least"), F.max("greatest").alias("greatest")
        )
        return matches.groupBy("iso_code").agg(bounds.alias(name))

    exact_matches = aggregate_candidates(
        skew_aware_join(
            unmatched_reporters, codes_by_name, ["location_name"], ["iso_code"]
        ),
        "shared_name",
    )
    fuzzy_matches = aggregate_candidates(
        similar_locations.join(location_codes, "lu_id"), "similar_name"
    )
    candidates = (
        unmatched_reporters.select("iso_code")
        .distinct()
        .join(exact_matches, "iso_code", "left")
        .join(fuzzy_matches, "iso_code", "left")
    )
    best_match = F.coalesce("shared_name", "similar_name")
    evidence = first_matching_condition(
        {name: F.isnotnull(name) for name in ("shared_name", "similar_name")}
    )
    match_results = stage(
        candidates.select(
            "iso_code", best_match.alias("best"), evidence.alias("evidence")
        ),
        "unknown-codes",
    )
    rejection_rules = {
        "unmatched": F.isnull("best"),
        "ambiguous": F.col("best.least") != F.col("best.greatest"),
    }
    mapped, unmapped = validate_rows(match_results, rejection_rules)
    return ValidationResult(
        mapped.select("iso_code", F.col("best.least").alias("known_code"), "evidence"),
        unmapped.drop("best"),
    )


def repair_feed_codes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Map unknown feed codes to lookup codes and write the history, including the recovered days and locations.

    ``recoded_rows`` counts the remapped feed rows that contribute to a history row. ``code_mapping``
    lists the applied mappings, and ``unrepaired_codes`` lists the remaining codes with rejection reasons.
    """
    pipeline = Pipeline.from_folder(spark, data_dir)
    draft = Store(spark, output_dir).begin()
    reporters, locations = read_reporters_and_locations(pipeline)
    mapped, unmapped = map_unknown_codes(reporters, locations)
    draft.replace_all(code_mapping=mapped, unrepaired_codes=unmapped)

    # Remap codes after aggregating the feed, when there are no hot keys left.
    cases = align_series(pipeline.series(), LOCATION)
    num_partitions = pipeline.width
    totals = pipeline.feed_totals().join(mapped, "iso_code", "left")
    recoded = totals.withColumn(
        "iso_code", F.coalesce("known_code", "iso_code")
    ).repartition(num_partitions, "iso_code")
    recoded_totals = recoded.groupBy("iso_code", "date").agg(
        F.sum("tested_reported").alias("tested_reported"),
        F.sum(F.when(F.isnotnull("known_code"), F.col("feed_rows"))).alias(
            "recoded_rows"
        ),
    )
    history = daily_history(
        locations,
        cases,
        estimate_tests(recoded_totals, keep=["recoded_rows"]),
        pipeline.keys,
        num_partitions,
    )
    draft.replace("repaired_history", history.fillna({"recoded_rows": 0}), compact=True)
    return draft.commit().read("repaired_history")

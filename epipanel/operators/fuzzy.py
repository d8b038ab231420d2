"""An exact edit-distance join between two sets of strings that avoids a cross join.

If a string is split into d + 1 segments, d edits leave at least one unchanged and near its original
position (Li, Deng, Wang and Feng, 2011), so only strings that share a segment can match. When many
strings share one, such as a long common prefix, it is removed from all of them. This preserves their
edit distance, so the bucket can be split again the same way. Candidate pairs are generated only in
small buckets.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epipanel.operators.joins import skew_aware_join
from epipanel.sources.scratch import stage

# A bucket is small if one side has at most this many strings, so its pair count is linear in its row count.
SMALL_SIDE_THRESHOLD = 16


def find_nearest_texts(
    left: DataFrame, right: DataFrame, max_distance: int
) -> DataFrame:
    """Like ``edit_distance_join``, but return only the closest matches for each left string.

    Distances are searched in increasing order from 0, and only unmatched strings go on to the next
    iteration. This avoids generating the many pairs farther apart than a string's best match.
    """
    unmatched_texts = left.select("text").distinct()
    right_texts = right.select("text").distinct()
    exact_matches = (
        unmatched_texts.join(right_texts, "text")
        .select("text", "text", F.lit(0))
        .toDF("left_text", "right_text", "distance")
    )
    matches = [stage(exact_matches, "pairs")]
    for distance in range(1, max_distance + 1):
        unmatched_texts = stage(
            unmatched_texts.join(
                matches[-1], F.col("text") == F.col("left_text"), "left_anti"
            ),
            "unmatched",
        )
        if unmatched_texts.isEmpty():
            break
        matches.append(
            stage(edit_distance_join(unmatched_texts, right_texts, distance), "pairs")
        )
    return reduce(DataFrame.union, matches)


def edit_distance_join(
    left: DataFrame,
    right: DataFrame,
    max_distance: int,
    small_side_threshold: int = SMALL_SIDE_THRESHOLD,
) -> DataFrame:
    """Return all pairs of ``text`` values within ``max_distance`` as ``left_text``, ``right_text`` and ``distance``."""
    # Right strings in a bucket have the same length; ``target`` is their length after segment removal.
    target_lengths = F.sequence(
        F.greatest(F.length("text") - max_distance, F.lit(0)),
        F.length("text") + max_distance,
    )
    probes = left.select(
        "text", F.lit(True).alias("is_left"), F.explode(target_lengths).alias("target")
    )
    df = probes.union(right.select("text", F.lit(False), F.length("text"))).filter(
        F.isnotnull("text")
    )
    df = df.withColumns({"rest": F.col("text"), "bucket": F.col("target").cast("long")})

    candidates = []
    while True:
        df = stage(_bucket_by_segment(df, max_distance), "segments")
        smaller_side_count = F.least(
            F.count_if("is_left"), F.count_if(~F.col("is_left"))
        )
        # Once the remaining length is within the edit limit, all pairs in the bucket are close, so stop splitting.
        is_final = (smaller_side_count <= small_side_threshold) | (
            F.max("target") <= max_distance
        )
        bucket_stats = df.groupBy("bucket").agg(
            smaller_side_count.alias("smaller_side"), is_final.alias("is_final")
        )
        buckets = stage(
            bucket_stats.filter(F.col("smaller_side") > 0).drop("smaller_side"),
            "buckets",
        )
        joined_df = skew_aware_join(df, buckets, ["bucket"], ["text"])
        candidates.append(_pairs(joined_df.filter("is_final")))
        if buckets.filter(~F.col("is_final")).isEmpty():
            break
        df = joined_df.filter(~F.col("is_final")).drop("is_final")

    pairs = reduce(DataFrame.union, candidates).distinct()
    return pairs.withColumn(
        "distance", F.levenshtein("left_text", "right_text", max_distance)
    ).filter("distance >= 0")


def _bucket_by_segment(rows: DataFrame, max_distance: int) -> DataFrame:
    """Assign each row to one bucket per potentially unedited segment, removing that segment from ``rest``.

    If a match exists, some unedited segment i has at most i edits before it and the rest after it.
    This bounds the segment's shift in a left string. Right strings are segmented without a shift.
    """
    segment_shifts = [
        F.struct(F.lit(segment).alias("segment"), F.lit(shift).alias("shift"))
        for segment in range(max_distance + 1)
        for shift in range(-segment, segment + 1)
    ]
    segment, shift, remaining_text, target_length = map(
        F.col, ("segment", "shift", "rest", "target")
    )
    start, end = (
        F.floor(target_length * (segment + offset) / (max_distance + 1)).cast("int")
        + shift
        for offset in (0, 1)
    )
    is_feasible = (
        (F.col("is_left") | (shift == 0))
        & (
            F.abs(F.length(remaining_text) - target_length - shift)
            <= max_distance - segment
        )
        & (start >= 0)
        & (end <= F.length(remaining_text))
    )
    segments = rows.select("*", F.inline(F.array(*segment_shifts))).filter(is_feasible)
    return segments.select(
        "text",
        "is_left",
        (target_length - (end - start)).alias("target"),
        F.concat(
            F.left(remaining_text, start), F.substr(remaining_text, end + 1)
        ).alias("rest"),
        F.xxhash64(
            "bucket", segment, F.substr(remaining_text, start + 1, end - start)
        ).alias("bucket"),
    ).distinct()


def _pairs(rows: DataFrame) -> DataFrame:
    # Materialise first so that both join inputs come from a plain shuffle, which Spark can split if skewed.
    staged_df = stage(rows.select("bucket", "is_left", "text"), "final-buckets")
    left_texts = staged_df.filter("is_left").select(
        "bucket", F.col("text").alias("left_text")
    )
    right_texts = staged_df.filter(~F.col("is_left")).select(
        "bucket", F.col("text").alias("right_text")
    )
    return left_texts.join(right_texts, "bucket").drop("bucket")

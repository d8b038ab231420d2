import datetime as dt
import random
from itertools import groupby

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from epipanel.operators.ranking import median_within, add_row_numbers, rank_within
from epipanel.operators.spans import merge_close_spans, build_validity_intervals
from tests.datasets import moment
from tests.support import assert_same_rows, tuples


@pytest.fixture
def rows(spark):
    """Return skewed data: half of the rows share one group, a third share one value, and some values are null."""
    return spark.range(5_000).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 0 ELSE id % 7 END AS team",
        "CASE WHEN id % 3 = 0 THEN 5 WHEN id % 11 > 0 THEN xxhash64(id) % 400 END AS value",
    )


@pytest.mark.parametrize("size", [0, 1, 3_000])
def test_row_numbers_follow_key_order_across_64_bit_range(spark, size):
    keys_df = spark.range(size).select(F.xxhash64("id").alias("key"))
    expected = [
        (key, row_number) for row_number, (key,) in enumerate(tuples(keys_df), start=10)
    ]
    assert tuples(add_row_numbers(keys_df, "key", "number", start=10)) == expected


def test_rank_within_matches_window_rank(rows):
    window = Window.partitionBy("team")
    rank = F.when(
        F.isnotnull("value"), F.rank().over(window.orderBy(F.asc_nulls_last("value")))
    ).cast("long")
    expected_df = rows.select(
        "*", rank.alias("rank"), F.count("value").over(window).alias("group_size")
    )
    assert_same_rows(rank_within(rows, ["team"], "value", ["id"], "rank"), expected_df)


def test_ranks_with_tie_breaking_are_consecutive_and_ordered(rows):
    ranked_pdf = (
        rank_within(rows, ["team"], "value", ["id"], "rank", share_ties=False)
        .dropna()
        .toPandas()
    )
    for _, team_pdf in ranked_pdf.sort_values("rank").groupby("team"):
        assert team_pdf["rank"].tolist() == list(range(1, len(team_pdf) + 1))
        assert team_pdf.value.is_monotonic_increasing


def test_medians_are_exact(rows):
    input_df = rows.where("id % 3 > 0")
    expected_df = input_df.groupBy("team").agg(
        F.count("value").alias("group_size"), F.median("value").alias("median")
    )
    assert_same_rows(median_within(input_df, ["team"], "value", ["id"]), expected_df)


@pytest.mark.parametrize("change_rate", [0.01, 0.5])
def test_validity_intervals_for_hot_key_spanning_all_time_buckets(spark, change_rate):
    rng, value, entries = random.Random(1), 0, []
    for time in [None, *map(moment, range(600))]:
        value = rng.randrange(3) if rng.random() < change_rate else value
        entries.append(("hot", time, value))
    changes = [next(run) for _, run in groupby(entries, key=lambda entry: entry[2])]
    end_times = [time for _, time, _ in changes[1:]] + [None]
    expected = [
        ("hot", index + 1, value, time, end_times[index])
        for index, (_, time, value) in enumerate(changes)
    ]

    log_df = spark.createDataFrame(entries, "key string, at timestamp, value int")
    intervals_df = build_validity_intervals(log_df, ["key"], "at", "value")
    assert_same_rows(intervals_df, spark.createDataFrame(expected, intervals_df.schema))


def test_spans_merge_up_to_max_gap_inclusive(spark):
    minutes = [(0, 10), (40, 45), (75.01, 80)]
    df = spark.createDataFrame(
        [(1, moment(a), moment(b)) for a, b in minutes],
        "key int, a timestamp, b timestamp",
    )
    merged_df = merge_close_spans(df, ["key"], "a", "b", dt.timedelta(minutes=30))
    expected = [(1, moment(0), moment(45)), (1, moment(75.01), moment(80))]
    assert_same_rows(merged_df, spark.createDataFrame(expected, df.schema))

import pytest
from pyspark.sql import functions as F

from epipanel.operators.joins import (
    PARTS_PER_SHARE,
    skew_aware_join,
    full_join,
    measure_keys,
    update_from,
)
from tests.support import assert_same_rows, tuples

NUM_ROWS = 30_000


@pytest.fixture
def many(spark):
    """Return a skewed DataFrame where a third of the rows have key 0 and another third have a null key."""
    return spark.range(NUM_ROWS).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 500 END AS key", "id"
    )


@pytest.fixture
def few(spark):
    return spark.range(800).selectExpr("nullif(id div 2, 7) AS key", "id AS payload")


def test_only_hot_keys_are_split(many):
    key_stats, id_stats = measure_keys(many, ["key"], ["id"])
    assert (len(key_stats.parts), len(id_stats.parts)) == (2, 0)


def test_detects_hot_keys_by_sampling_with_many_shuffle_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 300)
    (key_stats,) = measure_keys(
        session.range(3_000_000).selectExpr("if(id % 3 = 0, 0, id) AS key"), ["key"]
    )
    assert list(key_stats.parts.values()) == pytest.approx(
        [PARTS_PER_SHARE * 100], rel=0.05
    )


@pytest.mark.parametrize("match_nulls", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_aware_join_matches_standard_join(many, few, how, match_nulls):
    condition = many.key.eqNullSafe(few.key) if match_nulls else many.key == few.key
    expected_df = many.join(few, condition, how).drop(few.key)
    assert_same_rows(
        skew_aware_join(many, few, ["key"], ["id"], how, match_nulls), expected_df
    )


def test_hot_key_is_spread_across_partitions(many, few):
    joined_df = skew_aware_join(many.hint("merge"), few, ["key"], ["id"], "left")
    partition_counts_df = (
        joined_df.filter("key = 0").groupBy(F.spark_partition_id()).count()
    )
    assert (
        max(size for _, size in partition_counts_df.collect())
        < joined_df.filter("key = 0").count() / 2
    )


def test_rejects_join_types_that_would_expose_replicated_rows(many, few):
    with pytest.raises(ValueError, match="full"):
        skew_aware_join(many, few, ["key"], ["id"], "full")


def test_full_join_is_null_safe_and_keeps_unmatched_rows(many, few):
    expected_df = many.join(few, many.key.eqNullSafe(few.key), "full")
    coalesced_key = F.coalesce(many.key, few.key).alias("key")
    assert_same_rows(
        full_join(many, few, ["key"]),
        expected_df.select(coalesced_key, "id", "payload"),
    )


def test_update_from_changes_only_matched_rows(spark):
    target_df = spark.createDataFrame(
        [(1, "a", 10), (2, "b", 20), (3, "c", 30)], "key int, kept string, value int"
    )
    updates_df = spark.createDataFrame(
        [(1, 11), (2, None), (4, 44)], "key int, value int"
    )
    assert tuples(update_from(target_df, updates_df, ["key"])) == [
        (1, "a", 11),
        (2, "b", None),
        (3, "c", 30),
    ]

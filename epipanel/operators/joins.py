"""Equi-joins that keep partitions balanced when join keys are skewed."""

import math
import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epipanel.operators.statistics import approx_frequent_values
from epipanel.session import get_shuffle_partitions

# A key with fewer rows than this is never worth salting.
MIN_HOT_ROWS = 1_000

# Salt buckets are smaller than an average partition because several may hash to the same partition.
PARTS_PER_SHARE = 4


def null_safe_join_condition(
    left_alias: str, right_alias: str, key: Sequence[str]
) -> Column:
    """Build a null-safe equality condition on ``key`` between two aliased tables."""
    return reduce(
        operator.and_,
        (
            F.col(f"{left_alias}.{name}").eqNullSafe(F.col(f"{right_alias}.{name}"))
            for name in key
        ),
    )


def union_copartitioned(first: DataFrame, second: DataFrame) -> DataFrame:
    """Union by name, filling missing columns with null. Co-partitioned inputs keep their partitioning."""
    # Spark recognises matching partitionings only if the first input's columns have no table qualifier.
    return first.toDF(*first.columns).unionByName(second, allowMissingColumns=True)


@dataclass(frozen=True)
class SaltedJoinKey:
    """Join columns and a mapping from each hot key's hash to its number of salt buckets."""

    columns: Sequence[str]
    parts: Mapping[int, int]

    def join(
        self,
        skewed_df: DataFrame,
        lookup_df: DataFrame,
        salt_cols: Sequence[str | Column],
        how: str = "inner",
        match_nulls: bool = False,
    ) -> DataFrame:
        """Join ``skewed_df`` to ``lookup_df``, which must have a bounded number of rows per key.

        Rows with a hot key are salted by the hash of ``salt_cols``, and the matching rows of
        ``lookup_df`` are replicated to each salt bucket. Without hot keys this is a plain join.
        Adaptive query execution cannot handle this skew: it does not split a join whose input is
        an aggregate on the join key, and it measures a join's input size rather than its output size.
        """
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(
                f"A {how!r} join would return the copies that are made for hot keys"
            )
        key = list(self.columns)
        if self.parts:
            num_salts = self._parts_of_row()
            skewed_df = skewed_df.withColumn(
                "_salt", F.pmod(F.xxhash64(*salt_cols), num_salts).cast("int")
            )
            lookup_df = lookup_df.withColumn(
                "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
            )
            key.append("_salt")
            # Spread the replicas across partitions even if Spark broadcasts ``skewed_df``.
            lookup_df = lookup_df.repartition(
                get_shuffle_partitions(lookup_df.sparkSession), *key
            )
        if match_nulls:
            lookup_cols = (
                []
                if how in ("left_semi", "left_anti")
                else [name for name in lookup_df.columns if name not in key]
            )
            joined_df = skewed_df.alias("many").join(
                lookup_df.alias("few"),
                null_safe_join_condition("many", "few", key),
                how,
            )
            return joined_df.select("many.*", *lookup_cols).drop("_salt")
        return skewed_df.join(lookup_df, key, how).drop("_salt")

    def is_hot(self) -> Column:
        """Return a condition that is true for rows with a hot key."""
        return self._parts_of_row() > 1

    def _parts_of_row(self) -> Column:
        entries = ", ".join(
            f"{key_hash}L, {num_salts}" for key_hash, num_salts in self.parts.items()
        )
        return F.coalesce(
            F.try_element_at(F.expr(f"map({entries})"), F.xxhash64(*self.columns)),
            F.lit(1),
        )


def measure_keys(
    rows: DataFrame, *keys: Sequence[str], width: int = 1
) -> list[SaltedJoinKey]:
    """Find the hot values of each join key without shuffling the rows.

    A value is hot if its rows exceed the average partition size, using the larger of ``width`` and the
    shuffle partition count. There are therefore no more hot values than partitions.
    """
    width = max(width, get_shuffle_partitions(rows.sparkSession))
    total_rows, frequent_values = approx_frequent_values(
        rows, [F.xxhash64(*key) for key in keys], width
    )
    hot_threshold = max(total_rows / width, MIN_HOT_ROWS)

    def get_salt_counts(row_counts: Mapping[int, float]) -> dict[int, int]:
        return {
            key_hash: math.ceil(PARTS_PER_SHARE * count / hot_threshold)
            for key_hash, count in row_counts.items()
            if count > hot_threshold
        }

    return [
        SaltedJoinKey(key, get_salt_counts(row_counts))
        for key, row_counts in zip(keys, frequent_values, strict=True)
    ]


def skew_aware_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    salt_cols: Sequence[str | Column],
    how: str = "inner",
    match_nulls: bool = False,
) -> DataFrame:
    """Detect hot values of ``key`` in ``skewed_df`` and join with salting; see ``SaltedJoinKey.join``."""
    (salted_key,) = measure_keys(skewed_df, key)
    return salted_key.join(skewed_df, lookup_df, salt_cols, how, match_nulls)


def unmatched(
    rows: DataFrame, other: DataFrame, key: Sequence[str], match_nulls: bool = False
) -> DataFrame:
    """Return the rows whose key is not in ``other`` (a left anti join). Either side may have hot keys."""
    # Include the partition ID in the salt, since nothing else distinguishes exact duplicates.
    salt_cols = [*rows.columns, F.spark_partition_id()]
    return skew_aware_join(
        rows, other.select(*key).distinct(), key, salt_cols, "left_anti", match_nulls
    )


def full_join(left: DataFrame, right: DataFrame, key: Sequence[str]) -> DataFrame:
    """Perform a null-safe full outer join.

    Spark can neither broadcast a side of a full join nor split its skewed partitions. It can do
    both for an inner join, so this unions an inner join with the unmatched rows of each side.
    """
    right_cols = [name for name in right.columns if name not in key]
    matched_df = (
        left.alias("left")
        .join(right.alias("right"), null_safe_join_condition("left", "right", key))
        .select("left.*", *right_cols)
    )
    unmatched_dfs = (
        unmatched(left, right, key, match_nulls=True),
        unmatched(right, left, key, match_nulls=True),
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        unmatched_dfs,
        matched_df,
    )


def update_from(
    rows: DataFrame, updates_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Update matching rows with the non-key columns of ``updates_df``, which must have one row per key.

    Nulls in ``updates_df`` also overwrite existing values. No rows are inserted or deleted.
    """
    update_cols = [name for name in updates_df.columns if name not in key]
    joined_df = rows.join(
        updates_df.select(*key, F.struct(*update_cols).alias("_patch")),
        list(key),
        "left",
    )
    new_values = F.col("_patch")
    update_exprs = {
        name: F.when(new_values.isNotNull(), new_values[name]).otherwise(F.col(name))
        for name in update_cols
    }
    return joined_df.withColumns(update_exprs).select(*rows.columns)

"""Exact row numbers, ranks and medians for groups that are too large for one task.

Rows are range-partitioned at approximate quantiles. Each range is sorted independently and offset
by the exact row count of the preceding ranges, so the quantiles affect only load balancing.
These operators scan their input several times, so stage any input that is expensive to compute.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epipanel.functions.arrays import literal_array
from epipanel.operators.joins import measure_keys
from epipanel.operators.statistics import approx_quantiles
from epipanel.session import get_shuffle_partitions

RANGES_PER_PARTITION = 4
MAX_RANGES = 65_536


@dataclass(frozen=True)
class Ranges:
    """Sorted, distinct boundaries that split a numeric expression into ranges of roughly equal row count."""

    bounds: Column
    size: int

    @classmethod
    def of(cls, df: DataFrame, value: Column) -> "Ranges":
        """Compute range boundaries from the approximate quantiles of ``value``."""
        bounds = approx_quantiles(
            df,
            value,
            min(
                get_shuffle_partitions(df.sparkSession) * RANGES_PER_PARTITION,
                MAX_RANGES,
            ),
        )
        ((_, value_type),) = df.select(value).dtypes
        return cls(literal_array(bounds, value_type), len(bounds))

    def index(self, value: Column) -> Column:
        """Return the number of boundaries at or below ``value`` using binary search; 0 for null."""
        steps = literal_array(
            (1 << bit for bit in reversed(range(self.size.bit_length()))), "int"
        )

        def advance(acc: Column, step: Column) -> Column:
            return F.when(
                F.get(self.bounds, acc + step - 1) <= value, acc + step
            ).otherwise(acc)

        # Never null, but marking it non-nullable stops Catalyst from repeating the search in a pre-join filter.
        return F.coalesce(F.aggregate(steps, F.lit(0), advance), F.lit(0))


def add_row_numbers(
    df: DataFrame, order_col: str, output_col: str, start: int = 0
) -> DataFrame:
    """Add consecutive row numbers from ``start``, in ascending order of a unique, non-null numeric column."""
    ranges = Ranges.of(df, F.col(order_col))
    bucketed_df = df.withColumn("_range", ranges.index(F.col(order_col)))
    # Collects one row per range, so at most MAX_RANGES rows.
    sizes = dict(bucketed_df.groupBy("_range").count().collect())
    offsets = literal_array(
        accumulate(
            (sizes.get(index, 0) for index in range(ranges.size)), initial=start
        ),
        "long",
    )
    local_index = (
        F.row_number().over(Window.partitionBy("_range").orderBy(order_col)) - 1
    )
    return bucketed_df.select(
        *df.columns, (F.get(offsets, "_range") + local_index).alias(output_col)
    )


def rank_within(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    salt_cols: Sequence[str],
    output_col: str,
    share_ties: bool = True,
) -> DataFrame:
    """Add a one-based rank within each group, in ascending order of a numeric column, and ``group_size``.

    Ties share a rank, or get consecutive ranks if ``share_ties`` is false. Null values are neither
    ranked nor counted. ``keys`` must be non-null, and ``salt_cols`` must uniquely identify rows
    within a group. Uses a plain window if no group would fill a shuffle partition.
    """
    value = F.col(order_col)
    group_window = Window.partitionBy(*keys)

    def rank_over(*columns: str) -> Column:
        window = Window.partitionBy(*columns).orderBy(
            value.asc_nulls_last(), *([] if share_ties else salt_cols)
        )
        return F.when(
            value.isNotNull(),
            (F.rank() if share_ties else F.row_number()).over(window).cast("long"),
        )

    (key_stats,) = measure_keys(df, keys)
    if not key_stats.parts:
        return df.withColumns(
            {
                output_col: rank_over(*keys),
                "group_size": F.count(order_col).over(group_window),
            }
        )

    bucket_keys = [*keys, "_range", "_part"]
    salted_df = _assign_salted_ranges(df, value, salt_cols)
    if share_ties:
        preceding_window = group_window.orderBy("_range").rangeBetween(
            Window.unboundedPreceding, -1
        )
    else:
        preceding_window = group_window.orderBy("_range", "_part").rowsBetween(
            Window.unboundedPreceding, -1
        )
    sizes_df = salted_df.groupBy(*bucket_keys).agg(F.count(order_col).alias("_rows"))
    offsets_df = sizes_df.select(
        *bucket_keys,
        F.coalesce(F.sum("_rows").over(preceding_window), F.lit(0)).alias("_offset"),
        F.sum("_rows").over(group_window).alias("group_size"),
    )
    rank = F.col("_offset") + rank_over(*bucket_keys)
    # Use a sort-merge join, since the window needs the same shuffle and sort anyway.
    return (
        salted_df.hint("merge")
        .join(offsets_df, bucket_keys)
        .select(*df.columns, rank.alias(output_col), "group_size")
    )


def median_within(
    df: DataFrame, keys: Sequence[str], value_col: str, salt_cols: Sequence[str]
) -> DataFrame:
    """Return one row per group with the exact ``median`` and count (``group_size``) of its non-null values."""
    ranked_df = rank_within(
        df.select(*keys, value_col, *salt_cols),
        keys,
        value_col,
        salt_cols,
        "_rank",
        share_ties=False,
    )
    middle_df = ranked_df.filter(
        (2 * F.col("_rank") - F.col("group_size")).between(0, 2)
    )
    return middle_df.groupBy(*keys, "group_size").agg(F.avg(value_col).alias("median"))


def _assign_salted_ranges(
    df: DataFrame, value: Column, salt_cols: Sequence[str]
) -> DataFrame:
    """Add a range id (``_range``) that increases with the value, and a salt (``_part``).

    A very frequent value is always a boundary. Each boundary gets its own range, which needs no
    sorting, so its rows can be salted across partitions. Nulls are handled the same way.
    """
    ranges = Ranges.of(df, value)
    range_index = F.col("_reached")
    can_salt = value.eqNullSafe(F.get(ranges.bounds, range_index - 1))
    salt = F.pmod(
        F.xxhash64(*salt_cols), F.lit(get_shuffle_partitions(df.sparkSession))
    )
    return df.withColumn("_reached", ranges.index(value)).withColumns(
        {
            "_range": 2 * range_index + (~can_salt).cast("int"),
            "_part": F.coalesce(F.when(can_salt, salt), F.lit(0)),
        }
    )

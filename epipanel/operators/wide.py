"""Wide tables with one column per day, and their aggregation into packed series (see ``packed``)."""

import datetime as dt
import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epipanel.functions.arrays import literal_array
from epipanel.operators.joins import measure_keys, union_copartitioned
from epipanel.operators.packed import value_on
from epipanel.operators.screening import with_pushdown_barrier

DAY_COLUMN = re.compile(r"d_[0-9]+_[0-9]+_[0-9]+")

# Number of days summed per aggregation block. A fixed block size keeps the plan small and within
# whole-stage codegen limits, regardless of how many day columns the input has.
BLOCK_DAYS = 32

# The date range that a column name with a two-digit year can represent.
FIRST_DAY = dt.date(1969, 1, 1)
LAST_DAY = dt.date(2068, 12, 31)

# Column comment marking day columns where null means the day is missing from the series, rather than a count of 0.
NULL_IS_ABSENT = "null where the series lacks this day"


def parse_day_columns(wide_df: DataFrame) -> dict[dt.date, str]:
    """Map dates to a wide table's day column names, in date order. Years 69 to 99 are in the 1900s."""
    day_cols: dict[dt.date, str] = {}
    for name in filter(DAY_COLUMN.fullmatch, wide_df.columns):
        try:
            day = dt.datetime.strptime(name, "d_%m_%d_%y").date()
        except ValueError as error:
            raise ValueError(f"Column {name!r} names no real day") from error
        if day in day_cols:
            raise ValueError(
                f"Columns {day_cols[day]!r} and {name!r} name the same day"
            )
        day_cols[day] = name
    return dict(sorted(day_cols.items()))


@dataclass(frozen=True)
class WideRows:
    """A union of named wide tables, with id columns, the ``source`` table name and daily values as ``counts``."""

    rows: DataFrame
    days: Mapping[str, Sequence[dt.date]]
    null_is_absent: frozenset[str] = frozenset()

    @classmethod
    def stack(
        cls, tables: Mapping[str, DataFrame], id_cols: Sequence[str]
    ) -> "WideRows":
        """Union wide tables, reading each table's days from its own schema."""
        day_cols = {name: parse_day_columns(table) for name, table in tables.items()}
        source_dfs = [
            table.select(
                *id_cols,
                F.lit(name).alias("source"),
                _counts_array(day_cols[name].values()).alias("counts"),
            )
            for name, table in tables.items()
        ]
        sparse_sources = frozenset(
            name
            for name, table in tables.items()
            if any(
                field.metadata.get("comment") == NULL_IS_ABSENT
                for field in table.schema
            )
        )
        return cls(
            reduce(DataFrame.union, source_dfs),
            {name: list(days) for name, days in day_cols.items()},
            sparse_sources,
        )

    def transform(self, func: Callable[..., DataFrame], *args: Any) -> "WideRows":
        """Apply a transformation that filters the rows or changes their id columns."""
        return replace(self, rows=func(self.rows, *args))

    def packed(self) -> DataFrame:
        """Convert each row to a packed series without aggregating. Nulls are preserved."""
        days = [
            F.when(F.col("source") == name, self._days_of(name)) for name in self.days
        ]
        return self.rows.withColumn("days", F.coalesce(*days))

    def sum_by(self, keys: Sequence[str], keep_empty: bool = False) -> DataFrame:
        """Sum rows by key into one ``days``/``counts`` struct per source table, or null if it lacks the key.

        A day with only nulls sums to 0, or to null with ``keep_empty``. Partial aggregation runs
        before the shuffle, so a hot key costs no more than any other.
        """
        max_days = max(map(len, self.days.values()))
        block_starts = F.sequence(
            F.lit(0), F.lit(max(max_days - 1, 0)), F.lit(BLOCK_DAYS)
        )
        preserve_nulls = keep_empty or self.null_is_absent
        sum_sql = (
            "sum(get(counts, _start + {}))"
            if preserve_nulls
            else "coalesce(sum(get(counts, _start + {})), 0L)"
        )
        blocks_df = (
            self.rows.withColumn("_start", F.explode(block_starts))
            .groupBy(*keys, "source", "_start")
            .agg(_counts_array(map(sum_sql.format, range(BLOCK_DAYS))).alias("_sums"))
        )

        def build_series(name: str) -> Column:
            blocks = F.collect_list(
                F.when(F.col("source") == name, F.struct("_start", "_sums"))
            )
            counts = F.slice(
                F.flatten(F.sort_array(blocks)["_sums"]), 1, len(self.days[name])
            )
            return F.when(
                F.size(blocks) > 0,
                F.struct(self._days_of(name).alias("days"), counts.alias("counts")),
            )

        summed_df = blocks_df.groupBy(*keys).agg(
            *(build_series(name).alias(name) for name in self.days)
        )
        if self.null_is_absent and not keep_empty:
            return summed_df.withColumns(
                {name: self._without_nulls(name) for name in self.days}
            )
        return summed_df

    def sum_in_buckets(self, keys: Sequence[str], num_buckets: int) -> DataFrame:
        """Like ``sum_by``, but hash-partitioned by key into ``num_buckets`` partitions.

        Rows are shuffled once, unaggregated. Only hot keys are aggregated first, and their sums are then repartitioned.
        """
        (key_stats,) = measure_keys(self.rows, keys, width=num_buckets)
        if not key_stats.parts:
            return replace(self, rows=self.rows.repartition(num_buckets, *keys)).sum_by(
                keys
            )
        non_hot = replace(
            self,
            rows=self.rows.filter(~key_stats.is_hot()).repartition(num_buckets, *keys),
        )
        hot = replace(self, rows=self.rows.filter(key_stats.is_hot()))
        return union_copartitioned(
            non_hot.sum_by(keys), hot.sum_by(keys).repartition(num_buckets, *keys)
        )

    def days_by(self, keys: Sequence[str]) -> DataFrame:
        """Like ``sum_by``, but only guarantees ``days``. Day columns are read only if nulls mark missing days."""
        if self.null_is_absent:
            return self.sum_by(keys)
        return self.rows.groupBy(*keys).agg(
            *(
                F.when(
                    F.bool_or(F.col("source") == name),
                    F.struct(self._days_of(name).alias("days")),
                ).alias(name)
                for name in self.days
            )
        )

    def _without_nulls(self, name: str) -> Column:
        series = F.col(name)
        counts = F.col(name)["counts"]
        if name not in self.null_is_absent:
            return series.withField(
                "counts", F.transform(counts, lambda count: F.coalesce(count, F.lit(0)))
            )
        days = F.filter(series["days"], lambda _, index: counts[index].isNotNull())
        return series.withField("days", days).withField(
            "counts", F.array_compact(counts)
        )

    def _days_of(self, name: str) -> Column:
        return literal_array(self.days[name], "date")


def pivot_to_wide(series_df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Pivot packed ``days`` and ``counts`` into a wide table with one column per distinct day.

    Days outside the two-digit year range are dropped, which limits the columns to 100 years.
    """
    days_df = (
        series_df.select(F.explode("days").alias("day"))
        .filter(F.col("day").between(FIRST_DAY, LAST_DAY))
        .distinct()
    )
    days = sorted(day for (day,) in days_df.collect())
    values = F.transform(
        literal_array(days, "date"),
        lambda day: value_on(F.col("days"), F.col("counts"), day),
    )
    day_cols = [
        F.col("_cells")[index].alias(
            f"d_{day.month}_{day.day}_{day:%y}", metadata={"comment": NULL_IS_ABSENT}
        )
        for index, day in enumerate(days)
    ]
    return with_pushdown_barrier(series_df, _cells=values).select(*id_cols, *day_cols)


def _counts_array(elements: Iterable[str]) -> Column:
    # A single SQL expression needs only one JVM call, regardless of the number of elements.
    return F.expr(f"array({', '.join(elements)})").cast("array<bigint>")

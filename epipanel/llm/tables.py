"""Join and column helpers shared by the corpus operators."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from epipanel.operators.joins import skew_aware_join

# Lookup rows hold only a few numbers, so this limits a broadcast to a few tens of megabytes.
MAX_BROADCAST_ROWS = 250_000

BINS_PER_DOUBLING = 64


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, a narrow, materialized table with a bounded number of rows per key.

    Counts the lookup table first and broadcasts it if small. Otherwise uses a shuffle join with hot keys salted.
    """
    if lookup_df.count() <= MAX_BROADCAST_ROWS:
        return df.join(F.broadcast(lookup_df), key, how)
    return skew_aware_join(df, lookup_df, [key], salt_cols, how)


def collect_top_rows(rows: DataFrame, score: Column, limit: int) -> list[Row]:
    """Collect up to ``limit`` top-scoring rows of a materialized table as a sorted list. Scores must be positive.

    A sort with a limit would make every task send ``limit`` rows, so the cutoff is computed first from a
    histogram of a few thousand log-scale bins. Rows in the same bin, whose scores differ by about 1%,
    are included or excluded together.
    """
    score_bin = F.floor(BINS_PER_DOUBLING * F.log2(score))
    bin_counts = dict(sorted(rows.groupBy(score_bin).count().collect(), reverse=True))
    top_bins = [
        bin_id
        for bin_id, total in zip(
            bin_counts, accumulate(bin_counts.values()), strict=True
        )
        if total <= limit
    ]
    return sorted(rows.filter(score_bin >= top_bins[-1]).collect()) if top_bins else []


def passthrough_struct(rows: DataFrame, *excluded_cols: str) -> Column:
    """Wrap the input columns in a ``row`` struct to avoid name collisions with an operator's internal columns."""
    passthrough_cols = [
        name for name in rows.columns if name.lower() not in excluded_cols
    ]
    return F.struct(
        *(F.col(f"`{name.replace('`', '``')}`") for name in passthrough_cols)
    ).alias("row")


def drawn(fraction: Column | float, *by: Column | str) -> Column:
    """Return a deterministic, hash-based sampling predicate that selects about ``fraction`` of the values of ``by``."""
    return F.shiftrightunsigned(F.xxhash64(*by), 11) / float(1 << 53) < fraction

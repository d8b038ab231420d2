"""Sums over high-cardinality, possibly skewed keys that need more shuffle partitions than the session has."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from epipanel.session import get_shuffle_partitions

# Number of rows a task buffers before pre-aggregating them. This takes a few tens of MB.
COMBINED_ROWS = 200_000


def group_for_sums(
    rows: DataFrame, key: Sequence[str], counts: Sequence[str], width: int
) -> GroupedData:
    """Group 64-bit ``counts`` by ``key`` in at least ``width`` partitions, for sum-based aggregations.

    Spark only does map-side partial aggregation for shuffles with the session's partition count. With
    more partitions, each task pre-aggregates its own rows so that a hot key still shuffles few rows.
    """
    rows = rows.select(*key, *counts)
    if width <= get_shuffle_partitions(rows.sparkSession):
        return rows.groupBy(*key)

    def sum_batches(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        sums = table.group_by(key, use_threads=False).aggregate(
            [(name, "sum") for name in counts]
        )
        columns = sums.select([*key, *(f"{name}_sum" for name in counts)]).columns
        return pa.Table.from_arrays(columns, schema=table.schema).to_batches()

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= COMBINED_ROWS:
                yield from sum_batches(buffer)
                buffer = []
        if buffer:
            yield from sum_batches(buffer)

    return (
        rows.mapInArrow(pre_aggregate, rows.schema)
        .repartition(width, *key)
        .groupBy(*key)
    )

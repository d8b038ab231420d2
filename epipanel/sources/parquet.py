"""Compact Parquet encoding for time series, and bucketed I/O for shuffle-free joins."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from epipanel.sources.filesystem import qualify_path

# Cumulative counts change little from day to day, so they suit Parquet v2 delta encoding,
# which applies only to columns without dictionary encoding.
COMPACT_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "false",
}


def write_buckets(
    df: DataFrame,
    path: str,
    num_buckets: int,
    bucket_by: Sequence[str],
    sort_by: Sequence[str] = (),
    folders: Sequence[str] = (),
) -> None:
    """Write Parquet files hash-bucketed on ``bucket_by``. Each task writes one file per bucket it holds."""
    writer = df.write.options(**COMPACT_WRITE_OPTIONS).bucketBy(num_buckets, *bucket_by)
    writer = writer.sortBy(*sort_by) if sort_by else writer
    with _temporary_table_name(df.sparkSession) as table_name:
        writer.saveAsTable(
            table_name,
            "parquet",
            partitionBy=list(folders) or None,
            path=qualify_path(df.sparkSession, path),
        )


def read_buckets(
    spark: SparkSession,
    path: str,
    schema: str,
    num_buckets: int,
    bucket_by: Sequence[str],
) -> DataFrame:
    """Read a directory or glob from ``write_buckets``. Joins, windows and aggregations on ``bucket_by`` need no shuffle."""
    bucket_clause = f"CLUSTERED BY ({', '.join(f'`{column}`' for column in bucket_by)}) INTO {num_buckets} BUCKETS"
    location = qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_table_name(spark) as table_name:
        using_clause = "USING parquet OPTIONS (recursiveFileLookup true)"
        spark.sql(
            f"CREATE TABLE {table_name} ({schema}) {using_clause} {bucket_clause} LOCATION '{location}'"
        )
        return spark.table(table_name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark reads bucketing metadata only from its catalog. The table is external, so dropping it deletes no files.
    """
    table_name = f"spark_catalog.default.epipanel_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")

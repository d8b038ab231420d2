"""Names, schemas and readers for the providers' input tables."""

from collections.abc import Iterable, Sequence
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from epipanel.sources.filesystem import get_path_metadata

# Maximum bytes of backlog that a stream reads per micro-batch.
BATCH_BYTES = 64 << 30

SCAN_TASK_BYTES = 128 << 20

# The wide tables are omitted: every delivery adds date columns, so their schema is inferred from the files.
SCHEMAS = {
    "location_lookup": (
        "uid bigint, iso2 string, iso3 string, admin2 string, province_state string, country_region string, "
        "lat double, lon double, combined_key string, population bigint"
    ),
    "country_groups": "iso2 string, country_group string",
    "map_aliases": "country_region string, country_region_map string",
    "collapse_list": "country_region string",
    "testing_feed": (
        "iso_code string, location_name string, report_date string, total_tests double, total_cases double, "
        "hospital_patients double, tests_units string, source_note string, fetched_at timestamp"
    ),
    "series_revisions": (
        "revision_id bigint, issued_at timestamp, received_at timestamp, metric string, province_state string, "
        "country_region string, series_date date, cumulative bigint"
    ),
    "feed_revisions": (
        "revision_id bigint, issued_at timestamp, received_at timestamp, iso_code string, location_name string, "
        "report_date string, total_tests double, withdrawn boolean"
    ),
    "raw_file_lines": "file_id bigint, line_no bigint, file_kind string, file_name string, line_text string",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, using its declared schema if it has one."""
    reader = (
        spark.read.schema(SCHEMAS[name])
        if name in SCHEMAS
        else spark.read.option("mergeSchema", True)
    )
    return reader.parquet(table_path(data_dir, name))


def read_stream(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read a table as a file stream, limiting each micro-batch to ``batch_bytes`` or a single larger file."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # The file source accepts a single file only through a glob, so wrap the name in braces.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def get_table_metadata(
    spark: SparkSession, data_dir: str, table_names: Iterable[str]
) -> dict[str, Any]:
    """Return the size and modification time of each table's files, used to detect a new fetch."""
    return {
        name: get_path_metadata(spark, table_path(data_dir, name))
        for name in table_names
    }


def repartition_small_scan(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Repartition a small table across all cores before expensive per-row processing.

    Spark sizes scan tasks by compressed bytes, so highly compressible text yields too few tasks.
    A table with at least one file or one full scan task per core is returned unchanged.
    """
    spark, files = df.sparkSession, df.inputFiles()
    cores = spark.sparkContext.defaultParallelism
    if (
        len(files) >= cores
        or sum(get_path_metadata(spark, unquote(file))["bytes"] for file in files)
        >= cores * SCAN_TASK_BYTES
    ):
        return df
    return df.repartition(cores, *partition_cols)


class Inputs:
    """A run's input tables, keyed by name. Tables not passed explicitly are read lazily from ``data_dir``."""

    def __init__(
        self, spark: SparkSession, data_dir: str | None = None, **tables: DataFrame
    ) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self._tables = tables

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            if self.data_dir is None:
                raise KeyError(
                    f"Table {name!r} was not given, and there is no folder to read it from"
                )
            self._tables[name] = read_table(self.spark, self.data_dir, name)
        return self._tables[name]

    def replacing(self, **tables: DataFrame) -> "Inputs":
        """Return a copy with the given tables overridden."""
        return Inputs(self.spark, self.data_dir, **{**self._tables, **tables})

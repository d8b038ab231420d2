"""Ingest delivered text files into typed tables, quarantining invalid records.

A file's rows, its rejected lines and the record of which lines were loaded are committed
atomically. Ingestion is therefore idempotent: reloading a file adds only newly arrived lines.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epipanel.operators.latest import latest_per_key
from epipanel.plans.deliveries import (
    FEED_FILES,
    GROUP_FILES,
    LINE_KEY,
    LOOKUP_FILES,
    WIDE_FILES,
    FileFormat,
)
from epipanel.session import run_concurrently
from epipanel.sources.inputs import read_table
from epipanel.sources.store import Draft, Store


def load_new_files(
    store: Store,
    raw_lines: DataFrame,
    file_format: FileFormat,
    table: str,
    write_fn: Callable[[Draft, str, DataFrame], DataFrame] = Draft.append,
) -> DataFrame:
    """Load the lines not yet ingested into ``table``, and return the table.

    ``<table>_files`` lists every file with its rejection reason, if any.
    ``<table>_quarantine`` holds the rejected lines with their reasons.
    """
    draft = store.begin()
    draft.append_unseen(f"{table}_files", file_format.files(raw_lines), "file_id")
    files = draft.read(f"{table}_files")
    is_first_load = f"{table}_lines" not in draft
    incoming_keys = raw_lines.select(*LINE_KEY).join(files, "file_id", "left_semi")
    new_keys = draft.append_unseen(f"{table}_lines", incoming_keys, *LINE_KEY)
    new_lines = (
        raw_lines
        if is_first_load
        else raw_lines.join(new_keys, list(LINE_KEY), "left_semi")
    )
    accepted, rejected = file_format.rows(new_lines, files)
    run_concurrently(
        store.spark,
        partial(write_fn, draft, table, accepted),
        partial(draft.append, f"{table}_quarantine", rejected),
    )
    return draft.commit().read(table)


def ingest_wide_series_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load wide CSV files with varying date columns, unpivoted to one typed row per line and day.

    An invalid or duplicate date header rejects the whole file. Malformed quoting, a wrong number of
    fields or an invalid count rejects the line. Rows are not aggregated or deduplicated.
    """
    raw_lines = read_table(spark, data_dir, "raw_file_lines")
    return load_new_files(
        Store(spark, output_dir), raw_lines, WIDE_FILES, "delivered_cells"
    )


def ingest_lookup_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load location lookup CSV files as typed rows.

    Columns are matched by name. Each line requires a UID and a country, and its numeric fields must parse.
    """
    raw_lines = read_table(spark, data_dir, "raw_file_lines")
    return load_new_files(
        Store(spark, output_dir), raw_lines, LOOKUP_FILES, "delivered_lookup"
    )


def ingest_feed_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append testing feed CSV files to one table, matching their columns by name.

    Missing columns are filled with null. Lines with an unparseable date or total are rejected.
    """
    raw_lines = read_table(spark, data_dir, "raw_file_lines")
    return load_new_files(
        Store(spark, output_dir), raw_lines, FEED_FILES, "delivered_feed"
    )


def ingest_group_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load country group TSV files, keeping each code's latest assignment.

    The last line of the last file takes precedence, even if its group is empty. ``deliveries`` is the
    number of lines per code.
    """
    raw_lines = read_table(spark, data_dir, "raw_file_lines")
    return load_new_files(
        Store(spark, output_dir),
        raw_lines,
        GROUP_FILES,
        "group_assignments",
        _assign_groups,
    )


def _assign_groups(draft: Draft, table: str, delivered: DataFrame) -> DataFrame:
    assignments = delivered.withColumn("deliveries", F.lit(1).cast("long"))
    if table in draft:
        assignments = assignments.unionByName(draft.read(table))
    latest = latest_per_key(
        assignments, ["iso2"], LINE_KEY, F.sum("deliveries").alias("total")
    )
    return draft.replace(
        table, latest.select(*delivered.columns, F.col("total").alias("deliveries"))
    )

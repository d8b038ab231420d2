"""Refresh from text deliveries: parse them, quarantine invalid records and overlay the rest on the stored inputs."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epipanel.jobs.refresh import REFRESH_TABLES, last_fetch_time, refresh
from epipanel.operators.joins import unmatched
from epipanel.operators.latest import latest_per_key
from epipanel.operators.screening import validate_rows
from epipanel.plans.cases import CELL_KEY, fill_province
from epipanel.plans.deliveries import (
    FEED_FILES,
    GROUP_FILES,
    LINE_KEY,
    LOOKUP_FILES,
    WIDE_FILES,
    FileFormat,
)
from epipanel.plans.dimension import assign_delivered_ids, assign_lookup_ids
from epipanel.plans.feed import REPORTER_DAY_KEY
from epipanel.plans.pipeline import read_wide_rows
from epipanel.plans.revisions import RevisedPipeline
from epipanel.session import run_concurrently
from epipanel.sources.inputs import Inputs, get_table_metadata, read_table
from epipanel.sources.scratch import stage
from epipanel.sources.store import Store


def overlay_deliveries(
    inputs: Inputs, raw_lines: DataFrame
) -> tuple[RevisedPipeline, dict[str, DataFrame]]:
    """Return a pipeline with deliveries overlaid on its inputs, plus audit tables of files and rejected rows.

    Each cell, report, lookup row and code is taken from the latest file that contains it.
    """
    formats = WIDE_FILES, FEED_FILES, LOOKUP_FILES, GROUP_FILES
    parsed = run_concurrently(
        inputs.spark,
        *(partial(_parse, raw_lines, file_format) for file_format in formats),
    )
    files, (cells, reports, lookup_rows, group_rows), rejected_lines = zip(
        *parsed, strict=True
    )

    # A two-digit year parsed into the wrong century must not extend a series back by decades.
    first_day = F.lit(
        min(
            (days[0] for days in read_wide_rows(inputs).days.values() if days),
            default=None,
        )
    )
    cell_rules = {
        "missing_country": F.isnull("country_region"),
        "before_first_day": F.col("date") < first_day,
    }
    report_rules = {
        f"missing_{name}": F.isnull(name)
        for name in ("iso_code", "date", "total_tests")
    }
    (cells, skipped_cells), (reports, skipped_reports) = validate_rows(
        cells, cell_rules
    ), validate_rows(reports, report_rules)
    lookup, groups, cell_totals, report_totals = run_concurrently(
        inputs.spark,
        partial(_upsert_lookup, inputs["location_lookup"], lookup_rows),
        partial(_upsert_groups, inputs["country_groups"], group_rows),
        partial(
            _get_latest_file_totals,
            fill_province(cells).fillna({"cumulative": 0}),
            CELL_KEY,
            "cumulative",
        ),
        partial(_get_latest_file_totals, reports, REPORTER_DAY_KEY, "total_tests"),
    )
    updated_inputs = inputs.replacing(location_lookup=lookup, country_groups=groups)
    return RevisedPipeline(
        updated_inputs, cell_totals, report_totals.withColumn("withdrawn", F.lit(False))
    ), {
        "delivered_files": reduce(DataFrame.union, files),
        "quarantined_lines": reduce(DataFrame.union, rejected_lines),
        "skipped_cells": skipped_cells,
        "skipped_reports": skipped_reports,
    }


def refresh_from_deliveries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries_dir: str | None = None,
) -> DataFrame:
    """Overlay text deliveries on the stored inputs, run the refresh and return the history.

    ``deliveries_dir`` contains ``raw_file_lines`` and defaults to ``data_dir``. Invalid files and
    lines are quarantined and never fail the run. If a check fails, the history is returned with
    ``published`` set to false, and readers continue to see the previous version.
    """
    inputs = Inputs(spark, data_dir)
    lines_dir = deliveries_dir or data_dir
    source_metadata = get_table_metadata(
        spark, data_dir, REFRESH_TABLES
    ) | get_table_metadata(spark, lines_dir, ["raw_file_lines"])
    pipeline, audit_tables = overlay_deliveries(
        inputs, read_table(spark, lines_dir, "raw_file_lines")
    )
    run = refresh(
        pipeline,
        Store(spark, output_dir),
        last_fetch_time(inputs),
        source_metadata,
        **audit_tables,
    )
    history = run.read_bucketed("history").join(
        run.read("dimension").select("lu_id", "country_group"), "lu_id"
    )
    return history.withColumn("published", F.lit(run.notes["published"]))


def _parse(
    raw_lines: DataFrame, file_format: FileFormat
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Parse the files of one format and return their metadata, typed rows and rejected lines."""
    files = stage(file_format.files(raw_lines), "files")
    accepted, rejected = file_format.rows(raw_lines, files)
    return (
        files.select("file_id", "file_kind", "file_name", "file_fault"),
        stage(accepted, "delivered"),
        rejected,
    )


def _get_latest_file_totals(
    rows: DataFrame, key: tuple[str, ...], value: str
) -> DataFrame:
    file_totals = rows.groupBy(*key, "file_id").agg(F.sum(value).alias(value))
    return stage(latest_per_key(file_totals, key, ["file_id"]), "delivered-sums")


def _upsert_lookup(lookup: DataFrame, delivered: DataFrame) -> DataFrame:
    stored = stage(assign_lookup_ids(lookup), "lookup")
    changed = assign_delivered_ids(
        stored, latest_per_key(fill_province(delivered), ["uid"], LINE_KEY)
    )
    return stage(
        changed.select(*stored.columns).unionByName(
            stored.join(changed, "uid", "left_anti")
        ),
        "lookup",
    )


def _upsert_groups(groups: DataFrame, delivered: DataFrame) -> DataFrame:
    latest = latest_per_key(delivered, ["iso2"], LINE_KEY).select(*groups.columns)
    return stage(
        unmatched(groups, latest, ["iso2"], match_nulls=True).unionByName(latest),
        "groups",
    )

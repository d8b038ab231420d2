"""Tests for exports, provider files and raw file ingestion. All file contents are synthetic."""

import csv
import datetime as dt
import random
from pathlib import Path

import pytest

from epipanel.jobs import ingest
from epipanel.reports.deliveries import quarantine_summary
from epipanel.sources.store import Store
from epipanel.statements import render_statement
from tests.datasets import EDGE_CASE_FILES, lines_table, write_inputs
from tests.support import assert_same_rows, run_sql, tuples


def test_records_rejection_reasons_for_files_and_lines(spark, awkward, tmp_path):
    cells_df = ingest.ingest_wide_series_files(spark, awkward, str(tmp_path))
    store = Store(spark, str(tmp_path))
    assert tuples(
        cells_df.where("line_no = 1").select("country_region", "date", "cumulative")
    ) == [
        ('Realm, "Free"', dt.date(1969, 12, 31), None),
        ('Realm, "Free"', dt.date(2024, 1, 2), 1),
        ('Realm, "Free"', dt.date(2024, 1, 3), 12),
        ('Realm, "Free"', dt.date(2068, 1, 1), -3),
    ]
    file_errors = [
        (2, "repeated_date_header"),
        (3, "broken_header"),
        (4, "header_is_no_date"),
    ]
    assert (
        tuples(
            store.read("delivered_cells_files").select("file_id", "file_fault").dropna()
        )
        == file_errors
    )
    line_errors = (
        [(1, "bad_count")] * 5
        + [(1, "broken_quoting")] * 3
        + [(1, "wrong_field_count")] * 3
    )
    assert (
        tuples(store.read("delivered_cells_quarantine").select("file_id", "reason"))
        == line_errors + file_errors
    )


@pytest.mark.parametrize(
    "load",
    [
        ingest.ingest_wide_series_files,
        ingest.ingest_lookup_files,
        ingest.ingest_feed_files,
        ingest.ingest_group_files,
    ],
)
def test_overlapping_incremental_loads_match_full_load(spark, awkward, tmp_path, load):
    first_batch = {file_id: EDGE_CASE_FILES[file_id] for file_id in (1, 9, 12, 14)}
    load(
        spark,
        write_inputs(tmp_path / "some", {"raw_file_lines": lines_table(first_batch)}),
        str(tmp_path / "store"),
    )
    assert_same_rows(
        load(spark, awkward, str(tmp_path / "store")), load(spark, awkward)
    )


def test_ingests_late_arriving_lines_of_already_loaded_file(spark, tmp_path):
    lines = ["iso_code,total_tests", "A,1", "B,2", "C,x", "D,4"]
    for batch in ([None, *lines[1:2]], [lines[0], None, lines[2]], lines, lines):
        data_dir = write_inputs(
            tmp_path / "in", {"raw_file_lines": lines_table({1: ("feed", batch)})}
        )
        loaded_df = ingest.ingest_feed_files(spark, data_dir, str(tmp_path / "store"))
    assert tuples(loaded_df.select("iso_code")) == [("A",), ("B",), ("D",)]
    assert (
        Store(spark, str(tmp_path / "store")).read("delivered_feed_quarantine").count()
        == 1
    )


def test_quarantine_summary_counts_all_rejected_rows(spark, awkward):
    def count_rows(source):
        return run_sql(awkward, f"SELECT count(*) AS n FROM {source}")["n"][0].as_py()

    summary = (
        quarantine_summary(spark, awkward)
        .toPandas()
        .set_index(["source", "reason"])
        .rejected_rows
    )
    assert summary["testing_feed"].sum() == count_rows("testing_feed") - count_rows(
        f"({render_statement('usable_feed')})"
    )
    invalid_revisions = f"series_revisions ANTI JOIN ({render_statement('valid_revisions')}) USING (revision_id)"
    assert summary["series_revisions"].sum() == count_rows(invalid_revisions)
    assert summary["wide_deaths"].to_dict() == {"missing_country": 1}
    assert summary["group_files"].to_dict() == {
        "wrong_field_count": 2,
        "broken_quoting": 1,
    }
    assert summary["feed_files"].to_dict() == {
        "bad_report_date": 2,
        "bad_total_tests": 2,
        "broken_header": 1,
    }
    lookup_errors = {
        "missing_uid": 1,
        "missing_country_region": 1,
        "bad_uid": 1,
        "bad_lat": 3,
        "bad_population": 1,
    }
    assert summary["lookup_files"].to_dict() == lookup_errors

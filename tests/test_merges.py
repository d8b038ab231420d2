"""Incremental, out-of-order and repeated merges must produce the same table as a single full merge."""

from functools import partial
from pathlib import Path

import pytest

from epipanel.jobs import incremental, merges
from epipanel.sources.store import Store
from tests.datasets import (
    EDGE_CASE_FILES,
    edge_case_tables,
    day,
    lines_table,
    moment,
    rewrite_inputs,
    valid_tables,
    table,
    write_inputs,
)
from tests.support import assert_same_rows, tuples

REVISION_LOGS = ("series_revisions", "feed_revisions")
REVISION_TIMESTAMPS = {"issued_at": moment(0), "received_at": moment(1)}


def test_restores_unchanged_locations_when_snapshot_date_moves_back(spark, tmp_path):
    tables = valid_tables()
    latest = {"iso_code": "AAA", "location_name": "Land A", "report_date": str(day(30))}
    earlier_rows = [
        row
        for row in tables["testing_feed"].to_pylist()
        if row["report_date"] != latest["report_date"]
    ]
    tables["testing_feed"] = table(
        "testing_feed", [*earlier_rows, {**latest, "fetched_at": moment(0)}]
    )
    tables["feed_revisions"] = table(
        "feed_revisions",
        [{**REVISION_TIMESTAMPS, "revision_id": 1, **latest, "withdrawn": True}],
    )
    incremental.incremental_fact_refresh(
        spark, write_inputs(tmp_path / "in", tables), str(tmp_path / "store")
    )
    snapshots = (
        Store(spark, str(tmp_path / "store")).version(version).read("snapshot")
        for version in (1, 2)
    )
    assert [tuples(df.groupBy("date").count()) for df in snapshots] == [
        [(day(30), 1)],
        [(day(29), 6)],
    ]


def test_snapshot_as_of_includes_only_data_known_at_cutoff(spark, tmp_path):
    cell = {
        "metric": "deaths",
        "country_region": "Land A",
        "series_date": day(9),
        "received_at": moment(99),
    }
    log = [
        {
            **cell,
            "revision_id": minute,
            "issued_at": moment(minute),
            "cumulative": -minute,
        }
        for minute in (9, 10)
    ]
    tables = {**valid_tables(), "series_revisions": table("series_revisions", log)}
    # The feed row for day n is fetched at minute n, and the only report available at minute 9 is for day 5.
    snapshot_df = incremental.snapshot_as_of(
        spark, write_inputs(tmp_path, tables), moment(9).replace(tzinfo=None)
    )
    assert tuples(
        snapshot_df.filter("lu_id = 0").select("date", "deaths", "tested")
    ) == [(day(9), -9, 500)]

    backdated_rows = [
        {**row, "fetched_at": moment(-200 * 1440)}
        for row in tables["testing_feed"].to_pylist()
    ]
    rewrite_inputs(str(tmp_path), testing_feed=table("testing_feed", backdated_rows))
    snapshot_df = incremental.snapshot_as_of(spark, str(tmp_path), moment(-80 * 1440))
    assert tuples(snapshot_df.select("date").distinct()) == [(day(12),)]


def test_lookup_merge_keeps_ids_stable_and_rejects_different_base_lookup(
    spark, tmp_path
):
    tables = edge_case_tables()
    data_dir = write_inputs(
        tmp_path / "in",
        tables | {"raw_file_lines": lines_table({8: EDGE_CASE_FILES[8]})},
    )
    merge = partial(
        merges.merge_lookup_stable_ids, spark, data_dir, str(tmp_path / "store")
    )
    ids = tuples(merge().select("lu_id", "uid"))
    rewrite_inputs(data_dir, raw_file_lines=tables["raw_file_lines"])
    merged_df = merge()
    assert tuples(merged_df.select("lu_id", "uid")) == [
        *ids,
        (len(ids), -900),
        (len(ids) + 1, 1000),
    ]
    assert_same_rows(merge(), merged_df)
    rewrite_inputs(data_dir, location_lookup=tables["location_lookup"][1:])
    with pytest.raises(ValueError, match="another location_lookup"):
        merge()

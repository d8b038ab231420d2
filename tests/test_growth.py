"""Scalability tests for disk and memory usage, covering shuffles, partitioning and storage layout."""

import os
import re
from collections import defaultdict
from dataclasses import replace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from epipanel import session
from epipanel.catalog import discover_jobs
from epipanel.operators import sums
from epipanel.operators.kernels import capped_ema
from epipanel.operators.wide import WideRows
from epipanel.plans import revisions
from epipanel.plans.revisions import RevisedPipeline
from epipanel.sources.inputs import Inputs
from epipanel.sources.store import Draft, Store
from tests.datasets import day
from tests.support import assert_same_rows, tuples

JOBS = discover_jobs()


@pytest.fixture
def large(spark):
    """Return a session with a low broadcast threshold to simulate query plans for large tables."""
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "600")
    new_session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    new_session.conf.set("spark.sql.shuffle.partitions", "2")
    return new_session


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        capsys.readouterr()
        df.explain()
        return re.sub(r"#\d+L?", "", capsys.readouterr().out)

    return explain


@pytest.fixture
def written(monkeypatch):
    """Capture every DataFrame written to a store, keyed by table name."""
    writes_by_table = defaultdict(list)
    original_write = Draft._write

    def record_write(draft, name, table, df, *args):
        writes_by_table[name].append(df)
        return original_write(draft, name, table, df, *args)

    monkeypatch.setattr(Draft, "_write", record_write)
    return writes_by_table


def count_shuffles_after(plan: str, node_pattern: str) -> list[int]:
    """Count the shuffles downstream of each plan node that matches `node_pattern`."""
    counts, ancestors = [], []
    for line in filter(None, plan.splitlines()):
        depth = re.search(r"\w", line).start()
        ancestors = [entry for entry in ancestors if entry[0] < depth]
        if re.search(node_pattern, line):
            counts.append(sum(node.startswith("Exchange") for _, node in ancestors))
        ancestors.append((depth, line[depth:]))
    return counts


def is_delta_encoded(df, column: str) -> bool:
    footers = [
        pq.read_metadata(path.removeprefix("file://")) for path in df.inputFiles()
    ]
    chunks = [
        footer.row_group(0).column(footer.schema.names.index(column))
        for footer in footers
        if footer.num_rows
    ]
    return bool(chunks) and all(
        "DELTA_BINARY_PACKED" in chunk.encodings for chunk in chunks
    )


def test_upsert_supports_legacy_bucket_layout(large, tmp_path):
    store = Store(large, str(tmp_path))
    df = large.range(9).selectExpr("id", "0 AS value")
    draft = store.begin()
    draft.replace("a", df, ["id"])
    table = draft.tables["a"]
    legacy_dir = "old/a"
    df.withColumn("bucket", table.bucket()).write.partitionBy("bucket").parquet(
        store.data_path(legacy_dir)
    )
    parts = [
        replace(part, folder=f"{legacy_dir}/bucket={part.bucket}")
        for part in table.parts
    ]
    draft.tables["a"] = replace(table, parts=parts, clustered=False)
    draft.upsert_newer(
        "a", large.range(1).selectExpr("id", "1 AS value"), ["id"], ["value"]
    )
    assert tuples(draft.commit().read_bucketed("a")) == [
        (0, 1),
        *((key, 0) for key in range(1, 9)),
    ]


def test_bucketed_write_accepts_any_path_and_leaves_no_catalog_tables(large, tmp_path):
    draft = Store(large, os.path.relpath(tmp_path / "it's a store")).begin()
    assert tuples(draft.replace("a", large.range(9), ["id"])) == [
        (key,) for key in range(9)
    ]
    assert (
        len(list(tmp_path.rglob("*.parquet"))) == 2 and not large.catalog.listTables()
    )


@pytest.fixture
def revised(large, awkward):
    inputs = Inputs(large, awkward)
    return RevisedPipeline.from_logs(
        inputs, inputs["series_revisions"], inputs["feed_revisions"]
    )


def test_feed_is_revised_and_aggregated_in_one_shuffle(revised, plan_of):
    assert count_shuffles_after(
        plan_of(revised.feed_totals()), "FileScan .*testing_feed"
    ) == [1]


def test_join_does_not_shuffle_revised_series(revised, plan_of):
    joined_df = (
        revised.series()
        .hint("merge")
        .join(revised.numbered_lookup, ["country_region", "province_state"])
    )
    assert count_shuffles_after(plan_of(joined_df), "FileScan .*revised-series") == [0]


def test_capped_ema_returns_arrow_array_for_sliced_ragged_input():
    series = pa.array([[9], [4, 100, 0], [], [8]], pa.list_(pa.int64()))[1:]
    assert capped_ema(series, 0.25, 3.0, 10.0).equals(
        pa.array([[4.0, 8.5, 6.375], [], [8.0]])
    )


def test_partial_aggregation_over_multiple_batches_is_exact(large, monkeypatch):
    monkeypatch.setattr(sums, "COMBINED_ROWS", 15_000)
    df = large.range(50_000, numPartitions=1).selectExpr(
        "nullif(id % 3, 0) AS key", "if(id % 3 = 1, null, id) AS n"
    )
    assert_same_rows(
        sums.group_for_sums(df, ["key"], ["n"], 5).sum("n"), df.groupBy("key").sum("n")
    )


def test_series_are_aggregated_and_revised_in_one_shuffle(
    large, revised, plan_of, monkeypatch
):
    large.conf.set("spark.sql.autoBroadcastJoinThreshold", "2k")
    staged_dfs = []
    monkeypatch.setattr(
        revisions, "stage_bucketed", lambda df, *_: staged_dfs.append(df)
    )
    revised.series()
    assert (
        count_shuffles_after(plan_of(*staged_dfs), "FileScan .*wide_confirmed")[0] == 1
    )


def test_sum_in_buckets_preaggregates_hot_keys(large, plan_of):
    df = large.range(5_000).selectExpr(
        "if(id < 9, id, null) AS key", "id AS d_1_2_24", "1L AS d_1_3_24"
    )
    wide = WideRows.stack({"cases": df}, ["key"])
    summed_df = wide.sum_in_buckets(["key"], 3)
    assert count_shuffles_after(plan_of(summed_df), "Range ") == [1, 3]
    expected = {
        None: [sum(range(9, 5_000)), 4_991],
        **{key: [key, 1] for key in range(9)},
    }
    assert (
        dict(summed_df.select("key", "cases.counts").collect()) == expected
        and summed_df.count() == 10
    )

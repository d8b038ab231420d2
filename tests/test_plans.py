"""Check physical plan properties that affect scalability, with automatic broadcast joins disabled."""

import re
from itertools import takewhile

import pytest

from epipanel.catalog import discover_jobs
from epipanel.plans.pipeline import Pipeline
from epipanel.statements import render_statement
from tests.support import assert_same_rows, run_sql

JOBS = discover_jobs()


@pytest.fixture
def large(spark):
    """Return a session with automatic broadcast joins disabled, to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return session


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        capsys.readouterr()
        df.explain()
        return re.sub(r"#\d+L?", "", capsys.readouterr().out)

    return explain


def test_history_has_no_shuffle_after_final_join(large, sound, plan_of):
    plan_after_final_join = plan_of(
        Pipeline.from_folder(large, sound).history()
    ).partition("Join")[0]
    assert (
        plan_after_final_join.count("Window") == 1
        and "Exchange" not in plan_after_final_join
    )


def test_history_matches_sql_without_auto_broadcast(large, awkward):
    assert_same_rows(
        Pipeline.from_folder(large, awkward).history(),
        run_sql(awkward, render_statement("daily_history")),
    )


def test_history_scans_large_tables_once_with_column_pruning_and_filter_pushdown(
    large, sound, plan_of
):
    scans = re.findall(
        r"FileScan.*", plan_of(Pipeline.from_folder(large, sound).history())
    )
    (feed_scan,) = (scan for scan in scans if "testing_feed" in scan)
    assert (
        "ReadSchema: struct<iso_code:string,report_date:string,total_tests:double>"
        in feed_scan
    )
    assert "PushedFilters: [IsNotNull(iso_code)]" in feed_scan
    assert sum("wide_" in scan for scan in scans) == 3


@pytest.mark.parametrize(
    "name", ["check_same_keys", "check_lookup_coverage", "build_test_estimates"]
)
def test_key_only_jobs_prune_day_columns(large, sound, plan_of, name):
    assert "d_1_1_24" not in plan_of(JOBS[name](large, sound))


@pytest.mark.parametrize(
    "name", ["growth_history", "provider_case_reconciliation", "revision_maturity"]
)
def test_packed_series_are_not_broadcast_when_size_is_underestimated(
    spark, sound, plan_of, name
):
    nodes = [
        (re.search(r"\w", line).start(), line)
        for line in plan_of(JOBS[name](spark, sound)).splitlines()
        if line
    ]
    for index, (depth, operator) in enumerate(nodes):
        if "BroadcastExchange" in operator:
            descendants = takewhile(
                lambda node, depth=depth: node[0] > depth, nodes[index + 1 :]
            )
            assert not any("collect_list" in line for _, line in descendants)


def test_top_ten_applies_partial_limit_before_shuffle(large, sound, plan_of):
    assert re.search(
        r"WindowGroupLimit .* 10, Partial",
        plan_of(JOBS["fastest_growing_countries"](large, sound)),
    )


@pytest.mark.parametrize(
    "name",
    [
        "backlog_spike_detection",
        "build_sparse_fact",
        "calendar_gap_fill",
        "falling_counts_report",
        "lookup_outer_enrichment",
        "outbreak_aligned_curves",
        "positivity_history",
        "provider_case_reconciliation",
        "rolling_incidence",
        "weekly_country_summary",
    ],
)
def test_plan_has_no_python_udf_cross_join_or_single_partition(
    large, sound, plan_of, name
):
    assert not re.search(
        "EvalPython|Cartesian|NestedLoop|SinglePartition",
        plan_of(JOBS[name](large, sound)),
    )

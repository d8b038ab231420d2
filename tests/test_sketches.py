"""Check that approximate results match exact values within their documented error bounds."""

import datetime as dt
import math

import pytest

from epipanel.reports import sketches
from epipanel.statements import render_statement
from tests.datasets import day, moment, table, write_inputs
from tests.support import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def many_codes(tmp_path_factory):
    """Write a feed with too many codes for any sketch to be exact, and a hot key on a third of the rows."""

    def make_code(index):
        return (
            "HOT"
            if index % 3 == 0
            else "WARM" if index % 30 == 1 else f"C{index % 50_021}"
        )

    rows = [
        {
            "iso_code": make_code(n),
            "report_date": str(day(n % 10)),
            "total_tests": 1.0,
            "fetched_at": moment(0),
        }
        for n in range(150_000)
    ]
    return write_inputs(
        tmp_path_factory.mktemp("codes"), {"testing_feed": table("testing_feed", rows)}
    )


@pytest.fixture(params=["awkward", "many_codes"])
def feed_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_codes_per_period_are_within_tolerance(spark, feed_dir):
    query = render_statement("usable_feed")
    pdf = run_sql(
        feed_dir,
        f"SELECT * FROM ({query}) WHERE isfinite(total_tests) AND total_tests > 0",
    ).to_pandas()
    starts = {
        "day": pdf.date,
        "week": pdf.date.map(lambda date: date - dt.timedelta(date.weekday())),
        "all": [pdf.date.min()] * len(pdf),
    }
    exact = {
        (grain, start): group
        for grain, by in starts.items()
        for start, group in pdf.assign(by=by).groupby("by")
    }
    estimates = sketches.approx_reporting_codes(spark, feed_dir).collect()
    assert sorted(row[:2] for row in estimates) == sorted(exact)
    for row in estimates:
        assert row.report_rows == len(exact[row[:2]])
        assert row.approx_codes == pytest.approx(
            exact[row[:2]].iso_code.nunique(), rel=0.05, abs=2
        )


def test_heavy_hitters_are_detected_within_tolerance(spark, feed_dir):
    counts = (
        run_sql(feed_dir, "SELECT iso_code FROM testing_feed")
        .to_pandas()
        .iso_code.value_counts()
    )
    total = counts.sum()
    heavy_hitters = sketches.approx_heavy_codes(spark, feed_dir).collect()
    assert set(counts[counts >= 0.02 * total].index) <= {
        row.iso_code for row in heavy_hitters
    }
    for row in heavy_hitters:
        assert counts[row.iso_code] >= 0.01 * total and row.total_rows == total
        assert row.approx_rows == pytest.approx(counts[row.iso_code], abs=0.005 * total)


@pytest.mark.parametrize("folder", ["awkward", "small"])
def test_growth_quantiles_are_within_rank_error(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    history_pdf = (
        run_sql(data_dir, render_statement("daily_history"))
        .to_pandas()
        .query("lag_7_confirmed > 0")
    )
    ratios = dict(
        iter(
            (history_pdf.confirmed / history_pdf.lag_7_confirmed).groupby(
                history_pdf.date
            )
        )
    )
    quantiles = sketches.approx_growth_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in quantiles) == [
        (date, p) for date in sorted(ratios) for p in sketches.PERCENTILES
    ]
    for date, percentile, size, estimate in quantiles:
        assert size == len(ratios[date])
        assert (ratios[date] < estimate).sum() <= (percentile / 100 + 0.01) * size + 1
        assert (ratios[date] <= estimate).sum() >= (percentile / 100 - 0.01) * size - 1


@pytest.mark.parametrize("folder", ["awkward", "small"])
def test_stratified_sample_keeps_complete_series_for_ten_percent_of_each_group(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    query = f"""
        SELECT lu_id, date, country_group, confirmed, tested, active
        FROM ({render_statement("daily_history")}) JOIN ({render_statement("dimension")}) USING (lu_id)
    """
    sizes = (
        run_sql(data_dir, query).to_pandas().groupby("country_group").lu_id.nunique()
    )
    sample = sketches.sample_whole_series(spark, data_dir).toArrow()
    sample_sizes = (
        sample.to_pandas()
        .groupby(["country_group", "weight"])
        .lu_id.nunique()
        .to_dict()
    )
    assert sample_sizes == {
        (group, size / math.ceil(size / 10)): math.ceil(size / 10)
        for group, size in sizes.items()
    }
    sampled_ids = sample["lu_id"].unique().to_pylist()
    assert_same_rows(
        sample.drop_columns("weight"),
        run_sql(data_dir, f"{query} WHERE lu_id IN {sampled_ids}"),
    )


def test_sample_is_determined_by_seed(spark, tiny):
    first, rerun, other = (
        set(sketches.sample_whole_series(spark, tiny, seed).toPandas().lu_id)
        for seed in (1, 1, 2)
    )
    assert first == rerun != other

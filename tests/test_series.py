import bisect

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from epipanel.operators import series
from epipanel.plans.feed import estimate_tests
from tests.datasets import day
from tests.support import tuples

_ = None

# Each case is (reported counts, expected announced counts, expected estimated counts).
ESTIMATE_CASES = {
    "inner gap and both ends": (
        [0, 10, 0, 0, 40, 0],
        [0, 10, 10, 10, 40, 40],
        [0, 10, 20, 30, 40, 50],
    ),
    "backward line is clipped": (
        [0, 0, 10, 40, 0],
        [0, 0, 10, 40, 40],
        [0, 0, 10, 40, 70],
    ),
    "backward line stays positive": ([0, 100, 110], [0, 100, 110], [90, 100, 110]),
    "tail uses the last slope": (
        [10, 20, 0, 60, 0],
        [10, 20, 20, 60, 60],
        [10, 20, 40, 60, 80],
    ),
    "one report": ([0, 7, 0], [0, 7, 7], [0, 7, 7]),
    "one negative report is not clipped": ([0, -7, 0], [0, -7, -7], [0, -7, -7]),
    "a negative report among others is": ([-7, 0, 9], [-7, -7, 9], [0, 1, 9]),
    "no reports": ([0, 0], [0, 0], [0, 0]),
    "one row": ([5], [5], [5]),
    "ties go to even": ([2, 0, 3, 0, 4], [2, 2, 3, 3, 4], [2, 2, 3, 4, 4]),
    "falling series": ([30, 0, 10, 0, 0], [30, 30, 10, 10, 10], [30, 20, 10, 0, 0]),
}


@pytest.fixture
def window(spark):
    return series.date_window("key")


def make_series(spark, values):
    rows = [
        (1, day(day_number), value) for day_number, value in enumerate(values, start=1)
    ]
    return spark.createDataFrame(rows, "key int, date date, value long")


def column(df, name):
    return [row[name] for row in df.orderBy("date").collect()]


@pytest.fixture(scope="module")
def estimates(spark):
    # The growing gaps between dates must not affect the result: interpolation is by row position.
    totals = [
        (code, day(index**2), float(report))
        for code, (reports, *_) in ESTIMATE_CASES.items()
        for index, report in enumerate(reports)
    ]
    return estimate_tests(
        spark.createDataFrame(totals, ["iso_code", "date", "tested_reported"])
    ).toPandas()


@pytest.mark.parametrize("case", ESTIMATE_CASES)
def test_estimates_match_expected_counts(estimates, case):
    reports, announced, tested = ESTIMATE_CASES[case]
    actual_pdf = estimates[estimates.iso_code == case].sort_values("date")
    assert actual_pdf.tested_announced.tolist() == announced
    assert actual_pdf.tested.tolist() == tested
    assert (
        actual_pdf.tested_announced + actual_pdf.tested_extrapolated
    ).tolist() == tested
    assert actual_pdf.tested_is_extrapolated.tolist() == [
        int(report == 0) for report in reports
    ]


def reference_estimates(reports):
    reported_indices = [index for index, report in enumerate(reports) if report]
    for index, report in enumerate(reports):
        if len(reported_indices) < 2:
            yield round(sum(reports[: index + 1]))
        else:
            segment = min(
                max(bisect.bisect(reported_indices, index) - 1, 0),
                len(reported_indices) - 2,
            )
            a, b = reported_indices[segment : segment + 2]
            yield round(
                max(
                    report
                    or (reports[b] - reports[a]) / (b - a) * (index - a) + reports[a],
                    0,
                )
            )


REPORT_STRATEGY = st.one_of(
    st.just(0.0), st.integers(-20, 200).map(lambda n: n / 2), st.floats(0, 1e15)
)
SERIES_STRATEGY = st.lists(REPORT_STRATEGY, max_size=12)


@settings(max_examples=10, deadline=None, database=None)
@given(
    all_reports=st.lists(SERIES_STRATEGY, min_size=20, max_size=20),
    chance=st.randoms(use_true_random=True),
)
def test_estimates_match_reference_regardless_of_row_order(spark, all_reports, chance):
    rows = [
        (f"{code:02}", day(n), value)
        for code, values in enumerate(all_reports)
        for n, value in enumerate(values)
    ]
    df = spark.createDataFrame(
        chance.sample(rows, len(rows)),
        "iso_code string, date date, tested_reported double",
    )
    estimated = [
        tested
        for _, _, tested in tuples(
            estimate_tests(df).select("iso_code", "date", "tested")
        )
    ]
    assert estimated == [
        value for reports in all_reports for value in reference_estimates(reports)
    ]


def test_lags_fill_missing_rows_and_nulls_with_zero(spark, window):
    lagged_df = series.add_lags(
        make_series(spark, [1, _, 3, 4]), window, ["value"], [1, 2]
    )
    assert (column(lagged_df, "lag_1_value"), column(lagged_df, "lag_2_value")) == (
        [0, 1, 0, 3],
        [0, 0, 1, 0],
    )


def test_forward_fill_does_not_cross_window_partitions(spark):
    texts = [_, "a", _, "", _, _, _, "4.71", _]
    keys = [1, 1, 1, 3, 3, 2, 2, 2, 2]
    df = spark.createDataFrame(
        zip(range(9), keys, texts, strict=True), "n int, key int, text string"
    )
    filled_df = series.forward_fill(
        df, Window.partitionBy("key").orderBy("n"), ["text"]
    )
    assert [row[2] for row in tuples(filled_df)] == [
        _,
        "a",
        "a",
        "",
        "",
        _,
        _,
        "4.71",
        "4.71",
    ]


def test_exponential_interpolation_treats_zero_as_missing(spark, window):
    df = make_series(spark, [_, 10, 0, 1000, _])
    filled_df = series.interpolate_exponential(
        df, window, series.position(window), F.col("value"), "filled"
    )
    assert column(filled_df, "filled") == pytest.approx([_, 10, 100, 1000, _])


def test_relative_change_forward_fills_nulls_and_avoids_division_by_zero(spark, window):
    change_df = series.add_relative_change(
        make_series(spark, [_, 10, 100, _, 0, 5]), window, "value", "change"
    )
    assert column(change_df, "change") == [_, _, 9, 0, -1, _]


def test_inserted_days_are_interpolated_by_date(spark, window):
    daily_df = series.insert_missing_days(
        make_series(spark, [10, _, _, 40]).dropna(), ["key"]
    )
    filled_df = series.interpolate_linear(
        daily_df, window, F.unix_date("date"), F.col("value"), "filled"
    )
    assert column(filled_df, "inserted") == [False, True, True, False]
    assert column(filled_df, "filled") == [10, 20, 30, 40]

import csv
import datetime as dt
import io

import pytest
from pyspark.sql import functions as F

from epipanel.functions import arrays, dates, measures, numbers
from tests.datasets import INFINITY, NAN
from tests.support import evaluate, tuples


def test_parse_short_day_accepts_zero_padding_and_pivots_at_year_69(spark):
    cases = {
        "1/22/20": dt.date(2020, 1, 22),
        "01/02/20": dt.date(2020, 1, 2),
        "1/2/68": dt.date(2068, 1, 2),
        "1/2/69": dt.date(1969, 1, 2),
        "2/29/00": dt.date(2000, 2, 29),
        **dict.fromkeys(
            [
                "2/29/23",
                "13/1/20",
                "0/1/20",
                "1/2/2020",
                " 1/2/20",
                "1/2/20\n",
                "Lat",
                "",
                None,
            ]
        ),
    }
    assert evaluate(spark, dates.parse_short_day, list(cases), "string") == list(
        cases.values()
    )


def test_parse_iso_day_requires_strict_format(spark):
    invalid = [
        "2024-2-9",
        "2023-02-29",
        "2024-02-09 ",
        "2024-02-09\n",
        "2024-02-09T00",
        "0000-01-01",
        "2024",
        None,
    ]
    assert (
        evaluate(spark, dates.parse_iso_day, ["2024-02-29", *invalid], "string")
        == [dt.date(2024, 2, 29)] + [None] * 8
    )


def test_utc_date_ignores_session_time_zone(spark):
    timestamps = [
        dt.datetime(year, 12, 31, 23, 59, 59, 999_999, dt.UTC) for year in (1969, 2023)
    ]
    assert evaluate(spark, dates.utc_date, timestamps, "timestamp") == [
        timestamp.date() for timestamp in timestamps
    ]


def test_weeks_start_on_monday(spark):
    sunday = dt.date(2023, 12, 31)
    monday = dt.date(2024, 1, 1)
    assert evaluate(spark, dates.week_start, [sunday, monday], "date") == [
        dt.date(2023, 12, 25),
        monday,
    ]


def test_run_timestamp_is_formatted_day_first_in_utc():
    assert (
        dates.format_run_timestamp(
            dt.datetime.fromisoformat("2024-03-01T01:02:03+02:00")
        )
        == "29/02/2024 23:02:03"
    )


@pytest.mark.parametrize(
    ("function", "values", "expected"),
    [
        (
            numbers.finite,
            [1.5, NAN, INFINITY, -INFINITY, None],
            [1.5, None, None, None, None],
        ),
        (numbers.zero_to_null, [0.0, -0.0, -1.0], [None, None, -1.0]),
        (numbers.clip_lower, [-1.0, 2.0, None], [0.0, 2.0, None]),
        (numbers.round_half_even, [0.5, 1.5, 2.5, -2.5, 2.6], [0, 2, 2, -2, 3]),
        (lambda value: numbers.nth_root(value, 2), [9.0, 0.0, -9.0], [3.0, 0.0, None]),
        (
            lambda value: numbers.strict_least(value, F.lit(3.0)),
            [1.0, 5.0, None],
            [1.0, 3.0, None],
        ),
        (
            lambda value: numbers.strict_greatest(value, F.lit(3.0)),
            [1.0, 5.0, None],
            [3.0, 5.0, None],
        ),
    ],
)
def test_numeric_functions_handle_edge_cases(spark, function, values, expected):
    assert evaluate(spark, function, values, "double") == expected


def test_sorted_median(spark):
    assert evaluate(
        spark, arrays.sorted_median, [[], [4], [1, 2], [1, 2, 9]], "array<long>"
    ) == [None, 4, 1.5, 2]


def test_probably_recovered_and_active_cases(spark):
    cases = [
        (10, 0, 9, 3, 0, -2),
        (50, 80, 10, 5, 35, 0),
        (100, 20, 30, 5, 0, 65),
        (100, 60, 30, 5, 25, 40),
    ]
    df = spark.createDataFrame(
        [case[:4] for case in cases],
        "confirmed long, old long, recovered long, deaths long",
    )
    confirmed, lagged_confirmed, recovered, deaths = map(F.col, df.columns)
    probable = measures.probably_recovered(
        confirmed, lagged_confirmed, recovered, deaths
    )
    assert (
        tuples(
            df.select(
                "*",
                probable,
                measures.active_cases(confirmed, deaths, recovered, probable),
            )
        )
        == cases
    )


@pytest.mark.parametrize(
    ("rows", "earlier_and_now", "expected"),
    [
        (1, [(100, 110)], 0.1),
        (1, [(10, 20), (90, 100)], 0.2),
        (1, [(0, 5)], 0),
        (1, [(1, -2)], -3),
        (7, [(1, 128)], 1),
        (7, [(5, 0)], -1),
        (7, [(-5, 0)], -1),
        (7, [(1, -2)], None),
    ],
)
def test_growth_rate_uses_ratio_of_sums(spark, rows, earlier_and_now, expected):
    df = spark.createDataFrame(earlier_and_now, f"lag_{rows}_active long, active long")
    assert df.agg(measures.aggregate_growth_rate("active", rows)).first()[
        0
    ] == pytest.approx(expected)


@pytest.mark.parametrize(
    ("tested", "expected"), [(1000, (0.05, 0.1)), (900, (50 / 900, None))]
)
def test_positivity_is_null_without_new_tests(spark, tested, expected):
    schema = "lag_1_confirmed long, confirmed long, lag_1_tested long, tested long"
    rates_df = spark.createDataFrame([(40, 50, 900, tested)], schema).agg(
        measures.aggregate_positivity_rate(), measures.aggregate_positivity_rate(1)
    )
    assert tuple(rates_df.first()) == pytest.approx(expected)

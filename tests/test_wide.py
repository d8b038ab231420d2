import datetime as dt

import pytest

from epipanel.operators.packed import apply_deltas, align_series, unpack
from epipanel.operators.wide import BLOCK_DAYS, WideRows, parse_day_columns
from tests.datasets import day, wide_table
from tests.support import tuples

KEY = ["country_region"]


def stack_wide_tables(spark, **tables):
    return WideRows.stack(
        {
            name: spark.createDataFrame(wide_table(*table))
            for name, table in tables.items()
        },
        KEY,
    )


@pytest.fixture
def ragged(spark):
    a_rows = [
        ("both", None, [5, 1, None]),
        ("both", "x", [50, 10, None]),
        ("a", None, [3, 1, 2]),
    ]
    b_rows = [("both", None, [7, 8, 9])]
    return stack_wide_tables(
        spark,
        a=([day(5), day(1), day(2)], a_rows),
        b=([day(2), day(3), day(5)], b_rows),
    )


def test_day_columns_are_parsed_from_schema_in_date_order(spark):
    wide_df = spark.createDataFrame([], "d_1_2_24 long, lat double, d_12_31_69 long")
    assert list(parse_day_columns(wide_df).items()) == [
        (dt.date(1969, 12, 31), "d_12_31_69"),
        (day(2), "d_1_2_24"),
    ]


@pytest.mark.parametrize("schema", ["d_2_30_24 long", "d_1_2_24 long, d_01_02_24 long"])
def test_invalid_and_duplicate_day_columns_are_rejected(spark, schema):
    with pytest.raises(ValueError, match=schema.split()[0]):
        parse_day_columns(spark.createDataFrame([], schema))


@pytest.mark.parametrize("length", [0, 1, BLOCK_DAYS, BLOCK_DAYS + 1, 1200])
def test_sum_by_handles_any_number_of_day_columns(spark, length):
    days = [day(index) for index in range(length)]
    counts = [2**55 + index for index in range(length)]
    summed_df = stack_wide_tables(spark, a=(days, [("land", None, counts)] * 3)).sum_by(
        KEY
    )
    assert tuples(summed_df.select("a.*")) == [(days, [3 * count for count in counts])]


@pytest.mark.parametrize(("keep_empty", "empty_day"), [(False, 0), (True, None)])
def test_all_null_day_sums_to_zero_unless_keep_empty(ragged, keep_empty, empty_day):
    assert ragged.sum_by(KEY, keep_empty).filter(
        "country_region = 'both'"
    ).first().a.counts == [11, empty_day, 55]


def test_inner_alignment_keeps_only_common_keys_and_dates(ragged):
    aligned_df = unpack(align_series(ragged.sum_by(KEY), KEY), KEY, a="a", b="b")
    assert tuples(aligned_df) == [("both", day(2), 0, 7), ("both", day(5), 55, 9)]


def test_full_alignment_fills_with_zero(ragged):
    assert tuples(align_series(ragged.sum_by(KEY), KEY, "full")) == [
        ("a", [day(1), day(2), day(5)], [1, 2, 3], [0, 0, 0]),
        ("both", [day(1), day(2), day(3), day(5)], [11, 0, 0, 55], [0, 7, 8, 9]),
    ]


def test_deltas_apply_to_existing_and_new_days_series_and_keys(spark, ragged):
    deltas_df = spark.createDataFrame(
        [("a", {day(5): -1, day(0): 4}, {day(3): 0}), ("new", None, {day(1): 6})],
        "country_region string, a map<date, long>, b map<date, long>",
    )
    actual = {
        row.country_region: (row.a, row.b)
        for row in apply_deltas(ragged.sum_by(KEY), deltas_df, KEY).collect()
    }
    assert actual == {
        "a": (([day(0), day(1), day(2), day(5)], [4, 1, 2, 2]), ([day(3)], [0])),
        "both": (
            ([day(1), day(2), day(5)], [11, 0, 55]),
            ([day(2), day(3), day(5)], [7, 8, 9]),
        ),
        "new": (None, ([day(1)], [6])),
    }

"""Check reports against hand-calculated results on small inputs. All names and figures are synthetic."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pytest import approx

from epipanel.catalog import discover_jobs
from epipanel.sources.store import Store
from tests.datasets import day, lines_table, moment, table, wide_table, write_inputs
from tests.support import tuples

JOBS = discover_jobs()

# Ten days starting Monday, 1 January. Isle and its province share an ISO code; Ship has none.
CONFIRMED = {
    ("Isle", ""): [1, 2, 4, 8, 16, 32, 64, 128, 256, 512],
    ("Isle", "North"): [10] * 10,
    ("Moor", ""): [10, 20, 20, 20, 110, 120, None, 130, 125, 140],
    ("Ship", ""): [0, 0, 0, 90, 90, 90, 90, 90, 90, 90],
}
CODES = ["ISL", "ISL", "MOO", None]

# Cumulative tests by ISO code and day. Isle has three reports; Moor has one, and no rows for days 2 and 10.
TESTS = {
    "ISL": {**dict.fromkeys(range(1, 11)), 1: 100.0, 2: 400.0, 5: 1_600.0},
    "MOO": {**dict.fromkeys([1, *range(3, 10)]), 4: 500.0},
}
FEED_CASES = {("MOO", 4): 20.0, ("MOO", 5): 20.0, ("MOO", 6): 121.0}


def day_timestamp(day_number: int):
    return moment((day_number - 92) * 1440)


def inputs() -> dict:
    days = [day(day_number) for day_number in range(1, 11)]
    lookup = [
        {
            "uid": uid,
            "iso3": code,
            "country_region": country,
            "province_state": province,
        }
        for uid, ((country, province), code) in enumerate(
            zip(CONFIRMED, CODES, strict=True)
        )
    ]
    feed = [
        {
            "iso_code": code,
            "location_name": code.title(),
            "report_date": str(day(day_number)),
            "total_tests": total,
        }
        | {"total_cases": FEED_CASES.get((code, day_number))}
        for code, totals in TESTS.items()
        for day_number, total in totals.items()
    ]
    feed += [
        {
            "iso_code": "XMO",
            "location_name": "Moo",
            "report_date": str(day(10)),
            "total_tests": 550.0,
        }
    ] * 2
    feed += [{"iso_code": "XXX", "location_name": name} for name in ("Moo", "Isl")]
    base_row = {
        "metric": "confirmed",
        "country_region": "Isle",
        "received_at": moment(0),
    }
    revisions = [
        {
            **base_row,
            "revision_id": 1,
            "issued_at": day_timestamp(11),
            "series_date": day(9),
            "cumulative": 200,
        },
        {
            **base_row,
            "revision_id": 2,
            "issued_at": day_timestamp(16),
            "series_date": day(9),
            "cumulative": 300,
        },
    ]
    id_columns = "Province/State,Country/Region,Lat,Long"
    headers = {
        1: f"{id_columns},1/1/24,1/2/24",
        2: f"{id_columns},01/02/24,1/2/24,1/3/24,1/4/24,Notes",
    }
    recovered = {("Isle", ""): [0] * 8 + [1, 2]}
    return {
        "wide_confirmed": wide_table(
            days, [(*key, counts) for key, counts in CONFIRMED.items()]
        ),
        "wide_recovered": wide_table(
            days, [(*key, recovered.get(key, [0] * 10)) for key in CONFIRMED]
        ),
        "wide_deaths": wide_table(
            days, [(*key, [0] * 10) for key in [*CONFIRMED, ("Ship", None)]]
        ),
        "location_lookup": table("location_lookup", lookup),
        "testing_feed": table(
            "testing_feed", [{**row, "fetched_at": moment(0)} for row in feed]
        ),
        "series_revisions": table("series_revisions", [*revisions, revisions[0]]),
        "raw_file_lines": lines_table(
            {file_id: ("deaths", [header]) for file_id, header in headers.items()}
        ),
    }


# Maps each job name to (filter condition, select expressions, expected rows).
EXAMPLES = {
    # Moor's spike of 90 follows two unchanged days and its spike of 130 follows a null. Ship's 90 are its first cases.
    "backlog_spike_detection": (
        "country_region != 'Isle'",
        "country_region, day(date), new_cases, baseline, stalled_days",
        [("Moor", 5, 90, 5, 2), ("Moor", 8, 130, 5, 0), ("Ship", 4, 90, 0, 2)],
    ),
    "spread_backlogs": (
        "spread_cases != new_cases",
        "country_region, day(date), new_cases, spread_cases",
        [("Moor", 3, 0, 30), ("Moor", 4, 0, 30), ("Moor", 5, 90, 30)],
    ),
    "falling_counts_report": (
        "true",
        "country_region, day(date), cumulative, previous_cumulative, fall, day(regained_on)",
        [("Moor", 7, 0, 120, 120, 8), ("Moor", 9, 125, 130, 5, 10)],
    ),
    # At some point between days 11 and 16, days 5-10 are under a week old, days 1-9 one week, and days 1-2 two weeks.
    "revision_maturity": (
        "metric = 'confirmed'",
        "age_weeks, published_cells, revisions, raised_cells, lowered_cells, revised_share, moved_share",
        [
            (0, 24, 1, 0, 1, 1 / 24, 56 / 2_233),
            (1, 36, 1, 1, 0, 1 / 36, 44 / 1_696),
            (2, 8, 0, 0, 0, 0, 0),
        ],
    ),
    "fact_coverage_audit": (
        "lu_id > 0",
        "lu_id, series_days, history_rows, lost_days, days_behind, stretched_week_lags, status",
        [
            (1, 10, 10, 0, 0, 0, "current"),
            (2, 10, 8, 2, 1, 1, "stale"),
            (3, 10, 0, 10, None, 0, "no_code"),
        ],
    ),
    "provider_case_reconciliation": (
        "true",
        "iso3, compared_days, equal_days, day_late_days, max_difference, day(worst_date)",
        [("MOO", 3, 1, 1, 90, 5)],
    ),
    "shared_code_double_count": (
        "day(date) = 5",
        "confirmed, tested_summed, tested_once, overcount, shared_codes, positivity_summed, positivity_once",
        [(136, 3_700, 2_100, 1_600, 1, 136 / 3_700, 136 / 2_100)],
    ),
    "fit_growth_trend": (
        "country_region != 'Moor'",
        "country_region, province_state, points, daily_factor, fitted_last",
        [
            ("Isle", "", 10, 2, 512),
            ("Isle", "North", 10, 1, 10),
            ("Ship", "", 7, 1, 90),
        ],
    ),
    "fit_resolution_horizon": (
        "true",
        "country_region, best_horizon, best_loss, loss_at_21",
        [("Isle", 8, 0, 3)],
    ),
    "smooth_new_cases": (
        "country_region = 'Moor' AND day(date) <= 5",
        "day(date), new_cases, smoothed",
        [
            (2, 10, 10),
            (3, 0, 7.5),
            (4, 0, 5.625),
            (5, 90, 0.75 * 5.625 + 0.25 * 26.875),
        ],
    ),
    "header_drift_report": (
        "true",
        "file_id, days, day(first_date), day(last_date), bad_headers, days_added, days_removed",
        [(1, 2, 1, 2, 0, 2, 0), (2, 3, 2, 4, 2, 2, 1)],
    ),
    # The confirmed and active counts change on day 9, so their one-day lags change on day 10.
    "restated_history_diff": (
        "true",
        "lu_id, day(date), change_kind, changed_columns, old_confirmed, new_confirmed, new_active",
        [(0, 9, "restated", 2, 256, 300, 299), (0, 10, "restated", 2, 512, 512, 510)],
    ),
    "weekly_country_summary": (
        "country_region != 'Ship'",
        "country_region, day(week_start), days, confirmed, new_confirmed, new_recovered",
        [
            ("Isle", 1, 7, 74, 74, 0),
            ("Isle", 8, 3, 522, 448, 2),
            ("Moor", 1, 7, 0, 0, 0),
            ("Moor", 8, 3, 140, 140, 0),
        ],
    ),
    "reporting_profile": (
        "lu_id > 0",
        "lu_id, feed_days, reports, day(first_report), day(last_report), longest_gap_rows, estimation_rule",
        [
            (1, 10, 3, 1, 5, 5, "linear"),
            (2, 8, 1, 4, 4, 5, "carry"),
            (3, 0, 0, None, None, 0, "none"),
        ],
    ),
    "unmatched_codes_report": (
        "true",
        "iso_code, location_name, iso3, country_region",
        [
            (code, name, "missing", "missing")
            for code, name in (("XMO", "Moo"), ("XXX", "Isl"), ("XXX", "Moo"))
        ],
    ),
    "check_join_cardinality": (
        "true",
        "relation, key_1, key_2, row_count",
        [
            ("dimension", "ISL", "", 2),
            ("testing_feed", "XMO", "2024-01-10", 2),
            ("wide_deaths", "Ship", "", 2),
        ],
    ),
    "profile_keys": ("true", "*", [(4, 10, 4, 2, 2, 2, 22, 4, 28, day(10))]),
    # The held-out 400 is one of four steps from 100 to 1,600. Estimates: forward fill 100, linear 475, geometric 200.
    "interpolation_backtest": (
        "true",
        "method, span_class, trials, mean_error",
        [
            ("carry", "medium", 1, 300 / 400),
            ("geometric", "medium", 1, 200 / 400),
            ("linear", "medium", 1, 75 / 400),
        ],
    ),
    # The held-out 1,600 comes three rows after reports of 100 and 400. Estimates: forward fill 400, linear 1,300.
    "extrapolation_backtest": (
        "true",
        "method, horizon, trials, mean_error, mean_bias",
        [
            ("carry", "week", 1, 0.75, -0.75),
            ("linear", "week", 1, 300 / 1_600, -300 / 1_600),
        ],
    ),
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("worked"), inputs())


@pytest.fixture(scope="module")
def results(spark, folder):
    def run_example(name):
        condition, columns, _ = EXAMPLES[name]
        return tuples(
            JOBS[name](spark, folder).filter(condition).selectExpr(*columns.split(", "))
        )

    with ThreadPoolExecutor(max_workers=5) as pool:
        yield {name: pool.submit(run_example, name) for name in EXAMPLES}


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_output_matches_hand_calculated_rows(results, name):
    assert results[name].result() == [approx(row) for row in EXAMPLES[name][2]]


def test_code_is_repaired_only_if_names_match_exactly_one_known_code(
    spark, folder, tmp_path
):
    history_df = JOBS["repair_feed_codes"](spark, folder, str(tmp_path))
    store = Store(spark, str(tmp_path))
    assert tuples(store.read("code_mapping")) == [("XMO", "MOO", "shared_name")]
    assert tuples(store.read("unrepaired_codes")) == [
        ("XXX", "shared_name", "ambiguous")
    ]
    last_days_df = history_df.filter("lu_id = 2 AND day(date) >= 9").select(
        "date", "tested", "recoded_rows"
    )
    assert tuples(last_days_df) == [(day(9), 1_000, 0), (day(10), 1_100, 2)]

"""Compare fits with brute-force results and evaluate trained models on held-out data."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from epipanel.models import curves, fits, forecasts, imputation, waves
from epipanel.plans.cases import LOCATION
from epipanel.sources.store import Store
from epipanel.statements import render_statement
from tests.datasets import day, wide_table, write_inputs
from tests.support import run_sql, tuples

KEY = list(LOCATION)


def confirmed(data_dir) -> pd.DataFrame:
    """Return cumulative confirmed cases pivoted to one row per location and one column per date."""
    cells = run_sql(data_dir, render_statement("confirmed_cells")).to_pandas()
    return cells.pivot(index=KEY, columns="date", values="cumulative")


def weekly_increases(data_dir) -> pd.DataFrame:
    week_end_totals = confirmed(data_dir).iloc[:, ::-7].iloc[:, ::-1]
    return week_end_totals.diff(axis=1).iloc[:, 1:].clip(lower=0)


def expected_curves(data_dir) -> pd.DataFrame:
    weekly = weekly_increases(data_dir)
    return weekly.div(weekly.sum(axis=1), axis=0)[weekly.sum(axis=1) >= 100]


def collect_by_location(df) -> pd.DataFrame:
    return df.toPandas().set_index(KEY).sort_index()


def mean_absolute_log_error(predicted, actual) -> float:
    return np.abs(np.log1p(predicted) - np.log1p(actual)).mean()


def test_monotone_repair_matches_isotonic_max_min_formula(spark, awkward):
    repaired = (
        fits.monotone_series_repair(spark, awkward).toPandas().sort_values("date")
    )
    assert repaired.pivot(index=KEY, columns="date", values="cumulative").equals(
        confirmed(awkward)
    )
    for _, group in repaired.groupby(KEY):
        prefix_sums, n = np.r_[0, group.cumulative.cumsum()], len(group)
        expected = [
            max(
                min(
                    (prefix_sums[b] - prefix_sums[a]) / (b - a)
                    for b in range(i + 1, n + 1)
                )
                for a in range(i + 1)
            )
            for i in range(n)
        ]
        assert group.repaired.tolist() == pytest.approx(expected)


def test_detects_synthetic_waves_despite_weekend_dips_nulls_and_backlog(
    spark, tmp_path
):
    days = np.arange(150)

    def make_series(*peaks):
        daily = sum(
            height * np.exp(-(((days - peak) / 10) ** 2)) for peak, height in peaks
        )
        return np.cumsum(daily * np.where(days % 7 < 2, 0.3, 1)).astype(int).tolist()

    dirty = make_series((30, 500), (100, 300))
    dirty[96:100], dirty[60], dirty[70] = [dirty[95]] * 4, None, -1
    rows = [
        ("Two", None, dirty),
        ("Rising", None, make_series((40, 200), (155, 900))),
        ("Flat", None, [7] * 150),
    ]
    rows.append(("Trickle", None, (days // 20).tolist()))
    data_dir = write_inputs(
        tmp_path, {"wide_confirmed": wide_table([day(int(n)) for n in days], rows)}
    )

    waves_df = waves.segment_epidemic_waves(spark, data_dir)
    assert tuples(waves_df.groupBy("country_region").count()) == [
        ("Rising", 2),
        ("Trickle", 1),
        ("Two", 2),
    ]
    assert tuples(
        waves_df.where("country_region = 'Rising'").select("wave_no", "ongoing")
    ) == [(1, False), (2, True)]
    peaks = [
        (peak - day(0)).days
        for (peak,) in tuples(
            waves_df.where("country_region = 'Two'").select("peak_date")
        )
    ]
    assert peaks == pytest.approx([30, 100], abs=3)


def test_waves_cover_each_curve_without_overlap(spark, awkward):
    counts = confirmed(awkward)
    increases = (counts.max(axis=1) - counts.iloc[:, 0].clip(lower=0))[
        lambda increase: increase > 0
    ]
    result = (
        waves.segment_epidemic_waves(spark, awkward).toPandas().sort_values("wave_no")
    )
    assert result.groupby(KEY).cases.sum().to_dict() == increases.to_dict()
    assert (
        (result.start_date <= result.peak_date) & (result.peak_date <= result.end_date)
    ).all()
    for _, group in result.groupby(KEY):
        date_ranges = zip(group.start_date, group.end_date, strict=True)
        covered_dates = [
            date
            for start, end in date_ranges
            for date in counts.columns
            if start <= date <= end
        ]
        assert covered_dates == list(counts.columns[1:])


def test_similar_curves_are_nearest_neighbours(spark, small):
    vectors = expected_curves(small)
    distances = np.linalg.norm(vectors.values[:, None] - vectors.values[None], axis=2)
    result = curves.similar_outbreak_curves(spark, small).toPandas()
    query_idx, neighbour_idx = (
        vectors.index.get_indexer(pd.MultiIndex.from_frame(result.iloc[:, i : i + 2]))
        for i in (0, 2)
    )
    assert (np.bincount(query_idx, minlength=len(vectors)) == 5).all() and (
        query_idx != neighbour_idx
    ).all()
    assert np.allclose(result.distance, distances[query_idx, neighbour_idx])
    assert (result.distance <= np.sort(distances)[query_idx, 5] + 1e-12).mean() >= 0.9


def test_clustering_converges_to_compact_clusters(spark, small, tmp_path):
    vectors = expected_curves(small)
    result = collect_by_location(
        curves.cluster_outbreak_curves(spark, small, str(tmp_path))
    )
    assert result.index.equals(vectors.index)
    centroids = vectors.groupby(result.cluster).mean()
    centroid_distances = np.linalg.norm(
        vectors.values[:, None] - centroids.values[None], axis=2
    )
    assert np.allclose(
        result.distance, centroid_distances[np.arange(len(result)), result.cluster]
    )
    assert (result.distance <= centroid_distances.min(axis=1) + 1e-12).mean() >= 0.95
    assert (
        np.square(result.distance).sum()
        <= np.square(vectors - vectors.mean()).values.sum() / 2
    )
    stored_centroids = tuples(
        Store(spark, str(tmp_path)).read("cluster_centres").select("cluster", "centre")
    )
    assert np.allclose([centroid for _, centroid in stored_centroids], centroids)


def test_identical_curves_share_a_cluster(spark, sound):
    result = curves.cluster_outbreak_curves(spark, sound).toPandas()
    assert (
        len(result) == 8
        and result.cluster.nunique() == 1
        and np.allclose(result.distance, 0)
    )


def test_forecast_beats_naive_last_week_baseline(spark, small, tmp_path):
    result = collect_by_location(
        forecasts.forecast_weekly_cases(spark, small, str(tmp_path))
    )
    weekly = weekly_increases(small)
    assert (result[["last_week", "actual"]].values == weekly.iloc[:, -2:].values).all()
    errors = {
        "model_error": mean_absolute_log_error(result.predicted, result.actual),
        "baseline_error": mean_absolute_log_error(result.last_week, result.actual),
    }
    assert errors["model_error"] < errors["baseline_error"]
    assert Store(spark, str(tmp_path)).current().notes["held_out"] == pytest.approx(
        errors
    )


def test_surge_prediction_meets_minimum_roc_auc(spark, small, tmp_path):
    result = collect_by_location(forecasts.predict_surge(spark, small, str(tmp_path)))
    weekly = weekly_increases(small)
    assert (
        result.surged
        == (weekly.iloc[:, -1] >= 20)
        & (4 * weekly.iloc[:, -1] > 5 * weekly.iloc[:, -2])
    ).all()
    score_diffs = (
        result.probability[result.surged].values[:, None]
        - result.probability[~result.surged].values
    )
    auc = (score_diffs > 0).mean() + (score_diffs == 0).mean() / 2
    assert auc >= 0.65
    assert Store(spark, str(tmp_path)).current().notes["held_out"] == pytest.approx(
        {"area_under_roc": auc}
    )


@pytest.mark.parametrize(
    ("job", "output"),
    [
        (forecasts.forecast_weekly_cases, "predicted"),
        (forecasts.predict_surge, "probability"),
    ],
)
def test_held_out_week_does_not_leak_into_predictions(
    spark, tiny, tmp_path, job, output
):
    tables = {
        name: pq.read_table(f"{tiny}/{name}.parquet")
        for name in ("wide_confirmed", "collapse_list")
    }
    wide = tables["wide_confirmed"]
    for col_idx in range(wide.num_columns - 7, wide.num_columns):
        wide = wide.set_column(
            col_idx, wide.column_names[col_idx], pa.array([10**9] * len(wide))
        )
    perturbed_dir = write_inputs(tmp_path, tables | {"wide_confirmed": wide})
    assert collect_by_location(job(spark, perturbed_dir))[output].equals(
        collect_by_location(job(spark, tiny))[output]
    )


@pytest.mark.parametrize("length", [3, 20, 60])
def test_forecasts_handle_short_and_constant_series(spark, tmp_path, length):
    rows = [
        ("Steady", None, [3 * n for n in range(length)]),
        ("Alike", None, [3 * n for n in range(length)]),
    ]
    data_dir = write_inputs(
        tmp_path, {"wide_confirmed": wide_table([day(n) for n in range(length)], rows)}
    )
    assert forecasts.forecast_weekly_cases(
        spark, data_dir
    ).toPandas().predicted.tolist() == pytest.approx(
        [21 if length > 14 else 0] * 2, abs=0.01
    )
    assert (
        forecasts.predict_surge(spark, data_dir)
        .toPandas()
        .probability.between(0, 1)
        .all()
    )


def test_imputation_beats_median_baseline(spark, small):
    labelled = (
        imputation.impute_unreported_tests(spark, small).toPandas().query("labelled")
    )
    assert len(labelled) >= 50
    baseline_error = mean_absolute_log_error(
        labelled.tested_reported.median(), labelled.tested_reported
    )
    assert (
        mean_absolute_log_error(labelled.predicted_tests, labelled.tested_reported)
        <= 0.8 * baseline_error
    )


def collect_imputed_tests(spark, label_fn):
    rows = [
        (n, f"C{n // 2}", 1_000 * (n + 1), 10 * n, -1, 0, label_fn(n))
        for n in range(-1, 40)
    ]
    schema = [
        "lu_id",
        "iso3",
        "population",
        "confirmed",
        "recovered",
        "deaths",
        "tested_reported",
    ]
    predictions_df, _ = imputation.impute_tests(spark.createDataFrame(rows, schema))
    return [
        predicted
        for _, predicted in tuples(predictions_df.select("lu_id", "predicted_tests"))
    ]


def test_labels_do_not_leak_into_predictions_for_same_iso_code(spark):
    baseline = collect_imputed_tests(spark, lambda n: 100 * (n + 1))
    perturbed = collect_imputed_tests(
        spark, lambda n: 10**9 if n == 0 else 100 * (n + 1)
    )
    assert perturbed[:2] == baseline[:2] and perturbed != baseline


def test_imputation_predicts_zero_without_labels(spark):
    assert collect_imputed_tests(spark, lambda n: 0) == [0] * 40

"""Validate models on holdout data, on edge-case inputs, and against independent fits."""

from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import expr

from surveil.catalog import JOBS
from surveil.plans.ingest.discharges import read_stays
from surveil.plans.ingest.registry import read_cases
from surveil.plans.models.forecast import forecast_curves
from surveil.plans.models.hospitalization import score_cases
from surveil.plans.models.length_of_stay import (
    load_model,
    with_expected_days,
    with_factors,
)
from surveil.sources.store import Store
from tests.support import (
    assert_same_table,
    make_bills,
    write_data_folder,
    make_reports,
    collect_sorted_rows,
    run_sql,
    run_specification,
)


def run_job_to_pandas(spark, job_name: str, *args) -> pd.DataFrame:
    return JOBS[job_name](spark, *args).toArrow().to_pandas()


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    positives = (labels == 1).sum()
    negatives = (labels == 0).sum()
    return (scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_hospitalization_model_auc_and_calibration_on_holdout_year(
    spark, small, awkward, tmp_path
):
    scored = run_job_to_pandas(spark, "predict_hospitalization", small, str(tmp_path))
    cases = (
        run_specification(small, "ingest_registry")
        .to_pandas()
        .set_index("row_no")
        .loc[scored.row_no]
    )
    splits = np.select(
        [cases.hospitalized_bin.isna(), cases.report_year < 2023],
        ["unlabeled", "train"],
        "test",
    )
    assert scored.row_no.is_unique and list(scored.split) == list(splits)
    test = scored[scored.split == "test"]
    assert area_under_curve(test.hospitalized_bin, test.probability) >= 0.65
    assert test.probability.mean() == pytest.approx(
        test.hospitalized_bin.mean(), abs=0.05
    )

    edge_cases = read_cases(spark, awkward)
    rescored = score_cases(
        edge_cases, PipelineModel.load(f"{tmp_path}/hospitalization_model")
    )
    assert rescored.filter("probability BETWEEN 0 AND 1").count() == edge_cases.count()


def test_hospitalization_model_does_not_train_on_test_rows(spark, tmp_path):
    data_dir = write_data_folder(
        tmp_path,
        disease_registry=make_reports(
            *[{"report_date": "2023-01-01"}, {"report_date": None}] * 20
        ),
    )
    assert list(
        run_job_to_pandas(spark, "predict_hospitalization", data_dir).probability
    ) == pytest.approx([0.5] * 40)


def test_length_of_stay_model_beats_mean_baseline_and_matches_after_reload(
    spark, small, tmp_path
):
    scored = run_job_to_pandas(spark, "expected_length_of_stay", small, str(tmp_path))
    train, test = (scored[scored.split == split] for split in ("train", "test"))
    mse = ((test.los_days_calculated - test.expected_days) ** 2).mean()
    baseline_mse = (
        (test.los_days_calculated - train.los_days_calculated.mean()) ** 2
    ).mean()
    assert mse <= 0.7 * baseline_mse
    assert (
        len(scored) == run_specification(small, "ingest_discharges").num_rows
        and scored.expected_days.between(0, 365).all()
    )

    rescored = with_expected_days(
        with_factors(read_stays(spark, small)), load_model(Store(spark, str(tmp_path)))
    )
    assert (
        dict(collect_sorted_rows(rescored, "row_no", "expected_days"))
        == scored.set_index("row_no").expected_days.to_dict()
    )


def test_length_of_stay_model_ignores_invalid_labels_and_handles_unseen_inputs(
    spark, tmp_path
):
    unseen_inputs = {"primary_dx_icd10": None, "patient_age": "x", "patient_sex": None}
    stays = make_bills(
        {},
        {"mrn": "MRN2", "discharge_date": "2022-12-31"},
        {"mrn": "MRN3", "discharge_date": "2021-01-01", **unseen_inputs},
        {
            "mrn": "MRN4",
            "admit_date": "2023-01-01",
            "discharge_date": "2023-04-01",
            "primary_dx_icd10": "Z99",
        },
    )
    scored = JOBS["expected_length_of_stay"](
        spark, write_data_folder(tmp_path, hospital_discharges=stays)
    )
    assert collect_sorted_rows(scored, "row_no", "split", "expected_days") == [
        (1, "train", 3),
        (2, "unlabeled", 3),
        (3, "unlabeled", 3),
        (4, "test", 3),
    ]


def test_link_scores_match_holdout_labels(spark, small):
    test = run_job_to_pandas(spark, "score_reviewed_links", small).query(
        "split == 'test'"
    )
    assert area_under_curve(test.is_match, test.probability) >= 0.9
    assert ((test.probability >= 0.5) == test.is_match).mean() >= 0.85


def test_all_reviewed_pairs_with_existing_source_rows_are_scored(spark, awkward):
    scored = JOBS["score_reviewed_links"](spark, awkward).filter(
        "probability BETWEEN 0 AND 1"
    )
    expected_sql = """
        SELECT review_id, is_match, coalesce(is_match NOT IN (0, 1), true) AS unlabeled FROM link_reviews
        WHERE registry_row_no IN (SELECT row_no FROM disease_registry)
              AND discharge_row_no IN (SELECT row_no FROM hospital_discharges)
    """
    assert_same_table(
        scored.selectExpr("review_id", "is_match", "split = 'unlabeled' AS unlabeled"),
        run_sql(awkward, expected_sql),
    )


@pytest.mark.parametrize("folder", ["small", "awkward"])
def test_trend_fits_satisfy_likelihood_equations(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    series = defaultdict(list)
    for cell in run_specification(data_dir, "listed_grid").to_pylist():
        series[cell["county_fips"], cell["condition_name"]].append(
            (cell["year"] - 2020, cell["population_total"], cell["case_count"])
        )
    fits = collect_sorted_rows(JOBS["incidence_trend_model"](spark, data_dir))
    assert [fit[:2] for fit in fits] == sorted(series)
    for county, condition, n_years, total, rate, rate_ratio in fits:
        t, population, counts = np.array(
            sorted(series[county, condition]), dtype=float
        ).T
        assert (n_years, total) == (len(t), counts.sum())
        if total in (counts[0], counts[-1]):
            assert rate is None and rate_ratio is None
        else:
            fitted = population * rate / 100_000 * rate_ratio**t
            assert (fitted.sum(), fitted @ t) == pytest.approx(
                (total, counts @ t), rel=1e-10
            )


def test_forecast_beats_mean_baseline_with_adequate_interval_coverage(spark, medium):
    forecasts = run_job_to_pandas(spark, "forecast_weekly_cases", medium)
    history = run_specification(medium, "weekly_epidemic_curve").to_pandas()
    means = (
        history[[week.year < 2023 for week in history.week_start]]
        .groupby("condition_name")
        .sporadic_count.mean()
    )
    actual = forecasts.sporadic_count
    mae = (actual - forecasts.forecast).abs().mean()
    assert set(forecasts.groupby("condition_name").size()) == {52}
    assert mae <= 0.7 * (actual - forecasts.condition_name.map(means)).abs().mean()
    assert actual.between(forecasts.lower_90, forecasts.upper_90).mean() >= 0.75
    assert (forecasts.upper_90 - forecasts.lower_90).mean() <= 8 * mae


def test_forecast_has_valid_bounds_and_no_holdout_leakage(spark, awkward):
    curves = JOBS["weekly_epidemic_curve"](spark, awkward)
    perturbed_curves = curves.withColumn(
        "sporadic_count", expr("IF(year(week_start) = 2023, 999, sporadic_count)")
    )
    forecasts = collect_sorted_rows(forecast_curves(curves).drop("sporadic_count"))
    assert (
        collect_sorted_rows(forecast_curves(perturbed_curves).drop("sporadic_count"))
        == forecasts
    )
    assert all(
        0 <= lower <= forecast <= upper < np.inf
        for *_, forecast, lower, upper in forecasts
    )


def test_nowcast_has_lower_error_than_preliminary_counts(spark, medium):
    weeks = run_job_to_pandas(spark, "nowcast_weekly_cases", medium)
    assert (weeks.nowcast - weeks.final_count).abs().sum() < 0.5 * (
        weeks.count_so_far - weeks.final_count
    ).abs().sum()

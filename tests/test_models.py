"""Test model accuracy on held-out thefts and check for data leakage."""

import os

from datetime import datetime

import numpy as np
import pytest
from pyspark.sql.functions import expr

from spokewatch.functions.sql_checks import VALID_POINT
from spokewatch.models import bikes, divisions, forecast, recovery
from spokewatch.models.profiles import theft_profiles
from spokewatch.models.training import EmptyTrainingSetError
from spokewatch.sources.dataset import read_thefts
from tests.compare import QUERIES, assert_same_rows, connect, rows
from tests.samples import make_theft, thefts


@pytest.fixture(scope="module")
def flooded_dir(data_dir, tmp_path_factory):
    """Write a skewed dataset in which duplicates of one typical row are a third of the thefts."""
    folder = tmp_path_factory.mktemp("flooded")
    connect(data_dir).execute(f"""COPY (
            WITH chosen AS (
                FROM thefts
                WHERE year(occ_date) = 2022 AND status = 'STOLEN' AND division = 'DV01'
                    AND bike_make = 'OT' AND bike_type <> '' AND bike_cost > 0
                ORDER BY _id LIMIT 1
            )
            FROM thefts
            UNION ALL SELECT chosen.* FROM chosen, (FROM thefts LIMIT 50%)
        ) TO '{folder / "thefts.parquet"}'""")
    return str(folder)


@pytest.fixture(params=["sf0.01", "sf0.1", "flooded"])
def scaled_dir(request, data_root, flooded_dir):
    return (
        flooded_dir
        if request.param == "flooded"
        else os.path.join(data_root, request.param)
    )


def run(query_name, spark, folder):
    return QUERIES[query_name].run(spark, folder).toArrow().to_pandas()


def scalar(folder, agg_expr, condition):
    result = connect(folder).execute(f"SELECT {agg_expr} FROM thefts WHERE {condition}")
    return result.fetchall()[0][0]


def test_recovery_model_meets_auc_and_calibration_thresholds(spark, scaled_dir):
    predictions = run("predict_recovery", spark, scaled_dir)
    holdout_filter = "status IN ('STOLEN', 'RECOVERED') AND year(occ_date) >= 2023"
    assert len(predictions) == scalar(scaled_dir, "count(*)", holdout_filter)
    assert predictions.recovery_chance.between(0, 1).all()
    recovered = predictions.status == "RECOVERED"
    auc = (
        predictions.recovery_chance.rank()[recovered].mean() - (recovered.sum() + 1) / 2
    ) / (~recovered).sum()
    assert auc >= (0.72 if recovered.sum() >= 500 else 0.65)
    assert 0.6 <= predictions.recovery_chance.mean() / recovered.mean() <= 1.5


def test_saved_model_scores_edge_cases_regardless_of_status(
    spark, awkward_dir, tmp_path
):
    model_path = str(tmp_path / "model")
    recovery.train_recovery_model(read_thefts(spark, awkward_dir), model_path)
    edge_cases = [
        make_theft(division="NEW", bike_cost=-1, status=status)
        for status in (None, "RECOVERED")
    ]
    first, second = recovery.score_recovery(
        thefts(spark, edge_cases), model_path
    ).collect()
    assert 0 < first.recovery_chance == second.recovery_chance < 1


def test_cost_estimates_beat_median_baseline(spark, scaled_dir):
    estimates = run("estimate_missing_costs", spark, scaled_dir)
    train_filter = "bike_cost > 0 AND year(occ_date) < 2024"
    median = scalar(scaled_dir, "median(bike_cost::DOUBLE)", train_filter)
    holdout = estimates[estimates.row_role == "check"]
    assert len(holdout) == scalar(
        scaled_dir, "count(*)", "bike_cost > 0 AND year(occ_date) >= 2024"
    )
    missing_count = scalar(scaled_dir, "count(*)", "(bike_cost > 0) IS NOT TRUE")
    assert len(estimates) - len(holdout) == missing_count
    assert (
        np.isfinite(estimates.estimated_cost) & (estimates.estimated_cost > 0)
    ).all()
    log_mae = np.log(holdout.estimated_cost / holdout.bike_cost).abs().mean()
    assert log_mae <= 0.75 * np.log(median / holdout.bike_cost).abs().mean()


def test_bike_type_imputation_meets_accuracy_threshold(spark, scaled_dir):
    predictions = run("infer_missing_bike_types", spark, scaled_dir)
    holdout = predictions[predictions.row_role == "check"]
    missing_count = scalar(scaled_dir, "count(*)", "coalesce(bike_type, '') = ''")
    assert len(predictions) - len(holdout) == missing_count
    train_filter = "bike_type <> '' AND year(occ_date) < 2024"
    train_labels = scalar(scaled_dir, "list(DISTINCT bike_type)", train_filter)
    assert predictions.predicted_type.isin(train_labels).all()
    assert (holdout.predicted_type == holdout.bike_type).mean() >= 0.5


def test_division_imputation_meets_accuracy_threshold(spark, scaled_dir):
    predictions = run("infer_missing_divisions", spark, scaled_dir)
    scoring_filter = (
        f"{VALID_POINT} AND (coalesce(division, '') = '' OR year(occ_date) >= 2024)"
    )
    assert len(predictions) == scalar(scaled_dir, "count(*)", scoring_filter)
    assert (
        predictions.groupby(["latitude", "longitude"]).predicted_division.nunique() == 1
    ).all()
    holdout = predictions[predictions.row_role == "check"]
    assert (holdout.predicted_division == holdout.division).mean() >= 0.93


def test_division_imputation_handles_label_noise_and_distant_positions(spark):
    records = [make_theft(latitude=41.3 + n / 1000) for n in range(1, 9)] + [
        make_theft(division="WRONG")
    ]
    records += [
        make_theft(division=None),
        make_theft(division="", latitude=-90.0, longitude=180.0),
    ]
    predictions_df = divisions.infer_missing_divisions(thefts(spark, records))
    assert (
        rows(predictions_df.select("row_role", "predicted_division"))
        == [("fill", "DV01")] * 2
    )


@pytest.mark.parametrize(
    ("model", "column", "known", "altered"),
    [
        (bikes.estimate_missing_costs, "bike_cost", "bike_cost > 0", "7"),
        (bikes.infer_missing_bike_types, "bike_type", "bike_type <> ''", "'OTHER'"),
        (divisions.infer_missing_divisions, "division", "division <> ''", "'OTHER'"),
    ],
)
def test_holdout_labels_do_not_leak_into_predictions(
    spark, awkward_dir, model, column, known, altered
):
    df = read_thefts(spark, awkward_dir)
    altered_label = expr(f"IF({known} AND year(occ_date) >= 2024, {altered}, {column})")
    before_df, after_df = (
        model(t).drop(column) for t in (df, df.withColumn(column, altered_label))
    )
    assert all(row[-1] is not None for row in before_df.collect())
    assert_same_rows(before_df, after_df, tolerance=1e-6)


@pytest.mark.parametrize(
    "model",
    [
        bikes.estimate_missing_costs,
        bikes.infer_missing_bike_types,
        divisions.infer_missing_divisions,
    ],
)
def test_model_raises_on_empty_training_set(spark, model):
    with pytest.raises(EmptyTrainingSetError):
        model(thefts(spark, [make_theft(division=None)]))


def test_forecast_beats_seasonal_naive_baseline(spark, scaled_dir):
    monthly = run("forecast_monthly_thefts", spark, scaled_dir)
    train_filter = "division <> '' AND year(occ_date) < 2024"
    division_count = scalar(scaled_dir, "count(DISTINCT division)", train_filter)
    assert len(monthly) == 12 * division_count and (monthly.forecast >= 0).all()
    for column, year in (("actual", 2024), ("last_year", 2023)):
        july_filter = (
            f"division <> '' AND year(occ_date) = {year} AND month(occ_date) = 7"
        )
        assert monthly[monthly.month_no == 7][column].sum() == scalar(
            scaled_dir, "count(*)", july_filter
        )
    errors = monthly[["forecast", "last_year"]].sub(monthly.actual, axis=0).abs().sum()
    assert errors.forecast < errors.last_year


def test_forecast_ignores_target_year_data(spark, awkward_dir):
    df = read_thefts(spark, awkward_dir)
    train_df = df.where("year(occ_date) < 2024")
    assert_same_rows(
        *(forecast.forecast_monthly_thefts(t).drop("actual") for t in (df, train_df))
    )


def test_city_forecast_follows_trend_and_seasonality_and_clips_at_zero():
    seasonality = np.arange(1, 13)
    rising_forecast = forecast.forecast_city(np.outer([0, 10, 20, 30], seasonality))
    assert rising_forecast == pytest.approx(
        (30 + 10 * forecast.TREND_DAMPING) * seasonality
    )
    assert not forecast.forecast_city(np.outer([90, 40, 1], seasonality)).any()


def test_forecast_is_robust_to_outlier_month():
    baseline = np.outer([30] * 5, np.arange(1, 13))
    with_outlier = baseline.copy()
    with_outlier[-1, 3] += 5000
    assert forecast.forecast_city(with_outlier) == pytest.approx(
        forecast.forecast_city(baseline), rel=0.01
    )


def test_forecast_trains_on_full_history(spark):
    records = [
        make_theft(occ_date=datetime(year, 7, 1)) for year in range(2005, 2024)
    ] * 3
    records += [make_theft(occ_date=datetime(2005, 7, 1), division="OLD")]
    monthly_df = forecast.forecast_monthly_thefts(thefts(spark, records))
    july = dict(rows(monthly_df.where("month_no = 7").select("division", "forecast")))
    assert july["DV01"] == pytest.approx(3, rel=0.01) and july["OLD"] > 0


def test_profiles_cover_all_thefts(spark, data_dir):
    profiles = run("theft_profiles", spark, data_dir)
    assert list(profiles.profile_no) == list(range(1, 9))
    assert profiles.theft_count.sum() == scalar(data_dir, "count(*)", "true")
    assert (
        profiles.theft_count.is_monotonic_decreasing and profiles.description.is_unique
    )


def test_profiles_recover_synthetic_clusters(spark):
    commuters = {
        "premises": "STATION",
        "occ_hour": 8,
        "bike_type": "CITY",
        "bike_cost": 300,
    }
    burglaries = {
        "premises": "HOUSE",
        "occ_hour": 2,
        "bike_type": "ROAD",
        "bike_cost": 3000,
    }
    records = [
        make_theft(occ_month=month, **commuters) for month in ("MAY", "JULY", None)
    ] * 20
    records += [
        make_theft(occ_month=month, **burglaries) for month in ("MAY", "JULY")
    ] * 20
    larger, smaller = theft_profiles(thefts(spark, records), profiles=2).collect()
    assert (larger.theft_count, larger.avg_bike_value) == (60, 300)
    assert larger.typical_premises == "STATION"
    assert "premises HOUSE (100%, city 40%)" in smaller.description


def test_profiles_handle_rare_categories(spark):
    records = [make_theft(premises="HOUSE", bike_type="ROAD")] * 500
    records += [
        make_theft(premises=f"RARE {n}", bike_type="ROAD", occ_hour=8)
        for n in range(150)
    ]
    records += [make_theft(premises="FERRY", bike_type="TANDEM")] * 5
    profiles_df = theft_profiles(thefts(spark, records), profiles=3)
    assert rows(profiles_df.select("profile_no", "theft_count")) == [
        (1, 500),
        (2, 150),
        (3, 5),
    ]

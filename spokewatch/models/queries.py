"""Run the models with default settings on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokewatch.models import bikes, divisions, forecast, profiles, recovery
from spokewatch.models.training import before_year
from spokewatch.sources.dataset import read_thefts
from spokewatch.sources.scratch import scratch_path


def predict_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a recovery model on pre-2023 thefts; score later ones with a known outcome."""
    thefts = read_thefts(spark, data_dir)
    model_path = scratch_path(spark, "recovery-model")
    recovery.train_recovery_model(thefts.filter(before_year(2023)), model_path)
    holdout_df = thefts.filter(
        f"{recovery.HAS_KNOWN_OUTCOME} AND NOT {before_year(2023)}"
    )
    scored_df = recovery.score_recovery(holdout_df, model_path)
    return scored_df.select("_id", "occ_date", "status", "recovery_chance")


def estimate_missing_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cost of each bike reported without one."""
    return bikes.estimate_missing_costs(read_thefts(spark, data_dir))


def infer_missing_bike_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the type of each bike reported without one."""
    return bikes.infer_missing_bike_types(read_thefts(spark, data_dir))


def infer_missing_divisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the division of each theft reported without one."""
    return divisions.infer_missing_divisions(read_thefts(spark, data_dir))


def forecast_monthly_thefts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each division's monthly forecasts and actual counts for 2024."""
    return forecast.forecast_monthly_thefts(read_thefts(spark, data_dir))


def theft_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster thefts into eight profiles and describe each."""
    return profiles.theft_profiles(read_thefts(spark, data_dir))

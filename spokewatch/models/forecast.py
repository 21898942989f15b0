"""Forecast each division's monthly thefts for a year."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit, posexplode

from spokewatch.functions.measures import THEFT_COUNT
from spokewatch.functions.sql import aliased_columns
from spokewatch.functions.text import all_non_empty
from spokewatch.schema import STUDY_YEARS
from spokewatch.sources.scratch import materialize

# Yearly exponential decay factors for seasonality, trend and each division's share of the city
# total. All earlier years contribute; there is no cutoff.
SEASON_DECAY = 0.95
TREND_DECAY = 0.6
SHARE_DECAY = 0.35

# Fraction of the trend that is expected to continue.
TREND_DAMPING = 0.5

# A month gets half weight when its residual is this multiple of the residual scale.
HALF_WEIGHT_ERRORS = 4


def forecast_monthly_thefts(
    thefts: DataFrame, year: int = STUDY_YEARS.last
) -> DataFrame:
    """Return monthly forecasts, actuals and prior-year counts for each division with history.

    Monthly counts per division are noisy, so trend and seasonality are fitted city-wide and
    allocated by each division's recent share. The fit uses only thefts before ``year``.
    """
    monthly_df = materialize(
        thefts.filter(f"{all_non_empty('division')} AND year(occ_date) <= {year:d}")
        .groupBy(
            "division",
            *aliased_columns(
                age=f"{year:d} - year(occ_date)", month_no="month(occ_date)"
            ),
        )
        .agg(*aliased_columns(thefts=THEFT_COUNT))
    )

    # Safe to collect to the driver: at most one row per month of history.
    city_totals = (
        monthly_df.filter("age > 0").groupBy("age", "month_no").sum("thefts").toArrow()
    )
    ages, months, counts = (column.to_numpy() for column in city_totals.columns)
    history = np.zeros((ages.max(initial=1), 12))
    history[-ages, months - 1] = counts
    weights = compute_robust_weights(history) * _decay_weights(SHARE_DECAY, history)
    city_weight = (weights * history).sum()
    forecast_per_weight = (
        forecast_city(history) / city_weight if city_weight else np.zeros(12)
    )
    month_weights_df = thefts.sparkSession.createDataFrame(
        pa.table(
            {
                "age": ages,
                "month_no": months,
                "month_weight": weights[-ages, months - 1],
            }
        )
    )

    def monthly_counts_expr(age: int) -> str:
        sums = (
            f"sum(IF(age = {age} AND month_no = {month}, thefts, 0))"
            for month in range(1, 13)
        )
        return f"array({', '.join(sums)})"

    weight_expr = "sum(thefts * month_weight)"
    return (
        monthly_df.join(broadcast(month_weights_df), ["age", "month_no"], "left")
        .groupBy("division")
        .agg(
            *aliased_columns(
                weight=weight_expr,
                actual=monthly_counts_expr(0),
                last_year=monthly_counts_expr(1),
            )
        )
        .filter("weight IS NOT NULL")
        .select(
            "*",
            posexplode(lit(forecast_per_weight.tolist())).alias("month", "per_weight"),
        )
        .selectExpr(
            "division",
            "month + 1 AS month_no",
            "weight * per_weight AS forecast",
            "actual[month] AS actual",
            "last_year[month] AS last_year",
        )
    )


def forecast_city(history: np.ndarray) -> np.ndarray:
    """Forecast the next twelve months from city-wide counts by year and month, oldest year first.

    Extrapolates the last year's level with a damped trend, then applies the seasonal shares.
    """
    if not history.any():
        return np.zeros(12)
    history = history[history.any(axis=1).argmax() :]
    levels, seasonality = _fit_levels_and_shares(
        history, compute_robust_weights(history)
    )
    weights = np.sqrt(_decay_weights(TREND_DECAY, history)[:, 0])
    slope = (
        np.polyfit(np.arange(levels.size), levels, 1, w=weights)[0]
        if levels.size > 2
        else 0.0
    )
    return max(levels[-1] + TREND_DAMPING * slope, 0.0) * seasonality


def compute_robust_weights(history: np.ndarray) -> np.ndarray:
    """Return a weight in (0, 1] for each month, downweighting outliers.

    The baseline uses medians, so a one-off event or bad load isn't mistaken for trend or
    seasonality. Residuals use a square-root transform to stabilize the variance of the counts.
    """
    sqrt_counts = np.sqrt(history + 0.375)
    levels = np.median(sqrt_counts, axis=1, keepdims=True)
    volume_weights = np.broadcast_to(levels**2, sqrt_counts.shape)
    seasonality = np.quantile(
        sqrt_counts / levels, 0.5, axis=0, weights=volume_weights, method="inverted_cdf"
    )
    residuals = np.abs(
        sqrt_counts
        - np.median(sqrt_counts / seasonality, axis=1, keepdims=True) * seasonality
    )
    scale = max(
        np.quantile(residuals, 0.68, weights=volume_weights, method="inverted_cdf"), 0.5
    )
    return 1 / (1 + (residuals / (HALF_WEIGHT_ERRORS * scale)) ** 4)


def _fit_levels_and_shares(
    history: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a multiplicative model of yearly levels and monthly shares to the weighted counts."""
    decayed_weights = weights * _decay_weights(SEASON_DECAY, history)
    seasonality = np.full(12, 1 / 12)
    while True:
        levels = (weights * history).sum(axis=1) / (weights @ seasonality)
        shares = (decayed_weights * history).sum(axis=0) / (levels @ decayed_weights)
        seasonality, previous = shares / shares.sum(), seasonality
        if not np.abs(seasonality - previous).max() > 1e-9:
            return levels, seasonality


def _decay_weights(decay: float, history: np.ndarray) -> np.ndarray:
    return decay ** np.arange(len(history))[::-1, np.newaxis]

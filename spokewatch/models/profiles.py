"""Cluster thefts into profiles by time, location and bike features.

Clustering the raw features would mostly split thefts by season and weekday, whether or not those
correlate with anything else. Correspondence analysis first finds the components along which
feature values co-occur more often than by chance, and k-means then clusters in that space.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_position, col, expr, lit, pmod, when

from spokewatch.functions.classify import price_band, season, time_of_day
from spokewatch.functions.measures import RECOVERED, THEFT_COUNT, percent, ratio
from spokewatch.functions.sql import aliased_columns
from spokewatch.models.training import EmptyTrainingSetError
from spokewatch.operators.layout import repartition_deterministically
from spokewatch.sources.scratch import materialize

NUM_COMPONENTS = 5

# Each feature's most frequent values get dedicated slots; the rest are hashed into shared slots.
# This bounds the size of the co-occurrence matrix regardless of cardinality.
DEDICATED_SLOTS = 100
SHARED_SLOTS = 28

# Pseudo-count of uncorrelated thefts added to each value, which shrinks the coordinates of rare
# values towards the origin.
PRIOR_THEFTS = 50

_FEATURES = {
    "season": season(),
    "day_type": "IF(weekday(occ_date) < 5, 'Weekday', 'Weekend')",
    "time_of_day": time_of_day(),
    "premises": "coalesce(nullif(premises, ''), 'UNKNOWN')",
    "bike_type": "coalesce(nullif(bike_type, ''), 'UNKNOWN')",
    "price_band": price_band(),
}
_SUMS = {
    name: f"sum({name})" for name in ("thefts", "recovered", "costed", "total_cost")
}


def theft_profiles(thefts: DataFrame, profiles: int = 8, seed: int = 42) -> DataFrame:
    """Cluster all thefts into profiles and return a summary of each, largest first.

    A summary holds the profile's size, recovery rate, mean positive cost and the mode of each
    feature. ``description`` lists the three most overrepresented values relative to the city.
    K-means runs on the distinct feature combinations, weighted by theft count.
    """
    combinations_df = materialize(
        thefts.groupBy(*aliased_columns(**_FEATURES)).agg(
            *aliased_columns(
                thefts=THEFT_COUNT,
                recovered=RECOVERED,
                costed="count_if(bike_cost > 0)",
                total_cost="sum(bike_cost) FILTER (WHERE bike_cost > 0)",
            )
        )
    )
    row_count, total_thefts = combinations_df.selectExpr(
        "count(*)", "sum(thefts)"
    ).first()
    if not row_count:
        raise EmptyTrainingSetError

    encoded_df = _with_slots(combinations_df)
    slots, co_occurrences = _compute_co_occurrences(encoded_df, total_thefts)
    projected_df = _project_features(
        encoded_df,
        slots,
        _compute_slot_coordinates(slots, co_occurrences, total_thefts),
    )
    k_means = KMeans(
        k=profiles, weightCol="thefts", predictionCol="profile", seed=seed, tol=0.01
    )
    model = k_means.fit(
        repartition_deterministically(projected_df, list(_FEATURES), row_count)
    )
    return _describe_profiles(model.transform(projected_df), total_thefts)


def _with_slots(combinations_df: DataFrame) -> DataFrame:
    """Add ``slots``, an array with the slot index of each feature value."""
    rank_expr = "row_number() OVER (PARTITION BY trait ORDER BY thefts DESC, value)"
    top_values = (
        combinations_df.unpivot("thefts", list(_FEATURES), "trait", "value")
        .groupBy("trait", "value")
        .agg(*aliased_columns(thefts="sum(thefts)"))
        .select("trait", *aliased_columns(rank=rank_expr), "value")
        .filter(f"rank <= {DEDICATED_SLOTS}")
        .collect()
    )

    def encode_feature(feature: str) -> Column:
        vocabulary = lit(
            [value for name, _, value in sorted(top_values) if name == feature]
        )
        position = array_position(vocabulary, col(feature)).cast("int")
        shared_slot = DEDICATED_SLOTS + pmod(F.hash(feature), SHARED_SLOTS)
        return when(position > 0, position - 1).otherwise(shared_slot)

    return combinations_df.withColumn("slots", array(*map(encode_feature, _FEATURES)))


def _compute_co_occurrences(
    encoded_df: DataFrame, total_thefts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the observed (feature index, slot) pairs and their normalized co-occurrence matrix."""
    pairs_df = (
        encoded_df.selectExpr("*", "posexplode(slots) AS (trait, slot)")
        .selectExpr("*", "posexplode(slots) AS (other_trait, other_slot)")
        .groupBy("trait", "slot", "other_trait", "other_slot")
        .sum("thefts")
    )
    counts = np.array(pairs_df.collect())
    slots, indices = np.unique(
        counts[:, :4].reshape(-1, 2), axis=0, return_inverse=True
    )
    co_occurrences = np.zeros((len(slots), len(slots)))
    co_occurrences[indices[::2], indices[1::2]] = counts[:, 4] / total_thefts
    return slots, co_occurrences


def _compute_slot_coordinates(
    slots: np.ndarray, co_occurrences: np.ndarray, total_thefts: int
) -> np.ndarray:
    """Return each slot's coordinates on the top components, weighted by strength of association."""
    marginals = np.diag(co_occurrences)
    scale = np.sqrt(marginals + PRIOR_THEFTS / total_thefts)
    cross_feature_mask = slots[:, :1] != slots[:, 0]
    residuals = (
        cross_feature_mask
        * (co_occurrences - np.outer(marginals, marginals))
        / np.outer(scale, scale)
    )
    eigenvalues, eigenvectors = np.linalg.eigh(residuals)
    # Independent features give zero eigenvalues. Apply a floor in case there is no other signal.
    weights = np.sqrt(np.maximum(eigenvalues[-NUM_COMPONENTS:], 0.01))
    return eigenvectors[:, -NUM_COMPONENTS:] * weights / scale[:, np.newaxis]


def _project_features(
    encoded_df: DataFrame, slots: np.ndarray, coordinates: np.ndarray
) -> DataFrame:
    """Replace ``slots`` with ``features``, the sum of the slots' coordinate vectors."""

    def projection_expr(component: np.ndarray) -> str:
        terms = []
        for feature_index in range(len(_FEATURES)):
            mask = slots[:, 0] == feature_index
            literals = ", ".join(
                f"{x:.6f}D" for x in np.bincount(slots[mask, 1], component[mask])
            )
            terms.append(f"array({literals})[slots[{feature_index}]]")
        return " + ".join(terms)

    features = array_to_vector(
        expr(f"array({', '.join(map(projection_expr, coordinates.T))})")
    )
    return encoded_df.withColumn("features", features).drop("slots")


def _describe_profiles(clustered_df: DataFrame, total_thefts: int) -> DataFrame:
    value_stats_df = (
        clustered_df.unpivot(["profile", *_SUMS], list(_FEATURES), "trait", "value")
        .groupBy("profile", "trait", "value")
        .agg(*aliased_columns(**_SUMS))
        .select(
            "*",
            *aliased_columns(
                share="thefts / sum(thefts) OVER (PARTITION BY profile, trait)",
                city_share=f"sum(thefts) OVER (PARTITION BY trait, value) / {total_thefts}",
            ),
        )
    )
    rank_expr = "row_number() OVER (PARTITION BY profile ORDER BY city_share - share, trait, value)"
    label_expr = (
        "format_string('%s %s (%.0f%%, city %.0f%%)',"
        " replace(trait, '_', ' '), value, 100 * share, 100 * city_share)"
    )
    top_label_expr = f"IF(standing <= 3, struct(standing, {label_expr} AS text), NULL)"
    labels_expr = f"sort_array(collect_list({top_label_expr}))"
    # Every feature covers all of a profile's thefts, so any one of them gives the profile totals.
    totals = {
        name: f"{sql} FILTER (WHERE trait = 'season')" for name, sql in _SUMS.items()
    }
    modes = {
        f"typical_{name}": f"min_by(value, struct(-thefts, value)) FILTER (WHERE trait = '{name}')"
        for name in _FEATURES
    }
    return (
        value_stats_df.select("*", *aliased_columns(standing=rank_expr))
        .groupBy("profile")
        .agg(
            *aliased_columns(
                description=f"array_join({labels_expr}.text, '; ')", **totals, **modes
            )
        )
        .select(
            *aliased_columns(
                # The unpartitioned window is safe: there is only one row per profile.
                profile_no="row_number() OVER (ORDER BY thefts DESC, description)",
                theft_count="thefts",
                percentage=percent("thefts", str(total_thefts)),
                recovery_rate=percent("recovered", "thefts"),
                avg_bike_value=ratio("total_cost", "costed"),
            ),
            *modes,
            "description",
        )
    )

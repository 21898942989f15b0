"""Impute missing bike costs and types from the other reported bike attributes."""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from spokewatch.functions.classify import brand
from spokewatch.functions.text import all_non_empty
from spokewatch.models.training import HashedFeatures, split_by_time
from spokewatch.schema import STUDY_YEARS

# Precision of the Gaussian prior on each cost coefficient, as an equivalent number of thefts.
_PRIOR_STRENGTH = 5.0

_TYPE_FEATURES = HashedFeatures(
    {
        "brand": brand(),
        "model": "nullif(bike_model, '')",
        "speed": "string(bike_speed)",
        "colour": "nullif(bike_colour, '')",
        "cost": "string(floor(2 * log2(bike_cost)))",
    },
    width=2**15,
)


def estimate_missing_costs(
    thefts: DataFrame, check_from: int = STUDY_YEARS.last
) -> DataFrame:
    """Predict ``estimated_cost`` for bikes without a positive cost and for a recent holdout set.

    Price effects are multiplicative, so a ridge regression fits log cost on type, brand, model,
    gears and year. Regularization shrinks rare bike models towards their type and brand estimate.
    """
    train_df, scoring_df = split_by_time(thefts, "bike_cost > 0", check_from)
    features = HashedFeatures(
        {
            "type": "nullif(bike_type, '')",
            "brand": brand(),
            "model": "nullif(bike_model, '')",
            "speed": "string(bike_speed)",
            "decades": f"least(greatest((year(occ_date) - {check_from:d}) / 10, -3), 1)",
        },
        width=2**16,
    )
    examples_df, total_weight = features.examples(train_df, label="avg(ln(bike_cost))")
    regression = LinearRegression(
        weightCol="weight",
        regParam=_PRIOR_STRENGTH / total_weight,
        standardization=False,
        solver="l-bfgs",
        # Stop on convergence rather than at an iteration limit.
        maxIter=2**31 - 1,
        tol=1e-6,
    )
    predictions_df = features.before(regression.fit(examples_df)).transform(scoring_df)
    return predictions_df.selectExpr(
        "_id",
        "row_role",
        "double(bike_cost) AS bike_cost",
        "exp(prediction) AS estimated_cost",
    )


def infer_missing_bike_types(
    thefts: DataFrame, check_from: int = STUDY_YEARS.last
) -> DataFrame:
    """Return ``predicted_type`` for bikes without a type and for a recent holdout set.

    Uses naive Bayes, which trains in one pass, on brand, model, gears, colour and price range.
    """
    train_df, scoring_df = split_by_time(thefts, all_non_empty("bike_type"), check_from)
    examples_df, _ = _TYPE_FEATURES.examples(train_df, "bike_type")
    indexer = StringIndexer(
        inputCol="bike_type", outputCol="label", stringOrderType="alphabetAsc"
    )
    indexer = indexer.fit(examples_df)
    model = NaiveBayes(weightCol="weight", smoothing=0.02).fit(
        indexer.transform(examples_df)
    )
    decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_type", labels=indexer.labels
    )
    predictions_df = _TYPE_FEATURES.before(model, decoder).transform(scoring_df)
    return predictions_df.select("_id", "row_role", "bike_type", "predicted_type")

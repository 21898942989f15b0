"""Predict the probability that a stolen bike is recovered."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from spokewatch.functions.classify import time_of_day
from spokewatch.functions.sql import aliased_columns
from spokewatch.models.training import HashedFeatures

# Matches thefts with a known outcome, whether recovered or not.
HAS_KNOWN_OUTCOME = "status IN ('STOLEN', 'RECOVERED')"

_CLIPPED_COST = "least(greatest(bike_cost, 100), 8000)"

# Cost and delay are log-scaled and coarsely binned to limit the distinct feature combinations.
_FEATURES = HashedFeatures(
    {
        "offence": "primary_offence",
        "division": "division",
        "premises": "premises",
        "time_of_day": time_of_day(),
        "type": "bike_type",
        "cost": f"IF(bike_cost > 0, rint(2 * log2({_CLIPPED_COST} / 600)) / 4, 0)",
        "delay": "rint(log2(1 + greatest(datediff(report_date, occ_date), 0))) / 4",
    },
    width=2**14,
)

# Precision of the Gaussian prior on each coefficient. Its effect shrinks as the training set grows.
_PRIOR_STRENGTH = 3.0


def train_recovery_model(thefts: DataFrame, path: str) -> None:
    """Fit a logistic regression on offence, location, time and bike for thefts with known outcomes.

    The model is saved for later scoring to ``path``, which must not already exist.
    """
    labelled_df = thefts.filter(HAS_KNOWN_OUTCOME).select(
        "*", *aliased_columns(label="double(status = 'RECOVERED')")
    )
    examples_df, total_weight = _FEATURES.examples(labelled_df, "label")
    regression = LogisticRegression(
        family="binomial",
        weightCol="weight",
        regParam=_PRIOR_STRENGTH / total_weight,
        standardization=False,
        tol=1e-4,
    )
    _FEATURES.before(regression.fit(examples_df)).save(path)


def score_recovery(thefts: DataFrame, path: str) -> DataFrame:
    """Add ``recovery_chance`` to ``thefts`` using the model saved at ``path``."""
    probability = vector_to_array("probability")[1].alias("recovery_chance")
    return (
        PipelineModel.load(path).transform(thefts).select(*thefts.columns, probability)
    )

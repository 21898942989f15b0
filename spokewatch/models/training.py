"""Shared training utilities: feature hashing and time-based splits."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.feature import FeatureHasher, SQLTransformer
from pyspark.sql import DataFrame

from spokewatch.functions.measures import THEFT_COUNT
from spokewatch.functions.sql import aliased_columns
from spokewatch.sources.scratch import materialize


class EmptyTrainingSetError(ValueError):
    """Raised when no thefts are eligible for training."""

    def __init__(self) -> None:
        super().__init__("there are no thefts to learn from")


class TrainingSplit(NamedTuple):
    """Training rows for an imputation model, and the remaining rows tagged with ``row_role``."""

    training: DataFrame
    others: DataFrame


def before_year(year: int) -> str:
    """Return a SQL predicate for thefts before ``year`` that supports Parquet filter pushdown."""
    return f"(occ_date < TIMESTAMP_NTZ '{year:04d}-01-01')"


def split_by_time(
    thefts: DataFrame, has_label: str, holdout_year: int
) -> TrainingSplit:
    """Split off thefts before ``holdout_year`` that satisfy ``has_label`` as the training set.

    The remaining rows get a ``row_role``: ``fill`` if the label is missing, or ``check`` if they
    are held out for validation.
    """
    has_label = f"coalesce({has_label}, false)"
    is_training = f"{has_label} AND {before_year(holdout_year)}"
    role = aliased_columns(row_role=f"IF({has_label}, 'check', 'fill')")
    return TrainingSplit(
        thefts.filter(is_training),
        thefts.filter(f"NOT ({is_training})").select("*", *role),
    )


class HashedFeatures:
    """Named SQL expressions hashed into a fixed-width feature vector.

    Hashing needs no vocabulary, so it handles high-cardinality text, nulls and unseen values, and
    model size doesn't grow with the data. String features are categorical; the rest are numeric.
    """

    def __init__(self, expressions: Mapping[str, str], width: int) -> None:
        self._columns = {f"trait_{name}": sql for name, sql in expressions.items()}
        self._width = width

    def examples(
        self, thefts: DataFrame, *group_by: str, **measures: str
    ) -> tuple[DataFrame, int]:
        """Return training rows with ``features`` and ``weight``, and the total theft count.

        Thefts with the same features and ``group_by`` values are aggregated into one weighted row,
        so each training iteration scans the distinct combinations rather than the full table.
        """
        grouped = thefts.groupBy(*aliased_columns(**self._columns), *group_by)
        weighted_df = materialize(
            grouped.agg(*aliased_columns(weight=THEFT_COUNT, **measures))
        )
        (total_weight,) = weighted_df.selectExpr("sum(weight)").first()
        if not total_weight:
            raise EmptyTrainingSetError
        return self._hasher().transform(weighted_df), total_weight

    def before(self, *stages) -> PipelineModel:
        """Build a saveable pipeline that extracts features, then applies the fitted ``stages``."""
        columns = ", ".join(f"{sql} AS {name}" for name, sql in self._columns.items())
        feature_transformer = SQLTransformer(
            statement=f"SELECT *, {columns} FROM __THIS__"
        )
        return PipelineModel([feature_transformer, self._hasher(), *stages])

    def _hasher(self) -> FeatureHasher:
        return FeatureHasher(
            inputCols=list(self._columns), outputCol="features", numFeatures=self._width
        )

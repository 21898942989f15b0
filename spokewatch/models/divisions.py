"""Impute missing divisions from theft coordinates."""

from __future__ import annotations

from pyspark.sql import DataFrame

from spokewatch.functions.geo import VALID_POINT
from spokewatch.functions.measures import THEFT_COUNT
from spokewatch.functions.sql import aliased_columns
from spokewatch.functions.text import all_non_empty
from spokewatch.models.training import EmptyTrainingSetError, split_by_time
from spokewatch.operators.joins import join_lookup
from spokewatch.schema import STUDY_YEARS
from spokewatch.sources.scratch import checkpointed

# The finest cells are about 25 metres wide. Shifting their coordinates right by each of these
# numbers of bits gives the coarser grids, of which the last is one cell for the whole globe.
_CELLS_PER_DEGREE = 4096
_SHIFTS = (1, 2, 3, 4, 5, 6, 8, 12, 22)

_FINEST_CELL = {
    "fine_y": f"int(floor((latitude + 90) * {_CELLS_PER_DEGREE}))",
    "fine_x": f"int(floor((longitude + 180) * {_CELLS_PER_DEGREE}))",
}
_EXPLODE_GRID_SHIFTS = f"explode(array{_SHIFTS}) AS shift"

# Blocks are overlapping 2x2 groups of cells in one grid, keyed by their north-eastern cell.
_BLOCK_KEYS = ("shift", "y", "x")


def infer_missing_divisions(
    thefts: DataFrame, check_from: int = STUDY_YEARS.last
) -> DataFrame:
    """Return ``predicted_division`` for valid points that are unlabelled or in the holdout set.

    Labelled thefts vote in grid blocks at several resolutions. Each point gets the majority
    division of the smallest block centred on it with a margin of at least two votes. This keeps
    boundaries sharp in dense areas, tolerates a single mislabelled theft, and falls back to
    coarser blocks for unseen locations.
    """
    points_df = thefts.filter(VALID_POINT).select("*", *aliased_columns(**_FINEST_CELL))
    train_df, scoring_df = split_by_time(
        points_df, all_non_empty("division"), check_from
    )
    majority_df = checkpointed(_dominant_division_by_block(train_df))
    if majority_df.isEmpty():
        raise EmptyTrainingSetError

    block_exprs = {
        axis: f"shiftright(fine_{axis} + shiftleft(1, shift - 1), shift)"
        for axis in ("y", "x")
    }
    cells_df = (
        scoring_df.select(*_FINEST_CELL)
        .distinct()
        .selectExpr("*", _EXPLODE_GRID_SHIFTS)
    )
    predictions_df = (
        join_lookup(
            cells_df.select("*", *aliased_columns(**block_exprs)),
            majority_df,
            _BLOCK_KEYS,
        )
        .groupBy(*_FINEST_CELL)
        .agg(*aliased_columns(predicted_division="min_by(winner, shift)"))
    )
    return join_lookup(scoring_df, predictions_df, list(_FINEST_CELL)).select(
        "_id", "row_role", "latitude", "longitude", "division", "predicted_division"
    )


def _dominant_division_by_block(train_df: DataFrame) -> DataFrame:
    """Return the top division for each block with a clear majority, and for the global block."""
    vote_sum = aliased_columns(votes="sum(votes)")
    cell_columns = aliased_columns(
        y="shiftright(fine_y, shift)", x="shiftright(fine_x, shift)"
    )
    return (
        train_df.groupBy("division", *_FINEST_CELL)
        .agg(*aliased_columns(votes=THEFT_COUNT))
        .selectExpr("*", _EXPLODE_GRID_SHIFTS)
        .groupBy("division", "shift", *cell_columns)
        .agg(*vote_sum)
        .selectExpr("*", "stack(4, 0, 0, 0, 1, 1, 0, 1, 1) AS (dy, dx)")
        .groupBy("division", "shift", *aliased_columns(y="y + dy", x="x + dx"))
        .agg(*vote_sum)
        .groupBy(*_BLOCK_KEYS)
        .agg(
            *aliased_columns(
                winner="min_by(division, struct(-votes, division))",
                margin="2 * max(votes) - sum(votes)",
            )
        )
        .filter(f"margin >= 2 OR shift = {_SHIFTS[-1]}")
        .drop("margin")
    )

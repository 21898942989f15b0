"""Grid-based theft aggregation and hotspot detection."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, explode, lit

from spokewatch.functions.geo import VALID_POINT, grid_cell
from spokewatch.functions.measures import RECOVERED, THEFT_COUNT
from spokewatch.functions.sql import aliased_columns
from spokewatch.operators.components import connected_components
from spokewatch.operators.totals import grand_totals
from spokewatch.schema import YearRange
from spokewatch.sources.scratch import materialize


def aggregate_by_grid_cell(
    thefts: DataFrame, zoom_levels: Sequence[int] = (10, 100, 1000)
) -> DataFrame:
    """Aggregate thefts, recoveries and centroid per occupied cell. Zoom is in cells per degree."""
    return (
        thefts.filter(VALID_POINT)
        .withColumn("cells_per_degree", explode(lit(list(zoom_levels))))
        .groupBy("cells_per_degree", *aliased_columns(**grid_cell("cells_per_degree")))
        .agg(
            *aliased_columns(
                theft_count=THEFT_COUNT,
                recovered=RECOVERED,
                mean_latitude="avg(latitude)",
                mean_longitude="avg(longitude)",
            )
        )
    )


def emerging_hotspots(
    thefts: DataFrame,
    earlier: YearRange = YearRange(2019, 2021),
    recent: YearRange = YearRange(2022, 2024),
    cells_per_degree: int = 200,
    limit: int = 25,
) -> DataFrame:
    """Return the cells where thefts rose most between two periods, relative to the city-wide trend.

    Each cell is aggregated with its eight neighbours. ``z_score`` is the number of standard
    deviations by which their recent count exceeds that expected from the city-wide recent share.
    """
    in_earlier = earlier.cover("year(occ_date)")
    in_recent = recent.cover("year(occ_date)")
    cells = (
        thefts.filter(f"{VALID_POINT} AND ({in_earlier} OR {in_recent})")
        .groupBy(*aliased_columns(**grid_cell(cells_per_degree)))
        .agg(
            *aliased_columns(
                earlier=f"count_if({in_earlier})", recent=f"count_if({in_recent})"
            )
        )
    )
    total = "(earlier_count + recent_count)"
    share = "(city.recent / (city.earlier + city.recent))"
    z_score = (
        f"(recent_count - {total} * {share}) / sqrt({total} * {share} * (1 - {share}))"
    )
    return (
        cells.selectExpr("*", _steps(product((-1, 0, 1), repeat=2)))
        .groupBy(*aliased_columns(cell_y="cell_y + dy", cell_x="cell_x + dx"))
        .agg(
            *aliased_columns(
                earlier_count="sum(earlier)",
                recent_count="sum(recent)",
                occupied="bool_or(dy = 0 AND dx = 0)",
            )
        )
        .withColumn("city", grand_totals(cells, "earlier", "recent"))
        .filter("occupied AND city.earlier > 0 AND city.recent > 0")
        .select(
            "cell_y",
            "cell_x",
            "earlier_count",
            "recent_count",
            *aliased_columns(z_score=z_score),
        )
        .orderBy(desc("z_score"), "cell_y", "cell_x")
        .limit(limit)
    )


def find_hotspot_regions(thefts: DataFrame, cells_per_degree: int = 500) -> DataFrame:
    """Group dense cells sharing an edge or corner into regions, each identified by its first cell.

    A cell is dense if its theft count is at least the mean over all occupied cells.
    """
    cells = materialize(
        thefts.filter(VALID_POINT)
        .groupBy(*aliased_columns(**grid_cell(cells_per_degree)))
        .agg(
            *aliased_columns(
                thefts=THEFT_COUNT,
                recovered=RECOVERED,
                latitudes="sum(latitude)",
                longitudes="sum(longitude)",
            )
        )
    )
    threshold = cells.selectExpr("(sum(thefts) + count(*) - 1) div count(*)").scalar()
    dense_cells = cells.filter(col("thefts") >= threshold).select(
        "*", *aliased_columns(node=_encode_cell_id(0, 0))
    )
    # Adjacency is symmetric, so only four of the eight neighbour offsets are needed.
    edges = (
        dense_cells.selectExpr("*", _steps([(0, 1), (1, -1), (1, 0), (1, 1)]))
        .select(*aliased_columns(a="node", b=_encode_cell_id("dy", "dx")))
        .join(dense_cells.selectExpr("node AS b"), "b", "left_semi")
    )
    return (
        dense_cells.join(connected_components(edges), "node", "left")
        .groupBy(*aliased_columns(region="coalesce(component, node)"))
        .agg(
            *aliased_columns(
                anchor_y="min(cell_y)",
                anchor_x="min_by(cell_x, node)",
                cells="count(*)",
                theft_count="sum(thefts)",
                recovered="sum(recovered)",
                mean_latitude="sum(latitudes) / sum(thefts)",
                mean_longitude="sum(longitudes) / sum(thefts)",
            )
        )
        .drop("region")
    )


def _steps(offsets: Iterable[tuple[int, int]]) -> str:
    return f"inline(array({', '.join(f'struct({y} AS dy, {x} AS dx)' for y, x in offsets)}))"


def _encode_cell_id(dy: int | str, dx: int | str) -> str:
    """Encode the cell at the given offset as a bigint that preserves coordinate sort order."""
    return f"shiftleft(bigint(cell_y + {dy}), 32) + cell_x + {dx}"

"""Track record history (SCD Type 2) and division metrics across staged runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from spokewatch.functions.measures import RECOVERED, THEFT_COUNT, percent
from spokewatch.functions.sql import aliased_columns
from spokewatch.operators.joins import join_lookup
from spokewatch.operators.merge import latest
from spokewatch.sources import files
from spokewatch.sources.scratch import checkpointed
from spokewatch.sources.table import KeyedTable, Table

_RUN_WINDOW = "OVER (PARTITION BY _id ORDER BY run_id)"


def history_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table in which :func:`extend_history` stores record versions."""
    schema = (
        "_id bigint, version_no int, status string, bike_cost double, division string,"
        " from_run bigint, to_run bigint"
    )
    return KeyedTable(spark, path, schema, key=["_id", "version_no"])


def extend_history(staged: DataFrame, history: KeyedTable) -> None:
    """Add a new version whenever a run changes a record's status, cost or division.

    A version is valid from ``from_run`` until ``to_run``, which is null for the current version.
    Reapplying a run is a no-op, and a new run older than an applied one raises ``ValueError``.
    Only the records that appear in the staged runs are read and written.
    """
    applied_runs = Table(
        history.spark, files.join(history.path, "_runs"), "run_id bigint"
    )
    new_runs = staged.select("run_id").distinct()
    if applied_runs.exists():
        new_runs = checkpointed(new_runs.subtract(applied_runs.read()))
        (latest_run_id,) = applied_runs.read().selectExpr("max(run_id)").first()
        if late_run := new_runs.filter(col("run_id") < latest_run_id).first():
            raise ValueError(
                f"run {late_run.run_id} is too late: run {latest_run_id} has been applied"
            )

    tracked_columns = ("status", "bike_cost", "division")
    updates = staged.filter("_id IS NOT NULL").selectExpr(
        "_id",
        "run_id",
        "line_no",
        "status",
        "double(bike_cost) AS bike_cost",
        "division",
    )
    existing = history.lookup(updates.select("_id")).selectExpr(
        "_id", "from_run", "NULL", *tracked_columns
    )
    tracked_struct = f"struct({', '.join(tracked_columns)})"
    history.upsert(
        _latest_per_run(updates.union(existing))
        .withColumn(
            "begins",
            expr(f"NOT ({tracked_struct} <=> lag({tracked_struct}) {_RUN_WINDOW})"),
        )
        .filter("begins")
        .select(
            "_id",
            *aliased_columns(version_no=f"row_number() {_RUN_WINDOW}"),
            *tracked_columns,
            *aliased_columns(from_run="run_id", to_run=f"lead(run_id) {_RUN_WINDOW}"),
        )
    )
    applied_runs.append(new_runs)


def division_figures_by_run(thefts: DataFrame, staged: DataFrame) -> DataFrame:
    """Return each division's theft and recovery metrics after each run is upserted by record ID.

    The runs aren't replayed. A row counts as +1 for its division in the run that inserts it and -1
    in the run that replaces it, so one pass over both tables gives every run's metrics as running
    sums.
    """
    keyed_records = staged.filter("_id IS NOT NULL")
    first_runs = keyed_records.groupBy("_id").agg(
        *aliased_columns(leaves="min(run_id)")
    )
    existing = join_lookup(thefts, first_runs, ["_id"], "left").selectExpr(
        "division", "status", "CAST(NULL AS bigint) AS enters", "leaves"
    )
    versions = _latest_per_run(
        keyed_records.select("_id", "run_id", "line_no", "division", "status")
    )
    interval_counts = (
        existing.union(
            versions.selectExpr(
                "division", "status", "run_id", f"lead(run_id) {_RUN_WINDOW}"
            )
        )
        .filter("division IS NOT NULL")
        .groupBy("division", "enters", "leaves")
        .agg(*aliased_columns(thefts=THEFT_COUNT, recovered=RECOVERED))
    )
    # Existing rows are added with a null run ID, which sorts before all other runs.
    deltas = checkpointed(interval_counts).selectExpr(
        "division",
        "thefts",
        "recovered",
        "stack(2, enters, 1, leaves, IF(leaves IS NULL, 0, -1)) AS (run_id, sign)",
    )
    # Add zero deltas so that a division also has metrics for runs that don't change it.
    run_ids = (
        staged.select("run_id").distinct().selectExpr("collect_list(run_id)").scalar()
    )
    division_runs = deltas.select("division").distinct().withColumn("runs", run_ids)
    running_window = "OVER (PARTITION BY division ORDER BY run_id)"
    return (
        deltas.union(
            division_runs.selectExpr("division", "0L", "0L", "explode(runs)", "0")
        )
        .groupBy("run_id", "division")
        .agg(
            *aliased_columns(thefts="sum(sign * thefts)", found="sum(sign * recovered)")
        )
        .select(
            "run_id",
            "division",
            *aliased_columns(
                total_thefts=f"sum(thefts) {running_window}",
                recovered=f"sum(found) {running_window}",
            ),
        )
        .filter("run_id IS NOT NULL AND total_thefts > 0")
        .select(
            "*", *aliased_columns(recovery_rate=percent("recovered", "total_thefts"))
        )
    )


def refresh_division_view(
    thefts: DataFrame, staged: DataFrame, view: Table
) -> DataFrame:
    """Overwrite ``view`` with the latest run's metrics, and return the metrics for every run."""
    metrics = checkpointed(division_figures_by_run(thefts, staged))
    (latest_run_id,) = staged.selectExpr("max(run_id)").first()
    if latest_run_id is not None:
        view.replace(metrics.filter(col("run_id") == latest_run_id).drop("run_id"))
    return metrics


def _latest_per_run(df: DataFrame) -> DataFrame:
    """Keep the latest row per record and run, bounding a record's window by the number of runs."""
    return latest(df, ["_id", "run_id"], order=["line_no"])

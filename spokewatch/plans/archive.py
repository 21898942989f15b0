"""Archive cleaned runs as CSV files in the data lake, partitioned by run."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from spokewatch.operators.joins import join_lookup
from spokewatch.schema import RECORD_COLUMNS, RECORD_TYPES, ddl, require_columns
from spokewatch.sources.formats import CSV

log = logging.getLogger(__name__)

ARCHIVE_SCHEMA = ddl(RECORD_TYPES | {"run_id": "bigint"})


class ArchiveError(RuntimeError):
    """Raised when the archive fails read-back validation."""


def archive_runs(staged: DataFrame, path: str) -> int:
    """Write ``staged`` to ``path`` by ``run_id``, verify the row counts, and return their total.

    Rewriting a run overwrites only that run's partition. Values round-trip exactly: nulls and
    empty strings stay distinct, and nothing is trimmed or rounded.
    """
    require_columns(staged, ("run_id", *RECORD_COLUMNS))
    writer = CSV.writer(staged.select("run_id", *RECORD_COLUMNS)).partitionBy("run_id")
    writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").save(path)

    expected_counts = staged.groupBy("run_id").count()
    run_id_range = staged.selectExpr("min(run_id)", "max(run_id)").first()
    archived = read_archive(staged.sparkSession, path)
    actual_counts = (
        archived.filter(archived["run_id"].between(*run_id_range))
        .groupBy("run_id")
        .count()
    )
    joined = join_lookup(
        expected_counts, actual_counts.toDF("run_id", "found"), ["run_id"], "left"
    )
    row_count, mismatched_run_id = joined.selectExpr(
        "sum(count)", "min(IF(count = found, NULL, run_id))"
    ).first()
    if mismatched_run_id is not None:
        raise ArchiveError(
            f"run {mismatched_run_id} in {path} doesn't read back with the rows written"
        )
    log.info("archived %d rows in %s", row_count or 0, path)
    return row_count or 0


def read_archive(
    spark: SparkSession, path: str, schema: StructType | str = ARCHIVE_SCHEMA
) -> DataFrame:
    """Read all archived records with their ``run_id``. A schema mismatch is an error."""
    return CSV.reader(spark, schema).load(path).select("run_id", *RECORD_COLUMNS)

"""The reporting table that all reports and views read, loaded by append or upsert."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import FractionalType

from spokewatch.operators.joins import join_lookup
from spokewatch.operators.merge import latest
from spokewatch.schema import REPORTING_NAMES, TABLE_NAME, SchemaError, require_columns
from spokewatch.sources import files
from spokewatch.sources.scratch import checkpointed
from spokewatch.sources.table import DistinctTable

log = logging.getLogger(__name__)

# Sort key for staged rows: higher values are more recent.
STAGING_ORDER = ("run_id", "line_no")

# Consecutive record IDs share a bucket, so a run's new records affect few partitions.
RECORD_NUMBER_PARTITION = "pmod(_id div 16384, 4096)"


class ReportingTable:
    """Thefts stored at ``path``, and registered as the temp view ``name`` after every change.

    A table created with ``by_year`` is partitioned by year, which speeds up filters on a few years
    but adds a shuffle to every write. Otherwise it is bucketed by record ID on its first upsert.
    Records whose cost can't be cast losslessly are quarantined in ``set_aside``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        name: str = TABLE_NAME,
        by_year: bool = False,
    ) -> None:
        self.name = name
        partition_by = "occ_year" if by_year else None
        self.table = DistinctTable(
            spark, path, partition_by=partition_by, ignoring=["source_run"]
        )
        self.set_aside = DistinctTable(spark, files.join(path, "_set_aside"))

    def register(self) -> DataFrame:
        """Register the current rows as a temp view under the table's name, and return them."""
        df = self.table.read()
        df.createOrReplaceTempView(self.name)
        return df

    def create(self, thefts: DataFrame) -> None:
        """Create the table from ``thefts``, unmodified, if it doesn't already exist."""
        if not self.table.exists():
            self.table.replace(thefts)
        self.register()

    def load(
        self, cleaned: DataFrame, tag: str = "", distinct: bool = False
    ) -> DataFrame:
        """Append the cleaned records not already in the table, and return them.

        Records are deduplicated on all columns, so a changed record with an existing ID is appended
        as a new row, and reloading the same records is a no-op. Set ``distinct`` to skip a shuffle
        when the input is known to have no duplicates.
        """
        records = cleaned.drop(*STAGING_ORDER).withColumnsRenamed(REPORTING_NAMES)
        if self.table.exists():
            records = conform_to_schema(
                records, self.table.read().drop("source_run"), self.set_aside
            )
        inserted = self.table.append_new(records, tag, distinct)
        self.register()
        return inserted

    def upsert(
        self,
        staged: DataFrame,
        rejects: DistinctTable,
        initial: DataFrame | None = None,
    ) -> DataFrame:
        """Upsert staged runs by record ID, and return the updated table.

        The latest staged row for an ID replaces all existing rows with that ID, regardless of year,
        and ``source_run`` records which run it came from. Rows with a null ID go to ``rejects``.
        A late-arriving run never overwrites a newer one. If the table doesn't exist yet,
        ``initial`` is the merge target, which avoids copying those rows only to rewrite them. Only
        the affected partitions are rewritten.
        """
        require_columns(staged, STAGING_ORDER)
        existing = (
            self.table.read() if initial is None or self.table.exists() else initial
        )
        records = conform_to_schema(
            staged, existing.drop("source_run"), self.set_aside
        ).dropna(subset="_id")
        rejects.append_new(staged.filter("_id IS NULL"))
        if "source_run" in existing.columns:
            records = _drop_superseded(records, existing)
        updates = latest(records, ["_id"], STAGING_ORDER).drop("line_no")
        updates = checkpointed(updates.withColumnRenamed("run_id", "source_run"))

        def apply_updates(df: DataFrame) -> DataFrame:
            unchanged_rows = join_lookup(
                df, updates.select("_id"), ["_id"], "left_anti"
            )
            return unchanged_rows.unionByName(updates, allowMissingColumns=True)

        partition_by = self.table.partitioning()
        if partition_by and self.table.exists():
            matched_rows = join_lookup(
                existing, updates.select("_id"), ["_id"], "left_semi"
            )
            affected_partitions = self.table.partitions_of(
                matched_rows.unionByName(updates, True)
            )
            self.table.patch(
                apply_updates(self.table.read(partitions=affected_partitions)),
                affected_partitions,
            )
        else:
            self.table.replace(
                apply_updates(existing),
                partition_by=partition_by or RECORD_NUMBER_PARTITION,
            )
        return self.register()


def conform_to_schema(
    cleaned: DataFrame, target: DataFrame, quarantine: DistinctTable
) -> DataFrame:
    """Conform ``cleaned`` to the schema of ``target``, raising :class:`SchemaError` on a mismatch.

    Only the cost is cast, since cleaning parses it as a double and a table may store it as a
    decimal. Records whose cost would be rounded or overflow are written to ``quarantine``.
    """
    records = cleaned.withColumnsRenamed(REPORTING_NAMES)
    require_columns(records, target.columns)
    source_type, target_type = (
        df.schema["bike_cost"].dataType for df in (records, target)
    )
    needs_cast = isinstance(source_type, FractionalType) and source_type != target_type
    to_validate = records.drop(*STAGING_ORDER, *["bike_cost"] * needs_cast)
    if mismatched_columns := sorted(set(to_validate.dtypes) - set(target.dtypes)):
        details = ", ".join(f"{name} {dtype}" for name, dtype in mismatched_columns)
        raise SchemaError(f"the reporting table has no such columns: {details}")

    if needs_cast:
        cast_cost = col("bike_cost").try_cast(target_type)
        is_lossless = cast_cost.cast(source_type).eqNullSafe(col("bike_cost"))
        lossy_records = records.filter(~is_lossless).drop(*STAGING_ORDER)
        if not lossy_records.isEmpty():
            quarantine.append_new(lossy_records)
            log.warning(
                "costs that don't fit %s: see %s",
                target_type.simpleString(),
                quarantine.path,
            )
        records = records.filter(is_lossless).withColumn("bike_cost", cast_cost)
    return records.select(
        *target.columns, *(c for c in STAGING_ORDER if c in records.columns)
    )


def _drop_superseded(records: DataFrame, existing: DataFrame) -> DataFrame:
    """Drop the staged ``records`` for which ``existing`` has a version from a later run."""
    (min_run_id,) = records.selectExpr("min(run_id)").first()
    newer_versions = existing.filter(col("source_run") > min_run_id).select(
        "_id", "source_run"
    )
    joined = join_lookup(records, newer_versions, ["_id"], "left")
    return joined.filter("coalesce(run_id >= source_run, true)").drop("source_run")

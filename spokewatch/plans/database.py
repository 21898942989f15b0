"""Expose the reporting table and its seven views as a database in the Spark catalog."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from spokewatch.dashboard.views import (
    THEFT_COUNT_COLUMNS,
    create_master_view,
    create_summary_views,
)
from spokewatch.functions.sql import identifier, literal, aliased_columns
from spokewatch.operators.merge import filter_new_rows, row_digest
from spokewatch.plans.reporting_table import STAGING_ORDER, conform_to_schema
from spokewatch.sources import files
from spokewatch.sources.table import DistinctTable

TABLE = "thefts"


class ReportingDatabase:
    """The database ``name``, whose table and views any session sharing the catalog can query.

    Its catalog entries are persistent with a metastore, and otherwise last until the application
    ends. The data files remain at the database location either way. A session that was already
    reading the table needs ``REFRESH TABLE`` to see a later load.
    """

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.spark = spark
        self.name = name
        self.table = f"{identifier(name)}.{TABLE}"

    def set_up(self, location: str, thefts: DataFrame) -> None:
        """Create the database and table if missing and replace the views, keeping existing rows."""
        location = literal(files.qualify_path(self.spark, location))
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {identifier(self.name)} LOCATION {location}"
        )
        if not self.spark.catalog.tableExists(self.table):
            table_dir = self._folder(TABLE)
            if not files.is_file(self.spark, files.join(table_dir, "_SUCCESS")):
                thefts.write.parquet(table_dir)
            self.spark.catalog.createTable(self.table, table_dir, "parquet")
        create_master_view(self.spark, TABLE, self.name)
        create_summary_views(self.spark, TABLE, self.name)

    def load(self, cleaned: DataFrame) -> None:
        """Append the cleaned records not already in the table. The views reflect them immediately.

        Records whose cost can't be cast losslessly are quarantined in the database's ``set_aside``
        directory.
        """
        existing = self.spark.table(self.table)
        quarantine = DistinctTable(self.spark, self._folder("set_aside"))
        records = conform_to_schema(cleaned.drop(*STAGING_ORDER), existing, quarantine)
        filter_new_rows(
            records, existing.select(row_digest(existing))
        ).write.insertInto(self.table)

    def contents(self) -> DataFrame:
        """Return the column, row and theft counts of the table and each view."""

        def compute_stats(name: str) -> DataFrame:
            df = self.spark.table(f"{identifier(self.name)}.{identifier(name)}")
            count_expr = next(
                (column for column in df.columns if column in THEFT_COUNT_COLUMNS), "1"
            )
            return df.select(
                *aliased_columns(
                    object_name=literal(name), column_count=str(len(df.columns))
                ),
                *aliased_columns(
                    row_count="count(*)",
                    thefts_covered=f"coalesce(sum({count_expr}), 0)",
                ),
            )

        tables = self.spark.sql(f"SHOW TABLES IN {identifier(self.name)}").collect()
        return reduce(
            DataFrame.union,
            (compute_stats(name) for _, name, is_temp in tables if not is_temp),
        )

    def _folder(self, name: str) -> str:
        metadata = self.spark.sql(f"DESCRIBE DATABASE {identifier(self.name)}")
        return files.join(dict(metadata.collect())["Location"], name)

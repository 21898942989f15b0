"""Read input tables from a data directory, each stored as a ``<name>.parquet`` file or directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokewatch.sources import files
from spokewatch.sources.table import open_table


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` in the data directory."""
    return files.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from the data directory."""
    return read_path(spark, table_path(data_dir, name))


def read_thefts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the thefts reporting table, which has one row per reported bike."""
    return read_table(spark, data_dir, "thefts")


def read_export_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw text records, repartitioning if needed to parallelize parsing."""
    df = read_table(spark, data_dir, "export_rows")
    return (
        df.repartition(spark.sparkContext.defaultParallelism)
        if has_fewer_splits_than_cores(df)
        else df
    )


def read_path(spark: SparkSession, path: str) -> DataFrame:
    """Read the current snapshot of a table written by a job, falling back to plain Parquet."""
    table = open_table(spark, path)
    return table.read() if table.exists() else spark.read.parquet(path)


def has_fewer_splits_than_cores(df: DataFrame) -> bool:
    """Return whether ``df`` has fewer input splits than there are cores.

    Parsing text costs far more than shuffling it, so such an input is worth repartitioning first.
    """
    return df.rdd.getNumPartitions() < df.sparkSession.sparkContext.defaultParallelism

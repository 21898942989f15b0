"""Entry points that run the linking jobs on a data directory with default settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokewatch.linking import cases, finds, makes
from spokewatch.sources.dataset import read_table, read_thefts


def resolve_make_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each make to its canonical name using the manually maintained alias table."""
    aliases = read_table(spark, data_dir, "make_aliases")
    return makes.resolve_aliases(read_thefts(spark, data_dir), aliases)


def make_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each make to the most frequent spelling among its likely variants."""
    return makes.cluster_spellings(read_thefts(spark, data_dir))


def rereported_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group incidents that appear to report the same bike into cases."""
    return cases.rereported_cases(read_thefts(spark, data_dir))


def match_found_bikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five latest open theft reports that match each found or seized bike."""
    return finds.match_found_bikes(read_thefts(spark, data_dir))

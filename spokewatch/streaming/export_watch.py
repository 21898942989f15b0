"""Load CSV exports incrementally as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokewatch.functions.sql import aliased_columns
from spokewatch.operators.cleaning import usable
from spokewatch.schema import RECORD_COLUMNS, RECORD_TYPES, ddl
from spokewatch.sources.exports import (
    list_empty_arrivals,
    chunk_arrivals,
    read_records,
    stream_arrivals,
)
from spokewatch.sources.scratch import cached
from spokewatch.sources.table import Table
from spokewatch.streaming.job import StreamJob

_LOG_SCHEMA = (
    "file_id string, records bigint, kept bigint, distinct_kept bigint,"
    " first_day date, last_day date"
)


class ExportWatcher(StreamJob):
    """Cleans and loads each export once into ``records``, with per-file stats in ``load_log``."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        self.records = Table(
            spark, self.path("records"), ddl({"file_id": "string"} | RECORD_TYPES)
        )
        self.load_log = Table(spark, self.path("load_log"), _LOG_SCHEMA)

    def run(self, exports_path: str) -> None:
        """Load the files at ``exports_path`` that haven't been loaded yet."""
        self.drain(stream_arrivals(self.spark, exports_path))
        empty_file_rows = [
            (file_id, 0, 0, 0, None, None)
            for file_id in list_empty_arrivals(self.spark, exports_path)
        ]
        if empty_file_rows:
            empty_files_df = self.spark.createDataFrame(empty_file_rows, _LOG_SCHEMA)
            unlogged_df = empty_files_df.join(
                self.load_log.read(), "file_id", "left_anti"
            )
            if not unlogged_df.isEmpty():
                self.load_log.append(unlogged_df)

    def write_batch(self, batch_df: DataFrame, tag: str) -> None:
        """Append each file's distinct valid records, then log every file, even if it has none."""
        records_df = read_records(chunk_arrivals(batch_df))
        is_valid = usable(records_df)
        log_aggs = aliased_columns(
            records="sum(IF(is_record, count, 0))",
            kept=f"sum(IF({is_valid}, count, 0))",
            distinct_kept=f"count_if({is_valid})",
            first_day=f"date(min(occ_date) FILTER (WHERE {is_valid}))",
            last_day=f"date(max(occ_date) FILTER (WHERE {is_valid}))",
        )
        with cached(records_df.groupBy(*records_df.columns).count()) as deduped_df:
            self.records.append(
                deduped_df.filter(is_valid).select("file_id", *RECORD_COLUMNS), tag
            )
            self.load_log.append(deduped_df.groupBy("file_id").agg(*log_aggs), tag)

    def result(self) -> DataFrame:
        """Return the load log, with one row per file."""
        return self.load_log.read()

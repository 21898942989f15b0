"""Streaming consumer that cleans topic records and writes them to a table exactly once."""

from __future__ import annotations

import logging
from collections import Counter
from dataclasses import dataclass, field
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from spokewatch.functions.sql import aliased_columns
from spokewatch.operators.cleaning import count_missing, parse_values, usable
from spokewatch.operators.fields import unknown_columns
from spokewatch.schema import RECORD_COLUMNS, RECORD_TYPES, ddl
from spokewatch.sources.formats import CSV
from spokewatch.sources.messages import decode_text
from spokewatch.sources.scratch import cached
from spokewatch.sources.table import DistinctTable, Table
from spokewatch.sources.topic import LOG_SCHEMA, Topic
from spokewatch.streaming.job import StreamJob

log = logging.getLogger(__name__)

DEFAULT_GROUP = "cleaner"
DEFAULT_IDLE_SECONDS = 30

_PROGRESS_SCHEMA = "group_name string, partition_id bigint, consumed bigint, kept bigint, next_offset bigint"


@dataclass
class ConsumerReport:
    """Run metrics. ``cleaned`` includes duplicates; ``missing`` counts nulls in stored rows."""

    consumed: int = 0
    unreadable: int = 0
    cleaned: int = 0
    stored: int = 0
    missing: Counter[str] = field(default_factory=Counter)


class CleaningConsumer(StreamJob):
    """Cleans and deduplicates records, regardless of how often or how late they are delivered.

    Deduplication is against the target table, so it also applies to a new consumer group. Besides
    ``records``, the job writes a CSV copy (to ``csv_output`` if given) and routes payloads that
    aren't JSON objects to the ``unreadable`` dead-letter table.

    Unless ``keep_unknown`` is false, the schema evolves: each unknown key becomes a raw string
    column, starting with the first batch that contains it. ``free_form_dates`` enables parsing of
    free-form dates in addition to the standard formats.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        group: str = DEFAULT_GROUP,
        *,
        csv_output: str | None = None,
        keep_unknown: bool = True,
        free_form_dates: bool = True,
    ) -> None:
        super().__init__(spark, output)
        self.group = group
        self.checkpoint = self.path(f"checkpoint-{quote(group, safe='')}")
        self._keep_unknown = keep_unknown
        self._free_form_dates = free_form_dates
        schema = ddl(RECORD_TYPES)
        self.records = DistinctTable(spark, self.path("records"), schema)
        self.csv_copy = Table(
            spark, csv_output or self.path("csv"), schema, file_format=CSV
        )
        self.unreadable = DistinctTable(spark, self.path("unreadable"), LOG_SCHEMA)
        self._positions = Table(spark, self.path("positions"), _PROGRESS_SCHEMA)
        self._report = ConsumerReport()

    def run(self, topic: Topic) -> ConsumerReport:
        """Consume all available messages from the group's current offsets, then stop."""
        return self.run_until_idle(topic, idle_seconds=0)

    def run_until_idle(
        self, topic: Topic, idle_seconds: float = DEFAULT_IDLE_SECONDS
    ) -> ConsumerReport:
        """Consume continuously until no message has arrived for ``idle_seconds``.

        Time spent on cleaning and writing doesn't count as idle.
        """
        self._report = ConsumerReport()
        self.drain(topic.stream(self.spark), idle_seconds)
        log.info("group %s: %s", self.group, self._report)
        return self._report

    def write_batch(self, batch_df: DataFrame, tag: str) -> None:
        """Parse the batch once, route each message to its table, then record the offsets."""
        raw_df = decode_text(batch_df, RECORD_COLUMNS, unknown=self._keep_unknown)
        with cached(parse_values(raw_df, self._free_form_dates)) as parsed_df:
            valid_count_expr = f"count_if({usable(parsed_df)})"
            counts_df = parsed_df.selectExpr(
                "count(*)", "count_if(NOT readable)", valid_count_expr
            )
            consumed_count, unreadable_count, cleaned_count = counts_df.first()
            if unreadable_count:
                dead_letter_df = parsed_df.filter("NOT readable").select(
                    batch_df.columns
                )
                self.unreadable.append_new(dead_letter_df, tag)
            if cleaned_count:
                self._store(parsed_df.filter(usable(parsed_df)), tag)
            if consumed_count:
                grouped = parsed_df.groupBy(
                    lit(self.group).alias("group_name"), "partition_id"
                )
                aggs = aliased_columns(
                    consumed="count(*)",
                    kept=valid_count_expr,
                    next_offset="max(msg_offset) + 1",
                )
                self._positions.append(grouped.agg(*aggs), tag)
        self._report.consumed += consumed_count
        self._report.unreadable += unreadable_count
        self._report.cleaned += cleaned_count

    def result(self) -> DataFrame:
        """Return the cleaned records."""
        return self.records.read()

    def progress(self) -> DataFrame:
        """Return the group's consumed count, valid count and next offset per partition."""
        offsets_df = self._positions.read().filter(col("group_name") == self.group)
        aggs = aliased_columns(
            consumed="sum(consumed)", kept="sum(kept)", next_offset="max(next_offset)"
        )
        return offsets_df.groupBy("partition_id").agg(*aggs)

    def _store(self, valid_df: DataFrame, tag: str) -> None:
        extra_columns = (
            unknown_columns(valid_df, "unknown") if self._keep_unknown else []
        )
        inserted_df = self.records.append_new(
            valid_df.select(*RECORD_COLUMNS, *extra_columns), tag
        )
        stored_count, null_counts = count_missing(inserted_df)
        if stored_count:
            self.csv_copy.append(inserted_df, tag)
        self._report.stored += stored_count
        self._report.missing.update(null_counts)

"""Deduplicate messages replayed by a producer."""

from __future__ import annotations

from pyspark.sql import DataFrame

from spokewatch.functions.sql import aliased_columns
from spokewatch.functions.text import digest
from spokewatch.operators.joins import join_lookup
from spokewatch.sources.scratch import cached
from spokewatch.sources.table import Table
from spokewatch.streaming.job import TopicJob

_COUNTS_SCHEMA = "copies bigint, first_sent timestamp_ntz, last_sent timestamp_ntz"


class ReplayDeduplicator(TopicJob):
    """Writes each distinct payload once to ``passed``, and counts its deliveries.

    Payloads are compared as exact strings and tracked by their digests, which never expire.
    """

    @property
    def passed(self) -> Table:
        """Table of distinct payloads, with delivery counts from the batch each first arrived in."""
        return Table(
            self.spark,
            self.path("passed"),
            f"digest binary, payload string, {_COUNTS_SCHEMA}",
        )

    @property
    def resends(self) -> Table:
        """Table of duplicate counts from later batches."""
        return Table(
            self.spark, self.path("resends"), f"digest binary, {_COUNTS_SCHEMA}"
        )

    def write_batch(self, batch_df: DataFrame, tag: str) -> None:
        """Append new payloads, and record counts for those seen in earlier batches."""
        payloads_df = (
            batch_df.filter("payload IS NOT NULL")
            .groupBy("payload")
            .agg(
                *aliased_columns(
                    copies="count(*)",
                    first_sent="min(sent_at)",
                    last_sent="max(sent_at)",
                )
            )
            .select(*aliased_columns(digest=digest("payload")), "*")
        )
        if not self.passed.exists(before=tag):
            self.passed.append(payloads_df, tag)
            return
        with cached(payloads_df):
            existing_df = self.passed.read(before=tag).select("digest")
            duplicates_df = join_lookup(
                existing_df, payloads_df.drop("payload"), ["digest"]
            )
            duplicate_digests_df = self.resends.append(duplicates_df, tag).select(
                "digest"
            )
            self.passed.append(
                join_lookup(payloads_df, duplicate_digests_df, ["digest"], "left_anti"),
                tag,
            )

    def result(self) -> DataFrame:
        """Return each distinct payload with its delivery count and first and last send times."""
        resend_aggs = aliased_columns(
            more="sum(copies)", earliest="min(first_sent)", latest="max(last_sent)"
        )
        total_columns = aliased_columns(
            copies="copies + coalesce(more, 0)",
            first_sent="least(first_sent, earliest)",
            last_sent="greatest(last_sent, latest)",
        )
        resends_df = self.resends.read().groupBy("digest").agg(*resend_aggs)
        return (
            self.passed.read()
            .join(resends_df, "digest", "left")
            .select("payload", *total_columns)
        )

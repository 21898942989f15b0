"""Streaming monitors for ingest quality, producer bursts and high-value bikes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, window

from spokewatch.functions.sql import all_not_null, aliased_columns
from spokewatch.operators.joins import join_lookup
from spokewatch.schema import REQUIRED_COLUMNS
from spokewatch.sources.messages import decode, decode_keyed_records
from spokewatch.sources.scratch import checkpointed
from spokewatch.sources.table import KeyedTable, Table
from spokewatch.streaming.job import AggregatingJob, TopicJob

_BURST_SCHEMA = (
    "partition_id bigint, burst_start timestamp_ntz, burst_end timestamp_ntz, messages bigint,"
    " min_offset bigint, max_offset bigint"
)
# Expressions that convert a single message to a burst, and aggregates that merge bursts.
_SINGLE_MESSAGE_BURST = {
    "burst_start": "sent_at",
    "burst_end": "sent_at",
    "messages": "1L",
    "min_offset": "msg_offset",
    "max_offset": "msg_offset",
}
_BURST_MERGE_AGGREGATES = {
    "burst_start": "min(burst_start)",
    "burst_end": "max(burst_end)",
    "messages": "sum(messages)",
    "min_offset": "min(min_offset)",
    "max_offset": "max(max_offset)",
}


class IngestStats(AggregatingJob):
    """Counts messages per hour by validation outcome."""

    table_name = "hours"
    schema = (
        "hour_start timestamp_ntz, messages bigint, unreadable bigint, no_date bigint,"
        " no_position bigint, kept bigint"
    )
    key = ("hour_start",)

    def prepare(self, messages_df: DataFrame) -> DataFrame:
        """Count each message under its first rejection reason, or as ``kept`` if it is valid."""
        is_valid = all_not_null(REQUIRED_COLUMNS)
        count_exprs = {
            "messages": "count(*)",
            "unreadable": "count_if(NOT readable)",
            "no_date": "count_if(readable AND occ_date IS NULL)",
            "no_position": f"count_if(occ_date IS NOT NULL AND NOT {is_valid})",
            "kept": f"count_if({is_valid})",
        }
        return (
            decode(messages_df, REQUIRED_COLUMNS)
            .groupBy(window("sent_at", "1 hour"))
            .agg(*aliased_columns(**count_exprs))
            .selectExpr("window.start AS hour_start", *count_exprs)
        )


class ProducerBursts(TopicJob):
    """Sessionizes each partition into bursts separated by gaps longer than ``idle_seconds``.

    Messages are pre-aggregated into tumbling windows of that length, which cannot span two bursts.
    A session window would shuffle all of a hot partition's messages to one task, whereas the
    number of tumbling windows is bounded by the batch's time range. The windows are then merged
    with only the stored bursts around that range.
    """

    idle_seconds = 30

    @property
    def bursts(self) -> KeyedTable:
        """Table of bursts. A burst merged into an earlier one gets a zero-message tombstone."""
        key = ["partition_id", "burst_start"]
        return KeyedTable(
            self.spark, self.path("bursts"), _BURST_SCHEMA, key, "messages > 0"
        )

    def write_batch(self, batch_df: DataFrame, tag: str) -> None:
        """Upsert the bursts that the batch starts, extends or merges."""
        max_gap = f"INTERVAL {self.idle_seconds} SECONDS"
        messages_df = batch_df.select(
            "partition_id", *aliased_columns(**_SINGLE_MESSAGE_BURST)
        )
        time_window = window("burst_start", f"{self.idle_seconds} seconds")
        windowed_df = messages_df.groupBy(time_window, "partition_id").agg(
            *aliased_columns(**_BURST_MERGE_AGGREGATES)
        )
        windowed_df = checkpointed(windowed_df.drop("window"))

        bounds_df = windowed_df.selectExpr(
            f"min(burst_start) - {max_gap}", f"max(burst_end) + {max_gap}"
        )
        start, end = (
            lit(ts and ts.isoformat()).cast("timestamp_ntz") for ts in bounds_df.first()
        )
        overlaps_range = (col("burst_end") >= start) & (col("burst_start") <= end)
        existing_df = self.bursts.read(before=tag, among=overlaps_range)
        intervals_df = windowed_df.selectExpr("*", "true AS is_new").union(
            existing_df.selectExpr("*", "false")
        )

        ordered_window = "PARTITION BY partition_id ORDER BY burst_start, is_new"
        preceding_window = (
            f"{ordered_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        )
        is_burst_start = f"coalesce(burst_start - max(burst_end) OVER ({preceding_window}) > {max_gap}, true)"
        over_burst = "OVER (PARTITION BY partition_id, burst)"
        merge_exprs = {
            name: f"{sql} {over_burst}" for name, sql in _BURST_MERGE_AGGREGATES.items()
        }
        merge_exprs |= {
            "burst_start": "burst_start",
            "messages": f"IF(opens, {merge_exprs['messages']}, 0)",
        }
        is_changed = f"bool_or(is_new) {over_burst} AND (opens OR NOT is_new)"
        self.bursts.upsert(
            intervals_df.select("*", *aliased_columns(opens=is_burst_start))
            .select(
                "*", *aliased_columns(burst=f"count_if(opens) OVER ({ordered_window})")
            )
            .select("partition_id", *aliased_columns(**merge_exprs, changed=is_changed))
            .filter("changed")
            .drop("changed"),
            tag,
        )

    def result(self) -> DataFrame:
        """Return one row per burst, including the last one, which may still be open."""
        return self.bursts.read()


class HighValueWindows(TopicJob):
    """Counts distinct high-value bikes per division in sliding windows over ``sent_at``.

    Distinct counts aren't additive across batches, so the job stores the bikes seen in each
    slide interval and recomputes only the windows affected by a batch.
    """

    worth_over = 1000
    step_minutes = 15
    steps_per_window = 4

    @property
    def sightings(self) -> Table:
        """Table of the high-value bikes seen in each slide interval."""
        return Table(self.spark, self.path("sightings"))

    @property
    def windows(self) -> KeyedTable:
        """Table of aggregates per window and division."""
        schema = (
            "window_start timestamp_ntz, division string, bikes bigint, max_cost double"
        )
        return KeyedTable(
            self.spark, self.path("windows"), schema, ["window_start", "division"]
        )

    def write_batch(self, batch_df: DataFrame, tag: str) -> None:
        """Append the batch's high-value bikes and recompute the affected windows."""
        inserted_df = self.sightings.append(
            decode_keyed_records(batch_df, "division", "bike_cost")
            .filter(col("bike_cost") > self.worth_over)
            .groupBy(
                window("sent_at", f"{self.step_minutes} minutes"), "division", "_id"
            )
            .agg(*aliased_columns(cost="max(bike_cost)"))
            .selectExpr("window.start AS step", "division", "_id", "cost"),
            tag,
        )
        windowed_df = self._in_windows(inserted_df)
        if self.sightings.exists(before=tag):
            affected_windows_df = windowed_df.select("window_start").distinct()
            windowed_df = join_lookup(
                self._in_windows(self._around(inserted_df)),
                affected_windows_df,
                ["window_start"],
            )
        aggs = aliased_columns(bikes="count(DISTINCT _id)", max_cost="max(cost)")
        self.windows.upsert(
            windowed_df.groupBy("window_start", "division").agg(*aggs), tag
        )

    def result(self) -> DataFrame:
        """Return one row per window and division that has high-value bikes."""
        return self.windows.read()

    def _in_windows(self, sightings_df: DataFrame) -> DataFrame:
        window_starts = ", ".join(
            f"step - {self._steps(n)}" for n in range(self.steps_per_window)
        )
        return sightings_df.selectExpr(
            "*", f"explode(array({window_starts})) AS window_start"
        )

    def _around(self, inserted_df: DataFrame) -> DataFrame:
        """Read sightings that may share a window with ``inserted_df``, pruning older files."""
        margin = self._steps(self.steps_per_window - 1)
        bounds_df = inserted_df.selectExpr(
            f"string(min(step) - {margin})", f"string(max(step) + {margin})"
        )
        start, end = (lit(bound).cast("timestamp_ntz") for bound in bounds_df.first())
        return self.sightings.read().filter(col("step").between(start, end))

    def _steps(self, num_steps: int) -> str:
        return f"INTERVAL {num_steps * self.step_minutes} MINUTES"

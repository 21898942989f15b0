"""Streaming jobs that track record versions, ordered by send time rather than arrival time."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from spokewatch.functions.measures import RECOVERED, STOLEN_COUNT, percent
from spokewatch.functions.sql import aliased_columns
from spokewatch.operators.joins import join_lookup
from spokewatch.operators.merge import latest
from spokewatch.operators.ranks import with_previous
from spokewatch.schema import RECORD_TYPES, ddl
from spokewatch.sources.messages import SENDING_ORDER, decode_keyed_records
from spokewatch.sources.scratch import checkpointed
from spokewatch.sources.table import KeyedTable, Table
from spokewatch.streaming.job import AggregatingJob, TopicJob

_LATEST_COLUMNS = (
    "_id",
    "event_unique_id",
    "occ_date",
    "division",
    "bike_make",
    "bike_cost",
    "status",
    "lat_wgs84",
    "long_wgs84",
)


class LatestRecords(AggregatingJob):
    """Maintains the latest version and delivery count of each record."""

    table_name = "records"
    schema = ddl(
        {name: RECORD_TYPES[name] for name in _LATEST_COLUMNS}
        | {"sent_at": "timestamp_ntz", "deliveries": "bigint"}
    )
    key = ("_id",)

    def prepare(self, messages_df: DataFrame) -> DataFrame:
        """Take all values, including nulls, from each record's latest message."""
        records_df = decode_keyed_records(messages_df, *_LATEST_COLUMNS)
        versions_df = records_df.select(*_LATEST_COLUMNS, *SENDING_ORDER)
        latest_df = latest(versions_df, self.key, SENDING_ORDER, deliveries="count(*)")
        return latest_df.drop("partition_id", "msg_offset")


class LiveDivisionRecovery(AggregatingJob):
    """Incrementally updates the division recovery report from each record's latest version."""

    table_name = "records"
    schema = "_id bigint, division string, status string"
    key = ("_id",)

    @property
    def report(self) -> Table:
        """Report table as of the latest batch."""
        schema = (
            "division string, total_thefts bigint, recovered bigint, still_stolen bigint,"
            " recovery_rate_percent double"
        )
        return Table(self.spark, self.path("report"), schema)

    def prepare(self, messages_df: DataFrame) -> DataFrame:
        """Return the latest division and status of each record."""
        records_df = decode_keyed_records(messages_df, "division", "status")
        versions_df = records_df.select("_id", "division", "status", *SENDING_ORDER)
        return latest(versions_df, self.key, SENDING_ORDER).drop(*SENDING_ORDER)

    def store(self, updates_df: DataFrame, tag: str) -> None:
        """Retract the previous versions of updated records from the report and add the new ones."""
        current_df = self.table.upsert(updates_df, tag)
        previous_df = self.table.lookup(current_df.select("_id"), before=tag)
        deltas_df = current_df.selectExpr("*", "1L AS sign").union(
            previous_df.selectExpr("*", "-1L")
        )
        count_exprs = {
            "total_thefts": "sign",
            "recovered": "IF(status = 'RECOVERED', sign, 0)",
            "still_stolen": "IF(status = 'STOLEN', sign, 0)",
        }
        self.report.replace(
            deltas_df.filter("division IS NOT NULL")
            .select("division", *aliased_columns(**count_exprs))
            .union(self.report.read(before=tag).select("division", *count_exprs))
            .groupBy("division")
            .agg(*aliased_columns(**{name: f"sum({name})" for name in count_exprs}))
            .filter("total_thefts > 0")
            .select(
                "*",
                *aliased_columns(
                    recovery_rate_percent=percent("recovered", "total_thefts")
                ),
            ),
            tag,
        )

    def result(self) -> DataFrame:
        """Return one row per division that has records."""
        return self.report.read()


class StatusChanges(TopicJob):
    """Logs every message whose status differs from the previous message for the same record.

    A late-arriving message is inserted in send order, so it can create, update or cancel the
    change logged for the next message. The job therefore stores the full status history and
    re-evaluates the records that appear in each batch.
    """

    @property
    def statuses(self) -> Table:
        """Status history table, with one row per valid message."""
        return Table(self.spark, self.path("statuses"))

    @property
    def changes(self) -> KeyedTable:
        """Table of changes. A cancelled change gets a tombstone with equal old and new statuses."""
        schema = (
            "partition_id bigint, msg_offset bigint, _id bigint, old_status string,"
            " new_status string, sent_at timestamp_ntz, previous_sent_at timestamp_ntz"
        )
        key = ["partition_id", "msg_offset"]
        return KeyedTable(
            self.spark, self.path("changes"), schema, key, "old_status <> new_status"
        )

    def write_batch(self, batch_df: DataFrame, tag: str) -> None:
        """Upsert status changes for the batch's messages and their immediate successors."""
        statuses_df = decode_keyed_records(batch_df, "status").filter("status <> ''")
        inserted_df = self.statuses.append(
            statuses_df.select("_id", "status", *SENDING_ORDER), tag
        )
        history_df = inserted_df.selectExpr("*", "true AS is_new")
        if self.statuses.exists(before=tag):
            affected_ids_df = inserted_df.select("_id").distinct()
            existing_df = join_lookup(
                self.statuses.read(before=tag), affected_ids_df, ["_id"], "left_semi"
            )
            history_df = history_df.union(existing_df.selectExpr("*", "false"))
        lagged_df = with_previous(
            history_df,
            keys=["_id"],
            order=SENDING_ORDER,
            # A producer may give all its messages the same timestamp, so bucket by offset too.
            buckets=[
                "sent_at, partition_id, msg_offset div 65536",
                "date(sent_at), hour(sent_at), minute(sent_at)",
            ],
            values=["status", "sent_at", "is_new"],
        )
        self.changes.upsert(
            lagged_df.filter(
                "IF(is_new, status <> previous.status, previous.is_new)"
            ).selectExpr(
                "partition_id",
                "msg_offset",
                "_id",
                "previous.status AS old_status",
                "status AS new_status",
                "sent_at",
                "previous.sent_at AS previous_sent_at",
            ),
            tag,
        )

    def result(self) -> DataFrame:
        """Return one row per message that changed a status."""
        return self.changes.read()


class RecoveryAlerts(TopicJob):
    """Emits one alert per bike reported recovered in the topic but still stolen in ``thefts``."""

    def __init__(self, thefts: DataFrame, output: str) -> None:
        super().__init__(thefts.sparkSession, output)
        self.thefts = thefts
        schema = (
            "_id bigint, notified_at timestamp_ntz, stolen_on date, stored_value double"
        )
        self.alerts = KeyedTable(self.spark, self.path("alerts"), schema, ["_id"])

    @cached_property
    def open_cases(self) -> DataFrame:
        """Records still marked as stolen, materialized once on first access."""
        case_aggs = aliased_columns(
            is_open=f"{STOLEN_COUNT} > 0 AND {RECOVERED} = 0",
            stolen_on="date(min(occ_date))",
            stored_value="double(max(bike_cost))",
        )
        cases_df = self.thefts.filter("_id IS NOT NULL").groupBy("_id").agg(*case_aggs)
        table = Table(self.spark, self.path("open_cases"))
        return table.replace(cases_df.filter("is_open").drop("is_open"))

    def write_batch(self, batch_df: DataFrame, tag: str) -> None:
        """Upsert alerts. A late-arriving message can only move ``notified_at`` earlier."""
        recovered_df = checkpointed(
            decode_keyed_records(batch_df, "status")
            .filter("status = 'RECOVERED'")
            .groupBy("_id")
            .agg(*aliased_columns(notified_at="min(sent_at)"))
        )
        existing_alerts_df = self.alerts.lookup(recovered_df.select("_id"))
        self.alerts.upsert(
            join_lookup(self.open_cases, recovered_df, ["_id"])
            .join(
                existing_alerts_df.selectExpr("_id", "notified_at AS known"),
                "_id",
                "left",
            )
            .filter("coalesce(notified_at < known, true)")
            .select("_id", "notified_at", "stolen_on", "stored_value"),
            tag,
        )

    def result(self) -> DataFrame:
        """Return one row per record with an alert."""
        return self.alerts.read()

"""The message topic between the producer and consumers, backed by Kafka or a Parquet directory.

Both backends are read as rows of ``partition_id``, ``msg_offset``, ``sent_at`` and ``payload``.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from spokewatch.functions.sql import aliased_columns
from spokewatch.sources import files
from spokewatch.sources.dataset import table_path, has_fewer_splits_than_cores

LOG_SCHEMA = (
    "partition_id bigint, msg_offset bigint, sent_at timestamp_ntz, payload string"
)

# Starting offset for each partition, or None to start from the earliest.
Offsets = Mapping[int, int | None]

_KAFKA_SCHEME = "kafka://"
_KAFKA_EARLIEST = -2


class Topic(Protocol):
    """An append-only log of unkeyed messages."""

    def publish(self, messages: DataFrame) -> None:
        """Append rows of ``payload`` and ``origin``, blocking until all are written."""

    def partitions(self, spark: SparkSession) -> list[int]:
        """Return the log's sorted partition IDs."""

    def read(self, spark: SparkSession, starts: Offsets | None = None) -> DataFrame:
        """Read the current messages as a batch, optionally from the offsets in ``starts``."""

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream messages, starting from the earliest."""


@dataclass(frozen=True)
class FolderTopic:
    """A log stored as Parquet files. ``files_per_batch`` limits the micro-batch size."""

    path: str
    files_per_batch: int = 10_000

    def publish(self, messages: DataFrame) -> None:
        """Append messages, one partition per task, with offsets above the log's current maximum."""
        spark = messages.sparkSession
        start_offset = 0
        if files.glob_paths(spark, self.path):
            (start_offset,) = (
                self._scan(spark).selectExpr("coalesce(max(msg_offset) + 1, 0)").first()
            )
        row_in_task = "monotonically_increasing_id() - shiftleft(bigint(spark_partition_id()), 33)"
        metadata_columns = aliased_columns(
            partition_id="bigint(spark_partition_id())",
            msg_offset=f"{start_offset} + {row_in_task}",
            sent_at=_to_utc_ntz("current_timestamp()"),
        )
        messages.select(*metadata_columns, "payload", "origin").write.mode(
            "append"
        ).parquet(self.path)

    def partitions(self, spark: SparkSession) -> list[int]:
        """Return the sorted IDs of non-empty partitions."""
        partitions_df = self._scan(spark).select("partition_id").distinct()
        return sorted(row.partition_id for row in partitions_df.collect())

    def read(self, spark: SparkSession, starts: Offsets | None = None) -> DataFrame:
        """Read the current messages. Predicate pushdown skips offsets before ``starts``."""
        df = self._scan(spark)
        if starts is not None:
            predicates = [
                f"partition_id = {partition}"
                + ("" if offset is None else f" AND msg_offset >= {offset}")
                for partition, offset in starts.items()
            ]
            df = df.filter(_any_of(predicates))
        return (
            df.repartition(spark.sparkContext.defaultParallelism)
            if has_fewer_splits_than_cores(df)
            else df
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream messages, starting from the oldest file."""
        static_df = self._scan(spark)
        stream_df = (
            spark.readStream.schema(LOG_SCHEMA)
            .options(maxFilesPerTrigger=self.files_per_batch, maxFileAge="36500d")
            .parquet(files.to_stream_path(spark, self.path))
        )
        num_partitions = spark.sparkContext.defaultParallelism
        return (
            stream_df.repartition(num_partitions)
            if has_fewer_splits_than_cores(static_df)
            else stream_df
        )

    def _scan(self, spark: SparkSession) -> DataFrame:
        files.require_path(spark, self.path)
        return spark.read.schema(LOG_SCHEMA).parquet(self.path)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. The session needs the ``spark-sql-kafka-0-10`` connector."""

    servers: str
    name: str
    messages_per_batch: int = 500_000_000

    def publish(self, messages: DataFrame) -> None:
        """Publish messages at least once. The consumer removes duplicates from task retries."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "kafka.acks": "all",
            "topic": self.name,
        }
        to_kafka_rows(messages).write.format("kafka").options(**options).save()

    def partitions(self, spark: SparkSession) -> list[int]:
        """Return the topic's sorted partition IDs, using the connector's Kafka admin client."""
        config = {"bootstrap.servers": self.servers}
        admin = spark._jvm.org.apache.kafka.clients.admin.AdminClient.create(config)
        try:
            description = (
                admin.describeTopics([self.name]).allTopicNames().get()[self.name]
            )
            return sorted(info.partition() for info in description.partitions())
        finally:
            admin.close()

    def read(self, spark: SparkSession, starts: Offsets | None = None) -> DataFrame:
        """Read the currently retained messages. Offsets before ``starts`` are not fetched."""
        options = self.options(spark, starts)
        return from_kafka_rows(spark.read.format("kafka").options(**options).load())

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream messages, starting from the earliest retained offsets."""
        options = self.options(spark) | {
            "maxOffsetsPerTrigger": str(self.messages_per_batch)
        }
        return from_kafka_rows(
            spark.readStream.format("kafka").options(**options).load()
        )

    def options(
        self, spark: SparkSession, starts: Offsets | None = None
    ) -> dict[str, str]:
        """Build the Kafka source options for reading from the offsets in ``starts``."""
        # minPartitions lets several tasks read a hot Kafka partition in parallel.
        min_partitions = str(spark.sparkContext.defaultParallelism)
        options = {
            "kafka.bootstrap.servers": self.servers,
            "minPartitions": min_partitions,
        }
        if starts is None:
            return options | {"subscribe": self.name, "startingOffsets": "earliest"}
        offsets = {
            partition: _KAFKA_EARLIEST if offset is None else max(offset, 0)
            for partition, offset in starts.items()
        }
        return options | {
            "assign": json.dumps({self.name: list(starts)}),
            "startingOffsets": json.dumps({self.name: offsets}),
            # A consumer group's offset may precede the earliest offset the brokers still retain.
            "failOnDataLoss": "false",
        }


def open_topic(location: str) -> Topic:
    """Open a Kafka topic for ``kafka://host:port[,host:port]/name``, or else a folder topic."""
    if not location.startswith(_KAFKA_SCHEME):
        return FolderTopic(location)
    servers, _, name = location.removeprefix(_KAFKA_SCHEME).partition("/")
    if not servers or not name:
        raise ValueError(f"expected {_KAFKA_SCHEME}host:port/topic, got {location}")
    return KafkaTopic(servers, name)


def dataset_topic(data_dir: str) -> Topic:
    """Open the message log stored in the data directory."""
    return FolderTopic(table_path(data_dir, "topic_messages"))


def to_kafka_rows(messages: DataFrame) -> DataFrame:
    """Convert messages to the Kafka sink schema, with ``origin`` as a record header."""
    headers = "array(struct('origin' AS key, binary(origin) AS value))"
    return messages.select(*aliased_columns(value="binary(payload)", headers=headers))


def from_kafka_rows(df: DataFrame) -> DataFrame:
    """Convert Kafka source rows to the message log schema."""
    return df.select(
        *aliased_columns(
            partition_id="bigint(`partition`)",
            msg_offset="`offset`",
            sent_at=_to_utc_ntz("`timestamp`"),
            payload="string(value)",
        )
    )


def _any_of(conditions: Sequence[str]) -> str:
    """Combine ``conditions`` with OR, using a balanced tree to limit expression depth."""
    if len(conditions) < 2:
        return conditions[0] if conditions else "false"
    mid = len(conditions) // 2
    return f"({_any_of(conditions[:mid])} OR {_any_of(conditions[mid:])})"


def _to_utc_ntz(timestamp_expr: str) -> str:
    return f"timestampadd(MICROSECOND, unix_micros({timestamp_expr}), TIMESTAMP_NTZ '1970-01-01')"

"""Base classes for streaming jobs with checkpointing and idempotent writes."""

from __future__ import annotations

import time
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession

from spokewatch.session import overridden
from spokewatch.sources import files
from spokewatch.sources.scratch import short_lived_copies
from spokewatch.sources.table import KeyedTable
from spokewatch.sources.topic import Topic

# Polling interval while a job waits for new input.
POLL_SECONDS = 0.5

_STATE_SETTINGS = {
    # State is never evicted, so it is kept on disk rather than on the executors' heaps.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """Base class for jobs that store their tables and checkpoint under ``output``.

    Spark commits offsets only after a batch has been written, and retries failed batches.
    Every write carries the batch's tag, so a retry skips the writes that already completed.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.spark = spark
        self.output = str(output)
        self.checkpoint = self.path("checkpoint")

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, tag: str) -> None:
        """Write one micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result over all input processed so far."""

    def path(self, name: str) -> str:
        """Return the path of ``name`` under the job's output directory."""
        return files.join(self.output, name)

    def drain(self, stream_df: DataFrame, idle_seconds: float = 0) -> None:
        """Process all available data in ``stream_df`` in micro-batches, raising if a write fails.

        With ``idle_seconds``, keep polling until no data arrives for that long after a write.
        """
        idle_since = time.monotonic()

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            nonlocal idle_since
            # Batch IDs restart with a new checkpoint, so the query ID keeps tags unique.
            query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            with short_lived_copies(self.spark):
                self.write_batch(batch_df, f"{query_id}-{batch_id}")
            idle_since = time.monotonic()

        polling_trigger = {"processingTime": f"{POLL_SECONDS} seconds"}
        writer = (
            stream_df.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**polling_trigger if idle_seconds else {"availableNow": True})
            .foreachBatch(process_batch)
        )
        with overridden(self.spark, _STATE_SETTINGS):
            query = writer.start()
        try:
            if not idle_seconds:
                query.awaitTermination()
            idle_since = time.monotonic()
            while not query.awaitTermination(POLL_SECONDS):
                polled_at = time.monotonic()
                query.processAllAvailable()
                if polled_at - idle_since >= idle_seconds:
                    break
        finally:
            query.stop()


class TopicJob(StreamJob):
    """Base class for jobs that consume the topic."""

    def prepare(self, messages_df: DataFrame) -> DataFrame:
        """Transform the message stream before it is written. Defaults to a no-op."""
        return messages_df

    def run(self, topic: Topic) -> None:
        """Process all available messages since the last checkpoint, then stop."""
        self.drain(self.prepare(topic.stream(self.spark)))


class AggregatingJob(TopicJob):
    """Base class for streaming aggregations backed by Spark's state store.

    Each batch contains the updated groups, and is upserted by ``key`` into ``table``.
    """

    output_mode = "update"
    table_name: str
    schema: str
    key: tuple[str, ...]

    @property
    def table(self) -> KeyedTable:
        """Target table for the aggregated rows."""
        return KeyedTable(self.spark, self.path(self.table_name), self.schema, self.key)

    def write_batch(self, batch_df: DataFrame, tag: str) -> None:
        """Write the updated groups."""
        if self.table.has_write(tag):
            # Force evaluation of an already written batch, or the state store won't advance.
            batch_df.write.format("noop").mode("append").save()
        self.store(batch_df, tag)

    def store(self, updates_df: DataFrame, tag: str) -> None:
        """Upsert the groups updated by a batch."""
        self.table.upsert(updates_df, tag)

    def result(self) -> DataFrame:
        """Return the current row for each group."""
        return self.table.read()

"""Resume a consumer group from its committed offsets."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from spokewatch.functions.sql import aliased_columns
from spokewatch.operators.cleaning import usable
from spokewatch.schema import RECORD_COLUMNS, RECORD_TYPES, ddl
from spokewatch.sources import files
from spokewatch.sources.messages import decode
from spokewatch.sources.scratch import cached, checkpointed
from spokewatch.sources.table import DistinctTable, KeyedTable
from spokewatch.sources.topic import Topic


class GroupConsumer:
    """Cleans the messages that a consumer group has not read yet.

    Stores the cleaned ``records`` and its own offsets (``positions``) under ``output``. For each
    partition, a stored offset takes precedence over the commits passed to :meth:`run`.
    """

    def __init__(self, spark: SparkSession, output: str, group: str) -> None:
        self.spark = spark
        self.group = group
        self.records = DistinctTable(
            spark, files.join(output, "records"), ddl(RECORD_TYPES)
        )
        self.positions = KeyedTable(
            spark,
            files.join(output, "positions"),
            "group_name string, partition_id bigint, next_offset bigint",
            key=["group_name", "partition_id"],
        )

    def run(self, topic: Topic, commits: DataFrame) -> DataFrame:
        """Consume from the group's current offsets, and return the progress on each partition.

        The latest commit on a partition is used even if an earlier one has a higher offset, since
        that is how a group is rewound. Offsets advance only after the records are written, so a
        failed run's messages are reprocessed (at-least-once) and the table deduplicates them.
        """
        committed_offsets = dict(self._starts(commits).collect())
        start_offsets = {
            partition: committed_offsets.get(partition)
            for partition in topic.partitions(self.spark)
        }
        records = decode(topic.read(self.spark, start_offsets).drop("sent_at"))
        is_usable = usable(records)
        metrics = aliased_columns(
            read="count(*)", usable=f"count_if({is_usable})", last="max(msg_offset)"
        )
        with cached(records):
            partition_stats = checkpointed(
                records.groupBy("partition_id").agg(*metrics)
            )
            if not partition_stats.isEmpty():
                self.records.append_new(
                    records.filter(is_usable).select(*RECORD_COLUMNS)
                )
                next_offsets = partition_stats.selectExpr(
                    "partition_id", "last + 1 AS next_offset"
                )
                self.positions.upsert(
                    next_offsets.select(lit(self.group).alias("group_name"), "*")
                )

        offset_columns = {
            "partition_id": list(start_offsets),
            "resumed_from": list(start_offsets.values()),
        }
        offset_table = pa.table(
            offset_columns, pa.schema(dict.fromkeys(offset_columns, pa.int64()))
        )
        progress_columns = aliased_columns(
            consumed="coalesce(read, 0)",
            kept="coalesce(usable, 0)",
            next_offset="coalesce(last + 1, resumed_from)",
        )
        partitions = self.spark.createDataFrame(offset_table).join(
            partition_stats, "partition_id", "left"
        )
        return partitions.select(*offset_columns, *progress_columns)

    def _starts(self, commits: DataFrame) -> DataFrame:
        columns = ("group_name", "partition_id", "next_offset")
        external_offsets = commits.selectExpr(*columns, "false AS own", "commit_id")
        stored_offsets = self.positions.read().selectExpr(*columns, "true", "0L")
        return (
            external_offsets.union(stored_offsets)
            .filter(col("group_name") == self.group)
            .groupBy("partition_id")
            .agg(
                *aliased_columns(
                    resumed_from="max_by(next_offset, struct(own, commit_id))"
                )
            )
        )

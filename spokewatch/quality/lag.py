"""Consumer group lag metrics for the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, explode

from spokewatch.functions.sql import aliased_columns
from spokewatch.operators.joins import join_lookup
from spokewatch.sources.scratch import checkpointed


def group_lag(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute lag per consumer group and partition, plus group totals with a null ``partition_id``.

    Lag is measured from the latest commit; without one, the whole partition is unread. Messages
    are counted because offsets have gaps. The age of the oldest unread message is relative to the
    topic's latest message, not wall-clock time.
    """
    committed_offsets = checkpointed(
        commits.groupBy("group_name", "partition_id").agg(
            *aliased_columns(next_offset="max_by(next_offset, commit_id)")
        )
    )
    backlog = (
        join_lookup(messages, committed_offsets, ["partition_id"])
        .filter("msg_offset >= next_offset")
        .groupBy("group_name", "partition_id")
        .agg(*aliased_columns(unread="count(*)", oldest="min(sent_at)"))
    )
    partition_stats = checkpointed(
        messages.groupBy("partition_id").agg(
            *aliased_columns(
                held="count(*)", earliest="min(sent_at)", latest="max(sent_at)"
            )
        )
    )
    group_names = committed_offsets.agg(collect_set("group_name")).scalar()
    latest_sent_at = partition_stats.agg(F.max("latest")).scalar()
    partitions_with_groups = partition_stats.withColumns(
        {"groups": group_names, "now": latest_sent_at}
    )

    oldest_sent_at = "min(IF(next_offset IS NULL, earliest, oldest))"
    metrics = aliased_columns(
        next_offset="IF(grouping(partition_id) = 0, max(next_offset), NULL)",
        unread="sum(IF(next_offset IS NULL, held, coalesce(unread, 0)))",
        oldest_sent_at=oldest_sent_at,
        oldest_age_seconds=f"(max(now) - {oldest_sent_at}) div INTERVAL 1 SECOND",
    )
    keys = ["group_name", "partition_id"]
    return (
        partitions_with_groups.withColumn("group_name", explode("groups"))
        .join(committed_offsets, keys, "left")
        .join(backlog, keys, "left")
        .groupingSets([keys, ["group_name"]], *keys)
        .agg(*metrics)
    )

"""Publish the records of CSV exports to the topic."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession

from spokewatch.functions.parsing import parse_json_map
from spokewatch.functions.sql import aliased_columns
from spokewatch.operators.fields import build_name_index, extract_fields
from spokewatch.sources.exports import read_chunks
from spokewatch.sources.messages import encode
from spokewatch.sources.topic import FolderTopic, Topic

log = logging.getLogger(__name__)


def publish_exports(spark: SparkSession, path: str, topic: Topic) -> int:
    """Publish each record of the exports at ``path`` as a JSON message, and return the count.

    Records are not cleaned or filtered, so the topic holds the raw source data. Raises
    ``FileNotFoundError`` if there is nothing at ``path``.
    """
    observation = Observation()
    topic.publish(
        encode(read_chunks(spark, path)).observe(
            observation, *aliased_columns(sent="count(*)")
        )
    )
    sent_count = observation.get["sent"]
    log.info("published %d messages from %s", sent_count, path)
    return sent_count


def describe_published(spark: SparkSession, topic: FolderTopic) -> DataFrame:
    """Return each message in a topic directory with its origin, record ID and size."""
    messages = spark.read.schema("origin string, payload string").parquet(topic.path)
    parsed = messages.select(
        "*", *aliased_columns(entries=parse_json_map("payload"))
    ).select(
        "origin",
        "payload",
        *aliased_columns(
            field_count="size(entries)",
            value_chars="bigint(length(array_join(map_values(entries), '')))",
            names=build_name_index("map_keys(entries)"),
            texts="map_values(entries)",
        ),
    )
    return extract_fields(parsed, ["_id"]).withColumnRenamed("_id", "record_id")

"""Test table storage, the scratch directory and message topics."""

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from spokewatch.schema import SchemaError
from spokewatch.sources import files
from spokewatch.sources.dataset import read_path
from spokewatch.sources.scratch import materialize, scratch_path, short_lived_copies
from spokewatch.sources.table import KeyedTable, Table
from spokewatch.sources.topic import (
    FolderTopic,
    KafkaTopic,
    from_kafka_rows,
    open_topic,
    to_kafka_rows,
)
from tests.compare import assert_same_rows, final_plan, rows

SCHEMA = "key int, value string"


def test_appends_accumulate_until_table_is_replaced(spark, tmp_path):
    table = Table(spark, tmp_path / "odd [name] 100%", SCHEMA, partition_by="key")
    assert rows(table.read()) == []
    table.append(spark.createDataFrame([(1, "a")], SCHEMA))
    table.append(spark.createDataFrame([], SCHEMA))
    table.append(spark.createDataFrame([(None, "b")], SCHEMA))
    snapshot_df = table.read()
    table.replace(table.read().filter("key = 1"))

    assert rows(read_path(spark, table.path)) == [(1, "a")]
    assert_same_rows(snapshot_df, [(1, "a"), (None, "b")])
    assert len(table.unused_folders()) == 3


def test_tagged_write_is_idempotent(spark, tmp_path):
    table = Table(spark, tmp_path, SCHEMA)
    table.append(spark.createDataFrame([(1, "first")], SCHEMA), "batch-0")
    retry_df = table.append(spark.createDataFrame([(1, "again")], SCHEMA), "batch-0")
    assert rows(retry_df) == rows(table.read()) == [(1, "first")]
    assert rows(table.read(before="batch-0")) == []


def test_reads_ignore_failed_and_uncommitted_writes(spark, tmp_path):
    table = Table(spark, tmp_path)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.append(spark.range(1))
    with pytest.raises(PySparkException):
        table.replace(spark.range(9).filter("assert_true(id < 8) IS NULL"))
    # Simulate a job that wrote its data files but stopped before committing.
    spark.range(5).write.parquet(str(tmp_path / "commit=0000000007_append_"))
    table.append(spark.range(1, 2))
    assert_same_rows(table.read(), [(0,), (1,)])


def test_append_checks_only_latest_commit_marker(spark, tmp_path, monkeypatch):
    table = Table(spark, tmp_path)
    checked_paths = []
    is_file = files.is_file
    for batch_id in range(3):
        table.append(spark.range(1), f"batch-{batch_id}")
    monkeypatch.setattr(
        files, "is_file", lambda *args: checked_paths.append(args[1]) or is_file(*args)
    )
    table.append(spark.range(1), "batch-3")
    assert [Path(marker).parent.name for marker in checked_paths] == [
        "commit=0000000003_append_batch-2"
    ]


def test_append_rejects_directory_with_unrelated_files(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "plain"))
    with pytest.raises(ValueError, match="other files"):
        Table(spark, tmp_path / "plain").append(spark.range(1))
    assert read_path(spark, str(tmp_path / "plain")).count() == 3


def test_append_allows_new_columns_but_rejects_type_changes(spark, tmp_path):
    table = Table(spark, tmp_path)
    table.append(spark.range(1))
    with pytest.raises(SchemaError, match="id:bigint"):
        table.append(spark.range(1).selectExpr("string(id) AS id"))
    table.append(spark.range(1).selectExpr("'x' AS commit", "id + 1 AS id"))
    assert_same_rows(read_path(spark, table.path), [(0, None), (1, "x")])


def test_later_upserts_override_earlier_ones_across_compaction(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, SCHEMA, ["key"])
    table.upsert(
        spark.createDataFrame([(1, "a"), (2, "b"), (None, "c")], SCHEMA), "one"
    )
    table.upsert(spark.createDataFrame([(1, None), (None, "d")], SCHEMA), "two")
    table.compact(max_commits=1)
    table.upsert(spark.createDataFrame([(2, "e")], SCHEMA), "three")

    assert_same_rows(read_path(spark, table.path), [(1, None), (2, "e"), (None, "d")])
    keys_df = spark.createDataFrame([(1,), (1,), (9,)], "key int")
    assert rows(table.lookup(keys_df)) == [(1, None)]
    assert rows(table.lookup(keys_df, before="two")) == [(1, "a")]


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(
        uri.startswith(checkpoint_uri)
        for uri in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_cleanup_deletes_only_files_created_in_context(spark, tmp_path):
    retained_df = materialize(spark.range(3))
    with short_lived_copies(spark):
        temp_paths = [
            Path(uri.removeprefix("file://"))
            for uri in materialize(retained_df).inputFiles()
        ]
        assert temp_paths and all(path.exists() for path in temp_paths)
    files.delete_early(spark, str(tmp_path))
    assert not any(path.exists() for path in temp_paths)
    assert retained_df.count() == 3 and tmp_path.exists()


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        master="yarn", applicationId="app", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(sparkContext=context, conf={}), "step")


def test_folder_topic_offsets_are_unique_per_partition(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    messages_df = spark.range(0, 50, 1, 3).selectExpr(
        "string(id) AS payload", "'file' AS origin"
    )
    topic.publish(messages_df)
    topic.publish(messages_df)
    assert (
        topic.read(spark).select("partition_id", "msg_offset").distinct().count() == 100
    )


def test_topic_read_uses_per_partition_starting_offsets(spark, tmp_path, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    topic = FolderTopic(str(tmp_path / "topic"))
    starting_offsets = {0: 2, 1: None, 2: 99}
    topic.publish(
        spark.range(0, 9, 1, 3).selectExpr("string(id) AS payload", "'file' AS origin")
    )
    unread_df = topic.read(spark, starting_offsets).select("payload")
    assert topic.partitions(spark) == [0, 1, 2]
    assert_same_rows(unread_df, "2345")
    assert "GreaterThanOrEqual(msg_offset,99)" in final_plan(unread_df)

    options = KafkaTopic("one:9092", "bikes").options(spark, starting_offsets)
    assert options["assign"] == '{"bikes": [0, 1, 2]}' and "subscribe" not in options
    assert options["startingOffsets"] == '{"bikes": {"0": 2, "1": -2, "2": 99}}'


def test_open_topic_infers_topic_type_from_location():
    assert open_topic("kafka://one:9092,two:9092/bikes") == KafkaTopic(
        "one:9092,two:9092", "bikes"
    )
    assert open_topic("topics/bikes") == FolderTopic("topics/bikes")
    with pytest.raises(ValueError):
        open_topic("kafka://one:9092")


def test_messages_round_trip_through_kafka_connector_schema(spark):
    sent_df = to_kafka_rows(
        spark.createDataFrame([('{"é": "🚲"}', "7")], ["payload", "origin"])
    )
    headers_type = "array<struct<key:string,value:binary>>"
    assert sent_df.dtypes == [("value", "binary"), ("headers", headers_type)]
    received_df = sent_df.selectExpr(
        "*",
        "3 AS `partition`",
        "9L AS `offset`",
        "TIMESTAMP '2025-03-09 02:30:00Z' AS `timestamp`",
    )
    assert rows(from_kafka_rows(received_df)) == [
        (3, 9, datetime(2025, 3, 9, 2, 30), '{"é": "🚲"}')
    ]

"""Test that batching, arrival order, restarts and failed writes don't affect streaming results."""

import random
import time
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from spokewatch.operators.fields import with_extra_fields
from spokewatch.sources.dataset import read_path, read_thefts
from spokewatch.sources.topic import FolderTopic
from spokewatch.streaming import monitors, records, sql_checks
from spokewatch.streaming.consumer import CleaningConsumer
from spokewatch.streaming.replay import ReplayDeduplicator
from tests import samples
from tests.compare import assert_matches_sql, assert_same_rows, rows
from tests.samples import BASE_SENT_AT, make_message, raw, make_theft


class FakeTopic:
    """A file-backed topic that tests publish messages to, one batch at a time."""

    def __init__(self, folder):
        folder.mkdir()
        self.folder = folder
        self.topic = FolderTopic(str(folder), files_per_batch=1)

    def deliver(self, *messages):
        filename = f"{len(list(self.folder.iterdir()))}.parquet"
        pq.write_table(
            samples.table("topic_messages", messages), self.folder / filename
        )
        return self.topic


@pytest.fixture
def feed(tmp_path):
    return FakeTopic(tmp_path / "topic")


def contents(folder):
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


@pytest.mark.parametrize(
    ("job", "statement", "table"),
    [
        (CleaningConsumer, "CONSUME_CLEAN_STORE", "records"),
        (ReplayDeduplicator, "STREAM_REPLAY_FILTER", None),
        (monitors.IngestStats, "STREAM_INGEST_STATS", "hours"),
        (monitors.ProducerBursts, "STREAM_PRODUCER_BURSTS", "bursts"),
        (monitors.HighValueWindows, "STREAM_HIGH_VALUE_WINDOWS", "windows"),
        (records.LatestRecords, "STREAM_LATEST_RECORDS", "records"),
        (records.LiveDivisionRecovery, "STREAM_DIVISION_RECOVERY", "report"),
        (records.StatusChanges, "STREAM_STATUS_CHANGES", "changes"),
        (records.RecoveryAlerts, "STREAM_RECOVERY_ALERTS", "alerts"),
    ],
)
def test_stream_matches_batch_sql_after_out_of_order_messages_and_crash(
    spark,
    awkward,
    awkward_dir,
    tmp_path,
    feed,
    interrupted,
    settings,
    job,
    statement,
    table,
):
    settings({"spark.sql.shuffle.partitions": "2"})
    source = read_thefts(spark, awkward_dir) if job is records.RecoveryAlerts else spark
    messages = list(awkward["topic_messages"])
    random.Random(5).shuffle(messages)

    def restart():
        job_instance = job(source, tmp_path / "output")
        job_instance.run(feed.topic)
        return job_instance

    feed.deliver(*messages[:250])
    restart()
    feed.deliver(*messages[250:400])
    interrupted(restart, after_writes=1)
    feed.deliver()
    feed.deliver(*messages[400:])
    result_df = restart().result()
    if table:
        assert_same_rows(read_path(spark, str(tmp_path / "output" / table)), result_df)
    if job is CleaningConsumer:
        result_df = with_extra_fields(result_df)
    assert_matches_sql(result_df, getattr(sql_checks, statement), awkward_dir)


def test_consumer_reports_metrics_writes_csv_and_quarantines_malformed_messages(
    spark, tmp_path, feed
):
    # The payloads are synthetic; the last is deliberately truncated.
    payloads = [
        raw(status="a, b"),
        raw(status=" A, B"),
        raw(status=""),
        raw(occ_date="?"),
        '{"_id',
    ]
    topic = feed.deliver(
        *(make_message(offset, payload) for offset, payload in enumerate(payloads))
    )
    consumer = CleaningConsumer(
        spark, tmp_path / "output", csv_output=str(tmp_path / "lake")
    )
    report = consumer.run(topic)

    assert (report.consumed, report.unreadable, report.cleaned, report.stored) == (
        5,
        1,
        3,
        2,
    )
    assert (report.missing["division"], report.missing["status"]) == (2, 0)
    assert rows(consumer.unreadable.read()) == [(0, 4, BASE_SENT_AT, '{"_id')]
    assert_same_rows(consumer.csv_copy.read(), consumer.result())
    for csv_path in (tmp_path / "lake").rglob("*.csv"):
        assert csv_path.read_text().startswith("_id,event_unique_id,")


def test_consumer_adds_unknown_keys_as_columns_and_parses_free_form_dates(
    spark, tmp_path, feed
):
    extra_fields = {
        "WARD CODE": "lost",
        "Ward Code": " w7",
        "payload": 1.5,
        "a.b`": None,
        "commit": "",
    }
    payload = raw(occ_date="3rd of May 2019, 5pm") | extra_fields
    feed.deliver(make_message(0, raw()), make_message(1, raw(occ_date="May 2019")))
    consumer = CleaningConsumer(spark, tmp_path / "output")
    consumer.run(feed.topic)
    consumer.run(
        feed.deliver(
            make_message(2, payload), make_message(3, raw() | {"ward_code": None})
        )
    )

    assert consumer.result().columns[-4:] == ["a.b`", "commit", "payload", "ward_code"]
    assert_same_rows(
        with_extra_fields(consumer.result()).select("occ_date", "extra_fields"),
        [
            (datetime(2019, 5, 3, 17), "commit=;payload=1.5;ward_code= w7"),
            (datetime(2020, 7, 1), ""),
        ],
    )
    assert_same_rows(consumer.csv_copy.read(), consumer.result())


def test_idle_timeout_excludes_batch_processing_time(spark, tmp_path, feed):
    class SlowConsumer(CleaningConsumer):
        def write_batch(self, batch, tag):
            """Delay the first write past the idle timeout and publish another message."""
            if not self.records.exists():
                time.sleep(1.5)
                feed.deliver(make_message(7, None))
            super().write_batch(batch, tag)

    consumer = SlowConsumer(spark, tmp_path / "output")
    start_time = time.monotonic()
    assert consumer.run_until_idle(feed.topic, 1).consumed == 0
    assert time.monotonic() - start_time >= 1 and not consumer.records.exists()
    consumer.run_until_idle(feed.deliver(make_message(0, raw())), 1)
    assert rows(consumer.progress()) == [(0, 2, 1, 8)]


def test_idle_run_and_new_consumer_group_leave_existing_records_unchanged(
    spark, tmp_path, feed
):
    output_dir = tmp_path / "output"
    CleaningConsumer(spark, output_dir).run(
        feed.deliver(make_message(0, raw()), make_message(1, None))
    )
    original_mtimes = contents(output_dir)
    assert CleaningConsumer(spark, output_dir).run(feed.topic).consumed == 0
    assert contents(output_dir) == original_mtimes

    new_consumer = CleaningConsumer(spark, output_dir, group="second/group")
    report = new_consumer.run(feed.deliver(make_message(2, raw(_id="2"))))
    assert (report.consumed, report.stored) == (3, 1)
    assert_same_rows(new_consumer.csv_copy.read().select("_id"), [(1,), (2,)])
    assert new_consumer.unreadable.read().count() == 1


def test_messages_are_reprocessed_after_failed_write(
    spark, tmp_path, feed, interrupted
):
    consumer = CleaningConsumer(spark, tmp_path / "output")
    topic = feed.deliver(make_message(0, raw()))
    interrupted(lambda: consumer.run(topic), after_writes=0)
    assert consumer.result().count() == 0
    assert consumer.run(topic).stored == 1


def test_late_message_merges_bursts_at_exact_gap_limit(spark, tmp_path, feed):
    job = monitors.ProducerBursts(spark, tmp_path / "output")
    job.run(
        feed.deliver(
            make_message(0, None, seconds=0), make_message(1, None, seconds=60)
        )
    )
    assert job.result().count() == 2
    job.run(feed.deliver(make_message(2, None, seconds=30)))
    assert rows(job.result()) == [
        (0, BASE_SENT_AT, BASE_SENT_AT + timedelta(seconds=60), 3, 0, 2)
    ]


def test_batch_rewrites_only_affected_bursts(spark, tmp_path, feed):
    job = monitors.ProducerBursts(spark, tmp_path / "output")
    job.run(feed.deliver(*(make_message(n, None, seconds=100 * n) for n in range(9))))
    job.run(
        feed.deliver(
            make_message(9, None, seconds=110), make_message(10, None, seconds=710)
        )
    )
    last_commit_df = job.bursts.rows_of(job.bursts.commits()[-1:])
    assert_same_rows(
        last_commit_df.select("min_offset", "max_offset"), [(1, 9), (7, 10)]
    )
    assert job.result().count() == 9


def test_late_message_with_earlier_timestamp_supersedes_status_change(
    spark, tmp_path, feed
):
    job = records.StatusChanges(spark, tmp_path / "output")
    job.run(
        feed.deliver(
            make_message(0, raw(status="stolen")),
            make_message(1, raw(status="found"), 600),
        )
    )
    assert rows(job.result().select("msg_offset")) == [(1,)]
    job.run(feed.deliver(make_message(2, raw(status="found"), 300)))
    assert rows(job.result().select("msg_offset")) == [(2,)]


def test_replay_does_not_write_duplicate_alert(spark, tmp_path, feed):
    job = records.RecoveryAlerts(
        samples.thefts(spark, [make_theft(_id=1)]), tmp_path / "output"
    )
    job.run(feed.deliver(make_message(0, raw(status="recovered"))))
    job.run(feed.deliver(make_message(1, raw(status="recovered"), seconds=99)))
    assert spark.read.parquet(job.alerts.path).count() == 1


def test_streaming_preserves_session_config(spark, tmp_path, feed):
    original_conf = spark.conf.getAll
    monitors.IngestStats(spark, tmp_path / "output").run(
        feed.deliver(make_message(0, None))
    )
    assert spark.conf.getAll == original_conf

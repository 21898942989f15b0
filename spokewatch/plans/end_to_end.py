"""Run the end-to-end pipeline: exports, topic, cleaned table, reporting table, dashboard."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession

from spokewatch.dashboard.views import create_master_view
from spokewatch.functions.measures import RECOVERED, THEFT_COUNT
from spokewatch.functions.sql import aliased_columns
from spokewatch.plans.producer import publish_exports
from spokewatch.plans.reporting_table import ReportingTable
from spokewatch.schema import RECORD_COLUMNS, REPORTING_NAMES
from spokewatch.sources import files
from spokewatch.sources.dataset import table_path
from spokewatch.sources.table import Table
from spokewatch.sources.topic import FolderTopic, Topic
from spokewatch.streaming.consumer import CleaningConsumer

log = logging.getLogger(__name__)

_LOADED_COMMIT_TAG_PREFIX = "cleaned-"


@dataclass(frozen=True)
class PipelineResult:
    """The dashboard totals and the number of rows each stage processed in this run."""

    totals: DataFrame
    stage_rows: dict[str, int]


def run_pipeline(
    spark: SparkSession,
    exports: str,
    output: str,
    topic: Topic | None = None,
    *,
    keep_unknown: bool = False,
    free_form_dates: bool = False,
) -> PipelineResult:
    """Run every stage on the files at ``exports``, storing all state under ``output``.

    Safe to rerun after a failure at any stage. The records are republished, but the consumer and
    the load are both idempotent, so the result is the same. ``output`` becomes a data directory
    that the reports can read. ``keep_unknown`` and ``free_form_dates`` are passed to the consumer;
    unknown columns are not propagated beyond the cleaned table.
    """
    topic = topic or FolderTopic(table_path(output, "topic_messages"))
    published_count = publish_exports(spark, exports, topic)

    consumer = CleaningConsumer(
        spark,
        files.join(output, "cleaned"),
        keep_unknown=keep_unknown,
        free_form_dates=free_form_dates,
    )
    consumer_stats = consumer.run(topic)

    reporting = ReportingTable(spark, table_path(output, "thefts"))
    loaded_count = _load_new_commits(consumer.records, reporting)

    master_view = create_master_view(spark, reporting.name)
    totals = master_view.groupBy("occ_year", "division", "season", "time_of_day").agg(
        *aliased_columns(theft_count=THEFT_COUNT, recovered=RECOVERED)
    )
    stage_rows = {
        "published": published_count,
        "consumed": consumer_stats.consumed,
        "stored": consumer_stats.stored,
        "loaded": loaded_count,
        "master_view": master_view.count(),
    }
    log.info("rows per stage: %s", stage_rows)
    return PipelineResult(totals, stage_rows)


def _load_new_commits(cleaned: Table, reporting: ReportingTable) -> int:
    """Incrementally load ``cleaned``, using the last load's commit tag as the high-water mark."""
    tags = (commit.tag for commit in reporting.table.newest_first())
    loaded_commits = (
        int(tag.removeprefix(_LOADED_COMMIT_TAG_PREFIX))
        for tag in tags
        if _LOADED_COMMIT_TAG_PREFIX in tag
    )
    high_water_mark = next(loaded_commits, 0)
    pending_commits = sorted(
        takewhile(
            lambda commit: commit.number > high_water_mark, cleaned.newest_first()
        )
    )
    if not pending_commits:
        reporting.create(cleaned.rows_of([]).withColumnsRenamed(REPORTING_NAMES))
        return 0
    records = cleaned.rows_of(pending_commits)
    # Records that differ only in an unknown column are duplicates in the reporting table.
    is_distinct = len(records.columns) == len(RECORD_COLUMNS)
    tag = f"{_LOADED_COMMIT_TAG_PREFIX}{pending_commits[-1].number}"
    return reporting.load(records.select(*RECORD_COLUMNS), tag, is_distinct).count()

"""Tests for batch job validation, idempotency and failure recovery."""

import re
from datetime import datetime

import pytest

from spokewatch.operators import merge
from spokewatch.operators.cleaning import clean
from spokewatch.plans import archive, history, sql_checks
from spokewatch.plans.analysis import AnalysisSettings, run_reports
from spokewatch.plans.cleaner import CleaningReport, clean_into
from spokewatch.plans.database import ReportingDatabase
from spokewatch.plans.group_consumer import GroupConsumer
from spokewatch.plans.reporting_table import ReportingTable
from spokewatch.reports.divisions import division_recovery
from spokewatch.schema import SchemaError, YearRange
from spokewatch.sources.dataset import read_path, read_table, read_thefts
from spokewatch.sources.table import DistinctTable, Table
from spokewatch.sources.topic import dataset_topic
from tests import samples
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    connect,
    final_plan,
    rows,
)


@pytest.fixture
def thefts(spark, awkward_dir):
    return read_thefts(spark, awkward_dir)


@pytest.fixture
def staged(spark, awkward_dir):
    return read_table(spark, awkward_dir, "staged_thefts")


def cast_cost_to_double(df):
    return df.withColumn("bike_cost", df["bike_cost"].cast("double"))


def test_cleaning_normalizes_names_skips_missing_and_keeps_unknown_columns(
    spark, tmp_path
):
    columns = [" Occ Date", "Bike Cost", "Ward.Code", "GEOMETRY"]
    raw_df = spark.createDataFrame(
        [
            ("7/1/2020", "x", " w1", "a"),
            ("2020-07-01", "", " w1", "b"),
            ("", "5", "w2", "c"),
        ],
        columns,
    )
    table = Table(spark, tmp_path)
    null_counts = {"occ_date": 0, "bike_cost": 1, "ward.code": 0}
    assert clean_into(raw_df, table) == CleaningReport(3, 4, 1, 3, null_counts)
    assert clean_into(raw_df.limit(0), table).raw_rows == 0
    assert rows(table.read()) == [(datetime(2020, 7, 1), None, " w1")]


def test_cleaning_reports_batch_with_no_valid_rows(spark, tmp_path):
    raw_df = spark.createDataFrame([("n/a", "STOLEN")] * 2, ["occ_date", "status"])
    table = Table(spark, tmp_path)
    assert clean_into(raw_df, table) == CleaningReport(
        2, 2, 0, 2, {"occ_date": 0, "status": 0}
    )
    assert table.read().isEmpty()


def test_cleaning_metrics_match_stored_rows(spark, awkward_dir, tmp_path):
    table = Table(spark, tmp_path)
    report = clean_into(read_table(spark, awkward_dir, "export_rows"), table)
    stored = table.read().toArrow()
    assert report.cleaned_rows == len(stored) > 0
    assert report.missing == {
        name: stored[name].null_count for name in stored.column_names
    }


def test_empty_strings_become_null_only_when_enabled(spark):
    raw_df = spark.createDataFrame([(" ",), (None,)], "status string")
    assert_same_rows(clean(raw_df), [("",), (None,)])
    assert_same_rows(clean(raw_df, empty_as_null=True), [(None,)])


def test_cleaning_rejects_duplicate_normalized_column_names(spark):
    with pytest.raises(SchemaError, match="occ_date"):
        clean(spark.createDataFrame([("a", "b")], ["Occ Date", "occ_date "]))


def test_cleaning_is_idempotent(spark, awkward_dir, tmp_path):
    cleaned_df = Table(spark, tmp_path).replace(
        clean(read_table(spark, awkward_dir, "export_rows"))
    )
    assert_same_rows(clean(cleaned_df), cleaned_df)


def test_consumer_commits_offsets_only_after_storing_records(
    spark, awkward_dir, tmp_path, interrupted
):
    topic = dataset_topic(awkward_dir)
    commits_df = read_table(spark, awkward_dir, "group_commits")
    consumer = GroupConsumer(spark, tmp_path, "cleaner-main")
    interrupted(lambda: consumer.run(topic, commits_df), after_writes=1)
    stored_rows = rows(consumer.records.read())
    assert stored_rows and not consumer.positions.exists()

    retry_df = consumer.run(topic, commits_df)
    assert_matches_sql(retry_df, sql_checks.CONSUME_FROM_GROUP_POSITION, awkward_dir)
    no_progress_df = retry_df.selectExpr(
        "partition_id", "next_offset", "0", "0", "next_offset"
    )
    assert_same_rows(consumer.run(topic, commits_df), no_progress_df)
    assert_same_rows(consumer.records.read(), stored_rows)


def test_rearchiving_a_run_overwrites_only_that_run(spark, tmp_path):
    def archive_records(*records):
        return archive.archive_runs(
            samples.create_input_df(spark, "staged_thefts", records), str(tmp_path)
        )

    precise_values = {
        "occ_date": datetime(2024, 3, 10, 2, 30, 0, 123456),
        "latitude": 0.1 + 0.2,
    }
    assert (
        archive_records(
            samples.staged(1, 1, _id=10, **precise_values), samples.staged(2, 1, _id=20)
        )
        == 2
    )
    assert (
        archive_records(samples.staged(2, 1, _id=21), samples.staged(3, 1, _id=30)) == 2
    )
    archived_df = archive.read_archive(spark, str(tmp_path))
    assert_same_rows(archived_df.select("run_id", "_id"), [(1, 10), (2, 21), (3, 30)])
    round_trip_df = archived_df.filter("_id = 10").selectExpr(
        "occ_date", "lat_wgs84 AS latitude"
    )
    assert round_trip_df.first().asDict() == precise_values


def test_archive_detects_missing_rows(staged, tmp_path, monkeypatch):
    original_read = archive.read_archive
    monkeypatch.setattr(
        archive, "read_archive", lambda *args: original_read(*args).limit(3)
    )
    with pytest.raises(archive.ArchiveError):
        archive.archive_runs(staged, str(tmp_path))


def test_load_is_order_independent_and_idempotent(
    spark, thefts, staged, awkward_dir, tmp_path, interrupted
):
    table = ReportingTable(spark, tmp_path, name="loaded", by_year=True)
    table.create(thefts)
    interrupted(lambda: table.load(staged), after_writes=0)
    table.load(staged.filter("run_id > 2"))
    table = ReportingTable(spark, tmp_path, name="loaded")
    table.create(thefts)
    table.load(staged.filter("run_id <= 2"))
    assert table.load(staged).count() == 0
    initial_sql = "SELECT * REPLACE (bike_cost::DOUBLE AS bike_cost) FROM thefts"
    expected_sql = f"{initial_sql} UNION ALL {sql_checks.LOAD_REPORT_TABLE}"
    assert_matches_sql(
        cast_cost_to_double(spark.table("loaded")), expected_sql, awkward_dir
    )


def test_load_rejects_schema_mismatch(spark, thefts, staged, tmp_path):
    table = ReportingTable(spark, tmp_path)
    table.create(thefts.limit(1))
    invalid_inputs = {
        "status": staged.drop("status"),
        "ward": staged.selectExpr("*", "1 AS ward"),
        "occ_hour string": staged.withColumn(
            "occ_hour", staged["occ_hour"].cast("string")
        ),
        "bike_cost string": staged.withColumn(
            "bike_cost", staged["bike_cost"].cast("string")
        ),
    }
    for error_pattern, invalid_df in invalid_inputs.items():
        with pytest.raises(SchemaError, match=error_pattern):
            table.load(invalid_df)


def test_incremental_upsert_matches_full_upsert_and_is_idempotent(
    spark, thefts, staged, awkward_dir, tmp_path, interrupted
):
    table = ReportingTable(spark, tmp_path / "table")
    rejects = DistinctTable(spark, tmp_path / "rejects")
    first_run_rows = rows(
        table.upsert(staged.filter("run_id = 1"), rejects, initial=thefts)
    )
    interrupted(lambda: table.upsert(staged, rejects), after_writes=1)
    assert_same_rows(table.register(), first_run_rows)

    for batch_df in (staged.filter("run_id > 1"), staged, staged.filter("run_id = 1")):
        merged_df = cast_cost_to_double(table.upsert(batch_df, rejects))
        assert_matches_sql(merged_df, sql_checks.UPSERT_REPORT_TABLE, awkward_dir)
    assert_same_rows(rejects.read(), staged.filter("_id IS NULL"))

    inserted_df = table.load(
        samples.create_input_df(spark, "staged_thefts", [samples.staged(9, 1, _id=-1)])
    )
    assert rows(inserted_df.select("_id", "source_run")) == [(-1, None)]


@pytest.mark.parametrize(("by_year", "rewritten"), [(False, [0]), (True, [2020, 2022])])
def test_small_upsert_rewrites_only_affected_partitions(
    spark, tmp_path, by_year, rewritten
):
    def upsert_run(run_id, **values):
        run_df = samples.create_input_df(
            spark, "staged_thefts", [samples.staged(run_id, 1, **values)]
        )
        return table.upsert(
            run_df, DistinctTable(spark, tmp_path / "rejects"), initial=initial_df
        )

    year_by_id = {1: 2020, 2: 2020, 100_000: 2021, None: None}
    initial_df = samples.thefts(
        spark,
        [
            samples.make_theft(_id=key, occ_year=year)
            for key, year in year_by_id.items()
        ],
    )
    table = ReportingTable(spark, tmp_path / "table", by_year=by_year)
    upsert_run(1, _id=200_000, occ_year=2021)
    merged_df = upsert_run(2, _id=1, occ_year=2022)

    assert_same_rows(
        merged_df.select("_id", "occ_year"),
        (year_by_id | {1: 2022, 200_000: 2021}).items(),
    )
    latest_commit_dir = max((tmp_path / "table").glob("commit=*"))
    assert (
        sorted(int(part_dir.name[5:]) for part_dir in latest_commit_dir.glob("part=*"))
        == rewritten
    )


def test_load_reads_only_digests_of_stored_rows(
    spark, thefts, staged, tmp_path, monkeypatch
):
    plans, join_lookup = [], merge.join_lookup

    def join_lookup_spy(df, *args):
        plans.append(final_plan(df))
        return join_lookup(df, *args)

    monkeypatch.setattr(merge, "join_lookup", join_lookup_spy)
    table = ReportingTable(spark, tmp_path, by_year=True)
    table.create(thefts)
    table.load(staged.filter("occ_year = 2014"))
    assert re.findall("ReadSchema: struct<(.*)>", plans[0]) == ["row digest:binary"]
    assert re.search(r"PartitionFilters: \[[^]]*2014", plans[0])


def test_load_quarantines_costs_exceeding_precision_or_scale(spark, tmp_path):
    table = ReportingTable(spark, tmp_path)
    table.create(samples.thefts(spark, []))
    base_df = samples.create_input_df(
        spark, "staged_thefts", [samples.staged(1, 1)]
    ).drop("bike_cost")
    cost_expr = "explode(array(10.01D, NULL, 10.005D, 1e10D)) AS bike_cost"
    inserted_df = cast_cost_to_double(table.load(base_df.selectExpr("*", cost_expr)))
    assert_same_rows(inserted_df.select("bike_cost"), [(10.01,), (None,)])
    assert_same_rows(table.set_aside.read().select("bike_cost"), [(10.005,), (1e10,)])


def test_database_loads_are_visible_across_sessions_and_setup_is_idempotent(
    spark, tmp_path
):
    initial_df = samples.thefts(spark, [samples.make_theft(_id=1, occ_hour=8)])
    records = [samples.staged(1, line, _id=line, occ_hour=8) for line in (1, 2)]
    database = ReportingDatabase(spark, "lasting")
    for _ in range(2):
        database.set_up(str(tmp_path), initial_df)
        database.load(samples.create_input_df(spark, "staged_thefts", records))
    assert rows(spark.newSession().sql("SELECT * FROM lasting.vw_hourly_thefts")) == [
        (8, 2)
    ]


def test_history_ignores_replayed_runs_and_rejects_late_runs(
    spark, staged, awkward_dir, tmp_path
):
    table = history.history_table(spark, tmp_path)
    for run_id in (1, 2, 2, 7, 1):
        history.extend_history(staged.filter(f"run_id = {run_id}"), table)
    with pytest.raises(ValueError, match="run 5 is too late"):
        history.extend_history(staged, table)
    assert_matches_sql(
        read_path(spark, table.path), sql_checks.RECORD_HISTORY, awkward_dir
    )


def test_refreshed_view_matches_full_recompute(spark, thefts, staged, tmp_path):
    view = Table(spark, tmp_path / "view")
    history.refresh_division_view(thefts, staged, view)
    table = ReportingTable(spark, tmp_path / "table")
    merged_df = table.upsert(
        staged, DistinctTable(spark, tmp_path / "rejects"), initial=thefts
    )
    assert_same_rows(view.read(), division_recovery(merged_df).drop("still_stolen"))


def test_reports_apply_settings_and_overwrite_previous_results(
    spark, thefts, awkward_dir, tmp_path
):
    Table(spark, tmp_path / "peak_hours").replace(spark.range(99))
    settings = AnalysisSettings(
        years=YearRange(2013, 2014), top_hours=3, small_group=10**6
    )
    sizes = {
        name: size for name, *size in rows(run_reports(thefts, tmp_path, settings))
    }

    count_sql = "SELECT count(*) FROM thefts WHERE occ_year IN (2013, 2014)"
    assert sizes["thefts_by_year"] == [
        2,
        connect(awkward_dir).execute(count_sql).fetchall()[0][0],
    ]
    assert sizes["recovery_factors"] == [0, 0]
    assert read_path(spark, str(tmp_path / "peak_hours")).count() == 3
    assert read_path(spark, str(tmp_path / "recovery_factors")).count() == 0


def test_no_report_is_written_if_a_column_is_missing(thefts, tmp_path):
    with pytest.raises(SchemaError, match="bike_colour"):
        run_reports(thefts.drop("bike_colour"), tmp_path)
    assert not list(tmp_path.iterdir())

"""End-to-end CLI tests, from CSV ingestion to dashboard views."""

from datetime import datetime

import pytest

from spokewatch import cli
from spokewatch.sources.dataset import read_path, table_path
from tests.compare import QUERIES, assert_same_rows, rows

# Synthetic records: one duplicated, one recovered, and one with a missing date.
EXPORT_CSV = """ _ID,Occ Date,DIVISION,STATUS,LAT_WGS84,LONG_WGS84
1,7/1/2020,dv01,stolen,41.3,-52.3
1,2020-07-01,DV01,STOLEN,41.3,-52.3
2,2020-07-02,DV01,recovered,41.3,-52.3
3,,DV01,stolen,41.3,-52.3
"""


@pytest.fixture
def run(spark, monkeypatch, capsys):
    """Provide a helper that runs a CLI command in the test session and returns its output."""
    monkeypatch.setattr(cli, "build_session", lambda master: spark)

    def run_command(*args, status=0):
        assert cli.main([str(arg) for arg in args]) == status
        return "".join(capsys.readouterr())

    return run_command


def test_publish_consume_load_and_query_a_view(run, tmp_path):
    (tmp_path / "export.csv").write_text(EXPORT_CSV)
    run("publish", tmp_path / "export.csv", tmp_path / "topic")
    run("consume", tmp_path / "topic", tmp_path / "cleaned", "--group", "test")
    assert "added 2 records" in run(
        "load", tmp_path / "cleaned" / "records", tmp_path / "table"
    )
    output = run("sql", tmp_path / "table", "SELECT * FROM vw_division_performance")
    assert "|DV01|2|1|50.0|" in output.replace(" ", "")
    output = run("follow", "recovery", tmp_path / "topic", tmp_path / "live")
    assert "|DV01|2|1|1|50.0|" in output.replace(" ", "")


def test_clean_csv_files_directly(spark, run, tmp_path):
    (tmp_path / "export.csv").write_text(EXPORT_CSV)
    run("clean", "--csv", tmp_path / "export.csv", tmp_path / "cleaned")
    assert sorted(rows(read_path(spark, str(tmp_path / "cleaned")).select("_id"))) == [
        (1,),
        (2,),
    ]


def test_clean_csv_keeps_unknown_columns_and_skips_rules_for_missing_columns(
    spark, run, tmp_path
):
    (tmp_path / "export.csv").write_text(
        "_id,occ_date,Ward,names\n1,3 May 2019, w7,x\n2,,w8,y\n"
    )
    run(
        "clean",
        "--csv",
        "--free-form-dates",
        tmp_path / "export.csv",
        tmp_path / "cleaned",
    )
    (record,) = read_path(spark, str(tmp_path / "cleaned")).collect()
    assert record.asDict() == dict(
        _id=1, occ_date=datetime(2019, 5, 3), names="x", ward=" w7"
    )


def test_create_and_load_database(spark, run, awkward_dir, tmp_path):
    thefts, staged = (
        table_path(awkward_dir, name) for name in ("thefts", "staged_thefts")
    )
    assert "vw_master_table" in run(
        "database", "commanded", thefts, tmp_path, "--load", staged
    )
    added_count = QUERIES["load_report_table"].run(spark, awkward_dir).count()
    master_df = spark.newSession().table("commanded.vw_master_table")
    assert master_df.count() == read_path(spark, thefts).count() + added_count


def test_load_table_from_archive(spark, run, awkward_dir, tmp_path):
    staged_path = table_path(awkward_dir, "staged_thefts")
    distinct_count = (
        read_path(spark, staged_path).drop("run_id", "line_no").distinct().count()
    )
    run("archive", staged_path, tmp_path / "lake")
    output = run("load", "--archive", tmp_path / "lake", tmp_path / "table")
    assert f"added {distinct_count} records" in output


def test_create_upsert_and_report(spark, run, awkward_dir, tmp_path):
    target_path = tmp_path / "table"
    staged_path = table_path(awkward_dir, "staged_thefts")
    run("create", table_path(awkward_dir, "thefts"), target_path, "--by-year")
    run("refresh", staged_path, target_path, tmp_path / "view")
    run("upsert", staged_path, target_path, tmp_path / "rejects")
    run(
        "reports",
        target_path,
        tmp_path / "reports",
        "--years",
        2023,
        2024,
        "--top-hours",
        3,
    )

    def read_df(*path_parts):
        return read_path(spark, str(tmp_path.joinpath(*path_parts)))

    assert read_df("reports", "year_over_year").count() == 2
    assert read_df("reports", "peak_hours").count() == 3
    assert_same_rows(
        read_df("reports", "division_recovery").drop("still_stolen"), read_df("view")
    )


@pytest.mark.parametrize(
    ("command", "inputs", "result", "query"),
    [
        ("watch", ["export_files"], "load_log", "stream_new_export_files"),
        ("alert", ["topic_messages", "thefts"], "alerts", "stream_recovery_alerts"),
        ("history", ["staged_thefts"], "", "record_history"),
    ],
)
def test_job_is_idempotent_and_matches_its_query(
    spark, run, data_dir, tmp_path, command, inputs, result, query
):
    for _ in range(2):
        run(command, *(table_path(data_dir, name) for name in inputs), tmp_path)
    output_df = read_path(spark, str(tmp_path / result))
    assert not output_df.isEmpty()
    assert_same_rows(output_df, QUERIES[query].run(spark, data_dir))


def test_group_without_commits_resumes_from_earliest_offset(
    spark, run, awkward_dir, tmp_path
):
    topic, commits = (
        table_path(awkward_dir, name) for name in ("topic_messages", "group_commits")
    )
    run("resume", "--group", "newcomer", topic, commits, tmp_path / "resumed")
    run(
        "consume",
        "--no-keep-unknown",
        "--no-free-form-dates",
        topic,
        tmp_path / "consumed",
    )
    output_dfs = (
        read_path(spark, f"{tmp_path}/{job}/records") for job in ("resumed", "consumed")
    )
    assert_same_rows(*output_dfs)


def test_train_and_score_with_saved_model(spark, run, awkward_dir, tmp_path):
    thefts_path = table_path(awkward_dir, "thefts")
    run("train", thefts_path, tmp_path / "model")
    run("score", thefts_path, tmp_path / "model", tmp_path / "scored")
    scored_df = read_path(spark, str(tmp_path / "scored")).filter(
        "recovery_chance BETWEEN 0 AND 1"
    )
    assert scored_df.count() == read_path(spark, thefts_path).count()


def test_list_queries_and_write_query_output(spark, run, awkward_dir, tmp_path):
    assert len(run("list").splitlines()) == len(QUERIES)
    run("query", "peak_hours", awkward_dir, "--output", tmp_path)
    assert read_path(spark, str(tmp_path)).count() == 10


def test_missing_input_exits_with_error_message(run, tmp_path):
    assert "no input at" in run(
        "publish", tmp_path / "absent.csv", tmp_path / "topic", status=1
    )

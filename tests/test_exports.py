"""Tests for the jobs that ingest CSV exports, using Python's CSV reader as the reference."""

import csv
import io
import json
import random
from collections import Counter

import duckdb
import pyarrow as pa
import pytest

from spokewatch.functions.sql_checks import (
    RECOVERED,
    SEASON,
    TIME_OF_DAY,
    VALID_RECORD,
    cleaned,
)
from spokewatch.plans import end_to_end
from spokewatch.plans.producer import publish_exports
from spokewatch.plans.reporting_table import ReportingTable
from spokewatch.schema import EXPORT_COLUMNS, RECORD_COLUMNS
from spokewatch.sources import exports
from spokewatch.sources.topic import FolderTopic
from spokewatch.streaming.export_watch import ExportWatcher
from tests.compare import (
    QUERIES,
    assert_same_rows,
    connect,
    parametrize_data_dirs,
    rows,
)


def read_export_texts(folder):
    return dict(
        connect(folder).execute("SELECT file_id, csv_text FROM export_files").fetchall()
    )


def parse(text):
    header, *records = [
        row for row in csv.reader(io.StringIO(text, newline="")) if row
    ] or [[]]
    return header, records


def zip_with_header(header, record):
    return list(zip(header, record + [""] * len(header)))


def normalized(header):
    return [name.strip().lower().replace(" ", "_") for name in header]


def load_typed_records(texts, with_extras=False):
    """Return a DuckDB connection whose ``records`` table holds all CSV records after cleaning."""
    records = []
    for file_id, text in texts.items():
        header, csv_rows = parse(text)
        records += [
            dict(zip_with_header(normalized(header), row), file_id=file_id)
            for row in csv_rows
        ]
    for record in records:
        extra_columns = (
            sorted(set(record) - {"file_id", *EXPORT_COLUMNS}) if with_extras else []
        )
        record["extras"] = ";".join(f"{name}={record[name]}" for name in extra_columns)
    string_fields = dict.fromkeys([*RECORD_COLUMNS, "extras"], pa.string())
    schema = pa.schema({"file_id": pa.int64()} | string_fields)
    connection = duckdb.connect()
    connection.register("raw", pa.Table.from_pylist(records, schema))
    columns = ", ".join(f"{cleaned(name)} AS {name}" for name in RECORD_COLUMNS)
    return connection.execute(
        f"CREATE TABLE records AS SELECT file_id, {columns}, extras FROM raw"
    )


def compute_dashboard_totals(texts):
    dedup_sql = f"SELECT DISTINCT * EXCLUDE (file_id) FROM records WHERE {VALID_RECORD}"
    agg_sql = (
        f"SELECT occ_year, division, {SEASON}, {TIME_OF_DAY}, count(*), {RECOVERED}"
    )
    return (
        load_typed_records(texts)
        .execute(f"{agg_sql} FROM ({dedup_sql}) GROUP BY ALL")
        .fetchall()
    )


def load_log(texts):
    cursor = load_typed_records(texts).execute(
        f"""SELECT file_id, count(*), count(*) FILTER ({VALID_RECORD}),
            count(DISTINCT records) FILTER ({VALID_RECORD}), min(occ_date::DATE) FILTER ({VALID_RECORD}),
            max(occ_date::DATE) FILTER ({VALID_RECORD})
        FROM records GROUP BY 1"""
    )
    entries = {file_id: entry for file_id, *entry in cursor.fetchall()}
    return [
        (file_id, *entries.get(file_id, (0, 0, 0, None, None))) for file_id in texts
    ]


def canonicalize_json(payload):
    return json.dumps(
        json.loads(payload) if isinstance(payload, str) else payload, sort_keys=True
    )


def write_files(folder, texts):
    folder.mkdir(exist_ok=True)
    for file_id, text in texts.items():
        (folder / f"extract [{file_id}] a+b 100%.csv").write_bytes(text.encode())
    return str(folder)


@parametrize_data_dirs
def test_publishes_every_record_unchanged(spark, folder):
    expected = []
    for file_id, text in read_export_texts(folder).items():
        header, records = parse(text)
        for record in records:
            payload = dict(zip_with_header(header, record))
            record_id = dict(zip_with_header(normalized(header), record)).get("_id")
            n_chars = sum(map(len, payload.values()))
            expected.append(
                (file_id, canonicalize_json(payload), record_id, len(payload), n_chars)
            )
    published = rows(QUERIES["publish_export_files"].run(spark, folder))
    assert_same_rows(
        [(row[0], canonicalize_json(row[1]), *row[2:]) for row in published], expected
    )


@parametrize_data_dirs
def test_export_file_audit(spark, folder):
    texts, expected = read_export_texts(folder), []
    for file_id, text in texts.items():
        header, records = parse(text)
        columns = normalized(header)
        original_id = min(other_id for other_id in texts if texts[other_id] == text)
        expected.append(
            (
                file_id,
                len(header),
                len(records),
                sum(len(record) < len(header) for record in records),
                sum(len(record) > len(header) for record in records),
                ",".join(sorted(set(EXPORT_COLUMNS) - set(columns))),
                ",".join(sorted(set(columns) - set(EXPORT_COLUMNS))),
                len(set(columns)) < len(columns),
                None if original_id == file_id else original_id,
            )
        )
    assert_same_rows(QUERIES["export_file_audit"].run(spark, folder), expected)


@parametrize_data_dirs
def test_load_log(spark, folder):
    log_df = QUERIES["stream_new_export_files"].run(spark, folder)
    assert_same_rows(log_df, load_log(read_export_texts(folder)))


@parametrize_data_dirs
def test_end_to_end_pipeline(spark, folder):
    totals_df = QUERIES["files_to_dashboard"].run(spark, folder)
    assert_same_rows(totals_df, compute_dashboard_totals(read_export_texts(folder)))


def test_pipeline_recovers_from_failure_and_populates_reports(
    spark, awkward_dir, tmp_path, monkeypatch
):
    texts = read_export_texts(awkward_dir)
    input_dir = write_files(tmp_path / "inbox", texts)
    out_dir = str(tmp_path / "output")
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(ReportingTable, "load")
        end_to_end.run_pipeline(spark, input_dir, out_dir)

    result = end_to_end.run_pipeline(spark, input_dir, out_dir)
    expected = compute_dashboard_totals(texts)
    assert_same_rows(result.totals, expected)
    n_sent = sum(len(parse(text)[1]) for text in texts.values())
    n_loaded = sum(row[4] for row in expected)
    assert list(result.stage_rows.values()) == [n_sent, n_sent, 0, n_loaded, n_loaded]
    report = QUERIES["division_recovery"].run(spark, out_dir).collect()
    n_with_division = sum(row[4] for row in expected if row[1] is not None)
    assert sum(row.total_thefts for row in report) == n_with_division

    batch_sizes = []
    original_load = ReportingTable.load

    def spy_load(table, records, *options):
        batch_sizes.append(records.count())
        return original_load(table, records, *options)

    monkeypatch.setattr(ReportingTable, "load", spy_load)
    new_dir = write_files(
        tmp_path / "later", {1: "occ_date,lat_wgs84,long_wgs84\n1/1/1999,1,2"}
    )
    assert (
        end_to_end.run_pipeline(spark, new_dir, out_dir).stage_rows["master_view"]
        == n_loaded + 1
    )
    assert batch_sizes == [1]


def make_split_config(size):
    return {
        "spark.sql.files.maxPartitionBytes": str(size),
        "spark.sql.files.openCostInBytes": "1",
    }


@pytest.mark.parametrize("split_bytes", [2**20, 4000])
def test_file_parsing_is_independent_of_split_size(
    spark, awkward_dir, tmp_path, settings, split_bytes
):
    settings(make_split_config(split_bytes))
    texts = read_export_texts(awkward_dir)
    texts[1] = 'a,"b\nc"\n1,"' + "longer than a split\n\n" * 900 + '"\n2,3'
    expected = Counter(
        canonicalize_json(dict(zip_with_header(header, record)))
        for header, records in map(parse, texts.values())
        for record in records
    )
    texts[1] = "\N{BYTE ORDER MARK}" + texts[1]
    topic = FolderTopic(str(tmp_path / "topic"))
    assert (
        publish_exports(spark, write_files(tmp_path / "inbox", texts), topic)
        == expected.total()
    )
    assert (
        Counter(canonicalize_json(row.payload) for row in topic.read(spark).collect())
        == expected
    )


@pytest.mark.parametrize("split_bytes", [2**20, 61])
def test_stray_quotes_match_python_csv_at_any_split_size(
    spark, tmp_path, settings, split_bytes
):
    rng = random.Random(1)
    tokens = ['"', '"', '""', ",", ",", "x", "\n", "\r\n"]
    texts = {
        n: "a,b,c\n" + "".join(rng.choices(tokens, k=500)) + "\n" for n in range(3)
    }
    inch_mark_csv = '1,29" WHEELS,STOLEN\n2,"line one\nline two",STOLEN\n'
    texts[3] = "a,b,c\n" + (inch_mark_csv + '3,26" BMX,STOLEN\n') * 3
    texts[4] = "\n" * 300 + "a,b,c\n" + inch_mark_csv
    settings(make_split_config(split_bytes))
    records_df = exports.read_raw_records(
        exports.read_chunks(spark, write_files(tmp_path, texts))
    )
    expected = [
        (record + ["", ""])[:3] for text in texts.values() for record in parse(text)[1]
    ]
    assert_same_rows(records_df, expected)


@parametrize_data_dirs
def test_merge_preserves_unknown_columns(spark, folder):
    dedup_sql = f"SELECT DISTINCT * EXCLUDE (file_id) FROM records WHERE {VALID_RECORD}"
    expected = (
        load_typed_records(read_export_texts(folder), with_extras=True)
        .execute(dedup_sql)
        .fetchall()
    )
    assert_same_rows(QUERIES["merge_export_files"].run(spark, folder), expected)


def test_missing_input_fails_before_publishing(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="absent.csv"):
        publish_exports(
            spark, str(tmp_path / "absent.csv"), FolderTopic(str(tmp_path / "topic"))
        )
    assert not (tmp_path / "topic").exists()


def test_watcher_loads_each_file_exactly_once(
    spark, awkward_dir, tmp_path, interrupted
):
    texts = read_export_texts(awkward_dir)
    input_dir = write_files(tmp_path / "inbox", dict(list(texts.items())[:6]))
    ExportWatcher(spark, tmp_path / "out").run(input_dir)
    write_files(tmp_path / "inbox", dict(list(texts.items())[6:]))
    interrupted(
        lambda: ExportWatcher(spark, tmp_path / "out").run(input_dir), after_writes=1
    )
    watcher = ExportWatcher(spark, tmp_path / "out")
    watcher.run(input_dir)

    entries = load_log(texts)
    expected = [
        (f"file:{input_dir}/extract [{row[0]}] a+b 100%.csv", *row[1:])
        for row in entries
    ]
    assert_same_rows(watcher.result(), expected)
    assert watcher.records.read().count() == sum(row[3] for row in entries)

"""Read the publisher's CSV exports, parsing each file with its own header.

Spark's CSV source applies one header to all files and reads each multiline file in a single task.
Exports have different headers and may be very large, so this module splits them into *chunks*
instead: rows of ``file_id``, ``header`` (the file's field names) and ``lines`` (the raw text of a
subset of its records). A file without records still produces one chunk.

Exports are either CSV files, whose ``file_id`` is their path, or rows of a Parquet table with the
columns ``file_id`` and ``csv_text``. A path ending in ``.parquet`` is treated as such a table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from spokewatch.functions.sql import literal, aliased_columns
from spokewatch.functions.text import column_name
from spokewatch.operators.cleaning import parse_values
from spokewatch.operators.fields import (
    collect_column_names,
    build_name_index,
    extract_fields,
)
from spokewatch.operators.joins import join_lookup
from spokewatch.schema import RECORD_COLUMNS
from spokewatch.sources import files
from spokewatch.sources.scratch import materialize

RECORDS_PER_CHUNK = 256

# Limit the files per micro-batch to bound the list of paths collected on the driver.
FILES_PER_BATCH = 10_000

# A quote opens a quoted field only at the start of the field, and an unclosed quote extends to
# the end of the file. Lines end in LF or CRLF.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"(?!\r?\n|\z){_FIELD}(?:,{_FIELD})*+"
_ENDS_IN_QUOTES = rf'^(?:{_FIELD},)*+"{_QUOTED_TEXT}\z'

_FILE_PATH = "url_decode(replace(_metadata.file_path, '+', '%2B'))"


def read_chunks(spark: SparkSession, path: str) -> DataFrame:
    """Read all exports at ``path`` (a file, directory, glob or Parquet table) as chunks."""
    files.require_path(spark, path)
    if _is_table(path):
        return chunk_texts(spark.read.parquet(path).select("file_id", "csv_text"))
    return chunk_files(spark, [path])


def stream_arrivals(spark: SparkSession, path: str) -> DataFrame:
    """Stream the exports at ``path``. Pass each micro-batch to :func:`chunk_arrivals`."""
    files.require_path(spark, path)
    reader = spark.readStream.option("maxFilesPerTrigger", FILES_PER_BATCH)
    # Spark would otherwise skip a file that arrives with a modification time over a week old.
    reader = reader.option("maxFileAge", "36500d")
    stream_path = files.to_stream_path(spark, path)
    if _is_table(path):
        return reader.schema("file_id bigint, csv_text string").parquet(stream_path)
    file_schema = (
        "path string, modificationTime timestamp, length bigint, content binary"
    )
    return (
        reader.format("binaryFile")
        .schema(file_schema)
        .load(stream_path)
        .selectExpr("path AS file_id")
    )


def chunk_arrivals(batch_df: DataFrame) -> DataFrame:
    """Split one micro-batch from :func:`stream_arrivals` into chunks."""
    if "csv_text" in batch_df.columns:
        return chunk_texts(batch_df)
    # Deduplicate paths: Spark emits a file several times if its name looks like a glob pattern.
    paths = {files.escape_glob(row.file_id) for row in batch_df.collect()}
    return chunk_files(batch_df.sparkSession, sorted(paths))


def list_empty_arrivals(spark: SparkSession, path: str) -> list[str]:
    """Return the ``file_id`` of each zero-byte file at ``path``. Streams never emit these files."""
    return [] if _is_table(path) else files.list_empty_files(spark, path)


def chunk_texts(df: DataFrame) -> DataFrame:
    """Split each ``csv_text`` into chunks and repartition them evenly, preserving other columns."""
    other_columns = [name for name in df.columns if name != "csv_text"]
    chunk_starts = f"sequence(2, greatest(size(records), 2), {RECORDS_PER_CHUNK})"
    slices = f"transform({chunk_starts}, start -> slice(records, start, {RECORDS_PER_CHUNK}))"
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism, df.rdd.getNumPartitions()
    )
    return (
        df.select(
            *other_columns, *aliased_columns(records=_extract_records("csv_text"))
        )
        .select(
            *other_columns, *aliased_columns(header="get(records, 0)", slices=slices)
        )
        .selectExpr(
            *other_columns, "header", "posexplode_outer(slices) AS (chunk_no, lines)"
        )
        .repartition(num_partitions, "file_id", "chunk_no")
        .select(
            *other_columns,
            *aliased_columns(header=f"coalesce({_fields('header')}, array())"),
            "lines",
        )
    )


def chunk_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read UTF-8 CSV files of any size as chunks, processing each file's splits in parallel."""
    chunk_text = (
        "array_join(sort_array(collect_list(struct(split, line_no, line))).line, '')"
    )
    chunks = materialize(
        _assign_record_numbers(spark.read.text(list(paths), lineSep="\n"))
        .groupBy(
            "file_id", *aliased_columns(chunk_no=f"record_no div {RECORDS_PER_CHUNK}")
        )
        .agg(*aliased_columns(records=_extract_records(chunk_text)))
    )
    headers = (
        chunks.filter("size(records) > 0")
        .groupBy("file_id")
        .agg(
            *aliased_columns(top="min(chunk_no)", header="min_by(records[0], chunk_no)")
        )
    )
    data_lines = "IF(chunk_no = top, slice(records, 2, size(records)), records)"
    return join_lookup(chunks, headers, ["file_id"], "left").select(
        "file_id",
        *aliased_columns(
            header=f"coalesce({_fields('header')}, array())", lines=data_lines
        ),
    )


def split_records(chunks: DataFrame) -> DataFrame:
    """Explode chunks into one row of ``fields`` per record, or a null row if a file has none."""
    other_columns = [name for name in chunks.columns if name != "lines"]
    lines = chunks.selectExpr(*other_columns, "explode_outer(lines) AS line")
    return lines.select(*other_columns, *aliased_columns(fields=_fields("line")))


def read_raw_records(chunks: DataFrame) -> DataFrame:
    """Return all records as strings, using the union of the files' normalized column names.

    Short records are padded with empty strings, and columns missing from a file are null. If no
    file has a header, the result is empty and has the standard columns.
    """
    normalized_names = f"transform(header, name -> {column_name('name')})"
    columns = (
        collect_column_names(chunks.select("header").distinct(), normalized_names)
        or RECORD_COLUMNS
    )
    return extract_fields(
        _index_records(chunks.filter("size(lines) > 0")).select("names", "texts"),
        columns,
    )


def read_records(chunks: DataFrame) -> DataFrame:
    """Parse each record into typed columns, along with ``file_id`` and ``is_record``.

    A file without records produces one placeholder row with ``is_record`` false and null values.
    """
    return parse_values(extract_fields(_index_records(chunks), RECORD_COLUMNS))


def _index_records(chunks: DataFrame) -> DataFrame:
    records = split_records(
        chunks.select(
            "file_id", "lines", *aliased_columns(names=build_name_index("header"))
        )
    )
    padded_fields = "slice(concat(fields, array_repeat('', size(names) - size(fields))), 1, size(names))"
    return records.select(
        "file_id",
        "names",
        *aliased_columns(is_record="fields IS NOT NULL", texts=padded_fields),
    )


def _assign_record_numbers(text_df: DataFrame) -> DataFrame:
    """Add ``record_no`` to each line, identifying the CSV record it belongs to within its file.

    A split may start inside or outside a quoted field, so both cases are computed. A window over
    the file's splits, aggregated to one row each, then determines which case applies.
    """
    ends_in_quotes = literal(_ENDS_IN_QUOTES)
    lines = text_df.select(
        *aliased_columns(
            file_id=_FILE_PATH,
            split="_metadata.file_block_start",
            line_no="monotonically_increasing_id()",
            line="value || '\\n'",
            quoted=f"""array(value RLIKE {ends_in_quotes}, '"' || value RLIKE {ends_in_quotes})""",
        )
    )
    split_window = "OVER (PARTITION BY file_id, split ORDER BY line_no)"
    record_counts = f"array(count_if(NOT quoted[0]) {split_window}, count_if(NOT quoted[1]) {split_window})"
    lines = _accumulate_quote_state(lines, split_window).select(
        "*", *aliased_columns(ended=record_counts)
    )

    file_window = "OVER (PARTITION BY file_id ORDER BY split)"
    end_state = aliased_columns(
        quoted="max_by(quoted, line_no)", ended="max_by(ended, line_no)"
    )
    record_offset = f"sum(ended[start]) {file_window} - ended[start]"
    splits = (
        _accumulate_quote_state(
            lines.groupBy("file_id", "split").agg(*end_state), file_window
        )
        .select(
            "*", *aliased_columns(start=f"int(lag(quoted[0], 1, false) {file_window})")
        )
        .select("file_id", "split", "start", *aliased_columns(earlier=record_offset))
    )
    record_no = aliased_columns(
        record_no="earlier + ended[start] - int(NOT quoted[start])"
    )
    return join_lookup(lines, splits, ["file_id", "split"]).select("*", *record_no)


def _accumulate_quote_state(segments: DataFrame, window: str) -> DataFrame:
    """Replace each segment's ``quoted`` state with the cumulative state over ``window``.

    ``quoted`` holds two flags: whether the text ends inside a quoted field when it starts outside
    one, and when it starts inside one. Each segment thus preserves, toggles or resets the state.
    """
    flipped = f"count_if(quoted[0] AND NOT quoted[1]) {window} % 2 = 1"
    last_set = (
        f"last(IF(quoted[0] = quoted[1], quoted[0] <> flipped, NULL), true) {window}"
    )
    quoted = (
        "transform(array(false, true), start -> coalesce(last_set, start) <> flipped)"
    )
    return (
        segments.select("*", *aliased_columns(flipped=flipped))
        .select("*", *aliased_columns(last_set=last_set))
        .select(*segments.drop("quoted").columns, *aliased_columns(quoted=quoted))
    )


def _extract_records(text: str) -> str:
    return f"regexp_extract_all({text}, {literal(_RECORD)}, 0)"


def _fields(record: str) -> str:
    fields = f"regexp_extract_all(',' || {record}, {literal(f',({_FIELD})')}, 1)"
    quoted_pattern = literal(f'^"({_QUOTED_TEXT})"?')
    unescaped = f"""replace(regexp_extract(field, {quoted_pattern}, 1), '""', '"')"""
    unquoted = f"{unescaped} || regexp_replace(field, {quoted_pattern}, '')"
    return f"""transform({fields}, field -> IF(startswith(field, '"'), {unquoted}, field))"""


def _is_table(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")

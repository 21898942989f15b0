"""Profile the structure of incoming files and messages."""

from __future__ import annotations

from pyspark.sql import DataFrame

from spokewatch.functions.parsing import parse_json_map
from spokewatch.functions.sql import array_literal, aliased_columns, is_in
from spokewatch.functions.text import column_name, digest
from spokewatch.operators.joins import join_lookup
from spokewatch.schema import EXPORT_COLUMNS
from spokewatch.sources.exports import chunk_texts, split_records
from spokewatch.sources.scratch import materialize


def audit_exports(exports: DataFrame) -> DataFrame:
    """Report header problems and malformed records for each (``file_id``, ``csv_text``) row.

    For duplicate files, ``copy_of`` is the lowest file ID with the same content. File contents are
    read once and compared by hash only.
    """
    chunks = chunk_texts(
        exports.select(
            "file_id", "csv_text", *aliased_columns(content=digest("csv_text"))
        )
    )
    record_counts = aliased_columns(
        records="count(fields)",
        short_records="count_if(array_size(fields) < array_size(header))",
        long_records="count_if(array_size(fields) > array_size(header))",
    )
    file_stats = materialize(
        split_records(chunks)
        .groupBy("file_id", "content", "header")
        .agg(*record_counts)
        .select(
            "*",
            *aliased_columns(names=f"transform(header, name -> {column_name('name')})"),
        )
    )
    duplicate_groups = (
        file_stats.groupBy("content")
        .agg(*aliased_columns(original="min(file_id)", copies="count(*)"))
        .filter("copies > 1")
    )
    expected_columns = array_literal(EXPORT_COLUMNS)
    return join_lookup(file_stats, duplicate_groups, ["content"], "left").select(
        "file_id",
        *aliased_columns(header_fields="size(names)"),
        "records",
        "short_records",
        "long_records",
        *aliased_columns(
            missing_columns=f"array_join(sort_array(array_except({expected_columns}, names)), ',')",
            unknown_columns=f"array_join(sort_array(array_except(names, {expected_columns})), ',')",
            name_clash="size(array_distinct(names)) < size(names)",
            copy_of="nullif(original, file_id)",
        ),
    )


def profile_message_keys(messages: DataFrame) -> DataFrame:
    """Return each JSON payload key with its column name, counts and first and last send times.

    A key duplicated within a message is counted once, using its last value.
    """
    entries = f"reverse(map_entries({parse_json_map('payload')}))"
    key_stats = (
        messages.select("sent_at", *aliased_columns(entries=entries))
        .selectExpr("sent_at", "entries", "entries.key AS keys")
        .selectExpr("sent_at", "keys", "posexplode_outer(entries) AS (place, entry)")
        .filter("array_position(keys, entry.key) = place + 1")
        .groupBy(*aliased_columns(json_key="entry.key"))
        .agg(
            *aliased_columns(
                messages="count(*)",
                blank_values="count_if(coalesce(entry.value, '') = '')",
                first_sent="min(sent_at)",
                last_sent="max(sent_at)",
            )
        )
    )
    normalized_key = column_name("json_key")
    mapping_columns = aliased_columns(
        column_name=normalized_key, is_known=is_in(normalized_key, EXPORT_COLUMNS)
    )
    return key_stats.select(
        "json_key",
        *mapping_columns,
        "messages",
        "blank_values",
        "first_sent",
        "last_sent",
    )

"""Serialize and deserialize records as flat JSON messages that map header names to strings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from spokewatch.functions.parsing import parse_json_map
from spokewatch.functions.sql import all_not_null, aliased_columns
from spokewatch.operators.cleaning import parse_values
from spokewatch.operators.fields import build_name_index, extract_fields, unknown_fields
from spokewatch.operators.projection import evaluated_once
from spokewatch.schema import RECORD_COLUMNS, REQUIRED_COLUMNS
from spokewatch.sources.exports import split_records

# Sort key that orders messages from earliest to latest sent.
SENDING_ORDER = ("sent_at", "partition_id", "msg_offset")


def encode(chunks: DataFrame) -> DataFrame:
    """Serialize each export record to a JSON ``payload``, with its source file as ``origin``.

    Names and values are preserved verbatim. Missing trailing fields become empty strings, extra
    fields are dropped, and only the last field is kept for a duplicate header name.
    """
    is_last = "array_position(reverse(header), name) = size(header) - slot"
    field_indices = (
        f"array_compact(transform(header, (name, slot) -> IF({is_last}, slot, NULL)))"
    )
    indexed_chunks = (
        chunks.filter("size(lines) > 0")
        .select("file_id", "header", "lines", *aliased_columns(slots=field_indices))
        .select(
            "file_id",
            "slots",
            "lines",
            *aliased_columns(keys="transform(slots, slot -> header[slot])"),
        )
    )
    values = "transform(slots, slot -> coalesce(get(fields, slot), ''))"
    return evaluated_once(split_records(indexed_chunks)).select(
        *aliased_columns(
            payload=f"to_json(map_from_arrays(keys, {values}))",
            origin="string(file_id)",
        )
    )


def decode_text(
    messages: DataFrame, columns: Sequence[str], unknown: bool = False
) -> DataFrame:
    """Extract ``columns`` as raw strings and flag payloads that are JSON objects as ``readable``.

    Keys map to columns the same way file headers do. Non-string values are returned as JSON text.
    The payload is retained only for malformed messages. If ``unknown`` is true, an ``unknown``
    column lists the fields that match no standard column.
    """
    other_columns = [name for name in messages.columns if name != "payload"]
    parsed_df = messages.select(
        "*", *aliased_columns(entries=parse_json_map("payload"))
    )
    decoded_columns = aliased_columns(
        payload="IF(entries IS NULL, payload, NULL)",
        readable="entries IS NOT NULL",
        names=build_name_index("map_keys(entries)"),
        texts="map_values(entries)",
    )
    if unknown:
        decoded_columns += aliased_columns(unknown=unknown_fields("entries"))
    return extract_fields(parsed_df.select(*other_columns, *decoded_columns), columns)


def decode(messages: DataFrame, columns: Sequence[str] = RECORD_COLUMNS) -> DataFrame:
    """Like :func:`decode_text`, with the columns cleaned and typed. No message is dropped."""
    return parse_values(decode_text(messages, columns))


def decode_keyed_records(messages: DataFrame, *columns: str) -> DataFrame:
    """Decode messages with non-null ``_id`` and required columns, also extracting ``columns``."""
    required_columns = ("_id", *REQUIRED_COLUMNS)
    extra_columns = [name for name in columns if name not in required_columns]
    return decode(messages, (*required_columns, *extra_columns)).filter(
        all_not_null(required_columns)
    )

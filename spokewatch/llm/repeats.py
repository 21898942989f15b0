"""Exact substring deduplication of a corpus using suffix sorting.

A *window* is the first ``length`` bytes of a suffix. Identical windows select the same anchor, and
the q-gram at that anchor is their bucket key. This partitions the corpus's suffix array into
buckets that can be refined independently. Consecutive windows with the same anchor are grouped into
a *run*, giving about one row per 150 bytes instead of one per byte. Bytes are joined in only for
runs that share a bucket with a different run; tasks then sort them by bucket-pointer refinement.

Word-level repeated passages are found with the same sort, after encoding each word as a fixed-width
hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_set,
    expr,
    get,
    greatest,
    lit,
    md5,
    sort_array,
    struct,
    substring,
    unhex,
    zip_with,
)
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from spokewatch.functions.sql import aliased_columns
from spokewatch.llm.batches import lengths_to_offsets, byte_view, iter_rows
from spokewatch.llm.expressions import let, null_to_empty, prefix_scan
from spokewatch.llm.frames import (
    limit_arrow_batch_size,
    map_rows,
    row_key,
    written,
    materialize_with_cleanup,
)
from spokewatch.llm.suffixes import (
    ANCHOR_BYTES,
    MAX_ANCHOR_BLOCK_BYTES,
    MAX_BLOCK_BYTES,
    select_anchors,
    find_repeated_positions,
)

# Buckets above this size are split using longer q-grams before they are sorted.
MAX_BUCKET_BYTES = MAX_BLOCK_BYTES // 2
# Small buckets are sorted together, in blocks that fit in the CPU cache.
BLOCK_BYTES = 2**15
# Number of hash bytes used to encode each word.
WORD_BYTES = 6

_WINDOW_COLUMNS = ("row_key", "first", "windows")


def remove_repeats(
    docs: DataFrame, length: int = 400, passage_words: int | None = None
) -> DataFrame:
    """Remove every substring of ``length`` bytes that occurs more than once in the corpus.

    Texts are compared as UTF-8 bytes. All occurrences are removed, including overlapping ones and
    repeats within a document. Matches never cross document boundaries. Returns one row per input
    row: ``doc_id``, ``n_bytes``, ``removed`` (merged byte spans with ``start`` and exclusive
    ``end``) and ``kept`` (the remaining bytes, as binary because a span may split a character).

    A repeated passage of many short words can fall below the byte threshold. Setting
    ``passage_words`` adds a ``passages`` column covering every repeated sequence of that many words,
    removed or not, as merged word spans with ``start`` and exclusive ``end``. Words are split on
    ASCII whitespace and compared by 48-bit hashes.

    Null text is treated as empty, and text shorter than ``length`` is unchanged. Ids are ignored
    when matching: they may be null, and a duplicate row counts as another occurrence of its text.
    Empty input returns an empty DataFrame.
    """
    max_length = MAX_ANCHOR_BLOCK_BYTES // 2
    if not ANCHOR_BYTES <= length <= max_length:
        raise ValueError(f"length must be from {ANCHOR_BYTES} to {max_length}")
    if passage_words is not None and not 2 <= passage_words <= max_length // WORD_BYTES:
        raise ValueError(f"passage_words must be from 2 to {max_length // WORD_BYTES}")
    texts = docs.select(
        "doc_id", row_key(), null_to_empty("text").cast("binary").alias("bytes")
    )
    keyed_texts = texts.drop("doc_id")
    extra_columns = []
    if passage_words is not None:
        passages = materialize_with_cleanup(
            docs.sparkSession,
            lambda: _find_repeated_passages(keyed_texts, passage_words),
        )
        texts = texts.join(passages, "row_key", "left")
        extra_columns.append(coalesce("passages", array()).alias("passages"))
    windows = _find_repeated_windows(
        keyed_texts.filter(f"length(bytes) >= {length}"), length
    )
    removed_spans = _merge_spans(
        windows, "first", f"first + windows + {length - 1}", "removed"
    )
    removed = coalesce("removed", array())
    return texts.join(written(removed_spans), "row_key", "left").select(
        "doc_id",
        F.length("bytes").cast("long").alias("n_bytes"),
        removed.alias("removed"),
        let(col("bytes"), lambda data: _remove_spans(data, removed)).alias("kept"),
        *extra_columns,
    )


def _find_repeated_passages(texts: DataFrame, passage_words: int) -> DataFrame:
    """Return each text's ``passages``: word spans covered by repeats of ``passage_words`` words."""

    def encode_words(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, text in rows:
            hashes = np.fromiter(map(xxh3_64_intdigest, text.split()), "<u8")
            if len(hashes) >= passage_words:
                yield key, hashes.view(np.uint8).reshape(-1, 8)[
                    :, :WORD_BYTES
                ].tobytes()

    encoded = map_rows(texts, encode_words, "row_key binary, bytes binary")
    # Only windows aligned to a word hash boundary represent whole words.
    first_word = f"int((first + {WORD_BYTES - 1}) div {WORD_BYTES})"
    last_word = f"int((first + windows - 1) div {WORD_BYTES})"
    windows = _find_repeated_windows(encoded, passage_words * WORD_BYTES).filter(
        f"{first_word} <= {last_word}"
    )
    return _merge_spans(
        windows, first_word, f"{last_word} + {passage_words}", "passages"
    )


def _merge_spans(windows: DataFrame, start: str, end: str, name: str) -> DataFrame:
    """Merge each text's overlapping or adjacent ``[start, end)`` spans into array column ``name``."""
    span = expr(f"named_struct('start', {start}, 'end', {end})")
    merged = let(sort_array(collect_set(span)), _merged)
    return windows.groupBy("row_key").agg(merged.alias(name))


def _find_repeated_windows(texts: DataFrame, length: int) -> DataFrame:
    """Find ranges of repeated windows, as ``row_key``, byte offset ``first`` and count ``windows``."""
    qgram_length = max(ANCHOR_BYTES, length // 4)
    runs = _build_anchored_runs(texts, length, qgram_length)
    num_offsets = length - qgram_length + 1
    results = []
    while True:
        duplicates, candidates = _separate_duplicate_runs(written(runs), length)
        if "bytes" not in candidates.columns:
            candidates = _attach_run_bytes(candidates, texts, length)
        candidates = written(candidates)
        within_limit = col("bucket_bytes") <= MAX_BUCKET_BYTES
        results += [
            duplicates,
            _find_repeats_by_suffix_sort(candidates.filter(within_limit), length),
        ]
        if candidates.filter(~within_limit).isEmpty():
            return reduce(DataFrame.union, results)
        num_offsets = max(1, num_offsets // 4)
        runs = _split_runs(candidates.filter(~within_limit), length, num_offsets)


def _build_anchored_runs(texts: DataFrame, length: int, qgram_length: int) -> DataFrame:
    """Split texts into runs, each with a bucket key, content digest and anchor offset (``lead``).

    For identical runs within a block, the first holds the total in ``copies`` and the rest hold 0.
    """
    stride = MAX_ANCHOR_BLOCK_BYTES - length

    def build_block_runs(
        block: np.ndarray, bounds: np.ndarray, keys: pa.Array
    ) -> pa.RecordBatch:
        num_windows = len(block) - length + 1
        anchors = select_anchors(block, num_windows, length - qgram_length + 1)
        anchor_changes = np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
        edges = np.unique(
            np.concatenate([anchor_changes, bounds, bounds - length + 1]).clip(
                0, num_windows
            )
        )
        text_idx = np.searchsorted(bounds, edges[:-1], "right") - 1
        in_bounds = edges[:-1] + length <= bounds[text_idx + 1]
        starts, stops, text_idx = (
            edges[:-1][in_bounds],
            edges[1:][in_bounds],
            text_idx[in_bounds],
        )

        raw = block.tobytes()
        run_bytes = (
            raw[start : stop + length - 1]
            for start, stop in zip(starts.tolist(), stops.tolist())
        )
        digests = pa.array(map(xxh3_128_digest, run_bytes), pa.binary())
        copies, keep_idx = _collapse_runs(digests, text_idx)
        windows, starts, text_idx = (
            np.add.reduceat(stops - starts, keep_idx),
            starts[keep_idx],
            text_idx[keep_idx],
        )
        qgrams = (raw[pos : pos + qgram_length] for pos in anchors[starts].tolist())
        return pa.record_batch(
            {
                "row_key": keys.take(text_idx),
                "first": pa.array(starts - bounds[text_idx], pa.int32()),
                "windows": pa.array(windows, pa.int32()),
                "lead": pa.array(anchors[starts] - starts, pa.int32()),
                "bucket": np.fromiter(map(xxh3_64_intdigest, qgrams), np.uint64).view(
                    np.int64
                ),
                "digest": digests.take(keep_idx),
                "copies": copies[keep_idx],
            }
        )

    def generate_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = byte_view(batch["bytes"])
            for base in range(0, len(data) - length + 1, stride):
                first, last = (
                    np.searchsorted(bounds, [base, base + stride], "right") - 1
                )
                block = data[base : base + stride + length - 1]
                yield build_block_runs(
                    block, bounds[first : last + 2] - base, batch["row_key"][first:]
                )

    position_fields = "row_key binary, first int, windows int, lead int"
    schema = f"{position_fields}, bucket long, digest binary, copies long"
    return limit_arrow_batch_size(texts).mapInArrow(generate_runs, schema)


def _collapse_runs(
    digests: pa.Array, text: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each run's copy count and the indices left after merging adjacent zero-count runs.

    Periodic text produces one run per period, which would otherwise skew a single bucket.
    """
    digest_ids = digests.dictionary_encode().indices.to_numpy()
    _, first_idx, counts = np.unique(digest_ids, return_index=True, return_counts=True)
    copies = np.zeros(len(digest_ids), np.int64)
    copies[first_idx] = counts
    merge_with_previous = (
        (copies == 0) & (np.roll(copies, 1) == 0) & (text == np.roll(text, 1))
    )
    return copies, np.flatnonzero(~merge_with_previous)


def _separate_duplicate_runs(
    runs: DataFrame, length: int
) -> tuple[DataFrame, DataFrame]:
    """Return the exact duplicate runs, and the distinct runs in buckets that still need sorting.

    Identical runs are partially aggregated before the shuffle, so a passage costs one row per task
    regardless of how many documents contain it.
    """
    local_duplicates = runs.filter("copies = 0")
    runs = runs.filter("copies > 0")
    shared_buckets = (
        runs.groupBy("bucket")
        .agg(*aliased_columns(size="sum(copies)"))
        .filter("size > 1")
    )
    runs = written(
        runs.join(written(shared_buckets.select("bucket")), "bucket", "semi")
    )
    representative = F.min(struct(*runs.drop("copies").columns))
    distinct_runs = written(
        runs.groupBy("digest")
        .agg(F.sum("copies").alias("copies"), representative.alias("run"))
        .select("copies", "run.*")
    )
    unresolved_buckets = written(
        distinct_runs.groupBy("bucket")
        .agg(
            *aliased_columns(
                kinds="count(*)",
                fewest="min(copies)",
                size=f"sum(windows + {length - 1})",
            )
        )
        .filter("kinds > 1 AND fewest = 1")
        .select("bucket", col("size").alias("bucket_bytes"))
    )
    duplicates = runs.join(distinct_runs.filter("copies > 1"), "digest", "semi").select(
        *_WINDOW_COLUMNS
    )
    return duplicates.union(
        local_duplicates.select(*_WINDOW_COLUMNS)
    ), distinct_runs.join(unresolved_buckets, "bucket")


def _attach_run_bytes(runs: DataFrame, texts: DataFrame, length: int) -> DataFrame:
    run_bytes = expr(f"substring(bytes, first + 1, windows + {length - 1})")
    return (
        texts.join(runs, "row_key")
        .withColumn("bytes", run_bytes)
        .dropDuplicates(["digest"])
    )


def _split_runs(runs: DataFrame, length: int, num_offsets: int) -> DataFrame:
    """Split runs so that each covers at most ``num_offsets`` distinct anchor offsets.

    The windows in each resulting run share ``length - num_offsets + 1`` bytes, and that longer
    q-gram determines their new bucket. With one offset it is the whole window, so splitting
    terminates.
    """
    band = f"explode(sequence((lead - windows + 1) div {num_offsets}, lead div {num_offsets})) AS band"
    banded = runs.selectExpr("*", band).selectExpr(
        "*", f"int(band * {num_offsets}) AS low"
    )
    high = f"least(lead, low + {num_offsets - 1})"
    windows = f"{high} - greatest(lead - windows + 1, low) + 1"
    qgram = f"substring(bytes, lead - low + 1, {length - num_offsets + 1})"
    split_columns = aliased_columns(
        first=f"first + lead - {high}",
        windows=windows,
        lead=high,
        copies="1L",
        bucket=f"xxhash64(bucket, low, {qgram})",
        bytes=f"substring(bytes, lead - {high} + 1, {windows} + {length - 1})",
    )
    return banded.select("row_key", *split_columns).withColumn(
        "digest", unhex(md5("bytes"))
    )


def _find_repeats_by_suffix_sort(runs: DataFrame, length: int) -> DataFrame:
    """Sort the suffixes of each bucket's runs and return the windows that occur more than once."""

    def find_block_repeats(block: list[tuple]) -> pa.RecordBatch:
        _, keys, run_starts, chunks = zip(*block)
        bounds = lengths_to_offsets([len(chunk) for chunk in chunks])
        positions = find_repeated_positions(
            np.frombuffer(b"".join(chunks), np.uint8), bounds, length
        )
        range_starts = np.flatnonzero(np.diff(positions, prepend=-2) > 1)
        run_idx = np.searchsorted(bounds, positions[range_starts], "right") - 1
        return pa.record_batch(
            {
                "row_key": pa.array(keys).take(run_idx),
                "first": pa.array(
                    np.array(run_starts)[run_idx]
                    + positions[range_starts]
                    - bounds[run_idx],
                    pa.int32(),
                ),
                "windows": pa.array(
                    np.diff(range_starts, append=len(positions)), pa.int32()
                ),
            }
        )

    def sort_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, size = [], 0
        for _, bucket in groupby(iter_rows(batches), itemgetter(0)):
            for run in bucket:
                block.append(run)
                size += len(run[-1])
            if size >= BLOCK_BYTES:
                yield find_block_repeats(block)
                block, size = [], 0
        if block:
            yield find_block_repeats(block)

    return (
        runs.select("bucket", "row_key", "first", "bytes")
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(sort_buckets, "row_key binary, first int, windows int")
    )


def _merged(spans: Column) -> Column:
    """Merge overlapping, adjacent or nested spans in a sorted array."""

    def merge(running_max_end: Column) -> Column:
        def is_group_end(i: Column) -> Column:
            return coalesce(
                get(running_max_end, i) < get(spans, i + 1)["start"], lit(True)
            )

        return zip_with(
            F.filter(spans, lambda _, i: is_group_end(i - 1)),
            F.filter(running_max_end, lambda _, i: is_group_end(i)),
            lambda first_span, end: struct(
                first_span["start"].alias("start"), end.alias("end")
            ),
        )

    return let(prefix_scan(spans["end"], greatest), merge)


def _remove_spans(data: Column, spans: Column) -> Column:
    segments = zip_with(
        array_prepend(spans["end"], 0),
        array_append(spans["start"], F.length(data)),
        lambda start, end: substring(data, start + 1, end - start).cast("string"),
    )
    # Casting between binary and string preserves the bytes, even if they are not valid UTF-8.
    return array_join(segments, "").cast("binary")

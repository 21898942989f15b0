"""BPE encoding and decoding with a compiled lexicon of the corpus's frequent words.

Spark counts the words in the corpus and encodes the most frequent ones once. They are compiled into
a minimal finite-state transducer, which every executor memory-maps. Encoding looks up each word in
the transducer and falls back to BPE merges on a miss. The lexicon affects only performance, never
the token ids.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from posixpath import basename

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    length,
    make_valid_utf8,
    rtrim,
    sha2,
    size,
)

from spokewatch.llm.batches import (
    lengths_to_offsets,
    byte_view,
    concat_ranges,
    slice_by_bytes,
)
from spokewatch.llm.expressions import null_to_empty
from spokewatch.llm.frames import limit_arrow_batch_size, written
from spokewatch.llm.lexicon import Lexicon, compile_lexicon
from spokewatch.llm.vocabulary import (
    MAX_SHORT_WORD_BYTES,
    Vocabulary,
    WordSplitter,
    load_tokenizer,
)
from spokewatch.sources import files
from spokewatch.sources.scratch import scratch_path

# Slice sizes: bytes per slice when splitting text into words, and rows per slice when decoding.
SLICE_BYTES = 2**20
SLICE_ROWS = 256


@dataclass(frozen=True)
class Codec:
    """A tokenizer whose lexicon has been distributed to the current application's executors."""

    splitter: WordSplitter
    vocabulary: Vocabulary
    lexicon_path: str

    def encode(self, text: Column) -> Column:
        """Encode text to the same ids as the ``tokenizers`` library, without adding special tokens.

        A special token that appears literally in the text is encoded as its id. Null and blank
        texts produce no ids.
        """

        @arrow_udf("array<int>")
        def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            yield from self._encoded(batches)

        # Mark the UDF nondeterministic so the optimizer doesn't rerun it for each use of the ids.
        return encode_texts.asNondeterministic()(_sanitize_utf8(text))

    def decode(self, ids: Column) -> Column:
        """Decode ``ids`` as the ``tokenizers`` library does, including special tokens.

        A lossless tokenizer returns the original text; one with an end-of-word suffix returns
        space-separated tokens. Null and unknown ids are skipped, and a null array decodes to an
        empty string.
        """
        return _decode_tokens(ids, *self._library_pieces())

    def round_trip(self, text: Column) -> Column:
        """Return a struct of the ``ids`` from :meth:`encode` and their ``decoded`` bytes.

        Both steps run in one Python worker. Separate calls would keep two workers alive per task.
        """
        pieces, separator = self._library_pieces()

        @arrow_udf("struct<ids: array<int>, decoded: binary>")
        def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for ids in self._encoded(batches):
                fields = {"ids": ids, "decoded": _concat_pieces(ids, pieces, separator)}
                yield pa.record_batch(fields).to_struct_array()

        return encode_and_decode.asNondeterministic()(_sanitize_utf8(text))

    def to_text(self, ids: Column) -> Column:
        """Convert ``ids`` to readable text: the original, or its space-separated lowercase words.

        Null and unknown ids are handled as in :meth:`decode`. Invalid UTF-8 becomes U+FFFD.
        """
        text = _decode_tokens(ids, self.vocabulary.spellings(), b"")
        return rtrim(text) if self.vocabulary.word_end else text

    def _library_pieces(self) -> tuple[pa.Array, bytes]:
        """Return the bytes per token id and the separator that ``tokenizers`` uses to decode."""
        if self.vocabulary.word_end:
            return self.vocabulary.tokens.cast(pa.binary()), b" "
        return self.vocabulary.spellings(), b""

    def _encoded(self, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lexicon = Lexicon(SparkFiles.get(basename(self.lexicon_path)))
        for batch in batches:
            yield from (
                self._ids(texts, lexicon)
                for texts in slice_by_bytes(batch, SLICE_BYTES)
            )

    def _ids(self, texts: pa.Array, lexicon: Lexicon) -> pa.Array:
        """Encode each distinct word in ``texts`` once and reuse its ids for every occurrence."""
        words, text_offsets = self.splitter.split(texts)
        data, word_offsets = byte_view(words.dictionary)
        in_lexicon, *lookup_result = lexicon.look_up(data, word_offsets)
        merge_result = self.vocabulary.merge(
            data, word_offsets, np.flatnonzero(~in_lexicon)
        )
        id_offsets, ids = _group_ids_by_word(
            *map(np.concatenate, zip(lookup_result, merge_result)), len(in_lexicon)
        )
        word_indices = words.indices.to_numpy()
        lengths = np.diff(id_offsets)[word_indices]
        flat_ids = ids[concat_ranges(id_offsets[word_indices], lengths)]
        return pa.ListArray.from_arrays(
            lengths_to_offsets(lengths)[text_offsets], flat_ids
        )


def compile_codec(
    docs: DataFrame, tokenizer_path: str, max_words: int = 100_000
) -> Codec:
    """Build a codec from a tokenizer file, with a lexicon of at most ``max_words`` corpus words.

    The file must describe a byte-level BPE that either is lossless or lowercases and uses an
    end-of-word suffix. Executors don't need access to it. An empty corpus produces a lexicon of
    only the special tokens, and the codec can still encode any text.
    """
    splitter, vocabulary = load_tokenizer(tokenizer_path)

    @arrow_udf("array<int>")
    def merge_words(words: pa.Array) -> pa.Array:
        merge_result = vocabulary.merge(*byte_view(words), np.arange(len(words)))
        return pa.ListArray.from_arrays(*_group_ids_by_word(*merge_result, len(words)))

    frequent_words = _find_frequent_words(docs, splitter, max_words).select(
        "word", merge_words("word")
    )
    entries = dict(
        zip(*(column.to_pylist() for column in frequent_words.toArrow().columns))
    )
    spark = docs.sparkSession
    path = scratch_path(spark, "lexicon")
    files.write_bytes(spark, path, compile_lexicon(entries | vocabulary.specials))
    files.delete_on_exit(spark, path)
    spark.sparkContext.addFile(path)
    return Codec(splitter, vocabulary, path)


def encode_documents(docs: DataFrame, codec: Codec) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and ``ids`` for each input row, including duplicates."""
    encoded = docs.select("doc_id", codec.encode(col("text")).alias("ids"))
    return encoded.select("doc_id", size("ids").cast("long").alias("n_tokens"), "ids")


def round_trip_documents(docs: DataFrame, codec: Codec) -> DataFrame:
    """Encode as in :func:`encode_documents` and add ``decoded_sha256``, the decoded text's hash."""
    round_trips = docs.select("doc_id", codec.round_trip(col("text")).alias("trip"))
    return round_trips.select(
        "doc_id",
        size("trip.ids").cast("long").alias("n_tokens"),
        "trip.ids",
        sha2("trip.decoded", 256).alias("decoded_sha256"),
    )


def _find_frequent_words(
    docs: DataFrame, splitter: WordSplitter, max_words: int
) -> DataFrame:
    """Return repeated words above the lowest count threshold that keeps at most ``max_words``."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slice_by_bytes(batch["text"], SLICE_BYTES):
                words, _ = splitter.split(texts)
                counts = np.bincount(words.indices.to_numpy())
                yield pa.record_batch(
                    {"word": words.dictionary.cast(pa.binary()), "uses": counts}
                )

    word_counts = written(
        limit_arrow_batch_size(docs)
        .select(_sanitize_utf8(col("text")).alias("text"))
        .mapInArrow(count_words, "word binary, uses long")
        .filter(length("word") <= MAX_SHORT_WORD_BYTES)
        .groupBy("word")
        .agg(F.sum("uses").alias("uses"))
        .filter("uses > 1")
    )
    histogram = (
        word_counts.groupBy("uses").count().orderBy(desc("uses")).limit(max_words + 1)
    )
    remaining = max_words
    for frequency, num_words in histogram.collect():
        remaining -= num_words
        if remaining < 0:
            return word_counts.filter(col("uses") > frequency)
    return word_counts


def _decode_tokens(ids: Column, pieces: pa.Array, separator: bytes) -> Column:
    @arrow_udf("binary")
    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), SLICE_ROWS):
                yield _concat_pieces(batch.slice(start, SLICE_ROWS), pieces, separator)

    return make_valid_utf8(decode_ids(ids).cast("string"))


def _concat_pieces(id_lists: pa.Array, pieces: pa.Array, separator: bytes) -> pa.Array:
    """Join the token bytes for each list of ids, skipping null and unknown ids."""
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    token_bytes = pieces.take(pa.array(ids, mask=(ids < 0) | (ids >= len(pieces))))
    offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
    offsets -= np.searchsorted(
        pc.indices_nonzero(token_bytes.is_null()).to_numpy(), offsets
    )
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets, token_bytes.drop_null()), separator
    )


def _sanitize_utf8(text: Column) -> Column:
    return make_valid_utf8(null_to_empty(text))


def _group_ids_by_word(
    word_indices: np.ndarray, ids: np.ndarray, num_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-word offsets and the token ids, stably sorted by word index."""
    order = np.argsort(word_indices, kind="stable")
    return lengths_to_offsets(np.bincount(word_indices, minlength=num_words)), ids[
        order
    ].astype(np.int32)

"""Test BPE encoding and decoding against the tokenizers library."""

import json
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from spokewatch.llm import bpe, queries
from spokewatch.llm.batches import byte_view
from spokewatch.llm.lexicon import Lexicon, compile_lexicon
from spokewatch.llm.vocabulary import load_tokenizer
from tests.compare import assert_same_rows, rows
from tests.llm.brute_force import sha256
from tests.llm.corpora import documents, make_edge_case_documents, generate_text, stored


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(queries.default_tokenizer())


def round_trip(tokenizer, text):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, tokenizer.decode(ids, skip_special_tokens=False)


def build_lexicon(tmp_path, entries):
    (tmp_path / "lexicon").write_bytes(compile_lexicon(entries))
    return Lexicon(str(tmp_path / "lexicon"))


@pytest.mark.parametrize("size", [0, 1, 300])
def test_transducer_maps_only_known_words(tmp_path, size):
    rng = random.Random(size)
    words = sorted(
        {bytes(rng.choices(b"ab\0", k=rng.randint(1, 7))) for _ in range(2000)}
    )
    entries = {
        w: rng.choices([1, 2], k=rng.randrange(4)) for w in rng.sample(words, size)
    }
    known, word_indices, ids = build_lexicon(tmp_path, entries).look_up(
        *byte_view(pa.array(words))
    )
    assert {
        words[i]: ids[word_indices == i].tolist() for i in np.flatnonzero(known)
    } == entries


def test_common_suffixes_share_states(tmp_path):
    entries = {
        bytes([stem]) + suffix: [stem, len(suffix)]
        for stem in b"abcdefgh"
        for suffix in (b"ing", b"ed")
    }
    # Eight arcs for the stems, five for the suffixes, and one end-of-word arc.
    assert len(build_lexicon(tmp_path, entries).keys) == 8 + 5 + 1


@pytest.mark.parametrize("max_words", [0, 100_000])
def test_edge_cases_match_reference_for_any_lexicon_size(spark, library, max_words):
    fragments = [
        "'",
        "'s",
        "'RE",
        "ll",
        "t",
        " ",
        "\x1c",
        "\x85",
        "\xa0",
        "\0",
        "7",
        "½",
        "!",
        "İ",
    ]
    fragments += ["ΟΣ", "ß", "é", "Å", "한", "하", "🚲", "<|endoftext|>", "<|"]
    fragments += ["<|ENDOFTEXT|>", "<|startoftext|>", "</w>", "Ɤ", "\U00010d50", "﻿"]
    rng = random.Random(6)
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 9))) for _ in range(1500)]
    code_points = [*range(0x3000), *rng.sample(range(0xE000, 0x32000), 6000)]
    texts += [
        "a".join(map(chr, code_points[i : i + 4]))
        for i in range(0, len(code_points), 4)
    ]
    texts += [
        "a" * 5001,
        "=" * 777,
        generate_text(3000, 1).replace(" ", ""),
        generate_text(200_000, 2),
    ]
    records = list(enumerate(texts)) + make_edge_case_documents()

    docs = documents(spark, records)
    codec = bpe.compile_codec(docs, queries.default_tokenizer(), max_words)
    encoded = bpe.encode_documents(docs, codec).select(
        "doc_id", "ids", codec.decode(col("ids"))
    )
    assert_same_rows(
        encoded, [(doc_id, *round_trip(library, text)) for doc_id, text in records]
    )


def test_handles_empty_corpus_and_invalid_token_ids(spark):
    codec = bpe.compile_codec(documents(spark, []), queries.default_tokenizer())
    assert bpe.encode_documents(documents(spark, []), codec).isEmpty()
    assert rows(bpe.encode_documents(documents(spark, [(1, None)]), codec)) == [
        (1, 0, [])
    ]
    ids = spark.createDataFrame(
        [([0, None, -1, 10**6, 1],), (None,), ([2],)], "ids array<int>"
    )
    assert rows(ids.coalesce(1).select(codec.decode(col("ids")))) == [
        ('! "',),
        ("",),
        ("#",),
    ]


def test_lossless_tokenizer_matches_reference_ids_and_round_trips(spark):
    path = queries.default_tokenizer().replace("word_bpe_49k", "byte_bpe_50k")
    fragments = [
        "'",
        "'s",
        "'RE",
        "ll",
        "The",
        " ",
        "  ",
        "\n",
        "\t",
        "\x1c",
        "\x85",
        "\xa0",
        "\0",
    ]
    fragments += ["7", "2024", "½", "!", "é", "한", "🚲", "<|endoftext|>", "<|"]
    rng = random.Random(8)
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 12))) for _ in range(3000)]
    texts += ["".join(map(chr, range(i, i + 8))) for i in range(0, 0x3008, 8)]
    records = (
        list(enumerate([*texts, " " * 3001 + "a", generate_text(50_000, 3)]))
        + make_edge_case_documents()
    )

    docs = documents(spark, records)
    tokenizer = Tokenizer.from_file(path)
    codec = bpe.compile_codec(docs, path)
    encoded = bpe.encode_documents(docs, codec).select(
        "doc_id", "ids", codec.decode(col("ids"))
    )
    expected = [
        (doc_id, round_trip(tokenizer, text)[0], text or "") for doc_id, text in records
    ]
    assert_same_rows(encoded, expected)
    round_tripped = bpe.round_trip_documents(docs, codec)
    assert_same_rows(
        round_tripped, [(n, len(ids), ids, sha256(text)) for n, ids, text in expected]
    )
    assert bpe.round_trip_documents(documents(spark, []), codec).collect() == []


def test_end_of_word_markers_decode_as_spaces(spark):
    docs = documents(spark, [(1, "Grüße,\n 42 🚲<|endoftext|>Unicyclists"), (2, None)])
    codec = bpe.compile_codec(docs, queries.default_tokenizer())
    texts = bpe.encode_documents(docs, codec).select(
        "doc_id", codec.to_text(col("ids"))
    )
    assert_same_rows(texts, [(1, "grüße , 4 2 🚲 <|endoftext|> unicyclists"), (2, "")])


@pytest.mark.parametrize(
    "change", [{"normalizer": None}, {"pre_tokenizer": {"type": "Metaspace"}}]
)
def test_rejects_unsupported_tokenizer(tmp_path, change):
    spec = json.loads(Path(queries.default_tokenizer()).read_text(encoding="utf-8"))
    (tmp_path / "other.json").write_text(json.dumps(spec | change))
    with pytest.raises(ValueError, match="word ends"):
        load_tokenizer(str(tmp_path / "other.json"))


def test_token_digests_query_matches_reference(spark, data_dir, library):
    expected = []
    for doc_id, text in stored(data_dir, "documents", "doc_id", "text"):
        ids, decoded = round_trip(library, text)
        expected.append(
            (doc_id, len(ids), sha256(np.array(ids, "<u4")), sha256(decoded))
        )
    assert_same_rows(queries.token_digests(spark, data_dir), expected)

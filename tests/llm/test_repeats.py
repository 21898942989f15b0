"""Test suffix-array deduplication against brute-force window counts."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spokewatch.llm import queries, repeats
from spokewatch.llm.batches import lengths_to_offsets
from spokewatch.llm.suffixes import find_repeated_positions
from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    generate_text,
    stored,
    words,
)


def assert_repeats_match_brute_force(spark, docs, length):
    rows = repeats.remove_repeats(documents(spark, docs), length).collect()
    actual = [
        (r.doc_id, r.n_bytes, list(map(tuple, r.removed)), bytes(r.kept)) for r in rows
    ]
    assert_same_rows(actual, brute_force.remove_repeated_spans(docs, length))


def assert_passages_match_brute_force(spark, docs, width):
    rows = repeats.remove_repeats(
        documents(spark, docs), 400, passage_words=width
    ).collect()
    actual = [(r.doc_id, bytes(r.kept), list(map(tuple, r.passages))) for r in rows]
    reference = zip(
        brute_force.remove_repeated_spans(docs, 400), brute_force.passages(docs, width)
    )
    assert_same_rows(
        actual,
        [(doc_id, remaining, spans) for (doc_id, _, _, remaining), spans in reference],
    )


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab\xff", max_size=60), max_size=5), st.integers(5, 23))
def test_repeated_positions_match_duplicate_windows(texts, depth):
    texts = [text.encode("latin-1") for text in texts]
    offsets = lengths_to_offsets([len(text) for text in texts])
    data = b"".join(texts)
    starts = [i for a, b in zip(offsets, offsets[1:]) for i in range(a, b - depth + 1)]
    windows = [data[i : i + depth] for i in starts]
    expected = [i for i, window in zip(starts, windows) if windows.count(window) > 1]
    assert (
        find_repeated_positions(np.frombuffer(data, np.uint8), offsets, depth).tolist()
        == expected
    )


def test_repeats_handle_edge_cases_boundaries_and_long_texts(spark):
    at_threshold = generate_text(99, 1)[:400]
    below_threshold = generate_text(99, 2)[:399]
    split_text = generate_text(99, 3)[:500]
    long_text = generate_text(40_000, 4)
    docs = [
        (1, f"é{at_threshold}é"),
        (2, f"ĩ{at_threshold}è"),
        (3, f"a{below_threshold}a"),
        (4, f"b{below_threshold}b"),
        (5, generate_text(70, 5) + split_text[:250]),
        (6, split_text[250:] + generate_text(70, 6)),
        (7, split_text),
        (8, "x" * 400),
        (9, "y" * 401),
        (10, long_text + long_text[64_000:67_000]),
        (
            11,
            generate_text(30, 8)
            + "on and " * 20_000
            + generate_text(30, 9)
            + "on and " * 57,
        ),
        (12, "z" * 150_000 + generate_text(30, 10)),
    ]
    assert_repeats_match_brute_force(spark, docs + make_edge_case_documents(), 400)


def test_splits_oversized_bucket_without_missing_repeats(spark, monkeypatch):
    monkeypatch.setattr(repeats, "MAX_BUCKET_BYTES", 700)
    rng = random.Random(1)
    shared_text = generate_text(9, 7)[:36]

    def make_padding():
        return "".join(rng.choices("abc", k=30))

    assert_repeats_match_brute_force(
        spark,
        [(n, make_padding() + shared_text + make_padding()) for n in range(120)],
        40,
    )


def test_partial_duplicate_does_not_shrink_removed_span_of_full_duplicates(spark):
    texts = [generate_text(12, seed) for seed in range(60)]
    assert_repeats_match_brute_force(
        spark, list(enumerate(texts * 2 + [text[-44:-2] for text in texts])), 40
    )


def test_empty_input_returns_no_rows(spark):
    assert_repeats_match_brute_force(spark, [], 400)


def test_rejects_length_unsupported_by_anchors(spark):
    with pytest.raises(ValueError, match="length"):
        repeats.remove_repeats(documents(spark, []), 7)


@pytest.mark.parametrize("width", [0, 1, 10_000])
def test_rejects_passage_size_unsupported_by_anchors(spark, width):
    with pytest.raises(ValueError, match="passage_words"):
        repeats.remove_repeats(documents(spark, []), passage_words=width)


def test_counts_repeats_over_fifty_words_even_if_too_short_to_remove(spark, tmp_path):
    fifty_one_words = generate_text(51, 1)
    fifty_words = generate_text(50, 2)
    assert len(fifty_one_words) < 400
    docs = [
        (1, f"{generate_text(80, 3)} {fifty_one_words} {generate_text(80, 4)}"),
        (2, fifty_one_words.replace(" ", "\n")),
        (3, f"{generate_text(80, 5)} {fifty_words}"),
        (4, f"{fifty_words} {generate_text(80, 6)}"),
    ]
    documents(spark, docs).write.parquet(str(tmp_path / "documents.parquet"))
    actual = queries.repeated_passages(spark, str(tmp_path))
    assert_same_rows(
        actual.select("doc_id", "n_removed", "n_repeated_words"),
        [(1, 0, 51), (2, 0, 51), (3, 0, 0), (4, 0, 0)],
    )


def test_passages_handle_edge_cases_boundaries_and_long_texts(spark):
    passage, long_doc = words(60, 1), words(30_000, 2)
    docs = [
        (1, " ".join(words(40, 3) + passage[:30])),
        (2, " ".join(passage[30:] + words(40, 4))),
        (3, " ".join(passage)),
        (4, " ".join(passage).upper()),
        (5, "\u00a0".join(passage)),
        (6, "x " * 51),
        (7, "y " * 52),
        (8, " ".join(long_doc + long_doc[10_850:10_950])),
        (9, f"{generate_text(30, 5)} {'on and ' * 20_000}{generate_text(30, 6)}"),
    ]
    assert_passages_match_brute_force(spark, docs + make_edge_case_documents(), 51)


def test_empty_input_returns_no_passages(spark):
    assert_passages_match_brute_force(spark, [], 51)


def test_query_matches_brute_force(spark, data_dir):
    docs = stored(data_dir, "documents", "doc_id", "text")
    counts = (
        sum(end - start for start, end in spans)
        for spans in brute_force.passages(docs, 51)
    )
    expected = [
        (
            doc_id,
            size,
            size - len(remaining),
            len(removed),
            brute_force.sha256(remaining),
            count,
        )
        for (doc_id, size, removed, remaining), count in zip(
            brute_force.remove_repeated_spans(docs, 400), counts
        )
    ]
    assert_same_rows(queries.repeated_passages(spark, data_dir), expected)

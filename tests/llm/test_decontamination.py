"""Test benchmark decontamination against a brute-force comparison of all windows."""

import random
import re
from itertools import combinations

import pytest

from spokewatch.llm import decontamination, queries
from spokewatch.llm.decontamination import SpacedSeeds
from tests.compare import assert_same_rows, final_plan
from tests.llm import brute_force
from tests.llm.corpora import (
    documents,
    create_df,
    make_edge_case_documents,
    generate_text,
    stored,
    words,
)


def benchmark(spark, items):
    return create_df(spark, items, "item_id long, text string")


def replaced(item, positions):
    return " ".join("other" if i in positions else word for i, word in enumerate(item))


@pytest.mark.parametrize("contexts", [decontamination.MAX_CONTEXTS_PER_SEED, 0])
def test_tolerates_two_substitutions_but_not_three(spark, monkeypatch, contexts):
    monkeypatch.setattr(decontamination, "MAX_CONTEXTS_PER_SEED", contexts)
    item = words(13, "item")
    texts = [
        replaced(item, positions)
        for n in (2, 3)
        for positions in combinations(range(13), n)
    ]
    flags = decontamination.flag_contaminated(
        documents(spark, list(enumerate(texts))),
        benchmark(spark, [(1, " ".join(item))]),
    )
    expected = [(n, n < 78) for n in range(len(texts))]
    assert_same_rows(flags.select("doc_id", "contaminated"), expected)


@pytest.mark.parametrize(
    "limits", [{}, {"SIEVE_CELLS": 1}, {"MAX_CONTEXTS_PER_SEED": 0}]
)
def test_overlaps_match_brute_force_with_saturated_filter_or_skewed_seeds(
    spark, monkeypatch, without_broadcasts, limits
):
    for name, value in limits.items():
        monkeypatch.setattr(decontamination, name, value)
    rng = random.Random(2)
    tokenized_items = [words(size, size) for size in (7, 8, 12, 14, 30)]
    items = [(len(item), " ".join(item)) for item in tokenized_items]
    items += [(None, generate_text(20, "one text")), (1, None), (2, "")]
    docs = make_edge_case_documents()
    for n in range(40):
        item = rng.choice(tokenized_items)
        injected = replaced(
            item, rng.sample(range(len(item)), rng.choice([0, 0, 1, 2, 5]))
        )
        prefix, suffix = (
            generate_text(rng.choice([0, 9]), f"{n}{side}") for side in "ab"
        )
        docs.append((n, f"{prefix} {injected.upper().replace(' ', ',\n')}. {suffix}"))

    expected = [
        (doc_id, item_id, *overlap)
        for doc_id, text in set(docs)
        for item_id, item in items
        if (overlap := brute_force.find_overlap(text, item))
    ]
    overlaps = decontamination.find_overlaps(
        documents(spark, docs), benchmark(spark, items * 2)
    )
    assert len(expected) > 10
    assert_same_rows(overlaps.drop("row_key"), expected)
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", final_plan(overlaps))


def test_shared_instruction_does_not_cause_join_explosion(spark):
    def create_text_df(id_column, *parts):
        text_expr = f"concat_ws(' ', {', '.join(parts)}) AS text"
        return spark.range(3000).selectExpr(f"id AS {id_column}", text_expr)

    instruction = words(13, "instruction")
    full, prefix = (f"'{' '.join(part)}'" for part in (instruction, instruction[:10]))
    items = create_text_df("item_id", full, "'question' || id")
    docs = create_text_df(
        "doc_id", f"IF(id % 2 = 0, {full}, {prefix})", "'x y z page' || id"
    )
    # The second window differs from the benchmark items only in its last word.
    outcomes = [(True, 2, 0, 13, 0, 0), (False, 0, None, None, None, None)]
    expected = [(doc_id, *outcomes[doc_id % 2]) for doc_id in range(3000)]
    assert_same_rows(decontamination.flag_contaminated(docs, items), expected)


def test_drop_contaminated_preserves_clean_rows_and_scans_full_text(spark):
    item = generate_text(15, "late")
    clean = documents(spark, make_edge_case_documents())
    docs = clean.union(
        documents(spark, [(1, f"{generate_text(100_000, 'long')} {item}")])
    )
    decontaminated = decontamination.drop_contaminated(
        docs, benchmark(spark, [(1, item)])
    )
    assert decontaminated.columns == clean.columns
    assert_same_rows(decontaminated, clean)


def test_handles_empty_tables(spark):
    docs = [(1, generate_text(30, 1))]
    items = [(1, generate_text(30, 1))]
    flags = decontamination.flag_contaminated(
        documents(spark, docs), benchmark(spark, [])
    )
    assert_same_rows(flags, [(1, False, 0, None, None, None, None)])
    flags = decontamination.flag_contaminated(
        documents(spark, []), benchmark(spark, items)
    )
    assert flags.isEmpty()


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="no mask hits"):
        SpacedSeeds(masks=("11111111",))


def test_query_flags_documents_containing_a_benchmark_item(spark, data_dir):
    def normalize(text):
        return f" {' '.join(re.findall(r'[^\W_]+', text.lower()))} "

    items = [normalize(text) for (text,) in stored(data_dir, "benchmark", "text")]
    docs = [
        (n, normalize(text))
        for n, text in stored(data_dir, "documents", "doc_id", "text")
    ]
    expected = [(doc_id, any(item in text for item in items)) for doc_id, text in docs]
    flags = queries.benchmark_contamination(spark, data_dir)
    assert_same_rows(flags.select("doc_id", "contaminated"), expected)

"""Test the licence scan against brute-force rule matching. The notices are synthetic."""

import random
import re

from spokewatch.llm import queries
from spokewatch.llm.license_rules import RULES, Rule
from spokewatch.llm.licenses import scan_licenses
from tests.compare import assert_same_rows, final_plan, rows
from tests.llm import brute_force
from tests.llm.corpora import documents, make_edge_case_documents, stored

NOTICES = {
    "SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0+"],
    "Under the GNU Lesser General Public License, version 2.1.": ["lgpl-2.1"],
    "the GNU General Public License as published by the Free Software Foundation, either "
    "version 3 of the License, or (at your option) any later version": ["gpl-3.0+"],
    "See https://creativecommons.org/licenses/by-nc-sa/4.0/": ["cc-by-nc-sa"],
    "Text: CC BY-SA. Pictures: CC-BY.": ["cc-by-sa", "cc-by"],
    "Copyright (c) 2019 Nobody.\nALL RIGHTS\nRESERVED": ["copyright", "reserved"],
    "Tous droits réservés.": ["reserved"],
    "Er kam mit dem Apache, general public licenses, acc by, cc byé": [],
}


def make_matching_text(pattern):
    """Build a matching text by taking the first alternatives and omitting optional parts."""
    pattern = re.sub(r"\(\?: \[\^ \]\+\)\{0,6\}\?", "", pattern).replace(
        "[0-9]{2}", "99"
    )
    pattern = re.sub(r"\[(.)[^]]*\]", r"\1", pattern)
    while "(?:" in pattern:
        pattern = re.sub(
            r"\(\?:([^()]*)\)(\??)",
            lambda m: "" if m[2] else m[1].split("|")[0],
            pattern,
        )
    return re.sub(r".\?", "", pattern.split("|")[0])


def assert_equals_brute_force(spark, docs, rules):
    actual = [
        (
            row.doc_id,
            row.n_words,
            [(m.start, m.end, m.rule, m.suppressed) for m in row.matches],
        )
        for row in scan_licenses(documents(spark, docs), rules).collect()
    ]
    expected = [
        (
            doc_id,
            len(brute_force.tokenize_license_text(text)),
            brute_force.find_license_matches(text, rules),
        )
        for doc_id, text in docs
    ]
    assert_same_rows(actual, expected)


def test_every_rule_matches_an_example_containing_its_keyword():
    assert len(set(RULES)) == len(RULES) > 250
    for rule in RULES:
        example = make_matching_text(rule.pattern)
        assert (
            re.fullmatch(rule.pattern, example) and rule.keyword in example.split()
        ), rule


def test_most_specific_match_takes_precedence(spark):
    scanned = scan_licenses(documents(spark, list(enumerate(NOTICES))))
    unsuppressed = scanned.selectExpr(
        "doc_id", "filter(matches, m -> NOT m.suppressed).label"
    )
    assert_same_rows(unsuppressed, enumerate(NOTICES.values()))
    assert not re.search("Python|Arrow|Exchange", final_plan(unsuppressed))


def test_all_rules_and_edge_cases_match_brute_force(spark):
    examples = [make_matching_text(rule.pattern).title() for rule in RULES]
    docs = [(n, "; ".join(examples[n::25])) for n in range(25)]
    assert_equals_brute_force(spark, docs + make_edge_case_documents(), RULES)


def test_resolves_overlaps_by_containment_then_priority(spark):
    patterns = ("a b", "b a", "a b", "(?:a )+b b", "a", "b a b a")
    rules = [Rule(f"rule {n}", "a", pattern, 0.5) for n, pattern in enumerate(patterns)]
    rng = random.Random(1)
    docs = [(n, " ".join(rng.choices("aabbc", k=40))) for n in range(30)]
    assert_equals_brute_force(spark, docs, rules)


def test_handles_dense_matches_and_empty_input(spark):
    scanned = scan_licenses(documents(spark, [(1, "CC BY-NC, " * 20_000)]))
    counts = scanned.selectExpr(
        "size(matches)", "size(filter(matches, m -> m.suppressed))"
    )
    assert rows(counts) == [(40_000, 20_000)]
    assert scan_licenses(documents(spark, [])).isEmpty()


def test_query_reports_every_base_phrase(spark, data_dir):
    phrases = {
        "cc by": "cc-by",
        "general public license": "gpl",
        "all rights reserved": "reserved",
    }
    expected = []
    for doc_id, text in stored(data_dir, "documents", "doc_id", "text"):
        words = brute_force.tokenize_license_text(text)
        ngrams = (
            (i, " ".join(words[i : i + n])) for i in range(len(words)) for n in (2, 3)
        )
        matches = {i: phrases[ngram] for i, ngram in ngrams if ngram in phrases}
        bounds = min(matches, default=None), max(matches, default=None)
        labels = ",".join(sorted(set(matches.values())))
        expected.append((doc_id, len(words), len(matches), *bounds, labels))
    labelled = queries.license_labels(spark, data_dir).collect()
    assert_same_rows([row[:6] for row in labelled], expected)
    for row in labelled:
        assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        assert (0 < row.score <= 1) == bool(row.labels)

"""Detect licence statements with ordered signature rules, in one row-local Spark SQL expression.

Each text is tokenised into words. Rules are prefiltered by keyword, so most texts skip every rule's
regular expression. Overlapping matches are then resolved: a match contained in a longer one is
suppressed, and otherwise the earlier rule takes precedence.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_intersect,
    array_join,
    exists,
    expr,
    flatten,
    get,
    inline,
    lit,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from spokewatch.functions.sql import array_literal, literal
from spokewatch.llm.expressions import ascii_lower, let, null_to_empty, powers_of_two
from spokewatch.llm.license_rules import RULES, Rule

# Matches runs of digits, a-z and non-ASCII characters in lower-cased text.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Scan for licence statements and return ``doc_id``, ``n_words`` and ``matches`` for each row.

    ``matches`` lists every match of every rule, sorted by position: ``start`` and exclusive ``end``
    (zero-based word offsets), ``rule`` (its index; lower means higher priority), ``label``,
    ``confidence`` and ``suppressed`` (whether an overlapping match takes precedence). The
    unsuppressed matches are the final detections.

    Null text is treated as empty. Rows are scanned independently, so ids may be null or duplicated.
    """
    rule_table = expr(
        f"array({', '.join(map(_rule_literal, range(len(rules)), rules))})"
    )
    keywords = expr(array_literal(sorted({rule.keyword for rule in rules})))

    def find_matches(words: Column, found_keywords: Column) -> Column:
        candidates = F.filter(
            rule_table, lambda rule: array_contains(found_keywords, rule["keyword"])
        )
        hits = let(array_join(words, " "), lambda text: _match_rules(text, candidates))
        return when(size(found_keywords) > 0, let(hits, _resolve_overlaps)).otherwise(
            array()
        )

    def scan(words: Column) -> Column:
        matches = let(
            array_intersect(words, keywords), lambda found: find_matches(words, found)
        )
        return struct(
            size(words).cast("long").alias("n_words"), matches.alias("matches")
        )

    words = regexp_extract_all(ascii_lower(null_to_empty("text")), lit(WORD_PATTERN), 0)
    return docs.select("doc_id", inline(transform(array(words), scan)))


def _rule_literal(number: int, rule: Rule) -> str:
    whole_word_pattern = f"(?<![^ ])(?:{rule.pattern})(?![^ ])"
    return (
        f"named_struct('number', {number}, 'keyword', {literal(rule.keyword)}, "
        f"'pattern', {literal(whole_word_pattern)}, 'label', {literal(rule.label)}, "
        f"'confidence', {rule.confidence}D)"
    )


def _match_rules(text: Column, rules: Column) -> Column:
    """Return each matching rule with the ``starts`` and ``ends`` of its matches, sorted ascending.

    Word offsets are found by wrapping matches in angle brackets, which never occur within a word.
    """

    def extract_spans(rule: Column, marked_words: Column) -> Column:
        starts = transform(
            marked_words, lambda word, idx: when(word.startswith("<"), idx)
        )
        ends = transform(
            marked_words, lambda word, idx: when(word.endswith(">"), idx + 1)
        )
        return struct(
            rule.alias("rule"),
            array_compact(starts).alias("starts"),
            array_compact(ends).alias("ends"),
        )

    def apply_rule(rule: Column) -> Column:
        marked_words = split(regexp_replace(text, rule["pattern"], lit("<$0>")), " ")
        return let(marked_words, lambda words: extract_spans(rule, words))

    return transform(
        F.filter(rules, lambda rule: regexp_like(text, rule["pattern"])), apply_rule
    )


def _resolve_overlaps(hits: Column) -> Column:
    def expand_hit(hit: Column) -> Column:
        rule = hit["rule"]

        def build_match(start: Column, end: Column) -> Column:
            suppressed = exists(
                hits, lambda other: _takes_precedence(other, rule["number"], start, end)
            )
            return struct(
                start.alias("start"),
                end.alias("end"),
                rule["number"].alias("rule"),
                rule["label"].alias("label"),
                rule["confidence"].alias("confidence"),
                suppressed.alias("suppressed"),
            )

        return zip_with(hit["starts"], hit["ends"], build_match)

    return sort_array(flatten(transform(hits, expand_hit)))


def _takes_precedence(
    other: Column, number: Column, start: Column, end: Column
) -> Column:
    """Check whether a match in ``other`` suppresses rule ``number``'s match at ``[start, end)``.

    A rule's matches never overlap, so only those covering the first or last word need checking.
    """

    def suppresses(idx: Column) -> Column:
        other_start = get(other["starts"], idx)
        other_end = get(other["ends"], idx)
        contains = (other_start <= start) & (end <= other_end)
        is_contained = (start <= other_start) & (other_end <= end)
        has_priority = other["rule"]["number"] < number
        overlaps = (idx >= 0) & (start < other_end)
        return overlaps & when(contains == is_contained, has_priority).otherwise(
            contains
        )

    endpoints = array(start, end - 1)
    return exists(
        transform(endpoints, lambda pos: _find_floor_index(other["starts"], pos)),
        suppresses,
    )


def _find_floor_index(sorted_values: Column, value: Column) -> Column:
    """Binary search for the index of the last element <= ``value``; return -1 if there is none."""
    return aggregate(
        reverse(powers_of_two(size(sorted_values))),
        lit(-1),
        lambda idx, step: when(
            get(sorted_values, idx + step) <= value, idx + step
        ).otherwise(idx),
    )

"""Classify URLs by host and path rules, falling back to boosted trees on lexical features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    avg,
    coalesce,
    col,
    concat,
    count,
    element_at,
    explode,
    expr,
    get,
    greatest,
    lit,
    log2,
    map_from_arrays,
    regexp_count,
    regexp_extract,
    sort_array,
    split,
    transform,
    when,
    zeroifnull,
)

from spokewatch.functions.sql import array_literal
from spokewatch.llm.expressions import ascii_lower, let, null_to_empty
from spokewatch.llm.frames import bounded_sample, written

ALLOW, BLOCK = "allow", "block"

# Hostname tokens that indicate advertising, gambling, adult and spam sites.
SUSPECT_TERMS = (
    "ads adult bet bets casino pills poker porn spam track tracker viagra xxx".split()
)

# URL suffixes that are target-encoded by their block rate: the host's last one, two and three
# labels, and the path's file extension.
SUFFIXES = (
    ("host", r"[^.]*$"),
    ("host", r"(?:[^.]*\.)?[^.]*$"),
    ("host", r"(?:[^.]*\.){0,2}[^.]*$"),
    ("path", r"(?<=\.)[A-Za-z0-9]{1,8}$"),
)
# Suffixes with fewer examples fall back to the base rate to avoid target leakage.
MIN_SUFFIX_EXAMPLES = 20


class UrlRule(NamedTuple):
    """A rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class UrlModel:
    """A GBT model and its suffix block rates. Without trees, every URL scores ``base_rate``."""

    trees: GBTClassificationModel | None
    suffix_rates: dict[str, float]
    base_rate: float

    def scored(self, urls_df: DataFrame) -> DataFrame:
        """Add ``score``, the block probability predicted from ``url``, ``host`` and ``path``."""
        if self.trees is None:
            return urls_df.withColumn("score", lit(self.base_rate))
        features = _build_features(self.suffix_rates, self.base_rate)
        scored_df = self.trees.transform(urls_df.withColumn("features", features))
        return scored_df.select(
            *urls_df.columns, vector_to_array("probability")[1].alias("score")
        )


def classify_urls(
    pages_df: DataFrame, rules: Sequence[UrlRule], model: UrlModel
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``score`` per input row.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased.
    The path follows it, up to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.

    The longest matching rule applies, with ties broken by rule order. If none matches, ``rule`` is
    null and the URL is blocked when ``score`` exceeds 0.5. Page ids may be null or duplicated.
    """
    scored_df = model.scored(_apply_rules(pages_df.select("page_id", "url"), rules))
    verdict = coalesce("verdict", when(col("score") > 0.5, BLOCK).otherwise(ALLOW))
    return scored_df.select(
        "page_id", "host", "path", "rule", verdict.alias("verdict"), "score"
    )


def generate_weak_labels(
    df: DataFrame, rules: Sequence[UrlRule], terms: Sequence[str] = SUSPECT_TERMS
) -> DataFrame:
    """Generate heuristic labels (``url``, ``blocked``) for an unlabelled crawl.

    A URL is labelled blocked if a hostname token is in ``terms`` or a rule blocks its entire host.
    Otherwise it is labelled allowed if a rule allows it. The remaining URLs are dropped, including
    those blocked only by a path-specific rule, which says nothing about the site as a whole.
    """
    has_suspect_term = expr(
        f"arrays_overlap(split(host, '[^a-z]+'), {array_literal(terms)})"
    )
    host_rules = [rule.host + rule.path for rule in rules if rule.path in ("", "/")]
    has_rule_label = (col("verdict") == ALLOW) | col("rule").isin(host_rules)
    is_blocked = has_suspect_term | when(has_rule_label, col("verdict") == BLOCK)
    return (
        _apply_rules(df.select("url"), rules)
        .select("url", is_blocked.alias("blocked"))
        .dropna()
    )


def fit_url_model(
    labelled_df: DataFrame,
    max_examples: int = 20_000,
    num_trees: int = 12,
    max_depth: int = 4,
) -> UrlModel:
    """Train a model to predict ``blocked`` from ``url`` on up to ``max_examples`` distinct rows.

    Rows with nulls are dropped. If only one class is present, the model always predicts that class.
    With no training examples, it allows every URL.
    """
    distinct_df = written(labelled_df.select("url", "blocked").dropna().distinct())
    sample_df = bounded_sample(distinct_df, max_examples, "url", "blocked")
    parsed_df = written(
        _parse_urls(sample_df).withColumn("label", col("blocked").cast("double"))
    )
    base_rate = parsed_df.agg(avg("label")).first()[0] or 0.0
    if base_rate in (0.0, 1.0):
        return UrlModel(None, {}, base_rate)

    rates = dict(
        parsed_df.select("label", explode(array(*_extract_suffixes())).alias("suffix"))
        .groupBy("suffix")
        .agg(avg("label").alias("rate"), count("*").alias("examples"))
        .filter(col("examples") >= MIN_SUFFIX_EXAMPLES)
        .drop("examples")
        .collect()
    )
    train_df = written(
        parsed_df.select("label", _build_features(rates, base_rate).alias("features"))
    )
    gbt = GBTClassifier(
        maxIter=num_trees, maxDepth=max_depth, stepSize=0.3, maxBins=64, seed=0
    )
    return UrlModel(gbt.fit(train_df), rates, base_rate)


def _parse_urls(urls_df: DataFrame) -> DataFrame:
    url, pattern = null_to_empty("url"), "://([^/?#]*)([^?#]*)"
    host = ascii_lower(regexp_extract(url, pattern, 1))
    path = regexp_extract(url, pattern, 2)
    return urls_df.withColumns({"url": url, "host": host, "path": path})


def _apply_rules(urls_df: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add ``host``, ``path``, and the longest matching ``rule`` with its ``verdict``."""
    dotted_host = concat(lit("."), "host")
    path = col("path")
    rule_matches = [
        when(
            dotted_host.endswith(f".{rule.host}") & path.startswith(rule.path),
            array(lit(rule.host + rule.path), lit(rule.verdict)),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    best_match = coalesce(*rule_matches, lit(None).cast("array<string>"))
    return _parse_urls(urls_df).withColumns(
        {"rule": best_match[0], "verdict": best_match[1]}
    )


def _extract_suffixes() -> list[Column]:
    # Anchor matches at the start or after a dot to limit regex backtracking on long hosts.
    return [
        concat(lit(f"{index}:"), regexp_extract(column, f"(?<![^.]){pattern}", 0))
        for index, (column, pattern) in enumerate(SUFFIXES)
    ]


def _build_features(suffix_rates: dict[str, float], base_rate: float) -> Column:
    def count_matches(text: Column, pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def digit_ratio(text: Column) -> Column:
        return count_matches(text, "[0-9]") / greatest(F.length(text), lit(1))

    url = col("url")
    host = col("host")
    path = col("path")
    query = regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    rate_map = map_from_arrays(
        lit(["", *suffix_rates]), lit([0.0, *suffix_rates.values()])
    )
    features = [
        *map(F.length, (url, host, path, query)),
        count_matches(path, "/[^/]"),
        count_matches(host, r"\."),
        count_matches(host, "-"),
        count_matches(query, "[^&;]+"),
        count_matches(url, "[%@_~]"),
        *map(digit_ratio, (url, host, path)),
        *map(_entropy, (url, host, path)),
        *(coalesce(rate_map[suffix], lit(base_rate)) for suffix in _extract_suffixes()),
    ]
    return array_to_vector(array(*(feature.cast("double") for feature in features)))


def _entropy(text: Column) -> Column:
    """Compute Shannon entropy in bits, using run lengths of the sorted characters as counts."""

    def find_run_ends(chars: Column) -> Column:
        ends = transform(
            chars, lambda char, i: when(~char.eqNullSafe(get(chars, i + 1)), i + 1)
        )
        return array_compact(ends)

    def to_probabilities(ends: Column) -> Column:
        length = element_at(ends, -1)
        return transform(
            ends, lambda end, i: (end - zeroifnull(get(ends, i - 1))) / length
        )

    ends = let(sort_array(split(text, "")), find_run_ends)
    return aggregate(
        let(ends, to_probabilities), lit(0.0), lambda acc, p: acc - p * log2(p)
    )

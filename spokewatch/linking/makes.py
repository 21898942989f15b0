"""Standardize free-text bike makes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from spokewatch.functions.measures import THEFT_COUNT
from spokewatch.functions.sql import aliased_columns
from spokewatch.functions.text import digest, all_non_empty, normalize_text
from spokewatch.operators.components import connected_components, build_star_edges
from spokewatch.operators.joins import join_lookup
from spokewatch.operators.merge import latest
from spokewatch.sources.scratch import materialize

# Self-joins per pointer-jumping iteration. Each advances as far as the previous iteration reached.
_JOINS_PER_ITERATION = 7


def resolve_aliases(thefts: DataFrame, aliases: DataFrame) -> DataFrame:
    """Transitively resolve each make to its canonical name using a manually maintained alias table.

    The latest rule for a spelling takes precedence, and a self-mapping cancels earlier rules.
    A make whose alias chain leads to a cycle is flagged and left unchanged.
    """
    rules = aliases.select(
        "rule_id",
        *aliased_columns(
            make=normalize_text("spelling"), target=normalize_text("maps_to")
        ),
    )
    rules = latest(
        rules.filter(all_non_empty("make", "target")), ["make"], order=["rule_id"]
    )
    chains = _resolve_alias_chains(rules.filter("make <> target"))
    return (
        _count_by_make(thefts)
        .join(chains, "make", "left")
        .select(
            "make",
            *aliased_columns(
                resolved_make="IF(ended, target, make)",
                hops="int(CASE WHEN ended THEN hops WHEN ended IS NULL THEN 0 END)",
                is_circular="ended <=> false",
            ),
            "theft_count",
        )
    )


def cluster_spellings(thefts: DataFrame, min_length: int = 5) -> DataFrame:
    """Cluster makes connected by single-character edits and propose the most frequent spelling.

    Makes shorter than ``min_length`` are treated as codes and not clustered. Deletion variants
    avoid pairwise comparison: two distinct makes are one edit apart if and only if they match after
    deleting at most one character from each at the same position. Such makes are linked.
    """
    makes = materialize(
        _count_by_make(thefts).select("*", *aliased_columns(node=digest("make")))
    )
    deletion_variants = (
        makes.filter(f"length(make) >= {min_length:d}")
        .selectExpr("node", "make", "explode(sequence(0, length(make))) AS gap")
        .selectExpr(
            "node",
            "gap",
            "explode(array(make, left(make, gap) || substr(make, gap + 2))) AS rest",
        )
        .select("node", "gap", *aliased_columns(rest=digest("rest")))
    )
    components = connected_components(
        build_star_edges(deletion_variants, "node", ["gap", "rest"])
    )
    members = makes.join(components, "node", "left").selectExpr(
        "make", "theft_count", "coalesce(component, node) AS component"
    )
    clusters = members.groupBy("component").agg(
        *aliased_columns(
            proposed_make="min_by(make, struct(-theft_count, make))",
            group_spellings="count(*)",
            group_thefts="sum(theft_count)",
        )
    )
    return join_lookup(members, clusters, ["component"]).drop("component")


def _count_by_make(thefts: DataFrame) -> DataFrame:
    makes = thefts.select(*aliased_columns(make=normalize_text("bike_make"))).filter(
        "make <> ''"
    )
    return makes.groupBy("make").agg(*aliased_columns(theft_count=THEFT_COUNT))


def _resolve_alias_chains(rules: DataFrame) -> DataFrame:
    """Return each rule's ``make``, its ``target`` after ``hops``, and whether the chain ``ended``.

    Uses pointer jumping: each chain is extended by the whole chain that starts at its target, so
    the number of iterations is logarithmic in the length of the longest chain.
    """
    chains = materialize(
        rules.selectExpr("make", "target", "1L AS hops", "false AS ended")
    )
    max_hops = 1
    while True:
        successors = chains.toDF("target", "next_target", "next_hops", "next_ended")
        for _ in range(_JOINS_PER_ITERATION):
            chains = chains.join(successors, "target", "left").selectExpr(
                "make",
                "coalesce(next_target, target) AS target",
                "hops + coalesce(next_hops, 0) AS hops",
                "coalesce(next_ended, true) AS ended",
            )
        chains = materialize(chains)
        max_hops *= _JOINS_PER_ITERATION + 1
        # All chains shorter than max_hops have ended. A longer chain would have a suffix of every
        # shorter length, so if none has length max_hops - 1, all unresolved chains are cyclic.
        if chains.filter(f"ended AND hops = {max_hops - 1}").isEmpty():
            return chains

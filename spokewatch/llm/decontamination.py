"""Detect benchmark contamination with spaced seeds, using only DataFrame operations.

A spaced seed (Ma, Tromp and Li, "PatternHunter", 2002) hashes the words at a mask's 1 positions and
ignores those at its 0 positions, so it still matches when a few words are substituted. Benchmark
items and documents are joined on their seeds, and each hit is verified against its context.

A hot seed shared by many items, such as a boilerplate instruction, would pair all of them with
every document that contains it. Hits on hot seeds are joined on window-length masks instead, which
match only true overlaps and produce the same results.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    bit_or,
    broadcast,
    col,
    concat,
    expr,
    least,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    size,
    transform,
    xxhash64,
)

from spokewatch.functions.sql import aliased_columns
from spokewatch.llm.expressions import null_to_empty
from spokewatch.llm.frames import wrap_with_row_key, row_key, written

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"

# Benchmark seeds are broadcast as a Bloom filter of at most this many 64-bit cells. A larger
# benchmark raises the false positive rate, but the broadcast size stays bounded.
SIEVE_CELLS = 2**21

# A seed is treated as a hot key if it occurs in more than this many benchmark contexts.
MAX_CONTEXTS_PER_SEED = 64


@dataclass(frozen=True)
class SpacedSeeds:
    """Overlap criteria and seed masks, validated to detect every qualifying overlap.

    An overlap is ``window`` consecutive words of an item that appear in a document with at most
    ``substitutions`` of them replaced. A shorter item must match exactly and in full. An item with
    fewer words than a mask is too short to indicate contamination.
    """

    masks: tuple[str, ...] = ("11001111", "11101011")
    window: int = 13
    substitutions: int = 2

    def __post_init__(self) -> None:
        if {len(mask) for mask in self.masks} != {self.span}:
            raise ValueError("all masks must have the same length")
        alignments = [
            {shift + offset for offset in offsets}
            for offsets in self.offsets
            for shift in range(self.margin + 1)
        ]
        for replaced in combinations(range(self.window), self.substitutions):
            if not any(alignment.isdisjoint(replaced) for alignment in alignments):
                raise ValueError(
                    f"no mask hits a window whose words {replaced} are replaced"
                )

    @property
    def span(self) -> int:
        """Mask length in words."""
        return len(self.masks[0])

    @property
    def margin(self) -> int:
        """Maximum number of words a window can extend beyond a mask it contains."""
        return self.window - self.span

    @property
    def offsets(self) -> list[list[int]]:
        """Positions hashed by each mask."""
        return [[i for i, bit in enumerate(mask) if bit == "1"] for mask in self.masks]


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return one row per overlapping document and ``benchmark`` item (``item_id``, ``text``).

    Words are runs of letters and digits, compared case-insensitively. The output columns are
    ``row_key``, ``doc_id``, ``item_id``, ``first_word`` and ``last_word`` (zero-based outer bounds
    of the overlaps in the document) and ``substitutions`` (in the best-matching window).

    Null and empty texts never match. Null ids are preserved, and duplicate rows are reported once.
    """
    windows = _find_overlapping_windows(docs, benchmark, seeds, every_item=True)
    return windows.groupBy("row_key", "doc_id", "item_id").agg(*_overlap_aggregates())


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and overlap statistics for each input row.

    ``n_windows`` counts distinct overlap start positions. ``first_word``, ``last_word``,
    ``substitutions`` and the smallest ``item_id`` summarize :func:`find_overlaps` without
    enumerating its pairs, and are null for a clean document. An empty benchmark flags nothing.
    """
    windows = _find_overlapping_windows(docs, benchmark, seeds, every_item=False)
    aggregates = aliased_columns(starts="count(DISTINCT start)", item_id="min(item_id)")
    overlap_stats = written(
        windows.groupBy("row_key").agg(*aggregates, *_overlap_aggregates())
    )
    flag_columns = aliased_columns(
        contaminated="starts IS NOT NULL", n_windows="coalesce(starts, 0)"
    )
    return (
        docs.select("doc_id", row_key())
        .join(overlap_stats, "row_key", "left")
        .select(
            "doc_id",
            *flag_columns,
            "first_word",
            "last_word",
            "substitutions",
            "item_id",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """The rows that overlap no benchmark item, with all their columns and repeats."""
    windows = _find_overlapping_windows(docs, benchmark, seeds, every_item=False)
    contaminated_keys = written(windows.select("row_key").distinct())
    return (
        wrap_with_row_key(docs)
        .join(contaminated_keys, "row_key", "anti")
        .select("row.*")
    )


def _overlap_aggregates() -> list[Column]:
    return aliased_columns(
        first_word="min(start)",
        last_word="max(start + window - 1)",
        substitutions="min(replaced)",
    )


def _find_overlapping_windows(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds, every_item: bool
) -> DataFrame:
    """Return each overlap as ``window`` words from ``start``, with at most ``replaced`` mismatches.

    Unless ``every_item`` is set, items with the same words are deduplicated to the smallest id.
    """

    def deduplicate(item_seeds: DataFrame) -> DataFrame:
        min_id_seeds = item_seeds.groupBy(item_seeds.drop("item_id").columns).agg(
            *aliased_columns(item_id="min(item_id)")
        )
        return written(item_seeds.distinct() if every_item else min_id_seeds)

    def find_hits(item_seeds: DataFrame) -> DataFrame:
        doc_seeds = _prefilter_seeds(
            _generate_seeds(docs.select("doc_id", row_key(), "text"), seeds), item_seeds
        )
        return doc_seeds.select(
            "row_key", "doc_id", "at", "seed", _extract_context(seeds).alias("context")
        )

    def to_windows(matches: DataFrame) -> DataFrame:
        start = aliased_columns(start=f"at + shift - {seeds.margin}L")
        return matches.select(
            "row_key", "doc_id", "item_id", *start, "window", "replaced"
        )

    item_seeds = deduplicate(
        _generate_seeds(benchmark.select("item_id", "text").distinct(), seeds).select(
            "item_id",
            "seed",
            _extract_context(seeds).alias("context"),
            least(size("words") - 2 * seeds.margin, lit(seeds.window)).alias("window"),
        )
    )
    hot_seeds = (
        item_seeds.groupBy("seed").count().filter(col("count") > MAX_CONTEXTS_PER_SEED)
    )
    if hot_seeds.isEmpty():
        return to_windows(_verify_hits(find_hits(item_seeds), item_seeds, seeds))

    hot_seeds = written(hot_seeds)
    rare_seeds = written(item_seeds.join(hot_seeds, "seed", "anti"))
    item_window_seeds = _generate_window_seeds(
        item_seeds.join(hot_seeds, "seed", "semi"), seeds
    )
    item_window_seeds = deduplicate(item_window_seeds.select("item_id", "seed"))
    lengths_sql = f"explode(sequence({seeds.span}, {seeds.window})) AS window"
    doc_window_seeds = _generate_window_seeds(
        find_hits(hot_seeds).selectExpr("*", lengths_sql), seeds
    )
    hot_matches = _prefilter_seeds(doc_window_seeds, item_window_seeds).join(
        item_window_seeds, "seed"
    )
    return to_windows(_verify_hits(find_hits(rare_seeds), rare_seeds, seeds)).union(
        to_windows(hot_matches)
    )


def _verify_hits(
    hits: DataFrame, item_seeds: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    """Join hits to benchmark items on ``seed`` and keep windows within the substitution limit."""
    # A window that runs past either text includes null padding, so its mismatch count is null.
    mismatches_sql = " + ".join(
        f"IF({i} < window, int(context[shift + {i}] <> item_context[shift + {i}]), 0)"
        for i in range(seeds.window)
    )
    return (
        hits.join(item_seeds.withColumnRenamed("context", "item_context"), "seed")
        .selectExpr("*", f"explode(sequence(0, {seeds.margin})) AS shift")
        .select("*", *aliased_columns(replaced=mismatches_sql))
        .filter(f"replaced <= {_max_substitutions(seeds)}")
    )


def _generate_window_seeds(contexts: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Generate a ``seed`` per context window and combination of ``replaced`` words to ignore.

    A window's hash is the XOR of one term per word, so a word can be removed with another XOR.
    """
    combinations_sql = ", ".join(
        f"array({', '.join(map(str, ignored))})"
        for count in range(seeds.substitutions + 1)
        for ignored in combinations(range(seeds.window), count)
    )
    ignored_terms = (
        f"nvl(get(terms, get(ignored, {i})), 0)" for i in range(seeds.substitutions)
    )
    terms_sql = "transform(slice(context, shift + 1, window), (word, at) -> xxhash64(window, at, word))"
    return (
        contexts.drop("seed")
        .selectExpr("*", f"explode(sequence(0, {seeds.margin})) AS shift")
        .filter(
            "context[shift] IS NOT NULL AND context[shift + window - 1] IS NOT NULL"
        )
        .select("*", *aliased_columns(terms=terms_sql))
        .select(
            "*",
            *aliased_columns(
                whole="aggregate(terms, 0L, (total, term) -> total ^ term)"
            ),
        )
        .selectExpr(
            "*",
            f"explode(IF({_max_substitutions(seeds)} > 0, array({combinations_sql}), array(array()))) AS ignored",
        )
        .select(
            "*",
            *aliased_columns(
                replaced="size(ignored)", seed=" ^ ".join(["whole", *ignored_terms])
            ),
        )
    )


def _max_substitutions(seeds: SpacedSeeds) -> str:
    """Return a SQL expression for the number of substitutions allowed in a ``window``."""
    return f"IF(window = {seeds.window}, {seeds.substitutions}, 0)"


def _generate_seeds(texts: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Generate one row per mask and position ``at``. ``words`` holds null-padded word hashes."""
    words = regexp_extract_all(lower(null_to_empty("text")), lit(WORD_PATTERN), 0)
    padding = array_repeat(lit(None).cast("long"), seeds.margin)
    padded = concat(padding, transform(words, lambda word: xxhash64(word)), padding)
    last_start = f"size(words) - {2 * seeds.margin + seeds.span}"
    hashes_sql = ", ".join(
        f"xxhash64({mask_index}, {', '.join(f'words[at + {seeds.margin + offset}]' for offset in offsets)})"
        for mask_index, offsets in enumerate(seeds.offsets)
    )
    return (
        texts.withColumn("words", padded)
        .drop("text")
        .selectExpr(
            "*",
            f"explode(IF({last_start} >= 0, sequence(0, {last_start}), NULL)) AS at",
        )
        .selectExpr("*", f"explode(array({hashes_sql})) AS seed")
    )


def _extract_context(seeds: SpacedSeeds) -> Column:
    """Return the slice of ``words`` covering every window that contains the mask at ``at``."""
    return F.slice("words", col("at") + 1, seeds.span + 2 * seeds.margin)


def _prefilter_seeds(texts: DataFrame, item_seeds: DataFrame) -> DataFrame:
    """Drop most non-matching seeds with a broadcast Bloom filter before they are shuffled."""
    cell = pmod("seed", lit(SIEVE_CELLS)).alias("cell")
    bits = expr(
        " | ".join(
            f"shiftleft(1L, int((seed >> {shift}) & 63))" for shift in (32, 40, 48)
        )
    )
    bloom_filter = item_seeds.groupBy(cell).agg(bit_or(bits).alias("bits"))
    return (
        texts.select("*", cell)
        .join(broadcast(bloom_filter), "cell")
        .filter(col("bits").bitwiseAND(bits) == bits)
    )

"""Detect credentials in text with regexes and two character-level Markov models, all in Spark SQL.

One model describes random strings and the other ordinary identifiers. A long token is flagged when
it is much more likely under the first model than the second, regardless of its context.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    col,
    concat,
    greatest,
    lit,
    position,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from spokewatch.functions.sql import array_literal, aliased_columns
from spokewatch.llm.expressions import let, null_to_empty, prefix_scan
from spokewatch.llm.frames import bounded_sample

ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_LENGTH = 6
ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{16,}"
HEX_STRING_PATTERN = "[0-9a-f]{24,}"

ALPHABET = string.ascii_letters + string.digits + "+/_-"
CANDIDATE_PATTERN = "[A-Za-z0-9+/_-]{16,}"

# Sort order for spans with the same start offset.
SECRET_KINDS = ("assign", "access", "hex", "random")

# Weight of the uniform distribution mixed into each model, so no transition has zero probability.
SMOOTHING = 0.1

_BLOCK_CHARACTERS = 256

# Source code vocabulary that the identifier model would not learn from prose alone.
CODE_WORDS = """
    abstract access account adapter address application array authentication background binary
    buffer builder bytes cache callback checksum client column command compute configuration
    connection content context controller create current database default delete directory display
    document download element encoding environment error event exception execute export factory
    field file filter format framework function generate get global group handler header helper
    http image implementation index initialize input instance interface item java job json key
    layout length library listener load local logger manager mapping maximum memory message method
    minimum model module name network number object offset option output package parameter parser
    path policy process project property provider proxy public query queue reader record remove
    request resource response result runtime schema search security server service session set
    settings size source static status storage stream string system table template test thread
    timeout transaction type unknown update user utils validate value version view widget window
    worker wrapper writer
""".split()


@dataclass(frozen=True)
class MarkovModel:
    """Row-major table of ``log P(b | a, random) - log P(b | a, ordinary)`` for all ``ALPHABET`` bigrams.

    A token is classified as random if its log ratios sum to at least ``threshold``. At 10, the false
    positive rate is below 1 in 22,000 for tokens that follow the ordinary model.
    """

    log_ratios: tuple[float, ...]
    threshold: float = 10.0

    def score(self, token: Column) -> Column:
        """Return the log-likelihood ratio of a token of two or more ``ALPHABET`` characters."""
        table = split(lit(",".join(map(str, self.log_ratios))), ",").cast(
            "array<double>"
        )
        return aggregate(
            _steps(token), lit(0.0), lambda acc, bigram_idx: acc + table[bigram_idx]
        )


def fit_markov(samples: DataFrame) -> MarkovModel:
    """Fit both models on labelled ``samples`` with columns ``sample`` (string) and ``is_random`` (boolean).

    Nulls and characters outside ``ALPHABET`` are skipped. Unseen characters get a uniform transition
    distribution. At most two counts per bigram are collected to the driver.
    """
    counts = (
        samples.filter("is_random IS NOT NULL AND length(sample) > 1")
        .selectExpr(
            "is_random", "sample", "explode(sequence(1, length(sample) - 1)) AS at"
        )
        .groupBy("is_random", substring("sample", col("at"), 2).alias("pair"))
        .count()
        .filter(col("pair").rlike(f"[{ALPHABET}]{{2}}"))
    )
    transition_counts = {
        (is_random, pair): count for is_random, pair, count in counts.collect()
    }

    def compute_log_probs(is_random: bool, prev_char: str) -> list[float]:
        row = [
            transition_counts.get((is_random, prev_char + next_char), 0)
            for next_char in ALPHABET
        ]
        probs = [count / sum(row) if any(row) else 1 / len(row) for count in row]
        return [
            math.log((1 - SMOOTHING) * prob + SMOOTHING / len(row)) for prob in probs
        ]

    return MarkovModel(
        tuple(
            round(random_logp - ordinary_logp, 3)
            for prev_char in ALPHABET
            for random_logp, ordinary_logp in zip(
                compute_log_probs(True, prev_char), compute_log_probs(False, prev_char)
            )
        )
    )


def build_training_samples(
    docs: DataFrame, max_documents: int = 300, max_words: int = 5000
) -> DataFrame:
    """Generate synthetic labelled samples for :func:`fit_markov` from an unlabelled corpus.

    Up to ``max_words`` distinct words are sampled from up to ``max_documents`` documents. Each word
    produces identifiers in common naming styles and digests in common key encodings. ``CODE_WORDS``
    are always included, so even an empty corpus gives a usable model.
    """
    sampled = bounded_sample(docs.select("doc_id", "text"), max_documents, "doc_id")
    words = sampled.selectExpr(
        "explode(regexp_extract_all(lower(text), '[a-z]{2,40}', 0)) AS word"
    )
    words = words.distinct().orderBy(xxhash64("word")).limit(max_words)
    code_words = array_literal(CODE_WORDS)
    seeds = words.selectExpr("word", "word AS seed").union(
        docs.sparkSession.range(0, 16 * len(CODE_WORDS), numPartitions=1).selectExpr(
            f"{code_words}[int(id % {len(CODE_WORDS)})]", "string(id)"
        )
    )
    parts = aliased_columns(
        other=f"{code_words}[pmod(hash(seed), {len(CODE_WORDS)})]",
        number="string(pmod(xxhash64(seed), 2030))",
        digest="sha1(seed)",
        packed="base64(unhex(sha2(seed, 384)))",
    )
    identifier_exprs = (
        "word",
        "upper(word)",
        "concat(other, initcap(word))",
        "concat(initcap(word), initcap(other))",
        "concat(word, '_', other)",
        "upper(concat(other, '_', word))",
        "concat(other, '/', word, '-', number, '/', other)",
    )
    random_exprs = (
        "digest",
        "upper(digest)",
        "packed",
        "translate(reverse(packed), '+/', '-_')",
    )
    single_case_exprs = ("lower(left(packed, 32))", "upper(right(packed, 32))")
    labelled = [f"{expr}, false" for expr in identifier_exprs]
    labelled += [f"{expr}, true" for expr in random_exprs + single_case_exprs]
    stack_expr = f"stack({len(labelled)}, {', '.join(labelled)}) AS (sample, is_random)"
    return seeds.select("word", *parts).selectExpr(stack_expr)


def find_secrets(docs: DataFrame, model: MarkovModel) -> DataFrame:
    """Return ``doc_id`` and the ``spans`` from :func:`secret_spans` for each input row."""
    return docs.select("doc_id", secret_spans(col("text"), model).alias("spans"))


def secret_spans(text: Column, model: MarkovModel) -> Column:
    """Return an array of secret spans with ``kind``, ``start`` and exclusive ``end`` in code points.

    The kinds are ``assign`` (a credential name assigned a value of six or more characters),
    ``access`` (a cloud access key id), ``hex`` (24 or more lowercase hex digits) and ``random`` (a
    token of 16 or more characters that the model classifies as random). Matches of the same kind
    are leftmost and non-overlapping, but different kinds may overlap. Spans are sorted by start,
    then kind. Null text returns an empty array.
    """

    def has_min_value_length(match: Column) -> Column:
        return (
            F.length(regexp_extract(match["value"], ASSIGNMENT_PATTERN, 2))
            >= MIN_ASSIGNED_LENGTH
        )

    def is_random(match: Column) -> Column:
        return model.score(match["value"]) >= model.threshold

    def find_all_matches(content: Column) -> Column:
        return concat(
            F.filter(
                _find_matches(content, ASSIGNMENT_PATTERN, "assign"),
                has_min_value_length,
            ),
            _find_matches(content, ACCESS_KEY_PATTERN, "access"),
            _find_matches(content, HEX_STRING_PATTERN, "hex"),
            F.filter(_find_matches(content, CANDIDATE_PATTERN, "random"), is_random),
        )

    return transform(
        sort_array(let(null_to_empty(text), find_all_matches)),
        lambda match: struct(
            *(match[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )


def redact(text: Column, model: MarkovModel, placeholder: str = "[REDACTED]") -> Column:
    """Replace each contiguous range of secrets with one ``placeholder``. Nulls are preserved."""

    def replace_spans(spans: Column) -> Column:
        gaps = zip_with(
            array_prepend(prefix_scan(spans["end"], greatest), 0),
            array_append(spans["start"], F.length(text)),
            lambda start, end: struct(
                start.alias("start"), (end - start).alias("length")
            ),
        )
        retained_ranges = F.filter(
            gaps, lambda gap, i: (gap["length"] > 0) | i.isin(0, size(spans))
        )
        redacted = array_join(_extract_substrings(text, retained_ranges), placeholder)
        return when(size(spans) > 0, redacted).otherwise(text)

    return let(secret_spans(text, model), replace_spans)


def _extract_substrings(text: Column, ranges: Column) -> Column:
    """Extract the substring for each (``start``, ``length``) range.

    Indexing into UTF-8 requires a linear scan, so the text is split into blocks to keep scans short.
    """

    def extract(blocks: Column, start: Column, length: Column) -> Column:
        first_block = (start / _BLOCK_CHARACTERS).cast("int")
        offset = start % _BLOCK_CHARACTERS
        num_blocks = ((offset + length) / _BLOCK_CHARACTERS).cast("int") + 1
        return substring(
            array_join(F.slice(blocks, first_block + 1, num_blocks), ""),
            offset + 1,
            length,
        )

    return let(
        regexp_extract_all(text, lit(f"(?s).{{1,{_BLOCK_CHARACTERS}}}"), 0),
        lambda blocks: transform(
            ranges, lambda span: extract(blocks, span["start"], span["length"])
        ),
    )


def _find_matches(text: Column, pattern: str, kind: str) -> Column:
    """Return regex matches with their offsets, computed from cumulative gap and match lengths."""

    def build_span(value: Column, end: Column) -> Column:
        return struct(
            (end - F.length(value)).alias("start"),
            lit(SECRET_KINDS.index(kind)).alias("rank"),
            end.alias("end"),
            lit(kind).alias("kind"),
            value.alias("value"),
        )

    def add_offsets(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        strides = zip_with(
            gaps, values, lambda gap, value: F.length(gap) + F.length(value)
        )
        spans = zip_with(values, prefix_scan(strides, add), build_span)
        return when(size(values) > 0, spans).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), add_offsets)


def _steps(token: Column) -> Column:
    """Return the transition table index of each character bigram in a token."""
    char_codes = transform(
        split(token, ""), lambda char: position(char, lit(ALPHABET)) - 1
    )
    return let(
        char_codes,
        lambda codes: transform(
            F.slice(codes, 2, size(codes)),
            lambda next_code, i: codes[i] * len(ALPHABET) + next_code,
        ),
    )

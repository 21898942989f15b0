"""Queries that run each corpus operator on the full tables in a data directory and summarize the output."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, expr

from spokewatch.functions.sql import aliased_columns
from spokewatch.llm import (
    bpe,
    decontamination,
    jaccard,
    language,
    licenses,
    neighbours,
    repeats,
    secret_scan,
    urls,
    warc,
)
from spokewatch.llm.frames import repartition_if_needed
from spokewatch.llm.license_rules import BASE_RULES, RULES
from spokewatch.sources.dataset import read_table
from spokewatch.sources.scratch import scratch_path

TOKENIZER_FILE = "word_bpe_49k.json"

URL_RULES = (
    urls.UrlRule(urls.ALLOW, "org", "/"),
    urls.UrlRule(urls.BLOCK, "example.org", "/es/"),
    urls.UrlRule(urls.BLOCK, "example.org", "/en/1"),
    urls.UrlRule(urls.ALLOW, "com", "/fr/"),
    urls.UrlRule(urls.BLOCK, "com", "/de/"),
)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 400-byte substrings and summarize the result for each document.

    ``n_repeated_words`` counts the words in repeated passages of more than 50 words, whether or not
    they were removed.
    """

    def total_length_sql(spans: str) -> str:
        return f"aggregate({spans}, 0L, (total, span) -> total + span.end - span.start)"

    summary = aliased_columns(
        n_removed=total_length_sql("removed"),
        n_spans="bigint(size(removed))",
        kept_sha256="sha2(kept, 256)",
        n_repeated_words=total_length_sql("passages"),
    )
    deduplicated = repeats.remove_repeats(
        read_documents(spark, data_dir), length=400, passage_words=51
    )
    return deduplicated.select("doc_id", "n_bytes", *summary)


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels and the match positions of the three base phrases."""

    def labels_sql(matches: str) -> str:
        return f"array_join(array_sort(array_distinct({matches}.label)), ',')"

    base_rule_ids = ", ".join(str(RULES.index(rule)) for rule in BASE_RULES)
    match_columns = aliased_columns(
        base=f"filter(matches, found -> found.rule IN ({base_rule_ids}))",
        standing="filter(matches, found -> NOT found.suppressed)",
    )
    summary = aliased_columns(
        n_base="bigint(size(base))",
        first_word="bigint(array_min(base.start))",
        last_word="bigint(array_max(base.start))",
        base_labels=labels_sql("base"),
        labels=labels_sql("concat(base, standing)"),
        score="coalesce(array_max(concat(base, standing).confidence), 0D)",
    )
    scanned = licenses.scan_licenses(read_documents(spark, data_dir))
    return scanned.select("doc_id", "n_words", *match_columns).select(
        "doc_id", "n_words", *summary
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked using rules, falling back to boosted trees."""
    pages = read_table(spark, data_dir, "pages")
    return urls.classify_urls(
        pages,
        URL_RULES,
        urls.fit_url_model(urls.generate_weak_labels(pages, URL_RULES)),
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = read_documents(spark, data_dir)
    codec = bpe.compile_codec(docs, default_tokenizer())
    return bpe.round_trip_documents(docs, codec).select(
        "doc_id",
        "n_tokens",
        _ids_digest(col("ids")).alias("ids_sha256"),
        "decoded_sha256",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = read_documents(spark, data_dir)
    held_out = expr("crc32(string(doc_id)) % 3 <=> 1")
    predictions = language.identify_languages(
        docs, language.fit_language_model(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        col("lang").alias("lang_pred"),
        "score",
        "rejected",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 85% Jaccard similarity on four-word shingles."""
    return jaccard.cluster_near_duplicates(
        read_documents(spark, data_dir), width=4, percent=85
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives, read them back, and return each page's record metadata."""
    pages = read_table(spark, data_dir, "pages")
    archives = warc.write_archives(pages, scratch_path(spark, "archives"))
    return warc.index_pages(warc.read_archives(archives))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, allowing a few word substitutions."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.flag_contaminated(read_documents(spark, data_dir), benchmark)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each vector whose id is a multiple of 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.build_index(vectors).search(
        vectors.filter("vec_id % 100 = 0"), k=10
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the pattern-based matches."""

    def format_spans_sql(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    docs = read_documents(spark, data_dir)
    model = secret_scan.fit_markov(secret_scan.build_training_samples(docs))
    counts = {
        f"n_{kind}": f"bigint(size(filter(spans, s -> s.kind = '{kind}')))"
        for kind in ("assign", "access", "hex")
    }
    pattern_spans = format_spans_sql("filter(spans, s -> s.kind <> 'random')")
    summary = aliased_columns(
        **counts,
        base_sha256=f"sha2({pattern_spans}, 256)",
        spans=format_spans_sql("spans"),
    )
    return secret_scan.find_secrets(docs, model).select("doc_id", *summary)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table from a data directory, repartitioning if needed."""
    return repartition_if_needed(read_table(spark, data_dir, "documents"))


def default_tokenizer() -> str:
    """Return the path of the default tokenizer file under ``$TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _ids_digest(ids: Column) -> Column:
    """Return the SHA-256 of token ids packed as little-endian uint32, the training shard format."""

    @arrow_udf("string")
    def digest_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            packed = (row.values.to_numpy().astype("<u4") for row in batch)
            yield pa.array(
                [hashlib.sha256(row).hexdigest() for row in packed], pa.string()
            )

    return digest_ids(ids)

"""Five-stage pipeline that converts raw documents to token ids.

Each stage takes the Spark session, the previous stage's output, and the data directory. All stages
except the last preserve their input columns. Call ``run(spark, data_dir)``, or

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from spokewatch.llm import bpe, decontamination, jaccard, language, secret_scan
from spokewatch.llm.frames import written
from spokewatch.llm.queries import default_tokenizer, read_documents
from spokewatch.session import build_session
from spokewatch.sources.dataset import read_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters or match no language learned from the labelled documents.

    Null and empty texts are dropped. A null ``lang`` only excludes a row from training, and
    duplicate rows are kept.
    """
    return language.drop_rejected(docs, language.fit_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents at 80% Jaccard similarity on five-word shingles.

    Keeps the smallest id in each cluster, with null ids sorted last. Duplicate rows are reduced to
    one, and a text without words never matches another.
    """
    return jaccard.drop_near_duplicates(docs, width=5, percent=80)


def drop_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that overlap the ``benchmark`` table in the data directory.

    Null and empty texts are kept. Nothing is dropped if the benchmark is empty.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars``. No rows are dropped.

    A null text stays null and gets a null ``n_chars``.
    """
    model = secret_scan.fit_markov(secret_scan.build_training_samples(docs))
    redacted = docs.withColumn("text", secret_scan.redact(col("text"), model))
    return redacted.withColumn("n_chars", length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, the BPE token ``ids``, and a hash of the decoded text.

    Produces one row per input row. A null or blank text has no tokens.
    """
    return bpe.round_trip_documents(docs, bpe.compile_codec(docs, default_tokenizer()))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("secret_scan", redact_secrets),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing to Parquet between stages."""
    docs = read_documents(spark, sf_dir)
    *cleaning_stages, (_, final_stage) = STAGES
    for _, stage in cleaning_stages:
        docs = written(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Turn raw documents into token ids.")
    parser.add_argument(
        "data_dir", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the token ids, as Parquet")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output)

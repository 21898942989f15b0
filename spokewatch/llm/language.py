"""Language identification with averaged subword embeddings and a linear softmax.

Based on Joulin et al., "Bag of tricks for efficient text classification", 2016. The model is fitted
by stochastic gradient descent on a bounded sample, then applied to full texts on the executors.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    concat,
    desc,
    explode,
    greatest,
    lit,
    lower,
    pmod,
    row_number,
    struct,
    substring,
    when,
    xxhash64,
)

from spokewatch.llm.batches import lengths_to_offsets, byte_view, concat_ranges
from spokewatch.llm.expressions import null_to_empty
from spokewatch.llm.frames import limit_arrow_batch_size, written

UNDETERMINED = "und"

# Subwords are byte n-grams of these lengths, hashed to rows of the embedding table.
SUBWORD_BYTES = (2, 3, 5)
BUCKET_BITS = 18
DIMENSIONS = 16

# Each sampled document yields one excerpt of each of these lengths, at a pseudorandom offset.
EXCERPT_CHARACTERS = (8, 16, 40, 160)
CALIBRATION_FRACTION = 0.15

EPOCHS = 3
MIN_STEPS = 600
BATCH_SIZE = 32
LEARNING_RATE = 0.8

_BLOCK_BYTES = 2**16
_PREDICTION_SCHEMA = "struct<lang: string, score: double, rejected: boolean>"


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier and its rejection thresholds.

    Averaging commutes with the linear layer, so ``logits`` stores the precomputed contribution of
    each subword bucket to each language. The mean over n subwords is multiplied by
    ``scale * n ** growth`` before the softmax, because longer texts provide stronger evidence.
    """

    languages: tuple[str, ...]
    logits: np.ndarray
    seen: np.ndarray
    scale: float = 1.0
    growth: float = 0.0
    min_score: float = 0.5
    min_familiar: float = 0.0

    def predict(self, text: Column) -> Column:
        """Classify the full text and return a struct of ``lang``, ``score`` and ``rejected``.

        ``lang`` is the most probable language, with ties broken by sort order, and ``score`` is its
        calibrated probability. A text is rejected if its score is below ``min_score``, or if the
        fraction of its subwords seen in training is below ``min_familiar`` (e.g. an unknown
        script). Null texts and texts without letters are rejected as ``und`` with score 0. A model
        with no languages labels every text ``und`` and rejects only those without letters.
        """

        def undetermined(rejected: Column) -> Column:
            return struct(lit(UNDETERMINED), lit(0.0), rejected).cast(
                _PREDICTION_SCHEMA
            )

        @arrow_udf(_PREDICTION_SCHEMA)
        def classify(texts: pa.Array) -> pa.Array:
            mean_logits, seen_fraction, counts = self._evidence(texts)
            probs = self._chances(mean_logits, counts)
            score = probs.max(axis=1)
            rejected = (score < self.min_score) | (seen_fraction < self.min_familiar)
            lang = pa.array(self.languages).take(probs.argmax(axis=1))
            fields = {"lang": lang, "score": score, "rejected": rejected}
            return pa.record_batch(fields).to_struct_array()

        if not self.languages:
            return undetermined(~_has_letter(text))
        prediction = classify(_normalised(null_to_empty(text)))
        return when(_has_letter(text), prediction).otherwise(undetermined(lit(True)))

    def _evidence(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's mean logits, fraction of known subwords, and subword count."""
        tables = [*self.logits, self.seen]
        sums = np.zeros((len(tables), len(texts)))
        counts = np.zeros(len(texts))
        for rows, offsets, buckets in _hash_subwords(texts):
            counts[rows] += np.diff(offsets)
            for total, table in zip(sums, tables):
                total[rows] += np.add.reduceat(
                    table.take(buckets), offsets[:-1], dtype=float
                )
        counts = counts.clip(min=1)
        return (sums[:-1] / counts).T, sums[-1] / counts, counts

    def _chances(self, mean_logits: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return _softmax(mean_logits * (self.scale * counts**self.growth)[:, None])


def fit_language_model(
    docs: DataFrame, max_documents: int = 8000, precision: float = 0.95
) -> LanguageModel:
    """Fit a model that predicts ``lang`` from ``text``, using at most ``max_documents`` documents.

    The sample is stratified with an equal quota per language to reduce class imbalance. Rows with
    a null ``lang`` or without letters are ignored. A holdout set is used to calibrate the scores
    and to choose the lowest score threshold (at least 0.5) at which the accepted excerpts reach
    the target ``precision``.
    """
    sample = _sample_excerpts(docs, max_documents).toArrow()
    sample = sample.sort_by([(name, "ascending") for name in sample.column_names])
    languages, labels = np.unique(
        np.array(sample["lang"].to_pylist(), object), return_inverse=True
    )
    if len(languages) == 0:
        return LanguageModel((), np.empty((0, 0)), np.empty(0))
    texts = sample["excerpt"].combine_chunks()
    holdout = sample["held_back"].to_numpy()
    model = _train(texts.filter(~holdout), labels[~holdout], languages)
    return (
        _calibrate(model, texts.filter(holdout), labels[holdout], precision)
        if holdout.any()
        else model
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id`` and the three :meth:`LanguageModel.predict` fields for each input row."""
    predictions = docs.select("doc_id", model.predict(col("text")).alias("prediction"))
    return limit_arrow_batch_size(predictions).select("doc_id", "prediction.*")


def drop_rejected(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Filter out rows rejected by the model, preserving all columns and duplicate rows."""
    return limit_arrow_batch_size(docs).filter(~model.predict(col("text"))["rejected"])


def _has_letter(text: Column) -> Column:
    return null_to_empty(text).rlike(r"\p{L}")


def _normalised(text: Column) -> Column:
    return concat(lit(" "), lower(text), lit(" "))


def _sample_excerpts(docs: DataFrame, max_documents: int) -> DataFrame:
    """Build a stratified training sample with columns ``lang``, ``held_back`` and ``excerpt``."""
    labelled = docs.filter(col("lang").isNotNull() & _has_letter(col("text")))
    lang_counts = labelled.groupBy("lang").count().orderBy(desc("count"), "lang")
    top_lang_counts = written(lang_counts.limit(max_documents))
    quota = max_documents // max(top_lang_counts.count(), 1)

    def extract_excerpt(length: int) -> Column:
        num_positions = greatest(F.length("text") - length + 1, lit(1))
        start = pmod(F.hash("draw", lit(length)), num_positions)
        return _normalised(substring("text", start + 1, length))

    rank = row_number().over(Window.partitionBy("lang").orderBy("draw"))
    return (
        labelled.select(
            "lang", "text", pmod(xxhash64("text"), lit(2**53)).alias("draw")
        )
        .join(broadcast(top_lang_counts), "lang")
        .filter(col("draw") / 2**53 < 2 * quota / col("count"))
        .select(
            "lang",
            "draw",
            array(*map(extract_excerpt, EXCERPT_CHARACTERS)).alias("excerpts"),
        )
        .distinct()
        .withColumn("rank", rank)
        .filter(col("rank") <= quota)
        .select(
            "lang",
            (col("rank") % round(1 / CALIBRATION_FRACTION) == 0).alias("held_back"),
            explode("excerpts").alias("excerpt"),
        )
    )


def _hash_subwords(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Hash the subwords of normalised texts to bucket ids, in blocks of bounded size.

    Yields tuples of row indices, each row's offsets into the bucket ids, and the bucket ids.
    Non-letter ASCII characters are treated as spaces, which may only start or end a subword.
    """
    data, text_offsets = byte_view(texts)
    for base in range(0, len(data), _BLOCK_BYTES):
        count = min(_BLOCK_BYTES, len(data) - base)
        block = np.zeros(count + 8, np.uint8)
        block[: len(data) - base] = data[base : base + count + 8]
        is_letter = (block >= 128) | ((block >= ord("a")) & (block <= ord("z")))
        ngrams = np.ndarray(count, "<u8", block * is_letter, strides=(1,))
        for length in SUBWORD_BYTES:
            valid = is_letter[:count] | is_letter[1 : count + 1]
            for offset in range(1, length - 1):
                valid &= is_letter[offset : offset + count]
            starts = np.flatnonzero(valid)
            if len(starts):
                hashes = (
                    ngrams[starts] << 64 - 8 * length >> 8 | length
                ) * 0x9E3779B97F4A7C15
                hashes = (
                    hashes ^ hashes >> 32
                ) * 0xD6E8FEB86659FD93 >> 64 - BUCKET_BITS
                first, last = np.searchsorted(
                    text_offsets, [base, base + count - 1], "right"
                )
                splits = np.searchsorted(
                    starts, text_offsets[first - 1 : last + 1] - base
                )
                rows = np.flatnonzero(np.diff(splits))
                yield rows + first - 1, np.append(
                    splits[rows], len(starts)
                ), hashes.view("i8")


def _train(
    texts: pa.Array, labels: np.ndarray, languages: Sequence[str]
) -> LanguageModel:
    """Minimise cross-entropy using mini-batch gradient descent with linear learning rate decay."""
    row_ids = [np.empty(0, np.int32)]
    buckets = [np.empty(0, np.int32)]
    for rows, offsets, block in _hash_subwords(texts):
        row_ids.append(np.repeat(rows, np.diff(offsets)).astype(np.int32))
        buckets.append(block.astype(np.int32))
    row_ids = np.concatenate(row_ids)
    buckets = np.concatenate(buckets)[np.argsort(row_ids, kind="stable")]
    counts = np.bincount(row_ids, minlength=len(texts))
    starts = lengths_to_offsets(counts)
    nonempty_rows = np.flatnonzero(counts)

    rng = np.random.default_rng(0)
    embeddings = np.zeros((DIMENSIONS, 2**BUCKET_BITS), np.float32)
    weights = rng.normal(0, 0.5, (DIMENSIONS, len(languages))).astype(np.float32)
    steps = (
        max(MIN_STEPS, EPOCHS * len(nonempty_rows) // BATCH_SIZE)
        if len(nonempty_rows)
        else 0
    )
    for step in range(steps):
        batch = rng.choice(nonempty_rows, BATCH_SIZE)
        sizes = counts[batch]
        batch_buckets = buckets[concat_ranges(starts[batch], sizes)]
        hidden = (
            np.add.reduceat(
                embeddings.take(batch_buckets, 1),
                lengths_to_offsets(sizes)[:-1],
                axis=1,
            )
            / sizes
        )
        error = _softmax(hidden.T @ weights)
        error[np.arange(BATCH_SIZE), labels[batch]] -= 1
        error *= LEARNING_RATE * (1 - step / steps)
        gradients = np.repeat(
            (weights @ error.T / sizes).astype(np.float32), sizes, axis=1
        )
        for row, gradient in zip(embeddings, gradients):
            np.subtract.at(row, batch_buckets, gradient)
        weights -= hidden @ error / BATCH_SIZE

    seen = np.zeros(2**BUCKET_BITS, np.float32)
    seen[buckets] = 1
    # Round to multiples of 1/1024, which sum exactly, so scores don't depend on block boundaries.
    logits = np.round(weights.T @ embeddings * 1024) / 1024
    return LanguageModel(tuple(languages), logits, seen)


def _calibrate(
    model: LanguageModel, texts: pa.Array, labels: np.ndarray, precision: float
) -> LanguageModel:
    """Tune the temperature to minimise holdout log loss, then set both rejection thresholds."""
    mean_logits, seen_fraction, counts = model._evidence(texts)

    def log_loss(candidate: LanguageModel) -> float:
        probs = candidate._chances(mean_logits, counts)[np.arange(len(labels)), labels]
        return -np.log(probs + 1e-6).mean()

    candidates = (
        replace(model, scale=float(scale), growth=growth)
        for growth in (0.0, 0.25, 0.5, 0.75, 1.0)
        for scale in np.geomspace(0.005, 5, 40)
    )
    model = min(candidates, key=log_loss)
    probs = model._chances(mean_logits, counts)
    order = np.argsort(-probs.max(axis=1), kind="stable")
    is_correct = (probs.argmax(axis=1) == labels)[order]
    meets_target = np.cumsum(is_correct) >= precision * np.arange(
        1, len(is_correct) + 1
    )
    # Raise min_score above its default only if accepting every excerpt misses the target precision.
    threshold = (
        0.0
        if meets_target[-1]
        else probs.max(axis=1)[order][meets_target].min(initial=1.0)
    )
    return replace(
        model,
        min_score=max(model.min_score, min(float(threshold), precision)),
        min_familiar=float(np.quantile(seen_fraction, 0.05)) / 2,
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)

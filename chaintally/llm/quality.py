"""Text quality classifier based on supervised subword embeddings.

Word and character n-grams are hashed into buckets, each with a learned embedding. A document is
represented by the mean of its n-gram embeddings and classified by a softmax layer. The model is
trained with stochastic gradient descent (SGD) on a bounded sample, and inference runs in Spark.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from chaintally.llm.batches import apply_text_udf, iter_slices, to_python_strings
from chaintally.llm.hashing import (
    GOLDEN_GAMMA,
    all_but_spaces,
    code_points,
    mix64,
    word_hashes,
)
from chaintally.llm.labelled import (
    SampleLimit,
    character_ngrams,
    count_buckets,
    draw_sample,
    examples,
    sigmoid,
)

BUCKET_BITS = 19
CHARACTER_ORDERS = (3, 4)
DIMENSIONS = 8
THRESHOLD = 0.5
TRAINING_SAMPLE = SampleLimit(rows=8000, text_bytes=16 << 20)
# Minimum number of epochs. Small samples get extra epochs to reach about MIN_STEPS steps.
EPOCHS = 3
MIN_STEPS = 5000
LEARNING_RATE = 0.2


@dataclass(frozen=True)
class QualityModel:
    """Per-bucket embeddings, plus the softmax layer's weights and bias for labels 0 and 1."""

    vectors: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def score(self, spark: SparkSession) -> Column:
        """Return the probability of label 1 for ``text``. Null or empty text uses only the bias."""
        # Both layers are linear, so executors only need each bucket's log-odds contribution.
        log_odds_bc = spark.sparkContext.broadcast(
            self.vectors @ (self.output[1] - self.output[0])
        )
        bias = float(self.bias[1] - self.bias[0])

        def predict_proba(texts: list[str]) -> pa.Array:
            sums = np.zeros(len(texts))
            counts = np.zeros(len(texts))
            for text_idx, buckets in _ngrams(texts):
                sums += np.bincount(
                    text_idx, log_odds_bc.value.take(buckets), len(texts)
                )
                counts += np.diff(
                    text_idx.searchsorted(
                        np.arange(len(texts) + 1, dtype=text_idx.dtype)
                    )
                )
            return pa.array(sigmoid(sums / np.maximum(counts, 1) + bias))

        return apply_text_udf(predict_proba, "double")


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    column: str = "quality",
    bound: SampleLimit = TRAINING_SAMPLE,
    seed: int = 0,
) -> QualityModel:
    """Train a model to predict ``column`` of ``labels`` on a document sample capped by ``bound``.

    Null and conflicting labels are ignored. With no training examples, every score is 0.5.
    """
    labelled = examples(docs, labels, column, bound.rows)
    sample = draw_sample(labelled, bound).toArrow().sort_by("lot")
    labelled.free()
    return fit_embeddings(
        sample["text"].combine_chunks(), sample["label"].to_pylist(), seed
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` column without a shuffle. Identical texts get identical scores."""
    return docs.withColumn("score", model.score(docs.sparkSession))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter to rows that score at least ``threshold``, preserving the input schema."""
    return docs.filter(model.score(docs.sparkSession) >= threshold)


def fit_embeddings(texts: pa.Array, labels: Sequence[int], seed: int) -> QualityModel:
    """Minimize cross-entropy with per-example SGD, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(seed)
    vectors = np.zeros((1 << BUCKET_BITS, DIMENSIONS), np.float32)
    output = rng.normal(0, DIMENSIONS**-0.5, (2, DIMENSIONS)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    bags = [
        bag
        for chunk in iter_slices(texts)
        for bag in _ngram_bags(to_python_strings(chunk))
    ]
    epochs = max(EPOCHS, MIN_STEPS // max(len(bags), 1))
    order = np.concatenate([rng.permutation(len(bags)) for _ in range(epochs)])
    for example_idx, lr in zip(
        order, np.linspace(LEARNING_RATE, 0, len(order), dtype=np.float32)
    ):
        buckets, freqs = bags[example_idx]
        embeddings = vectors.take(buckets, axis=0)
        doc_vector = freqs @ embeddings
        logits = output @ doc_vector + bias
        error = np.exp(logits - np.logaddexp(*logits))
        error[labels[example_idx]] -= 1
        # Normalize so the document vector's step size is independent of the number of n-grams.
        vectors[buckets] = embeddings - np.outer(
            freqs / (freqs @ freqs), lr * error @ output
        )
        output -= lr * np.outer(error, doc_vector) / (1 + doc_vector @ doc_vector)
        bias -= lr * error
    return QualityModel(vectors, output, bias)


def _ngram_bags(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct n-gram buckets and their relative frequencies."""
    text_idx, buckets, counts = count_buckets(_ngrams(texts), BUCKET_BITS)
    splits = text_idx.searchsorted(np.arange(1, len(texts)))
    for text_buckets, text_counts in zip(
        np.split(buckets, splits), np.split(counts, splits)
    ):
        yield text_buckets, (text_counts / text_counts.sum()).astype(np.float32)


def _ngrams(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield text indices and buckets for case-sensitive character n-grams, words and word bigrams.

    A word that repeats the previous word is replaced by a shared sentinel hash, so what the model
    learns about consecutive repetition generalizes to unseen words.
    """
    codes, bounds = code_points(texts)
    yield from character_ngrams(codes, bounds, CHARACTER_ORDERS, BUCKET_BITS)
    starts, words = word_hashes(codes, all_but_spaces)
    text_idx = np.repeat(
        np.arange(len(texts), dtype=np.uint32), np.diff(starts.searchsorted(bounds))
    )
    same_text = text_idx[1:] == text_idx[:-1]
    words[1:][same_text & (words[1:] == words[:-1])] = GOLDEN_GAMMA
    bigrams = mix64(words[:-1] * GOLDEN_GAMMA + words[1:])[same_text]
    for indices, hashes in ((text_idx, words), (text_idx[1:][same_text], bigrams)):
        yield indices, (hashes >> (64 - BUCKET_BITS)).astype(np.uint32)

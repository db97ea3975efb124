"""Toxicity classifier: logistic regression on character n-grams scaled by naive Bayes ratios.

Spark counts the hashed n-grams of all labelled texts by class to compute each n-gram's log-count
ratio. Each feature is that ratio times the square root of the n-gram's length-normalized frequency
in the text. Feature weights are fitted on a bounded sample.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, log, log1p

from chaintally.llm.batches import (
    to_list_array,
    flatten_list_array,
    apply_text_udf,
    iter_slices,
    to_python_strings,
)
from chaintally.llm.hashing import code_points
from chaintally.llm.labelled import (
    SampleLimit,
    character_ngrams,
    count_buckets,
    draw_sample,
    examples,
    sigmoid,
)
from chaintally.operators.staging import stage

BUCKET_BITS = 22
CHARACTER_ORDERS = (4, 5, 6)
THRESHOLD = 0.3
TRAINING_SAMPLE = SampleLimit(rows=20_000, text_bytes=32 << 20)
# A ratio is zeroed unless it reaches MIN_RATIO and passes a likelihood-ratio test at p = 0.0001.
# Otherwise, noise from the thousands of rare n-grams in a long text outweighs the informative ones.
MIN_RATIO = 1.0
MIN_EVIDENCE = 15.1
# Smoothing term added to the text length, so very short texts do not get extreme frequencies.
_DAMPING_CHARACTERS = 300


@dataclass(frozen=True)
class ToxicityModel:
    """Per-bucket log-count ratios and fitted weights, plus the bias (log odds with no features)."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, spark: SparkSession) -> Column:
        """Return the probability of label 1 for ``text``. Null or empty text uses only the bias."""
        scales_bc = spark.sparkContext.broadcast(self.ratios * self.weights)
        bias = self.bias

        def predict_proba(texts: list[str]) -> pa.Array:
            text_idx, _, values = _extract_features(texts, scales_bc.value)
            return pa.array(sigmoid(np.bincount(text_idx, values, len(texts)) + bias))

        return apply_text_udf(predict_proba, "double")


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    column: str = "toxic",
    bound: SampleLimit = TRAINING_SAMPLE,
) -> ToxicityModel:
    """Train a model to predict ``column`` of ``labels``.

    Ratios are computed from all examples, and weights are fitted on a sample capped by ``bound``.
    Null and conflicting labels are ignored. With no training examples, every score is 0.5.
    """
    labelled = examples(docs, labels, column)
    ratios = log_count_ratios(labelled.frame)
    ratios_bc = docs.sparkSession.sparkContext.broadcast(ratios)

    def featurize(texts: list[str]) -> pa.Array:
        text_idx, buckets, values = _extract_features(texts, ratios_bc.value)
        counts = np.bincount(text_idx, minlength=len(texts))
        arrays = [
            to_list_array(counts, buckets.astype(np.int32)),
            to_list_array(counts, values),
        ]
        return pa.StructArray.from_arrays(arrays, ["buckets", "values"])

    features = apply_text_udf(
        featurize, "struct<buckets: array<int>, values: array<float>>"
    )
    features_df = draw_sample(labelled, bound).withColumn("features", features)
    sample = features_df.select("lot", "label", "features.*").toArrow().sort_by("lot")
    labelled.free()
    ratios_bc.destroy()
    return ToxicityModel(ratios, *_fit_weights(sample))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` column without a shuffle. Identical texts get identical scores."""
    return docs.withColumn("score", model.score(docs.sparkSession))


def log_count_ratios(labelled_df: DataFrame) -> np.ndarray:
    """Compute each bucket's log ratio of smoothed frequencies for ``label`` 1 versus 0.

    Term frequency is sublinear (k occurrences count as 1 + ln k), so no single text can dominate.
    """

    def count_by_label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, 1 << BUCKET_BITS))
        for batch in batches:
            for label, label_totals in enumerate(totals):
                for chunk in iter_slices(
                    batch["text"].filter(batch["label"].to_numpy() == label)
                ):
                    _, buckets, counts = count_buckets(
                        _ngrams(to_python_strings(chunk)), BUCKET_BITS
                    )
                    np.add.at(label_totals, buckets, 1 + np.log(counts))
        nonzero = np.flatnonzero(totals.any(axis=0))
        yield pa.record_batch(
            {
                "bucket": nonzero,
                "clean": totals[0, nonzero],
                "toxic": totals[1, nonzero],
            }
        )

    bucket_counts = stage(
        labelled_df.select("text", "label")
        .mapInArrow(count_by_label, "bucket long, clean double, toxic double")
        .groupBy("bucket")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")),
        toxic_share=expr("try_divide(sum(toxic), sum(clean + toxic))"),
    )
    ratios = np.zeros(1 << BUCKET_BITS, np.float32)
    if 0 < (toxic_share := bucket_counts.measures["toxic_share"] or 0) < 1:
        toxic, clean = col("toxic"), col("clean")
        ratio = log1p(toxic / toxic_share) - log1p(clean / (1 - toxic_share))
        g_statistic = 2 * sum(
            coalesce(
                observed * log(observed / ((toxic + clean) * expected_share)), lit(0)
            )
            for observed, expected_share in (
                (toxic, toxic_share),
                (clean, 1 - toxic_share),
            )
        )
        significant_df = bucket_counts.frame.filter(
            (ratio >= MIN_RATIO) & (g_statistic >= MIN_EVIDENCE)
        )
        table = significant_df.select("bucket", ratio.alias("ratio")).toArrow()
        ratios[table["bucket"].to_numpy()] = table["ratio"].to_numpy()
    bucket_counts.free()
    return ratios


def _ngrams(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    codes, bounds = code_points([text.lower() for text in texts])
    return character_ngrams(codes, bounds, CHARACTER_ORDERS, BUCKET_BITS)


def _extract_features(
    texts: list[str], scales: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, bucket and scaled value of every n-gram with a nonzero scale."""
    selected_ngrams = []
    for text_idx, buckets in _ngrams(texts):
        is_nonzero = scales.take(buckets) != 0
        selected_ngrams.append((text_idx[is_nonzero], buckets[is_nonzero]))
    text_idx, buckets, counts = count_buckets(selected_ngrams, BUCKET_BITS)
    lengths = np.array([len(text) + _DAMPING_CHARACTERS for text in texts])
    return (
        text_idx,
        buckets,
        scales[buckets] * np.sqrt(100 * counts / lengths[text_idx], dtype=np.float32),
    )


def _fit_weights(
    sample: pa.Table, l2_penalty: float = 0.3, steps: int = 300
) -> tuple[np.ndarray, float]:
    """Fit L2-regularized logistic regression using full-batch AdaGrad with momentum."""
    labels = sample["label"].to_numpy()
    counts, buckets = flatten_list_array(sample["buckets"])
    _, values = flatten_list_array(sample["values"])
    row_idx = np.repeat(np.arange(len(labels)), counts)
    active_buckets, feature_idx = np.unique(buckets, return_inverse=True)
    # The last parameter is the bias. It starts furthest from its optimum, so it gets a higher rate.
    learning_rates = np.append(np.full(len(active_buckets), 0.05), 0.3)
    params, velocity, grad_sq_sum = np.zeros((3, len(learning_rates)))
    for _ in range(steps):
        logits = (
            np.bincount(row_idx, values * params[feature_idx], len(labels)) + params[-1]
        )
        errors = sigmoid(logits) - labels
        weight_grad = (
            np.bincount(feature_idx, values * errors[row_idx], len(active_buckets))
            + l2_penalty * params[:-1]
        )
        gradient = np.append(weight_grad, errors.sum())
        grad_sq_sum += gradient**2
        velocity = 0.9 * velocity + gradient / np.sqrt(grad_sq_sum + 1e-8)
        params -= learning_rates * velocity
    weights = np.zeros(1 << BUCKET_BITS, np.float32)
    weights[active_buckets] = params[:-1]
    return weights, float(params[-1])

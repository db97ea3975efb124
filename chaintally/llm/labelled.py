"""Utilities shared by both classifiers: labelled examples, holdout splits and character n-grams."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, broadcast, col, crc32, xxhash64

from chaintally.llm.frames import text_or_empty
from chaintally.llm.hashing import GOLDEN_GAMMA
from chaintally.operators.joins import broadcast_if_small
from chaintally.operators.small import literal_table
from chaintally.operators.staging import Staged, stage

_WINDOW_CHARACTERS = 1 << 19


@dataclass(frozen=True)
class HoldoutSplit:
    """Holds out rows where the CRC-32 of the id string, modulo ``folds``, equals ``remainder``."""

    folds: int
    remainder: int

    def column(self) -> Column:
        """Return the holdout predicate. Null ids are not held out, but never match a label either."""
        checksum = crc32(col("doc_id").cast("string").cast("binary"))
        return (checksum % self.folds).eqNullSafe(self.remainder)


@dataclass(frozen=True)
class SampleLimit:
    """Maximum number of examples and text bytes in the gradient descent training sample."""

    rows: int
    text_bytes: int


def examples(
    docs_df: DataFrame, labels: DataFrame, label_column: str, max_ids: int | None = None
) -> Staged:
    """Stage the ``text`` and ``label`` of each document row labelled 0 or 1 in ``label_column``.

    Duplicate labels are counted once, and ids with conflicting labels are dropped. If ``max_ids``
    is set, up to that many labelled ids are sampled by hash before any text is read.
    """
    valid_labels_df = (
        labels.filter(col(label_column).cast("int").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg(col(label_column).cast("int")).alias("label"))
        .filter("label IN (0, 1)")
    )
    if max_ids is not None:
        matched_labels_df = valid_labels_df.join(
            docs_df.select("doc_id").distinct(), "doc_id", "left_semi"
        )
        valid_labels_df = matched_labels_df.orderBy(xxhash64("doc_id"), "doc_id").limit(
            max_ids
        )
    staged_labels = stage(valid_labels_df)
    texts_df = docs_df.select("doc_id", text_or_empty().alias("text"))
    joined_df = texts_df.join(
        broadcast_if_small(staged_labels.frame, staged_labels.rows), "doc_id"
    )
    return staged_labels.replaced_by(
        joined_df.selectExpr(
            "text",
            "int(label) AS label",
            "octet_length(text) AS size",
            "xxhash64(doc_id, text) AS lot",
            "monotonically_increasing_id() AS tag",
        )
    )


def draw_sample(staged_examples: Staged, limit: SampleLimit) -> DataFrame:
    """Sample examples in hash (``lot``) order within ``limit``, skipping any that do not fit."""
    sizes_df = (
        staged_examples.frame.orderBy("lot", "tag")
        .limit(limit.rows)
        .select("tag", "size")
    )
    sampled_tags = []
    remaining_bytes = limit.text_bytes
    for tag, size in sizes_df.collect():
        if size <= remaining_bytes:
            sampled_tags.append((tag,))
            remaining_bytes -= size
    tags_df = literal_table(
        staged_examples.frame.sparkSession, sampled_tags, "tag long"
    )
    return staged_examples.frame.join(broadcast(tags_df), "tag", "left_semi")


def character_ngrams(
    codes: np.ndarray, bounds: np.ndarray, ngram_sizes: Sequence[int], hash_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the text indices and hash buckets of all n-grams, one window of characters at a time.

    ``codes`` and ``bounds`` come from ``code_points``. N-grams never cross text boundaries.
    """
    for start in range(0, len(codes), _WINDOW_CHARACTERS):
        window = codes[start : start + _WINDOW_CHARACTERS + max(ngram_sizes) - 1]
        chars_per_text = np.diff(np.clip(bounds - start, 0, len(window)))
        text_idx = np.repeat(
            np.arange(len(chars_per_text), dtype=np.uint32), chars_per_text
        )
        hashes = np.full(len(window) + 1, GOLDEN_GAMMA)
        for n in range(1, max(ngram_sizes) + 1):
            hashes = (hashes[:-1] ^ window[n - 1 :]) * GOLDEN_GAMMA
            if n in ngram_sizes:
                is_valid = text_idx[: len(hashes)] == text_idx[n - 1 :]
                is_valid[_WINDOW_CHARACTERS:] = False
                yield text_idx[: len(hashes)][is_valid], (
                    hashes >> (64 - hash_bits)
                ).astype(np.uint32)[is_valid]


def count_buckets(
    occurrences: Iterable[tuple[np.ndarray, np.ndarray]], hash_bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct (text index, bucket) pairs in a slice, with their counts."""
    keys = np.concatenate(
        [text_idx << hash_bits | buckets for text_idx, buckets in occurrences]
    )
    keys, counts = np.unique(keys, return_counts=True)
    return keys >> hash_bits, keys & ((1 << hash_bits) - 1), counts


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))

"""Detect benchmark contamination using size-partitioned MinHash containment search.

A document contains a benchmark item if it has at least a threshold fraction of the item's distinct
word shingles, ignoring case and punctuation. The Jaccard similarity between an item and a long
document is near zero, so plain MinHash would miss the match. Items are therefore partitioned by
size, in powers of two, and for each partition documents are scanned in overlapping windows of twice
that size. The containment threshold gives a lower bound on the probability of colliding with some
window, which determines the number of hash functions for the partition. Every candidate is verified
exactly against the whole document.

Items and documents shorter than one shingle, including null and empty ones, never match. Duplicate
benchmark rows are counted once.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_distinct, col, concat, expr, inline

from chaintally.llm.batches import (
    to_list_array,
    flatten_list_array,
    offsets,
    apply_text_udf,
    expand_run_lengths,
)
from chaintally.llm.frames import unwrap_columns, wrap_columns
from chaintally.llm.hashing import (
    GOLDEN_GAMMA,
    splitmix64,
    letters_and_digits,
    shingles,
)
from chaintally.operators.ordering import accumulate_sorted
from chaintally.operators.running import total
from chaintally.operators.staging import stage

# Limit on item shingles plus MinHash values per broadcast index (about 50 MB).
MAX_INDEX_ENTRIES = 3_000_000
_MATCHES_SCHEMA = (
    "array<struct<item_id: long, shared_shingles: long, item_shingles: long>>"
)


@dataclass(frozen=True)
class SearchConfig:
    """Containment search settings.

    ``miss_chance`` bounds the false negative probability for a contained item, regardless of how
    its shingles are distributed across the document.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    miss_chance: float = 1e-6

    def hash_functions(self, min_size: int, max_size: int) -> int:
        """Return the number of hash functions for items of ``min_size`` to ``max_size`` shingles.

        A hash function collides if a shared shingle is the minimum of both the item and its window.
        At most one shingle can be, so the probabilities add even if each is in a different window.
        """
        collision_probability = (
            self.threshold * min_size / (2 * max_size + min_size - 1)
        )
        return math.ceil(
            math.log(self.miss_chance) / math.log1p(-collision_probability)
        )


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    search: SearchConfig = SearchConfig(),
    index_entries: int = MAX_INDEX_ENTRIES,
) -> DataFrame:
    """Return one row per document row and benchmark item (``item_id``, ``text``) it contains.

    Output columns: ``doc_id``, ``item_id``, ``shared_shingles``, ``item_shingles``, ``containment``.
    """
    matched_df = _with_matches(
        docs_df.select("doc_id", "text"), benchmark_df, search, index_entries
    )
    pairs_df = matched_df.select("row.doc_id", inline("matches"))
    return pairs_df.withColumn("containment", expr("shared_shingles / item_shingles"))


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    search: SearchConfig = SearchConfig(),
    index_entries: int = MAX_INDEX_ENTRIES,
) -> DataFrame:
    """Drop rows that contain any benchmark item, preserving all columns."""
    return unwrap_columns(
        _with_matches(docs_df, benchmark_df, search, index_entries).filter(
            "size(matches) = 0"
        )
    )


def _with_matches(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    search: SearchConfig,
    index_entries: int,
) -> DataFrame:
    """Add ``matches`` by scanning the documents once per block of items, without shuffling text."""
    matched_df = wrap_columns(docs_df, matches=array().cast(_MATCHES_SCHEMA))
    index_broadcast = staged_matches = None
    for items in _iter_item_blocks(benchmark_df, search, index_entries):
        if index_broadcast is not None:
            staged_matches = (
                staged_matches.replaced_by(matched_df)
                if staged_matches
                else stage(matched_df)
            )
            matched_df = staged_matches.frame
            index_broadcast.unpersist()
        index_broadcast = docs_df.sparkSession.sparkContext.broadcast(
            _build_index(items, search)
        )
        block_matches = apply_text_udf(
            partial(_find_matches, index_broadcast, search), _MATCHES_SCHEMA, "row.text"
        )
        matched_df = matched_df.withColumn("matches", concat("matches", block_matches))
    return matched_df


def _iter_item_blocks(
    benchmark_df: DataFrame, search: SearchConfig, index_entries: int
) -> Iterator[pa.Table]:
    """Yield items' distinct shingles in blocks exceeding ``index_entries`` by at most one item."""

    def compute_shingle_lists(texts: list[str]) -> pa.Array:
        item_idx, hashes = shingles(texts, search.shingle_words, letters_and_digits)
        return to_list_array(
            np.bincount(item_idx, minlength=len(texts)), hashes.view(np.int64)
        )

    distinct_shingles = array_distinct(
        apply_text_udf(compute_shingle_lists, "array<long>")
    )
    items_df = benchmark_df.select(
        col("item_id").cast("long"), distinct_shingles.alias("shingles")
    ).distinct()
    entries_per_item = F.size("shingles") + search.hash_functions(1, 2)
    staged_items = stage(
        items_df.filter("size(shingles) > 0"), entries=F.sum(entries_per_item)
    )
    n_blocks = math.ceil((staged_items.measures["entries"] or 0) / index_entries)
    if n_blocks == 1:
        yield staged_items.frame.toArrow()
    elif n_blocks:
        cumulative_df = accumulate_sorted(
            staged_items.frame,
            [],
            staged_items.frame.columns,
            through=total(entries_per_item),
        )
        staged_blocks = stage(
            cumulative_df.withColumn(
                "block", expr(f"(through - 1) div {index_entries}")
            )
        )
        for block in range(n_blocks):
            if table := staged_blocks.frame.filter(col("block") == block).toArrow():
                yield table


def _generate_hash_multipliers(count: int) -> np.ndarray:
    """Return odd multipliers. Each permutes the shingle hashes and acts as one hash function."""
    return splitmix64(GOLDEN_GAMMA, np.arange(count)) | 1


def _build_index(items: pa.Table, search: SearchConfig) -> dict:
    """Build an index of item shingles and the sorted MinHash values of each size partition."""
    shingle_counts, hashes = flatten_list_array(items["shingles"])
    hashes = hashes.view(np.uint64)
    sizes = 2 ** np.ceil(np.log2(shingle_counts)).astype(np.int64)
    partitions = {}
    for size in np.unique(sizes).tolist():
        item_idx = np.flatnonzero(sizes == size)
        partition_hashes, starts = (
            hashes[np.repeat(sizes == size, shingle_counts)],
            offsets(shingle_counts[item_idx])[:-1],
        )
        n_hash_functions = search.hash_functions(shingle_counts[item_idx].min(), size)
        keys = np.concatenate(
            [
                np.minimum.reduceat(partition_hashes * factor, starts)
                for factor in _generate_hash_multipliers(n_hash_functions)
            ]
        )
        order = keys.argsort()
        # Prefilter on the keys' low bits to reject most windows without a binary search.
        prefilter = np.zeros(1 << min((64 * len(keys)).bit_length(), 23), bool)
        prefilter[keys % len(prefilter)] = True
        partitions[size] = {
            "functions": n_hash_functions,
            "keys": keys[order],
            "items": np.tile(item_idx.astype(np.int32), n_hash_functions)[order],
            "low_bits": prefilter,
        }
    return {
        "item_ids": items["item_id"].combine_chunks(),
        "bounds": offsets(shingle_counts),
        "shingles": hashes,
        "partitions": partitions,
    }


def _find_matches(
    broadcast: Broadcast, search: SearchConfig, texts: list[str]
) -> pa.Array:
    """Return the matches for each text, verified by exact containment."""
    index = broadcast.value
    text_idx, hashes = shingles(texts, search.shingle_words, letters_and_digits)
    candidate_texts, candidate_items = np.divmod(
        _find_candidates(text_idx, hashes, index), len(index["item_ids"])
    )
    item_sizes = index["bounds"][candidate_items + 1] - index["bounds"][candidate_items]
    shared_counts = np.zeros_like(item_sizes)
    for current_text in np.unique(candidate_texts):
        text_mask = candidate_texts == current_text
        candidate_idx, shingle_offsets = expand_run_lengths(item_sizes[text_mask])
        item_hashes = index["shingles"][
            index["bounds"][candidate_items[text_mask]][candidate_idx] + shingle_offsets
        ]
        shared_counts[text_mask] = np.bincount(
            candidate_idx, np.isin(item_hashes, hashes[text_idx == current_text])
        )
    is_contained = shared_counts / item_sizes >= search.threshold
    matches = pa.StructArray.from_arrays(
        [
            index["item_ids"].take(candidate_items[is_contained]),
            shared_counts[is_contained],
            item_sizes[is_contained],
        ],
        ["item_id", "shared_shingles", "item_shingles"],
    )
    return to_list_array(
        np.bincount(candidate_texts[is_contained], minlength=len(texts)), matches
    )


def _find_candidates(
    text_idx: np.ndarray, hashes: np.ndarray, index: dict
) -> np.ndarray:
    """Return the pairs with a MinHash collision, encoded as ``text_idx * n_items + item_idx``.

    Windows can cross text boundaries, and a collision counts for every text the window overlaps.
    """
    candidates = [np.empty(0, np.int64)]
    for size, signatures in _window_minhashes(hashes, index["partitions"]):
        partition = index["partitions"][size]
        minhashes = signatures[: partition["functions"]].ravel()
        low_bits = minhashes.view(np.int64) & (len(partition["low_bits"]) - 1)
        probe_idx = np.flatnonzero(partition["low_bits"].take(low_bits))
        key_starts = np.searchsorted(partition["keys"], minhashes[probe_idx])
        hit_idx, run_offsets = expand_run_lengths(
            np.searchsorted(partition["keys"], minhashes[probe_idx], "right")
            - key_starts
        )
        item_idx = partition["items"][key_starts[hit_idx] + run_offsets]
        window_starts = probe_idx[hit_idx] % signatures.shape[1] * size
        first_text = text_idx[window_starts]
        last_text = text_idx.take(window_starts + 2 * size - 1, mode="clip")
        hit_idx, run_offsets = expand_run_lengths(last_text - first_text + 1)
        candidates.append(
            (first_text[hit_idx] + run_offsets) * len(index["item_ids"])
            + item_idx[hit_idx]
        )
    return np.unique(np.concatenate(candidates))


def _window_minhashes(
    hashes: np.ndarray, partitions: dict
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each partition size with the MinHash of every two adjacent shingle blocks of that size.

    Shingles are only hashed at the smallest size: every second window is a block of the next size.
    """
    if not len(hashes):
        return
    size = min(partitions)
    n_hash_functions = max(partition["functions"] for partition in partitions.values())
    block_hashes = (
        np.pad(hashes, (0, -len(hashes) % size), "edge").reshape(-1, size).T.copy()
    )
    block_mins = np.stack(
        [
            (block_hashes * factor).min(axis=0)
            for factor in _generate_hash_multipliers(n_hash_functions)
        ]
    )
    while size <= max(partitions):
        window_mins = block_mins.copy()
        np.minimum(block_mins[:, :-1], block_mins[:, 1:], out=window_mins[:, :-1])
        if size in partitions:
            yield size, window_mins
        size, block_mins = 2 * size, window_mins[:, ::2]

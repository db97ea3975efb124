"""Near-duplicate clustering with DartMinHash LSH banding and exact verification of every edge.

Each text is represented as a multiset of shingles: five consecutive lowercased words, split on
whitespace. Two texts share an edge if their weighted Jaccard similarity, with shingle counts as
weights, is at least the threshold. Clusters are the connected components of this graph.

A shorter text has a single shingle containing all its words. A text without words is clustered only
with identical texts, treating null as empty. Exact duplicates are collapsed before the similarity
search, so they add nothing to its cost.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, count, first

from chaintally.graph.components import find_weakly_connected_components
from chaintally.llm import dart_minhash
from chaintally.llm.batches import to_list_array, apply_text_udf, expand_run_lengths
from chaintally.llm.frames import (
    deduplicate_by_key,
    assign_digest_ids,
    text_digest,
    unwrap_columns,
    wrap_columns,
)
from chaintally.llm.hashing import (
    all_but_spaces,
    splitmix64,
    shingles,
    count_distinct_hashes,
)
from chaintally.llm.linking import (
    BlockSize,
    build_candidate_groups,
    find_spanning_edges,
)
from chaintally.operators.joins import broadcast_if_small
from chaintally.operators.staging import Staged, stage, stage_result

_SIGNATURE_TYPE = "struct<weight: long, keys: array<long>>"


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingle size and LSH banding parameters.

    With 32 bands of 4 coordinates, the false negative rate at similarity 0.8 is 1 in 20 million.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_coordinates: int = 4


def near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block: BlockSize = BlockSize(),
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size`` (in rows) and ``kept`` for every row.

    Exactly one row per cluster is kept: the one with the smallest id, which is the ``class_id``.
    Null ids sort last, and ties are broken by text digest.
    """

    def assign_clusters() -> DataFrame:
        signatures = _stage_signatures(docs, similarity)
        clusters = stage(_find_duplicate_clusters(docs, signatures, similarity, block))
        return signatures.frame.join(clusters.frame, "digest", "left").selectExpr(
            "entry.doc_id",
            "coalesce(keeper, entry).doc_id AS class_id",
            "coalesce(class_size, 1) AS class_size",
            "coalesce(keeper, entry) = entry AS kept",
        )

    return stage_result(docs.sparkSession, assign_clusters).frame


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block: BlockSize = BlockSize(),
) -> DataFrame:
    """Return the row that ``near_duplicates`` keeps for each cluster, with all its columns."""

    def find_digests_to_drop() -> DataFrame:
        clusters = _find_duplicate_clusters(
            docs, _stage_signatures(docs, similarity), similarity, block
        )
        return clusters.filter("digest != keeper.digest").select("digest")

    digests_to_drop = stage_result(docs.sparkSession, find_digests_to_drop)
    deduplicated_df = deduplicate_by_key(
        wrap_columns(docs, digest=text_digest()),
        "digest",
        [asc_nulls_last("row.doc_id")],
    )
    return unwrap_columns(
        deduplicated_df.join(
            broadcast_if_small(digests_to_drop.frame, digests_to_drop.rows),
            "digest",
            "left_anti",
        )
    )


def _stage_signatures(docs: DataFrame, similarity: SimilarityConfig) -> Staged:
    """Stage each row's ``digest``, ``signature`` and ``entry``, a unique sort key."""
    signature = apply_text_udf(
        partial(_compute_signatures, similarity), _SIGNATURE_TYPE
    )
    sort_key = "struct(doc_id IS NULL AS nameless, doc_id, digest, monotonically_increasing_id() tag)"
    signatures_df = docs.select(
        "doc_id", text_digest().alias("digest"), signature.alias("signature")
    )
    return stage(
        signatures_df.selectExpr("digest", "signature", f"{sort_key} AS entry")
    )


def _find_duplicate_clusters(
    docs: DataFrame, signatures: Staged, similarity: SimilarityConfig, block: BlockSize
) -> DataFrame:
    """Return ``digest``, ``class_size`` and ``keeper`` entry for texts in multi-row clusters."""
    distinct_df = signatures.frame.groupBy("digest").agg(
        F.min("entry").alias("entry"),
        count("*").alias("copies"),
        first("signature").alias("signature"),
    )
    texts = stage(assign_digest_ids(distinct_df, "node"))
    bands = texts.frame.selectExpr(
        "node", "signature.weight", "explode(signature.keys) AS bucket"
    )
    members = build_candidate_groups(bands, block)
    sets = _shingle_sets(docs, texts, members, similarity)
    edges = sets.replaced_by(
        find_spanning_edges(members, sets.frame, similarity.threshold, block)
    )
    components = find_weakly_connected_components(
        texts.select("node", "digest", "entry", "copies"), edges
    )
    clusters = components.frame.groupBy("label").agg(
        F.min("entry").alias("keeper"), F.sum("copies").alias("class_size")
    )
    clustered_df = components.frame.join(
        stage(clusters.filter("class_size > 1")).frame, "label"
    )
    return clustered_df.select("digest", "keeper", "class_size")


def _shingle_sets(
    docs: DataFrame, texts: Staged, members: Staged, similarity: SimilarityConfig
) -> Staged:
    """Stage ``node``, ``weight`` and ``elements`` for every text in a candidate group."""
    candidates = texts.frame.join(members.frame, "node", "left_semi")
    candidates = broadcast_if_small(
        candidates.select("digest", "node", "signature.weight"), members.rows
    )
    candidate_docs = docs.select(text_digest().alias("digest"), "text").join(
        candidates, "digest"
    )
    elements = apply_text_udf(partial(_numbered_shingles, similarity), "array<long>")
    deduplicated_df = deduplicate_by_key(candidate_docs, "node", ["weight"])
    return stage(deduplicated_df.select("node", "weight", elements.alias("elements")))


def _count_shingles(
    similarity: SimilarityConfig, texts: list[str]
) -> tuple[np.ndarray, ...]:
    return count_distinct_hashes(
        *shingles(texts, similarity.shingle_words, all_but_spaces, keep_short=True)
    )


def _compute_signatures(similarity: SimilarityConfig, texts: list[str]) -> pa.Array:
    """Compute each text's total weight and one LSH key per band. Texts without words get no keys."""
    text_idx, hashes, counts = _count_shingles(similarity, texts)
    weights = np.bincount(text_idx, counts, len(texts)).astype(np.int64)
    num_coordinates = similarity.bands * similarity.band_coordinates
    signatures = dart_minhash.compute_signatures(
        text_idx, hashes, counts, len(texts), num_coordinates
    )[weights > 0]
    # Each fingerprint is a random hash specific to one coordinate, so a sum is a valid band key.
    keys = (
        signatures.reshape(-1, similarity.band_coordinates).sum(axis=1).view(np.int64)
    )
    key_lists = to_list_array(similarity.bands * (weights > 0), keys)
    return pa.StructArray.from_arrays([weights, key_lists], ["weight", "keys"])


def _numbered_shingles(similarity: SimilarityConfig, texts: list[str]) -> pa.Array:
    """Hash each shingle occurrence separately, so that plain Jaccard equals weighted Jaccard."""
    text_idx, hashes, counts = _count_shingles(similarity, texts)
    shingle_idx, occurrence = expand_run_lengths(counts)
    elements = splitmix64(hashes[shingle_idx], occurrence).view(np.int64)
    return to_list_array(
        np.bincount(text_idx[shingle_idx], minlength=len(texts)), elements
    )

"""Exact deduplication that handles heavy hitters separately to avoid data skew.

Texts are duplicates if they are identical after ASCII lowercasing. A Misra-Gries summary finds the
digests frequent enough to overload a task. These are counted exactly and their retained ids are
broadcast, so their duplicates are resolved map-side. All other digests are shuffled.

Each duplicate group keeps the row with the largest ``doc_id``. Null ids rank lowest, and exactly
one row is kept on a tie. Null and empty texts are treated as equal.
"""

import hashlib
import heapq
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    desc,
    monotonically_increasing_id,
    struct,
)

from chaintally.llm.frames import (
    deduplicate_by_key,
    text_or_empty,
    unwrap_columns,
    wrap_columns,
)
from chaintally.operators.staging import Staged, stage

# At most this many digests are broadcast, and no shuffled group exceeds
# 1 / MISRA_GRIES_COUNTERS of the rows.
MISRA_GRIES_COUNTERS = 4096


def exact_duplicates(
    docs_df: DataFrame, counters: int = MISRA_GRIES_COUNTERS
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row."""
    staged_digests = _stage_digests(docs_df)
    heavy_hitters_df = broadcast(find_heavy_hitters(staged_digests, counters))
    digest_window = Window.partitionBy("digest")
    non_skewed_df = staged_digests.frame.join(
        heavy_hitters_df, "digest", "left_anti"
    ).withColumns(
        {
            "winner": F.max("entry").over(digest_window),
            "group_size": F.count("*").over(digest_window),
        }
    )
    return non_skewed_df.unionByName(
        staged_digests.frame.join(heavy_hitters_df, "digest")
    ).selectExpr(
        "entry.doc_id",
        "winner.doc_id AS keep_id",
        "group_size",
        "entry.tag = winner.tag AS kept",
        "lower(hex(digest)) AS text_sha256",
    )


def drop_exact_duplicates(
    docs_df: DataFrame, counters: int = MISRA_GRIES_COUNTERS
) -> DataFrame:
    """Deduplicate by text, preserving all columns. Heavy hitters are filtered before the shuffle."""
    staged_digests = _stage_digests(docs_df)
    heavy_hitters_df = broadcast(find_heavy_hitters(staged_digests, counters))
    staged_digests.free()
    candidates_df = (
        wrap_columns(docs_df, digest=_normalized_text_digest())
        .join(heavy_hitters_df, "digest", "left")
        .filter("winner IS NULL OR row.doc_id <=> winner.doc_id")
    )
    return unwrap_columns(
        deduplicate_by_key(candidates_df, "digest", [desc("row.doc_id"), "row.text"])
    )


def find_heavy_hitters(staged_digests: Staged, counters: int) -> DataFrame:
    """Find duplicated digests that account for more than 1 / (counters + 1) of the rows.

    Returns the ``winner`` and ``group_size`` of each. Summing the per-partition summaries and
    keeping the largest counters gives a global summary with the same guarantee. An exact count then
    removes any false positives.
    """

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if summary := misra_gries(
            (batch["digest"].to_pylist() for batch in batches), counters
        ):
            yield pa.record_batch(
                {"digest": list(summary), "counter": list(summary.values())}
            )

    candidates_df = (
        staged_digests.frame.select("digest")
        .mapInArrow(summarize_partition, "digest binary, counter long")
        .groupBy("digest")
        .agg(F.sum("counter").alias("counter"))
        .orderBy(desc("counter"), "digest")
        .limit(counters)
    )
    verified_df = (
        staged_digests.frame.join(broadcast(candidates_df), "digest", "left_semi")
        .groupBy("digest")
        .agg(F.max("entry").alias("winner"), F.count("*").alias("group_size"))
        .filter(col("group_size") > max(1, staged_digests.rows // (counters + 1)))
    )
    return stage(verified_df).frame


def misra_gries(batches: Iterable[list], counters: int) -> Counter:
    """Estimate counts for up to ``counters`` items, undercounting by at most n / (counters + 1)."""
    summary = Counter()
    for batch in batches:
        summary.update(batch)
        if len(summary) > counters:
            cutoff = heapq.nlargest(counters + 1, summary.values())[-1]
            summary = Counter(
                {
                    item: count - cutoff
                    for item, count in summary.items()
                    if count > cutoff
                }
            )
    return summary


def _stage_digests(docs_df: DataFrame) -> Staged:
    # The tag distinguishes duplicate rows. Staging materializes it, so it is stable across reads.
    entry = struct("doc_id", monotonically_increasing_id().alias("tag"))
    return stage(
        docs_df.select(_normalized_text_digest().alias("digest"), entry.alias("entry"))
    )


def _normalized_text_digest() -> Column:
    # Lowercasing bytes only affects ASCII letters and is much cheaper than ``translate``.
    def hash_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [hashlib.sha256(text.as_py().lower()).digest() for text in texts]
        )

    return arrow_udf(hash_texts, "binary")(text_or_empty().cast("binary"))

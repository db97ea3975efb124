"""Exact substring deduplication using a suffix array built by prefix doubling.

A byte is removed if it lies in a substring of ``min_bytes`` bytes that also occurs elsewhere in
the input, including in the same document. All occurrences are removed. Occurrences may overlap,
but never cross document boundaries.

Most suffixes can be proven unique without sorting, so two lossless steps prune the input. First,
identical texts are deduplicated. Then winnowing assigns each window a fingerprint that depends
only on its bytes, so a window with a unique fingerprint cannot be a duplicate. ``prefix_doubling``
ranks the remaining candidate segments by their actual bytes, so fingerprint collisions can add
work but never cause false positives.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    first,
    isnotnull,
    length,
    octet_length,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from chaintally.llm import prefix_doubling
from chaintally.llm.batches import offsets, iter_slices
from chaintally.llm.frames import (
    assign_digest_ids,
    text_digest,
    text_or_empty,
    unwrap_columns,
    wrap_columns,
)
from chaintally.llm.hashing import span_hashes
from chaintally.operators.joins import broadcast_if_small
from chaintally.operators.keyed import union_by_name
from chaintally.operators.staging import Staged, stage, stage_result

MIN_BYTES = 200
# Number of most-duplicated texts whose digests are broadcast. Any other text accounts for at most
# 1 / HEAVY_TEXTS of the rows.
HEAVY_TEXTS = 4096
# Winnowing makes many passes over eight bytes per input byte, so chunks must fit in the CPU cache.
_WINNOW_CHUNK_BYTES = 1 << 15
_SPANS_TYPE = "array<struct<start: long, end: long>>"
_ARROW_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    block_bytes: int | None = None,
    range_pairs: int | None = None,
) -> DataFrame:
    """Add ``removed``, the maximal duplicate spans, and ``kept``, the remaining bytes.

    Spans are (``start``, ``end``) UTF-8 byte offsets. ``kept`` is binary because a span may begin
    or end inside a character. Null text is treated as empty, texts shorter than ``min_bytes`` are
    unchanged, and duplicate rows count as repeats. ``block_bytes`` and ``range_pairs`` control the
    work per task and never affect the result; their defaults scale with the corpus size.
    """
    if min_bytes < 1:
        raise ValueError("A repeat must be at least one byte long.")
    find_spans = partial(_removed_spans, docs, min_bytes, block_bytes, range_pairs)
    annotated_df = _with_spans(
        docs, stage_result(docs.sparkSession, find_spans).frame, min_bytes
    )
    kept_col = arrow_udf(_remove_spans, "binary")(
        text_or_empty("row.text").cast("binary"), "removed"
    )
    return unwrap_columns(annotated_df, removed=col("removed"), kept=kept_col)


def _with_spans(docs: DataFrame, spans: DataFrame, min_bytes: int) -> DataFrame:
    """Wrap the rows and join them to their ``removed`` spans, avoiding partition skew.

    Short texts have no spans, and heavily duplicated texts get their single span from a broadcast
    join. Neither needs a match in the main join, so their join key is replaced with a salt derived
    from the input partition ID.
    """
    hot_spans = (
        spans.filter("copies > 1").orderBy(desc("copies"), "digest").limit(HEAVY_TEXTS)
    )
    is_resolved = isnotnull("whole") | (
        octet_length(text_or_empty("row.text")) < min_bytes
    )
    salt = spark_partition_id().cast("string").cast("binary")
    return (
        wrap_columns(docs, digest=text_digest())
        .join(
            broadcast(hot_spans.selectExpr("digest", "removed AS whole")),
            "digest",
            "left",
        )
        .withColumn("digest", when(is_resolved, salt).otherwise(col("digest")))
        .join(spans, "digest", "left")
        .withColumn("removed", coalesce("whole", "removed", array().cast(_SPANS_TYPE)))
    )


def _removed_spans(
    docs: DataFrame, min_bytes: int, block_bytes: int | None, range_pairs: int | None
) -> DataFrame:
    """Return ``digest``, ``copies`` and ``removed`` for each distinct text with duplicate spans."""
    distinct_df = (
        docs.filter(octet_length("text") >= min_bytes)
        .select(text_digest().alias("digest"), col("text").cast("binary"))
        .groupBy("digest")
        .agg(first("text").alias("bytes"), count("*").alias("copies"))
    )
    indexed_df = assign_digest_ids(
        distinct_df.withColumn("size", length("bytes")), "text_id"
    )
    texts = stage(indexed_df, size=F.sum("size"))
    partition_size = prefix_doubling.choose_partition_size(texts.measures["size"] or 0)
    block_bytes = block_bytes or partition_size
    range_pairs = range_pairs or partition_size
    candidates = _find_candidate_segments(texts.frame, min_bytes, block_bytes)
    texts = texts.replaced_by(texts.frame.drop("bytes"))
    repeated_spans = prefix_doubling.find_repeated_spans(
        candidates, min_bytes, block_bytes, range_pairs
    )
    full_spans = texts.frame.filter("copies > 1").selectExpr(
        "text_id", "0L AS start", "size AS end"
    )
    return (
        union_by_name(repeated_spans, full_spans)
        .groupBy("text_id")
        .agg(_collect_sorted("start", "end").alias("spans"))
        .join(texts.frame.select("text_id", "digest", "copies"), "text_id")
        .select(
            "digest",
            "copies",
            arrow_udf(_merge_spans, _SPANS_TYPE)("spans").alias("removed"),
        )
    )


def _find_candidate_segments(
    texts: DataFrame, min_bytes: int, block_bytes: int
) -> Staged:
    """Return segments (``text_id``, ``start``, ``bytes``) covering all windows that may repeat.

    Each segment includes its minimum ``fingerprint``, which similar segments are likely to share.
    """
    runs = stage(
        texts.select("text_id", "bytes").mapInArrow(
            partial(_winnow, min_bytes, block_bytes),
            "fingerprint long, text_id long, start int, windows int, recurs boolean",
        )
    )
    counts_df = runs.frame.groupBy("fingerprint").agg(
        expr("sum(if(recurs, 2, 1)) AS places")
    )
    repeated = stage(counts_df.filter("places > 1").drop("places"))
    runs_by_text = runs.replaced_by(
        runs.frame.join(
            broadcast_if_small(repeated.frame, repeated.rows),
            "fingerprint",
            "left_semi",
        )
        .groupBy("text_id")
        .agg(_collect_sorted("start", "windows", "fingerprint").alias("runs"))
    )
    repeated.free()
    return runs_by_text.replaced_by(
        runs_by_text.frame.join(
            texts.select("text_id", "bytes").hint("merge"), "text_id"
        ).mapInArrow(
            partial(_build_segments, min_bytes, block_bytes),
            "fingerprint long, text_id long, start long, bytes binary",
        )
    )


def _collect_sorted(*fields: str) -> Column:
    return sort_array(collect_list(struct(*fields)))


def _winnow(
    min_bytes: int, block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit a row per run of windows sharing a fingerprint, flagging if it ``recurs`` in the run."""
    for batch in batches:
        row_offset = 0
        for text_slice in iter_slices(batch["bytes"], _WINNOW_CHUNK_BYTES):
            text_ids = batch["text_id"].slice(row_offset, len(text_slice))
            row_offset = row_offset + len(text_slice)
            texts = text_slice.to_pylist()
            bounds = offsets([len(text) for text in texts])
            data = np.frombuffer(b"".join(texts), np.uint8)
            # Windows start at every offset of a text that has at least min_bytes bytes remaining.
            stops = bounds[1:] - min_bytes + 1
            for base in range(0, stops[-1], block_bytes):
                chunk = data[base : base + block_bytes + min_bytes - 1]
                fingerprints, recurs = _fingerprints(chunk, min_bytes)
                is_run_start = np.concatenate(
                    [[True], fingerprints[1:] != fingerprints[:-1]]
                )
                splits = np.concatenate([bounds, stops]) - base
                is_run_start[splits[(splits >= 0) & (splits < len(is_run_start))]] = (
                    True
                )
                run_starts = np.flatnonzero(is_run_start)
                text_idx = bounds.searchsorted(base + run_starts, side="right") - 1
                runs = {
                    "fingerprint": fingerprints[run_starts],
                    "text_id": text_ids.take(text_idx),
                    "start": (base + run_starts - bounds[text_idx]).astype(np.int32),
                    "windows": np.diff(run_starts, append=len(is_run_start)).astype(
                        np.int32
                    ),
                    "recurs": np.logical_or.reduceat(recurs, run_starts),
                }
                yield pa.record_batch(runs).filter(base + run_starts < stops[text_idx])


def _fingerprints(data: np.ndarray, min_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's minimum shingle hash and a flag for whether that hash recurs.

    A hash recurs if it belongs to the window's first shingle and is still the minimum of the next
    window. This always happens between two identical windows in the same run.
    """
    num_shingles = 1 << max((2 * min_bytes // 3).bit_length() - 1, 0)
    shingle_size = min_bytes - num_shingles + 1
    hashes = span_hashes(
        data, slice(None, -shingle_size), slice(shingle_size, None)
    ).view(np.int64)
    minima, shift = hashes, 1
    while shift < num_shingles:
        minima = np.minimum(minima[:-shift], minima[shift:])
        shift = 2 * shift
    recurs = (minima[:-1] == hashes[: len(minima) - 1]) & (minima[:-1] == minima[1:])
    return minima, np.append(recurs, False)


def _build_segments(
    min_bytes: int, block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge overlapping or adjacent runs into segments, splitting any that exceed a block."""

    def iter_segments(
        text_id: int, text: bytes, runs: pa.StructArray
    ) -> Iterator[tuple]:
        starts, windows, fingerprints = (field.to_numpy() for field in runs.flatten())
        stops = starts + windows
        first_run_idx = np.flatnonzero(
            np.append(True, starts[1:] >= stops[:-1] + min_bytes)
        )
        for segment_start, segment_stop, min_fingerprint in zip(
            starts[first_run_idx].tolist(),
            np.maximum.reduceat(stops, first_run_idx).tolist(),
            np.minimum.reduceat(fingerprints, first_run_idx).tolist(),
        ):
            for start in range(segment_start, segment_stop, block_bytes):
                end = min(start + block_bytes, segment_stop) + min_bytes - 1
                yield min_fingerprint, text_id, start, text[start:end]

    for batch in batches:
        rows = [
            row
            for text_id, text, runs in zip(
                batch["text_id"], batch["bytes"], batch["runs"]
            )
            for row in iter_segments(text_id.as_py(), text.as_py(), runs.values)
        ]
        yield pa.record_batch(
            list(zip(*rows)), ["fingerprint", "text_id", "start", "bytes"]
        )


def _merge_spans(ordered: pa.Array) -> pa.Array:
    def merge(spans: list[dict]) -> list[dict]:
        merged = spans[:1]
        for span in spans[1:]:
            if span["start"] <= merged[-1]["end"]:
                merged[-1]["end"] = max(merged[-1]["end"], span["end"])
            else:
                merged.append(span)
        return merged

    return pa.array([merge(spans) for spans in ordered.to_pylist()], _ARROW_SPANS_TYPE)


def _remove_spans(texts: pa.Array, removed: pa.Array) -> pa.Array:
    def strip_spans(text: bytes, spans: list[dict]) -> bytes:
        bounds = [0, *(offset for span in spans for offset in span.values()), len(text)]
        return b"".join(
            text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        )

    pairs = zip(texts, removed.to_pylist())
    return pa.array(
        (strip_spans(text.as_py(), spans) for text, spans in pairs), pa.binary()
    )

"""Distributed prefix doubling: suffix sorting of many byte strings, up to a given depth.

The rank of a position at length L orders the L bytes that start there. Sorting all positions by
the pair (rank[i], rank[i + L]) and numbering the distinct pairs gives the ranks at length 2L. The
last offset is shortened to end at the target depth. A position is dropped as soon as its pair is
unique, so the remaining positions are exactly the starts of repeated substrings.

Each pass is a sample sort, with a Spark shuffle between each of its three steps:

1. Each *block* of strings partitions its distinct pairs into *ranges* using sampled splitters.
2. Each range sorts and ranks its pairs, then returns the ranks to the source blocks.
3. Each block applies its new ranks and pairs them at the next offset.

A string never spans blocks, so pairing needs no join. Pairs are deduplicated within each block, so
a passage that occurs in every document causes no skew. Pairs are shuffled compressed, one row per
block and range, and each pass is written to shared storage before the next begins.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import inline, monotonically_increasing_id

from chaintally.llm.batches import (
    to_list_array,
    flatten_list_array,
    offsets,
    iter_slices,
)
from chaintally.operators.ordering import with_increasing_id
from chaintally.operators.small import literal_table
from chaintally.operators.staging import Staged

# A task holds one block or range in memory at a time, at about 80 bytes per position or pair.
MIN_PART, MAX_PART = 1 << 19, 1 << 23
_SAMPLES_PER_RANGE = 64
# The longest prefix that fits in a non-negative long, so its bytes can be used directly as a rank.
_INITIAL_PREFIX_LENGTH = 7
_NO_RANK = -1

# ``firsts`` and ``seconds`` hold a block's sorted distinct pairs; ``slots`` maps each position to
# its pair's index, and ``repeated`` flags the pairs that occur more than once in the block.
_BLOCKS_SCHEMA = """block long, slots binary, firsts binary, seconds binary, repeated binary, pairs long,
    sample array<struct<first: long, second: long>>,
    text_ids array<long>, starts array<long>, lengths array<long>"""
_LAYOUT_COLUMNS = ("text_ids", "starts", "lengths")
_PAIR_TYPES = {"firsts": np.int64, "seconds": np.int64, "repeated": np.bool_}
_RUNS_SCHEMA = "range long, block long, firsts binary, seconds binary, repeated binary"
_SPANS_SCHEMA = "text_id long, start long, end long"


def choose_partition_size(corpus_bytes: int) -> int:
    """Choose the size of blocks and ranges.

    Every block sends a row to every range, so both grow with the square root of the corpus size to
    keep those rows large and the number of splitters small.
    """
    return min(max(math.isqrt(32 * corpus_bytes), MIN_PART), MAX_PART)


def find_repeated_spans(
    strings: Staged, depth: int, block_bytes: int, range_pairs: int
) -> DataFrame:
    """Return spans (``text_id``, ``start``, ``end``) covering repeated ``depth``-byte substrings.

    ``strings`` holds the ``bytes`` at offset ``start`` in ``text_id``. No ``depth``-byte window of
    a text may be in two rows. Rows are assigned to blocks in ``fingerprint`` order, so that similar
    rows share their pairs, and the input table is then freed.
    """
    length = min(_INITIAL_PREFIX_LENGTH, depth)
    offset = min(length, depth - length)
    stride = max(1, range_pairs // _SAMPLES_PER_RANGE)
    numbered_df = with_increasing_id(
        strings.frame, ["fingerprint", "text_id", "start"], "block"
    )
    init_fn = partial(_init_blocks, block_bytes, length, offset, stride)
    blocks = strings.replaced_by(
        numbered_df.mapInArrow(init_fn, _BLOCKS_SCHEMA), pairs=F.sum("pairs")
    )
    while blocks.measures["pairs"]:
        length += offset
        offset = min(length, depth - length)
        state_df = blocks.frame.select("block", "slots", *_LAYOUT_COLUMNS)
        cogrouped = state_df.groupBy("block").cogroup(
            _rank_pairs(blocks).groupBy("block")
        )
        if not offset:
            spans_df = cogrouped.applyInArrow(_make_finalize_fn(depth), _SPANS_SCHEMA)
            return blocks.replaced_by(spans_df).frame
        next_blocks_df = cogrouped.applyInArrow(
            _make_advance_fn(offset, stride), _BLOCKS_SCHEMA
        )
        blocks = blocks.replaced_by(next_blocks_df, pairs=F.sum("pairs"))
    return literal_table(strings.frame.sparkSession, [], _SPANS_SCHEMA)


def _rank_pairs(blocks: Staged) -> DataFrame:
    """Return ``block``, ``range`` and the new ``ranks`` of the block's pairs in that range."""
    splitters = (
        blocks.frame.select(inline("sample"))
        .orderBy("first", "second")
        .filter(monotonically_increasing_id() % _SAMPLES_PER_RANGE == 0)
        .toArrow()
    )
    bounds = blocks.frame.sparkSession.sparkContext.broadcast(
        _encode_sort_keys(splitters["first"].to_numpy(), splitters["second"].to_numpy())
    )
    pairs = blocks.frame.select("block", "firsts", "seconds", "repeated")
    runs = pairs.mapInArrow(partial(_range_partition_pairs, bounds), _RUNS_SCHEMA)
    return runs.groupBy("range").applyInArrow(
        _rerank, "block long, range long, ranks binary"
    )


def _init_blocks(
    block_bytes: int,
    length: int,
    offset: int,
    stride: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Group rows into blocks. A separator after each string keeps pairs from spanning strings."""
    for batch in batches:
        row_offset = 0
        for chunk in iter_slices(batch["bytes"], block_bytes, len(batch)):
            rows = batch.slice(row_offset, len(chunk))
            row_offset = row_offset + len(chunk)
            strings = chunk.to_pylist()
            lengths = np.array([len(string) for string in strings])
            data = np.frombuffer(b"\0".join(strings) + bytes(length), np.uint8)
            ranks = np.zeros(len(data) - length + 1, np.int64)
            for byte in range(length):
                ranks <<= 8
                ranks |= data[byte : byte + len(ranks)]
            separators = offsets(lengths + 1)[1:] - 1
            ranks[np.maximum(separators[:, None] - np.arange(length), 0)] = _NO_RANK
            layout = {
                "text_ids": [rows["text_id"].to_numpy()],
                "starts": [rows["start"].to_numpy()],
                "lengths": [lengths],
            }
            distinct_ranks, slots, _ = _factorize(ranks)
            pair_columns = _build_rank_pairs(
                rows["block"][0].as_py(), slots, distinct_ranks, offset, stride
            )
            yield pa.record_batch(pair_columns | layout)


def _build_rank_pairs(
    block: int, slots: np.ndarray, ranks: np.ndarray, offset: int, stride: int
) -> dict:
    """Build a block's row for the next pass.

    Active ``ranks`` increase with their slots, so slots can be used as sort keys.
    """
    is_active = _active_mask(slots, ranks)
    num_pairable = max(len(slots) - offset, 0)
    has_pair = is_active[:num_pairable] & is_active[offset:]
    bits = len(ranks).bit_length()
    keys = slots[:num_pairable].astype(np.int64) << bits | slots[offset:]
    keys, pair_idx, repeated = _factorize(keys[has_pair])
    firsts = ranks.take(keys >> bits)
    seconds = ranks.take(keys & ((1 << bits) - 1))
    new_slots = np.full(len(slots), _NO_RANK, np.int32)
    new_slots[:num_pairable][has_pair] = pair_idx
    sample_slice = slice(np.random.default_rng(block).integers(stride), None, stride)
    sample = pa.StructArray.from_arrays(
        [firsts[sample_slice], seconds[sample_slice]], ["first", "second"]
    )
    return {
        "block": [block],
        "slots": _compress(new_slots),
        "firsts": _compress(firsts),
        "seconds": _compress(seconds),
        "repeated": _compress(repeated),
        "pairs": [len(keys)],
        "sample": to_list_array([len(sample)], sample),
    }


def _range_partition_pairs(
    bounds: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Partition each block's sorted pairs at the splitters, into one run per non-empty range."""
    for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
        pairs = {
            name: _decompress(row[name], dtype)[1]
            for name, dtype in _PAIR_TYPES.items()
        }
        sort_keys = _encode_sort_keys(pairs["firsts"], pairs["seconds"])
        counts = np.diff(
            sort_keys.searchsorted(bounds.value), prepend=0, append=len(sort_keys)
        )
        ranges = np.flatnonzero(counts)
        runs = {
            name: _compress(values, counts[ranges]) for name, values in pairs.items()
        }
        block = np.full(len(ranges), row["block"][0].as_py())
        yield pa.record_batch({"range": ranges, "block": block} | runs)


def _rerank(runs: pa.Table) -> pa.Table:
    """Sort one range's pairs and rank them after all earlier ranges. Unique pairs get no rank."""
    counts, firsts = _decompress(runs["firsts"], np.int64)
    _, seconds = _decompress(runs["seconds"], np.int64)
    _, repeated = _decompress(runs["repeated"], np.bool_)
    keys = _factorize(firsts)[1] * np.int64(len(seconds)) + _factorize(seconds)[1]
    _, codes, in_multiple_blocks = _factorize(keys)
    ranks = codes + np.int64(runs["range"][0].as_py() << 32)
    ranks[~(repeated | in_multiple_blocks.take(codes))] = _NO_RANK
    return runs.select(["block", "range"]).append_column(
        "ranks", _compress(ranks, counts)
    )


def _make_advance_fn(offset: int, stride: int):
    def advance(row: pa.Table, ranked_runs: pa.Table) -> pa.Table:
        pair_columns = _build_rank_pairs(
            row["block"][0].as_py(), *_gather_ranks(row, ranked_runs), offset, stride
        )
        return pa.table(pair_columns | {name: row[name] for name in _LAYOUT_COLUMNS})

    return advance


def _make_finalize_fn(depth: int):
    def finalize(row: pa.Table, ranked_runs: pa.Table) -> pa.Table:
        is_active = _active_mask(*_gather_ranks(row, ranked_runs))
        transitions = np.flatnonzero(np.diff(is_active, prepend=False, append=False))
        text_ids, starts, lengths = (
            flatten_list_array(row[name])[1] for name in _LAYOUT_COLUMNS
        )
        bounds = offsets(lengths + 1)
        string_idx = bounds.searchsorted(transitions[::2], side="right") - 1
        shift = starts[string_idx] - bounds[string_idx]
        ends = transitions[1::2] - 1 + depth + shift
        return pa.table(
            {
                "text_id": text_ids[string_idx],
                "start": transitions[::2] + shift,
                "end": ends,
            }
        )

    return finalize


def _gather_ranks(
    row: pa.Table, ranked_runs: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's slots and the rank assigned to each of its pairs."""
    sorted_runs = ranked_runs.sort_by("range")
    return (
        _decompress(row["slots"], np.int32)[1],
        _decompress(sorted_runs["ranks"], np.int64)[1],
    )


def _active_mask(slots: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    return np.append(ranks != _NO_RANK, False).take(slots)


def _factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct values, each input's index into them, and which of them repeat.

    When the values are small enough, their indices are packed into the low bits, because a plain
    sort is several times faster than an argsort.
    """
    if not len(values):
        return values, np.empty(0, np.int32), np.empty(0, np.bool_)
    bits = len(values).bit_length()
    if int(values.max()) < 1 << (63 - bits):
        sorted_values = values << bits
        sorted_values |= np.arange(len(values))
        sorted_values.sort()
        order = sorted_values & ((1 << bits) - 1)
        sorted_values >>= bits
    else:
        order = values.argsort()
        sorted_values = values.take(order)
    is_run_start = np.concatenate(
        [[True], sorted_values[1:] != sorted_values[:-1], [True]]
    )
    run_starts = np.flatnonzero(is_run_start[:-1])
    codes = np.empty(len(values), np.int32)
    codes[order] = np.cumsum(is_run_start[:-1], dtype=np.int32) - 1
    return sorted_values.take(run_starts), codes, ~is_run_start[1:].take(run_starts)


def _encode_sort_keys(firsts: np.ndarray, seconds: np.ndarray) -> np.ndarray:
    """Encode pairs as big-endian byte strings, which NumPy sorts in the same order as the pairs."""
    return np.column_stack([firsts, seconds]).astype(">i8").view("S16").ravel()


def _compress(values: np.ndarray, counts: np.ndarray | None = None) -> pa.Array:
    """Compress an array, or each run of it, by byte plane, as ranks' high bytes barely vary."""
    planes = values.view(np.uint8).reshape(-1, values.itemsize).T
    bounds = offsets([len(values)] if counts is None else counts)
    compress = zstandard.ZstdCompressor(level=1).compress
    return pa.array(
        [compress(planes[:, a:b].copy()) for a, b in pairwise(bounds)], pa.binary()
    )


def _decompress(
    column: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Decompress a column of runs and return their lengths and concatenated values."""
    width = np.dtype(dtype).itemsize
    decompress = zstandard.ZstdDecompressor().decompress
    runs = [
        np.frombuffer(decompress(run), np.uint8).reshape(width, -1)
        for run in column.to_pylist()
    ]
    values = np.stack(list(np.hstack([np.empty((width, 0), np.uint8), *runs])), axis=1)
    return np.array([run.shape[1] for run in runs]), values.ravel().view(dtype)

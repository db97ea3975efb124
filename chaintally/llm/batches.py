"""Executor-side conversion between Arrow batches and NumPy arrays, in slices of bounded size."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from chaintally.llm.frames import text_or_empty

# Keep slices small enough that their intermediate arrays fit in the CPU cache.
MAX_SLICE_ROWS = 256
MAX_SLICE_BYTES = 1 << 18


def iter_slices(
    texts: pa.Array, max_bytes: int = MAX_SLICE_BYTES, max_rows: int = MAX_SLICE_ROWS
) -> Iterator[pa.Array]:
    """Yield consecutive slices of ``texts`` within the byte and row limits.

    A text larger than ``max_bytes`` gets its own slice.
    """
    for start, end in iter_slice_bounds(
        pc.binary_length(texts).to_numpy(), max_bytes, max_rows
    ):
        yield texts[start:end]


def iter_slice_bounds(
    sizes: np.ndarray, max_size: int, max_rows: int
) -> Iterator[tuple[int, int]]:
    """Yield ``(start, end)`` bounds of consecutive slices within the size and row limits.

    Each slice has at least one row, even if that row exceeds ``max_size``.
    """
    row_offsets, start = offsets(sizes), 0
    while start < len(sizes):
        end_by_size = (
            int(
                np.searchsorted(
                    row_offsets, row_offsets[start] + max_size, side="right"
                )
            )
            - 1
        )
        end = min(max(end_by_size, start + 1), start + max_rows)
        yield start, end
        start = end


def to_python_strings(texts: pa.Array) -> list[str]:
    """Decode ``texts`` to Python strings, using the replacement character for invalid UTF-8."""
    return [
        raw.decode(errors="replace")
        for raw in texts.cast(pa.large_binary()).to_pylist()
    ]


def apply_text_udf(
    batch_fn: Callable[[list[str]], pa.Array], return_type: str, column: str = "text"
) -> Column:
    """Apply ``batch_fn`` to a text column as an Arrow UDF, one slice at a time."""

    def evaluate(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                batch_fn(to_python_strings(text_slice))
                for text_slice in iter_slices(texts)
            ]
        )

    return arrow_udf(evaluate, return_type)(text_or_empty(column))


def offsets(lengths) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_run_lengths(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and position within that run."""
    run_indices = np.repeat(np.arange(len(lengths)), lengths)
    return run_indices, np.arange(len(run_indices)) - offsets(lengths)[run_indices]


def to_list_array(lengths, values) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` into lists of the given ``lengths``."""
    return pa.ListArray.from_arrays(pa.array(offsets(lengths), pa.int32()), values)


def flatten_list_array(
    list_array: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the list lengths and the flattened values as NumPy arrays."""
    lengths = pc.list_value_length(list_array).to_numpy(zero_copy_only=False)
    return lengths.astype(np.int64), pc.list_flatten(list_array).to_numpy(
        zero_copy_only=False
    )

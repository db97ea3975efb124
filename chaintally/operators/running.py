"""Skew-resistant running aggregates per key.

A window partitioned by account sends all rows of a hot key, such as an exchange wallet, to a single
task that adaptive query execution cannot split. ``accumulate`` splits each key's rows into
consecutive slices, evaluates the window within each slice, and merges in the carry-over from
earlier slices. Only one summary row per slice goes through the per-key window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from enum import Enum, auto

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    first,
    greatest,
    isnull,
    last,
    lead,
    lit,
)

from chaintally.functions.amounts import DECIMAL, Precision

# A block holds up to a few thousand logs and a chain has tens of millions of blocks. At this width
# neither one slice nor one key's summaries exceed a few hundred thousand rows, even in an airdrop.
SLICE_WIDTH = 100
# Slices can be much wider when the input has only one row per key and block.
BLOCK_SLICE_WIDTH = 50_000


class WindowScope(Enum):
    """The window frame of a running aggregate within its key."""

    THROUGH_ROW = auto()
    BEFORE_ROW = auto()
    WHOLE_KEY = auto()


@dataclass(frozen=True)
class RunningAggregate:
    """Aggregate spec: ``fold`` aggregates a window, ``merge`` combines earlier and later results."""

    value: Column | str
    fold: Callable[[Column, WindowSpec], Column]
    merge: Callable[[Column, Column], Column]
    reach: WindowScope = WindowScope.THROUGH_ROW


def total(value: Column | str, precision: Precision = DECIMAL) -> RunningAggregate:
    """Return the running sum through the current row, treating nulls as zero."""
    return RunningAggregate(value, precision.sum, precision.add)


def running_row_number() -> RunningAggregate:
    """Return the 1-based row number within each key."""
    return total(lit(1))


def total_per_key(value: Column | str) -> RunningAggregate:
    """Return the sum over all rows of the key."""
    return RunningAggregate(value, DECIMAL.sum, DECIMAL.add, WindowScope.WHOLE_KEY)


def first_non_null(value: Column | str) -> RunningAggregate:
    """Return the first non-null value through the current row."""
    return RunningAggregate(
        value, lambda column, window: first(column, True).over(window), coalesce
    )


def last_non_null(value: Column | str) -> RunningAggregate:
    """Return the last non-null value through the current row."""
    return RunningAggregate(value, _last_value, _merge_last_non_null)


def previous_non_null(value: Column | str) -> RunningAggregate:
    """Return the last non-null value before the current row."""
    return RunningAggregate(
        value, _last_value, _merge_last_non_null, WindowScope.BEFORE_ROW
    )


def highest(value: Column | str) -> RunningAggregate:
    """Return the running maximum through the current row, ignoring nulls."""
    return RunningAggregate(
        value, lambda column, window: F.max(column).over(window), greatest
    )


def _last_value(column: Column, window: WindowSpec) -> Column:
    return last(column, True).over(window)


def _merge_last_non_null(earlier: Column, later: Column) -> Column:
    return coalesce(later, earlier)


def accumulate(
    frame: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    *,
    slices: Column | None = None,
    **columns: RunningAggregate,
) -> DataFrame:
    """Add the named running aggregates, computed per key in the given order.

    Keys must not be null. ``slices`` gives each row's slice ID and must be non-decreasing in
    ``order``. By default, the first order column (an integer) is bucketed by ``SLICE_WIDTH``.
    """
    if slices is None:
        slices = expr(f"{order[0]} div {SLICE_WIDTH}")
    slice_keys = [*keys, "_slice"]
    input_exprs = {
        f"_in_{name}": agg.value
        for name, agg in columns.items()
        if not isinstance(agg.value, str)
    }
    sliced = frame.withColumns({"_slice": coalesce(slices, lit(0))} | input_exprs)
    if keys:
        sliced = sliced.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys))

    # Sorting by every column breaks ties. It also makes the row and summary branches require the
    # same columns, so Spark computes and shuffles the input once for both.
    tie_break_cols = [name for name in sliced.columns if name not in slice_keys]
    slice_window = Window.partitionBy(*slice_keys).orderBy(*order, *tie_break_cols)
    key_window = Window.partitionBy(*keys).orderBy("_slice")
    start = Window.unboundedPreceding
    end = Window.unboundedFollowing

    slice_exprs = {"_closes_slice": isnull(lead("_slice").over(slice_window))}
    carry_exprs, result_exprs = [], []
    for name, agg in columns.items():
        value = col(agg.value if isinstance(agg.value, str) else f"_in_{name}")
        partial_agg = col(f"_through_{name}")
        carry = col(f"_carry_{name}")
        slice_exprs[f"_through_{name}"] = agg.fold(
            value, slice_window.rowsBetween(start, 0)
        )
        if agg.reach is WindowScope.WHOLE_KEY:
            last_slice, result = end, carry
        elif agg.reach is WindowScope.BEFORE_ROW:
            slice_exprs[f"_before_{name}"] = agg.fold(
                value, slice_window.rowsBetween(start, -1)
            )
            last_slice = -1
            result = agg.merge(carry, col(f"_before_{name}"))
        else:
            last_slice = -1
            result = agg.merge(carry, partial_agg)
        summary = agg.fold(partial_agg, key_window.rowsBetween(start, last_slice))
        carry_exprs.append(summary.alias(f"_carry_{name}"))
        result_exprs.append(result.alias(name))

    windowed_df = sliced.withColumns(slice_exprs)
    carry_df = (
        windowed_df.filter("_closes_slice")
        .select(*slice_keys, *carry_exprs)
        .dropna(how="all", subset=[f"_carry_{name}" for name in columns])
    )
    passthrough_cols = [name for name in frame.columns if name not in columns]
    # Use a sort-merge join: the rows are already partitioned and sorted, and carry_df grows with them.
    return windowed_df.join(carry_df.hint("merge"), slice_keys, "left").select(
        *passthrough_cols, *result_exprs
    )


def accumulate_blocks(
    frame: DataFrame, keys: Sequence[str], **columns: RunningAggregate
) -> DataFrame:
    """Apply ``accumulate`` to input already aggregated to one row per key and block."""
    slices = expr(f"block_number div {BLOCK_SLICE_WIDTH}")
    return accumulate(frame, keys, ["block_number"], slices=slices, **columns)


def accumulate_backwards(
    frame: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **columns: RunningAggregate,
) -> DataFrame:
    """Apply ``accumulate`` in reverse order, so ``previous_non_null`` returns the next value."""
    slices = expr(f"-({order[0]} div {SLICE_WIDTH})")
    return accumulate(
        frame, keys, [desc(name) for name in order], slices=slices, **columns
    )

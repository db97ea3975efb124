"""Skew-tolerant joins and range joins on block numbers."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from chaintally.operators.staging import Staged, stage

# Maximum row count to broadcast: about 50 MB, given a few key and numeric columns per row.
BROADCAST_ROWS = 300_000
# A key is salted when it has more than SHARD_ROWS rows and more than 1 / MAX_HOT_KEYS of all rows.
SHARD_ROWS = 50_000
MAX_HOT_KEYS = 100_000
_GRID_CELLS = 256


def fits_broadcast(max_rows: int) -> bool:
    """Return whether a join side with at most ``max_rows`` rows is small enough to broadcast."""
    return max_rows <= BROADCAST_ROWS


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Add a broadcast hint to ``df`` if ``max_rows``, its row count upper bound, is low enough."""
    return broadcast(df) if fits_broadcast(max_rows) else df


def find_hot_keys(rows: Staged, keys: Sequence[str]) -> DataFrame | None:
    """Return the keys too large for one task with their ``_shards`` count, or None if none exist.

    By construction there are fewer than ``MAX_HOT_KEYS``, so the result is safe to broadcast.
    """
    shard_rows = max(SHARD_ROWS, rows.rows // MAX_HOT_KEYS + 1)
    if rows.rows <= shard_rows:
        return None
    counts_df = rows.frame.groupBy(*keys).count().filter(col("count") > shard_rows)
    hot_keys = stage(
        counts_df.select(*keys, ceil(col("count") / shard_rows).alias("_shards"))
    )
    return hot_keys.frame if hot_keys.rows else None


class SaltedFrame:
    """A DataFrame salted for many-to-one joins, distributing each hot key across several tasks.

    Only hot keys are salted, each in proportion to its row count.
    """

    def __init__(self, rows: Staged, keys: Sequence[str]):
        self._keys = list(keys)
        self._hot = find_hot_keys(rows, keys)
        self._rows = rows.rows
        self._frame = rows.frame
        self._on = self._keys
        if self._hot is not None:
            hashable_cols = [
                name for name, dtype in rows.frame.dtypes if "map<" not in dtype
            ]
            salt = pmod(xxhash64(*hashable_cols), col("_shards"))
            self._frame = self._with_salt(rows.frame, salt)
            self._on = [*keys, "_salt"]

    def _with_salt(self, df: DataFrame, salt: Column) -> DataFrame:
        joined_df = df.join(broadcast(self._hot), self._keys, "left").fillna(
            {"_shards": 1}
        )
        return joined_df.withColumn("_salt", salt).drop("_shards")

    @contextmanager
    def cached(self) -> Iterator[None]:
        """Persist the rows, partitioned and sorted by join key, for reuse across joins."""
        self._frame = (
            self._frame.repartition(*self._on).sortWithinPartitions(*self._on).persist()
        )
        try:
            yield
        finally:
            self._frame.unpersist()

    def join(self, dimension: DataFrame, how: str = "inner") -> DataFrame:
        """Join to a dimension with few rows per key, replicating hot-key rows for each salt."""
        if self._hot is not None:
            dimension = self._with_salt(
                dimension, expr("explode(sequence(0L, _shards - 1))")
            )
        return self._frame.join(dimension, self._on, how).drop("_salt")


def join_dimension(
    rows: DataFrame | Staged, dimension: Staged, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join skewed rows to a dimension with unique keys: broadcast if small, otherwise salted."""
    if fits_broadcast(dimension.rows):
        df = rows.frame if isinstance(rows, Staged) else rows
        return df.join(broadcast(dimension.frame), list(on), how)
    return SaltedFrame(rows if isinstance(rows, Staged) else stage(rows), on).join(
        dimension.frame, how
    )


def join_block_ranges(rows: DataFrame, ranges: DataFrame) -> DataFrame:
    """Join each row to the [``from_block``, ``to_block``] ranges containing its ``block_number``.

    Bounds are inclusive, and a null bound means unbounded. The overall span is divided into
    fixed-width bins that serve as the join key, so each row is compared only with nearby ranges.
    """
    stats = ranges.selectExpr(
        "count(1) AS ranges",
        "coalesce(min(least(from_block, to_block)), 0) AS lowest",
        "coalesce(max(greatest(from_block, to_block)), 0) AS highest",
        "any(from_block IS NULL) AS open_below",
        "any(to_block IS NULL) AS open_above",
    ).first()
    block = col("block_number")
    start = col("from_block")
    end = col("to_block")
    min_block = lit(stats.lowest)
    max_block = lit(stats.highest)
    if not stats.open_below:
        rows = rows.filter(block >= min_block)
    if not stats.open_above:
        rows = rows.filter(block <= max_block)
    bin_size = lit((stats.highest - stats.lowest) // _GRID_CELLS + 1)

    def to_bin(number: Column) -> Column:
        return call_function(
            "div", least(greatest(number, min_block), max_block), bin_size
        )

    lower_bound = coalesce(start, min_block)
    upper_bound = coalesce(end, max_block)
    binned_ranges = ranges.filter(lower_bound <= upper_bound).withColumn(
        "_cell", explode(sequence(to_bin(lower_bound), to_bin(upper_bound)))
    )
    return (
        rows.withColumn("_cell", to_bin(block))
        .join(
            broadcast_if_small(binned_ranges, stats.ranges * (_GRID_CELLS + 1)), "_cell"
        )
        .filter(block.between(coalesce(start, block), coalesce(end, block)))
        .drop("_cell")
    )

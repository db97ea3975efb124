"""A reproducible shuffle into shards of equal row counts, in built-in functions only.

Rows are numbered from 0, and a keyed Feistel network permutes the numbers. Shard and slot are the
remainder and quotient of the permuted number, so both follow from a row's number, the row count
and the seed, with no table of assignments.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    call_function,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    when,
    xxhash64,
)

from chaintally.llm.frames import unwrap_columns, wrap_columns
from chaintally.operators.ordering import number_rows
from chaintally.operators.staging import stage

FEISTEL_ROUNDS = 6


def assign_shards(
    rows: DataFrame,
    shards: int,
    identity: Sequence[str] = ("doc_id", "text"),
    seed: int = 0,
) -> DataFrame:
    """Add ``shard``, with row counts at most one apart, and ``slot``, gapless from 0 in each.

    Rows are numbered by the first ``identity`` column, nulls first, then by a hash of all of them,
    so the layout of the input does not matter. Rows that agree in all get a place each, in no
    particular order, and are spread over tasks however many they are.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard.")
    order = {
        "key": col(identity[0]),
        "content": xxhash64(*identity),
        "tag": monotonically_increasing_id(),
    }
    tagged = stage(wrap_columns(rows, **order))
    numbered = number_rows(tagged.frame, list(order), "number")
    tagged.free()
    placed = numbered.withColumn("place", permute(col("number") - 1, tagged.rows, seed))
    return unwrap_columns(
        placed, shard=expr(f"int(place % {shards})"), slot=expr(f"place div {shards}")
    )


def write_shards(assigned: DataFrame, folder: str) -> None:
    """Write a new ``folder`` with one Parquet file for each shard, its rows in slot order."""
    ordered = assigned.repartition("shard").sortWithinPartitions("shard", "slot")
    ordered.write.partitionBy("shard").parquet(folder)


def permute(number: Column, count: int, seed: int) -> Column:
    """A seeded permutation of the numbers below ``count``.

    The network permutes the smallest square that holds them. A result beyond ``count`` walks on
    along its cycle until it is back in range, which takes no more moves than the square has spare
    numbers. Those are about twice the root of ``count``, and only so many rows walk at all.
    """
    side = math.isqrt(max(count - 1, 0)) + 1

    def feistel_step(value: Column, step: Column) -> Column:
        left = call_function("div", value, lit(side))
        right = value % side
        scrambled = pmod(xxhash64(lit(seed), step, right), lit(side))
        return right * side + (left + scrambled) % side

    def encipher(value: Column) -> Column:
        return aggregate(sequence(lit(1), lit(FEISTEL_ROUNDS)), value, feistel_step)

    def walk(value: Column, _move: Column) -> Column:
        return when(value < count, value).otherwise(encipher(value))

    first = encipher(number.cast("long"))
    moves = array_repeat(lit(True), side * side - count)
    return when(first < count, first).otherwise(aggregate(moves, first, walk))

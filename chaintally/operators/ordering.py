"""Global ranking and row numbering without a single-partition window over the full table."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    expr,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from chaintally.operators.running import (
    RunningAggregate,
    accumulate,
    total_per_key,
    running_row_number,
    total,
)
from chaintally.operators.staging import stage

Order = Sequence[str | Column]


def accumulate_sorted(
    df: DataFrame, keys: Sequence[str], order: Order, **columns: RunningAggregate
) -> DataFrame:
    """Apply ``accumulate`` in any sort order, e.g. by amount, where fixed-width slices could skew.

    Rows are sorted, assigned IDs and split into equal-sized slices. The IDs are staged because
    recomputing them could sample different range partition boundaries.
    """
    staged = stage(with_increasing_id(df, [*keys, *order], "_mark"))
    slices = expr(f"_mark div {math.isqrt(staged.rows) + 1}")
    return accumulate(staged.frame, keys, ["_mark"], slices=slices, **columns).drop(
        "_mark"
    )


def rank_by_amount(
    df: DataFrame, amount_col: str, tie_break_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Rank rows by a positive ``amount_col``, descending, in each ``within`` group.

    Adds ``rank``, the inclusive ``running_sum``, the group ``total``, the row's ``share`` of it, and
    ``in_majority``, which flags the smallest set of rows that sums to more than half the total.
    """
    ranked = accumulate_sorted(
        df,
        within,
        [desc(amount_col), tie_break_col],
        rank=running_row_number(),
        running_sum=total(amount_col),
        total=total_per_key(amount_col),
    )
    return ranked.selectExpr(
        "*",
        f"double({amount_col}) / double(total) AS share",
        f"(running_sum - {amount_col}) * 2 <= total AS in_majority",
    )


def with_increasing_id(df: DataFrame, order: Order, output_col: str) -> DataFrame:
    """Add a unique 0-based ID that increases with ``order``, with gaps between partitions.

    ``order`` must be a total ordering so that a retried task assigns the same IDs.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return sorted_df.withColumn(output_col, monotonically_increasing_id())


def number_rows(
    df: DataFrame, order: Order, output_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add consecutive 1-based row numbers in ``order``, using one shuffle.

    Numbering restarts for each value of ``within``, which must come from a parameter table such
    as the token list: the broadcast has one row per partition plus one per distinct value.
    """
    sorted_df = df.repartitionByRange(*within, *order).sortWithinPartitions(
        *within, *order
    )
    return number_sorted(sorted_df, output_col, within)


def number_sorted(
    df: DataFrame, output_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Like ``number_rows``, but skip the shuffle for input already range-partitioned and sorted."""
    id_columns = {
        "_mark": monotonically_increasing_id(),
        "_range": spark_partition_id(),
    }
    staged_df = stage(df.withColumns(id_columns)).frame
    group_keys = [*within, "_range"]
    partition_stats = staged_df.groupBy(*group_keys).agg(
        expr("count(1) AS _rows"), expr("max(_mark) AS _last")
    )
    cumulative_count = F.sum("_rows").over(
        Window.partitionBy(*within).orderBy("_range")
    )
    offsets = partition_stats.select(
        *group_keys, (cumulative_count - col("_last")).alias("_shift")
    )
    non_null_df = staged_df.filter(
        " AND ".join(f"{column} IS NOT NULL" for column in group_keys)
    )
    # A left join lets Spark prune both the join and the count if the row number is never selected.
    numbered = non_null_df.join(broadcast(offsets), group_keys, "left")
    return numbered.selectExpr(*df.columns, f"_mark + _shift AS {output_col}")


def top_ranked(
    df: DataFrame, order: Order, limit: int, output_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``limit`` rows by ``order`` in each ``within`` group, with a 1-based rank.

    Each task applies the limit locally before the shuffle. With ``within``, Spark does this only
    for limits up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000 by default).
    """
    if not within:
        df = df.orderBy(*order).limit(limit)
    ranked = df.withColumn(
        output_col, row_number().over(Window.partitionBy(*within).orderBy(*order))
    )
    return ranked.filter(col(output_col) <= limit).withColumn(
        output_col, col(output_col).cast("long")
    )

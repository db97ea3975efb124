"""Operators that return one row per key. Partial aggregation reduces hot keys before shuffling."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Return the first row per key in sort order, plus the key's row count if ``count_as`` is set."""
    return _one_per_key(df, keys, order_by, F.min, count_as)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key in sort order."""
    return _one_per_key(df, keys, order_by, F.max, None)


def _one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column], Column],
    count_as: str | None,
) -> DataFrame:
    # Break ties on the remaining columns so the result never depends on input order.
    tiebreak_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    deduplicated_df = df.groupBy(*keys).agg(
        agg_func(struct(*order_by, *tiebreak_cols)).alias("_row"),
        expr("count(1) AS _count"),
    )
    columns = [name if name in keys else f"_row.{name}" for name in df.columns]
    return deduplicated_df.selectExpr(
        *columns, *([f"_count AS {count_as}"] if count_as else [])
    )


def repeated_keys(df: DataFrame, keys: Sequence[str], *agg_exprs: Column) -> DataFrame:
    """Return duplicate keys with their row count ``n_rows`` and any additional aggregates."""
    return (
        df.groupBy(*keys)
        .agg(expr("count(1) AS n_rows"), *agg_exprs)
        .filter("n_rows > 1")
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def full_outer_join(dfs: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Compute a full outer join in a single shuffle. Each input must have one row per key."""
    union_df = union_by_name(*dfs)
    agg_exprs = [
        expr(f"max({name}) AS {name}") for name in union_df.columns if name not in keys
    ]
    return union_df.groupBy(*keys).agg(*agg_exprs)

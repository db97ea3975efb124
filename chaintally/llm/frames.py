"""Column expressions for documents and helpers that preserve input columns across an operator."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    sha2,
    struct,
    unhex,
)


def text_or_empty(column_name: str = "text") -> Column:
    return coalesce(col(column_name), lit(""))


def text_digest() -> Column:
    """Return the SHA-256 of the text. Unlike an id, this key is never null or ambiguous."""
    return unhex(sha2(text_or_empty(), 256))


def wrap_columns(df: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct and add ``temp_columns`` without name collisions."""
    aliased_columns = [column.alias(name) for name, column in temp_columns.items()]
    return df.select(struct("*").alias("row"), *aliased_columns)


def unwrap_columns(wrapped_df: DataFrame, **new_columns: Column) -> DataFrame:
    """Flatten the ``row`` struct and append ``new_columns``, replacing columns of the same name."""
    names = [
        name
        for name in wrapped_df.schema["row"].dataType.names
        if name.lower() not in new_columns
    ]
    return wrapped_df.select(
        *(col("row").getField(name).alias(name) for name in names),
        *(column.alias(name) for name, column in new_columns.items()),
    )


def deduplicate_by_key(
    df: DataFrame, key: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep the first row per key in sort order. Each task shuffles at most one row per key."""
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
    return df.withColumn("place", row_number).filter("place = 1").drop("place")


def assign_digest_ids(distinct_df: DataFrame, id_column: str) -> DataFrame:
    """Assign unique numeric ids, which are cheaper to shuffle, to rows grouped by ``digest``.

    The ids are stable across task retries, but the result must be staged before it is used more
    than once.
    """
    return distinct_df.sortWithinPartitions("digest").withColumn(
        id_column, monotonically_increasing_id()
    )

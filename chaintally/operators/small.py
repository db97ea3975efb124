"""Helpers for parameter tables, such as a token list or calendar, that do not grow with the chain."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_PARAMETER_ROWS = 100_000


def collect_small(df: DataFrame, description: str) -> list[Row]:
    """Collect a parameter table to the driver, raising if it exceeds ``MAX_PARAMETER_ROWS``."""
    rows = df.limit(MAX_PARAMETER_ROWS + 1).collect()
    if len(rows) > MAX_PARAMETER_ROWS:
        raise ValueError(
            f"More than {MAX_PARAMETER_ROWS} {description}; split them over several runs."
        )
    return rows


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame as a local relation, so Spark knows its size and needs no Python task."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )

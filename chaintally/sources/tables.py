"""Readers for the input tables in a data directory, each stored as ``<name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from chaintally.sources import schemas


@dataclass(frozen=True)
class EventsOverride:
    """A data directory with ``chain_events`` overridden by ``events``, e.g. from an index."""

    events: DataFrame
    data_dir: str | None = None


def table_path(data_dir: str | EventsOverride, name: str) -> str:
    if isinstance(data_dir, EventsOverride):
        if name == "chain_events" or not data_dir.data_dir:
            raise ValueError(f"This plan needs a data folder with {name}.parquet.")
        data_dir = data_dir.data_dir
    return f"{data_dir}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str | EventsOverride, name: str
) -> DataFrame:
    """Read an input table from a Parquet file or directory, using its declared schema."""
    if isinstance(data_dir, EventsOverride) and name == "chain_events":
        return data_dir.events
    return spark.read.schema(schemas.BY_TABLE[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables and return them in the order given."""
    return [read_table(spark, data_dir, name) for name in names]

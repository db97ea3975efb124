"""Readers for text corpus tables, each stored as ``<name>.parquet`` in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from chaintally.filesystem import get_total_size
from chaintally.sources.tables import table_path

_ROW_GROUP_BYTES = 128 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of ``documents``, ``labels``, ``benchmark`` or ``conversations``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table for compute-intensive text processing.

    A single small file has one row group and would run as one task, so it is repartitioned across
    all cores.
    """
    docs = read_table(spark, data_dir, "documents")
    path = table_path(data_dir, "documents")
    if len(docs.inputFiles()) == 1 and get_total_size(spark, path) <= _ROW_GROUP_BYTES:
        return docs.repartition(spark.sparkContext.defaultParallelism)
    return docs

"""Parse logs in a node's JSON format, which uses camelCase keys and hex-encoded numbers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    expr,
    from_json,
    inline,
    isnotnull,
    isnull,
    when,
)

from chaintally.functions.evaluation import with_pushdown_barrier
from chaintally.functions.hex_text import hex_to_long
from chaintally.functions.json_text import is_one_object

NODE_LOG_SCHEMA = """
    address string, topics array<string>, data string, blockNumber string, blockHash string,
    transactionHash string, transactionIndex string, logIndex string, _corrupt string
"""


def read_json_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of JSON Lines logs with ``parse_json_logs``, skipping blank lines."""
    lines = spark.read.text(folder).selectExpr(
        "value AS line", "_metadata.file_name AS file_name"
    )
    return parse_json_logs(lines.filter("trim(line) != ''"))


def parse_json_logs(lines: DataFrame) -> DataFrame:
    """Parse ``line`` into the raw log columns, adding a ``reason`` for corrupt records.

    A line is corrupt if it is not exactly one JSON object matching the schema, lacks an address,
    block hash, block number or log index, or has an unparseable number. This does not check
    whether the log can be decoded.
    """
    log = from_json("line", NODE_LOG_SCHEMA, {"columnNameOfCorruptRecord": "_corrupt"})
    # Use a generator expression so the JSON is parsed once, not once per filter on a parsed field.
    parsed_logs = lines.select("*", inline(array(log))).select(
        *lines.columns,
        "address",
        "topics",
        "data",
        hex_to_long(col("blockNumber")).alias("block_number"),
        col("blockHash").alias("block_hash"),
        col("transactionHash").alias("transaction_hash"),
        hex_to_long(col("transactionIndex")).try_cast("int").alias("transaction_index"),
        hex_to_long(col("logIndex")).try_cast("int").alias("log_index"),
        isnotnull("transactionIndex").alias("_has_index"),
        with_pushdown_barrier(isnull("_corrupt") & is_one_object(col("line"))).alias(
            "_parsed"
        ),
    )
    missing_position = "address IS NULL OR block_hash IS NULL OR block_number IS NULL OR log_index IS NULL"
    reason = (
        when(~col("_parsed"), "bad_json")
        .when(expr(missing_position), "no_position")
        .when(expr("_has_index AND transaction_index IS NULL"), "bad_quantity")
    )
    return parsed_logs.withColumn("reason", reason).drop("_parsed", "_has_index")

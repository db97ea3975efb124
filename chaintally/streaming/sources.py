"""Streaming Parquet sources: a directory that receives new files, or a replayed static table."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from chaintally import filesystem

MAX_FILES_PER_BATCH = 1_000


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from a directory, at most ``files_per_batch`` per micro-batch.

    ``maxFileAge`` is raised because by default Spark skips files over a week older than the newest,
    such as those copied in late.
    """
    options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": "36500d"}
    reader = spark.readStream.schema(schema).options(**options)
    return reader.parquet(path, recursiveFileLookup=True)


def replay_table(
    spark: SparkSession, path: str, schema: str, staging_dir: str, num_batches: int = 3
) -> DataFrame:
    """Replay a table as several micro-batches, to bootstrap a streaming job's state from history.

    A table with at least ``num_batches`` files is read in place. Otherwise it is hash-partitioned
    into ``staging_dir`` first, only once, so that a restarted job sees the same files.
    """

    def count_files(directory: str) -> int:
        return len(spark.read.schema(schema).parquet(directory).inputFiles())

    marker_path = f"{staging_dir}/ready"
    if not filesystem.exists(spark, marker_path) and count_files(path) < num_batches:
        attempt_id = uuid4().hex
        df = spark.read.schema(schema).parquet(path)
        hash_cols = [
            name for name in ("block_number", "log_index") if name in df.columns
        ]
        partitioned = df.withColumn(
            "part", pmod(xxhash64(*hash_cols), lit(num_batches))
        )
        partitioned.write.partitionBy("part").parquet(f"{staging_dir}/{attempt_id}")
        filesystem.create_text_file_atomically(spark, marker_path, attempt_id)
    if filesystem.exists(spark, marker_path):
        path = f"{staging_dir}/{filesystem.read_text(spark, marker_path)}"
    files_per_batch = min(max(count_files(path) // num_batches, 1), MAX_FILES_PER_BATCH)
    return read_file_stream(spark, path, schema, files_per_batch)

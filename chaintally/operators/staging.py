"""Materialize DataFrames to scratch storage for reuse."""

from collections.abc import Callable
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from chaintally.filesystem import NO_SUCCESS_MARKER, ScratchFolder, scratch_scope

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_OPEN_FILES_CONF = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_OPEN_FILES = 8
_SMALL_ROW_GROUPS = {"parquet.block.size": 4 << 20}


@dataclass(frozen=True)
class Staged:
    """A materialized DataFrame with an upper bound on its row count and its observed metrics."""

    frame: DataFrame
    rows: int
    measures: dict[str, Any] = field(default_factory=dict)
    scratch: ScratchFolder | None = None

    def select(self, *expressions: str) -> "Staged":
        return Staged(self.frame.selectExpr(*expressions), self.rows)

    def renamed(self, **new_names: str) -> "Staged":
        return self.select(
            *(f"{name} AS {new_names.get(name, name)}" for name in self.frame.columns)
        )

    def free(self) -> None:
        """Release the scratch table. Call only when no dependent plan will be evaluated again."""
        if self.scratch:
            self.scratch.free()

    def replaced_by(self, frame: DataFrame, **measures: Column) -> "Staged":
        """Stage the next iteration of a loop, then free this one."""
        next_staged = stage(frame, **measures)
        self.free()
        return next_staged


def stage(frame: DataFrame, **measures: Column) -> Staged:
    """Write ``frame`` to a scratch table, observing its row count and the named aggregates.

    The result has no lineage, survives executor loss and has accurate size statistics. A checkpoint
    would keep the truncated plan's size estimates, which grow without bound in iterative joins.
    """
    return _write_staged(frame, ScratchFolder(frame.sparkSession), measures)


def stage_splittable(
    frame: DataFrame, *partition_cols: str, **measures: Column
) -> Staged:
    """Like ``stage``, but with small row groups so that many tasks can read a few files in parallel.

    The output is partitioned by the low-cardinality ``partition_cols`` to allow partition pruning.
    """
    spark = frame.sparkSession
    observation = Observation()
    metric_exprs = [measure.alias(name) for name, measure in measures.items()]
    writer = frame.observe(
        observation, expr("count(1) AS _rows"), *metric_exprs
    ).write.partitionBy(*partition_cols)
    scratch = ScratchFolder(spark)
    previous_conf = spark.conf.get(_MAX_OPEN_FILES_CONF)
    # With one open writer per output partition, tasks do not need to sort their rows first.
    spark.conf.set(_MAX_OPEN_FILES_CONF, _MAX_OPEN_FILES)
    try:
        writer.options(**NO_SUCCESS_MARKER, **_SMALL_ROW_GROUPS).parquet(scratch.path)
    finally:
        spark.conf.set(_MAX_OPEN_FILES_CONF, previous_conf)
    metrics = dict(observation.get)
    staged_df = (
        spark.read.schema(frame.schema).parquet(scratch.path).select(*frame.columns)
    )
    return Staged(staged_df, metrics.pop("_rows"), metrics, scratch)


def stage_result(spark: SparkSession, job: Callable[[], DataFrame]) -> Staged:
    """Stage the result of ``job`` and clean up its intermediate data.

    Each step's shuffle files are deleted as soon as its table is written. Otherwise they would
    remain on the executors until garbage collection triggers their cleanup.
    """
    result_folder = ScratchFolder(spark)
    previous_conf = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with scratch_scope(spark):
            return _write_staged(job(), result_folder, {})
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_conf)


def _write_staged(
    frame: DataFrame, scratch: ScratchFolder, measures: dict[str, Column], **options
) -> Staged:
    observation = Observation()
    metric_exprs = [measure.alias(name) for name, measure in measures.items()]
    observed_df = frame.observe(observation, expr("count(1) AS _rows"), *metric_exprs)
    observed_df.write.options(**NO_SUCCESS_MARKER, **options).parquet(scratch.path)
    metrics = dict(observation.get)
    staged_df = frame.sparkSession.read.schema(frame.schema).parquet(scratch.path)
    return Staged(staged_df, metrics.pop("_rows"), metrics, scratch)

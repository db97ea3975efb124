"""Pipeline that turns raw documents into packed training sequences.

Every stage takes (spark, docs, sf_dir), where ``sf_dir`` is the directory with the ``documents``,
``labels`` and ``benchmark`` tables. All stages but the last filter documents without modifying them.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from chaintally.llm.decontamination import drop_contaminated
from chaintally.llm.exact_dedup import drop_exact_duplicates
from chaintally.llm.near_dedup import drop_near_duplicates
from chaintally.llm.packing import pack_documents
from chaintally.llm.plans import quality_model
from chaintally.llm.quality import drop_low_quality
from chaintally.llm.tables import read_documents, read_table
from chaintally.operators.staging import stage_result


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled data in ``sf_dir``."""
    return drop_low_quality(docs, quality_model(spark, sf_dir))


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the largest id."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk of token ids a sequence and an offset."""
    return pack_documents(docs)


STAGES = [
    ("quality_filter", keep_good_quality),
    ("exact_dedup", keep_one_exact_copy),
    ("near_dedup", keep_one_near_copy),
    ("decontamination", keep_uncontaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, staging each output as Parquet until the next consumes it."""
    docs = read_documents(spark, sf_dir)
    previous = None
    for _, stage_fn in STAGES:
        staged = stage_result(spark, partial(stage_fn, spark, docs, sf_dir))
        if previous:
            previous.free()
        docs, previous = staged.frame, staged
    return docs

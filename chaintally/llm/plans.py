"""Entry points that take (spark, data_dir) and run text operators on that directory's tables.

Each returns a compact report with digests in place of texts and token ids.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    octet_length,
    sha2,
    transform,
)

from chaintally.llm import (
    decontamination,
    exact_dedup,
    near_dedup,
    packing,
    quality,
    repeats,
    secret_scan,
    sharding,
    toxicity,
)
from chaintally.llm.frames import text_or_empty
from chaintally.llm.labelled import HoldoutSplit
from chaintally.llm.tables import read_documents, read_table

SHARDS = 40
QUALITY_HOLDOUT = HoldoutSplit(folds=3, remainder=1)
TOXICITY_HOLDOUT = HoldoutSplit(folds=4, remainder=2)

# DuckDB SQL equivalent of ``exact_duplicates``.
EXACT_DUPLICATES_SQL = f"""
SELECT doc_id, max(doc_id) OVER equal_texts AS keep_id, count(*) OVER equal_texts AS group_size,
       row_number() OVER (equal_texts ORDER BY doc_id DESC NULLS LAST) = 1 AS kept, text_sha256
FROM (SELECT doc_id,
             sha256(translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'))
                 AS text_sha256
      FROM documents)
WINDOW equal_texts AS (PARTITION BY text_sha256)
"""


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's repeated byte and span counts, and a digest of the remaining text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    size = octet_length(text_or_empty()).cast("long")
    return repeats.remove_repeats(docs).select(
        "doc_id",
        size.alias("n_bytes"),
        (size - length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every (document, benchmark item) pair where the document contains the item."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.find_contamination(
        read_documents(spark, data_dir), benchmark
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which copy of each document is kept by exact deduplication."""
    return exact_dedup.exact_duplicates(read_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster and whether the document is kept."""
    return near_dedup.near_duplicates(read_documents(spark, data_dir))


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's shard, slot, stored size and text checksum."""
    metadata_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text_or_empty()).cast("long") + 16).alias("size"),
        crc32(text_or_empty().cast("binary")).alias("text_crc32"),
    )
    return sharding.assign_shards(metadata_df, SHARDS, metadata_df.columns).selectExpr(
        *metadata_df.columns,
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the training sequence and offset assigned to each document piece."""
    checksum = crc32("ids").alias("ids_crc32")
    return packing.pack_documents(
        read_documents(spark, data_dir), payload=checksum
    ).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret counts by kind and the spans of the full matches."""
    secrets = col("secrets")

    def count_secrets(kind: str) -> Column:
        matches = F.filter(secrets, lambda span: span.kind == kind)
        return F.size(matches).cast("long").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        texts = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(texts, ",")

    pattern_matches = F.filter(
        secrets, lambda span: span.kind != secret_scan.RANDOM_KIND
    )
    return secret_scan.scan_secrets(
        read_documents(spark, data_dir), whole_matches=True
    ).select(
        "doc_id",
        *(count_secrets(rule.kind) for rule in secret_scan.RULES),
        sha2(format_spans(pattern_matches), 256).alias("base_sha256"),
        format_spans(secrets).alias("spans"),
        count_secrets(secret_scan.RANDOM_KIND),
    )


def quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """Train the quality classifier on the labels outside the holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(~QUALITY_HOLDOUT.column())
    return quality.train_quality(read_table(spark, data_dir, "documents"), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's probability of being high quality and its holdout flag."""
    scored = quality.score_quality(
        read_documents(spark, data_dir), quality_model(spark, data_dir)
    )
    return _select_predictions(scored, QUALITY_HOLDOUT, quality.THRESHOLD)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's probability of being toxic and its holdout flag."""
    docs = read_documents(spark, data_dir)
    labels = read_table(spark, data_dir, "labels").filter(~TOXICITY_HOLDOUT.column())
    scored = toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, labels))
    return _select_predictions(scored, TOXICITY_HOLDOUT, toxicity.THRESHOLD)


def _select_predictions(
    scored: DataFrame, holdout: HoldoutSplit, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id",
        holdout.column().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )

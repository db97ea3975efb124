"""Sketch-based estimates and machine learning models."""

from pyspark.sql import DataFrame, SparkSession

from chaintally.analytics import sketches
from chaintally.functions.amounts import cast_decimals_to_string
from chaintally.learning import anomalies, recommend, segments, supervised
from chaintally.plans.defaults import stored_events, tokens
from chaintally.sources.tables import read_table, read_tables


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and trailing 30-day active accounts."""
    return sketches.approx_active_accounts(stored_events(spark, data_dir))


def approx_transfer_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of transfer amounts per month."""
    return sketches.approx_transfer_quantiles(stored_events(spark, data_dir))


def approx_busiest_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which accounts make up at least 0.2% of sender and receiver entries in the export."""
    return sketches.approx_frequent_accounts(read_table(spark, data_dir, "raw_logs"))


def approx_token_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the user overlap between each pair of listed tokens."""
    contracts = [token.contract for token in tokens(spark, data_dir)]
    raw_logs = read_table(spark, data_dir, "raw_logs")
    return sketches.approx_token_audience_overlap(raw_logs, contracts)


def classify_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify accounts by activity as holders, traders, airdrop farmers, deposit addresses or bots."""
    events, labels = read_tables(spark, data_dir, "chain_events", "account_labels")
    return supervised.classify_accounts(events, labels)


def segment_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster current holders into eight segments by size, activity and recency."""
    return segments.segment_holders(stored_events(spark, data_dir))


def predict_holder_exit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict which holders as of a year ago would halve their balance, with actual outcomes."""
    return supervised.predict_holder_exit(stored_events(spark, data_dir))


def recommend_delegates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend three delegates for each holder that has none."""
    return recommend.recommend_delegates(stored_events(spark, data_dir))


def score_unusual_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each transfer by how anomalous it is for its sender."""
    return cast_decimals_to_string(
        anomalies.score_unusual_transfers(stored_events(spark, data_dir))
    )

"""Data quality checks on stored events. A healthy table yields few rows or no discrepancies."""

from pyspark.sql import DataFrame, SparkSession

from chaintally.analytics import audits
from chaintally.functions.amounts import cast_decimals_to_string
from chaintally.plans.defaults import stored_events


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored events with a duplicate event key, chain position or power history key."""
    return audits.duplicate_keys(stored_events(spark, data_dir))


def malformed_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored events that the views exclude because the payload does not match the type."""
    return audits.malformed_payloads(stored_events(spark, data_dir))


def voting_power_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each delegate's reported voting power with its current delegators' balances."""
    return cast_decimals_to_string(
        audits.voting_power_reconciliation(stored_events(spark, data_dir))
    )


def event_continuity_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events whose reported previous value differs from the preceding event's new value."""
    return audits.event_continuity_breaks(stored_events(spark, data_dir))


def overdrawn_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts whose balance ever went negative, indicating missing or duplicate transfers."""
    return cast_decimals_to_string(
        audits.overdrawn_accounts(stored_events(spark, data_dir))
    )

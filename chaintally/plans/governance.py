"""Reports on delegates and vote snapshots."""

from pyspark.sql import DataFrame, SparkSession

from chaintally.analytics import governance, snapshots
from chaintally.functions.amounts import cast_decimals_to_string
from chaintally.plans.defaults import stored_events
from chaintally.sources.tables import read_tables


def delegation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each delegate's current delegators and how many of them hold tokens."""
    return governance.delegation_counts(stored_events(spark, data_dir))


def delegate_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all delegates by voting power, with vote share, delegators and the 30-day change."""
    return cast_decimals_to_string(
        governance.delegate_leaderboard(stored_events(spark, data_dir))
    )


def top_delegators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delegate's ten largest delegators and their share of its delegated balance."""
    return cast_decimals_to_string(
        governance.top_delegators(stored_events(spark, data_dir))
    )


def delegation_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delegator, delegate, start block and end block of each delegation."""
    return governance.delegation_intervals(stored_events(spark, data_dir))


def redelegation_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many delegators and tokens moved between each pair of delegates, by direction."""
    return cast_decimals_to_string(
        governance.redelegation_flows(stored_events(spark, data_dir))
    )


def monthly_delegate_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each delegate's month-end voting power, forward-filled for charting."""
    events, headers = read_tables(spark, data_dir, "chain_events", "block_headers")
    return cast_decimals_to_string(governance.monthly_delegate_power(events, headers))


def monthly_delegation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down total holdings per month into undelegated, self-delegated and delegated."""
    events, headers = read_tables(spark, data_dir, "chain_events", "block_headers")
    return cast_decimals_to_string(
        governance.monthly_delegation_coverage(events, headers)
    )


def power_change_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each voting power change to the transfer or delegation that caused it."""
    return cast_decimals_to_string(
        governance.power_change_causes(stored_events(spark, data_dir))
    )


def rebuild_delegate_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild voting power history from transfers and delegations instead of emitted values."""
    return cast_decimals_to_string(
        governance.rebuild_delegate_power(stored_events(spark, data_dir))
    )


def snapshot_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every holder's balance and delegate at each snapshot."""
    events, vote_snapshots = read_tables(
        spark, data_dir, "chain_events", "vote_snapshots"
    )
    return cast_decimals_to_string(snapshots.snapshot_holders(events, vote_snapshots))


def snapshot_voting_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rank and vote share of every delegate with voting power at each snapshot."""
    events, vote_snapshots = read_tables(
        spark, data_dir, "chain_events", "vote_snapshots"
    )
    return cast_decimals_to_string(
        snapshots.snapshot_voting_power(events, vote_snapshots)
    )


def snapshot_vote_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each snapshot's votable supply and the minimum number of delegates for a majority."""
    events, vote_snapshots = read_tables(
        spark, data_dir, "chain_events", "vote_snapshots"
    )
    return cast_decimals_to_string(
        snapshots.snapshot_vote_concentration(events, vote_snapshots)
    )


def top_holder_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report entries, exits and rank changes in the top 1,000 holders between snapshots."""
    events, vote_snapshots = read_tables(
        spark, data_dir, "chain_events", "vote_snapshots"
    )
    return cast_decimals_to_string(snapshots.top_holder_changes(events, vote_snapshots))


def borrowed_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find delegates whose voting power rose the week before a snapshot and fell the week after."""
    events, vote_snapshots = read_tables(
        spark, data_dir, "chain_events", "vote_snapshots"
    )
    return cast_decimals_to_string(snapshots.borrowed_votes(events, vote_snapshots))

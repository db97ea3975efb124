"""Index health report: event counts and ledger inconsistencies for each token."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit, lower

from chaintally.analytics.audits import event_continuity_breaks
from chaintally.functions.amounts import WIDE, parse_wide_amount
from chaintally.functions.hex_text import ZERO_ADDRESS
from chaintally.ingest.maintenance import find_orphaned_blocks, flag_orphans
from chaintally.ledger.balances import NOT_ZERO_ADDRESS
from chaintally.operators.keyed import full_outer_join, union_by_name
from chaintally.sources.event_table import read_events
from chaintally.sources.store import Store


def check_index_health(
    spark: SparkSession, index_path: str, headers: DataFrame, tokens: DataFrame
) -> DataFrame:
    """Return one row of metrics per ``contract`` in ``tokens``, from the index's events and views.

    Counts total events, events with no timestamp, and orphaned events (block hash differs from the
    header's); accounts that were ever overdrawn; delegates whose power is not the sum of their
    delegators' balances; and events whose reported previous value differs from the preceding
    event's new value. Amounts of any size are compared exactly, and the zero address is excluded
    from the account and delegate counts.
    """
    snapshot = Store(spark, index_path).snapshot()
    events = read_events(snapshot)

    def read_view(name: str) -> DataFrame:
        df = snapshot.read(name)
        if "contract" in df.columns:
            return df
        sample_event = events.select(lower("address")).first()
        return df.withColumn(
            "contract", lit(sample_event and sample_event[0]).cast("string")
        )

    def count_by_contract(df: DataFrame, output_column: str) -> DataFrame:
        return df.groupBy("contract").agg(count("*").alias(output_column))

    event_counts = (
        flag_orphans(events, find_orphaned_blocks(events, headers))
        .groupBy(lower("address").alias("contract"))
        .agg(
            expr("count(1) AS events"),
            expr("count_if(block_timestamp IS NULL) AS untimed_events"),
            expr("count_if(orphaned) AS orphaned_events"),
        )
    )
    overdrawn = read_view("token_balances").filter(
        f"balance LIKE '-%' AND {NOT_ZERO_ADDRESS}"
    )
    mismatched = _find_mismatched_delegates(
        read_view("current_delegations"), read_view("current_delegate_power")
    )
    metrics = [
        event_counts,
        count_by_contract(
            overdrawn.select("contract", "address").distinct(), "overdrawn_accounts"
        ),
        count_by_contract(mismatched, "mismatched_delegates"),
        count_by_contract(
            event_continuity_breaks(events, ["contract"]), "continuity_breaks"
        ),
    ]
    contracts = tokens.select("contract").distinct()
    return contracts.join(
        full_outer_join(metrics, ["contract"]), "contract", "left"
    ).fillna(0)


def _find_mismatched_delegates(delegations: DataFrame, power: DataFrame) -> DataFrame:
    balances_and_power = union_by_name(
        delegations.selectExpr("contract", "delegate", "delegator_balance"),
        power.selectExpr("contract", "delegate_address AS delegate", "voting_power"),
    ).fillna("0", ["delegator_balance"])
    totals = (
        balances_and_power.filter(col("delegate") != ZERO_ADDRESS)
        .groupBy("contract", "delegate")
        .agg(
            WIDE.sum(parse_wide_amount("delegator_balance")).alias("backing"),
            expr("coalesce(max(voting_power), '0') AS voting_power"),
        )
    )
    return totals.filter(WIDE.text("backing") != col("voting_power"))

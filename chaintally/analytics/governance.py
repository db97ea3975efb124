"""Governance reports on delegates, delegators and voting power flows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lead, lit, when

from chaintally.functions.amounts import zero_if_null
from chaintally.functions.dates import BLOCKS_PER_MONTH
from chaintally.functions.hex_text import ZERO_ADDRESS, normalize_hash
from chaintally.ledger import balances, voting
from chaintally.ledger.events import (
    CHAIN_ORDER,
    parse_delegation_changes,
    to_double_entries,
    last_by_position,
    parse_power_changes,
    transfers,
)
from chaintally.operators.keyed import union_by_name
from chaintally.operators.ordering import rank_by_amount, top_ranked
from chaintally.operators.periods import Periods
from chaintally.operators.running import (
    accumulate,
    accumulate_backwards,
    accumulate_blocks,
    last_non_null,
    total_per_key,
    running_row_number,
    previous_non_null,
    total,
)
from chaintally.operators.staging import stage
from chaintally.sources.logs import max_block_number

_IS_DELEGATE = f"delegate_address != '{ZERO_ADDRESS}'"


def delegation_counts(events: DataFrame) -> DataFrame:
    """Count current delegators, total and funded, for each delegate including the zero address."""
    return voting.aggregate_delegated_balances(events).selectExpr(
        "delegate_address",
        "delegators AS total_delegations",
        "funded_delegators AS non_zero_delegations",
    )


def delegate_leaderboard(
    events: DataFrame, lookback_blocks: int = BLOCKS_PER_MONTH
) -> DataFrame:
    """Rank all delegates with voting power, adding delegator counts and recent power change."""
    is_up_to_cutoff = (
        col("block_number") <= (max_block_number(events) or 0) - lookback_blocks
    )
    power = col("voting_power")
    active_delegates = (
        parse_power_changes(events)
        .groupBy("delegate_address")
        .agg(
            last_by_position(power).alias("voting_power"),
            zero_if_null(last_by_position(when(is_up_to_cutoff, power))).alias(
                "earlier_power"
            ),
        )
        .filter("voting_power > 0")
        .join(
            voting.aggregate_delegated_balances(events).drop("delegated_balance"),
            "delegate_address",
            "left",
        )
    )
    return rank_by_amount(
        active_delegates, "voting_power", "delegate_address"
    ).selectExpr(
        "delegate_address",
        "rank AS power_rank",
        "voting_power",
        "share",
        "coalesce(delegators, 0) AS delegators",
        "coalesce(funded_delegators, 0) AS funded_delegators",
        "voting_power - earlier_power AS power_change",
    )


def top_delegators(events: DataFrame, limit: int = 10) -> DataFrame:
    """Return each delegate's largest delegators and their share of its total delegated balance."""
    delegators = voting.compute_delegated_balances(events)
    funded_delegators = stage(
        delegators.filter(f"balance > 0 AND {_IS_DELEGATE}")
    ).frame
    totals = funded_delegators.groupBy("delegate_address").agg(
        F.sum("balance").alias("total")
    )
    order_by = [desc("balance"), "delegator"]
    return (
        top_ranked(
            funded_delegators, order_by, limit, "backer_rank", ["delegate_address"]
        )
        .join(totals, "delegate_address")
        .selectExpr(
            "delegate_address",
            "backer_rank",
            "delegator",
            "balance",
            "double(balance) / double(total) AS share",
        )
    )


def delegation_intervals(events: DataFrame) -> DataFrame:
    """Return each delegation's block range, merging consecutive events with the same delegate."""
    changes = parse_delegation_changes(events).select(
        "delegator", "delegate", "block_timestamp", *CHAIN_ORDER
    )
    interval_starts = accumulate(
        changes,
        ["delegator"],
        CHAIN_ORDER,
        former=previous_non_null("delegate"),
        place=running_row_number(),
        all_events=total_per_key(lit(1)),
    ).filter("NOT former <=> delegate")
    return accumulate_backwards(
        interval_starts.drop("former"),
        ["delegator"],
        CHAIN_ORDER,
        to_block=previous_non_null("block_number"),
        next_place=previous_non_null("place"),
        from_end=running_row_number(),
        intervals=total_per_key(lit(1)),
    ).selectExpr(
        "delegator",
        "intervals - from_end + 1 AS interval_number",
        "delegate",
        "block_number AS from_block",
        "block_timestamp AS from_timestamp",
        "to_block",
        "coalesce(next_place, all_events + 1) - place AS n_events",
    )


def redelegation_flows(events: DataFrame) -> DataFrame:
    """Aggregate redelegations by delegate pair, weighted by the delegator's balance at the time."""
    redelegations = parse_delegation_changes(events).filter(
        "prior_delegate != delegate"
    )
    timeline = union_by_name(
        to_double_entries(transfers(events)).select("address", *CHAIN_ORDER, "change"),
        redelegations.selectExpr(
            "delegator AS address",
            *CHAIN_ORDER,
            "prior_delegate AS from_delegate",
            "delegate AS to_delegate",
        ),
    )
    return (
        accumulate(timeline, ["address"], CHAIN_ORDER, balance=total("change"))
        .filter("to_delegate IS NOT NULL")
        .groupBy("from_delegate", "to_delegate")
        .agg(
            expr("count(1) AS moves"),
            expr("count(DISTINCT address) AS delegators"),
            expr("sum(balance) AS moved_balance"),
        )
    )


def monthly_delegate_power(events: DataFrame, headers: DataFrame) -> DataFrame:
    """Compute each delegate's month-end voting power, forward-filled from its first change."""
    months = Periods.of_months(headers)
    closing_power = voting.compute_closing_power(parse_power_changes(events), months)
    return months.label(
        months.fill_forward(closing_power, ["delegate_address"])
    ).selectExpr(
        "delegate_address",
        "month",
        "voting_power",
        "if(filled, 0, power_change) AS power_change",
    )


def monthly_delegation_coverage(events: DataFrame, headers: DataFrame) -> DataFrame:
    """Aggregate month-end balances by status: undelegated, self-delegated or delegated to others.

    Undelegated tokens cannot vote, so this shows how much of the supply can count towards a quorum.
    """
    months = Periods.of_months(headers)
    status_sql = f"""CASE WHEN delegate = address THEN 'self'
                        WHEN delegate != '{ZERO_ADDRESS}' THEN 'delegated'
                        ELSE 'undelegated' END AS standing"""
    end_period = lead("period", default=len(months)).over(months.window(["address"]))
    # Emit a positive delta in the month an account state starts and a negative one when it ends.
    deltas = (
        voting.compute_closing_states(events, months)
        .withColumn("until", end_period)
        .filter(f"balance > 0 AND address != '{ZERO_ADDRESS}'")
        .selectExpr(
            status_sql,
            "stack(2, period, 1, balance, until, -1, 0 - balance) AS (period, step, moved)",
        )
        .groupBy("standing", "period")
        .agg(F.sum("step").alias("step"), F.sum("moved").alias("moved"))
    )
    window = months.window(["standing"])
    totals = deltas.filter(col("period") < len(months)).withColumns(
        {
            "holders": F.sum("step").over(window),
            "held_balance": F.sum("moved").over(window),
        }
    )
    return (
        months.label(months.fill_forward(totals, ["standing"]))
        .filter("holders > 0")
        .select("month", "standing", "holders", "held_balance")
        .withColumn("total", F.sum("held_balance").over(Window.partitionBy("month")))
        .withColumn("share", expr("double(held_balance) / double(total)"))
        .drop("total")
    )


def power_change_causes(events: DataFrame) -> DataFrame:
    """Attribute each power change to the last prior transfer or delegation in its transaction."""
    hash_columns = ["transaction_hash", "block_hash"]
    position_columns = [
        *(normalize_hash(col(name)).alias(name) for name in hash_columns),
        "log_index",
        "id",
    ]

    def select_causes(df: DataFrame, actor_column: str) -> DataFrame:
        cause = expr(
            f"struct(id AS cause_id, event_type AS cause_type, {actor_column} AS actor) AS cause"
        )
        return df.select(*position_columns, expr("true AS is_cause"), cause)

    power_changes = parse_power_changes(events).select(
        *position_columns,
        expr("false AS is_cause"),
        "delegate_address",
        expr("voting_power - previous_power AS power_change"),
    )
    logs = union_by_name(
        power_changes,
        select_causes(transfers(events), "sender"),
        select_causes(parse_delegation_changes(events), "delegator"),
    )
    return (
        accumulate(
            logs,
            hash_columns,
            ["log_index", "is_cause", "id"],
            cause=last_non_null("cause"),
        )
        .filter("NOT is_cause")
        .select("id", "delegate_address", "power_change", "cause.*")
    )


def rebuild_delegate_power(events: DataFrame) -> DataFrame:
    """Rebuild voting power history from transfers and delegations to validate the emitted history.

    In each block where an account's balance or delegate changes, its previous balance is subtracted
    from its previous delegate and its new balance is added to its new delegate.
    """
    delegation_changes = (
        parse_delegation_changes(events)
        .groupBy(expr("delegator AS address"), "block_number")
        .agg(last_by_position(col("delegate")).alias("delegate"))
    )
    account_changes = balances.compute_block_changes(transfers(events)).join(
        delegation_changes, ["address", "block_number"], "full"
    )
    account_states = accumulate_blocks(
        account_changes,
        ["address"],
        balance=total("change"),
        former=previous_non_null("delegate"),
    )
    deltas = (
        account_states.selectExpr(
            "block_number",
            """inline(array(
                struct(former AS delegate_address, coalesce(change, 0) - balance AS shift),
                struct(coalesce(delegate, former) AS delegate_address, balance AS shift)))""",
        )
        .filter(_IS_DELEGATE)
        .groupBy("delegate_address", "block_number")
        .agg(F.sum("shift").alias("power_change"))
        .filter("power_change != 0")
    )
    history = accumulate_blocks(
        deltas, ["delegate_address"], derived_power=total("power_change")
    )
    return history.select(
        "delegate_address", "block_number", "derived_power", "power_change"
    )

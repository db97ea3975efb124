"""Token holder reports: balances, concentration, retention and holding periods."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, first, greatest, lit, when

from chaintally.functions.amounts import (
    TOKEN_DECIMALS,
    floor_divide,
    format_token_amount,
)
from chaintally.ledger import balances
from chaintally.ledger.balances import NOT_ZERO_ADDRESS
from chaintally.ledger.events import transfers
from chaintally.operators.ordering import rank_by_amount
from chaintally.operators.periods import Periods
from chaintally.operators.running import accumulate_blocks, last_non_null

TOP_HOLDER_CUTOFFS = (10, 100, 1000)


def holder_count_delta() -> Column:
    """Return 1 if ``change`` turned ``balance`` positive, -1 if it turned non-positive, else 0."""
    return expr("int(balance > 0) - int(balance > change)")


def positive_balance_delta() -> Column:
    """Return the effect of ``change`` on ``balance``, treating negative balances as zero."""
    return expr("greatest(balance, 0) - greatest(balance - change, 0)")


def holder_rich_list(events: DataFrame, decimals: int = TOKEN_DECIMALS) -> DataFrame:
    """Rank holders by descending balance in token units, with individual and cumulative shares."""
    return rank_by_amount(
        balances.get_current_holders(transfers(events)), "balance", "address"
    ).select(
        "address",
        expr("rank AS holder_rank"),
        format_token_amount(col("balance"), decimals).alias("tokens"),
        "share",
        expr("double(running_sum) / double(total) AS cumulative_share"),
    )


def holder_concentration(events: DataFrame) -> DataFrame:
    """Compute the Gini coefficient, top-N shares and minimum holder count for a majority.

    The result is empty if there are no holders.
    """
    top_shares = [
        expr(
            f"double(sum(if(rank <= {n}, balance, 0))) / double(sum(balance)) AS top_{n}_share"
        )
        for n in TOP_HOLDER_CUTOFFS
    ]
    return (
        rank_by_amount(
            balances.get_current_holders(transfers(events)), "balance", "address"
        )
        .agg(
            expr("count(1) AS holders"),
            expr("sum(balance) AS total_balance"),
            expr(
                "greatest((count(1) + 1 - 2 * sum(rank * share)) / count(1), 0) AS gini"
            ),
            *top_shares,
            expr("count_if(in_majority) AS majority_holders"),
        )
        .filter("holders > 0")
    )


def time_weighted_balances(
    events: DataFrame, from_block: int, to_block: int
) -> DataFrame:
    """Average each account's end-of-block balance over a range, treating negative balances as 0.

    Each change is weighted by the number of blocks from its own to the end of the range, which
    avoids generating a row per block or looking up the next change. An empty range returns no rows.
    """
    block = col("block_number")
    filtered_transfers = transfers(events).filter(block <= to_block)
    clamped = filtered_transfers.withColumn(
        "block_number", greatest(block, lit(from_block))
    )
    remaining_blocks = to_block + 1 - block
    num_blocks = max(to_block - from_block + 1, 1)
    return (
        balances.compute_balance_history(clamped)
        .groupBy("address")
        .agg(
            F.sum(holder_count_delta() * remaining_blocks).alias("blocks_held"),
            F.sum(positive_balance_delta() * remaining_blocks).alias("balance_blocks"),
        )
        .filter(f"blocks_held > 0 AND {NOT_ZERO_ADDRESS}")
        .withColumn("average_balance", floor_divide(col("balance_blocks"), num_blocks))
    )


def holder_cohort_retention(events: DataFrame, headers: DataFrame) -> DataFrame:
    """Compute monthly holder retention, with cohorts based on first positive month-end balance."""
    months = Periods.of_months(headers)
    first_period = F.min(expr("if(balance > 0, period, NULL)")).over(
        Window.partitionBy("address")
    )
    deltas = (
        balances.compute_closing_balances(transfers(events), months)
        .filter(NOT_ZERO_ADDRESS)
        .withColumn("first_period", first_period)
        .filter("period >= first_period")
        .groupBy("first_period", "period")
        .agg(
            F.sum(holder_count_delta()).alias("joined"),
            F.sum(positive_balance_delta()).alias("gained"),
        )
    )
    cohort_window = months.window(["first_period"])
    running_totals = deltas.select(
        "first_period",
        "period",
        first("joined").over(cohort_window).alias("cohort_size"),
        F.sum("joined").over(cohort_window).alias("holders"),
        F.sum("gained").over(cohort_window).alias("held_balance"),
    )
    retention = months.label(months.fill_forward(running_totals, ["first_period"]))
    cohort = first("month").over(cohort_window).alias("cohort")
    return retention.select(cohort, "month", "cohort_size", "holders", "held_balance")


def holding_periods(events: DataFrame) -> DataFrame:
    """Return each account's contiguous periods of positive balance, with the peak of each."""
    history = balances.compute_balance_history(transfers(events)).filter(
        NOT_ZERO_ADDRESS
    )
    holding_history = history.filter("balance > 0 OR balance > change")
    start_block = when(holder_count_delta() == 1, col("block_number"))
    return (
        accumulate_blocks(
            holding_history, ["address"], start_block=last_non_null(start_block)
        )
        .groupBy("address", "start_block")
        .agg(
            expr("max(if(balance <= 0, block_number, NULL)) AS end_block"),
            expr("max(balance) AS peak_balance"),
            expr("max_by(block_number, struct(balance, -block_number)) AS peak_block"),
        )
    )

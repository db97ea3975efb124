"""Account balances, computed as value received minus value sent.

The zero address is treated as a regular account, so mints make it negative and all balances sum to
zero. ``scope`` lists additional key columns, such as the contract in a multi-token table.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from chaintally.functions.amounts import DECIMAL, Precision
from chaintally.functions.hex_text import ZERO_ADDRESS
from chaintally.ledger.events import to_double_entries
from chaintally.operators.joins import broadcast_if_small, find_hot_keys
from chaintally.operators.periods import Periods
from chaintally.operators.running import BLOCK_SLICE_WIDTH, accumulate_blocks, total
from chaintally.operators.staging import stage

NOT_ZERO_ADDRESS = f"address != '{ZERO_ADDRESS}'"
_UNBOUNDED_PRECEDING = Window.unboundedPreceding


def compute_block_changes(
    transfers: DataFrame, scope: Sequence[str] = (), precision: Precision = DECIMAL
) -> DataFrame:
    """Aggregate transfers into a net ``change`` per account and block, keeping zero changes."""
    return (
        to_double_entries(transfers, precision)
        .groupBy(*scope, "address", "block_number")
        .agg(precision.sum(col("change")).alias("change"))
    )


def compute_balance_history(
    transfers: DataFrame, scope: Sequence[str] = (), precision: Precision = DECIMAL
) -> DataFrame:
    """Add the end-of-block ``balance`` to the result of ``compute_block_changes``."""
    changes = compute_block_changes(transfers, scope, precision)
    return accumulate_blocks(
        changes, ["address", *scope], balance=total("change", precision)
    )


def compute_sorted_balance_history(
    transfers: DataFrame, scope: Sequence[str] = (), precision: Precision = DECIMAL
) -> DataFrame:
    """Compute the balance history, range-partitioned and sorted by account and block.

    A single sort serves both the output order and the running sums. Only hot keys (accounts with
    too many rows for one task) are split into block slices. Each slice's opening balance is
    precomputed from the preceding slices and joined to its rows before the sort.
    """
    partition_cols = [*scope, "address"]
    changes = stage(compute_block_changes(transfers, scope, precision))
    df = changes.frame
    hot_keys = find_hot_keys(changes, partition_cols)
    if hot_keys is not None:
        df = df.join(broadcast(hot_keys), partition_cols, "left").withColumn(
            "slice",
            expr(f"if(_shards IS NULL, 0, block_number div {BLOCK_SLICE_WIDTH})"),
        )
        preceding_window = (
            Window.partitionBy(*partition_cols)
            .orderBy("slice")
            .rowsBetween(_UNBOUNDED_PRECEDING, -1)
        )
        partition_cols = [*partition_cols, "slice"]
        opening_balances = stage(
            df.filter("_shards IS NOT NULL")
            .groupBy(*partition_cols)
            .agg(precision.sum(col("change")).alias("change"))
            .select(
                *partition_cols,
                precision.sum(col("change"), preceding_window).alias("carry"),
            )
        )
        df = df.join(
            broadcast_if_small(opening_balances.frame, opening_balances.rows),
            partition_cols,
            "left",
        )
    running_window = (
        Window.partitionBy(*partition_cols)
        .orderBy("block_number")
        .rowsBetween(_UNBOUNDED_PRECEDING, 0)
    )
    balance = precision.sum(col("change"), running_window)
    if hot_keys is not None:
        balance = precision.add(col("carry"), balance)
    history = df.repartitionByRange(*partition_cols).withColumn("balance", balance)
    return history.sortWithinPartitions(*partition_cols, "block_number")


def compute_current_balances(
    transfers: DataFrame, scope: Sequence[str] = (), precision: Precision = DECIMAL
) -> DataFrame:
    """Compute ``latest_block_number`` and ``current_balance`` per account, even if not positive."""
    return sum_changes(to_double_entries(transfers, precision), scope, precision)


def sum_changes(
    changes: DataFrame, scope: Sequence[str] = (), precision: Precision = DECIMAL
) -> DataFrame:
    """Aggregate ledger entries or per-block changes into current balances. Supports streaming."""
    return changes.groupBy(*scope, "address").agg(
        F.max("block_number").alias("latest_block_number"),
        precision.sum(col("change")).alias("current_balance"),
    )


def get_current_holders(transfers: DataFrame) -> DataFrame:
    """Return each ``address`` with a positive current ``balance``, excluding the zero address."""
    balances = compute_current_balances(transfers).selectExpr(
        "address", "current_balance AS balance"
    )
    return balances.filter(f"balance > 0 AND {NOT_ZERO_ADDRESS}")


def compute_period_changes(transfers: DataFrame, periods: Periods) -> DataFrame:
    """Aggregate transfers into a net ``change`` per account and period."""
    entries = to_double_entries(periods.assign(transfers))
    return entries.groupBy("address", "period").agg(F.sum("change").alias("change"))


def compute_closing_balances(transfers: DataFrame, periods: Periods) -> DataFrame:
    """Add the end-of-period ``balance`` to the result of ``compute_period_changes``."""
    balance = F.sum("change").over(periods.window(["address"]))
    return compute_period_changes(transfers, periods).withColumn("balance", balance)


def get_supply_changes(transfers: DataFrame) -> DataFrame:
    """Return the amounts ``minted`` and ``burned`` by each transfer involving the zero address."""
    return transfers.filter(f"'{ZERO_ADDRESS}' IN (sender, receiver)").selectExpr(
        "block_number",
        f"if(sender = '{ZERO_ADDRESS}', value, 0) AS minted",
        f"if(receiver = '{ZERO_ADDRESS}', value, 0) AS burned",
    )

"""Incremental updates of current balances, voting power and delegations.

Sums and the latest row in chain order are independent of arrival order. A merge therefore needs
only the stored state and the new load, even if the load contains late-arriving events.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, expr

from chaintally.filesystem import scratch_scope
from chaintally.ledger.balances import compute_current_balances
from chaintally.ledger.events import (
    parse_delegation_changes,
    parse_power_changes,
    transfers,
)
from chaintally.ledger.voting import latest_delegations, latest_power
from chaintally.operators.concurrent import run_concurrently
from chaintally.operators.joins import broadcast_if_small
from chaintally.operators.keyed import full_outer_join
from chaintally.operators.small import collect_small
from chaintally.operators.staging import stage
from chaintally.sources.store import Snapshot, Store, Transaction

BALANCES = "balance_state"
POWER = "power_state"
DELEGATIONS = "delegation_state"
_MERGED_LOADS = "merged_loads"


def merge_load(store: Store, load_id: str, events: DataFrame) -> bool:
    """Merge a load into the three state tables in a single commit.

    The load ID is recorded in the same commit, making the merge idempotent: a redelivered load is
    a no-op and returns False.
    """
    with scratch_scope(store.spark), store.transaction() as transaction:
        merged_load_ids = transaction.marks.get(_MERGED_LOADS, [])
        if load_id in merged_load_ids:
            return False
        balances = compute_current_balances(transfers(events))
        power = latest_power(parse_power_changes(events))
        delegations = latest_delegations(parse_delegation_changes(events))
        run_concurrently(
            store.spark,
            lambda: _upsert_state(
                transaction, BALANCES, "address", balances, _merge_balances
            ),
            lambda: _upsert_state(
                transaction, POWER, "delegate_address", power, latest_power
            ),
            lambda: _upsert_state(
                transaction, DELEGATIONS, "delegator", delegations, latest_delegations
            ),
        )
        transaction.marks[_MERGED_LOADS] = [*merged_load_ids, load_id]
    return True


def _upsert_state(
    transaction: Transaction,
    table: str,
    key_col: str,
    updates: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
) -> None:
    """Merge ``updates`` with matching stored rows and upsert them. Other keys are unchanged."""
    if table in transaction:
        staged = stage(updates)
        keys = broadcast_if_small(staged.frame.select(key_col), staged.rows)
        updates = merge_fn(transaction.read(table, only=keys).unionByName(staged.frame))
    transaction.upsert(table, updates, [key_col])


def _merge_balances(rows: DataFrame) -> DataFrame:
    return rows.groupBy("address").agg(
        F.max("latest_block_number").alias("latest_block_number"),
        F.sum("current_balance").alias("current_balance"),
    )


def split_loads_by_year(events: DataFrame) -> list[tuple[str, DataFrame]]:
    """Split events into one load per UTC ingestion year, oldest first and nulls last."""
    year = expr(
        "year(date_from_unix_date(int(floor(unix_seconds(created_at) / 86400))))"
    )
    years = events.select(year.alias("year")).distinct().orderBy(asc_nulls_last("year"))
    return [
        (str(row.year or "undated"), events.filter(year.eqNullSafe(row.year)))
        for row in collect_small(years, "years")
    ]


def read_current_state(snapshot: Snapshot) -> DataFrame:
    """Return the balance, delegate and voting power of each account in any state table."""
    state_dfs = [
        snapshot.read(BALANCES).select(
            "address", "current_balance", "latest_block_number"
        ),
        snapshot.read(DELEGATIONS).selectExpr("delegator AS address", "delegate"),
        snapshot.read(POWER).selectExpr("delegate_address AS address", "voting_power"),
    ]
    return full_outer_join(state_dfs, ["address"])

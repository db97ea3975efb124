"""Definitions and atomic refresh of the six published views.

Amounts are stored as integer strings because no Parquet numeric type that Spark reads supports 78
digits. In a multi-token index, each view has a leading ``contract`` column, passed as ``scope``.
"""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, expr, lit, row_number, when

from chaintally.filesystem import scratch_scope
from chaintally.functions.amounts import (
    WIDE,
    Precision,
    numeric_text_desc_keys,
    numeric_text_at_least,
)
from chaintally.ledger import balances, voting
from chaintally.ledger.events import (
    parse_delegation_changes,
    parse_power_changes,
    transfers,
)
from chaintally.operators.concurrent import run_concurrently
from chaintally.operators.keyed import last_per_key, full_outer_join, union_by_name
from chaintally.operators.ordering import number_sorted, top_ranked
from chaintally.sources.event_table import (
    is_per_contract,
    read_events,
    get_cached_event_stat,
    cache_event_stat,
)
from chaintally.sources.store import Snapshot, Store, Transaction

TOP_HOLDERS_LIMIT = 1_000

# Each view is written sorted by its key, so filters on these columns skip most files.
UNIQUE_KEYS = {
    "token_balances": ("block_number", "address"),
    "current_token_balances": ("address",),
    "top_1000_holders": ("rank",),
    "delegate_power": ("delegate_address", "block_number", "log_index"),
    "current_delegate_power": ("delegate_address",),
    "current_delegations": ("delegator",),
}

_PUBLISHED = "published"
_POWER_COLUMNS = (
    "delegate_address",
    "voting_power",
    "block_number",
    "block_timestamp",
    "log_index",
)


class DuplicateKeyError(ValueError):
    """Raised when a view being published has multiple rows for the same unique key."""


def token_balances(
    events: DataFrame, precision: Precision = WIDE, scope: Sequence[str] = ()
) -> DataFrame:
    """Return each account's balance after every block it transacted in, numbering rows from 1."""
    history = balances.compute_sorted_balance_history(
        transfers(events, precision), scope, precision
    ).select(
        *scope, "address", "block_number", precision.text("balance").alias("balance")
    )
    return number_sorted(history, "unique_id", within=scope)


def current_token_balances(
    events: DataFrame, precision: Precision = WIDE, scope: Sequence[str] = ()
) -> DataFrame:
    """Return each account's latest active block and current balance. Supports streaming."""
    current_balances = balances.compute_current_balances(
        transfers(events, precision), scope, precision
    )
    return current_balances.withColumn(
        "current_balance", precision.text("current_balance")
    )


def get_latest_balances(history: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """``current_token_balances`` taken from the ``token_balances`` view instead of the events."""
    latest = last_per_key(
        history.drop("unique_id"), ["address", *scope], ["block_number"]
    )
    return latest.withColumnsRenamed(
        {"block_number": "latest_block_number", "balance": "current_balance"}
    )


def build_top_holders(
    current_balances: DataFrame,
    scope: Sequence[str] = (),
    limit: int = TOP_HOLDERS_LIMIT,
) -> DataFrame:
    """The largest positive balances of ``current_token_balances``, ranked, ties by address."""
    holders = current_balances.selectExpr(
        *scope,
        "address",
        "current_balance AS balance",
        "latest_block_number AS block_number",
    ).filter(numeric_text_at_least("balance", 1))
    return top_ranked(
        holders, [*numeric_text_desc_keys("balance"), "address"], limit, "rank", scope
    )


def delegate_power(
    events: DataFrame, refreshed_at: datetime, scope: Sequence[str] = ()
) -> DataFrame:
    """Return each delegate's voting power history.

    Rows are deduplicated by delegate, block and log index, keeping the highest ``id``.
    """
    changes = parse_power_changes(events, as_text=True).select(
        *scope, *_POWER_COLUMNS, "id"
    )
    history = last_per_key(changes, [*UNIQUE_KEYS["delegate_power"], *scope], ["id"])
    return history.drop("id").withColumn("last_refreshed", lit(refreshed_at))


def current_delegate_power(history: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return each delegate's latest row in the ``delegate_power`` view, including zero power."""
    return last_per_key(
        history, ["delegate_address", *scope], ["block_number", "log_index"]
    )


def compute_latest_delegate_power(
    events: DataFrame, refreshed_at: datetime
) -> DataFrame:
    """Compute the ``current_delegate_power`` view directly from events in a single shuffle."""
    latest = voting.latest_power(parse_power_changes(events, as_text=True)).select(
        *_POWER_COLUMNS
    )
    return latest.withColumn("last_refreshed", lit(refreshed_at))


def current_delegations(
    events: DataFrame, current_balances: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Each delegator's last delegation with its balance in ``current_token_balances``, else 0."""
    return (
        voting.latest_delegations(parse_delegation_changes(events), scope)
        .join(
            current_balances.withColumnRenamed("address", "delegator"),
            ["delegator", *scope],
            "left",
        )
        .selectExpr(
            *scope,
            "delegator",
            "coalesce(current_balance, '0') AS delegator_balance",
            "delegate",
            "prior_delegate",
            "block_timestamp AS delegated_timestamp",
        )
    )


def get_scope_columns(snapshot: Snapshot) -> tuple[str, ...]:
    """Return the columns that prefix the unique key of every view in this store."""
    return ("contract",) if is_per_contract(snapshot) else ()


def write_view(transaction: Transaction, name: str, df: DataFrame) -> DataFrame:
    """Overwrite a view, sorted by its unique key, and return the written data.

    Raises ``DuplicateKeyError`` on duplicate keys. The sort co-locates equal keys, so the
    uniqueness check needs no extra shuffle or scan.
    """
    key_cols = [*get_scope_columns(transaction), *UNIQUE_KEYS[name]]
    observation = Observation()
    duplicate_key = when(col("_copy") > 1, concat_ws(":", *key_cols))
    sorted_df = (
        df.repartitionByRange(*key_cols)
        .withColumn(
            "_copy",
            row_number().over(Window.partitionBy(*key_cols).orderBy(key_cols[-1])),
        )
        .observe(observation, F.min(duplicate_key).alias("repeated"))
        .drop("_copy")
        .sortWithinPartitions(*key_cols)
    )
    transaction.replace(name, sorted_df)
    if observation.get["repeated"] is not None:
        raise DuplicateKeyError(
            f"{name} has several rows for {observation.get['repeated']}"
        )
    return transaction.read(name)


def write_views(
    transaction: Transaction,
    precision: Precision,
    refreshed_at: datetime,
    events_override: DataFrame | None = None,
) -> None:
    """Recompute all six views, parsing each payload once. Independent views run concurrently."""
    spark = transaction.store.spark
    scope = get_scope_columns(transaction)
    events = read_events(transaction) if events_override is None else events_override
    cache_event_stat(transaction, _PUBLISHED, events_override is None)

    def write(name: str, df: DataFrame) -> DataFrame:
        return write_view(transaction, name, df)

    def write_current_views(history: DataFrame) -> None:
        current_balances = write(
            "current_token_balances", get_latest_balances(history, scope)
        )
        run_concurrently(
            spark,
            lambda: write(
                "top_1000_holders", build_top_holders(current_balances, scope)
            ),
            lambda: write(
                "current_delegations",
                current_delegations(events, current_balances, scope),
            ),
        )

    def write_balance_views() -> None:
        history = token_balances(events, precision, scope)
        run_concurrently(
            spark,
            lambda: write("token_balances", history),
            lambda: write_current_views(history),
        )

    def write_power_views() -> None:
        history = write("delegate_power", delegate_power(events, refreshed_at, scope))
        write("current_delegate_power", current_delegate_power(history, scope))

    run_concurrently(spark, write_balance_views, write_power_views)


def refresh_views(
    store: Store,
    precision: Precision = WIDE,
    refreshed_at: datetime | None = None,
    events: DataFrame | None = None,
) -> Snapshot:
    """Publish all six views atomically, using the store's events unless ``events`` is given.

    Readers never see a mix of old and new views, and a failure leaves the old ones in place.
    """
    with scratch_scope(store.spark), store.transaction() as transaction:
        write_views(transaction, precision, refreshed_at or datetime.now(UTC), events)
    return store.snapshot()


def views_are_current(snapshot: Snapshot) -> bool:
    """Return whether the views were computed from the current version of the event table."""
    return bool(get_cached_event_stat(snapshot, _PUBLISHED))


def build_account_overview(
    snapshot: Snapshot, with_history_rows: bool = False
) -> DataFrame:
    """Combine the current views into one row per account using a full outer join."""
    scope = get_scope_columns(snapshot)

    def read_view(name: str, *columns: str) -> DataFrame:
        return snapshot.read(name).selectExpr(*scope, *columns)

    view_dfs = [
        read_view(
            "current_token_balances",
            "address",
            "current_balance",
            "latest_block_number",
        ),
        read_view("top_1000_holders", "address", "rank AS holder_rank"),
        read_view(
            "current_delegations",
            "delegator AS address",
            "delegate",
            "delegated_timestamp",
        ),
        read_view(
            "current_delegate_power", "delegate_address AS address", "voting_power"
        ),
    ]
    join_keys = [*scope, "address"]
    if with_history_rows:
        history = snapshot.read("token_balances")
        view_dfs.insert(
            1, history.groupBy(*join_keys).agg(expr("count(1) AS history_rows"))
        )
    overview = full_outer_join(view_dfs, join_keys)
    return overview.fillna({"history_rows": 0}) if with_history_rows else overview


def union_all_views(snapshot: Snapshot) -> DataFrame:
    """Union all six views into a single table for export, labelling rows by ``view_name``."""
    power_exprs = (
        "delegate_address AS address",
        "voting_power AS amount",
        *_POWER_COLUMNS[2:],
    )
    exprs_by_view = {
        "token_balances": (
            "address",
            "block_number",
            "balance AS amount",
            "unique_id AS ordinal",
        ),
        "current_token_balances": (
            "address",
            "latest_block_number AS block_number",
            "current_balance AS amount",
        ),
        "top_1000_holders": (
            "address",
            "block_number",
            "balance AS amount",
            "rank AS ordinal",
        ),
        "delegate_power": power_exprs,
        "current_delegate_power": power_exprs,
        "current_delegations": (
            "delegator AS address",
            "delegator_balance AS amount",
            "delegate",
            "prior_delegate",
            "delegated_timestamp AS block_timestamp",
        ),
    }
    scope = get_scope_columns(snapshot)
    view_dfs = [
        snapshot.read(name).selectExpr(f"'{name}' AS view_name", *scope, *exprs)
        for name, exprs in exprs_by_view.items()
    ]
    return union_by_name(*view_dfs).select(
        "view_name",
        *scope,
        "address",
        "block_number",
        "log_index",
        "amount",
        "ordinal",
        "delegate",
        "prior_delegate",
        "block_timestamp",
    )

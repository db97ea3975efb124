"""Serving layer for the published views: key lookups, SQL with numeric amounts and a change feed.

All functions read the views of a snapshot, never the underlying events.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct, when

from chaintally.functions.amounts import (
    parse_decimal_amount,
    numeric_text_at_least,
    numeric_text_sort_key,
)
from chaintally.functions.hex_text import normalize_address
from chaintally.ledger.views import UNIQUE_KEYS, union_all_views, get_scope_columns
from chaintally.operators.joins import broadcast_if_small
from chaintally.operators.keyed import union_by_name
from chaintally.operators.staging import Staged, stage
from chaintally.sources.store import Snapshot, Store

AMOUNT_COLUMNS = {
    "token_balances": "balance",
    "current_token_balances": "current_balance",
    "top_1000_holders": "balance",
    "delegate_power": "voting_power",
    "current_delegate_power": "voting_power",
    "current_delegations": "delegator_balance",
}
VIEW_CHANGES = "view_changes"
# Key sets up to this size are also pushed down to the scan to skip non-matching row groups.
MAX_PUSHDOWN_KEYS = 1_000

# Key columns per view, using the column names from ``union_all_views``.
_CHANGE_FEED_KEYS = {
    "token_balances": ("address", "block_number"),
    "top_1000_holders": ("holder_rank",),
    "delegate_power": ("address", "block_number", "log_index"),
}


def lookup_view(
    snapshot: Snapshot,
    name: str,
    keys: DataFrame | Staged | None = None,
    **ranges: tuple,
) -> DataFrame:
    """Return a published view's rows that match ``keys`` and fall within the inclusive ``ranges``.

    Integer bounds on an amount column are compared numerically, e.g. ``balance=(0, 10**40)``.
    """
    df = snapshot.read(name)
    for column, (low, high) in ranges.items():
        if isinstance(low, int) and dict(df.dtypes)[column] == "string":
            df = df.filter(
                numeric_text_at_least(column, low)
                & ~numeric_text_at_least(column, high + 1)
            )
        else:
            df = df.filter(col(column).between(low, high))
    if keys is None:
        return df
    if isinstance(keys, DataFrame):
        keys = stage(keys.distinct())
    if keys.rows <= MAX_PUSHDOWN_KEYS:
        for column, values in keys.frame.toArrow().to_pydict().items():
            df = df.filter(col(column).isin(values))
    keys_df = broadcast_if_small(keys.frame, keys.rows)
    return df.join(keys_df, keys_df.columns, "left_semi").select(*df.columns)


def get_account_details(
    spark: SparkSession, index_dir: str, accounts: DataFrame
) -> DataFrame:
    """Look up each distinct ``address`` in ``accounts`` in a single snapshot.

    Rows are labelled by ``section``: the account's ``balance`` and ``power`` histories, its
    ``rank`` among the top holders, its ``delegate``, and each ``delegator`` that delegates to it.
    """
    snapshot = Store(spark, index_dir).snapshot()
    scope = get_scope_columns(snapshot)
    lookup_keys = stage(
        accounts.select(normalize_address(col("address")).alias("key")).distinct()
    )

    def build_section(label: str, view: str, key_col: str, *columns: str) -> DataFrame:
        matched_df = lookup_view(snapshot, view, lookup_keys.renamed(key=key_col))
        amount_expr = f"{AMOUNT_COLUMNS[view]} AS amount"
        return matched_df.selectExpr(
            *scope, f"{key_col} AS account", f"'{label}' section", amount_expr, *columns
        )

    sections = union_by_name(
        build_section("balance", "token_balances", "address", "block_number"),
        build_section(
            "power", "delegate_power", "delegate_address", "block_number", "log_index"
        ),
        build_section("rank", "top_1000_holders", "address", "rank AS holder_rank"),
        build_section(
            "delegate", "current_delegations", "delegator", "delegate AS counterparty"
        ),
        build_section(
            "delegator", "current_delegations", "delegate", "delegator AS counterparty"
        ),
    )
    detail_cols = ("block_number", "log_index", "counterparty", "holder_rank", "amount")
    return sections.select(*scope, "account", "section", *detail_cols)


def query_views(snapshot: Snapshot, statement: str) -> DataFrame:
    """Register a snapshot's six views as temp views of the same names and run a SQL statement.

    Amounts are exposed as ``decimal(38,0)``, and reading one that overflows raises an error. For
    such tokens, each amount is also available as ``<name>_text`` and as ``<name>_order``, a sort
    key that preserves numeric order.
    """
    for view, amount_col in AMOUNT_COLUMNS.items():
        if view in snapshot:
            amount_exprs = {
                amount_col: parse_decimal_amount(amount_col),
                f"{amount_col}_text": col(amount_col),
                f"{amount_col}_order": numeric_text_sort_key(amount_col),
            }
            snapshot.read(view).withColumns(amount_exprs).createOrReplaceTempView(view)
    return snapshot.store.spark.sql(statement)


def compute_amount_histogram(snapshot: Snapshot) -> DataFrame:
    """Bucket each current view's amounts by ``band``: -1 (negative), 0 (zero) or digit count."""
    scope_sql = "".join(f"{column}, " for column in get_scope_columns(snapshot))
    amounts_sql = " UNION ALL ".join(
        f"""SELECT {scope_sql}'{view}' AS view_name, {UNIQUE_KEYS[view][0]} AS address,
                   {AMOUNT_COLUMNS[view]} AS amount FROM {view}"""
        for view in (
            "current_token_balances",
            "current_delegate_power",
            "current_delegations",
        )
    )
    return query_views(
        snapshot,
        f"""SELECT {scope_sql}view_name,
                   CASE WHEN amount < 0 THEN -1 WHEN amount = 0 THEN 0
                        ELSE length(string(amount)) END AS band,
                   count(*) AS accounts, sum(amount) AS total_amount,
                   min(amount) AS lowest_amount, max(amount) AS highest_amount,
                   min_by(address, (0 - amount, address)) AS top_address
            FROM ({amounts_sql}) GROUP BY ALL""",
    )


def diff_views(old_snapshot: Snapshot, new_snapshot: Snapshot) -> DataFrame:
    """Return the inserts, updates and deletes that turn the old views into the new ones.

    Deletes contain the old values; inserts and updates contain the new ones. Balance history row
    numbers and refresh timestamps are ignored because they change on nearly every refresh.
    """
    scope = get_scope_columns(new_snapshot)

    def build_key_field(column: str) -> Column:
        views_with_key = [
            view
            for view in UNIQUE_KEYS
            if column in _CHANGE_FEED_KEYS.get(view, ["address"])
        ]
        return when(col("view_name").isin(views_with_key), col(column)).alias(column)

    def build_join_side(snapshot: Snapshot, side: str) -> DataFrame:
        rank = expr("if(view_name = 'top_1000_holders', ordinal, NULL)")
        df = union_all_views(snapshot).withColumn("ordinal", rank)
        df = df.withColumnRenamed("ordinal", "holder_rank")
        key_fields = map(
            build_key_field, ("address", "block_number", "log_index", "holder_rank")
        )
        values = struct(*df.drop("view_name").columns)
        return df.select(
            "view_name", struct(*scope, *key_fields).alias("key"), values.alias(side)
        )

    change_type = "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END"
    return (
        build_join_side(old_snapshot, "old")
        .join(build_join_side(new_snapshot, "new"), ["view_name", "key"], "full")
        .filter("NOT old <=> new")
        .selectExpr(
            "view_name", f"{change_type} AS change", "coalesce(new, old) AS row"
        )
        .select("view_name", "change", "row.*")
    )


def publish_changes(
    old_snapshot: Snapshot, new_snapshot: Snapshot, feed: Store
) -> DataFrame:
    """Commit the ``diff_views`` result to ``feed`` as one table, recording both versions."""
    with feed.transaction() as transaction:
        transaction.replace(VIEW_CHANGES, diff_views(old_snapshot, new_snapshot))
        transaction.marks[VIEW_CHANGES] = {
            "from_version": old_snapshot.version,
            "to_version": new_snapshot.version,
        }
        return transaction.read(VIEW_CHANGES)

"""Batch lookups that serve many saved requests in a single pass over the events."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    forall,
    get,
    isnotnull,
    isnull,
    lit,
    lower,
    map_contains_key,
    ntile,
    size,
    translate,
    try_element_at,
    when,
)

from chaintally.abi import TOKEN_EVENTS
from chaintally.functions import json_text
from chaintally.functions.amounts import zero_if_null
from chaintally.functions.evaluation import with_pushdown_barrier
from chaintally.functions.hex_text import normalize_address
from chaintally.ledger import balances, voting
from chaintally.ledger.events import (
    parse_delegation_changes,
    to_double_entries,
    parse_power_changes,
    transfers,
)
from chaintally.ledger.views import TOP_HOLDERS_LIMIT
from chaintally.operators.joins import (
    broadcast_if_small,
    join_block_ranges,
    join_dimension,
)
from chaintally.operators.keyed import union_by_name
from chaintally.operators.ordering import top_ranked
from chaintally.operators.running import (
    RunningAggregate,
    accumulate,
    last_non_null,
    total,
)
from chaintally.operators.staging import stage
from chaintally.sources.logs import NO_LOWER_BOUND, NO_UPPER_BOUND

_MAX_PUSHDOWN_RANGES = 8


def filter_events(events: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the events matching each request's type, contract and block range.

    A null request field matches any value.
    """
    filters = requests.withColumnRenamed("event_type", "wanted_type")
    return (
        join_block_ranges(events.filter(_build_pushdown_predicate(requests)), filters)
        .filter("wanted_type IS NULL OR wanted_type = event_type")
        .filter("contract IS NULL OR lower(contract) = lower(address)")
        .select("request_id", "id", "event_type", "block_number", "log_index", "args")
    )


def _build_pushdown_predicate(requests: DataFrame) -> Column:
    """Build a scan predicate that covers every request's event type and block range.

    Neighbouring ranges are merged into at most ``_MAX_PUSHDOWN_RANGES`` per event type. Unknown
    event types are treated as a single type to bound the size of the predicate.
    """
    event_type = col("event_type")
    known_types = [event.name for event in TOKEN_EVENTS]
    type_filters = {name: event_type == name for name in known_types}
    type_filters |= {"other": ~event_type.isin(known_types), None: lit(True)}
    bounded_ranges = requests.select(
        when(type_filters["other"], "other").otherwise(event_type).alias("kind"),
        coalesce("from_block", lit(NO_LOWER_BOUND)).alias("low"),
        coalesce("to_block", lit(NO_UPPER_BOUND)).alias("high"),
    ).filter("low <= high")
    bucket = ntile(_MAX_PUSHDOWN_RANGES).over(
        Window.partitionBy("kind").orderBy("low", "high")
    )
    grouped_ranges = bounded_ranges.withColumn("group", bucket).groupBy("kind", "group")
    predicate = lit(False)
    for kind, _, low, high in grouped_ranges.agg(F.min("low"), F.max("high")).collect():
        predicate |= type_filters[kind] & col("block_number").between(low, high)
    return predicate


def search_args(events: DataFrame, searches: DataFrame) -> DataFrame:
    """Return the events whose payload contains all of a search's keys and key-value pairs.

    Keys must match exactly; values are compared as text, ignoring ASCII case. Each search uses one
    of its conditions as the join key, preferring a key-value pair. The remaining conditions are
    evaluated only on the joined candidates.
    """
    entries = col("entries")
    keys = col("has_keys")
    pairs = col("has_pairs")
    marked, wildcard = json_text.marked, lit("")

    def ascii_lower(text: Column) -> Column:
        return translate(text, ascii_uppercase, ascii_lowercase)

    def has_key(key: Column) -> Column:
        return map_contains_key(entries, marked(key))

    def has_pair(pair: Column) -> Column:
        actual = try_element_at(entries, marked(pair.arg_name))
        expected = marked(pair.arg_value)
        return (actual == expected) | (ascii_lower(actual) == ascii_lower(expected))

    join_on_pair = size(pairs) > 0
    first_pair = get(pairs, 0)
    fallback_key = when(size(keys) > 0, marked(get(keys, 0))).otherwise(wildcard)
    keyed_searches = searches.withColumns(
        {
            "term_key": when(join_on_pair, marked(first_pair.arg_name)).otherwise(
                fallback_key
            ),
            "term_value": when(
                join_on_pair, lower(marked(first_pair.arg_value))
            ).otherwise(wildcard),
        }
    )
    parsed_args = with_pushdown_barrier(json_text.marked_entries(col("args"))).alias(
        "entries"
    )
    # Emit each key with and without its value, plus an empty wildcard key that matches any object.
    terms = (
        events.select("id", "event_type", "block_number", parsed_args)
        .selectExpr(
            "*", "posexplode(concat(map_keys(entries), array(''))) AS (place, term_key)"
        )
        .selectExpr(
            "*", "stack(2, '', lower(get(map_values(entries), place))) AS term_value"
        )
    )
    is_match = isnull(keys) | forall(keys, has_key)
    is_match &= isnull(pairs) | forall(pairs, has_pair)
    output_cols = ["search_id", "id", "event_type", "block_number"]
    candidates = join_dimension(
        terms, stage(keyed_searches), ["term_key", "term_value"], "inner"
    )
    return (
        candidates.select(*output_cols, with_pushdown_barrier(is_match).alias("met"))
        .filter("met")
        .select(*output_cols)
    )


def lookup_accounts(events: DataFrame, probes: DataFrame) -> DataFrame:
    """Return balance, rank, delegate, voting power and delegator count per distinct probe address."""
    current_balances = stage(balances.compute_current_balances(transfers(events))).frame
    rank_order = [desc("current_balance"), "address"]
    ranks = top_ranked(
        current_balances.filter("current_balance > 0"),
        rank_order,
        TOP_HOLDERS_LIMIT,
        "holder_rank",
    )
    delegations = voting.latest_delegations(parse_delegation_changes(events))
    # Explode each delegation into a delegator row and a delegate row to aggregate both in one pass.
    delegation_roles = delegations.selectExpr(
        """inline(array(struct(delegator AS address, delegate, 0 AS delegators),
                        struct(delegate AS address, string(NULL) AS delegate, 1 AS delegators)))"""
    )
    attribute_dfs = (
        current_balances.select("address", "current_balance", "latest_block_number"),
        ranks.select("address", "holder_rank"),
        delegation_roles.groupBy("address").agg(
            F.max("delegate").alias("delegate"), F.sum("delegators").alias("delegators")
        ),
        voting.latest_power(parse_power_changes(events)).selectExpr(
            "delegate_address AS address", "voting_power"
        ),
    )
    accounts = (
        probes.select(normalize_address(col("address")).alias("address"))
        .dropna()
        .distinct()
    )
    for attribute_df in attribute_dfs:
        accounts = accounts.join(attribute_df, "address", "left")
    other_cols = [name for name in accounts.columns if name != "delegators"]
    return accounts.select(*other_cols, zero_if_null("delegators").alias("delegators"))


def balance_ranges(events: DataFrame, requests: DataFrame) -> DataFrame:
    """Return opening, closing, min and max balances per account active in each requested range."""
    history = balances.compute_balance_history(transfers(events))
    return (
        join_block_ranges(
            history, requests.select("request_id", "from_block", "to_block")
        )
        .groupBy("request_id", "address")
        .agg(
            expr("count(1) AS active_blocks"),
            expr("min_by(balance - change, block_number) AS opening_balance"),
            expr("max_by(balance, block_number) AS closing_balance"),
            expr("min(balance) AS lowest_balance"),
            expr("max(balance) AS highest_balance"),
        )
    )


def balances_at(events: DataFrame, probes: DataFrame) -> DataFrame:
    """For each probe, return the account's end-of-block balance and the block of its last change."""
    entries = _filter_to_probed_accounts(
        to_double_entries(transfers(events)), probes, "address"
    )
    changes = entries.groupBy("address", "block_number").agg(
        F.sum("change").alias("change")
    )
    last_change_block = last_non_null(when(isnotnull("change"), col("block_number")))
    probes = _clamp_probe_blocks(probes, events)
    return _join_as_of(
        changes,
        probes,
        ["address"],
        balance=total("change"),
        as_of_block=last_change_block,
    )


def voting_power_at(events: DataFrame, probes: DataFrame) -> DataFrame:
    """For each probe, return the delegate's end-of-block power and the block of its last change."""
    power_changes = _filter_to_probed_accounts(
        parse_power_changes(events), probes, "delegate_address"
    )
    changes = voting.latest_power(power_changes, ["block_number"]).selectExpr(
        "delegate_address AS address", "block_number", "voting_power AS reported"
    )
    results = _join_as_of(
        changes,
        _clamp_probe_blocks(probes, events),
        ["address"],
        answered=last_non_null(lit(True)),
        reported=last_non_null("reported"),
        as_of_block=last_non_null(when(isnotnull("reported"), col("block_number"))),
    )
    power_expr = "if(answered, coalesce(reported, 0), NULL) AS voting_power"
    return results.selectExpr("probe_id", power_expr, "as_of_block")


def total_supply_at(events: DataFrame, probes: DataFrame) -> DataFrame:
    """Return cumulative mints, burns and total supply as of the end of each probe's block."""
    changes = (
        balances.get_supply_changes(transfers(events))
        .groupBy("block_number")
        .agg(F.sum("minted").alias("minted"), F.sum("burned").alias("burned"))
    )
    probes = _clamp_probe_blocks(probes, events)
    results = _join_as_of(
        changes, probes, [], minted=total("minted"), burned=total("burned")
    )
    return results.selectExpr("*", "minted - burned AS total_supply")


def _filter_to_probed_accounts(
    df: DataFrame, probes: DataFrame, account_col: str
) -> DataFrame:
    """Keep only the rows whose account appears in ``probes``."""
    probed_accounts = probes.select(lower("address").alias(account_col)).distinct()
    return df.join(
        broadcast_if_small(probed_accounts, probes.count()), account_col, "left_semi"
    )


def _clamp_probe_blocks(probes: DataFrame, events: DataFrame) -> DataFrame:
    """Clamp probe blocks to the range from just before the first event to the last event.

    Out-of-range probes then share a block number and can be deduplicated.
    """
    bounds = events.selectExpr(
        "coalesce(min(block_number), 0) - 1", "coalesce(max(block_number), 0)"
    )
    lower_bound, upper_bound = bounds.first()
    clamp_expr = f"if(block_number IS NULL, NULL, least(greatest(block_number, {lower_bound}), {upper_bound}))"
    return probes.withColumn("block_number", expr(clamp_expr))


def _join_as_of(
    changes: DataFrame,
    probes: DataFrame,
    keys: list[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Return running aggregates over ``changes`` as of each probe, or nulls for an invalid probe.

    Deduplicated probes are unioned with the changes and ordered by block, which avoids joining each
    probe to every earlier change.
    """
    join_keys = [*keys, "block_number"]
    probes = probes.withColumns({key: normalize_address(col(key)) for key in keys})
    distinct_probes = (
        probes.select(*join_keys).dropna().distinct().withColumn("asked", lit(True))
    )
    timeline = accumulate(
        union_by_name(changes, distinct_probes),
        keys,
        ["block_number", "asked"],
        **aggregates,
    )
    results = stage(timeline.filter("asked").select(*join_keys, *aggregates))
    return join_dimension(probes, results, join_keys).select("probe_id", *aggregates)

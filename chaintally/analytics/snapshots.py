"""Point-in-time ledger state at governance snapshot blocks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from chaintally.functions.amounts import zero_if_null
from chaintally.functions.dates import BLOCKS_PER_WEEK
from chaintally.ledger import balances, voting
from chaintally.ledger.events import parse_power_changes, transfers
from chaintally.ledger.views import TOP_HOLDERS_LIMIT
from chaintally.operators.ordering import rank_by_amount, top_ranked
from chaintally.operators.periods import Periods
from chaintally.operators.staging import stage


def snapshot_holders(events: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return every holder's balance and delegate as of each snapshot."""
    periods = Periods.of_snapshots(snapshots)
    holders = periods.label(voting.compute_closing_holders(events, periods))
    return holders.select("snapshot_id", "address", "balance", "delegate")


def _get_voters(events: DataFrame, periods: Periods) -> DataFrame:
    """Return the delegates with positive voting power at the end of each period."""
    closing_power = voting.compute_closing_power(parse_power_changes(events), periods)
    forward_filled = periods.fill_forward(closing_power, ["delegate_address"])
    return forward_filled.filter("voting_power > 0").select(
        "period", "delegate_address", "voting_power"
    )


def _rank_voters(events: DataFrame, periods: Periods) -> DataFrame:
    return rank_by_amount(
        _get_voters(events, periods), "voting_power", "delegate_address", ["period"]
    )


def snapshot_voting_power(events: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Rank the delegates with voting power at each snapshot and compute their share of the vote."""
    periods = Periods.of_snapshots(snapshots)
    return periods.label(_rank_voters(events, periods)).selectExpr(
        "snapshot_id", "delegate_address", "voting_power", "rank AS power_rank", "share"
    )


def snapshot_vote_concentration(events: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Compute voting power concentration metrics for each snapshot.

    These include the delegated share of supply, the minimum number of delegates needed for a
    majority, and the Herfindahl index.
    """
    periods = Periods.of_snapshots(snapshots)
    voter_stats = (
        _rank_voters(events, periods)
        .groupBy("period")
        .agg(
            expr("count(1) AS delegates"),
            expr("sum(voting_power) AS total_power"),
            expr("count_if(in_majority) AS majority_delegates"),
            expr("sum(share * share) AS herfindahl"),
        )
    )
    net_issuance = (
        periods.assign(balances.get_supply_changes(transfers(events)))
        .groupBy("period")
        .agg(expr("sum(minted - burned) AS issued"))
    )
    return (
        periods.table.join(voter_stats, "period", "left")
        .join(net_issuance, "period", "left")
        .withColumns(
            {name: zero_if_null(name) for name in ("delegates", "total_power")}
        )
        .withColumn("supply", F.sum("issued").over(periods.window([])))
        .selectExpr(
            "snapshot_id",
            "delegates",
            "total_power",
            "if(supply > 0, double(total_power) / double(supply), NULL) AS delegated_share",
            "majority_delegates",
            "herfindahl",
        )
    )


def top_holder_changes(
    events: DataFrame, snapshots: DataFrame, limit: int = TOP_HOLDERS_LIMIT
) -> DataFrame:
    """Classify top holders as entered, left or stayed between consecutive snapshots."""
    periods = Periods.of_snapshots(snapshots)
    closing_balances = stage(
        balances.compute_closing_balances(transfers(events), periods)
    ).frame
    holders = periods.fill_forward(closing_balances, ["address"]).filter("balance > 0")
    top_holders = top_ranked(
        holders, [desc("balance"), "address"], limit, "rank", ["period"]
    )
    # Emit each rank twice: for its own snapshot, and as the previous rank for the next one.
    ranks = (
        top_holders.selectExpr(
            "address", "rank", "posexplode(array(period, period + 1)) AS (age, period)"
        )
        .filter("period > 0")
        .groupBy("address", "period")
        .agg(
            expr("max(if(age = 0, rank, NULL)) AS holder_rank"),
            expr("max(if(age = 1, rank, NULL)) AS previous_rank"),
        )
    )
    return periods.label(
        ranks.join(closing_balances, ["address", "period"], "left")
    ).selectExpr(
        "snapshot_id",
        "address",
        "holder_rank",
        "previous_rank",
        """CASE WHEN previous_rank IS NULL THEN 'entered'
                WHEN holder_rank IS NULL THEN 'left'
                ELSE 'stayed' END AS status""",
        "coalesce(change, 0) AS balance_change",
    )


def borrowed_votes(
    events: DataFrame, snapshots: DataFrame, margin: int = BLOCKS_PER_WEEK
) -> DataFrame:
    """Find delegates whose voting power spikes at a snapshot.

    A spike is more than twice the power held both ``margin`` blocks before and after the snapshot.
    """
    block_offsets = {"power_before": -margin, "voting_power": 0, "power_after": margin}
    stack_args = ", ".join(
        f"'{name}', block_number + {offset:d}" for name, offset in block_offsets.items()
    )
    periods = Periods(
        snapshots.selectExpr(
            "snapshot_id", f"stack(3, {stack_args}) AS (moment, closing_block)"
        )
    )
    power_aggs = [
        expr(f"max(if(moment = '{name}', voting_power, 0)) AS {name}")
        for name in block_offsets
    ]
    return (
        periods.label(_get_voters(events, periods))
        .groupBy("snapshot_id", "delegate_address")
        .agg(*power_aggs)
        .filter("voting_power > 2 * greatest(power_before, power_after)")
    )

"""Approximate metrics using mergeable sketches, so shuffle size is independent of account count."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    isnotnull,
    percentile_approx,
    theta_sketch_agg,
    theta_union,
)

from chaintally.functions.amounts import TOKEN_DECIMALS, to_approx_tokens
from chaintally.functions.dates import utc_day, utc_month
from chaintally.functions.hex_text import ZERO_ADDRESS
from chaintally.ingest.decode import decode_transfers
from chaintally.ledger.events import transfers
from chaintally.operators.joins import broadcast_if_small
from chaintally.operators.small import literal_table
from chaintally.operators.staging import stage

# Sketches of 2^14 entries have a relative standard error of about 0.8%.
SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_active_accounts(events: DataFrame, trailing_days: int = 30) -> DataFrame:
    """Estimate daily and trailing-window active accounts for each day with a timestamped transfer."""
    timestamped_transfers = transfers(events.filter("block_timestamp IS NOT NULL"))
    daily_sketches = timestamped_transfers.groupBy(
        utc_day(col("block_timestamp")).alias("day")
    ).agg(
        expr("count(1) AS transfers"),
        hll_union(
            hll_sketch_agg("sender", SKETCH_BITS),
            hll_sketch_agg("receiver", SKETCH_BITS),
        ).alias("active"),
    )
    return (
        daily_sketches.selectExpr(
            "*", f"explode(sequence(0, {trailing_days - 1:d})) AS age"
        )
        .groupBy(date_add("day", "age").alias("day"))
        .agg(
            expr("max(if(age = 0, transfers, NULL)) AS transfers"),
            expr("max(if(age = 0, hll_sketch_estimate(active), NULL)) AS active_1d"),
            hll_sketch_estimate(hll_union_agg("active")).alias(
                f"active_{trailing_days}d"
            ),
        )
        .filter("transfers IS NOT NULL")
    )


def approx_transfer_quantiles(
    events: DataFrame, decimals: int = TOKEN_DECIMALS
) -> DataFrame:
    """Estimate monthly quantiles of timestamped transfer amounts, in whole tokens."""
    tokens = to_approx_tokens(col("value"), decimals)
    quantiles = percentile_approx(tokens, list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        transfers(events.filter("block_timestamp IS NOT NULL"))
        .groupBy(utc_month(col("block_timestamp")).alias("month"))
        .agg(expr("count(1) AS transfers"), quantiles.alias("found"))
        .selectExpr(
            "month",
            "transfers",
            *(f"found[{i}] AS {q}" for i, q in enumerate(QUANTILES)),
        )
    )


def _explode_transfer_accounts(raw_logs: DataFrame) -> DataFrame:
    return decode_transfers(raw_logs).selectExpr(
        "address AS contract", "explode(array(sender, receiver)) AS address"
    )


def approx_frequent_accounts(
    raw_logs: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Find accounts with at least ``min_share`` of sender and receiver appearances across contracts.

    A frequent-items sketch produces candidates with no false negatives. A second pass counts each
    candidate exactly and aggregates all other accounts into a single group.
    """
    appearances = _explode_transfer_accounts(raw_logs).select("address")
    candidates = appearances.freqItems(["address"], min_share / 2).first()[0] or []
    candidates_df = literal_table(
        raw_logs.sparkSession, zip(candidates), "candidate string"
    )
    candidate_lookup = broadcast_if_small(candidates_df, len(candidates))
    joined = appearances.join(candidate_lookup, expr("address = candidate"), "left")
    counts = stage(joined.groupBy("candidate").count(), total=F.sum("count"))
    total = counts.measures["total"] or 0
    return counts.frame.filter(
        isnotnull("candidate") & (col("count") >= total * min_share * (1 - 1e-12))
    ).selectExpr(
        "candidate AS address", "count AS appearances", f"{total}L AS total_appearances"
    )


def approx_token_audience_overlap(
    raw_logs: DataFrame, contracts: Sequence[str]
) -> DataFrame:
    """Estimate the combined audience size and Jaccard similarity for each pair of the given tokens.

    Accounts are aggregated into one sketch per token, so the pairwise join involves only sketches.
    """
    indexed_contracts = enumerate(sorted({contract.lower() for contract in contracts}))
    contracts_df = literal_table(
        raw_logs.sparkSession, indexed_contracts, "place int, contract string"
    )
    audiences = stage(
        _explode_transfer_accounts(raw_logs)
        .filter(col("address") != ZERO_ADDRESS)
        .join(broadcast_if_small(contracts_df, len(contracts)), "contract")
        .groupBy("place", "contract")
        .agg(theta_sketch_agg("address", SKETCH_BITS).alias("audience"))
    ).frame
    left = audiences.toDF("place", "contract_a", "audience_a")
    right = audiences.filter("place > 0").selectExpr(
        "explode(sequence(0, place - 1)) AS place",
        "contract AS contract_b",
        "audience AS audience_b",
    )
    # Also intersect with the union so both estimates use the same sample and their ratio is valid.
    intersection_expr = (
        "theta_intersection(theta_intersection(audience_a, audience_b), either)"
    )
    return (
        right.repartition(raw_logs.sparkSession.sparkContext.defaultParallelism)
        .join(left, "place")
        .withColumn("either", theta_union("audience_a", "audience_b", SKETCH_BITS))
        .selectExpr(
            "contract_a",
            "contract_b",
            "theta_sketch_estimate(either) AS combined_audience",
            f"theta_sketch_estimate({intersection_expr}) / theta_sketch_estimate(either) AS jaccard",
        )
    )

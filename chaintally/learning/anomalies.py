"""Anomaly detection: score transfers against their sender's history to surface likely thefts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, log1p

from chaintally.functions.amounts import TOKEN_DECIMALS, to_approx_tokens
from chaintally.ledger.events import CHAIN_ORDER, to_double_entries, transfers
from chaintally.operators.running import (
    accumulate,
    running_row_number,
    previous_non_null,
    total,
)
from chaintally.operators.staging import stage

# Weight of the ledger-wide prior in each sender's baseline, as a pseudo-count of transfers.
PRIOR_WEIGHT = 3
# A transfer of at least this share of the balance drains the account.
DRAIN_SHARE = 0.95
# A receiver with more incoming transfers than this is well known (e.g. a merchant or exchange).
WELL_KNOWN_MIN_RECEIPTS = 20

_MEASURES = ("size", "dormancy")
_FLAGS = ("drain", "stranger", "drain_to_stranger")


def score_unusual_transfers(
    events: DataFrame, decimals: int = TOKEN_DECIMALS
) -> DataFrame:
    """Score each transfer against its sender's earlier transfers and report the main ``reason``.

    The signals are transfer size, account dormancy, draining the account, paying a ``stranger``
    (a first-time counterparty that is not well known), and the last two combined. Each sender's
    baseline starts at the ledger-wide prior and shifts toward its own history with each transfer.
    The ``score`` is the sum of the anomalous signals' negative log-likelihoods.
    """
    signals = (*_MEASURES, *_FLAGS)
    prior_aggs = {f"{name}_mean": expr(f"coalesce(avg({name}), 0)") for name in signals}
    prior_aggs |= {
        f"{name}_square": expr(f"coalesce(avg({name} * {name}), 0)")
        for name in _MEASURES
    }
    outgoing = stage(_compute_anomaly_signals(events, decimals), **prior_aggs)

    moment_terms = {f"{name}_mean": col(name) for name in signals}
    moment_terms |= {f"{name}_square": col(name) ** 2 for name in _MEASURES}
    running_totals = accumulate(
        outgoing.frame,
        ["address"],
        CHAIN_ORDER,
        sent=running_row_number(),
        **{name: total(term) for name, term in moment_terms.items()},
    )
    total_weight = col("sent") - 1 + PRIOR_WEIGHT
    baselines = running_totals.withColumns(
        {
            name: (col(name) - term + PRIOR_WEIGHT * outgoing.measures[name])
            / total_weight
            for name, term in moment_terms.items()
        }
    )

    # Model continuous signals as Student's t (3 degrees of freedom) and score only the upper tail.
    score_exprs = {
        name: f"""2 * ln(1 + pow(greatest({name} - {name}_mean, 0), 2)
                  / (3 * greatest({name}_square - pow({name}_mean, 2), 0.01)))"""
        for name in _MEASURES
    }
    score_exprs |= {
        name: f"{name} * abs(ln(greatest({name}_mean, 1e-9)))" for name in _FLAGS
    }
    score_structs = ", ".join(
        f"struct({name} AS surprise, '{name}' AS name)" for name in signals
    )
    return baselines.withColumns(
        {name: expr(sql) for name, sql in score_exprs.items()}
    ).selectExpr(
        "id",
        "address AS from_address",
        "counterparty AS to_address",
        "block_number",
        "value AS amount",
        f"{' + '.join(signals)} AS score",
        f"greatest(struct(1e-9 AS surprise, string(NULL) AS name), {score_structs}).name AS reason",
    )


def _compute_anomaly_signals(events: DataFrame, decimals: int) -> DataFrame:
    """Return the debit entry of each transfer with its continuous and binary anomaly signals."""
    keyed_transfers = transfers(events).selectExpr(
        "sender",
        "receiver",
        "value",
        *CHAIN_ORDER,
        "greatest(sender, receiver) || least(sender, receiver) AS pair",
    )
    numbered = accumulate(
        keyed_transfers, ["pair"], CHAIN_ORDER, dealing=running_row_number()
    ).drop("pair")
    entries = accumulate(
        to_double_entries(numbered),
        ["address"],
        [*CHAIN_ORDER, "is_credit"],
        balance=total("change"),
        last_active=previous_non_null("block_number"),
        receipts=total(expr("int(is_credit)")),
    )
    receiver_credit_count = F.max(expr("if(is_credit, receipts, 0)")).over(
        Window.partitionBy("id")
    )
    is_drain = f"value > 0 AND value >= {DRAIN_SHARE}D * (balance + value)"
    is_unknown_receiver = f"dealing = 1 AND counterparty != address AND receipts <= {WELL_KNOWN_MIN_RECEIPTS}"
    return (
        entries.withColumn("receipts", receiver_credit_count)
        .filter("NOT is_credit")
        .withColumn("size", log1p(to_approx_tokens(col("value"), decimals)))
        .selectExpr(
            "address",
            "counterparty",
            *CHAIN_ORDER,
            "value",
            "size",
            "log1p(coalesce(block_number - last_active, 0)) AS dormancy",
            f"double({is_drain}) AS drain",
            f"double({is_unknown_receiver}) AS stranger",
            f"double({is_drain} AND {is_unknown_receiver}) AS drain_to_stranger",
        )
    )

"""Cross-token reports computed directly from a log export, without loading it into an index."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_if, expr, lit, when

from chaintally.abi import TRANSFER
from chaintally.functions.amounts import (
    WIDE,
    numeric_text_at_least,
    format_token_amount,
)
from chaintally.functions.hex_text import ZERO_ADDRESS
from chaintally.ingest.decode import decode_transfers
from chaintally.ingest.load import CONTRACT_EVENT_KEY, LOG_PRIORITY, normalize_keys
from chaintally.ingest.maintenance import find_orphaned_blocks
from chaintally.ledger.balances import compute_balance_history
from chaintally.ledger.events import to_double_entries, parse_valid_events
from chaintally.operators.joins import join_dimension
from chaintally.operators.keyed import first_per_key, union_by_name
from chaintally.sources.logs import listed_tokens, select_logs, token_ranges


def decode_distinct_transfers(raw_logs: DataFrame) -> DataFrame:
    """Decode and deduplicate transfers as the indexer would, with ``contract`` and a wide ``value``."""
    decoded = decode_transfers(raw_logs).drop("transaction_index")
    return (
        first_per_key(decoded, CONTRACT_EVENT_KEY, LOG_PRIORITY)
        .withColumnRenamed("address", "contract")
        .withColumn("value", WIDE.parse("value"))
    )


def wide_balances(raw_logs: DataFrame) -> DataFrame:
    """Compute the balance history of every contract, with balances as full-precision strings."""
    return compute_balance_history(
        decode_distinct_transfers(raw_logs), ["contract"], WIDE
    ).select(
        "contract", "address", "block_number", WIDE.text("balance").alias("balance")
    )


def token_summaries(
    raw_logs: DataFrame,
    stored_events: DataFrame,
    token_contracts: DataFrame,
    head_block: int | None,
) -> DataFrame:
    """Summarize activity, holders and net issuance over each listed token's known history.

    The history combines the transfers in ``stored_events`` with the logs from the token's start
    block through ``head_block``, deduplicated by event key with stored events taking precedence.
    ``issued`` is mints minus burns in base units, and ``issued_tokens`` is the same amount in whole
    tokens if the token's decimals are known. Both are strings.
    """
    ranges = token_ranges(listed_tokens(token_contracts), head_block, [TRANSFER])
    log_transfers = decode_transfers(select_logs(raw_logs, ranges)).withColumn(
        "exported", lit(True)
    )
    stored_transfers = parse_valid_events(
        normalize_keys(stored_events), TRANSFER, "sender", "receiver", "value"
    )
    dedup_keys = ["transaction_hash", "log_index", "contract"]
    priority = ["exported", "id", *LOG_PRIORITY]
    combined = union_by_name(
        stored_transfers, log_transfers.withColumnRenamed("address", "contract")
    )
    projected = combined.select(*dedup_keys, *priority, "sender", "receiver", "value")
    deduplicated = first_per_key(projected, dedup_keys, priority)
    is_zero_address = col("address") == ZERO_ADDRESS
    accounts = (
        to_double_entries(deduplicated.withColumn("value", WIDE.parse("value")), WIDE)
        .groupBy("contract", "address")
        .agg(
            WIDE.sum(col("change")).alias("balance"),
            expr("count_if(is_credit) AS receipts"),
            expr("min(block_number) AS first_block"),
            expr("max(block_number) AS last_block"),
        )
        .withColumn("held", WIDE.text("balance"))
    )
    totals = accounts.groupBy("contract").agg(
        expr("sum(receipts) AS transfers"),
        expr("min(first_block) AS first_block"),
        expr("max(last_block) AS last_block"),
        count_if(~is_zero_address & numeric_text_at_least("held", 1)).alias("holders"),
        WIDE.sum(when(is_zero_address, WIDE.negate(col("balance")))).alias("issued"),
    )
    return (
        token_contracts.select("contract", "symbol", "decimals")
        .join(totals, "contract", "left")
        .fillna(0, ["transfers", "holders"])
        .withColumn("issued", coalesce(WIDE.text("issued"), lit("0")))
        .withColumn(
            "issued_tokens", format_token_amount(col("issued"), col("decimals"))
        )
        .drop("decimals")
    )


def reorganized_blocks(raw_logs: DataFrame, headers: DataFrame) -> DataFrame:
    """Count the logs, transactions and contracts in each orphaned block of an export.

    An index built from the export contains these logs until ``repair_reorganized_blocks`` runs.
    """
    orphaned_blocks = find_orphaned_blocks(raw_logs, headers)
    logs = raw_logs.select(
        "block_number", "block_hash", "log_index", "transaction_hash", "address"
    )
    return (
        join_dimension(logs, orphaned_blocks, ["block_number", "block_hash"], "inner")
        .groupBy("block_number", "block_hash", "prevailing_hash")
        .agg(
            expr("count(DISTINCT log_index) AS logs"),
            expr("count(DISTINCT lower(transaction_hash)) AS transactions"),
            expr("count(DISTINCT lower(address)) AS contracts"),
        )
    )

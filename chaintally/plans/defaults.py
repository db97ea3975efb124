"""Default parameters, sources and stores shared by the plans."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from chaintally.filesystem import new_scratch_path
from chaintally.sources.event_table import copy_events
from chaintally.sources.logs import ExportSource, Token, listed_tokens
from chaintally.sources.store import Store
from chaintally.sources.tables import read_table, read_tables

# The token whose events are stored in ``chain_events``, and the start block of its index.
STORED_TOKEN = "0x351e714cfb003334a76a7ef86f7a48e7aa0f17c1"
START_BLOCK = 13_533_418
# The token that a first run indexes from scratch.
NEW_TOKEN = "0x0816b7beed9a1eb6102880559384226e5f165d4f"
# Refresh timestamp for voting power views computed standalone, fixed for reproducible results.
REFRESH_TIME = datetime(2025, 1, 1, tzinfo=UTC)


def stored_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the event table from the data directory."""
    return read_table(spark, data_dir, "chain_events")


def tokens(spark: SparkSession, data_dir: str) -> list[Token]:
    """Return all tokens listed in ``token_contracts``."""
    return listed_tokens(read_table(spark, data_dir, "token_contracts"))


def get_listed_token(spark: SparkSession, data_dir: str, contract: str) -> Token:
    """Look up a token and its start block by contract address. Raise if it is not listed."""
    for token in tokens(spark, data_dir):
        if token.contract == contract.lower():
            return token
    raise ValueError(f"{contract} is not in token_contracts.")


def export_source(spark: SparkSession, data_dir: str) -> ExportSource:
    """Create an indexing source from the data directory's logs and block headers."""
    return ExportSource(*read_tables(spark, data_dir, "raw_logs", "block_headers"))


def open_store(spark: SparkSession, target: str | None) -> Store:
    """Open the store at ``target``, or a new one in scratch storage if no target is given."""
    return Store(spark, target or new_scratch_path(spark))


def open_event_store(spark: SparkSession, data_dir: str, target: str | None) -> Store:
    """Open the store at ``target``, with its event table initialized from ``chain_events``."""
    return copy_events(stored_events(spark, data_dir), open_store(spark, target))

"""Manually curated account labels. An address may repeat with different formats and categories."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from chaintally.functions.hex_text import ZERO_ADDRESS, normalize_address
from chaintally.operators.small import literal_table

SERVICE_CATEGORIES = ("exchange", "pool", "treasury")


def clean_labels(labels: DataFrame) -> DataFrame:
    """Normalize addresses to lowercase and drop rows with a null address or category."""
    return labels.select(
        normalize_address(col("address")).alias("address"), "category"
    ).dropna()


def get_addresses_in_categories(labels: DataFrame, *categories: str) -> DataFrame:
    """Return the distinct addresses labelled with any of the given categories."""
    matching_labels = clean_labels(labels).filter(col("category").isin(*categories))
    return matching_labels.select("address").distinct()


def get_service_addresses(labels: DataFrame) -> DataFrame:
    """Return the addresses in ``SERVICE_CATEGORIES``, plus the zero address.

    These transact with many unrelated accounts, so a transfer with one implies no relationship.
    """
    service_labels = clean_labels(labels).filter(
        col("category").isin(*SERVICE_CATEGORIES)
    )
    zero_address_df = literal_table(
        labels.sparkSession, [(ZERO_ADDRESS,)], "address string"
    )
    return service_labels.select("address").union(zero_address_df).distinct()


def get_primary_categories(labels: DataFrame) -> DataFrame:
    """Return the first ``category`` in byte order for each labelled address."""
    return (
        clean_labels(labels).groupBy("address").agg(F.min("category").alias("category"))
    )

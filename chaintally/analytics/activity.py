"""Daily and monthly time series of transfers, supply and holders. Days and months are UTC."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from chaintally.analytics.holders import holder_count_delta
from chaintally.functions.amounts import zero_if_null
from chaintally.functions.dates import utc_day, utc_month
from chaintally.functions.hex_text import ZERO_ADDRESS
from chaintally.ledger import balances, voting
from chaintally.ledger.events import to_double_entries, parse_power_changes, transfers
from chaintally.ledger.labels import get_primary_categories
from chaintally.operators.joins import join_dimension
from chaintally.operators.keyed import union_by_name
from chaintally.operators.ordering import accumulate_sorted
from chaintally.operators.periods import Periods
from chaintally.operators.running import total_per_key, total
from chaintally.operators.staging import stage


def get_transfers_with_timestamps(events: DataFrame, headers: DataFrame) -> DataFrame:
    """Return timestamped transfers, joining block headers only for rows with a null timestamp."""
    block_timestamps = headers.select("block_number", "block_timestamp")
    missing_ts = events.filter("block_timestamp IS NULL").drop("block_timestamp")
    with_ts = events.filter("block_timestamp IS NOT NULL")
    return transfers(
        with_ts.unionByName(missing_ts.join(block_timestamps, "block_number"))
    )


def daily_transfer_activity(events: DataFrame, headers: DataFrame) -> DataFrame:
    """Compute daily volume, exact lower median, and transfer and address counts.

    Addresses are counted as senders, receivers and new addresses.
    """
    day = utc_day(col("block_timestamp")).alias("day")
    dated_transfers = stage(
        get_transfers_with_timestamps(events, headers).select(
            day, "sender", "receiver", "value"
        )
    ).frame

    value_counts = accumulate_sorted(
        dated_transfers.groupBy("day", "value").count(),
        ["day"],
        ["value"],
        through=total("count"),
        transfers=total_per_key("count"),
        volume=total_per_key(expr("value * count")),
    )
    medians = value_counts.filter(
        "(transfers + 1) div 2 BETWEEN through - count + 1 AND through"
    )

    address_counts = (
        to_double_entries(dated_transfers)
        .groupBy("address", "day")
        .agg(expr("any(NOT is_credit) AS sent"), expr("any(is_credit) AS received"))
        .withColumn("first_day", F.min("day").over(Window.partitionBy("address")))
        .groupBy("day")
        .agg(
            expr("count_if(sent) AS senders"),
            expr("count_if(received) AS receivers"),
            expr("count_if(day = first_day) AS new_addresses"),
        )
    )
    return medians.join(address_counts, "day").selectExpr(
        "day",
        "transfers",
        "volume",
        "senders",
        "receivers",
        "new_addresses",
        "value AS median_value",
    )


def daily_supply_and_holders(events: DataFrame, headers: DataFrame) -> DataFrame:
    """Compute supply, holder and delegate counts, and delegated power at each day's closing block.

    The metrics are running sums of deltas, so an account contributes rows only on days it changes.
    """
    days = Periods.of_days(headers)
    is_zero_address = col("address") == ZERO_ADDRESS
    balance_deltas = balances.compute_closing_balances(transfers(events), days).select(
        "period",
        when(is_zero_address, 0 - col("change")).alias("total_supply"),
        when(~is_zero_address, holder_count_delta()).alias("holders"),
    )
    power_deltas = voting.compute_closing_power(
        parse_power_changes(events), days
    ).selectExpr(
        "period",
        "int(voting_power > 0) - int(voting_power > power_change) AS delegates",
        "power_change AS delegated_power",
    )
    metrics = ("total_supply", "holders", "delegates", "delegated_power")
    deltas_by_day = union_by_name(balance_deltas, power_deltas).groupBy("period")
    daily_deltas = deltas_by_day.agg(*(F.sum(name).alias(name) for name in metrics))
    totals = [
        zero_if_null(F.sum(name).over(days.window([]))).alias(name) for name in metrics
    ]
    return days.table.join(daily_deltas, "period", "left").select(
        "day", "closing_block", *totals
    )


def monthly_category_flows(
    events: DataFrame, headers: DataFrame, labels: DataFrame
) -> DataFrame:
    """Aggregate transfer count, volume and distinct senders by month and account category pair."""
    categories = stage(get_primary_categories(labels))

    def add_category(
        df: DataFrame, address_column: str, output_column: str
    ) -> DataFrame:
        category = (
            f"if(address = '{ZERO_ADDRESS}', 'zero', coalesce(category, 'unlabelled'))"
        )
        labelled = join_dimension(
            df.withColumnRenamed(address_column, "address"), categories, ["address"]
        )
        return labelled.withColumn(output_column, expr(category)).drop(
            "address", "category"
        )

    month = utc_month(col("block_timestamp")).alias("month")
    dated_transfers = get_transfers_with_timestamps(events, headers).select(
        "id", month, "sender", "receiver", "value"
    )
    sender_totals = (
        add_category(dated_transfers, "receiver", "to_category")
        .groupBy("sender", "month", "to_category")
        .agg(expr("count(1) AS transfers"), expr("sum(value) AS volume"))
    )
    return (
        add_category(sender_totals, "sender", "from_category")
        .groupBy("month", "from_category", "to_category")
        .agg(
            expr("sum(transfers) AS transfers"),
            expr("sum(volume) AS volume"),
            expr("count(1) AS senders"),
        )
    )

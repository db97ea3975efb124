"""UTC date helpers for block timestamps, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, floor, lit, pmod, trunc

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

# Durations in blocks, assuming a 12-second block time.
BLOCKS_PER_DAY = 7_200
BLOCKS_PER_WEEK = 7 * BLOCKS_PER_DAY
BLOCKS_PER_MONTH = 30 * BLOCKS_PER_DAY


def floor_to(epoch_seconds: Column, step: int) -> Column:
    """Round a timestamp down to a multiple of ``step`` seconds."""
    return epoch_seconds - pmod(epoch_seconds, lit(step))


def utc_day(epoch_seconds: Column) -> Column:
    return date_from_unix_date(floor(epoch_seconds / SECONDS_PER_DAY).cast("int"))


def utc_month(epoch_seconds: Column) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return trunc(utc_day(epoch_seconds), "month")

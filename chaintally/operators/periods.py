"""Point-in-time ledger queries at a list of closing blocks: snapshots, day ends or month ends.

Events are first aggregated to one row per key and period, so an account's window partition has at
most one row per period, regardless of how active the account is.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lead, lit
from pyspark.sql.types import IntegerType, StructField, StructType

from chaintally.functions.dates import utc_day, utc_month
from chaintally.operators.small import collect_small, literal_table


class Periods:
    """Consecutive block ranges, indexed from 0, each ending at a closing block.

    The first period begins at the start of the chain. If several periods share a closing block,
    all but the first are empty.
    """

    def __init__(self, boundaries: DataFrame):
        """``boundaries`` has one row per period, with ``closing_block`` and any label columns."""
        label_cols = [name for name in boundaries.columns if name != "closing_block"]
        boundaries = boundaries.select("closing_block", *label_cols)
        rows = sorted(collect_small(boundaries, "closing blocks"))
        self.closing_blocks = [row.closing_block for row in rows]
        self.table = literal_table(
            boundaries.sparkSession,
            [(period, *row) for period, row in enumerate(rows)],
            StructType([StructField("period", IntegerType()), *boundaries.schema]),
        )

    @classmethod
    def of_snapshots(cls, snapshots: DataFrame) -> "Periods":
        return cls(snapshots.selectExpr("block_number AS closing_block", "snapshot_id"))

    @classmethod
    def of_days(cls, headers: DataFrame) -> "Periods":
        return cls._of_calendar(headers, utc_day, "day")

    @classmethod
    def of_months(cls, headers: DataFrame) -> "Periods":
        return cls._of_calendar(headers, utc_month, "month")

    @classmethod
    def _of_calendar(
        cls, headers: DataFrame, truncate: Callable[[Column], Column], label_col: str
    ) -> "Periods":
        grouped = headers.groupBy(truncate(col("block_timestamp")).alias(label_col))
        return cls(grouped.agg(F.max("block_number").alias("closing_block")))

    def __len__(self) -> int:
        return len(self.closing_blocks)

    def assign(self, df: DataFrame) -> DataFrame:
        """Add ``period`` based on ``block_number``, dropping rows after the last closing block."""
        if not self:
            return df.limit(0).withColumn("period", lit(0))
        boundaries_sql = ", ".join(f"{block}L" for block in self.closing_blocks)
        steps_sql = ", ".join(
            str(1 << bit) for bit in reversed(range(len(self).bit_length()))
        )
        # Binary search for the number of closing blocks before the row's block.
        period = expr(
            f"""aggregate(array({steps_sql}), 0, (found, step) ->
                if(get(array({boundaries_sql}), found + step - 1) < block_number, found + step, found))"""
        )
        in_range_df = df.filter(col("block_number") <= self.closing_blocks[-1])
        return in_range_df.withColumn("period", period)

    def fill_forward(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Forward-fill missing periods for each key, flagging the generated rows as ``filled``."""
        next_period = lead("period", default=len(self)).over(self.window(keys))
        return (
            df.withColumn("_following", next_period)
            .selectExpr(
                "*",
                "posexplode(sequence(period, _following - 1)) AS (_offset, _period)",
            )
            .withColumns({"period": col("_period"), "filled": col("_offset") > 0})
            .drop("_following", "_offset", "_period")
        )

    def label(self, df: DataFrame) -> DataFrame:
        """Add the closing block and label columns of each row's period."""
        return df.join(broadcast(self.table), "period")

    @staticmethod
    def window(keys: Sequence[str]) -> WindowSpec:
        """Return a window over each key's rows up to and including the current period."""
        return Window.partitionBy(*keys).orderBy("period")

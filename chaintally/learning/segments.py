"""Cluster holders by balance, activity and recency."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, broadcast, expr, lit, log1p, stddev_pop

from chaintally.functions.amounts import TOKEN_DECIMALS, to_approx_tokens
from chaintally.learning.features import SEED
from chaintally.ledger.balances import NOT_ZERO_ADDRESS
from chaintally.ledger.events import to_double_entries, transfers
from chaintally.operators.staging import stage

SEGMENT_FEATURES = ("tokens", "sent", "received", "idle_blocks")


def segment_holders(
    events: DataFrame, num_segments: int = 8, decimals: int = TOKEN_DECIMALS
) -> DataFrame:
    """Return each current holder's features and k-means ``segment``.

    The features span many orders of magnitude, so they are log-transformed and standardized first.
    If there are at most ``num_segments`` distinct feature vectors, each gets its own segment.
    """
    accounts = stage(
        to_double_entries(transfers(events))
        .groupBy("address")
        .agg(
            expr("sum(change) AS balance"),
            expr("count_if(NOT is_credit) AS sent"),
            expr("count_if(is_credit) AS received"),
            expr("max(block_number) AS last_block"),
        ),
        newest=expr("coalesce(max(last_block), 0)"),
    )
    holders = accounts.frame.filter(f"balance > 0 AND {NOT_ZERO_ADDRESS}").select(
        "address",
        to_approx_tokens(F.col("balance"), decimals).alias("tokens"),
        "sent",
        "received",
        (accounts.measures["newest"] - F.col("last_block")).alias("idle_blocks"),
    )
    log_features = [log1p(feature) for feature in SEGMENT_FEATURES]
    stats = holders.agg(
        *(array(avg(col), stddev_pop(col)) for col in log_features)
    ).first()
    if not any(stddev for _, stddev in stats):
        return holders.withColumn("segment", lit(0))
    scaled_features = [
        (col - mean) / (stddev or 1.0)
        for col, (mean, stddev) in zip(log_features, stats)
    ]
    points = holders.withColumn("point", array(*scaled_features))
    # Cluster holders with identical features (e.g. unspent airdrop claims) as one weighted point.
    distinct_points = stage(points.groupBy("point").count())
    if distinct_points.rows <= num_segments:
        assignments = distinct_points.frame.selectExpr(
            "point", "row_number() OVER (ORDER BY point) - 1 AS segment"
        )
        return points.join(broadcast(assignments), "point").drop("point")
    k_means = KMeans(
        k=num_segments,
        maxIter=50,
        tol=0.01,
        seed=SEED,
        weightCol="count",
        predictionCol="segment",
    )
    features = array_to_vector("point")
    model = k_means.fit(distinct_points.frame.withColumn("features", features))
    return model.transform(points.withColumn("features", features)).drop(
        "point", "features"
    )

"""Random forest models for account classification and holder churn prediction."""

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    count_if,
    element_at,
    expr,
    least,
    lit,
)

from chaintally.learning.features import (
    SEED,
    build_account_features,
    assemble_feature_vector,
    is_holdout,
)
from chaintally.ledger.balances import NOT_ZERO_ADDRESS, compute_current_balances
from chaintally.ledger.events import transfers
from chaintally.ledger.labels import clean_labels, get_service_addresses
from chaintally.operators.staging import stage
from chaintally.sources.logs import max_block_number

CLASSES = ("holder", "trader", "farmer", "deposit", "bot")
# About a year of blocks.
EXIT_HORIZON_BLOCKS = 2_600_000
MIN_PARTITIONS = 8
EXAMPLES_PER_PARTITION = 200_000


def classify_accounts(events: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the predicted class and confidence for every non-service account.

    The model is trained on accounts outside the holdout set that have exactly one category.
    """
    classes = lit(list(CLASSES))
    train_labels = (
        clean_labels(labels)
        .filter(~is_holdout(col("address")))
        .groupBy("address")
        .agg(expr("if(min(category) = max(category), min(category), NULL) AS category"))
        .filter(col("category").isin(*CLASSES))
        .select(
            "address", (array_position(classes, col("category")) - 1).alias("label")
        )
    )
    accounts = build_account_features(events).join(
        get_service_addresses(labels), "address", "left_anti"
    )
    features_df, train_df = _prepare_model_inputs(
        accounts.join(train_labels, "address", "left")
    )
    if train_df is None:
        scored = features_df.withColumn(
            "chances", lit([1 / len(CLASSES)] * len(CLASSES))
        )
    else:
        model = RandomForestClassifier(numTrees=30, maxDepth=9, seed=SEED).fit(train_df)
        scored = model.transform(features_df).withColumn(
            "chances", vector_to_array("probability")
        )
    max_probability = array_max("chances")
    return scored.select(
        "address",
        "held_out",
        element_at(
            classes, array_position("chances", max_probability).cast("int")
        ).alias("predicted"),
        least(max_probability, lit(1.0)).alias("confidence"),
    )


def predict_holder_exit(
    events: DataFrame, horizon: int = EXIT_HORIZON_BLOCKS
) -> DataFrame:
    """Return the exit outcome and predicted probability for holders as of ``horizon`` blocks ago.

    A holder has exited if its balance has fallen by at least half since that cutoff. Features use
    only events up to the cutoff, and holdout accounts are excluded from training.
    """
    cutoff = (max_block_number(events) or 0) - horizon
    cutoff_features = build_account_features(
        events.filter(col("block_number") <= cutoff)
    )
    holders = (
        cutoff_features.filter(f"balance > 0 AND {NOT_ZERO_ADDRESS}")
        .join(compute_current_balances(transfers(events)), "address")
        .withColumn("label", expr("int(current_balance * 2 <= balance)"))
    )
    features_df, train_df = _prepare_model_inputs(holders)
    if train_df is None:
        scored = features_df.withColumn("prediction", lit(0.5))
    else:
        # A regression forest averages the 0/1 labels, so its prediction is the exit probability.
        regressor = RandomForestRegressor(
            numTrees=40, maxDepth=7, minInstancesPerNode=5, seed=SEED
        )
        scored = regressor.fit(train_df).transform(features_df)
    return scored.selectExpr(
        "address", "held_out", "label = 1 AS exited", "prediction AS exit_score"
    )


def _prepare_model_inputs(accounts: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Return model inputs for all accounts, and the training subset (None if it is empty)."""
    is_training_row = expr("label IS NOT NULL AND NOT held_out")
    flagged = accounts.withColumn("held_out", is_holdout(col("address")))
    staged = stage(flagged, examples=count_if(is_training_row))
    features_df = staged.frame.select(
        "address", "held_out", "label", assemble_feature_vector()
    )
    if not staged.measures["examples"]:
        return features_df, None
    # Random forests sample by row position, so reproducibility needs fixed partitioning and order.
    num_partitions = max(
        MIN_PARTITIONS, staged.measures["examples"] // EXAMPLES_PER_PARTITION
    )
    return features_df, features_df.filter(is_training_row).repartition(
        num_partitions, "address"
    ).sortWithinPartitions("address")

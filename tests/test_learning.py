"""Evaluate models on held-out accounts and synthetic cases with known outcomes."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import coalesce, col, get_json_object, lit, when

from chaintally.abi import DELEGATE_CHANGED, TRANSFER
from chaintally.learning.anomalies import score_unusual_transfers
from chaintally.learning.features import is_holdout
from chaintally.learning.recommend import recommend_delegates
from chaintally.learning.segments import SEGMENT_FEATURES, segment_holders
from chaintally.learning.supervised import CLASSES, classify_accounts
from chaintally.plans import estimates
from chaintally.plans.defaults import stored_events
from chaintally.sources.tables import read_tables
from tests.small_ledger import A, B, X, Y, Z
from tests.support import address, fetch_duckdb_rows, create_events_df, rows


def compute_roc_auc(scores, labels) -> float:
    """Compute pairwise ROC AUC, requiring at least 50 positive and 50 negative examples."""
    score_diffs = np.subtract.outer(scores[labels].values, scores[~labels].values)
    assert min(score_diffs.shape) >= 50
    return np.mean(np.sign(score_diffs)) / 2 + 0.5


def test_account_classifier_holdout_accuracy(spark, sample_dir):
    true_labels = dict(
        fetch_duckdb_rows(
            sample_dir,
            f"""SELECT lower(address), min(category) FROM account_labels GROUP BY 1
                HAVING count(DISTINCT category) = 1 AND min(category) IN {CLASSES}""",
        )
    )
    predictions = estimates.classify_accounts(spark, sample_dir).collect()
    accounts_sql = "SELECT address FROM balances WHERE address NOT IN (FROM services)"
    assert sorted(row[:1] for row in predictions) == fetch_duckdb_rows(
        sample_dir, accounts_sql
    )
    assert all(
        row.predicted in CLASSES and 0 <= row.confidence <= 1 for row in predictions
    )
    holdout = [
        row for row in predictions if row.held_out and row.address in true_labels
    ]
    is_correct = [row.predicted == true_labels[row.address] for row in holdout]
    assert len(is_correct) >= 100 and np.mean(is_correct) >= 0.8


def test_holdout_labels_do_not_leak_into_predictions(spark, untidy_dir):
    events_df, labels_df = read_tables(
        spark, untidy_dir, "chain_events", "account_labels"
    )
    is_holdout_label = is_holdout(col("address")) & col("category").isin(*CLASSES)
    relabeled_df = labels_df.withColumn(
        "category", when(is_holdout_label, "bot").otherwise(col("category"))
    )
    assert rows(classify_accounts(events_df, labels_df)) == rows(
        classify_accounts(events_df, relabeled_df)
    )


def test_holder_exit_model_holdout_auc(spark, large_sample_dir):
    predictions = estimates.predict_holder_exit(spark, large_sample_dir).toPandas()
    assert sorted(zip(predictions.address, predictions.exited)) == fetch_duckdb_rows(
        large_sample_dir,
        """SELECT address, 2 * sum(change) <= sum(change) FILTER (early)
           FROM (SELECT *, block_number <= (SELECT max(block_number) - 2600000 FROM chain_events)
                 AS early FROM entries)
           GROUP BY address HAVING sum(change) FILTER (early) > 0""",
    )
    assert predictions.exit_score.between(0, 1).all()
    holdout = predictions[predictions.held_out]
    assert compute_roc_auc(holdout.exit_score, holdout.exited) >= 0.7


def test_segmentation_converges_with_low_inertia(spark, sample_dir):
    assignments = estimates.segment_holders(spark, sample_dir).toPandas()
    assert sorted(zip(assignments.address)) == fetch_duckdb_rows(
        sample_dir, "SELECT address FROM holders"
    )
    points = np.log1p(assignments[list(SEGMENT_FEATURES)].to_numpy(float))
    points = (points - points.mean(0)) / points.std(0)
    centroids = np.array(
        [points[assignments.segment == segment].mean(0) for segment in range(8)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(2)
    assert (
        distances[range(len(assignments)), assignments.segment].sum()
        <= 0.45 * (points**2).sum()
    )
    assert np.mean(distances.argmin(1) == assignments.segment) >= 0.95


@pytest.mark.parametrize("balances", [[5], [5, 5, 5], [5, 5, 10**20]])
def test_identical_holders_share_a_segment(spark, balances):
    mints = [
        (1, n, TRANSFER, Z, address(n + 1), value) for n, value in enumerate(balances)
    ]
    assignments = segment_holders(create_events_df(spark, mints)).collect()
    assert len(assignments) == len(balances)
    distinct_count = len(set(balances))
    assert (
        len({row.segment for row in assignments})
        == len({row[1:] for row in assignments})
        == distinct_count
    )


def test_recommends_delegate_chosen_by_holders_with_same_funder(spark):
    entries = []
    for funder, delegate, start_id in ((A, X, 100), (B, Y, 200)):
        members = [address(start_id + n) for n in range(12)]
        entries += [(TRANSFER, funder, member, 10) for member in members]
        entries += [(DELEGATE_CHANGED, member, Z, delegate) for member in members[1:]]
    entries += [(DELEGATE_CHANGED, address(201), Y, Z), (TRANSFER, A, address(300), 0)]
    recommendations_df = recommend_delegates(
        create_events_df(spark, [(1, n, *e) for n, e in enumerate(entries)])
    )
    top_ranked_df = recommendations_df.where("suggestion_rank = 1").select(
        "address", "delegate_address", "circle"
    )
    assert rows(top_ranked_df) == [
        (address(100), X, A),
        (address(200), Y, B),
        (address(201), Y, B),
    ]


def test_recommendations_outperform_popularity_baseline_on_holdout(
    spark, large_sample_dir
):
    sql = f"""SELECT delegator, delegate, balance > 0 FROM delegations
              WHERE delegate NOT IN (delegator, '{Z}')"""
    delegations = fetch_duckdb_rows(large_sample_dir, sql)
    holdout = [row for row in delegations if row[0][-1] in "0123"]
    top_delegates = dict(
        Counter(row[1] for row in set(delegations) - set(holdout)).most_common(3)
    )
    delegator = coalesce(get_json_object("args", "$.delegator"), lit("f"))
    train_df = stored_events(spark, large_sample_dir).where(~is_holdout(delegator))
    recommendations = set(
        rows(
            recommend_delegates(train_df, min_balance=0).select(
                "address", "delegate_address"
            )
        )
    )

    def compute_lift(records) -> float:
        return sum(r[:2] in recommendations for r in records) / sum(
            r[1] in top_delegates for r in records
        )

    assert compute_lift(holdout) > 1.25
    assert compute_lift([row for row in holdout if row[2]]) > 1


def test_injected_theft_has_highest_anomaly_score(spark):
    rng = random.Random(6)
    users = [address(n) for n in range(100, 120)]
    merchant = address(50)
    attacker = address(66)
    token_unit = 10**18
    entries = [
        (1, n, TRANSFER, Z, user, 1_000 * token_unit) for n, user in enumerate(users)
    ]
    entries += [
        (100 * week + rng.randrange(50), n, TRANSFER, user, merchant, 5 * token_unit)
        for week in range(1, 11)
        for n, user in enumerate(users)
    ]
    edge_cases = [
        (1200, 0, TRANSFER, merchant, merchant, 0),
        (1200, 1, TRANSFER, address(7), merchant, 1),
    ]
    theft = (90_000, 0, TRANSFER, users[3], attacker, 950 * token_unit)
    scored = score_unusual_transfers(
        create_events_df(spark, [*entries, *edge_cases, theft])
    ).collect()
    assert len(scored) == len(entries) + 3 and all(
        0 <= row.score < 100 for row in scored
    )
    assert max(scored, key=lambda row: row.score).to_address == attacker


def test_transfers_to_scam_accounts_score_high_without_labels(spark, large_sample_dir):
    sql = "SELECT lower(address) FROM account_labels WHERE category = 'scam'"
    scored = estimates.score_unusual_transfers(spark, large_sample_dir).toPandas()
    is_scam = scored.to_address.isin(
        [account for (account,) in fetch_duckdb_rows(large_sample_dir, sql)]
    )
    assert compute_roc_auc(scored.score, is_scam) >= 0.9

"""Compare operators with brute-force implementations and check their physical plans."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from chaintally import filesystem
from chaintally.operators import joins, running, small
from chaintally.operators.concurrent import run_concurrently
from chaintally.operators.keyed import first_per_key, last_per_key
from chaintally.operators.ordering import number_rows, rank_by_amount, top_ranked
from chaintally.operators.periods import Periods
from chaintally.operators.small import collect_small, literal_table
from chaintally.operators.staging import stage
from chaintally.plans.catalog import all_plans
from tests.support import get_executed_plan, sort_records, rows

SERIES_SCHEMA = "key string, block_number bigint, id bigint, value bigint"


@pytest.fixture(scope="module")
def series() -> list[tuple]:
    """Generate skewed rows: about half share one hot key, and about a third have a null value."""
    rng = random.Random(3)
    return [
        (
            rng.choice(["hot", f"k{rng.randrange(200)}"]),
            rng.randrange(-3_000, 60_000),
            row_id,
            rng.choice([None, 7, rng.randrange(-50, 50)]),
        )
        for row_id in range(4_000)
    ]


def max_partition_fraction(df) -> float:
    sizes = Counter(
        row[-1] for row in df.withColumn("part", spark_partition_id()).collect()
    )
    return max(sizes.values()) / sizes.total()


@pytest.mark.parametrize("backwards", [False, True])
def test_running_aggregates_match_brute_force(spark, series, as_if_large, backwards):
    totals = Counter()
    seen = defaultdict(list)
    expected = []
    for key, _, _, value in series:
        totals[key] += value or 0
    for key, block, row_id, value in sorted(
        series, key=lambda row: row[:3], reverse=backwards
    ):
        preceding = [v for v in seen[key] if v is not None]
        seen[key].append(value)
        window = preceding + [value] * (value is not None)
        first_last_prev = [
            (window or [None])[0],
            (window or [None])[-1],
            (preceding or [None])[-1],
        ]
        expected.append(
            (
                key,
                block,
                row_id,
                value,
                sum(window),
                len(seen[key]),
                totals[key],
                *first_last_prev,
            )
        )

    result_df = (running.accumulate_backwards if backwards else running.accumulate)(
        literal_table(spark, series, SERIES_SCHEMA),
        ["key"],
        ["block_number", "id"],
        total=running.total("value"),
        position=running.running_row_number(),
        overall=running.total_per_key("value"),
        earliest=running.first_non_null("value"),
        latest=running.last_non_null("value"),
        previous=running.previous_non_null("value"),
    )
    assert rows(result_df) == sort_records(expected)
    assert max_partition_fraction(result_df) < 0.25


def test_salted_join_distributes_hot_key_across_partitions(spark, series, as_if_large):
    facts_df = literal_table(spark, series, SERIES_SCHEMA)
    lookup = stage(
        literal_table(spark, [("hot", 1), ("k1", 2), ("none", 3)], "key string, n int")
    )
    for how in ("left", "inner", "left_semi", "left_anti"):
        assert rows(joins.join_dimension(facts_df, lookup, ["key"], how)) == rows(
            facts_df.join(lookup.frame, "key", how)
        )
    assert (
        max_partition_fraction(joins.join_dimension(facts_df, lookup, ["key"])) < 0.25
    )


def test_row_numbers_are_consecutive_and_restart_per_key(spark, series, as_if_large):
    numbered_df = number_rows(
        literal_table(spark, series, SERIES_SCHEMA),
        ["block_number", "id"],
        "n",
        ["key"],
    )
    counts, expected = Counter(), []
    for row in sorted(series, key=lambda row: row[:3]):
        counts[row[0]] += 1
        expected.append((*row, counts[row[0]]))
    assert rows(numbered_df) == sort_records(expected)


def test_ranking_distributes_ties_across_partitions(spark, series, as_if_large):
    positive_rows = [row for row in series if row[3] and row[3] > 0]
    ranked_df = rank_by_amount(
        literal_table(spark, positive_rows, SERIES_SCHEMA), "value", "id"
    )
    expected = [
        row[2] for row in sorted(positive_rows, key=lambda row: (-row[3], row[2]))
    ]
    assert [row.id for row in ranked_df.orderBy("rank").collect()] == expected
    assert max_partition_fraction(ranked_df) < 0.55


def test_deduplicates_to_first_or_last_row_per_key(spark):
    df = literal_table(
        spark, [("a", 2, 1, None), ("a", 1, 2, 5), ("b", 1, 3, 6)], SERIES_SCHEMA
    )
    first_rows_df = first_per_key(df, ["key"], ["block_number"], count_as="n")
    assert rows(first_rows_df) == [("a", 1, 2, 5, 2), ("b", 1, 3, 6, 1)]
    assert rows(last_per_key(df, ["key"], ["block_number"])) == [
        ("a", 2, 1, None),
        ("b", 1, 3, 6),
    ]


@pytest.mark.parametrize(
    "ends", [[None, 0, 999, 1000, 30_000], [5, 20_000], [-(2**63), 2**63 - 1]]
)
def test_block_range_join_bounds_are_inclusive(spark, series, ends):
    ranges = [(low, high) for low in ends for high in ends]
    joined_df = joins.join_block_ranges(
        literal_table(spark, series, SERIES_SCHEMA),
        literal_table(spark, ranges, "from_block bigint, to_block bigint"),
    )
    assert rows(joined_df.select("id", "from_block", "to_block")) == sort_records(
        (row_id, low, high)
        for _, block, row_id, _ in series
        for low, high in ranges
        if (low is None or low <= block) and (high is None or block <= high)
    )


@pytest.mark.parametrize("closings", [[], [5], [3, 3, 7, 8], list(range(0, 16, 2))])
def test_assigns_block_to_first_period_closing_at_or_after_it(spark, closings):
    periods = Periods(literal_table(spark, zip(closings), "closing_block bigint"))
    assigned_df = periods.assign(spark.range(-1, 20).toDF("block_number"))
    assert dict(assigned_df.collect()) == {
        block: sum(closing_block < block for closing_block in closings)
        for block in range(-1, 20)
        if closings and block <= closings[-1]
    }


def test_collect_small_rejects_oversized_table(spark, monkeypatch):
    monkeypatch.setattr(small, "MAX_PARAMETER_ROWS", 5)
    with pytest.raises(ValueError, match="More than 5 tokens"):
        collect_small(spark.range(6), "tokens")


def test_stage_writes_to_checkpoint_directory(spark):
    staged = stage(spark.range(10), top=F.max("id"))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert (staged.rows, staged.measures) == (10, {"top": 9})
    assert all(
        checkpoint_dir.removeprefix("file:") in path
        for path in staged.frame.inputFiles()
    )


def test_scratch_scope_deletes_only_its_own_tables(spark):
    unscoped = stage(spark.range(3))
    with filesystem.scratch_scope(spark):
        [scoped] = run_concurrently(spark, lambda: stage(spark.range(3)))
    assert not any(filesystem.exists(spark, path) for path in scoped.frame.inputFiles())
    assert unscoped.frame.count() == 3


def test_top_n_limit_is_applied_before_shuffle(spark, series):
    df = literal_table(spark, series, SERIES_SCHEMA)
    assert "TakeOrderedAndProject" in get_executed_plan(
        top_ranked(df, ["id"], 1000, "n")
    )
    per_key_plan = get_executed_plan(top_ranked(df, ["id"], 1000, "n", ["key"]))
    assert re.search(r"WindowGroupLimit .* Partial", per_key_plan)


@pytest.mark.parametrize(
    "name",
    [
        "top_1000_holders",
        "account_statements",
        "overdrawn_accounts",
        "holding_periods",
        "round_trip_transfers",
    ],
)
def test_transfers_are_scanned_and_parsed_once(spark, sample_dir, name):
    plan = get_executed_plan(all_plans()[name](spark, sample_dir))
    assert plan.count("FileScan") == plan.count("Generate json_tuple") == 1
    assert "EqualTo(event_type,Transfer)" in plan
    assert not re.search("Python|Cartesian|NestedLoop|transaction_hash", plan)

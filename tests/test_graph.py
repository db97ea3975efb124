"""Test graph algorithms against brute force and on worst cases for hop-by-hop traversal."""

import itertools
import random
from collections import Counter, defaultdict

import pytest

from chaintally.abi import TRANSFER
from chaintally.graph import cycles, taint
from chaintally.graph.components import find_weakly_connected_components
from chaintally.graph.forests import resolve_roots
from chaintally.graph.pagerank import compute_account_pagerank
from chaintally.operators.small import literal_table
from chaintally.operators.staging import stage
from chaintally.plans.defaults import stored_events
from tests.support import address, fetch_duckdb_rows

PAYMENTS_SQL = """SELECT sender, receiver, value::DOUBLE FROM payments
              WHERE $zero_address NOT IN (sender, receiver)"""


def to_component_sets(node_labels) -> set[frozenset]:
    components = defaultdict(set)
    for node, label in node_labels:
        components[label].add(node)
    return set(map(frozenset, components.values()))


def create_staged_edges(spark, edges):
    return stage(literal_table(spark, edges, "src bigint, dst bigint"))


def reference_pagerank(payments, iterations):
    accounts = {account for payment in payments for account in payment[:2]}
    out_weights = Counter()
    for sender, _, value in payments:
        out_weights[sender] += value
    scores = dict.fromkeys(accounts, 1 / len(accounts))
    for _ in range(iterations):
        dangling_mass = sum(
            score for account, score in scores.items() if account not in out_weights
        )
        contribs = dict.fromkeys(accounts, dangling_mass / len(accounts))
        for sender, receiver, value in payments:
            contribs[receiver] += scores[sender] * value / out_weights[sender]
        scores = {
            account: 0.15 / len(accounts) + 0.85 * contribs[account]
            for account in accounts
        }
    return scores


def test_pagerank_with_split_hubs_matches_reference(spark, untidy_dir, as_if_large):
    actual = dict(
        compute_account_pagerank(
            stored_events(spark, untidy_dir), iterations=3
        ).collect()
    )
    assert actual == pytest.approx(
        reference_pagerank(fetch_duckdb_rows(untidy_dir, PAYMENTS_SQL), 3), rel=1e-10
    )


def test_weakly_connected_components_of_long_path_and_star(spark):
    nodes = random.Random(4).sample(range(3_000), 3_000)
    path = nodes[:2_000]
    star = nodes[2_000:-1]
    isolated = nodes[-1:]
    edges = [*itertools.pairwise(path), *((leaf, star[0]) for leaf in star[1:])]
    components = find_weakly_connected_components(
        stage(spark.range(3_000).toDF("node")), create_staged_edges(spark, edges)
    )
    actual = to_component_sets(components.frame.select("node", "label").collect())
    assert actual == set(map(frozenset, [path, star, isolated]))


def test_strongly_connected_components_match_mutual_reachability(spark):
    rng = random.Random(5)
    nodes = rng.sample(range(200), 200)
    local_edges = [
        (a, a + rng.choice([-2, -1, 1, 2, 3]))
        for a in rng.choices(range(2, 140), k=230)
    ]
    ring_edges = [(a, a + 1) for a in range(140, 199)] + [(199, 145)]
    edges = {(nodes[a], nodes[b]) for a, b in local_edges + ring_edges}
    reachable = {a: {b for source, b in edges if source == a} for a in nodes}
    for via, a in itertools.product(nodes, nodes):
        if via in reachable[a]:
            reachable[a] |= reachable[via]
    expected = {
        frozenset(b for b in reachable[a] if a in reachable[b])
        for a in nodes
        if a in reachable[a]
    }
    actual = cycles.find_strongly_connected_components(
        create_staged_edges(spark, edges)
    ).frame.collect()
    assert len(expected) > 5 and to_component_sets(actual) == expected


def test_resolve_roots_handles_long_chain_and_cycles(spark):
    tree_edges = [(f"n{n}", f"n{n - 1}") for n in range(1, 1_500)] + [
        ("root", None),
        ("child", "root"),
    ]
    cyclic_edges = [
        ("a", "b"),
        ("b", "a"),
        ("c", "d"),
        ("d", "e"),
        ("e", "c"),
        ("tail", "c"),
    ]
    roots = resolve_roots(
        literal_table(spark, tree_edges + cyclic_edges, "address string, parent string")
    )
    resolved = {
        row.address: (row.root, row.depth)
        for row in roots.frame.filter("ends").collect()
    }
    expected_chain = {f"n{n}": ("n0", n) for n in range(1, 1_500)}
    assert resolved == expected_chain | {"root": ("root", 0), "child": ("root", 1)}


def compute_arrivals_from_zero(spark, payments):
    """Return Spark and single-pass reference arrival times for (src, dst, value) payments."""
    expected = {0: -1}
    for step, (src, dst, _) in enumerate(payments):
        if src in expected:
            expected.setdefault(dst, step)
    edges = [(*payment, step, 7 * step) for step, payment in enumerate(payments)]
    schema = "src int, dst int, value int, moment bigint, block_number bigint"
    seeds_df = literal_table(spark, [(0, -1)], "src int, since bigint")
    arrivals = taint.compute_earliest_arrivals(
        stage(literal_table(spark, edges, schema)), seeds_df
    )
    return dict(arrivals.frame.collect()), expected


def test_earliest_arrival_prefers_earlier_path_over_shorter_path(spark):
    long_path = [(n, n + 1, 1) for n in range(12)]
    payments = [*long_path, (13, 14, 1), (12, 13, 1), (0, 12, 1), (13, 0, 1)]
    actual, expected = compute_arrivals_from_zero(spark, payments)
    assert actual == expected and 13 in actual and 14 not in actual


def test_traces_laundering_chain_across_thousands_of_hops(spark):
    rng, payments = random.Random(7), []
    for n in range(3_000):
        side_account, payer, payee = rng.sample(range(5_000, 9_000), 3)
        payments += rng.sample(
            [(n, n + 1, 10_000 - n), (n, side_account, 1), (payer, payee, 5)], 3
        )
    actual, expected = compute_arrivals_from_zero(spark, payments)
    assert actual == expected and 3_000 in actual


def test_larger_decoy_payments_do_not_slow_convergence(spark, monkeypatch):
    calls, original_spread = [], taint._spread
    monkeypatch.setattr(
        taint, "_spread", lambda *args: calls.append(1) or original_spread(*args)
    )
    payments = [hop for n in range(200) for hop in ((n, n + 1, 1), (n, 1_000 + n, 99))]
    actual, expected = compute_arrivals_from_zero(spark, payments)
    assert actual == expected and len(actual) == 401 and len(calls) <= 8

from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from chaintally.llm import dart_minhash, plans
from chaintally.llm.linking import BlockSize
from chaintally.llm.near_dedup import drop_near_duplicates, near_duplicates
from tests.llm.corpus import (
    make_documents,
    apply_random_edits,
    brute_force_clusters,
    edge_case_rows,
    random_text,
    with_clashing_columns,
)
from tests.support import sort_records, rows


def brute_force_near_dedup(records: list[tuple]) -> list[tuple]:
    clusters = brute_force_clusters(text for _, text in records)
    ids_by_cluster = defaultdict(list)
    for doc_id, text in records:
        ids_by_cluster[clusters[text or ""]].append(doc_id)
    expected = []
    for ids in ids_by_cluster.values():
        ids.sort(key=lambda doc_id: (doc_id is None, doc_id))
        expected += [
            (doc_id, ids[0], len(ids), not rank) for rank, doc_id in enumerate(ids)
        ]
    return sort_records(expected)


def make_adversarial_corpus() -> list[tuple]:
    """Build near-threshold variants, a long transitive chain and texts that share only boilerplate."""
    base = random_text("base", 200)
    boilerplate = random_text("boilerplate", 100)
    variants = [
        base,
        *(apply_random_edits(base, seed, 1 + seed % 7) for seed in range(60)),
    ]
    edited_variants = [apply_random_edits(text, "cousin", 1) for text in variants[::6]]
    words = random_text("chain", 400).split()
    chain = [" ".join(words[start : start + 100]) for start in range(0, 300, 10)]
    boilerplate_texts = [
        f"{boilerplate} {random_text(seed, 5 + seed)}" for seed in range(70)
    ]
    boilerplate_variants = [
        apply_random_edits(text, "twin", 2) for text in boilerplate_texts[30::5]
    ]
    edge_cases = [
        "Two  Words",
        "two words",
        "la " * 100,
        "la " * 90,
        "la " * 20,
        base,
        base.upper(),
    ]
    return list(
        enumerate(
            [
                *variants,
                *edited_variants,
                *chain,
                *boilerplate_texts,
                *boilerplate_variants,
                *edge_cases,
            ]
        )
    )


@pytest.mark.parametrize(
    "block", [BlockSize(), BlockSize(sets=8, elements=1000)], ids=["whole", "tiled"]
)
def test_clusters_match_brute_force(spark, block):
    records = make_adversarial_corpus() + edge_case_rows()
    clusters_df = near_duplicates(
        with_clashing_columns(make_documents(spark, records)), block=block
    )
    assert rows(clusters_df) == brute_force_near_dedup(records)


def test_similarity_threshold_is_inclusive(spark):
    words = random_text("edge", 104).split()
    texts = [" ".join(part) for part in (words, words[:84], words[21:])]
    clusters_df = near_duplicates(make_documents(spark, enumerate(texts)))
    assert rows(clusters_df.select("doc_id", "class_id")) == [(0, 0), (1, 0), (2, 2)]


def test_keeps_one_unmodified_row_per_cluster(spark):
    records = make_adversarial_corpus()[::3] + edge_case_rows()
    docs = with_clashing_columns(make_documents(spark, records))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    actual = rows(deduplicated_df)
    assert set(actual) <= set(rows(docs))
    assert [row[0] for row in actual] == [
        row[0] for row in brute_force_near_dedup(records) if row[3]
    ]


def test_empty_input_returns_no_clusters(spark):
    assert rows(near_duplicates(make_documents(spark, []))) == []


def test_sample_matches_brute_force(spark, sample_dir):
    records = rows(
        pq.read_table(f"{sample_dir}/documents.parquet", columns=["doc_id", "text"])
    )
    assert rows(plans.near_duplicates(spark, sample_dir)) == brute_force_near_dedup(
        records
    )


@pytest.mark.parametrize("size, scale", [(1, 1.0), (5, 0.01), (40, 300.0), (5000, 2.0)])
def test_signature_match_rate_approximates_weighted_jaccard(size, scale):
    rng = np.random.default_rng(size)
    weights = scale * rng.uniform(0.05, 1, (2, size))
    elements = np.tile(rng.integers(1 << 63, size=size, dtype=np.uint64), 2)
    left_signature, right_signature, empty_signature = dart_minhash.compute_signatures(
        np.repeat([0, 1], size), elements, weights.ravel(), sets=3, coordinates=4096
    )
    similarity = weights.min(axis=0).sum() / weights.max(axis=0).sum()
    assert (left_signature == right_signature).mean() == pytest.approx(
        similarity, abs=0.03
    )
    assert left_signature.all() and not empty_signature.any()

import pyarrow.parquet as pq
import pytest

from chaintally.llm import plans
from chaintally.llm.decontamination import drop_contaminated, find_contamination
from chaintally.operators.small import literal_table
from tests.llm.corpus import (
    brute_force_contamination,
    make_documents,
    apply_random_edits,
    edge_case_rows,
    random_text,
    with_clashing_columns,
    word_shingles,
)
from tests.support import sort_records, rows

ITEM_SIZES = (5, 6, 9, 14, 20, 21, 37, 60, 150, 700)
BENCHMARK_ITEMS = [
    *((size, random_text(f"item {size}", size)) for size in ITEM_SIZES),
    (None, random_text("nameless item", 30)),
    (1, "too few words here"),
    (2, None),
    (3, ""),
    (4, "again " * 40),
]


def create_benchmark_df(spark, items):
    return literal_table(spark, items, "item_id long, text string")


def make_contaminated_corpus() -> list[tuple]:
    texts = []
    for _, item in BENCHMARK_ITEMS:
        if item:
            words = item.split()
            variants = [item, ", ".join(words).upper(), apply_random_edits(item, 0, 1)]
            variants += [
                " ".join(words[: len(words) * percent // 100])
                for percent in (70, 86, 90)
            ]
            for variant in variants:
                prefix = random_text(len(texts), 7 * len(texts))
                suffix = random_text(f"{len(texts)}+", 90)
                texts += [variant, f"{prefix} {variant} {suffix}"]
    texts.append(
        f"{random_text('far', 60_000)} {BENCHMARK_ITEMS[3][1]} {random_text('farther', 60_000)} {BENCHMARK_ITEMS[5][1]}"
    )
    return [*enumerate(texts), (0, texts[0]), (None, texts[1]), *edge_case_rows()]


@pytest.mark.parametrize(
    "index_entries", [10**6, 600], ids=["one block", "several blocks"]
)
def test_contamination_matches_brute_force(spark, index_entries):
    records = make_contaminated_corpus()
    items = create_benchmark_df(spark, [*BENCHMARK_ITEMS, BENCHMARK_ITEMS[4]])
    expected = brute_force_contamination(records, BENCHMARK_ITEMS)
    assert any(row[-1] == 0.8 for row in expected)
    docs = with_clashing_columns(make_documents(spark, records))
    assert rows(
        find_contamination(docs, items, index_entries=index_entries)
    ) == sort_records(expected)


def test_detects_item_with_each_shingle_in_a_separate_window(spark):
    items = [(n, random_text(f"scattered {n}", 13 + n)) for n in range(40)]

    def scatter_shingles(item_id: int, item: str) -> str:
        phrases = [" ".join(shingle) for shingle in word_shingles(item.split())]
        return f" {random_text(item_id, 130)} ".join(phrases[len(phrases) // 5 :])

    records = [(item_id, scatter_shingles(item_id, item)) for item_id, item in items]
    expected = brute_force_contamination(records, items)
    assert len(expected) == len(items)
    matches_df = find_contamination(
        make_documents(spark, records), create_benchmark_df(spark, items)
    )
    assert rows(matches_df) == sort_records(expected)


def test_drop_contaminated_preserves_clean_rows_and_schema(spark):
    records = make_contaminated_corpus()
    docs = with_clashing_columns(make_documents(spark, records))
    clean_df = drop_contaminated(
        docs, with_clashing_columns(create_benchmark_df(spark, BENCHMARK_ITEMS))
    )
    contaminated_texts = {
        row[0]
        for row in brute_force_contamination(
            [(text, text) for _, text in records], BENCHMARK_ITEMS
        )
    }
    assert clean_df.dtypes == docs.dtypes
    assert rows(clean_df) == [
        row for row in rows(docs) if row[1] not in contaminated_texts
    ]


def test_handles_empty_documents_or_benchmark(spark):
    docs = make_documents(spark, [(1, BENCHMARK_ITEMS[3][1])])
    assert (
        rows(
            find_contamination(
                make_documents(spark, []), create_benchmark_df(spark, BENCHMARK_ITEMS)
            )
        )
        == []
    )
    assert rows(find_contamination(docs, create_benchmark_df(spark, []))) == []
    assert rows(drop_contaminated(docs, create_benchmark_df(spark, []))) == rows(docs)


def test_sample_matches_brute_force(spark, sample_dir):
    records = rows(
        pq.read_table(f"{sample_dir}/documents.parquet", columns=["doc_id", "text"])
    )
    expected = brute_force_contamination(
        records, rows(pq.read_table(f"{sample_dir}/benchmark.parquet"))
    )
    assert expected and rows(
        plans.benchmark_contamination(spark, sample_dir)
    ) == sort_records(expected)

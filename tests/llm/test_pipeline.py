"""Test that each corpus pipeline stage drops the expected rows from the previous stage's output."""

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from chaintally.operators.staging import stage
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    apply_random_edits,
    edge_case_rows,
    random_text,
)
from tests.support import rows

BENCHMARK_ITEM = random_text("item", 30)
CLEAN_DOCS = [(n, random_text(n, 150)) for n in range(60)]
LOW_QUALITY_DOCS = [
    (100 + n, "!! ".join(random_text(100 + n, 80).upper().split())) for n in range(30)
]
INJECTED_DOCS = [
    (200, CLEAN_DOCS[0][1]),
    (201, apply_random_edits(CLEAN_DOCS[1][1], 0, 1)),
    (202, f"{random_text('before', 100)} {BENCHMARK_ITEM} {random_text('after', 100)}"),
]


def write_corpus(data_dir, records: list[tuple]) -> str:
    labels = [(n, 1) for n, _ in CLEAN_DOCS] + [(n, 0) for n, _ in LOW_QUALITY_DOCS]
    tables = {
        "documents": {
            "doc_id": pa.array([doc_id for doc_id, _ in records], pa.int64()),
            "text": pa.array([text for _, text in records], pa.string()),
            **dict.fromkeys(
                CLASHING_COLUMNS, pa.array(["extra"] * len(records), pa.string())
            ),
        },
        "labels": {
            "doc_id": [n for n, _ in labels],
            "quality": [label for _, label in labels],
        },
        "benchmark": {"item_id": [1], "text": [BENCHMARK_ITEM]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")
    return str(data_dir)


def test_each_stage_removes_expected_documents(spark, tmp_path):
    data_dir = write_corpus(tmp_path, [*CLEAN_DOCS, *LOW_QUALITY_DOCS, *INJECTED_DOCS])
    docs, removed_by_stage = spark.read.parquet(f"{data_dir}/documents.parquet"), {}
    for name, transform in corpus_pipeline.STAGES[:-1]:
        filtered_df = stage(transform(spark, docs, data_dir)).frame
        assert (
            filtered_df.dtypes == docs.dtypes and filtered_df.exceptAll(docs).isEmpty()
        )
        removed_by_stage[name] = {
            doc_id for (doc_id,) in rows(docs.exceptAll(filtered_df).select("doc_id"))
        }
        docs = filtered_df
    assert removed_by_stage == {
        "quality_filter": {doc_id for doc_id, _ in LOW_QUALITY_DOCS},
        "exact_dedup": {0},
        "near_dedup": {201},
        "decontamination": {202},
    }


def test_end_to_end_run_packs_each_retained_document_once(spark, tmp_path):
    data_dir = write_corpus(
        tmp_path, [*CLEAN_DOCS, *LOW_QUALITY_DOCS, *INJECTED_DOCS, *edge_case_rows()]
    )
    packed_df = corpus_pipeline.run(spark, data_dir)
    totals = rows(packed_df.groupBy("doc_id", "doc_tokens").sum("length"))
    assert all(doc_tokens == packed_tokens for _, doc_tokens, packed_tokens in totals)
    retained_ids = {doc_id for doc_id, *_ in totals}
    assert retained_ids & set(range(1000)) == {*range(1, 60), 200}
    assert retained_ids >= {9006, 9020, 9021, None}


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    assert rows(corpus_pipeline.run(spark, write_corpus(tmp_path, []))) == []

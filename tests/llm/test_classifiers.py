"""Test the quality and toxicity classifiers on injected signals, edge cases and holdout labels."""

import shutil
import zlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from chaintally.llm import labelled, plans
from chaintally.llm.hashing import code_points
from chaintally.llm.labelled import SampleLimit, draw_sample, examples
from chaintally.llm.quality import score_quality, train_quality
from chaintally.llm.toxicity import score_toxicity, train_toxicity
from chaintally.operators.small import literal_table
from tests.llm.corpus import (
    make_documents,
    edge_case_rows,
    random_text,
    with_clashing_columns,
)
from tests.support import rows

MODELS = pytest.mark.parametrize(
    "train, score",
    [(train_quality, score_quality), (train_toxicity, score_toxicity)],
    ids=["quality", "toxicity"],
)
PLANS = pytest.mark.parametrize(
    "plan, column, is_held_out",
    [
        (
            plans.quality_scores,
            "quality",
            lambda doc_id: zlib.crc32(b"%d" % doc_id) % 3 == 1,
        ),
        (
            plans.toxicity_scores,
            "toxic",
            lambda doc_id: zlib.crc32(b"%d" % doc_id) % 4 == 2,
        ),
    ],
    ids=["quality", "toxicity"],
)


def create_labels_df(spark, records):
    return literal_table(spark, records, "doc_id long, label int")


def make_text_with_marker(doc_id: int) -> str:
    """Generate random text, appending a synthetic marker word with a unique suffix for odd IDs."""
    return random_text(doc_id, 30) + f" zqwixvy{doc_id} " * (3 * (doc_id % 2))


@MODELS
def test_subword_signal_generalizes_to_unseen_words(spark, train, score):
    records = [*((n, make_text_with_marker(n)) for n in range(200)), *edge_case_rows()]
    docs = with_clashing_columns(make_documents(spark, records))
    labels = [
        *((n, n % 2) for n in range(120)),
        (None, 1),
        (9000, 0),
        (9002, 0),
        (121, None),
    ]
    model = train(docs, create_labels_df(spark, labels), "label")
    scored_rows = rows(score(docs, model).select("doc_id", "text", "score"))
    assert [row[:2] for row in scored_rows] == rows(docs.select("doc_id", "text"))
    assert all(0 <= value <= 1 for *_, value in scored_rows)
    scores = {doc_id: value for doc_id, _, value in scored_rows}
    assert [round(scores[n]) for n in range(120, 200)] == [
        n % 2 for n in range(120, 200)
    ]
    assert scores[9000] == scores[9002]


@MODELS
def test_scores_are_defined_for_empty_or_single_class_training_data(
    spark, train, score
):
    docs = make_documents(spark, [(1, "some text"), (2, None)])
    empty_df = make_documents(spark, [])
    untrained_model = train(empty_df, create_labels_df(spark, []), "label")
    assert rows(score(docs, untrained_model).select("score")) == [(0.5,), (0.5,)]
    assert rows(score(empty_df, untrained_model)) == []
    single_class_model = train(docs, create_labels_df(spark, [(1, 1), (2, 1)]), "label")
    assert all(
        value > 0.9
        for (value,) in rows(score(docs, single_class_model).select("score"))
    )


def test_examples_exclude_invalid_labels(spark):
    docs = make_documents(spark, [*enumerate("abcde"), (5, None), (None, "f")])
    labels = [
        (0, 1),
        (0, 1),
        (1, 0),
        (1, 1),
        (2, None),
        (3, 7),
        (5, 0),
        (None, 1),
        (8, 1),
    ]
    examples_df = examples(docs, create_labels_df(spark, labels), "label").frame
    assert rows(examples_df.select("text", "label")) == [("", 0), ("a", 1)]


def test_sampling_respects_row_and_byte_limits(spark):
    docs = make_documents(
        spark, [(n, "x" * (1000 if n < 5 else 10)) for n in range(50)]
    )
    training_examples = examples(
        docs, create_labels_df(spark, [(n, 1) for n in range(50)]), "label"
    )
    assert (
        draw_sample(training_examples, SampleLimit(rows=7, text_bytes=10**6)).count()
        == 7
    )
    sizes = draw_sample(training_examples, SampleLimit(rows=50, text_bytes=95)).select(
        "size"
    )
    assert rows(sizes) == [(10,)] * 9


def test_ngram_counts_are_independent_of_window_size(monkeypatch):
    texts = ["", "a", random_text(1, 40), "ab", random_text(2, 9)]

    def count_ngrams() -> Counter:
        batches = labelled.character_ngrams(*code_points(texts), (3, 6), 22)
        return Counter(
            pair
            for text_indices, buckets in batches
            for pair in zip(text_indices, buckets)
        )

    expected = count_ngrams()
    assert expected.total() == sum(
        max(len(text) + 3 - n, 0) for text in texts for n in (3, 6)
    )
    for window_size in (1, 7, 64):
        monkeypatch.setattr(labelled, "_WINDOW_CHARACTERS", window_size)
        assert count_ngrams() == expected


@PLANS
def test_holdout_recall_is_high_for_both_classes(
    spark, large_sample_dir, plan, column, is_held_out
):
    labels = pq.read_table(f"{large_sample_dir}/labels.parquet").to_pandas()
    predictions = plan(spark, large_sample_dir).toPandas()
    assert list(predictions.held_out) == list(predictions.doc_id.map(is_held_out))
    holdout = predictions[predictions.held_out].merge(labels, on="doc_id")
    for label in (0, 1):
        assert (holdout.predicted[holdout[column] == label] == label).mean() > 0.9


@PLANS
def test_holdout_labels_do_not_leak_into_training(
    spark, sample_dir, tmp_path, plan, column, is_held_out
):
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pandas()
    labels[column] ^= labels.doc_id.map(is_held_out)
    pq.write_table(pa.table(labels), tmp_path / "labels.parquet")
    shutil.copy(f"{sample_dir}/documents.parquet", tmp_path)
    scores = [
        [row[2] for row in rows(plan(spark, data_dir))]
        for data_dir in (sample_dir, tmp_path)
    ]
    assert scores[0] == pytest.approx(scores[1])

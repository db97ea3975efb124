import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from chaintally.llm import plans
from chaintally.llm.prefix_doubling import find_repeated_spans
from chaintally.llm.repeats import remove_repeats
from chaintally.operators.small import literal_table
from chaintally.operators.staging import stage
from tests.llm.corpus import (
    make_documents,
    apply_random_edits,
    edge_case_rows,
    random_text,
    with_clashing_columns,
)
from tests.support import sort_records, rows


def brute_force_remove_repeats(records: list[tuple], length: int) -> list[tuple]:
    """Return each row's ID, removed spans and retained bytes by counting every byte window."""
    texts = [(text or "").encode() for _, text in records]
    window_counts = Counter(
        text[i : i + length] for text in texts for i in range(len(text) - length + 1)
    )
    results = []
    for (doc_id, _), text in zip(records, texts):
        repeat_mask = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if window_counts[text[i : i + length]] > 1:
                repeat_mask[i : i + length] = True
        spans = [run.span() for run in re.finditer(b"\1+", repeat_mask.tobytes())]
        results.append(
            (doc_id, spans, np.frombuffer(text, np.uint8)[~repeat_mask].tobytes())
        )
    return sort_records(results)


def removed(docs, *args, **kwargs) -> list[tuple]:
    results = remove_repeats(docs, *args, **kwargs).collect()
    return sort_records(
        (r.doc_id, [tuple(span) for span in r.removed], bytes(r.kept)) for r in results
    )


def test_removes_exactly_the_bytes_of_repeated_strings(spark):
    letters = "".join(random.Random(0).choices("abcdefgh", k=1000))
    base = random_text("base", 400)
    texts = [
        *(f"{delimiter}{letters[:200]}{delimiter}" for delimiter in "12"),
        *(f"{delimiter}{letters[200:399]}{delimiter}" for delimiter in "34"),
        # The next two texts would duplicate the third if matches could cross document boundaries.
        letters[400:550],
        letters[550:700],
        letters[400:700],
        f"é{letters[700:]}é-è{letters[700:]}è",
        "q" * 200,
        "r" * 201,
        "short and repeated",
        "short and repeated",
        *(apply_random_edits(base, seed, 6) for seed in range(20)),
    ]
    records = [*enumerate(texts), *edge_case_rows()]
    actual = removed(with_clashing_columns(make_documents(spark, records)))
    assert actual == brute_force_remove_repeats(records, 200)
    spans = {doc_id: spans for doc_id, spans, _ in actual}
    assert [spans[i] for i in (0, 2, 6, 8, 9, 10)] == [
        [(1, 201)],
        [],
        [],
        [],
        [(0, 201)],
        [],
    ]
    assert spans[7] == [(2, 303), (307, 608)]


@pytest.mark.parametrize("length", [1, 7, 13, 29])
def test_small_blocks_and_ranges_match_brute_force(spark, length):
    rng = random.Random(length)
    fragments = ["".join(rng.choices("ab\0", k=rng.randint(1, 25))) for _ in range(12)]
    records = [
        (i, "".join(rng.choices(fragments, k=i)) + chr(99 + i)) for i in range(25)
    ]
    actual = removed(
        make_documents(spark, records), length, block_bytes=150, range_pairs=128
    )
    assert actual == brute_force_remove_repeats(records, length)


def test_prefix_doubling_distinguishes_repeats_from_single_byte_variants(spark):
    base = bytes(random.Random(1).choices(range(256), k=200))
    variants = [base[:i] + bytes([base[i] ^ 1]) + base[i + 1 :] for i in range(200)]
    records = [(0, i, 10, string) for i, string in enumerate([base, base, *variants])]
    candidates_df = literal_table(
        spark, records, "fingerprint int, text_id long, start long, bytes binary"
    )
    assert rows(find_repeated_spans(stage(candidates_df), 200, 2000, 512)) == [
        (0, 10, 210),
        (1, 10, 210),
    ]


@pytest.mark.parametrize("records", [[], [(1, random_text(1, 100)), (2, None)]])
def test_corpus_without_repeats_is_unchanged(spark, records):
    assert removed(make_documents(spark, records)) == brute_force_remove_repeats(
        records, 200
    )


def test_sample_matches_brute_force(spark, sample_dir):
    records = rows(
        pq.read_table(f"{sample_dir}/documents.parquet", columns=["doc_id", "text"])
    )
    expected = []
    for doc_id, spans, retained_bytes in brute_force_remove_repeats(records, 200):
        removed_length = sum(end - start for start, end in spans)
        digest = hashlib.sha256(retained_bytes).hexdigest()
        expected.append(
            (
                doc_id,
                len(retained_bytes) + removed_length,
                removed_length,
                len(spans),
                digest,
            )
        )
    assert rows(plans.repeated_passages(spark, sample_dir)) == sort_records(expected)


def test_large_duplicate_groups_do_not_skew_partitions(spark, as_if_large):
    records = list(enumerate([random_text("copied", 60)] * 600 + [None] * 600))
    result_df = remove_repeats(make_documents(spark, records, partitions=12))
    tasks_df = result_df.selectExpr(
        "size(removed) AS spans", "kept", "spark_partition_id() AS task"
    )
    partition_counts = rows(tasks_df.groupBy(*tasks_df.columns).count())
    assert {row[:2] for row in partition_counts} == {(0, b""), (1, b"")}
    assert (
        sum(row[-1] for row in partition_counts) == 1200
        and max(row[-1] for row in partition_counts) <= 300
    )

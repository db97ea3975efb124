import hashlib
from collections import Counter, defaultdict
from itertools import batched

import duckdb
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from chaintally.llm import plans
from chaintally.llm.exact_dedup import (
    drop_exact_duplicates,
    exact_duplicates,
    misra_gries,
)
from tests.llm.corpus import make_documents, edge_case_rows, with_clashing_columns
from tests.support import assert_rows_equal, get_executed_plan, sort_records, rows

TEXTS = [
    *["Hot Text", "HOT TEXT"] * 60,
    "É",
    "é",
    "a ",
    "A",
    "a",
    *map(str, range(100)),
]
RECORDS = [*enumerate(TEXTS), (119, "hot text"), (None, "hot text"), *edge_case_rows()]


def brute_force_exact_dedup(records: list[tuple]) -> list[tuple]:
    ids_by_digest = defaultdict(list)
    for doc_id, text in records:
        normalized = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        ids_by_digest[hashlib.sha256(normalized.encode()).hexdigest()].append(doc_id)
    expected = []
    for digest, ids in ids_by_digest.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id), reverse=True)
        expected += [
            (member_id, ids[0], len(ids), not rank, digest)
            for rank, member_id in enumerate(ids)
        ]
    return sort_records(expected)


@pytest.mark.parametrize("counters", [1, 4, 4096])
def test_result_is_independent_of_heavy_hitter_split(spark, counters):
    docs = with_clashing_columns(make_documents(spark, RECORDS))
    expected = brute_force_exact_dedup(RECORDS)
    assert rows(exact_duplicates(docs, counters)) == expected
    deduplicated_df = drop_exact_duplicates(docs, counters)
    assert deduplicated_df.dtypes == docs.dtypes
    actual = rows(deduplicated_df)
    assert set(actual) <= set(rows(docs))
    assert [row[0] for row in actual] == [row[0] for row in expected if row[3]]


def test_heavy_hitters_are_joined_before_the_shuffle(spark):
    plan = get_executed_plan(
        drop_exact_duplicates(make_documents(spark, RECORDS), counters=4)
    )
    assert plan.index("hashpartitioning(digest") < plan.index("BroadcastHashJoin")


def test_sample_matches_reference_sql(spark, sample_dir):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'"
    )
    expected = pa.table(connection.sql(plans.EXACT_DUPLICATES_SQL))
    assert_rows_equal(plans.exact_duplicates(spark, sample_dir), expected)


def test_empty_input_returns_no_rows(spark):
    docs = make_documents(spark, [])
    assert rows(exact_duplicates(docs)) == rows(drop_exact_duplicates(docs)) == []


@given(
    st.lists(st.integers(0, 12), max_size=200), st.integers(1, 6), st.integers(1, 40)
)
def test_misra_gries_respects_size_and_error_bounds(items, counters, batch_size):
    summary = misra_gries(map(list, batched(items, batch_size)), counters)
    assert len(summary) <= counters
    for item, count in Counter(items).items():
        assert count - len(items) / (counters + 1) <= summary[item] <= count

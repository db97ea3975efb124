import zlib
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from chaintally.llm import plans
from chaintally.llm.sharding import assign_shards, permute, write_shards
from tests.llm.corpus import make_documents, edge_case_rows, with_clashing_columns
from tests.support import sort_records, rows

RECORDS = [
    *((i, f"text {i % 7}") for i in range(100)),
    *[(5, "one row")] * 50,
    *edge_case_rows(),
]


def assert_balanced_and_contiguous(assignments: list[tuple], shards: int) -> None:
    slots = defaultdict(list)
    for shard, slot in assignments:
        slots[shard].append(slot)
    assert set(slots) <= set(range(shards))
    assert all(
        sorted(indices) == list(range(len(indices))) for indices in slots.values()
    )
    sizes = [len(slots[shard]) for shard in range(shards)]
    assert max(sizes) - min(sizes) <= 1


@pytest.mark.parametrize("count", [1, 2, 3, 16, 17, 1000, 10_001])
def test_cycle_walking_produces_permutation(spark, count):
    permuted = rows(spark.range(count).select(permute(col("id"), count, seed=3)))
    assert sorted(position for (position,) in permuted) == list(range(count))


def test_permutation_is_uncorrelated_with_input_and_across_seeds(spark):
    permuted_df = spark.range(5000).select(
        "id", *(permute(col("id"), 5000, s) for s in (0, 1))
    )
    correlations = np.corrcoef(np.array(permuted_df.collect()).T)
    assert np.abs(correlations - np.eye(3)).max() < 0.05


def test_permutes_subset_of_trillion_row_range(spark):
    count = 10**12 + 7
    permuted = rows(
        spark.range(count - 100, count).select(permute(col("id"), count, seed=0))
    )
    assert len(set(permuted)) == 100 and all(
        0 <= position < count for (position,) in permuted
    )


@pytest.mark.parametrize("shards", [7, 500])
def test_assigns_each_row_one_slot_regardless_of_partitioning(spark, shards):
    docs_df, multi_partition_df = (
        with_clashing_columns(make_documents(spark, RECORDS, n)) for n in (1, 5)
    )
    actual = rows(assign_shards(docs_df.withColumn("shard", lit("old")), shards))
    assert actual == rows(assign_shards(multi_partition_df, shards))
    assert sort_records(row[:-2] for row in actual) == rows(docs_df)
    assert_balanced_and_contiguous([row[-2:] for row in actual], shards)


def test_empty_input_produces_no_assignments(spark):
    assert rows(assign_shards(make_documents(spark, []), 4)) == []


def test_writes_one_file_per_shard_in_slot_order(spark, tmp_path):
    write_shards(
        assign_shards(make_documents(spark, RECORDS[:90]), 3), str(tmp_path / "shards")
    )
    files = list(tmp_path.glob("shards/shard=*/*.parquet"))
    assert [pq.read_table(file)["slot"].to_pylist() for file in files] == [
        list(range(30))
    ] * 3


def test_sample_is_distributed_across_all_shards(spark, sample_dir):
    actual = rows(plans.shard_assignments(spark, sample_dir))
    records = rows(
        pq.read_table(f"{sample_dir}/documents.parquet", columns=["doc_id", "text"])
    )
    assert [row[:4] for row in actual] == [
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()), "rows")
        for doc_id, text in records
    ]
    assert_balanced_and_contiguous([row[4:6] for row in actual], plans.SHARDS)

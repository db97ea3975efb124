import math
import os
import random
import zlib
from collections import Counter, defaultdict
from functools import cache, partial
from pathlib import Path
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from chaintally.llm import plans
from chaintally.llm.cutting_stock import plan_bins, plan_cuts, solve_relaxation
from chaintally.llm.packing import (
    build_sequences,
    tokenize_and_split,
    pack_documents,
    pack_pieces,
)
from chaintally.llm.vocabularies import WORD_TOKENIZER, Encoder
from chaintally.operators.small import literal_table
from tests.llm.corpus import (
    make_documents,
    edge_case_rows,
    random_text,
    with_clashing_columns,
)
from tests.support import sort_records, rows


@cache
def tokenizers(name: str = WORD_TOKENIZER) -> tuple[Tokenizer, Encoder]:
    definition = Path(os.environ["TOKENIZER_DIR"], name).read_bytes()
    return Tokenizer.from_buffer(definition), Encoder(definition)


def expected_pieces(records: list[tuple], capacity: int) -> list[tuple]:
    texts = [text or "" for _, text in records]
    encodings = tokenizers()[0].encode_batch(texts, add_special_tokens=False)
    pieces = []
    for (doc_id, _), encoding in zip(records, encodings):
        token_ids = np.array([*encoding.ids, 1], "<u4")
        for start in range(0, len(token_ids), capacity):
            piece = token_ids[start : start + capacity]
            pieces.append(
                (doc_id, start, len(piece), len(token_ids), zlib.crc32(piece.tobytes()))
            )
    return sort_records(pieces)


def validated_fill_ratio(packed_pieces: list[dict], capacity: int) -> float:
    """Assert that each sequence's pieces are contiguous and fit, then return the overall fill ratio."""
    end_offsets = defaultdict(int)
    for piece in sorted(packed_pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == end_offsets[piece["sequence_id"]]
        end_offsets[piece["sequence_id"]] += piece["length"]
    assert (
        sorted(end_offsets) == list(range(len(end_offsets)))
        and max(end_offsets.values()) <= capacity
    )
    return sum(end_offsets.values()) / (capacity * len(end_offsets))


def summarize_pieces(packed_pieces: list[dict]) -> list[tuple]:
    return sort_records(
        (p["doc_id"], p["start"], p["length"], p["doc_tokens"], p["ids_crc32"])
        for p in packed_pieces
    )


@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json"])
@settings(deadline=None, max_examples=200)
@given(
    texts=st.lists(
        st.lists(
            st.sampled_from([*" \n\t\x0b\x1c\xa0'sΣİé7.", "<|endoftext|>"]) | st.text()
        ).map("".join),
        min_size=1,
    )
)
def test_encoder_matches_full_text_tokenization(name, texts):
    tokenizer, encoder = tokenizers(name)
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoder.encode(pa.array(texts)).to_pylist() == expected


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 10**10) | st.integers(1, 5)))
def test_bin_plan_meets_demand_exactly(histogram):
    planned = Counter()
    for items, bins in plan_bins(histogram, 40):
        assert bins > 0 and sum(size * count for size, count in items.items()) <= 40
        planned.update({size: count * bins for size, count in items.items()})
    assert planned == histogram


def test_column_generation_beats_first_fit_decreasing():
    # First fit decreasing needs 11,000 bins here; (51, 26, 23) and (27, 27, 23, 23) fill bins exactly.
    histogram = {51: 6000, 27: 6000, 26: 6000, 23: 12_000}
    assert sum(pattern.bins for pattern in plan_bins(histogram, 100)) == 9000


def test_lp_relaxation_reaches_known_optimum():
    sizes = np.array([14, 31, 36, 45])
    demand = np.array([211, 395, 610, 97])
    _, bins_per_pattern = solve_relaxation(sizes, demand, 100, gap=1e-9)
    assert bins_per_pattern.sum() == pytest.approx(452.25)
    assert sum(p.bins for p in plan_bins(dict(zip(sizes, demand)), 100)) == math.ceil(
        452.25
    )


@pytest.mark.parametrize("capacity", [64, 1001])
def test_every_token_is_packed_exactly_once(spark, capacity):
    records = [*((i, random_text(i, i % 90)) for i in range(300)), *edge_case_rows()]
    pieces = tokenize_and_split(
        with_clashing_columns(make_documents(spark, records)), max_length=capacity
    )
    packed_df = pack_pieces(with_clashing_columns(pieces), capacity)
    actual = packed_df.selectExpr("*", "crc32(ids) AS ids_crc32").toArrow().to_pylist()
    assert summarize_pieces(actual) == expected_pieces(records, capacity)
    assert validated_fill_ratio(actual, capacity) > 0.98


def test_splits_only_sizes_that_cause_excess_padding():
    def compute_cuts(histogram: dict) -> dict:
        return plan_cuts(plan_bins(histogram, 2048), 2048, 0.01)

    assert (
        compute_cuts({1100: 500, 948: 500, 2048: 9})
        == compute_cuts({1100: 1})
        == compute_cuts({})
        == {}
    )
    assert compute_cuts({1100: 500, 2048: 9}) == {1100: [1024, 76]}


@pytest.mark.parametrize(
    "lengths, capacity",
    [
        ([1100], 2048),
        (range(690, 720), 2048),
        ([1500], 2048),
        ([520], 1001),
        ([2051, 2900], 4097),
    ],
)
def test_hard_to_pack_lengths_are_split_without_losing_tokens(spark, lengths, capacity):
    def make_text(length: int) -> str:
        return " ".join(random.Random(length).choices(ascii_lowercase, k=length - 1))

    records = [
        *((i, make_text(lengths[i % len(lengths)])) for i in range(300)),
        (300, None),
    ]
    actual = (
        pack_documents(make_documents(spark, records), capacity=capacity)
        .toArrow()
        .to_pylist()
    )
    assert validated_fill_ratio(actual, capacity) > 0.975
    tokens_by_doc = defaultdict(list)
    for piece in sorted(actual, key=lambda piece: piece["start"]):
        token_ids = np.frombuffer(piece["ids"], "<u4").tolist()
        assert (piece["start"], piece["length"]) == (
            len(tokens_by_doc[piece["doc_id"]]),
            len(token_ids),
        )
        tokens_by_doc[piece["doc_id"]] += token_ids
    encode = partial(tokenizers()[0].encode, add_special_tokens=False)
    assert tokens_by_doc == {
        doc_id: [*encode(text or "").ids, 1] for doc_id, text in records
    }


def test_build_sequences_concatenates_and_pads_pieces(spark):
    packed_df = pack_documents(
        make_documents(spark, [(1, "a b"), (2, None)]), capacity=6
    )
    a, b = tokenizers()[0].encode("a b").ids
    expected_ids = np.array([a, b, 1, 1, 9, 9], "<u4").tobytes()
    assert rows(build_sequences(packed_df, capacity=6, pad_id=9)) == [
        (0, expected_ids, [3, 1])
    ]


def test_empty_input_returns_no_pieces(spark):
    assert rows(pack_documents(make_documents(spark, []))) == []


def test_rejects_piece_exceeding_capacity(spark):
    pieces = literal_table(spark, [(1, 0, 9)], "doc_id long, start long, length long")
    with pytest.raises(ValueError, match="from 1 to 8"):
        pack_pieces(pieces, 8)


def test_sample_is_packed_with_high_fill_ratio(spark, sample_dir):
    actual = plans.packed_pieces(spark, sample_dir).toArrow().to_pylist()
    records = rows(
        pq.read_table(f"{sample_dir}/documents.parquet", columns=["doc_id", "text"])
    )
    assert summarize_pieces(actual) == expected_pieces(records, 2048)
    assert validated_fill_ratio(actual, 2048) > 0.99

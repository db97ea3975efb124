"""Packing tokenized documents into fixed-length sequences, as a cutting-stock problem.

Documents longer than a sequence are split into pieces. Spark counts the pieces by length, a linear
program chooses how to combine lengths, and each piece is assigned to a sequence by its rank among
pieces of the same length. Pieces are split further only if their lengths cannot be combined without
excessive padding. Only the histogram and the plan are held on the driver, and the sequence length
bounds the size of both.
"""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from chaintally.llm.batches import iter_slices
from chaintally.llm.cutting_stock import Pattern, plan_bins, plan_cuts
from chaintally.llm.frames import text_or_empty, unwrap_columns, wrap_columns
from chaintally.llm.vocabularies import WORD_TOKENIZER, Encoder, broadcast_vocabulary
from chaintally.operators.ordering import number_rows
from chaintally.operators.small import literal_table
from chaintally.operators.staging import Staged, stage

SEQUENCE_TOKENS = 2048
END_ID = 1
MAX_PADDING = 0.01
# Number of length classes used for planning. Rounding up wastes about 1.5 of 2048 tokens per piece.
LENGTH_CLASSES = 512
_ENCODE_BATCH_BYTES = 4 << 20
_PIECES_SCHEMA = pa.schema(
    dict.fromkeys(("doc_id", "start", "length", "doc_tokens"), pa.int64())
    | {"ids": pa.binary()}
)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    max_padding: float = MAX_PADDING,
    payload: Column | str = "ids",
) -> DataFrame:
    """Return the rows of ``tokenize_and_split``, assigned to sequences as in ``pack_pieces``.

    If the best plan wastes more than ``max_padding`` of the total capacity plus one sequence, as
    when most documents fill just over half a sequence, the lengths that pack poorly are split
    further. This requires a second pass over the texts. ``payload`` is the column to keep for each
    piece: its ``ids`` or an expression derived from them.
    """

    def build_plan(pieces: DataFrame) -> tuple[Staged, list[Pattern]]:
        return _plan_packing(
            pieces.select("doc_id", "start", "length", "doc_tokens", payload), capacity
        )

    initial_pieces = tokenize_and_split(docs, tokenizer_path, capacity)
    staged_pieces, plan = build_plan(initial_pieces)
    if cuts := plan_cuts(plan, capacity // _length_class_width(capacity), max_padding):
        staged_pieces.free()
        staged_pieces, plan = build_plan(_split_pieces(initial_pieces, cuts, capacity))
    return _apply_packing_plan(staged_pieces, plan)


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    max_length: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize every row, append ``end_id`` and split into pieces of at most ``max_length`` ids.

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids`` (little-endian uint32).
    A null or empty text yields only the end id. Duplicate rows are each processed separately.
    """
    vocabulary_bc = broadcast_vocabulary(
        docs.sparkSession, tokenizer_path, WORD_TOKENIZER
    )
    end_id_bytes = end_id.to_bytes(4, "little")

    def split_document(doc_id: int | None, ids: pa.ListScalar) -> Iterator[tuple]:
        id_bytes = (
            ids.values.to_numpy().astype("<u4", copy=False).tobytes() + end_id_bytes
        )
        for start in range(0, len(ids) + 1, max_length):
            piece = id_bytes[4 * start : 4 * (start + max_length)]
            yield doc_id, start, len(piece) // 4, len(ids) + 1, piece

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder.of(vocabulary_bc)
        for batch in batches:
            pa.default_memory_pool().release_unused()
            doc_ids = iter(batch["doc_id"].to_pylist())
            for texts in iter_slices(batch["text"], _ENCODE_BATCH_BYTES, len(batch)):
                rows = [
                    row
                    for ids in encoder.encode(texts)
                    for row in split_document(next(doc_ids), ids)
                ]
                yield pa.record_batch(list(zip(*rows)), schema=_PIECES_SCHEMA)

    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    return texts.mapInArrow(tokenize_batches, from_arrow_schema(_PIECES_SCHEMA))


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset``, both contiguous from 0, to every piece.

    Pieces need a ``doc_id``, a ``start`` and a ``length`` from 1 to ``capacity``. Within each
    length class they are ranked by id and start; ties get consecutive ranks.
    """
    return _apply_packing_plan(*_plan_packing(pieces, capacity))


def build_sequences(
    packed_df: DataFrame, capacity: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence, with its padded ``ids`` and ordered piece ``lengths``."""
    pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    concatenated = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padded = rpad(concatenated, 4 * capacity, lit(pad_id.to_bytes(4, "little")))
    return (
        packed_df.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id", padded.alias("ids"), col("pieces.length").alias("lengths")
        )
    )


def _length_class_width(capacity: int) -> int:
    return -(-capacity // LENGTH_CLASSES)


def _length_class(capacity: int) -> Column:
    """Return the space the plan reserves for a piece, in units of the length class width."""
    width = _length_class_width(capacity)
    return expr(f"least((length + {width - 1}) div {width}, {capacity // width})")


def _plan_packing(pieces: DataFrame, capacity: int) -> tuple[Staged, list[Pattern]]:
    """Return the wrapped pieces, each with a ``size`` and unique ``tag``, and the packing plan."""
    staged_pieces = stage(
        wrap_columns(
            pieces, size=_length_class(capacity), tag=monotonically_increasing_id()
        ),
        misfits=expr(f"count_if((row.length BETWEEN 1 AND {capacity}) IS NOT TRUE)"),
    )
    if staged_pieces.measures["misfits"]:
        raise ValueError(f"Every piece needs a length from 1 to {capacity}.")
    histogram = dict(staged_pieces.frame.groupBy("size").count().collect())
    return staged_pieces, plan_bins(
        histogram, capacity // _length_class_width(capacity)
    )


def _split_pieces(
    pieces: DataFrame, cuts: Mapping[int, list[int]], capacity: int
) -> DataFrame:
    """Split each piece whose size is in ``cuts`` into those parts, clipped to its actual length."""
    width = _length_class_width(capacity)
    spans = [
        (size, width * offset, width * part_size)
        for size, part_sizes in cuts.items()
        for offset, part_size in zip(accumulate(part_sizes, initial=0), part_sizes)
    ]
    spans_df = literal_table(
        pieces.sparkSession, spans, "size long, skip int, part int"
    )
    return (
        pieces.withColumn("size", _length_class(capacity))
        .join(broadcast(spans_df), "size", "left")
        .fillna({"skip": 0, "part": capacity})
        .where("skip < length")
        .selectExpr(
            "doc_id",
            "start + skip AS start",
            "least(part, length - skip) AS length",
            "doc_tokens",
            "substring(ids, 4 * skip + 1, 4 * part) AS ids",
        )
    )


def _apply_packing_plan(staged_pieces: Staged, plan: Sequence[Pattern]) -> DataFrame:
    # Compute assignments from metadata columns only, so token ids are shuffled at most once.
    metadata_df = staged_pieces.frame.select(
        "size", "row.doc_id", "row.start", "tag", "row.length"
    )
    sequence_window = Window.partitionBy("sequence_id").orderBy(desc("size"), "rank")
    assignments = (
        number_rows(metadata_df, ["doc_id", "start", "tag"], "rank", within=["size"])
        .join(broadcast(_rank_ranges(metadata_df.sparkSession, plan)), "size")
        .where("rank BETWEEN first_rank AND last_rank")
        .withColumn(
            "sequence_id", expr("first_sequence + (rank - first_rank) div per_sequence")
        )
        .withColumn("offset", F.sum("length").over(sequence_window) - col("length"))
    )
    packed_df = staged_pieces.frame.join(
        assignments.select("tag", "sequence_id", "offset"), "tag"
    )
    return unwrap_columns(
        packed_df, sequence_id=col("sequence_id"), offset=col("offset")
    )


def _rank_ranges(spark: SparkSession, plan: Sequence[Pattern]) -> DataFrame:
    """Return the range of piece ranks assigned to each pattern's sequences, for each size."""
    ranges = []
    assigned = Counter()
    first_sequence = 0
    for pattern in plan:
        for size, per_sequence in pattern.items.items():
            first_rank = assigned[size] + 1
            assigned[size] += per_sequence * pattern.bins
            ranges.append(
                (size, first_rank, assigned[size], first_sequence, per_sequence)
            )
        first_sequence += pattern.bins
    schema = "size long, first_rank long, last_rank long, first_sequence long, per_sequence long"
    return literal_table(spark, ranges, schema)

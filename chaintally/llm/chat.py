"""Format conversations as training windows that fit a token budget.

Window boundaries are chosen from prefix sums of per-turn token counts, so turns are never split.
Each later window repeats the initial system turn and recent history as context. The loss mask
excludes repeated turns, so every assistant message is a training target exactly once.
"""

import hashlib
import itertools
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from operator import itemgetter

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, expr, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chaintally.llm import chat_template as template
from chaintally.llm.batches import MAX_SLICE_ROWS
from chaintally.llm.frames import text_or_empty
from chaintally.llm.vocabularies import (
    BYTE_RANKS,
    broadcast_vocabulary,
    byte_encoding,
    count_tokens,
)
from chaintally.operators.joins import join_dimension
from chaintally.operators.keyed import union_by_name
from chaintally.operators.ordering import accumulate_sorted
from chaintally.operators.running import running_row_number
from chaintally.operators.staging import stage

SECTION_TURNS = 256
_WINDOW_SCHEMA = """conv_id long, first_turn long, repeated_turns int, text string,
    loss_spans array<struct<start: long, end: long>>, n_tokens long, over_budget boolean"""
_DIGEST_SCHEMA = """conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,
    formatted_chars long, n_windows long"""


@dataclass(frozen=True)
class WindowBudget:
    """Per-window limits on tokens and history turns. History uses at most half of the tokens."""

    tokens: int = 1024
    history_turns: int = 2


def format_windows(
    turns_df: DataFrame,
    budget: WindowBudget = WindowBudget(),
    ranks_path: str | None = None,
    section_turns: int = SECTION_TURNS,
) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one row per window.

    Each window has its ``text``, ``loss_spans`` (code point offsets, end exclusive), the number of
    leading ``repeated_turns``, and ``first_turn``, the zero-based index of its first new turn.
    Turns are never truncated: an oversized turn gets its own window, flagged ``over_budget``.

    Every input row is a turn, including duplicates. Turns are ordered by ``turn`` (nulls last),
    then by role and text. Null roles and texts are treated as empty, and rows with a null id form
    one conversation. A new window starts every ``section_turns`` turns, so that a long conversation
    can be distributed across tasks.
    """
    if section_turns <= budget.history_turns:
        raise ValueError("A section must be longer than the history.")
    ranks_broadcast = broadcast_vocabulary(
        turns_df.sparkSession, ranks_path, BYTE_RANKS
    )
    schema = to_arrow_schema(StructType.fromDDL(_WINDOW_SCHEMA))

    def format_sections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_encoding(ranks_broadcast.value)
        sections = itertools.groupby(
            _iter_records(batches), itemgetter("conv_id", "section")
        )
        windows = (
            window
            for (_, section), rows in sections
            for window in _build_windows(
                list(rows), section * section_turns, budget, encoding
            )
        )
        return _to_record_batches(windows, schema)

    normalized_df = turns_df.select(
        col("conv_id").cast("long"),
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    return (
        _assign_sections(normalized_df, section_turns, budget.history_turns)
        .repartition("conv_id", "section")
        .sortWithinPartitions("conv_id", "section", "place", *_turn_sort_keys())
        .mapInArrow(format_sections, _WINDOW_SCHEMA)
    )


def compute_conversation_digests(windows: DataFrame) -> DataFrame:
    """Parse windows back into conversations and hash them to verify that formatting is lossless.

    ``turns_sha256`` covers each role and text followed by a newline, and ``loss_sha256`` covers the
    unescaped text in the loss spans. Hashing is sequential, so one task reads all windows of a
    conversation, but it holds only a few in memory at a time.
    """
    schema = to_arrow_schema(StructType.fromDDL(_DIGEST_SCHEMA))

    def hash_conversations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        conversations = itertools.groupby(_iter_records(batches), itemgetter("conv_id"))
        return _to_record_batches(
            itertools.starmap(_compute_conversation_digest, conversations), schema
        )

    sorted_df = windows.repartition("conv_id").sortWithinPartitions(
        "conv_id", "first_turn"
    )
    return sorted_df.mapInArrow(hash_conversations, _DIGEST_SCHEMA)


def choose_spans(
    roles: Sequence[str],
    token_counts: Sequence[int],
    start: int,
    pin_first_turn: bool,
    budget: WindowBudget,
) -> Iterator[tuple[list[int], range]]:
    """Yield the indices of each window's repeated and new turns, beginning at turn ``start``.

    With ``pin_first_turn``, every window begins with turn 0. Windows end on an assistant turn where
    possible, to keep a question with its answer.
    """
    prefix_sums = [0, *itertools.accumulate(token_counts)]
    while start < len(token_counts):
        pinned_turns = [0] if pin_first_turn and start else []
        available_tokens = budget.tokens - (token_counts[0] if pinned_turns else 0)
        history_budget = max(
            0, min(available_tokens // 2, available_tokens - token_counts[start])
        )
        history_start = bisect_left(prefix_sums, prefix_sums[start] - history_budget)
        history_start = max(
            history_start, start - budget.history_turns, len(pinned_turns)
        )
        end = max(
            start + 1,
            bisect_right(prefix_sums, prefix_sums[history_start] + available_tokens)
            - 1,
        )
        if end < len(token_counts):
            end = next(
                (i for i in range(end, start, -1) if roles[i - 1] == "assistant"), end
            )
        yield [*pinned_turns, *range(history_start, start)], range(start, end)
        start = end


def _turn_sort_keys() -> list:
    return [asc_nulls_last("turn"), "role", "text"]


def _assign_sections(
    turns_df: DataFrame, section_turns: int, history_turns: int
) -> DataFrame:
    """Assign each turn a ``section`` and replicate it to later sections that need it as context.

    The turn index ``place`` is only computed for conversations that span multiple sections.
    """
    keyed_df = turns_df.withColumn("conversation", struct("conv_id"))
    long_conversations = stage(
        keyed_df.groupBy("conversation").count().where(col("count") > section_turns)
    )
    single_section_exprs = [*turns_df.columns, "0L AS section", "bigint(NULL) AS place"]
    if not long_conversations.rows:
        return turns_df.selectExpr(*single_section_exprs)
    short_df = join_dimension(
        keyed_df, long_conversations, ["conversation"], "left_anti"
    ).selectExpr(*single_section_exprs)
    numbered_df = accumulate_sorted(
        join_dimension(keyed_df, long_conversations, ["conversation"], "inner"),
        ["conversation"],
        _turn_sort_keys(),
        number=running_row_number(),
    ).withColumn("place", expr("bigint(number) - 1"))
    last_use_expr = f"if(place = 0 AND role = 'system', count, place + {history_turns})"
    sections_expr = f"sequence(place div {section_turns}, least({last_use_expr}, count - 1) div {section_turns})"
    replicated_df = numbered_df.selectExpr(
        *turns_df.columns, f"explode({sections_expr}) AS section", "place"
    )
    return union_by_name(short_df, replicated_df)


def _build_windows(
    rows: list[dict],
    section_start: int,
    budget: WindowBudget,
    encoding: tiktoken.Encoding,
) -> Iterator[dict]:
    roles = [row["role"] for row in rows]
    rendered = [template.render_turn(row["role"], row["text"]) for row in rows]
    content_slice = slice(len(template.TURN_START), -len(template.TURN_END))
    token_counts = [
        template.MARKUP_TOKENS + count_tokens(turn[content_slice], encoding)
        for turn in rendered
    ]
    n_context_turns = sum((row["place"] or 0) < section_start for row in rows)
    pin_first_turn = roles[0] == "system" and not rows[0]["place"]
    for repeated_turns, new_turns in choose_spans(
        roles, token_counts, n_context_turns, pin_first_turn, budget
    ):
        offset = sum(len(rendered[i]) for i in repeated_turns)
        loss_spans = []
        for i in new_turns:
            if roles[i] == "assistant":
                start, end = template.get_text_span(rendered[i])
                loss_spans.append((offset + start, offset + end))
            offset += len(rendered[i])
        n_tokens = sum(token_counts[i] for i in (*repeated_turns, *new_turns))
        yield {
            "conv_id": rows[0]["conv_id"],
            "first_turn": section_start + new_turns.start - n_context_turns,
            "repeated_turns": len(repeated_turns),
            "text": "".join(rendered[i] for i in (*repeated_turns, *new_turns)),
            "loss_spans": loss_spans,
            "n_tokens": n_tokens,
            "over_budget": n_tokens > budget.tokens,
        }


def _compute_conversation_digest(conv_id: int | None, windows: Iterator[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars", "n_windows"), 0)
    for window in windows:
        for role, text in template.parse_turns(window["text"])[
            window["repeated_turns"] :
        ]:
            turns_hash.update(f"{role}\n{text}\n".encode())
            counts["n_turns"] += 1
        for span in window["loss_spans"]:
            target = template.unescape(window["text"][span["start"] : span["end"]])
            loss_hash.update(target.encode())
            counts["loss_chars"] += len(target)
        counts["formatted_chars"] += len(window["text"])
        counts["n_windows"] += 1
    digests = {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
    return {"conv_id": conv_id} | counts | digests


def _iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), MAX_SLICE_ROWS):
            yield from batch.slice(start, MAX_SLICE_ROWS).to_pylist()


def _to_record_batches(
    records: Iterator[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for chunk in itertools.batched(records, MAX_SLICE_ROWS):
        yield pa.RecordBatch.from_pylist(list(chunk), schema)

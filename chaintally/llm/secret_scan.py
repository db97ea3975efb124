"""Secret detection using regex rules and token efficiency.

A byte-pair encoding (BPE) averages three to four characters per token on natural language or code,
but fewer than two on random strings. Long key-like strings with a low characters-per-token ratio
are reported as ``random``, unless they look like a digest or an identifier.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    arrow_udf,
    col,
    expr,
    greatest,
    struct,
    substr,
    when,
)

from chaintally.llm.batches import iter_slices, to_python_strings
from chaintally.llm.frames import text_or_empty
from chaintally.llm.vocabularies import (
    BYTE_RANKS,
    broadcast_vocabulary,
    byte_encoding,
    count_tokens,
)


class Rule(NamedTuple):
    """A regex whose capture ``group`` is a secret if it has at least ``min_length`` characters."""

    kind: str
    pattern: re.Pattern
    group: int
    min_length: int


_ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
RULES = (
    Rule("assign", re.compile(_ASSIGNMENT_PATTERN, re.ASCII | re.IGNORECASE), 2, 6),
    Rule("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
    Rule("hex", re.compile("[0-9a-f]{24,}"), 0, 24),
)
RANDOM_KIND = "random"

_KEY_CANDIDATE = re.compile("(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}={0,2}")
# High-entropy but public strings: hex digests, blockchain addresses, UUIDs and integrity hashes.
_KNOWN_DIGEST = re.compile(
    r"""(?<![a-z0-9]) (?:
        (?:0x)? (?: [0-9a-f]{32} | [0-9a-f]{40} | [0-9a-f]{56} | [0-9a-f]{64} | [0-9a-f]{96}
                  | [0-9a-f]{128} )
      | [0-9a-f]{8} (?:-[0-9a-f]{4}){3} -[0-9a-f]{12}
      | sha(?:1|256|384|512)-[a-z0-9+/]+=*
    ) (?![a-z0-9])""",
    re.VERBOSE | re.IGNORECASE,
)
# One component of an identifier or path: a number, or words with an optional short numeric suffix.
_NAME_PART = re.compile(
    r"\d*|[A-Za-z]\d{0,4}|(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}+[a-z]*+)++\d{0,4}"
)
_SEPARATOR = re.compile("[+/_=-]")
_ARROW_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


def scan_secrets(
    docs: DataFrame,
    ranks_path: str | None = None,
    min_chars_per_token: float = 2.0,
    whole_matches: bool = False,
) -> DataFrame:
    """Add a ``secrets`` column with a (``kind``, ``start``, ``end``) span for every detection.

    Offsets are in code points over the full text, and ends are exclusive. Spans are sorted by
    start, then in ``RULES`` order with ``random`` last. Spans of different kinds may overlap. Null
    or empty text has no spans. Rows are scanned independently, so no shuffle is needed.

    An assignment's span covers only its value, or starts at the name if ``whole_matches`` is set.
    """
    ranks_bc = broadcast_vocabulary(docs.sparkSession, ranks_path, BYTE_RANKS)

    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = byte_encoding(ranks_bc.value)
        for batch in batches:
            texts = (
                text
                for chunk in iter_slices(batch)
                for text in to_python_strings(chunk)
            )
            spans = [
                _find_secret_spans(text, encoding, min_chars_per_token, whole_matches)
                for text in texts
            ]
            yield pa.array(spans, _ARROW_SPANS_TYPE)

    scan_udf = arrow_udf(scan, "array<struct<kind: string, start: long, end: long>>")
    return docs.withColumn("secrets", scan_udf(text_or_empty()))


def redact(scanned_df: DataFrame, marker: str = "[SECRET]") -> DataFrame:
    """Replace each region of ``text`` covered by ``secrets`` with ``marker``, preserving nulls."""
    text = col("text")

    def skip_span(acc: Column, span: Column) -> Column:
        gap = substr(text, acc.end + 1, span.start - acc.end)
        parts = when(span.start >= acc.end, array_append(acc.parts, gap))
        return struct(
            parts.otherwise(acc.parts).alias("parts"),
            greatest(acc.end, span.end).alias("end"),
        )

    def join_parts(acc: Column) -> Column:
        return array_join(array_append(acc.parts, substr(text, acc.end + 1)), marker)

    initial = expr("named_struct('parts', cast(array() AS array<string>), 'end', 0L)")
    redacted = when(
        text.isNotNull(), aggregate("secrets", initial, skip_span, join_parts)
    )
    return scanned_df.withColumn("text", redacted).drop("secrets")


def _find_secret_spans(
    text: str,
    encoding: tiktoken.Encoding,
    min_chars_per_token: float,
    whole_matches: bool,
) -> list[tuple]:
    matches = [
        (rule, match)
        for rule in RULES
        for match in rule.pattern.finditer(text)
        if len(match[rule.group]) >= rule.min_length
    ]
    spans = [
        (rule.kind, *match.span(0 if whole_matches else rule.group))
        for rule, match in matches
    ]
    reported_spans = {match.span(rule.group) for rule, match in matches}
    for match in _KEY_CANDIDATE.finditer(text):
        if match.span() in reported_spans or _is_digest_or_identifier(match[0]):
            continue
        if len(match[0]) < min_chars_per_token * count_tokens(match[0], encoding):
            spans.append((RANDOM_KIND, *match.span()))
    return sorted(spans, key=lambda span: span[1])


def _is_digest_or_identifier(candidate: str) -> bool:
    return all(
        map(_NAME_PART.fullmatch, _SEPARATOR.split(_KNOWN_DIGEST.sub("", candidate)))
    )

import base64
import hashlib
import random
import re
import uuid

import pyarrow.parquet as pq

from chaintally.llm import plans
from chaintally.llm.secret_scan import redact, scan_secrets
from tests.llm.corpus import make_documents, edge_case_rows, with_clashing_columns
from tests.support import rows

# All credentials in this file are fake test values.
FAKE_AWS_ACCESS_KEY = "AKIA" + "MADEUP0" * 2 + "12"
HEX = "0123456789abcdef01234567"


def collect_secret_spans(spark, texts: list[str]) -> list[list[tuple]]:
    results = (
        scan_secrets(make_documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    return [[tuple(span) for span in row.secrets] for row in results]


def test_patterns_return_secret_value_spans(spark):
    cases = {
        '😀 "API_Key" : "abc.12"': [("assign", 15, 21)],
        "passwd=12345 token\t=123456": [],
        "to\N{KELVIN SIGN}en=123456": [],
        "secret=token=123456": [("assign", 7, 19)],
        "secret=token : 123456": [],
        f"x {FAKE_AWS_ACCESS_KEY} {FAKE_AWS_ACCESS_KEY[:-1]}": [("access", 2, 22)],
        f"{HEX[1:]} {HEX}": [("hex", 24, 48)],
        f"{HEX} token={HEX}": [("hex", 0, 24), ("assign", 31, 55), ("hex", 31, 55)],
    }
    assert collect_secret_spans(spark, list(cases)) == list(cases.values())


def test_reported_assignment_spans_start_at_key_name(spark, tmp_path):
    cases = {
        '😀 "API_Key" : "abc.12"': (1, 0, 0, "assign:3:21"),
        f"{FAKE_AWS_ACCESS_KEY} token={HEX}": (
            1,
            1,
            1,
            "access:0:20,assign:21:51,hex:27:51",
        ),
        "secret=Zq8xK2vPw9LmT4bYc7RdN1hG": (1, 0, 0, "assign:0:31"),
        "password=12345": (0, 0, 0, ""),
        None: (0, 0, 0, ""),
    }
    make_documents(spark, enumerate(cases)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert rows(plans.secret_spans(spark, str(tmp_path))) == [
        (
            doc_id,
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
            0,
        )
        for doc_id, (*counts, serialized_spans) in enumerate(cases.values())
    ]


def test_random_strings_are_detected_by_tokenization(spark):
    rng = random.Random(0)
    encoders = (base64.b64encode, base64.urlsafe_b64encode, base64.b32encode)
    keys = [
        encode(rng.randbytes(n)).decode()
        for encode in encoders
        for n in range(15, 315, 15)
    ]
    actual = collect_secret_spans(spark, [f"use {key} here" for key in keys])
    assert actual == [[("random", 4, 4 + len(key))] for key in keys]


def test_digests_and_identifiers_are_not_flagged_as_random(spark):
    digest = hashlib.sha256(b"public")
    non_secrets = [
        digest.hexdigest().upper(),
        f"0x{digest.hexdigest()[:40]}",
        f"files/blobs/{digest.hexdigest()}",
        f"sha256-{base64.b64encode(digest.digest()).decode()}",
        str(uuid.UUID(bytes=digest.digest()[:16])),
        "XMLHttpRequestFactoryImpl2",
        "ctx_tmp_buf_idx_x86_v2",
        "/usr/lib/jvm/jdk-17/bin",
        "Rzeczpospolitaprzeszczepy",
        "2024-01-01-000000-123456",
    ]
    assert all(
        kind == "hex"
        for spans in collect_secret_spans(spark, non_secrets)
        for kind, _, _ in spans
    )


def test_redaction_merges_overlapping_spans_and_preserves_other_rows(spark):
    records = [(1, f"{HEX} é token={HEX}.x, ok"), *edge_case_rows()]
    docs = with_clashing_columns(make_documents(spark, records))
    expected_df = make_documents(
        spark, [(1, "[SECRET] é token=[SECRET], ok"), *edge_case_rows()]
    )
    assert rows(redact(scan_secrets(docs))) == rows(with_clashing_columns(expected_df))


def test_empty_input_returns_no_secrets(spark):
    assert collect_secret_spans(spark, []) == []


def test_sample_matches_reference_regexes(spark, sample_dir):
    key_names = "password|passwd|secret|token|api_?key"
    patterns = {
        "assign": (rf"""(?ai)(?:{key_names})["']? *[:=] *["']?([a-z0-9+/_.=-]+)""", 6),
        "access": ("(AKIA[A-Z0-9]+)", 20),
        "hex": ("([0-9a-f]+)", 24),
    }
    expected = []
    for doc_id, text, *_ in rows(pq.read_table(f"{sample_dir}/documents.parquet")):
        spans = [
            (kind, *match.span())
            for kind, (pattern, min_length) in patterns.items()
            for match in re.finditer(pattern, text)
            if len(match[1]) >= min_length
        ]
        serialized_spans = ",".join(
            ":".join(map(str, span)) for span in sorted(spans, key=lambda s: s[1])
        )
        counts = [sum(span[0] == kind for span in spans) for kind in patterns]
        expected.append(
            (doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest())
        )
    assert [row[:5] for row in rows(plans.secret_spans(spark, sample_dir))] == expected

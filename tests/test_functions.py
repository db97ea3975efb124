"""Test column expressions against Python's integer arithmetic and JSON parser."""

import json
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, when

from chaintally.functions import amounts, hex_text, json_text
from chaintally.functions.amounts import DECIMAL, MAX_AMOUNT, WIDE
from chaintally.operators.small import literal_table

BOUNDARY_VALUES = sorted(
    {
        base + offset
        for base in (1, 10**26, 10**38, 10**52, 2**64, 2**120)
        for offset in (-1, 0, 1)
    }
    | {MAX_AMOUNT}
)


def apply(spark, column_fn, texts):
    df = literal_table(spark, zip(texts), "text string").coalesce(1)
    return [row[0] for row in df.select(column_fn(col("text"))).collect()]


def compute_signed_sums(spark, precision, groups):
    terms = [
        (key, str(abs(term)), term < 0)
        for key, group in enumerate(groups)
        for term in group
    ]
    value = precision.parse("digits")
    sums_df = (
        literal_table(spark, terms, "key int, digits string, negative boolean")
        .withColumn(
            "value", when(col("negative"), precision.negate(value)).otherwise(value)
        )
        .groupBy("key")
        .agg(precision.sum(col("value")).alias("total"))
    )
    return [
        int(text)
        for _, text in sorted(sums_df.select("key", precision.text("total")).collect())
    ]


magnitudes = st.sampled_from(BOUNDARY_VALUES) | st.integers(0, MAX_AMOUNT)
signed_amounts = st.builds(
    lambda magnitude, sign: magnitude * sign, magnitudes, st.sampled_from([1, -1])
)


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.lists(signed_amounts, min_size=1, max_size=5), min_size=20, max_size=30)
)
def test_wide_sums_are_exact(spark, groups):
    assert compute_signed_sums(spark, WIDE, groups) == [sum(group) for group in groups]


def test_wide_sums_carry_across_every_limb(spark):
    groups = [
        [a, sign * b]
        for a in BOUNDARY_VALUES
        for b in BOUNDARY_VALUES
        for sign in (1, -1)
    ]
    groups += [[MAX_AMOUNT] * 500, [-MAX_AMOUNT] * 500]
    assert compute_signed_sums(spark, WIDE, groups) == [sum(group) for group in groups]


def test_decimal_preserves_38_digit_precision(spark):
    max_decimal = 10**38 - 1
    assert compute_signed_sums(
        spark, DECIMAL, [[-max_decimal], [max_decimal, 1 - max_decimal]]
    ) == [-max_decimal, 1]


def test_decimal_raises_on_overflow(spark):
    with pytest.raises(SparkRuntimeException, match="wide precision"):
        compute_signed_sums(spark, DECIMAL, [[10**38]])


def test_abi_words_decode_exactly(spark):
    rng = random.Random(1)
    numbers = BOUNDARY_VALUES + [
        rng.getrandbits(bits) for bits in range(1, 257) for _ in range(3)
    ]
    words = [rng.choice(["{:064x}", "{:064X}"]).format(number) for number in numbers]
    assert apply(spark, amounts.word_to_digits, words) == [
        str(number) for number in numbers
    ]


def test_format_token_amount_shifts_decimal_point_without_rounding(spark):
    def format_amount(text):
        return amounts.format_token_amount(text.cast(amounts.AMOUNT), 6)

    texts = ["0", "1", "-1", "1000000", "-12345678", "9" * 38]
    expected = [
        "0.000000",
        "0.000001",
        "-0.000001",
        "1.000000",
        "-12.345678",
        "9" * 32 + ".999999",
    ]
    assert apply(spark, format_amount, texts) == expected


def test_floor_division_is_exact_beyond_64_bits(spark):
    numbers = [0, 6_999_999, 7_000_000, 10**35 - 1, 7 * 10**33]

    def divide(text):
        return amounts.floor_divide(text.cast(amounts.AMOUNT), 7_000_000)

    assert apply(spark, divide, map(str, numbers)) == [
        number // 7_000_000 for number in numbers
    ]


def test_is_address_accepts_only_well_formed_addresses(spark):
    valid = "0x" + "aB" * 20
    invalid = [
        None,
        "",
        valid[2:],
        valid + "\n",
        valid[:-1] + "\n",
        f" {valid[:-1]}",
        valid[:-2] + "é",
    ]
    assert (
        apply(spark, hex_text.is_address, [valid, valid.upper(), *invalid])
        == [True] * 2 + [False] * 7
    )


def test_hex_to_long_parses_quantities_or_returns_null(spark):
    texts = [
        "-0x1",
        "0X1b4",
        "0x7fffffffffffffff",
        "0x8000000000000000",
        "0x",
        "12",
        "0xg",
        None,
    ]
    assert (
        apply(spark, hex_text.hex_to_long, texts) == [-1, 436, 2**63 - 1] + [None] * 5
    )


def test_is_one_object_matches_strict_json_parser(spark):
    def is_json_object(text):
        try:
            return isinstance(json.loads(text, parse_constant=int), dict)
        except ValueError:
            return False

    # Synthetic JSON, deliberately corrupted for this test.
    valid_json = '{"to": "0xa", "n": 12, "seal": [1.5e3, {"a": null}], "b": "\\u00e9\\n", "c": true}'
    texts = [
        valid_json,
        "",
        "{}",
        " {}\n",
        "{}{}",
        "{},{}",
        "{}]",
        '{},{"seal":""}]',
        "[{}]",
        "null",
    ]
    texts += [
        "{'a':1}",
        '{"a":NaN}',
        '{"a":01}',
        '{"a":1,}',
        '{"a":1,"a":2}',
        "{} // note",
        "\f{}",
    ]
    rng = random.Random(2)
    for _ in range(3000):
        pos = rng.randrange(len(valid_json) + 1)
        texts.append(
            valid_json[:pos]
            + rng.choice(["", *'{}[]",:\\0-+.e \t'])
            + valid_json[pos + rng.randrange(3) :]
        )
    assert apply(spark, json_text.is_one_object, texts) == [
        is_json_object(text) for text in texts
    ]


def test_json_extraction_preserves_negative_zero(spark):
    texts = ['{"a": -0}', '{"a": 0, "b": "-0"}', '{"a": 7, "b": %s}' % ("9" * 1500)]
    assert apply(
        spark, lambda text: json_text.extract_json_fields(text, "a"), texts
    ) == ["-0", "0", "7"]


def test_marked_entries_preserve_original_text(spark):
    [entries] = apply(
        spark,
        json_text.marked_entries,
        ['{"a":1.50,"b":1e3,"c":"[1]","d":[1],"e":null}'],
    )
    assert [entries[f"={key}"] for key in "abce"] == ["=1.50", "=1e3", "=[1]", None]
    assert not entries["=d"].startswith("=")

"""Hex addresses, words and hashes. These are case-insensitive and normalized to lowercase."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    conv,
    isnotnull,
    lit,
    lower,
    octet_length,
    regexp_extract,
    substr,
    substring,
    unhex,
    when,
)

ADDRESS_DIGITS = 40
WORD_DIGITS = 64

# The sender of mints, the receiver of burns and the sentinel for "no delegate".
ZERO_ADDRESS = "0x" + "0" * ADDRESS_DIGITS


def is_hex(text: Column, num_digits: int | Column) -> Column:
    """Check that ``text`` is ``0x`` followed by exactly ``num_digits`` hex digits. False for null."""
    return (
        (octet_length(text) == num_digits + 2)
        & (lower(substring(text, 1, 2)) == "0x")
        & isnotnull(unhex(substr(text, lit(3))))
    )


def is_address(text: Column) -> Column:
    return is_hex(text, ADDRESS_DIGITS)


def is_word(text: Column) -> Column:
    return is_hex(text, WORD_DIGITS)


def normalize_address(text: Column) -> Column:
    """Return the lowercase address, or null if ``text`` is not a valid address."""
    return when(is_address(text), lower(text))


def extract_address_from_word(word: Column) -> Column:
    """Extract the address from the last 40 digits of a ``0x``-prefixed word."""
    return concat(lit("0x"), lower(substring(word, -ADDRESS_DIGITS, ADDRESS_DIGITS)))


def normalize_hash(text: Column) -> Column:
    """Lowercase a hash and add the ``0x`` prefix if it is missing."""
    lowercase = lower(text)
    return when(lowercase.startswith("0x"), lowercase).otherwise(
        concat(lit("0x"), lowercase)
    )


def bytes_to_hex(binary: Column) -> Column:
    """Encode bytes as a lowercase, ``0x``-prefixed hex string."""
    return concat(lit("0x"), lower(F.hex(binary)))


def hex_to_long(quantity: Column) -> Column:
    """Parse a JSON-RPC quantity such as ``0x1b4``. Return null if it is invalid or overflows."""
    digits = regexp_extract(quantity, r"^-?0[xX]0*([0-9a-fA-F]{1,16})\z", 1)
    sign = when(quantity.startswith("-"), -1).otherwise(1)
    return sign * conv(digits, 16, 10).try_cast("long")

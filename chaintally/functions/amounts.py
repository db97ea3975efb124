"""Exact arithmetic on token amounts.

Event amounts can have up to 78 digits, but Spark decimals are limited to 38. ``DECIMAL`` uses a
single native decimal and fails on overflow, which suits tokens with a capped supply. ``WIDE`` uses
three decimal limbs and is exact for any token.

Never apply unary minus or ``abs`` to an amount: Spark silently rounds both to 34 digits. Subtract
from zero instead.
"""

from abc import ABC, abstractmethod
from decimal import Decimal
from functools import cache

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    conv,
    desc,
    expr,
    floor,
    greatest,
    isnotnull,
    lit,
    lpad,
    ltrim,
    octet_length,
    raise_error,
    regexp_replace,
    struct,
    substring,
    transform,
    when,
)
from pyspark.sql.types import DecimalType

AMOUNT = "decimal(38,0)"
MAX_AMOUNT = 2**256 - 1
MAX_DIGITS = 78
TOKEN_DECIMALS = 18

# 26-digit limbs leave 12 digits of headroom, so 10^12 amounts can be summed without carrying.
_LIMB_DIGITS = 26
_LIMBS = ("high", "middle", "low")


class Precision(ABC):
    """Interface for the column representation and arithmetic of amounts."""

    @abstractmethod
    def parse(self, digits: str) -> Column:
        """Parse the named column of decimal digits into an amount."""

    @abstractmethod
    def negate(self, amount: Column) -> Column:
        """Negate the amount."""

    @abstractmethod
    def add(self, left: Column, right: Column) -> Column:
        """Add two amounts, treating null as zero."""

    @abstractmethod
    def sum(self, amount: Column, window: WindowSpec | None = None) -> Column:
        """Sum amounts over a group, or over ``window`` if given."""

    @abstractmethod
    def text(self, amount: str) -> Column:
        """Format the named column as a signed integer string without leading zeros."""


class _DecimalPrecision(Precision):
    @cache
    def parse(self, digits: str) -> Column:
        text = col(digits)
        overflow_error = raise_error(concat(lit("Amount needs wide precision: "), text))
        return coalesce(text.try_cast(AMOUNT), when(is_digits(text), overflow_error))

    def negate(self, amount: Column) -> Column:
        return 0 - amount

    def add(self, left: Column, right: Column) -> Column:
        return zero_if_null(left) + zero_if_null(right)

    def sum(self, amount: Column, window: WindowSpec | None = None) -> Column:
        return F.sum(amount) if window is None else F.sum(amount).over(window)

    @cache
    def text(self, amount: str) -> Column:
        return col(amount).cast("string")


class _WidePrecision(Precision):
    """Three-limb amounts with carry propagation deferred until ``text`` is called.

    Limbs are summed independently and may have any sign and magnitude. Unused upper limbs are null,
    which keeps typical amounts cheap to process.
    """

    @cache
    def parse(self, digits: str) -> Column:
        def parse_limb(offset_from_end: int) -> Column:
            limb = substring(digits, -offset_from_end, _LIMB_DIGITS).try_cast(AMOUNT)
            return when(octet_length(digits) > offset_from_end - _LIMB_DIGITS, limb)

        return _pack_limbs(*map(parse_limb, range(MAX_DIGITS, 0, -_LIMB_DIGITS)))

    def negate(self, amount: Column) -> Column:
        return _pack_limbs(*(DECIMAL.negate(amount[limb]) for limb in _LIMBS))

    def add(self, left: Column, right: Column) -> Column:
        return _pack_limbs(*(DECIMAL.add(left[limb], right[limb]) for limb in _LIMBS))

    def sum(self, amount: Column, window: WindowSpec | None = None) -> Column:
        sums = [DECIMAL.sum(amount[limb], window) for limb in _LIMBS]
        return when(isnotnull(sums[-1]), _pack_limbs(*sums))

    @cache
    def text(self, amount: str) -> Column:
        high, middle, low = (col(amount)[limb] for limb in _LIMBS)
        high = zero_if_null(high)
        middle = zero_if_null(middle)
        normalized = _propagate_carry(high, middle, low)
        return (
            when((high == 0) & (middle == 0), low.cast("string"))
            .when(normalized[0] >= 0, _limbs_to_string(*normalized))
            .otherwise(
                concat(
                    lit("-"),
                    _limbs_to_string(*_propagate_carry(0 - high, 0 - middle, 0 - low)),
                )
            )
        )


DECIMAL: Precision = _DecimalPrecision()
WIDE: Precision = _WidePrecision()


def _pack_limbs(*values: Column) -> Column:
    return struct(*(value.alias(name) for name, value in zip(_LIMBS, values)))


def _propagate_carry(
    high: Column, middle: Column, low: Column
) -> tuple[Column, Column, Column]:
    """Propagate carries so that both lower limbs are in the range ``[0, 10**_LIMB_DIGITS)``."""

    def split_carry(limb: Column) -> tuple[Column, Column]:
        # Shifting the decimal point is much faster than decimal modulo and division.
        excess = floor(limb, -_LIMB_DIGITS)
        return (excess * Decimal(1).scaleb(-_LIMB_DIGITS)).cast("long"), limb - excess

    carry_to_middle, low = split_carry(low)
    carry_to_high, middle = split_carry(middle + carry_to_middle)
    return high + carry_to_high, middle, low


def _limbs_to_string(high: Column, middle: Column, low: Column) -> Column:
    padded_limbs = (
        lpad(limb.cast("string"), _LIMB_DIGITS, "0") for limb in (middle, low)
    )
    return without_leading_zeros(concat(high.cast("string"), *padded_limbs))


def word_to_digits(word: Column) -> Column:
    """Convert an unsigned big-endian word of 64 hex digits (no prefix) to a decimal string."""

    def parse_chunk(start: int | Column, length: int) -> Column:
        return conv(substring(word, start, length), 16, 10).cast("long")

    def to_weighted_term(weight: Column) -> Column:
        return struct(
            parse_chunk(weight["start"], 8).alias("piece"), weight.alias("weight")
        )

    def add_term(acc: Column, term: Column) -> Column:
        chunk, weight = term["piece"], term["weight"]
        return _pack_limbs(*(acc[limb] + chunk * weight[limb] for limb in _LIMBS))

    wide_digits = aggregate(
        transform(_hex_chunk_weights(), to_weighted_term),
        _pack_limbs(*[lit(0).cast(AMOUNT)] * len(_LIMBS)),
        add_term,
        lambda limbs: _limbs_to_string(
            *_propagate_carry(*(limbs[limb] for limb in _LIMBS))
        ),
    )
    # Fast path: most amounts fit in 120 bits and need only one multiplication.
    small_amount = parse_chunk(35, 15).cast("decimal(19,0)") * Decimal(
        2**60
    ) + parse_chunk(50, 15)
    return when(word.startswith("0" * 34), small_amount.cast("string")).otherwise(
        wide_digits
    )


def _hex_chunk_weights() -> Column:
    """Return the start position and place value (as limbs) of each 8-digit hex chunk in a word."""
    weights = []
    for index in range(8):
        upper, low = divmod(2 ** (32 * (7 - index)), 10**_LIMB_DIGITS)
        high, middle = divmod(upper, 10**_LIMB_DIGITS)
        limbs = f"{high}BD AS high, {middle}BD AS middle, {low}BD AS low"
        weights.append(f"struct({8 * index + 1} AS start, {limbs})")
    return expr(f"array({', '.join(weights)})")


def is_digits(text: Column) -> Column:
    """Check whether ``text`` matches the event amount format of 1 to 78 ASCII digits."""
    return text.rlike(rf"^[0-9]{{1,{MAX_DIGITS}}}\z")


def without_leading_zeros(digits: Column | str) -> Column:
    """Strip leading zeros, keeping a single digit if the value is zero."""
    return regexp_replace(digits, r"^0+(?=[0-9])", "")


def numeric_text_at_least(text: str, bound: int) -> Column:
    """Check whether the named column of arbitrary-length integer strings is at least ``bound``."""
    value_key = f"(length({text}), {text})"
    bound_key = f"({len(str(bound))}, '{bound:d}')"
    if bound < 0:
        return expr(f"{text} NOT LIKE '-%' OR {value_key} <= {bound_key}")
    return expr(f"{text} NOT LIKE '-%' AND {value_key} >= {bound_key}")


def numeric_text_desc_keys(text: str) -> list[Column]:
    """Return keys that sort positive integer strings of any length in descending numeric order."""
    return [desc(F.length(text)), desc(text)]


def numeric_text_sort_key(text: str) -> Column:
    """Return a key that orders the named column of arbitrary-length integer strings numerically."""
    nines_complement = f"translate({text}, '0123456789', '9876543210')"
    negative_key = (
        f"named_struct('size', -length({text}), 'digits', {nines_complement})"
    )
    non_negative_key = f"named_struct('size', length({text}), 'digits', {text})"
    return expr(f"if({text} LIKE '-%', {negative_key}, {non_negative_key})")


def parse_decimal_amount(text: str) -> Column:
    """Parse the named column of signed integer strings as decimals, raising an error on overflow."""
    overflow_error = raise_error(concat(lit("Amount has more than 38 digits: "), text))
    return coalesce(col(text).try_cast(AMOUNT), when(isnotnull(text), overflow_error))


def parse_wide_amount(text: str) -> Column:
    """Parse the named column of signed integer strings (e.g. published balances) as ``WIDE`` limbs."""
    digits = lpad(ltrim(text, lit("-")), 38 + 2 * _LIMB_DIGITS, "0")
    sign = when(col(text).startswith("-"), "-").otherwise("")
    limb_spans = (
        (1, 38),
        (-2 * _LIMB_DIGITS, _LIMB_DIGITS),
        (-_LIMB_DIGITS, _LIMB_DIGITS),
    )
    return _pack_limbs(
        *(concat(sign, substring(digits, *span)).cast(AMOUNT) for span in limb_spans)
    )


def zero_if_null(number: Column | str) -> Column:
    return coalesce(number, lit(0))


def floor_divide(amount: Column, divisor: int) -> Column:
    """Floor-divide a non-negative amount. Spark's ``div`` would truncate the result to 64 bits."""
    return ((amount - amount % divisor) / divisor).cast(AMOUNT)


def format_token_amount(
    amount: Column, decimals: int | Column = TOKEN_DECIMALS
) -> Column:
    """Format base units (decimal or integer string) as an exact string with ``decimals`` places."""
    text = amount.cast("string")
    scale = lit(decimals)
    digits = ltrim(text, lit("-"))
    integer_length = greatest(F.length(digits) - scale, lit(1))
    padded = lpad(digits, integer_length + scale, lit("0"))
    fraction = when(scale > 0, concat(lit("."), F.right(padded, scale))).otherwise("")
    sign = when(text.startswith("-"), "-").otherwise("")
    return concat(sign, F.left(padded, integer_length), fraction)


def to_approx_tokens(amount: Column, decimals: int = TOKEN_DECIMALS) -> Column:
    """Convert base units to whole tokens as a double, for statistics and models."""
    return amount.cast("double") / float(10**decimals)


def cast_decimals_to_string(df: DataFrame) -> DataFrame:
    """Cast all decimal columns to strings so that consumers do not read amounts as floats."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: col(name).cast("string") for name in decimal_cols})

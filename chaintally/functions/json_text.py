"""Lossless parsing of JSON payloads.

Spark's parsers reformat numbers (``-0`` becomes ``0``, ``1e3`` becomes ``1000.0``) and ignore
trailing content after the first value. These expressions work around both limitations.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    exists,
    from_json,
    get,
    isnull,
    json_tuple,
    lit,
    md5,
    octet_length,
    regexp_replace,
    when,
)

# Matches a JSON string (content in group 1), or a number or boolean (group 2).
_SCALAR_PATTERN = r'"((?:[^"\\]++|\\.)*+)"|(-?[0-9][0-9.eE+-]*+|true|false)'
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}
_MAX_NUMBER_LENGTH = 1000
_MARKER = "="


def extract_json_fields(payload: Column, *field_names: str) -> Column:
    """Return a generator expression that extracts top-level fields as strings in a single parse."""
    needs_quoting = payload.contains("-0") | (
        octet_length(payload) > _MAX_NUMBER_LENGTH
    )
    quoted = regexp_replace(payload, _SCALAR_PATTERN, '"$1$2"')
    return json_tuple(when(needs_quoting, quoted).otherwise(payload), *field_names)


def marked(text: Column) -> Column:
    """Prefix a key or value with the marker used by ``marked_entries``."""
    return concat(lit(_MARKER), text)


def marked_entries(payload: Column) -> Column:
    """Parse a JSON object's top-level entries into a string map. Return null for non-objects.

    Keys, strings, numbers and booleans keep their original text, prefixed with a marker that
    distinguishes them from nested arrays and objects.
    """
    return from_json(
        regexp_replace(payload, _SCALAR_PATTERN, f'"{_MARKER}$1$2"'),
        "map<string,string>",
    )


def is_json_object(payload: Column) -> Column:
    """Check whether ``payload`` is an object, assuming it is valid JSON."""
    return payload.rlike(r"^\s*\{")


def is_one_object(text: Column) -> Column:
    """Check whether arbitrary text is exactly one JSON object in standard syntax.

    The text is parsed as the first element of an array whose second element holds its checksum.
    Trailing content cannot forge that element, so it fails the check.
    """
    checksum = md5(text)
    wrapped = concat(lit('{"all":['), text, lit(',{"seal":"'), checksum, lit('"}]}'))
    parsed = from_json(
        wrapped, "all array<struct<seal: string>>, fault string", _STRICT_JSON_OPTIONS
    )

    def is_valid(record: Column) -> Column:
        return isnull(record.fault) & get(record.all, 1).seal.eqNullSafe(checksum)

    return is_json_object(text) & exists(array(parsed), is_valid)

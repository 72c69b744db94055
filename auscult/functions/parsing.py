"""Strict parsers for loosely typed text: numbers, delimited fields and JSON objects."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

_DECIMAL_NUMBER = r" *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+"
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string as a double, allowing surrounding spaces. Invalid input returns null.

    A plain cast would also accept ``NaN``, ``0x1p3`` and ``12f``. Very large exponents overflow to infinity.
    """
    return F.when(text.rlike(rf"\A{_DECIMAL_NUMBER}\z"), text.try_cast("double"))


def parse_decimal_field(field: Column) -> Column:
    """Parse a field like :func:`parse_decimal`, allowing enclosing double quotes."""
    return F.when(
        field.rlike(rf'\A("?){_DECIMAL_NUMBER}\1\z'),
        F.btrim(field, F.lit('"')).try_cast("double"),
    )


def split_fields(line: Column, separator: str) -> Column:
    """Split a delimited line into fields, preserving quotes and ignoring separators inside double quotes."""
    field_pattern = f'((?:[^"{separator}]++|"[^"]*+"|")*+){separator}'
    quote_aware_split = F.regexp_extract_all(
        F.concat(line, F.lit(separator)), F.lit(field_pattern), 1
    )
    return F.when(line.contains('"'), quote_aware_split).otherwise(
        F.split(line, separator)
    )


def unquote(field: Column) -> Column:
    """Strip a field's enclosing double quotes and unescape doubled quotes inside it."""
    quote = F.lit('"')
    unescaped = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), quote
    )
    return F.when(
        F.startswith(field, quote) & F.endswith(field, quote), unescaped
    ).otherwise(field)


def parse_json_envelope(text: Column, keys: Sequence[str]) -> Column:
    """Parse the given top-level keys from JSON text; see :func:`json_body` and :func:`is_json_object`.

    Spark stops reading after the first JSON value. To detect trailing content, the text is wrapped in an array
    and followed by a sentinel object whose ``seal`` field holds its checksum. The sentinel is the second
    element only if the text was exactly one value.
    """
    wrapped = F.concat(
        F.lit('{"items":['), text, F.lit(',{"seal":'), _checksum(text), F.lit("}]}")
    )
    item_type = StructType([StructField(key, StringType()) for key in (*keys, "seal")])
    return F.from_json(
        wrapped,
        StructType().add("items", ArrayType(item_type)).add("damage", "string"),
        _STRICT_JSON,
    )


def json_body(envelope: Column) -> Column:
    """Return a struct with the raw string value of each requested key."""
    return F.get(envelope["items"], 0)


def is_json_object(envelope: Column, text: Column) -> Column:
    """Check whether the text passed to :func:`parse_json_envelope` was exactly one valid JSON object."""
    checksum_matches = F.get(envelope["items"], 1)["seal"].eqNullSafe(_checksum(text))
    return (
        checksum_matches & json_body(envelope).isNotNull() & envelope["damage"].isNull()
    )


def _checksum(text: Column) -> Column:
    return F.xxhash64(text).cast("string")

"""Column expressions that read a JSON tick payload.

A payload is parsed once into a variant (``try_parse_json``).  Each field is
then read according to the JSON type it actually carries, which a typed
``from_json`` cannot tell apart (a missing key and a null look the same there,
and ``"1.5"`` becomes null).

Lenient coercion, field by field:

============  =============  ================  ======================  ==========
JSON value    symbol         price             volume                  timestamp
============  =============  ================  ======================  ==========
key missing   reject         reject            reject                  reject
null          ``'null'``     0.0               0                       reject
number        its text       its value         low 32 bits / cut       reject
string        itself         parsed, else 0.0  parsed, else 0          parsed
true / false  its text       1.0 / 0.0         1 / 0                   reject
object/array  ``''``         0.0               0                       reject
============  =============  ================  ======================  ==========

Strict mode accepts only a string symbol, a finite number price, an integer
volume within 32 bits and a valid timestamp string.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickforge.functions.timestamps import normalize_timestamp

TICK_KEYS = ("symbol", "price", "volume", "timestamp")

_INT_MIN = -(2 ** 31)
_INT_MAX = 2 ** 31 - 1
_TWO_32 = 2 ** 32


def payload_text(value: Column) -> Column:
    """Binary payload as UTF-8 text, each invalid byte sequence as U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def field(doc: Column, key: str) -> Column:
    """The variant value under ``key``; SQL null when the key is absent."""
    return F.variant_get(doc, f"$.{key}", "variant")


def json_type(schema: Column) -> Column:
    """JSON type of a variant value, from its ``schema_of_variant``.

    One of ``string``, ``boolean``, ``integer``, ``float``, ``null``,
    ``container``; SQL null for an absent value.  Integers beyond 64 bits are
    reported as ``float``; ``number_text`` tells them apart.
    """
    return (F.when(schema == "STRING", "string")
            .when(schema == "BOOLEAN", "boolean")
            .when(schema.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), "integer")
            .when(schema.startswith("DECIMAL") | schema.isin("DOUBLE", "FLOAT"), "float")
            .when(schema == "VOID", "null")
            .when(schema.isNotNull(), "container"))


def number_text(text: Column, value: Column, key: str, kind: Column, kinds: tuple[str, ...]) -> Column:
    """The number ``value`` under ``key`` as written in the payload, for the given JSON types; else null.

    A variant keeps a number's value but not its digits: ``1.50`` becomes 1.5
    and an integer of more than 38 digits a double.  The digits are taken from the
    last such key of the text, nested ones included, that has this value.
    """
    number = F.variant_get(value, "$", "double")
    written = F.regexp_extract_all(text, F.lit(rf'"{key}"\s*:\s*(-?\d[\d.eE+-]*)'), F.lit(1))
    same = F.filter(written, lambda w: w.try_cast("double") == number)
    return F.when(kind.isin(*kinds), F.try_element_at(same, F.lit(-1)))


def value_text(value: Column) -> Column:
    """A variant value as text.  The functions below take it as a column, so that it is made once a row."""
    return F.variant_get(value, "$", "string")


def _d2i(d: Column) -> Column:
    """Double to int as a JVM narrowing cast: toward zero, saturating, NaN 0."""
    return (F.when(F.isnan(d), F.lit(0))
            .when(d >= _INT_MAX, F.lit(_INT_MAX))
            .when(d <= _INT_MIN, F.lit(_INT_MIN))
            .otherwise(d.cast("int")))


def _signed32(m: Column) -> Column:
    """32 bits, given as a number from 0 on, as a signed int."""
    return F.when(m > _INT_MAX, m - _TWO_32).otherwise(m).cast("int")


def _low32(digits: Column) -> Column:
    """Low 32 bits, as a signed int, of an integer of any length given as text.

    10^32 is a multiple of 2^32, so the last 32 digits decide.
    """
    size = F.right(F.ltrim(digits, F.lit("-")), F.lit(32)).cast("decimal(38,0)")
    n = F.when(digits.startswith("-"), -size).otherwise(size)
    return _signed32(F.pmod(n, F.lit(_TWO_32).cast("decimal(38,0)")).cast("long"))


# Java-style special number words that a string price may hold.
_JAVA_SPECIAL = r"^[+-]?(NaN|Infinity)\z"
# A decimal number; a SQL cast would also take a type suffix or hexadecimal digits.
_DECIMAL = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"


_INTEGER = r"^-?\d+\z"


def coerce_symbol(text: Column, kind: Column, number: Column) -> Column:
    return (F.when(kind == "string", text)
            .when(kind == "null", F.lit("null"))
            .when(kind == "container", F.lit(""))
            .when(kind.isNotNull(), F.coalesce(number, text)))


# White space and control characters around a number in a string.
_AROUND = "".join(map(chr, range(33)))


def _trimmed(text: Column) -> Column:
    return F.trim(text, F.lit(_AROUND))


def _string_to_double(text: Column) -> Column:
    t = _trimmed(text)
    known = t.rlike(_DECIMAL) | t.rlike(_JAVA_SPECIAL)
    return F.when(known, F.coalesce(t.try_cast("double"), F.lit(0.0))).otherwise(F.lit(0.0))


def coerce_price(text: Column, kind: Column) -> Column:
    return (F.when(kind.isin("integer", "float"), text.try_cast("double"))
            .when(kind == "string", _string_to_double(text))
            .when(kind == "boolean",
                  F.when(text == "true", F.lit(1.0)).otherwise(F.lit(0.0)))
            .when(kind.isNotNull(), F.lit(0.0)))


def _string_to_int(text: Column) -> Column:
    t = _trimmed(text)
    digits = t.rlike(r"^[+-]?\d+\z")
    as_double = _string_to_double(t)
    return (F.when(digits, F.coalesce(t.try_cast("int"), F.lit(0)))
            .otherwise(F.when(t.rlike(_DECIMAL), _d2i(as_double)).otherwise(F.lit(0))))


def coerce_volume(text: Column, kind: Column, number: Column) -> Column:
    return (F.when(kind == "integer", _signed32(F.pmod(text.try_cast("long"), F.lit(_TWO_32))))
            .when(number.rlike(_INTEGER), _low32(number))
            .when(kind == "float", _d2i(text.try_cast("double")))
            .when(kind == "string", _string_to_int(text))
            .when(kind == "boolean",
                  F.when(text == "true", F.lit(1)).otherwise(F.lit(0)))
            .when(kind.isNotNull(), F.lit(0))).cast("int")


def strict_symbol(text: Column, kind: Column) -> Column:
    return F.when(kind == "string", text)


def strict_price(text: Column, kind: Column) -> Column:
    d = text.try_cast("double")
    finite = ~F.isnan(d) & (F.abs(d) < F.lit(float("inf")))
    return F.when(kind.isin("integer", "float") & finite, d)


def strict_volume(text: Column, kind: Column) -> Column:
    n = text.try_cast("decimal(38,0)")
    return F.when((kind == "integer") & n.between(_INT_MIN, _INT_MAX), n.cast("int"))


def timestamp_of(text: Column, kind: Column) -> Column:
    return F.when(kind == "string", normalize_timestamp(text))

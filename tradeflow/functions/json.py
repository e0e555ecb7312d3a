"""JSON body helpers: line layout, validity, record counts and record parsing.

A response body is one JSON document. Bodies are parsed with ``from_json``,
which keeps every field's exact text when two small rewrites are applied
first (see ``parse_records``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

# JSON number literals that from_json re-renders when read as text: those
# with a fraction or an exponent, and minus zero.
_RERENDERED = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+(?:[eE][+-]?[0-9]+)?|[eE][+-]?[0-9]+)|-0(?![0-9])"
# A JSON string literal.
_STRING = r'"(?:[^"\\]++|\\.)*+"'
# A JSON integer literal, as text.
_INTEGER = r"^-?(?:0|[1-9][0-9]*)$"
# What may follow a value inside an object.
_AFTER_VALUE = r"(?=\s*[,}\]])"
# Marker put in front of text values of integer fields, so a quoted "123"
# can never be mistaken for the number 123 once both are read as text.
_TEXT_MARK = "~"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def one_line(body: Column | str) -> Column:
    """The body with every CR and LF turned into a space.

    Line breaks are white space in JSON, so a valid body keeps its meaning,
    number spellings included. Applying it twice changes nothing.
    """
    return F.regexp_replace(_col(body), r"[\r\n]", " ")


def is_multi_line(body: Column | str) -> Column:
    """True when the body holds a CR or LF; NULL for a NULL body."""
    b = _col(body)
    return (F.instr(b, "\n") > 0) | (F.instr(b, "\r") > 0)


def is_valid_json(body: Column | str) -> Column:
    """True when the body is exactly one JSON value, white space allowed.

    Wrapping the body in brackets turns it into an array that has exactly one
    element only when the body is a single well-formed value; cut-off text and
    HTML give NULL or another length. A body that closes the bracket itself
    hides what follows, so a second element must be counted too. Spark also
    reads text in single quotes, which isn't JSON: outside of double-quoted
    text no single quote may be left.
    """
    b = _col(body)
    length = lambda end: F.json_array_length(F.concat(F.lit("["), b, F.lit(end)))
    quotes = (F.instr(b, "'") > 0) & (F.instr(F.regexp_replace(b, _STRING, ""), "'") > 0)
    return F.coalesce((length("]") == 1) & (length(",0]") == 2) & ~quotes, F.lit(False))


def array_length(body: Column | str) -> Column:
    """Element count of a valid JSON array body, else NULL."""
    b = _col(body)
    return F.when(is_valid_json(b), F.json_array_length(b))


def _quote_numbers(body: Column) -> Column:
    """Put quotes around bare numbers that ``from_json`` would re-render.

    A number read into a STRING field comes back re-rendered (``1.50``
    becomes ``1.5``, ``3e-05`` becomes ``3.0E-5``, ``-0`` becomes ``0``);
    a quoted number keeps its spelling. Integers keep their digits, so only
    numbers with a fraction or exponent, and ``-0``, are quoted.
    """
    # Each match starts where the last one ended and steps over whole string
    # literals, so what a text value holds is never taken for a key.
    number = r"\s*:\s*(?:" + _RERENDERED + ")" + _AFTER_VALUE
    skipped = r'(?:[^"]++|' + _STRING + "(?!" + number + "))*+"
    pattern = r"\G(" + skipped + _STRING + r"\s*:\s*)(" + _RERENDERED + ")" + _AFTER_VALUE
    return F.regexp_replace(body, pattern, '$1"$2"')


def _mark_integer_text(body: Column, integer_fields: Sequence[str]) -> Column:
    """Prefix text values of integer fields with a marker character."""
    if not integer_fields:
        return body
    pattern = '("(?:' + "|".join(integer_fields) + r')"\s*:\s*")'
    return F.regexp_replace(body, pattern, "$1" + _TEXT_MARK)


def _prepare(body: Column, integer_fields: Sequence[str]) -> Column:
    # Marking first means only text that was sent quoted carries the marker;
    # numbers quoted afterwards (-0, 1.5, 1E+3) are then judged as numbers.
    return _quote_numbers(_mark_integer_text(body, integer_fields))


def json_integer(raw: Column) -> Column:
    """A field read as text back to BIGINT: NULL unless it was a JSON integer
    literal within 64 bits (text, fractions, exponents and overflow give NULL)."""
    return F.when(raw.rlike(_INTEGER), raw.try_cast("bigint"))


def parse_records(body: Column | str, fields: Sequence[str], integer_fields: Sequence[str]) -> Column:
    """Parse a body into an array of records with every field as raw text.

    An array gives one record per object in it, a single object gives one
    record, invalid JSON gives NULL. Text fields keep the exact spelling of numbers; integer
    fields hold the integer's digits, or other text when the value was not a
    JSON integer (see ``json_integer``).
    """
    record = StructType([StructField(f, StringType()) for f in fields])
    text = _prepare(_col(body), integer_fields)
    # An array that also holds other values doesn't parse as records at once.
    objects = F.filter(F.from_json(text, ArrayType(StringType())), lambda e: e.startswith("{"))
    mixed = F.transform(objects, lambda e: F.from_json(e, record))
    return F.coalesce(F.filter(F.from_json(text, ArrayType(record)), lambda r: r.isNotNull()), mixed)


def array_elements(body: Column | str, integer_fields: Sequence[str]) -> Column:
    """The elements of a JSON array body as JSON text, in order (integer
    fields prepared as in ``parse_records``); NULL unless a valid array."""
    return F.from_json(_prepare(_col(body), integer_fields), ArrayType(StringType()))


def record_map(element: Column | str) -> Column:
    """A record element as a field-name -> raw-text map keeping every field
    present (JSON null included); NULL when the element is not an object."""
    return F.from_json(_col(element), MapType(StringType(), StringType()))

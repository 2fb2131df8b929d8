"""Typing text fields the way the JVM's number parsers read them.

An int field is valid when the whole field is an optional sign followed by
decimal digits, any Unicode decimal digit of the Basic Multilingual Plane
included (full-width digits count), with no white space, within 32-bit range.
A double field follows the JVM's decimal-number syntax: surrounding control
characters and spaces are ignored, an exponent and a trailing d/f suffix are
allowed, as are hexadecimal floats, and the specials only as exactly ``NaN``
or ``Infinity``. Anything else becomes 0 (ints) or 0.0 (doubles).

Spark's ``try_cast`` alone is too lenient (it trims ints and accepts ``nan`` or
``inf``) and too strict (it rejects non-ASCII digits), so each field is first
checked against the JVM grammar and only then cast.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F


@lru_cache(maxsize=1)
def unicode_digit_translation() -> tuple[str, str]:
    """Every non-ASCII decimal digit of the BMP and its ASCII digit, by rule."""
    src, dst = [], []
    for code in range(0x80, 0x10000):
        ch = chr(code)
        if unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.decimal(ch)))
    return "".join(src), "".join(dst)


# \z, not $, so that a trailing line break is not accepted.
INT_PATTERN = r"^[+-]?[0-9]+\z"
# At most ten significant digits: such text always fits a long, so the cast
# cannot fail, and the range test below decides whether it fits an int.
BOUNDED_INT_PATTERN = r"^[+-]?0*[0-9]{1,10}\z"
INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1

# JVM floating-point literal grammar (after trimming).
DOUBLE_PATTERN = (
    r"^[+-]?(NaN|Infinity|"
    r"(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)|"
    r"(0[xX]([0-9a-fA-F]+\.?[0-9a-fA-F]*|\.[0-9a-fA-F]+)[pP][+-]?[0-9]+[fFdD]?))\z"
)

# The JVM trims every character up to and including the space.
JVM_TRIM_CHARS = "".join(chr(c) for c in range(0x00, 0x21))


def parse_int(field: Column) -> Column:
    """Field text to int, 0 when it is not a plain 32-bit decimal integer."""
    src, dst = unicode_digit_translation()
    ascii_digits = F.translate(field, src, dst)
    as_long = (F.when(field.rlike(BOUNDED_INT_PATTERN), field.cast("long"))
               .when(ascii_digits.rlike(BOUNDED_INT_PATTERN), ascii_digits.cast("long")))
    value = F.when(as_long.between(INT_MIN, INT_MAX), as_long.cast("int"))
    return F.coalesce(value, F.lit(0))


def parse_double(field: Column) -> Column:
    """Field text to double, 0.0 when the JVM would not parse it.

    Spark's string-to-double cast already follows the JVM parser (suffixes,
    hexadecimal floats); the grammar check only rejects what the cast would
    wrongly accept, such as ``nan`` or ``inf``.
    """
    trimmed = F.btrim(field, F.lit(JVM_TRIM_CHARS))
    value = F.when(trimmed.rlike(DOUBLE_PATTERN), trimmed.try_cast("double"))
    return F.coalesce(value, F.lit(0.0))


def parse_field(field: Column, kind: str) -> Column:
    """Type one text field as ``string``, ``int`` or ``double``."""
    if kind == "string":
        return F.coalesce(field, F.lit(""))
    if kind == "int":
        return parse_int(field)
    if kind == "double":
        return parse_double(field)
    raise ValueError(f"unknown field type {kind!r}")

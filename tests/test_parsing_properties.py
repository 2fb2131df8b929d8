"""Field typing against a plain-Python model of the JVM's parseInt and parseDouble."""

import math
import re
import unicodedata

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from adlens.functions.parsing import parse_double, parse_int


def jvm_parse_int(s: str) -> int:
    if not s:
        return 0
    body = s[1:] if s[0] in "+-" else s
    if not body:
        return 0
    digits = []
    for ch in body:
        if ord(ch) > 0xFFFF or unicodedata.category(ch) != "Nd":
            return 0
        digits.append(str(unicodedata.decimal(ch)))
    value = int("".join(digits)) * (-1 if s[0] == "-" else 1)
    return value if -2 ** 31 <= value <= 2 ** 31 - 1 else 0


_DEC = re.compile(r"[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[fFdD]?)")
_HEX = re.compile(r"([+-]?)0[xX]([0-9a-fA-F]+\.?[0-9a-fA-F]*|\.[0-9a-fA-F]+)[pP]([+-]?[0-9]+)[fFdD]?")


def jvm_parse_double(s: str) -> float:
    t = s.strip("".join(chr(c) for c in range(0x21)))
    if _DEC.fullmatch(t):
        core = t.rstrip("fFdD") if not t.endswith("Infinity") else t
        if core.lstrip("+-") == "NaN":
            return math.nan
        return float(core)
    m = _HEX.fullmatch(t)
    if m:
        mant = m.group(2)
        return float.fromhex(f"{m.group(1)}0x{mant}p{m.group(3)}")
    return 0.0


INT_ALPHABET = "0123456789+- .e１２٣\r"
DOUBLE_ALPHABET = "0123456789+-.eEdDfFxXpP aN\t"
WORDS = ["NaN", "Infinity", "-Infinity", "nan", "inf", "n/a", "1e3", "12.5d", "0x1p3", " 7 ",
         "2147483647", "2147483648", "-2147483648", "０９", "1.", ".5", "+", "", "1e400"]


def _same(a, b):
    if isinstance(a, float) and math.isnan(a):
        return isinstance(b, float) and math.isnan(b)
    return a == b


@settings(max_examples=30, deadline=None)
@given(st.lists(st.one_of(st.text(INT_ALPHABET, max_size=12), st.sampled_from(WORDS)),
                min_size=1, max_size=40))
def test_parse_int_matches_jvm(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r.i for r in df.select(parse_int(F.col("s")).alias("i")).collect()]
    assert got == [jvm_parse_int(v) for v in values]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.one_of(st.text(DOUBLE_ALPHABET, max_size=10), st.sampled_from(WORDS)),
                min_size=1, max_size=40))
def test_parse_double_matches_jvm(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r.d for r in df.select(parse_double(F.col("s")).alias("d")).collect()]
    expected = [jvm_parse_double(v) for v in values]
    assert all(_same(a, b) for a, b in zip(got, expected)), list(zip(values, got, expected))

"""Tag rules: each gives an ``array<string>`` of tags for an event, never NULL.

A NULL string reads as '' and a NULL number as 0. Matching is exact and
case-sensitive. The codes below are the fixed vocabulary of the profiles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adlens.functions.common import int_or_zero, str_or_empty, utf16_length

# Operating system by client code; anything else is the last code.
OS_CODES = {1: "D00010001", 2: "D00010002", 3: "D00010003"}
OS_OTHER = "D00010004"

# Network type by exact name; anything else is the last code.
NETWORK_CODES = {"WIFI": "D00020001", "4G": "D00020002", "3G": "D00020003", "2G": "D00020004"}
NETWORK_OTHER = "D00020005"

# Mobile carrier by exact name (China Mobile, Unicom, Telecom); anything else is the last code.
CARRIER_CODES = {"移动": "D00030001", "联通": "D00030002", "电信": "D00030003"}
CARRIER_OTHER = "D00030004"

# Tag prefixes.
SLOT_TYPE, SLOT_NAME, APP, CHANNEL, KEYWORD, REGION, DISTRICT = (
    "LC", "LN", "APP", "CN", "K", "ZP", "SQ")

KEYWORD_SEPARATOR = "|"
KEYWORD_MIN_LENGTH = 8


def _tags(*items: Column) -> Column:
    return F.array_compact(F.array(*items))


def _code(value: Column, codes: dict, other: str) -> Column:
    expr = None
    for key, code in codes.items():
        expr = (F.when(value == F.lit(key), F.lit(code)) if expr is None
                else expr.when(value == F.lit(key), F.lit(code)))
    return expr.otherwise(F.lit(other))


def ad_slot_tags() -> Column:
    """``LC<type>`` (two digits at least: -1 gives LC0-1) and ``LN<name>`` if named."""
    t = int_or_zero("adspacetype")
    lc = F.when(t > 9, F.concat(F.lit(SLOT_TYPE), t.cast("string"))) \
          .otherwise(F.concat(F.lit(SLOT_TYPE + "0"), t.cast("string")))
    name = str_or_empty("adspacetypename")
    ln = F.when(name != "", F.concat(F.lit(SLOT_NAME), name))
    return _tags(lc, ln)


def app_tags(dict_name: Column, dict_hit: Column, tag_named_apps: bool = False) -> Column:
    """``APP<dictionary name>`` for an event without its own name whose id is known.

    By default an event that carries its own app name gets no app tag at all.
    With ``tag_named_apps`` it is tagged with its own name instead.
    """
    own = str_or_empty("appname")
    from_dict = F.when((own == "") & dict_hit, F.concat(F.lit(APP), F.coalesce(dict_name, F.lit(""))))
    if tag_named_apps:
        from_dict = F.when(own != "", F.concat(F.lit(APP), own)).otherwise(from_dict)
    return _tags(from_dict)


def channel_tags() -> Column:
    return _tags(F.concat(F.lit(CHANNEL), int_or_zero("adplatformproviderid").cast("string")))


def device_os_tags() -> Column:
    return _tags(_code(int_or_zero("client"), OS_CODES, OS_OTHER))


def network_tags() -> Column:
    return _tags(_code(str_or_empty("networkmannername"), NETWORK_CODES, NETWORK_OTHER))


def carrier_tags() -> Column:
    return _tags(_code(str_or_empty("ispname"), CARRIER_CODES, CARRIER_OTHER))


def region_tags(city_prefix: str = REGION) -> Column:
    """``ZP<province>`` and ``ZP<city>``; equal names give one tag.

    A different ``city_prefix`` keeps a city apart from a province of the same name.
    """
    p, c = str_or_empty("provincename"), str_or_empty("cityname")
    return F.array_distinct(_tags(F.when(p != "", F.concat(F.lit(REGION), p)),
                                  F.when(c != "", F.concat(F.lit(city_prefix), c))))


def district_tags(district: Column) -> Column:
    return _tags(F.when(F.coalesce(district, F.lit("")) != "", F.concat(F.lit(DISTRICT), district)))


def keyword_pieces() -> Column:
    """All pieces of the keyword list, split at every '|' (empty ones included)."""
    return F.split(str_or_empty("keywords"), r"\|", -1)


def long_keyword_pieces(min_length: int = KEYWORD_MIN_LENGTH,
                        max_length: int | None = None) -> Column:
    """Distinct pieces whose UTF-16 length is at least ``min_length``.

    ``max_length`` (off by default) also drops pieces longer than it, for a
    3-to-8 style length window.
    """
    def keep(w):
        ok = utf16_length(w) >= min_length
        return ok if max_length is None else ok & (utf16_length(w) <= max_length)
    return F.array_distinct(F.filter(keyword_pieces(), keep))


def keyword_tag(piece: Column) -> Column:
    return F.concat(F.lit(KEYWORD), piece)

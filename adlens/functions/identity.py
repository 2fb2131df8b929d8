"""Device identity: the fifteen device-id columns and the user key.

Each non-empty id column gives its kind prefix plus the value upper-cased.
Priority runs in the order below; the first id of an event is its user key.
There is no stitching here: one device seen first by IMEI and once only by MAC
is two users. ``androididsha1`` shares the ``IMS:`` prefix with ``imeisha1``,
as the landed data expects.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Device-id columns in priority order, with their kind prefixes.
ID_PRIORITY: list[tuple[str, str]] = [
    ("imei", "IM:"), ("imeimd5", "IMD:"), ("imeisha1", "IMS:"),
    ("idfa", "ID:"), ("idfamd5", "IDM:"), ("idfasha1", "IDS:"),
    ("mac", "MAC:"), ("macmd5", "MACM:"), ("macsha1", "MACS:"),
    ("androidid", "AD:"), ("androididmd5", "ADM:"), ("androididsha1", "IMS:"),
    ("openudid", "OP:"), ("openudidmd5", "OPM:"), ("openudidsha1", "OPS:"),
]

ID_COLUMNS = [c for c, _ in ID_PRIORITY]


def _present(name: str) -> Column:
    return F.col(name).isNotNull() & (F.col(name) != "")


def _prefixed(name: str, prefix: str) -> Column:
    return F.when(_present(name), F.concat(F.lit(prefix), F.upper(F.col(name))))


def has_device_id(priority: list[tuple[str, str]] = ID_PRIORITY) -> Column:
    """True when any id column is neither NULL nor ''."""
    cond = F.lit(False)
    for name, _ in priority:
        cond = cond | _present(name)
    return cond


def device_ids(priority: list[tuple[str, str]] = ID_PRIORITY) -> Column:
    """All present ids of an event, prefixed, in priority order (may repeat)."""
    return F.array_compact(F.array(*[_prefixed(n, p) for n, p in priority]))


def primary_user_id(priority: list[tuple[str, str]] = ID_PRIORITY) -> Column:
    """The first present id of an event, or NULL when it has none."""
    return F.coalesce(*[_prefixed(n, p) for n, p in priority])


# Reference SQL (DuckDB) over a view named ad_log.
PRIMARY_USER_ID_EXPRESSION = "coalesce(" + ", ".join(
    f"CASE WHEN {c} <> '' THEN '{p}' || upper({c}) END" for c, p in ID_PRIORITY) + ")"


def _identity_sql() -> dict[str, str]:
    present = [f"CASE WHEN {c} <> '' THEN '{p}' || upper({c}) END" for c, p in ID_PRIORITY]
    return {
        "filter": "SELECT sessionid, requestdate, client, imei, mac, idfa, openudid, androidid "
                  "FROM ad_log WHERE " + " OR ".join(f"coalesce({c}, '') <> ''" for c in ID_COLUMNS),
        "ids": "SELECT sessionid, list_filter([" + ", ".join(present) + "], lambda x: x IS NOT NULL) "
               "AS ids FROM ad_log",
        "user": "SELECT sessionid, user_id FROM (SELECT sessionid, coalesce(" + ", ".join(present)
                + ") AS user_id FROM ad_log) WHERE user_id IS NOT NULL",
    }


_SQL = _identity_sql()
FILTER_HAS_DEVICE_ID_SQL = _SQL["filter"]
DEVICE_IDS_SQL = _SQL["ids"]
PRIMARY_USER_ID_SQL = _SQL["user"]

"""Funnel metrics: which events count as requests, bids, wins, impressions, clicks.

Two rule sets exist. ``independent`` tests every metric on its own, as the SQL
report does. ``first_match`` is the net effect of the per-event if/else chains
of the row-wise report: the raw-request test comes first, so valid and ad
requests are never counted; a won bid with an order counts as a bid and not as
a win; a click also counts as an impression. No provider test applies there.

Notation: m = requestmode, n = processnode, both NULL read as 0.
E = iseffective = 1; EB = E and isbilling = 1; BID = EB, isbid = 1 and
adorderid != 0; WON = EB and iswin = 1; P = adplatformproviderid >= 100000.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adlens.functions.common import int_or_zero

COUNT_METRICS = [
    "raw_requests", "valid_requests", "ad_requests", "bids", "wins",
    "impressions", "clicks", "media_impressions", "media_clicks",
]
MONEY_METRICS = ["spend", "cost"]
METRICS = COUNT_METRICS + MONEY_METRICS
RULE_SETS = ("independent", "first_match")

# Channels from this provider id on take part in bidding.
BIDDING_PROVIDER_MIN = 100000

# Money columns are prices per thousand events.
PRICE_SCALE = 1000
EXACT_BELOW = 1e9


def _terms() -> dict[str, Column]:
    m, n = int_or_zero("requestmode"), int_or_zero("processnode")
    e = int_or_zero("iseffective") == 1
    eb = e & (int_or_zero("isbilling") == 1)
    bid = eb & (int_or_zero("isbid") == 1) & (int_or_zero("adorderid") != 0)
    won = eb & (int_or_zero("iswin") == 1)
    p = int_or_zero("adplatformproviderid") >= BIDDING_PROVIDER_MIN
    return {"m": m, "n": n, "E": e, "EB": eb, "BID": bid, "WON": won, "P": p}


def won() -> Column:
    """Won, billable event: spend and cost apply only to these."""
    return _terms()["WON"]


def predicates(rules: str = "independent") -> dict[str, Column]:
    """The boolean test of each count metric under a rule set."""
    t = _terms()
    m, n = t["m"], t["n"]
    if rules == "independent":
        return {
            "raw_requests": (m == 1) & (n >= 1),
            "valid_requests": (m == 1) & (n >= 2),
            "ad_requests": (m == 1) & (n == 3),
            "bids": t["P"] & t["BID"],
            "wins": t["P"] & t["WON"],
            "impressions": (m == 2) & t["E"],
            "clicks": (m == 3) & t["E"],
            "media_impressions": (m == 2) & t["EB"],
            "media_clicks": (m == 3) & t["EB"],
        }
    if rules == "first_match":
        never = F.lit(False)
        return {
            "raw_requests": (m == 1) & (n >= 1),
            "valid_requests": never,
            "ad_requests": never,
            "bids": t["BID"] | t["WON"],
            "wins": t["WON"] & ~t["BID"],
            "impressions": m.isin(2, 3) & t["E"],
            "clicks": (m == 3) & t["E"],
            "media_impressions": m.isin(2, 3) & t["EB"],
            "media_clicks": (m == 3) & t["EB"],
        }
    raise ValueError(f"unknown rule set {rules!r}; expected one of {RULE_SETS}")


def _usable(price: Column) -> Column:
    return price.isNotNull() & ~F.isnan(price)


def event_money(price_column: str) -> Column:
    """Price of one won event (price per thousand / 1000), else 0.0.

    A NULL or NaN price gives 0.0.
    """
    price = F.col(price_column)
    return F.when(won() & _usable(price), price / F.lit(PRICE_SCALE)).otherwise(F.lit(0.0))


def exact_sum(amount: Column) -> Column:
    """Sum of doubles that is the same whatever the partitioning; 0.0 for none.

    Amounts are summed as decimals. A decimal can't hold every double, so what no
    market pays (EXACT_BELOW and more, infinity included) is summed as doubles and added.
    """
    ordinary = F.abs(amount) < EXACT_BELOW
    exact = F.sum(F.when(ordinary, amount.cast("decimal(38,18)"))).cast("double")
    return F.coalesce(exact, F.lit(0.0)) + F.coalesce(F.sum(F.when(~ordinary, amount)), F.lit(0.0))


def money_sum(price_column: str) -> Column:
    """Sum of one money metric over won events; NULL and NaN prices add nothing."""
    price = F.col(price_column)
    return exact_sum(F.when(won() & _usable(price), price)) / F.lit(PRICE_SCALE)


def metric_aggregates(rules: str = "independent") -> list[Column]:
    """Aggregate expressions for all eleven metrics."""
    preds = predicates(rules)
    aggs = [F.count_if(preds[name]).alias(name) for name in COUNT_METRICS]
    aggs.append(money_sum("winprice").alias("spend"))
    aggs.append(money_sum("adpayment").alias("cost"))
    return aggs


def metric_flags(names: list[str], rules: str = "first_match") -> list[Column]:
    """Per-event 0/1 int flags for the given count metrics."""
    preds = predicates(rules)
    return [F.when(preds[name], F.lit(1)).otherwise(F.lit(0)).alias(name) for name in names]

"""Join helpers for dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension (in rows) that is shipped whole to every task; a session
# can change it with the setting below.
DEFAULT_BROADCAST_MAX_ROWS = 1_000_000
BROADCAST_MAX_ROWS_CONF = "adlens.broadcast.maxRows"


def broadcast_if_small(dim: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Hint a broadcast join only when the dimension is proven small.

    The rows are counted first (a cheap job on a dimension, stopped after
    ``max_rows + 1``). Beyond the bound the dimension is left to the planner,
    which shuffles both sides and lets adaptive execution split skewed keys.
    """
    if max_rows is None:
        max_rows = int(dim.sparkSession.conf.get(BROADCAST_MAX_ROWS_CONF,
                                                 str(DEFAULT_BROADCAST_MAX_ROWS)))
    n = dim.limit(max_rows + 1).count()
    return F.broadcast(dim) if n <= max_rows else dim


# Salts for the shuffle keys of rows whose leading join key is empty or NULL.
BLANK_SPREAD = 1024


def left_join_dimension(left: DataFrame, dim: DataFrame, on: list[tuple[str, str]],
                        salt_from: list[str] | None = None,
                        spread: int = BLANK_SPREAD) -> DataFrame:
    """Left-join a dimension on equal keys, pairs of (left column, dimension column).

    A proven-small dimension is broadcast. Otherwise both sides shuffle, and
    the rows whose first key is '' or NULL (typically a large share of events
    on one key) are salted: '' takes one of ``spread`` keys and the dimension
    rows whose first key is '' are copied to every salt, so matches stay
    exact; NULL never matches and is spread the same way. The salt is a join
    column beside the keys, a hash of ``salt_from`` (all left columns by
    default), so reruns agree.
    """
    small = broadcast_if_small(dim)
    if small is not dim:
        cond = None
        for lk, dk in on:
            c = left[lk] == small[dk]
            cond = c if cond is None else cond & c
        return left.join(small, cond, "left")

    (first_left, first_dim), rest = on[0], on[1:]
    blank = F.col(first_left).isNull() | (F.col(first_left) == "")
    salt = F.pmod(F.xxhash64(*(salt_from or left.columns)), F.lit(spread))
    keyed = left.withColumn("_salt", F.when(blank, salt).otherwise(F.lit(0)))
    salts = F.when(F.col(first_dim) == "", F.sequence(F.lit(0), F.lit(spread - 1))).otherwise(F.array(F.lit(0)))
    salted = dim.withColumn("_dim_salt", F.explode(salts))
    cond = (keyed[first_left] == salted[first_dim]) & (keyed["_salt"] == salted["_dim_salt"])
    for lk, dk in rest:
        cond = cond & (keyed[lk] == salted[dk])
    return keyed.join(salted, cond, "left").drop("_salt", "_dim_salt")

"""Following device ids further than their own row: hashed ids to raw ones, and people to forget."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from adlens.functions import identity as ID
from adlens.functions.joins import broadcast_if_small
from adlens.operators.identity_graph import device_identity_graph
from adlens.sinks.tables import stored, stored_result

ID_KINDS = ("imei", "mac", "idfa", "openudid", "androidid")


def resolve_hashed_ids(log: DataFrame) -> DataFrame:
    """Each hashed device id with the rows that carry it and the raw id it is a digest of, if one is logged.

    A raw id's digests are those of its text as logged, in lower case and in upper case.
    """
    hashed = F.array(*(F.struct(F.lit(kind).alias("kind"), F.lit(algorithm).alias("algorithm"),
                                F.lower(kind + algorithm).alias("hashed_id"))
                       for kind in ID_KINDS for algorithm in ("md5", "sha1")))
    seen = (log.select(F.inline(hashed)).where(F.col("hashed_id") != "")
            .groupBy("kind", "algorithm", "hashed_id").agg(F.count("*").alias("events")))
    raw = F.array(*(F.struct(F.lit(kind).alias("kind"), F.col(kind).alias("raw")) for kind in ID_KINDS))
    raws = log.select(F.inline(raw)).where(F.col("raw") != "").distinct()
    texts = F.array_distinct(F.array("raw", F.lower("raw"), F.upper("raw")))
    digests = F.array(F.struct(F.lit("md5").alias("algorithm"), F.md5("text").alias("hashed_id")),
                      F.struct(F.lit("sha1").alias("algorithm"), F.sha1("text").alias("hashed_id")))
    known = (raws.select("kind", F.upper("raw").alias("raw_id"), F.explode(texts).alias("text"))
             .select("kind", "raw_id", F.inline(digests))
             .groupBy("kind", "algorithm", "hashed_id").agg(F.min("raw_id").alias("raw_id")))
    return seen.join(known, ["kind", "algorithm", "hashed_id"], "left")


@dataclass
class Erasure:
    remaining: DataFrame     # the log without the erased rows, all columns
    erased: DataFrame        # the rows that go
    counts: Observation      # ``erased``: how many rows go, known once ``remaining`` has been written


def erase_identities(log: DataFrame, requested: DataFrame) -> Erasure:
    """Split the log by whether a row belongs to an identity with a requested id (column ``id``).

    All ids of a row are in one identity, so its first id decides. Rows without ids remain.
    """
    def ids_to_erase() -> DataFrame:
        identities = stored(device_identity_graph(log), "identities")
        people = identities.join(requested.select("id").distinct(), "id", "left_semi").select("component").distinct()
        return identities.join(people, "component", "left_semi").select(F.col("id").alias("_user"))

    # Stored, so that neither its row count nor any use of the split searches the log for identities again.
    gone = broadcast_if_small(stored_result(ids_to_erase, "ids-to-erase"))
    rows, counts = log.withColumn("_user", ID.primary_user_id()), Observation()
    marked = (rows.join(gone.withColumn("_gone", F.lit(True)), "_user", "left")
              .observe(counts, F.count("_gone").alias("erased")))
    return Erasure(marked.where(F.col("_gone").isNull()).select(log.columns),
                   rows.join(gone, "_user", "left_semi").select(log.columns), counts)


# Reference SQL (DuckDB) over a view named ad_log.
def _resolve_sql() -> str:
    hashed = " UNION ALL ".join(f"SELECT '{k}' AS kind, '{a}' AS algorithm, lower({k}{a}) AS hashed_id FROM ad_log"
                                for k in ID_KINDS for a in ("md5", "sha1"))
    raw = " UNION ".join(f"SELECT '{k}' AS kind, {k} AS raw FROM ad_log WHERE {k} <> ''" for k in ID_KINDS)
    return f"""
WITH h AS (SELECT kind, algorithm, hashed_id, count(*) AS events FROM ({hashed}) WHERE hashed_id <> '' GROUP BY ALL),
t AS (SELECT kind, raw, unnest([raw, lower(raw), upper(raw)]) AS text FROM ({raw})),
d AS (SELECT kind, 'md5' AS algorithm, md5(text) AS hashed_id, upper(raw) AS raw_id FROM t
      UNION ALL SELECT kind, 'sha1', sha1(text), upper(raw) FROM t)
SELECT h.kind, h.algorithm, h.hashed_id, h.events, min(d.raw_id) AS raw_id
FROM h LEFT JOIN d USING (kind, algorithm, hashed_id) GROUP BY ALL
"""


RESOLVE_HASHED_IDS_SQL = _resolve_sql()

"""Removal of boilerplate lines by how common they are on their site.

A line that a large share of a site's pages carries is the site's and not the
page's: navigation, notices, footers. The share is taken within each site, so a
line is judged alike on small and large ones, and a sentence that many sites
quote once stays.

Pages are counted by their different texts. Copies and near-duplicates of one text
carry its lines without making them the site's, so they count once, however many
there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.joins import broadcast_if_small
from adlens.llm.near_dedup import duplicate_classes
from adlens.llm.tables import kept, null_safe_join, stored, stored_result

MOST_PAGES = 0.01         # share of a site's different texts that may carry a line
LEAST_PAGES = 5           # a line in fewer texts is never boilerplate, however small the site


def _line_keys(text: Column) -> Column:
    """64-bit hashes of a text's lines, without the white space around them; blank lines have none."""
    lines = F.transform(F.split(text, "\n"), lambda line: F.trim(F.translate(line, "\t\r", "  ")))
    return F.transform(F.filter(lines, lambda line: line != ""), lambda line: F.xxhash64(line))


def _common_lines(carried: DataFrame, totals: DataFrame, most_pages: float, least_pages: int) -> DataFrame:
    """``site, lines``: the lines in too many of a site's texts, from a row ``site, line`` for each text."""
    return (null_safe_join(carried.groupBy("site", "line").agg(F.count("*").alias("carriers"))
                           .where(F.col("carriers") >= least_pages), totals, ("site",))
            .where(F.col("carriers") > most_pages * F.col("pages"))
            .groupBy("site").agg(F.collect_list("line").alias("lines")))


def boilerplate_lines(pages: DataFrame, most_pages: float = MOST_PAGES,
                      least_pages: int = LEAST_PAGES) -> DataFrame:
    """``site, lines``: the keys of each site's boilerplate lines, from ``site, text``.

    A site has fewer such lines than its mean number of lines a page divided by
    ``most_pages``, so the list stays short however large the site is. Only texts
    with lines that are common among different texts are searched for near-duplicates.
    """
    copy = F.xxhash64("text").alias("copy")
    texts = stored(pages.select("site", copy, F.array_distinct(_line_keys(F.col("text"))).alias("keys"))
                   .groupBy("site", "copy").agg(F.first("keys").alias("keys")), "different-texts")
    totals = kept(texts.groupBy("site").agg(F.count("*").alias("pages")))
    common = kept(_common_lines(texts.select("site", F.explode("keys").alias("line")), totals,
                                most_pages, least_pages))
    carriers = stored(null_safe_join(texts, common, ("site",))
                      .select("site", "copy", F.array_intersect("keys", "lines").alias("keys"))
                      .where(F.size("keys") > 0), "carriers")
    alike = duplicate_classes(
        stored(pages.select(copy, "text")
               .join(broadcast_if_small(carriers.select("copy").distinct()), "copy", "left_semi")
               .groupBy("copy").agg(F.first("text").alias("text")), "carrying-texts"), key="copy")
    carried = (carriers.join(alike, "copy")
               .select("site", "class_id", F.explode("keys").alias("line")).distinct())
    return _common_lines(carried, totals, most_pages, least_pages)


def without_boilerplate(docs: DataFrame, site: str = "source", text: str = "text",
                        most_pages: float = MOST_PAGES, least_pages: int = LEAST_PAGES) -> DataFrame:
    """``row, text, dropped``: each row as a struct, its text without boilerplate lines, and how many went.

    Other lines stay as they are and in order, blank ones too. A null text stays
    null; rows without a site are one site.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(site).alias("site"),
                       F.col(text).cast("string").alias("text"))
    boilerplate = stored_result(lambda: boilerplate_lines(rows.select("site", "text"), most_pages, least_pages),
                                "boilerplate-lines")
    common = F.array_intersect(_line_keys(F.col("text")), F.coalesce("lines", F.array().cast("array<bigint>")))
    lines = F.split("text", "\n")
    kept = F.filter(lines, lambda line: F.size(F.array_intersect(_line_keys(line), F.col("common"))) == 0)
    return (null_safe_join(rows, boilerplate, ("site",), "left")
            .select("row", "text", common.alias("common"))
            .select("row", "text", F.when(F.size("common") > 0, kept).alias("kept"))
            .select("row", F.when(F.col("kept").isNull(), F.col("text")).otherwise(F.array_join("kept", "\n"))
                    .alias("text"),
                    F.when(F.col("kept").isNull(), 0).otherwise(F.size(lines) - F.size("kept")).cast("long")
                    .alias("dropped")))


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without its source's boilerplate lines, and how many were dropped."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return without_boilerplate(docs.select("doc_id", "source", "text")).select("row.doc_id", "text", "dropped")


def cleaned_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents with boilerplate lines taken out of ``text``, and ``n_chars`` to match.

    A document that was nothing but boilerplate stays, with an empty text.
    """
    cleaned = without_boilerplate(docs)
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return cleaned.select(*((F.when(F.col("dropped") > 0, new[name]).otherwise(F.col(f"row.`{name}`"))
                             if name in new else F.col(f"row.`{name}`")).alias(name) for name in docs.columns))

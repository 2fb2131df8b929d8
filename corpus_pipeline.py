"""The corpus pipeline: from raw documents to token ids, one stage after another.

Each stage takes ``(spark, docs, tables_dir)`` and works on all that the stage
before it kept. Stages up to the mixing return the columns of `documents`; the last
returns each document's token ids. ``run`` stores every stage's result in the shared
folder and reads it back, so a later stage never repeats an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.llm.byte_bpe import tokenized_documents
from adlens.llm.language_id import in_known_language
from adlens.llm.line_dedup import cleaned_documents
from adlens.llm.mixing import mixed_documents
from adlens.llm.near_dedup import distinct_documents
from adlens.llm.tables import stored

STAGES = [
    ("language_id", in_known_language),
    ("line_dedup", cleaned_documents),
    ("near_dedup", distinct_documents),
    ("source_mixing", mixed_documents),
    ("byte_bpe", tokenized_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over `documents`; the token ids of the finished mix."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs

import os

import pytest

import corpus_pipeline
from adlens.llm import byte_bpe


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no rank files here")
def test_each_stage_acts_on_what_the_one_before_kept(spark, sf0001):
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    # Made-up rows: a copy, a text without letters and a null one.
    copy = docs.orderBy("doc_id").limit(1).withColumn("doc_id", docs["doc_id"] + 10 ** 6)
    odd = spark.createDataFrame([(10 ** 7, "12 34", None, "src0", 5), (10 ** 7 + 1, None, "en", None, None)],
                                docs.schema)
    docs = docs.unionByName(copy).unionByName(odd).persist()
    sizes = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf0001).persist()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
        sizes.append(docs.count())
        assert docs.where("doc_id >= 10000000").count() == 0, name
        if name == "near_dedup":
            assert docs.where("doc_id = 1000000").count() == 0
    assert sizes[1] == sizes[0] - 2 and sizes[2] == sizes[1] and 0 < sizes[3] < sizes[2]
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, sf0001)
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert tokens.count() == docs.count()
    assert all(bytes(r.decoded).decode() == texts[r.doc_id] for r in byte_bpe.decode_ids(tokens).collect())


def test_runs_over_an_empty_table(spark, sf0001, scratch):
    spark.read.parquet(os.path.join(sf0001, "documents.parquet")).limit(0).write.parquet(
        os.path.join(scratch, "documents.parquet"))
    assert corpus_pipeline.run(spark, scratch).count() == 0

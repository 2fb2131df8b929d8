import os

from pyspark.sql import functions as F

from adlens.llm import language_id as lid

# Made-up sentences for the test.
ENGLISH = "The river runs through the old town and the children play by the water every evening. "
GERMAN = "Der Fluss fließt durch die alte Stadt und die Kinder spielen jeden Abend am Wasser. "


def greedy_phrases(text, sample):
    text, sample = lid._plain_bytes(text), lid._plain_bytes(sample)
    phrases, start = 0, 0
    while start < len(text):
        end = start + 1
        while end <= len(text) and text[start:end] in sample:
            end += 1
        start = max(start + 1, end - 1)
        phrases += 1
    return phrases


def test_phrases_equal_a_plain_search():
    parser = lid.CrossParser((("de", GERMAN), ("en", ENGLISH)))
    texts = ["the children fließen", "x", "und die the old zzz!", ENGLISH[:60], "漢字 river"]
    for text, counts in zip(texts, parser.phrases(texts)):
        assert counts.tolist() == [greedy_phrases(text, GERMAN), greedy_phrases(text, ENGLISH)]


def test_odd_rows_and_clashing_columns(spark):
    rows = [(1, ENGLISH, "en", "a"), (2, GERMAN, "de", "b"), (3, None, "en", None), (4, "", None, "c"),
            (5, "12 !?", "en", "d"), (6, "children by the water", None, "e"), (6, "children by the water", None, "e"),
            (7, GERMAN * 2000, None, "f"), (None, "am Wasser spielen", None, "g")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, found string")
    kept = lid.in_known_language(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r.found for r in kept.collect()) == ["a", "b", "e", "e", "f", "g"]
    found = docs.select("found", lid.identified(F.col("text"), lid.language_samples(docs)).alias("x")).collect()
    assert {r.found: r.x.lang for r in found} == {"a": "en", "b": "de", None: "und", "c": "und", "d": "und",
                                                  "e": "en", "f": "de", "g": "de"}
    assert all(0 <= r.x.score <= 1 for r in found)
    assert lid.in_known_language(spark, docs.limit(0), "").count() == 0


def test_held_out_accuracy(spark, sf001):
    truth = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "lang")
    found = lid.document_languages(spark, sf001).join(truth, "doc_id").where("held_out").collect()
    assert len(found) > 200
    assert sum(r.lang == r.lang_pred for r in found) >= 0.97 * len(found)

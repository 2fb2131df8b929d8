"""License detection with a positional index of rare words.

License notices are templates: word sequences with key phrases that must be
there. Their words are indexed by template and position, with their rarity
measured over the whole corpus. In each text, the rarest words that it shares
with a template are looked up. Each posting proposes where the template would
start, and starts that enough rare words agree on are verified: every key phrase
must stand at its place, word for word. The share of template words found at
their places is the match's score.

A phrase is a template that is its own key phrase, so it is found at every place
where its words stand in a row.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm import license_texts as texts
from adlens.llm.batches import text_slices


@dataclass(frozen=True)
class Template:
    label: str
    text: str
    key_phrases: tuple[str, ...] = ()       # none: the whole text is the key phrase


PHRASES = (
    Template("gpl", "gnu general public license"),
    Template("apache", "apache license"),
    Template("cc-by", "cc by"),
    Template("mit", "mit license"),
)

# Public license texts and notices, and the words in them that a copy must keep.
NOTICES = (
    Template("mit", texts.MIT, ("permission is hereby granted free of charge",)),
    Template("bsd", texts.BSD_2_CLAUSE, ("redistribution and use in source and binary forms",)),
    Template("isc", texts.ISC, ("permission to use copy modify", "without fee is hereby granted")),
    Template("zlib", texts.ZLIB, ("this software is provided as is without any express or implied warranty",)),
    Template("gpl", texts.GPL_NOTICE, ("gnu general public license",)),
    Template("lgpl", "under the terms of the gnu lesser general public license as published by the free "
             "software foundation", ("gnu lesser general public license",)),
    Template("gpl-3", "licensed under the gnu general public license version 3",
             ("gnu general public license version 3",)),
    Template("apache-2.0", texts.APACHE_2_NOTICE, ("apache license version 2 0",)),
    Template("mpl-2.0", texts.MPL_2_NOTICE, ("mozilla public license",)),
    Template("cc-by-nc", "licensed under cc by nc 4 0", ("cc by nc",)),
    Template("cc-by-sa", "licensed under cc by sa 4 0", ("cc by sa",)),
    Template("all-rights-reserved", "all rights reserved", ("all rights reserved",)),
)

RARE_WORDS = 8            # looked up for each notice that a text may hold
AGREEING = 2              # places of rare words that must propose the same start

_SPACED = bytes(c if c >= 128 or chr(c).isdigit() or chr(c).islower() else c + 32 if chr(c).isupper() else 32
                for c in range(256))
_FOUND = "n_words bigint, places array<struct<label string, start bigint, score double, phrase boolean>>"


def words_of(text: str) -> list[bytes]:
    """Words of digits, letters and non-ASCII characters, with A to Z in lower case."""
    return text.encode().translate(_SPACED).split()


@dataclass(frozen=True)
class IndexedTemplate:
    label: str
    words: list[bytes]
    keys: list[tuple[int, list[bytes]]]     # key phrases and where they stand
    required: frozenset[bytes]              # the key phrases' words
    by_rarity: list[bytes]
    positions: dict[bytes, list[int]]
    is_phrase: bool


class TemplateIndex:
    """The templates' words with their positions, the rarest in the corpus first."""

    def __init__(self, phrases: tuple[Template, ...], notices: tuple[Template, ...],
                 documents_with: dict[bytes, int]) -> None:
        self.templates = []
        for template in (*phrases, *notices):
            words = words_of(template.text)
            keys = [self._place(words, words_of(k)) for k in template.key_phrases or (template.text,)]
            by_rarity = sorted({*words}, key=lambda w: (documents_with.get(w, 0), w))
            positions = {word: [n for n, w in enumerate(words) if w == word] for word in by_rarity}
            is_phrase = template in phrases
            if is_phrase:       # one occurrence of its rarest word is enough to find it, and finds it once
                positions = {by_rarity[0]: positions[by_rarity[0]][:1]}
            self.templates.append(IndexedTemplate(template.label, words, keys, frozenset(w for _, k in keys for w in k),
                                                  by_rarity, positions, is_phrase))
        self.vocabulary = {word for template in self.templates for word in template.words}

    @staticmethod
    def _place(words: list[bytes], phrase: list[bytes]) -> tuple[int, list[bytes]]:
        return next((n, phrase) for n in range(len(words)) if words[n:n + len(phrase)] == phrase)

    def _postings(self, present: set[bytes]) -> tuple[dict[bytes, list[tuple[int, int]]], dict[int, int]]:
        """``(template, position)`` by word to look up in a text of these words, and how many must agree."""
        postings: dict[bytes, list[tuple[int, int]]] = {}
        needed = {}
        for number, template in enumerate(self.templates):
            if not template.required <= present:
                continue
            rarest = [w for w in template.by_rarity if w in present][:1 if template.is_phrase else RARE_WORDS]
            for word in rarest:
                postings.setdefault(word, []).extend((number, position) for position in template.positions[word])
            needed[number] = min(AGREEING, sum(len(template.positions[word]) for word in rarest))
        return postings, needed

    def places(self, words: list[bytes]) -> Iterator[tuple[str, int, float, bool]]:
        """``label, start, score, is_phrase`` of every verified match, in order of start."""
        postings, needed = self._postings(self.vocabulary.intersection(words))
        if not postings:
            return
        starts = Counter((at - position, number) for at, word in enumerate(words) if word in postings
                         for number, position in postings[word])
        for (start, number), agreeing in sorted(starts.items()):
            template = self.templates[number]
            if agreeing >= needed[number] and all(start + n >= 0 and words[start + n:start + n + len(key)] == key
                                                  for n, key in template.keys):
                first, length = max(start, 0), len(template.words)
                there = sum(a == b for a, b in zip(words[first:start + length], template.words[first - start:]))
                yield template.label, first, there / length, template.is_phrase


def documents_with_words(text: Column, docs: DataFrame, words: set[bytes]) -> dict[bytes, int]:
    """The number of documents that hold each of the given words, over the whole table."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[bytes] = Counter()
        for batch in batches:
            for _, values in text_slices(batch.column("text")):
                for value in values:
                    held.update(words.intersection(words_of(value)))
        yield pa.RecordBatch.from_pydict({"word": pa.array([*held], pa.binary()),
                                          "n": pa.array([*held.values()], pa.int64())})

    counted = docs.select(text.cast("string").alias("text")).mapInArrow(count, "word binary, n bigint")
    # At most one row for each template word.
    return {bytes(row.word): row.n for row in counted.groupBy("word").agg(F.sum("n").alias("n")).collect()}


def license_places(docs: DataFrame, text: str = "text", phrases: tuple[Template, ...] = PHRASES,
                   notices: tuple[Template, ...] = NOTICES) -> Column:
    """A struct ``n_words, places`` for each text of ``docs``; a null text has no words.

    A place has its label, the word it starts at (from 0), its score and whether
    it is one of the phrases. Matches may overlap, and equal ones at other places
    are all listed.
    """
    vocabulary = {word for template in (*phrases, *notices) for word in words_of(template.text)}
    index = TemplateIndex(phrases, notices, documents_with_words(F.col(text), docs, vocabulary))

    @F.arrow_udf(_FOUND)
    def scan(column: pa.Array) -> pa.Array:
        counts, places = [], []
        for value in (value for _, values in text_slices(column) for value in values):
            words = words_of(value)
            counts.append(len(words))
            places.append([dict(zip(("label", "start", "score", "phrase"), place)) for place in index.places(words)])
        kind = pa.struct([("label", pa.string()), ("start", pa.int64()), ("score", pa.float64()),
                          ("phrase", pa.bool_())])
        return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(places, pa.list_(kind))],
                                          ["n_words", "places"])

    # Marked so that Spark scans a text once, however many columns are made of the result.
    return scan.asNondeterministic()(F.col(text).cast("string"))


def license_summary(docs: DataFrame) -> DataFrame:
    """Per document: its words, the places of the phrases, and the labels of phrases and notices."""
    def labels(places: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")

    starts = F.transform("phrases", lambda p: p["start"])
    return (docs.select("doc_id", license_places(docs).alias("found"))
            .select("doc_id", "found.n_words", "found.places",
                    F.filter("found.places", lambda p: p["phrase"]).alias("phrases"))
            .select("doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
                    F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
                    labels(F.col("phrases")).alias("base_labels"), labels(F.col("places")).alias("labels"),
                    F.coalesce(F.array_max(F.transform("places", lambda p: p["score"])), F.lit(0.0)).alias("score")))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License labels of every document and where its license phrases stand."""
    return license_summary(spark.read.parquet(f"{tables_dir}/documents.parquet"))

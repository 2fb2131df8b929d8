"""Language identification by cross-parsing against labelled text.

A suffix automaton holds every substring of a language's sample. A text is
parsed greedily through it: a phrase runs as long as it occurs in the sample,
then the next phrase starts. Text in the sample's language needs few phrases.
Phrase counts are normalised by the logarithm of the sample's size, the bits it
takes to point at a phrase (Ziv and Merhav's cross-entropy estimate), and the
language that needs the fewest wins.

Texts are parsed side by side: one numpy step moves every parse of a batch, in
every language, one byte ahead. Long texts are cut into stretches that are
parsed alike and summed, so no text holds up its batch.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlens.llm.batches import text_slices

# The labelled sample that the automata are built from, per language: so many
# rows, chosen by a hash of their id, and so many characters of each.
SAMPLE_ROWS = 64
SAMPLE_CHARS = 512
STRETCH = 1024
UNKNOWN = "und"

Samples = tuple[tuple[str, str], ...]


def _plain_bytes(text: str) -> bytes:
    """Lower-case UTF-8 in which ASCII characters other than letters are spaces."""
    return text.lower().encode().translate(_SPACED)


_SPACED = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))


def suffix_automaton(data: bytes) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring; state 0 is the root."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for symbol in data:
        state = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and symbol not in moves[at]:
            moves[at][symbol] = state
            at = link[at]
        if at >= 0:
            target = moves[at][symbol]
            if length[target] == length[at] + 1:
                link[state] = target
            else:
                clone = len(moves)
                moves.append(dict(moves[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                link[target] = link[state] = clone
                while at >= 0 and moves[at].get(symbol) == target:
                    moves[at][symbol] = clone
                    at = link[at]
        last = state
    return moves


class CrossParser:
    """The automata of all languages in one table: state and symbol give the next state.

    Entries hold the next state doubled, plus one where no sample text goes on
    with the symbol and a new phrase starts at the root.
    """

    def __init__(self, samples: Samples) -> None:
        plain = [_plain_bytes(sample) for _, sample in samples]
        self.languages = [name for name, _ in samples]
        self.bits = np.array([np.log2(max(2, len(data))) for data in plain])
        known = sorted(set(b"".join(plain)))
        self.codes = np.full(256, len(known), dtype=np.int32)      # the last code: in no sample
        self.codes[known] = np.arange(len(known))
        self.width = len(known) + 1
        tables, roots, base = [], [], 0
        for data in plain:
            moves = suffix_automaton(data)
            table = np.full((len(moves), self.width), 2 * base + 1, dtype=np.int32)
            for symbol, target in moves[0].items():
                table[:, self.codes[symbol]] = 2 * (base + target) + 1
            states = np.repeat(np.arange(len(moves)), [len(m) for m in moves])
            symbols = np.fromiter((s for m in moves for s in m), np.int64, len(states))
            targets = np.fromiter((t for m in moves for t in m.values()), np.int64, len(states))
            inner = states > 0             # at the root every step starts a phrase
            table[states[inner], self.codes[symbols[inner]]] = 2 * (base + targets[inner])
            tables.append(table)
            roots.append(base)
            base += len(moves)
        self.table = np.concatenate(tables).reshape(-1)
        self.roots = np.array(roots)

    def phrases(self, texts: list[str]) -> np.ndarray:
        """The number of phrases of every text (rows) in every language (columns)."""
        plain = [_plain_bytes(text) for text in texts]
        sizes = np.array([len(data) for data in plain])
        codes = self.codes[np.frombuffer(b"".join(plain), dtype=np.uint8)]
        pieces = -(-sizes // STRETCH)
        text_of = np.repeat(np.arange(len(texts)), pieces)
        nth = np.arange(len(text_of)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        begins = np.repeat(np.cumsum(sizes) - sizes, pieces) + nth * STRETCH
        lengths = np.minimum(STRETCH, np.repeat(sizes, pieces) - nth * STRETCH)
        order = np.argsort(-lengths, kind="stable")
        text_of, begins, lengths = text_of[order], begins[order], lengths[order]
        going = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)), side="left")
        states = np.repeat(self.roots[:, None], len(begins), axis=1)
        counts = np.zeros(states.shape, dtype=np.int64)
        for step, active in enumerate(going.tolist()):
            found = self.table.take(states[:, :active] * self.width + codes[begins[:active] + step])
            counts[:, :active] += found & 1
            states[:, :active] = found >> 1
        return np.array([np.bincount(text_of, weights=c, minlength=len(texts)) for c in counts]).T

    def identify(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """The best language of each text and how far it is ahead of the second, from 0 to 1."""
        costs = self.phrases(texts) * self.bits
        best = costs.argmin(axis=1)
        if len(self.languages) == 1:
            lead = np.ones(len(texts))
        else:
            first, second = np.partition(costs, 1, axis=1)[:, :2].T
            lead = 1 - first / np.maximum(second, 1)
        return [self.languages[n] for n in best], np.clip(lead, 0, 1)


@lru_cache(maxsize=1)
def cross_parser(samples: Samples) -> CrossParser:
    return CrossParser(samples)


def language_samples(labelled: DataFrame, key: str = "doc_id", text: str = "text",
                     lang: str = "lang") -> Samples:
    """Sample text of every language among rows with a text that has letters and a label.

    At most SAMPLE_ROWS rows of a language, those whose id has the lowest hash,
    and SAMPLE_CHARS characters of each: bounded however many rows are labelled.
    """
    rows = labelled.select(F.col(lang).cast("string").alias("lang"),
                           F.xxhash64(F.col(key).cast("string")).alias("draw"),
                           F.substring(F.col(text).cast("string"), 1, SAMPLE_CHARS).alias("text"))
    draw = Window.partitionBy("lang").orderBy("draw", "text")
    chosen = (rows.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
              .withColumn("n", F.row_number().over(draw)).where(F.col("n") <= SAMPLE_ROWS)
              .groupBy("lang").agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("n", "text"))),
                                                            lambda row: row["text"]), "\n").alias("text")))
    return tuple(sorted((row.lang, row.text) for row in chosen.collect()))


def identified(text: Column, samples: Samples) -> Column:
    """A struct ``lang, score`` for each text; null texts and texts without a letter are `und`, 0."""
    @F.arrow_udf("lang string, score double")
    def identify(column: pa.Array) -> pa.Array:
        languages, scores = np.full(len(column), UNKNOWN, dtype=object), np.zeros(len(column))
        for start, texts in text_slices(column):
            rows = [n for n, text in enumerate(texts) if any(map(str.isalpha, text))]
            if samples and rows:
                places = start + np.array(rows)
                languages[places], scores[places] = cross_parser(samples).identify([texts[n] for n in rows])
        return pa.StructArray.from_arrays([pa.array(languages, pa.string()), pa.array(scores)], ["lang", "score"])

    # Marked so that a filter on the result does not make Spark parse the text twice.
    return identify.asNondeterministic()(text.cast("string"))


def held_out(key: Column) -> Column:
    """A third of the rows, by a checksum of their id, that learning never sees."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id, held_out, lang_pred, score`` of every document, learned from the rows not held out."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    samples = language_samples(docs.where(~held_out(F.col("doc_id"))))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        identified(F.col("text"), samples).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))


def in_known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents whose text is in one of the languages that the labelled rows teach.

    Drops null texts and texts without a letter; when no row is labelled there
    is nothing to tell languages by, and no document stays.
    """
    samples = language_samples(docs)
    kept = docs.select(F.struct("*").alias("row"), identified(F.col("text"), samples).alias("found"))
    return kept.where(F.col("found.lang") != UNKNOWN).select("row.*")

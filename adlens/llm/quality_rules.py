"""Quality rules whose statistics an isolation forest judges together.

Fixed limits on single statistics catch the plain cases. The forest catches
documents that are unlike good ones in the combination: random splits of the
rule statistics isolate an odd document after few steps. The cut on that score
is calibrated over every labelled row.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm.batches import text_slices
from adlens.llm.tables import stored

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\x0b\x0c\r"
WINDOW = 5
LEAST_WORDS = 10
MOST_REPEATED = 20        # percent of the words

TREES = 100
TREE_ROWS = 256           # the forest learns from at most TREES * TREE_ROWS labelled rows
DEPTH = 8
FEATURES = 4
GOOD_LOSS = 0.002         # share of the rows labelled good that the forest may reject
STEPS = 1000              # resolution of the calibrated cut

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_COUNTS = ", ".join(f"{name} bigint" for name in STATISTICS)


def repeated_words(words: list[bytes]) -> int:
    """Words inside a WINDOW-word window that the text holds twice or more."""
    if len(words) <= WINDOW:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(word, len(numbers)) for word in words])
    # A window's 64-bit fingerprint: random values of its words, weighted by place.
    draw = np.random.Generator(np.random.PCG64(7)).integers(0, 2 ** 64, len(numbers) + WINDOW, dtype=np.uint64)
    values, weights = draw[WINDOW:][ids], draw[:WINDOW] | np.uint64(1)
    size = len(words) - WINDOW + 1
    windows = sum(values[n:n + size] * weights[n] for n in range(WINDOW))
    order = np.argsort(windows)
    same = np.diff(windows[order]) == 0
    if not same.any():
        return 0
    twice = np.zeros(size, dtype=bool)
    twice[order[:-1][same]] = twice[order[1:][same]] = True
    covered = np.zeros(len(words), dtype=bool)
    for n in range(WINDOW):
        covered[n:n + size] |= twice
    return int(covered.sum())


def text_statistics(text: str) -> tuple[int, ...]:
    """The STATISTICS of a text; only ASCII white space parts words."""
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words))


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = (text for _, texts in text_slices(batch.column("text")) for text in texts)
        rows = np.array([*map(text_statistics, texts)], dtype=np.int64).reshape(-1, len(STATISTICS))
        yield pa.RecordBatch.from_arrays([batch.column("key"), *map(pa.array, np.ascontiguousarray(rows.T))],
                                         ["key", *STATISTICS])


def rule_statistics(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key and STATISTICS of every document; a null text counts as empty."""
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(_measured, f"key {rows.schema['key'].dataType.simpleString()}, {_COUNTS}") \
               .withColumnRenamed("key", key)


def _features(counts: np.ndarray) -> np.ndarray:
    """What the forest splits on: mean word length and the rules' shares, alike for short and long texts.

    Shares are per thousand and on a logarithmic scale, so that few and none differ as much as many and few.
    """
    words, chars, symbols, lines, repeated = counts.T.astype(float)
    some = np.maximum(words, 1)
    shares = np.stack([symbols / np.maximum(chars, 1), lines / some, repeated / some])
    return np.vstack([np.log1p(chars / some), np.log1p(1000 * shares)]).T


@dataclass(frozen=True)
class IsolationForest:
    """Trees as arrays: the feature and value each node splits on, and its depth when it is a leaf.

    Node n's children are 2n + 1 and 2n + 2.
    """

    feature: np.ndarray
    value: np.ndarray
    path: np.ndarray

    @staticmethod
    def fit(good: np.ndarray, low: np.ndarray, high: np.ndarray, seed: int = 11) -> IsolationForest:
        """Trees over good rows, with splits drawn from the range ``low`` to ``high`` of all rows.

        Regions that good rows leave empty are cut off early, so what falls there is isolated.
        """
        rng = np.random.default_rng(seed)
        shape = (TREES, 2 ** (DEPTH + 1) - 1)
        forest = IsolationForest(np.full(shape, -1), np.zeros(shape), np.zeros(shape))

        def grow(tree: int, node: int, held: np.ndarray, low: np.ndarray, high: np.ndarray, level: int) -> None:
            splittable = np.flatnonzero(high > low)
            if level == DEPTH or len(held) < 2 or not len(splittable):
                forest.path[tree, node] = level + _mean_path(len(held))
                return
            feature = rng.choice(splittable)
            value = rng.uniform(low[feature], high[feature])
            forest.feature[tree, node], forest.value[tree, node] = feature, value
            left, split = held[:, feature] <= value, np.arange(len(low)) == feature
            grow(tree, 2 * node + 1, held[left], low, np.where(split, value, high), level + 1)
            grow(tree, 2 * node + 2, held[~left], np.where(split, value, low), high, level + 1)

        for tree in range(TREES):
            grow(tree, 0, good[rng.permutation(len(good))[:TREE_ROWS]], low, high, 0)
        return forest

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """From 0 (ordinary) to 1 (isolated at once)."""
        total = np.zeros(len(rows))
        for feature, value, path in zip(self.feature, self.value, self.path):
            node = np.zeros(len(rows), dtype=np.int64)
            while (inner := np.flatnonzero(feature[node] >= 0)).size:
                at = node[inner]
                node[inner] = 2 * at + 1 + (rows[inner, feature[at]] > value[at])
            total += path[node]
        return 2.0 ** (-total / TREES / _mean_path(TREE_ROWS))


def _mean_path(rows: int) -> float:
    """Mean depth of a search that fails in a random tree over so many rows."""
    return 2 * (np.log(rows - 1) + np.euler_gamma) - 2 * (rows - 1) / rows if rows > 2 else float(rows == 2)


def features() -> Column:
    """The forest's features as an expression over the STATISTICS columns."""
    @F.arrow_udf("array<double>")
    def compute(*counts: pa.Array) -> pa.Array:
        rows = _features(np.stack([np.asarray(c) for c in counts], axis=1))
        return pa.FixedSizeListArray.from_arrays(pa.array(rows.reshape(-1)), FEATURES).cast(pa.list_(pa.float64()))

    return compute(*(F.col(name) for name in STATISTICS))


def anomaly(forest: IsolationForest) -> Column:
    """The forest's score as an expression over the STATISTICS columns."""
    @F.arrow_udf("double")
    def score(*counts: pa.Array) -> pa.Array:
        return pa.array(forest.scores(_features(np.stack([np.asarray(c) for c in counts], axis=1))))

    return score(*(F.col(name) for name in STATISTICS))


def judged(statistics: DataFrame, labels: DataFrame, key: str = "doc_id", quality: str = "quality") -> DataFrame:
    """``statistics`` with ``base_failed``, ``anomaly`` and ``kept``.

    ``labels`` says of some keys whether they are good (1) or bad (0). The forest
    learns from a sample of the rows labelled good that pass the base rules, and
    its cut is the lowest that rejects at most GOOD_LOSS of all of these rows.
    Without rows labelled good only the base rules judge.
    """
    rule = ((F.col("n_words") < LEAST_WORDS)
            | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words")))
    based = statistics.withColumn("base_failed", rule)
    good = (based.where(~F.col("base_failed"))
            .join(labels.where(F.col(quality) == 1).select(key).distinct(), key, "left_semi"))
    sample = (good.select(*STATISTICS).orderBy(F.xxhash64(F.col(key), F.lit(5)), *STATISTICS)
              .limit(TREES * TREE_ROWS).collect())
    if not sample:
        return based.withColumns({"anomaly": F.lit(0.0), "kept": ~F.col("base_failed")})
    ranges = based.select(features().alias("x")).agg(
        *(bound(F.col("x")[n]) for bound in (F.min, F.max) for n in range(FEATURES))).first()
    forest = IsolationForest.fit(_features(np.array(sample, dtype=np.int64)),
                                 np.array(ranges[:FEATURES]), np.array(ranges[FEATURES:]))
    step = F.ceil(anomaly(forest) * STEPS).cast("int")
    counted = sorted(map(tuple, good.groupBy(step.alias("step")).count().collect()), reverse=True)
    allowed, cut = GOOD_LOSS * sum(n for _, n in counted), STEPS
    for step_up, rows in counted:               # at most STEPS + 1 rows
        cut = step_up                           # scores up to the cut are kept
        allowed -= rows
        if allowed < 0:
            break
    scored = based.withColumn("anomaly", anomaly(forest))
    return scored.withColumn("kept", ~F.col("base_failed") & (F.col("anomaly") <= cut / STEPS))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule statistics of every document and whether it is kept."""
    # Stored, so that texts are measured once for the sample, the cut and the result.
    measured = stored(rule_statistics(spark.read.parquet(f"{tables_dir}/documents.parquet")), "rule-statistics")
    return judged(measured, spark.read.parquet(f"{tables_dir}/labels.parquet"))

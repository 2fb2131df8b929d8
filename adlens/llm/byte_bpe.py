"""Byte-level BPE encoding and decoding with a public rank file.

Texts are cut into pieces without a regular expression. Every character gets a
class (letter, number, white space, other) and, from the characters after it, a
symbol. A symbol stands for a function on the cutter's states, so the state at
every character follows from composing functions. Composition is associative:
blocks of characters are composed side by side in numpy, then joined. A piece
starts where state and symbol say so.

Each distinct piece is merged once, by the ranks of its byte pairs, and cached.
The byte offset of every token is retained; decoding lays the tokens' bytes down
at these offsets.

The cut equals that of the pattern published with the rank files:

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+
"""

from __future__ import annotations

import base64
import heapq
import os
import sys
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm.batches import text_slices

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
CACHED_PIECES = 100_000
SCAN_BLOCK = 64

# Unicode's White_Space property.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
               0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
ROW_END = "\ud800"        # parts the rows of a batch; valid text never holds it

# Symbols. A gap is white space before more white space or the end of the text.
LETTER, NUMBER, OTHER, GAP, LEAD_SPACE, LAST_SPACE, CLITIC_2, CLITIC_3, END = range(9)
# States: the kind of piece that is open after a character.
NONE, IN_LETTERS, IN_NUMBERS, IN_OTHERS, IN_GAP, AFTER_SPACE, ONE_MORE, TWO_MORE = range(8)


def _step(state: int, symbol: int) -> tuple[int, bool]:
    """The state after a character, and whether the character starts a piece."""
    if state == TWO_MORE and symbol == LETTER:
        return ONE_MORE, False
    if state == ONE_MORE and symbol == LETTER:
        return NONE, False
    if symbol in (CLITIC_2, CLITIC_3):
        if state in (IN_OTHERS, AFTER_SPACE):
            return IN_OTHERS, False
        return (ONE_MORE if symbol == CLITIC_2 else TWO_MORE), True
    if symbol in (LETTER, NUMBER, OTHER):
        inside = {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS, OTHER: IN_OTHERS}[symbol]
        return inside, state not in (inside, AFTER_SPACE)
    if symbol == GAP:
        return IN_GAP, state != IN_GAP
    return (AFTER_SPACE if symbol == LEAD_SPACE else NONE), True


@lru_cache(maxsize=1)
def _automaton() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Composition table of the state functions, their images, and the starts by state and symbol."""
    functions = [tuple(_step(state, symbol)[0] for state in range(8)) for symbol in range(9)]
    known = {f: n for n, f in reversed([*enumerate(functions)])}
    functions = [*functions]
    for f in functions:                   # grows until composing gives nothing new
        for symbol in range(9):
            g = tuple(functions[symbol][state] for state in f)
            if g not in known:
                known[g] = len(functions)
                functions.append(g)
    compose = np.array([[known[tuple(g[state] for state in f)] for g in functions] for f in functions],
                       dtype=np.uint8)
    starts = np.array([[_step(state, symbol)[1] for symbol in range(9)] for state in range(8)])
    return compose, np.array(functions, dtype=np.uint8), starts


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """The symbol of every code point as far as it needs no look ahead.

    Letters and numbers are those of the public tokenizer library, whose Unicode
    version is not Python's.
    """
    table = np.full(sys.maxunicode + 1, OTHER, dtype=np.uint8)
    single_bytes = {bytes([n]): n for n in range(256)}
    everything = "".join(map(chr, (*range(0xD800), *range(0xE000, sys.maxunicode + 1))))
    for kind, symbol in ((r"\p{L}", LETTER), (r"\p{N}", NUMBER)):
        library = tiktoken.Encoding(kind, pat_str=kind, mergeable_ranks=single_bytes, special_tokens={})
        members = bytes(library.encode_ordinary(everything)).decode()
        table[np.frombuffer(members.encode("utf-32-le"), dtype=np.uint32)] = symbol
    table[WHITE_SPACE] = GAP
    table[ord(ROW_END)] = END
    return table


def _symbols(codes: np.ndarray) -> np.ndarray:
    symbols = _classes()[codes]
    solid = np.append(symbols[1:] < GAP, False)
    last = (symbols == GAP) & solid
    space = codes == ord(" ")
    quotes = np.flatnonzero(codes == ord("'"))
    symbols[last & space] = LEAD_SPACE
    symbols[last & ~space] = LAST_SPACE
    ahead = np.append(codes, [0, 0])
    first, second = ahead[quotes + 1], ahead[quotes + 2]
    symbols[quotes[np.isin(first, [ord(c) for c in "stmd"])]] = CLITIC_2
    pairs = [(first == ord(a)) & (second == ord(b)) for a, b in ("re", "ve", "ll")]
    symbols[quotes[np.logical_or.reduce(pairs)]] = CLITIC_3
    return symbols


def _states(functions: np.ndarray) -> np.ndarray:
    """The state after each function, all applied in turn from the state NONE."""
    compose, images, _ = _automaton()
    if len(functions) <= SCAN_BLOCK:
        state, states = NONE, []
        for f in functions.tolist():
            state = images[f, state]
            states.append(state)
        return np.array(states, dtype=np.uint8)
    blocks = -(-len(functions) // SCAN_BLOCK)
    padded = np.full(blocks * SCAN_BLOCK, END, dtype=np.uint8)
    padded[:len(functions)] = functions
    steps = np.ascontiguousarray(padded.reshape(blocks, SCAN_BLOCK).T)
    for n in range(1, SCAN_BLOCK):
        steps[n] = compose[steps[n - 1], steps[n]]
    before = np.append(np.uint8(NONE), _states(steps[-1])[:-1])
    return np.ascontiguousarray(images[steps, before].T).reshape(-1)[:len(functions)]


def piece_starts(text: str) -> np.ndarray:
    """Where the pieces of a text start; rows in it are parted by ROW_END, which starts one too."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    symbols = _symbols(codes)
    before = np.append(np.uint8(NONE), _states(symbols)[:-1])
    return np.flatnonzero(_automaton()[2][before, symbols])


class Vocabulary(dict):
    """Token ids of pieces, as int32 bytes.

    A piece not met before is merged, and kept while there is room: common pieces come early.
    """

    def __init__(self, rank_file: bytes) -> None:
        super().__init__({ROW_END: b""})
        pairs = (line.split() for line in rank_file.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        by_id = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            by_id[rank] = token
        self.lengths = np.array([len(token) for token in by_id])
        self.begins = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(by_id), dtype=np.uint8)

    def __missing__(self, piece: str) -> bytes:
        data = piece.encode()
        whole = self.ranks.get(data)
        ids = [whole] if whole is not None else self._merge(data) if len(data) < 100 else self._merge_long(data)
        found = np.array(ids, dtype=np.int32).tobytes()
        if len(self) < CACHED_PIECES:
            self[piece] = found
        return found

    def _merge(self, data: bytes) -> list[int]:
        """Join the pair of lowest rank, the first of equals, until no pair has a rank."""
        rank, none = self.ranks.get, len(self.lengths)
        cuts = list(range(len(data) + 1))
        pairs = [rank(data[n:n + 2], none) for n in range(len(data) - 1)]
        while pairs and (low := min(pairs)) < none:
            n = pairs.index(low)
            del cuts[n + 1], pairs[n]
            if n < len(pairs):
                pairs[n] = rank(data[cuts[n]:cuts[n + 2]], none)
            if n:
                pairs[n - 1] = rank(data[cuts[n - 1]:cuts[n + 1]], none)
        return [self.ranks[data[a:b]] for a, b in zip(cuts, cuts[1:])]

    def _merge_long(self, data: bytes) -> list[int]:
        """The same with a heap of pairs, for pieces of any length."""
        size = len(data)
        after = list(range(1, size + 2))          # where the token at a position ends
        before = list(range(-1, size))
        alive = [True] * size
        heap: list[tuple[int, int, int]] = []

        def offer(start: int) -> None:
            if start >= 0 and after[start] < size:
                end = after[after[start]]
                if (rank := self.ranks.get(data[start:end])) is not None:
                    heapq.heappush(heap, (rank, start, end))

        for start in range(size - 1):
            offer(start)
        while heap:
            _, start, end = heapq.heappop(heap)
            middle = after[start]
            if not alive[start] or middle >= size or after[middle] != end:
                continue                          # one of the two has been merged since
            alive[middle] = False
            after[start] = end
            if end < size:
                before[end] = start
            offer(before[start])
            offer(start)
        starts = [n for n in range(size) if alive[n]]
        return [self.ranks[data[n:after[n]]] for n in starts]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in a row, and the number of tokens of each."""
        joined = ROW_END.join([*texts, ""])
        starts = piece_starts(joined)
        row_ends = np.cumsum([len(text) + 1 for text in texts]) - 1
        last = np.searchsorted(starts, row_ends)          # the piece that is the row's end
        bounds = starts.tolist()
        found = list(map(self.__getitem__, map(joined.__getitem__, map(slice, bounds, [*bounds[1:], len(joined)]))))
        sizes = np.cumsum(np.fromiter(map(len, found), np.int64, len(found))) // 4
        return np.frombuffer(b"".join(found), dtype=np.int32), np.diff(sizes[last], prepend=0)

    def offsets(self, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each token's bytes start in its own text, and each text's number of bytes."""
        ends = np.append(0, np.cumsum(self.lengths[ids]))
        bounds = ends[np.append(0, np.cumsum(counts))]
        return ends[:-1] - np.repeat(bounds[:-1], counts), np.diff(bounds)

    def decode(self, ids: np.ndarray, counts: np.ndarray, offsets: np.ndarray,
               sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all texts in a row, and where each text ends."""
        ends = np.cumsum(sizes)
        places = offsets + np.repeat(ends - sizes, counts)
        lengths = self.lengths[ids]
        source = np.repeat(self.begins[ids] - places, lengths) + np.arange(lengths.sum())
        return self.bytes[source], ends


@lru_cache(maxsize=1)
def vocabulary(rank_file: bytes) -> Vocabulary:
    return Vocabulary(rank_file)


def _lists(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()),
                                    pa.array(values, pa.int32()))


def _encoded(batches: Iterator[pa.RecordBatch], rank_file: bytes, columns: list[str]) -> Iterator[pa.RecordBatch]:
    words = vocabulary(rank_file)
    for batch in batches:
        for start, texts in text_slices(batch.column("text")):
            ids, counts = words.encode(texts)
            offsets, sizes = words.offsets(ids, counts)
            made = {"ids": _lists(ids, counts)}
            if "offsets" in columns:
                made["offsets"] = _lists(offsets, counts)
            if "decoded" in columns:
                data, ends = words.decode(ids, counts, offsets, sizes)
                made["decoded"] = pa.Array.from_buffers(
                    pa.binary(), len(ends), [None, pa.py_buffer(np.append(0, ends).astype(np.int32)),
                                             pa.py_buffer(np.ascontiguousarray(data))])
            yield pa.RecordBatch.from_arrays(
                [batch.column("key").slice(start, len(texts)), *(made[c] for c in columns)], ["key", *columns])


def _decoded(batches: Iterator[pa.RecordBatch], rank_file: bytes) -> Iterator[pa.RecordBatch]:
    words = vocabulary(rank_file)
    for batch in batches:
        rows = [words.decode(np.asarray(ids, np.int32), np.array([len(ids)]), *words.offsets(
            np.asarray(ids, np.int32), np.array([len(ids)])))[0].tobytes() if ids is not None else None
            for ids in batch.column("ids").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(rows, pa.binary())], ["key", "decoded"])


def read_rank_file(path: str | None = None) -> bytes:
    """A rank file's content; without a path, the many-language file in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, key: str = "doc_id", text: str = "text", rank_file: bytes | None = None,
                 columns: tuple[str, ...] = ("ids", "offsets")) -> DataFrame:
    """One row per row of ``docs``: its key and the asked columns.

    ``ids`` are the token ids, ``offsets`` the byte each token starts at, and
    ``decoded`` the bytes that the ids and offsets give back. A null text counts
    as empty and has no tokens. Special tokens' names are ordinary text. Other
    columns of ``docs`` are left aside, whatever their names.
    """
    kinds = {"ids": "array<int>", "offsets": "array<int>", "decoded": "binary"}
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    schema = ", ".join([f"key {rows.schema['key'].dataType.simpleString()}",
                        *(f"{name} {kinds[name]}" for name in columns)])
    encode = partial(_encoded, rank_file=rank_file or read_rank_file(), columns=list(columns))
    return rows.mapInArrow(encode, schema).withColumnRenamed("key", key)


def decode_ids(encoded: DataFrame, key: str = "doc_id", ids: str = "ids",
               rank_file: bytes | None = None) -> DataFrame:
    """``key, decoded``: the bytes that stored token ids stand for (null ids: null)."""
    rows = encoded.select(F.col(key).alias("key"), F.col(ids).cast("array<int>").alias("ids"))
    decode = partial(_decoded, rank_file=rank_file or read_rank_file())
    return rows.mapInArrow(decode, f"key {rows.schema['key'].dataType.simpleString()}, decoded binary") \
               .withColumnRenamed("key", key)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to."""
    return token_digests(spark.read.parquet(f"{tables_dir}/documents.parquet"))


def token_digests(docs: DataFrame) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256``, in lower-case hex.

    The first digest is of the decimal ids joined by commas, the second of the decoded bytes.
    """
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return encode_texts(docs, columns=("ids", "decoded")).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def tokenized_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``doc_id, ids, offsets`` of every row: its token ids and the byte each starts at."""
    return encode_texts(docs)

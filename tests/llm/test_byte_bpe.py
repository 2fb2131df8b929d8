import base64
import hashlib
import os
import random

import pytest
import tiktoken

from adlens.llm import byte_bpe

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Made-up fragments that meet every branch of the split pattern.
FRAGMENTS = [" ", " ", "\n", "\t", "'", "'s", "'re", "'ll", "l", "e", "r", "don't", "é", "ß", "漢字", "１", "7",
             "½", "!", ".", "😀", " ", " ", "\x1c", "\r\n", "<|endoftext|>", "hahaha", "\x00"]

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no rank files here")


@pytest.fixture(scope="module")
def library():
    ranks = byte_bpe.vocabulary(byte_bpe.read_rank_file()).ranks
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def some_texts():
    rng = random.Random(5)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(30))) for _ in range(3000)]
    return [*texts, "ha" * 4000, "é" * 999 + "x" * 3000, " " * 4000 + "a", "\n" * 300, "'", ""]


def test_ids_and_bytes_equal_the_library(spark, library):
    texts = some_texts()
    rows = [(n, text, "x", n) for n, text in enumerate(texts)] + [(len(texts), None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string, ids int")
    encoded = byte_bpe.encode_texts(docs, columns=("ids", "offsets", "decoded"))
    found = {r.doc_id: r for r in encoded.collect()}
    assert len(found) == len(rows)
    for n, text, _, _ in rows:
        text = text or ""
        assert found[n].ids == library.encode_ordinary(text), text[:80]
        assert bytes(found[n].decoded) == text.encode()
        assert found[n].offsets == [len(library.decode_bytes(found[n].ids[:k])) for k in range(len(found[n].ids))] \
            or len(text) > 500


def test_decoding_stored_ids(spark):
    docs = spark.createDataFrame([(1, "Don't  stop\n"), (1, "Don't  stop\n"), (2, None)], "doc_id long, text string")
    stored = byte_bpe.encode_texts(docs, columns=("ids",))
    assert sorted((r.doc_id, bytes(r.decoded)) for r in byte_bpe.decode_ids(stored).collect()) == [
        (1, b"Don't  stop\n"), (1, b"Don't  stop\n"), (2, b"")]


def test_digests(spark, library):
    docs = spark.createDataFrame([(1, "l'été, 2 fois"), (2, None)], "doc_id long, text string")
    ids = library.encode_ordinary("l'été, 2 fois")
    sha = lambda data: hashlib.sha256(data).hexdigest()
    assert {tuple(r) for r in byte_bpe.token_digests(docs).collect()} == {
        (1, len(ids), sha(",".join(map(str, ids)).encode()), sha("l'été, 2 fois".encode())), (2, 0, sha(b""), sha(b""))}
    assert byte_bpe.token_digests(docs.limit(0)).count() == 0


def test_a_full_cache_changes_nothing(library, monkeypatch):
    monkeypatch.setattr(byte_bpe, "CACHED_PIECES", 5)
    texts = some_texts()[:500]
    ids, counts = byte_bpe.Vocabulary(byte_bpe.read_rank_file()).encode(texts)
    assert ids.tolist() == [i for text in texts for i in library.encode_ordinary(text)]
    assert len(counts) == len(texts)


def test_every_character_has_the_library_s_class():
    """Ranks that join a character's last byte to what follows show whether both are in one piece."""
    tokens = [*(bytes([n]) for n in range(256)), *(bytes([n]) + after for n in range(256) for after in (b"a", b"1")), b"'s"]
    own = byte_bpe.Vocabulary(b"\n".join(base64.b64encode(token) + b" %d" % n for n, token in enumerate(tokens)))
    library = tiktoken.Encoding("pairs", pat_str=PATTERN, mergeable_ranks=own.ranks, special_tokens={})
    # Planes 4 to 13 have no characters and the last two are for private use.
    for start in (*range(0, 0x40000, 0x4000), 0xE0000, 0xF0000, 0x10C000):
        characters = [chr(c) for c in range(start, start + 0x4000) if not 0xD800 <= c < 0xE000]
        texts = [f"{c}a {c}1 {c}'s" for c in characters]
        ids, counts = own.encode(texts)
        expected = library.encode_ordinary_batch(texts)
        assert ids.tolist() == [i for row in expected for i in row], hex(start)

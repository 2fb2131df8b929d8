import os
import random
from collections import Counter
from urllib.parse import unquote, urlsplit

import numpy as np
import pytest

from adlens.llm import token_shards as shards
from adlens.llm.byte_bpe import read_rank_file, vocabulary

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no rank files here")


@pytest.mark.parametrize("size", [1, 2, 3, 5, 16, 17, 1000, 4097])
def test_every_number_gets_its_own_slot(size):
    slots = shards.permuted(np.arange(size), size)
    assert sorted(slots) == list(range(size))
    assert (slots == shards.permuted(np.arange(size), size)).all()
    assert size < 1000 or (slots != shards.permuted(np.arange(size), size, key=1)).mean() > 0.9


def test_shards_hold_every_text_in_the_slots_of_its_sequences(spark, scratch):
    rng = random.Random(3)
    texts = [" ".join(rng.choices(["river", "Été", "7", "\n", "漢字", "town"], k=rng.choice([1, 50, 3000])))
             for _ in range(150)] + [None, "", "one", "one"]
    docs = spark.createDataFrame([(t, 1, "x") for t in texts], "text string, task int, slot string").repartition(3)
    sequences = shards.token_sequences(docs).persist()
    folder = os.path.join(scratch, "shards")
    rows = sorted(shards.write_shards(sequences, folder).collect())
    total = sum(r.sequences for r in rows)
    assert total == sequences.count()

    slots = np.full((total, shards.SEQUENCE), 0)
    for row in rows:
        with open(unquote(urlsplit(row.file).path), "rb") as file:
            data = file.read()
        assert len(data) == row.sequences * shards.STRIDE
        slots[row.first_slot:row.first_slot + row.sequences] = shards.read_sequences(data)
        assert (shards.read_sequences(data, 1) == slots[row.first_slot + 1:row.first_slot + row.sequences]).all()

    words = vocabulary(read_rank_file())
    end = len(words.lengths)
    ids = slots[shards.permuted(np.arange(total), total)].reshape(-1)      # back in the order of packing
    found, start = Counter(), 0
    for stop in np.flatnonzero(ids == end):
        part = ids[start:stop]
        data, _ = words.decode(part, np.array([len(part)]), *words.offsets(part, np.array([len(part)])))
        found[data.tobytes().decode()] += 1
        start = stop + 1
    del found[""]                                                          # the filling at the end of a task
    assert found == Counter(t for t in texts if t)


def test_no_texts_give_no_shards(spark, scratch):
    docs = spark.createDataFrame([(None,), ("",)], "text string")
    assert shards.write_shards(shards.token_sequences(docs), os.path.join(scratch, "none")).count() == 0

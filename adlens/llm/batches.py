"""Small helpers for the Arrow batches that operators hand to numpy."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text and rows taken out of a batch at a time. They bound what a task holds
# beside the batch: its texts and the working arrays, a few dozen bytes for each of theirs.
BYTES_AT_ONCE = 300_000
ROWS_AT_ONCE = 300


def release_models() -> None:
    """Drop the models and buffers that earlier operators left in this worker.

    Spark keeps Python workers alive from one job to the next. For a task that needs
    no model but much memory; an operator that comes back builds its model again.
    """
    package = __name__.rpartition(".")[0]
    for module in [m for name, m in sys.modules.items() if name.startswith(f"{package}.")]:
        for kept in [*vars(module).values()]:
            if hasattr(kept, "cache_clear"):
                kept.cache_clear()
    pa.default_memory_pool().release_unused()


def text_slices(column: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """The texts of a string column in slices, each with the row it starts at; null is the empty text.

    A text longer than BYTES_AT_ONCE stands alone.
    """
    sizes = pc.binary_length(column).fill_null(0).to_pylist()
    start = held = 0
    for row, size in enumerate([*sizes, 0]):
        if row == len(sizes) or row > start and (held + size > BYTES_AT_ONCE or row - start == ROWS_AT_ONCE):
            if row > start:
                yield start, [text or "" for text in column.slice(start, row - start).to_pylist()]
            start, held = row, 0
        held += size


def list_column(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A list column as its flat values and the number of values in each row (null: 0)."""
    lengths = np.asarray(column.value_lengths().fill_null(0))
    return np.asarray(column.flatten()), lengths

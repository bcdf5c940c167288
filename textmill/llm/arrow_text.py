"""Texts as Arrow arrays: blocks of bounded size and their bytes as NumPy arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text that one step works on; a single longer text is a block of its own.
BLOCK_BYTES = 4_000_000


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row and the offsets at which each begins and the last ends."""
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int32)[texts.offset:texts.offset + len(texts) + 1]
    held = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return held[ends[0]:ends[-1]], ends - ends[0]


def in_blocks(batches: Iterator) -> Iterator[tuple[pa.Array, ...]]:
    """Cut batches of texts, and the columns beside them, into blocks of about ``BLOCK_BYTES``.

    A batch is one column, or a tuple of columns whose first holds the texts.
    Null texts come as empty ones.
    """
    for batch in batches:
        texts, *others = batch if isinstance(batch, tuple) else (batch,)
        texts = texts.cast(pa.string()).fill_null("")
        _, ends = text_bytes(texts)
        start = 0
        while start < len(texts):
            stop = max(start + 1, int(np.searchsorted(ends, ends[start] + BLOCK_BYTES, "right")) - 1)
            yield tuple(column.slice(start, stop - start) for column in (texts, *others))
            start = stop

"""Helpers for code that works on Arrow batches of texts inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def unused_name(df: DataFrame, base: str) -> str:
    """A column name that ``df`` does not have (column names are compared without case)."""
    taken = {c.lower() for c in df.columns}
    name = f"_{base}"
    while name.lower() in taken:
        name = f"_{name}"
    return name


def slices(texts: pa.Array, max_bytes: int = 1 << 19) -> Iterator[pa.Array]:
    """Cut an array of texts into runs of about ``max_bytes``; a single longer text is a run of its own.

    Nulls become empty texts.
    """
    texts = pc.fill_null(texts, "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield texts.slice(start, stop - start)
        start = stop


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts of an array without nulls, and the offsets where each begins and ends."""
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    values = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return values[offsets[0] : offsets[-1]], offsets - offsets[0]


def pieces(texts: pa.Array, max_bytes: int) -> tuple[pa.Array, np.ndarray]:
    """Cut texts above ``max_bytes`` into pieces at white space, or inside a word that is longer still.

    Returns the pieces in order and the number of each one's text. Where a text is cut depends on that text alone.
    Nulls become empty texts.
    """
    texts = pc.fill_null(texts, "")
    sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False)
    of = np.arange(len(texts))
    if not len(texts) or sizes.max() <= max_bytes:
        return texts, of
    out, owner = [], []
    for i, size in enumerate(sizes):
        if size <= max_bytes:
            out.append(texts[i].as_py())
            owner.append(i)
            continue
        text, start = texts[i].as_py(), 0
        while start < len(text):
            stop = start + max_bytes // 4  # a character has four bytes at most
            if stop < len(text):
                blank = max(text.rfind(" ", start + 1, stop), text.rfind("\n", start + 1, stop))
                stop = blank if blank > 0 else stop
            out.append(text[start:stop])
            owner.append(i)
            start = stop
    return pa.array(out, texts.type), np.array(owner)

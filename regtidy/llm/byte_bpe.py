"""Byte-level BPE token ids of whole texts, and texts from ids, built up a binary tree.

Token sequences form a monoid: the ids of a text follow from those of its two
halves. A text is halved until its parts are short, the parts are encoded, and
neighbours are joined by encoding anew a window around their seam. The window
grows until it begins and ends where the ids outside cannot change: before a
single space between two characters that are not white space. The split pattern
always begins a match there, whatever else the text holds, and no token crosses
a match. So the result equals that of encoding the text in one go, however long
it is, and no step works on more than a part and its seam.

Null texts count as empty and have no ids.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regtidy.llm.textbatch import slices

#: How the vocabulary's texts are split before merging; merges never cross these matches.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_CHARS = 1024
LEAF_IDS = 4096

_STABLE = re.compile(r"(?<=\S) (?=\S)")


def load_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file: one line per token, its bytes in base 64 and its id."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class ByteBpe:
    """Encodes and decodes with one vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.leaf = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        if len(text) <= LEAF_CHARS:
            return self.leaf.encode_ordinary(text)
        middle = len(text) // 2
        return self._join(text[:middle], self.encode(text[:middle]), text[middle:], self.encode(text[middle:]))

    def _join(self, left: str, left_ids: list[int], right: str, right_ids: list[int]) -> list[int]:
        width, begin, end = 16, None, None
        while begin is None and width < 2 * len(left):
            found = list(_STABLE.finditer(left, max(0, len(left) - width)))
            begin, width = (found[-1].start() if found else None), 2 * width
        width = 16
        while end is None and width < 2 * len(right):
            found = _STABLE.search(right, 0, width)
            end, width = (found.start() if found else None), 2 * width
        tail, head = left[begin or 0 :], right[: len(right) if end is None else end]
        kept = len(left_ids) - len(self.leaf.encode_ordinary(tail)) if begin else 0
        skipped = len(right_ids) if end is None else len(self.leaf.encode_ordinary(head))
        return left_ids[:kept] + self.leaf.encode_ordinary(tail + head) + right_ids[skipped:]

    def decode(self, ids: list[int]) -> bytes:
        if len(ids) <= LEAF_IDS:
            return self.leaf.decode_bytes(ids)
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], key: str = "doc_id", text: str = "text") -> DataFrame:
    """The token ids of every text: (key, ids), ids as little-endian unsigned 32-bit numbers in one binary value."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)  # the vocabulary has a fixed size

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe(shared.value)
        for batch in batches:
            start = 0
            for part in slices(batch.column(1)):
                ids = [np.array(bpe.encode(t), "<u4").tobytes() for t in part.to_pylist()]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, len(part)), pa.array(ids, pa.binary())], names=[key, "ids"])
                start += len(part)

    rows = docs.select(F.col(key), F.col(text).alias("_text"))
    return rows.mapInArrow(encode, f"`{key}` {rows.schema[0].dataType.simpleString()}, ids binary")


def decode_ids(encoded: DataFrame, ranks: dict[bytes, int], key: str = "doc_id") -> DataFrame:
    """The bytes of every id sequence made by ``encode_texts``: (key, ids, decoded)."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe(shared.value)
        for batch in batches:
            texts = [bpe.decode(np.frombuffer(ids, "<u4").tolist()) for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], names=[key, "ids", "decoded"])

    rows = encoded.select(key, "ids")
    return rows.mapInArrow(decode, f"`{key}` {rows.schema[0].dataType.simpleString()}, ids binary, decoded binary")

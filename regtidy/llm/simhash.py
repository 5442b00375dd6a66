"""Near-duplicate texts by SimHash fingerprints that differ in a few bits.

A text's fingerprint has 64 bits: each word shingle is hashed, and a bit is set
where more than half of the hashes have it set. Texts whose fingerprints differ
in at most ``radius`` bits are linked; linked texts form a group, also through
others.

Equal fingerprints are first reduced to one. To find links without comparing all
pairs, the 64 bits are cut into ``radius + 2`` blocks: fingerprints within the
radius agree on two whole blocks at least, so only those that share two blocks
are compared. Comparisons are bit-sliced: 64 fingerprints lie side by side, one
word per bit position, and bitwise counters add up all 64 distances at once; a
word is abandoned as soon as all its distances exceed the radius. A bucket with
many fingerprints is cut into tiles and compared tile by tile, so no task holds
a whole large bucket.

Null and empty texts have fingerprint 0 and are linked like any other.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regtidy import storage
from regtidy.llm.components import connected_components
from regtidy.llm.rows import identity, leave_out

BITS = 64
SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42

#: Fingerprints of a bucket that are compared within one task.
TILE = 2048

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_BLANK = re.compile(rb"[\x20\x09-\x0D]")
_PIECE = 1 << 20


def _pieces(data: bytes) -> Iterator[list[bytes]]:
    """The words of a text, in lists of bounded length."""
    start = 0
    while start < len(data):
        cut = _BLANK.search(data, start + _PIECE) if len(data) - start > _PIECE else None
        stop = cut.start() if cut else len(data)
        yield data[start:stop].split()
        start = stop


def fingerprint(text: str | None, width: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text over shingles of ``width`` words, as an unsigned 64-bit number."""
    ones, total = np.zeros(BITS, np.int64), 0
    rest: list[bytes] = []
    for words in _pieces((text or "").encode().translate(_LOWER)):
        rest += words
        hashes = [xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in zip(*(rest[i:] for i in range(width)), strict=False)]
        if hashes:
            bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            ones += bits.sum(axis=0, dtype=np.int64)
            total += len(hashes)
            rest = rest[len(hashes) :]
    if not total:
        return xxhash.xxh64_intdigest(b" ".join(rest), SEED) if rest else 0
    return int.from_bytes(np.packbits(2 * ones > total, bitorder="little").tobytes(), "little")


def fingerprint_of(text: Column, width: int = SHINGLE_WORDS) -> Column:
    """The SimHash of whole texts as a long that holds the 64 bits."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(t.as_py(), width) for t in texts], np.uint64).view(np.int64))

    return simhash(text)


def near_pairs(prints: np.ndarray, sizes: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs (i, j), i < j, within ``radius`` bits and within the same group.

    prints: unsigned 64-bit fingerprints, group after group; sizes: of the groups.
    """
    first = np.cumsum(sizes) - sizes
    words = -(-sizes // BITS)  # each group fills whole words of 64 lanes
    word_first = np.cumsum(words) - words
    group = np.repeat(np.arange(len(sizes)), sizes)
    lane = np.arange(len(prints)) - first[group] + word_first[group] * BITS
    bits = np.zeros((words.sum() * BITS, BITS), np.uint8)
    bits[lane] = np.unpackbits(prints.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    planes = np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view("<u8")  # planes[bit, word]
    # Each fingerprint meets its own word and the later ones of its group.
    own = lane // BITS
    ahead = (word_first + words)[group] - own
    query = np.repeat(np.arange(len(prints)), ahead)
    word = np.repeat(own - (np.cumsum(ahead) - ahead), ahead) + np.arange(ahead.sum())
    counters = [np.zeros(len(query), np.uint64) for _ in range(radius.bit_length())]
    over = np.zeros(len(query), np.uint64)
    everything = np.uint64(2**64 - 1)
    for bit in range(BITS):
        mine = np.uint64(0) - ((prints[query] >> np.uint64(bit)) & np.uint64(1))
        carry = planes[bit, word] ^ mine
        for counter in counters:
            carry, counter[:] = counter & carry, counter ^ carry
        over |= carry
        if bit % 8 == 7:
            alive = over != everything
            if not alive.all():
                query, word, over = query[alive], word[alive], over[alive]
                counters = [c[alive] for c in counters]
    # Distances now stand in the counters; those above the radius may still fit there.
    for distance in range(radius + 1, 1 << len(counters)):
        same = np.full(len(query), everything)
        for i, counter in enumerate(counters):
            same &= counter if distance >> i & 1 else ~counter
        over |= same
    near = np.unpackbits((~over).astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    row, column = np.nonzero(near)
    left, right_lane = query[row], word[row] * BITS + column
    later = right_lane > lane[left]
    at = np.full(len(bits), -1)
    at[lane] = np.arange(len(prints))
    left, right = left[later], at[right_lane[later]]
    return left[right >= 0], right[right >= 0]


def _spanning(prints: np.ndarray, sizes: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """One link from each near fingerprint towards an earlier one, enough to keep all connections."""
    left, right = near_pairs(prints, sizes, radius)
    parent = np.arange(len(prints))
    while True:
        a, b = parent[left], parent[right]
        low, high = np.minimum(a, b), np.maximum(a, b)
        open_ = low != high
        if not open_.any():
            break
        np.minimum.at(parent, high[open_], low[open_])
        while not np.array_equal(parent, parent[parent]):
            parent = parent[parent]
    moved = np.flatnonzero(parent != np.arange(len(prints)))
    return prints[moved], prints[parent[moved]]


def near_links(prints: DataFrame, radius: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints (column ``fingerprint``) within ``radius`` bits."""
    edges = np.linspace(0, BITS, radius + 3).astype(int)
    blocks = [((1 << int(hi)) - (1 << int(lo))) for lo, hi in zip(edges, edges[1:], strict=False)]
    masks = [np.array([x | y], np.uint64).view(np.int64)[0].item() for x, y in combinations(blocks, 2)]
    keys = F.array(*[F.struct(F.lit(i).alias("pair"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(masks)])
    placed = prints.select("fingerprint", F.explode(keys).alias("bucket"))
    crowded = placed.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    tiles = F.ceil(F.col("n") / TILE)
    part = F.pmod(F.xxhash64("fingerprint"), tiles)
    # In a bucket of k tiles every pair of tiles meets once; a row goes to the k pairs that hold its own tile.
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), tiles - 1), lambda t: F.struct(F.least(t, part).alias("low"), F.greatest(t, part).alias("high")))
    groups = (
        placed.join(crowded, "bucket")
        .select("fingerprint", "bucket", F.explode(pairs).alias("tiles"))
        .groupBy("bucket", "tiles")
        .agg(F.collect_list("fingerprint").alias("prints"))
        .where(F.size("prints") > 1)
        .select("prints")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(0)
            start = 0
            sizes = np.diff(lists.offsets.to_numpy())
            while start < len(sizes):  # at most about 260,000 comparisons of words at a time
                work = np.cumsum(sizes[start:] * -(-sizes[start:] // BITS))
                stop = start + max(1, int(np.searchsorted(work, 1 << 18)))
                some = lists.slice(start, stop - start)
                a, b = _spanning(some.flatten().to_numpy().view(np.uint64), sizes[start:stop], radius)
                yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])
                start = stop

    return groups.mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = SHINGLE_WORDS,
                    radius: int = MAX_DISTANCE) -> DataFrame:
    """The group of near-duplicates of every row: (key, fingerprint as a long, component = its smallest key).

    Rows that repeat a key stay separate rows; a null key never names a group unless all its keys are null.
    """
    prints = storage.cut_lineage(docs.select(F.col(key).alias("key"), fingerprint_of(F.col(text), width).alias("fingerprint")))
    classes = storage.cut_lineage(prints.groupBy("fingerprint").agg(F.min("key").alias("least")))
    linked = storage.cut_lineage(connected_components(near_links(classes, radius)))
    named = classes.join(linked, classes["fingerprint"] == linked["node"], "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("component")
    )
    names = named.groupBy("component").agg(F.min("least").alias("first"))
    named = named.join(names, "component").select("fingerprint", F.col("first").alias("component"))
    return prints.join(named, "fingerprint").select(F.col("key").alias(key), "fingerprint", "component")


def keep_one_of_each_group(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = SHINGLE_WORDS,
                           radius: int = MAX_DISTANCE) -> DataFrame:
    """The rows of ``docs`` left when one row of every near-duplicate group stays, the one with the smallest key.

    A null key is larger than any other; of rows that repeat key and text, one stays.
    """
    named = docs.select(identity(F.col(key), F.col(text)).alias("place"), F.col(text).alias("text"))
    groups = near_duplicates(named, "place", "text", width, radius)
    counted = storage.cut_lineage(groups.groupBy("place").agg(F.min("component").alias("component"), F.count("*").alias("n")))
    stays = F.col("place") == F.col("component")
    return leave_out(docs, counted.where(~stays).select("place"), counted.where(stays & (F.col("n") > 1)).select("place"), key, text)

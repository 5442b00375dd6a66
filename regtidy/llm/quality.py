"""A quality classifier: logistic regression over hashed word n-grams.

A text is read as words and runs of signs. Each of them, and each pair of
neighbours, is hashed to one of a fixed number of weights. A word that repeats the
one before it is hashed as a repetition, whatever the word, so that stuck texts look
alike. The score is a sparse dot product: the mean weight of a text's n-grams,
scaled, plus a bias.

Weights are learned online, one labelled text after another, by following the
regularised leader: each weight is the best one for all slopes so far under a
penalty that keeps it at zero until the evidence outweighs it. Steps are per weight,
so rare n-grams still learn quickly.

Null and empty texts have no n-grams and get the score of a text without evidence.
Texts longer than ``PIECE_BYTES`` are read in pieces; pairs across a cut don't count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regtidy.llm.textbatch import pieces, slices, utf8

BITS = 18
#: Labelled texts that are learned from, about half of each label.
SAMPLE = 8000
PASSES = 3
#: Step size, and the penalties on a weight's size and square.
ALPHA, BETA = 0.5, 1.0
LASSO, RIDGE = 0.02, 0.02
#: Weights act on the share of an n-gram in its text; this brings those shares to about one.
SCALE = 20.0
PIECE_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_MIX = np.uint64(0xD6E8FEB86659FD93)
_REPEATED = np.uint64(0x5851F42D4C957F2D)

# Byte classes: 0 white space and control characters, 1 signs, 2 letters and digits; bytes outside ASCII belong to words.
_KIND = np.zeros(256, np.uint8)
_KIND[33:127] = 1
_KIND[128:] = 2
for _low, _high in ((48, 58), (65, 91), (97, 123)):
    _KIND[_low:_high] = 2


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every n-gram of an array of texts without nulls, text after text, and the number in each text."""
    data, offsets = utf8(texts)
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(len(texts), np.int64)
    kind = _KIND[data]
    change = np.ones(len(data), bool)
    change[1:] = kind[1:] != kind[:-1]
    change[offsets[:-1][offsets[:-1] < len(data)]] = True
    first = np.flatnonzero(change)
    stop = np.append(first[1:], len(data))
    solid = kind[first] > 0
    first, stop = first[solid], stop[solid]
    # One running sum gives the hash of every token: its part of the sum, moved to the place of the first byte.
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * _powers(_BASE, len(data)), dtype=np.uint64)))
    code = (total[stop] - total[first]) * _powers(_INVERSE, len(data))[first]
    of = np.searchsorted(offsets, first, side="right") - 1
    word = np.flatnonzero(kind[first] == 2)
    again = word[1:][(code[word[1:]] == code[word[:-1]]) & (of[word[1:]] == of[word[:-1]])]
    code[again] = _REPEATED
    pair = np.flatnonzero(of[1:] == of[:-1])
    codes = np.concatenate((code, (code[pair] * _MIX) ^ code[pair + 1]))
    owner = np.concatenate((of, of[pair]))
    order = np.argsort(owner, kind="stable")
    codes = codes[order]
    codes ^= codes >> np.uint64(32)
    return ((codes * _MIX) >> np.uint64(64 - BITS)).astype(np.int64), np.bincount(owner, minlength=len(texts))


def _read(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """(buckets, number of them in each piece, the piece's text) for runs of texts."""
    cut, of = pieces(texts, PIECE_BYTES)
    at = 0
    for part in slices(cut):
        buckets, sizes = grams(part)
        yield buckets, sizes, of[at : at + len(part)]
        at += len(part)


def _share_vectors(texts: pa.Array) -> pa.Array:
    """Each text as its n-grams' buckets and their shares in the text."""
    found: list[list[np.ndarray]] = [[] for _ in range(len(texts))]
    for buckets, sizes, of in _read(texts):
        for own, i in zip(np.split(buckets, np.cumsum(sizes)[:-1]), of, strict=True):
            found[i].append(own)
    vectors = []
    for parts in found:
        buckets, counts = np.unique(np.concatenate(parts), return_counts=True)
        vectors.append({"at": buckets.astype(np.int32), "share": (counts / max(1, counts.sum())).astype(np.float32)})
    return pa.array(vectors, pa.struct([("at", pa.list_(pa.int32())), ("share", pa.list_(pa.float32()))]))


def follow_leader(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, importance: np.ndarray, bias: float) -> np.ndarray:
    """Weights from sparse rows (places, values) with labels 0 and 1, taken one by one in the given order."""
    slopes, squares = np.zeros(1 << BITS), np.zeros(1 << BITS)
    for _ in range(PASSES):
        for (at, value), label, weight in zip(rows, labels, importance, strict=True):
            z, n = slopes[at], squares[at]
            now = _leader(z, n)
            slope = value * SCALE * (weight * (1 / (1 + np.exp(-(bias + SCALE * (now @ value)))) - label))
            more = n + slope**2
            slopes[at] = z + slope - (np.sqrt(more) - np.sqrt(n)) / ALPHA * now
            squares[at] = more
    return _leader(slopes, squares)


def _leader(slopes: np.ndarray, squares: np.ndarray) -> np.ndarray:
    """The weights that were best for the slopes so far, given the penalties."""
    return -np.sign(slopes) * np.maximum(np.abs(slopes) - LASSO, 0) / ((BETA + np.sqrt(squares)) / ALPHA + RIDGE)


def learn_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality") -> tuple[np.ndarray, float]:
    """Weights and bias from labelled texts. Rows without key or label are left out; with one label only the bias is learned."""
    known = labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label")).where("label in (0, 1)").dropna()
    sizes = {r[0]: r[1] for r in known.groupBy("label").count().collect()}
    total = sum(sizes.values())
    bias = float(np.log((sizes.get(1, 0) + 0.5) / (sizes.get(0, 0) + 0.5)))
    if len(sizes) < 2:
        return np.zeros(1 << BITS, np.float32), bias
    # The sample has a fixed size, so it can go to every task.
    sample = known.sampleBy("label", {k: min(1.0, SAMPLE / 2 / n) for k, n in sizes.items()}, seed=1)
    texts = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text")).join(F.broadcast(sample), "key")
    vectors = F.arrow_udf(_share_vectors, "at array<int>, share array<float>")
    table = texts.select("key", "label", vectors("text").alias("v")).select("key", "label", "v.at", "v.share").toArrow()
    table = table.take(np.random.default_rng(1).permutation(table.num_rows)) if table.num_rows else table
    found = np.array(table["label"].to_numpy())
    rows = [(np.array(a.values), np.array(s.values, np.float64)) for a, s in zip(table["at"], table["share"], strict=True)]
    # Each label weighs as its share among all labelled rows, whatever the sample's.
    seen = np.maximum(np.bincount(found, minlength=2), 1) / max(1, len(found))
    importance = np.array([sizes[0], sizes[1]]) / total / seen
    return follow_leader(rows, found, importance[found], bias).astype(np.float32), bias


def quality_of(text: Column, weights: np.ndarray, bias: float) -> Column:
    """The probability, 0 to 1, that whole texts are of good quality."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        total, number = np.zeros(len(texts)), np.zeros(len(texts), np.int64)
        for buckets, sizes, of in _read(texts):
            piece = np.repeat(of, sizes)
            total += np.bincount(piece, weights[buckets], len(texts))
            number += np.bincount(piece, minlength=len(texts))
        return pa.array(1 / (1 + np.exp(-np.clip(bias + SCALE * total / np.maximum(number, 1), -500, 500))))

    return score(text)

"""Language identification that allows for texts mixing several languages.

Each word's likelihood under every known language comes from byte n-gram counts.
A text is taken as a mixture: expectation-maximisation estimates which share of
its words each language wrote, and the set of languages is the one with the best
likelihood after a penalty for every further language. The language with the
largest share is the text's language.

Texts that are null or hold no letter are ``und`` with score 0 and no shares.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regtidy.llm.textbatch import pieces, slices, unused_name, utf8

UNKNOWN = "und"

GRAM = 4
BUCKETS = 1 << 16

#: Labelled texts read per language when learning; 4-gram counts change little beyond.
SAMPLE_PER_LANGUAGE = 2000
SMOOTHING = 0.05
EM_STEPS = 10

# Byte classes: letters in lower case, everything else a space. Bytes of letters outside ASCII are kept.
_FOLD = np.full(256, 32, np.uint8)
_FOLD[97:123] = np.arange(97, 123)
_FOLD[65:91] = np.arange(97, 123)
_FOLD[128:] = np.arange(128, 256)

_RESULT = "language string, score double, languages array<string>, shares array<double>"


def _gram_buckets(data: np.ndarray) -> np.ndarray:
    """The bucket of the n-gram that begins at each byte, for all but the last bytes."""
    n = len(data) - GRAM + 1
    code = np.zeros(n, np.uint32)
    for i in range(GRAM):
        code |= data[i : i + n].astype(np.uint32) << np.uint32(8 * i)
    return (code * np.uint32(2654435761)) >> np.uint32(32 - 16)


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """N-gram buckets of all words in order, where each word's n-grams begin, and the text of each word.

    The n-gram that holds a letter second belongs to the word of that letter, so a word of k bytes has k n-grams
    and the first shows that a word begins.
    """
    data, offsets = utf8(texts)
    folded = np.full(len(data) + len(texts) + GRAM, 32, np.uint8)  # a space before each text
    starts = offsets[:-1] + np.arange(len(texts)) + 1
    place = np.arange(len(data)) + np.repeat(np.arange(len(texts)) + 1, np.diff(offsets))
    folded[place] = _FOLD[data]
    letter = folded != 32
    first = np.flatnonzero(letter[1:] & ~letter[:-1]) + 1
    inside = np.flatnonzero(letter)
    grams = _gram_buckets(folded)[inside - 1]
    return grams, np.searchsorted(inside, first), np.searchsorted(starts, first, side="right") - 1


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        labels = batch.column(0).to_numpy(zero_copy_only=False)
        for label in np.unique(labels):
            own = batch.column(1).filter(pa.array(labels == label))
            for texts in slices(own):
                counts.setdefault(label, np.zeros(BUCKETS, np.int64))
                counts[label] += np.bincount(_words(texts)[0], minlength=BUCKETS)
    if counts:
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(counts)), pa.array([c.tobytes() for c in counts.values()])], names=["language", "counts"]
        )


def learn_languages(docs: DataFrame, text: str = "text", label: str = "lang") -> tuple[list[str], np.ndarray]:
    """Learn n-gram log-likelihoods of each labelled language: (languages, array of buckets x languages).

    Rows without text or label are left out. At most about ``SAMPLE_PER_LANGUAGE`` texts of a language are read.
    """
    labelled = docs.select(F.col(label).cast("string").alias("language"), F.col(text).alias("text")).dropna()
    sizes = labelled.groupBy("language").count().collect()
    if not sizes:
        return [], np.zeros((BUCKETS, 0), np.float32)
    sample = labelled.sampleBy("language", {r[0]: min(1.0, SAMPLE_PER_LANGUAGE / r[1]) for r in sizes}, seed=1)
    # One task's counts at a time: each has a number per bucket and language.
    parts = sample.repartition(8).mapInArrow(_count, "language string, counts binary").toLocalIterator()
    total = {language: np.zeros(BUCKETS) for language in sorted(r[0] for r in sizes)}
    for part in parts:
        total[part[0]] += np.frombuffer(part[1], np.int64)
    total = {k: v for k, v in total.items() if v.any()}
    if not total:
        return [], np.zeros((BUCKETS, 0), np.float32)
    counts = np.stack(list(total.values()), axis=1) + SMOOTHING
    return list(total), np.log(counts / counts.sum(axis=0)).astype(np.float32)


def _mixture(odds: np.ndarray, starts: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the allowed languages in each text, by expectation-maximisation, and the log-likelihood reached.

    odds: of each word under each language; starts: each text's first word; allowed: texts x languages.
    """
    sizes = np.diff(np.append(starts, len(odds)))
    of = np.repeat(np.arange(len(starts)), sizes)
    shares = allowed / allowed.sum(axis=1, keepdims=True, dtype=np.float32)
    for _ in range(EM_STEPS):
        mine = shares[of] * odds
        mine /= np.maximum(mine @ np.ones(odds.shape[1], np.float32), 1e-30)[:, None]
        shares = (np.add.reduceat(mine, starts, axis=0) / sizes[:, None]).astype(np.float32)
    mixed = np.log(np.maximum(np.einsum("ij,ij->i", shares[of], odds), 1e-30))
    return shares, np.add.reduceat(mixed, starts, dtype=np.float64)


def _take(starts: np.ndarray, total: int, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words of some texts, and where each text begins among them."""
    sizes = np.diff(np.append(starts, total))[texts]
    first = np.cumsum(sizes) - sizes
    return np.repeat(starts[texts] - first, sizes) + np.arange(sizes.sum()), first


def language_shares(scores: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Each text's language shares under its best set of languages.

    scores: log-likelihood of each word under each language; starts: each text's first word. A set of k languages
    pays (k - 1) log(words) for its further shares. The sets tried are the k largest shares, for every k.
    """
    n, k = len(starts), scores.shape[1]
    top = scores.max(axis=1, keepdims=True)
    single = np.add.reduceat(scores - top, starts, axis=0, dtype=np.float64)
    best = np.zeros((n, k), np.float32)
    best[np.arange(n), single.argmax(axis=1)] = 1
    if k == 1:
        return best
    odds = np.exp(scores - top)
    penalty = np.log(np.maximum(np.diff(np.append(starts, len(scores))), 2))
    worth = single.max(axis=1)
    shares, full = _mixture(odds, starts, np.ones((n, k), bool))
    order = np.argsort(-shares, axis=1, kind="stable")
    # No set does better than all languages together, so only texts where that pays one penalty can be mixed.
    open_ = np.flatnonzero(full - penalty > worth)
    for size in range(2, k + 1):
        open_ = open_[full[open_] - (size - 1) * penalty[open_] > worth[open_]]
        if not len(open_):
            break
        allowed = np.zeros((len(open_), k), bool)
        np.put_along_axis(allowed, order[open_, :size], True, axis=1)
        words, first = _take(starts, len(odds), open_)
        got, reached = _mixture(odds[words], first, allowed)
        gain = reached - (size - 1) * penalty[open_]
        better = gain > worth[open_]
        best[open_[better]], worth[open_[better]] = got[better], gain[better]
    return best


def _distinct_words(text: pa.Array, table: np.ndarray, size: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """The scores of a text's distinct words under each language, and how often each stands there, in blocks.

    Reads a million bytes at a time, and scores about ``size`` bytes of words at a time.
    """
    codes, counts, scores = np.zeros(0, np.uint64), np.zeros(0, np.int64), []
    for part in slices(pieces(text, 1 << 20)[0], 1 << 20):
        grams, first, _ = _words(part)
        if not len(first):
            continue
        # Words with the same n-grams in the same order have the same code.
        place = np.arange(len(grams)) - np.repeat(first, np.diff(np.append(first, len(grams))))
        mixed = (grams + np.uint64(1) + (place.astype(np.uint64) << np.uint64(16))) * np.uint64(0x9E3779B97F4A7C15)
        code, at, count = np.unique(np.add.reduceat((mixed ^ mixed >> np.uint64(31)) * np.uint64(0xD6E8FEB86659FD93), first), return_index=True, return_counts=True)
        new = ~np.isin(code, codes)
        for some in np.array_split(at[new], len(grams) // size + 1):
            if len(some):
                inside, begin = _take(first, len(grams), some)
                scores.append(np.add.reduceat(table[grams[inside]], begin, axis=0))
        codes, counts = np.concatenate((codes, code[new])), np.concatenate((counts, np.zeros(new.sum(), np.int64)))
        order = np.argsort(codes)
        counts[order[np.searchsorted(codes, code, sorter=order)]] += count
    return scores, np.split(counts, np.cumsum([len(s) for s in scores])[:-1])


def long_text_shares(scores: list[np.ndarray], counts: list[np.ndarray]) -> np.ndarray:
    """``language_shares`` of one text, from blocks of its distinct words and their counts. Overwrites ``scores``."""
    n, k = sum(int(c.sum()) for c in counts), scores[0].shape[1]
    single = np.zeros(k)
    for block, count in zip(scores, counts, strict=True):
        block -= block.max(axis=1, keepdims=True)
        single += np.einsum("i,ij->j", count, block, dtype=np.float64)
        np.exp(block, out=block)

    def mixture(languages: np.ndarray) -> tuple[np.ndarray, float]:
        shares = np.zeros(k, np.float32)
        shares[languages] = 1 / len(languages)
        for _ in range(EM_STEPS):
            pull = sum((c / np.maximum(b @ shares, 1e-30)).astype(np.float32) @ b for b, c in zip(scores, counts, strict=True))
            shares = shares * pull / np.float32(n)
        return shares, sum(float(c @ np.log(np.maximum(b @ shares, 1e-30).astype(np.float64))) for b, c in zip(scores, counts, strict=True))

    best, worth, penalty = np.eye(k, dtype=np.float32)[single.argmax()], single.max(), np.log(max(n, 2))
    shares, full = mixture(np.arange(k))
    order = np.argsort(-shares, kind="stable")
    # No set does better than a larger one that holds it, which rules out whole ranges of sizes.
    ranges = [(2, k, full)]
    while ranges:
        low, high, most = ranges.pop()
        if low > high or most - (low - 1) * penalty <= worth:
            continue
        size = (low + high) // 2
        got, reached = mixture(order[:size])
        if reached - (size - 1) * penalty > worth:
            best, worth = got, reached - (size - 1) * penalty
        ranges += [(low, size - 1, reached), (size + 1, high, most)]
    return best


def identify(texts: pa.Array, languages: list[str], table: np.ndarray) -> pa.Array:
    """Language, score (the language's share) and all languages with their shares, for each text."""
    n = len(texts)
    names, score = np.full(n, UNKNOWN, object), np.zeros(n)
    mixes: list[list] = [[] for _ in range(n)]
    shares: list[list] = [[] for _ in range(n)]
    at = 0

    def note(i: int, own: np.ndarray) -> None:
        found = np.flatnonzero(own > 0.005)
        found = found[np.argsort(-own[found], kind="stable")]
        names[i], score[i] = languages[found[0]], min(1.0, float(own[found[0]]))
        mixes[i], shares[i] = [languages[j] for j in found], [float(own[j]) for j in found]

    size = max(1 << 16, (1 << 20) // max(1, len(languages)))
    for part in slices(texts, size):
        if len(part) == 1 and len(part[0].as_buffer()) > size:
            # Memory grows with the distinct words of such a text, not with its length.
            if languages and any(c.isalpha() for c in part[0].as_py()):
                note(at, long_text_shares(*_distinct_words(part, table, size)))
            at += 1
            continue
        grams, first, text = _words(part)
        if len(first) and languages:
            # Digits and signs outside ASCII look like letters in bytes; only texts without ASCII letters can err.
            data, offsets = utf8(part)
            plain = np.concatenate(([0], np.cumsum((_FOLD[data] < 128) & (_FOLD[data] != 32))))[offsets]
            lettered = np.diff(plain) > 0
            for i in np.flatnonzero(~lettered):
                lettered[i] = any(c.isalpha() for c in part[i].as_py())
            scores = np.add.reduceat(table[grams], first, axis=0)
            keep = lettered[text]
            scores, text = scores[keep], text[keep]
            if len(text):
                docs, starts = np.unique(text, return_index=True)
                for i, own in zip(docs + at, language_shares(scores, starts), strict=True):
                    note(i, own)
        at += len(part)
    return pa.StructArray.from_arrays(
        [pa.array(names, pa.string()), pa.array(score), pa.array(mixes, pa.list_(pa.string())), pa.array(shares, pa.list_(pa.float64()))],
        names=["language", "score", "languages", "shares"],
    )


def language_of(text: Column, languages: list[str], table: np.ndarray) -> Column:
    """A struct column (language, score, languages, shares) predicted from whole texts."""

    @F.arrow_udf(_RESULT)
    def predict(texts: pa.Array) -> pa.Array:
        return identify(texts, languages, table)

    return predict(text)


def keep_identified(docs: DataFrame, text: str = "text", label: str = "lang") -> DataFrame:
    """The rows of ``docs`` whose text is in a recognisable language; texts that are null or without letters go.

    Languages are learned from the rows that carry a label. With no labelled row, every text with a letter stays.
    """
    languages, table = learn_languages(docs, text, label)
    if not languages:
        return docs.where(F.col(text).rlike(r"\p{L}"))
    found = unused_name(docs, "language")
    judged = docs.withColumn(found, language_of(F.col(text), languages, table)["language"])
    return judged.where(F.col(found) != UNKNOWN).drop(found)

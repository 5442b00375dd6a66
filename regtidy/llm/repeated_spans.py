"""Removing passages that repeat across or within documents.

Texts are split into sentences, and long sentences further at places that the words
around them decide, so a passage is split alike wherever it stands. From each part
on, and up to each part, the shortest run of at least 25 words is hashed. Of equal
runs the first stays: the one in the document with the smallest key, and there the
earliest. The parts of all others are removed. Runs are the same if two hashes of
them, 96 bits together, are.

So every repeated passage of over 50 words is found, also where it begins or ends
inside a sentence. Of such a sentence up to 13 words of the passage may stay at that
end; from the first to the last common place all goes.

Null texts have no sentences and stay null. Rows with the same key count as one
document: they keep what they share. Null keys come after all others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regtidy import storage
from regtidy.llm.textbatch import slices, unused_name

RUN_WORDS = 25
#: The most words of a part. Of 51 common words, 50 pairs are common; the outermost common places lie at least
#: 50 - 2 * PART_WORDS + 1 words apart, which is RUN_WORDS.
PART_WORDS = 13

#: By code point: whether it is white space, and whether a sentence can end with it.
_SPACE, _MARK = np.zeros((2, 0x110000), bool)
_SPACE[[c for c in range(0x3001) if chr(c).isspace()]] = True
_MARK[[ord(c) for c in ".!?"]] = True

#: An odd number and its inverse modulo 2**64.
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
#: Another pair, for the second hash.
_BASE_2 = np.uint64(0xD6E8FEB86659FD93)
_INVERSE_2 = np.uint64(pow(int(_BASE_2), -1, 1 << 64))

#: About how many documents are read to find the runs that many documents hold, and how many of them must hold a run.
SAMPLE, COMMON = 20_000, 100
#: Into how many parts the holders of such a run are spread.
SPREAD = 4096

_RUN_TYPE = T.StructType().add("hash", T.LongType()).add("check", T.IntegerType()).add("first", T.IntegerType()).add("last", T.IntegerType())
_CUT_TYPE = T.StructType().add("text", T.StringType()).add("removed", T.LongType())
_RUNS = pa.struct([("hash", pa.int64()), ("check", pa.int32()), ("first", pa.int32()), ("last", pa.int32())])


def _places(hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """After which words a text is split: all ``ends``, and the place of least hash in each window of PART_WORDS places."""
    pairs = (hashes * _BASE + np.append(hashes[1:], np.uint64(0))) * _BASE >> np.uint64(32)
    # Sentence ends come before all other places; of equal places the last one counts.
    ranks = np.where(ends, np.uint64(0), np.maximum(pairs, np.uint64(1)))
    least = ranks << np.uint64(32) | np.arange(len(ends), 0, -1, dtype=np.uint64)
    width = 1
    while width < PART_WORDS:
        step = min(width, PART_WORDS - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    chosen = ends.copy()
    chosen[len(ends) - (least & np.uint64(0xFFFFFFFF)).astype(np.int64)] = True
    return chosen


def sentences(text: str) -> tuple[list[str], np.ndarray]:
    """A text in parts of at most PART_WORDS words, with the white space after them, and the number of words of each.

    Together the parts are the text.
    """
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    space = _SPACE[codes]
    begins = ~space
    begins[1:] &= space[:-1]
    first = np.flatnonzero(begins)
    if not len(first):
        return [text] if text else [], np.zeros(len(text[:1]), np.int64)
    behind = np.flatnonzero(~space & np.append(space[1:], True)) + 1
    ends = _MARK[codes[behind - 1]]
    before = np.searchsorted(first, np.flatnonzero(codes == ord("\n"))) - 1
    ends[before[before >= 0]] = True
    ends[-1] = True
    last = np.flatnonzero(ends)
    if np.diff(last, prepend=-1).max() > PART_WORDS:
        # Enough to choose places by; words of the same letters may share a number.
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(np.square(codes, dtype=np.uint64))))
        last = np.flatnonzero(_places(sums[behind] - sums[first], ends))
    cuts = [0, *first[last[:-1] + 1].tolist(), len(text)]
    return [text[i:j] for i, j in zip(cuts, cuts[1:], strict=False)], np.diff(last, prepend=-1)


def runs(parts: list[str], sizes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, second hash, first and last part of every run within a text, in text order.

    parts: the parts of one or more texts; sizes: their numbers of words; starts: where each text begins among them, and
    their number.
    """
    n = len(parts)
    size = np.diff(starts)
    begin, end = np.repeat(starts[:-1], size), np.repeat(starts[1:], size)
    words = np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))
    each = np.arange(n)
    last = np.searchsorted(words, words[:-1] + RUN_WORDS) - 1
    first = np.searchsorted(words, words[1:] - RUN_WORDS, side="right") - 1
    ahead, back = last < end, first >= begin
    first, last = np.divmod(np.unique(np.concatenate((each[ahead] * n + last[ahead], first[back] * n + each[back]))), max(n, 1))
    # A run's hash is a polynomial in its parts' hashes, so running sums give it for every run at once.
    hashes = np.array([xxhash.xxh64_intdigest(p.strip()) for p in parts], np.uint64)

    def of_runs(values: np.ndarray, base: np.uint64, inverse: np.uint64) -> np.ndarray:
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values * np.cumprod(np.full(n, base)))))
        return (sums[last + 1] - sums[first]) * np.cumprod(np.full(n, inverse))[first]

    second = of_runs(hashes ^ hashes >> np.uint64(29), _BASE_2, _INVERSE_2) >> np.uint64(32)
    return of_runs(hashes, _BASE, _INVERSE), second.astype(np.uint32), first, last


@F.arrow_udf(T.ArrayType(_RUN_TYPE))
def distinct_runs(texts: pa.Array) -> pa.Array:
    found, counts = [], [np.zeros(1, np.int64)]
    for some in slices(texts):
        split = [sentences(t) for t in some.to_pylist()]
        starts = np.cumsum([0, *(len(parts) for parts, _ in split)])
        hashes, second, first, last = runs([p for parts, _ in split for p in parts], np.concatenate([sizes for _, sizes in split]), starts)
        text = np.searchsorted(starts, first, side="right") - 1
        order = np.lexsort((hashes, text))  # stable, so equal runs stay in text order
        new = np.ones(len(order), bool)
        new[1:] = (np.diff(hashes[order]) != 0) | (np.diff(text[order]) != 0)
        kept = order[new]
        begin = starts[text[kept]]
        columns = [hashes[kept].view(np.int64), second[kept].view(np.int32), (first[kept] - begin).astype(np.int32), (last[kept] - begin).astype(np.int32)]
        found.append(pa.StructArray.from_arrays([pa.array(c) for c in columns], fields=list(_RUNS)))
        counts.append(np.bincount(text[kept], minlength=len(split)))
    offsets = np.cumsum(np.concatenate(counts)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.concat_arrays(found) if found else pa.array([], _RUNS))


def _cut(text: str | None, repeated: list[dict] | None) -> tuple[str | None, int]:
    if not text:
        return text, 0
    parts, sizes = sentences(text)
    own = len({p.strip() for p in parts}) < len(parts)  # only then can a run repeat within the text
    if not repeated and not own:
        return text, 0
    stays = np.ones(len(parts), bool)
    for run in repeated or []:
        stays[run["first"] : run["last"] + 1] = False
    if own:
        hashes, _, first, last = runs(parts, sizes, np.array([0, len(parts)]))
        again = np.ones(len(hashes), bool)
        again[np.unique(hashes, return_index=True)[1]] = False
        for i, j in zip(first[again], last[again], strict=True):
            stays[i : j + 1] = False
    return "".join(p for p, s in zip(parts, stays, strict=True) if s), int((~stays).sum())


@F.arrow_udf(_CUT_TYPE)
def without_runs(texts: pa.Array, repeated: pa.Array) -> pa.Array:
    cut = [_cut(t.as_py(), r.as_py()) for t, r in zip(texts, repeated, strict=True)]
    return pa.StructArray.from_arrays([pa.array([c[0] for c in cut], pa.string()), pa.array([c[1] for c in cut], pa.int64())], names=["text", "removed"])


def common_runs(spans: DataFrame, sample: DataFrame) -> DataFrame:
    """(hash, check, owner): the smallest key that holds a run, for the runs that ``COMMON`` rows of ``sample`` hold.

    There are at most a ``COMMON``-th as many as ``sample`` has runs. Without any, Spark does not read ``spans``.
    """
    common = sample.groupBy("hash", "check").count().where(F.col("count") >= COMMON).select("hash", "check")
    held = spans.join(F.broadcast(storage.cut_lineage(common)), ["hash", "check"])
    return storage.cut_lineage(held.groupBy("hash", "check").agg(F.min("row.key").alias("owner")))


def later_runs(spans: DataFrame, common: DataFrame) -> DataFrame:
    """The runs that a row with a smaller key holds too, from (row, hash, check, first, last).

    The holders of a run meet in one task, but for runs whose owner ``common`` tells: those spread by row.
    """
    known = spans.join(F.broadcast(common), ["hash", "check"], "left")
    spread = F.when(F.col("owner").isNotNull(), F.pmod(F.xxhash64("row"), F.lit(SPREAD)).cast("int")).otherwise(0)
    least = F.min("row.key").over(Window.partitionBy("hash", "check", "spread"))
    return known.withColumn("spread", spread).withColumn("least", least).where("row.key <> coalesce(owner, least)")


def remove_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", removed: str = "removed_sentences") -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, and column ``removed`` added: how many sentences, or parts of long ones, went."""
    row, cuts = unused_name(docs, "row"), unused_name(docs, "cuts")
    # A null key becomes the largest number, so that a null never comes first.
    order = F.coalesce(F.col(key).cast("long"), F.lit((1 << 63) - 1))
    named = docs.withColumn(row, F.struct(order.alias("key"), F.xxhash64(F.col(text)).alias("text")))

    def runs_of(some: DataFrame) -> DataFrame:
        return some.select(F.col(row).alias("row"), F.explode(distinct_runs(F.col(text))).alias("run")).select("row", "run.*")

    spans = runs_of(named)
    common = common_runs(spans, runs_of(named.sample(min(1.0, SAMPLE / max(1, docs.count())), seed=1)))
    # One document's runs at most, so a list stays within the size of its text.
    lists = later_runs(spans, common).groupBy("row").agg(F.collect_set(F.struct("first", "last")).alias("list"))
    lists = lists.select(F.col("row").alias(row), F.col("list").alias(cuts))
    # Spark would repeat a deterministic function for every filter on its result.
    cut = without_runs.asNondeterministic()
    joined = named.join(lists, row, "left").withColumn(cuts, cut(F.col(text), F.col(cuts)))
    others = [c for c in docs.columns if c != removed]
    return joined.select(*[F.col(cuts)["text"].alias(c) if c == text else F.col(c) for c in others], F.col(cuts)["removed"].alias(removed))

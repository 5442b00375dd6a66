"""Packing tokenized documents into sequences of fixed length, planned on a histogram of lengths.

Which lengths share a sequence depends on how many pieces there are of each
length, not on the pieces. So the plan is made on counts: lengths from the
largest down, each piece into the sequence with the least room that still takes
it, handling all pieces of a length and all sequences with the same room at once.
The plan says for each length which slots its 1st, 2nd, ... piece gets. Pieces are
ranked within their length and join their slots; nothing else moves.

Documents longer than a sequence are cut into whole sequences and a rest. Null
texts count as empty; each document ends with one end token, so none is empty.
"""

from __future__ import annotations

import json
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from regtidy import storage
from regtidy.llm.textbatch import slices, utf8

SEQUENCE_TOKENS = 2048
END = 0

#: Slots of the plan that one row expands to at a time.
SLOTS_PER_ROW = 100_000

#: Bytes of text whose distinct words are encoded together.
SLICE_BYTES = 1 << 21

#: Stands between parts that are encoded in one text.
_MARK = "\x01"
#: Stands for the end of a word in the byte vocabulary of ``plain_words``.
_LAST = "\x02"
#: What the tokenizer takes as one word in parts of plain characters: a run of letters, a digit, or a run of signs.
_LETTERS, _SIGNS = "A-Za-zÀ-ÖØ-öø-ÿ", r"!-/:-@\[-`{-~"
_WORDS = f"([{_LETTERS}]+|[0-9]|[{_SIGNS}]+)"
#: Parts with letters behind an apostrophe have rules of their own.
_PLAIN = f"^[{_LETTERS}0-9{_SIGNS}]*$"
_SHORT_FORM = f"'[{_LETTERS}]"


def _byte_letters() -> dict[str, int]:
    """The letters by which byte-level vocabularies write bytes: printable ones as themselves, others from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def plain_words(definition: str) -> tuple[tiktoken.Encoding, np.ndarray] | None:
    """A faster encoder for words whose end is marked, and which ids end a word.

    A vocabulary whose ids follow its merges can be applied by rank alone, with one byte for the word's end. None if
    the tokenizer is of another kind.
    """
    model = json.loads(definition)["model"]
    suffix, vocabulary = model.get("end_of_word_suffix"), model["vocab"]
    merged = [vocabulary.get("".join(m if isinstance(m, list) else m.split(" "))) for m in model.get("merges", [])]
    letters = _byte_letters()
    if not suffix or merged != list(range(512, 512 + len(merged))):
        return None
    ranks, ends = {}, np.zeros(max(vocabulary.values()) + 1, bool)
    for token, number in vocabulary.items():
        body = token.removesuffix(suffix)
        if number < 512 + len(merged) and all(c in letters for c in body):
            ends[number] = body != token
            ranks[bytes(letters[c] for c in body) + (_LAST.encode() if body != token else b"")] = number
    return tiktoken.Encoding("words", pat_str="[^ ]+", mergeable_ranks=ranks, special_tokens={}), ends


class WordIds:
    """Token ids of texts, encoding each distinct word of a slice of texts once.

    The tokenizer drops white space and never joins across it, so a text's ids are those of its parts between
    spaces, one after another.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.mark = self._encode(_MARK)
        self.plain = plain_words(definition)

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")

    def _encode_each(self, parts: list[str]) -> list[np.ndarray]:
        if len(self.mark) != 1:
            return [self._encode(p) for p in parts]
        out = []
        for start in range(0, len(parts), 500):
            some = parts[start : start + 500]
            ids = self._encode(f" {_MARK} ".join(some))
            ends = np.flatnonzero(ids == self.mark[0])
            if len(ends) == len(some) - 1:
                out += [ids[a:b] for a, b in zip([0, *(ends + 1)], [*ends, len(ids)], strict=True)]
            else:  # some part holds the mark itself
                out += [self._encode(p) for p in some]
        return out

    def _encode_plain(self, parts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of parts of plain characters, one after another, and where each part's ids end."""
        encoding, ends = self.plain
        marked = pc.replace_substring_regex(pc.utf8_lower(parts), _WORDS, rf"\1{_LAST} ")
        ids = np.array(encoding.encode_ordinary(utf8(marked)[0].tobytes().decode()), "<u4")
        words = np.cumsum(pc.count_substring(marked, _LAST).to_numpy())
        return ids, np.append(0, np.flatnonzero(ends[ids]) + 1)[words]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of an array of texts without nulls, one after another with ``END`` behind each, and where each text's ids end."""
        data, offsets = utf8(texts)
        spaced = np.where(data == 10, 32, data).astype(np.uint8)
        texts = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets), pa.py_buffer(spaced))
        lists = pc.split_pattern(texts, " ")
        coded = pc.list_flatten(lists).dictionary_encode()
        parts = coded.dictionary
        plain = pc.and_(pc.match_substring_regex(parts, _PLAIN), pc.invert(pc.match_substring_regex(parts, _SHORT_FORM)))
        plain = plain.to_numpy(zero_copy_only=False) if self.plain else np.zeros(len(parts), bool)
        ids, stop = self._encode_plain(parts.filter(pa.array(plain))) if plain.any() else (np.zeros(0, "<u4"), np.zeros(0, np.int64))
        other = self._encode_each(parts.filter(pa.array(~plain)).to_pylist())
        ends = np.empty(len(parts) + 1, np.int64)
        sizes = np.empty(len(parts) + 1, np.int64)
        ends[:-1][plain], sizes[:-1][plain] = stop, np.diff(stop, prepend=0)
        sizes[:-1][~plain] = [len(o) for o in other]
        ends[:-1][~plain] = len(ids) + np.cumsum(sizes[:-1][~plain])
        table = np.concatenate([ids, *other, np.array([END], "<u4")])
        ends[-1], sizes[-1] = len(table), 1
        # Each text's parts, and one more for its end.
        behind = lists.offsets.to_numpy()[1:].astype(np.int64)
        order = np.insert(coded.indices.to_numpy(), behind, len(parts))
        filled = np.cumsum(sizes[order])
        at = np.repeat(ends[order] - filled, sizes[order]) + np.arange(filled[-1] if len(filled) else 0)
        return table[at], filled[behind + np.arange(len(behind))]


def tokenize(docs: DataFrame, definition: str, key: str = "doc_id", text: str = "text", length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of at most ``length`` tokens of every document, its end token included.

    definition: the tokenizer's JSON. Returns (key, piece from 0, start in the document, length, ids as little-endian
    unsigned 32-bit numbers).
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordIds(definition)
        for batch in batches:
            begin = 0
            for part in slices(batch.column(1), SLICE_BYTES):
                ids, stop = words.encode(part)
                first = np.append(0, stop[:-1])
                number = -(-(stop - first) // length)
                of = np.repeat(np.arange(len(part)), number)
                piece = np.arange(len(of)) - np.repeat(np.cumsum(number) - number, number)
                start = piece * length
                ends = np.minimum(first[of] + start + length, stop[of])
                offsets = np.append(0, ends * 4).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(of + begin)),
                        pa.array(piece, pa.int32()),
                        pa.array(start, pa.int64()),
                        pa.array(np.diff(offsets) // 4),
                        pa.Array.from_buffers(pa.large_binary(), len(of), [None, pa.py_buffer(offsets), pa.py_buffer(ids)]).cast(pa.binary()),
                    ],
                    names=[key, "piece", "start", "length", "ids"],
                )
                begin += len(part)

    rows = docs.select(F.col(key), F.col(text).alias("_text"))
    return rows.mapInArrow(cut, f"`{key}` {rows.schema[0].dataType.simpleString()}, piece int, start long, length long, ids binary")


def plan_sequences(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int]]:
    """Best-fit places for ``counts[length]`` pieces of each length, the longest first.

    Returns runs (length, rank, pieces, sequence, offset): the pieces of a length from that rank on take one
    sequence each, from that sequence on, all at the same offset. The plan's size depends on the lengths in use only.
    """
    runs: list[tuple[int, int, int, int, int]] = []
    room: dict[int, list[tuple[int, int]]] = {}  # sequences with that much room, as (first, number)
    rooms: list[int] = []
    sequences = 0

    def leave(left: int, first: int, number: int) -> None:
        if left and number:
            if left not in room:
                insort(rooms, left)
            room.setdefault(left, []).append((first, number))

    for length in sorted(counts, reverse=True):
        rank, rest = 0, counts[length]
        while rest:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                space = rooms[at]
                first, number = room[space].pop()
                if not room[space]:
                    del room[space]
                    rooms.pop(at)
            else:
                space = capacity
                first, number = sequences, -(-rest // (capacity // length))
                sequences += number
            each = space // length  # having taken one, a sequence has the least room of all, so it takes all it can
            full = min(number, rest // each)
            part = rest - full * each if full < number else 0
            for i in range(each if full else 0):
                runs.append((length, rank + i * full, full, first, capacity - space + i * length))
            rank, rest = rank + full * each, rest - full * each
            for i in range(part):
                runs.append((length, rank + i, 1, first + full, capacity - space + i * length))
            rank, rest = rank + part, rest - part
            leave(space - each * length, first, full)
            leave(space - part * length, first + full, 1 if part else 0)
            leave(space, first + full + (1 if part else 0), number - full - (1 if part else 0))
    return runs


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a column ``length`` of 1 to ``capacity``.

    The pieces are stored once, so give only the columns that are wanted.
    """
    spark = pieces.sparkSession
    stored = storage.cut_lineage(pieces.withColumn("_row", F.monotonically_increasing_id()))
    # The upper bits of the row number tell the task that wrote it, so no group of equal lengths meets in one task.
    stored = stored.withColumn("_part", F.shiftright("_row", 33))
    counts = stored.groupBy("length", "_part").count()
    earlier = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "_part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    ranked = stored.withColumn("_nth", F.row_number().over(Window.partitionBy("length", "_part").orderBy("_row"))).join(before, ["length", "_part"])
    histogram = {r[0]: r[1] for r in stored.groupBy("length").count().collect()}
    # As an Arrow table the plan needs no further Python processes on the executors.
    plan = np.array(plan_sequences(histogram, capacity), np.int64).reshape(-1, 5)
    runs = spark.createDataFrame(pa.table(list(plan.T.copy()), names=["length", "rank", "pieces", "sequence", "offset"]))
    slots = (
        runs.select("*", F.explode(F.expr(f"sequence(0L, pieces - 1, {SLOTS_PER_ROW}L)")).alias("from"))
        .repartition("length", "rank", "from")
        .select("*", F.explode(F.sequence("from", F.least(F.col("from") + SLOTS_PER_ROW, "pieces") - 1)).alias("i"))
        .select("length", (F.col("rank") + F.col("i")).alias("_rank"), (F.col("sequence") + F.col("i")).alias("sequence_id"), "offset")
    )
    placed = ranked.withColumn("_rank", F.col("_before") + F.col("_nth") - 1).join(slots, ["length", "_rank"])
    return placed.select(*pieces.columns, "sequence_id", "offset")

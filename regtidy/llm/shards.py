"""Dealing rows into shards of near-equal size by histogram sort.

Every row gets a random but fixed 64-bit sort key. Shards are ranges of keys.
Where to cut is found by counting exactly, on the whole table, how many bytes lie
below candidate keys, and by placing new candidates between the nearest two,
until each cut is within the tolerance of its ideal place or only one row could
still move across. Only then do rows move, once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regtidy import storage
from regtidy.llm.searching import count_up_to
from regtidy.llm.textbatch import unused_name

#: Candidate keys tried for each cut in one pass over the sizes.
PROBES = 16
#: How far a cut may lie from its ideal place, as a share of a shard's bytes.
TOLERANCE = 0.0005
#: Rows that are numbered within one task.
CELL_ROWS = 250_000

_LOW, _HIGH = -(1 << 63), (1 << 63) - 1


def _below(sizes: DataFrame, bounds: list[int]) -> list[tuple[int, int]]:
    """(bytes, rows) with a key below each of the ascending bounds."""
    # Bounds are exclusive, keys are whole numbers: below b means at most b - 1.
    found = {r[0]: (r[1], r[2]) for r in sizes.groupBy(count_up_to(F.col("key"), bounds)).agg(F.sum("size"), F.count("*")).collect()}
    out, size, rows = [], 0, 0
    for i in range(len(bounds)):
        size, rows = size + found.get(i, (0, 0))[0], rows + found.get(i, (0, 0))[1]
        out.append((size, rows))
    return out


def find_cuts(sizes: DataFrame, shards: int) -> list[int]:
    """The keys at which shards 1, 2, ... begin, for near-equal sums of ``size`` (columns key, size)."""
    total, rows = sizes.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    ideal = [total * i / shards for i in range(1, shards)]
    # Per cut: the nearest known keys below and above its ideal place, each with bytes and rows below that key.
    brackets = [((_LOW, 0, 0), (_HIGH, total, rows)) for _ in ideal]

    def settled(i: int) -> bool:
        low, high = brackets[i]
        nearest = min(abs(low[1] - ideal[i]), abs(high[1] - ideal[i]))
        return nearest <= TOLERANCE * total / shards or high[2] - low[2] <= 1 or high[0] - low[0] <= 1

    while not all(map(settled, range(len(ideal)))):
        probes = set()
        for i, (low, high) in enumerate(brackets):
            if not settled(i):
                probes.update(low[0] + (high[0] - low[0]) * j // (PROBES + 1) for j in range(1, PROBES + 1))
        bounds = sorted(probes - {_LOW})
        known = [(b, *n) for b, n in zip(bounds, _below(sizes, bounds), strict=True)]
        for i, (low, high) in enumerate(brackets):
            low = max([low, *(k for k in known if k[1] <= ideal[i])])
            high = min([high, *(k for k in known if k[1] > ideal[i])])
            brackets[i] = (low, high)
    return [min(b, key=lambda k: abs(k[1] - ideal[i]))[0] for i, b in enumerate(brackets)]


def shard_by_size(rows: DataFrame, size: str, shards: int = 16) -> DataFrame:
    """Add ``shard`` (0 to shards - 1, near-equal sums of column ``size``) and ``slot`` (0, 1, ... within a shard).

    All columns travel along; rows may repeat or hold nulls, and a null size counts as 0. Rows are stored once with
    their key, so a repeated task finds the same keys. Sizes differ by the tolerance or by one row, if that is larger.
    """
    key, cell = unused_name(rows, "key"), unused_name(rows, "cell")
    # The hash of a whole number is one to one, so no two rows share a key.
    keyed = storage.cut_lineage(rows.drop("shard", "slot").withColumn(key, F.xxhash64(F.monotonically_increasing_id())))
    sizes = keyed.select(F.col(key).alias("key"), F.coalesce(F.col(size), F.lit(0)).alias("size"))
    cuts = [_LOW, *find_cuts(sizes, shards), _HIGH]
    parts = max(4, -(-keyed.count() // (shards * CELL_ROWS)))
    cells = [cuts[i] + (cuts[i + 1] - cuts[i]) * j // parts for i in range(shards) for j in range(parts)]
    before = [0, *(n for _, n in _below(sizes, cells[1:]))]
    first = [before[i - i % parts] for i in range(len(cells))]
    offset = F.lit([b - f for b, f in zip(before, first, strict=True)]).cast("array<bigint>")
    placed = keyed.withColumn(cell, count_up_to(F.col(key), cells[1:]))
    rank = F.row_number().over(Window.partitionBy(cell).orderBy(key))
    return (
        placed.withColumn("slot", F.get(offset, F.col(cell)) + rank - 1)
        .withColumn("shard", F.floor(F.col(cell) / parts).cast("int"))
        .select(*[c for c in keyed.columns if c != key], "shard", "slot")
    )

"""How far the sources of a language differ in the terms they use.

The counts of terms in groups form a matrix, groups by terms, most of it zero. It is
cut into tiles of at most about ``TILE_GROUPS`` groups and ``TILE_TERMS`` terms, and
each tile is held as a quadtree of bits: a node says which of its four quadrants hold
anything. Two groups are compared by walking down their quadrants together. Where
both are empty, every term differs by the same amount, the difference of the groups'
shares of an unseen term, so the whole quadrant is priced at once; only where one of
them holds counts does the walk go on to single cells. Within a tile terms stand by
falling frequency, so that rare terms share large empty quadrants.

Shares are whole numbers of billionths; all arithmetic is exact. A term is a run of
letters and characters outside ASCII, with A-Z in lower case. Null texts, languages
and sources count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regtidy import storage
from regtidy.llm.textbatch import slices

BREAK = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
#: Documents of a language in which a term must stand to be kept.
LEAST_DOCUMENTS = 30
SMOOTHING = 5
UNIT = 1_000_000_000
#: Terms listed for each group.
TOP_TERMS = 50

TILE_GROUPS = 32
TILE_TERMS = 1024
#: Rows of counts that a task holds before it hands them on.
HELD_COUNTS = 500_000
#: Languages whose figures are sent to every task; with more of them, they are joined by a shuffle.
SENT_LANGUAGES = 10_000

_COUNTS = pa.schema([("language", pa.string()), ("source", pa.string()), ("term", pa.string()), ("n", pa.int64()), ("docs", pa.int64())])


def _count_batch(languages: pa.Array, sources: pa.Array, texts: pa.Array) -> Iterator[pa.Table]:
    """For runs of texts: every term's places and documents in each language and source."""
    at = 0
    for part in slices(texts):
        lists = pc.split_pattern_regex(pc.ascii_lower(part), BREAK)
        found = pa.table({"text": pc.list_parent_indices(lists), "term": pc.list_flatten(lists)})
        found = found.filter(pc.greater(pc.binary_length(found["term"]), 0))
        each = found.group_by(["text", "term"]).aggregate([([], "count_all")])
        row = pc.add(each["text"].cast(pa.int64()), at)
        named = pa.table({"language": languages.take(row), "source": sources.take(row), "term": each["term"], "n": each["count_all"]})
        yield named.append_column("docs", pa.array(np.ones(len(named), np.int64)))
        at += len(part)


def _add_up(counts: list[pa.Table]) -> pa.Table:
    sums = pa.concat_tables(counts).group_by(["language", "source", "term"]).aggregate([("n", "sum"), ("docs", "sum")])
    return sums.select(["language", "source", "term", "n_sum", "docs_sum"]).rename_columns(_COUNTS.names).cast(_COUNTS)


def count_terms(docs: DataFrame) -> DataFrame:
    """From (language, source, text): (language, source, term, n = places, docs = documents that hold it)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        for batch in batches:
            for counts in _count_batch(*batch.columns):
                held.append(counts)
                if sum(map(len, held)) > HELD_COUNTS:
                    held = [_add_up(held)]
                    if len(held[0]) > HELD_COUNTS // 2:
                        yield from held.pop().to_batches()
        if held:
            yield from _add_up(held).to_batches()

    parts = docs.select("language", "source", "text").mapInArrow(count, "language string, source string, term string, n long, docs long")
    return parts.groupBy("language", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


class QuadTree:
    """Which cells of a matrix hold a count, as a tree of quadrants; cells keep the order of the leaves."""

    def __init__(self, row: np.ndarray, column: np.ndarray, height: int):
        code = np.zeros(len(row), np.int64)
        for bit in range(height):
            code |= (column.astype(np.int64) >> bit & 1) << (2 * bit) | (row.astype(np.int64) >> bit & 1) << (2 * bit + 1)
        self.order = np.argsort(code)  # of the given cells, in leaf order
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        code = code[self.order]
        for _ in range(height):
            nodes, first = np.unique(code >> 2, return_index=True)
            bits = np.zeros((len(nodes), 4), bool)
            bits[np.searchsorted(nodes, code >> 2), code & 3] = True
            self.levels.append((bits, first[:, None] + np.cumsum(bits, axis=1) - bits))
            code = nodes
        self.levels.reverse()

    def child(self, level: int, node: np.ndarray, quadrant: int) -> np.ndarray:
        """The number, one level down, of a quadrant of each node; -1 where it is empty or the node is."""
        bits, below = self.levels[level]
        return np.where((node >= 0) & bits[node, quadrant], below[node, quadrant], -1) if len(bits) else node


def compare_groups(rows: int, columns: int, row: np.ndarray, column: np.ndarray, share: np.ndarray, unseen: np.ndarray) -> np.ndarray:
    """Sums, over all columns, of the absolute differences of each two rows' shares: a matrix, its upper half filled.

    Cells (row, column, share) hold the shares of what a row has; it has ``unseen[row]`` everywhere else.
    """
    height = max(1, int(max(rows, columns) - 1).bit_length())
    tree = QuadTree(row, column, height)
    share = share[tree.order]
    empty = np.zeros((rows, rows), np.int64)
    total = np.zeros((rows, rows), np.int64)
    # A pair of nodes side by side: row block of each, shared column block, and their numbers in the tree.
    root = 0 if len(row) else -1
    a, b, c, left, right = (np.array([x]) for x in (0, 0, 0, root, root))
    for level in range(height + 1):
        side = 1 << (height - level)
        vacant = (left < 0) & (right < 0)
        width = np.minimum((c + 1) * side, columns) - c * side
        for i, j, n in zip(*_summed(a[vacant], b[vacant], width[vacant]), strict=True):
            empty[i * side : (i + 1) * side, j * side : (j + 1) * side] += n
        a, b, c, left, right = (x[~vacant] for x in (a, b, c, left, right))
        if level == height:
            break
        quarters = []
        for i, j, k in np.ndindex(2, 2, 2):
            na, nb, nc = 2 * a + i, 2 * b + j, 2 * c + k
            real = (na * (side // 2) < rows) & (nb * (side // 2) < rows) & (nc * (side // 2) < columns) & (na <= nb)
            down = [tree.child(level, x[real], 2 * r + k) for x, r in ((left, i), (right, j))]
            quarters.append((na[real], nb[real], nc[real], *down))
        a, b, c, left, right = (np.concatenate(x) for x in zip(*quarters, strict=True))
    if len(a):
        mine, other = np.where(left >= 0, share[left], unseen[a]), np.where(right >= 0, share[right], unseen[b])
        np.add.at(total, (a, b), np.abs(mine - other))
    return np.triu(total + empty * np.abs(unseen[:, None] - unseen[None, :]), 1)


def _summed(a: np.ndarray, b: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sum of ``n`` for each distinct (a, b)."""
    key, inverse = np.unique(a.astype(np.int64) << 32 | b, return_inverse=True)
    sums = np.zeros(len(key), np.int64)
    np.add.at(sums, inverse, n)
    return key >> 32, key & 0xFFFFFFFF, sums


def _shares(counts: np.ndarray, totals: np.ndarray, terms: int) -> np.ndarray:
    """Smoothed shares of counts in billionths, rounded down, plus one; Python's integers hold products beyond 64 bits."""
    if not terms:
        return np.zeros(len(counts), np.int64)
    top = UNIT * (counts.astype(object) + SMOOTHING)
    return (top // (totals.astype(object) + SMOOTHING * terms) + 1).astype(np.int64)


def _compare_tile(key: tuple, rows: pa.Table) -> pa.Table:
    """Sums for each two groups of a tile, and the terms that stand out most in each group."""
    language, _, low, high = (k.as_py() for k in key)
    is_group = pc.is_null(rows["term"])
    groups = rows.filter(is_group).sort_by("source")
    cells = rows.filter(pc.invert(is_group))
    sizes, block = groups["n"].to_numpy(), groups["block"].to_numpy()
    terms, columns, all_places = groups["terms"][0].as_py(), groups["columns"][0].as_py(), np.array([groups["places"][0].as_py()])
    names, counts, overall = groups["source"].combine_chunks(), cells["n"].to_numpy(), cells["places"].to_numpy()
    row = pc.index_in(cells["source"], value_set=names).to_numpy()
    coded = cells["term"].combine_chunks().dictionary_encode()
    column = coded.indices.to_numpy()
    # The most frequent terms come first.
    places = np.zeros(len(coded.dictionary), np.int64)
    places[column] = overall
    rank = np.empty(len(places), np.int64)
    rank[np.argsort(-places, kind="stable")] = np.arange(len(places))
    share, unseen = _shares(counts, sizes[row], terms), _shares(np.zeros(len(names), np.int64), sizes, terms)
    sums = compare_groups(len(names), columns, row, rank[column], share, unseen)
    i, j = np.triu_indices(len(names), 1)
    wanted = (np.minimum(block[i], block[j]) == low) & (np.maximum(block[i], block[j]) == high)
    i, j = i[wanted], j[wanted]
    found = [pa.table([names.take(pa.array(i)), names.take(pa.array(j)), sums[i, j]], names=["source", "item", "value"])]
    kinds = ["pair"] * len(i)
    if low == high:
        lead = share - _shares(overall, all_places, terms)
        above = np.flatnonzero(lead > 0)
        leads = pa.table([cells["source"].take(above), cells["term"].take(above), lead[above]], names=["source", "item", "value"])
        leads = leads.sort_by([("source", "ascending"), ("value", "descending"), ("item", "ascending")])
        own = pc.index_in(leads["source"], value_set=names).to_numpy()
        leads = leads.filter(pa.array(np.arange(len(own)) - np.searchsorted(own, own) < TOP_TERMS))
        found.append(leads)
        kinds += ["term"] * len(leads)
    out = pa.concat_tables(found)
    return pa.table([pa.array([language] * len(out), pa.string()), pa.array(kinds, pa.string()), *out.columns], names=["language", "part", *out.column_names])


def source_divergence(docs: DataFrame, language: str = "lang", source: str = "source", text: str = "text") -> DataFrame:
    """How the sources of each language differ: (language, source, part, item, value, rank).

    Part ``pair`` has the other sources of the language, by the sum of differences over all kept terms. Part ``term``
    has the terms that the source uses more than the language as a whole, at most ``TOP_TERMS``. The largest value has
    rank 1; of equal values the smaller item comes first. A source without terms still has its pairs.
    """
    named = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(a) for c, a in ((language, "language"), (source, "source"), (text, "text"))])
    counts = storage.cut_lineage(count_terms(named))
    kept = counts.groupBy("language", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("places")).where(F.col("docs") >= LEAST_DOCUMENTS)
    kept = storage.cut_lineage(kept.drop("docs"))
    cells = storage.cut_lineage(counts.drop("docs").join(kept, ["language", "term"]))
    # Tiles have a group's own row also where none of its terms is.
    sizes = cells.groupBy("language", "source").agg(F.sum("n").alias("n"))
    groups = storage.cut_lineage(named.select("language", "source").distinct().join(sizes, ["language", "source"], "left").fillna(0, "n"))
    vocabulary = kept.groupBy("language").agg(F.count("*").alias("terms"))
    facts = groups.groupBy("language").agg(F.sum("n").alias("all_places"), F.count("*").alias("sources")).join(vocabulary, "language", "left")
    facts = storage.cut_lineage(facts.select(
        "language", "all_places", F.coalesce("terms", F.lit(0)).alias("terms"), F.ceil(F.col("sources") / TILE_GROUPS).alias("blocks"),
        F.greatest(F.ceil(F.coalesce("terms", F.lit(0)) / TILE_TERMS), F.lit(1)).alias("bands"),
    ))
    facts = F.broadcast(facts) if facts.count() <= SENT_LANGUAGES else facts
    block = F.pmod(F.xxhash64("source"), "blocks").alias("block")
    band = F.pmod(F.xxhash64("term"), "bands").alias("band")
    columns = kept.join(facts, "language").groupBy("language", band).agg(F.count("*").alias("columns"))
    headers = groups.join(facts, "language").withColumn("band", F.explode(F.sequence(F.lit(0).cast("long"), F.col("bands") - 1)))
    headers = headers.join(columns, ["language", "band"], "left").select(
        "language", "band", block, "blocks", "source", F.lit(None).cast("string").alias("term"), "n", F.col("all_places").alias("places"),
        "terms", F.coalesce("columns", F.lit(0)).alias("columns"),
    )
    dealt = cells.join(facts, "language").select("language", band, block, "blocks", "source", "term", "n", "places", "terms", F.lit(0).alias("columns"))
    # Every two blocks of groups meet in one tile for each band of terms.
    meets = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda b: F.struct(F.least(b, "block").alias("low"), F.greatest(b, "block").alias("high")))
    tiled = dealt.unionByName(headers).withColumn("at", F.explode(meets)).select("*", "at.low", "at.high").drop("at", "blocks")
    found = tiled.groupBy("language", "band", "low", "high").applyInArrow(_compare_tile, "language string, part string, source string, item string, value long")
    found = storage.cut_lineage(found)
    pairs = found.where("part = 'pair'").groupBy("language", "part", "source", "item").agg(F.sum("value").alias("value"))
    pairs = pairs.unionByName(pairs.withColumns({"source": F.col("item"), "item": F.col("source")}))
    rank = F.row_number().over(Window.partitionBy("language", "source").orderBy(F.desc("value"), "item")).alias("rank")
    terms = found.where("part = 'term'").select("language", "source", "part", "item", "value", rank).where(F.col("rank") <= TOP_TERMS)
    return pairs.select("language", "source", "part", "item", "value", rank).unionByName(terms)

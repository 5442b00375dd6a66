"""Compressing vectors to short codes, one byte for each part of a vector.

Vectors are cut into equal parts. Each part position has a codebook of up to 256
entries, found by repeatedly assigning all parts to their nearest entry and moving
every entry to the mean of its parts.

Assigning goes through metric trees. Blocks of vectors are grouped once: anchors, far
apart from each other, claim the points nearest to them; anchors are joined pairwise
upwards to one root and split further downwards. Every ball of the tree knows the sum
and number of its points. In each round a ball inherits its parent's list of candidate
entries and strikes those that another entry beats everywhere in the ball. With one
left, the whole ball is that entry's, by its stored sum; only in balls of the lowest
level are points compared one by one.

Components are scaled to whole numbers, so codes, sums and errors are exact, and of
equally near entries the first wins. Vectors that are null or hold null or non-finite
components are left out; of an empty table nothing is returned.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regtidy import storage
from regtidy.llm.textbatch import unused_name
from regtidy.operators.skew import attach_key_facts

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024

#: Vectors that share trees, and the most points of a ball that is not split.
BLOCK = 4096
LEAF = 32
#: Labels whose errors are sent to every task; with more of them, they are joined by a shuffle.
SENT_LABELS = 100_000

_TREE = {"points": "<i4", "order": "<i4", "first": "<i4", "stop": "<i4", "children": "<i4", "sums": "<i8", "radius": "<f8"}
_TREE_TYPE = "struct<" + ", ".join(f"{name}: binary" for name in _TREE) + ">"


def _claim(points: np.ndarray) -> list[np.ndarray]:
    """Groups of points around anchors, about as many as the root of the number of points."""
    owner, gap = np.zeros(len(points), int), np.linalg.norm(points - points[0], axis=1)
    anchors = [points[0]]
    while len(anchors) ** 2 < len(points):
        far = int(gap.argmax())
        if gap[far] == 0:
            break
        # A point nearer to its anchor than half the way to the new one can't change sides.
        between = np.linalg.norm(np.array(anchors) - points[far], axis=1)
        asked = np.flatnonzero(gap > between[owner] / 2)
        distance = np.linalg.norm(points[asked] - points[far], axis=1)
        nearer = distance < gap[asked]
        owner[asked[nearer]], gap[asked[nearer]] = len(anchors), distance[nearer]
        anchors.append(points[far])
    order = np.argsort(owner, kind="stable")
    return np.split(order, np.flatnonzero(np.diff(owner[order])) + 1)


def _join(groups: list[tuple], centres: np.ndarray, radii: np.ndarray, sizes: np.ndarray) -> tuple:
    """Join groups two by two, first those whose common ball is smallest."""
    width = (np.linalg.norm(centres[:, None] - centres[None], axis=2) + radii[:, None] + radii[None]) / 2
    np.fill_diagonal(width, np.inf)
    for _ in range(len(groups) - 1):
        i, j = divmod(int(width.argmin()), len(groups))
        radius, total = width[i, j], sizes[i] + sizes[j]
        groups[i] = (groups[i], groups[j])
        centres[i] = (centres[i] * sizes[i] + centres[j] * sizes[j]) / total
        radii[i], sizes[i] = radius, total
        width[i] = width[:, i] = (np.linalg.norm(centres - centres[i], axis=1) + radii + radius) / 2
        width[j] = width[:, j] = radii[j] = np.inf
        width[i, i] = np.inf
        last = i
    return groups[last if len(groups) > 1 else 0]


def _grow(points: np.ndarray, index: np.ndarray) -> tuple | np.ndarray:
    """A nested pair of balls over the points of ``index``, or the index itself if there are few or all are equal."""
    if len(index) <= LEAF:
        return index
    own = points[index]
    parts = _claim(own)
    if len(parts) == 1:
        return index
    centres = np.array([own[p].mean(axis=0) for p in parts])
    radii = np.array([np.linalg.norm(own[p] - c, axis=1).max() for p, c in zip(parts, centres, strict=True)])
    return _join([_grow(points, index[p]) for p in parts], centres, radii, np.array([len(p) for p in parts], float))


def build_tree(points: np.ndarray) -> dict[str, np.ndarray]:
    """The metric tree of whole-numbered points: balls from the root down, each with the range of its points."""
    first, stop, children, order = [], [], [], []
    # Depth first, so that the points of every ball lie side by side.
    waiting: list[tuple] = [(_grow(points.astype(float), np.arange(len(points))), -1, 0)]
    begun = 0
    while waiting:
        ball, parent, side = waiting.pop()
        number = len(first)
        if parent >= 0:
            children[parent][side] = number
        children.append([-1, -1])
        first.append(begun)
        if isinstance(ball, tuple):
            waiting += [(ball[1], number, 1), (ball[0], number, 0)]
        else:
            order.append(ball)
            begun += len(ball)
        stop.append(begun)
    child = np.array(children)
    ends = np.array(stop)
    for number in range(len(ends) - 1, -1, -1):
        if child[number, 1] >= 0:
            ends[number] = ends[child[number, 1]]
    placed = np.concatenate(order)
    sorted_points = points[placed]
    start = np.array(first)
    running = np.concatenate((np.zeros((1, points.shape[1]), np.int64), np.cumsum(sorted_points, axis=0, dtype=np.int64)))
    sums = running[ends] - running[start]
    centres = sums / (ends - start)[:, None]
    radius = [np.sqrt(((sorted_points[a:b] - c) ** 2).sum(axis=1).max()) for a, b, c in zip(start, ends, centres, strict=True)]
    return {"points": sorted_points, "order": placed, "first": start, "stop": ends, "children": child, "sums": sums, "radius": np.array(radius)}


def assign(tree: dict[str, np.ndarray], entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest entry of every point, in tree order, and each entry's sum and number of points."""
    points, first, stop, children = tree["points"].astype(float), tree["first"], tree["stop"], tree["children"]
    codes = np.zeros(len(points), np.int64)
    sums, counts = np.zeros(entries.shape, np.int64), np.zeros(len(entries), np.int64)
    table = entries.astype(float)
    length = (table**2).sum(axis=1)
    apart = np.sqrt(np.maximum(length[:, None] + length[None] - 2 * table @ table.T, 0))
    balls, listed = np.array([0]), np.ones((1, len(entries)), bool)
    loose: list[np.ndarray] = []
    while len(balls):
        centres = tree["sums"][balls] / (stop - first)[balls, None]
        # Squared distances less the centre's own square, which is the same for all entries.
        far = np.where(listed, length - 2 * centres @ table.T, np.inf)
        best = far.argmin(axis=1)
        # By how much an entry is farther than the best one, at the point of the ball where it does best.
        lead = far - far[np.arange(len(balls)), best, None] - 2 * tree["radius"][balls, None] * apart[best]
        slack = 1e-9 * (1 + length.max() + (centres**2).sum(axis=1, keepdims=True) + tree["radius"][balls, None] ** 2)
        listed &= lead <= slack
        owned = listed.sum(axis=1) == 1
        np.add.at(sums, best[owned], tree["sums"][balls[owned]])
        np.add.at(counts, best[owned], (stop - first)[balls[owned]])
        for ball, entry in zip(balls[owned], best[owned], strict=True):
            codes[first[ball] : stop[ball]] = entry
        lowest = ~owned & (children[balls, 0] < 0)
        for ball, row in zip(balls[lowest], listed[lowest], strict=True):
            left = np.flatnonzero(row)
            at = slice(first[ball], stop[ball])
            codes[at] = left[(length[left] - 2 * points[at] @ table[left].T).argmin(axis=1)]
            loose.append(np.arange(first[ball], stop[ball]))
        open_ = ~owned & ~lowest
        balls, listed = children[balls[open_]].ravel(), np.repeat(listed[open_], 2, axis=0)
    if loose:
        at = np.concatenate(loose)
        np.add.at(sums, codes[at], tree["points"][at].astype(np.int64))
        counts += np.bincount(codes[at], minlength=len(entries))
    return codes, sums, counts


def _scaled(vectors: pa.Array, parts: int) -> np.ndarray:
    """Vectors as whole numbers: parts x vectors x components."""
    width = len(vectors[0])
    if width % parts or any(len(v) != width for v in vectors):
        raise ValueError(f"vectors must have the same length, a multiple of {parts}")
    values = np.floor(vectors.flatten().to_numpy().astype(float) * SCALE)
    # Squared distances stay exact in floating point below 2**53.
    if np.abs(values).max(initial=0) ** 2 * 4 * width / parts >= 2**53:
        raise ValueError("vector components are too large for exact distances")
    return np.ascontiguousarray(values.astype(np.int32).reshape(len(vectors), parts, -1).transpose(1, 0, 2))


def _trees(row: pa.StructScalar) -> list[dict[str, np.ndarray]]:
    out = []
    for packed in row:
        tree = {name: np.frombuffer(packed[name].as_py(), kind) for name, kind in _TREE.items()}
        n = len(tree["order"])
        out.append(tree | {"points": tree["points"].reshape(n, -1), "children": tree["children"].reshape(-1, 2), "sums": tree["sums"].reshape(len(tree["first"]), -1)})
    return out


def plant_trees(vectors: DataFrame, parts: int = PARTS) -> DataFrame:
    """One row for each block of vectors (key, label, vector): their keys and labels, and a tree for each part position."""
    keys, labels = (vectors.schema[i].dataType for i in (0, 1))

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK):
                block = batch.slice(start, BLOCK)
                trees = [{k: v.astype(_TREE[k]).tobytes() for k, v in build_tree(p).items()} for p in _scaled(block.column(2), parts)]
                own = [pa.ListArray.from_arrays(pa.array([0, len(block)], pa.int32()), block.column(i)) for i in (0, 1)]
                kind = pa.list_(pa.struct([(k, pa.binary()) for k in _TREE]))
                yield pa.RecordBatch.from_arrays([*own, pa.array([trees], kind)], names=["keys", "labels", "trees"])

    return vectors.mapInArrow(plant, f"keys array<{keys.simpleString()}>, labels array<{labels.simpleString()}>, trees array<{_TREE_TYPE}>")


def improve(blocks: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """One round: assign all parts, then move each entry to the rounded-down mean of its parts; unused ones stay."""
    parts, entries, width = codebooks.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(codebooks.shape, np.int64), np.zeros(codebooks.shape[:2], np.int64)
        for batch in batches:
            for row in batch.column(0):
                for part, tree in enumerate(_trees(row)):
                    _, more, number = assign(tree, codebooks[part])
                    sums[part] += more
                    counts[part] += number
        used = np.flatnonzero(counts)
        values = pa.FixedSizeListArray.from_arrays(pa.array(sums.reshape(-1, width)[used].ravel()), width).cast(pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts.ravel()[used]), values], names=["entry", "n", "sums"])

    found = blocks.select("trees").mapInArrow(add_up, "entry long, n long, sums array<long>")
    total = found.groupBy("entry").agg(F.sum("n").alias("n"), F.array(*[F.sum(F.col("sums")[i]) for i in range(width)]).alias("sums"))
    better = codebooks.reshape(-1, width).copy()
    for entry, n, sums in total.collect():
        better[entry] = np.array(sums) // n
    return better.reshape(codebooks.shape)


def encode(blocks: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """(key, label, code, error) of every vector: its entries' numbers as two hex digits each, and its squared distance."""
    keys, labels = (blocks.schema[i].dataType.elementType for i in (0, 1))

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, row in enumerate(batch.column(2)):
                numbers, errors = [], 0
                for part, tree in enumerate(_trees(row)):
                    codes, _, _ = assign(tree, codebooks[part])
                    back = np.argsort(tree["order"])
                    errors = errors + ((tree["points"].astype(np.int64) - codebooks[part][codes]) ** 2).sum(axis=1)[back]
                    numbers.append(codes[back].astype(np.uint8))
                texts = [c.tobytes().hex() for c in np.stack(numbers, axis=1)]
                yield pa.RecordBatch.from_arrays([batch.column(0)[i].values, batch.column(1)[i].values, pa.array(texts), pa.array(errors)], names=["key", "label", "code", "error"])

    return blocks.mapInArrow(code, f"key {keys.simpleString()}, label {labels.simpleString()}, code string, error long")


def compress(vectors: DataFrame, key: str = "vec_id", label: str = "label", vector: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """Codes of all usable vectors, and the codebooks: (parts x entries x components).

    Returns (key, label, code, error, label_error), the last being the sum of errors over equal labels, nulls together.
    The codebooks begin with the parts of the vectors with the smallest keys.
    """
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col(vector).isNotNull() & whole & (F.size(vector) > 0)).select(F.col(key).alias("key"), F.col(label).alias("label"), F.col(vector).alias("vector"))
    first = usable.orderBy("key", "vector").limit(ENTRIES).select("vector").toArrow()["vector"].combine_chunks()
    codebooks = _scaled(first, PARTS).astype(np.int64) if len(first) else np.zeros((PARTS, 0, 0), np.int64)
    blocks = storage.cut_lineage(plant_trees(usable))
    for _ in range(ROUNDS if len(first) else 0):
        codebooks = improve(blocks, codebooks)
    coded = storage.cut_lineage(encode(blocks, codebooks))
    errors = coded.groupBy("label").agg(F.sum("error").alias("label_error"), F.count("*").alias(unused_name(coded, "rows")))
    if errors.count() <= SENT_LABELS:
        sent = F.broadcast(errors.select(F.col("label").alias("of"), "label_error"))
        joined = coded.join(sent, coded["label"].eqNullSafe(sent["of"]))
    else:
        joined = attach_key_facts(coded, errors, ["label"], errors.columns[-1])
    return joined.select(F.col("key").alias(key), F.col("label").alias(label), "code", "error", "label_error"), codebooks


def digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components, by part, entry and place, as decimal numbers between commas."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()

"""Quality scores, source differences and vector codes, against plain versions on small tables made up for the tests."""

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from regtidy.llm import divergence, jobs, quality, textbatch, vector_codes


def test_texts_are_cut_at_white_space():
    texts = pa.array(["ab cd " * 50, None, "x" * 90, "short"])
    cut, of = textbatch.pieces(texts, 64)
    joined = defaultdict(str)
    for piece, i in zip(cut.to_pylist(), of, strict=True):
        joined[i] += piece
        assert len(piece) <= 64
    assert [joined[i] for i in range(4)] == ["ab cd " * 50, "", "x" * 90, "short"]


def test_quality_tells_held_out_texts_apart(spark):
    rng = np.random.default_rng(2)
    words = [f"w{i}" for i in range(300)]
    good = [" ".join(rng.choice(words, 60)) + "." for _ in range(150)]
    bad = [" | ".join(rng.choice(words, 40)) for _ in range(40)] + [" ".join([w] * 40) for w in words[:40]]
    rows = [(i, t, int(i < 150)) for i, t in enumerate(good + bad)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    seen = docs.where("doc_id % 3 <> 0")
    weights, bias = quality.learn_quality(seen.drop("label"), seen.select("doc_id", F.col("label").alias("quality")))
    odd = spark.createDataFrame([(-1, "", 0), (-2, None, 0), (-3, "word " * 300_000, 0)], docs.schema)
    scores = {r.doc_id: (r.label, r.s) for r in docs.unionByName(odd).withColumn("s", quality.quality_of(F.col("text"), weights, bias)).collect()}
    assert all((s > 0.5) == bool(label) for i, (label, s) in scores.items() if i >= 0 and i % 3 == 0)
    assert scores[-1] == scores[-2] and scores[-3][1] < 0.5
    none = docs.limit(0)
    weights, bias = quality.learn_quality(none, none.select("doc_id", F.col("label").alias("quality")))
    assert not weights.any() and none.select(quality.quality_of(F.col("text"), weights, bias)).count() == 0


def test_leader_keeps_weights_without_evidence_at_zero():
    rows = [(np.array([0, 1]), np.array([0.5, 0.5])), (np.array([0, 2]), np.array([0.5, 0.5]))] * 50
    weights = quality.follow_leader(rows, np.array([1, 0] * 50), np.ones(100), 0.0)
    assert weights[1] > 0 > weights[2] and abs(weights[0]) < weights[1] / 2 and not weights[3:].any()


def test_joint_walk_matches_plain_sums():
    rng = np.random.default_rng(0)
    for _ in range(200):
        rows, columns = rng.integers(1, 9), rng.integers(0, 40)
        cells = rng.integers(1, 100, (rows, columns)) * (rng.random((rows, columns)) < rng.random())
        unseen = rng.integers(0, 5, rows)
        row, column = np.nonzero(cells)
        full = np.where(cells > 0, cells, unseen[:, None])
        want = np.triu(np.abs(full[:, None] - full[None]).sum(axis=2), 1)
        assert (divergence.compare_groups(rows, columns, row, column, cells[row, column], unseen) == want).all()


def _differences(rows, least):
    counts, holding = defaultdict(Counter), Counter()
    for lang, source, text in rows:
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        counts[lang or "", source or ""].update(words)
        holding.update((lang or "", w) for w in set(words))
    out = set()
    for lang in {k[0] for k in counts}:
        kept = [w for (own, w), n in holding.items() if own == lang and n >= least]
        sources = [s for own, s in counts if own == lang]

        def shares(c, kept=kept):
            total = sum(c[w] for w in kept)
            return {w: 1 + 10**9 * (c[w] + 5) // (total + 5 * len(kept)) for w in kept}

        own, whole = {s: shares(counts[lang, s]) for s in sources}, shares(sum((counts[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = sorted((-sum(abs(own[s][w] - own[o][w]) for w in kept), o.encode()) for o in sources if o != s)
            terms = sorted((whole[w] - own[s][w], w.encode()) for w in kept if counts[lang, s][w] and own[s][w] > whole[w])
            out |= {(lang, s, part, i.decode(), -v, n + 1) for part, found in (("pair", pairs), ("term", terms[:50])) for n, (v, i) in enumerate(found)}
    return out


@pytest.mark.parametrize("tile", [(32, 1024), (2, 5)])
def test_source_differences_match_a_plain_version(spark, monkeypatch, tmp_path, tile):
    monkeypatch.setattr(divergence, "TILE_GROUPS", tile[0])
    monkeypatch.setattr(divergence, "TILE_TERMS", tile[1])
    monkeypatch.setattr(divergence, "LEAST_DOCUMENTS", 3)
    rng = np.random.default_rng(1)
    words = [*(f"{a}{b}" for a in "abcdefgh" for b in "xyzé"), "Éa", "ΣΩ", "UP"]
    rows = [(str(rng.choice(["en", "de"])), f"s{rng.integers(0, 6)}", " ".join(rng.choice(words[: rng.integers(5, 35)], rng.integers(1, 30)))) for _ in range(300)]
    rows += [("en", "empty", None), ("en", None, "ax 12 by"), (None, None, ""), (None, "s1", "..."), ("fr", "only", "ax ax")]
    table = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, lang string, source string, text string")
    table.write.parquet(f"{tmp_path}/documents.parquet")
    got = [tuple(r) for r in jobs.source_differences(spark, str(tmp_path)).collect()]
    assert len(got) == len(set(got)) and set(got) == _differences(rows, 3)
    assert divergence.source_divergence(table.limit(0)).count() == 0


def _codes(vectors):
    """Codebooks, codes and errors of whole-numbered vectors by comparing everything."""
    parts = np.floor(np.array(vectors) * 1024).astype(int).reshape(len(vectors), 4, -1).transpose(1, 0, 2)
    books = parts[:, :256].copy()
    for turn in range(5):
        nearest = np.array([((p[:, None] - b[None]) ** 2).sum(axis=2).argmin(axis=1) for p, b in zip(parts, books, strict=True)])
        if turn < 4:
            for p, b, n in zip(parts, books, nearest, strict=True):
                for entry in np.unique(n):
                    b[entry] = p[n == entry].sum(axis=0) // (n == entry).sum()
    error = sum(((p - b[n]) ** 2).sum(axis=1) for p, b, n in zip(parts, books, nearest, strict=True))
    return books, ["".join(f"{c:02x}" for c in column) for column in nearest.T], error


@pytest.mark.parametrize("size", [3, 900])
def test_vector_codes_match_a_plain_version(spark, tmp_path, size):
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=(size, 8)) * 0.1 + rng.integers(0, 3, (size, 1))).round(3).tolist()
    vectors[1] = vectors[0]
    labels = [None if i % 7 == 0 else i % 3 for i in range(size)]
    rows = [(i, v, label) for i, (v, label) in enumerate(zip(vectors, labels, strict=True))]
    odd = [(-1, None, 1), (-2, [float("nan")] + [0.0] * 7, 1), (-3, [None] + [0.0] * 7, 1), (-4, [float("inf")] + [0.0] * 7, 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int").repartition(3)
    table.write.parquet(f"{tmp_path}/embeddings.parquet")
    books, codes, error = _codes(vectors)
    sums = Counter()
    for label, e in zip(labels, error, strict=True):
        sums[label] += int(e)
    want = {(i, c, int(e), sums[label], vector_codes.digest(books)) for i, (c, e, label) in enumerate(zip(codes, error, labels, strict=True))}
    got = [tuple(r) for r in jobs.vector_compression(spark, str(tmp_path)).collect()]
    assert len(got) == size and set(got) == want
    assert vector_codes.compress(table.limit(0))[0].count() == 0

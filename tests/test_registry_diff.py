import random

import pytest
from pyspark.sql import functions as F

from regtidy.operators import align as A
from regtidy.operators import diff as D
from regtidy.operators.skew import attach_key_facts
from regtidy.plans import registry_diff as R
from tests.oracle import assert_same, sql_text

CASES = [
    (R.align_duplicate_keys, "registry_duplicate_key_pairs.sql"),
    (R.diff_stored_tables, "registry_stored_changes.sql"),
    (R.key_quality, "registry_key_quality.sql"),
    (R.rank_candidate_key_columns, "registry_candidate_keys.sql"),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, mid_dir, job, sql):
    assert_same(job(spark, mid_dir), sql_text(sql), mid_dir, ["cadastro_pai", "cadastro_remoto"])


def test_self_diff_has_no_changes(spark, small_dir):
    pai = spark.read.parquet(f"{small_dir}/cadastro_pai.parquet")
    ch = D.diff_rows(pai, pai, ["id_paciente"], "ordem")
    # Rows with a repeated id stay unpaired (delete + insert of the same row); every paired row is 'same'.
    assert ch.filter(F.col("action") == "update").count() == 0
    paired = ch.filter(F.col("l_pos").isNotNull() & F.col("r_pos").isNotNull())
    assert paired.filter(F.col("l_pos") != F.col("r_pos")).count() == 0
    assert ch.filter(F.col("action") == "insert").count() == ch.filter(F.col("action") == "delete").count()


def _table(spark, rows):
    # Rows passed in are made up for the tests (invented names and weights).
    return spark.createDataFrame(rows, "id bigint, name string, kg int, ordem bigint")


def test_small_diff_and_duplicates(spark):
    old = _table(spark, [(1, "Ana", 70, 1), (2, "Bia", 55, 2), (3, "Caio", None, 3), (4, "Davi", 80, 4),
                         (7, "x", 1, 5), (7, "y", 2, 6), (None, "n", 0, 7)])
    new = _table(spark, [(1, "Ana", 70, 1), (3, "Caio", 64, 2), (4, "Davy", 80, 3), (5, "Eva", 59, 4),
                         (7, "x", 1, 5), (7, "y", 3, 6), (7, "z", 3, 7), (None, "n", 0, 8)])
    ch = {(r.l_pos, r.r_pos): (r.action, list(r.changed)) for r in D.diff_rows(old, new, ["id"], "ordem").collect()}
    assert ch[(1, 1)] == ("same", [])
    assert ch[(2, None)] == ("delete", [])
    assert ch[(3, 2)] == ("update", ["kg"])
    assert ch[(4, 3)] == ("update", ["name"])
    assert ch[(None, 4)] == ("insert", [])
    assert ch[(7, 8)] == ("same", [])  # null ids pair with each other
    # repeated ids never multiply rows: each stays unpaired
    assert ch[(5, None)][0] == "delete" and ch[(None, 7)][0] == "insert"
    dup = {(r.l_pos, r.r_pos) for r in A.pair_repeated_keys(old, new, ["id"], "ordem").collect()}
    assert dup == {(5, 5), (6, 6), (None, 7)}


def test_hot_keys_are_joined_map_side(spark):
    rows = spark.createDataFrame([(k, i) for i, k in enumerate(["a"] * 50 + ["b", "c", None])], "k string, i int")
    facts = rows.groupBy("k").agg(F.count(F.lit(1)).alias("w"))
    got = attach_key_facts(rows, facts, ["k"], "w", hot_rows=10)
    assert got.count() == rows.count()
    assert {(r.k, r.w) for r in got.collect()} == {("a", 50), ("b", 1), ("c", 1), (None, 1)}


def test_tolerant_diff_laws(spark):
    # Made-up rows: ids and labels differing only in case and padding.
    old = spark.createDataFrame([("A1", "Centro", 70.0, 1), ("b2", "Lapa", 55.0, 2)], "id string, b string, kg double, ordem bigint")
    new = spark.createDataFrame([(" a1", "CENTRO ", 70.001, 1), ("B2", "Lapa", 55.5, 2)], "id string, b string, kg double, ordem bigint")
    nk = F.lower(F.btrim(F.col("id"), F.lit(D.OUTER_WHITESPACE)))
    lo, ne = old.withColumn("k", nk), new.withColumn("k", nk)
    got = {r.l_pos: (r.action, list(r.changed)) for r in
           D.diff_rows(lo, ne, ["k"], "ordem", ignore=["id"], equal=D.tolerant_equal_fn(0.01)).collect()}
    assert got[1] == ("same", []) and got[2] == ("update", ["kg"])


def _greedy_without_key(lrows, rrows, columns, pos):
    """Sequential brute force: walk subsets in binary order, pairing keys unique on both sides."""
    def text(v):
        if v is None:
            return None
        if isinstance(v, float):
            return repr(v) if v != int(v) else f"{v:.1f}"
        return str(v)

    masks = range(1, 2 ** len(columns))
    height = max(len(lrows), len(rrows)) + 1
    taken_l, taken_r, pairs = set(), set(), {}
    stats = {}
    for m in masks:
        def key(r):
            return tuple(text(r[c]) if m >> i & 1 else None for i, c in enumerate(columns))
        lc, rc = {}, {}
        for r in lrows:
            lc.setdefault(key(r), []).append(r[pos])
        for r in rrows:
            rc.setdefault(key(r), []).append(r[pos])
        top = max([len(v) for v in lc.values()] + [len(v) for v in rc.values()])
        stats[m] = (lc, rc, top)
    usable = [m for m in masks if stats[m][2] / (height + 20) < 0.1] or [list(masks)[-1]]
    for m in usable:
        lc, rc, _ = stats[m]
        for k, ls in lc.items():
            rs = rc.get(k, [])
            if len(ls) == 1 and len(rs) == 1 and ls[0] not in taken_l and rs[0] not in taken_r:
                pairs[ls[0]] = rs[0]
                taken_l.add(ls[0])
                taken_r.add(rs[0])
    return pairs


def test_align_without_key_matches_sequential(spark, small_dir):
    pai = spark.read.parquet(f"{small_dir}/cadastro_pai.parquet")
    rem = spark.read.parquet(f"{small_dir}/cadastro_remoto.parquet")
    columns = [c for c, _ in A.rank_key_columns(pai, rem, ["ordem"], 5)]
    got = {r.l_pos: r.r_pos for r in A.align_without_key(pai, rem, "ordem", columns).collect()
           if r.l_pos is not None and r.r_pos is not None}
    want = _greedy_without_key([r.asDict() for r in pai.collect()], [r.asDict() for r in rem.collect()], columns, "ordem")
    assert got == want


def _sweep(lrows, rrows, pairs):
    """Plain version: walk down from every pair, then up, pairing equal rows at the same distance from it."""
    found = dict(pairs)
    for step in (1, -1):
        taken_l, taken_r, new = set(found), set(found.values()), {}
        ends = (-1, -1) if step == 1 else (len(lrows), len(rrows))
        for i, j in [*pairs.items(), ends]:
            i, j = i + step, j + step
            while 0 <= i < len(lrows) and 0 <= j < len(rrows) and i not in pairs and j not in pairs.values():
                if lrows[i] == rrows[j] and i not in taken_l and j not in taken_r:
                    new[i] = j
                i, j = i + step, j + step
        found |= new
    return found


def _grown(spark, lrows, rrows, pairs):
    schema = "p long, v string"
    # Positions have gaps, as after deleted rows.
    left = spark.createDataFrame([(3 * i, v) for i, v in enumerate(lrows)], schema)
    right = spark.createDataFrame([(5 * i, v) for i, v in enumerate(rrows)], schema)
    rows = [(3 * i, 5 * j, "k") for i, j in pairs.items()]
    rows += [(3 * i, None, None) for i in range(len(lrows)) if i not in pairs]
    rows += [(None, 5 * j, None) for j in range(len(rrows)) if j not in pairs.values()]
    aligned = spark.createDataFrame(rows, "l_pos long, r_pos long, subset string")
    got = A.pair_neighbours(aligned, left, right, "p", ["v"]).collect()
    assert sorted(r.l_pos for r in got if r.l_pos is not None) == [3 * i for i in range(len(lrows))]
    assert sorted(r.r_pos for r in got if r.r_pos is not None) == [5 * j for j in range(len(rrows))]
    assert all((r.subset is None) == (r.l_pos is None or r.r_pos is None) for r in got)
    return {r.l_pos // 3: r.r_pos // 5 for r in got if r.l_pos is not None and r.r_pos is not None}


def test_repeated_rows_pair_beside_a_match(spark):
    # "a" is known; the repeated "x" and null rows follow it on both sides, one "x" stands before the end.
    got = _grown(spark, ["y", "a", "x", None, "x", "x"], ["a", "x", None, "z", "z", "z", "x"], {1: 0})
    assert got == {1: 0, 2: 1, 3: 2, 5: 6}
    assert _grown(spark, ["x"] * 4, ["x"] * 3, {}) == {0: 0, 1: 1, 2: 2}
    assert _grown(spark, [], ["x"], {}) == {}


def test_growing_matches_equals_a_plain_sweep(spark):
    rng = random.Random(5)
    for size in (40, 300):
        lrows, rrows = ([rng.choice(["x", "y", None]) for _ in range(size + extra)] for extra in (0, 7))
        # Pairs may cross each other, as moved rows do.
        pairs = dict(zip(rng.sample(range(size), size // 6), rng.sample(range(size + 7), size // 6), strict=True))
        assert _grown(spark, lrows, rrows, pairs) == _sweep(lrows, rrows, pairs)

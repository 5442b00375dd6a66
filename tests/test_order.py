from pyspark.sql import functions as F

from regtidy.operators import order as O
from regtidy.plans import registry_interchange as X
from regtidy.plans import registry_order as RO
from regtidy.plans.registry_diff import diff_tables, registry_changes
from regtidy.sources.registry import read_registry


def _brute_order(rows):
    present = sorted([r for r in rows if r["r_ordem"] is not None], key=lambda r: r["r_ordem"])
    deleted = sorted([r for r in rows if r["r_ordem"] is None], key=lambda r: r["l_ordem"])
    out = []
    for d in deleted:
        anchor = next((p["r_ordem"] for p in present if p["l_ordem"] is not None and p["l_ordem"] > d["l_ordem"]), None)
        d["anchor"] = anchor
    for p in present:
        out += [d for d in deleted if d["anchor"] == p["r_ordem"]]
        out.append(p)
    out += [d for d in deleted if d["anchor"] is None]
    return [(i + 1, r["l_ordem"], r["r_ordem"], r["acao"]) for i, r in enumerate(out)]


def test_order_diff_matches_brute_force(spark, mid_dir):
    rows = [r.asDict() for r in diff_tables(spark, mid_dir).collect()]
    want = _brute_order(rows)
    got = sorted(tuple(r) for r in RO.order_diff(spark, mid_dir).collect())
    assert got == want


def test_context_matches_brute_force(spark, mid_dir):
    ordered = sorted(tuple(r) for r in RO.order_diff(spark, mid_dir).collect())
    for n in (0, 1, 2):
        changed = {p for p, _, _, a in ordered if a != "same"}
        shown = [r for r in ordered if any(abs(r[0] - c) <= n for c in changed)]
        want = list(shown)
        if n:
            shown_pos = {r[0] for r in shown}
            hidden = [r[0] for r in ordered if r[0] not in shown_pos]
            want += [(p, None, None, "...") for p in hidden if p - 1 not in hidden]
        got = sorted(tuple(r) for r in RO.diff_context(spark, mid_dir, n).collect())
        assert got == sorted(want)


def test_reordered_and_moves(spark):
    def pairs(order):
        return spark.createDataFrame([(l, r + 1) for r, l in enumerate(order)], "l_pos long, r_pos long")

    assert O.reordered(pairs([1, 2, 3, 4, 5])).first()[0] is False
    assert O.reordered(pairs([1, 4, 2, 3, 5])).first()[0] is True
    moved = {r.l_pos for r in O.moved_rows(pairs([1, 4, 2, 3, 5])).collect() if r.moved}
    assert moved == {4}
    assert not any(r.moved for r in O.moved_rows(pairs([1, 2, 3, 4, 5])).collect())


def _brute_moved(pairs):
    """Greedy move detection written plainly: every run checked against every kept run."""
    by_r = sorted(pairs, key=lambda p: p[1])
    rank_l = {p: i for i, p in enumerate(sorted(pairs))}
    runs = []
    for i, p in enumerate(by_r):
        if runs and rank_l[p] == rank_l[runs[-1][-1]] + 1:
            runs[-1].append(p)
        else:
            runs.append([p])
    kept, moved = [], set()
    start = {id(run): (by_r.index(run[0]), rank_l[run[0]]) for run in runs}
    for run in sorted(runs, key=lambda run: (-len(run), start[id(run)][0])):
        r0, l0 = start[id(run)]
        if any((r0 < kr) != (l0 < kl) for kr, kl in kept):
            moved |= {p[0] for p in run}
        else:
            kept.append((r0, l0))
    return moved


def test_moves_match_brute_force(spark):
    import random

    rnd = random.Random(7)
    for size in (1, 2, 6, 30, 200):
        for _ in range(3):
            # Old positions with gaps (deleted rows) shuffled by a few block moves.
            olds = sorted(rnd.sample(range(1, size * 3 + 1), size))
            for _ in range(rnd.randint(0, 4)):
                a, b = sorted(rnd.sample(range(size + 1), 2)) if size > 1 else (0, 1)
                block, rest = olds[a:b], olds[:a] + olds[b:]
                at = rnd.randint(0, len(rest))
                olds = rest[:at] + block + rest[at:]
            news = sorted(rnd.sample(range(1, size * 3 + 1), size))
            pairs = list(zip(olds, news))
            df = spark.createDataFrame(pairs, "l_pos long, r_pos long")
            got = {r.l_pos for r in O.moved_rows(df).collect() if r.moved}
            assert got == _brute_moved(pairs), pairs


def test_moves_among_many_crossing_runs(spark):
    import random

    # Single rows and short blocks in random order: nearly every run crosses others, in chains of several rounds.
    rnd = random.Random(3)
    blocks, start = [], 1
    while start < 1500:
        size = rnd.choice([1, 1, 2, 3, 7])
        blocks.append(range(start, start + size))
        start += size
    rnd.shuffle(blocks)
    pairs = [(old, new) for new, old in enumerate((x for block in blocks for x in block), 1)]
    df = spark.createDataFrame(pairs, "l_pos long, r_pos long")
    assert {r.l_pos for r in O.moved_rows(df).collect() if r.moved} == _brute_moved(pairs)


def test_moved_run_longer_than_one_expansion(spark, monkeypatch):
    monkeypatch.setattr(O, "RANKS_PER_ROW", 4)
    order = [*range(12, 40), *range(1, 12)]
    df = spark.createDataFrame([(l, r + 1) for r, l in enumerate(order)], "l_pos long, r_pos long")
    assert {r.l_pos for r in O.moved_rows(df).collect() if r.moved} == set(range(1, 12))


def test_separator_and_pruning(spark, mid_dir):
    # Made-up cells containing arrows of different lengths.
    t = spark.createDataFrame([("a->b", "x"), ("c--->d", None)], "p string, q string")
    assert X.separator_for(t).first()[0] == "---->"
    assert X.separator_for(spark.createDataFrame([("plain",)], "p string")).first()[0] == "->"
    sep = X.choose_separator(spark, mid_dir).first()[0]
    assert sep.endswith("->")
    kept = {r.coluna: r.mantida for r in X.diff_prune_columns(spark, mid_dir).collect()}
    assert kept["id_paciente"] and kept["nivel_escolaridade"]


def test_changed_cells_follow_diff(spark, mid_dir):
    cells = X.export_diff_cells(spark, mid_dir)
    n_cells = cells.count()
    n_changed = sum(len(r.alteradas) for r in diff_tables(spark, mid_dir).filter("acao = 'update'").collect())
    assert n_cells == n_changed
    assert cells.filter("celula.before <=> celula.after").count() == 0


def test_flat_layout_round_trip(spark, mid_dir):
    from collections import Counter

    pai = read_registry(spark, mid_dir, "pai").withColumnRenamed("escolaridade", "nivel_escolaridade")
    rem = read_registry(spark, mid_dir, "remoto")
    cells = X.changed_cells(pai, rem, registry_changes(pai, rem)).select(F.col("column").alias("coluna"), F.col("cell").alias("celula")).collect()
    rem_only = {"equipe"}
    want_changed = Counter((r.coluna, r.celula.before, r.celula.after) for r in cells if r.coluna not in rem_only)
    want_added = Counter((r.coluna, r.celula.after) for r in cells if r.coluna in rem_only)
    back = X.import_diff_table(spark, mid_dir).collect()
    got_changed = Counter((r.coluna, r.antes, r.depois) for r in back if r.classe == "changed")
    got_added = Counter((r.coluna, r.depois) for r in back if r.classe == "added" and r.acao == "update")
    assert got_changed == want_changed
    assert got_added == want_added
    head = X.split_metadata_rows(spark, mid_dir)
    assert {r.marca for r in head.collect()} == {"@@", "!", "@tipo"}


def test_flat_layout_text_round_trip(spark, mid_dir):
    from collections import Counter

    from tests.oracle import norm

    flat = X.flat_diff(spark, mid_dir)
    written = X.export_diff_table(spark, mid_dir)
    assert written.columns == flat.columns
    want = Counter(tuple(norm(x) for x in r[1:]) for r in flat.collect())
    got = Counter(tuple(norm(x) for x in r[1:]) for r in written.collect())
    assert got == want
    order = [r[1] for r in written.orderBy("linha").collect()][:3]
    assert order == ["@@", "!", "@tipo"]

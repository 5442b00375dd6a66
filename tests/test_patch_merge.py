import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from regtidy.operators import feed as FD
from regtidy.operators import merge as M
from regtidy.plans import registry_merge, registry_patch
from regtidy.sources.registry import read_change_feed, read_registry
from tests.oracle import norm


def _multiset(df):
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def test_patch_reproduces_remote(spark, mid_dir):
    got = registry_patch.patch_rows(spark, mid_dir)
    rem = read_registry(spark, mid_dir, "remoto").drop("ordem")
    assert got.columns == rem.columns
    assert _multiset(got) == _multiset(rem)
    assert registry_patch.unmatched_patch_rows(spark, mid_dir).count() == 0


def test_stored_patch_equals_patch_rows(spark, small_dir):
    stored = registry_patch.patch_stored_table(spark, small_dir)
    assert _multiset(stored) == _multiset(registry_patch.patch_rows(spark, small_dir))


def test_change_records_are_computed_once(spark, small_dir, capsys, monkeypatch):
    apply_records = registry_patch.P.apply_records

    def explained(target, records, key):
        records.explain()
        return apply_records(target, records, key)

    monkeypatch.setattr(registry_patch.P, "apply_records", explained)
    registry_patch.patch_stored_table(spark, small_dir)
    plan = capsys.readouterr().out
    assert "Physical Plan" in plan and "Join" not in plan


def test_patch_schema_matches_remote_schema(spark, small_dir):
    out = registry_patch.patch_schema(spark, small_dir)
    rem = read_registry(spark, small_dir, "remoto")
    assert [(f.name, f.dataType) for f in out.schema] == [(f.name, f.dataType) for f in rem.schema]
    assert out.count() == read_registry(spark, small_dir, "pai").count()


def _v(spark, rows):
    # Rows passed in are made up for the tests (invented names and weights).
    return spark.createDataFrame(rows, "id bigint, name string, kg int, ordem bigint")


def test_merge_cell_rules_and_laws(spark):
    p = _v(spark, [(1, "Ana", 70, 1), (2, "Bia", 55, 2), (3, "Caio", 70, 3), (4, "Davi", 80, 4)])
    l = _v(spark, [(1, "Ana", 70, 1), (2, "Bia", 56, 2), (3, "Caio", 72, 3), (4, "Davi", 81, 4), (9, "Novo", 1, 5)])
    r = _v(spark, [(1, "Ana", 71, 1), (2, "Bia", 56, 2), (3, "Caio", 71, 3), (9, "Novo", 1, 4)])
    got = {(x.p_pos, x.l_pos, x.r_pos): (x.kg, x.conflict) for x in M.merged_rows(p, l, r, ["id"], "ordem").collect()}
    assert got[(1, 1, 1)] == (71, False)  # one-sided edit
    assert got[(2, 2, 2)] == (56, False)  # same edit
    assert got[(3, 3, 3)] == (72, True)   # conflict keeps local
    assert (4, 4, None) not in got        # remote delete beats local edit
    assert got[(None, 5, None)] == (1, False) and got[(None, None, 4)] == (1, False)  # twin inserts both kept
    marked = {x.p_pos: x.kg for x in M.merged_rows(p, l, r, ["id"], "ordem", marked=True).collect()}
    assert marked[3] == "((( 70 ))) 72 /// 71"
    same_remote = M.merged_rows(p, p, r, ["id"], "ordem").select("id", "name", "kg")
    assert _multiset(same_remote) == _multiset(r.select("id", "name", "kg"))
    same_local = M.merged_rows(p, l, p, ["id"], "ordem").select("id", "name", "kg")
    assert _multiset(same_local) == _multiset(l.select("id", "name", "kg"))


def test_merge_jobs_consistent(spark, mid_dir):
    merged = registry_merge.merge_three_way(spark, mid_dir)
    n_conf_rows = merged.filter("conflito").count()
    conflicts = registry_merge.merge_conflicts(spark, mid_dir)
    assert conflicts.select("p_ordem").distinct().count() == n_conf_rows
    assert merged.count() == registry_merge.merge_three_way_marked(spark, mid_dir).count()


def _replay(pai_rows, msgs, cols, types):
    """Sequential brute force: apply messages one by one in (alterado_em, seq) order."""
    seen, valid = set(), []
    for m in sorted(msgs, key=lambda m: m["seq"]):
        if m["seq"] in seen:
            continue
        seen.add(m["seq"])
        a = (m["acao"] or "").strip().lower()
        if a in ("insert", "update", "delete"):
            valid.append(dict(m, a=a))
    rows = [dict(r) for r in pai_rows]
    for m in sorted(valid, key=lambda m: (m["alterado_em"], m["seq"])):
        k = m["id_paciente"]
        mine = [r for r in rows if r["id_paciente"] == k]
        if m["a"] == "delete":
            rows = [r for r in rows if r["id_paciente"] != k]
            continue
        if not mine and m["a"] == "insert":
            new = {c: None for c in cols}
            new["id_paciente"] = k
            rows.append(new)
            mine = [new]
        for r in mine:
            for e in m["valores"] or []:
                c = e["coluna"]
                if c in cols and c not in ("id_paciente", "ordem"):
                    r[c] = types[c](e["valor"])
            r["updated_at"] = m["alterado_em"]
    return rows


def _conv(kind):
    def f(v):
        if v is None:
            return None
        try:
            if kind == "double":
                return float(v)
            if kind == "bigint":
                return int(v)
            if kind == "date":
                return dt.date.fromisoformat(v)
            if kind == "timestamp_ntz":
                return dt.datetime.fromisoformat(v)
        except ValueError:
            return None
        return v
    return f


def test_change_feed_matches_sequential_replay(spark, small_dir):
    pai = read_registry(spark, small_dir, "pai")
    feed = read_change_feed(spark, small_dir)
    got = FD.upsert_feed(pai, feed, "id_paciente", "ordem")
    types = {f.name: _conv(f.dataType.simpleString()) for f in pai.schema}
    want = _replay([r.asDict() for r in pai.collect()], [r.asDict(recursive=True) for r in feed.collect()], pai.columns, types)
    want_ms = Counter(tuple(norm(r[c]) for c in pai.columns) for r in want)
    assert _multiset(got) == want_ms
    assert FD.rejected_messages(feed).filter(F.col("acao").isin("update", "insert", "delete")).count() == 0


def test_patch_row_order_follows_remote(spark, mid_dir):
    got = registry_patch.patch_row_order(spark, mid_dir).orderBy("posicao")
    rem = read_registry(spark, mid_dir, "remoto").orderBy("ordem").drop("ordem")
    assert [tuple(norm(x) for x in r) for r in got.drop("posicao").collect()] == [tuple(norm(x) for x in r) for r in rem.collect()]
    assert [r.posicao for r in got.select("posicao").collect()] == list(range(1, rem.count() + 1))


def test_apply_records_with_null_and_repeated_keys(spark):
    from regtidy.operators.patch import apply_records

    # Made-up registry rows: a null id, a repeated id and a plain one.
    target = spark.createDataFrame([(None, "a"), ("x", "b"), ("x", "c"), ("y", "d")], "id string, v string")
    records = spark.createDataFrame(
        [("update", None, [("v", "A")], None, 1), ("delete", "x", None, 2, None), ("delete", "x", None, 3, None),
         ("update", "y", [("v", "D1")], 4, 4), ("update", "y", [("v", "D2")], 4, 5), ("insert", "z", [("v", "E")], None, 6),
         ("update", "nobody", [("v", "Q")], 7, 7)],
        "action string, id string, values array<struct<coluna:string,valor:string>>, l_pos long, r_pos long")
    rows, unmatched = apply_records(target, records, "id")
    assert sorted((r.id or "", r.v) for r in rows.collect()) == [("", "A"), ("y", "D2"), ("z", "E")]
    assert [tuple(r) for r in unmatched.collect()] == [("update", "nobody")]

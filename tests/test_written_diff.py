"""Diffs as text: applying them without the newer version, and showing a third version's conflicts."""

import pytest
from pyspark.sql import functions as F

from regtidy.operators import flat as L
from regtidy.plans import registry_interchange as X
from regtidy.plans.registry_diff import registry_changes
from regtidy.plans.registry_merge import merge_conflicts
from regtidy.sources.registry import read_registry


def _rows(df, order):
    return [repr(tuple(r)) for r in df.orderBy(order).drop(order).collect()]


def test_written_diff_rebuilds_the_newer_version(spark, mid_dir):
    assert _rows(X.apply_written_diff(spark, mid_dir), "posicao") == _rows(read_registry(spark, mid_dir, "remoto"), "ordem")


@pytest.fixture(scope="module")
def diff(spark, mid_dir):
    return X.export_diff_table(spark, mid_dir).persist()


def test_lines_find_rows_whose_positions_changed(spark, mid_dir, diff):
    shifted = read_registry(spark, mid_dir, "pai").withColumn("ordem", F.col("ordem") * 3 + 100_000)
    rows, unmatched = L.apply_flat(shifted, diff, "ordem", "posicao")
    assert unmatched.isEmpty()
    assert _rows(rows, "posicao") == _rows(read_registry(spark, mid_dir, "remoto"), "ordem")


def test_lines_and_rows_are_not_gathered_in_the_driver(spark, mid_dir, diff, capsys):
    pai, rem = (read_registry(spark, mid_dir, v) for v in ("pai", "remoto"))
    registry_changes(pai, rem).explain()
    L.apply_flat(pai, diff, "ordem", "posicao")[1].explain()
    assert "BroadcastHashJoin" not in capsys.readouterr().out


def test_only_short_values_are_dealt_out_to_find_rows(spark, mid_dir, diff, capsys, monkeypatch):
    pai, rem = (read_registry(spark, mid_dir, v) for v in ("pai", "remoto"))
    assert "id_paciente" not in X._shown_changes(pai, rem).columns
    store = L.storage.cut_lineage
    monkeypatch.setattr(L.storage, "cut_lineage", lambda df: df.explain() or store(df))
    capsys.readouterr()
    L.apply_flat(pai, diff, "ordem", "posicao")
    joins = [line for line in capsys.readouterr().out.splitlines() if "SortMergeJoin" in line]
    assert any("digest" in j for j in joins) and not any("values" in j for j in joins)


@pytest.mark.parametrize("shift", [0, 100])
def test_equal_rows_and_null_cells(spark, shift):
    # Made-up table versions with null and repeated ids, and rows that are equal but for their position.
    cells = [(None, "a"), (None, "a"), ("k", None), ("k", ""), ("", "NULL"), ("ab", "c"), ("a", "bc"), ("z", "q")]
    left = spark.createDataFrame([(i, *c) for i, c in enumerate(cells, 1)], "ordem long, id_paciente string, v string")
    new = [*cells[:1], *cells[2:5], ("ab", None), *cells[6:]]
    right = spark.createDataFrame([(i, *c) for i, c in enumerate(new, 1)], left.schema)
    marks = X.separator_for(left, right).select(F.col("separador").alias("sep"))
    flat = L.flat_layout(left, right, X._shown_changes(left, right), "ordem", marks)
    rows, unmatched = L.apply_flat(left.withColumn("ordem", F.col("ordem") + shift), flat, "ordem", "n_row")
    # Elsewhere than at their old positions, equal rows can't be told apart: their lines change nothing.
    assert unmatched.count() == (2 if shift else 0)
    assert _rows(rows, "n_row") == [repr(c) for c in (new[:3] + cells[:2] + new[3:] if shift else new)]


def test_lines_without_a_row_are_reported_and_change_nothing(spark, mid_dir, diff):
    # Made-up edit of the older version: the row of one deleting line now holds another note.
    line = diff.filter(F.col(L.TAG) == "---").orderBy("linha").first()
    at = int(line[L.POSITIONS].split(":")[0])
    pai = read_registry(spark, mid_dir, "pai")
    edited = pai.withColumn("observacao", F.when(F.col("ordem") == at, "edited since").otherwise(F.col("observacao")))
    rows, unmatched = L.apply_flat(edited, diff, "ordem", "posicao")
    assert [r.linha for r in unmatched.collect()] == [line.linha]
    assert rows.filter("observacao = 'edited since'").count() == 1
    assert rows.count() == read_registry(spark, mid_dir, "remoto").count() + 1


def test_every_mark_survives_text(spark):
    # Made-up table versions: a column renamed, one moved, one added, one removed; rows moved, changed, inserted and deleted.
    old = [(i, f"k{i}", f"v{i}", i, "gone") for i in range(1, 21)]
    new = [(k, n, "NULL" if i == 3 else None if i == 4 else f"{v}-" if i == 5 else v, "x" if i == 6 else None) for i, k, v, n, _ in old if i != 9]
    new = new[1:15] + [("new", 0, "_NULL", "")] + new[15:] + new[:1]
    left = spark.createDataFrame(old, "ordem long, id_paciente string, v string, n long, w string")
    right = spark.createDataFrame([(i + 1, *r) for i, r in enumerate(new)], "ordem long, id_paciente string, n int, value string, x string")
    renames = {"v": "value"}
    marks = X.separator_for(left, right).select(F.col("separador").alias("sep"))
    named = left.withColumnsRenamed(renames)
    flat = L.flat_layout(named, right, X._shown_changes(named, right), "ordem", marks, renames)
    heads = {r.coluna: r.valor for r in L.split_head(flat)[0].filter("marca = '!'").collect()}
    assert heads == {"id_paciente": "", "n": ":", "value": ":(v)", "x": "+++", "w": "---"}
    assert {":", "->", "+", "+++", "---", "..."} <= {r[0] for r in flat.select(L.TAG).collect()}
    rows, unmatched = L.apply_flat(left, flat, "ordem", "n_row")
    assert unmatched.isEmpty() and _rows(rows, "n_row") == _rows(right, "ordem")
    kinds = {(r.coluna, r.antes, r.depois) for r in L.read_flat(flat).filter("classe = 'changed'").collect()}
    assert kinds == {("value", "v3", "NULL"), ("value", "v4", None), ("value", "v5", "v5-")}


def test_three_way_diff_marks_every_conflict(spark, mid_dir):
    lines = X.export_diff_three_way(spark, mid_dir).orderBy("linha").collect()
    header = lines[0].celulas
    loc = read_registry(spark, mid_dir, "local")
    texts = [str(v) for t in (read_registry(spark, mid_dir, v) for v in ("pai", "remoto")) for r in t.collect() for v in r] + [str(v) for r in loc.collect() for v in r]
    sep, bang = "->", "!"
    while any(sep in t for t in texts):
        sep = "-" + sep
    while any(bang in t for t in texts):
        bang = "-" + bang
    got = set()
    for row in (r.celulas for r in lines[3:]):
        cells = {(row[1].split(":")[0], c, *v.split(bang + sep)) for c, v in zip(header[2:], row[2:], strict=True) if v and bang + sep in v}
        assert bool(cells) == (row[0] == bang + sep)
        got |= cells

    def text(v):
        return "NULL" if v is None else "_" + v if v.strip("_") == "NULL" else v

    # The merge knows no renamed column.
    want = {(str(r.p_ordem), r.coluna, text(r.valor_pai), text(r.valor_local), text(r.valor_remoto)) for r in merge_conflicts(spark, mid_dir).collect()}
    assert {g for g in got if g[1] != "nivel_escolaridade"} == want and want

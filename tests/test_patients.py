import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from regtidy.plans import cleaning, ingest, patients, registry_order
from regtidy.sources import deliveries as DV
from tests.oracle import assert_same, norm, spark_rows

RAW = ["ficha_raw", "dominio_valores", "mapa_escapes"]


def test_statistics_of_few_values(spark):
    rows = [(1.0, None), (float("nan"), None), (4.0, None)]
    got = {r[0]: r[1:] for r in spark_rows(patients.measure_statistics(spark.createDataFrame(rows, "a double, b double"), ("a", "b")))}
    assert got == {"a": (2, 1, 2.5, norm(4.5**0.5), 1.0, 1.75, 2.5, 3.25, 4.0), "b": (0, 3, *[None] * 7)}
    empty = patients.measure_statistics(spark.createDataFrame([], "a double"), ("a",))
    assert spark_rows(empty) == [("a", 0, 0, *[None] * 7)]


def test_newest_answers_match_brute_force(spark, small_dir):
    forms = cleaning.cleaned_forms(spark, small_dir)
    by_patient = {}
    for r in forms.collect():
        if r.id_paciente is not None and r.id_paciente != "0" * 32:
            by_patient.setdefault(r.id_paciente, []).append(r)
    want = set()
    for rows in by_patient.values():
        record = []
        for c in forms.columns:
            filled = [(r.updated_at, r[c]) for r in rows if r[c] is not None and r[c] != ""]
            record.append(norm(max(filled)[1]) if filled else None)
        want.add((*record, len(rows)))
    got = spark_rows(patients.consolidate_patients(spark, small_dir))
    assert len(got) == len(want) and set(got) == want


def test_remapped_rows(spark, small_dir):
    sql = """
        WITH once AS (SELECT id_paciente FROM cadastro_pai GROUP BY ALL HAVING count(*) = 1),
        there AS (SELECT id_paciente, min(ordem) AS posicao FROM cadastro_remoto GROUP BY ALL HAVING count(*) = 1),
        moved AS (
            SELECT there.posicao, p.* FROM cadastro_pai p
            JOIN once ON p.id_paciente IS NOT DISTINCT FROM once.id_paciente
            JOIN there ON p.id_paciente IS NOT DISTINCT FROM there.id_paciente
        )
        SELECT r.ordem AS posicao, moved.* EXCLUDE (posicao) FROM cadastro_remoto r LEFT JOIN moved ON r.ordem = moved.posicao
    """
    assert_same(registry_order.remap_rows(spark, small_dir), sql, small_dir, ["cadastro_pai", "cadastro_remoto"])


def test_trimmed_cells(spark, small_dir):
    # Made-up files: blank edges, blank lines and columns further in, a quoted line break, an open quote, nothing filled.
    files = spark.createDataFrame([
        (1, "csv", 'a,,b,\n\n"x\ny",NULL,,\n,,,\n\n'), (2, "ssv", "a;b\n1;2;3\n\"open;x"), (3, "tsv", "\t\n\t\tNULL\n"), (4, "csv", None),
    ], "file_id long, formato string, conteudo string")
    got = {(r.file_id, r.linha): r.celulas for r in DV.trimmed_cells(files).collect()}
    assert got == {
        (1, 1): ["a", "", "b"], (1, 2): ["", None, None], (1, 3): ["x\ny", None, ""],
        (2, 1): ["a", "b", None], (2, 2): ["1", "2", "3"],
    }
    assert ingest.trim_blank_cells(spark, small_dir).filter(F.size("celulas") < 1).count() == 0


def test_workbooks(spark, small_dir):
    # Made-up workbooks: entries as arrays and objects, a repeated and a missing name, an unlisted table, broken text.
    book = {"names": ["t", "t", "gone", "half"], "tables": {
        "t": {"columns": ["a", "b"], "rows": [[1, " x "], [True], {"b": None, "a": "é\n"}, ["p", "q", "r"], []]},
        "half": {"columns": ["a"]}, "unlisted": {"columns": ["a"], "rows": [[1]]},
    }}
    files = spark.createDataFrame([(1, json.dumps(book)), (2, "{broken"), (3, None)], "file_id long, conteudo string")
    good, bad = DV.parse_workbooks(files)
    got = {(r.tabela, r.registro): [tuple(v) for v in r.valores] for r in good.collect()}
    rows = [("1", " x "), ("true", None), ("é\n", None), ("p", "q"), (None, None)]
    assert got == {("t", i): [("a", a), ("b", b)] for i, (a, b) in enumerate(rows, 1)}
    assert {tuple(r) for r in bad.collect()} == {(1, "gone", "missing_table"), (1, "half", "missing_table"), (2, None, "bad_json"), (3, None, "bad_json")}
    stored = ingest.ingest_workbooks(spark, small_dir)
    assert stored.count() == stored.select("file_id", "tabela", "registro").distinct().count() > 0


def test_quartiles_of_mostly_equal_values(spark):
    values = [0.0] * 700 + [float(i) for i in range(1, 240)] + [None] * 90
    got = patients.measure_statistics(spark.createDataFrame([(v,) for v in values], "kg double").repartition(5), ("kg",)).first()
    filled = [v for v in values if v is not None]
    want = [float(np.quantile(filled, share)) for share in patients.QUARTILES.values()]
    assert [got[name] for name in patients.QUARTILES] == pytest.approx(want)
    assert (got.n, got.n_ausentes) == (939, 90)

"""Misplaced answers and health conditions against plain versions."""

import re
from collections import Counter, defaultdict

from regtidy.functions.cleaning import decode_escapes
from regtidy.operators.clean import FORM_SPEC
from regtidy.plans import patients, profiling
from regtidy.plans.cleaning import cleaned_forms


def _plain(text):
    return re.sub(r"\\u([0-9a-fA-F]{4})", lambda m: chr(int(m[1], 16)), text)


def test_escapes_of_any_letter(spark):
    # Made-up texts with literal escapes.
    cases = {r"R\u00e1dio": "Rádio", r"\u00c7\u00C3o, x": "ÇÃo, x", r"\ud83d\uDE00!": "😀!", r"\ud83d": r"\ud83d", r"\u12": r"\u12", "": "", "a": "a"}
    got = spark.createDataFrame([(c,) for c in cases], "t string").select("t", decode_escapes("t").alias("d")).collect()
    assert {r.t: r.d for r in got} == cases


def test_misplaced_answers(spark, mid_dir):
    forms = spark.read.parquet(f"{mid_dir}/ficha_raw.parquet").select(*profiling.ANSWER_COLUMNS).collect()
    accepted = defaultdict(set)
    for r in spark.read.parquet(f"{mid_dir}/dominio_valores.parquet").collect():
        accepted[r.coluna].add(r.valor)
    counts = Counter()
    for row in forms:
        for c, v in row.asDict().items():
            parts = [] if v is None else re.sub("[]['\"]", "", _plain(v)).split(",") if c in FORM_SPEC.lists else [v]
            counts.update((c, p.strip(" ")) for p in parts if p.strip(" "))
    want = {(c, v, o, n, m, v in accepted[o] if o in accepted else None)
            for (c, v), n in counts.items() if c in list(accepted) and v not in accepted[c]
            for o in profiling.ANSWER_COLUMNS if o != c and (m := counts.get((o, v)))}
    got = [tuple(r) for r in profiling.trace_misplaced_answers(spark, mid_dir).collect()]
    assert len(got) == len(want) and set(got) == want and want


def test_conditions_by_neighbourhood(spark, mid_dir):
    records = patients.newest_answers(cleaned_forms(spark, mid_dir)).select("bairro", "doencas_condicoes").collect()
    having = Counter((r.bairro, c) for r in records for c in {p.strip(" ") for p in _plain(r.doencas_condicoes or "").replace('"', "").split(",")} if c)
    size, overall = Counter(r.bairro for r in records), Counter()
    for (_, c), n in having.items():
        overall[c] += n
    got = patients.map_health_conditions(spark, mid_dir).collect()
    assert {(r.bairro, r.condicao): (r.n, r.n_pacientes) for r in got} == {k: (n, size[k[0]]) for k, n in having.items()} and len(got) == len(having)
    assert all(abs(r.razao - r.n / size[r.bairro] / (overall[r.condicao] / len(records))) < 1e-9 and r.prevalencia == r.n / r.n_pacientes for r in got)

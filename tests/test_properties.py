from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from regtidy.operators import diff as D
from regtidy.operators import merge as M
from regtidy.operators import patch as P
from regtidy.operators.clean import FORM_SPEC, clean_forms, load_rules
from regtidy.sources.registry import RAW_FORM_SCHEMA
from tests.oracle import norm

# Random tables made up for the tests: short ids with repeats and nulls, invented names.
SCHEMA = "id string, name string, kg int, ordem bigint"
ids = st.one_of(st.none(), st.sampled_from(["a", "b", "c", "d", "e", "f"]))
names = st.one_of(st.none(), st.sampled_from(["", "Ana", "Bia", " Ana", "NULL"]))
kgs = st.one_of(st.none(), st.integers(0, 3))
rows = st.lists(st.tuples(ids, names, kgs), max_size=12)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def _table(spark, rs):
    return spark.createDataFrame([(i, n, k, p) for p, (i, n, k) in enumerate(rs, start=1)], SCHEMA)


def _ms(df):
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


@SETTINGS
@given(a=rows, b=rows)
def test_patch_of_diff_reproduces_target(spark, a, b):
    left, right = _table(spark, a), _table(spark, b)
    changes = D.diff_rows(left, right, ["id"], "ordem")
    patched = P.apply_changes(left, changes, right, "ordem")
    assert _ms(patched) == _ms(right.drop("ordem"))
    assert changes.count() == len(a) + len(b) - changes.filter(F.col("l_pos").isNotNull() & F.col("r_pos").isNotNull()).count()


@SETTINGS
@given(p=st.lists(st.tuples(st.sampled_from("abcdefgh"), names, kgs), max_size=8, unique_by=lambda t: t[0]),
       edits=st.lists(st.tuples(names, kgs), min_size=8, max_size=8))
def test_merge_laws_with_unique_keys(spark, p, edits):
    parent = _table(spark, p)
    edited = _table(spark, [(i, e[0], e[1]) for (i, _, _), e in zip(p, edits)])
    same_remote = M.merged_rows(parent, edited, parent, ["id"], "ordem").select("id", "name", "kg")
    assert _ms(same_remote) == _ms(edited.select("id", "name", "kg"))
    same_local = M.merged_rows(parent, parent, edited, ["id"], "ordem").select("id", "name", "kg")
    assert _ms(same_local) == _ms(edited.select("id", "name", "kg"))


flag_text = st.one_of(st.none(), st.sampled_from(["True", "False", "1", "0", "true", " 1", "Sim", ""]))
free_text = st.one_of(st.none(), st.text(alphabet="ab[]',\\u0e3 ", max_size=12))


@SETTINGS
@given(vals=st.lists(st.tuples(flag_text, free_text, free_text), min_size=1, max_size=10))
def test_cleaning_keeps_rows_and_untouched_columns(spark, small_dir, vals):
    names = [f.name for f in RAW_FORM_SCHEMA.fields]
    raw_rows = []
    for flag, t1, t2 in vals:
        r = {n: None for n in names}
        r.update({"obito": flag, "bairro": t1, "meios_comunicacao": t2, "religiao": t1, "tipo": "rotineiro"})
        raw_rows.append(tuple(r[n] for n in names))
    raw = spark.createDataFrame(raw_rows, RAW_FORM_SCHEMA)
    rules = load_rules(spark.read.parquet(f"{small_dir}/dominio_valores.parquet"),
                       spark.read.parquet(f"{small_dir}/mapa_escapes.parquet"))
    clean = clean_forms(raw, rules)
    untouched = [n for n in names if n not in FORM_SPEC.touched()]
    assert len(untouched) == 19
    assert _ms(clean.select(*untouched)) == _ms(raw.select(*untouched))
    assert {r.obito for r in clean.collect()} <= {0, 1, None}


def test_diff_plan_has_no_nested_loop_join(spark, small_dir):
    pai = spark.read.parquet(f"{small_dir}/cadastro_pai.parquet")
    rem = spark.read.parquet(f"{small_dir}/cadastro_remoto.parquet")
    plan = D.diff_rows(pai, rem, ["id_paciente"], "ordem")._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan

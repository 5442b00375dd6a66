from pyspark.sql import functions as F

from regtidy.operators.clean import clean_forms, load_rules
from regtidy.plans import cleaning
from regtidy.sources.registry import RAW_FORM_SCHEMA


def test_clean_is_one_projection(spark, small_dir):
    plan = cleaning.cleaned_forms(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Join" not in plan and "Python" not in plan


def _edge_rows(spark):
    # Made-up raw forms with deliberately dirty answers (case, spaces, escapes, list syntax).
    names = [f.name for f in RAW_FORM_SCHEMA.fields]
    cases = [
        {"obito": "True", "sexo": "female", "religiao": "Sim", "meios_transporte": "['\\u00d4nibus', 'Metr\\u00f4']",
         "meios_comunicacao": "['R\\u00e1dio', 'Internet']", "identidade_genero": "Homem transexual"},
        {"obito": "true", "sexo": "Male", "religiao": "10 EAP 01", "meios_transporte": "['A p\\u00e9']",
         "meios_comunicacao": "['Tarde', 'Jornal']", "identidade_genero": "Trans", "renda_familiar": None},
        {"obito": " 1", "sexo": None, "meios_transporte": '["Trem"]', "meios_comunicacao": "Jornal,Jornal",
         "em_caso_doenca_procura": "['Farm\\u00e1cia', 'Tarde']", "doencas_condicoes": "[]"},
        {"obito": "0", "meios_comunicacao": '["Internet"]', "situacao_profissional": "Autônomo ",
         "em_caso_doenca_procura": "[]"},
        {"obito": None, "meios_comunicacao": None, "meios_transporte": None},
    ]
    rows = [tuple(c.get(n) for n in names) for c in cases]
    return spark.createDataFrame(rows, RAW_FORM_SCHEMA)


def test_clean_edge_cases(spark, small_dir):
    raw = _edge_rows(spark)
    rules = load_rules(spark.read.parquet(f"{small_dir}/dominio_valores.parquet"),
                       spark.read.parquet(f"{small_dir}/mapa_escapes.parquet"))
    got = clean_forms(raw, rules).collect()
    assert [r.obito for r in got] == [1, None, None, 0, None]
    assert [r.sexo for r in got][:3] == ["Feminino", "Male", None]
    assert got[0].religiao == "Sim" and got[1].religiao == ""
    assert got[1].renda_familiar == "" and got[0].identidade_genero == "Trans" and got[1].identidade_genero == ""
    assert got[0].meios_transporte == "Ônibus, Metrô"
    assert got[1].meios_transporte == "A p\\u00e9"
    assert got[2].meios_transporte == '"Trem"'
    assert got[4].meios_transporte is None
    assert got[2].doencas_condicoes == ""
    assert got[0].meios_comunicacao == "Rádio,  Internet"
    assert got[1].meios_comunicacao == " Jornal"
    assert got[2].meios_comunicacao == "Jornal, Jornal"
    assert got[3].meios_comunicacao == "" and got[4].meios_comunicacao == ""
    assert got[2].em_caso_doenca_procura == "Farmácia" and got[3].em_caso_doenca_procura == ""
    assert got[3].situacao_profissional == ""


def test_large_vocabulary_gives_the_same_values(spark, small_dir):
    raw = spark.read.schema(RAW_FORM_SCHEMA).parquet(f"{small_dir}/ficha_raw.parquet")
    dom = spark.read.parquet(f"{small_dir}/dominio_valores.parquet")
    esc = spark.read.parquet(f"{small_dir}/mapa_escapes.parquet")
    # Made-up values that no form holds.
    more = spark.range(6000).selectExpr("'religiao' AS coluna", "concat('inventado ', id) AS valor", "concat('inventado ', id) AS rotulo")
    plain, large = clean_forms(raw, load_rules(dom, esc)), clean_forms(raw, load_rules(dom.unionByName(more), esc))
    assert sorted(map(str, plain.collect())) == sorted(map(str, large.collect()))


def test_view_sees_appended_rows(spark, mid_dir, scratch_dir):
    src = spark.read.parquet(f"{mid_dir}/ficha_raw.parquet")
    src.limit(100).write.parquet(f"{scratch_dir}/ficha_raw.parquet")
    for t in ("dominio_valores", "mapa_escapes"):
        spark.read.parquet(f"{mid_dir}/{t}.parquet").write.parquet(f"{scratch_dir}/{t}.parquet")
    view = cleaning.publish_clean_view(spark, scratch_dir)
    assert view.count() == 100
    src.limit(7).write.mode("append").parquet(f"{scratch_dir}/ficha_raw.parquet")
    assert spark.table(cleaning.CLEAN_VIEW).count() == 107
    assert spark.table(cleaning.CLEAN_VIEW).filter(F.col("obito").isNotNull()).count() > 0

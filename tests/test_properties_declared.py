from regtidy.plans import properties as P
from regtidy.sources.registry import read_registry, read_table


def test_violations_of_each_property(spark):
    rows = [("a", "x", 1.0), ("a", "", None), (None, "y", 2.0), ("b", None, 2.0), (None, "X", 3.0)]
    tables = {"cadastro_pai": spark.createDataFrame(rows, "k string, v string, m double"),
              "cadastro_local": spark.createDataFrame([], "k string")}
    domains = spark.createDataFrame([("cores", "x"), ("cores", "y"), ("cores", "y")], "coluna string, valor string")
    want = {
        ("cadastro_pai", "k", "chave", "sim"): ("sim", 4), ("cadastro_pai", "k", "unico", "sim"): ("sim", 2),
        ("cadastro_pai", "k", "obrigatorio", "sim"): ("sim", 2), ("cadastro_pai", "m", "unico", "nao"): ("nao", 0),
        ("cadastro_pai", "v", "dominio", "cores"): ("cores", 2), ("cadastro_pai", "m", "dominio", "outras"): ("outras", None),
        ("cadastro_pai", "m", "tipo", "double"): ("double", 0), ("cadastro_pai", "v", "tipo", "date"): ("date", 5),
        ("cadastro_pai", "v", "unico", "talvez"): ("talvez", None), ("cadastro_pai", "v", "cor", "sim"): ("sim", None),
        ("cadastro_pai", "gone", "tipo", "date"): ("date", None), ("cadastro_local", "k", "chave", "nao"): ("sim", 0),
        ("cadastro_local", "k", "tipo", "date"): (None, 0), ("other", "k", "tipo", "date"): (None, None),
    }
    declared = spark.createDataFrame(list(want), "versao string, coluna string, propriedade string, valor string")
    got = {tuple(r)[:4]: tuple(r)[4:] for r in P.count_violations(declared, tables, domains).collect()}
    assert got == want


def test_declared_tables(spark, small_dir):
    got = {tuple(r)[:3]: r.n_violacoes for r in P.check_registry_properties(spark, small_dir).collect()}
    assert len(got) == read_table(spark, small_dir, "cadastro_propriedades").count()
    ids = [r.id_paciente for r in read_registry(spark, small_dir, "local").select("id_paciente").collect()]
    assert got["cadastro_local", "id_paciente", "unico"] == sum(i is not None and ids.count(i) > 1 for i in ids)

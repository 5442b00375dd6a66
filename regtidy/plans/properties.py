"""Testing registry versions against the column properties declared for them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regtidy.sources.registry import read_registry, read_table

YES_NO = ("chave", "unico", "obrigatorio")
PARENT = "cadastro_pai"


def _value_counts(table: DataFrame, version: str, columns: list[str]) -> DataFrame:
    """``(versao, coluna, celula, n)``: how many rows hold each value, null included."""
    cells = table.select(F.inline(F.array(*[F.struct(F.lit(c).alias("coluna"), F.col(f"`{c}`").cast("string").alias("celula")) for c in columns])))
    return cells.groupBy("coluna", "celula").agg(F.count(F.lit(1)).alias("n")).select(F.lit(version).alias("versao"), "*")


def count_violations(declared: DataFrame, tables: dict[str, DataFrame], domains: DataFrame) -> DataFrame:
    """Add to ``declared(versao, coluna, propriedade, valor)`` the parent's declaration and the rows that break it.

    Properties: ``tipo`` (all rows break a wrong type), ``chave`` (filled and on one row), ``unico`` (on one row if
    filled), ``obrigatorio`` (filled) and ``dominio`` (an accepted value if filled). ``n_violacoes`` is null where the
    table, column, property or vocabulary is unknown, or where a yes/no property is neither ``sim`` nor ``nao``.
    Values are counted once per table, before they meet the declarations; those, the columns' types and the
    vocabulary have one row per column, property or accepted value, whatever the number of rows.
    """
    spark = declared.sparkSession
    rules = declared.distinct()
    counts = reduce(DataFrame.unionByName, [_value_counts(t, version, t.columns) for version, t in tables.items()])
    types = spark.createDataFrame(
        [(version, c, kind) for version, t in tables.items() for c, kind in t.dtypes], "versao string, coluna string, tipo string"
    )
    accepted = domains.select(F.col("coluna").alias("valor"), F.col("valor").alias("celula"), F.lit(True).alias("aceito")).distinct()
    vocabularies = accepted.select("valor", F.lit(True).alias("vocabulario")).distinct()

    known = rules.join(F.broadcast(types), ["versao", "coluna"]).join(F.broadcast(vocabularies), "valor", "left").filter(
        (F.col("propriedade") == "tipo")
        | (F.col("propriedade").isin(*YES_NO) & F.col("valor").isin("sim", "nao"))
        | ((F.col("propriedade") == "dominio") & F.col("vocabulario"))
    ).drop("vocabulario")
    filled, repeated, yes = F.col("celula").isNotNull(), F.col("n") > 1, F.col("valor") == "sim"
    broken = (
        F.when(F.col("propriedade") == "tipo", F.col("tipo") != F.col("valor"))
        .when(F.col("propriedade") == "chave", yes & (~filled | repeated))
        .when(F.col("propriedade") == "unico", yes & filled & repeated)
        .when(F.col("propriedade") == "obrigatorio", yes & ~filled)
        .otherwise(filled & F.col("aceito").isNull())
    )
    names = ["versao", "coluna", "propriedade", "valor"]
    tested = counts.join(F.broadcast(known), ["versao", "coluna"]).join(F.broadcast(accepted), ["valor", "celula"], "left")
    found = tested.groupBy(*names).agg(F.sum(F.when(broken, F.col("n")).otherwise(0)).alias("n_violacoes"))
    # A known column of a table without rows has no counts, so no violations.
    totals = known.select(*names).join(found, names, "left").na.fill(0, ["n_violacoes"])
    parent = rules.filter(F.col("versao") == PARENT).groupBy("coluna", "propriedade").agg(F.min("valor").alias("valor_pai"))
    return declared.join(parent, ["coluna", "propriedade"], "left").join(totals, names, "left").select(*names, "valor_pai", "n_violacoes")


def check_registry_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test every registry version against its declared column properties, beside the parent's declarations."""
    tables = {f"cadastro_{version}": read_registry(spark, data_dir, version) for version in ("pai", "local", "remoto")}
    declared = read_table(spark, data_dir, "cadastro_propriedades").select("versao", "coluna", "propriedade", "valor")
    return count_violations(declared, tables, read_table(spark, data_dir, "dominio_valores"))

"""Jobs on whole registration forms: column groups put together again, one record per patient, and checks of answers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regtidy import storage
from regtidy.functions.cleaning import list_answers
from regtidy.operators.clean import FORM_SPEC, clean_forms
from regtidy.operators.reshape import stitch_by_row_id
from regtidy.operators.sequence import number_rows, running_total
from regtidy.plans.cleaning import cleaned_forms, load_cleaning_rules
from regtidy.sources.registry import read_raw_forms

ROW = "linha"
PLACEHOLDER_ID = "0" * 32
PATIENTS_TABLE = "pacientes"
MEASURES = ("altura", "peso", "pressao_sistolica", "pressao_diastolica", "n_atendimentos_atencao_primaria", "n_atendimentos_hospital")
QUARTILES = {"minimo": 0.0, "q1": 0.25, "mediana": 0.5, "q3": 0.75, "maximo": 1.0}
# Answers to the question of gender identity that name a sexual orientation.
ORIENTATIONS = ("Heterossexual", "Homossexual (gay/lésbica)", "Bissexual")


def reassemble_column_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and store the forms in separate column groups, then join the groups on the row's number."""
    raw, rules = read_raw_forms(spark, data_dir), load_cleaning_rules(spark, data_dir)
    numbered = number_rows(raw, ROW)
    total = numbered.count()
    alone = [c for c in FORM_SPEC.touched() if c not in FORM_SPEC.flags]
    groups = {"inalteradas": [c for c in raw.columns if c not in FORM_SPEC.touched()], "indicadores": list(FORM_SPEC.flags)}
    parts = []
    for name, columns in (groups | {c: [c] for c in alone}).items():
        part = storage.save_table(clean_forms(numbered.select(ROW, *columns), rules), f"ficha_grupo_{name}")
        rows, numbers = part.agg(F.count(F.lit(1)), F.count_distinct(ROW)).first()
        if not rows == numbers == total:
            raise ValueError(f"column group {name} holds {rows} rows with {numbers} numbers instead of {total}")
        parts.append(part)
    return stitch_by_row_id(parts, ROW).select(*raw.columns)


def newest_answers(forms: DataFrame) -> DataFrame:
    """One record per patient: for every question the newest filled answer, of equally new ones the greatest.

    Forms without an id, or with the placeholder id, are left out. ``n_fichas`` counts a patient's forms.
    """
    def newest(name: str, kind: str) -> Column:
        filled = F.col(name).isNotNull() & (F.col(name) != "" if kind == "string" else F.lit(True))
        return F.max(F.when(filled, F.struct(F.col("updated_at").alias("at"), F.col(name).alias("answer"))))["answer"].alias(name)

    known = forms.filter(F.col("id_paciente") != PLACEHOLDER_ID)
    answers = [F.max(c).alias(c) if c == "updated_at" else newest(c, kind) for c, kind in forms.dtypes if c != "id_paciente"]
    found = known.groupBy("id_paciente").agg(*answers, F.count(F.lit(1)).alias("n_fichas"))
    return found.select(*forms.columns, "n_fichas")


def consolidate_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store one cleaned record per patient from all their forms."""
    return storage.save_table(newest_answers(cleaned_forms(spark, data_dir)), PATIENTS_TABLE)


def condition_prevalence(patients: DataFrame) -> DataFrame:
    """How common each health condition is in each neighbourhood, and by what factor more than everywhere.

    Patients without an answer count among a neighbourhood's patients; those without a neighbourhood form their own group.
    """
    conditions = F.array_distinct(list_answers(F.col("doencas_condicoes"), '"'))
    found = patients.select("bairro", F.explode(conditions).alias("condicao")).groupBy("bairro", "condicao").agg(F.count(F.lit(1)).alias("n"))
    areas = patients.groupBy(F.col("bairro").alias("area")).agg(F.count(F.lit(1)).alias("n_pacientes"))
    everywhere = found.groupBy("condicao").agg(F.sum("n").alias("com"))
    total = areas.agg(F.sum("n_pacientes").alias("todos"))
    rated = found.join(areas, F.col("bairro").eqNullSafe(F.col("area"))).join(everywhere, "condicao").crossJoin(F.broadcast(total))
    share = F.col("n") / F.col("n_pacientes")
    return rated.select("bairro", "condicao", "n", "n_pacientes", share.alias("prevalencia"), (share / (F.col("com") / F.col("todos"))).alias("razao"))


def map_health_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How common each health condition is among the patients of each neighbourhood."""
    return condition_prevalence(storage.cut_lineage(newest_answers(cleaned_forms(spark, data_dir)).select("bairro", "doencas_condicoes")))


def _number(name: str) -> Column:
    """A measure as a double; NaN counts as missing."""
    c = F.col(name).cast("double")
    return F.when(~F.isnan(c), c)


def inconsistent_forms(forms: DataFrame) -> DataFrame:
    """Forms whose answers are impossible or contradict each other, with the names of their problems."""
    problems = {
        "nascimento_futuro": F.col("data_nascimento") > F.to_date("updated_at"),
        "atualizacao_antes_do_cadastro": F.col("data_atualizacao_cadastro") < F.col("data_cadastro"),
        "pressao_invertida": _number("pressao_sistolica") < _number("pressao_diastolica"),
        "altura_invalida": _number("altura") <= 0,
        "altura_em_metros": (_number("altura") > 0) & (_number("altura") < 3),
        "peso_invalido": _number("peso") <= 0,
        "orientacao_no_genero": F.col("identidade_genero").isin(*ORIENTATIONS),
    }
    found = F.array_compact(F.array(*[F.when(holds, F.lit(name)) for name, holds in problems.items()]))
    return forms.select("id_paciente", "tipo", "updated_at", found.alias("problemas")).filter(F.size("problemas") > 0)


def find_inconsistent_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw forms that staff should correct, each with its problems."""
    return inconsistent_forms(read_raw_forms(spark, data_dir))


def measure_statistics(forms: DataFrame, measures: tuple[str, ...] = MEASURES) -> DataFrame:
    """Count, missing values, mean, sample deviation and exact quartiles of each measure.

    Equal values are counted first, and the distinct ones put in order by range partitioning. So no task holds a whole
    measure, also where most answers are zero. A quartile lies between the values at two ranks; only those few are looked up.
    """
    spark = forms.sparkSession
    cells = forms.select(F.inline(F.array(*[F.struct(F.lit(m).alias("coluna"), _number(m).alias("valor")) for m in measures])))
    counted = cells.filter(F.col("valor").isNotNull()).groupBy("coluna", "valor").agg(F.count("*").alias("copies"))
    ranked = running_total(counted, ["coluna", "valor"], "copies", "last_rank").withColumn("first_rank", F.col("last_rank") - F.col("copies") + 1)
    ranked = storage.cut_lineage(ranked)
    totals = cells.groupBy("coluna").agg(
        F.count("valor").alias("n"), F.count_if(F.col("valor").isNull()).alias("n_ausentes"), F.avg("valor").alias("media"),
        F.stddev_samp("valor").alias("desvio"),
    ).join(ranked.groupBy("coluna").agg(F.min("first_rank").alias("first")), "coluna", "left")
    totals = storage.cut_lineage(totals)
    places = totals.filter("n > 0").select("coluna", "first", F.col("n") - 1, F.inline(F.array(*[
        F.struct(F.lit(name).alias("name"), F.lit(share).alias("share")) for name, share in QUARTILES.items()
    ]))).toDF("coluna", "first", "steps", "name", "share").withColumn("place", F.col("steps") * F.col("share"))
    # Two ranks per quartile and measure, so at most ten rows per measure.
    wanted = places.select("coluna", "name", "place", F.explode(F.array(F.floor("place"), F.ceil("place"))).alias("at"), "first")
    wanted = wanted.distinct().select("coluna", "name", "place", "at", (F.col("first") + F.col("at")).alias("rank"))
    weight = 1 - F.abs(F.col("place") - F.col("at"))
    found = ranked.join(F.broadcast(wanted), "coluna").filter("rank between first_rank and last_rank")
    quartiles = found.groupBy("coluna").pivot("name", list(QUARTILES)).agg(F.sum(F.col("valor") * weight))
    names = spark.createDataFrame([(m,) for m in measures], "coluna string")
    zero = F.lit(0).cast("long")
    return names.join(totals, "coluna", "left").join(quartiles, "coluna", "left").select(
        "coluna", F.coalesce("n", zero).alias("n"), F.coalesce("n_ausentes", zero).alias("n_ausentes"), "media", "desvio", *QUARTILES
    )


def summarize_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of the numeric answers of the raw forms, before any cleaning."""
    return measure_statistics(read_raw_forms(spark, data_dir))

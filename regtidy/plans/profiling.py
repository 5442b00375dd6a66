"""Profiles and audits of raw and cleaned registration forms, and row-level housekeeping."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regtidy import storage
from regtidy.functions.cleaning import list_answers
from regtidy.operators import profile as PR
from regtidy.operators.clean import FORM_SPEC, clean_forms, repaired_list
from regtidy.operators.sequence import number_rows as _number_rows
from regtidy.plans.cleaning import cleaned_forms, load_cleaning_rules
from regtidy.sources.registry import read_raw_forms, read_table

# Placeholder id used by form apps when the patient id is unknown: 32 zeros.
PLACEHOLDER_ID = "0" * 32

# Fields whose answers can have landed in one another.
ANSWER_COLUMNS = ["bairro", "raca_cor", "ocupacao", "religiao", "escolaridade", "nacionalidade", "renda_familiar", "identidade_genero",
                  "orientacao_sexual", "situacao_profissional", *FORM_SPEC.lists]

CATEGORY_COLUMNS = list(FORM_SPEC.flags) + ["sexo"] + list(FORM_SPEC.domains)


def profile_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values of every raw column with their row counts (null its own value)."""
    return PR.value_counts(read_raw_forms(spark, data_dir))


def profile_clean_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct cleaned category values (flags, sex, domains) with their row counts."""
    return PR.value_counts(cleaned_forms(spark, data_dir), CATEGORY_COLUMNS)


def audit_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per touched column: how many raw values cleaning kept, blanked, nulled or changed.

    Raw and cleaned values come from the same projection, so no join is needed.
    """
    raw = read_raw_forms(spark, data_dir)
    touched = FORM_SPEC.touched()
    both = clean_forms(raw.select(*raw.columns, *[F.col(c).alias(f"raw__{c}") for c in touched]),
                       load_cleaning_rules(spark, data_dir))
    arr = F.array(*[
        F.struct(F.lit(c).alias("coluna"), F.col(f"raw__{c}").alias("raw"), F.col(c).cast("string").alias("clean"))
        for c in touched
    ])
    pairs = both.select(F.inline(arr))
    same = F.col("raw").eqNullSafe(F.col("clean"))
    blank = ~same & (F.col("clean") == "") & ~F.col("raw").eqNullSafe(F.lit(""))
    nulled = ~same & F.col("clean").isNull() & F.col("raw").isNotNull()
    return pairs.groupBy("coluna").agg(
        F.count(F.lit(1)).alias("n_linhas"),
        F.count_if(same).alias("n_iguais"),
        F.count_if(F.coalesce(blank, F.lit(False))).alias("n_vazio"),
        F.count_if(F.coalesce(nulled, F.lit(False))).alias("n_nulo"),
    ).withColumn("n_alterados", F.col("n_linhas") - F.col("n_iguais") - F.col("n_vazio") - F.col("n_nulo"))


def multiselect_answer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each answer of each cleaned multi-select question."""
    clean = cleaned_forms(spark, data_dir)
    elems = PR.cells(clean, FORM_SPEC.lists, "coluna", "valor").filter(
        F.col("valor").isNotNull() & (F.col("valor") != "")
    ).select("coluna", F.explode(F.split(F.col("valor"), ",", -1)).alias("e")).select(
        "coluna", F.trim(F.col("e")).alias("elemento")
    ).filter(F.col("elemento") != "")
    return elems.groupBy("coluna", "elemento").agg(F.count(F.lit(1)).alias("n"))


def audit_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw values (and multi-select elements) outside their column's accepted vocabulary."""
    raw = read_raw_forms(spark, data_dir)
    rules = load_cleaning_rules(spark, data_dir)
    vocab = read_table(spark, data_dir, "dominio_valores")
    scalar = PR.cells(raw, FORM_SPEC.domains)
    lists = raw.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("coluna"), repaired_list(F.col(c), c, rules).alias("v")) for c in FORM_SPEC.filtered_lists
    ]))).select("coluna", F.explode(F.split(F.col("v"), ",", -1)).alias("e")).select(
        "coluna", F.trim(F.col("e")).alias("valor")
    ).filter(F.col("valor") != "")
    # The vocabulary is a small lookup table; Spark broadcasts it by its own size estimate.
    bad = scalar.unionByName(lists).join(
        vocab.select("coluna", "valor"), ["coluna", "valor"], "left_anti"
    )
    return bad.groupBy("coluna", "valor").agg(F.count(F.lit(1)).alias("n"))


def misplaced_answers(forms: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Answers outside their column's vocabulary that other columns hold too, with the counts on both sides.

    A column without vocabulary has no misplaced answers. ``aceita`` tells whether the other column accepts the answer.
    """
    cells = PR.cells(forms, ANSWER_COLUMNS, "coluna", "valor")
    single = F.when(F.trim("valor") != "", F.array(F.trim("valor")))
    answers = F.when(F.col("coluna").isin(*FORM_SPEC.lists), list_answers(F.col("valor"), "[]'\"")).otherwise(single)
    # One row for each column and answer, so that a join on the answer stays small however frequent it is.
    counts = storage.cut_lineage(cells.select("coluna", F.explode(answers).alias("valor")).groupBy("coluna", "valor").agg(F.count(F.lit(1)).alias("n")))
    accepted = vocabulary.select("coluna", "valor").distinct()
    listed = accepted.select("coluna").distinct()
    misplaced = counts.join(listed, "coluna", "left_semi").join(accepted, ["coluna", "valor"], "left_anti")
    others = counts.join(accepted.withColumn("ok", F.lit(True)), ["coluna", "valor"], "left").join(listed.withColumn("lista", F.lit(True)), "coluna", "left").select(
        F.col("coluna").alias("outra_coluna"), "valor", F.col("n").alias("n_outra"), F.when(F.col("lista"), F.coalesce("ok", F.lit(False))).alias("aceita"))
    found = misplaced.join(others, "valor").filter(F.col("coluna") != F.col("outra_coluna"))
    return found.select("coluna", "valor", "outra_coluna", "n", "n_outra", "aceita")


def trace_misplaced_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """In which other form fields each answer that doesn't belong to its own field also occurs."""
    return misplaced_answers(read_raw_forms(spark, data_dir), read_table(spark, data_dir, "dominio_valores"))


def number_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row with a stable sequential number ``linha_id`` (1..N)."""
    return _number_rows(read_raw_forms(spark, data_dir), "linha_id")


def dedupe_repeated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct raw row (all 35 columns, nulls equal)."""
    return read_raw_forms(spark, data_dir).distinct()


def latest_registration_per_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each known patient's most recently updated raw row (max_by, partially aggregated)."""
    raw = read_raw_forms(spark, data_dir)
    known = raw.filter(F.col("id_paciente").isNotNull() & (F.col("id_paciente") != PLACEHOLDER_ID))
    latest = known.groupBy("id_paciente").agg(
        F.max_by(F.struct(*[F.col(c) for c in raw.columns]), F.col("updated_at")).alias("r")
    )
    return latest.select("r.*")


def repeated_patient_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids on two or more rows: row count, distinct rows and first/last update."""
    raw = read_raw_forms(spark, data_dir).filter(F.col("id_paciente").isNotNull())
    per_row = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("__n"))
    return per_row.groupBy("id_paciente").agg(
        F.sum("__n").alias("n_linhas"),
        F.count(F.lit(1)).alias("n_distintas"),
        F.min("updated_at").alias("primeira"),
        F.max("updated_at").alias("ultima"),
    ).filter(F.col("n_linhas") >= 2)


def profile_values_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct non-null values per raw column (HyperLogLog++, 1% relative error)."""
    return PR.approx_distinct(read_raw_forms(spark, data_dir))


def frequent_values_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values of each raw column holding at least 1% of the rows, with their share."""
    return PR.frequent_values(read_raw_forms(spark, data_dir))

"""Jobs around the cleaned registration table.

``clean_registrations`` is the flagship: raw forms in, the cleaned 35-column
table out, stored as a catalog table. It is a single projection over the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regtidy import storage
from regtidy.functions.cleaning_sql import clean_select_sql
from regtidy.operators.clean import Rules, clean_forms, load_rules
from regtidy.sources.registry import RAW_FORM_COLUMNS, read_raw_forms, read_table, table_path

CLEAN_TABLE = "ficha_limpa"
CLEAN_VIEW = "ficha_tratada"


def load_cleaning_rules(spark: SparkSession, data_dir: str) -> Rules:
    return load_rules(read_table(spark, data_dir, "dominio_valores"), read_table(spark, data_dir, "mapa_escapes"))


def cleaned_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned registration rows, as a lazy plan (not stored)."""
    return clean_forms(read_raw_forms(spark, data_dir), load_cleaning_rules(spark, data_dir))


def clean_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean every raw registration form and store the result, replacing the previous table."""
    return storage.save_table(cleaned_forms(spark, data_dir), CLEAN_TABLE)


def publish_clean_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the cleaning as the view ``ficha_tratada`` instead of a stored table.

    The view is SQL text over the raw files, so every query lists the source again
    and sees rows appended since it was published.
    """
    rules = load_cleaning_rules(spark, data_dir)
    path = table_path(data_dir, "ficha_raw").replace("`", "``")
    typed = ", ".join(f"CAST(`{n}` AS {t.simpleString()}) AS `{n}`" for n, t in RAW_FORM_COLUMNS)
    source = f"(SELECT {typed} FROM parquet.`{path}`) AS raw"
    sql = clean_select_sql([n for n, _ in RAW_FORM_COLUMNS], rules, source)
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {CLEAN_VIEW} AS {sql}")
    return spark.table(CLEAN_VIEW)

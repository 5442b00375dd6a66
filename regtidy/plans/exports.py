"""Exports of the cleaned registration table and format conversion of registry versions.

Each job writes its files to a fresh folder of the session warehouse and returns
what reading them back gives, so the result proves the round trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regtidy import storage
from regtidy.plans.cleaning import cleaned_forms
from regtidy.sources import delimited, jsonlines
from regtidy.sources.registry import read_registry

CONVERSION_FORMATS = ("csv", "tsv", "psv", "ndjson", "parquet")


def export_clean_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned table as CSV (header, CRLF, NULL for null) and read it back."""
    clean = cleaned_forms(spark, data_dir)
    path = storage.new_output_folder(spark, "ficha_limpa_csv")
    delimited.write_delimited(clean, path, "csv")
    return delimited.read_delimited(spark, path, clean.schema, "csv")


def export_clean_ndjson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned table as one JSON object per line (nulls included) and read it back."""
    clean = cleaned_forms(spark, data_dir)
    path = storage.new_output_folder(spark, "ficha_limpa_ndjson")
    jsonlines.write_objects(clean, path)
    return jsonlines.read_objects(spark, path, clean.schema)


def export_json_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned table as one JSON array of values per line; return the written lines."""
    clean = cleaned_forms(spark, data_dir)
    path = storage.new_output_folder(spark, "ficha_limpa_json_rows")
    jsonlines.array_lines(clean).write.mode("errorifexists").text(path)
    return spark.read.text(path).select(F.col("value").alias("linha"))


def convert_registry(spark: SparkSession, data_dir: str, fmt: str) -> DataFrame:
    if fmt not in CONVERSION_FORMATS:
        raise ValueError(f"unknown format {fmt!r}; expected one of {CONVERSION_FORMATS}")
    pai = read_registry(spark, data_dir, "pai")
    path = storage.new_output_folder(spark, f"cadastro_pai_{fmt}")
    if fmt == "parquet":
        pai.write.mode("errorifexists").parquet(path)
        return spark.read.schema(pai.schema).parquet(path)
    if fmt == "ndjson":
        jsonlines.write_objects(pai, path)
        return jsonlines.read_objects(spark, path, pai.schema)
    delimited.write_delimited(pai, path, fmt)
    return delimited.read_delimited(spark, path, pai.schema, fmt)


def convert_table_format(spark: SparkSession, data_dir: str, fmt: str = "csv") -> DataFrame:
    """Copy the parent registry to ``fmt`` (csv, tsv, psv, ndjson, parquet) and read it back."""
    return convert_registry(spark, data_dir, fmt)

"""Cleaning registration forms continuously as raw files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regtidy import storage
from regtidy.operators.clean import clean_forms
from regtidy.plans.cleaning import load_cleaning_rules
from regtidy.sources.registry import RAW_FORM_SCHEMA, table_path
from regtidy.streaming.common import file_stream, run_to_end, stream_folders


STREAM_TABLE = "ficha_limpa_continua"


def clean_registrations_stream(spark: SparkSession, data_dir: str, source: str | None = None) -> DataFrame:
    """Clean raw form files as they arrive and append them to a Parquet table.

    The rule tables are read once (static); cleaning is a stateless projection, so
    each micro-batch is cleaned independently and late rows need no watermark.
    The file sink commits each batch in its log, and the checkpoint remembers
    which files were read, so a restart neither repeats nor skips input.
    Returns the cleaned table as committed so far.
    """
    source = source or table_path(data_dir, "ficha_raw")
    rules = load_cleaning_rules(spark, data_dir)
    checkpoint, output = stream_folders(spark, "clean_registrations_stream", source)
    cleaned = clean_forms(file_stream(spark, source, RAW_FORM_SCHEMA), rules)
    run_to_end(cleaned.writeStream.format("parquet").option("path", output).option("checkpointLocation", checkpoint))
    # The file sink's commit log decides which files belong to the table, for path and table reads alike.
    return storage.register_location(spark, STREAM_TABLE, output)

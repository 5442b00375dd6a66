"""Jobs that load files delivered by health units into raw registration records.

Every delivered file is one row of the deliveries table (``file_id, nome,
formato, recebido_em, conteudo``). A file delivered twice is read once. Records
that cannot be parsed go to a quarantine table with a reason instead of being
dropped silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regtidy import storage
from regtidy.functions import cleaning as R
from regtidy.operators.clean import FORM_SPEC, repaired_list
from regtidy.plans.cleaning import load_cleaning_rules
from regtidy.sources import deliveries as DV
from regtidy.sources.registry import read_deliveries, read_table

RECORDS_TABLE = "remessa_registros"
QUARANTINE_TABLE = "remessa_quarentena"
CLEAN_RECORDS_TABLE = "remessa_registros_limpos"
DELIMITED = ("csv", "tsv", "ssv", "psv")


def _files(spark: SparkSession, data_dir: str, formats) -> DataFrame:
    return read_deliveries(spark, data_dir).filter(F.col("formato").isin(*formats)).dropDuplicates(["file_id"])


def ingest_delimited_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse CSV, TSV, SSV and PSV deliveries into records; store records and quarantine."""
    good, bad = DV.parse_delimited(_files(spark, data_dir, DELIMITED), None, store=True)
    storage.save_table(bad, QUARANTINE_TABLE + "_delimitados")
    return storage.save_table(good, RECORDS_TABLE + "_delimitados")


def ingest_ndjson_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse NDJSON deliveries: one record per valid line, bad lines quarantined."""
    good, bad = DV.parse_ndjson(_files(spark, data_dir, ("ndjson",)))
    storage.save_table(bad, QUARANTINE_TABLE + "_ndjson")
    return good


def ingest_json_table_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse JSON table documents (columns plus rows); documents that do not parse are quarantined."""
    good, bad = DV.parse_json_tables(_files(spark, data_dir, ("json",)))
    storage.save_table(bad, QUARANTINE_TABLE + "_json")
    return good


def ingest_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """All formats into one stored records table, with a stored quarantine table."""
    good, bad = DV.parse_deliveries(read_deliveries(spark, data_dir))
    storage.save_table(bad, QUARANTINE_TABLE)
    return storage.save_table(good, RECORDS_TABLE)


def quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered records (or documents) that could not be parsed, with the reason."""
    return DV.quarantined(read_deliveries(spark, data_dir)).select(*DV.QUARANTINE_COLUMNS)


def clean_delivered_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered records cleaned with the registration rules for the fields they carry."""
    good, bad = DV.parse_deliveries(read_deliveries(spark, data_dir))
    rules = load_cleaning_rules(spark, data_dir)
    translated = dict(FORM_SPEC.translated)
    out = []
    for name in ["file_id", "registro", *DV.DELIVERY_FIELDS]:
        c = F.col(name)
        if name in FORM_SPEC.flags:
            e = R.normalize_flag(c)
        elif name in translated:
            e = R.translate_values(c, dict(translated[name]))
        elif name in FORM_SPEC.domains:
            e = R.restrict_domain(c, rules.accepted_values(name))
        elif name in FORM_SPEC.filtered_lists:
            e = R.filter_list_values(repaired_list(c, name, rules), rules.accepted_values(name).keys())
        elif name in FORM_SPEC.lists:
            e = repaired_list(c, name, rules)
        else:
            e = c
        out.append(e.alias(name))
    storage.save_table(bad, QUARANTINE_TABLE)
    return storage.save_table(good.select(*out), CLEAN_RECORDS_TABLE)


def trim_blank_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cells of delivered delimited files without the blank lines and columns at their ends."""
    return DV.trimmed_cells(_files(spark, data_dir, DELIMITED))


def ingest_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load JSON workbooks of several named tables into one stored table of records, with a quarantine table."""
    good, bad = DV.parse_workbooks(read_table(spark, data_dir, "remessa_pastas").dropDuplicates(["file_id"]))
    storage.save_table(bad, QUARANTINE_TABLE + "_pastas")
    return storage.save_table(good, RECORDS_TABLE + "_pastas")

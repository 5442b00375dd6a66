"""Newline-delimited JSON: one object per row (nulls kept) or one array of values per row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
DATE_FORMAT = "yyyy-MM-dd"


def write_objects(df: DataFrame, path: str) -> None:
    """One JSON object per line with every key, null values written as JSON null."""
    (
        df.write.mode("errorifexists")
        .option("ignoreNullFields", False)
        .option("timestampNTZFormat", TIMESTAMP_FORMAT)
        .option("dateFormat", DATE_FORMAT)
        .json(path)
    )


def read_objects(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return (
        spark.read.schema(schema)
        .option("timestampNTZFormat", TIMESTAMP_FORMAT)
        .option("dateFormat", DATE_FORMAT)
        .option("mode", "FAILFAST")
        .json(path)
    )


def json_value(c: Column, t: T.DataType) -> Column:
    """A cell as JSON text: strings quoted and escaped, numbers bare, dates and timestamps as ISO strings."""
    if isinstance(t, (T.FloatType, T.DoubleType)):
        # JSON has no number for these, so they become texts.
        text = F.when(F.isnan(c) | (F.abs(c) == float("inf")), F.concat(F.lit('"'), c.cast("string"), F.lit('"'))).otherwise(c.cast("string"))
    elif isinstance(t, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.DecimalType, T.BooleanType)):
        text = c.cast("string")
    else:
        as_text = c if isinstance(t, T.StringType) else c.cast("string")
        wrapped = F.to_json(F.array(as_text))
        text = F.when(as_text.isNotNull(), F.substring(wrapped, F.lit(2), F.length(wrapped) - 2))
    return F.coalesce(text, F.lit("null"))


def array_lines(df: DataFrame) -> DataFrame:
    """One text column ``value``: each row as a JSON array of its values in column order."""
    vals = [json_value(F.col(f.name), f.dataType) for f in df.schema.fields]
    return df.select(F.concat(F.lit("["), F.concat_ws(",", *vals), F.lit("]")).alias("value"))

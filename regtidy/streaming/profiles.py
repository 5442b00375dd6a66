"""Keeping the raw value profile current as registration files arrive.

Running counts live in the streaming aggregation state. Each micro-batch appends
only the counts it changed. Counts never fall, so the current profile is the largest
count of every (column, value).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regtidy.operators.profile import cells
from regtidy.sources.registry import RAW_FORM_SCHEMA, table_path
from regtidy.streaming.common import batch_folder, file_stream, read_batches, run_to_end, stream_folders


def profile_values_stream(spark: SparkSession, data_dir: str, source: str | None = None) -> DataFrame:
    """Running ``(coluna, valor, n)`` counts over all raw rows seen so far, across restarts."""
    source = source or table_path(data_dir, "ficha_raw")
    checkpoint, output = stream_folders(spark, "profile_values_stream", source)
    counts = cells(file_stream(spark, source, RAW_FORM_SCHEMA)).groupBy("coluna", "valor").agg(
        F.count(F.lit(1)).alias("n"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_folder(output, batch_id))

    run_to_end(counts.writeStream.outputMode("update").foreachBatch(publish).option("checkpointLocation", checkpoint))
    return read_batches(spark, output, "coluna string, valor string, n long").groupBy("coluna", "valor").agg(F.max("n").alias("n"))

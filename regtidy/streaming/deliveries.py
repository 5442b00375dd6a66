"""Loading delivered files continuously, exactly once per file id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regtidy.sources.deliveries import QUARANTINE_COLUMNS, RECORD_COLUMNS, parse_deliveries
from regtidy.sources.registry import DELIVERY_SCHEMA, table_path
from regtidy.streaming.common import batch_folder, file_stream, run_to_end, stream_folders

RECORD_SCHEMA = "formato string, nome string, file_id long, registro long, " + ", ".join(
    f"{c} string" for c in RECORD_COLUMNS[2:]
)
QUARANTINE_SCHEMA = "file_id long, registro long, formato string, motivo string"


def ingest_deliveries_stream(spark: SparkSession, data_dir: str, source: str | None = None) -> DataFrame:
    """Parse deliveries as they arrive; a file id seen before (in any batch) is skipped.

    Seen file ids live in the streaming deduplication state, which the checkpoint
    carries across restarts. Each micro-batch writes its records and quarantine
    into folders named by batch id, so a retried batch replaces its own output.
    """
    source = source or table_path(data_dir, "remessa_arquivos")
    checkpoint, output = stream_folders(spark, "ingest_deliveries_stream", source)
    stream = file_stream(spark, source, DELIVERY_SCHEMA).dropDuplicates(["file_id"])

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # read for the records and for the quarantine
        good, bad = parse_deliveries(batch)
        good.write.mode("overwrite").parquet(batch_folder(f"{output}/records", batch_id))
        bad.select(*QUARANTINE_COLUMNS).write.mode("overwrite").parquet(batch_folder(f"{output}/quarantine", batch_id))
        batch.unpersist()

    run_to_end(stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint))
    return delivered_records(spark, output)


def delivered_records(spark: SparkSession, output: str) -> DataFrame:
    try:
        return spark.read.schema(RECORD_SCHEMA + ", batch long").parquet(f"{output}/records").drop("batch")
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return spark.createDataFrame([], RECORD_SCHEMA)
        raise

"""Applying the registry change feed continuously, with the same result as the batch job.

Every micro-batch appends the rows of the ids it touches, as they are after it. The
registry is, for each id, the rows of the newest batch that wrote it, or else the
parent's. Nothing is rewritten but the folder of a retried batch, so a retry
changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regtidy.operators.feed import rejected_messages, upsert_feed
from regtidy.operators.skew import attach_key_facts
from regtidy.sources.registry import CHANGE_FEED_SCHEMA, read_registry, table_path
from regtidy.streaming.common import batch_folder, file_stream, read_batches, run_to_end, stream_folders

KEY, POS = "id_paciente", "ordem"
LOG_SCHEMA = "seq long, id_paciente string, acao string, alterado_em timestamp_ntz, recebido_em timestamp_ntz, " \
             "origem string, valores array<struct<coluna:string,valor:string>>"


def newest_rows(parent: DataFrame, written: DataFrame) -> DataFrame:
    """The registry: each id's rows of its newest batch in ``written``, or else its rows in ``parent``.

    ``written`` has the parent's columns, ``batch``, and ``present``: false on a row that only tells that the batch
    wrote the id, which may have no rows left.
    """
    rows = parent.withColumns({"present": F.lit(True), "batch": F.lit(-1).cast("long")}).unionByName(written)
    newest = rows.groupBy(KEY).agg(F.max("batch").alias("newest"), F.count(F.lit(1)).alias("n"))
    return attach_key_facts(rows, newest, [KEY], "n").where("present and batch = newest").select(*parent.columns)


def apply_change_feed_stream(spark: SparkSession, data_dir: str, source: str | None = None) -> DataFrame:
    """Upsert change messages into the registry as they arrive; ends equal to the batch upsert.

    Each micro-batch (1) keeps only messages whose seq no earlier batch logged,
    (2) appends them to a message log, and (3) recomputes just the ids they touch
    from the parent rows and the full logged history of those ids, in event order,
    so a late message cannot overwrite newer changes.
    """
    source = source or table_path(data_dir, "ficha_alteracoes")
    parent = read_registry(spark, data_dir, "pai")
    checkpoint, output = stream_folders(spark, "apply_change_feed_stream", source)
    log, states = f"{output}/messages", f"{output}/registry"

    def apply(batch: DataFrame, batch_id: int) -> None:
        earlier = read_batches(spark, log, LOG_SCHEMA).where(F.col("batch") < batch_id)
        fresh = batch.dropDuplicates(["seq"]).join(earlier.select("seq"), "seq", "left_anti")
        fresh.write.mode("overwrite").parquet(batch_folder(log, batch_id))
        history = read_batches(spark, log, LOG_SCHEMA).where(F.col("batch") <= batch_id)
        fresh = history.where(F.col("batch") == batch_id)
        rejected_messages(fresh).write.mode("overwrite").parquet(batch_folder(f"{output}/rejected", batch_id))
        touched = fresh.select(F.col(KEY).alias("touched")).distinct()
        on = F.col(KEY).eqNullSafe(F.col("touched"))
        now = upsert_feed(parent.join(touched, on, "left_semi"), history.drop("batch").join(touched, on, "left_semi"), KEY, POS)
        marks = touched.select(F.col("touched").alias(KEY), F.lit(False).alias("present"))
        rows = now.withColumn("present", F.lit(True)).unionByName(marks, allowMissingColumns=True)
        rows.write.mode("overwrite").parquet(batch_folder(states, batch_id))

    run_to_end(file_stream(spark, source, CHANGE_FEED_SCHEMA).writeStream.foreachBatch(apply)
               .option("checkpointLocation", checkpoint))
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in parent.schema)
    return newest_rows(parent, read_batches(spark, states, f"{columns}, present boolean"))

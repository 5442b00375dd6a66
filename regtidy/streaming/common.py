"""Shared pieces of the streaming jobs: sources, checkpoints and idempotent batch output."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from regtidy import storage

# Files taken per micro-batch at most; bounds the size of each batch.
FILES_PER_BATCH = 1000

# Layout version of the state and output each stream keeps; a new layout starts fresh
# instead of reading state written by an older one.
STATE_LAYOUT = "v4"


def exact_glob(path: str) -> str:
    """A glob matching exactly ``path`` (file or folder): the stream source needs a glob or a folder."""
    path = path.rstrip("/")
    return path[:-1] + "[" + path[-1] + "]"


def file_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(exact_glob(path))
    )


def stream_folders(spark: SparkSession, job: str, source: str) -> tuple[str, str]:
    """(checkpoint folder, output folder) of one job over one source; stable across restarts."""
    base = storage.job_folder(spark, f"{job}-{STATE_LAYOUT}", source)
    return f"{base}/checkpoint", f"{base}/output"


def run_to_end(writer) -> None:
    """Process everything available now, then stop (the restartable batch-style run)."""
    q = writer.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def batch_folder(root: str, batch_id: int) -> str:
    """The output folder of one micro-batch; rewriting it on a retried batch keeps output exactly once."""
    return f"{root.rstrip('/')}/batch={batch_id}"


def read_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """All rows that micro-batches wrote under ``root``, with their ``batch``; none before the first batch."""
    try:
        return spark.read.schema(f"{schema}, batch long").parquet(root)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], f"{schema}, batch long")

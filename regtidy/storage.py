"""Where jobs keep what they store: tables, table versions and streaming progress.

Everything lands under locations the session names, never under a machine-local
temporary folder: stored tables go to the session warehouse
(``spark.sql.warehouse.dir``), and lineage cuts and streaming checkpoints go under
``spark.checkpoint.dir``. Only when the session names no checkpoint folder (a
bare local session) is one set, inside the warehouse.
"""

from __future__ import annotations

import hashlib
import re
import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def _join(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/")] + [p.strip("/") for p in parts])


def warehouse_root(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder: ``spark.checkpoint.dir`` when the session names one.

    Otherwise (a bare local session) a stable folder inside the warehouse is used.
    The setting itself cannot change at runtime, so the fallback is only handed to
    the SparkContext for ``DataFrame.checkpoint``.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root and not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    root = root or _join(warehouse_root(spark), "_checkpoints")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def source_tag(*paths: str) -> str:
    """A short stable tag for a set of input paths, so state of different inputs never mixes."""
    digest = hashlib.sha1("|".join(paths).encode("utf-8")).hexdigest()
    return digest[:12]


def job_folder(spark: SparkSession, job: str, *inputs: str) -> str:
    """A folder under the checkpoint root that belongs to one job over one set of inputs."""
    return _join(checkpoint_root(spark), "regtidy", job, source_tag(*inputs))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and continue from there.

    Used between stages of iterative jobs so a lost executor recomputes from the
    checkpoint instead of from the original scan.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def save_table(df: DataFrame, name: str) -> DataFrame:
    """Store ``df`` as the catalog table ``name``, replacing a previous one; return the stored table.

    Each store writes a new version folder and then points the table at it (see
    ``publish_version``), so a reader of the previous version is never disturbed
    and no existing path is overwritten or removed.
    """
    return publish_version(df, name)


def _safe_name(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", name):
        raise ValueError(f"not a plain table name: {name!r}")
    return name


def publish_version(df: DataFrame, name: str, root: str | None = None) -> DataFrame:
    """Write ``df`` as a new version folder and repoint the table ``name`` to it.

    The previous version is never overwritten: it stays readable until the catalog
    entry moves, which happens only after the new files are completely written.
    Returns the published table.
    """
    spark = df.sparkSession
    _safe_name(name)
    root = root or _join(warehouse_root(spark), "_versions")
    version = f"v{int(time.time() * 1000)}_{uuid.uuid4().hex[:8]}"
    path = _join(root, name, version)
    df.write.mode("errorifexists").parquet(path)
    exists = spark.catalog.tableExists(name)
    if exists and [(f.name, f.dataType) for f in spark.table(name).schema] != [(f.name, f.dataType) for f in df.schema]:
        # A new layout: re-register the name (the table is external, so no files are removed).
        spark.sql(f"DROP TABLE {name}")
        exists = False
    if exists:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}'")
    return spark.table(name)


def register_location(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Point the catalog table ``name`` at an existing folder (created or moved); no data is copied."""
    _safe_name(name)
    if spark.catalog.tableExists(name):
        if table_location(spark, name) != path:
            spark.sql(f"DROP TABLE {name}")
            spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}'")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}'")
    return spark.table(name)


def table_location(spark: SparkSession, name: str) -> str | None:
    """The current storage location of a catalog table, or None if it does not exist."""
    if not spark.catalog.tableExists(name):
        return None
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {_safe_name(name)}").collect()
    for r in rows:
        if r[0] == "Location":
            return r[1]
    return None


def new_output_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run's written files, under the session warehouse."""
    return _join(warehouse_root(spark), "_exports", job, f"run-{int(time.time() * 1000)}-{uuid.uuid4().hex[:8]}")

"""Jobs merging the local and remote registry copies against their parent."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regtidy.operators import merge as M
from regtidy.plans.registry_diff import KEY, POS, _versions

log = logging.getLogger(__name__)


def _three(spark: SparkSession, data_dir: str):
    return _versions(spark, data_dir, "pai", "local", "remoto")


def _ordem(df: DataFrame) -> DataFrame:
    return (df.withColumnRenamed("p_pos", "p_ordem").withColumnRenamed("l_pos", "l_ordem")
            .withColumnRenamed("r_pos", "r_ordem"))


def merge_three_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged registry with the three positions and a conflict flag per row."""
    pai, loc, rem = _three(spark, data_dir)
    return _ordem(M.merged_rows(pai, loc, rem, [KEY], POS)).withColumnRenamed("conflict", "conflito")


def merge_three_way_marked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged registry as text, conflicting cells written as '((( P ))) L /// R'; their number is logged."""
    merge_exit_status(spark, data_dir)
    pai, loc, rem = _three(spark, data_dir)
    return _ordem(M.merged_rows(pai, loc, rem, [KEY], POS, marked=True))


def merge_conflict_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: the number of conflicting cells; non-zero means the merge needs attention."""
    return merge_conflicts(spark, data_dir).agg(F.count(F.lit(1)).alias("n_conflitos"))


def merge_exit_status(spark: SparkSession, data_dir: str) -> int:
    """Number of conflicting cells; a non-zero value is a failing merge status."""
    n = merge_conflicts(spark, data_dir).count()
    if n:
        log.warning("three-way merge left %d conflicting cells", n)
    return n


def merge_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conflicting cell with its parent, local and remote values."""
    pai, loc, rem = _three(spark, data_dir)
    return M.conflict_cells(pai, loc, rem, [KEY], POS).select(
        F.col("p_pos").alias("p_ordem"), KEY, F.col("column").alias("coluna"),
        F.col("parent").alias("valor_pai"), F.col("local").alias("valor_local"), F.col("remote").alias("valor_remoto"),
    )


def merge_lost_local_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local edits silently lost because remote deleted the row."""
    pai, loc, rem = _three(spark, data_dir)
    return M.lost_local_edits(pai, loc, rem, [KEY], POS).select(
        F.col("p_pos").alias("p_ordem"), F.col("l_pos").alias("l_ordem"), KEY, F.col("changed").alias("alteradas")
    )


def diff_three_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remote's changes from the parent, flagging cells local changed differently."""
    pai, loc, rem = _three(spark, data_dir)
    return _ordem(M.remote_changes_with_conflicts(pai, loc, rem, [KEY], POS)).select(
        "p_ordem", "l_ordem", "r_ordem", F.col("action").alias("acao"), F.col("changed").alias("alteradas"),
        F.col("conflicts").alias("conflitos"),
    )

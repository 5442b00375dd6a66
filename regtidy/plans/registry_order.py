"""Jobs that look at the registry diff in row order: display order, context, reorders and moves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regtidy.operators import align as A
from regtidy.operators import order as O
from regtidy.operators import reshape
from regtidy.operators.sequence import row_sized
from regtidy.plans.registry_diff import KEY, POS, _versions, registry_changes

CONTEXT_ROWS = 1


def _changes(spark: SparkSession, data_dir: str) -> DataFrame:
    pai, rem = _versions(spark, data_dir, "pai", "remoto")
    return registry_changes(pai, rem)


def order_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """The parent -> remote diff in display order: remote order, deletions before their old successors."""
    ordered = O.display_order(_changes(spark, data_dir), "posicao")
    return ordered.select("posicao", F.col(A.L_POS).alias("l_ordem"), F.col(A.R_POS).alias("r_ordem"),
                          F.col("action").alias("acao"))


def diff_context(spark: SparkSession, data_dir: str, n: int = CONTEXT_ROWS) -> DataFrame:
    """Changed rows with ``n`` unchanged neighbours each side and a '...' marker per hidden run."""
    return O.context_rows(order_diff(spark, data_dir), "posicao", "acao", n)


def is_reordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether paired rows changed relative order between parent and remote."""
    pai, rem = _versions(spark, data_dir, "pai", "remoto")
    return O.reordered(A.unique_pairs(pai, rem, [KEY], POS)).select(F.col("reordered").alias("reordenado"))


def detect_moved_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paired rows that moved relative to the longest consistently ordered runs."""
    pai, rem = _versions(spark, data_dir, "pai", "remoto")
    pairs = A.unique_pairs(pai, rem, [KEY], POS)
    moved = O.moved_rows(pairs)
    return moved.join(row_sized(pairs.select(KEY, F.col(A.L_POS).alias("__lp"))), moved[A.L_POS] == F.col("__lp")).select(
        KEY, F.col(A.L_POS).alias("l_ordem"), F.col(A.R_POS).alias("r_ordem"), F.col("moved").alias("movida")
    )


def remap_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The parent's rows at the places their partners have in the remote version; new remote rows leave empty places."""
    pai, rem = _versions(spark, data_dir, "pai", "remoto")
    places = A.align_by_key(pai, rem, [KEY], POS).filter(F.col(A.R_POS).isNotNull())
    mapping = places.select(F.col(A.L_POS).alias("old_pos"), F.col(A.R_POS).alias("new_pos"))
    return reshape.remap_rows(pai.withColumn("posicao", F.col(POS)), "posicao", mapping)

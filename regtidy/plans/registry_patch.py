"""Jobs that patch the registry: reshape, apply diffs, replay change records and feeds.

Stored results are published as table versions: a new folder is written and the
table name is then repointed, so the previous version stays readable until the
switch and is never overwritten while being read.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regtidy import storage
from regtidy.operators import compare as C
from regtidy.operators import feed as FD
from regtidy.operators import history as H
from regtidy.operators import patch as P
from regtidy.plans.registry_diff import KEY, POS, _versions, registry_changes, renamed_columns
from regtidy.sources.registry import read_change_feed, read_registry

log = logging.getLogger(__name__)

PATCHED_TABLE = "cadastro_corrigido"
FEED_TABLE = "cadastro_atualizado"
HISTORY_TABLE = "cadastro_historico"


def reshape_parent(pai: DataFrame, rem: DataFrame) -> DataFrame:
    renames = {a: b for a, b, _ in renamed_columns(pai, rem)}
    return C.cast_like(pai, rem.schema, renames)


def patch_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """The parent's rows in the remote's schema: renamed, added, retyped and reordered columns."""
    pai, rem = _versions(spark, data_dir, "pai", "remoto")
    return reshape_parent(pai, rem)


def _patch(spark: SparkSession, data_dir: str):
    pai, rem = _versions(spark, data_dir, "pai", "remoto")
    target = reshape_parent(pai, rem)
    changes = registry_changes(target, rem)
    return target, rem, changes


def patch_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the parent -> remote diff to the (reshaped) parent; reproduces the remote rows."""
    target, rem, changes = _patch(spark, data_dir)
    unmatched = P.unmatched_changes(target, changes, POS).count()
    if unmatched:
        log.warning("%d patch rows match no target row; unmatched_patch_rows lists them", unmatched)
    return P.apply_changes(target, changes, rem, POS)


def patch_row_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """The patched registry numbered in the newer version's order (moved and inserted rows in place).

    Every patched row descends from a remote row, whose position it takes; the
    positions are then renumbered 1..N without a single-partition window.
    """
    from regtidy.operators.sequence import number_in_order

    target, rem, changes = _patch(spark, data_dir)
    placed = P.apply_changes(target, changes, rem, POS, new_position="__new_pos")
    return number_in_order(placed, ["__new_pos"], "posicao").drop("__new_pos").select(
        "posicao", *[c for c in rem.columns if c != POS]
    )


def unmatched_patch_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patch rows whose target row cannot be found (reported, never silently dropped)."""
    target, _, changes = _patch(spark, data_dir)
    return P.unmatched_changes(target, changes, POS)


def patch_to_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The parent -> remote diff as replayable (action, condition, values) records."""
    pai, rem = _versions(spark, data_dir, "pai", "remoto")
    recs = P.change_records(registry_changes(pai, rem), pai, rem, KEY, POS)
    return recs.select(F.col("action").alias("acao"), KEY, F.col("l_pos").alias("l_ordem"),
                       F.col("r_pos").alias("r_ordem"), F.col("values").alias("valores"))


def patch_stored_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the change records on the stored parent and publish the result as a new version."""
    pai, rem = _versions(spark, data_dir, "pai", "remoto")
    # The records treat remote-only columns as new, so the stored table only gains them (null).
    stored = storage.publish_version(C.cast_like(pai, rem.schema, {}).drop(POS), PATCHED_TABLE)
    # The records are read several times, and each reading would compare both versions again.
    recs = storage.cut_lineage(P.change_records(registry_changes(pai, rem), pai, rem, KEY, POS))
    new_rows, unmatched = P.apply_records(stored, recs, KEY)
    n_unmatched = unmatched.count()
    if n_unmatched:
        log.warning("%d change records matched no row of %s", n_unmatched, PATCHED_TABLE)
    return storage.publish_version(new_rows, PATCHED_TABLE)


def _report_skipped(feed: DataFrame) -> None:
    skipped = FD.rejected_messages(feed).count()
    if skipped:
        log.warning("%d change messages skipped: unknown action", skipped)


def registry_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every state of each registry row under the change feed, with the time span in which it held; stored as a table."""
    pai = read_registry(spark, data_dir, "pai")
    feed = read_change_feed(spark, data_dir)
    _report_skipped(feed)
    return storage.publish_version(H.feed_history(pai, feed, KEY, POS, "updated_at", "valido_de", "valido_ate"), HISTORY_TABLE)


def trace_registry_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which change message and source system last set each value of the current registry."""
    feed = read_change_feed(spark, data_dir)
    _report_skipped(feed)
    return H.value_sources(read_registry(spark, data_dir, "pai"), feed, KEY, POS, "updated_at")


def apply_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the change feed into the parent registry (event order per id) and publish the version."""
    pai = read_registry(spark, data_dir, "pai")
    feed = read_change_feed(spark, data_dir)
    _report_skipped(feed)
    return storage.publish_version(FD.upsert_feed(pai, feed, KEY, POS), FEED_TABLE)


def skipped_feed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change messages skipped because of an unknown action."""
    return FD.rejected_messages(read_change_feed(spark, data_dir))

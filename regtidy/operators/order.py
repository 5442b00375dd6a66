"""Ordered views of a change set: display order, context windows, reorder and move detection.

Order-dependent steps use range partitioning instead of a window over the whole
table: rows are split into contiguous ranges of the ordering (balanced by
sampling), each range is processed on its own, and a tiny per-range summary
(one row per partition) carries what crosses range borders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regtidy import storage
from regtidy.operators.align import L_POS, R_POS
from regtidy.operators.sequence import number_in_order, position_key, rank_within, row_sized

_PID = "__order_pid"
# Ranks of a moved run that one row expands to at a time.
RANKS_PER_ROW = 100_000


def suffix_min(df: DataFrame, order: str, value: str, name: str) -> DataFrame:
    """Add ``name`` = min of ``value`` over rows with a strictly greater ``order`` (null if none)."""
    n_parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    staged = storage.cut_lineage(
        df.repartitionByRange(n_parts, F.col(order)).withColumn(_PID, F.spark_partition_id())
    )
    # Per range: its minimum; then the minimum over all later ranges (one row per partition).
    per_part = staged.groupBy(_PID).agg(F.min(value).alias("__pmin"))
    later = per_part.select(
        _PID, F.min("__pmin").over(Window.orderBy(F.col(_PID).desc()).rowsBetween(Window.unboundedPreceding, -1)).alias("__later")
    )
    w = Window.partitionBy(_PID).orderBy(F.col(order).desc()).rowsBetween(Window.unboundedPreceding, -1)
    local = staged.withColumn("__local", F.min(value).over(w))
    return local.join(F.broadcast(later), _PID).withColumn(
        name, F.least(F.col("__local"), F.col("__later"))
    ).drop(_PID, "__local", "__later")


def display_order(changes: DataFrame, name: str = "position") -> DataFrame:
    """Number the change set in the new version's order, deleted rows placed by their old position.

    Rows present in the new version follow ``r_pos``. A deleted row goes just
    before the first new-version row whose paired ``l_pos`` is greater than its
    own, or at the end; several such deletes keep ``l_pos`` order.
    """
    changes = storage.cut_lineage(changes)
    paired = changes.filter(F.col(L_POS).isNotNull() & F.col(R_POS).isNotNull()).select(
        F.col(L_POS).alias("__l"), F.col(R_POS).alias("__r"), F.lit(False).alias("__del")
    )
    deleted = changes.filter(F.col(R_POS).isNull()).select(
        F.col(L_POS).alias("__l"), F.lit(None).cast("long").alias("__r"), F.lit(True).alias("__del")
    )
    anchors = suffix_min(paired.unionByName(deleted), "__l", "__r", "__anchor").filter("__del").select(
        F.col("__l").alias("__dl"), "__anchor"
    )
    end = F.lit(2**62).cast("long")
    keyed = changes.join(row_sized(anchors), position_key(changes[L_POS], changes[R_POS]) == position_key(anchors["__dl"]), "left").withColumn(
        "__k1", F.when(F.col(R_POS).isNotNull(), F.col(R_POS)).otherwise(F.coalesce(F.col("__anchor"), end))
    ).withColumn("__k2", F.when(F.col(R_POS).isNotNull(), F.lit(1)).otherwise(F.lit(0))).withColumn(
        "__k3", F.when(F.col(R_POS).isNotNull(), F.lit(0)).otherwise(F.col(L_POS))
    )
    out = number_in_order(keyed, ["__k1", "__k2", "__k3"], name)
    return out.drop("__dl", "__anchor", "__k1", "__k2", "__k3")


def context_rows(ordered: DataFrame, position: str, action: str, n: int = 1, marker: str = "...") -> DataFrame:
    """Changed rows, ``n`` unchanged neighbours each side, and one marker row per hidden run.

    Neighbourhoods are expanded as position sets and matched with equi-joins on
    the position, so no window spans the table. With ``n = 0`` no markers appear.
    """
    changed = ordered.filter(F.col(action) != "same").select(F.col(position).alias("__c"))
    near = changed.select(F.explode(F.sequence(F.col("__c") - n, F.col("__c") + n)).alias("__p")).distinct()
    shown = ordered.join(row_sized(near), ordered[position] == near["__p"], "left_semi")
    if n == 0:
        return shown
    hidden = ordered.join(row_sized(near), ordered[position] == near["__p"], "left_anti").select(position)
    prev = hidden.select((F.col(position) + 1).alias("__next"))
    starts = hidden.join(row_sized(prev), hidden[position] == prev["__next"], "left_anti")
    cols = [c for c in ordered.columns]
    markers = starts.select(*[
        F.col(position) if c == position else (F.lit(marker) if c == action else F.lit(None).cast(ordered.schema[c].dataType)).alias(c)
        for c in cols
    ])
    return shown.unionByName(markers)


def reordered(pairs: DataFrame) -> DataFrame:
    """One boolean: listed by ``r_pos``, do paired rows' ``l_pos`` ever decrease?

    With unique positions that happens exactly when some row's rank by ``r_pos``
    differs from its rank by ``l_pos``.
    """
    p = storage.cut_lineage(pairs.filter(F.col(L_POS).isNotNull() & F.col(R_POS).isNotNull()).select(L_POS, R_POS))
    by_r = number_in_order(p, [R_POS], "__rr")
    by_l = number_in_order(p, [L_POS], "__rl").select(F.col(R_POS).alias("__r2"), "__rl")
    j = by_r.join(row_sized(by_l), by_r[R_POS] == by_l["__r2"])
    return j.agg(F.coalesce(F.bool_or(F.col("__rr") != F.col("__rl")), F.lit(False)).alias("reordered"))


def run_summaries(pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Paired rows with their rank in the new order, and their runs: ``(start_l, start_r, length)``.

    Ranks among paired rows come from range-partitioned numbering; a run is a
    maximal stretch of rows consecutive on both sides, that is of constant
    ``rank_r - rank_l`` with consecutive ``rank_r`` (gaps and islands), found with
    the skew-safe ``rank_within``. Starts are ranks.
    """
    p = storage.cut_lineage(pairs.filter(F.col(L_POS).isNotNull() & F.col(R_POS).isNotNull()).select(L_POS, R_POS))
    by_r = number_in_order(p, [R_POS], "__rr")
    by_l = number_in_order(p, [L_POS], "__rl").select(F.col(R_POS).alias("__r2"), "__rl")
    ranks = by_r.join(row_sized(by_l), by_r[R_POS] == by_l["__r2"]).select(L_POS, R_POS, "__rr", "__rl").withColumn(
        "__diff", F.col("__rr") - F.col("__rl")
    )
    within = rank_within(ranks, ["__diff"], "__rr", "__k").withColumn("__island", F.col("__rr") - F.col("__k"))
    runs = within.groupBy("__diff", "__island").agg(
        F.min("__rl").alias("start_l"), F.min("__rr").alias("start_r"), F.count(F.lit(1)).alias("length"),
    )
    return by_r, runs.drop("__diff", "__island")


def _mark_crossed(runs: DataFrame, blocks: Column, group: tuple[str, ...] = ()) -> DataFrame:
    """Add ``crossed``: does a run for which ``blocks`` holds, with the same ``group`` values, cross this one?

    One does when a run before it in new order starts later in old order, or one
    after it starts earlier. The largest old start before and the smallest after
    each run come from its own range of the new order and from one summary row
    per range and group.
    """
    n_parts = int(runs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    staged = storage.cut_lineage(
        runs.withColumn("__old", F.when(blocks, F.col("start_l")))
        .repartitionByRange(n_parts, *group, "start_r").withColumn(_PID, F.spark_partition_id())
    )
    # Both directions use frames that only grow, which Spark evaluates in one pass.
    ranges, rows = Window.partitionBy(*group), Window.partitionBy(*group, _PID)
    up_to_here = (Window.unboundedPreceding, -1)
    per_range = staged.groupBy(*group, _PID).agg(F.max("__old").alias("__max"), F.min("__old").alias("__min"))
    around = per_range.select(
        *group, _PID,
        F.max("__max").over(ranges.orderBy(_PID).rowsBetween(*up_to_here)).alias("__before"),
        F.min("__min").over(ranges.orderBy(F.desc(_PID)).rowsBetween(*up_to_here)).alias("__after"),
    )
    local = staged.select(
        "*",
        F.max("__old").over(rows.orderBy("start_r").rowsBetween(*up_to_here)).alias("__near_before"),
        F.min("__old").over(rows.orderBy(F.desc("start_r")).rowsBetween(*up_to_here)).alias("__near_after"),
    )
    later_before = F.greatest("__before", "__near_before") > F.col("start_l")
    earlier_after = F.least("__after", "__near_after") < F.col("start_l")
    crossed = F.coalesce(later_before, F.lit(False)) | F.coalesce(earlier_after, F.lit(False))
    return local.join(around, [*group, _PID]).select(*runs.columns, crossed.alias("crossed"))


def _wait_for_longer(runs: DataFrame, bits: int) -> DataFrame:
    """``start_r`` of the runs that a run of smaller ``rank`` crosses.

    Two ranks agree in their leading bits up to one bit where the smaller has a 0
    and the larger a 1. So each run takes part once per bit, grouped by the bits
    above it, and only runs with a 0 there block.
    """
    levels = runs.select("start_r", "start_l", "rank", F.explode(F.sequence(F.lit(0), F.lit(bits - 1))).alias("bit")).select(
        "start_r", "start_l", "bit",
        F.expr("shiftright(rank, bit + 1)").alias("higher"), F.expr("shiftright(rank, bit) % 2 = 0").alias("ahead"),
    )
    return _mark_crossed(levels, F.col("ahead"), ("bit", "higher")).filter("crossed AND NOT ahead").select("start_r").distinct()


def moved_rows(pairs: DataFrame) -> DataFrame:
    """Paired rows flagged ``moved`` when their run crosses a longer run that was kept.

    Runs are kept greedily, longest first (ties by new position); a run is kept
    when it does not cross any kept run. Runs that cross nothing are kept at once.
    The others are decided in rounds: keep every run that no longer undecided run
    crosses, then flag those that a kept one crosses. The longest undecided run is
    always kept, so every round decides some; their number follows the longest
    chain of runs each crossed by the one before, not the number of runs.
    """
    ranks, runs = run_summaries(pairs)
    crossing = _mark_crossed(runs, F.lit(True)).filter("crossed").drop("crossed")
    undecided = storage.cut_lineage(number_in_order(crossing, [F.desc("length"), F.col("start_r")], "rank"))
    bits = undecided.count().bit_length()
    moved = undecided.select("start_r", "length").limit(0)
    while not undecided.isEmpty():
        waiting = _wait_for_longer(undecided, bits).withColumn("waits", F.lit(True))
        chosen = undecided.join(row_sized(waiting), "start_r", "left")
        others = storage.cut_lineage(_mark_crossed(chosen, F.col("waits").isNull()).filter("waits").drop("waits"))
        moved = moved.unionByName(others.filter("crossed").select("start_r", "length"))
        undecided = others.filter("NOT crossed").drop("crossed")
    # A run may hold a large share of the rows, so rows meet their flag on their own rank.
    moved_ranks = (
        moved.select("*", F.explode(F.expr(f"sequence(0L, length - 1, {RANKS_PER_ROW}L)")).alias("from"))
        .repartition("start_r", "from")
        .select(F.explode(F.expr(f"sequence(start_r + from, start_r + least(from + {RANKS_PER_ROW}L, length) - 1)")).alias("__rr"))
    )
    flagged = ranks.join(row_sized(moved_ranks.withColumn("moved", F.lit(True))), "__rr", "left")
    return flagged.select(L_POS, R_POS, F.coalesce("moved", F.lit(False)).alias("moved"))

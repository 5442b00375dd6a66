"""Row numbering without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here rows are range-partitioned on the ordering, numbered locally, and shifted by
the row count of the preceding partitions. Rows that are equal in the whole
ordering stay in one partition, so an ordering whose values may repeat often
should end with a unique column. The numbered data is checkpointed first so the range
boundaries, and therefore the numbers, stay fixed if a task is recomputed or the
result is read twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from regtidy import storage

_PID = "__regtidy_pid"
_MID = "__regtidy_mid"


def _order_cols(order: list[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def number_in_order(df: DataFrame, order: list[str | Column], name: str = "row_num",
                    partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1..N following ``order`` (ties broken arbitrarily but stably)."""
    return _number_by_range(df, order, name, partitions).drop(_PID)


def _number_by_range(df: DataFrame, order: list[str | Column], name: str, partitions: int | None = None) -> DataFrame:
    """As ``number_in_order``, with the stored number of each row's range."""
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = _order_cols(order)
    staged = (
        df.repartitionByRange(n_parts, *cols)
        .sortWithinPartitions(*cols)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_MID, F.monotonically_increasing_id())
    )
    staged = storage.cut_lineage(staged)
    # One row per partition: the row count before it. Bounded by the partition count.
    counts = staged.groupBy(_PID).agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        _PID,
        F.coalesce(
            F.sum("__n").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("__off"),
    )
    local = F.col(_MID) - F.shiftleft(F.col(_PID).cast("long"), 33)
    return (
        staged.join(F.broadcast(offsets), _PID)
        .withColumn(name, (local + F.col("__off") + 1).cast("long"))
        .drop(_MID, "__off")
    )


def running_total(df: DataFrame, order: list[str | Column], value: str, name: str) -> DataFrame:
    """Add ``name`` = the sum of ``value`` over all rows up to this one in ``order``."""
    numbered = _number_by_range(df, order, "__place")
    before = numbered.groupBy(_PID).agg(F.sum(value).alias("__n")).select(
        _PID, F.coalesce(F.sum("__n").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__off"))
    here = Window.partitionBy(_PID).orderBy("__place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = numbered.withColumn(name, F.sum(value).over(here)).join(F.broadcast(before), _PID)
    return summed.select(*df.columns, (F.col(name) + F.col("__off")).alias(name))


def with_nearest(df: DataFrame, order: str, mark: str, name: str, before: str, after: str) -> DataFrame:
    """Number rows as ``number_in_order`` does, and tell each the marked rows around it.

    A row is marked if ``mark`` is not null. ``before`` and ``after`` are the nearest marked rows up to and from the
    row itself, as ``(n, mark)`` with their numbers; null if there is none. One row per range carries what crosses
    the borders of ranges.
    """
    numbered = _number_by_range(df, [order], name)
    marked = F.when(F.col(mark).isNotNull(), F.struct(F.col(name).alias("n"), F.col(mark).alias("mark")))
    ranges = numbered.groupBy(_PID).agg(F.max(marked).alias("__last"), F.min(marked).alias("__first"))

    def so_far(window: WindowSpec) -> WindowSpec:
        return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    outside = ranges.select(
        _PID,
        F.max("__last").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)).alias("__earlier"),
        F.min("__first").over(Window.orderBy(F.desc(_PID)).rowsBetween(Window.unboundedPreceding, -1)).alias("__later"),
    )
    here = Window.partitionBy(_PID)
    return numbered.select(
        "*", F.last(marked, True).over(so_far(here.orderBy(name))).alias(before), F.last(marked, True).over(so_far(here.orderBy(F.desc(name)))).alias(after)
    ).join(F.broadcast(outside), _PID).select(
        *df.columns, name, F.coalesce(before, "__earlier").alias(before), F.coalesce(after, "__later").alias(after)
    )


def rank_within(df: DataFrame, keys: list[str], order: str, name: str = "occurrence") -> DataFrame:
    """Number rows 1, 2, ... inside each key group following ``order``; skew-safe.

    A group is never gathered into one task: rows are numbered globally in
    (key, order) order, then each row subtracts the first number of its group.
    The first numbers travel per (partition, key) pair, so a hot key spread over
    many partitions is joined back partition by partition.
    """
    numbered = _number_by_range(df, list(keys) + [order], "__g")
    per_part = numbered.groupBy(_PID, *keys).agg(F.min("__g").alias("__pmin"))
    starts = per_part.groupBy(*keys).agg(F.min("__pmin").alias("__start"))
    pk = per_part.select(*[F.col(k).alias(f"__pk_{k}") for k in keys], F.col(_PID).alias("__pk_pid"), "__pmin")
    st = starts.select(*[F.col(k).alias(f"__st_{k}") for k in keys], "__start")
    cond = None
    for k in keys:
        c = F.col(f"__pk_{k}").eqNullSafe(F.col(f"__st_{k}"))
        cond = c if cond is None else cond & c
    pk = pk.join(st, cond).select(*[f"__pk_{k}" for k in keys], "__pk_pid", "__start")
    cond = F.col(_PID) == F.col("__pk_pid")
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"__pk_{k}"))
    return numbered.join(pk, cond).select(
        *[F.col(c) for c in df.columns], (F.col("__g") - F.col("__start") + 1).cast("long").alias(name)
    )


def number_rows(df: DataFrame, name: str = "row_id") -> DataFrame:
    """Add ``name`` = 1..N in storage order, without sorting or a single-partition window.

    Each partition is numbered locally and shifted by the sizes of the partitions
    before it. The numbered rows are checkpointed, so reading the result twice
    (or recomputing a lost task) gives the same numbers.
    """
    staged = df.withColumn(_PID, F.spark_partition_id()).withColumn(_MID, F.monotonically_increasing_id())
    staged = storage.cut_lineage(staged)
    counts = staged.groupBy(_PID).agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        _PID,
        F.coalesce(F.sum("__n").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__off"),
    )
    local = F.col(_MID) - F.shiftleft(F.col(_PID).cast("long"), 33)
    return (
        staged.join(F.broadcast(offsets), _PID)
        .withColumn(name, (local + F.col("__off") + 1).cast("long"))
        .drop(_PID, _MID, "__off")
    )


def row_sized(df: DataFrame) -> DataFrame:
    """``df`` as one side of a join where both sides grow with the table: rows are dealt out by key on either side.

    Spark takes a few narrow columns of a long table for small. It would gather them in the driver and copy them to
    every executor, where they take many times the estimated memory.
    """
    return df.hint("merge")


def position_key(pos: Column, *spread: Column) -> Column:
    """Join key for a nullable position column.

    Non-null positions give ``(False, pos)``, matching ``position_key(table_pos)``.
    A null position gives ``(True, <first non-null of spread>)``, which matches
    nothing but keeps such rows spread over tasks: a plain null join key would
    send every one of them to the same shuffle partition.
    """
    filler = F.coalesce(*spread) if spread else F.lit(None).cast("long")
    return F.when(pos.isNotNull(), F.struct(F.lit(False).alias("n"), pos.cast("long").alias("v"))).otherwise(
        F.struct(F.lit(True).alias("n"), filler.cast("long").alias("v"))
    )

"""Each row's next row in the order of a key, without sorting all rows in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regtidy.llm.searching import count_up_to


def with_next(rows: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Add ``next``, a struct of ``columns`` of the row with the next smaller ``key``; the last row gets the first's.

    key: a whole number; null comes last, and rows that share a key stand in no fixed order. Rows are dealt into ranges
    of keys. The last row that a range needs is the first of the range below, so that one row goes to both.
    """
    parts = 2 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    value = F.coalesce(F.col(key).cast("long"), F.lit(-(1 << 63)))
    keys = rows.select(value.alias("key"))
    cuts = keys.agg(F.percentile_approx("key", F.lit([i / parts for i in range(1, parts)]), F.lit(10_000))).first()[0] or []
    cuts = sorted(set(cuts))
    # One row for each range: its largest key.
    tops = dict(keys.groupBy(count_up_to(F.col("key"), cuts)).agg(F.max("key")).collect())
    filled = sorted(tops)
    target = {r: filled[(i + 1) % len(filled)] for i, r in enumerate(filled)}
    top = F.lit([tops.get(i) for i in range(len(cuts) + 1)]).cast("array<bigint>")
    follower = F.lit([target.get(i) for i in range(len(cuts) + 1)]).cast("array<int>")
    placed = rows.withColumn("_value", value).withColumn("_range", count_up_to(F.col("_value"), cuts).cast("int"))
    is_top = F.col("_value") == F.get(top, F.col("_range"))
    guest = F.struct(F.get(follower, F.col("_range")).alias("range"), F.lit(True).alias("guest"))
    home = F.struct(F.col("_range").alias("range"), F.lit(False).alias("guest"))
    dealt = placed.withColumn("_at", F.explode(F.when(is_top, F.array(home, guest)).otherwise(F.array(home))))
    order = Window.partitionBy("_at.range").orderBy("_at.guest", F.desc("_value"))
    following = dealt.withColumn("next", F.lead(F.struct(*columns)).over(order))
    return following.where(~F.col("_at.guest")).drop("_value", "_range", "_at")

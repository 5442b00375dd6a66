from pyspark.sql import functions as F

from regtidy.operators import order as O
from regtidy.operators.sequence import number_in_order, number_rows, rank_within, running_total


def test_rank_within_hot_key_spans_partitions(spark):
    # One key holds almost every row, so its group is split over several range partitions.
    rows = [("hot", i) for i in range(3000)] + [("a", 5), ("a", 1), (None, 7), (None, 2)]
    df = spark.createDataFrame(rows, "k string, p long").repartition(8)
    ranked = rank_within(df, ["k"], "p", "occ").collect()
    by_key = {}
    for r in ranked:
        by_key.setdefault(r.k, []).append((r.p, r.occ))
    assert sorted(occ for _, occ in by_key["hot"]) == list(range(1, 3001))
    assert all(occ == p + 1 for p, occ in by_key["hot"])
    assert sorted(by_key["a"]) == [(1, 1), (5, 2)] and sorted(by_key[None]) == [(2, 1), (7, 2)]
    staged = number_in_order(df, ["k", "p"], "g").select(F.spark_partition_id().alias("pid"), "k").filter("k = 'hot'")
    assert staged.select("pid").distinct().count() > 1  # the hot group really was split


def test_numbering_is_dense_and_stable(spark):
    df = spark.range(0, 5000).withColumn("v", F.col("id") % 7).repartition(6)
    numbered = number_in_order(df, ["v", "id"], "n")
    got = [r.n for r in numbered.orderBy("v", "id").collect()]
    assert got == list(range(1, 5001))
    plain = number_rows(df, "n")
    first = {r.id: r.n for r in plain.collect()}
    assert sorted(first.values()) == list(range(1, 5001))
    assert first == {r.id: r.n for r in plain.collect()}


def test_suffix_min(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate([5, 3, 8, 1, 9, 2])], "o long, v long")
    got = {r.o: r.m for r in O.suffix_min(df, "o", "v", "m").collect()}
    assert got == {0: 1, 1: 1, 2: 1, 3: 2, 4: 2, 5: None}


def test_running_total(spark):
    df = spark.range(0, 500).withColumn("v", F.col("id") % 5).repartition(6)
    got = {r.id: r.t for r in running_total(df, ["id"], "v", "t").collect()}
    assert got == {i: sum(k % 5 for k in range(i + 1)) for i in range(500)}
    assert running_total(df.limit(0), ["id"], "v", "t").count() == 0

"""Value profiles of a table: every column unpivoted into (column, value) cells.

Counting is ``groupBy(column, value)`` with map-side partial aggregation, so a
value holding a large share of the rows is pre-aggregated inside each task.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cells(df: DataFrame, columns: Iterable[str] | None = None, name: str = "coluna", value: str = "valor") -> DataFrame:
    """One row per (row, column): the column name and the value as text (null stays null)."""
    cols = list(columns or df.columns)
    arr = F.array(*[F.struct(F.lit(c).alias(name), F.col(c).cast("string").alias(value)) for c in cols])
    return df.select(F.inline(arr))


def value_counts(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """``(coluna, valor, n)``: rows holding each value of each column, null its own value."""
    return cells(df, columns).groupBy("coluna", "valor").agg(F.count(F.lit(1)).alias("n"))


def approx_distinct(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``(coluna, n_distintos)``: HyperLogLog++ estimate of distinct non-null values (text compared).

    Cells are unpivoted and grouped by column, so there is one sketch per group
    rather than one wide aggregation buffer holding a sketch for every column.
    """
    return cells(df).groupBy("coluna").agg(F.approx_count_distinct(F.col("valor"), rsd).cast("long").alias("n_distintos"))


def frequent_values(df: DataFrame, share: float = 0.01, slack: float = 0.001) -> DataFrame:
    """``(coluna, valor, parcela)`` for values holding at least ``share`` of the rows.

    A one-pass frequent-items sketch (``stat.freqItems``, support ``share - slack``)
    proposes at most about ``1/(share - slack)`` candidates per column; they are
    then counted exactly in a second pass that keeps only candidate cells before
    the shuffle. Nulls are counted exactly alongside. Reported shares are exact.
    """
    text = df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])
    support = max(share - slack, 1e-4)
    sketch = text.stat.freqItems(text.columns, support).collect()[0]
    spark = df.sparkSession
    cand = [(c, v) for c in text.columns for v in (sketch[f"{c}_freqItems"] or []) if v is not None]
    # Bounded by the number of columns / support.
    cand_df = spark.createDataFrame(cand, "coluna string, valor string")
    all_cells = cells(text)
    n_rows = text.count()
    hits = all_cells.join(F.broadcast(cand_df), ["coluna", "valor"], "left_semi")
    nulls = all_cells.filter(F.col("valor").isNull())
    counted = hits.unionByName(nulls).groupBy("coluna", "valor").agg(F.count(F.lit(1)).alias("n"))
    return counted.select("coluna", "valor", (F.col("n") / F.lit(n_rows)).alias("parcela")).filter(
        F.col("parcela") >= share
    )

"""Reshaping tables by position: trimming blank edges, remapping rows, stitching column groups."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regtidy.operators.sequence import position_key, row_sized


def _blank(c: Column, t: T.DataType) -> Column:
    """Null, or text that is empty (a cell nobody filled in)."""
    if isinstance(t, T.StringType):
        return c.isNull() | (c == "")
    return c.isNull()


def trim_blank(df: DataFrame, pos: str) -> DataFrame:
    """Drop trailing rows (by ``pos``) and trailing columns that are blank everywhere.

    Every row is checked, not a sample: one aggregation finds the last position
    holding any value and, per column, whether any row holds a value. An
    all-blank table trims to no rows and no data columns.
    """
    data = [f for f in df.schema.fields if f.name != pos]
    filled_row = reduce(lambda a, b: a | b, [~_blank(F.col(f.name), f.dataType) for f in data], F.lit(False))
    stats = df.agg(
        F.max(F.when(filled_row, F.col(pos))).alias("__last"),
        *[F.max((~_blank(F.col(f.name), f.dataType)).cast("int")).alias(f"__{i}") for i, f in enumerate(data)],
    ).first()
    keep_upto = -1
    for i in range(len(data)):
        if stats[f"__{i}"] == 1:
            keep_upto = i
    cols = [pos] + [f.name for f in data[: keep_upto + 1]]
    last = stats["__last"]
    rows = df.filter(F.col(pos) <= F.lit(last)) if last is not None else df.limit(0)
    return rows.select(*cols)


def remap_rows(df: DataFrame, pos: str, mapping: DataFrame) -> DataFrame:
    """Move, drop or insert rows with an ``(old_pos, new_pos)`` map.

    A row whose old position maps to a new one takes it; a row absent from the map
    is dropped; a map entry with a null ``old_pos`` inserts an empty row at
    ``new_pos``. The map is joined on the unique position, never collected.
    """
    cols = [c for c in df.columns if c != pos]
    m = mapping.select(F.col("old_pos").alias("__old"), F.col("new_pos").alias("__new"))
    j = m.join(row_sized(df), position_key(m["__old"], m["__new"]) == position_key(df[pos]), "left")
    return j.select(F.col("__new").alias(pos), *[F.col(c) for c in cols])


def stitch_by_row_id(parts: list[DataFrame], row_id: str) -> DataFrame:
    """Reassemble column groups produced separately from one table, 1:1 on a stable row id."""
    return reduce(lambda a, b: a.join(row_sized(b), row_id, "inner"), parts)

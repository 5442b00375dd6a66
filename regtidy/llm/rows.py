"""Leaving rows out of a table of texts by what was decided about them elsewhere."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regtidy.llm.textbatch import unused_name


def identity(key: Column, text: Column) -> Column:
    """Tells rows apart by key and text; only rows that repeat both are the same. Nulls are values of their own."""
    return F.struct(key.isNull().alias("n"), key.alias("k"), F.xxhash64(text).alias("h"), F.length(text).alias("l"))


def leave_out(docs: DataFrame, dropped: DataFrame, repeated: DataFrame, key: str, text: str) -> DataFrame:
    """``docs`` without the rows in ``dropped``, and with one row for each identity in ``repeated``.

    Both tables hold identities in their only column. Texts move once, in the join.
    """
    name = unused_name(docs, "identity")
    rows = docs.withColumn(name, identity(F.col(key), F.col(text)))

    def same(other: DataFrame) -> Column:
        return rows[name].eqNullSafe(other[other.columns[0]])

    left = rows.join(dropped, same(dropped), "left_anti")
    if repeated.isEmpty():
        return left.drop(name)
    once = rows.join(repeated, same(repeated), "left_semi").dropDuplicates([name])
    once = once.join(dropped, once[name].eqNullSafe(dropped[dropped.columns[0]]), "left_anti")
    left = left.join(repeated, left[name].eqNullSafe(repeated[repeated.columns[0]]), "left_anti")
    return left.unionByName(once).drop(name)

"""Comparing several tables at once: named pairs, or same-named tables of two catalog databases."""

from __future__ import annotations

import fnmatch
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regtidy.operators.diff import diff_rows, summarize


def catalog_pairs(spark: SparkSession, old_db: str, new_db: str, pattern: str = "*") -> list[str]:
    """``old_db.t:new_db.t`` for every table name in both databases matching ``pattern`` (catalog metadata only)."""
    old = {t.name for t in spark.catalog.listTables(old_db)}
    new = {t.name for t in spark.catalog.listTables(new_db)}
    return [f"{old_db}.{t}:{new_db}.{t}" for t in sorted(old & new) if fnmatch.fnmatch(t, pattern)]


def diff_table_pairs(load: Callable[[str], DataFrame], pairs: Iterable[str], keys: list[str], pos: str) -> DataFrame:
    """Change counts per ``old:new`` pair, one row each (pairs with only 'same' rows included).

    ``load`` turns a table name into a DataFrame, so the names can be catalog
    tables, files or anything else the caller resolves.
    """
    out = None
    for pair in pairs:
        old, new = pair.split(":")
        counts = summarize(diff_rows(load(old), load(new), keys, pos)).select(
            F.lit(pair).alias("tabela"), "n_insert", "n_delete", "n_update", "n_same"
        )
        out = counts if out is None else out.unionByName(counts)
    if out is None:
        raise ValueError("no table pairs to compare")
    return out

"""Row-level comparison of two versions of a table.

The change set has one row per row of either version:
``(key..., l_pos, r_pos, action, changed)`` where ``action`` is ``insert``,
``delete``, ``update`` or ``same`` and ``changed`` names, in the new version's
column order, the compared columns whose values differ and the new-only columns
that hold a value. Rows pair through ``operators.align``; contents are then
joined on the unique positions, so no key is ever gathered into one task and
duplicate keys never multiply rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regtidy.functions.cells import typed_value
from regtidy.operators.align import L_POS, R_POS, align_by_key
from regtidy.operators.sequence import position_key, row_sized

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)

# Characters removed from both ends of a text cell by tolerant comparison: tab, LF, VT, FF, CR, space.
OUTER_WHITESPACE = "\t\n\x0b\x0c\r "

CellTest = Callable[[Column, Column, T.DataType, T.DataType], Column]


def is_numeric(t: T.DataType) -> bool:
    return isinstance(t, NUMERIC)


def exact_equal(l: Column, r: Column, lt: T.DataType, rt: T.DataType) -> Column:
    """Null-safe equality; numbers by value across types, otherwise the text form when types differ."""
    if lt == rt or (is_numeric(lt) and is_numeric(rt)):
        return l.eqNullSafe(r)
    return l.cast("string").eqNullSafe(r.cast("string"))


def normalize_text(c: Column) -> Column:
    return F.lower(F.btrim(c, F.lit(OUTER_WHITESPACE)))


def tolerant_equal_fn(eps: float) -> CellTest:
    """Equality ignoring outer whitespace, letter case and numeric differences strictly below ``eps``."""

    def test(l: Column, r: Column, lt: T.DataType, rt: T.DataType) -> Column:
        both_null = l.isNull() & r.isNull()
        one_null = l.isNull() != r.isNull()
        if is_numeric(lt) and is_numeric(rt):
            same = (l == r) | (F.abs(l.cast("double") - r.cast("double")) < F.lit(eps))
        else:
            lt_txt, rt_txt = l.cast("string"), r.cast("string")
            ln = typed_value(lt_txt, T.DoubleType())
            rn = typed_value(rt_txt, T.DoubleType())
            numeric = ln.isNotNull() & rn.isNotNull() & (F.abs(ln - rn) < F.lit(eps))
            same = (normalize_text(lt_txt) == normalize_text(rt_txt)) | numeric
        return both_null | (~one_null & F.coalesce(same, F.lit(False)))

    return test


def compared_columns(left: DataFrame, right: DataFrame, exclude: Iterable[str]) -> list[tuple[str, bool]]:
    """Right-table columns in order with a flag telling whether the left table has them too."""
    skip = set(exclude)
    lnames = set(left.columns)
    return [(f.name, f.name in lnames) for f in right.schema.fields if f.name not in skip]


def diff_rows(left: DataFrame, right: DataFrame, keys: list[str], pos: str, *,
              ignore: Iterable[str] = (), equal: CellTest = exact_equal,
              alignment: DataFrame | None = None, carry: Iterable[str] = ()) -> DataFrame:
    """The change set of ``left`` -> ``right``.

    ``keys`` pair the rows (see ``align_by_key``); ``ignore`` columns are left out
    of both matching and output; ``equal`` decides cell equality; ``alignment``
    may supply a precomputed pairing (for example on a normalised key). ``carry``
    columns are returned from whichever side holds the row (left first).
    """
    ignore = set(ignore)
    if alignment is None:
        alignment = align_by_key(left, right, keys, pos)
    cols = compared_columns(left, right, list(keys) + [pos] + sorted(ignore))
    lt = {f.name: f.dataType for f in left.schema.fields}
    rt = {f.name: f.dataType for f in right.schema.fields}
    carry = list(carry)
    lsel = left.select(F.col(pos).alias("__lp"), *[F.col(c).alias(f"l__{c}") for c, shared in cols if shared],
                       *[F.col(c).alias(f"lc__{c}") for c in carry])
    rsel = right.select(F.col(pos).alias("__rp"), *[F.col(c).alias(f"r__{c}") for c, _ in cols],
                        *[F.col(c).alias(f"rc__{c}") for c in carry])
    # Null positions (inserts, deletes) join on spread surrogates instead of one null key.
    joined = alignment.join(
        row_sized(lsel), position_key(alignment[L_POS], alignment[R_POS]) == position_key(lsel["__lp"]), "left"
    ).join(row_sized(rsel), position_key(F.col(R_POS), F.col(L_POS)) == position_key(rsel["__rp"]), "left")
    flags = []
    for c, shared in cols:
        if shared:
            differs = ~equal(F.col(f"l__{c}"), F.col(f"r__{c}"), lt[c], rt[c])
        else:
            differs = F.col(f"r__{c}").isNotNull()
        flags.append(F.when(differs, F.lit(c)))
    paired = F.col(L_POS).isNotNull() & F.col(R_POS).isNotNull()
    empty = F.array().cast("array<string>")
    changed = F.when(paired, F.array_compact(F.array(*flags)) if flags else empty).otherwise(empty)
    action = (
        F.when(F.col(L_POS).isNull(), F.lit("insert"))
        .when(F.col(R_POS).isNull(), F.lit("delete"))
        .when(F.size(F.col("__changed")) > 0, F.lit("update"))
        .otherwise(F.lit("same"))
    )
    key_cols = [c for c in alignment.columns if c not in (L_POS, R_POS)]
    return joined.withColumn("__changed", changed).select(
        *key_cols,
        *[F.coalesce(F.col(f"lc__{c}"), F.col(f"rc__{c}")).alias(c) for c in carry],
        F.col(L_POS),
        F.col(R_POS),
        action.alias("action"),
        F.col("__changed").alias("changed"),
    )


def summarize(changes: DataFrame) -> DataFrame:
    """Counts per action and the number of distinct changed columns, in one aggregation."""
    return changes.agg(
        F.count_if(F.col("action") == "insert").alias("n_insert"),
        F.count_if(F.col("action") == "delete").alias("n_delete"),
        F.count_if(F.col("action") == "update").alias("n_update"),
        F.count_if(F.col("action") == "same").alias("n_same"),
        # The set holds distinct combinations of changed column names: bounded by the schema, not the rows.
        F.size(F.array_distinct(F.flatten(F.collect_set(F.col("changed"))))).cast("long").alias("col_updates"),
    )

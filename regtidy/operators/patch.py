"""Applying changes to a table: diffs, change records and change feeds.

All application is keyed joins and projections. Per-key facts (which columns to
set, whether the key is deleted) are aggregated first, one row per key, and
joined onto the table rows with ``skew.attach_key_facts`` so a key holding a
large share of rows is handled map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regtidy.functions.cells import cell_text, typed_value
from regtidy.operators.align import L_POS, R_POS
from regtidy.operators.sequence import position_key, row_sized
from regtidy.operators.skew import attach_key_facts

VALUE_ENTRY = T.StructType([T.StructField("coluna", T.StringType()), T.StructField("valor", T.StringType())])


def apply_changes(target: DataFrame, changes: DataFrame, source: DataFrame, pos: str,
                  new_position: str | None = None) -> DataFrame:
    """Apply a change set (``l_pos, r_pos, action, changed``) of ``target`` -> ``source``.

    Deleted rows go, updated rows take the source value of every changed column
    (a change to null included), inserted rows come from ``source``, target rows
    the change set does not mention stay. The result has ``source``'s columns
    except ``pos``; ``target`` must already have them (see ``compare.cast_like``).
    With ``new_position`` each row also carries the position the source version
    gives it. The change set is read once: a full outer join with the target on
    the old position, then a join with the source on the new one. Changes naming
    a target row that does not exist are left out (see ``unmatched_changes``).
    """
    cols = [c for c in source.columns if c != pos]
    t = target.select(F.col(pos).alias("__tp"), *[F.col(c).alias(f"t__{c}") for c in cols])
    s = source.select(F.col(pos).alias("__sp"), *[F.col(c).alias(f"s__{c}") for c in cols])
    ch = changes.select(F.col(L_POS).alias("__cl"), F.col(R_POS).alias("__cr"), "action", "changed")
    tc = t.join(row_sized(ch), position_key(F.col("__tp")) == position_key(F.col("__cl"), F.col("__cr")), "full_outer").filter(
        (F.col("action").isNull() | (F.col("action") != "delete"))
        & (F.col("__tp").isNotNull() | (F.col("action") == "insert"))
    )
    j = tc.join(row_sized(s), position_key(F.col("__cr"), F.col("__tp")) == position_key(F.col("__sp")), "left")
    changed = F.coalesce(F.col("changed"), F.array().cast("array<string>"))

    def value(c: str):
        return (
            F.when(F.col("action") == "insert", F.col(f"s__{c}"))
            .when((F.col("action") == "update") & F.array_contains(changed, c), F.col(f"s__{c}"))
            .otherwise(F.col(f"t__{c}"))
            .alias(c)
        )

    extra = [F.col("__cr").alias(new_position)] if new_position else []
    return j.select(*[value(c) for c in cols], *extra)


def unmatched_changes(target: DataFrame, changes: DataFrame, pos: str) -> DataFrame:
    """Change rows that name a target row (update or delete) the target does not have."""
    named = changes.filter(F.col("action").isin("update", "delete"))
    return named.join(row_sized(target.select(F.col(pos).alias("__tp"))), named[L_POS] == F.col("__tp"), "left_anti")


def change_records(changes: DataFrame, left: DataFrame, right: DataFrame, key: str, pos: str) -> DataFrame:
    """Turn a change set into replayable records ``(action, key, l_pos, r_pos, values)``.

    ``values``: for an update, the changed columns with their new value as text,
    in change order; for an insert, every new-version column but ``pos``; for a
    delete, null. The key is the condition (left key for update and delete).
    """
    rcols = [f for f in right.schema.fields if f.name != pos]
    rsel = right.select(*[F.col(c).alias(f"r__{c}") for c in right.columns])
    # Rows travel to the join as they are; names and texts of their cells are added to the joined ones.
    cells = [(F.lit(f.name), cell_text(F.col(f"r__{f.name}"), f.dataType)) for f in rcols]
    by_name = F.create_map(*[x for cell in cells for x in cell])
    every = F.array(*[F.struct(name.alias("coluna"), text.alias("valor")) for name, text in cells])
    lsel = left.select(F.col(pos).alias("__lp"), F.col(key).alias("__lkey"))
    live = changes.filter(F.col("action") != "same")
    j = live.join(row_sized(rsel), position_key(live[R_POS], live[L_POS]) == position_key(rsel[f"r__{pos}"]), "left").join(
        row_sized(lsel), position_key(F.col(L_POS), F.col(R_POS)) == position_key(lsel["__lp"]), "left")
    values = (
        F.when(F.col("action") == "update",
               F.transform(F.col("changed"), lambda c: F.struct(c.alias("coluna"), by_name[c].alias("valor"))))
        .when(F.col("action") == "insert", every)
        .otherwise(F.lit(None).cast(T.ArrayType(VALUE_ENTRY)))
    )
    cond = F.when(F.col("action") == "insert", F.col(f"r__{key}")).otherwise(F.col("__lkey"))
    return j.select(F.col("action"), cond.alias(key), F.col(L_POS), F.col(R_POS), values.cast(T.ArrayType(VALUE_ENTRY)).alias("values"))


def apply_records(target: DataFrame, records: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Replay ``(action, key, values)`` records on ``target``, matching rows by key.

    Deletes remove every row with the key, updates set the listed columns on every
    row with the key, inserts add a row built from its values. Returns the new
    rows and the update/delete records that matched no row.
    """
    types = {f.name: f.dataType for f in target.schema.fields}
    cols = target.columns
    recs = records.select("action", F.col(key).alias("__k"), "values",
                          F.coalesce(F.col(R_POS), F.col(L_POS)).alias("__o") if R_POS in records.columns else F.lit(0).alias("__o"))
    deletes = recs.filter(F.col("action") == "delete").groupBy("__k").agg(F.lit(True).alias("__del"))
    # Values are reduced per (key, column) before they are gathered per key, so a key's
    # list is bounded by the column count however many records name it.
    cells = recs.filter(F.col("action") == "update").select("__k", "__o", F.inline("values")).groupBy("__k", "coluna").agg(
        F.max_by("valor", "__o").alias("valor"))
    sets = cells.groupBy("__k").agg(F.map_from_entries(F.collect_list(F.struct("coluna", "valor"))).alias("__set"))
    dk = deletes.withColumnRenamed("__k", "__dk")
    per_key = dk.join(row_sized(sets), F.col("__dk").eqNullSafe(F.col("__k")), "full_outer").select(
        F.when(F.col("__del").isNotNull(), F.col("__dk")).otherwise(F.col("__k")).alias("__k"),
        F.coalesce(F.col("__del"), F.lit(False)).alias("__del"), "__set")
    weights = target.groupBy(F.col(key).alias("__k")).agg(F.count(F.lit(1)).alias("__w"))
    # One row per target key (no key can be hot here), then attached to the rows skew-safely.
    facts = weights.join(row_sized(per_key.withColumnRenamed("__k", "__pk")), F.col("__k").eqNullSafe(F.col("__pk")), "left").select(
        F.col("__k").alias(key), F.coalesce(F.col("__del"), F.lit(False)).alias("__del"), "__set", "__w"
    )
    rows = attach_key_facts(target, facts, [key], "__w")
    updated = rows.filter(~F.col("__del")).select(*[
        F.when(F.map_contains_key(F.col("__set"), c), typed_value(F.col("__set")[c], types[c])).otherwise(F.col(c)).alias(c)
        for c in cols
    ])
    ins = recs.filter(F.col("action") == "insert").select("__k", F.map_from_entries("values").alias("__m"))
    # An inserted row takes the listed values; its key falls back to the record's condition.
    added = ins.select(*[
        (F.coalesce(typed_value(F.col("__m")[c], types[c]), F.col("__k").cast(types[c])) if c == key
         else typed_value(F.col("__m")[c], types[c])).alias(c)
        for c in cols
    ])
    # Missing keys are found among distinct ones; many records may name the same key.
    named = recs.filter(F.col("action").isin("update", "delete")).select("action", "__k")
    missing = named.groupBy("__k").agg(F.count(F.lit(1)).alias("__w")).join(
        row_sized(weights.select(F.col("__k").alias("__tk"))), F.col("__k").eqNullSafe(F.col("__tk")), "left_anti")
    unmatched = attach_key_facts(named, missing, ["__k"], "__w").select("action", F.col("__k").alias(key))
    return updated.unionByName(added), unmatched

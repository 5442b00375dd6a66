"""Table-level comparison: schemas, column properties, renamed columns and equality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def schema_changes(spark: SparkSession, left: DataFrame, right: DataFrame) -> DataFrame:
    """One row per column name in either table: 1-based positions and a mark.

    ``---`` only left, ``+++`` only right, ``:`` present in both but at a different
    place among the shared columns, ``''`` otherwise. Schemas are driver-side
    metadata, so this is a small local table.
    """
    lnames, rnames = left.columns, right.columns
    shared_l = [c for c in lnames if c in rnames]
    shared_r = [c for c in rnames if c in lnames]
    rows = []
    for c in lnames + [c for c in rnames if c not in lnames]:
        lp = lnames.index(c) + 1 if c in lnames else None
        rp = rnames.index(c) + 1 if c in rnames else None
        if lp is None:
            mark = "+++"
        elif rp is None:
            mark = "---"
        elif shared_l.index(c) != shared_r.index(c):
            mark = ":"
        else:
            mark = ""
        rows.append((c, lp, rp, mark))
    schema = "coluna string, l_pos int, r_pos int, marca string"
    return spark.createDataFrame(rows, schema)


def column_properties(df: DataFrame) -> dict[str, dict[str, str]]:
    """Each column's properties as text: ``tipo`` (type name), ``anulavel`` and any column-metadata keys."""
    out = {}
    for f in df.schema.fields:
        props = {"tipo": f.dataType.simpleString(), "anulavel": str(f.nullable).lower()}
        props.update({k: str(v) for k, v in (f.metadata or {}).items()})
        out[f.name] = props
    return out


def property_changes(spark: SparkSession, left: DataFrame, right: DataFrame) -> DataFrame:
    """Column properties that differ between two tables, for columns present in both.

    One row per (column, property) with both values (null where a property is
    set on one side only). Schemas are metadata, so this is a small local table.
    """
    lp, rp = column_properties(left), column_properties(right)
    rows = []
    for f in right.schema.fields:
        if f.name not in lp:
            continue
        a, b = lp[f.name], rp[f.name]
        for prop in sorted(set(a) | set(b), key=lambda k: (k != "tipo", k)):
            if a.get(prop) != b.get(prop):
                rows.append((f.name, prop, a.get(prop), b.get(prop)))
    return spark.createDataFrame(rows, "coluna string, propriedade string, l_valor string, r_valor string")


def same_schema(left: DataFrame, right: DataFrame) -> bool:
    return [(f.name, f.dataType) for f in left.schema.fields] == [(f.name, f.dataType) for f in right.schema.fields]


def same_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """One row, one boolean: the two tables hold the same multiset of rows.

    Each distinct row is counted on both sides in one aggregation (nulls group
    together), so repeats are compared by count without gathering groups.
    """
    if [c.lower() for c in left.columns] != [c.lower() for c in right.columns]:
        if sorted(left.columns) != sorted(right.columns):
            spark = left.sparkSession
            return spark.createDataFrame([(False,)], "same boolean")
        right = right.select(*left.columns)
    cols = left.columns
    rt = {f.name: f.dataType for f in right.schema.fields}
    lt = {f.name: f.dataType for f in left.schema.fields}
    aligned_right = right.select(*[
        F.col(c) if rt[c] == lt[c] else F.col(c).cast(lt[c]).alias(c) for c in cols
    ])
    tagged = left.withColumn("__d", F.lit(1)).unionByName(aligned_right.withColumn("__d", F.lit(-1)))
    per_row = tagged.groupBy(*cols).agg(F.sum("__d").alias("__bal"), F.count(F.lit(1)).alias("__n"))
    return per_row.agg(F.coalesce(F.bool_and(F.col("__bal") == 0), F.lit(True)).alias("same"))


def text_agreement(paired: DataFrame, candidates: list[tuple[str, str]]) -> DataFrame:
    """For each (left column, right column) candidate: share of paired rows equal as text, null-safe.

    ``paired`` holds one row per aligned row pair with columns ``l__<name>`` and
    ``r__<name>``. All candidates are scored in a single aggregation.
    """
    if not candidates:
        return paired.sparkSession.createDataFrame([], "l_coluna string, r_coluna string, concordancia double")
    aggs = [
        F.avg(F.when(F.col(f"l__{a}").cast("string").eqNullSafe(F.col(f"r__{b}").cast("string")), 1.0).otherwise(0.0))
        .alias(f"c{i}")
        for i, (a, b) in enumerate(candidates)
    ]
    row = paired.agg(*aggs)
    stack = F.array(*[
        F.struct(F.lit(a).alias("l_coluna"), F.lit(b).alias("r_coluna"), F.coalesce(F.col(f"c{i}"), F.lit(0.0)).alias("concordancia"))
        for i, (a, b) in enumerate(candidates)
    ])
    return row.select(F.inline(stack))


def greedy_pairs(scored: list[tuple[str, str, float]], lorder: list[str], rorder: list[str], floor: float):
    """Pick pairs by highest score (ties by left then right position), each column once, score > floor."""
    ranked = sorted(scored, key=lambda t: (-t[2], lorder.index(t[0]), rorder.index(t[1])))
    used_l, used_r, out = set(), set(), []
    for a, b, s in ranked:
        if s > floor and a not in used_l and b not in used_r:
            out.append((a, b, s))
            used_l.add(a)
            used_r.add(b)
    return out


def cast_like(df: DataFrame, target: T.StructType, renames: dict[str, str]) -> DataFrame:
    """Reshape ``df`` to ``target``: rename, add missing columns as null, drop others, cast, reorder."""
    cols = {renames.get(c, c): c for c in df.columns}
    out = []
    for f in target.fields:
        if f.name in cols:
            c = F.col(cols[f.name])
            out.append((c if df.schema[cols[f.name]].dataType == f.dataType else c.cast(f.dataType)).alias(f.name))
        else:
            out.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*out)

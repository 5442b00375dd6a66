"""Three-way merge of two edited copies of a table against their common parent.

Rows line up through ``align.align_three_way``; contents are joined on the
unique positions of each version. Every cell rule is a column expression, so
the merge is three position joins and one projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regtidy.functions.cells import cell_text, null_marked
from regtidy.operators.align import L_POS, P_POS, R_POS, align_three_way
from regtidy.operators.diff import exact_equal
from regtidy.operators.sequence import position_key, row_sized

CONFLICT_OPEN, CONFLICT_MID, CONFLICT_SEP = "((( ", " ))) ", " /// "


def with_contents(aligned: DataFrame, parent: DataFrame, local: DataFrame, remote: DataFrame, pos: str) -> DataFrame:
    """Attach each version's columns as ``p__c``, ``l__c``, ``r__c`` by position."""
    ps = parent.select(F.col(pos).alias("__pp"), *[F.col(c).alias(f"p__{c}") for c in parent.columns if c != pos])
    ls = local.select(F.col(pos).alias("__lp"), *[F.col(c).alias(f"l__{c}") for c in local.columns if c != pos])
    rs = remote.select(F.col(pos).alias("__rp"), *[F.col(c).alias(f"r__{c}") for c in remote.columns if c != pos])
    p, l, r = F.col(P_POS), F.col(L_POS), F.col(R_POS)
    return (
        aligned.join(row_sized(ps), position_key(p, l, r) == position_key(ps["__pp"]), "left")
        .join(row_sized(ls), position_key(l, p, r) == position_key(ls["__lp"]), "left")
        .join(row_sized(rs), position_key(r, p, l) == position_key(rs["__rp"]), "left")
    )


class MergePlan:
    """Column roles of a merge: shared by all three versions, added by remote, added by local."""

    def __init__(self, parent: DataFrame, local: DataFrame, remote: DataFrame, pos: str):
        self.types = {
            "p": {f.name: f.dataType for f in parent.schema.fields},
            "l": {f.name: f.dataType for f in local.schema.fields},
            "r": {f.name: f.dataType for f in remote.schema.fields},
        }
        self.shared = [c for c in parent.columns if c != pos and c in local.columns and c in remote.columns]
        self.remote_added = [c for c in remote.columns if c != pos and c not in parent.columns]
        self.local_added = [c for c in local.columns if c != pos and c not in parent.columns]

    def eq(self, a: str, b: str, c: str) -> Column:
        return exact_equal(F.col(f"{a}__{c}"), F.col(f"{b}__{c}"), self.types[a][c], self.types[b][c])

    def conflict(self, c: str) -> Column:
        """Both sides changed the cell, differently (only for rows present in all three)."""
        return ~self.eq("r", "p", c) & ~self.eq("l", "p", c) & ~self.eq("l", "r", c)


def merged_rows(parent: DataFrame, local: DataFrame, remote: DataFrame, keys: list[str], pos: str,
                marked: bool = False) -> DataFrame:
    """The merged table with ``p_pos, l_pos, r_pos`` and, unless ``marked``, a ``conflict`` flag.

    Parent rows missing from either copy are dropped; every insert of either side
    is kept. A cell takes local if remote kept the parent value, remote if local
    kept it, the common value if both agree, else local (flagged) or, when
    ``marked``, the text ``((( parent ))) local /// remote``.
    """
    plan = MergePlan(parent, local, remote, pos)
    aligned = align_three_way(parent, local, remote, keys, pos)
    kept = aligned.filter(
        (F.col(P_POS).isNull()) | (F.col(L_POS).isNotNull() & F.col(R_POS).isNotNull())
    )
    data = with_contents(kept, parent, local, remote, pos)
    all_three = F.col(P_POS).isNotNull()
    local_only = F.col(P_POS).isNull() & F.col(L_POS).isNotNull()
    out = [F.col(P_POS), F.col(L_POS), F.col(R_POS)]
    conflicts = []
    for c in plan.shared:
        t = plan.types["p"][c]
        lv, rv, pv = F.col(f"l__{c}"), F.col(f"r__{c}").cast(t), F.col(f"p__{c}")
        if marked:
            lv, rv = cell_text(lv, plan.types["l"][c]), cell_text(F.col(f"r__{c}"), plan.types["r"][c])
            pv = cell_text(pv, t)
        resolved = (
            F.when(plan.eq("r", "p", c), lv).when(plan.eq("l", "p", c), rv).when(plan.eq("l", "r", c), lv)
        )
        if marked:
            mark = F.concat(F.lit(CONFLICT_OPEN), null_marked(pv), F.lit(CONFLICT_MID), null_marked(lv),
                            F.lit(CONFLICT_SEP), null_marked(rv))
            resolved = resolved.otherwise(mark)
        else:
            resolved = resolved.otherwise(lv)
        value = F.when(all_three, resolved).when(local_only, lv).otherwise(rv)
        out.append(value.alias(c))
        conflicts.append(F.when(all_three, plan.conflict(c)).otherwise(F.lit(False)))
    for c in plan.remote_added:
        v = F.col(f"r__{c}")
        out.append((cell_text(v, plan.types["r"][c]) if marked else v).alias(c))
    for c in plan.local_added:
        v = F.col(f"l__{c}")
        out.append((cell_text(v, plan.types["l"][c]) if marked else v).alias(c))
    if not marked:
        any_conflict = F.array_contains(F.array(*conflicts), True) if conflicts else F.lit(False)
        out.append(any_conflict.alias("conflict"))
    return data.select(*out)


def conflict_cells(parent: DataFrame, local: DataFrame, remote: DataFrame, keys: list[str], pos: str) -> DataFrame:
    """One row per conflicting (row, column): the three values as text."""
    plan = MergePlan(parent, local, remote, pos)
    aligned = align_three_way(parent, local, remote, keys, pos).filter(
        F.col(P_POS).isNotNull() & F.col(L_POS).isNotNull() & F.col(R_POS).isNotNull()
    )
    data = with_contents(aligned, parent, local, remote, pos)
    cells = F.array(*[
        F.struct(
            F.lit(c).alias("column"),
            plan.conflict(c).alias("is_conflict"),
            cell_text(F.col(f"p__{c}"), plan.types["p"][c]).alias("parent"),
            cell_text(F.col(f"l__{c}"), plan.types["l"][c]).alias("local"),
            cell_text(F.col(f"r__{c}"), plan.types["r"][c]).alias("remote"),
        )
        for c in plan.shared
    ])
    return data.select(
        F.col(P_POS), *[F.col(f"p__{k}").alias(k) for k in keys],
        F.inline(F.filter(cells, lambda s: s["is_conflict"])),
    ).drop("is_conflict")


def lost_local_edits(parent: DataFrame, local: DataFrame, remote: DataFrame, keys: list[str], pos: str) -> DataFrame:
    """Parent rows edited locally but deleted by remote: the edited columns, in local order."""
    plan = MergePlan(parent, local, remote, pos)
    aligned = align_three_way(parent, local, remote, keys, pos).filter(
        F.col(P_POS).isNotNull() & F.col(L_POS).isNotNull() & F.col(R_POS).isNull()
    )
    both = [c for c in local.columns if c != pos and c in parent.columns]
    data = with_contents(aligned, parent, local, remote, pos)
    changed = F.array_compact(F.array(*[F.when(~plan.eq("l", "p", c), F.lit(c)) for c in both]))
    return data.select(F.col(P_POS), F.col(L_POS), *[F.col(f"p__{k}").alias(k) for k in keys],
                       changed.alias("changed")).filter(F.size("changed") > 0)


def remote_changes_with_conflicts(parent: DataFrame, local: DataFrame, remote: DataFrame, keys: list[str],
                                  pos: str) -> DataFrame:
    """Remote's changes from the parent, with the columns local changed differently.

    Local-only inserts are left out; local-only edits never create an action.
    """
    plan = MergePlan(parent, local, remote, pos)
    aligned = align_three_way(parent, local, remote, keys, pos).filter(
        ~(F.col(P_POS).isNull() & F.col(R_POS).isNull())
    )
    data = with_contents(aligned, parent, local, remote, pos)
    pr_shared = [c for c in remote.columns if c != pos and c in parent.columns]
    lcols = set(local.columns)
    differs = {c: ~plan.eq("p", "r", c) for c in pr_shared}
    changed = F.array_compact(F.array(*[F.when(differs[c], F.lit(c)) for c in pr_shared]))
    conflict = F.array_compact(F.array(*[
        F.when(differs[c] & F.col(L_POS).isNotNull() & ~plan.eq("l", "p", c) & ~plan.eq("l", "r", c), F.lit(c))
        for c in pr_shared if c in lcols
    ]))
    both = F.col(P_POS).isNotNull() & F.col(R_POS).isNotNull()
    empty = F.array().cast("array<string>")
    action = (
        F.when(F.col(P_POS).isNull(), F.lit("insert"))
        .when(F.col(R_POS).isNull(), F.lit("delete"))
        .when(F.size(changed) > 0, F.lit("update"))
        .otherwise(F.lit("same"))
    )
    return data.select(
        F.col(P_POS), F.col(L_POS), F.col(R_POS), action.alias("action"),
        F.when(both, changed).otherwise(empty).alias("changed"),
        F.when(both, conflict).otherwise(empty).alias("conflicts"),
    )


def nested_conflict_cells(parent: DataFrame, local: DataFrame, remote: DataFrame, keys: list[str], pos: str) -> DataFrame:
    """Conflicting cells in nested form: ``(p_pos, key..., column, cell{before, ours, theirs})``."""
    flat = conflict_cells(parent, local, remote, keys, pos)
    return flat.select(
        F.col(P_POS), *keys, "column",
        F.struct(F.col("parent").alias("before"), F.col("local").alias("ours"), F.col("remote").alias("theirs")).alias("cell"),
    )

"""The flat text layout of a diff, reading it back, and applying it.

Layout (one text column per table column, plus the tag column ``@@`` and ``@:@``,
the row's positions in the old and the new version, ``-`` where it has none):

* ``@@`` row: the column names (the corner cell ``@@`` marks the layout);
* ``!`` row: ``+++`` for added columns, ``---`` for removed ones, ``(old name)`` for
  renamed ones, with ``:`` in front for columns that changed places;
* ``@tipo`` row: each column's type, ``old->new`` when it changed;
* data rows tagged ``+++`` (inserted), ``---`` (deleted), the separator (updated; a
  changed cell reads ``before<sep>after``), ``+`` (only added columns got a
  value), ``''`` (unchanged context) and ``...`` (a run of hidden rows). Rows that
  moved have ``:`` in front of their tag.

In a changed cell null is written ``NULL`` and text of underscores before
``NULL`` gains one more underscore, so the two never mix. The separator is
``->`` with as many extra dashes as needed so that no cell contains it.

With a third version at hand, a cell that both others changed differently reads
``old<mark>third<mark>new``, and its row is tagged with the mark: ``!`` before the
separator, with as many dashes in front as needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regtidy import storage
from regtidy.functions.cells import NULL_TEXT, cell_text, escape_null_text, typed_value, unescape_null_text
from regtidy.operators.align import L_POS, R_POS
from regtidy.operators.diff import exact_equal
from regtidy.operators.order import suffix_min
from regtidy.operators.sequence import number_in_order, position_key, row_sized

TAG = "@@"
POSITIONS = "@:@"
HIDDEN = "..."
UPDATE_TAG = "^:?-+>$"
DATA_TAGS = ("+++", "---", "+", "", HIDDEN, ":", ":+")
# Position of a row's partner in a third version, if one is shown.
THIRD_POS = "third_pos"


def _marked(c: Column) -> Column:
    return F.coalesce(escape_null_text(c), F.lit(NULL_TEXT))


def _column_marks(old: list[str], new: list[str], renames: dict[str, str]) -> dict[str, str]:
    """The ``!`` row: what happened to each column, removed ones last. ``old`` has the new names already."""
    before = {b: a for a, b in renames.items()}
    order = [c for c in old if c in new]
    marks = {}
    for place, c in enumerate([c for c in new if c in old]):
        marks[c] = (":" if order[place] != c else "") + (f"({before[c]})" if c in before else "")
    return {c: marks.get(c, "+++") for c in new} | {c: "---" for c in old if c not in new}


def flat_layout(left: DataFrame, right: DataFrame, ordered: DataFrame, pos: str, marks: DataFrame,
                renames: dict[str, str] | None = None, third: DataFrame | None = None) -> DataFrame:
    """Render ``ordered`` (a change set with ``position, l_pos, r_pos, action, changed, moved``) as the flat layout.

    left: the old version, its renamed columns under their new names (``renames`` maps old to new). marks: one row with
    the separator ``sep`` and, with a ``third`` version, the conflict mark ``mark``; ``ordered`` then has ``third_pos``.
    Returns ``linha`` plus ``@@``, ``@:@`` and one text column per table column.
    """
    spark = left.sparkSession
    lt, rt = ({f.name: f.dataType for f in t.schema.fields if f.name != pos} for t in (left, right))
    heads = _column_marks(list(lt), list(rt), renames or {})
    cols = list(heads)
    versions = [("l", left, L_POS), ("r", right, R_POS)] + ([("t", third, THIRD_POS)] if third is not None else [])
    j = ordered
    for v, table, at in versions:
        # Rows without a partner in this version join on spread surrogates instead of one null key.
        others = [F.col(p) for _, _, p in versions if p != at]
        side = table.select(F.col(pos).alias(f"__{v}p"), *[F.col(c).alias(f"{v}__{c}") for c in table.columns if c in cols])
        j = j.join(row_sized(side), position_key(F.col(at), *others, F.col("position")) == position_key(side[f"__{v}p"]), "left")
    # The marks are one row.
    j = j.crossJoin(F.broadcast(marks))
    tt = {f.name: f.dataType for f in third.schema.fields} if third is not None else {}

    def text(v: str, c: str, types: dict) -> Column:
        return cell_text(F.col(f"{v}__{c}"), types[c]) if c in types else F.lit(None).cast("string")

    def in_conflict(c: str) -> Column:
        if not (c in lt and c in rt and c in tt):
            return F.lit(False)
        same = [exact_equal(F.col(f"{a}__{c}"), F.col(f"{b}__{c}"), x[c], y[c])
                for a, x, b, y in (("l", lt, "r", rt), ("l", lt, "t", tt), ("t", tt, "r", rt))]
        return F.col(THIRD_POS).isNotNull() & F.col(L_POS).isNotNull() & F.col(R_POS).isNotNull() & ~same[0] & ~same[1] & ~same[2]

    cells, conflicts = [], []
    for c in cols:
        lv, rv, tv = text("l", c, lt), text("r", c, rt), text("t", c, tt)
        kept = rv if c in rt else lv
        if c in tt and c in lt and c in rt:
            kept = F.when(F.col(THIRD_POS).isNotNull(), tv).otherwise(kept)
        paired = F.when(F.array_contains("changed", c) & F.lit(c in lt), F.concat(_marked(lv), F.col("sep"), _marked(rv)))
        if third is not None:
            conflicts.append(in_conflict(c))
            paired = F.when(conflicts[-1], F.concat(_marked(lv), F.col("mark"), _marked(tv), F.col("mark"), _marked(rv))).otherwise(
                paired.when(F.array_contains("changed", c), rv).otherwise(kept))
        else:
            paired = paired.otherwise(kept)
        cells.append(F.when(F.col("action") == HIDDEN, None).when(F.col("action") == "insert", rv).when(
            F.col("action") == "delete", lv).otherwise(paired).alias(c))
    shared_changed = F.exists("changed", lambda x: x.isin(*lt))
    tag = F.concat(F.when(F.coalesce("moved", F.lit(False)), ":").otherwise(""), (
        F.when(F.col("action") == "insert", "+++").when(F.col("action") == "delete", "---").when(F.col("action") == HIDDEN, HIDDEN)
        .when(F.col("action") == "update", F.when(shared_changed, F.col("sep")).otherwise("+")).otherwise("")))
    if conflicts:
        tag = F.when(F.array_contains(F.array(*conflicts), True), F.col("mark")).otherwise(tag)
    places = F.concat_ws(":", *[F.coalesce(F.col(p).cast("string"), F.lit("-")) for p in (L_POS, R_POS)])
    body = j.select((F.col("position") + 3).cast("long").alias("linha"), tag.alias(TAG), F.when(F.col("action") != HIDDEN, places).alias(POSITIONS), *cells)

    def kind(c: str) -> str:
        found = [types[c].simpleString() for types in (lt, rt) if c in types]
        return "->".join(dict.fromkeys(found))

    head_rows = [(1, TAG, POSITIONS, *cols), (2, "!", "", *heads.values()), (3, "@tipo", "", *map(kind, cols))]
    schema = T.StructType([T.StructField("linha", T.LongType()), *[T.StructField(c, T.StringType()) for c in (TAG, POSITIONS, *cols)]])
    return spark.createDataFrame(head_rows, schema).unionByName(body)


def _table_columns(flat: DataFrame) -> list[str]:
    return [c for c in flat.columns if c not in ("linha", TAG, POSITIONS)]


def split_head(flat: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Leading rows before the first data row (corner ``@@`` layout), and the data rows.

    The head is returned long: ``(linha, marca, coluna, valor)``.
    """
    first_data = flat.filter(F.col(TAG).isin(*DATA_TAGS) | F.col(TAG).isNull() | F.col(TAG).rlike(UPDATE_TAG)).agg(F.min("linha").alias("__first"))
    tagged = flat.crossJoin(F.broadcast(first_data))
    head = tagged.filter(F.col("__first").isNull() | (F.col("linha") < F.col("__first"))).drop("__first")
    data = tagged.filter(F.col("__first").isNotNull() & (F.col("linha") >= F.col("__first"))).drop("__first")
    cols = _table_columns(flat)
    long = head.select("linha", F.col(TAG).alias("marca"), F.inline(F.array(*[
        F.struct(F.lit(c).alias("coluna"), F.col(f"`{c}`").alias("valor")) for c in cols
    ])))
    return long, data


def _before_after(c: str) -> tuple[Column, Column, Column]:
    """Whether a data row's cell changed, and its text before and after. An updated row's tag is the separator."""
    cell, sep = F.col(f"`{c}`"), F.ltrim(F.col(TAG), F.lit(":"))
    at = F.when(F.col(TAG).rlike(UPDATE_TAG), F.position(sep, cell)).otherwise(0)
    changed = F.coalesce(at > 0, F.lit(False))
    before, after = F.substring(cell, F.lit(1), at - 1), F.substring(cell, at + F.length(sep), F.length(cell))
    return changed, F.when(changed, unescape_null_text(before)).otherwise(cell), F.when(changed, unescape_null_text(after)).otherwise(cell)


def read_flat(flat: DataFrame) -> DataFrame:
    """Classify every cell of the data rows: ``(linha, acao, movida, coluna, classe, antes, depois)``."""
    head, data = split_head(flat)
    # The head holds one cell per column, so it is small.
    added = [r["coluna"] for r in head.filter((F.col("marca") == "!") & (F.col("valor") == "+++")).collect()]
    tag = F.ltrim(F.col(TAG), F.lit(":"))
    action = (
        F.when(tag == "+++", "insert").when(tag == "---", "delete").when((tag == "+") | tag.rlike(UPDATE_TAG), "update").otherwise("same")
    )

    def cell(c: str) -> Column:
        changed, before, after = _before_after(c)
        only_new = F.lit(c in added)
        kind = (
            F.when(changed, "changed").when(tag == "+++", "inserted").when(tag == "---", "deleted")
            .when(only_new & F.col(f"`{c}`").isNotNull() & (action == "update"), "added").otherwise("unchanged")
        )
        return F.struct(F.lit(c).alias("coluna"), kind.alias("classe"), F.when((tag != "+++") & ~only_new, before).alias("antes"),
                        F.when(tag != "---", after).alias("depois"))

    cells = F.array(*[cell(c) for c in _table_columns(flat)])
    return data.filter(F.col(TAG) != HIDDEN).select("linha", action.alias("acao"), F.startswith(TAG, F.lit(":")).alias("movida"), F.inline(cells))


class FlatColumns:
    """What a layout's leading rows say about the columns: their old names, and old and new types."""

    def __init__(self, head: DataFrame):
        rows = {(r["marca"], r["coluna"]): r["valor"] or "" for r in head.collect()}
        self.old: dict[str, str] = {}
        self.new: dict[str, T.DataType] = {}
        for (tag, column), mark in rows.items():
            if tag != "!":
                continue
            mark = mark.removeprefix(":")
            if mark != "+++":
                self.old[column] = mark[1:-1] if mark.startswith("(") else column
            if mark != "---":
                self.new[column] = T.DataType.fromDDL(rows["@tipo", column].split("->")[-1])


def _digest(cells: list[Column]) -> Column:
    """A row's cells, none of them null, as one short value to compare, however long their texts are."""
    return F.unhex(F.sha2(F.concat(*[part for c in cells for part in (F.octet_length(c).cast("string"), F.lit(":"), c)]), 256))


def apply_flat(target: DataFrame, flat: DataFrame, pos: str, number: str) -> tuple[DataFrame, DataFrame]:
    """Apply a diff in the flat layout to the old version: (the new version, lines that match no row).

    A line belongs to the row at its old position if that row holds the line's old values. Where positions have changed
    since, it belongs to the only row with those values. Lines without such a row change nothing. Rows that no line
    shows keep their order and come before the next shown row that did not move. ``number`` counts the result's rows.
    """
    head, data = split_head(flat)
    columns = FlatColumns(head)
    parts = {c: _before_after(c) for c in _table_columns(flat)}
    before = [_marked(parts[c][1]) for c in columns.old]
    lines = storage.cut_lineage(data.filter(F.col(TAG) != HIDDEN).select(
        "linha", F.ltrim(F.col(TAG), F.lit(":")).alias("tag"), F.startswith(TAG, F.lit(":")).alias("moved"),
        F.split(POSITIONS, ":")[0].try_cast("long").alias("at"), F.array(*before).alias("values"), _digest(before).alias("digest"),
        *[typed_value(parts[c][2], t).alias(f"n__{c}") for c, t in columns.new.items()],
    ))
    types = {f.name: f.dataType for f in target.schema.fields}
    held = target.select(F.col(pos).alias("row"), _digest([_marked(cell_text(F.col(c), types[c])) for c in columns.old.values()]).alias("held"))
    old = lines.filter("tag <> '+++'")
    sought = storage.cut_lineage(old.join(row_sized(held), (F.col("at") == F.col("row")) & (F.col("digest") == F.col("held")), "left").select(
        "linha", "digest", "row"))
    placed, lost = sought.filter("row IS NOT NULL").select("linha", "row"), sought.filter("row IS NULL")
    if not lost.isEmpty():
        # The others look for the only row left with their values.
        alone = lost.groupBy("digest").agg(F.min("linha").alias("linha"), F.count(F.lit(1)).alias("n")).filter("n = 1")
        free = held.join(row_sized(placed), "row", "left_anti").groupBy("held").agg(F.min("row").alias("row"), F.count(F.lit(1)).alias("m"))
        found = alone.join(row_sized(free.filter("m = 1")), F.col("digest") == F.col("held")).select("linha", "row")
        placed = storage.cut_lineage(placed.unionByName(found))
    unmatched = old.select("linha", "at", "values").join(row_sized(placed), "linha", "left_anti")

    shown = lines.join(row_sized(placed), "linha", "left").filter("tag = '+++' OR (tag <> '---' AND row IS NOT NULL)")
    anchors = shown.filter("row IS NOT NULL AND NOT moved").select("row", "linha")
    hidden = target.select(F.col(pos).alias("row")).join(row_sized(placed), "row", "left_anti")
    # Unmoved rows stand in the same order in both versions.
    slots = suffix_min(anchors.unionByName(hidden.withColumn("linha", F.lit(None).cast("long"))), "row", "linha", "next")
    slots = slots.filter("linha IS NULL").select("row", F.coalesce("next", F.lit(2**62)).alias("next"))

    def kept(c: str, t: T.DataType) -> Column:
        return F.col(columns.old[c]).cast(t).alias(c) if c in columns.old else F.lit(None).cast(t).alias(c)

    between = target.join(row_sized(slots), target[pos] == slots["row"]).select(
        F.col("next").alias("__line"), F.lit(0).alias("__shown"), F.col("row").alias("__row"), *[kept(c, t) for c, t in columns.new.items()])
    listed = shown.select(F.col("linha").alias("__line"), F.lit(1).alias("__shown"), F.lit(0).cast("long").alias("__row"),
                          *[F.col(f"n__{c}").alias(c) for c in columns.new])
    ordered = number_in_order(between.unionByName(listed), ["__line", "__shown", "__row"], number)
    return ordered.select(number, *columns.new), unmatched

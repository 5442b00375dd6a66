"""Jobs that export a registry diff for people or other tools, and read it back."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regtidy import storage
from regtidy.functions.cells import cell_text
from regtidy.operators import align as A
from regtidy.operators.flat import TAG, THIRD_POS, apply_flat, flat_layout, read_flat, split_head
from regtidy.operators.order import context_rows, display_order, moved_rows
from regtidy.operators.sequence import position_key, row_sized
from regtidy.plans.registry_diff import KEY, POS, _versions, registry_changes, renamed_columns
from regtidy.sources import deliveries
from regtidy.sources.delimited import SEPARATORS, write_ordered_table

log = logging.getLogger(__name__)


def _text_map(df: DataFrame, exclude=(POS,)):
    return F.create_map(*[x for f in df.schema.fields if f.name not in exclude
                          for x in (F.lit(f.name), cell_text(F.col(f.name), f.dataType))])


def changed_cells(pai: DataFrame, rem: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per changed cell of updated rows: ``(l_pos, r_pos, column, before, after)`` as text."""
    upd = changes.filter(F.col("action") == "update").select(A.L_POS, A.R_POS, "changed")
    lm = pai.select(F.col(POS).alias("__lp"), _text_map(pai).alias("__lv"))
    rm = rem.select(F.col(POS).alias("__rp"), _text_map(rem).alias("__rv"))
    j = upd.join(row_sized(lm), upd[A.L_POS] == lm["__lp"]).join(row_sized(rm), upd[A.R_POS] == rm["__rp"])
    return j.select(A.L_POS, A.R_POS, F.explode("changed").alias("column"), "__lv", "__rv").select(
        A.L_POS, A.R_POS, "column",
        F.struct(F.element_at("__lv", F.col("column")).alias("before"),
                 F.element_at("__rv", F.col("column")).alias("after")).alias("cell"),
    )


def export_diff_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each changed cell of the parent -> remote diff as a before/after pair of texts."""
    pai, rem = _versions(spark, data_dir, "pai", "remoto")
    cells = changed_cells(pai, rem, registry_changes(pai, rem))
    return cells.select(F.col(A.L_POS).alias("l_ordem"), F.col(A.R_POS).alias("r_ordem"),
                        F.col("column").alias("coluna"), F.col("cell").alias("celula"))


def longest_run(tables: Sequence[DataFrame], pattern: str, none: int) -> DataFrame:
    """One row ``m``: the most characters that the group of ``pattern`` takes in any cell, ``none`` if no cell matches."""
    longest = None
    for t in tables:
        runs = F.greatest(F.lit(none), F.lit(none), *[
            F.array_max(F.transform(F.regexp_extract_all(F.col(c).cast("string"), F.lit(pattern), 1), lambda s: F.length(s))) for c in t.columns])
        part = t.agg(F.max(runs).alias("m"))
        longest = part if longest is None else longest.unionByName(part)
    return longest.agg(F.coalesce(F.max("m"), F.lit(none)).alias("m"))


def separator_for(*tables: DataFrame) -> DataFrame:
    """'->' lengthened with dashes until no non-null cell of the tables contains it."""
    return longest_run(tables, "(-+)>", 0).select(F.concat(F.repeat(F.lit("-"), F.col("m") + 1), F.lit(">")).alias("separador"))


def choose_separator(spark: SparkSession, data_dir: str) -> DataFrame:
    """The update separator for a text diff of parent and remote."""
    pai, rem = _versions(spark, data_dir, "pai", "remoto")
    return separator_for(pai, rem)


def diff_prune_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which remote columns a compact diff keeps: the key, changed columns and their neighbours."""
    pai, rem = _versions(spark, data_dir, "pai", "remoto")
    changed = registry_changes(pai, rem).filter(F.col("action") == "update").select(
        F.explode("changed").alias("c")
    ).distinct().unionByName(spark.createDataFrame([(KEY,)], "c string"))
    cols = rem.columns
    pos = spark.createDataFrame([(c, i + 1) for i, c in enumerate(cols)], "coluna string, r_pos int")
    hit = changed.join(F.broadcast(pos), changed["c"] == pos["coluna"]).select(F.col("r_pos").alias("__p"))
    near = hit.select(F.explode(F.array(F.col("__p") - 1, F.col("__p"), F.col("__p") + 1)).alias("__n")).distinct()
    return pos.join(near, pos["r_pos"] == near["__n"], "left").select("coluna", "r_pos", F.col("__n").isNotNull().alias("mantida"))


def _shown_changes(pai: DataFrame, rem: DataFrame) -> DataFrame:
    """The changes between two versions in display order, moved rows among them, with one unchanged row on each side."""
    # Positions name the rows from here on, so their ids don't travel through the ordering.
    changes = storage.cut_lineage(registry_changes(pai, rem).drop(KEY))
    moved = moved_rows(changes).filter("moved").select(F.col(A.L_POS).alias("__ml"), "moved")
    marked = changes.join(row_sized(moved), position_key(changes[A.L_POS], changes[A.R_POS]) == position_key(moved["__ml"]), "left").drop("__ml")
    action = F.when((F.col("action") == "same") & F.col("moved"), F.lit("move")).otherwise(F.col("action"))
    return context_rows(storage.cut_lineage(display_order(marked.withColumn("action", action), "position")), "position", "action", 1)


def flat_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """The parent -> remote diff in the flat layout, stored once for all who read it."""
    pai, rem = _versions(spark, data_dir, "pai", "remoto")
    renames = {a: b for a, b, _ in renamed_columns(pai, rem)}
    pai = pai.withColumnsRenamed(renames)
    marks = separator_for(pai, rem).select(F.col("separador").alias("sep"))
    return storage.cut_lineage(flat_layout(pai, rem, _shown_changes(pai, rem), POS, marks, renames))


def write_flat_diff(flat: DataFrame, path: str, fmt: str = "csv") -> None:
    """Write a flat diff layout as delimited text: line numbers first, the ``@@`` row as each file's header line."""
    lines = flat.withColumn("__order", F.col("linha")).withColumn("linha", F.col("linha").cast("string"))
    header = lines.filter(F.col(TAG) == TAG).withColumn("linha", F.lit("linha"))
    write_ordered_table(lines.filter(F.col(TAG) != TAG), path, "__order", header.drop("__order"), fmt)


def read_flat_diff(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    """Read a written flat diff back into the layout, whatever the order and names of its files."""
    files = deliveries.text_files(spark, path)
    recs = files.select(deliveries.split_records(F.col("conteudo"), SEPARATORS[fmt]).alias("__recs"))
    header = recs.select(F.transform(deliveries.split_fields(F.element_at("__recs", 1), SEPARATORS[fmt]),
                                     deliveries.field_value).alias("h")).first()["h"]
    good, _ = deliveries.parse_delimited(files, fmt, tuple(header))
    body = good.select(F.col("linha").cast("long").alias("linha"), *[F.col(f"`{h}`") for h in header[1:]])
    return spark.createDataFrame([(1, *header[1:])], body.schema).unionByName(body)


def export_diff_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the parent -> remote diff in the flat text layout and return the layout as written.

    Header, schema and type rows come first, then data rows in display order;
    the files are CSV with the layout's own ``@@`` row as header line.
    """
    path = storage.new_output_folder(spark, "diff_plano")
    write_flat_diff(flat_diff(spark, data_dir), path)
    return read_flat_diff(spark, path)


def apply_written_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the newer registry from the parent and the written text of the diff alone."""
    pai, = _versions(spark, data_dir, "pai")
    rows, unmatched = apply_flat(pai, storage.cut_lineage(export_diff_table(spark, data_dir)), POS, "posicao")
    n = unmatched.count()
    if n:
        log.warning("%d lines of the diff match no row and change nothing", n)
    return rows


def three_way_layout(pai: DataFrame, loc: DataFrame, rem: DataFrame) -> DataFrame:
    """The parent -> remote diff in the flat layout, showing local's values and marking what both changed differently."""
    renames = {a: b for a, b, _ in renamed_columns(pai, rem)}
    tables = [t.withColumnsRenamed(renames) for t in (pai, loc)] + [rem]
    partners = A.align_three_way(*tables, [KEY], POS).filter(F.col(A.P_POS).isNotNull() & F.col(A.L_POS).isNotNull()).select(
        F.col(A.P_POS).alias("__pp"), F.col(A.L_POS).alias(THIRD_POS))
    shown = _shown_changes(tables[0], rem)
    shown = shown.join(row_sized(partners), position_key(shown[A.L_POS], shown[A.R_POS], shown["position"]) == position_key(partners["__pp"]), "left").drop("__pp")
    marks = separator_for(*tables).crossJoin(longest_run(tables, "(-*)!", -1)).select(
        F.col("separador").alias("sep"), F.concat(F.repeat(F.lit("-"), F.col("m") + 1), F.lit("!"), "separador").alias("mark"))
    return flat_layout(tables[0], rem, shown, POS, marks, renames, tables[1])


def export_diff_three_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write remote's changes in the flat layout, conflicts with local marked, and return the lines as written."""
    path = storage.new_output_folder(spark, "diff_tres_versoes")
    write_flat_diff(storage.cut_lineage(three_way_layout(*_versions(spark, data_dir, "pai", "local", "remoto"))), path)
    flat = read_flat_diff(spark, path)
    return flat.select("linha", F.array(*[F.col(f"`{c}`") for c in flat.columns if c != "linha"]).alias("celulas"))


def import_diff_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the written flat text of the parent -> remote diff back into classified cells."""
    return read_flat(export_diff_table(spark, data_dir))


def split_metadata_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leading property rows of the flat diff layout, one row per (row, column)."""
    head, _ = split_head(flat_diff(spark, data_dir))
    return head

"""Jobs comparing versions of the registry extract (parent, local and remote copies).

Rows pair by patient id (null-safe) only when the id occurs exactly once on each
side; the position column ``ordem`` identifies rows. Result columns use the
registry's Portuguese names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regtidy import storage
from regtidy.operators import align as A
from regtidy.operators import compare as C
from regtidy.operators import diff as D
from regtidy.operators.sequence import position_key, row_sized
from regtidy.operators.skew import attach_key_facts
from regtidy.sources.registry import read_registry

KEY = "id_paciente"
POS = "ordem"
TOLERANCE = 0.01
IGNORED_COLUMNS = ("updated_at", "observacao")
ALLOWED_ACTIONS = ("update", "delete")
TABLE_PAIRS = ("cadastro_pai:cadastro_local", "cadastro_pai:cadastro_remoto")


def _versions(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_registry(spark, data_dir, n) for n in names]


def _as_ordem(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed(A.L_POS, "l_ordem").withColumnRenamed(A.R_POS, "r_ordem")


def _diff_out(changes: DataFrame) -> DataFrame:
    return changes.select(
        F.col(KEY), F.col(A.L_POS).alias("l_ordem"), F.col(A.R_POS).alias("r_ordem"),
        F.col("action").alias("acao"), F.col("changed").alias("alteradas"),
    )


def registry_changes(left: DataFrame, right: DataFrame, **kw) -> DataFrame:
    return D.diff_rows(left, right, [KEY], POS, **kw)


def align_rows_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair parent and remote rows whose id occurs exactly once on each side; list the rest unpaired."""
    pai, rem = _versions(spark, data_dir, "pai", "remoto")
    return _as_ordem(A.align_by_key(pai, rem, [KEY], POS))


def align_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair rows of repeated ids by occurrence order (k-th with k-th, in position order)."""
    pai, rem = _versions(spark, data_dir, "pai", "remoto")
    return _as_ordem(A.pair_repeated_keys(pai, rem, [KEY], POS))


def align_three_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line up each parent row with its local and remote versions, then the inserts of each side."""
    pai, loc, rem = _versions(spark, data_dir, "pai", "local", "remoto")
    out = A.align_three_way(pai, loc, rem, [KEY], POS)
    return out.select(KEY, F.col(A.P_POS).alias("p_ordem"), F.col(A.L_POS).alias("l_ordem"), F.col(A.R_POS).alias("r_ordem"))


def diff_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each parent/remote row as insert, delete, update or same and name the changed cells."""
    pai, rem = _versions(spark, data_dir, "pai", "remoto")
    return _diff_out(registry_changes(pai, rem))


def diff_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of change counters for the parent -> remote diff."""
    pai, rem = _versions(spark, data_dir, "pai", "remoto")
    counts = D.summarize(registry_changes(pai, rem))
    sizes = pai.agg(F.count(F.lit(1)).alias("n_esquerda")).crossJoin(rem.agg(F.count(F.lit(1)).alias("n_direita")))
    schema_differs = not C.same_schema(pai, rem)
    out = counts.crossJoin(sizes)
    return out.select(
        "n_insert", "n_delete", "n_update", "n_same", "col_updates", "n_esquerda", "n_direita",
        (F.lit(schema_differs) | (F.col("n_insert") + F.col("n_delete") + F.col("n_update") > 0)).alias("different"),
    )


def diff_tolerant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff ignoring outer whitespace, case (keys included) and numeric differences below the tolerance."""
    pai, rem = _versions(spark, data_dir, "pai", "remoto")
    nk = "__norm_key"
    lk = pai.withColumn(nk, D.normalize_text(F.col(KEY)))
    rk = rem.withColumn(nk, D.normalize_text(F.col(KEY)))
    alignment = A.align_by_key(lk, rk, [nk], POS)
    changes = D.diff_rows(lk, rk, [nk], POS, ignore=[KEY, nk], equal=D.tolerant_equal_fn(TOLERANCE),
                          alignment=alignment, carry=[KEY])
    return _diff_out(changes)


def diff_ignore_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff leaving update times and free-text notes out of matching and output."""
    pai, rem = _versions(spark, data_dir, "pai", "remoto")
    return _diff_out(registry_changes(pai, rem, ignore=IGNORED_COLUMNS))


def diff_filter_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the updated and deleted rows of the parent -> remote diff."""
    return diff_tables(spark, data_dir).filter(F.col("acao").isin(*ALLOWED_ACTIONS))


def diff_stored_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inserted, deleted and updated rows of two stored tables, keyed by id.

    Inserted: remote rows whose id never occurs in the parent; deleted: the
    reverse; updated: differing pairs of ids unique on both sides.
    """
    pai, rem = _versions(spark, data_dir, "pai", "remoto")
    stats = storage.cut_lineage(A.key_stats(pai, rem, [KEY], POS).withColumn("__w", F.col("n_left") + F.col("n_right")))
    facts = stats.select(KEY, "n_left", "n_right", "__w")
    ins = attach_key_facts(rem.select(KEY, F.col(POS).alias("r_ordem")), facts, [KEY], "__w").filter(
        F.col("n_left") == 0).select(F.lit("insert").alias("acao"), KEY, F.lit(None).cast("long").alias("l_ordem"), "r_ordem")
    dele = attach_key_facts(pai.select(KEY, F.col(POS).alias("l_ordem")), facts, [KEY], "__w").filter(
        F.col("n_right") == 0).select(F.lit("delete").alias("acao"), KEY, "l_ordem", F.lit(None).cast("long").alias("r_ordem"))
    upd = _diff_out(registry_changes(pai, rem)).filter(F.col("acao") == "update").select("acao", KEY, "l_ordem", "r_ordem")
    return upd.unionByName(ins).unionByName(dele)


def tables_equal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass/fail equality of parent and local: same columns, same multiset of rows."""
    pai, loc = _versions(spark, data_dir, "pai", "local")
    cols_same = C.same_schema(pai, loc)
    rows_same = C.same_rows(pai, loc)
    return rows_same.select(
        F.lit(cols_same).alias("mesmas_colunas"), F.col("same").alias("mesmas_linhas"),
        (F.lit(cols_same) & F.col("same")).alias("iguais"),
    )


def diff_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column additions, removals and moves, parent against local and against remote."""
    pai, loc, rem = _versions(spark, data_dir, "pai", "local", "remoto")
    a = C.schema_changes(spark, pai, loc).withColumn("versao", F.lit("local"))
    b = C.schema_changes(spark, pai, rem).withColumn("versao", F.lit("remoto"))
    return a.unionByName(b).select("versao", "coluna", "l_pos", "r_pos", "marca")


def diff_column_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type differences of columns present in both parent and remote."""
    pai, rem = _versions(spark, data_dir, "pai", "remoto")
    return C.property_changes(spark, pai, rem)


def renamed_column_scores(pai: DataFrame, rem: DataFrame) -> list[tuple[str, str, float]]:
    """Agreement of every (left-only, right-only) column pair over key-aligned rows."""
    lonly = [c for c in pai.columns if c not in rem.columns]
    ronly = [c for c in rem.columns if c not in pai.columns]
    candidates = [(a, b) for a in lonly for b in ronly]
    if not candidates:
        return []
    pairs = A.unique_pairs(pai, rem, [KEY], POS)
    lsel = pai.select(F.col(POS).alias("__lp"), *[F.col(a).alias(f"l__{a}") for a in lonly])
    rsel = rem.select(F.col(POS).alias("__rp"), *[F.col(b).alias(f"r__{b}") for b in ronly])
    paired = pairs.join(row_sized(lsel), pairs[A.L_POS] == lsel["__lp"]).join(row_sized(rsel), pairs[A.R_POS] == rsel["__rp"])
    # One row per candidate pair: bounded by the schema, not the data.
    return [(r["l_coluna"], r["r_coluna"], r["concordancia"]) for r in C.text_agreement(paired, candidates).collect()]


def renamed_columns(pai: DataFrame, rem: DataFrame) -> list[tuple[str, str, float]]:
    return C.greedy_pairs(renamed_column_scores(pai, rem), pai.columns, rem.columns, 0.5)


def match_renamed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect renamed columns by their agreement over key-aligned rows."""
    pai, rem = _versions(spark, data_dir, "pai", "remoto")
    return spark.createDataFrame(renamed_columns(pai, rem), "l_coluna string, r_coluna string, concordancia double")


def diff_table_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change counts for each old:new table pair."""
    from regtidy.operators.table_sets import diff_table_pairs
    from regtidy.sources.registry import read_table

    return diff_table_pairs(lambda name: read_table(spark, data_dir, name), TABLE_PAIRS, [KEY], POS)


def diff_with_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each diff row labelled 'l:r' with its positions, '-' for an absent side."""
    d = diff_tables(spark, data_dir)
    label = F.concat_ws(":", F.coalesce(F.col("l_ordem").cast("string"), F.lit("-")),
                        F.coalesce(F.col("r_ordem").cast("string"), F.lit("-")))
    return d.select("l_ordem", "r_ordem", "acao", label.alias("posicoes"))


def key_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the id identifies rows: top frequency, ids unique on both sides and their share."""
    pai, rem = _versions(spark, data_dir, "pai", "remoto")
    stats = A.key_stats(pai, rem, [KEY], POS)
    return stats.agg(
        F.max(F.greatest("n_left", "n_right")).alias("top_freq"),
        F.count_if((F.col("n_left") == 1) & (F.col("n_right") == 1)).alias("n_unicos"),
        F.sum("n_left").alias("__n"),
    ).select("top_freq", "n_unicos", (F.col("n_unicos") / F.col("__n")).cast("double").alias("qualidade"))


def rank_candidate_key_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five shared columns by distinct values in parent plus distinct values in remote."""
    pai, rem = _versions(spark, data_dir, "pai", "remoto")
    # One row per ranked column: bounded by the schema.
    ranked = A.rank_key_columns(pai, rem, [POS], 5)
    return spark.createDataFrame([(i + 1, c, n) for i, (c, n) in enumerate(ranked)], "posto int, coluna string, distintos bigint")


def align_rows_without_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair parent and remote rows without trusting the id, on ranked subsets of shared columns.

    Repeated rows, which no subset tells apart, pair by their place beside rows already paired.
    """
    pai, rem = _versions(spark, data_dir, "pai", "remoto")
    columns = A.matching_columns(pai, rem, POS)
    out = A.pair_neighbours(A.align_without_key(pai, rem, POS, columns), pai, rem, POS, columns)
    ids_l = pai.select(F.col(POS).alias("__lp"), F.col(KEY).alias("__lid"))
    ids_r = rem.select(F.col(POS).alias("__rp"), F.col(KEY).alias("__rid"))
    j = out.join(row_sized(ids_l), position_key(out[A.L_POS], out[A.R_POS]) == position_key(ids_l["__lp"]), "left").join(
        row_sized(ids_r), position_key(F.col(A.R_POS), F.col(A.L_POS)) == position_key(ids_r["__rp"]), "left")
    return j.select(F.coalesce("__lid", "__rid").alias(KEY), F.col(A.L_POS).alias("l_ordem"),
                    F.col(A.R_POS).alias("r_ordem"), F.col("subset").alias("colunas"))

"""Row alignment between two versions of a table.

An alignment is a DataFrame of ``(key..., l_pos, r_pos)`` with one row per row of
either input: both positions for a pair, one null for an unpaired row. Positions
are the tables' own unique position column (``ordem`` in the registry).

Pairing by key is done with one aggregation per key (partial aggregation, so a
key holding a large share of the rows costs no more than any other); rows then
meet their partners through joins on the unique positions, which spread evenly
whatever the key skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regtidy import storage
from regtidy.operators.sequence import rank_within, row_sized, with_nearest
from regtidy.operators.skew import attach_key_facts

L_POS, R_POS, P_POS = "l_pos", "r_pos", "p_pos"


def key_stats(left: DataFrame, right: DataFrame, keys: list[str], pos: str) -> DataFrame:
    """Per key value (null is a value): row counts and smallest position on each side."""
    tagged = left.select(*keys, F.col(pos).alias("__p"), F.lit(True).alias("__left")).unionByName(
        right.select(*keys, F.col(pos).alias("__p"), F.lit(False).alias("__left"))
    )
    return tagged.groupBy(*keys).agg(
        F.count_if(F.col("__left")).alias("n_left"),
        F.count_if(~F.col("__left")).alias("n_right"),
        F.min(F.when(F.col("__left"), F.col("__p"))).alias("l_min"),
        F.min(F.when(~F.col("__left"), F.col("__p"))).alias("r_min"),
    )


def unique_pairs(left: DataFrame, right: DataFrame, keys: list[str], pos: str) -> DataFrame:
    """Pairs of rows whose key occurs exactly once on each side: ``(key..., l_pos, r_pos)``."""
    stats = key_stats(left, right, keys, pos)
    return stats.filter((F.col("n_left") == 1) & (F.col("n_right") == 1)).select(
        *keys, F.col("l_min").alias(L_POS), F.col("r_min").alias(R_POS)
    )


def _complete(pairs: DataFrame, left: DataFrame, right: DataFrame, keys: list[str], pos: str) -> DataFrame:
    """Every row of either side, with its partner's position when ``pairs`` pairs it.

    Left positions take their partner through a left join on the position; the
    result then meets the right positions in one full outer join on a surrogate:
    ``(True, partner)`` for a paired left row, ``(False, own position)`` for an
    unpaired one, ``(True, own position)`` for a right row. Unpaired rows thus
    never share a null join key (which would send them all to one task), and
    ``pairs`` is read once.
    """
    lp = left.select(*[F.col(k).alias(f"__lk_{k}") for k in keys], F.col(pos).alias(L_POS)).join(
        row_sized(pairs.select(F.col(L_POS).alias("__pl"), F.col(R_POS).alias("__pr"))), F.col(L_POS) == F.col("__pl"), "left"
    ).select(
        *[f"__lk_{k}" for k in keys], L_POS,
        F.when(F.col("__pr").isNotNull(), F.struct(F.lit(True).alias("p"), F.col("__pr").alias("v")))
        .otherwise(F.struct(F.lit(False).alias("p"), F.col(L_POS).alias("v"))).alias("__jl"),
    )
    rp = right.select(*[F.col(k).alias(f"__rk_{k}") for k in keys], F.col(pos).alias(R_POS)).withColumn(
        "__jr", F.struct(F.lit(True).alias("p"), F.col(R_POS).alias("v"))
    )
    full = lp.join(row_sized(rp), F.col("__jl") == F.col("__jr"), "full_outer")
    return full.select(
        *[F.when(F.col(L_POS).isNotNull(), F.col(f"__lk_{k}")).otherwise(F.col(f"__rk_{k}")).alias(k) for k in keys],
        F.col(L_POS), F.col(R_POS),
    )


def align_by_key(left: DataFrame, right: DataFrame, keys: list[str], pos: str) -> DataFrame:
    """Pair rows whose key occurs exactly once on each side; every other row stays unpaired."""
    return _complete(unique_pairs(left, right, keys, pos), left, right, keys, pos)


def pair_repeated_keys(left: DataFrame, right: DataFrame, keys: list[str], pos: str) -> DataFrame:
    """Pair rows of repeated keys by occurrence order.

    Considers keys occurring more than once on some side and at least once on
    each. The k-th row of a key on the left (in position order) pairs with the
    k-th on the right; extra occurrences stay unpaired. Occurrence numbers are
    computed without gathering a key into one task.
    """
    stats = key_stats(left, right, keys, pos).filter(
        ((F.col("n_left") > 1) | (F.col("n_right") > 1)) & (F.col("n_left") >= 1) & (F.col("n_right") >= 1)
    ).select(*keys, (F.col("n_left") + F.col("n_right")).alias("__w"))
    tagged = left.select(*keys, F.col(pos).alias("__p"), F.lit("L").alias("__side")).unionByName(
        right.select(*keys, F.col(pos).alias("__p"), F.lit("R").alias("__side"))
    )
    # Only rows of those keys are ranked; heavy keys are selected map-side (see skew.attach_key_facts).
    rows = attach_key_facts(tagged, stats, keys, "__w").drop("__w")
    chosen = rank_within(rows, keys + ["__side"], "__p", "__occ")
    lrows = chosen.filter(F.col("__side") == "L").select(
        *[F.col(k).alias(f"__l_{k}") for k in keys], F.col("__occ").alias("__locc"), F.col("__p").alias(L_POS))
    rrows = chosen.filter(F.col("__side") == "R").select(
        *[F.col(k).alias(f"__r_{k}") for k in keys], F.col("__occ").alias("__rocc"), F.col("__p").alias(R_POS))
    cond = None
    for k in keys:
        c = F.col(f"__l_{k}").eqNullSafe(F.col(f"__r_{k}"))
        cond = c if cond is None else cond & c
    joined = lrows.join(row_sized(rrows), cond & (F.col("__locc") == F.col("__rocc")), "full_outer")
    return joined.select(
        *[F.coalesce(F.col(f"__l_{k}"), F.col(f"__r_{k}")).alias(k) for k in keys], F.col(L_POS), F.col(R_POS)
    )


def align_three_way(parent: DataFrame, local: DataFrame, remote: DataFrame, keys: list[str], pos: str) -> DataFrame:
    """Line up parent, local and remote: ``(key..., p_pos, l_pos, r_pos)``.

    Parent-local and parent-remote are each paired by unique key. One row per
    parent row with its partners, then one per local-only and per remote-only
    row; local and remote inserts are never paired with each other. Both
    alignments meet in one full outer join on a surrogate key (parent position,
    or a tagged position for an insert), so each is computed and read once.
    """
    def tagged(al: DataFrame, side: int, prefix: str) -> DataFrame:
        return al.select(
            *[F.col(k).alias(f"{prefix}{k}") for k in keys],
            F.col(L_POS).alias(f"{prefix}p"), F.col(R_POS).alias(f"{prefix}o"),
            F.when(F.col(L_POS).isNotNull(), F.struct(F.lit(0).alias("s"), F.col(L_POS).alias("v")))
            .otherwise(F.struct(F.lit(side).alias("s"), F.col(R_POS).alias("v"))).alias(f"{prefix}j"),
        )

    pl = tagged(align_by_key(parent, local, keys, pos), 1, "__a_")
    pr = tagged(align_by_key(parent, remote, keys, pos), 2, "__b_")
    full = pl.join(row_sized(pr), F.col("__a_j") == F.col("__b_j"), "full_outer")
    return full.select(
        *[F.when(F.col("__a_j").isNotNull(), F.col(f"__a_{k}")).otherwise(F.col(f"__b_{k}")).alias(k) for k in keys],
        F.coalesce(F.col("__a_p"), F.col("__b_p")).alias(P_POS),
        F.col("__a_o").alias(L_POS),
        F.col("__b_o").alias(R_POS),
    )


def _first_match_wins(candidates: DataFrame) -> DataFrame:
    """Accept candidate pairs in subset order; a row already paired is never paired again.

    Equivalent to walking the subsets one by one, but done in rounds: a candidate
    whose subset is the earliest remaining one for both its rows is certainly
    accepted; candidates touching accepted rows are then dropped. The earliest
    candidate overall always qualifies, so every round makes progress.
    """
    accepted = candidates.limit(0)
    remaining = candidates
    while not remaining.isEmpty():
        ml = remaining.groupBy(F.col(L_POS).alias("__l")).agg(F.min("mask").alias("__ml"))
        mr = remaining.groupBy(F.col(R_POS).alias("__r")).agg(F.min("mask").alias("__mr"))
        now = remaining.join(row_sized(ml), F.col(L_POS) == F.col("__l")).join(row_sized(mr), F.col(R_POS) == F.col("__r")).filter(
            (F.col("mask") == F.col("__ml")) & (F.col("mask") == F.col("__mr"))
        ).select("mask", L_POS, R_POS)
        now = storage.cut_lineage(now)
        accepted = accepted.unionByName(now)
        remaining = remaining.join(row_sized(now.select(F.col(L_POS).alias("__al"))), F.col(L_POS) == F.col("__al"), "left_anti")
        remaining = remaining.join(row_sized(now.select(F.col(R_POS).alias("__ar"))), F.col(R_POS) == F.col("__ar"), "left_anti")
        remaining = storage.cut_lineage(remaining)
    return accepted


def rank_key_columns(left: DataFrame, right: DataFrame, exclude: list[str], top: int = 5) -> list[tuple[str, int]]:
    """Shared columns ranked by distinct values in ``left`` plus in ``right`` (null counts as a value).

    Ties go to the column earlier in ``left``. Counting is one unpivot and two
    aggregations per table; only the per-column totals reach the driver.
    """
    shared = [c for c in left.columns if c in right.columns and c not in exclude]

    def distinct_counts(df: DataFrame) -> DataFrame:
        cells = df.select(F.inline(F.array(*[
            F.struct(F.lit(c).alias("coluna"), F.col(c).cast("string").alias("v"), F.col(c).isNull().alias("z"))
            for c in shared
        ])))
        return cells.groupBy("coluna", "v", "z").agg(F.lit(1).alias("one")).groupBy("coluna").agg(
            F.count(F.lit(1)).alias("n"))

    totals = distinct_counts(left).unionByName(distinct_counts(right)).groupBy("coluna").agg(F.sum("n").alias("n"))
    counts = {r["coluna"]: int(r["n"]) for r in totals.collect()}
    ranked = sorted(shared, key=lambda c: (-counts.get(c, 0), shared.index(c)))
    return [(c, counts.get(c, 0)) for c in ranked[:top]]


def matching_columns(left: DataFrame, right: DataFrame, pos: str, max_columns: int = 5) -> list[str]:
    """The columns to match rows on without a key: all shared ones if they are few, else those with the most distinct values."""
    shared = [c for c in left.columns if c in right.columns and c != pos]
    return shared if len(shared) <= max_columns else [c for c, _ in rank_key_columns(left, right, [pos], max_columns)]


def align_without_key(left: DataFrame, right: DataFrame, pos: str, columns: list[str] | None = None,
                      max_columns: int = 5, skip_share: float = 0.1) -> DataFrame:
    """Pair rows without a trusted key by trying subsets of the best candidate columns.

    Columns: all shared ones when there are at most ``max_columns``, else the top
    ``max_columns`` by distinct values. Subsets are tried in binary counting order
    (bit i = i-th ranked column). A subset whose most frequent key covers
    ``skip_share`` or more of ``max(rows) + 21`` is skipped, unless it is the last
    and nothing was used. Within a subset, keys unique on both whole tables pair
    their rows; a row paired by an earlier subset is never re-paired.

    Returns ``(l_pos, r_pos, subset)`` for every row of either table.
    """
    spark = left.sparkSession
    columns = columns or matching_columns(left, right, pos, max_columns)
    k = len(columns)
    masks = list(range(1, 2 ** k))

    def keyed(df: DataFrame, side: str) -> DataFrame:
        # Keys travel as two independent 64-bit hashes, whatever the length of their text. Null is a value of its own.
        hashed = df.select(F.col(pos).alias("__p"), F.lit(side).alias("__s"), *[
            F.xxhash64(F.lit(seed), F.col(c).isNull(), F.col(c).cast("string")).alias(f"__h{seed}_{i}")
            for seed in (1, 2) for i, c in enumerate(columns)
        ])
        entries = F.array(*[
            F.struct(F.lit(m).alias("mask"), *[
                F.xxhash64(*[F.col(f"__h{seed}_{i}") for i in range(k) if m >> i & 1]).alias(f"key{seed}") for seed in (1, 2)
            ])
            for m in masks
        ])
        return hashed.select("__p", "__s", F.inline(entries))

    stats = keyed(left, "L").unionByName(keyed(right, "R")).groupBy("mask", "key1", "key2").agg(
        F.count_if(F.col("__s") == "L").alias("nl"), F.count_if(F.col("__s") == "R").alias("nr"),
        F.min(F.when(F.col("__s") == "L", F.col("__p"))).alias(L_POS),
        F.min(F.when(F.col("__s") == "R", F.col("__p"))).alias(R_POS),
    )
    stats = storage.cut_lineage(stats)
    # One row per subset (bounded by 2^max_columns); every subset sees each row once, so the
    # sums are the table heights.
    per_mask = stats.groupBy("mask").agg(
        F.max(F.greatest("nl", "nr")).alias("t"), F.sum("nl").alias("hl"), F.sum("nr").alias("hr")).collect()
    top = {r["mask"]: r["t"] for r in per_mask}
    height = max([max(r["hl"], r["hr"]) for r in per_mask] or [0]) + 1
    usable = [m for m in masks if top.get(m, 0) / (height + 20) < skip_share] or masks[-1:]
    candidates = stats.filter((F.col("nl") == 1) & (F.col("nr") == 1) & F.col("mask").isin(*usable)).select(
        "mask", L_POS, R_POS)
    accepted = _first_match_wins(storage.cut_lineage(candidates))
    names = spark.createDataFrame(
        [(m, "+".join(c for i, c in enumerate(columns) if m >> i & 1)) for m in masks], "mask int, subset string"
    )
    pairs = accepted.join(F.broadcast(names), "mask").select(L_POS, R_POS, "subset")
    lonly = left.select(F.col(pos).alias(L_POS)).join(row_sized(pairs.select(F.col(L_POS).alias("__x"))), F.col(L_POS) == F.col("__x"), "left_anti")
    ronly = right.select(F.col(pos).alias(R_POS)).join(row_sized(pairs.select(F.col(R_POS).alias("__y"))), F.col(R_POS) == F.col("__y"), "left_anti")
    none = F.lit(None)
    return pairs.unionByName(lonly.select(L_POS, none.cast("long").alias(R_POS), none.cast("string").alias("subset"))).unionByName(
        ronly.select(none.cast("long").alias(L_POS), R_POS, none.cast("string").alias("subset"))
    )


def pair_neighbours(aligned: DataFrame, left: DataFrame, right: DataFrame, pos: str, columns: list[str]) -> DataFrame:
    """Extend the pairs of ``align_without_key`` to rows around them, which no key could tell from their copies.

    Two unpaired rows pair if they are equal in ``columns`` and stand equally far behind the same pair, with no other
    pair between. What is left then pairs in the same way with rows equally far ahead of the same pair. The beginnings
    of both tables count as a pair, and so do their ends. ``subset`` names all ``columns`` for the new pairs.

    Distance and pair together single out one row on either side, so no group of equal rows ever meets in one task.
    """
    aligned = storage.cut_lineage(aligned)
    known = aligned.filter(F.col(L_POS).isNotNull() & F.col(R_POS).isNotNull())
    heights = aligned.agg(F.count(L_POS).alias(L_POS), F.count(R_POS).alias(R_POS)).first()
    cells = [part for c in columns for part in (F.col(c).isNull(), F.col(c).cast("string"))]

    def marked(side: DataFrame, own: str) -> DataFrame:
        """Every row's content, and its pair, if any. A pair goes by its left position."""
        rows = side.select(F.col(pos).alias(own), *[F.xxhash64(F.lit(seed), *cells).alias(f"content{seed}") for seed in (1, 2)])
        return storage.cut_lineage(rows.join(row_sized(known.select(own, F.col(L_POS).alias("pair"))), own, "left"))

    def unpaired(rows: DataFrame, own: str) -> DataFrame:
        """Rows without a partner, with the nearest pair and the distance to it on either hand."""
        near = with_nearest(rows, own, "pair", "n", "before", "after").filter(F.col("pair").isNull())
        return storage.cut_lineage(near.select(
            own, "content1", "content2",
            F.col("before.mark").alias("above"), (F.col("n") - F.coalesce("before.n", F.lit(0))).alias("down"),
            F.col("after.mark").alias("below"), (F.coalesce("after.n", F.lit(heights[own] + 1)) - F.col("n")).alias("up"),
        ))

    def meeting(lrows: DataFrame, rrows: DataFrame, pair: str, distance: str) -> DataFrame:
        same = [lrows[c].eqNullSafe(rrows[c]) for c in (pair, distance, "content1", "content2")]
        return storage.cut_lineage(lrows.join(row_sized(rrows), same).select(L_POS, R_POS))

    lrows, rrows = marked(left, L_POS), marked(right, R_POS)
    alone = lrows.unionByName(rrows, allowMissingColumns=True).filter(F.col("pair").isNull())
    if alone.groupBy("content1", "content2").agg(F.count(L_POS).alias("l"), F.count(R_POS).alias("r")).filter("l > 0 and r > 0").isEmpty():
        return aligned  # No unpaired row has an equal on the other side.
    lrows, rrows = unpaired(lrows, L_POS), unpaired(rrows, R_POS)
    found = []
    for pair, distance in (("above", "down"), ("below", "up")):
        new = meeting(lrows, rrows, pair, distance)
        lrows, rrows = lrows.join(row_sized(new), L_POS, "left_anti"), rrows.join(row_sized(new), R_POS, "left_anti")
        found.append(new.withColumn("subset", F.lit("+".join(columns))))
    alone = lrows.select(L_POS).unionByName(rrows.select(R_POS), allowMissingColumns=True)
    return known.unionByName(found[0]).unionByName(found[1]).unionByName(alone, allowMissingColumns=True)

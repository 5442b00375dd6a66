"""Joining per-key facts back onto rows when one key may hold a large share of rows.

A shuffle join sends every row of a key to one task. Keys heavier than
``hot_rows`` are therefore split off: there can be at most
``total_rows / hot_rows`` of them, a proven bound, so their facts are broadcast
and joined map-side; only the remaining light keys take the shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regtidy import storage
from regtidy.operators.sequence import row_sized


# A key with at least this many rows is handled map-side.
HOT_KEY_ROWS = 1_000_000


def attach_key_facts(rows: DataFrame, facts: DataFrame, keys: list[str], weight: str,
                     hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Inner-join ``facts`` (one row per key, with a row-count column ``weight``) onto ``rows``."""
    fact_cols = [c for c in facts.columns if c not in keys]
    # The facts feed three branches (hot join, hot anti-join, cold join): materialise them once.
    facts = storage.cut_lineage(facts)
    renamed = facts.select(*[F.col(k).alias(f"__f_{k}") for k in keys], *fact_cols)

    def on(df: DataFrame) -> "F.Column":
        cond = None
        for k in keys:
            c = F.col(k).eqNullSafe(F.col(f"__f_{k}"))
            cond = c if cond is None else cond & c
        return cond

    hot = renamed.filter(F.col(weight) >= hot_rows)
    cold = renamed.filter(F.col(weight) < hot_rows)
    out_cols = [F.col(c) for c in rows.columns] + [F.col(c) for c in fact_cols]
    hot_part = rows.join(F.broadcast(hot), on(hot), "inner").select(*out_cols)
    light_rows = rows.join(F.broadcast(hot.select(*[f"__f_{k}" for k in keys])), on(hot), "left_anti")
    cold_part = light_rows.join(row_sized(cold), on(cold), "inner").select(*out_cols)
    return hot_part.unionByName(cold_part)

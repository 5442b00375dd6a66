"""Upserting a change feed into a table, in event order per key.

Messages are ``(seq, key, action, changed_at, values)``. Within a key they apply
in ``(changed_at, seq)`` order, whatever order they arrived in. Instead of
replaying them one by one, the final state is computed with aggregations:

* the last delete of a key wipes its earlier history and its original rows;
* after it (or from the start), the key exists if it had rows and was never
  deleted, or from its first insert on;
* each column takes the value of the last applying message that lists it.

Every step is a per-key or per-(key, column) aggregation (partial, skew-safe)
or a join of one-row-per-key facts onto rows through ``skew.attach_key_facts``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regtidy import storage
from regtidy.functions.cells import typed_value
from regtidy.operators.skew import attach_key_facts

ACTIONS = ("insert", "update", "delete")


def normalize_messages(feed: DataFrame) -> DataFrame:
    """Drop redelivered messages (same seq) and normalise the action (trimmed, lower case)."""
    return feed.dropDuplicates(["seq"]).withColumn("action", F.lower(F.trim(F.col("acao"))))


def rejected_messages(feed: DataFrame) -> DataFrame:
    """Messages skipped because their action is not insert, update or delete."""
    msgs = normalize_messages(feed)
    return msgs.filter(F.col("action").isNull() | ~F.col("action").isin(*ACTIONS)).select("seq", "id_paciente", "acao")


def upsert_feed(target: DataFrame, feed: DataFrame, key: str, pos: str, stamp: str = "updated_at") -> DataFrame:
    """The table after applying every valid message of ``feed``; ``target`` keeps its schema."""
    types = {f.name: f.dataType for f in target.schema.fields}
    settable = [c for c in target.columns if c not in (key, pos)]
    msgs = storage.cut_lineage(normalize_messages(feed).filter(F.col("action").isin(*ACTIONS)).withColumn(
        "__o", F.struct(F.col("alterado_em"), F.col("seq"))
    ))
    k1 = msgs.groupBy(key).agg(
        F.max(F.when(F.col("action") == "delete", F.col("__o"))).alias("__last_del"),
        F.count(F.lit(1)).alias("__n"),
    )
    # Messages after the key's last delete (deletes themselves excluded).
    cand = storage.cut_lineage(attach_key_facts(msgs, k1, [key], "__n").filter(
        (F.col("action") != "delete") & (F.col("__last_del").isNull() | (F.col("__o") > F.col("__last_del")))
    ))
    k2 = cand.groupBy(key).agg(
        F.min(F.when(F.col("action") == "insert", F.col("__o"))).alias("__first_ins"),
        F.max_by(F.col("alterado_em"), F.col("__o")).alias("__last_at"),
    )
    existing = target.groupBy(F.col(key).alias("__tk")).agg(F.count(F.lit(1)).alias("__rows"))
    info = (
        k1.join(k2.withColumnRenamed(key, "__k2"), F.col(key).eqNullSafe(F.col("__k2")), "left")
        .join(existing, F.col(key).eqNullSafe(F.col("__tk")), "left")
        .select(key, "__last_del", "__first_ins", "__last_at", F.coalesce(F.col("__rows"), F.lit(0)).alias("__rows"))
        .withColumn("__base", F.col("__last_del").isNull() & (F.col("__rows") > 0))
        # Messages from __start on apply; null start means all of them (the key already existed).
        .withColumn("__start", F.when(F.col("__base"), F.lit(None)).otherwise(F.col("__first_ins")))
        .withColumn("__created", ~F.col("__base") & F.col("__first_ins").isNotNull())
    )
    info = storage.cut_lineage(info)
    cells = (
        cand.select(key, "__o", F.explode("valores").alias("__v"))
        .select(key, "__o", F.col("__v.coluna").alias("__c"), F.col("__v.valor").alias("__val"))
        .filter(F.col("__c").isin(*settable))
        .groupBy(key, "__c")
        .agg(F.max_by(F.col("__val"), F.col("__o")).alias("__val"), F.max(F.col("__o")).alias("__o"))
    )
    cells = cells.join(info.select(F.col(key).alias("__ik"), "__start", "__base", "__created"),
                       F.col(key).eqNullSafe(F.col("__ik"))).filter(
        F.col("__base") | (F.col("__created") & (F.col("__o") >= F.col("__start")))
    )
    sets = cells.groupBy(key).agg(F.map_from_entries(F.collect_list(F.struct("__c", "__val"))).alias("__set"))
    facts = (
        info.join(sets.withColumnRenamed(key, "__sk"), F.col(key).eqNullSafe(F.col("__sk")), "left")
        .select(key, "__last_del", "__base", "__created", "__last_at", "__set", "__rows")
    )
    facts = storage.cut_lineage(facts)
    # Existing rows: dropped after a delete, otherwise updated in place.
    row_facts = facts.filter(F.col("__rows") > 0).select(
        key, F.col("__last_del").isNotNull().alias("__gone"), "__set", "__last_at", "__rows"
    )
    weights = target.groupBy(F.col(key).alias("__wk")).agg(F.count(F.lit(1)).alias("__w"))
    row_facts = weights.join(row_facts, F.col("__wk").eqNullSafe(F.col(key)), "left").select(
        F.col("__wk").alias(key), F.coalesce(F.col("__gone"), F.lit(False)).alias("__gone"), "__set", "__last_at", "__w"
    )
    rows = attach_key_facts(target, row_facts, [key], "__w").filter(~F.col("__gone"))

    def value(c: str):
        if c == stamp:
            return F.coalesce(F.col("__last_at"), F.col(c)).alias(c)
        return F.when(F.map_contains_key(F.col("__set"), c), typed_value(F.col("__set")[c], types[c])).otherwise(F.col(c)).alias(c)

    kept = rows.select(*[value(c) if c not in (key, pos) else F.col(c) for c in target.columns])
    created = facts.filter(F.col("__created")).select(*[
        F.col(key) if c == key
        else F.lit(None).cast(types[c]).alias(c) if c == pos
        else F.col("__last_at").cast(types[c]).alias(c) if c == stamp
        else typed_value(F.col("__set")[c], types[c]).alias(c)
        for c in target.columns
    ])
    return kept.unionByName(created)

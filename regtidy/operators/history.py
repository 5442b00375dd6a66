"""Every past state of each row of a table that a change feed updates.

Messages apply in the same order and by the same rules as in ``feed.upsert_feed``.
A key's deletes cut its messages into lives: the first one belongs to the rows the
table already holds, if any; every other begins with an insert. Within a life each
column keeps its last value from message to message.

A key may hold a large share of all messages. So messages are dealt into ranges of
(key, time), running values are found within each range, and what crosses from one
range to the next travels through one summary row for each range and life.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regtidy import storage
from regtidy.functions.cells import typed_value
from regtidy.operators.feed import ACTIONS, normalize_messages
from regtidy.operators.skew import attach_key_facts

# Rows and states of one key that meet in one task, each.
CHUNK = 1000

_RANGE = "__range"


def _numbered_lives(feed: DataFrame, key: str, settable: list[str]) -> DataFrame:
    """Valid messages with the new values they set, their range, and ``life``: the deletes of their key before them."""
    def entries(column: str):
        return F.filter("valores", lambda v: v["coluna"] == column)

    given = [entries(c) for c in settable]
    # The last entry counts where a message names a column twice. A struct tells a set null from an unset column, and
    # where the value came from.
    values = [F.when(F.size(g) > 0, F.struct(F.element_at(g, -1)["valor"].alias("v"), "seq", "origem", "alterado_em")).alias(f"s__{c}") for g, c in zip(given, settable, strict=True)]
    msgs = normalize_messages(feed).filter(F.col("action").isin(*ACTIONS)).select(
        F.col(key).alias("k"), "action", F.col("alterado_em").alias("at"), "seq", *values)
    parts = int(feed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = storage.cut_lineage(msgs.repartitionByRange(parts, "k", "at", "seq").withColumn(_RANGE, F.spark_partition_id()))
    is_delete = F.when(F.col("action") == "delete", 1).otherwise(0)
    local = F.coalesce(F.sum(is_delete).over(earlier_in(["k", _RANGE], "at", "seq")), F.lit(0))
    before = dealt.groupBy("k", _RANGE).agg(F.sum(is_delete).alias("n")).select(
        "k", _RANGE, F.coalesce(F.sum("n").over(earlier_in(["k"], _RANGE)), F.lit(0)).alias("before"))
    return dealt.withColumn("life", local).join(before, ["k", _RANGE]).withColumn("life", F.col("life") + F.col("before")).drop("before")


def earlier_in(group: list[str], *order: str):
    """The rows of a group before the current one."""
    return Window.partitionBy(*group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)


def _states(msgs: DataFrame, held: DataFrame, settable: list[str]) -> DataFrame:
    """The messages that make a state, with all values that hold from then on, and when the state ends.

    held: keys that the table holds (k). ``of_table`` tells states of the table's own rows from those of inserted ones.
    """
    life = ["k", "life"]
    whole = Window.partitionBy(*life)
    order = F.struct("at", "seq")
    # One row for each range and life.
    facts = msgs.groupBy(*life, _RANGE).agg(
        F.min(F.when(F.col("action") == "insert", order)).alias("insert"), F.min(F.when(F.col("action") == "delete", F.col("at"))).alias("gone"))
    facts = facts.select(*life, _RANGE, F.min("insert").over(whole).alias("begins"), F.min("gone").over(whole).alias("gone"))
    facts = facts.join(held.select("k", F.lit(True).alias("held")), "k", "left").withColumn("of_table", F.col("held").isNotNull() & (F.col("life") == 0))
    known = F.array_contains(F.array(*[F.col(f"s__{c}").isNotNull() for c in settable]), True)
    applying = msgs.join(facts.drop("held"), [*life, _RANGE]).filter(F.col("action") != "delete").filter(
        F.when(F.col("of_table"), known).otherwise((order == F.col("begins")) | ((order > F.col("begins")) & known)))
    states = storage.cut_lineage(applying.drop("action", "begins"))
    here = Window.partitionBy(*life, _RANGE).orderBy("at", "seq")
    so_far = here.rowsBetween(Window.unboundedPreceding, 0)
    columns = [f"s__{c}" for c in settable]
    near = states.select("*", F.lead("at").over(here).alias("next"), *[F.last(c, True).over(so_far).alias(f"near__{c}") for c in columns])
    ends = states.groupBy(*life, _RANGE).agg(F.min("at").alias("first"), *[F.max_by(c, F.when(F.col(c).isNotNull(), order)).alias(c) for c in columns])
    across = ends.select(*life, _RANGE, F.lead("first").over(Window.partitionBy(*life).orderBy(_RANGE)).alias("far"),
                         *[F.last(c, True).over(earlier_in(life, _RANGE)).alias(f"far__{c}") for c in columns])
    return near.join(across, [*life, _RANGE]).select(
        "k", "life", "of_table", "seq", F.col("at").alias("from"), F.coalesce("next", "far", "gone").alias("to"),
        *[F.coalesce(f"near__{c}", f"far__{c}").alias(c) for c in columns])


def value_sources(target: DataFrame, feed: DataFrame, key: str, pos: str, stamp: str) -> DataFrame:
    """The message that last set each value of the updated table: (key, coluna, valor, perdido, seq, origem, alterado_em).

    Values that no message has set since the key's last delete have no row. ``perdido`` tells that the text was no value
    of the column's type and became null. Rows that share a key share their sources.
    """
    types = {f.name: f.dataType for f in target.schema.fields}
    settable = [c for c in target.columns if c not in (key, pos)]
    held = target.select(F.col(key).alias("k")).dropna().distinct()
    current = _states(storage.cut_lineage(_numbered_lives(feed, key, settable)), held, settable).filter(F.col("to").isNull())

    def source(c: str):
        lost = F.col(f"s__{c}.v").isNotNull() & typed_value(F.col(f"s__{c}.v"), types[c]).isNull()
        return F.when(F.col(f"s__{c}").isNotNull(), F.struct(F.lit(c).alias("coluna"), F.col(f"s__{c}.v").alias("valor"), lost.alias("perdido"),
                                                             f"s__{c}.seq", f"s__{c}.origem", f"s__{c}.alterado_em"))

    found = F.array_compact(F.array(*[source(c) for c in settable if c != stamp]))
    return current.select(F.col("k").alias(key), F.inline(found))


def feed_history(target: DataFrame, feed: DataFrame, key: str, pos: str, stamp: str, since: str, until: str) -> DataFrame:
    """All states of all rows: ``target``'s columns as they then stood, and ``since`` and ``until``.

    ``since`` is null for rows as ``target`` holds them, ``until`` for states that still hold. ``stamp`` shows when a
    change was made. States that end when they begin are left out.
    """
    types = {f.name: f.dataType for f in target.schema.fields}
    settable = [c for c in target.columns if c not in (key, pos)]
    sizes = target.groupBy(F.col(key).alias("k")).agg(F.count(F.lit(1)).alias("rows"))
    msgs = storage.cut_lineage(_numbered_lives(feed, key, settable))
    states = storage.cut_lineage(_states(msgs, sizes.dropna(), settable))

    # The table's rows, until their first change or the delete of their key.
    changes = states.filter("of_table").groupBy("k").agg(F.min("from").alias("changed"), F.count(F.lit(1)).alias("states"))
    deletes = msgs.filter("action = 'delete' AND life = 0").groupBy("k").agg(F.min("at").alias("gone"))
    facts = sizes.join(changes, "k", "left").join(deletes, "k", "left").select(
        F.col("k").alias(key), F.coalesce("changed", "gone").alias("__first"), F.coalesce("states", F.lit(0)).alias("__states"), F.col("rows").alias("__rows"))
    rows = storage.cut_lineage(attach_key_facts(target, facts, [key], "__rows"))
    original = rows.select(*target.columns, F.lit(None).cast(types[stamp]).alias(since), F.col("__first").alias(until))

    # Every row of a key meets every state, in squares of at most about CHUNK by CHUNK.
    def chunks(n: str):
        return F.sequence(F.lit(0).cast("long"), F.ceil(F.col(n) / CHUNK) - 1)

    def value(c: str):
        return F.when(F.col(f"s__{c}").isNotNull(), typed_value(F.col(f"s__{c}.v"), types[c]))

    def chunk(by: str, n: str):
        return F.pmod(F.xxhash64(by), F.ceil(F.col(n) / CHUNK))

    changed = rows.filter("__states > 0").withColumn("__b", F.explode(chunks("__states"))).withColumn("__a", chunk(pos, "__rows"))
    own = states.filter("of_table").join(changes.select("k", "states").join(sizes, "k"), "k")
    own = own.withColumn("__a", F.explode(chunks("rows"))).withColumn("__b", chunk("seq", "states"))
    later = changed.join(own, (F.col(key) == F.col("k")) & (changed["__a"] == own["__a"]) & (changed["__b"] == own["__b"])).select(
        *[F.col("from").alias(c) if c == stamp else F.col(c) if c in (key, pos)
          else F.when(F.col(f"s__{c}").isNotNull(), value(c)).otherwise(F.col(c)).alias(c) for c in target.columns],
        F.col("from").alias(since), F.col("to").alias(until))

    inserted = states.filter("NOT of_table").select(
        *[F.col("k").alias(c) if c == key else F.lit(None).cast(types[c]).alias(c) if c == pos
          else F.col("from").alias(c) if c == stamp else value(c).alias(c) for c in target.columns],
        F.col("from").alias(since), F.col("to").alias(until))
    return original.unionByName(later).unionByName(inserted).filter(F.col(until).isNull() | ~F.col(since).eqNullSafe(F.col(until)))

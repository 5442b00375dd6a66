"""Exact duplicates of long texts without comparing or moving whole texts.

Texts are cut into chunks where their content says so: a chunk ends at the first
sentence or line end after a least length. Equal stretches of text therefore give
equal chunks. Every distinct chunk gets an identifier, verified against all other
chunks of the table, and a text becomes its recipe, the ordered list of its
chunks' identifiers. Two texts are equal exactly when their recipes are.

Letters A to Z count as lower case; null texts count as empty, and empty texts
equal each other. Of equal texts the row with the largest key stays; of rows that
repeat key and text, one. A null key is smaller than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regtidy import storage
from regtidy.llm.rows import identity, leave_out

#: A chunk has 1,024 characters or more up to a sentence or line end, 8,192 at most, and the last may be shorter.
CHUNK = r"(?s).{1024,8191}?[.!?\n]|.{1,8192}"


def normalised(text: Column) -> Column:
    return F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def chunks(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))


def ambiguous_identifiers(texts: DataFrame) -> list[int]:
    """Chunk hashes that stand for more than one distinct chunk of column ``text``; nearly always none.

    Each distinct chunk is moved once and compared in full. With 10**11 chunks some hundred hashes are expected.
    """
    distinct = texts.select(F.explode(chunks(F.col("text"))).alias("chunk")).groupBy("chunk").agg(F.lit(1))
    hashes = distinct.select(F.xxhash64("chunk").alias("h")).groupBy("h").count()
    return [r[0] for r in hashes.where("count > 1").select("h").collect()]


def recipe(text: Column, ambiguous: list[int]) -> Column:
    """The identifiers of a text's chunks in order; an ambiguous hash gives way to the chunk's SHA-256 in four parts."""
    if not ambiguous:
        return F.transform(chunks(text), lambda chunk: F.xxhash64(chunk))

    def identifiers(chunk: Column) -> Column:
        digest = F.sha2(chunk, 256)
        parts = F.array(*[F.conv(F.substring(digest, 1 + 16 * i, 16), 16, -10).cast("long") for i in range(4)])
        return F.when(F.xxhash64(chunk).isin(ambiguous), parts).otherwise(F.array(F.xxhash64(chunk)))

    return F.flatten(F.transform(chunks(text), identifiers))


def equal_texts(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The group of equal texts of every row.

    Returns key, keep_id (key of the row that stays), group_size, kept, text_sha256 (of the normalised text) and
    identity (tells rows apart by key and text).
    """
    texts = docs.select(F.col(key).alias("key"), normalised(F.col(text)).alias("text"), identity(F.col(key), F.col(text)).alias("identity"))
    listed = storage.cut_lineage(
        texts.select(
            "key", "identity", F.monotonically_increasing_id().alias("row"), F.sha2("text", 256).alias("text_sha256"),
            recipe(F.col("text"), ambiguous_identifiers(texts)).alias("recipe"),
        )
    )
    place = F.struct(F.col("key").isNotNull().alias("known"), "key", "row")
    # Stored, so that the join deals rows out anew and Spark can split the rows of a large group over tasks.
    groups = storage.cut_lineage(listed.groupBy("recipe").agg(F.max(place).alias("last"), F.count("*").alias("group_size")))
    return listed.join(groups, "recipe").select(
        F.col("key").alias(key), F.col("last.key").alias("keep_id"), "group_size", (F.col("last.row") == F.col("row")).alias("kept"),
        "text_sha256", "identity",
    )


def keep_one_of_equal_texts(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row for each distinct text."""
    found = storage.cut_lineage(equal_texts(docs, key, text).where("group_size > 1").select("identity", "kept"))
    counted = found.groupBy("identity").agg(F.max("kept").alias("kept"), F.count("*").alias("n"))
    return leave_out(docs, counted.where("not kept").select("identity"), counted.where("kept and n > 1").select("identity"), key, text)

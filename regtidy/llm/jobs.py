"""Named corpus jobs over a folder of Parquet tables; each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regtidy.llm import (
    byte_bpe,
    divergence,
    exact_dedup,
    language,
    licenses,
    neighbours,
    order_minhash,
    packing,
    quality,
    repeated_spans,
    shards,
    simhash,
    toxicity,
    vector_codes,
)


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def _fold(key: str, folds: int):
    """A fixed split of the documents by key, for holding rows out."""
    return F.crc32(F.col(key).cast("string")) % folds


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones; the rest are held out."""
    docs = _documents(spark, data_dir)
    held_out = F.coalesce(_fold("doc_id", 4) == 2, F.lit(False))
    languages, table = language.learn_languages(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.language_of(F.col("text"), languages, table).alias("found"))
    return found.select(
        "doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score", "found.languages", "found.shares"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, by fingerprints that differ in at most three bits."""
    found = simhash.near_duplicates(_documents(spark, data_dir))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), F.col("component").alias("component_id"))


def token_round_trip(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Encode every document into byte-level BPE ids and decode them again, with digests of both.

    vocabulary: a rank file; by default the multilingual one in the folder that TOKENIZER_DIR names.
    """
    ranks = byte_bpe.load_ranks(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    decoded = byte_bpe.decode_ids(byte_bpe.encode_texts(_documents(spark, data_dir), ranks), ranks)
    return decoded.select(
        "doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal all documents into 16 shards of near-equal bytes, each document's size counting one more for its end."""
    text = F.coalesce("text", F.lit(""))
    sized = _documents(spark, data_dir).select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = shards.shard_by_size(sized, "size")
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def equal_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of the documents with equal texts stays, for every document."""
    return exact_dedup.equal_texts(_documents(spark, data_dir)).drop("identity")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and statements in every document."""
    found = licenses.scan_licences(_documents(spark, data_dir))
    base = F.array_sort(F.array_distinct(F.transform("places", lambda p: p["label"])))
    own = F.transform("detections", lambda d: d["label"])
    places = F.transform("places", lambda p: p["word"])
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"), F.array_min(places).alias("first_word"), F.array_max(places).alias("last_word"),
        F.array_join(base, ",").alias("base_labels"), F.array_join(F.array_sort(F.array_union(base, own)), ",").alias("labels"), "score",
    )


def _pieces(docs: DataFrame, tokenizer: str | None) -> DataFrame:
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return packing.tokenize(docs, file.read())


def packed_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """The place of every piece of all documents in sequences of 2,048 tokens, with a digest of its ids.

    tokenizer: a tokenizer's JSON file; by default the word-end vocabulary in the folder that TOKENIZER_DIR names.
    """
    pieces = _pieces(_documents(spark, data_dir), tokenizer)
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def pack_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """The token ids of every piece of the given documents, and its place in packed sequences."""
    return packing.pack(_pieces(docs, tokenizer))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document and a copy whose last half gives way to the beginning of the next document."""
    text = F.coalesce("text", F.lit(""))
    docs = _documents(spark, data_dir).select("doc_id", text.alias("text"), order_minhash.signature(text).alias("sig"))
    pairs = neighbours.with_next(docs, "doc_id", ["text", "sig"]).withColumn("n_chars", F.length("text").cast("long"))
    half = F.expr("int(n_chars div 2)")
    edited = pairs.select(
        "doc_id", "n_chars", "sig", F.col("next.sig").alias("next_sig"),
        F.concat(F.left("text", F.col("n_chars") - half), F.left("next.text", half)).alias("edited"),
    ).select("*", order_minhash.signature(F.col("edited")).alias("edited_sig"))
    return edited.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        order_minhash.fingerprint(F.col("sig")).alias("fingerprint"), order_minhash.fingerprint(F.col("edited_sig")).alias("edited_fingerprint"),
        order_minhash.likeness(F.col("sig"), F.col("edited_sig")).alias("near_edited"), order_minhash.likeness(F.col("sig"), F.col("next_sig")).alias("near_next"),
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without the passages that an earlier document or place already holds."""
    return repeated_spans.remove_repeated_passages(_documents(spark, data_dir)).select("doc_id", "text", "removed_sentences")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learned from four fifths of the labelled ones; the rest are held out."""
    docs, labels = _documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out = F.coalesce(_fold("doc_id", 5) == 0, F.lit(False))
    weights, bias = toxicity.learn_toxicity(docs.where(~held_out), labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity_of(F.col("text"), weights, bias).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, learned from four fifths of the labelled ones; the rest are held out.

    Documents count as good from a low score on, so that few good ones are lost.
    """
    docs, labels = _documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out = F.coalesce(_fold("doc_id", 5) == 0, F.lit(False))
    weights, bias = quality.learn_quality(docs.where(~held_out), labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality.quality_of(F.col("text"), weights, bias).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def source_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the sources of each language differ in their terms, and the terms that set each source apart."""
    found = divergence.source_divergence(_documents(spark, data_dir))
    return found.select(F.col("language").alias("lang"), "source", "part", "item", "value", "rank")


def vector_compression(spark: SparkSession, data_dir: str) -> DataFrame:
    """A four-byte code for every embedding, its squared error, and a digest of the codebooks."""
    coded, codebooks = vector_codes.compress(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return coded.select("vec_id", "code", "error", "label_error", F.lit(vector_codes.digest(codebooks)).alias("codebooks_sha256"))

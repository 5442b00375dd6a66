"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and returns a DataFrame. ``run`` writes
every stage's result as Parquet and hands the reread table to the next stage, so
a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regtidy import storage
from regtidy.llm import exact_dedup, jobs, language, repeated_spans, simhash
from regtidy.llm.textbatch import unused_name


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents without letters. Any text with a letter counts as one of the labelled languages and stays."""
    return language.keep_identified(docs)


def drop_equal_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each distinct text."""
    return exact_dedup.keep_one_of_equal_texts(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_one_of_each_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; documents of which nothing is left go."""
    removed = unused_name(docs, "removed")
    cut = repeated_spans.remove_repeated_passages(docs, removed=removed)
    left = cut.where((F.col(removed) == 0) | F.col("text").rlike(r"\S")).drop(removed)
    return left.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and place their token ids in training sequences."""
    return jobs.pack_documents(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", identify_language),
    ("equal_texts", drop_equal_texts),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the last result."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        path = f"{storage.new_output_folder(spark, 'corpus')}/{name}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

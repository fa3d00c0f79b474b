"""Prepare a text corpus for training: five stages over the documents table.

Each stage takes the rows its predecessor kept. ``run`` applies them in order
and writes every stage's result, so a lost executor never repeats a finished one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexspark.llm.common import with_row_ids, written
from lexspark.llm.decontamination import WINDOW, benchmark_matches
from lexspark.llm.exact_dedup import drop_copies
from lexspark.llm.language_id import drop_unknown, fit
from lexspark.llm.mixing import mixed_blocks
from lexspark.llm.ngram_join import drop_near_duplicates


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told, also those without a doc_id."""
    return drop_unknown(docs, fit(docs))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every exact text."""
    return drop_copies(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark of at least WINDOW (10)
    words. Shorter items are too common in clean text to tell a leak. Rows that
    share a doc_id, or have none, are judged one by one."""
    rows, row = with_row_ids(docs)
    texts = rows.select(F.col(row).alias("doc_id"), "text")
    _, phrases, _ = benchmark_matches(texts, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    long = phrases.filter(F.col("last") - F.col("first") + 1 >= WINDOW)
    hit = long.select(F.col("doc_id").alias("_gone")).distinct()
    return rows.join(hit, rows[row] == hit["_gone"], "left_anti").drop(row)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix the sources to their target weights, as blocks of text for training."""
    return mixed_blocks(docs)


STAGES = [
    ("language", keep_known_languages),
    ("exact copies", keep_one_copy),
    ("near copies", keep_one_near_copy),
    ("benchmark passages", drop_contaminated),
    ("mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

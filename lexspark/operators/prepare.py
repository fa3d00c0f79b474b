"""Build the labelled training words from loanword pairs.

Steps, in order: deduplicate pairs, keep the chosen classes, decode codes to
language names, number the names. A word with two donors keeps both rows; the
row identity is always the (word, code) pair.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CLASSES = ("eng", "fre", "ger")


def dedup_pairs(pairs: DataFrame) -> DataFrame:
    """Distinct ``(word, code)`` with where each first occurs.

    ``word, code, first_file, first_line, n_entries``; exact comparison.
    """
    agg = pairs.groupBy("word", "code").agg(
        F.min(F.struct("src_file", "entry_line")).alias("_f"),
        F.count(F.lit(1)).alias("n_entries"))
    return agg.select("word", "code", F.col("_f.src_file").alias("first_file"),
                      F.col("_f.entry_line").alias("first_line"), "n_entries")


def keep_classes(pairs: DataFrame, keep: Iterable[str] = DEFAULT_CLASSES) -> DataFrame:
    """Rows whose code is exactly one of ``keep``; everything else is dropped."""
    return pairs.where(F.col("code").isin(list(keep)))


def decode_language(pairs: DataFrame, names: DataFrame) -> DataFrame:
    """Add ``language``: the name of the exact code, or the code itself."""
    n = names.select("code", F.col("name").alias("_name"))
    j = pairs.join(n, "code", "left")
    return j.select(*pairs.columns, F.coalesce("_name", "code").alias("language"))


def encode_labels(words: DataFrame) -> DataFrame:
    """The label dictionary ``label, language``: distinct names numbered from
    0 in code-point order. The table has one row per class."""
    names = words.select("language").distinct()
    return names.select(
        (F.row_number().over(Window.orderBy("language")) - 1).cast("int").alias("label"), "language")


def preprocess(pairs: DataFrame, names: DataFrame, keep: Iterable[str] = DEFAULT_CLASSES
               ) -> tuple[DataFrame, DataFrame]:
    """Training words ``word, code, language, label`` and the class table."""
    distinct = pairs.select("word", "code").distinct()
    decoded = decode_language(keep_classes(distinct, keep), names)
    classes = encode_labels(decoded)
    labelled = decoded.join(classes, "language", "inner")
    return labelled.select("word", "code", "language", "label"), classes


def homographs(pairs: DataFrame) -> DataFrame:
    """Words attributed to two or more distinct codes.

    ``word, codes (sorted), n_entries``; the set of codes per word is small,
    and collected with a partial aggregate.
    """
    agg = pairs.groupBy("word").agg(
        F.sort_array(F.collect_set("code")).alias("codes"), F.count(F.lit(1)).alias("n_entries"))
    return agg.where(F.size("codes") >= 2)


def class_distribution(words: DataFrame) -> DataFrame:
    """``language, n``: training words per class."""
    return words.groupBy("language").agg(F.count(F.lit(1)).alias("n"))


def corpus_summary(pairs: DataFrame, words: DataFrame, split: DataFrame, n_features: int
                   ) -> DataFrame:
    """Rows, classes and features at each stage of preparation.

    ``stage, n_rows, n_classes, n_features`` for raw pairs, cleaned words and
    the train and test sides of the split.
    """
    raw = pairs.agg(F.lit("raw").alias("stage"), F.count(F.lit(1)).alias("n_rows"),
                    F.count_distinct("code").alias("n_classes"),
                    F.lit(None).cast("long").alias("n_features"))
    cleaned = words.agg(F.lit("cleaned").alias("stage"), F.count(F.lit(1)).alias("n_rows"),
                        F.count_distinct("label").alias("n_classes"),
                        F.lit(n_features).cast("long").alias("n_features"))
    sides = split.groupBy(F.col("split").alias("stage")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("label").alias("n_classes"),
        F.lit(n_features).cast("long").alias("n_features"))
    return raw.unionByName(cleaned).unionByName(sides)

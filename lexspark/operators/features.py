"""Character n-gram TF-IDF features.

Weights follow the smoothed, sublinear scheme

    w = (1 + ln tf) * (ln((1 + N) / (1 + df)) + 1),

then each row is divided by its L2 norm. Unknown n-grams are dropped before
the norm; a row left with none is a zero vector.

Partitioning: rows are placed by their key once, before the n-grams are
exploded, so the join to the (broadcast) vocabulary and the per-row norm run
without another shuffle. The n-grams of a row are counted within the row, so no
task holds a table of all its rows' n-grams.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexspark.functions.ngrams import char_wb_ngrams, counted
from lexspark.session import broadcast_if_small

# Bytes of a vocabulary row in a broadcast table: the n-gram, its number and idf.
TERM_BYTES = 64


@dataclass(frozen=True)
class NgramSpec:
    """Settings of the n-gram vectorizer."""

    min_n: int = 2
    max_n: int = 4
    min_df: int = 2


def term_counts(rows: DataFrame, key: list[str], text: str = "word",
                spec: NgramSpec = NgramSpec(), keep: list[str] | None = None) -> DataFrame:
    """``*key, *keep, ngram, tf``: one row per row key and distinct n-gram.

    ``rows`` holds one row per key. The keyed dedup places the rows by key
    (reusing an existing partitioning by the same key), so any later per-key
    step stays in place.
    """
    keep = keep or []
    parted = rows.select(*key, *keep, text).dropDuplicates(key)
    return parted.select(*key, *keep, F.inline(counted(char_wb_ngrams(text, spec.min_n, spec.max_n))))


def global_index(df: DataFrame, order_col: str, id_col: str) -> DataFrame:
    """Number the rows 0, 1, ... in ``order_col`` order, without gathering
    them into one partition: a range-partitioned sort, per-partition counts,
    and offsets from the (small) table of partition sizes."""
    tagged = df.orderBy(order_col).withColumn("_mid", F.monotonically_increasing_id())
    tagged = tagged.checkpoint(eager=True).withColumn("_p", F.shiftright("_mid", 33))
    sizes = tagged.groupBy("_p").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_p", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    # One row per partition of the sorted table: bounded by the partition count.
    out = tagged.join(F.broadcast(offsets), "_p", "left").withColumn(
        id_col, (F.col("_off") + F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))).cast("int"))
    return out.drop("_p", "_off", "_mid")


def fit_vocabulary(rows: DataFrame, key: list[str], text: str = "word",
                   spec: NgramSpec = NgramSpec()) -> tuple[DataFrame, int]:
    """Fit the vocabulary on ``rows``: ``ngram, feature_id, df, idf`` and N.

    df counts the rows containing the n-gram; n-grams with ``df < min_df`` are
    dropped; feature ids follow code-point order. An empty vocabulary is an
    error.
    """
    n_docs = rows.count()
    grams = rows.select(F.explode(F.array_distinct(char_wb_ngrams(text, spec.min_n, spec.max_n))).alias("ngram"))
    dfs = grams.groupBy("ngram").agg(F.count(F.lit(1)).alias("df")).where(F.col("df") >= spec.min_df)
    vocab = global_index(dfs, "ngram", "feature_id")
    vocab = vocab.select(
        "ngram", "feature_id", "df",
        (F.log((F.lit(1.0) + n_docs) / (F.lit(1.0) + F.col("df"))) + 1.0).alias("idf"))
    vocab = vocab.checkpoint(eager=True)
    if vocab.isEmpty():
        raise ValueError("empty vocabulary: no n-gram reaches the minimum document frequency")
    return vocab, n_docs


def tfidf(counts: DataFrame, vocab: DataFrame, key: list[str], keep: list[str] | None = None,
          vocab_rows: int | None = None) -> DataFrame:
    """L2-normalised TF-IDF weights ``*key, *keep, ngram, feature_id, weight`` from term
    counts; n-grams outside the vocabulary are dropped before the norm."""
    keep = keep or []
    v = broadcast_if_small(vocab.select("ngram", "feature_id", "idf"), TERM_BYTES, vocab_rows)
    raw = counts.join(v, "ngram", "inner").select(
        *key, *keep, "ngram", "feature_id", ((F.lit(1.0) + F.log(F.col("tf").cast("double"))) * F.col("idf")).alias("_w"))
    norm = F.sqrt(F.sum(F.col("_w") * F.col("_w")).over(Window.partitionBy(*key)))
    return raw.select(*key, *keep, "ngram", "feature_id", (F.col("_w") / norm).alias("weight"))


def class_profile(weights: DataFrame, words: DataFrame, top_n: int = 10) -> DataFrame:
    """Top n-grams per class by mean TF-IDF weight over the class's words.

    ``language, rank, ngram, mean_weight``; ties go to the lower n-gram in
    code-point order. The ranking is a per-class top-k, which Spark limits
    locally before the exchange.
    """
    sizes = words.groupBy("language").agg(F.count(F.lit(1)).alias("_n"))
    sums = weights.groupBy("language", "ngram").agg(F.sum("weight").alias("_s"))
    means = sums.join(F.broadcast(sizes), "language").select(
        "language", "ngram", (F.col("_s") / F.col("_n")).alias("mean_weight"))
    w = Window.partitionBy("language").orderBy(F.desc(F.round("mean_weight", 12)), F.asc("ngram"))
    ranked = means.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top_n)
    return ranked.select("language", F.col("rank").cast("int").alias("rank"), "ngram", "mean_weight")

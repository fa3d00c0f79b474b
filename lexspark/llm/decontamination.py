"""Find passages of a benchmark inside training documents.

The words of all documents that also occur in the benchmark are stored as
postings (term, document, position). Of every window of benchmark words, only
the rarest terms are looked up first. Their positions, less their offset in
the benchmark item, agree where a passage lies; those few alignments are then
checked word by word against the postings. Everything runs as joins and
aggregates, and no text leaves the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexspark.llm.common import checked_broadcast, written

WINDOW = 10
ANCHORS = 2
#: Anchors of an item count as near each other when their places differ by up to this many words.
SLACK = 5
_BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """The words of a text, A to Z lower-cased. The array always ends with an
    empty entry, and begins with one when the text begins with a break."""
    lower = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.split(F.concat(lower, F.lit(" ")), _BREAKS)


def item_terms(benchmark: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Vocabulary (word, term), in which the empty word is term 0, and the words
    of each item as (item_id, at, term, n) with n words in the item."""
    items = (benchmark.filter("item_id is not null").select("item_id", F.filter(words(F.col("text")), lambda w: w != "").alias("w"))
             .distinct().select("item_id", F.size("w").alias("n"), F.posexplode("w").alias("at", "word")))
    vocabulary = written(items.select("word").distinct().withColumn("term", F.monotonically_increasing_id() + 1), "vocabulary")
    return vocabulary, written(items.join(vocabulary, "word").select("item_id", "at", "term", "n"), "item-terms")


def postings(docs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """The positional index of ``docs``: doc_id, pos and term, for vocabulary
    words only. Term 0 marks the empty entries of ``words``."""
    empty = vocabulary.sparkSession.createDataFrame([("", 0)], "word string, term long")
    tokens = docs.filter("doc_id is not null").select("doc_id", F.posexplode(words(F.col("text"))).alias("pos", "word"))
    known = checked_broadcast(written(vocabulary.union(empty), "terms"), 40)
    return written(tokens.join(known, "word").select("doc_id", "pos", "term"), "postings")


def anchors(items: DataFrame, index: DataFrame, window: int = WINDOW) -> DataFrame:
    """The rarest ANCHORS places of every window of every item: item_id, at, term, need."""
    frequency = index.filter("term > 0").groupBy("term").agg(F.count("*").alias("df"))
    rated = items.join(frequency, "term", "left").fillna(0, ["df"])
    last = F.greatest(F.col("n") - window, F.lit(0))
    starts = F.sequence(F.greatest(F.col("at") - window + 1, F.lit(0)), F.least(F.col("at"), last))
    rank = F.row_number().over(Window.partitionBy("item_id", "start").orderBy("df", "at"))
    return (rated.withColumn("start", F.explode(starts)).withColumn("rank", rank).filter(F.col("rank") <= ANCHORS)
            .select("item_id", "at", "term", F.least("n", F.lit(ANCHORS)).alias("need")).distinct())


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Search ``docs`` (doc_id, text) for windows of ``window`` consecutive words
    of ``benchmark`` (item_id, text); a shorter item is one window.

    Returns three tables. Lengths: doc_id, n_words. Phrases: doc_id, item_id,
    first and last, the word positions of each exact match. Near: doc_id and
    item_id where at least half of an item's anchors stand close to their places
    relative to each other, whether or not a phrase matches.

    Null and empty texts have no words, and null items match nothing. Rows that
    share a doc_id are searched as one document, and rows without one are left
    out. Items that share an item_id are searched one by one. An empty table on
    either side gives no matches. Other columns are not read.
    """
    # Rows may share an item_id with different texts, so each is searched under a number of its own.
    rows = written(benchmark.filter("item_id is not null").select("item_id", "text").distinct()
                   .select("item_id", "text", F.monotonically_increasing_id().alias("row")), "benchmark-rows")
    owners = checked_broadcast(rows.select(F.col("row").alias("_row"), F.col("item_id").alias("_item")), 40)
    vocabulary, items = item_terms(rows.select(F.col("row").alias("item_id"), "text"))

    def named(found: DataFrame) -> DataFrame:
        return (found.join(owners, found["item_id"] == owners["_row"]).withColumn("item_id", F.col("_item"))
                .select(*found.columns).distinct())

    index = postings(docs, vocabulary)
    lengths = (index.filter("term = 0").groupBy("doc_id")
               .agg((F.max("pos") - F.when(F.min("pos") == 0, 1).otherwise(0)).cast("long").alias("n_words")))
    rare = written(anchors(items, index, window), "anchors")
    place = F.col("pos") - F.col("at")
    found = written(index.join(checked_broadcast(rare, 40), "term").select("doc_id", "item_id", "at", "need", place.alias("start")),
                    "alignments")
    aligned = (found.groupBy("doc_id", "item_id", "start").agg(F.count_distinct("at").alias("n"), F.max("need").alias("need"))
               .filter("n >= need").select("doc_id", "item_id", "start"))
    aligned = written(aligned, "candidates")
    there = index.join(checked_broadcast(written(aligned.select("doc_id").distinct(), "candidate-docs"), 16), "doc_id", "left_semi")
    wanted = aligned.join(items, "item_id").select("doc_id", "item_id", "start", "at", "n", "term", (F.col("start") + F.col("at")).alias("pos"))
    same = wanted.join(there.distinct(), ["doc_id", "pos", "term"])
    alignment = ["doc_id", "item_id", "start"]
    run = F.col("at") - F.row_number().over(Window.partitionBy(*alignment).orderBy("at"))
    phrases = (same.withColumn("run", run).groupBy(*alignment, "run", "n").agg(F.min("pos").alias("first"), F.max("pos").alias("last"))
               .filter(F.col("last") - F.col("first") + 1 >= F.least("n", F.lit(window)))
               .select("doc_id", "item_id", "first", "last"))
    close = Window.partitionBy("doc_id", "item_id").orderBy("start").rangeBetween(0, SLACK)
    wide = rare.groupBy("item_id").agg(F.count_distinct("at").alias("anchors"))
    near = (found.withColumn("together", F.size(F.collect_set("at").over(close))).groupBy("doc_id", "item_id")
            .agg(F.max("together").alias("together")).join(wide, "item_id").filter("together * 2 >= anchors").select("doc_id", "item_id"))
    return lengths, written(named(phrases), "phrases"), named(near)


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_words, n_hit (words inside a
    matching window), n_items (items that match), items (their ids, sorted as
    strings), n_near (items whose rare words stand close together).

    The rules of benchmark_matches hold; rows without a doc_id get zeros.
    """
    lengths, phrases, near = benchmark_matches(docs, benchmark, window)
    hits = (phrases.select("doc_id", F.explode(F.sequence("first", "last")).alias("pos")).distinct()
            .groupBy("doc_id").agg(F.count("*").alias("n_hit")))
    items = phrases.groupBy("doc_id").agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    close = near.groupBy("doc_id").agg(F.count("*").alias("n_near"))
    joined = docs.select("doc_id")
    for table in (lengths, hits, items, close):
        joined = joined.join(table, "doc_id", "left")
    none = F.array().cast("array<string>")
    return (joined.fillna(0, ["n_words", "n_hit", "n_near"]).withColumn("items", F.coalesce("items", none))
            .select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), "items", "n_near"))


def find_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all documents for all benchmark items."""
    found = contamination(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "n_near")

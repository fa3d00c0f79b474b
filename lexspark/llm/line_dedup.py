"""Remove lines that other documents already have.

Lines are compared by a key: stripped of spaces, A to Z lower-cased. The hashes
of all keys are range-partitioned and sorted by document and position inside
each partition. Streaming over them shows each key's first document; later
documents lose the line. The result is a compact bitmap of dropped lines per
document, not text. Keys that fill more than a thousandth of all lines are
found by a sketch first; their first documents come from a partial aggregate
instead, so no partition holds a hot key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexspark.llm.common import HOT_SHARE, SPACES, written

MIN_KEY_CHARS = 10
WORD_BITS = 62


def line_hashes(docs: DataFrame, min_chars: int = MIN_KEY_CHARS) -> DataFrame:
    """doc_id, pos, h1 and h2 of each line whose key has ``min_chars`` or more
    characters. Two independent 64-bit hashes stand for the key."""
    lines = docs.filter("doc_id is not null and text is not null").select("doc_id", F.posexplode(F.split("text", "\n")).alias("pos", "line"))
    key = F.translate(F.trim("line", F.lit(SPACES)), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return (lines.select("doc_id", "pos", key.alias("key")).filter(F.length("key") >= min_chars)
            .select("doc_id", "pos", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2")))


def repeated_lines(hashes: DataFrame) -> DataFrame:
    """Rows (doc_id, pos) of ``hashes`` whose key already stands in a document
    with a smaller doc_id."""
    sketch = hashes.agg(F.count("*").alias("n"), F.expr(f"approx_top_k(h1, {int(1 / HOT_SHARE)}, 100000)").alias("top"))
    hot = (sketch.select("n", F.explode("top").alias("top")).filter(F.col("top.count") > F.col("n") * HOT_SHARE)
           .select(F.col("top.item").alias("h1")))
    hot = hot.sparkSession.createDataFrame(hot.collect(), hot.schema)  # at most 1 / HOT_SHARE keys
    common = hashes.join(F.broadcast(hot), "h1", "left_semi")
    first = common.groupBy("h1", "h2").agg(F.min("doc_id").alias("first"))
    from_common = common.join(F.broadcast(first), ["h1", "h2"]).filter("doc_id > first").select("doc_id", "pos")
    stream = Window.partitionBy("h1", "h2").orderBy("doc_id", "pos")
    from_others = (hashes.join(F.broadcast(hot), "h1", "left_anti").repartitionByRange("h1")
                   .withColumn("first", F.first("doc_id").over(stream)).filter("doc_id > first").select("doc_id", "pos"))
    return from_others.union(from_common)


def line_bitmaps(docs: DataFrame, min_chars: int = MIN_KEY_CHARS) -> DataFrame:
    """Bitmaps of dropped lines: doc_id, dropped. ``dropped`` maps a word number
    w to the bits of lines w * 62 to w * 62 + 61; words without a dropped line are
    left out, and so are documents that keep all lines.

    Rows with the same doc_id are one document. Null ids and null texts have no
    part in it, and an empty table gives no rows.
    """
    gone = repeated_lines(written(line_hashes(docs, min_chars), "line-hashes")).distinct()
    bit = F.expr(f"shiftleft(1L, pos % {WORD_BITS})")
    return (gone.groupBy("doc_id", F.floor(F.col("pos") / WORD_BITS).cast("int").alias("word")).agg(F.bit_or(bit).alias("bits"))
            .groupBy("doc_id").agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("dropped")))


def kept_lines(text: Column, dropped: Column) -> Column:
    """The lines of ``text`` that its bitmap keeps, as an array."""
    word = lambda i: F.floor(i / WORD_BITS).cast("int")
    gone = lambda i: F.coalesce(F.element_at(dropped, word(i)), F.lit(0).cast("long"))
    lines = F.split(text, "\n")
    return F.when(dropped.isNull(), lines).otherwise(
        F.filter(lines, lambda _, i: F.getbit(gone(i), i % WORD_BITS) == 0))


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_KEY_CHARS) -> DataFrame:
    """Apply the bitmaps to ``docs`` (doc_id, text): doc_id, n_lines (before),
    n_dropped, and text of the kept lines.

    A null or empty text is one empty line. Rows without an id keep all lines.
    """
    maps = line_bitmaps(docs, min_chars).withColumnRenamed("doc_id", "_doc")
    text = F.coalesce("text", F.lit(""))
    joined = docs.select("doc_id", text.alias("text")).join(maps, F.col("doc_id") == F.col("_doc"), "left")
    return (joined.select("doc_id", F.size(F.split("text", "\n")).cast("long").alias("n_lines"),
                          kept_lines(F.col("text"), F.col("dropped")).alias("kept"))
            .select("doc_id", "n_lines", (F.col("n_lines") - F.size("kept")).alias("n_dropped"),
                    F.array_join("kept", "\n").alias("text")))


def dedup_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line dedup over all documents; the kept text is given as its SHA-256."""
    cleaned = drop_repeated_lines(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))

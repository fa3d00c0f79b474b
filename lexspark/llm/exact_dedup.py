"""Exact deduplication by a tree merge of sorted digest runs.

Every input partition starts as one run of (digest, identifier, count). In each
round, groups of up to ``fan_in`` runs exchange slices of the digest range and
merge them: a record's place is its run number, one digit of which is replaced
by the matching digit of its digest in each round. After the last round a place
is set by the digest alone, so every distinct text is one record, and no task
ever holds more than its share. A merge keeps one record per digest and run, so
a text that fills a third of the corpus shrinks to one record per run at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexspark.llm.common import join_groups, with_row_ids, written


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     keep: str = "smallest", fan_in: int = 32) -> DataFrame:
    """One row per row of ``docs``: doc_id, text_sha256, keep_id, group_size, kept.

    Texts are equal when their bytes are; a null text counts as empty. ``keep``
    chooses the identifier that stays, smallest or largest. Records merge only
    when SHA-256, a second hash and the byte length all agree. Repeated rows of
    one identifier count one by one in group_size and share its decision. Rows
    without an identifier never displace others: they stay only in groups that
    have no identifier at all. An empty table gives no rows. Other columns of
    ``docs`` are not read.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    leaves = written(
        docs.select(F.col(id_col).alias("doc_id"), F.sha2(text, 256).alias("text_sha256"),
                    F.xxhash64(text).alias("check"), F.octet_length(text).alias("n_bytes"),
                    F.spark_partition_id().alias("run")), "digests")
    best = F.max if keep == "largest" else F.min
    key = ["text_sha256", "check", "n_bytes"]
    n_runs = (leaves.agg(F.max("run")).first()[0] or 0) + 1
    merged = leaves.groupBy("run", *key).agg(best("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    place, width = F.col("run"), 1
    while width < n_runs:
        digit = F.floor(place / width) % fan_in
        own = F.floor(F.pmod(F.col("check"), F.lit(1 << 40)) / width) % fan_in
        merged = (merged.withColumn("run", (place + (own - digit) * width).cast("long"))
                  .groupBy("run", *key).agg(best("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")))
        width *= fan_in
    repeated = written(merged.drop("run").filter("group_size > 1"), "copies")
    total = leaves.count()
    return (join_groups(leaves.drop("run"), repeated, key, "group_size", total, "doc_id")
            .select("doc_id",
                    F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
                    F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"), "text_sha256")
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("keep_id"), F.col("keep_id").isNull())))


def drop_copies(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """One row of ``docs`` for every text, also where rows repeat or have no doc_id."""
    rows, row = with_row_ids(docs, keep)
    gone = duplicate_groups(rows, row, keep=keep).filter("not kept").select(F.col("doc_id").alias("_gone"))
    return rows.join(gone, rows[row] == gone["_gone"], "left_anti").drop(row)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group every document with its exact copies; the largest doc_id stays."""
    found = duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"), keep="largest")
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")

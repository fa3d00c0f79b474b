"""Helpers shared by the corpus operators: tables written between stages,
joins that stay balanced when one key is hot, and byte-level tokenising.

Words follow the two definitions used across the package. ``split`` on bytes
breaks exactly at space and 0x09 to 0x0D; ``letters`` lower-cases A to Z and
turns every other ASCII character outside a-z and 0-9 into a space.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexspark.session import run_dir, ship_package

SPACES = " \t\n\x0b\f\r"
WORD = r"[^\x20\x09-\x0D]+"

# A key that holds more than this share of all rows is hot. There can be at
# most 1 / HOT_SHARE such keys, so a table of them is always small.
HOT_SHARE = 0.001

LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 or 48 <= b <= 57 else 32
                for b in range(256))


def written(df: DataFrame, name: str) -> DataFrame:
    """Write a stage's rows to the shared folder and read them back, so that
    later steps neither repeat the work nor depend on an executor's disk."""
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_row_ids(docs: DataFrame, keep: str = "smallest") -> tuple[DataFrame, str]:
    """``docs`` with a whole number that no two rows share, in the order of
    doc_id, and the name of that new column. Rows without a doc_id come where
    ``keep``, smallest or largest, chooses them last. If every row has a doc_id of
    its own, that is its number; otherwise the rows are sorted and written, so
    that the numbers stay fixed."""
    name = "_row"
    while name in docs.columns:
        name += "_"
    shared = docs.groupBy("doc_id").agg(F.count("*").alias("n")).filter("doc_id is null or n > 1")
    if shared.isEmpty():
        return docs.withColumn(name, F.col("doc_id").cast("long")), name
    doc_id = F.col("doc_id").asc_nulls_first() if keep == "largest" else F.col("doc_id").asc_nulls_last()
    ordered = docs.withColumn(name, F.monotonically_increasing_id()).orderBy(doc_id, name)
    return written(ordered.withColumn(name, F.monotonically_increasing_id()), "numbered"), name


def python_ready(spark: SparkSession) -> None:
    """Make this package importable in the session's Python workers."""
    ship_package(spark)


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], count: str, total: int,
                spread: str) -> DataFrame:
    """Left join of ``rows`` with ``groups`` (one row per key, ``count`` rows
    each) that never sends a hot key to one task.

    Keys with more than HOT_SHARE of ``total`` rows, at most 1 / HOT_SHARE of
    them, are broadcast. Their rows then carry ``spread`` in the shuffle key,
    which deals them out evenly; all other keys take a plain shuffle join.
    """
    extra = [c for c in groups.columns if c not in keys]
    limit = total * HOT_SHARE
    hot = groups.filter(F.col(count) > limit).select(
        *[F.col(k).alias(f"_hot_{k}") for k in keys], F.struct(*extra).alias("_hot"))
    cold = groups.filter(F.col(count) <= limit).select(
        *[F.col(k).alias(f"_cold_{k}") for k in keys], F.lit(0).cast("long").alias("_salt"),
        F.struct(*extra).alias("_cold"))
    on_hot = [F.col(k) == F.col(f"_hot_{k}") for k in keys]
    salt = F.when(F.col("_hot").isNull(), F.lit(0).cast("long")).otherwise(
        F.coalesce(F.shiftleft(F.abs(F.xxhash64(spread)) % F.lit(1 << 40), 1) + 1, F.lit(1).cast("long")))
    kept = [c for c in rows.columns]
    joined = (rows.join(F.broadcast(hot), on_hot, "left").withColumn("_spread", salt)
              .join(cold, [F.col(k) == F.col(f"_cold_{k}") for k in keys]
                    + [F.col("_spread") == F.col("_salt")], "left"))
    found = F.coalesce("_hot", "_cold")
    return joined.select(*kept, *[found[c].alias(c) for c in extra])


def text_bytes(column: pa.Array) -> Iterator[bytes]:
    """UTF-8 bytes of each text of an Arrow string column; null gives b''."""
    for value in column.cast(pa.large_binary()):
        yield value.as_py() or b""


def crc_share(doc_id: str | Column, parts: int) -> Column:
    """Remainder of crc32 of the id written as text, for fixed train and test folds."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % parts


def checked_broadcast(table: DataFrame, row_bytes: int | Column, limit: int = 32 << 20) -> DataFrame:
    """Broadcast a written table when its rows take at most ``limit`` bytes in
    all; otherwise return it as it is, for a shuffle join."""
    size = table.agg(F.sum(F.lit(row_bytes) if isinstance(row_bytes, int) else row_bytes)).first()[0] or 0
    return F.broadcast(table) if size <= limit else table

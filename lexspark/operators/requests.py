"""Word and text requests: deduplicate redeliveries, validate, split lines,
and land raw requests in a keyed table.

A redelivered request repeats the whole row, so one row per key is exact. The
dedup is a keyed aggregate with a map-side partial step; no hot key can gather
more than its copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexspark.functions.text import KATAKANA_RANGE, is_katakana_line, is_script, split_ws, strip_ws
from lexspark.session import path_exists

EMPTY = "empty"
WRONG_SCRIPT = "script"
INVALID_MARKER = "(invalid — not pure katakana)"


def dedup_requests(requests: DataFrame, key: str, cols: list[str] | None = None) -> DataFrame:
    """One row per request key, with ``cols`` (all columns by default).

    Rows equal in the key are copies, so a distinct over the columns is exact;
    it runs as a hash aggregate with a map-side partial step.
    """
    cols = [c for c in (cols if cols is not None else requests.columns) if c != key]
    return requests.select(key, *cols).distinct()


def filter_script(requests: DataFrame, col: str = "word", char_class: str = KATAKANA_RANGE) -> DataFrame:
    """Rows whose text, as typed, is wholly in the script (one trailing LF
    allowed). Every delivery is kept."""
    return requests.where(is_katakana_line(col, char_class))


def cleaned(col: str, char_class: str | None = KATAKANA_RANGE) -> tuple[Column, Column]:
    """The stripped text, and why it is rejected: 'empty' when null or blank,
    'script' when ``char_class`` is given and the text is not wholly in it."""
    clean = strip_ws(F.col(col))
    error = F.when(clean.isNull() | (clean == ""), F.lit(EMPTY))
    if char_class is not None:
        error = error.when(~is_script(clean, char_class), F.lit(WRONG_SCRIPT))
    return clean, error


def validate(requests: DataFrame, key: str, col: str, char_class: str | None = KATAKANA_RANGE,
             unique_keys: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """``key, *keep, clean, error``: the stripped text and a rejection reason.

    Redeliveries are merged to one row per key, unless ``unique_keys`` says
    the caller already holds one row per key (a deduplicated stream batch).

    ``error`` is 'empty' for null or blank text, 'script' when ``char_class``
    is given and the clean text is not wholly in it, else null. A rejection is
    a value, so no row can fail the job.
    """
    clean, error = cleaned(col, char_class)
    rows = requests.select(key, *keep, col) if unique_keys else dedup_requests(requests, key, [*keep, col])
    return rows.select(key, *keep, clean.alias("clean"), error.alias("error"))


def split_lines(requests: DataFrame, key: str = "request_id", col: str = "word") -> DataFrame:
    """``key, pos, token``: each line split on runs of white space."""
    return (dedup_requests(requests, key, [col])
            .select(key, F.posexplode(split_ws(F.coalesce(F.col(col), F.lit("")))).alias("p", "token"))
            .select(key, (F.col("p") + 1).cast("int").alias("pos"), "token"))


def landed(requests: DataFrame, key: str) -> DataFrame:
    """One row per key with its columns unchanged and ``n_deliveries``."""
    cols = [c for c in requests.columns if c != key]
    # Copies are equal in every column, so grouping by all of them is exact.
    agg = requests.groupBy(key, *cols).agg(F.count(F.lit(1)).cast("int").alias("n_deliveries"))
    return agg.select(key, *cols, "n_deliveries")


DAY = "ingest_day"


def with_day(requests: DataFrame, at: str) -> DataFrame:
    """Add DAY, the UTC day of the timestamp ``at``."""
    return requests.withColumn(DAY, F.expr(f"date_from_unix_date(cast(floor(unix_micros({at}) / 86400000000) as int))"))


def not_landed(batch: DataFrame, key: str, target: str) -> DataFrame:
    """Rows of ``batch`` whose key the table at ``target`` lacks.

    A redelivery repeats the whole row, so a key always falls on the same DAY.
    Where the batch has that column, only its days are read from the table (a
    calendar-bounded list used as a partition filter), not the whole history.
    """
    spark, by_day = batch.sparkSession, DAY in batch.columns
    if not path_exists(spark, target):
        return batch
    match = [key, DAY] if by_day else [key]
    keys = spark.read.parquet(target).select(*match)
    if by_day:
        days = [r[0] for r in batch.select(DAY).distinct().collect()]
        on_days = F.col(DAY).isin([d for d in days if d is not None])
        keys = keys.where(on_days | F.col(DAY).isNull() if None in days else on_days)
    return batch.join(keys, match, "left_anti")


def land(rows: DataFrame, target: str) -> None:
    """Append rows to the table at ``target`` as one job, partitioned by DAY
    where they have it."""
    if DAY in rows.columns:
        # Each task writes files for a few days only, and a busy day is spread over several
        # tasks. Unlike a range partitioning, this does not compute the rows twice.
        rows.hint("rebalance", DAY).write.mode("append").partitionBy(DAY).parquet(target)
    else:
        rows.write.mode("append").parquet(target)


def ingest(requests: DataFrame, key: str, target: str, day_col: str | None = None) -> DataFrame:
    """Merge a batch of raw requests into the keyed table at ``target``.

    Insert-if-absent by ``key``: keys already in the table are left as they
    are, so rerunning on the same or an overlapping batch adds nothing. Nothing
    is deleted. With ``day_col`` the table is partitioned by the UTC day of that
    timestamp. Returns the table as read back.
    """
    batch = landed(requests, key)
    land(not_landed(with_day(batch, day_col) if day_col else batch, key, target), target)
    return requests.sparkSession.read.parquet(target).drop(DAY)

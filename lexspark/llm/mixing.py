"""Mix sources to target weights, as fixed-length blocks of words.

The words of each source form one stream, cut into blocks of ``block_words``.
Every output shard gets a random number of blocks from each source: a
multinomial draw, conditioned on the totals so that every source ends exactly
on its target. A source's n-th draw reads block p(n), where p is a seeded
permutation of its blocks that starts anew after each full pass. So all blocks
are used once before any is used twice, and a rerun gives the same mix.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexspark.llm.common import WORD, checked_broadcast, python_ready, text_bytes, written

BLOCK_WORDS = 2048
SHARD_SLOTS = 1024
MAX_REPEATS = 3
ROWS_PER_BIN = 5000
#: Bytes of a drawn slot in a broadcast table.
SLOT_BYTES = 48
SHARDS_PER_GROUP = 64


@dataclass(frozen=True)
class SourceShare:
    """One source: its number in code-point order, words held, target, and words to take."""

    sid: int
    source: str | None
    words: int
    target: float
    take: int


def targets(sizes: list[tuple[str | None, int]], weights: tuple[int, ...] = (1, 2, 3),
            max_repeats: int = MAX_REPEATS) -> list[SourceShare]:
    """Share the words of all sources by weight. ``weights`` repeat over the
    sources in code-point order, null last. A target stops at ``max_repeats``
    times its source's size, and the excess goes to the others by weight."""
    ordered = sorted(sizes, key=lambda s: (s[0] is None, (s[0] or "").encode("utf-8", "surrogatepass")))
    weight = [weights[i % len(weights)] for i in range(len(ordered))]
    left, open_, target = float(sum(n for _, n in ordered)), set(range(len(ordered))), [0.0] * len(ordered)
    while open_:
        unit = left / sum(weight[i] for i in open_)
        full = {i for i in open_ if unit * weight[i] > max_repeats * ordered[i][1]}
        for i in full or open_:
            target[i] = float(max_repeats * ordered[i][1]) if full else unit * weight[i]
        left -= sum(target[i] for i in full)
        open_ = open_ - full if full else set()
    return [SourceShare(i, s, n, target[i], min(round(target[i]), max_repeats * n))
            for i, (s, n) in enumerate(ordered)]


def permuted(index: np.ndarray, n: int, seed: int) -> np.ndarray:
    """Images of ``index`` under a seeded permutation of range(n): a Feistel
    network over the next even power of two, walked until it lands below n."""
    half = max(1, (max(n - 1, 1).bit_length() + 1) // 2)
    mask, out = np.uint64((1 << half) - 1), index.astype(np.uint64)
    todo = np.ones(len(out), bool)
    while todo.any():
        x = out[todo]
        left, right = x >> np.uint64(half), x & mask
        for r in range(4):
            key = np.uint64((seed * 0x9E3779B97F4A7C15 + r * 0xD1B54A32D192ED03 + 1) & (2**64 - 1))
            mixed = (right + key) * np.uint64(0xBF58476D1CE4E5B9)
            mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
            left, right = right, left ^ ((mixed >> np.uint64(29)) & mask)
        out[todo] = (left << np.uint64(half)) | right
        todo = out >= n
    return out.astype(np.int64)


def draw_slots(spark: SparkSession, shares: list[SourceShare], block_words: int = BLOCK_WORDS,
               shard_slots: int = SHARD_SLOTS, seed: int = 42) -> DataFrame:
    """Slots of all output shards: shard, slot, sid, block and n_words, the
    number of words the slot takes from the start of its block."""
    shares = [s for s in shares if s.take > 0]
    per_pass = [-(-s.words // block_words) for s in shares]
    slots = [s.take // s.words * p + -(-(s.take % s.words) // block_words) for s, p in zip(shares, per_pass)]
    n_shards = -(-sum(slots) // shard_slots)
    n_groups = -(-n_shards // SHARDS_PER_GROUP)

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in (int(g) for batch in batches for g in batch["id"]):
            first = np.array([q * group // n_groups for q in slots], dtype=np.int64)
            left = np.array([q * (group + 1) // n_groups for q in slots], dtype=np.int64) - first
            shards = range(n_shards * group // n_groups, n_shards * (group + 1) // n_groups)
            for k, shard in enumerate(shards):
                rng = np.random.default_rng([seed, shard])
                drawn = rng.multivariate_hypergeometric(left, int(left.sum()) // (len(shards) - k))
                yield shard_rows(shard, first, drawn, rng)
                first, left = first + drawn, left - drawn

    def shard_rows(shard: int, first: np.ndarray, drawn: np.ndarray, rng: np.random.Generator) -> pd.DataFrame:
        parts = []
        for s, per, start, n in zip(shares, per_pass, first, drawn):
            turn, i = np.divmod(np.arange(start, start + n), per)
            whole = s.words // block_words
            block = i.copy()
            for t in np.unique(turn):
                on = (turn == t) & (i < whole)
                block[on] = permuted(i[on], whole, seed + s.sid * 1009 + int(t))
            room = np.minimum(np.where(turn < s.take // s.words, s.words, s.take % s.words) - i * block_words, block_words)
            parts.append(pd.DataFrame({"sid": s.sid, "block": block, "n_words": room}))
        rows = pd.concat(parts, ignore_index=True)
        return rows.assign(shard=shard, slot=rng.permutation(len(rows)))[["shard", "slot", "sid", "block", "n_words"]]

    python_ready(spark)
    return spark.range(0, n_groups, 1, max(1, min(n_groups, 10_000))).mapInPandas(
        fill, "shard long, slot long, sid int, block long, n_words long")


def word_positions(docs: DataFrame, shares: list[SourceShare], n_rows: int) -> DataFrame:
    """Add ``start``, the offset of a row's first word in its source's stream,
    and ``place``, unique within (sid, bin). ``docs`` has doc_id, source, size.

    Rows are dealt to bins of a few thousand; running sums over the bins and
    within each bin give the offset, so a large source spans many tasks.
    """
    spark = docs.sparkSession
    known = spark.createDataFrame([(s.sid, s.source, s.words, s.target) for s in shares],
                                  "sid int, _source string, source_size long, target double")
    binned = (docs.join(F.broadcast(known), F.col("source").eqNullSafe(F.col("_source")))
              .withColumn("bin", F.pmod(F.xxhash64(F.coalesce("doc_id", "size")), F.lit(-(-n_rows // ROWS_PER_BIN) or 1))).drop("_source"))
    before = Window.partitionBy("sid").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = (binned.groupBy("sid", "bin").agg(F.sum("size").alias("n"))
            .select("sid", "bin", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("bin_start")))
    inside = Window.partitionBy("sid", "bin").orderBy("doc_id", "size")
    return (binned.withColumn("place", F.row_number().over(inside))
            .withColumn("start", F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
            .join(bins, ["sid", "bin"]).withColumn("start", F.col("start") + F.col("bin_start")).drop("bin_start"))


def sized(docs: DataFrame, *keep: str) -> DataFrame:
    return docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
                       .cast("long").alias("size"), *keep)


def source_sizes(sizes: DataFrame) -> tuple[list[tuple[str | None, int]], int]:
    """Words of each source, and the number of rows. One row per source is collected."""
    rows = sizes.groupBy("source").agg(F.sum("size").alias("n"), F.count("*").alias("rows")).collect()
    return [(r["source"], r["n"]) for r in rows], sum(r["rows"] for r in rows)


def mix_shares(docs: DataFrame, block_words: int = BLOCK_WORDS, seed: int = 42) -> DataFrame:
    """What a mix takes of each row of ``docs`` (doc_id, text, source): doc_id,
    size, source_size, target, taken, with repeats counted in taken.

    A row without text has size 0 and gives nothing. Rows with a null source
    form a source of their own. Repeated rows count as separate documents.
    An empty table gives no rows. Other columns are not read.
    """
    sizes = written(sized(docs), "sizes")
    per_source, n_rows = source_sizes(sizes)
    shares = targets(per_source)
    placed = word_positions(sizes, shares, n_rows)
    first, last = F.floor(F.col("start") / block_words), F.floor((F.col("start") + F.col("size") - 1) / block_words)
    pieces = placed.withColumn("block", F.explode(F.when(F.col("size") > 0, F.sequence(first, last)).otherwise(F.array(first))))
    lead = F.greatest(F.col("start") - F.col("block") * block_words, F.lit(0))
    end = F.least(F.col("start") + F.col("size") - F.col("block") * block_words, F.lit(block_words))
    drawn = written(draw_slots(docs.sparkSession, shares, block_words, seed=seed), "slots")
    slots = checked_broadcast(drawn.select("sid", "block", "n_words"), SLOT_BYTES)
    taken = F.greatest(F.least(end, F.coalesce("n_words", F.lit(0))) - lead, F.lit(0))  # blocks that are never drawn have no n_words
    return (pieces.join(slots, ["sid", "block"], "left")
            .groupBy("sid", "bin", "place", "doc_id", "size", "source_size", "target")
            .agg(F.coalesce(F.sum(taken), F.lit(0)).cast("long").alias("taken"))
            .select("doc_id", "size", "source_size", "target", "taken"))


def mixed_blocks(docs: DataFrame, block_words: int = BLOCK_WORDS, seed: int = 42) -> DataFrame:
    """The mix itself: one row per slot with shard, slot, source, n_words and
    text, the block's words joined by one space. Same rules as mix_shares."""
    spark = docs.sparkSession
    per_source, n_rows = source_sizes(sized(docs))
    shares = targets(per_source)
    placed = word_positions(sized(docs, "text").filter("size > 0"), shares, n_rows).select("sid", "source", "start", "text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sids, sources, starts = (batch.column(i).to_pylist() for i in range(3))
            for sid, source, start, text in zip(sids, sources, starts, text_bytes(batch.column(3))):
                words, rows, at = text.split(), [], 0
                while at < len(words):
                    block, lead = divmod(start + at, block_words)
                    n = min(block_words - lead, len(words) - at)
                    rows.append((sid, source, block, lead, b" ".join(words[at:at + n]).decode()))
                    at += n
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    names = ["sid", "source", "block", "lead", "piece"]
    types = [pa.int32(), pa.string(), pa.int64(), pa.int64(), pa.string()]
    blocks = (placed.mapInArrow(cut, "sid int, source string, block long, lead long, piece string")
              .groupBy("sid", "source", "block").agg(F.sort_array(F.collect_list(F.struct("lead", "piece"))).alias("pieces"))
              .select("sid", "source", "block", F.array_join(F.col("pieces.piece"), " ").alias("text")))
    slots = checked_broadcast(written(draw_slots(spark, shares, block_words, seed=seed), "slots"), SLOT_BYTES)
    cut_short = F.expr("substring_index(text, ' ', cast(n_words as int))")
    return slots.join(blocks, ["sid", "block"]).select("shard", "slot", "source", "n_words", cut_short.alias("text"))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How a mix of all sources, weighted 1, 2, 3 in turn, uses every document."""
    return mix_shares(spark.read.parquet(f"{data_dir}/documents.parquet"))

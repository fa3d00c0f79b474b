"""Link documents whose word 5-gram sets have a Jaccard similarity of 0.8 or more.

The join is a T-occurrence search: a document's partners are those found in at
least T of the inverted lists of its shingles. Inside a block of documents the
search follows DivideSkip. Short lists are merged, and the few longest ones are
only probed for candidates that the merge has left.

Blocks keep the search distributed and exact:

1. Equal sets become one representative. A linked pair must share part of the
   smallest hashes of both sets, so a representative with too few such hashes
   in common with others has no partner and leaves.
2. Documents that agree with the same pivot in many min-hashes form a family,
   and each family is searched as one block. Families only steer the search.
3. The same test as in step 1, now between families, leaves the documents that
   may still link to another family. Each shared list becomes a block, in which
   only documents outside its largest family search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexspark.llm.common import checked_broadcast, join_groups, python_ready, text_bytes, with_row_ids, written
from lexspark.llm.components import connected_components
from lexspark.llm.wordhash import hashed_words, mix, runs_of

SHINGLE = 5
PERCENT = 80
#: Min-hashes of each document, and how many must agree with a pivot's.
MIN_HASHES = 24
FAMILY_HASHES = 10
#: Shingles of the documents that are indexed together in one part of a block.
BLOCK_SHINGLES = 250_000


def least_overlap(n: int | np.ndarray) -> int | np.ndarray:
    """Shingles that a set of size n shares with any partner, at least."""
    return -(-PERCENT * n // 100)


def prefix(n: int, spare: int) -> int:
    """Number of smallest hashes to compare so that linked sets of about size n
    share at least 1 + spare percent of n of them."""
    return min(n, n - least_overlap(n) + 1 + n * spare // 100)


def shingle_sets(texts: list[bytes]) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a text of fewer words than a
    shingle has one, and a text without words none."""
    for words in hashed_words([t.lower() for t in texts]):
        yield np.unique(runs_of(words, min(SHINGLE, len(words)))) if len(words) else words


def signed_sets(docs: DataFrame, spare: int) -> DataFrame:
    """doc_id, n, two signatures of the whole set, and its smallest hashes."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                sets = list(shingle_sets(list(text_bytes(part.column(1)))))
                low = [s[:prefix(len(s), spare)].view(np.int64) for s in sets]
                offsets = np.cumsum([0] + [len(s) for s in low]).astype(np.int32)
                sums = [np.array([f(s) for s in sets], np.uint64).view(np.int64) for f in (np.sum, lambda s: np.sum(mix(s)))]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([len(s) for s in sets], pa.int64()), *map(pa.array, sums),
                     pa.ListArray.from_arrays(offsets, np.concatenate(low) if low else np.zeros(0, np.int64))],
                    ["doc_id", "n", "s1", "s2", "low"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sign, "doc_id long, n long, s1 long, s2 long, low array<long>")


def full_sets(docs: DataFrame) -> DataFrame:
    """doc_id, n and the whole set as packed 64-bit values."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                sets = list(shingle_sets(list(text_bytes(part.column(1)))))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array([len(s) for s in sets], pa.int64()),
                                                  pa.array([s.tobytes() for s in sets], pa.binary())], ["doc_id", "n", "hashes"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, "doc_id long, n long, hashes binary")


def count_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document, how many of its hashes another document has too. Rows (h, id)
    come sorted, so equal hashes are neighbours. The first and last row of a
    partition count as shared, as their neighbour may be in the next one."""
    h, ids, shared = np.zeros(0, np.int64), np.zeros(0, np.int64), np.ones(1, bool)

    def counted(ids: np.ndarray) -> pa.RecordBatch:
        found, n = np.unique(ids, return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], ["id", "common"])

    for batch in batches:
        if not batch.num_rows:
            continue
        h, ids = (np.concatenate([old, batch.column(i).to_numpy()]) for i, old in enumerate((h, ids)))
        shared = np.concatenate([shared, np.zeros(len(h) - len(shared), bool)])
        same = h[1:] == h[:-1]
        shared[1:] |= same
        shared[:-1] |= same
        yield counted(ids[:-1][shared[:-1]])
        h, ids, shared = h[-1:], ids[-1:], shared[-1:]
    yield counted(ids)


def enough(counts: DataFrame, spare: int) -> DataFrame:
    """Rows of ``counts`` (id, n, common) that share as many hashes as a partner needs."""
    partner = F.ceil(F.col("n") * PERCENT / 100)
    return counts.filter(F.col("common") >= 1 + F.floor(partner * spare / 100))


def likely_documents(signed: DataFrame, classes: DataFrame, spare: int) -> DataFrame:
    """Representatives that may have a partner among the other representatives,
    as (id, n, n_low, common), where common counts the hashes each shares with others.
    The range partitions split even a hash that a third of all documents share."""
    key = ["n", "s1", "s2"]
    copies = written(signed.select("doc_id", *key).join(classes.filter("copies > 1"), key)
                     .filter("doc_id != rep").select("doc_id"), "copies")
    lists = (signed.filter("doc_id is not null").join(checked_broadcast(copies, 16), "doc_id", "left_anti")
             .select(F.explode("low").alias("h"), F.col("doc_id").alias("id")))
    counts = (lists.repartitionByRange("h", "id").sortWithinPartitions("h", "id")
              .mapInArrow(count_shared, "id long, common long").groupBy("id").agg(F.sum("common").alias("common")))
    return enough(counts.join(signed.select(F.col("doc_id").alias("id"), "n", F.size("low").alias("n_low")), "id"), spare)


def open_documents(sets: DataFrame, spare: int) -> DataFrame:
    """Documents of ``sets`` (id, grp, n, low) that may have a partner in another group."""
    lists = sets.select("id", "grp", "n", F.explode("low").alias("h"))
    mixed = lists.groupBy("h").agg(F.min("grp").alias("a"), F.max("grp").alias("b")).filter("a < b").select("h")
    return enough(lists.join(mixed, "h").groupBy("id", "n").agg(F.count("*").alias("common")), spare).select("id")


class BlockIndex:
    """Inverted lists over the sets of one block."""

    def __init__(self, ids: list[int], sets: list[np.ndarray]):
        self.ids, self.sets = np.array(ids), sets
        self.joined = np.arange(len(sets))  # a label for each set, equal once links connect them
        owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        hashes = np.concatenate(sets)
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.owner = hashes[order], owner[order]
        self.sizes = np.array([len(s) for s in sets])

    def partners(self, query: np.ndarray) -> np.ndarray:
        """Numbers of the sets that are similar enough to ``query``."""
        first, last = np.searchsorted(self.hashes, query, "left"), np.searchsorted(self.hashes, query, "right")
        length = last - first
        need = int(least_overlap(len(query)))
        if np.count_nonzero(length) < need:
            return np.zeros(0, np.int64)
        n_long = min(need - 1, int(need / (1 + np.log2(1 + length.max()))))
        order = np.argsort(length, kind="stable")
        short, long_ = order[:len(order) - n_long], order[len(order) - n_long:]
        short = short[length[short] > 0]
        spans = length[short]
        at = np.arange(spans.sum()) - np.repeat(np.cumsum(spans) - spans, spans) + np.repeat(first[short], spans)
        count = np.bincount(self.owner[at], minlength=len(self.sets))
        found = np.flatnonzero(count >= need - n_long)
        for i in long_:
            members = self.owner[first[i]:last[i]]
            if len(members):
                spot = np.minimum(np.searchsorted(members, found), len(members) - 1)
                count[found] += members[spot] == found
        total = self.sizes[found] + len(query) - count[found]
        return found[100 * count[found] >= PERCENT * total]


    def new_links(self, id_: int, query: np.ndarray) -> Iterator[tuple[int, int]]:
        """Links of a document that connect what no earlier link has connected."""
        found = self.partners(query)
        labels, one = np.unique(self.joined[found], return_index=True)
        own = self.joined[found[self.ids[found] == id_]]
        for i, label in zip(one, labels):
            if label not in own:
                yield id_, int(self.ids[found[i]])
        if len(labels) > 1:
            self.joined[np.isin(self.joined, labels)] = labels[0]


def block_links(rows: DataFrame) -> DataFrame:
    """Search every part of every block of ``rows`` (block, part, role, id,
    hashes) and return links (a, b) that connect all linked documents of a part.
    Role 0 is indexed, role 2 searches, and role 1 does both."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, ids, sets, both, index = None, [], [], [], None

        def indexed() -> list[tuple[int, int]]:
            nonlocal index
            index = BlockIndex(ids, sets)
            return [link for i in both for link in index.new_links(ids[i], sets[i])]

        def links(out: list[tuple[int, int]]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([x[i] for x in out], pa.int64()) for i in (0, 1)], ["a", "b"])

        for batch in batches:
            out = []
            for block, part, role, id_, packed in zip(*(c.to_pylist() for c in batch.columns)):
                if (block, part) != key:
                    if sets and index is None:
                        out += indexed()
                    key, ids, sets, both, index = (block, part), [], [], [], None
                hashes = np.frombuffer(packed, np.uint64)
                if role < 2:
                    both += [len(ids)] * role
                    ids.append(id_)
                    sets.append(hashes)
                elif sets:
                    if index is None:
                        out += indexed()
                    out += index.new_links(id_, hashes)
            yield links(out)
        if sets and index is None:
            yield links(indexed())

    dealt = rows.repartition("block", "part").sortWithinPartitions("block", "part", "role", "id")
    return dealt.select("block", "part", "role", "id", "hashes").mapInArrow(search, "a long, b long")


def in_blocks(members: DataFrame, blocks: DataFrame, sets: DataFrame) -> DataFrame:
    """Rows for block_links. ``members`` has block, id and query; ``blocks`` has
    block, size and asking, the shingles of all its members and of those with
    ``query`` set. A large block is dealt to parts, and its searching documents to
    slices. Each part meets each slice in a task of its own, so no task reads more
    than one of both. Where all members search, every pair of parts meets once."""
    count = lambda size: F.greatest(F.ceil(F.col(size) / BLOCK_SHINGLES), F.lit(1)).cast("int")
    shares = blocks.select("block", count("size").alias("parts"), count("asking").alias("slices"), (F.col("asking") == F.col("size")).alias("even"))
    placed = (members.join(shares, "block").withColumn("own", F.pmod(F.xxhash64("id"), "parts").cast("int"))
              .withColumn("mine", F.pmod(F.xxhash64("id"), "slices").cast("int")))
    indexed = F.transform(F.sequence(F.lit(0), F.col("slices") - 1), lambda s: F.struct(F.col("own").alias("part"), s.alias("slice")))
    searched = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda p: F.struct(p.alias("part"), F.col("mine").alias("slice")))
    visits = F.explode(F.when(F.col("query"), F.array_union(indexed, searched)).otherwise(indexed))
    role = F.when(F.col("v.part") != F.col("own"), 2).otherwise((F.col("query") & (F.col("v.slice") == F.col("mine"))).cast("int"))
    visits = written(placed.withColumn("v", visits).filter("not even or v.part <= v.slice").select(
        "block", (F.col("v.part") * F.col("slices") + F.col("v.slice")).alias("part"), role.alias("role"), "id"), "visits")
    return sets.select("id", "hashes").join(checked_broadcast(visits, 40), "id")


def families(sets: DataFrame) -> DataFrame:
    """(node, component): documents grouped by min-hashes they share with a pivot.
    The pivot of equal min-hashes is the document with the highest ``rank``, the
    share of its own hashes that others have too; among edited copies, that is
    the text they were made from."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps = mix(np.arange(1, MIN_HASHES + 1, dtype=np.uint64)) | np.uint64(1)
        for batch in batches:
            least = [mix(np.frombuffer(s, np.uint64)[:, None] * steps).min(axis=0).view(np.int64) for s in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(least, pa.list_(pa.int64()))], ["id", "rank", "keys"])

    keyed = written(sets.select("id", "rank", "hashes").mapInArrow(keys, "id long, rank double, keys array<long>")
                    .select("id", "rank", F.posexplode("keys").alias("k", "h")), "min-hashes")
    pivots = keyed.groupBy("k", "h").agg(F.max_by("id", F.struct("rank", "id")).alias("pivot"), F.count("*").alias("docs")).filter("docs > 1")
    met = keyed.join(pivots, ["k", "h"]).filter("id != pivot").groupBy("id", "pivot").agg(F.count("*").alias("n"))
    return connected_components(met.filter(F.col("n") >= FAMILY_HASHES).select(F.col("id").alias("a"), F.col("pivot").alias("b")))


def family_links(sets: DataFrame) -> DataFrame:
    """Links between documents of the same family."""
    members = sets.select(F.col("grp").alias("block"), "id", "n", F.lit(True).alias("query"))
    blocks = written(members.groupBy("block").agg(F.sum("n").alias("size"), F.sum("n").alias("asking"), F.count("*").alias("docs"))
                     .filter("docs > 1"), "families")
    return block_links(in_blocks(members.drop("n"), blocks, sets))


def remaining_links(sets: DataFrame) -> DataFrame:
    """Links between documents of different families."""

    def lowest(sets: DataFrame, spare: int) -> DataFrame:
        def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                low = [np.frombuffer(s, np.int64)[:prefix(len(s) // 8, spare)] for s in batch.column(3).to_pylist()]
                yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(low, pa.list_(pa.int64()))], ["id", "grp", "n", "low"])

        return sets.select("id", "grp", "n", "hashes").mapInArrow(cut, "id long, grp long, n long, low array<long>")

    for spare in (20, 80, 80):  # a cheap test on few hashes first, then on all that are left
        open_ = written(open_documents(lowest(sets, spare), spare), "open")
        sets = sets.join(checked_broadcast(open_, 16), "id")
    lists = lowest(sets, 0).select("id", "grp", "n", F.explode("low").alias("h"))
    hosts = (lists.groupBy("h", "grp").agg(F.count("*").alias("docs")).groupBy("h")
             .agg(F.max_by("grp", F.struct("docs", "grp")).alias("block"), F.count("*").alias("groups")).filter("groups > 1"))
    members = written(lists.join(hosts, "h").select("block", "id", "n", (F.col("grp") != F.col("block")).alias("query")).distinct(), "members")
    asking = F.sum(F.when(F.col("query"), F.col("n")).otherwise(0))
    blocks = members.groupBy("block").agg(F.sum("n").alias("size"), asking.alias("asking"))
    return block_links(in_blocks(members.drop("n"), blocks, sets))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_shingles, component_id.

    component_id is the smallest doc_id that can be reached by links. Words are
    split at spaces, with A to Z lower-cased. A text of fewer than 5 words has
    one shingle; null, empty and blank texts have none and link with nothing.
    Equal rows are linked like any copies. Rows without a doc_id can join a
    component but never name it. Other columns are not read.
    """
    python_ready(docs.sparkSession)
    spare = 5
    signed = written(signed_sets(docs, spare), "signed-sets")
    key = ["n", "s1", "s2"]
    classes = written(signed.filter("n > 0").groupBy(*key).agg(F.min("doc_id").alias("rep"), F.count("*").alias("copies")), "classes")
    chosen = written(likely_documents(signed, classes, spare).select(
        F.col("id").alias("doc_id"), (F.col("common") / F.col("n_low")).alias("rank")), "likely")
    chosen = checked_broadcast(chosen, 24)
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(chosen, "doc_id", "left_semi")
    sets = written(full_sets(texts).join(chosen, "doc_id").select(
        F.col("doc_id").alias("id"), "n", "hashes", "rank"), "sets")
    family = checked_broadcast(written(families(sets).withColumnRenamed("node", "id"), "family"), 32)
    grouped = sets.join(family, "id", "left").select("id", F.coalesce("component", "id").alias("grp"), "n", "hashes")
    found = connected_components(family_links(grouped).union(remaining_links(grouped)))
    named = (classes.join(found, F.col("rep") == F.col("node"), "left")
             .select(*key, "copies", F.coalesce("component", "rep").alias("component_id")))
    total = signed.count()
    return join_groups(signed.drop("low"), named, key, "copies", total, "doc_id").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each component, that of the smallest doc_id, also
    where rows repeat or have no doc_id."""
    rows, row = with_row_ids(docs)
    found = near_duplicates(rows.select(F.col(row).alias("doc_id"), "text"))
    gone = found.filter("doc_id != component_id").select(F.col("doc_id").alias("_gone"))
    return rows.join(gone, rows[row] == gone["_gone"], "left_anti").drop(row)


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents by near-duplicate links."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))

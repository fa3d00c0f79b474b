"""Remove long passages that recur anywhere in the corpus.

A window of ``WINDOW`` consecutive words is removed wherever its exact word
sequence starts more than once. The search runs in three steps:

1. Every window names one anchor, the short phrase in it with the smallest
   hash. Equal windows name equal anchors, so a window whose anchor is unique
   cannot recur. Whole documents with the same words are first reduced to one.
2. Stretches of windows with a recurring anchor go to the shard of that anchor,
   as one character per word. There, recurring windows are confirmed and
   compiled into an Aho-Corasick automaton.
3. Every stretch is streamed through its shard's automaton, which locates each
   occurrence, and the word spans found are cut from the documents.

Anchors that fill more than a thousandth of all rows would overload a shard.
Windows with such an anchor take their smallest other phrase instead, or the
window itself if it has no other. Equal stretches are searched only once.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexspark.llm.common import HOT_SHARE, checked_broadcast, join_groups, python_ready, text_bytes, written
from lexspark.llm.wordhash import hashed_words, mix, runs_of

WINDOW = 35
ANCHOR = 10
#: Windows compiled into one automaton; a shard builds as many as it needs.
AUTOMATON_WINDOWS = 20_000
_FAR = np.uint64(2**64 - 1)


def smallest(hashes: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive hashes, by doubling."""
    size = 1
    while size * 2 <= width:
        hashes, size = np.minimum(hashes[:-size], hashes[size:]), size * 2
    rest = width - size
    return np.minimum(hashes[:len(hashes) - rest], hashes[rest:]) if rest else hashes


def window_anchors(words: np.ndarray, window: int, hot: np.ndarray | None = None) -> np.ndarray:
    """The anchor of every window. With ``hot`` given, those phrases are passed
    over, and a window of nothing else is its own anchor."""
    phrases = runs_of(words, ANCHOR)
    if hot is None or not len(hot):
        return smallest(phrases, window - ANCHOR + 1)
    least = smallest(np.where(np.isin(phrases, hot), _FAR, phrases), window - ANCHOR + 1)
    return np.where(least == _FAR, runs_of(words, window), least)


def chosen_phrases(words: np.ndarray, window: int) -> np.ndarray:
    """The phrases that are the anchor of some window, one for each place."""
    phrases, width = runs_of(words, ANCHOR), window - ANCHOR + 1
    edge = np.full(width - 1, _FAR)
    largest = ~smallest(np.concatenate([edge, ~smallest(phrases, width), edge]), width)
    return phrases[largest == phrases]


def as_text(packed: bytes) -> str:
    """Five bytes per word, as two characters outside the surrogates."""
    raw = np.frombuffer(packed, np.uint8).reshape(-1, 5).astype(np.uint32)
    high = raw[:, 0] << 12 | raw[:, 1] << 4 | raw[:, 2] >> 4
    low = (raw[:, 2] & 15) << 16 | raw[:, 3] << 8 | raw[:, 4]
    points = np.stack([high, low], axis=1).ravel()
    return (points + np.where(points >= 0xD800, 0x800, 0)).astype("<u4").tobytes().decode("utf-32-le")


def anchored(docs: DataFrame, window: int) -> DataFrame:
    """doc_id, n_words, two signatures of the word sequence, and its chosen phrases."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                n, s1, s2, found = [], [], [], []
                for words in hashed_words(list(text_bytes(part.column(1)))):
                    place = mix(np.arange(1, len(words) + 1, dtype=np.uint64))
                    n.append(len(words))
                    s1.append(np.sum(mix(words ^ place)))
                    s2.append(np.sum(mix(words + place)))
                    found.append(chosen_phrases(words, window) if len(words) >= window else words[:0])
                offsets = np.cumsum([0] + [len(f) for f in found]).astype(np.int32)
                sums = [pa.array(np.array(s, np.uint64).view(np.int64)) for s in (s1, s2)]
                flat = np.concatenate(found).view(np.int64) if found else np.zeros(0, np.int64)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(n, pa.int64()), *sums, pa.ListArray.from_arrays(offsets, flat)],
                                                 ["doc_id", "n_words", "s1", "s2", "phrases"])

    return docs.filter("doc_id is not null").select(F.col("doc_id").cast("long"), "text").mapInArrow(
        find, "doc_id long, n_words long, s1 long, s2 long, phrases array<long>")


def stretches(texts: DataFrame, hot: np.ndarray, window: int) -> DataFrame:
    """Cut ``texts`` (doc_id, text, recurring) into stretches of windows with the
    same recurring anchor: doc_id, start, key (the anchor), stretch (a hash of
    its words), and the words in five bytes each. Equal stretches of one batch
    carry their words only once, with their number."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, seen = [], {}
            for doc, words, known in zip(batch.column(0).to_pylist(), hashed_words(list(text_bytes(batch.column(1)))), batch.column(2)):
                key = window_anchors(words, window)
                is_hot = np.isin(key, hot)
                open_ = is_hot | np.isin(key, np.asarray(known.values, np.int64).view(np.uint64))
                if is_hot.any():
                    key = np.where(is_hot, window_anchors(words, window, hot), key)
                change = np.flatnonzero(np.concatenate([[True], (key[1:] != key[:-1]) | (open_[1:] != open_[:-1])]))
                packed = words.astype(">u8").view(np.uint8).reshape(-1, 8)[:, :5]
                for a, b in zip(change, np.append(change[1:], len(key))):
                    if open_[a]:
                        code = packed[a:b + window - 1].tobytes()
                        name = int.from_bytes(hashlib.blake2b(code, digest_size=8).digest(), "big", signed=True)
                        if name in seen:
                            rows[seen[name]][5] += 1
                        rows.append([doc, int(a), int(key[a].view(np.int64)), name, None if name in seen else code, 1])
                        seen.setdefault(name, len(rows) - 1)
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names)

    types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64()]
    names = ["doc_id", "start", "key", "stretch", "words", "n"]
    return texts.mapInArrow(cut, "doc_id long, start long, key long, stretch long, words binary, n long")


def locate(found: dict[int, list], window: int) -> Iterator[tuple[int, int, list[int]]]:
    """Confirm the recurring windows of ``found`` (stretch to words and number) and
    locate them all with automata: stretch, number, and the ends of its hits."""
    size, texts = 2 * window, {name: as_text(words) for name, (words, _) in found.items()}
    counts: Counter[str] = Counter()
    for name, text in texts.items():
        for at in range(0, len(text) - size + 1, 2):
            counts[text[at:at + size]] += found[name][1]
    recurring = [w for w, n in counts.items() if n > 1]
    ends: dict[int, list[int]] = {}
    for at in range(0, len(recurring), AUTOMATON_WINDOWS):
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for phrase in recurring[at:at + AUTOMATON_WINDOWS]:
            automaton.add_word(phrase)
        automaton.make_automaton()
        for name, text in texts.items():
            hits = [(end + 1) // 2 for end, _ in automaton.iter(text) if end % 2]
            if hits:
                ends.setdefault(name, []).extend(hits)
    for name, hits in ends.items():
        yield name, found[name][1], sorted(hits)


def recurring_spans(pieces: DataFrame, window: int) -> DataFrame:
    """stretch, n, and the spans of words in it (first, end) that recurring windows cover."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, list] = {}
        size, last = 0, None

        def spans() -> pa.RecordBatch:
            rows = []
            for name, n, ends in locate(found, window):
                merged: list[list[int]] = []
                for end in ends:
                    if merged and end - window <= merged[-1][1]:
                        merged[-1][1] = end
                    else:
                        merged.append([end - window, end])
                rows.append((name, n, [{"first": a, "end": b} for a, b in merged]))
            span = pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))
            return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int64(), pa.int64(), span))],
                                              ["stretch", "n", "spans"])

        for batch in batches:
            for key, name, words, n in zip(*(c.to_pylist() for c in batch.columns)):
                if key != last and size > AUTOMATON_WINDOWS:
                    yield spans()
                    found, size = {}, 0
                last = key
                if name in found:
                    found[name][1] += n
                else:
                    found[name] = [words, n]
                    size += len(words) // 5 - window + 1
        yield spans()

    sharded = pieces.filter("words is not null").select("key", "stretch", "words", "n").repartition("key").sortWithinPartitions("key")
    return sharded.mapInArrow(search, "stretch long, n long, spans array<struct<first: long, end: long>>")


def repeated_spans(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Spans of recurring words: doc_id and spans, an array of (first, end) word
    numbers, for every document of ``docs`` (doc_id, text) that has any.

    A doc_id must name one text; repeated rows count as copies of each other.
    Rows without a doc_id, null and empty texts have no part in the search.
    """
    python_ready(docs.sparkSession)
    found = written(anchored(docs, window), "anchors")
    key = ["n_words", "s1", "s2"]
    classes = found.filter(F.col("n_words") >= window).groupBy(*key).agg(F.min("doc_id").alias("rep"), F.count("*").alias("n")).filter("n > 1")
    copies = written(join_groups(found.select("doc_id", *key), written(classes, "copied"), key, "n", found.count(), "doc_id")
                     .filter("rep is not null").select("doc_id", "n_words", "rep").distinct(), "copies")
    others = checked_broadcast(written(copies.filter("doc_id != rep").select("doc_id"), "other-copies"), 16)
    single = found.join(others, "doc_id", "left_anti").select("doc_id", F.explode("phrases").alias("phrase"))
    places = written(single.groupBy("phrase").agg(F.count("*").alias("n")).filter("n > 1"), "phrases")
    total = single.count()
    hot = np.array([r["phrase"] for r in places.filter(F.col("n") > total * HOT_SHARE).select("phrase").collect()], np.int64).view(np.uint64)
    recurring = (join_groups(single, places, ["phrase"], "n", total, "doc_id").filter("n is not null")
                 .groupBy("doc_id").agg(F.collect_set("phrase").alias("recurring")))
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(recurring, "doc_id").select("doc_id", "text", "recurring")
    pieces = written(stretches(texts, hot, window), "stretches")
    spans = written(recurring_spans(pieces, window), "spans")
    placed = (join_groups(pieces.select("doc_id", "start", "stretch"), spans, ["stretch"], "n", pieces.count(), "doc_id")
              .select("doc_id", F.explode(F.transform("spans", lambda s: F.struct((s["first"] + F.col("start")).alias("first"), (s["end"] + F.col("start")).alias("end")))).alias("span")))
    whole = copies.select("doc_id", F.struct(F.lit(0).cast("long").alias("first"), F.col("n_words").alias("end")).alias("span"))
    return placed.union(whole).groupBy("doc_id").agg(F.collect_set("span").alias("spans"))


def remove_repeated_phrases(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_words, n_removed, and
    text, the kept words joined by one space.

    Words are split at spaces and kept as they are. A null, empty or blank text
    has no words. Rows without a doc_id keep all words. An empty table gives no
    rows, and other columns are not read.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, removed, texts = [], [], []
            for text, spans in zip(text_bytes(batch.column(1)), batch.column(2).to_pylist()):
                words, kept, at = text.split(), [], 0
                for span in sorted(spans or (), key=lambda s: (s["first"], s["end"])):
                    kept += words[at:span["first"]]
                    at = max(at, span["end"])
                kept += words[at:]
                n.append(len(words))
                removed.append(len(words) - len(kept))
                texts.append(b" ".join(kept).decode())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.string())],
                                             ["doc_id", "n_words", "n_removed", "text"])

    joined = docs.select(F.col("doc_id").cast("long"), "text").join(repeated_spans(docs, window), "doc_id", "left").select("doc_id", "text", "spans")
    return joined.mapInArrow(cut, "doc_id long, n_words long, n_removed long, text string")


def dedup_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove recurring passages from all documents; the kept text is given as its SHA-256."""
    cleaned = remove_repeated_phrases(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))

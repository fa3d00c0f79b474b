"""Language identification by nearest centroid.

A text is a vector of hashed byte n-gram counts, damped, weighted by IDF and
scaled to unit length. Digits, symbols and line breaks count as word ends. Each language has several centroids, found by spherical
k-means over its training texts, and a text takes the language of the closest
one by cosine. Short texts have low cosines, so a text is judged by the share
of the highest cosine that its number of different n-grams allows. It is
rejected when that share is far below the usual one of unseen texts of its
language, which is measured on training texts left out of the k-means.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexspark.llm.common import checked_broadcast, crc_share, python_ready, text_bytes, written

UNKNOWN = "und"
BUCKETS = 4096
CENTROIDS_PER_LANGUAGE = 4
#: The classifier is fitted on at most this many texts of each language.
SAMPLE_PER_LANGUAGE = 400
#: Each training text is left out of one of this many k-means runs.
FOLDS = 4
#: A text is rejected below REJECT_SHARE of this quantile of the left-out texts' closeness.
LOW_QUANTILE = 0.02
REJECT_SHARE = 0.45
CHUNK = 1 << 20
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


def gram_counts(text: bytes) -> np.ndarray:
    """Counts of a text's byte 2- and 3-grams, hashed into BUCKETS."""
    raw = np.frombuffer(b" %s " % b" ".join(text.translate(_LETTERS).split()), np.uint8)
    counts = np.zeros(BUCKETS)
    for at in range(0, len(raw), CHUNK):
        b = raw[at:at + CHUNK + 2].astype(np.uint32)
        two = b[:-1] * np.uint32(256) + b[1:]
        for gram in (two[:CHUNK], two[:-1] * np.uint32(256) + b[2:] + np.uint32(1 << 24)):
            counts += np.bincount((gram * np.uint32(2654435761)) >> np.uint32(20), minlength=BUCKETS)
    return counts


def has_letter(text: bytes) -> bool:
    return any(map(str.isalpha, text.decode("utf-8", "replace")))


@dataclass(frozen=True)
class LanguageModel:
    """Unit centroids (one row each), their languages, IDF weights, and the
    closeness under which a text is rejected."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    floors: np.ndarray

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        v = np.log1p(counts) * self.idf
        return v / np.maximum(np.linalg.norm(v, axis=1, keepdims=True), 1e-12)

    def predict(self, texts: list[bytes]) -> list[tuple[str, float, bool]]:
        """Language, score from 0 to 1 and rejection of each text."""
        if not texts or not self.languages:
            return [(UNKNOWN, 0.0, True)] * len(texts)
        best, top, close = nearest(self.vectors(np.stack([gram_counts(t) for t in texts])), self.centroids)
        return [(self.languages[b], float(min(max(s, 0.0), 1.0)), bool(c < self.floors[b])) if has_letter(t)
                else (UNKNOWN, 0.0, True) for t, b, s, c in zip(texts, best, top, close)]


def nearest(x: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each unit vector: its closest centroid, their cosine, and its closeness,
    the cosine as a share of the highest one that a vector with as many entries
    can have with that centroid."""
    similar = x @ centroids.T
    best = similar.argmax(axis=1)
    top = similar[np.arange(len(x)), best]
    highest = np.sqrt(np.cumsum(np.sort(centroids ** 2, axis=1)[:, ::-1], axis=1))
    return best, top, top / highest[best, np.maximum(np.count_nonzero(x, axis=1), 1) - 1]


def spherical_kmeans(x: np.ndarray, k: int, seed: int = 0, rounds: int = 15) -> np.ndarray:
    rng = np.random.default_rng(seed)
    centre = x[rng.choice(len(x), min(k, len(x)), replace=False)]
    for _ in range(rounds):
        near = (x @ centre.T).argmax(axis=1)
        sums = np.stack([x[near == j].sum(axis=0) if (near == j).any() else centre[j] for j in range(len(centre))])
        centre = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    return centre


def rejection_floor(x: np.ndarray) -> float:
    """The closeness under which a text is rejected, from the training vectors of
    its language. A single text says nothing about others, so it rejects none."""
    x = np.unique(x, axis=0)
    if len(x) < 2:
        return 0.0
    fold = np.arange(len(x)) % FOLDS
    left_out = [nearest(x[fold == f], spherical_kmeans(x[fold != f], CENTROIDS_PER_LANGUAGE))[2] for f in set(fold)]
    return REJECT_SHARE * float(np.quantile(np.concatenate(left_out), LOW_QUANTILE))


def sampled(labelled: DataFrame, per_language: int) -> DataFrame:
    """Of each language, the ``per_language`` rows with the smallest hashed ids.
    Rows that cannot be among them are left out before the ranking, so that no
    task ranks a whole language."""
    rows = labelled.select("doc_id", "lang", F.xxhash64("doc_id").alias("_order"))
    share = F.lit(4.0 * per_language) / F.col("n")
    sizes = rows.groupBy("lang").agg(F.count("*").alias("n")).select("lang", (share * 2.0 ** 64 - 2.0 ** 63).alias("_end"))
    sizes = checked_broadcast(written(sizes, "language-sizes"), 40)
    order = Window.partitionBy("lang").orderBy("_order", "doc_id")
    picked = (rows.join(sizes, "lang").filter(F.col("_order") <= F.col("_end"))
              .withColumn("_rank", F.row_number().over(order)).filter(F.col("_rank") <= per_language)
              .select(F.col("doc_id").alias("_picked")).distinct())
    return labelled.join(checked_broadcast(written(picked, "language-sample"), 16),
                         F.col("doc_id") == F.col("_picked"), "left_semi").select("lang", "text")


def fit(train: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit on ``train`` (doc_id, text, lang). Of each language, the
    ``per_language`` texts with the smallest hashed ids are used; rows without
    text or language are left out. No usable row gives a model that rejects all.
    Each language is clustered in a task of its own, and only its centroids reach
    the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = [gram_counts(t).astype(np.float32).tobytes() for t in text_bytes(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(grams, pa.binary())], ["lang", "grams"])

    def document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, held = 0, np.zeros(BUCKETS)
        for batch in batches:
            for grams in batch.column(0):
                n, held = n + 1, held + (np.frombuffer(grams.as_py(), np.float32) > 0)
        yield pa.RecordBatch.from_arrays([pa.array([n]), pa.array([held.tobytes()], pa.binary())], ["n", "held"])

    def cluster(rows: pd.DataFrame) -> pd.DataFrame:
        own = weigher.vectors(np.stack([np.frombuffer(g, np.float32) for g in sorted(rows["grams"])]))
        centre = spherical_kmeans(own, CENTROIDS_PER_LANGUAGE)
        return pd.DataFrame({"lang": rows["lang"].iloc[0], "floor": rejection_floor(own), "centre": [c.tobytes() for c in centre]})

    python_ready(train.sparkSession)
    labelled = train.filter("text is not null and lang is not null and text != ''")
    sample = written(sampled(labelled, per_language).mapInArrow(count, "lang string, grams binary"), "language-grams")
    parts = sample.select("grams").coalesce(32).mapInArrow(document_counts, "n long, held binary").collect()
    n = sum(r["n"] for r in parts)
    if not n:
        return LanguageModel(np.ones(BUCKETS), np.zeros((0, BUCKETS)), [], np.zeros(0))
    idf = np.log((1 + n) / (1 + sum(np.frombuffer(r["held"]) for r in parts))) + 1
    weigher = LanguageModel(idf, np.zeros((0, BUCKETS)), [], np.zeros(0))
    found = sample.groupBy("lang").applyInPandas(cluster, "lang string, floor double, centre binary").collect()
    found = sorted((r["lang"], bytes(r["centre"]), r["floor"]) for r in found)
    return LanguageModel(idf, np.stack([np.frombuffer(c) for _, c, _ in found]), [name for name, _, _ in found],
                         np.array([floor for _, _, floor in found]))


def drop_unknown(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` without the rows whose text the model rejects. Every row is judged
    where it lies, so none needs an id and nothing is shuffled."""

    @F.arrow_udf("boolean")
    def known(texts: pa.Array) -> pa.Array:
        found = []
        for at in range(0, len(texts), 256):
            found += [not rejected for _, _, rejected in shared.value.predict(list(text_bytes(texts[at:at + 256])))]
        return pa.array(found, pa.bool_())

    python_ready(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.filter(known("text"))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, lang_pred, score, rejected.

    A null text, or one without any letter, is ``und`` with score 0 and is
    rejected. Whole texts are read, whatever their length. An empty table gives
    no rows. Other columns are not read.
    """

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                found = shared.value.predict(list(text_bytes(part.column(1))))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *(pa.array(c, t) for c, t in zip(zip(*found), (pa.string(), pa.float64(), pa.bool_())))],
                    ["doc_id", "lang_pred", "score", "rejected"])

    python_ready(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        label, "doc_id long, lang_pred string, score double, rejected boolean")


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model fitted on three quarters
    of them; ``held_out`` marks the quarter it never saw."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    model = fit(docs.filter(F.coalesce(crc_share("doc_id", 4) != 2, F.lit(False))))
    held_out = F.coalesce(crc_share("doc_id", 4) == 2, F.lit(False))
    return identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")

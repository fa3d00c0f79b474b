"""Label free text with an emotion and attach curated recommendations.

Two labellers share one output shape (``label, score``):

* :func:`classify_text` runs any pretrained text classifier in an iterator
  pandas UDF. The caller passes a factory; each Python worker calls it once
  and reuses the model for every Arrow batch it scores.
* :func:`keyword_labels` is a lexicon labeller expressed in Spark SQL: it
  counts keyword hits per label and needs no Python at all.

The curated lists are folded to one row per emotion *before* they are joined
to the texts, so the join never multiplies rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.functions import pandas_udf

from lexspark.session import broadcast_if_small, ship_package

EMOTIONS = ("joy", "sadness", "anger", "fear", "surprise", "disgust", "neutral")
FALLBACK = "neutral"
NO_LABEL = "unknown"
LABEL_SCHEMA = "label string, score double"

# Scorers of this Python worker by their token, the latest few of them.
_MODELS: dict[str, object] = {}
KEPT_MODELS = 4
# Most weights that a broadcast text classifier may have.
MODEL_ROWS = 1_000_000


def _model(token: str, factory: Callable[[], object]):
    """The scorer named by ``token``, which is made on the driver for each use
    of ``classify_text``: a worker sees a new factory object in every task."""
    if token not in _MODELS:
        while len(_MODELS) >= KEPT_MODELS:
            _MODELS.pop(next(iter(_MODELS)))
        _MODELS[token] = factory()
    return _MODELS[token]


def classify_text(df: DataFrame, col: str, make_scorer: Callable[[], Callable[[pd.Series], pd.DataFrame]],
                  out: str = "prediction") -> DataFrame:
    """Add ``out: struct<label string, score double>``, the top-1 label of
    each text from the scorer that ``make_scorer`` builds.

    The scorer takes a pandas Series of texts and returns a frame with
    columns ``label`` and ``score``. It is built once per Python worker.
    """

    ship_package(df.sparkSession)
    token = uuid.uuid4().hex

    @pandas_udf(LABEL_SCHEMA)
    def _score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scorer = _model(token, make_scorer)
        for texts in batches:
            res = scorer(texts.fillna(""))
            yield pd.DataFrame({"label": res["label"].astype(object), "score": res["score"].astype(float)})

    return df.withColumn(out, _score(F.col(col)))


def keyword_tokens(c: Column) -> Column:
    """Maximal runs of letters of the lower-cased text."""
    return F.regexp_extract_all(F.lower(c), F.lit(r"\p{L}+"), 0)


def keyword_labels(df: DataFrame, col: str, rules: Sequence[tuple[str, Sequence[str]]],
                   out: str = "raw_label") -> DataFrame:
    """Add ``out``: the label with most keyword hits among its tokens, ties to
    the earlier rule; no hit gives 'unknown'. ``rules`` is an ordered list of
    (label, keywords). The text is split once, and only its keywords are kept
    for counting."""
    keywords = sorted({w for _, kw in rules for w in kw})

    def hits(kw):
        words = list(kw)
        return F.size(F.filter("_keywords", lambda t: t.isin(words)))

    scored = [
        F.struct(hits(kw).alias("hits"),
                 F.lit(-i).alias("order"), F.lit(label).alias("label"))
        for i, (label, kw) in enumerate(rules)]
    best = F.col("_best")
    return (df.withColumn("_keywords", F.filter(keyword_tokens(F.col(col)), lambda t: t.isin(keywords)))
            .withColumn("_best", F.array_max(F.array(*scored)))
            .withColumn(out, F.when(best["hits"] > 0, best["label"]).otherwise(F.lit(NO_LABEL)))
            .drop("_keywords", "_best"))


def keyword_scorer(rules: Sequence[tuple[str, Sequence[str]]]) -> Callable[[], Callable[[pd.Series], pd.DataFrame]]:
    """A scorer factory for :func:`classify_text` built from keyword rules:
    the label with most hits wins (ties to the earlier rule), its score the
    share of tokens that hit it."""
    import regex

    rules = [(label, frozenset(kw)) for label, kw in rules]

    def make():
        pattern = regex.compile(r"\p{L}+")

        def score(texts: pd.Series) -> pd.DataFrame:
            labels, scores = [], []
            for t in texts:
                toks = pattern.findall(t.lower())
                best, best_hits = NO_LABEL, 0
                for label, kw in rules:
                    hits = sum(1 for x in toks if x in kw)
                    if hits > best_hits:
                        best, best_hits = label, hits
                labels.append(best)
                scores.append(best_hits / len(toks) if toks else 0.0)
            return pd.DataFrame({"label": labels, "score": scores})

        return score

    return make


def linear_scorer(weights: DataFrame) -> Callable[[], Callable[[pd.Series], pd.DataFrame]]:
    """A scorer factory for :func:`classify_text` from the weights of a linear
    bag-of-words classifier: ``label, token, weight``, with a label's constant
    under the empty token.

    A label's score is its constant plus the weights of all tokens of the text,
    repeats counted; its softmax share is returned, and ties go to the smaller
    label. The weights are broadcast, so they may take MODEL_ROWS rows at most.
    """
    rows = weights.select("label", "token", "weight").distinct().limit(MODEL_ROWS + 1).collect()
    if not 0 < len(rows) <= MODEL_ROWS:
        raise ValueError(f"a text classifier needs 1 to {MODEL_ROWS} weights")
    shared = weights.sparkSession.sparkContext.broadcast([tuple(r) for r in rows])

    def make():
        import regex

        labels = sorted({label for label, _, _ in shared.value})
        table: dict[str, np.ndarray] = {}
        for label, token, weight in shared.value:
            table.setdefault(token, np.zeros(len(labels)))[labels.index(label)] = weight
        constant, pattern = table.pop("", np.zeros(len(labels))), regex.compile(r"\p{L}+")

        def score(texts: pd.Series) -> pd.DataFrame:
            totals = np.array([sum((table[t] for t in pattern.findall(text.lower()) if t in table), constant) for text in texts])
            totals = totals.reshape(-1, len(labels))
            share = np.exp(totals - totals.max(axis=1, keepdims=True))
            return pd.DataFrame({"label": [labels[i] for i in totals.argmax(axis=1)], "score": share.max(axis=1) / share.sum(axis=1)})

        return score

    return make


def normalize_label(df: DataFrame, col: str = "raw_label", known: Sequence[str] = EMOTIONS,
                    fallback: str = FALLBACK, out: str = "emotion") -> DataFrame:
    """Lower-case the label; one outside ``known`` becomes ``fallback``."""
    low = F.lower(F.col(col))
    return df.withColumn(out, F.when(low.isin(list(known)), low).otherwise(F.lit(fallback)))


def playlists(tracks: DataFrame, words: DataFrame) -> DataFrame:
    """One row per emotion in either table: ``emotion, music_list,
    loanwords`` in curated order; an emotion missing from a table gets []."""
    t = tracks.groupBy("emotion").agg(F.sort_array(F.collect_list(
        F.struct("position", "title", "video_id"))).alias("_t"))
    w = words.groupBy("emotion").agg(F.sort_array(F.collect_list(
        F.struct("position", "katakana", "meaning", "language", "iso2"))).alias("_w"))
    j = t.join(w, "emotion", "full_outer")
    music = F.transform(F.coalesce("_t", F.array()), lambda s: F.struct(
        s["title"].alias("title"), s["video_id"].alias("video_id")))
    loan = F.transform(F.coalesce("_w", F.array()), lambda s: F.struct(
        s["katakana"].alias("katakana"), s["meaning"].alias("meaning"),
        s["language"].alias("language"), s["iso2"].alias("iso2")))
    return j.select("emotion", music.alias("music_list"), loan.alias("loanwords"))


MUSIC_TYPE = "array<struct<title:string,video_id:string>>"
LOANWORD_TYPE = "array<struct<katakana:string,meaning:string,language:string,iso2:string>>"


def recommend_by_label(df: DataFrame, lists: DataFrame, col: str = "emotion") -> DataFrame:
    """Attach ``music_list`` and ``loanwords`` of each row's emotion ([] if
    the emotion has none). ``lists`` is :func:`playlists` output, one row per
    emotion; it is broadcast after a check of its size."""
    small = broadcast_if_small(lists.withColumnRenamed("emotion", "_e"),
                               F.octet_length(F.to_json(F.struct("music_list", "loanwords"))))
    j = df.join(small, F.col(col) == F.col("_e"), "left")
    return j.select(
        *df.columns,
        F.coalesce("music_list", F.array().cast(MUSIC_TYPE)).alias("music_list"),
        F.coalesce("loanwords", F.array().cast(LOANWORD_TYPE)).alias("loanwords"))

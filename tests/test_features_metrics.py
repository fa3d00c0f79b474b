"""N-grams, TF-IDF weights, the split, class weights and the evaluation
metrics against values worked out by hand."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from lexspark.functions.ngrams import char_wb_ngrams
from lexspark.operators.features import fit_vocabulary, term_counts, tfidf

KEY = ["word", "code"]


def words_df(spark, words):
    return spark.createDataFrame([(w, "eng") for w in words], "word string, code string")


def test_char_ngrams_pad_and_keep_repeats(spark):
    df = spark.createDataFrame([("ン",), ("ココココ",), ("ab CD",), ("",)], "w string")
    got = [r[0] for r in df.select(char_wb_ngrams("w")).collect()]
    assert got[0] == [" ン", "ン ", " ン "]
    assert got[1].count("ココ") == 3 and " ココ" in got[1] and "ココココ" in got[1]
    assert got[2] == [" a", "ab", "b ", " ab", "ab ", " ab ", " c", "cd", "d ", " cd", "cd ", " cd "]
    assert got[3] == []


def test_tfidf_golden(spark):
    ws = words_df(spark, ["ココア", "ココココ", "コア", "ン"])
    vocab, n = fit_vocabulary(ws, KEY)
    v = {r["ngram"]: (r["df"], r["idf"]) for r in vocab.collect()}
    assert n == 4
    assert set(v) == {" コ", " ココ", "ア ", "コア", "コア ", "ココ"}
    assert v[" コ"][0] == 3 and v[" コ"][1] == pytest.approx(1.223144, abs=1e-6)
    assert v["ココ"][1] == pytest.approx(1.510826, abs=1e-6)
    ids = [r["ngram"] for r in vocab.orderBy("feature_id").collect()]
    assert ids == sorted(ids)
    w = {(r["word"], r["ngram"]): r["weight"]
         for r in tfidf(term_counts(ws, KEY), vocab, KEY).collect()}
    want = {("ココア", " コ"): 0.340432, ("ココココ", " コ"): 0.328883, ("コア", " コ"): 0.423442,
            ("ココア", " ココ"): 0.420501, ("ココココ", " ココ"): 0.406236, ("ココア", "ア "): 0.420501,
            ("コア", "ア "): 0.523035, ("ココア", "コア"): 0.420501, ("コア", "コア"): 0.523035,
            ("ココア", "コア "): 0.420501, ("コア", "コア "): 0.523035, ("ココア", "ココ"): 0.420501,
            ("ココココ", "ココ"): 0.852531}
    assert set(w) == set(want)
    for k, x in want.items():
        assert w[k] == pytest.approx(x, abs=1e-6)
    # ン keeps no vocabulary n-gram, so it has no weights.
    assert not any(k[0] == "ン" for k in w)


def test_empty_vocabulary_is_an_error(spark):
    with pytest.raises(ValueError, match="empty vocabulary"):
        fit_vocabulary(words_df(spark, ["ア", "イ"]), KEY)


def _golden(spark):
    names = ["English", "French", "German"]
    cells = [[457, 19, 18], [26, 165, 11], [22, 22, 62]]
    rows = [(f"w{t}{p}{i}", "c", names[t], names[p], t == p)
            for t in range(3) for p in range(3) for i in range(cells[t][p])]
    return spark.createDataFrame(rows, "word string, code string, true_language string, "
                                 "predicted_language string, correct boolean")


def test_ngrams_are_counted_within_their_row(spark):
    words = ["ババババ", "ア", "", "ラララ ラ"]
    rows = spark.createDataFrame([(i, w) for i, w in enumerate(words)], "id int, word string")
    counts = term_counts(rows, ["id"])
    grams = {r["id"]: Counter(r["g"]) for r in rows.select("id", char_wb_ngrams("word").alias("g")).collect()}
    assert sorted(map(tuple, counts.collect())) == sorted((i, g, n) for i, found in grams.items() for g, n in found.items())
    # No task gathers the n-grams of all its rows to count them.
    assert not re.search(r"Aggregate \[[^\]]*ngram", counts._jdf.queryExecution().optimizedPlan().toString())

"""Validation of requests, softmax confidences, ranking, and model
persistence with scoring unchanged after a round trip."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lexspark.operators import requests
from lexspark.operators.features import NgramSpec, fit_vocabulary, term_counts, tfidf
from lexspark.operators.model import best_label, centroid_model, decision_scores, softmax
from lexspark.operators.prepare import encode_labels
from lexspark.sources import model_store

CASES = [
    (1, "テレビ"), (2, "テレビ"), (3, "・"), (4, "テレビ\n"), (5, "テレビ\r"), (6, "　テレビ\t"),
    (7, "ﾃﾚﾋﾞ"), (8, "てれび"), (9, "TV"), (10, ""), (11, None), (12, "テ​レビ"), (13, " テレビ "),
]


def req(spark):
    return spark.createDataFrame(CASES, "request_id long, word string")


def test_validation_reasons(spark):
    got = {r["request_id"]: (r["clean"], r["error"]) for r in
           requests.validate(req(spark), "request_id", "word").collect()}
    assert got[1] == ("テレビ", None) and got[3] == ("・", None)
    for i in (4, 5, 6, 13):
        assert got[i] == ("テレビ", None)
    for i in (7, 8, 9, 12):
        assert got[i][1] == "script"
    assert got[10] == ("", "empty") and got[11] == (None, "empty")


def test_script_filter_as_typed(spark):
    kept = sorted(r["request_id"] for r in requests.filter_script(req(spark)).collect())
    assert kept == [1, 2, 3, 4]


def test_split_lines(spark):
    df = spark.createDataFrame([(1, "ア イ　ウ\tエ\r\nオ"), (2, "   "), (3, None), (1, "ア イ　ウ\tエ\r\nオ")],
                               "request_id long, word string")
    got = [(r["request_id"], r["pos"], r["token"]) for r in
           requests.split_lines(df).orderBy("request_id", "pos").collect()]
    assert got == [(1, 1, "ア"), (1, 2, "イ"), (1, 3, "ウ"), (1, 4, "エ"), (1, 5, "オ")]


@pytest.mark.parametrize("scores,want", [
    ([1.0, 0.0, -1.0], [0.6652, 0.2447, 0.0900]),
    ([1001.0, 1000.0, 999.0], [0.6652, 0.2447, 0.0900]),
    ([0.5, 0.5, 0.5], [0.3333, 0.3333, 0.3333]),
])
def test_softmax(spark, scores, want):
    df = spark.createDataFrame([(scores,)], "s array<double>")
    got = df.select(softmax(F.col("s")).alias("c"), best_label(F.col("s")).alias("b")).first()
    assert got["c"] == pytest.approx(want, abs=1e-4)
    assert got["b"] == 0


def _model(spark):
    words = spark.createDataFrame(
        [("コーヒー", "eng", "English"), ("コーラ", "eng", "English"), ("コーン", "eng", "English"),
         ("バレエ", "fre", "French"), ("バゲット", "fre", "French"), ("バレー", "fre", "French"),
         ("アルバイト", "ger", "German"), ("アルト", "ger", "German"), ("カルテ", "ger", "German")],
        "word string, code string, language string")
    classes = encode_labels(words)
    words = words.join(classes, "language")
    key = ["word", "code"]
    vocab, n = fit_vocabulary(words, key)
    w = tfidf(term_counts(words, key, keep=["label"]), vocab, key, keep=["label"])
    return centroid_model(w, words, vocab, classes, n, vocab.count(), NgramSpec())


def test_unknown_word_scores_intercepts(spark):
    m = _model(spark)
    df = spark.createDataFrame([("ン",)], "word string")
    s = decision_scores(m, df).first()["scores"]
    assert s == pytest.approx(m.intercepts)


def test_model_round_trip(spark, tmp_path):
    m = _model(spark)
    path = str(tmp_path / "model")
    counts = model_store.save_model(m, path)
    assert counts["classes"] == 3 and counts["coef"] == 3 * m.vocab_rows + 3
    back = model_store.load_model(spark, path)
    assert back.names == m.names and back.intercepts == pytest.approx(m.intercepts)
    df = spark.createDataFrame([("コーラ",), ("バレエ",), ("ン",)], "word string")
    a = {r["word"]: r["scores"] for r in decision_scores(m, df).collect()}
    b = {r["word"]: r["scores"] for r in decision_scores(back, df).collect()}
    for k in a:
        assert b[k] == pytest.approx(a[k], abs=1e-12)


def test_missing_parts_are_named(spark, tmp_path):
    path = str(tmp_path / "empty-model")
    with pytest.raises(model_store.MissingModelParts) as err:
        model_store.load_model(spark, path)
    assert set(err.value.missing) == {"classes", "vocab", "coef", "params"}

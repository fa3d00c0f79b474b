"""The scoring stream equals batch scoring, across a stop and restart and
with redeliveries; landing requests is idempotent; text labelling and the
curated lists."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from lexspark.operators import emotion, requests
from lexspark.operators.emotion import classify_text, linear_scorer

from compare import rows_of


@pytest.mark.parametrize("day_col", [None, "ingested_at"])
def test_ingest_is_idempotent(spark, odd_dir, tmp_path, day_col):
    reqs = spark.read.parquet(os.path.join(odd_dir, "word_requests.parquet"))
    target = str(tmp_path / "landed")
    half = reqs.where(F.col("request_id") % 2 == 0)
    requests.ingest(half, "request_id", target, day_col)
    once = requests.ingest(reqs, "request_id", target, day_col)
    n = reqs.select("request_id").distinct().count()
    assert once.count() == n and once.select("request_id").distinct().count() == n
    assert once.columns == [*reqs.columns, "n_deliveries"]
    again = requests.ingest(reqs, "request_id", target, day_col)
    assert sorted(map(repr, rows_of(again))) == sorted(map(repr, rows_of(once)))
    dup = reqs.groupBy("request_id").count().where("count > 1").select("request_id").limit(1).collect()
    if dup:
        row = again.where(F.col("request_id") == dup[0][0]).first()
        assert row["n_deliveries"] == 2


RULES = (("Joy", ("happy", "glad")), ("sadness", ("tears",)), ("calm", ("quiet",)))


def test_labels_normalise_and_recommend(spark):
    # Made-up texts for the test.
    texts = spark.createDataFrame(
        [(1, "So HAPPY and glad"), (2, "tears, tears and a happy end"), (3, "a quiet day"),
         (4, "nothing here"), (5, "   "), (6, None)], "text_id long, text string")
    v = requests.validate(texts, "text_id", "text", char_class=None)
    valid = v.where(F.col("error").isNull()).select("text_id", F.col("clean").alias("text"))
    lab = emotion.normalize_label(emotion.keyword_labels(valid, "text", RULES))
    got = {r["text_id"]: (r["raw_label"], r["emotion"]) for r in lab.collect()}
    assert got == {1: ("Joy", "joy"), 2: ("sadness", "sadness"), 3: ("calm", "neutral"),
                   4: ("unknown", "neutral")}
    udf = emotion.classify_text(valid, "text", emotion.keyword_scorer(RULES))
    by_udf = {r["text_id"]: r["prediction"]["label"] for r in udf.collect()}
    assert by_udf == {k: g[0] for k, g in got.items()}
    tracks = spark.createDataFrame([("joy", 2, "B", "b"), ("joy", 1, "A", "a"), ("neutral", 1, "N", "n")],
                                   "emotion string, position int, title string, video_id string")
    words = spark.createDataFrame([("sadness", 1, "ナミダ", "tears", "English", "GB")],
                                  "emotion string, position int, katakana string, meaning string, "
                                  "language string, iso2 string")
    lists = emotion.playlists(tracks, words)
    rec = {r["text_id"]: r for r in emotion.recommend_by_label(lab, lists).collect()}
    assert [t["title"] for t in rec[1]["music_list"]] == ["A", "B"] and rec[1]["loanwords"] == []
    assert rec[2]["music_list"] == [] and rec[2]["loanwords"][0]["katakana"] == "ナミダ"
    assert [t["title"] for t in rec[4]["music_list"]] == ["N"]


def test_keyword_labels_split_each_text_once(spark):
    from lexspark.operators.emotion import keyword_labels

    rules = [("joy", ("happy", "glad")), ("fear", ("afraid",))]
    texts = spark.createDataFrame([(1, "Glad, happy; afraid"), (2, "afraid glad"), (3, ""), (4, None), (5, "AFRAID")], "id int, text string")
    out = keyword_labels(texts, "text", rules)
    assert {r["id"]: r["raw_label"] for r in out.collect()} == {1: "joy", 2: "joy", 3: "unknown", 4: "unknown", 5: "fear"}
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all") == 1


def test_linear_text_classifier(spark):
    # Made-up weights and texts for the test.
    weights = spark.createDataFrame([("Joy", "", 0.5), ("Joy", "glad", 2.0), ("calm", "", 0.0), ("calm", "é", 1.0), ("calm", "é", 1.0)],
                                    "label string, token string, weight double")
    texts = spark.createDataFrame([(1, "GLAD é é"), (2, "É é!"), (3, "other"), (4, "")], "text_id long, text string")
    got = classify_text(texts, "text", linear_scorer(weights)).select("text_id", "prediction.*").orderBy("text_id").collect()
    share = lambda a, b: pytest.approx(1 / (1 + math.exp(b - a)))
    assert [tuple(r) for r in got] == [(1, "Joy", share(2.5, 2.0)), (2, "calm", share(2.0, 0.5)), (3, "Joy", share(0.5, 0)), (4, "Joy", share(0.5, 0))]


def test_landing_computes_the_rows_once(spark, tmp_path):
    made = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def word(i):
        made.add(1)
        return str(i)

    rows = spark.range(40).select(F.col("id").alias("request_id"), word("id").alias("word"),
                                  F.date_add(F.lit("2026-01-01"), (F.col("id") % 3).cast("int")).alias(requests.DAY))
    requests.land(rows, f"{tmp_path}/landed")
    assert made.value == 40
    assert spark.read.parquet(f"{tmp_path}/landed").where("word = request_id").groupBy(requests.DAY).count().count() == 3

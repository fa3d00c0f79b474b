"""Catalog lookups one edit away against a plain comparison of all words, and
daily drift against a plain count. All words are made up for the test."""

from __future__ import annotations

import datetime
import random

import pytest
from pyspark.sql import functions as F

from lexspark.operators.drift import vocabulary_drift
from lexspark.operators.features import fit_vocabulary
from lexspark.operators.lookup import look_up, one_edit_pairs


def one_edit(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_pairs_one_edit_apart(spark):
    rng = random.Random(1)
    made = lambda: {"".join(rng.choices("アイウー・", k=rng.randint(1, 5))) for _ in range(250)} | {"ア" * 300}
    asked, known = made() | {"ア" * 299, "イ" * 400}, made()
    rows = lambda words: spark.createDataFrame([(w,) for w in words], "word string").repartition(3)
    got = one_edit_pairs(rows(asked), rows(known)).collect()
    assert sorted(map(tuple, got)) == sorted((a, b) for a in asked for b in known if one_edit(a, b))
    assert one_edit_pairs(rows(asked), rows(known).filter("false")).count() == 0


def test_lookup(spark):
    words = spark.createDataFrame([("コーヒー", 3), ("コーヒ", 1), ("ナイ", 2)], "word string, n_requests long")
    catalog = spark.createDataFrame([("dut", "Dutch", "コーヒー", "coffee"), ("eng", "English", "コーヒー", ""), ("eng", "English", "コピー", "copy")],
                                    "code string, language string, word string, meaning string")
    got = sorted(map(tuple, look_up(words, catalog).collect()), key=str)
    assert got == [("コーヒ", 1, 1, "コーヒー", "dut", "Dutch", "coffee"), ("コーヒ", 1, 1, "コーヒー", "eng", "English", ""),
                   ("コーヒー", 3, 0, "コーヒー", "dut", "Dutch", "coffee"), ("コーヒー", 3, 0, "コーヒー", "eng", "English", ""),
                   ("ナイ", 2, None, None, None, None, None)]


@pytest.mark.parametrize("zone", ["UTC", "Asia/Tokyo", "America/New_York"])
def test_drift_by_utc_day(spark, zone):
    train = spark.createDataFrame([("アイウ", "eng"), ("アイエ", "fre")], "word string, code string")
    vocab, _ = fit_vocabulary(train, ["word", "code"])  # " ア", "アイ" and " アイ" are in both words
    at = lambda day, hour: datetime.datetime(2026, 3, day, hour, tzinfo=datetime.timezone.utc)
    sent = [(1, at(1, 0), "アイウ"), (1, at(1, 0), "アイウ"), (2, at(1, 23), "　アイオ\t"), (3, at(1, 23), "abc"), (4, at(2, 0), None), (5, at(2, 23), " ")]
    requests = spark.createDataFrame(sent, "request_id long, received_at timestamp, word string")
    try:
        spark.conf.set("spark.sql.session.timeZone", zone)
        got = vocabulary_drift(requests, train, vocab).select(F.col("day").cast("string"), "n_requests", "n_rejected", "unseen_words", "unseen_ngrams")
        # Nine n-grams of each valid word: four of length 2, three of length 3, two of length 4.
        assert sorted(map(tuple, got.collect())) == [("2026-03-01", 3, 1, 0.5, 12 / 18), ("2026-03-02", 2, 2, None, None)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")

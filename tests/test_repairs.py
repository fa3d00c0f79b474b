"""Exact split quotas, landing under another time zone, scorers kept apart,
missing display metadata, and restarts of the scoring job."""

from __future__ import annotations

import os
import shutil

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lexspark.operators.emotion import classify_text
from lexspark.operators.requests import ingest
from lexspark.plans import jobs


def test_landing_again_in_another_time_zone_adds_nothing(spark, tmp_path):
    rows = spark.range(50).select("id", F.timestamp_seconds(F.col("id") * 3600 + 1_770_000_000).alias("at"))
    rows.write.parquet(str(tmp_path / "raw"))
    raw = spark.read.parquet(str(tmp_path / "raw"))
    try:
        for zone in ("UTC", "Asia/Tokyo", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert ingest(raw, "id", str(tmp_path / "landed"), day_col="at").count() == 50
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_many_scorers_in_one_session_keep_their_labels(spark):
    def make(name):
        return lambda: lambda texts: pd.DataFrame({"label": [name] * len(texts), "score": 1.0})

    texts = spark.range(40).select(F.col("id").cast("string").alias("t")).repartition(4)
    for i in range(8):
        got = classify_text(texts, "t", make(f"made-up {i}")).select("prediction.label").distinct().collect()
        assert [r[0] for r in got] == [f"made-up {i}"]


def test_a_class_without_metadata_is_an_error_for_any_selection(spark, small_dir, tmp_path):
    for name in ("lexicon_lines", "lang_names", "lang_countries", "class_styles"):
        rows = spark.read.parquet(os.path.join(small_dir, f"{name}.parquet"))
        (rows.filter("language != 'German'") if name == "class_styles" else rows).write.parquet(str(tmp_path / f"{name}.parquet"))
    with pytest.raises(ValueError, match="German"):
        jobs.list_classes(spark, str(tmp_path)).count()


def test_scoring_jobs_resume_and_restore(spark, small_dir):
    first = jobs.score_stream(spark, small_dir)
    files = set(first.inputFiles())
    assert set(jobs.score_stream(spark, small_dir).inputFiles()) == files
    scored = jobs.score_with_trained_model(spark, small_dir).select("request_id", "prediction.language").orderBy("request_id")
    again = jobs.score_with_trained_model(spark, small_dir).select("request_id", "prediction.language").orderBy("request_id")
    assert scored.count() == first.count() and scored.take(300) == again.take(300)


def test_a_replaced_request_file_is_scored_anew(spark, small_dir, tmp_path):
    for name in ("lexicon_lines", "lang_names", "class_styles"):
        shutil.copyfile(f"{small_dir}/{name}.parquet", tmp_path / f"{name}.parquet")
    requests = pq.read_table(f"{small_dir}/word_requests.parquet")
    for part in (requests.slice(0, 40), requests.slice(40, 60)):
        pq.write_table(part, tmp_path / "word_requests.parquet")
        got = {r["request_id"] for r in jobs.score_stream(spark, str(tmp_path)).select("request_id").collect()}
        assert got == set(part["request_id"].to_pylist())

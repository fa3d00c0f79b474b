"""Shared fixtures: one local Spark session and the folder of test tables.

The folder holding the table sets (sf0.001, sf0.01, sf0.1, odd) comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    tmp = tempfile.mkdtemp(prefix="lexspark-test-")
    session = (SparkSession.builder.master("local[4]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.checkpoint.dir", os.path.join(tmp, "shared"))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def small_model(spark):
    """A nearest-centroid model over nine made-up training words."""
    from lexspark.operators.features import NgramSpec, fit_vocabulary, term_counts, tfidf
    from lexspark.operators.model import centroid_model
    from lexspark.operators.prepare import encode_labels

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


@pytest.fixture(scope="session")
def small_styles(small_model):
    return [{"language": n, "country": n, "iso2": n[:2].upper(), "color": "#112233"} for n in small_model.names]

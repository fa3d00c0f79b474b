"""The sharded fit reaches the optimum of the fit that holds all weights in one place."""

from __future__ import annotations

import numpy as np
import pytest
from lexspark.plans import jobs


def test_a_large_model_is_trained_in_shards(spark, small_dir, monkeypatch):
    ts = jobs.training_set(spark, small_dir)
    fz, sp = jobs.features(ts), jobs.stratified_split(spark, small_dir).checkpoint()
    dense, _ = jobs.fit_svm(fz, sp, tol=0.02)
    monkeypatch.setattr(jobs, "DENSE_BYTES", 0)
    sharded, _ = jobs.fit_svm(fz, sp, tol=0.02)
    values = lambda model: {(r["label"], r["ngram"]): r["coef"] for r in model.coef_table().collect()}
    want, got = values(dense), values(sharded)
    assert set(got) == set(want) and max(abs(got[x] - want[x]) for x in want) < 0.1


def test_no_large_weights_pass_through_the_driver():
    assert jobs.in_shards(3, 50_000) and not jobs.in_shards(3, 7_000)

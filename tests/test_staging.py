"""The training words are staged once per input and read back by later
jobs; the staged rows equal a fresh build, and a changed input is staged
anew."""

from __future__ import annotations

from pyspark.sql import functions as F

from lexspark.operators import prepare
from lexspark.plans import pipeline

from compare import rows_of


def test_training_set_is_staged_once_and_equals_a_fresh_build(spark, small_dir):
    first = pipeline.training_set(spark, small_dir)
    again = pipeline.training_set(spark, small_dir)
    assert first.path is not None and first.path == again.path
    fresh, classes = prepare.preprocess(pipeline.pairs(spark, small_dir),
                                        pipeline.table(spark, small_dir, "lang_names"))
    assert sorted(rows_of(first.words.select("word", "code", "language", "label"))) == sorted(rows_of(fresh))
    assert first.names == [r["language"] for r in classes.orderBy("label").collect()]
    fz = pipeline.features(first)
    assert fz.vocab_rows == pipeline.featurize(first).vocab.count()


def test_changed_input_is_staged_anew(spark, small_dir, tmp_path):
    copy = str(tmp_path / "tables")
    pipeline.table(spark, small_dir, "lexicon_lines").write.parquet(f"{copy}/lexicon_lines.parquet")
    names = pipeline.table(spark, small_dir, "lang_names")
    names.write.parquet(f"{copy}/lang_names.parquet")
    before = pipeline.training_set(spark, copy)
    # Rename one class in a second copy of the name lookup.
    changed = str(tmp_path / "changed")
    pipeline.table(spark, small_dir, "lexicon_lines").write.parquet(f"{changed}/lexicon_lines.parquet")
    names.withColumn("name", F.when(F.col("code") == "ger", F.lit("Deutsch")).otherwise(F.col("name"))
                     ).write.parquet(f"{changed}/lang_names.parquet")
    after = pipeline.training_set(spark, changed)
    assert before.path != after.path
    assert "Deutsch" in after.names and "Deutsch" not in before.names

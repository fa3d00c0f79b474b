"""Shared stages of the jobs: reading the tables, the parsed dictionary, the
training set with its features, and the fitted stand-in model.

Every stage takes the folder that holds the Parquet tables; nothing here names
a particular folder.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexspark.operators import dictionary, prepare
from lexspark.operators.features import NgramSpec, fit_vocabulary, term_counts, tfidf
from lexspark.operators.model import LinearModel, centroid_model
from lexspark.session import fingerprint, input_tag, job_dir, path_exists, publish
from lexspark.sources.lexicon import load_lines, read_dictionary, staged_entries_path

WORD_KEY = ["word", "code"]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of the folder; a missing table is an error."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def lines_path(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/lexicon_lines.parquet"


def staged_entries(spark: SparkSession, data_dir: str) -> str:
    """Parse the dump once and stage it as Parquet under the shared folder;
    later dictionary jobs read the staged table. Keyed by a fingerprint of
    the input files, so a changed dump is staged anew. Returns its path."""
    path = staged_entries_path(spark, fingerprint(spark, lines_path(data_dir)))
    if not path_exists(spark, f"{path}/_SUCCESS"):
        parsed = read_dictionary(load_lines(spark, data_dir))
        publish(spark, lambda tmp: parsed.write.parquet(tmp), path)
    return path


def entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """All parsed dictionary entries (well-formed and corrupt), from the
    staged table."""
    return spark.read.parquet(staged_entries(spark, data_dir))


def pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One labelled (word, code) pair per qualifying entry."""
    return dictionary.extract_loanwords(entries(spark, data_dir))


@dataclass
class TrainingSet:
    """Training words with labels, the class table and the class names."""

    pairs: DataFrame
    words: DataFrame
    classes: DataFrame
    names: list[str]
    path: str | None = None


def staged_training(spark: SparkSession, data_dir: str,
                    keep: tuple[str, ...] = prepare.DEFAULT_CLASSES) -> str:
    """Build the training words once per input and stage them under the
    shared folder: ``pairs`` (one per qualifying entry), ``words`` (cleaned and
    labelled) and ``classes``. Keyed by a fingerprint of the dump and the name
    lookup and by the chosen classes, so a changed input is staged anew.
    Returns the folder."""
    names_path = f"{data_dir.rstrip('/')}/lang_names.parquet"
    tag = fingerprint(spark, lines_path(data_dir), names_path) + "-" + input_tag(",".join(keep))
    path = job_dir(spark, "staged", f"training-{tag}")
    if not path_exists(spark, f"{path}/classes/_SUCCESS"):
        def write(tmp: str) -> None:
            pairs(spark, data_dir).write.parquet(f"{tmp}/pairs")
            p = spark.read.parquet(f"{tmp}/pairs")
            words, classes = prepare.preprocess(p, table(spark, data_dir, "lang_names"), keep)
            words.write.parquet(f"{tmp}/words")
            classes.write.parquet(f"{tmp}/classes")

        publish(spark, write, path)
    return path


def training_set(spark: SparkSession, data_dir: str,
                 keep: tuple[str, ...] = prepare.DEFAULT_CLASSES) -> TrainingSet:
    """Deduplicated, filtered, decoded and numbered training words, read from
    their staged tables."""
    path = staged_training(spark, data_dir, keep)
    classes = spark.read.parquet(f"{path}/classes")
    names = [r["language"] for r in classes.orderBy("label").collect()]
    return TrainingSet(pairs=spark.read.parquet(f"{path}/pairs"), words=spark.read.parquet(f"{path}/words"),
                       classes=classes, names=names, path=path)


@dataclass
class Featurized:
    """A training set with its fitted vocabulary and TF-IDF weights."""

    data: TrainingSet
    vocab: DataFrame
    n_docs: int
    vocab_rows: int
    weights: DataFrame
    spec: NgramSpec


def featurize(ts: TrainingSet, spec: NgramSpec = NgramSpec(), fit_rows: DataFrame | None = None
              ) -> Featurized:
    """Fit vocabulary and idf on ``fit_rows`` (all training words by default)
    and weight every word."""
    vocab, n_docs = fit_vocabulary(ts.words if fit_rows is None else fit_rows, WORD_KEY, "word", spec)
    vocab_rows = vocab.count()
    counts = term_counts(ts.words, WORD_KEY, "word", spec, keep=["label", "language"])
    weights = tfidf(counts, vocab, WORD_KEY, keep=["label", "language"], vocab_rows=vocab_rows)
    return Featurized(ts, vocab, n_docs, vocab_rows, weights, spec)


def features(ts: TrainingSet, spec: NgramSpec = NgramSpec()) -> Featurized:
    """Vocabulary and TF-IDF weights fitted on all training words, staged
    once next to a staged training set and read back by every later job.
    A training set that is not staged is featurized in place."""
    if ts.path is None:
        return featurize(ts, spec)
    spark = ts.words.sparkSession
    path = f"{ts.path}/features-{spec.min_n}-{spec.max_n}-{spec.min_df}"
    if not path_exists(spark, f"{path}/weights/_SUCCESS"):
        fz = featurize(ts, spec)

        def write(tmp: str) -> None:
            fz.vocab.write.parquet(f"{tmp}/vocab")
            fz.weights.write.parquet(f"{tmp}/weights")

        publish(spark, write, path)
    vocab = spark.read.parquet(f"{path}/vocab")
    return Featurized(ts, vocab, ts.words.count(), vocab.count(), spark.read.parquet(f"{path}/weights"), spec)


def fit_stand_in(ts: TrainingSet, spec: NgramSpec = NgramSpec()) -> LinearModel:
    """Fit the nearest-centroid model on all training words."""
    fz = features(ts, spec)
    return centroid_model(fz.weights, fz.data.words, fz.vocab, fz.data.classes, fz.n_docs,
                          fz.vocab_rows, fz.spec)


def stand_in(spark: SparkSession, data_dir: str) -> LinearModel:
    """The nearest-centroid model fitted on all training words. It is fitted
    once per input and saved under the shared folder; later jobs load the
    saved model."""
    from lexspark.sources import model_store

    tag = fingerprint(spark, lines_path(data_dir), f"{data_dir.rstrip('/')}/lang_names.parquet")
    path = job_dir(spark, "models", f"centroid-{tag}")
    if not path_exists(spark, f"{path}/params/_SUCCESS"):
        model = fit_stand_in(training_set(spark, data_dir))
        publish(spark, lambda tmp: model_store.save_model(model, tmp), path)
    return model_store.load_model(spark, path)


def stand_in_model(spark: SparkSession, data_dir: str) -> tuple[TrainingSet, LinearModel]:
    """The training words together with the stand-in model."""
    return training_set(spark, data_dir), stand_in(spark, data_dir)


def scored_training_words(words: DataFrame, model: LinearModel) -> DataFrame:
    """Training words with ``scores`` and ``pred`` under ``model``."""
    from lexspark.operators.model import best_label, decision_scores

    s = decision_scores(model, words, WORD_KEY, "word")
    return words.join(s, WORD_KEY, "left").withColumn("pred", best_label(F.col("scores")))

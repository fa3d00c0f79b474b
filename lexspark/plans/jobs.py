"""End-to-end jobs over a folder of Parquet tables.

Each public function takes ``(spark, data_dir)`` and returns a DataFrame; jobs
that write files do so under a fresh folder below the session's shared folder
(``spark.checkpoint.dir``).

Tables read: ``lexicon_lines`` (the dictionary dump as text lines),
``word_requests``, ``text_requests``, the pretrained text classifier
``mood_weights`` and the lookups ``lang_names``, ``lang_countries``,
``class_styles``, ``mood_tracks``, ``mood_words``.
"""

from __future__ import annotations

import itertools
import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexspark.operators import catalog as cat
from lexspark.operators import dictionary, drift, emotion, lookup, metrics, prepare, requests, split
from lexspark.operators.features import class_profile, term_counts
from lexspark.operators.model import (
    LinearModel,
    best_label,
    class_names,
    class_styles_for,
)
from lexspark.operators.svm import coef_terms, one_vs_rest, pack_features, sparse_rows, train_squared_hinge
from lexspark.operators.svm_sharded import BLOCK_ROWS, ShardedFit, fit_sharded
from lexspark.plans import service
from lexspark.plans.pipeline import (
    WORD_KEY,
    entries,
    features,
    featurize,
    fit_stand_in,
    pairs,
    scored_training_words,
    staged_entries,
    stand_in,
    stand_in_model,
    table,
    training_set,
)
from lexspark.session import fingerprint, input_files, input_tag, is_directory, job_dir, path_exists, publish, run_dir
from lexspark.sources import model_store, sinks

# ---------------------------------------------------------------- dictionary


def read_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the dump into one nested row per entry and stage it as Parquet
    for the later dictionary jobs (once per input). The counts of entries and
    corrupt entries are written under a fresh run folder; the staged rows are
    returned."""
    path = staged_entries(spark, data_dir)
    staged = spark.read.parquet(path)
    counts = staged.agg(F.count(F.lit(1)).alias("n_entries"),
                        F.sum(F.col("corrupt").cast("long")).alias("n_corrupt"))
    counts.write.parquet(f"{run_dir(spark, 'lexicon')}/counts")
    return staged.select("src_file", "entry_line", "ent_seq", "kebs", "rebs", "senses", "corrupt")


def lexicon_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries with broken markup, written to their own table."""
    out = run_dir(spark, "quarantine")
    dictionary.quarantine(entries(spark, data_dir)).write.parquet(out)
    return spark.read.parquet(out)


def entry_origin_language(spark: SparkSession, data_dir: str) -> DataFrame:
    return dictionary.origin_language(entries(spark, data_dir))


def first_katakana_form(spark: SparkSession, data_dir: str) -> DataFrame:
    return dictionary.first_form(entries(spark, data_dir))


def extract_loanwords(spark: SparkSession, data_dir: str) -> DataFrame:
    return pairs(spark, data_dir)


def all_katakana_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    return dictionary.all_forms(entries(spark, data_dir))


def leading_senses(spark: SparkSession, data_dir: str) -> DataFrame:
    return dictionary.leading_senses(entries(spark, data_dir)).select(
        "src_file", "entry_line", "sense_pos", "code")


def sense_meanings(spark: SparkSession, data_dir: str) -> DataFrame:
    return dictionary.leading_senses(entries(spark, data_dir)).select(
        "src_file", "entry_line", "sense_pos", "meaning")


def expand_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    return dictionary.expand_forms(entries(spark, data_dir))


def dedup_loanword_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.dedup_pairs(pairs(spark, data_dir))


def loanword_homographs(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.homographs(pairs(spark, data_dir))


def keep_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.keep_classes(pairs(spark, data_dir))


def decode_language(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.decode_language(pairs(spark, data_dir), table(spark, data_dir, "lang_names")).select(
        "src_file", "entry_line", "word", "code", "language")


def unknown_donor_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return dictionary.unknown_donor_codes(entries(spark, data_dir), table(spark, data_dir, "lang_names"),
                                          table(spark, data_dir, "lang_countries"))


# ------------------------------------------------------------------- catalog


def _catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.dedup_first_meaning(dictionary.expand_forms(entries(spark, data_dir)))


def dedup_first_meaning(spark: SparkSession, data_dir: str) -> DataFrame:
    return _catalog(spark, data_dir)


def language_word_counts(spark: SparkSession, data_dir: str, min_words: int = 2) -> DataFrame:
    return cat.language_word_counts(_catalog(spark, data_dir), min_words)


def attach_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.catalog_codes(_catalog(spark, data_dir), table(spark, data_dir, "lang_countries"))


def group_catalog(spark: SparkSession, data_dir: str, min_words: int = 1) -> DataFrame:
    return cat.group_catalog(_catalog(spark, data_dir), table(spark, data_dir, "lang_countries"),
                             min_words).drop("n_words")


def catalog_totals(spark: SparkSession, data_dir: str, min_words: int = 1) -> DataFrame:
    return cat.catalog_totals(_catalog(spark, data_dir), min_words)


def top_languages(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return cat.top_languages(_catalog(spark, data_dir), table(spark, data_dir, "lang_countries"), k)


def write_catalog(spark: SparkSession, data_dir: str, out: str, min_words: int = 1) -> DataFrame:
    """Write ``catalog.json`` (one object keyed by code), ``quarantine`` (entries
    that failed to parse), ``totals`` and ``top_languages`` under ``out``. Returns
    the flat catalog rows."""
    ent = entries(spark, data_dir)
    meta = table(spark, data_dir, "lang_countries")
    dictionary.quarantine(ent).write.parquet(f"{out}/quarantine")
    rows = cat.filter_min_words(cat.dedup_first_meaning(dictionary.expand_forms(ent)), min_words)
    rows = rows.checkpoint(eager=True)
    sinks.write_catalog_json(rows, cat.catalog_codes(rows, meta), f"{out}/catalog.json")
    cat.catalog_totals(rows).write.parquet(f"{out}/totals")
    cat.top_languages(rows, meta, 10).write.parquet(f"{out}/top_languages")
    return rows


def export_catalog(spark: SparkSession, data_dir: str, min_words: int = 1) -> DataFrame:
    """The whole catalog export: write the files of ``write_catalog`` under a
    fresh run folder and return the nested catalog, one row per kept code."""
    rows = write_catalog(spark, data_dir, run_dir(spark, "catalog"), min_words)
    return cat.group_catalog(rows, table(spark, data_dir, "lang_countries"), 1)


# ------------------------------------------------------------------ training


def preprocess_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return training_set(spark, data_dir).words


def encode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return training_set(spark, data_dir).classes


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.class_distribution(training_set(spark, data_dir).words)


def _split(ts) -> DataFrame:
    return split.stratified_split(ts.words, "label", WORD_KEY, 0.2, 42)


def corpus_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    ts = training_set(spark, data_dir)
    fz = features(ts)
    return prepare.corpus_summary(ts.pairs, ts.words, _split(ts), fz.vocab_rows)


def char_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    return term_counts(training_set(spark, data_dir).words, WORD_KEY, "word")


def fit_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return features(training_set(spark, data_dir)).vocab


def tfidf_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features(training_set(spark, data_dir)).weights.select("word", "code", "ngram", "weight")


def class_ngram_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    fz = features(training_set(spark, data_dir))
    return class_profile(fz.weights, fz.data.words, 10)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return _split(training_set(spark, data_dir)).select("word", "code", "label", "split")


def split_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training words on both sides of the 80/20 split: every (word, code)
    row whose word also has a row, under another donor code, on the other
    side. Deduplicating by pair cannot keep such a word on one side."""
    sp = _split(training_set(spark, data_dir))
    return split.leakage(sp).select("word", "code", "language", "split")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return split.class_weights(_split(training_set(spark, data_dir)))


def centroid_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return stand_in(spark, data_dir).coef_table()


def _stand_in_predictions(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    ts, model = stand_in_model(spark, data_dir)
    return metrics.prediction_table(scored_training_words(ts.words, model), model.names), model.names


def prediction_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stand_in_predictions(spark, data_dir)[0]


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.accuracy(_stand_in_predictions(spark, data_dir)[0])


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.confusion_matrix(_stand_in_predictions(spark, data_dir)[0])


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.classification_report(_stand_in_predictions(spark, data_dir)[0])


def sample_predictions(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` test predictions in the split's seeded shuffle order,
    scored by the stand-in model."""
    ts, model = stand_in_model(spark, data_dir)
    sp = split.stratified_split(ts.words, "label", WORD_KEY, 0.2, 42).where(F.col("split") == "test")
    scored = scored_training_words(ts.words, model).join(sp.select(*WORD_KEY), WORD_KEY, "left_semi")
    pred = metrics.prediction_table(scored, model.names).withColumn(
        "shuffle_key", split.split_hash(WORD_KEY, 42))
    return metrics.sample_predictions(pred, n).select(
        "position", "word", "code", "true_language", "predicted_language", "correct")


def export_predictions_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stand-in predictions as CSV and return the file read back."""
    out = run_dir(spark, "predictions")
    pred, _ = _stand_in_predictions(spark, data_dir)
    sinks.write_predictions_csv(pred, f"{out}/test_predictions.csv")
    return sinks.read_predictions_csv(spark, f"{out}/test_predictions.csv")


def list_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes with display metadata; a class without a styles row is an error."""
    classes = training_set(spark, data_dir).classes
    styles = table(spark, data_dir, "class_styles")
    missing = [r["language"] for r in classes.join(styles, "language", "left_anti").collect()]
    if missing:
        raise ValueError(f"classes without display metadata: {missing}")
    return classes.join(styles, "language").select("label", "language", "iso2", "country", "color")


# ------------------------------------------------------------------------ svm


#: Weights of all models fitted at once that the driver may hold. It receives as much in each
#: of a hundred or more passes, so larger models are fitted in shards.
DENSE_BYTES = 1 << 19


def in_shards(n_models: int, n_features: int) -> bool:
    """Whether the weights of the models are too large to pass through the driver."""
    return 8 * n_models * n_features > DENSE_BYTES


def svm_model(fz, fit, **params) -> LinearModel:
    """A fitted SVM as a linear model over the features it was fitted on."""
    if isinstance(fit, ShardedFit):
        coefs = fit.coefficients().checkpoint(eager=True)
        fit.release()
        intercepts = coefs.filter(F.col("feature_id") == fit.n_features).first()["coefs"]
        terms = fz.vocab.join(coefs, "feature_id").select("ngram", "idf", "coefs")
    else:
        terms, intercepts = coef_terms(fz.vocab, fit.coef), [float(b) for b in fit.intercept]
    return LinearModel(classes=fz.data.classes, vocab=fz.vocab, terms=terms, intercepts=list(intercepts), names=fz.data.names,
                       n_docs=fz.n_docs, vocab_rows=fz.vocab_rows, spec=fz.spec,
                       params={"kind": "squared_hinge_svm", "n_iter": fit.n_iter, "converged": fit.converged, **params})


def fit_svm(fz, train_side: DataFrame, C: float = 1.0, max_iter: int = 2000, tol: float = 1e-4):
    """Fit the squared-hinge one-vs-rest SVM on the training side. A model of more
    than DENSE_BYTES stays on the executors throughout."""
    weights_tbl = split.class_weights(train_side)
    cw = {r["label"]: float(r["weight"]) for r in weights_tbl.collect()}
    train = train_side.where(F.col("split") == "train").select(*WORD_KEY, "label")
    rows = sparse_rows(train, fz.weights, WORD_KEY).checkpoint(eager=True)
    sharded = in_shards(len(fz.data.names), fz.vocab_rows)
    blocks = pack_features(rows, rows_per_block=BLOCK_ROWS) if sharded else pack_features(rows)
    try:
        if sharded:
            res = fit_sharded(blocks, one_vs_rest(len(fz.data.names), cw, C), fz.vocab_rows, max_iter, tol)
        else:
            res = train_squared_hinge(blocks, len(fz.data.names), fz.vocab_rows, cw, C, max_iter, tol)
    finally:
        blocks.unpersist()
    return svm_model(fz, res, C=C, max_iter=max_iter, tol=tol, class_weight={str(k): v for k, v in cw.items()}), res


def held_out_predictions(ts, model: LinearModel, sp: DataFrame) -> DataFrame:
    """The prediction table of the test side of a split, computed once."""
    test = ts.words.join(sp.where(F.col("split") == "test").select(*WORD_KEY), WORD_KEY, "left_semi")
    return metrics.prediction_table(scored_training_words(test, model), model.names).checkpoint(eager=True)


def top_terms(model: LinearModel, top_n: int = 10) -> DataFrame:
    """``language, rank, ngram, coef``: the largest signed coefficients per class."""
    coef = model.coef_table().where(F.col("ngram").isNotNull())
    w = Window.partitionBy("label").orderBy(F.desc(F.round("coef", 12)), F.asc("ngram"))
    ranked = coef.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top_n)
    return ranked.select(F.element_at(class_names(model), F.col("label") + 1).alias("language"),
                         F.col("rank").cast("int").alias("rank"), "ngram", "coef")


def train_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the SVM on the training side of the split; writes the split used
    and the model under a fresh run folder, and returns the coefficients."""
    out = run_dir(spark, "svm")
    ts = training_set(spark, data_dir)
    fz = features(ts)
    sp = _split(ts).checkpoint(eager=True)
    sp.select("word", "code", "label", "split").write.parquet(f"{out}/split")
    model, _ = fit_svm(fz, sp)
    model_store.save_model(model, f"{out}/model")
    return spark.read.parquet(f"{out}/model/coef")


def top_features(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """Largest signed coefficients per class of the trained SVM."""
    ts = training_set(spark, data_dir)
    model, _ = fit_svm(features(ts), _split(ts).checkpoint(eager=True))
    return top_terms(model, top_n)


def train_and_evaluate(spark: SparkSession, data_dir: str, fit_on: str = "all") -> DataFrame:
    """The whole training run.

    Extract and clean the words, fit vocabulary and idf on all of them
    (``fit_on="all"``) or on the training side only (``fit_on="train"``),
    split 80/20 (seed 42), train the SVM on the training side, predict the
    test side, and
    write under a fresh run folder: the predictions CSV, accuracy, the
    per-class report, the confusion counts, and the model. Returns the test
    predictions.
    """
    if fit_on not in ("all", "train"):
        raise ValueError("fit_on must be 'all' or 'train'")
    out = run_dir(spark, "training")
    ts = training_set(spark, data_dir)
    sp = _split(ts).checkpoint(eager=True)
    if fit_on == "all":
        fz = features(ts)
    else:
        fz = featurize(ts, fit_rows=ts.words.join(
            sp.where(F.col("split") == "train").select(*WORD_KEY), WORD_KEY, "left_semi"))
    sp.select("word", "code", "label", "split").write.parquet(f"{out}/split")
    model, res = fit_svm(fz, sp)
    model_store.save_model(model, f"{out}/model")
    pred = held_out_predictions(ts, model, sp)
    sinks.write_predictions_csv(pred, f"{out}/test_predictions.csv")
    metrics.accuracy(pred).write.parquet(f"{out}/accuracy")
    metrics.classification_report(pred).write.parquet(f"{out}/report")
    metrics.confusion_matrix(pred).write.parquet(f"{out}/confusion")
    spark.createDataFrame([(json.dumps({"n_iter": res.n_iter, "converged": res.converged}),)], "fit string").write.parquet(f"{out}/fit")
    return pred


def save_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the stand-in model and save it; returns each part's row count."""
    out = run_dir(spark, "model")
    model = fit_stand_in(training_set(spark, data_dir))
    counts = model_store.save_model(model, out)
    return spark.createDataFrame(sorted(counts.items()), "part string, n_rows long")


def load_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the stand-in model, restore it, and return the restored
    coefficients (loading fails naming any missing part)."""
    out = run_dir(spark, "model")
    model = fit_stand_in(training_set(spark, data_dir))
    model_store.save_model(model, out)
    return model_store.load_model(spark, out).coef_table()


# ------------------------------------------------------------------- scoring


def filter_script(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.filter_script(table(spark, data_dir, "word_requests")).select("request_id", "word")


def validate_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.validate(table(spark, data_dir, "word_requests"), "request_id", "word")


def split_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.split_lines(table(spark, data_dir, "word_requests"), "request_id", "word")


def _scores_long(df: DataFrame, col: str, out: str) -> DataFrame:
    return df.select("word", F.posexplode(col).alias("label", out)).select(
        "word", F.col("label").cast("int").alias("label"), out)


def decision_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    model = stand_in(spark, data_dir)
    words = service.valid_stored_words(table(spark, data_dir, "word_requests"))
    return _scores_long(service.word_scores(model, words), "scores", "score")


def predict_class(spark: SparkSession, data_dir: str) -> DataFrame:
    model = stand_in(spark, data_dir)
    words = service.valid_stored_words(table(spark, data_dir, "word_requests"))
    s = service.word_scores(model, words)
    lab = best_label(F.col("scores"))
    return s.select("word", lab.alias("label"), F.element_at(class_names(model), lab + 1).alias("language"))


def softmax_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    model = stand_in(spark, data_dir)
    words = service.valid_clean_words(table(spark, data_dir, "word_requests"))
    s = service.with_confidence(service.word_scores(model, words))
    return _scores_long(s, "confidence", "confidence")


def _ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    model = stand_in(spark, data_dir)
    styles = class_styles_for(model, table(spark, data_dir, "class_styles"))
    words = service.valid_clean_words(table(spark, data_dir, "word_requests"))
    return service.ranked(model, service.word_scores(model, words), styles)


def rank_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ranked(spark, data_dir)


def attach_class_meta(spark: SparkSession, data_dir: str) -> DataFrame:
    r = _ranked(spark, data_dir)
    return r.select("word", F.explode("all_scores").alias("s")).select(
        "word", "s.language", "s.country", "s.iso2", "s.color", "s.confidence")


def predict_words(spark: SparkSession, data_dir: str) -> DataFrame:
    model = stand_in(spark, data_dir)
    return service.predict_words(model, table(spark, data_dir, "word_requests"))


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, predict and rank every word request with one loaded model."""
    model = stand_in(spark, data_dir)
    styles = class_styles_for(model, table(spark, data_dir, "class_styles"))
    return service.score_requests(model, table(spark, data_dir, "word_requests"), styles)


def score_with_trained_model(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Score the word requests with the trained SVM, restored from
    ``model_path``. If no model is saved there, it is trained and saved first;
    by default the path is tied to the content of the training input."""
    inputs = [f"{data_dir}/{name}.parquet" for name in ("lexicon_lines", "lang_names")]
    path = model_path or job_dir(spark, "models", f"svm-{fingerprint(spark, *inputs)}")
    if not path_exists(spark, path):
        ts = training_set(spark, data_dir)
        model, _ = fit_svm(features(ts), _split(ts).checkpoint(eager=True))
        publish(spark, lambda folder: model_store.save_model(model, folder), path)
    model = model_store.load_model(spark, path)
    styles = class_styles_for(model, table(spark, data_dir, "class_styles"))
    return service.score_requests(model, table(spark, data_dir, "word_requests"), styles)


# Files in one micro-batch of the scoring stream.
STREAM_FILES = 64


def _stream_folder(spark: SparkSession, base: str, source: str) -> str:
    """The folder of the stream over ``source`` under ``base``. The stream knows
    its input by file names, so it starts anew in the next folder once a file
    that it may have read was replaced or removed."""
    files = input_files(spark, source)
    for n in itertools.count(1):
        seen = f"{base}/{n}/inputs"
        known = {r[0] for r in spark.read.text(seen).distinct().collect()} if path_exists(spark, seen) else set()
        if known <= set(files):
            new = [(f,) for f in files if f not in known]
            if new:
                spark.createDataFrame(new, "value string").write.mode("append").text(seen)
            return f"{base}/{n}"


def score_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the word requests as a stream into a keyed sink, and return the
    sink's content. A rerun resumes: it scores only files that no earlier run
    has. A changed dictionary or lookup, and a replaced or removed request file,
    start a new sink, so the result is always that of the present tables."""
    from lexspark.streaming.scoring import read_sink, run_scoring_stream

    model = stand_in(spark, data_dir)
    styles = class_styles_for(model, table(spark, data_dir, "class_styles"))
    folder = data_dir.rstrip("/")
    source = f"{folder}/word_requests.parquet"
    tag = fingerprint(spark, *[f"{folder}/{name}.parquet" for name in ("lexicon_lines", "lang_names", "class_styles")])
    out = _stream_folder(spark, job_dir(spark, "streams", f"word_requests-{input_tag(data_dir)}-{tag}"), source)
    single = {} if is_directory(spark, source) else {"path_glob": "word_requests.parquet"}
    q = run_scoring_stream(spark, model, styles, folder if single else source, table(spark, data_dir, "word_requests").schema,
                           f"{out}/sink", f"{out}/checkpoint", max_files_per_trigger=STREAM_FILES, **single)
    q.awaitTermination()
    return read_sink(spark, f"{out}/sink")


def lookup_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct valid requested word with the catalog rows of that word or,
    where it is not listed, of all words one edit away."""
    v = requests.validate(table(spark, data_dir, "word_requests"), "request_id", "word")
    words = v.where(F.col("error").isNull()).groupBy(F.col("clean").alias("word")).agg(F.count(F.lit(1)).alias("n_requests"))
    rows = cat.attach_country(_catalog(spark, data_dir), table(spark, data_dir, "lang_countries"))
    return lookup.look_up(words, rows)


def vocabulary_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily share of requested words and n-grams that the training data has
    never seen: when it rises, the classifier should be trained again."""
    ts = training_set(spark, data_dir)
    fz = features(ts)
    return drift.vocabulary_drift(table(spark, data_dir, "word_requests"), ts.words, fz.vocab, fz.spec)


def ingest_word_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the word requests into the keyed table of this input, partitioned
    by ingestion day; reruns add nothing."""
    target = job_dir(spark, "landed", f"word_requests-{input_tag(data_dir)}")
    return requests.ingest(table(spark, data_dir, "word_requests"), "request_id", target, day_col="ingested_at")


# ---------------------------------------------------------------------- text

# A small built-in keyword lexicon for emotion labelling, in priority order
# (ties go to the earlier label). Its raw labels are not all in canonical form
# ('Joy', 'SURPRISE', and 'calm', which is not one of the seven emotions), so
# label normalisation always has work to do.
EMOTION_KEYWORDS = (
    ("Joy", ("happy", "glad", "smile")),
    ("sadness", ("tears", "lonely", "sorrow")),
    ("anger", ("furious", "rage", "annoyed")),
    ("fear", ("afraid", "nervous", "worried")),
    ("SURPRISE", ("suddenly", "wow", "shocked")),
    ("calm", ("quiet", "weather")),
    ("disgust", ("gross", "rotten")),
)


def validate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.validate(table(spark, data_dir, "text_requests"), "text_id", "text", char_class=None)


def _valid_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    v = validate_texts(spark, data_dir)
    return v.where(F.col("error").isNull()).select("text_id", F.col("clean").alias("text"))


def _classified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid texts with the label and score of the pretrained classifier in mood_weights."""
    scorer = emotion.linear_scorer(table(spark, data_dir, "mood_weights"))
    return emotion.classify_text(_valid_texts(spark, data_dir), "text", scorer)


def classify_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-1 label and score per valid text from the pretrained classifier,
    which is loaded once per Python worker."""
    return _classified(spark, data_dir).select("text_id", "prediction.label", "prediction.score")


def normalize_label(spark: SparkSession, data_dir: str) -> DataFrame:
    texts = _valid_texts(spark, data_dir)
    labelled = emotion.keyword_labels(texts, "text", EMOTION_KEYWORDS)
    return emotion.normalize_label(labelled).select("text_id", "raw_label", "emotion")


def mood_playlists(spark: SparkSession, data_dir: str) -> DataFrame:
    return emotion.playlists(table(spark, data_dir, "mood_tracks"), table(spark, data_dir, "mood_words"))


def recommend_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    texts = _valid_texts(spark, data_dir)
    labelled = emotion.normalize_label(emotion.keyword_labels(texts, "text", EMOTION_KEYWORDS))
    rec = emotion.recommend_by_label(labelled, mood_playlists(spark, data_dir))
    return rec.select("text_id", "text", "emotion", "music_list", "loanwords")


def label_and_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each text, label it with the pretrained classifier, normalise the
    label and attach the curated lists."""
    scored = _classified(spark, data_dir).select("text_id", "text", F.col("prediction.label").alias("raw_label"),
                           F.col("prediction.score").alias("score"))
    rec = emotion.recommend_by_label(emotion.normalize_label(scored), mood_playlists(spark, data_dir))
    return rec.select("text_id", "text", "raw_label", "score", "emotion", "music_list", "loanwords")


def ingest_text_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    target = job_dir(spark, "landed", f"text_requests-{input_tag(data_dir)}")
    return requests.ingest(table(spark, data_dir, "text_requests"), "text_id", target, day_col="ingested_at")

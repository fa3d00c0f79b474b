"""Linear models over TF-IDF features, and batch scoring with them.

A model holds K classes and, per vocabulary n-gram, its idf and K
coefficients, plus K intercepts. Only model-sized data (K x V) lives in the
model; the K class names and intercepts are kept on the driver and enter the
plans as literals.

Scoring a table of texts: the texts are hash-partitioned by key, exploded to
n-gram counts, joined to the model's term table (broadcast when its size
is under the limit, shuffled otherwise), and summed per key:

    score_k = (sum_g w_g coef(k, g)) / ||w|| + b_k,   w_g = (1 + ln tf_g) idf_g.

A text with no vocabulary n-gram scores its intercepts.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexspark.operators.features import TERM_BYTES, NgramSpec, term_counts
from lexspark.session import broadcast_if_small

STYLE_FIELDS = ("country", "iso2", "color")


@dataclass
class LinearModel:
    """A fitted one-vs-rest linear classifier over n-gram TF-IDF features.

    ``classes``: (label, language); ``vocab``: (ngram, feature_id, df, idf);
    ``terms``: (ngram, idf, coefs array<double> of length K);
    ``intercepts``: K floats; ``names``: K class names by label.
    """

    classes: DataFrame
    vocab: DataFrame
    terms: DataFrame
    intercepts: list[float]
    names: list[str]
    n_docs: int
    vocab_rows: int
    spec: NgramSpec = field(default_factory=NgramSpec)
    params: dict = field(default_factory=dict)

    @property
    def k(self) -> int:
        return len(self.names)

    def coef_table(self) -> DataFrame:
        """Long form: ``label, ngram, coef`` per class and n-gram, plus one row
        per class with ``ngram`` null holding the intercept."""
        spark = self.terms.sparkSession
        body = self.terms.select("ngram", F.posexplode("coefs").alias("label", "coef")).select(
            F.col("label").cast("int").alias("label"), "ngram", "coef")
        icpt = spark.createDataFrame(
            [(i, None, float(b)) for i, b in enumerate(self.intercepts)], "label int, ngram string, coef double")
        return body.unionByName(icpt)


def terms_from_long(vocab: DataFrame, coef: DataFrame, k: int) -> DataFrame:
    """Build the term table from a long ``label, ngram, coef`` table (rows
    with a null n-gram are ignored)."""
    wide = coef.where(F.col("ngram").isNotNull()).groupBy("ngram").agg(
        *[F.sum(F.when(F.col("label") == i, F.col("coef"))).alias(f"_c{i}") for i in range(k)])
    joined = vocab.select("ngram", "idf").join(wide, "ngram", "left")
    return joined.select("ngram", "idf", F.array(*[F.coalesce(F.col(f"_c{i}"), F.lit(0.0)) for i in range(k)]
                                                 ).alias("coefs"))


def centroid_model(weights: DataFrame, words: DataFrame, vocab: DataFrame, classes: DataFrame,
                   n_docs: int, vocab_rows: int, spec: NgramSpec = NgramSpec()) -> LinearModel:
    """Nearest-centroid classifier in the linear form.

    ``coef(k, g)`` is the mean weight of n-gram g over class k's rows and
    ``b_k = -1/2 * sum_g coef(k, g)^2``, so the highest score is the nearest
    centroid. ``weights`` has ``word, code, label, ngram, weight``.
    """
    cls = sorted((r["label"], r["language"]) for r in classes.collect())
    names = [n for _, n in cls]
    k = len(names)
    sizes = {r["label"]: r["n"] for r in words.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    sums = weights.groupBy("ngram").agg(
        *[F.sum(F.when(F.col("label") == i, F.col("weight"))).alias(f"_s{i}") for i in range(k)])
    terms = vocab.select("ngram", "idf").join(sums, "ngram", "left").select(
        "ngram", "idf",
        F.array(*[F.coalesce(F.col(f"_s{i}"), F.lit(0.0)) / F.lit(float(sizes.get(i, 1))) for i in range(k)]
                ).alias("coefs"))
    terms = terms.checkpoint(eager=True)
    sq = terms.agg(*[F.sum(F.col("coefs")[i] * F.col("coefs")[i]).alias(f"q{i}") for i in range(k)]).first()
    intercepts = [-0.5 * float(sq[f"q{i}"] or 0.0) for i in range(k)]
    return LinearModel(classes=classes, vocab=vocab, terms=terms, intercepts=intercepts, names=names,
                       n_docs=n_docs, vocab_rows=vocab_rows, spec=spec, params={"kind": "centroid"})


def decision_scores(model: LinearModel, texts: DataFrame, key: list[str] | None = None,
                    text: str = "word") -> DataFrame:
    """``*key, scores``: K decision scores per distinct key.

    ``texts`` must hold one row per key, each with at least one n-gram.
    """
    key = key or ["word"]
    counts = term_counts(texts, key, text, model.spec)
    t = broadcast_if_small(model.terms, TERM_BYTES + 8 * model.k, model.vocab_rows)
    joined = counts.join(t, "ngram", "left")
    w = (F.lit(1.0) + F.log(F.col("tf").cast("double"))) * F.col("idf")
    agg = joined.groupBy(*key).agg(
        F.sum(w * w).alias("_ss"), *[F.sum(w * F.col("coefs")[i]).alias(f"_d{i}") for i in range(model.k)])
    norm = F.sqrt("_ss")
    scores = F.array(*[
        F.coalesce(F.col(f"_d{i}") / norm, F.lit(0.0)) + F.lit(float(b)) for i, b in enumerate(model.intercepts)])
    return agg.select(*key, scores.alias("scores"))


def best_label(scores: Column) -> Column:
    """Index of the highest score; the lowest index wins a tie."""
    return (F.array_position(scores, F.array_max(scores)) - 1).cast("int")


def softmax(scores: Column, digits: int = 4) -> Column:
    """``exp(s - max) / sum exp(s - max)``, rounded half up to ``digits``."""
    m = F.array_max(scores)
    e = F.transform(scores, lambda s: F.exp(s - m))
    z = F.aggregate(e, F.lit(0.0), lambda a, x: a + x)
    return F.transform(e, lambda x: F.round(x / z, digits))


def class_styles_for(model: LinearModel, styles: DataFrame) -> list[dict]:
    """Display metadata of each class, by label; a class without a styles
    row is an error. The table has K rows."""
    found = {r["language"]: r.asDict() for r in
             styles.where(F.col("language").isin(model.names)).collect()}
    missing = [n for n in model.names if n not in found]
    if missing:
        raise ValueError(f"classes without display metadata: {missing}")
    return [found[n] for n in model.names]


def ranked_scores(model: LinearModel, confidences: Column, styles: list[dict]) -> Column:
    """Array of ``struct(language, country, iso2, confidence, color)`` by
    rounded confidence descending, ties in label order."""
    items = [
        F.struct(
            (-confidences[i]).alias("_k1"), F.lit(i).alias("_k2"),
            F.lit(model.names[i]).alias("language"), F.lit(styles[i]["country"]).alias("country"),
            F.lit(styles[i]["iso2"]).alias("iso2"), confidences[i].alias("confidence"),
            F.lit(styles[i]["color"]).alias("color"))
        for i in range(model.k)]
    ordered = F.sort_array(F.array(*items))
    return F.transform(ordered, lambda s: F.struct(
        s["language"].alias("language"), s["country"].alias("country"), s["iso2"].alias("iso2"),
        s["confidence"].alias("confidence"), s["color"].alias("color")))


def class_names(model: LinearModel) -> Column:
    """Literal array of the class names, by label."""
    return F.array(*[F.lit(n) for n in model.names])

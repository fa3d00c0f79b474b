"""Persist and restore a linear model as a folder of Parquet tables.

Parts: ``classes`` (label, language), ``vocab`` (ngram, feature_id, df, idf),
``coef`` (label, ngram, coef; a null n-gram row holds each intercept) and
``params`` (key, value as JSON text).
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexspark.operators.features import NgramSpec
from lexspark.operators.model import LinearModel, terms_from_long

PARTS = ("classes", "vocab", "coef", "params")
SCHEMAS = {
    "classes": "label int, language string",
    "vocab": "ngram string, feature_id int, df bigint, idf double",
    "coef": "label int, ngram string, coef double",
    "params": "key string, value string",
}


class MissingModelParts(FileNotFoundError):
    """Raised when a saved model lacks parts; ``missing`` names them."""

    def __init__(self, path: str, missing: list[str]):
        super().__init__(f"model at {path} is missing: {', '.join(missing)}")
        self.missing = missing


def save_model(model: LinearModel, path: str) -> dict[str, int]:
    """Write every part under ``path``; returns the row count of each part."""
    spark = model.terms.sparkSession
    params = {**model.params, "n_docs": model.n_docs, "vocab_rows": model.vocab_rows, "min_n": model.spec.min_n,
              "max_n": model.spec.max_n, "min_df": model.spec.min_df, "names": model.names}
    tables = {
        "classes": model.classes.select(F.col("label").cast("int"), "language"),
        "vocab": model.vocab.select("ngram", F.col("feature_id").cast("int"), F.col("df").cast("long"), "idf"),
        "coef": model.coef_table(),
        "params": spark.createDataFrame([(k, json.dumps(v)) for k, v in sorted(params.items())],
                                        SCHEMAS["params"]),
    }
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{path}/{name}")
    return {name: spark.read.parquet(f"{path}/{name}").count() for name in PARTS}


def load_model(spark: SparkSession, path: str) -> LinearModel:
    """Restore a model; if any part is absent, fail naming every missing one."""
    from lexspark.session import path_exists

    missing = [name for name in PARTS if not path_exists(spark, f"{path}/{name}")]
    if missing:
        raise MissingModelParts(path, missing)
    tables: dict[str, DataFrame] = {name: spark.read.schema(SCHEMAS[name]).parquet(f"{path}/{name}")
                                    for name in PARTS}
    params = {r["key"]: json.loads(r["value"]) for r in tables["params"].collect()}
    names = list(params["names"])
    coef = tables["coef"]
    icpt = {r["label"]: r["coef"] for r in coef.where(F.col("ngram").isNull()).collect()}
    vocab = tables["vocab"]
    terms = terms_from_long(vocab, coef, len(names))
    spec = NgramSpec(int(params["min_n"]), int(params["max_n"]), int(params["min_df"]))
    rest = {k: v for k, v in params.items()
            if k not in ("n_docs", "vocab_rows", "min_n", "max_n", "min_df", "names")}
    vocab_rows = int(params["vocab_rows"]) if "vocab_rows" in params else vocab.count()
    return LinearModel(classes=tables["classes"], vocab=vocab, terms=terms,
                       intercepts=[float(icpt.get(i, 0.0)) for i in range(len(names))], names=names,
                       n_docs=int(params["n_docs"]), vocab_rows=vocab_rows, spec=spec, params=rest)

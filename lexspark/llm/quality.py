"""Score text quality with a sparse ensemble of rules.

Shallow trees are grown on simple statistics of labelled texts. Every path in
them becomes a rule, a conjunction of threshold tests; a logistic regression
with an L1 penalty keeps the few rules that matter. The kept rules are plain
Spark column expressions, so scoring needs no model object.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexspark.llm.common import crc_share, python_ready, text_bytes, written

STATISTICS = ("log_words", "word_length", "distinct_words", "top_word", "upper", "digits", "punctuation", "symbols",
              "bars", "line_words", "repeated_lines", "ended_lines", "repeated_neighbours", "short_words")
N_TREES = 30
DEPTH = 3
LASSO = 0.0005
THRESHOLD = 0.3

_UPPER, _DIGITS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789"
_PUNCTUATION, _SYMBOLS = b".,;:!?'\"()-", b"#$%&*+/<=>@[\\]^_`{|}~"


def statistics(text: bytes) -> tuple[float, ...]:
    """The statistics of one text, in the order of STATISTICS; all 0 without words."""
    words = text.split()
    if not words:
        return (0.0,) * len(STATISTICS)
    n, size = len(words), len(text)
    counts = Counter(words)
    share = lambda chars: (size - len(text.translate(None, chars))) / size
    lines = [s for line in text.split(b"\n") if (s := line.strip())]
    return (float(np.log1p(n)), sum(map(len, words)) / n, len(counts) / n, max(counts.values()) / n,
            share(_UPPER), share(_DIGITS), share(_PUNCTUATION), share(_SYMBOLS), text.count(b"|") / n,
            n / len(lines), 1 - len(set(lines)) / len(lines), sum(line[-1:] in b".!?" for line in lines) / len(lines),
            sum(a == b for a, b in zip(words, words[1:])) / n, sum(len(w) <= 3 for w in words) / n)


def text_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and one double per statistic, for every row of ``docs`` (doc_id, text)."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [statistics(t) for t in text_bytes(batch.column(1))]
            columns = [pa.array(c, pa.float64()) for c in (zip(*rows) if rows else [()] * len(STATISTICS))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", *STATISTICS])

    python_ready(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        measure, "doc_id long, " + ", ".join(f"{s} double" for s in STATISTICS))


@dataclass(frozen=True)
class Rule:
    """Tests (statistic, is_above, threshold) that must all hold."""

    tests: tuple[tuple[str, bool, float], ...]

    def column(self) -> Column:
        out = F.lit(True)
        for name, above, limit in self.tests:
            out = out & ((F.col(name) > limit) if above else (F.col(name) <= limit))
        return out.cast("double")


def tree_rules(description: str) -> list[Rule]:
    """One rule for each node below the root, from a tree model's printed form,
    where a node's indentation is its depth."""
    rules, path = [], []
    for line in description.splitlines():
        found = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if found:
            depth = len(found[1])
            path = [(d, test) for d, test in path if d < depth]
            path.append((depth, (STATISTICS[int(found[2])], found[3] == ">", float(found[4]))))
            rules.append(Rule(tuple(sorted({test for _, test in path}))))
    return rules


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules and an intercept on the logistic scale."""

    weights: list[tuple[Rule, float]]
    intercept: float

    def score(self) -> Column:
        """Probability of label 1, as an expression over the statistics."""
        margin = F.lit(self.intercept)
        for rule, weight in self.weights:
            margin = margin + rule.column() * weight
        return 1 / (1 + F.exp(-margin))


def fit_rules(train: DataFrame, seed: int = 7) -> RuleModel:
    """Fit on ``train``: the statistics and ``label`` (0 or 1). With no rows, or
    rows of one label only, the model gives every text that label's share."""
    n, positive = train.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    if positive in (0, n):
        share = (positive + 1) / (n + 2)
        return RuleModel([], float(np.log(share / (1 - share))))
    rows = train.select(array_to_vector(F.array(*STATISTICS)).alias("features"), F.col("label").cast("double"), *STATISTICS)
    forest = RandomForestClassifier(numTrees=N_TREES, maxDepth=DEPTH, featureSubsetStrategy="sqrt", seed=seed).fit(rows)
    rules = list(dict.fromkeys(r for tree in forest.trees for r in tree_rules(tree.toDebugString)))
    if not rules:
        share = positive / n
        return RuleModel([], float(np.log(share / (1 - share))))
    marked = rows.select("label", array_to_vector(F.array(*[r.column() for r in rules])).alias("features"))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=LASSO, maxIter=100).fit(marked)
    return RuleModel([(r, float(w)) for r, w in zip(rules, lasso.coefficients) if w], float(lasso.intercept))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; the model learns from the labelled documents
    outside a held-out fifth. One row per document: doc_id, held_out, score and
    predicted (1 from THRESHOLD on). A null or empty text has statistics of 0
    and is scored like any other."""
    measured = written(text_statistics(spark.read.parquet(f"{data_dir}/documents.parquet")), "statistics")
    labels = (spark.read.parquet(f"{data_dir}/labels.parquet").filter("quality is not null and doc_id is not null")
              .select(F.col("doc_id").alias("_labelled"), F.col("quality").alias("label")))
    train = measured.join(labels, F.col("doc_id") == F.col("_labelled")).filter(crc_share("doc_id", 5) != 0)
    score = fit_rules(written(train.select("label", *STATISTICS), "quality-train")).score()
    return (measured.select("doc_id", F.coalesce(crc_share("doc_id", 5) == 0, F.lit(False)).alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))

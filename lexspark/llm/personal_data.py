"""Find personal data in texts: e-mail and IP addresses, card and phone numbers.

Strict patterns find what is certain. Beyond them, loose generators propose
overlapping spans: numbers in any grouping, and addresses with spaces or a
spelled-out "at" and "dot". Boosted trees score each proposal by its format and
surroundings. They learn from all texts at hand, with the strict spans as
examples, but never see what makes those strict (the plus sign, the at sign, a
valid checksum), so they also know the same data in another dress. A proposal
counts when its score passes its kind's threshold: at least one half, and high enough
that PRECISION of the proposals in texts left out of the fit were strict spans.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexspark.llm.common import python_ready, written

KINDS = ("email", "ip", "card", "phone")
#: Examples that one task holds while the trees are fitted.
TASK_EXAMPLES = 20_000
#: Fewer examples than this, for or against, teach nothing.
MIN_EXAMPLES = 20
PRECISION = 0.95
TREES, DEPTH = 12, 3
#: Characters before and after a proposal that count as its surroundings.
AROUND = 24

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NUMBER = re.compile(r"\(?[0-9](?:[ ().\-/]{0,2}[0-9]){6,}")
_AT = r"(?: ?@ ?| ?[(\[{] ?at ?[)\]}] ?| at )"
_DOT = r"(?:\. ?| \. ?| ?[(\[{] ?dot ?[)\]}] ?| dot )"
_ADDRESS = re.compile(rf"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++{_AT}[A-Za-z0-9-]+(?:{_DOT}[A-Za-z0-9-]+)+")
_SPELLED = re.compile(f"{_DOT}")

Span = tuple[int, int, str]


def digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def luhn(number: str) -> bool:
    doubled = [int(d) * 2 for d in number[-2::-2]]
    return (sum(map(int, number[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def certain_spans(text: str) -> list[Span]:
    """Spans (start, end, kind) that the strict patterns find, sorted by start
    and then kind as in KINDS. Spans of one kind do not overlap."""
    found, after = [], 0
    for m in _DOMAIN.finditer(text):
        start = after + len(text[after:m.start()].rstrip(_LOCAL))
        if start < m.start():
            found.append((start, m.end(), "email"))
            after = m.end()
    found += [(*m.span(), "ip") for m in _IP.finditer(text) if all(_at_most_255(p) for p in m.group().split("."))]
    for m in _CARD.finditer(text):
        number = digits(m.group()) if m.end() - m.start() < 40 else ""
        if 14 <= len(number) <= 19 and luhn(number):
            found.append((*m.span(), "card"))
    found += [(*m.span(), "phone") for m in _PHONE.finditer(text) if 10 <= len(digits(m.group())) <= 15]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def _at_most_255(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) < 4 and int(part or 0) <= 255


def proposals(text: str) -> Iterator[tuple[Span, list[float]]]:
    """Loose spans of every kind they could be, with their features."""
    for m in _NUMBER.finditer(text):
        span = m.group()
        if len(span) > 40:
            continue
        groups = [len(g) for g in re.findall("[0-9]+", span)]
        marks = [float(span.count(c)) for c in " -./("]
        shape = [float(x) for x in (sum(groups), len(groups), groups[0], groups[-1], max(groups))]
        for kind in KINDS[1:]:
            yield (*m.span(), kind), [float(KINDS.index(kind)), *shape, *marks, *_around(text, *m.span())]
    for m in _ADDRESS.finditer(text):
        local, _, host = re.sub(_AT, "@", m.group(), count=1).partition("@")
        labels = _SPELLED.split(host)
        shape = [float(x) for x in (len(local), len(labels), len(labels[0]), len(labels[-1]), max(map(len, labels)))]
        marks = [float(len(digits(local))), float(len(digits(host))), float(local.count(".")),
                 float(labels[-1].islower()), float(local.islower())]
        yield (*m.span(), "email"), [0.0, *shape, *marks, *_around(text, *m.span())]


def _around(text: str, start: int, end: int) -> list[float]:
    before, after = text[max(start - AROUND, 0):start].rstrip("+"), text[end:end + AROUND]
    return [float(before[-1:].isalnum()), float(after[:1].isalnum()), float(len(digits(before))), float(len(digits(after))),
            float(sum(not c.isalnum() and not c.isspace() for c in before + after))]


@dataclass(frozen=True)
class SpanModel:
    """Weighted trees, nested as (feature, threshold, left, right) down to plain
    numbers, and the score that a proposal of each kind must reach."""

    trees: list = field(default_factory=list)
    thresholds: dict[str, float] = field(default_factory=dict)

    def score(self, features: list[float]) -> float:
        total = 0.0
        for weight, node in self.trees:
            while isinstance(node, tuple):
                node = node[2] if features[node[0]] <= node[1] else node[3]
            total += weight * node
        return float(1 / (1 + np.exp(-2 * total)))

    def spans(self, text: str) -> tuple[list[Span], list[Span]]:
        """The certain spans, and all spans: proposals that pass join them in the
        order of their scores, unless they overlap a span that is there."""
        certain = certain_spans(text)
        if not self.thresholds:
            return certain, certain
        passed = [(self.score(x), span) for span, x in proposals(text) if span[2] in self.thresholds]
        taken = list(certain)
        for score, span in sorted(passed, key=lambda p: (-p[0], p[1])):
            if score >= self.thresholds[span[2]] and not any(span[0] < end and start < span[1] for start, end, _ in taken):
                taken.append(span)
        return certain, sorted(taken, key=lambda s: (s[0], KINDS.index(s[2])))


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            certain = certain_spans(text)
            for (start, end, kind), features in proposals(text):
                same = any(k == kind and a < end and start < b for a, b, k in certain)
                rows.append((key % 4 == 0, kind, float(same), features))
        left_out, kind, label, features = zip(*rows) if rows else ((),) * 4
        yield pa.RecordBatch.from_arrays(
            [pa.array(left_out, pa.bool_()), pa.array(kind, pa.string()), pa.array(label, pa.float64()),
             pa.array(features, pa.list_(pa.float64()))], ["left_out", "kind", "label", "x"])


def fit(docs: DataFrame) -> SpanModel:
    """Fit on the proposals in three quarters of the texts of ``docs`` (text), and
    set the thresholds by all the others. Equal texts fall on the same side. Too
    few examples give a model that adds no spans."""
    python_ready(docs.sparkSession)
    keyed = docs.filter("text is not null").select(F.xxhash64("text").alias("key"), "text")
    examples = written(keyed.mapInArrow(
        _examples, "left_out boolean, kind string, label double, x array<double>"), "pii-examples")
    counts = {(r["left_out"], r["label"]): r["count"] for r in examples.groupBy("left_out", "label").count().collect()}
    if min(counts.get((False, label), 0) for label in (0.0, 1.0)) < MIN_EXAMPLES:
        return SpanModel()
    tasks = sum(counts.values()) // TASK_EXAMPLES + 1
    examples = examples.withColumn("features", array_to_vector("x"))
    boosted = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, seed=7).fit(examples.filter("not left_out").coalesce(tasks))
    trees = [(weight, _nested(tree._call_java("rootNode"))) for weight, tree in zip(boosted.treeWeights, boosted.trees)]
    score = F.floor(vector_to_array("probability")[1] * 1000) / 1000
    scored: dict[str, list] = {}
    for r in (boosted.transform(examples.filter("left_out")).groupBy("kind", score.alias("score"))
              .agg(F.sum("label").alias("right"), F.count("*").alias("n")).collect()):
        scored.setdefault(r["kind"], []).append((r["score"], r["right"], r["n"]))
    found = {kind: threshold(rows) for kind, rows in scored.items()}
    return SpanModel(trees, {kind: t for kind, t in found.items() if t is not None})


def _nested(node):
    """A fitted tree's node as nested tuples."""
    if node.subtreeDepth() == 0:
        return node.prediction()
    return node.split().featureIndex(), node.split().threshold(), _nested(node.leftChild()), _nested(node.rightChild())


def threshold(scored: list[tuple[float, float, int]]) -> float | None:
    """The lowest score, from one half up, at and above which PRECISION of the
    examples are right; None when fewer than half of MIN_EXAMPLES lie there.
    ``scored`` lists how many of the examples with each score are right, and all of them."""
    right, total, best = 0.0, 0, None
    for score, good, n in sorted(scored, reverse=True):
        right, total = right + good, total + n
        if score >= 0.5 and total >= MIN_EXAMPLES // 2 and right >= PRECISION * total:
            best = score
    return best


def joined(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def find_spans(docs: DataFrame, model: SpanModel) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_email, n_ip, n_card
    and n_phone (certain spans), certain and spans.

    The last two list kind:start:end, in code points with the end left out.
    Null and empty texts have none. Whole texts are read, whatever their length.
    An empty table gives no rows. Other columns are not read.
    """
    names = ["doc_id", *(f"n_{kind}" for kind in KINDS), "certain", "spans"]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.spans(text.as_py() or "") for text in batch.column(1)]
            counts = [pa.array([sum(s[2] == kind for s in certain) for certain, _ in found], pa.int64()) for kind in KINDS]
            lists = [pa.array([joined(spans[i]) for spans in found], pa.string()) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *counts, *lists], names)

    python_ready(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    types = ["long"] * 5 + ["string"] * 2
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, ", ".join(map(" ".join, zip(names, types))))


def redact(docs: DataFrame, model: SpanModel) -> DataFrame:
    """``docs`` with every span of personal data in ``text`` replaced by its kind
    in angle brackets. Overlapping spans become one, named for the first."""

    @F.udf("string", useArrow=True)
    def clean(text):
        if text is None:
            return None
        parts, at = [], 0
        for start, end, kind in shared.value.spans(text)[1]:
            if start >= at:
                parts += [text[at:start], f"<{kind}>"]
            at = max(at, end)
        return "".join(parts) + text[at:]

    python_ready(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.withColumn("text", clean("text"))


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the personal data in all documents."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = find_spans(docs, fit(docs))
    return found.select("doc_id", *(f"n_{kind}" for kind in KINDS), F.sha2("certain", 256).alias("base_sha256"), "spans")

"""Find licence texts and notices in documents.

Licence notices are held as templates in a positional index from word to
(template, position). Of each template, only the words with the highest IDF
over the corpus are looked up, enough of them to miss no alignment:
where several of them keep the distances they have in a template, the template
is aligned there. Alignments a few words apart are taken together, so a notice may
have words put in or left out. They are scored by the share of the template's word
weight that stands in place in any of them. A label needs the template's key phrase as well. Three short base phrases are located everywhere they stand.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexspark.llm.common import LETTERS, python_ready, text_bytes

BASE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# label, key phrase, notice. Notices are the usual short forms of each licence.
TEMPLATES = (
    ("mit", "mit license", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge",
     "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
     "documentation files to deal in the software without restriction"),
    ("apache", "apache license", "licensed under the apache license version 2 0"),
    ("gpl", "general public license", "this work is licensed under the gnu general public license version 3"),
    ("gpl", "gnu general public license",
     "you can redistribute it and or modify it under the terms of the gnu general public license as published by "
     "the free software foundation"),
    ("bsd", "redistribution and use in source and binary forms",
     "redistribution and use in source and binary forms with or without modification are permitted provided that "
     "the following conditions are met"),
    ("mpl", "mozilla public license", "subject to the terms of the mozilla public license v 2 0"),
    ("isc", "distribute this software for any purpose with or without fee",
     "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("lgpl", "gnu lesser general public license", "under the terms of the gnu lesser general public license as published by the free software foundation"),
    ("agpl", "gnu affero general public license", "under the terms of the gnu affero general public license as published by the free software foundation"),
    ("unlicense", "unencumbered software released into the public domain", "this is free and unencumbered software released into the public domain"),
    ("cc0", "cc0 1 0 universal", "licensed under cc0 1 0 universal public domain dedication"),
    ("cc-by", "licensed under cc by", "licensed under cc by 4 0"),
    ("cc-by-nc", "cc by nc", "licensed under cc by nc 4 0"),
    ("cc-by-sa", "cc by sa", "licensed under cc by sa 4 0"),
)
MIN_SHARE = 0.6
#: Alignments of a template that start up to this many words apart are taken together.
SHIFT = 4


class TemplateIndex:
    """Positional index of the templates, weighted by the corpus's IDF."""

    def __init__(self, idf: dict[bytes, float], templates=TEMPLATES):
        self.idf = idf
        self.templates = [(label, key.encode().split(), text.encode().split()) for label, key, text in templates]
        self.weight = [sum(idf.get(w, 1.0) for w in words) for _, _, words in self.templates]
        self.postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        for t, (_, _, words) in enumerate(self.templates):
            for pos in self.anchors(t):
                self.postings[words[pos]].append((t, pos))
        self.phrases = [(p.encode().split(), label) for p, label in BASE_PHRASES.items()]
        self.known = {*self.postings, *(phrase[0] for phrase, _ in self.phrases)}

    def anchors(self, t: int) -> list[int]:
        """The places of a template's heaviest words, so many that an alignment with
        MIN_SHARE of the weight in place always has two of them in place."""
        weights = [self.idf.get(w, 1.0) for w in self.templates[t][2]]
        order = sorted(range(len(weights)), key=lambda i: -weights[i])
        rest = self.weight[t]
        for n, i in enumerate(order, 1):
            rest -= weights[i]
            if rest + weights[order[0]] < 0.999 * MIN_SHARE * self.weight[t]:
                return order[:n]
        return order

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, str]], set[str], float]:
        """Places of base phrases, labels of aligned templates, and the best score."""
        where: dict[bytes, list[int]] = defaultdict(list)
        for i, w in enumerate(words):
            if w in self.known:
                where[w].append(i)
        base = [(i, label) for phrase, label in self.phrases for i in where.get(phrase[0], ())
                if words[i:i + len(phrase)] == phrase]
        votes: Counter[tuple[int, int]] = Counter()
        for w, places in where.items():
            for t, pos in self.postings.get(w, ()):
                votes.update((t, i - pos) for i in places)
        labels, best = set(), 0.0
        for t, start in votes:
            label, key, template = self.templates[t]
            starts = range(start - SHIFT, start + SHIFT + 1)
            if sum(votes.get((t, s), 0) for s in starts) < 2 or (share := self.share(words, starts, t)) < MIN_SHARE:
                continue
            near = words[max(0, starts[0]):starts[-1] + len(template)]
            if any(near[i:i + len(key)] == key for i in range(len(near) - len(key) + 1)):
                labels.add(label)
                best = max(best, share)
        return base, labels, best

    def share(self, words: list[bytes], starts: range, t: int) -> float:
        """Share of a template's weight that stands in place when it begins at any of ``starts``."""
        there = sum(self.idf.get(w, 1.0) for i, w in enumerate(self.templates[t][2])
                    if any(0 <= s + i < len(words) and words[s + i] == w for s in starts))
        return there / self.weight[t]


def licence_idf(docs: DataFrame) -> dict[bytes, float]:
    """IDF, over all documents, of each word of the templates. The result has
    one entry per template word, however large the corpus is."""
    vocabulary = frozenset(w for _, _, text in TEMPLATES for w in text.encode().split())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, n = Counter(), 0
        for batch in batches:
            for text in text_bytes(batch.column(0)):
                seen.update(vocabulary.intersection(text.translate(LETTERS).split()))
                n += 1
        rows = [("", n), *((w.decode(), c) for w, c in seen.items())]
        yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows]), pa.array([r[1] for r in rows], pa.int64())],
                                         ["word", "n"])

    counted = docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    found = {r["word"]: r["n"] for r in counted.collect()}
    n_docs = found.get("", 0)
    return {w: math.log((1 + n_docs) / (1 + found.get(w.decode(), 0))) + 1 for w in vocabulary}


def scan_licenses(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_words, n_base,
    first_word, last_word, base_labels, labels, score.

    ``n_base`` counts all places of base phrases, and first_word and last_word
    are the smallest and largest word number where one starts, else null.
    ``labels`` also has those of aligned templates. ``score`` is the best share
    of a template found in place, at least 0.5 if a base phrase stands anywhere.
    A null or empty text has no words, empty labels and score 0. Repeated rows
    are scanned alike; other columns are not read.
    """
    python_ready(docs.sparkSession)
    idf = licence_idf(docs)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = TemplateIndex(idf)
        for batch in batches:
            rows = []
            for text in text_bytes(batch.column(1)):
                words = text.translate(LETTERS).split()
                base, labels, best = index.scan(words)
                starts, own = [i for i, _ in base], {label for _, label in base}
                rows.append((len(words), len(base), min(starts, default=None), max(starts, default=None),
                             ",".join(sorted(own)), ",".join(sorted(own | labels)),
                             min(1.0, max(best, 0.5 if base else 0.0))))
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, t) for c, t in zip(zip(*rows), types))], names)

    types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
    names = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scan, "doc_id long, n_words long, n_base long, first_word long, last_word long, "
              "base_labels string, labels string, score double")


def find_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan every document for licence notices."""
    return scan_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"))

"""Spelling variants against a plain comparison of all words, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

from lexspark.llm import spelling


def plain(texts):
    low = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(w.translate(low) for t in texts for w in re.findall("[A-Za-z\u00c0-\u00ff]+", t or ""))
    n = {w: c for w, c in counts.items() if len(w) >= 6 and c >= 5}

    def near(a, b):
        shorter, longer = sorted((a, b), key=len)
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return len(longer) == len(shorter) + 1 and any(longer[:i] + longer[i + 1:] == shorter for i in range(len(longer)))

    out = {}
    for w in n:
        others = [x for x in n if near(w, x)]
        best = min(others, key=lambda x: (-n[x], x), default=None)
        out[w] = (best if best and n[best] >= 5 * n[w] else None, n[w], len(others))

    def root(w):
        return root(out[w][0]) if out[w][0] else w

    return {w: (form, root(w), c, k, n.get(form)) for w, (form, c, k) in out.items()}


def test_variants(spark, monkeypatch):
    rng = random.Random(2)
    letters = "abcdeu\u00e9\u00df\u00c9"
    words = ["".join(rng.choices(letters, k=rng.randint(5, 8))) for _ in range(60)]
    for w in words[:60]:  # a chain of edits from each word
        for _ in range(4):
            at = rng.randrange(len(w))
            w = rng.choice([w[:at] + w[at + 1:], w[:at] + rng.choice(letters) + w[at:], w[:at] + rng.choice(letters) + w[at + 1:]])
            words.append(w)
    texts = [None, "", "12 -- 3", "x" * 5000] + [f"{w.upper() if i % 9 == 0 else w}, " * rng.choice([1, 5, 6, 30, 160, 900]) for i, w in enumerate(words)]
    docs = spark.createDataFrame([(t, 1, "clash") for t in texts], "text string, word int, n string").repartition(4)
    want = plain(texts)
    assert any(v[0] and v[1] != v[0] for v in want.values())
    for part_words in (spelling.PART_WORDS, 3):
        monkeypatch.setattr(spelling, "PART_WORDS", part_words)
        got = {r["word"]: tuple(r)[1:] for r in spelling.document_variants(docs).collect()}
        assert got == want
    assert spelling.document_variants(docs.filter("false")).count() == 0

"""Personal data: the strict patterns against plain regular expressions, and the
trees on look-alikes. All names, addresses and numbers are made up for the test."""

from __future__ import annotations

import random
import re

import pytest

from lexspark.llm import personal_data

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([ -]?[0-9])+", "phone": r"\+[0-9][ ().0-9-]+[0-9]"}


def valid(kind, span):
    number = re.sub("[^0-9]", "", span)
    if kind == "card":
        doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(number))]
        return 14 <= len(number) <= 19 and sum(d // 10 + d % 10 for d in doubled) % 10 == 0
    return {"email": True, "ip": all(int(p) <= 255 for p in span.split(".")) if kind == "ip" else None,
            "phone": 10 <= len(number) <= 15}[kind]


def plain(text):
    found = [(m.start(), m.end(), kind) for kind, p in PATTERNS.items() for m in re.finditer(p, text) if valid(kind, m.group())]
    return sorted(found, key=lambda s: (s[0], list(PATTERNS).index(s[2])))


def test_certain_spans():
    rng = random.Random(4)
    pieces = ["a", "b.c", "@", "@x", ".com", "_", "-", "+", " ", "(", ")", "1", "255", "256", "0042", ".", "4111111111111111", "4111 1111", "\u00e9", "\n"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 25))) for _ in range(4000)]
    texts += ["a@b.c_d@e.f", "1.2.3.4.5.6.7.8.9", "+1 (555) 010-0199 x", "x" * 200_000 + "@", "1" * 200_000]
    assert [personal_data.certain_spans(t) for t in texts] == [plain(t) if len(t) < 9999 else [] for t in texts]


@pytest.fixture(scope="module")
def docs(spark):
    rng, rows = random.Random(8), []
    words = lambda n: " ".join("".join(rng.choices("abdeilnorst", k=rng.randint(2, 8))) for _ in range(n))
    number = lambda n: "".join(rng.choices("0123456789", k=n))
    for i in range(400):
        kinds = (f"{words(1)}.{number(2)}@mail{number(1)}.example.com", f"+1 ({number(3)}) 555-{number(4)}", f"we met at {words(1)}. Then",
                 f"token {rng.choice('abcdef')}{number(9)}{rng.choice('abcdef')}", f"{number(4)}-{number(2)}-{number(2)}")
        rows.append((i, f"{words(9)} {kinds[i % 5]} {words(9)}", 1, "clash"))
    rows += [(None, None, 1, ""), (None, "", 1, ""), (3, rows[1][1], 1, "")]
    return spark.createDataFrame(rows, "doc_id long, text string, spans int, certain string").repartition(3)


def test_look_alikes_are_added(docs):
    model = personal_data.fit(docs)
    kinds = lambda text: [kind for _, _, kind in model.spans(text)[1]]
    assert kinds("so call 1 (743) 555-3824 at noon") == ["phone"] and kinds("write to ana.19 at mail5.example.com soon") == ["email"]
    assert kinds("we sat at home. Then on 2024-01-05 we left a812088970b") == []
    for r in personal_data.find_spans(docs, model).collect():
        assert set(filter(None, r["certain"].split(","))) <= set(r["spans"].split(","))
    assert personal_data.find_spans(docs, model).count() == 403
    clean = [r["text"] for r in personal_data.redact(docs, model).select("text").collect()]
    assert sum("<email>" in (t or "") for t in clean) == 80 and not any("@" in (t or "") for t in clean)


def test_rare_examples_are_all_learnt_from(spark, docs):
    plain = spark.range(1000, 150_000).selectExpr("id as doc_id", "concat('nothing here ', id % 7) as text", "1 as spans", "'' as certain")
    assert {"email", "phone"} <= set(personal_data.fit(docs.union(plain)).thresholds)


def test_too_few_examples_add_nothing(docs):
    model = personal_data.fit(docs.filter("doc_id < 5"))
    assert model.thresholds == {} and model.spans("call 1 (743) 555-3824") == ([], [])
    assert personal_data.find_spans(docs.filter("false"), personal_data.fit(docs.filter("false"))).count() == 0


def test_threshold():
    # 58 of the 60 examples from 0.6 up are right, which is more than 95 %
    assert personal_data.threshold([(0.9, 30, 30), (0.7, 8, 10), (0.6, 20, 20), (0.2, 5, 5)]) == 0.6
    assert personal_data.threshold([(0.9, 30, 30), (0.7, 5, 10), (0.6, 20, 20), (0.2, 5, 5)]) == 0.9
    assert personal_data.threshold([(0.9, 9, 9), (0.4, 30, 30)]) is None

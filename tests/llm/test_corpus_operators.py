"""The corpus operators against plain Python versions, on made-up texts with
nulls, empty and long texts, ties, repeated rows and clashing column names."""

from __future__ import annotations

import random

import brute
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lexspark.llm import (decontamination, exact_dedup, language_id, license_scan, line_dedup, mixing, ngram_join,
                          phrase_dedup, quality, url_filter)

SCHEMA = "doc_id long, text string, lang string, source string, n long, h string, block string, start long"


def made_up_texts() -> dict[int, str | None]:
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeéßABC") for _ in range(rng.randint(2, 7)))
    text = lambda n: " ".join(word() + rng.choice(["", "", ".", "\n", "\t"]) for _ in range(n))
    base, passage, line = text(120), text(50), "  A line that Several documents hold "
    docs: dict[int, str | None] = {0: None, 1: "", 2: " \n\t ", 3: "one", 4: "One", 5: "same same " * 60, 6: text(30_000)}
    for i in range(10, 20):  # edited copies of one text
        words = base.split(" ")
        for _ in range(i % 5):
            words[rng.randrange(len(words))] = word()
        docs[i] = " ".join(words)
    for i in range(20, 30):
        docs[i] = f"{text(rng.randint(1, 60))} {passage} {text(rng.randint(1, 60))}\n{line}\n{line.upper()}\nshort"
    docs |= {30: docs[6], 31: base, 32: base, 33: "The MIT License. apache  LICENSE; GNU General Public License mit license"}
    return docs


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "xx", f"s{i % 3}" if i % 4 else None, 1, "clash", "clash", 7) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def by_id(df, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in df.select("doc_id", *columns).collect()}


def test_exact_duplicates(docs, texts):
    got = exact_dedup.duplicate_groups(docs, keep="largest", fan_in=2)
    assert by_id(got, "keep_id", "group_size", "kept", "text_sha256") == brute.exact(texts)


def test_repeated_lines(docs, texts):
    got = line_dedup.drop_repeated_lines(docs).withColumn("sha", F.sha2("text", 256))
    assert by_id(got, "n_lines", "n_dropped", "sha") == brute.lines(texts)


def test_near_duplicates(docs, texts):
    assert by_id(ngram_join.near_duplicates(docs), "n_shingles", "component_id") == brute.near(texts)


def test_repeated_phrases(docs, texts):
    got = phrase_dedup.remove_repeated_phrases(docs).withColumn("sha", F.sha2("text", 256))
    assert by_id(got, "n_words", "n_removed", "sha") == brute.phrases(texts)


def test_contamination(spark, docs, texts):
    items = {1: " ".join(texts[20].split()[5:40]), 2: "ONE", 3: None, 4: "", 5: "same same same", 6: texts[6][5000:5400]}
    bench = spark.createDataFrame(list(items.items()), "item_id long, text string")
    got = decontamination.contamination(docs, bench).withColumn("sha", F.sha2(F.array_join("items", ","), 256))
    got = got.withColumn("hit", F.col("n_hit") > 0)
    assert by_id(got, "n_words", "n_hit", "n_items", "sha", "hit") == brute.contaminated(texts, items)


def test_licences(docs, texts):
    got = by_id(license_scan.scan_licenses(docs), "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")
    assert {i: r[:5] for i, r in got.items()} == {i: brute.licence_places(t) for i, t in texts.items()}
    assert set(got[33][4].split(",")) <= set(got[33][5].split(",")) and all(0 <= r[6] <= 1 for r in got.values())


def test_all_notices_of_a_text_are_found():
    mit = license_scan.TEMPLATES[1][2]
    rare = {w.encode(): 3.0 for w in mit.split()}
    for idf in (rare, {}):
        _, labels, _ = license_scan.TemplateIndex(idf).scan(f"{mit} licensed under cc by nc 4 0".encode().split())
        assert {"mit", "cc-by-nc"} <= labels
        words = " . ".join(notice for _, _, notice in license_scan.TEMPLATES).encode().split()
        assert license_scan.TemplateIndex(idf).scan(words)[1] == {label for label, _, _ in license_scan.TEMPLATES}


@pytest.mark.parametrize("notice, label", [
    ("Permission is hereby granted, free of charge, to any legal person obtaining a copy of this software and associated "
     "documentation files, to deal in the Software without restriction", "mit"),
    ("Redistribution and use in source and binary forms, with or without any modification, are permitted provided that the "
     "following conditions are met", "bsd"),
    ("Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted", "isc"),
    ("You may redistribute the results and use this copy for any purpose, with or without a fee, on the terms of the seller", None)])
def test_notices_may_differ_by_a_few_words(notice, label):
    words = notice.encode().translate(license_scan.LETTERS).split()
    assert license_scan.TemplateIndex({}).scan([b"so"] * 9 + words + [b"on"] * 9)[1] == ({label} if label else set())


def test_large_families_are_searched_in_parts(docs, texts, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_SHINGLES", 300)
    assert by_id(ngram_join.near_duplicates(docs), "n_shingles", "component_id") == brute.near(texts)


def test_mix_meets_its_targets(docs, texts):
    rows = mixing.mix_shares(docs, block_words=64).collect()
    sizes = {i: len((t or "").split()) for i, t in texts.items()}
    assert {r["doc_id"]: r["size"] for r in rows} == sizes and all(r["taken"] <= 3 * r["size"] for r in rows)
    taken = {}
    for r in rows:
        key = (r["source_size"], r["target"])
        taken[key] = taken.get(key, 0) + r["taken"]
    assert all(abs(n - target) <= 1 for (_, target), n in taken.items())
    assert sorted(rows) == sorted(mixing.mix_shares(docs, block_words=64).collect())
    blocks = mixing.mixed_blocks(docs, block_words=64).collect()
    assert all(len(b["text"].split(" ")) == b["n_words"] for b in blocks) and sum(b["n_words"] for b in blocks) == sum(taken.values())


def test_mix_takes_what_its_shares_say(spark, monkeypatch):
    rng = random.Random(11)
    rows = [(i, " ".join(f"d{i}w{k}" for k in range(rng.randint(0, 90))), f"s{i % 3}") for i in range(40)]
    rows += [(None, f"n{i}w0 n{i}w1", "s0") for i in range(5)]
    made_up = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(4)
    text = " ".join(r["text"] for r in mixing.mixed_blocks(made_up, block_words=16).collect()).split()
    found = {i: sum(w.startswith(f"d{i}w") for w in text) for i in range(40)}
    for slot_bytes in (mixing.SLOT_BYTES, 1 << 40):  # slots broadcast, and shuffled
        monkeypatch.setattr(mixing, "SLOT_BYTES", slot_bytes)
        shares = mixing.mix_shares(made_up, block_words=16).collect()
        assert {r["doc_id"]: r["taken"] for r in shares if r["doc_id"] is not None} == found
        assert sum(r["taken"] for r in shares) == len(text)


def test_targets_share_the_excess():
    got = mixing.targets([("b", 10), ("a", 1000), (None, 100)])
    assert [(s.source, round(s.target, 6)) for s in got] == [("a", 780.0), ("b", 30.0), (None, 300.0)]


def test_urls(spark):
    urls = ["https://a.NET/x", "http://example.net/en/1", "http://x.example.com/de/1?q", "http://a.org/fr/", "http://casino.org/de",
            "http://free-pills.io", "http://free.io", "http://carefree.io/wins", None, "no scheme", "http://net", "http://xnet/a",
            "http://a.com/?q=casino", "http://a.com/#free-pills", "casino.com/x"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r["page_id"]: (r["rule"], r["verdict"]) for r in url_filter.judge_urls(pages).collect()}
    assert got == {0: ("net/", "block"), 1: ("example.net/en/", "allow"), 2: ("example.com/de/", "block"), 3: ("org/fr/", "allow"),
                   4: (None, "block"), 5: (None, "block"), 6: (None, "allow"), 7: (None, "allow"), 8: (None, "allow"), 9: (None, "allow"),
                   10: (None, "allow"), 11: (None, "allow"),
                   12: (None, "block"), 13: (None, "block"), 14: (None, "block")}


def test_held_out_accuracy(spark, data_root):
    data = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{data}/documents.parquet")
    found = language_id.identify_languages(spark, data).filter("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    assert found.filter("lang = lang_pred").count() >= 0.95 * found.count()
    labels = spark.read.parquet(f"{data}/labels.parquet").select("doc_id", "quality")
    scored = quality.score_quality(spark, data).filter("held_out").join(labels, "doc_id")
    assert scored.filter("predicted = quality").count() >= 0.9 * scored.count()


def test_unknown_languages_are_rejected(spark, data_root):
    data = f"{data_root}/sf0.01"
    held_out = language_id.identify_languages(spark, data).filter("held_out").collect()
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{data}/documents.parquet").select("doc_id", "text").collect()}
    known = [r["rejected"] for r in held_out if any(map(str.isalpha, texts[r["doc_id"]]))]
    assert len(known) > 100 and sum(known) <= 0.01 * len(known)
    rng = random.Random(3)
    letters = lambda n: " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(2, 9))) for _ in range(n))
    # Made up for the test: random letters, and sentences in languages the tables do not hold.
    foreign = [letters(20), letters(300), "人人生而自由，在尊严和权利上一律平等。", "Все люди рождаются свободными и равными в своем достоинстве.",
               "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw.",
               "Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan."]
    model = language_id.fit(spark.read.parquet(f"{data}/documents.parquet"))
    assert all(rejected for _, _, rejected in model.predict([t.encode() for t in foreign]))


def test_one_row_stays_of_repeated_rows_and_rows_without_an_id(spark):
    a, b = " ".join(f"w{i}" for i in range(60)), " ".join(f"v{i}" for i in range(60))
    rows = spark.createDataFrame([(2, a), (2, a), (1, a), (2, b), (None, b), (None, "c"), (None, "c"), (None, None)], "doc_id long, text string")
    for keep, first in (("smallest", 1), ("largest", 2)):
        got = sorted(map(tuple, exact_dedup.drop_copies(rows, keep).collect()), key=str)
        assert got == sorted([(first, a), (2, b), (None, "c"), (None, None)], key=str)
    near = spark.createDataFrame([(3, a), (3, a + " x"), (None, a + " y"), (None, b), (None, b + " z")], "doc_id long, text string")
    assert sorted((r["doc_id"] or 0, r["text"][0]) for r in ngram_join.drop_near_duplicates(near).collect()) == [(0, "v"), (3, "w")]


def test_short_benchmark_items_drop_no_documents(spark, tmp_path):
    passage = " ".join(f"w{i}" for i in range(12))
    spark.createDataFrame([(1, "yes"), (2, passage)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.createDataFrame([(1, "yes it is"), (2, f"so {passage} yes")], "doc_id long, text string")
    assert [r["doc_id"] for r in corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path)).collect()] == [1]


def test_benchmark_rows_that_share_an_item_id(spark):
    passage = " ".join(f"w{i}" for i in range(10))
    items = spark.createDataFrame([(1, passage), (1, f"x {passage[:20]} y"), (1, passage)], "item_id long, text string")
    docs = spark.createDataFrame([(5, f"so {passage} it is"), (6, "nothing")], "doc_id long, text string")
    assert by_id(decontamination.contamination(docs, items), "n_hit", "items") == {5: (10, ["1"]), 6: (0, [])}


def test_pipeline_on_rows_without_an_id_and_repeated(spark, tmp_path, data_root):
    real = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").filter("length(text) > 300")
    first, *clean = [(r["text"], r["lang"], r["source"]) for r in real.orderBy("doc_id").collect()]
    passage = " ".join(f"leaked{i}" for i in range(12))
    leaked = (f"{first[0]} {passage}", *first[1:])
    rows = [(i if i % 3 else None, *row) for i, row in enumerate(clean)]
    rows += [rows[1], rows[1], (rows[1][0], *clean[5]), (None, *leaked), (7, *leaked), (None, None, None, None), (None, "## 12 ##", "xx", None)]
    schema = "doc_id long, text string, lang string, source string, _row string"
    spark.createDataFrame([(*r, "kept") for r in rows], schema).repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs, texts = spark.read.parquet(str(tmp_path / "documents.parquet")), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "_row"] and docs.filter("_row = 'kept'").count() == docs.count()
        texts.append([r["text"] for r in docs.collect()])
    language, exact, near, benchmark = texts
    assert None not in language and "## 12 ##" not in language and len(language) >= 0.95 * len(rows)
    assert sorted(exact) == sorted(set(language)) and set(near) <= set(exact) and leaked[0] in near
    assert sorted(benchmark) == sorted(t for t in near if passage not in t)
    words = sum(len(t.split()) for t in benchmark)
    assert abs(corpus_pipeline.run(spark, str(tmp_path)).agg(F.sum("n_words")).first()[0] - words) <= len({r[3] for r in rows})


def test_empty_tables(spark, docs):
    none, bench = docs.filter("false"), spark.createDataFrame([], "item_id long, text string")
    for df in (exact_dedup.duplicate_groups(none), line_dedup.drop_repeated_lines(none), ngram_join.near_duplicates(none),
               phrase_dedup.remove_repeated_phrases(none), decontamination.contamination(none, bench), license_scan.scan_licenses(none),
               mixing.mix_shares(none), mixing.mixed_blocks(none), language_id.identify(none, language_id.fit(none))):
        assert df.count() == 0
    assert decontamination.contamination(docs, bench).filter("n_hit > 0").count() == 0


def test_rows_without_an_id_or_repeated(spark):
    rows = spark.createDataFrame([(None, "a b c d e f g"), (None, None), (1, "a b c d e f g"), (1, "a b c d e f g")], "doc_id long, text string")
    rows = rows.withColumn("source", F.lit(None).cast("string")).withColumn("lang", F.lit("xx"))
    assert exact_dedup.duplicate_groups(rows).filter("kept").count() == 3
    assert ngram_join.near_duplicates(rows).count() == 4 and phrase_dedup.remove_repeated_phrases(rows).count() == 4
    assert line_dedup.drop_repeated_lines(rows).agg(F.sum("n_dropped")).first()[0] == 0
    assert mixing.mix_shares(rows).agg(F.sum("taken")).first()[0] == 21

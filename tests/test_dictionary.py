"""Dictionary parsing, loanword extraction and the catalog on a small dump
that covers the awkward cases: an undeclared entity, an empty lsource, kanji
and two readings, a non-English gloss, a source only in a later sense,
hiragana, a repeated pair, a middle dot, an empty gloss and a broken entry."""

from __future__ import annotations

import json

from pyspark.sql import functions as F
from lexspark.operators import dictionary, prepare
from lexspark.sources.lexicon import entry_texts, read_dictionary

DUMP = """<?xml version="1.0" encoding="UTF-8"?>
<!DOCTYPE lexicon [
<!ELEMENT entry (ent_seq, k_ele*, r_ele+, sense+)>
<!ENTITY n "noun">
]>
<lexicon>
<!-- a comment between entries -->
<entry><ent_seq>1</ent_seq><r_ele><reb>アルバイト</reb></r_ele><sense><pos>&n;</pos><lsource xml:lang="ger">Arbeit</lsource><gloss> side job </gloss><gloss>part-timer</gloss></sense></entry>
<entry><ent_seq>2</ent_seq><r_ele><reb>ナイター</reb></r_ele><sense><lsource/><gloss>night game</gloss></sense></entry>
<entry><ent_seq>3</ent_seq><k_ele><keb>珈琲</keb></k_ele><r_ele><reb>コーヒー</reb></r_ele><r_ele><reb>コーヒ</reb></r_ele><sense><lsource xml:lang="dut">koffie</lsource><lsource>coffee</lsource><gloss>coffee</gloss></sense></entry>
<entry><ent_seq>4</ent_seq><k_ele><keb>バレエ</keb></k_ele><r_ele><reb>バレー</reb></r_ele><sense><lsource xml:lang="fre"/><gloss>ballet</gloss><gloss xml:lang="ger">Ballett</gloss></sense></entry>
<entry><ent_seq>5</ent_seq><r_ele><reb>カルテ</reb></r_ele><sense><gloss>card</gloss></sense><sense><lsource xml:lang="ger">Karte</lsource><gloss>chart</gloss></sense></entry>
<entry><ent_seq>6</ent_seq><r_ele><reb>テレビ</reb></r_ele><sense><gloss>television</gloss></sense></entry>
<entry><ent_seq>7</ent_seq><r_ele><reb>たばこ</reb></r_ele><sense><lsource xml:lang="por">tabaco</lsource><gloss>tobacco</gloss></sense></entry>
<entry><ent_seq>8</ent_seq><r_ele><reb>アルバイト</reb></r_ele><sense><lsource xml:lang="ger"/><gloss>thesis</gloss></sense><sense><lsource>albite</lsource><gloss>rock &amp; mineral</gloss></sense><sense><gloss>gap</gloss></sense><sense><lsource xml:lang="fre"/><gloss>unreached</gloss></sense></entry>
<entry><ent_seq>9</ent_seq><r_ele><reb>アロハ・オエ</reb></r_ele><sense><lsource xml:lang="haw"/><gloss/></sense></entry>
<entry>
<ent_seq>10</ent_seq>
<r_ele>
<reb>ブロークン</reb>
</r_ele>
<sense>
<lsource xml:lang="eng"/>
<gloss>never closed</gloss>
</entry>
<entry>
<ent_seq>11</ent_seq>
<r_ele>
<reb>スペース</reb>
</r_ele>
<sense>
<lsource xml:lang="eng">space</lsource>
<gloss>   </gloss>
<gloss>	padded	</gloss>
</sense>
</entry>
</lexicon>"""

META = [("ger", "German", "Germany", "DE"), ("eng", "English", "United Kingdom", "GB"),
        ("dut", "Dutch", "Netherlands", "NL"), ("fre", "French", "France", "FR")]


def lines(spark, text=DUMP, name="dump.xml"):
    rows = [(name, i + 1, ln) for i, ln in enumerate(text.split("\n"))]
    return spark.createDataFrame(rows, "src_file string, line_no long, line string")


def test_parse_keeps_every_entry_and_flags_broken_markup(spark):
    ent = read_dictionary(lines(spark)).orderBy("entry_line").collect()
    assert [r["ent_seq"] for r in ent] == [1, 2, 3, 4, 5, 6, 7, 8, 9, None, 11]
    assert [r["corrupt"] for r in ent] == [False] * 9 + [True, False]
    assert ent[9]["raw"].startswith("<entry>") and ent[9]["raw"].endswith("</entry>")
    assert ent[9]["n_lines"] == 9
    first = ent[0]
    assert first["senses"][0]["glosses"][0]["text"] == " side job "
    # An empty lsource is present, without text or language.
    assert ent[1]["senses"][0]["lsources"][0].asDict() == {"text": None, "lang": None}
    # Whitespace-only text is kept as written; an empty element is null.
    assert [g["text"] for g in ent[10]["senses"][0]["glosses"]] == ["   ", "\tpadded\t"]
    assert ent[8]["senses"][0]["glosses"][0]["text"] is None


def test_same_rows_under_any_bucketing(spark):
    base = sorted(map(repr, read_dictionary(lines(spark)).collect()))
    for b in (1, 2, 3, 7):
        assert sorted(map(repr, read_dictionary(lines(spark), bucket_lines=b).collect())) == base


def test_comments_hide_text_and_entries(spark):
    # Made up for the test: comments inside a text, over several lines, and around an entry.
    text = """<lexicon>
<!-- hidden
<entry><ent_seq>1</ent_seq></entry>
<entry>
--> <entry><ent_seq>2</ent_seq><sense><gloss>a<!-- c -->b</gloss></sense>
<!-- </entry>
still hidden --><sense><gloss>second</gloss></sense>
</entry> <!-- after
<entry><ent_seq>3</ent_seq></entry> -->
<entry><ent_seq>4</ent_seq></entry>
</lexicon>"""
    for bucket in (1, 3, 1 << 17):
        ent = read_dictionary(lines(spark, text), bucket_lines=bucket).orderBy("entry_line").collect()
        assert [(r["ent_seq"], r["entry_line"], r["corrupt"]) for r in ent] == [(2, 5, False), (4, 10, False)]
        assert [s["glosses"][0]["text"] for s in ent[0]["senses"]] == ["ab", "second"]


def test_staged_format_is_part_of_the_fingerprint(spark, tmp_path, monkeypatch):
    from lexspark import session

    (tmp_path / "rows.txt").write_text("x")
    before = session.fingerprint(spark, str(tmp_path))
    monkeypatch.setattr(session, "STAGED_FORMAT", session.STAGED_FORMAT + 1)
    assert session.fingerprint(spark, str(tmp_path)) != before


def test_same_rows_when_lines_are_shuffled_across_partitions(spark):
    base = sorted(map(repr, read_dictionary(lines(spark)).collect()))
    shuffled = lines(spark).repartition(5).orderBy(F.rand(7))
    assert sorted(map(repr, read_dictionary(shuffled).collect())) == base


def test_loanword_pairs(spark):
    ent = read_dictionary(lines(spark))
    pairs = dictionary.extract_loanwords(ent)
    got = sorted((r["word"], r["code"]) for r in pairs.collect())
    assert got == sorted([("アルバイト", "ger"), ("ナイター", "eng"), ("コーヒー", "dut"), ("バレエ", "fre"),
                          ("カルテ", "ger"), ("アルバイト", "ger"), ("アロハ・オエ", "haw"), ("スペース", "eng")])
    assert prepare.dedup_pairs(pairs).count() == 7
    assert prepare.keep_classes(prepare.dedup_pairs(pairs)).count() == 5


def test_origin_is_null_without_any_source(spark):
    ent = read_dictionary(lines(spark))
    codes = {r["ent_seq"]: r["code"] for r in dictionary.origin_language(ent).collect()}
    assert codes[6] is None and codes[2] == "eng" and codes[5] == "ger"


def test_strict_mode_fails_on_broken_entry(spark):
    import pytest

    with pytest.raises(Exception, match="broken entry at dump.xml"):
        read_dictionary(lines(spark), mode="FAILFAST").collect()
    clean = DUMP.replace("<gloss>never closed</gloss>\n", "<gloss>never closed</gloss>\n</sense>\n")
    assert read_dictionary(lines(spark, clean), mode="FAILFAST").where("corrupt").count() == 0


def test_entries_are_moved_as_texts(spark, capsys):
    lines = spark.createDataFrame([("a.xml", i, line) for i, line in enumerate(["<entry>", *"bcdefg", "</entry>"])],
                                  "src_file string, line_no long, line string")
    texts = entry_texts(lines, bucket_lines=2)
    assert [(r["entry_line"], r["n_lines"], r["raw"]) for r in texts.collect()] == [(0, 8, "<entry>\nb\nc\nd\ne\nf\ng\n</entry>")]
    texts.explain()
    assert "partial_collect_list(struct(_bucket" in capsys.readouterr().out

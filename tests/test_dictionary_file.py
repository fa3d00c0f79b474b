"""The XML file reader against the line table, for any split of the file, and on
made-up files with comments and CDATA sections that hold entry tags."""

from __future__ import annotations

import re

import pandas as pd
import pytest

from compare import rows_of
from lexspark.sources import dictionary_file
from lexspark.sources.dictionary_file import read_dictionary_file
from lexspark.sources.lexicon import read_dictionary

ENTRY = "<entry><ent_seq>{}</ent_seq><r_ele><reb>{}</reb></r_ele><sense><pos>&n;</pos><gloss>{}</gloss></sense></entry>"


@pytest.fixture(params=[128 << 20, 997, 150])
def split_bytes(spark, request):
    old = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", request.param)
    spark.conf.set("spark.sql.files.openCostInBytes", 1)
    yield request.param
    for k, v in old.items():
        spark.conf.set(k, v)


def test_tags_in_comments_and_sections_are_text(spark, tmp_path, split_bytes):
    a, b, c, d = (ENTRY.format(i, w, g) for i, w, g in (
        (1, "ア", "one &amp; two"), (2, "イ", "<![CDATA[x <entry> </entry> & <!-- y ]]> z"), (3, "ウ", "t<!-- </entry> ]]> -->u"), (4, "エ", "v")))
    hidden = "<!-- <![CDATA[ " + a * 9 + " -->" + "<![CDATA[ <!-- " + b.replace("]]>", "") + a + " ]]>"
    broken = "<entry><ent_seq>9</ent_seq><sense></entry>"
    text = f'<?xml version="1.0"?><!DOCTYPE lexicon [<!ENTITY n "noun">]><lexicon>{hidden}{a}{b}{hidden}{c}{broken}<!-- e -->{d}{hidden}</lexicon>'
    (tmp_path / "one.xml").write_text(text, encoding="utf-8")
    (tmp_path / "two.xml").write_text(re.sub("><(?=[/a-z])", ">\n<", text), encoding="utf-8")
    (tmp_path / "none.xml").write_text("<lexicon><!-- </entry> --></lexicon>", encoding="utf-8")
    got = read_dictionary_file(spark, str(tmp_path)).selectExpr(
        "src_file", "entry_no", "ent_seq", "rebs[0]", "try_element_at(senses, 1).glosses[0].text", "corrupt").collect()
    want = [(1, 1, "ア", "one & two", False), (2, 2, "イ", "x <entry> </entry> & <!-- y  z", False), (3, 3, "ウ", "tu", False),
            (4, None, None, None, True), (5, 4, "エ", "v", False)]
    assert sorted(map(tuple, got)) == [(f, *row) for f in ("one.xml", "two.xml") for row in want]


def test_file_equals_line_table(spark, small_dir, tmp_path, split_bytes):
    lines = spark.read.parquet(f"{small_dir}/lexicon_lines.parquet")
    first = lines.agg({"src_file": "min"}).first()[0]
    rows = lines.filter(lines["src_file"] == first).orderBy("line_no").collect()
    (tmp_path / first).write_text("".join(r["line"] + "\n" for r in rows), encoding="utf-8")
    got = read_dictionary_file(spark, str(tmp_path / first)).orderBy("entry_no").drop("entry_no")
    want = read_dictionary(lines.filter(lines["src_file"] == first)).orderBy("entry_line").select(got.columns)
    assert rows_of(got) == rows_of(want)


def test_a_missing_file_is_an_error(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_dictionary_file(spark, str(tmp_path / "none.xml"))


def test_the_state_of_a_piece_takes_a_few_bytes():
    same, opens = dictionary_file._SAME, 1 | 1 << 2 | 2 << 4  # the second starts a comment where there is none
    rows = pd.DataFrame({"src_file": "a.xml", "block": 0, "at": range(50_000), "leaves": [same] * 49_999 + [opens]})
    found = dictionary_file._chained(rows)
    assert found[["before", "after"]].memory_usage(index=False, deep=True).sum() <= 2 * len(rows)
    assert found["after"].tolist()[-2:] == [same, opens]

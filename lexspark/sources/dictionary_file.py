"""Read a dictionary from its XML file, or from a folder of such files.

Spark splits the file at ``</entry>``, so tasks read parts of it side by side and
line breaks play no role. Comments and CDATA sections may hold that tag too, and
may run on over several pieces. Every piece therefore first tells how it would
leave the text for each way of entering it: in markup, in a comment or in a CDATA
section. Chained within each block of the file and then over its few blocks,
these give the true state at every piece. Pieces that such a tag has torn apart
are put together again, and the entries are parsed as those of a line table.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexspark.session import run_dir
from lexspark.sources.lexicon import parse_entries

CLOSE = "</entry>"
COMMENT, CDATA = "<!--", "<![CDATA["
MARKUP, IN_COMMENT, IN_CDATA = range(3)
_OPENED = {MARKUP: "", IN_COMMENT: COMMENT, IN_CDATA: CDATA}
# How a text is left for each state in which it may be entered, two bits each, is one
# small number. A text without marks is left as it was entered.
_SAME = MARKUP | IN_COMMENT << 2 | IN_CDATA << 4
_SECTION = r"<!\[CDATA\[.*?\]\]>"


def _left_as(text: Column) -> Column:
    """The state in which a text ends that starts in markup."""
    open_ = F.regexp_replace(text, rf"(?s)<!--.*?-->|{_SECTION}", "")
    comment, cdata = F.instr(open_, COMMENT), F.instr(open_, CDATA)
    return (F.when((comment == 0) & (cdata == 0), MARKUP)
            .when((cdata == 0) | ((comment > 0) & (comment < cdata)), IN_COMMENT).otherwise(IN_CDATA))


def _left(leaves: Column, entered: Column) -> Column:
    """The state in which a text is left that is entered in the state ``entered``."""
    return F.call_function("shiftright", leaves, entered * 2).bitwiseAND(3)


def _then(first: int, second: int) -> int:
    """How two texts in a row are left."""
    return sum((second >> 2 * (first >> 2 * state & 3) & 3) << 2 * state for state in _OPENED)


def _chained(rows: pd.DataFrame) -> pd.DataFrame:
    """The states before and after each piece of a block, or each block of a
    file, for the three states in which the whole may start. A block can have
    very many pieces, so each takes a few bytes only."""
    rows = rows.sort_values("at")
    states = np.fromiter(accumulate(rows["leaves"].tolist(), lambda now, leaves: now if leaves == _SAME else _then(now, leaves),
                                    initial=_SAME), dtype=np.int8, count=len(rows) + 1)
    return rows.assign(before=states[:-1], after=states[1:])[["src_file", "block", "at", "before", "after"]]


def _chain(rows: DataFrame, *group: str) -> DataFrame:
    return rows.select("src_file", "block", "at", "leaves").groupBy(*group).applyInPandas(
        _chained, "src_file string, block long, at long, before byte, after byte")


def pieces(spark: SparkSession, path: str) -> DataFrame:
    """``src_file, block, at, text, enters, ends``: the text up to each closing
    tag, the state in which it starts and the one in which it ends."""
    text = spark.read.option("lineSep", CLOSE).text(path)
    folder = run_dir(spark, "dictionary-file")
    text.select(F.col("_metadata.file_name").alias("src_file"), F.col("_metadata.file_block_start").alias("block"),
                F.monotonically_increasing_id().alias("at"), F.col("value").alias("text")).write.parquet(folder)
    rows = spark.read.parquet(folder)
    marked = F.col("text").rlike(r"<!--|-->|<!\[CDATA\[|\]\]>")
    comment, cdata = (_left_as(F.concat(F.lit(_OPENED[state]), "text")) for state in (IN_COMMENT, IN_CDATA))
    leaves = F.when(marked, _left_as(F.col("text")) + comment * 4 + cdata * 16).otherwise(_SAME)
    inner = _chain(rows.withColumn("leaves", leaves.cast("byte")), "src_file", "block")
    blocks = inner.groupBy("src_file", "block").agg(F.max_by("after", "at").alias("leaves")).withColumn("at", F.col("block"))
    start = _chain(blocks, "src_file").select("src_file", "block", _left(F.col("before"), F.lit(MARKUP)).alias("_start"))
    known = inner.join(start, ["src_file", "block"]).select("at", _left(F.col("before"), F.col("_start")).alias("enters"),
                                                            _left(F.col("after"), F.col("_start")).alias("ends"))
    return rows.join(known, "at")


def _plain(text: Column) -> Column:
    """A text without comments, and with CDATA sections as escaped text."""
    bare = F.regexp_replace(text, rf"(?s)({_SECTION})|<!--.*?-->", "$1")

    inner = F.regexp_extract_all(bare, F.lit(r"(?s)<!\[CDATA\[(.*?)\]\]>"), 1)

    def with_section(markup: Column, i: Column) -> Column:
        escaped = F.replace(F.replace(F.get(inner, i), F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;"))
        return F.concat(markup, F.coalesce(escaped, F.lit("")))

    sections = F.array_join(F.transform(F.split(bare, rf"(?s){_SECTION}"), with_section), "")
    return F.regexp_replace(F.when(bare.contains(CDATA), sections).otherwise(bare), r"(?s)<!--.*\z", "")


def entry_texts(read: DataFrame) -> DataFrame:
    """``src_file, entry_no, raw``: the text of every entry, numbered from 1 in
    document order. What follows the last closing tag of a file is no entry."""
    opened = F.element_at(F.array(*[F.lit(o) for o in _OPENED.values()]), F.col("enters") + 1)
    # The tag that ended this piece closes an entry, or is text of a comment or CDATA section.
    tail = F.when(F.col("ends") == IN_CDATA, CLOSE + "]]>").when(F.col("ends") == MARKUP, CLOSE).otherwise("")
    text = F.when((F.col("enters") == MARKUP) & ~F.col("text").rlike(r"<!--|<!\[CDATA\["), F.concat("text", tail)).otherwise(
        _plain(F.concat(opened, "text", tail)))
    closes = (F.col("ends") == MARKUP).cast("long")
    earlier = Window.partitionBy("src_file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = read.groupBy("src_file", "block").agg(F.sum(closes).alias("_n")).select(
        "src_file", "block", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    inside = Window.partitionBy("src_file", "block").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    numbered = read.withColumn("_inside", F.coalesce(F.sum(closes).over(inside), F.lit(0))).join(before, ["src_file", "block"])
    whole = (numbered.groupBy("src_file", (F.col("_before") + F.col("_inside") + 1).alias("entry_no"))
             .agg(F.sort_array(F.collect_list(F.struct("block", "at", text.alias("text")))).alias("_parts")))
    raw = F.regexp_extract(F.array_join(F.col("_parts.text"), ""), r"(?s)<entry[\s>].*", 0)
    return whole.select("src_file", "entry_no", raw.alias("raw")).filter("raw != ''")


def read_dictionary_file(spark: SparkSession, path: str) -> DataFrame:
    """All entries of the XML file at ``path``, or of the files in that folder:
    ``src_file, entry_no, ent_seq, kebs, rebs, senses, corrupt``.

    The rows are the same for any split of the file and any line breaks between
    elements. An entry with broken markup is ``corrupt`` and otherwise null. A
    missing file is an error.
    """
    texts = entry_texts(pieces(spark, path)).select("src_file", F.col("entry_no").alias("entry_line"), F.lit(0).alias("n_lines"), "raw")
    return parse_entries(texts).select("src_file", F.col("entry_line").alias("entry_no"), "ent_seq", "kebs", "rebs", "senses", "corrupt")

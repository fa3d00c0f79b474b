"""Read a dictionary dump stored as a table of XML text lines.

Input: ``lines(src_file, line_no, line)``, one row per line of one or more XML
documents; document order is ``(src_file, line_no)``. Output: one nested row
per ``<entry>`` element.

How it scales:

* Each line is assigned to the entry that contains it by a running maximum of
  the entry start and end line numbers. The scan runs inside fixed buckets of
  ``bucket_lines`` consecutive lines, and a small per-bucket summary carries
  the open entry across bucket edges, so no task ever holds a whole file.
* Lines are then grouped per entry (entries are a few dozen lines), joined
  with LF and parsed by ``from_xml`` against a declared schema; nothing is
  inferred and the parser is JVM-side.
* Named entity references other than the five XML ones are replaced by their
  bare name before parsing, so no DTD is needed and nothing external is read.
  Whitespace-only element text is protected from the parser's null conversion
  by a private-use marker that is removed after parsing.
* An entry that does not parse is kept with ``corrupt = true`` and null
  content, and its raw lines are kept for quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from lexspark.session import job_dir

ENTRY_OPEN = r"^\s*<entry(\s[^>]*)?>"
ENTRY_CLOSE = r"</entry>\s*$"
COMMENT = r"(?s)<!--.*?(?:-->|\z)"

# The five entities predefined by XML; every other named reference is read as
# its bare name.
XML_ENTITIES = ("amp", "lt", "gt", "quot", "apos")
_ENTITY = r"&(?!(?:" + "|".join(XML_ENTITIES) + r");)([A-Za-z_][-A-Za-z0-9._:]*);"

# Marks element text made only of XML white space, which the parser would
# otherwise read as null; removed again after parsing.
_WS_MARK = "\ue000"
_WS_ONLY = r"<([A-Za-z_][-\w.:]*+)(\s[^>]*[^/>])?>([ \t\r\n]++)</\1\s*>"

_XML_SCHEMA = """
ent_seq string,
k_ele array<struct<keb: array<string>>>,
r_ele array<struct<reb: array<string>>>,
sense array<struct<
  lsource: array<struct<_VALUE: string, `_xml:lang`: string>>,
  gloss: array<struct<_VALUE: string, `_xml:lang`: string>>>>,
_corrupt_record string
"""

ENTRY_SCHEMA = (
    "src_file string, entry_line bigint, ent_seq bigint, kebs array<string>, rebs array<string>, "
    "senses array<struct<lsources:array<struct<text:string,lang:string>>,"
    "glosses:array<struct<text:string,lang:string>>>>, corrupt boolean, n_lines int, raw string"
)


def _earlier_buckets() -> WindowSpec:
    return Window.partitionBy("src_file").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)


def markup_lines(lines: DataFrame, bucket_lines: int) -> DataFrame:
    """``src_file, _bucket, line_no, line, markup``, where ``markup`` is the
    line without its comments, also those that began on an earlier line."""
    line = F.col("line")
    after_open = F.length(F.substring_index(line, "<!--", -1))
    after_close = F.length(F.substring_index(line, "-->", -1))
    # A line's last comment mark decides how the next line starts: odd means inside a comment.
    mark = F.when(after_open != after_close, F.col("line_no") * 2 + (after_open < after_close).cast("long"))
    base = lines.select("src_file", "line_no", "line").withColumn(
        "_bucket", F.expr(f"line_no div {int(bucket_lines)}")).withColumn("_mark", mark)
    carry = base.groupBy("src_file", "_bucket").agg(F.max("_mark").alias("_last")).select(
        "src_file", "_bucket", F.max("_last").over(_earlier_buckets()).alias("_carried"))
    w = Window.partitionBy("src_file", "_bucket").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    inside = F.coalesce(F.greatest(F.max("_mark").over(w), F.col("_carried")), F.lit(0)) % 2 == 1
    whole = F.when(F.col("_inside"), F.concat(F.lit("<!--"), line)).otherwise(line)
    return (base.join(carry, ["src_file", "_bucket"], "left").withColumn("_inside", inside)
            .select("src_file", "_bucket", "line_no", "line",
                    F.when(F.col("_inside") | line.contains("<!--"), F.regexp_replace(whole, COMMENT, ""))
                    .otherwise(line).alias("markup")))


def assign_entries(lines: DataFrame, bucket_lines: int = 1 << 17) -> DataFrame:
    """Tag each line inside an ``<entry>`` element with ``entry_line``, the
    line number of the element's opening line; other lines are dropped. An
    element inside a comment is no entry.

    Output: ``src_file, entry_line, line_no, line``.
    """
    return _assigned(lines, bucket_lines).drop("_bucket")


def _assigned(lines: DataFrame, bucket_lines: int) -> DataFrame:
    """The lines of ``assign_entries``, still placed by their ``_bucket``."""
    base = markup_lines(lines, bucket_lines)
    opens = F.when(F.col("markup").rlike(ENTRY_OPEN), F.col("line_no"))
    closes = F.when(F.col("markup").rlike(ENTRY_CLOSE), F.col("line_no"))

    # Per bucket, the last opening and closing line; carried into later buckets. They are
    # found among the few lines with a comment mark or the tag's name, so that the lines
    # are not all moved a second time. Buckets without such lines take part as well.
    tags = markup_lines(lines.where(F.col("line").rlike("entry|<!--|-->")), bucket_lines).select(
        "src_file", "_bucket", opens.alias("_open"), closes.alias("_close"))
    none = F.lit(None).cast("long")
    buckets = lines.select("src_file", F.expr(f"line_no div {int(bucket_lines)}").alias("_bucket")).distinct()
    summary = tags.unionByName(buckets.select("*", none.alias("_open"), none.alias("_close"))).groupBy(
        "src_file", "_bucket").agg(F.max("_open").alias("_bo"), F.max("_close").alias("_bc"))
    carry = summary.select(
        "src_file", "_bucket",
        F.max("_bo").over(_earlier_buckets()).alias("_co"),
        F.max("_bc").over(_earlier_buckets()).alias("_cc"))

    w = Window.partitionBy("src_file", "_bucket").orderBy("line_no")
    scanned = base.select(
        "src_file", "_bucket", "line_no", "line",
        F.max(opens).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_o"),
        F.max(closes).over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("_c"))

    tagged = scanned.join(carry, ["src_file", "_bucket"], "left")
    start = F.greatest("_o", "_co")
    closed = F.greatest("_c", "_cc")
    return (tagged
            .where(start.isNotNull() & (closed.isNull() | (start > closed)))
            .select("src_file", "_bucket", start.alias("entry_line"), "line_no", "line"))


def entry_texts(lines: DataFrame, bucket_lines: int = 1 << 17) -> DataFrame:
    """One row per entry: ``src_file, entry_line, n_lines, raw`` where raw is
    the entry's lines joined with LF, from its opening to its closing line."""
    # An entry's lines are joined where they lie, so that texts are moved, not single lines.
    parts = _assigned(lines, bucket_lines).groupBy("src_file", "_bucket", "entry_line").agg(
        F.sort_array(F.collect_list(F.struct("line_no", "line"))).alias("_ls"))
    text = F.when(F.exists("_ls", lambda x: x["line"].isNotNull()), F.array_join(F.col("_ls.line"), "\n"))
    return (parts.select("src_file", "entry_line", "_bucket", F.size("_ls").alias("_n"), text.alias("_text"))
            .groupBy("src_file", "entry_line")
            .agg(F.sum("_n").cast("int").alias("n_lines"), F.sort_array(F.collect_list(F.struct("_bucket", "_text"))).alias("_parts"))
            .select("src_file", "entry_line", "n_lines", F.array_join(F.col("_parts._text"), "\n").alias("raw")))


def _unmark(c):
    return F.regexp_replace(c, "^" + _WS_MARK, "")


def parse_entries(texts: DataFrame) -> DataFrame:
    """Parse entry texts into nested rows of :data:`ENTRY_SCHEMA`."""
    # The opening line may start with the end of a comment. Most entries have no comment.
    raw = F.col("raw")
    markup = F.when(raw.contains("--"), F.regexp_replace(F.regexp_replace(raw, COMMENT, ""), r"^.*?-->(?=\s*<entry)", "")).otherwise(raw)
    prepared = F.regexp_replace(
        F.regexp_replace(markup, _ENTITY, "$1"), _WS_ONLY, "<$1$2>" + _WS_MARK + "$3</$1>")
    opts = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record",
            "ignoreSurroundingSpaces": "false"}
    parsed = texts.withColumn("_x", F.from_xml(prepared, _XML_SCHEMA, opts))
    x = F.col("_x")
    corrupt = x.isNull() | x["_corrupt_record"].isNotNull()

    def texts_of(arr, field):
        return F.transform(
            F.flatten(F.transform(F.coalesce(arr, F.array()), lambda e: F.coalesce(e[field], F.array()))),
            _unmark)

    def items(arr):
        return F.transform(
            F.coalesce(arr, F.array()),
            lambda e: F.struct(_unmark(e["_VALUE"]).alias("text"), e.getField("_xml:lang").alias("lang")))

    senses = F.transform(
        F.coalesce(x["sense"], F.array()),
        lambda s: F.struct(items(s["lsource"]).alias("lsources"), items(s["gloss"]).alias("glosses")))

    def ok(c):
        return F.when(~corrupt, c)

    return parsed.select(
        "src_file", "entry_line",
        ok(F.expr("try_cast(trim(_x.ent_seq) as bigint)")).alias("ent_seq"),
        ok(texts_of(x["k_ele"], "keb")).alias("kebs"),
        ok(texts_of(x["r_ele"], "reb")).alias("rebs"),
        ok(senses).alias("senses"),
        corrupt.alias("corrupt"),
        "n_lines",
        F.when(corrupt, F.col("raw")).alias("raw"))


def read_dictionary(lines: DataFrame, bucket_lines: int = 1 << 17, mode: str = "PERMISSIVE") -> DataFrame:
    """All entries of a dump as nested rows.

    ``PERMISSIVE`` keeps broken entries, flagged ``corrupt``; ``FAILFAST``
    makes the job fail on the first broken entry, naming where it starts.
    """
    parsed = parse_entries(entry_texts(lines, bucket_lines))
    if mode.upper() == "FAILFAST":
        fail = F.raise_error(F.concat(F.lit("broken entry at "), F.col("src_file"), F.lit(":"),
                                      F.col("entry_line").cast("string")))
        return parsed.withColumn("corrupt", F.when(F.col("corrupt"), fail).otherwise(F.col("corrupt")))
    if mode.upper() != "PERMISSIVE":
        raise ValueError(f"unknown mode {mode!r}")
    return parsed


def well_formed(entries: DataFrame) -> DataFrame:
    """Entries that parsed."""
    return entries.where(~F.col("corrupt"))


def load_lines(spark: SparkSession, data_dir: str, table: str = "lexicon_lines") -> DataFrame:
    """The line table of a dump; a missing table is an error."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet").select(
        "src_file", "line_no", "line")


def staged_entries_path(spark: SparkSession, tag: str) -> str:
    """Location of the staged entries of one input under the shared folder."""
    return job_dir(spark, "staged", f"lexicon-{tag}")

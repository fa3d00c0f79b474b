"""Per-entry extraction from parsed dictionary entries.

All operators take the nested entry rows of :mod:`lexspark.sources.lexicon`
(keyed by ``src_file, entry_line``) and use only array and struct expressions,
so they run row-local: no shuffle until a later grouping needs one.

Two readings of an entry's donor language exist and both are kept:

* the *training* reading (:func:`origin_language`) takes the first ``lsource``
  of the first sense that has one and yields at most one (word, code) pair;
* the *catalog* reading (:func:`leading_senses`) takes every sense up to the
  first sense without an ``lsource`` and pairs each with every form.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexspark.functions.text import KATAKANA_RANGE, is_script, strip_ws
from lexspark.sources.lexicon import well_formed

KEY = ["src_file", "entry_line"]
DEFAULT_CODE = "eng"


def _script_forms(arr: Column, char_class: str) -> Column:
    return F.filter(F.coalesce(arr, F.array().cast("array<string>")),
                    lambda s: is_script(s, char_class))


def origin_code(default: str = DEFAULT_CODE) -> Column:
    """Donor code by the training reading: the language of the first lsource
    of the first sense that has any; ``default`` if that lsource names none;
    null if no sense has an lsource. Codes are kept as written."""
    with_source = F.filter("senses", lambda s: F.size(s["lsources"]) > 0)
    first = F.try_element_at(with_source, F.lit(1))
    first_source = F.try_element_at(first["lsources"], F.lit(1))
    return F.when(first.isNotNull(), F.coalesce(first_source["lang"], F.lit(default)))


def first_form_expr(char_class: str = KATAKANA_RANGE) -> Column:
    """First keb wholly in the script, else the first such reb, else null."""
    return F.try_element_at(
        F.concat(_script_forms(F.col("kebs"), char_class), _script_forms(F.col("rebs"), char_class)),
        F.lit(1))


def origin_language(entries: DataFrame, default: str = DEFAULT_CODE) -> DataFrame:
    """``src_file, entry_line, ent_seq, code`` for every well-formed entry."""
    return well_formed(entries).select(*KEY, "ent_seq", origin_code(default).alias("code"))


def first_form(entries: DataFrame, char_class: str = KATAKANA_RANGE) -> DataFrame:
    """``src_file, entry_line, ent_seq, word`` for every well-formed entry."""
    return well_formed(entries).select(*KEY, "ent_seq", first_form_expr(char_class).alias("word"))


def extract_loanwords(entries: DataFrame, default: str = DEFAULT_CODE,
                      char_class: str = KATAKANA_RANGE) -> DataFrame:
    """Labelled pairs ``src_file, entry_line, word, code``: one per well-formed
    entry that has both a donor code and a form in the script. Repeated
    entries and pairs all give rows."""
    return (well_formed(entries)
            .select(*KEY, first_form_expr(char_class).alias("word"), origin_code(default).alias("code"))
            .where(F.col("word").isNotNull() & F.col("code").isNotNull()))


def all_forms_expr(char_class: str = KATAKANA_RANGE) -> Column:
    """All kebs in the script; only if there are none, all such rebs."""
    kk = _script_forms(F.col("kebs"), char_class)
    return F.when(F.size(kk) > 0, kk).otherwise(_script_forms(F.col("rebs"), char_class))


def all_forms(entries: DataFrame, char_class: str = KATAKANA_RANGE) -> DataFrame:
    """``src_file, entry_line, pos, word``: one row per form, pos 1-based."""
    return (well_formed(entries)
            .select(*KEY, F.posexplode(all_forms_expr(char_class)).alias("p", "word"))
            .select(*KEY, (F.col("p") + 1).cast("int").alias("pos"), "word"))


def leading_expr() -> Column:
    """The senses before the first sense without an lsource."""
    gap = F.array_position(F.transform("senses", lambda s: F.size(s["lsources"]) == 0), True)
    return F.when(gap == 0, F.col("senses")).otherwise(
        F.slice("senses", F.lit(1), (gap - 1).cast("int")))


def sense_code(s: Column, default: str = DEFAULT_CODE) -> Column:
    return F.coalesce(F.try_element_at(s["lsources"], F.lit(1))["lang"], F.lit(default))


def meaning_expr(s: Column) -> Column:
    """Glosses with text, each stripped, joined by '; ' ('' if none)."""
    kept = F.filter(s["glosses"], lambda g: g["text"].isNotNull() & (g["text"] != ""))
    return F.array_join(F.transform(kept, lambda g: strip_ws(g["text"])), "; ")


def leading_senses(entries: DataFrame, default: str = DEFAULT_CODE) -> DataFrame:
    """``src_file, entry_line, sense_pos, code, meaning`` per leading sense."""
    exploded = well_formed(entries).select(*KEY, F.posexplode(leading_expr()).alias("p", "s"))
    return exploded.select(
        *KEY, (F.col("p") + 1).cast("int").alias("sense_pos"),
        sense_code(F.col("s"), default).alias("code"),
        meaning_expr(F.col("s")).alias("meaning"))


def expand_forms(entries: DataFrame, default: str = DEFAULT_CODE,
                 char_class: str = KATAKANA_RANGE) -> DataFrame:
    """Raw catalog rows: every form of an entry with every leading sense.

    ``src_file, entry_line, sense_pos, form_pos, code, word, meaning``.
    """
    base = well_formed(entries).select(
        *KEY, all_forms_expr(char_class).alias("forms"), leading_expr().alias("lead"))
    base = base.where((F.size("forms") > 0) & (F.size("lead") > 0))
    by_sense = base.select(*KEY, "forms", F.posexplode("lead").alias("sp", "s"))
    rows = by_sense.select(
        *KEY, (F.col("sp") + 1).cast("int").alias("sense_pos"),
        sense_code(F.col("s"), default).alias("code"),
        meaning_expr(F.col("s")).alias("meaning"),
        F.posexplode("forms").alias("fp", "word"))
    return rows.select(*KEY, "sense_pos", (F.col("fp") + 1).cast("int").alias("form_pos"),
                       "code", "word", "meaning")


def donor_codes(entries: DataFrame, default: str = DEFAULT_CODE) -> DataFrame:
    """``src_file, entry_line, code``: every distinct code any lsource of any
    sense of a well-formed entry names (``default`` where it names none)."""
    sources = F.flatten(F.transform("senses", lambda s: s["lsources"]))
    codes = F.array_distinct(F.transform(sources, lambda x: F.coalesce(x["lang"], F.lit(default))))
    return well_formed(entries).select(*KEY, F.explode(codes).alias("code"))


def unknown_donor_codes(entries: DataFrame, names: DataFrame, countries: DataFrame,
                        default: str = DEFAULT_CODE) -> DataFrame:
    """Codes that the name lookup or the country lookup lacks.

    ``code, in_names, in_countries, n_entries`` where n_entries counts the
    entries with at least one lsource carrying the code.
    """
    per_code = donor_codes(entries, default).groupBy("code").agg(F.count(F.lit(1)).alias("n_entries"))
    n = names.select(F.col("code"), F.lit(True).alias("in_names")).dropDuplicates(["code"])
    c = countries.select(F.col("code"), F.lit(True).alias("in_countries")).dropDuplicates(["code"])
    out = (per_code.join(n, "code", "left").join(c, "code", "left")
           .select("code", F.coalesce("in_names", F.lit(False)).alias("in_names"),
                   F.coalesce("in_countries", F.lit(False)).alias("in_countries"), "n_entries"))
    return out.where(~F.col("in_names") | ~F.col("in_countries"))


def quarantine(entries: DataFrame) -> DataFrame:
    """Entries whose markup is broken: ``src_file, entry_line, n_lines, raw``."""
    return entries.where(F.col("corrupt")).select(*KEY, "n_lines", "raw")

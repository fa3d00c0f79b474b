"""Filter pages by URL: domain rules first, then a weighted vocabulary.

An Aho-Corasick automaton finds vocabulary terms in the whole url. A term only
counts where it stands alone, that is, with no letter or digit on either side.
One strict term, or several different soft terms, block the page.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexspark.llm.common import python_ready

# (host, path prefix, verdict)
RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))

STRICT_TERMS = ("adult", "casino", "escort", "gambling", "hentai", "malware", "phishing", "porn", "porno", "sex",
                "spam", "viagra", "warez", "xxx")
SOFT_TERMS = ("ads", "bet", "bets", "bonus", "cheap", "click", "crack", "discount", "free", "jackpot", "loan",
              "loans", "pills", "poker", "prize", "promo", "slots", "track", "win", "winner")
MIN_SOFT = 2
#: Terms of the largest vocabulary that is sent to every task.
MAX_TERMS = 200_000


def load_terms(terms: DataFrame) -> tuple[tuple[str, ...], tuple[str, ...]]:
    """Strict and soft terms of a table (term, strict), lower-cased and without
    spaces around them. A term listed as both is strict, a null in ``strict``
    means soft, and null and blank terms are left out. More than MAX_TERMS rows are an error."""
    listed = terms.select("term", "strict").filter("trim(term) != ''").distinct().limit(MAX_TERMS + 1).collect()
    if len(listed) > MAX_TERMS:
        raise ValueError(f"the url vocabulary has more than {MAX_TERMS} terms")
    strict = {r["term"].strip().lower() for r in listed if r["strict"]}
    soft = {r["term"].strip().lower() for r in listed} - strict
    return tuple(sorted(strict)), tuple(sorted(soft))


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host and path of a url: the host runs from the first ``://`` to the next
    slash, question mark, hash or end, with A to Z lower-cased, and the path
    from there to a question mark, hash or end. Without ``://`` both are empty."""
    rest = F.when(F.locate("://", url) > 0, F.substring(url, F.locate("://", url) + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.coalesce(F.translate(host, upper, lower), F.lit("")), F.coalesce(path, F.lit(""))


def matching_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule that fits, as a struct (rule, verdict); null if none does.
    A rule fits its host and all subdomains when the path starts with its own."""
    fits = [F.when(((host == h) | host.endswith("." + h)) & path.startswith(p),
                   F.struct(F.lit(h + p).alias("rule"), F.lit(v).alias("verdict")))
            for h, p, v in sorted(rules, key=lambda r: -len(r[0] + r[1]))]
    return F.coalesce(*fits)


@lru_cache(maxsize=8)
def term_automaton(strict: tuple[str, ...], soft: tuple[str, ...]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for term in soft:
        automaton.add_word(term, (term, False))
    for term in strict:
        automaton.add_word(term, (term, True))
    automaton.make_automaton()
    return automaton


def term_hits(text: str, automaton: ahocorasick.Automaton) -> tuple[int, int]:
    """Numbers of different strict and soft terms that stand alone in ``text``."""
    if not len(automaton):
        return 0, 0
    found = set()
    for end, (term, is_strict) in automaton.iter(text):
        start = end - len(term) + 1
        if not (start and text[start - 1].isalnum()) and not text[end + 1:end + 2].isalnum():
            found.add((term, is_strict))
    n_strict = sum(is_strict for _, is_strict in found)
    return n_strict, len(found) - n_strict


def judge_urls(pages: DataFrame, rules=RULES, strict: tuple[str, ...] = STRICT_TERMS,
               soft: tuple[str, ...] = SOFT_TERMS, min_soft: int = MIN_SOFT) -> DataFrame:
    """One row per row of ``pages`` (page_id, url): page_id, host, path, rule,
    verdict, n_strict and n_soft.

    A fitting rule decides; otherwise one strict term or ``min_soft`` different
    soft terms block, wherever in the url they stand. A url without ``://`` has an
    empty host and path and fits no rule; a null one is allowed. Repeated rows are judged alike; other columns are not read.
    """

    @F.pandas_udf("n_strict int, n_soft int")
    def count_terms(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        automaton = term_automaton(strict, soft)
        for texts in batches:
            yield pd.DataFrame([term_hits(t.lower(), automaton) for t in texts], columns=["n_strict", "n_soft"])

    python_ready(pages.sparkSession)
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), host.alias("host"), path.alias("path"))
    judged = parts.withColumn("hits", count_terms("url")).withColumn(
        "matched", matching_rule(F.col("host"), F.col("path"), rules))
    bad = (F.col("hits.n_strict") > 0) | (F.col("hits.n_soft") >= min_soft)
    verdict = F.coalesce(F.col("matched.verdict"), F.when(bad, "block").otherwise("allow"))
    return judged.select("page_id", "host", "path", F.col("matched.rule").alias("rule"), verdict.alias("verdict"),
                         "hits.n_strict", "hits.n_soft")


def filter_urls(spark: SparkSession, data_dir: str, terms_path: str | None = None) -> DataFrame:
    """Judge the url of every crawled page, with the vocabulary in the Parquet
    table at ``terms_path`` (term, strict) or, without one, the terms above."""
    strict, soft = load_terms(spark.read.parquet(terms_path)) if terms_path else (STRICT_TERMS, SOFT_TERMS)
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"), strict=strict, soft=soft)

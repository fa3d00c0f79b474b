"""Look words up in a catalog, exactly or one edit away.

An edit is one character inserted, deleted or replaced. Both sides are indexed
by their variants with one character left out. Two words of equal length are one
replacement apart exactly when they agree after dropping the same place, and a
word is one deletion away from another when dropping some place gives the other.
Variants are keyed by what they prove, so a key joins a word only with words that
differ in a single character: as many as the script has characters, however
common the word. Keys are hashes, and the pairs are verified on the words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Kinds of keys: a replaced place counts from 1.
_SHORTER, _LONGER = 0, -1


def _without_one(word: Column, kind: int | None) -> Column:
    """Keys of the word without each of its characters."""
    def key(at: Column) -> Column:
        rest = F.concat(F.substring(word, F.lit(1), at - 1), F.substring(word, at + 1, F.length(word)))
        return F.xxhash64(at if kind is None else F.lit(kind), rest)

    return F.transform(F.sequence(F.lit(1), F.length(word)), key)


def _keys(word: Column, whole: int, cut: int) -> Column:
    """All keys of a word: for replacements, as the shorter word and as the longer one."""
    return F.concat(_without_one(word, None), F.array(F.xxhash64(F.lit(whole), word)), F.array_distinct(_without_one(word, cut)))


def one_edit_pairs(words: DataFrame, known: DataFrame) -> DataFrame:
    """``word, match``: every word of ``words`` with every different word of
    ``known`` one edit away. Both tables have a column ``word`` of distinct,
    non-empty words."""
    longest = known.agg(F.max(F.length("word"))).first()[0] or 0
    asked = words.filter(F.length("word") <= longest + 1).select(
        "word", F.explode(_keys(F.col("word"), _SHORTER, _LONGER)).alias("_key"))
    there = known.select(F.col("word").alias("match"), F.explode(_keys(F.col("word"), _LONGER, _SHORTER)).alias("_key"))
    pairs = asked.join(there, "_key").filter(F.levenshtein("word", "match", 1) == 1)
    return pairs.select("word", "match").distinct()


def look_up(words: DataFrame, catalog: DataFrame) -> DataFrame:
    """``words`` (word and others, distinct words) with ``distance, match, code,
    language, meaning`` of the rows of ``catalog`` (code, language, word, meaning).

    A word in the catalog gives its rows there, at distance 0. Any other gives
    the rows of all words one edit away, at distance 1, or one row of nulls.
    """
    known = catalog.select("word").distinct()
    exact = words.join(known, "word", "left_semi").select("word", F.lit(0).alias("distance"), F.col("word").alias("match"))
    other = words.join(known, "word", "left_anti").select("word")
    near = one_edit_pairs(other, known).select("word", F.lit(1).alias("distance"), "match")
    rows = catalog.select(F.col("word").alias("match"), "code", "language", "meaning")
    found = exact.union(near).join(rows, "match")
    return words.join(found, "word", "left").select(*words.columns, "distance", "match", "code", "language", "meaning")

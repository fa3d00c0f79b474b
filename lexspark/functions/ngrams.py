"""Character n-grams within word boundaries.

The text is lower-cased and split on white space; each token is padded with
one space on each side, and every substring of each length from ``min_n`` to
``max_n`` is emitted, repeats kept. Once ``n`` reaches the padded length, the
whole padded token is emitted once and longer ``n`` are skipped. The padding is
part of the n-gram.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lexspark.functions.text import _SPLIT, _col


def _substrings_of(p: Column, n: int):
    return lambda i: F.substring(p, i, F.lit(n))


def char_wb_ngrams(c: str | Column, min_n: int = 2, max_n: int = 4) -> Column:
    """Array of the character n-grams of a text column (null text gives [])."""
    if not 1 <= min_n <= max_n:
        raise ValueError(f"bad n-gram range ({min_n}, {max_n})")
    tokens = F.filter(F.split(F.lower(F.coalesce(_col(c), F.lit(""))), _SPLIT), lambda t: t != "")
    padded = F.transform(tokens, lambda t: F.concat(F.lit(" "), t, F.lit(" ")))

    def grams_of(p: Column) -> Column:
        length = F.length(p)
        per_n = [
            F.when(
                F.lit(n) <= length,
                F.transform(F.sequence(F.lit(1), length - F.lit(n - 1)), _substrings_of(p, n)),
            ).otherwise(F.array().cast("array<string>"))
            for n in range(min_n, max_n + 1)
        ]
        # A token shorter than min_n is still emitted once, whole.
        short = F.when(length < F.lit(min_n), F.array(p)).otherwise(F.array().cast("array<string>"))
        return F.concat(short, *per_n)

    return F.flatten(F.transform(padded, grams_of))


def counted(items: Column) -> Column:
    """The distinct strings of an array, each with its number of occurrences:
    ``array<struct<ngram, tf>>``. They are counted inside the row, by the length
    of their runs in the sorted array."""
    def runs(ordered: Column) -> Column:
        starts = F.filter(F.transform(ordered, lambda x, i: F.when(~x.eqNullSafe(F.get(ordered, i - 1)), i)),
                          lambda i: i.isNotNull())
        return F.flatten(F.transform(F.array(starts), lambda at: F.transform(at, lambda i, k: F.struct(
            F.get(ordered, i).alias("ngram"), (F.coalesce(F.get(at, k + 1), F.size(ordered)) - i).alias("tf")))))

    # The one-element array has the n-grams made and sorted once per row.
    return F.flatten(F.transform(F.array(F.sort_array(items)), runs))

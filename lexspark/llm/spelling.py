"""Group spelling variants: words that differ by one letter from a far more
frequent word.

Letters fall into groups, and a word's letter counts per group are its path
through a trie. One edit adds a letter to one group, takes one from another, or
does both, so all words one edit away lie on paths that differ by at most one
surplus and one deficit. The top levels of the trie are the shuffle: a word is
sent to every top path that the budget still allows, and the search goes on
below it with what is left. Of two words, the one whose path first falls short
searches for the other, so each pair is found once. Of the words on the paths
found, those that share a half with the word are compared letter by letter.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexspark.llm.common import checked_broadcast, python_ready, written

RUN = "[A-Za-zÀ-ÿ]+"
MIN_LETTERS = 6
MIN_COUNT = 5
#: A form must be this many times as frequent as its variant.
LEAD = 5
N_GROUPS = 16
#: One letter of each group (code point modulo N_GROUPS), in the order of the trie's levels.
LEVELS = "etaoinshrlgmkpfj"
#: Levels that the shuffle resolves.
TOP = 5
#: Words that one task holds as a trie; a fuller top path is cut into parts.
PART_WORDS = 100_000
#: Words with results that a task adds up before it passes them on.
HELD_RESULTS = 50_000

_LETTERS = "abcdefghijklmnopqrstuvwxyz" + "".join(map(chr, range(0xC0, 0x100)))
_LEVEL = {c: [ord(x) % N_GROUPS for x in LEVELS].index(ord(c) % N_GROUPS) for c in _LETTERS}


def word_counts(docs: DataFrame, text_col: str = "text", min_letters: int = MIN_LETTERS,
                min_count: int = MIN_COUNT) -> DataFrame:
    """``word, n``: runs of Latin letters in all texts, A to Z lower-cased, that
    have at least ``min_letters`` letters and occur ``min_count`` times. A null
    text has no words."""
    lower = F.translate(F.col(text_col), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return (docs.select(F.explode(F.regexp_extract_all(lower, F.lit(RUN), 0)).alias("word"))
            .filter(F.length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n"))
            .filter(F.col("n") >= min_count))


def one_edit(a: str, b: str) -> bool:
    """Whether exactly one inserted, deleted or replaced letter turns a into b."""
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)):] == b[at + 1:]


def _top_paths() -> Column:
    """Every top path a word must search, with the edits that it uses up: none,
    a surplus, or a surplus and a later deficit. ``used`` is -1 for the word's own place."""
    counts = [F.length("word") - F.length(F.translate("word", "".join(c for c in _LETTERS if _LEVEL[c] == i), ""))
              for i in range(TOP)]

    def path(used: int, up: int = -1, down: int = -1) -> Column:
        steps = [(c + (int(i == up) - int(i == down))).cast("string") for i, c in enumerate(counts)]
        return F.struct(F.concat_ws(",", *steps).alias("path"), F.lit(used).alias("used"))

    return F.array(path(-1), path(0), *[path(1, up) for up in range(TOP)],
                   *[path(2, up, down) for up in range(TOP) for down in range(up + 1, TOP)])


def _lower_path(word: str) -> list[int]:
    counts = [0] * len(LEVELS)
    for c in word:
        counts[_LEVEL[c]] += 1
    return counts[TOP:]


def _halves(word: str, length: int) -> tuple[str, str]:
    """The first half of a word and the last half, for words of ``length``
    letters that are looked up: one edit leaves one of the two as it is."""
    half = length // 2
    return word[:half] + "|", "|" + word[len(word) - length + half:]


def _leaves(trie: dict, path: list[int], used: int) -> Iterator[tuple[int, dict]]:
    """Depth-first search below a top path: the leaves within the edits left."""
    todo = [(trie, 0, used)]
    while todo:
        node, level, used = todo.pop()
        if level == len(path):
            yield used, node
            continue
        same = node.get(path[level])
        if same is not None:
            todo.append((same, level + 1, used))
        if used < 2:
            edited = node.get(path[level] + (1 if used == 0 else -1))
            if edited is not None:
                todo.append((edited, level + 1, used + 1))


def _search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows (path, part, used, word, n) come sorted, each part's own words first."""
    found: dict[str, list] = {}

    def note(word: str, other: str, n: int) -> None:
        best = found.setdefault(word, [0, 0, ""])
        best[0] += 1
        if n > best[1] or n == best[1] and other < best[2]:
            best[1:] = n, other

    def results() -> pd.DataFrame:
        rows = [(word, *best) for word, best in found.items()]
        found.clear()
        return pd.DataFrame(rows, columns=["word", "n_near", "form_n", "form"])

    rows = (row for batch in batches for row in batch.itertuples(index=False, name=None))
    for _, part in groupby(rows, key=lambda r: r[:2]):
        trie: dict = {}
        for _, _, used, word, n in part:
            path = _lower_path(word)
            if used < 0:
                node = trie
                for count in path[:-1]:
                    node = node.setdefault(count, {})
                leaf = node.setdefault(path[-1], {})
                for half in {*_halves(word, len(word)), *_halves(word, len(word) - 1)}:
                    leaf.setdefault(half, []).append((word, n))
                continue
            first, last = _halves(word, len(word))
            for edits, leaf in _leaves(trie, path, used):
                for other, m in {*leaf.get(first, ()), *leaf.get(last, ())}:
                    if (edits or word < other) and one_edit(word, other):
                        note(word, other, m)
                        note(other, word, n)
            if len(found) >= HELD_RESULTS:
                yield results()
    yield results()


def near_words(words: DataFrame) -> DataFrame:
    """``word, n_near, form_n, form`` for every word of ``words`` (word, n) with
    others one edit away: how many, and the most frequent of them, ties to the
    smaller in code-point order. A word must be in one row and hold only the
    letters that ``word_counts`` takes."""
    python_ready(words.sparkSession)
    visits = words.select("word", "n", F.explode(_top_paths()).alias("_at")).select("_at.*", "word", "n")
    sizes = visits.filter("used < 0").groupBy("path").agg(F.ceil(F.count("*") / PART_WORDS).cast("int").alias("parts"))
    sizes = checked_broadcast(written(sizes, "spelling-paths"), 40)
    own = F.array(F.pmod(F.xxhash64("word"), F.col("parts")).cast("int"))
    parts = F.when(F.col("used") < 0, own).otherwise(F.sequence(F.lit(0), F.col("parts") - 1))
    dealt = (visits.join(sizes, "path").select("path", F.explode(parts).alias("part"), "used", "word", "n")
             .repartition("path", "part").sortWithinPartitions("path", "part", "used"))
    found = dealt.mapInPandas(_search, "word string, n_near long, form_n long, form string")
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form"))
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
            .select("word", "n_near", (-F.col("best.less")).alias("form_n"), "best.form"))


def last_forms(links: DataFrame, steps: int) -> DataFrame:
    """``word, root`` where root is the end of the chain of ``links`` (word,
    form), which has at most ``steps`` links. Every pass doubles the reach."""
    reach = written(links.select("word", F.col("form").alias("root")), "spelling-links")
    for _ in range(math.ceil(math.log2(max(steps, 1)))):
        onward = reach.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        reach = written(reach.join(onward, "root", "left").select("word", F.coalesce("_next", "root").alias("root")),
                        "spelling-links")
    return reach


def spelling_variants(words: DataFrame, lead: int = LEAD) -> DataFrame:
    """Each word of ``words`` (word, n) with the word it is a variant of.

    ``word, form, root, n, n_near, form_n``: form is the most frequent word one
    edit away if it is at least ``lead`` times as frequent, else null; root
    follows the forms to the last. No words give no rows.
    """
    words = written(words.select("word", "n"), "spelling-words")
    variant = F.col("form_n") >= lead * F.col("n")
    near = written(words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(variant, F.col("form")).alias("form"), F.when(variant, F.col("form_n")).alias("form_n")), "spelling-forms")
    low, high = words.agg(F.min("n"), F.max("n")).first()
    steps = int(math.log(high / low, lead)) + 1 if low else 1  # each link multiplies the count by lead or more
    roots = last_forms(near.filter("form is not null"), steps)
    return near.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_variants(docs: DataFrame) -> DataFrame:
    """The spelling variants among all words of ``docs`` (text)."""
    return spelling_variants(word_counts(docs))

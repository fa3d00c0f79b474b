"""Plain Python versions of the corpus operators, for small inputs."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LETTERS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {i: i + 32 for i in range(65, 91)}


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def exact(docs: dict[int, str | None]) -> dict:
    groups = defaultdict(list)
    for i, t in docs.items():
        groups[t or ""].append(i)
    return {i: (max(groups[t or ""]), len(groups[t or ""]), i == max(groups[t or ""]), sha(t or "")) for i, t in docs.items()}


def lines(docs: dict[int, str | None]) -> dict:
    key = lambda line: line.strip(" \t\n\x0b\f\r").translate(LOWER)
    first = {}
    for i in sorted(docs, reverse=True):
        for line in (docs[i] or "").split("\n"):
            first[key(line)] = i
    out = {}
    for i, t in docs.items():
        all_ = (t or "").split("\n")
        kept = [x for x in all_ if len(key(x)) < 10 or first[key(x)] == i]
        out[i] = (len(all_), len(all_) - len(kept), sha("\n".join(kept)))
    return out


def shingles(text: str | None) -> frozenset:
    w = WORD.findall((text or "").translate(LOWER))
    return frozenset(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))) if w else frozenset()


def near(docs: dict[int, str | None]) -> dict:
    sets = {i: shingles(t) for i, t in docs.items()}
    lists, up = defaultdict(list), {i: i for i in docs}

    def top(i):
        while up[i] != i:
            i = up[i]
        return i

    for i, s in sets.items():
        common = Counter(j for x in s for j in lists[x])
        for j, n in common.items():
            if 100 * n >= 80 * (len(s) + len(sets[j]) - n):
                a, b = sorted((top(i), top(j)))
                up[b] = a
        for x in s:
            lists[x].append(i)
    return {i: (len(sets[i]), top(i)) for i in docs}


def phrases(docs: dict[int, str | None], window: int = 35) -> dict:
    words = {i: WORD.findall(t or "") for i, t in docs.items()}
    starts = Counter(tuple(w[a:a + window]) for w in words.values() for a in range(len(w) - window + 1))
    out = {}
    for i, w in words.items():
        gone = set()
        for a in range(len(w) - window + 1):
            if starts[tuple(w[a:a + window])] > 1:
                gone.update(range(a, a + window))
        out[i] = (len(w), len(gone), sha(" ".join(x for a, x in enumerate(w) if a not in gone)))
    return out


def contaminated(docs: dict[int, str | None], items: dict[int, str | None], window: int = 10) -> dict:
    windows = defaultdict(set)
    for item, t in items.items():
        w = LETTERS.findall((t or "").translate(LOWER))
        for a in range(max(1, len(w) - window + 1)) if w else ():
            windows[tuple(w[a:a + window])].add(item)
    sizes, out = {len(w) for w in windows}, {}
    for i, t in docs.items():
        w, hit, found = LETTERS.findall((t or "").translate(LOWER)), set(), set()
        for size in sizes:
            for a in range(len(w) - size + 1):
                if x := windows.get(tuple(w[a:a + size])):
                    found |= x
                    hit.update(range(a, a + size))
        out[i] = (len(w), len(hit), len(found), sha(",".join(sorted(map(str, found)))), bool(hit))
    return out


def licence_places(text: str | None) -> tuple:
    w = LETTERS.findall((text or "").translate(LOWER))
    names = {("mit", "license"): "mit", ("apache", "license"): "apache", ("general", "public", "license"): "gpl"}
    at = [(i, names[p]) for i in range(len(w)) for p in names if tuple(w[i:i + len(p)]) == p]
    return len(w), len(at), min((i for i, _ in at), default=None), max((i for i, _ in at), default=None), ",".join(sorted({n for _, n in at}))

"""Conversation repair against a search through all edits of short, made-up
conversations."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from lexspark.llm import conversations

FAULTS = (None, None, None, "truncated", "blank", "duplicate")


def all_edits(turns, most=3):
    """(cost, audit) of the cheapest legal edits with up to ``most`` insertions."""
    best, todo = (10**6, ""), [(0, 0, "", "", most)]
    while todo:
        at, cost, audit, roles, more = todo.pop()
        if cost > best[0]:
            continue
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            best = min(best, (cost, audit))
        if more:
            todo += [(at, cost + 5, audit + "I", roles + r, more - 1) for r in "ua"]
        if at < len(turns):
            role, fault = turns[at]
            todo.append((at + 1, cost + 2, audit + "D", roles, more))
            if fault in (None, "truncated"):
                extra = 5 if fault else 0
                todo.append((at + 1, cost + extra, audit + "K", roles + role, more))
                todo += [(at + 1, cost + extra + 1, audit + "R", roles + r, more) for r in "ua"]
    return best


@pytest.mark.parametrize("piece", [256, 2, 1])
def test_edits_are_the_cheapest_and_first(piece, monkeypatch):
    monkeypatch.setattr(conversations, "PIECE", piece)
    rng = random.Random(piece)
    for _ in range(250):
        turns = [(rng.choice("uuaas "), rng.choice(FAULTS)) for _ in range(rng.randint(0, 6))]
        assert conversations.cheapest_edits(turns) == all_edits(turns), turns


def test_long_conversations_do_not_depend_on_the_pieces(monkeypatch):
    rng = random.Random(7)
    turns = [(rng.choice("uas"), rng.choice(FAULTS)) for _ in range(700)]
    whole = []
    for piece in (1000, 256, 31):
        monkeypatch.setattr(conversations, "PIECE", piece)
        whole.append(conversations.cheapest_edits(turns))
    assert whole[0] == whole[1] == whole[2]


def test_report(spark):
    # Made-up turns: a repeated turn, a missing answer, a null role and text, no turn number, no text at all.
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi there."), (1, 1, "user", "Hi there."), (1, 4, "assistant", "Hello!"),
            (2, 0, "user", "Why?"), (2, 1, "user", "And how?"), (3, None, None, None), (4, None, "user", "So."), (4, 2, "user", "Yes. ")]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, row string").repartition(3)
    got = {r["conv_id"]: tuple(r)[1:] for r in conversations.repair_report(turns).collect()}
    sha = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert got == {1: (2, 0, 1, 0, 1, 2, "KKDK", sha("system:Be kind.", "user:Hi there.", "assistant:Hello!")),
                   2: (0, 0, 0, 0, 1, 1, "KR", sha("user:Why?", "assistant:And how?")),
                   3: (0, 1, 0, 0, 0, 2, "D", sha("")),
                   4: (0, 0, 0, 0, 1, 1, "KR", sha("user:So.", "assistant:Yes. "))}
    assert conversations.repair_report(turns.filter("false")).count() == 0


def test_turns_without_a_conversation_form_one(spark):
    # Made-up turns; the large id would lose its last digit as a floating-point number.
    large = 2**60 + 1
    rows = [(c, t, r, f"{r} {t}.") for c in (None, large) for t, r in enumerate(["user", "assistant", "user", "assistant"])]
    found = conversations.repair_report(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(4))
    digest = hashlib.sha256("\n".join(f"{r}:{text}" for _, _, r, text in rows[:4]).encode()).hexdigest()
    assert {(r["conv_id"], r["audit"], r["repaired_sha256"]) for r in found.collect()} == {(None, "KKKK", digest), (large, "KKKK", digest)}

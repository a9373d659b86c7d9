"""Repaired conversations against a plain search for the cheapest edits."""

import hashlib
import heapq
import random

import pytest

from playtally.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, letter string"
DUE = {"": "u", "s": "u", "a": "u", "u": "a"}


def cheapest(turns):
    """Cheapest and then ASCII-least edits of (initial, cut short, must go) by uniform-cost search."""
    waiting, seen = [(0, "", 0, "")], set()
    while True:
        cost, letters, at, last = heapq.heappop(waiting)
        if (at, last) in seen:
            continue
        seen.add((at, last))
        if at == len(turns) and last in ("", "a"):
            return cost, letters
        heapq.heappush(waiting, (cost + 2, letters + "I", at, DUE[last]))
        if at < len(turns):
            initial, short, gone = turns[at]
            heapq.heappush(waiting, (cost + 3, letters + "D", at + 1, last))
            if not gone:
                if initial == DUE[last] or (initial == "s" and last == ""):
                    heapq.heappush(waiting, (cost + short, letters + "K", at + 1, initial))
                heapq.heappush(waiting, (cost + 2 + short, letters + "R", at + 1, DUE[last]))


def plain(rows):
    """The report on one conversation, given as (turn, role, text)."""
    rows = sorted(((t, r or " " if r is None else r, " " if x is None else x) for t, r, x in rows),
                  key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode(), r[2].encode()))
    seen, turns, faults = set(), [], [0, 0, 0]
    for _, role, text in rows:
        shown = text.strip(" \t\n\x0b\x0c\r")
        kind = 0 if not shown else 1 if (role, text) in seen else 2 if shown[-1] not in ".!?" else None
        seen.add((role, text))
        if kind is not None:
            faults[kind] += 1
        turns.append((role[:1], kind == 2, kind in (0, 1)))
    cost, audit = cheapest(turns)
    numbers = [t for t, *_ in rows if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    lines, last, at = [], "", 0
    for letter in audit:
        role, text = rows[at][1:] if letter != "I" else ("", "")
        at += letter != "I"
        if letter != "D":
            last = role if letter == "K" else {"u": "user", "a": "assistant"}[DUE[last[:1]]]
            lines.append(f"{last}:{text}")
    return gaps, *faults, illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()


def made_up_rows(seed, n):
    """Made-up chat turns with every kind of fault, repeated rows and repeated turn numbers."""
    pick = random.Random(seed)
    return [(pick.choice([None, 1, 2, 3, 4, 5, 6, 2 ** 60 + 1]), pick.choice([None, *range(6)]),
             pick.choice(["user", "assistant", "system", "user", "assistant", "tool", "", None]),
             pick.choice(["Hi.", "Why?", "cut", "no. ", "  ", "", None, "a\n", "ok!\n", "é", "x" * 70 + ".", "y."]), "extra")
            for _ in range(n)]


@pytest.mark.parametrize("seed, bits", [(1, 16), (2, 1)])
def test_equals_plain_repair(spark, monkeypatch, seed, bits):
    monkeypatch.setattr(conversations, "BLOCK_BITS", bits)
    rows = made_up_rows(seed, 60)
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    known = spark.createDataFrame([(r[0],) for r in rows] + [(99,)], "conv_id long")
    got = {r[0]: tuple(r[1:]) for r in conversations.repair_report(table, known).collect()}
    want = {c: plain([r[1:4] for r in rows if r[0] == c]) for c in {r[0] for r in rows}}
    assert got == want | {99: (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())}


def test_edits_equal_a_search_on_random_turns():
    pick = random.Random(5)
    for _ in range(2000):
        letters = "".join(pick.choice("suaosuauaSUAO1234") for _ in range(pick.randrange(10)))
        turns = [(x.translate(conversations.INITIAL), x.isupper(), x.isdigit()) for x in letters]
        assert conversations.edits(letters) == cheapest(turns)


def test_long_and_empty_conversations(spark):
    cost, letters = conversations.edits("ua" * 100_000)
    assert cost == 0 and set(letters) == {"K"}
    assert conversations.repair_report(spark.createDataFrame([], SCHEMA)).count() == 0

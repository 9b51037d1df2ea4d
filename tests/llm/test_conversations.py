"""Conversation repair against trying all edits. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from itertools import product

from velotide.llm.conversations import cheapest_edits, diagnose, repair, repaired_digests

TURNS = "conv_id long, turn long, role string, text string"


def _search(turns):
    """Cheapest edits of (role, fault) turns by trying all, cheapest and least letters first."""
    heap = [(0, "", 0, "", ())]
    while True:
        cost, edits, at, roles, out = heapq.heappop(heap)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits, out
        # What can't grow into a sound conversation is dropped.
        if not re.fullmatch("s?(ua)*u?", roles):
            continue
        for role in ("user", "assistant"):
            heapq.heappush(heap, (cost + 3, edits + "I", at, roles + role[0], out + ((role, None),)))
        if at < len(turns):
            own, fault = turns[at]
            heapq.heappush(heap, (cost + 4, edits + "D", at + 1, roles, out))
            if fault not in ("blank", "duplicate"):
                extra = 3 * (fault == "truncated")
                heapq.heappush(heap, (cost + extra, edits + "K", at + 1, roles + (own[:1] or "-"), out + ((own, at),)))
                for role in ("user", "assistant"):
                    heapq.heappush(heap, (cost + extra + 3, edits + "R", at + 1, roles + role[0], out + ((role, at),)))


def _by_hand(rows):
    turns = sorted(((t if t is not None else -9, r or " " if r is None else r, hashlib.sha256((" " if x is None else x).encode()).digest(),
                     " " if x is None else x) for _, t, r, x in rows))
    faults, seen = [], set()
    for _, role, _, text in turns:
        solid = text.strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not solid else "duplicate" if (role, text) in seen else "truncated" if solid[-1] not in ".!?" else "")
        seen.add((role, text))
    numbers = {t for _, t, _, _ in rows if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    roles = [t[1][:1] for t in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
    cost, edits, out = _search([(t[1], f) for t, f in zip(turns, faults)])
    said = [(role, "" if at is None else turns[at][3]) for role, at in out]
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, edits), said


def test_auction_equals_trying_all_edits():
    faults = {**{c: (c, "") for c in "suao"}, **{c.upper(): (c, "truncated") for c in "suao"}, "x": ("u", "blank")}
    for codes in [c for n in range(4) for c in product("suaoSUAx", repeat=n)] + [tuple("sxuUaAoau"), tuple("auauauau")]:
        assert cheapest_edits("".join(codes)) == _search([faults[c] for c in codes])[:2], codes


def test_long_conversations_take_time_in_proportion():
    assert cheapest_edits("ua" * 40_000) == (0, "K" * 80_000)
    assert cheapest_edits("u" * 20_001)[0] == 3 * 10_001


def _conversations():
    rng, rows = random.Random(2), []
    for conversation in range(300):
        for turn in range(rng.randrange(1, 6)):
            text = rng.choice(["Yes.", "Fine!", "cut", "cut of", " \n", "", None, "Why?\t ", "é", f"Number {turn}."])
            rows.append((conversation, rng.choice([turn, turn, turn + 3, None]),
                         rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None]), text))
            if rng.random() < 0.1:
                rows.append(rows[-1])
    return rows + [(999, 0, "user", "very long. " * 300_000), (999, 1, "assistant", "Right."), (None, 0, "user", "No id.")]


def test_conversations_are_repaired_as_by_hand(spark):
    rows = _conversations()
    turns = spark.createDataFrame(rows, TURNS).repartition(7)
    found = diagnose(turns)
    reports = {r[0]: tuple(r[1:]) for r in found.collect()}
    digests = dict(map(tuple, repaired_digests(turns, found).collect()))
    said = {}
    for key, _, role, text in sorted(map(tuple, repair(turns, found).collect()), key=lambda r: (str(r[0]), r[1])):
        said.setdefault(key, []).append((role, text))
    for key in {r[0] for r in rows}:
        report, lines = _by_hand([r for r in rows if r[0] == key])
        assert reports[key] == report, key
        assert said.get(key, []) == lines
        assert digests[key] == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in lines).encode()).hexdigest()


def test_empty_tables_and_clashing_names(spark):
    odd = spark.createDataFrame([("c", 1, "user", "Hm?", 5)], "digest string, place int, edits string, `a.b` string, text int")
    names = ("digest", "place", "edits", "a.b")
    assert [tuple(r) for r in repair(odd, diagnose(odd, *names), *names).collect()] == [
        ("c", 0, "user", "Hm?"), ("c", 1, "assistant", "")]
    empty = odd.limit(0)
    assert diagnose(empty, *names).count() == repaired_digests(empty, diagnose(empty, *names), *names).count() == 0

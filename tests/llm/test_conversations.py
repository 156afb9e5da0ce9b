"""Repair of conversations against an exhaustive search; all turns are made up for the tests."""
import hashlib
import heapq
import random

import pytest

from riskflow.llm import conversations
from riskflow.llm.conversations import repair_conversations, repair_report

SCHEMA = "conv_id long, turn long, role string, text string, place string, edit string"
LEGAL = {"": "su", "s": "u", "u": "a", "a": "u"}


def cheapest(rows):
    """Least cost, its first audit in the alphabet and the repaired turns, by trying edits in order of cost and name."""
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, said, out = heapq.heappop(queue)
        if (i, said) in done:
            continue
        done.add((i, said))
        if i == len(rows) and said in ("", "a"):
            return cost, audit, out
        for role in ("user", "assistant"):
            if role[0] in LEGAL[said]:
                heapq.heappush(queue, (cost + 2, audit + "I", i, role[0], (*out, (role, ""))))
        if i < len(rows):
            role, text, fault = rows[i]
            heapq.heappush(queue, (cost + 3, audit + "D", i + 1, said, out))
            if fault not in ("blank", "duplicate"):
                extra = fault == "truncated"
                if role[:1] and role[0] in LEGAL[said]:
                    heapq.heappush(queue, (cost + extra, audit + "K", i + 1, role[0], (*out, (role, text))))
                for new in ("user", "assistant"):
                    if new[0] in LEGAL[said]:
                        heapq.heappush(queue, (cost + 2 + extra, audit + "R", i + 1, new[0], (*out, (new, text))))


def expected(table):
    found = {}
    for conv in {r[0] for r in table}:
        rows = sorted(((-1 if t is None else t, " " if r is None else r, " " if x is None else x)
                       for c, t, r, x, *_ in table if c == conv))
        turns = [t for t, *_ in rows if t >= 0]
        judged, seen = [], set()
        for _, role, text in rows:
            spoken = text.rstrip(" \t\n\v\f\r")
            fault = "blank" if not spoken else "duplicate" if (role, text) in seen else None if spoken[-1] in ".!?" else "truncated"
            seen.add((role, text))
            judged.append((role, text, fault))
        cost, audit, out = cheapest(judged)
        illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(judged, judged[1:], strict=False))
        found[conv] = (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0,
                       *(sum(f == x for *_, f in judged) for x in ("blank", "duplicate", "truncated")), illegal, cost, audit,
                       hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest())
    return found


def made_up(seed, convs, longest):
    rng = random.Random(seed)
    roles = ["system", "user", "user", "user", "assistant", "assistant", "assistant", "tool", "", None]
    texts = ["Hello.", "Yes!", "Why?\n", "and then", " \t", "", None, "One. Two", "Fine.\v", "é…"]
    return [(None if conv == 0 else conv, None if rng.random() < 0.05 else turn, rng.choice(roles),
             rng.choice(texts) if rng.random() < 0.5 else f"Answer {rng.random()}.", "x", "y")
            for conv in range(convs) for turn in sorted(rng.choices(range(longest * 2), k=rng.randint(1, longest)))]


@pytest.mark.parametrize("chunk", [4096, 3])
def test_repairs_equal_exhaustive_search(spark, monkeypatch, chunk):
    """With chunks of three rows most of them start from wrong costs and states and have to run again."""
    monkeypatch.setattr(conversations, "CHUNK_ROWS", chunk)
    table = made_up(chunk, 120, 12) + [(500, t, "assistant", f"No {t}.", "", "") for t in range(30)]
    found = repair_report(repair_conversations(spark.createDataFrame(table, SCHEMA))).collect()
    assert len(found) == 121
    assert {r.conv_id: tuple(r)[1:] for r in found} == expected(table)


def test_edits_carry_the_repaired_turns(spark):
    table = [(1, 0, "system", "Be kind.", "", ""), (1, 1, "assistant", "Hi.", "", ""), (1, 2, "user", "Bye.", "", "")]
    rows = repair_conversations(spark.createDataFrame(table, SCHEMA)).orderBy("place", "step").collect()
    assert [(r.edit, r.role, r.text, r.turn, r.cost) for r in rows] == [
        ("keep", "system", "Be kind.", 0, 0), ("insert", "user", "", None, 2), ("keep", "assistant", "Hi.", 1, 0),
        ("keep", "user", "Bye.", 2, 0), ("insert", "assistant", "", None, 2)]


def test_empty_table(spark):
    assert repair_report(repair_conversations(spark.createDataFrame([], SCHEMA))).count() == 0

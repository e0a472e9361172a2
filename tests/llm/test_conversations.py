"""Repaired conversations against a plain search over all edits."""

import hashlib
import random
from functools import lru_cache

import pytest
from pyspark.sql import functions as F

from sparklab.llm import conversations

TURNS = "conv_id long, turn long, role string, text string"
NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}


def _searched(rows: list[tuple]) -> tuple:
    """The row of one conversation, its turns given in order as (turn, role, text)."""
    faults, seen = [], set()
    for _, role, text in rows:
        stripped = text.strip(" \t\n\x0b\f\r")
        faults.append("blank" if not stripped else "duplicate" if (role, text) in seen else
                      "" if stripped[-1] in ".!?" else "truncated")
        seen.add((role, text))

    @lru_cache(None)
    def best(i: int, state: int, inserted: int = 0) -> tuple[int, str, tuple]:
        found = [(0, "", ())] if i == len(rows) and state in (0, 3) else []
        wanted = "assistant" if state == 2 else "user"
        steps = [(2, "I", (wanted, ""), i, NEXT[state, wanted[0]], inserted + 1)] if inserted < 3 else []
        if i < len(rows):
            _, role, text = rows[i]
            steps.append((3, "D", None, i + 1, state, 0))
            if faults[i] in ("", "truncated"):
                extra = int(faults[i] == "truncated")
                steps.append((2 + extra, "R", (wanted, text), i + 1, NEXT[state, wanted[0]], 0))
                if (state, role[:1]) in NEXT:
                    steps.append((extra, "K", (role, text), i + 1, NEXT[state, role[:1]], 0))
        for cost, letter, line, j, to, n in steps:
            rest = best(j, to, n)
            if rest:
                found.append((cost + rest[0], letter + rest[1], ((line,) if line else ()) + rest[2]))
        return min(found, default=None)

    cost, audit, lines = best(0, 0)
    numbers = {t for t, _, _ in rows if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(rows, rows[1:])]
    return (gaps, *[faults.count(f) for f in ("blank", "duplicate", "truncated")],
            sum(p not in ("su", "ua", "au") for p in pairs), cost, audit,
            hashlib.sha256("\n".join(f"{r}:{t}" for r, t in lines).encode()).hexdigest())


def _conversations() -> dict[int, list[tuple]]:
    """Made-up turns: all kinds of faults and roles, repeated rows and gaps, and one long conversation."""
    rng = random.Random(3)
    found = {}
    for c in range(150):
        rows, n = [], 90 if c == 0 else rng.randint(1, 9)
        for turn in range(n):
            if rng.random() < 0.1:
                continue
            role = rng.choice(["system", "user", "assistant", "user", "assistant", "tool", ""])
            row = (None if rng.random() < 0.02 and not rows else turn, role, rng.choice(["Yes.", "No", " \n", "", f"Turn {turn}!", f"It is {turn} \n", "é?"]))
            rows += [row] * (3 if rng.random() < 0.1 else 1)
        if rows:
            found[c] = rows
    return found


@pytest.mark.parametrize("piece_bits", [12, 2, 0])
def test_repairs_match_a_search_over_all_edits(spark, monkeypatch, piece_bits):
    monkeypatch.setattr(conversations, "PIECE_BITS", piece_bits)
    made = _conversations()
    rows = [(c, *r) for c, turns in made.items() for r in turns]
    random.Random(1).shuffle(rows)
    got = {r[0]: tuple(r[1:]) for r in conversations.repair_report(spark.createDataFrame(rows, TURNS)).collect()}
    assert got == {c: _searched(turns) for c, turns in made.items()}


def test_missing_values_and_turns_of_equal_number(spark):
    rows = [(None, None, None, None), (None, 1, "user", "Hi."), (5, 2, "user", "B."), (5, 2, "assistant", "A."), (6, 0, None, "Text.")]
    df = spark.createDataFrame(rows, TURNS).withColumn("edits", F.lit("x"))
    got = {r["conv_id"]: r for r in conversations.repair_report(df).collect()}
    assert got[None]["audit"] == "DKI" and got[None]["blank"] == 1 and got[None]["gaps"] == 0
    assert got[5]["audit"] == "IKKI"  # Roles decide the order: the answer comes first.
    assert got[6]["audit"] == "D" and got[6]["repaired_sha256"] == hashlib.sha256(b"").hexdigest()
    assert conversations.repair_report(df.limit(0)).count() == 0

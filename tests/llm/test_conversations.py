"""Conversation repair against plain Python that keeps the best script for every last role."""

from __future__ import annotations

import hashlib
import random
import re

from curato.llm import conversations


def plain_repair(turns: list[tuple]) -> tuple:
    """What `conversation_repairs` returns for one conversation's (turn, role, text) rows in order."""
    faults, seen, marks = {"blank": 0, "duplicate": 0, "truncated": 0}, set(), []
    for _, role, text in turns:
        said = re.findall("[^\x20\x09-\x0d]", text)
        fault = "blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else None
        seen.add((role, text))
        marks.append(fault)
        if fault:
            faults[fault] += 1
    after = {"": "su", "s": "u", "u": "a", "a": "u"}
    names = {"u": "user", "a": "assistant"}
    best: dict[str, tuple] = {"": (0, "", ())}
    for step in [*range(len(turns)), None]:
        for _ in range(2):
            for last, (cost, audit, lines) in list(best.items()):
                for new in after[last].replace("s", ""):
                    best[new] = min(best.get(new, (1e9,)), (cost + 3, audit + "I", (*lines, names[new] + ":")))
        if step is None:
            break
        _, role, text = turns[step]
        following: dict[str, tuple] = {}
        for last, (cost, audit, lines) in best.items():
            ways = [(last, 4, "D", ())]
            if marks[step] not in ("blank", "duplicate"):
                more = 3 * (marks[step] == "truncated")
                ways += [(role[:1], more, "K", (f"{role}:{text}",))] if role and role[0] in after[last] else []
                ways += [(new, 3 + more, "R", (f"{names[new]}:{text}",)) for new in after[last].replace("s", "")]
            for new, more, edit, line in ways:
                following[new] = min(following.get(new, (1e9,)), (cost + more, audit + edit, lines + line))
        best = following
    cost, audit, lines = min(best[end] for end in ("", "a") if end in best)
    numbers = {t for t, *_ in turns if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    return gaps, *faults.values(), illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()


def in_order(turns: list[tuple]) -> list[tuple]:
    spaced = [(t, *(" " if v is None else v for v in rest)) for t, *rest in turns]
    return sorted(spaced, key=lambda t: (t[0] is not None, t[0] or 0, t[1].encode(), t[2].encode()))


def test_repairs_equal_a_plain_search(spark):
    """Made-up chat turns with nulls, odd roles, repeated rows and numbers, and one long conversation."""
    rng = random.Random(3)
    roles = ["user", "assistant"] * 6 + ["system", "tool", "", None, "User", "u"]
    texts = ["Fine.", "Why?", "No!", "cut off", " ", "", None, "trailing space. \n", "é", "a|b\n.", "x" * 3000]
    made = {c: [(rng.choice([None, *range(12)]), rng.choice(roles), rng.choice(texts) if rng.random() < 0.5 else f"{rng.random()}.")
                for _ in range(rng.choice([1, 2, 5, 9]))] for c in range(400)}
    made[None] = made[3]
    made[1000] = [(i, rng.choice(roles), f"{i}" + rng.choice(["", "."])) for i in range(3000)]
    rows = [(c, *t, "extra") for c, turns in made.items() for t in turns]
    got = conversations.conversation_repairs(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, audit string").repartition(7))
    found = {r[0]: tuple(r[1:]) for r in got.collect()}
    want = {c: plain_repair(in_order(turns)) for c, turns in made.items()}
    assert not [(c, found.get(c), want[c]) for c in want if found.get(c) != want[c]][:3] and len(found) == len(want)


def test_rules_change_no_result():
    rng = random.Random(8)
    grammar, bare = conversations.Grammar(), conversations.Grammar()
    for pair in ["ua", "su", "ကက", "Ux", "ခa"]:
        grammar.add(pair)
    for _ in range(300):
        sequence = "".join(rng.choice("suauauaUAxo") for _ in range(rng.randrange(30)))
        assert grammar.cheapest(grammar.compressed([sequence])[0]) == bare.cheapest(sequence)


def test_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversations.conversation_repairs(none).count() == 0

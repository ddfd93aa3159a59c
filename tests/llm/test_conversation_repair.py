"""Repair of made-up conversations, against every possible sequence of edits."""

from __future__ import annotations

import random
from itertools import product

import pytest

from comunalytics.llm import conversation_repair as cr

SCHEMA = "conv_id long, turn long, role string, text string, cost string, first int"


def _all_repairs(initials, states):
    """Every audit with up to three inserted turns at a place, with its cost and the roles it gives."""
    options = []
    for initial, state in zip(initials, states):
        late = 3 if state == cr.TRUNCATED else 0
        one = [("D", 4, "")]
        if state != cr.UNUSABLE:
            one += [("K", late, initial), ("R", 3 + late, "u"), ("R", 3 + late, "a")]
        options.append(one)
    inserts = [("I" * n, 3 * n, "".join(w)) for n in range(3) for w in product("ua", repeat=n)]
    slots = [inserts]
    for one in options:
        slots += [one, inserts]
    for choice in product(*slots):
        yield sum(c for _, c, _ in choice), "".join(e for e, _, _ in choice), "".join(r for _, _, r in choice)


def _sound(roles):
    rest = roles.removeprefix("s")
    return roles == "" or (rest != "" and rest == "ua" * (len(rest) // 2))


def test_edits_are_the_cheapest_of_all_and_the_first_in_order():
    rng = random.Random(2)
    for _ in range(80):
        n = rng.randint(0, 3)
        initials, states = "".join(rng.choice("suaa ") for _ in range(n)), bytes(rng.choice([0, 0, 0, 1, 2]) for _ in range(n))
        want = min((cost, audit) for cost, audit, roles in _all_repairs(initials, states) if _sound(roles))
        assert cr.cheapest_edits(initials, states) == want


def test_long_conversations_are_solved_in_one_descent():
    rng = random.Random(3)
    n = 100_000
    cost, audit = cr.cheapest_edits("".join(rng.choice("ua") for _ in range(n)), bytes(rng.choice([0, 0, 1, 2]) for _ in range(n)))
    assert sum(audit.count(x) for x in "DKR") == n and cost > 0


@pytest.fixture(scope="module")
def rows():
    """Made up: sound, damaged, empty-valued and unnumbered conversations, one with a null id."""
    talk = {
        1: [(0, "system", "Be kind."), (1, "user", "Hi."), (2, "assistant", "Hello!")],
        2: [(0, "user", "Hi."), (1, "user", "Hi."), (3, "assistant", "cut"), (7, "assistant", " \t\n")],
        3: [(None, None, None), (None, "user", ""), (None, "tool", "x?")],
        4: [(5, "assistant", "Only this. \n")],
        5: [(k, "ua"[k % 2] + "x", f"Turn {k}.") for k in range(50)],
        None: [(0, "user", "A."), (1, "assistant", "B.")],
    }
    return [(c, t, r, x, "extra", 1) for c, turns in talk.items() for t, r, x in turns]


def test_conversations_are_repaired_as_planned(spark, rows):
    given = spark.createDataFrame(random.Random(1).sample(rows, len(rows)), SCHEMA)
    plans = cr.plan_repairs(given)
    found = {r.conv_id: r for r in plans.collect()}
    assert {k: tuple(r)[1:7] for k, r in found.items()} == {
        1: (0, 0, 0, 0, 0, 0), 2: (4, 1, 1, 1, 2, 11), 3: (0, 2, 0, 0, 2, 12), 4: (0, 0, 0, 0, 0, 3), 5: (0, 0, 0, 0, 0, 0), None: (0, 0, 0, 0, 0, 0)}
    assert (found[1].audit, found[2].audit, found[4].audit) == ("KKK", "KDKD", "IK")
    turns = {}
    for r in cr.repaired_turns(given, plans).collect():
        turns.setdefault(r.conv_id, []).append((r.place, r.role, r.text))
    assert turns[2] == [(0, "user", "Hi."), (1, "assistant", "cut")]
    assert turns[4] == [(0, "user", ""), (1, "assistant", "Only this. \n")]
    assert turns[5] == [(k, "ua"[k % 2] + "x", f"Turn {k}.") for k in range(50)]
    assert [t[1] for t in turns[None]] == ["user", "assistant"] and 3 not in turns


def test_no_conversations(spark):
    none = spark.createDataFrame([], SCHEMA)
    plans = cr.plan_repairs(none)
    assert plans.count() == 0 and cr.repaired_turns(none, plans).count() == 0

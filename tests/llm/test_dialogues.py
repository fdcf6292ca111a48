"""Conversation repair against trying every edit, and its rules for odd rows."""

from __future__ import annotations

import hashlib
import random
from itertools import combinations_with_replacement, product

import pytest

from starloom.llm import dialogues

SCHEMA = "conv_id long, turn long, role string, text string, given string"


def least_edits_by_trial(codes: str) -> tuple[int, str]:
    """Cost and audit of the best repair, found among all edits that cost no more than deleting every row."""
    best = (2 * len(codes), "D" * len(codes))
    for letters in product("DKR", repeat=len(codes)):
        for inserts in range(2 * len(codes) // 5 + 1):
            for places in combinations_with_replacement(range(len(codes) + 1), inserts):
                audit, roles, cost = "", "", 5 * inserts
                for i in range(len(codes) + 1):
                    audit, roles = audit + "I" * places.count(i), roles + "*" * places.count(i)
                    if i < len(codes):
                        audit += letters[i]
                        cost += {"D": 2, "K": 0, "R": 1}[letters[i]]
                        cost += 5 * (letters[i] != "D" and codes[i].isupper()) + 99 * (letters[i] != "D" and codes[i] == "-")
                        roles += {"D": "", "K": codes[i].lower(), "R": "*"}[letters[i]]
                target = "s" * (len(roles) % 2) + "ua" * (len(roles) // 2)
                fits = len(roles) != 1 and all(r in ("*", t) and (r, t) != ("*", "s") for r, t in zip(roles, target))
                if fits:
                    best = min(best, (cost, audit))
    return best


def least_edits_by_state(codes: str) -> tuple[int, str]:
    """The same for long conversations: the best edits of what follows, for each state of the grammar."""
    after = {"start": {"s": "system", "u": "asked"}, "system": {"u": "asked"}, "asked": {"a": "answered"},
             "answered": {"u": "asked"}}
    best = {"start": (0, ""), "answered": (0, ""), "system": (9**9, ""), "asked": (9**9, "")}
    for code in [None, *reversed(codes)]:
        found = {}
        for state, follow in after.items():
            if code is None:
                found[state] = best[state]
                continue
            options = [(best[state][0] + 2, "D" + best[state][1])]
            for role, then in follow.items():
                cost, letter = (0, "K") if role == code.lower() else (1, "R")
                if code != "-" and (letter == "K" or role != "s"):
                    options.append((best[then][0] + cost + 5 * code.isupper(), letter + best[then][1]))
            found[state] = min(options)
        for _ in range(3):
            for state, follow in after.items():
                options = [(found[then][0] + 5, "I" + found[then][1]) for role, then in follow.items() if role != "s"]
                found[state] = min(found[state], *options)
        best = found
    return best["start"]


@pytest.mark.parametrize("length", [0, 1, 2, 3, 4])
def test_edits_are_the_least_of_all(length):
    for i, codes in enumerate(map("".join, product("uasxUAS-", repeat=length))):
        if length < 4 or i % 9 == 0:
            assert dialogues.cheapest_edits(codes) == least_edits_by_trial(codes) == least_edits_by_state(codes), codes


def test_edits_of_long_conversations_are_the_least_of_all():
    rng = random.Random(5)
    for _ in range(150):
        turns = list("s" * rng.randint(0, 1) + "ua" * rng.randint(3, 150))
        for _ in range(rng.randint(0, len(turns) // 3)):
            turns[rng.randrange(len(turns))] = rng.choice("uaxs-UA")
        codes = "".join(turns)
        assert dialogues.cheapest_edits(codes) == least_edits_by_state(codes), codes


def test_repairs_of_odd_conversations(spark):
    # Chat turns made up for the test.
    rows = [
        (1, 0, "system", "Be brief.", ""), (1, 1, "user", "Hello?", ""), (1, 3, "assistant", "Hi!", ""),
        (2, None, "user", "No number.", ""), (2, 4, None, None, ""), (2, 4, "assistant", "cut of", ""),
        (3, 0, "user", "Same.", ""), (3, 0, "user", "Same.", ""), (3, 1, "assistant", "Yes. \n", ""),
        (None, 0, "user", "Lost.", ""), (4, 0, "user", "x" * 300_000 + ".", ""), (4, 1, "assistant", "Long!", ""),
    ]
    conversations = spark.createDataFrame(rows, SCHEMA).repartition(3)
    ids = spark.createDataFrame([(1,), (2,), (3,), (4,), (5,), (5,), (None,)], "conv_id long")
    found = {r.conv_id: tuple(r)[1:] for r in dialogues.repair_summary(conversations, ids).collect()}

    def digest(*turns):
        return hashlib.sha256("\n".join(turns).encode()).hexdigest()

    assert found == {
        1: (1, 0, 0, 0, 0, 0, "KKK", digest("system:Be brief.", "user:Hello?", "assistant:Hi!")),
        2: (0, 1, 0, 1, 2, 6, "DDD", digest()),
        3: (0, 0, 1, 0, 1, 2, "KDK", digest("user:Same.", "assistant:Yes. \n")),
        4: (0, 0, 0, 0, 0, 0, "KK", digest("user:" + "x" * 300_000 + ".", "assistant:Long!")),
        5: (0, 0, 0, 0, 0, 0, "", digest()),
        None: (0, 0, 0, 0, 0, 2, "D", digest()),
    }


def test_no_conversations_give_an_empty_report(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert dialogues.repair_summary(empty, empty).count() == 0

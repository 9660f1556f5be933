"""Conversation repair against a search over all edits; the turns are made up for the tests."""

import functools
import heapq
import itertools
import random

import pytest

from orderflow.llm import conversations
from orderflow.llm.conversations import INITIALS, LETTERS


@functools.lru_cache(maxsize=None)
def every_repair(letters: str) -> tuple[int, str]:
    """Least cost and letters by trying repairs in the order of cost, then of letters."""
    grammar = {"": "su", "s": "u", "u": "a", "a": "u"}
    heap, done = [(0, "", 0, "")], set()
    while True:
        cost, audit, at, last = heapq.heappop(heap)
        if (at, last) in done:
            continue
        done.add((at, last))
        if at == len(letters) + 1:
            return cost, audit
        for role in grammar[last]:
            if role != "s" and at <= len(letters):
                heapq.heappush(heap, (cost + 5, audit + "I", at, role))
        if at == len(letters):
            if last in ("", "a"):
                heapq.heappush(heap, (cost, audit, at + 1, last))
            continue
        fault, initial = divmod(LETTERS.index(letters[at]), 4)
        heapq.heappush(heap, (cost + 2, audit + "D", at + 1, last))
        if fault not in (1, 2):
            for role in grammar[last]:
                if role == INITIALS[initial]:
                    heapq.heappush(heap, (cost + 5 * (fault == 3), audit + "K", at + 1, role))
                if role != "s":
                    heapq.heappush(heap, (cost + 1 + 5 * (fault == 3), audit + "R", at + 1, role))


def test_scripts_are_the_cheapest_and_first():
    rng = random.Random(1)
    short = map("".join, itertools.chain.from_iterable(itertools.product(LETTERS[:5] + LETTERS[12:], repeat=n) for n in range(4)))
    long = ("".join(rng.choices(LETTERS, [9, 9, 9, 1, 1, 1, 1, 1, 1, 1, 1, 1, 2, 4, 4, 1], k=rng.randint(4, 60))) for _ in range(3000))
    for letters in itertools.chain(short, long):
        script = conversations.repair_script(letters)
        audit = script.translate(conversations.SCRIPT_TO_AUDIT)
        assert (conversations.repair_cost(letters, script), audit) == every_repair(letters), letters


def test_long_conversations_take_little_more_time():
    letters = "bc" * 100_000 + "a" * 100_000
    assert conversations.repair_cost(letters, conversations.repair_script(letters)) == 100_000


def plain_letters(turns):
    seen, letters = set(), ""
    for role, text in turns:
        end = text.rstrip(conversations.WHITE_SPACE)[-1:]
        fault = 1 if not end else 2 if (role, text) in seen else 0 if end in ".!?" else 3
        seen.add((role, text))
        letters += LETTERS[4 * fault + ("sua".index(role[0]) if role[:1] in ("s", "u", "a") else 3)]
    return letters


@pytest.fixture(scope="module")
def turns():
    rng = random.Random(4)
    texts = ["Hello.", "Yes!\n", "No", "", " \t", None, "Why? ", "é. ", "over\v"]
    roles = ["system", "user", "assistant", "user", "assistant", "tool", "", None]
    rows = [(c, rng.choice([None, *range(6)]), rng.choice(roles), rng.choice(texts)) for c in range(60) for _ in range(rng.randint(1, 9))]
    return rows + [(99, i // 3, ["user", "assistant"][i % 2], f"turn {i % 500}.") for i in range(1500)]


def test_plans_and_repaired_turns(spark, turns):
    frame = spark.createDataFrame([(*row, "x", 1) for row in turns], "conv_id long, turn long, role string, text string, script string, _part int")
    plans = conversations.plan_repairs(frame.repartition(7))
    steps = conversations.repair_turns(frame, plans).collect()
    found = {row["conv_id"]: row for row in plans.collect()}
    assert found.keys() == {row[0] for row in turns}
    for name, plan in found.items():
        rows = [(turn, role or (" " if role is None else ""), " " if text is None else text) for c, turn, role, text in turns if c == name]
        rows.sort(key=lambda row: (row[0] is not None, row[0] or 0, row[1].encode(), row[2].encode()))
        letters = plain_letters([row[1:] for row in rows])
        numbers = {turn for turn, *_ in rows if turn is not None}
        assert plan["gaps"] == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert (plan["cost"], plan["audit"]) == every_repair(letters)
        initials = [row[1][:1] for row in rows]
        assert plan["illegal"] == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        counts = [sum(LETTERS.index(letter) // 4 == fault for letter in letters) for fault in (1, 2, 3)]
        assert [plan["blank"], plan["duplicate"], plan["truncated"]] == counts
        own = sorted((row for row in steps if row["conv_id"] == name), key=lambda row: row["step"])
        assert "".join(row["edit"] for row in own) == plan["audit"] and [row["step"] for row in own] == [*range(1, len(own) + 1)]
        assert [(row["turn"], row["text"]) for row in own if row["edit"] != "I"] == [(turn, text) for turn, _, text in rows]
        kept = "".join(row["role"][0] for row in own if row["edit"] != "D")
        assert not kept or kept.removeprefix("s") == "ua" * (len(kept) // 2)


def test_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    plans = conversations.plan_repairs(none)
    assert plans.count() == 0 and conversations.repair_turns(none, plans).count() == 0
    assert conversations.repaired_digests(none, plans).count() == 0

"""Conversation repair against a search through all repairs. All turns are made up for these tests."""

import hashlib
import itertools
import random
import re

import pytest

from tickline.llm import conversations as c

COST = {"K": 0, "R": 1, "D": 2}


def _all_repairs(rows, most_inserts=2):
    """Cost and letters of every repair of a few (letter, must go, truncated) rows."""
    for edits in itertools.product("KRD", repeat=len(rows)):
        if any(r[1] and e != "D" for r, e in zip(rows, edits)):
            continue
        base = sum(COST[e] + 5 * (r[2] and e != "D") for r, e in zip(rows, edits))
        for n in range(most_inserts + 1):
            for places in itertools.combinations_with_replacement(range(len(rows) + 1), n):
                letters = "".join("I" * places.count(i) + e for i, e in enumerate([*edits, ""]))
                row, choices = iter(rows), []
                for e in letters:
                    letter = next(row)[0] if e != "I" else ""
                    choices.append([letter] if e == "K" else [""] if e == "D" else ["u", "a"])
                if any(re.fullmatch("(s?(ua)+)?", "".join(roles)) for roles in itertools.product(*choices)):
                    yield base + 5 * n, letters


def _written(rows):
    return "".join("-" if go else letter.upper() if cut else letter for letter, go, cut in rows)


def test_cheapest_repair_of_all():
    random.seed(3)
    for _ in range(100):
        rows = [(random.choice("suuaax"), random.random() < 0.15, random.random() < 0.15) for _ in range(random.randint(1, 5))]
        best = min(_all_repairs(rows))
        assert c.best_repair([c.slice_paths(_written(rows))]) == best, rows
        cut = random.randint(1, len(rows))
        parts = [p for p in (rows[:cut], rows[cut:]) if p]
        assert c.best_repair([c.slice_paths(_written(p)) for p in parts]) == best, rows


ROWS = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hello there"), (1, 2, "user", "Again?"), (1, 3, "assistant", "Yes."),
        (2, 5, "user", "One."), (2, 5, "user", "One."), (2, 9, "assistant", " \n"), (2, None, "tool", None),
        (3, 0, None, "Who?"), (3, 1, "assistant", "Me."), (None, 0, "user", "Hi."), (None, 1, "assistant", "Hi.")]


@pytest.mark.parametrize("bits", [12, 1, 0])
def test_repairs_of_whole_conversations(spark, monkeypatch, bits):
    """The same result whether a conversation is one slice or many."""
    monkeypatch.setattr(c, "SLICE_BITS", bits)
    long = [(9, i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(40) if i != 17]
    ordered = c.in_order(spark.createDataFrame(ROWS + long, "conv_id long, turn long, role string, text string"))
    repairs = c.repair(ordered).cache()
    found = {r.conv_id: r for r in repairs.collect()}
    assert {i: (r.audit, r.cost) for i, r in found.items()} == {
        1: ("KDKK", 2), 2: ("DDDD", 8), 3: ("RK", 1), None: ("KK", 0), 9: ("K" * 16 + "D" + "K" * 22, 2)}
    assert (found[2].gaps, found[2].blank, found[2].duplicate, found[2].truncated) == (3, 2, 1, 0)
    assert (found[1].truncated, found[1].illegal, found[9].gaps, found[9].illegal) == (1, 1, 1, 1)
    turns = c.repaired_turns(ordered, repairs)
    texts = {i: [f"{r.role}:{r.text}" for r in rows] for i, rows in itertools.groupby(
        sorted(turns.collect(), key=lambda r: (r.conv_id is None, r.conv_id or 0, r.place)), lambda r: r.conv_id)}
    assert texts[1] == ["system:Be brief.", "user:Again?", "assistant:Yes."] and texts[3] == ["user:Who?", "assistant:Me."]
    assert 2 not in texts and len(texts[9]) == 38
    assert {r.conv_id: r.sha256 for r in c.text_hashes(turns).collect()} == {
        i: hashlib.sha256("\n".join(lines).encode()).hexdigest() for i, lines in texts.items()}


def test_no_messages(spark):
    none = spark.createDataFrame([], "conv_id string, turn long, role string, text string")
    assert c.repair(c.in_order(none)).count() == 0

"""Repairs against a search through all edits, on short made-up conversations."""

import hashlib
import random
from functools import lru_cache
from itertools import product

import pytest

from tidewatch.llm import conversations
from tidewatch.llm.conversations import plan_repairs, repair, repair_turns, summarise_repairs

SCHEMA = "conv_id long, turn long, role string, text string, audit string, letter string"


def search(turns):
    """Least cost, then first in ASCII order, over every sequence of edits with up to three inserts in a row."""
    @lru_cache(None)
    def rest(i, state, inserted=0):
        ways = []
        if i == len(turns) and state in ("", "a"):
            ways.append((0, ""))
        if inserted < 3:
            ways.append(after("I", 3, i, "a" if state == "u" else "u", inserted + 1))
        if i < len(turns):
            ways.append(after("D", 4, i + 1, state))
            role, cost = turns[i].lower(), 3 * turns[i].isupper()
            if role == "s" and state == "":
                ways.append(after("K", cost, i + 1, "s"))
            if role != "x":
                wanted = "a" if state == "u" else "u"
                ways.append(after("K" if role == wanted else "R", cost + 3 * (role != wanted), i + 1, wanted))
        return min(ways, default=(10**6, ""))

    def after(edit, cost, *to):
        more, edits = rest(*to)
        return cost + more, edit + edits
    return rest(0, "")


@pytest.mark.parametrize("block", [1, 2, 128])
def test_least_cost_and_first_edits(monkeypatch, block):
    monkeypatch.setattr(conversations, "BLOCK", block)
    repair.cache_clear()
    pick = random.Random(block)
    cases = ["".join(c) for n in range(4) for c in product("xsuaoSUAO", repeat=n)]
    cases += ["".join(pick.choice("xsuaoSUAOuuaauuaa") for _ in range(pick.randint(4, 12))) for _ in range(300)]
    for turns in cases:
        assert repair(turns) == search(turns), turns
    repair.cache_clear()


def test_a_long_conversation_costs_no_more_than_its_faults():
    assert repair("ua" * 5000) == (0, "K" * 10_000)
    assert repair("s" + "ua" * 700 + "a" + "ua" * 700)[0] == 3


@pytest.fixture(scope="module")
def turns(spark):
    """Chat turns made up for this test."""
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "When is high tide?"), (1, 2, "assistant", "At noon."),
            (2, 0, "user", "Hello."), (2, 0, "user", "Hello."), (2, 3, "assistant", "Good mor"), (2, 4, "assistant", " \t"),
            (3, None, None, None), (3, 7, None, "Who?"), (None, 1, "user", "Anyone?"), (4, 5, "", "é" * 50_000 + ".")]
    return spark.createDataFrame([(*r, "a", "l") for r in rows], SCHEMA)


def test_faults_edits_and_repaired_turns(turns):
    plans = {r.conv_id: tuple(r)[1:] for r in plan_repairs(turns).collect()}
    assert plans == {1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (2, 1, 1, 1, 2, 11, "KDKD"), 3: (0, 1, 0, 0, 1, 8, "DD"),
                     None: (0, 0, 0, 0, 0, 3, "KI"), 4: (0, 0, 0, 0, 0, 4, "D")}
    repaired = {}
    for row in sorted(repair_turns(turns).collect(), key=lambda r: r.place):
        repaired.setdefault(row.conv_id, []).append((row.role, row.text))
    assert repaired[2] == [("user", "Hello."), ("assistant", "Good mor")]
    assert repaired[None] == [("user", "Anyone?"), ("assistant", "")]
    assert 3 not in repaired and 4 not in repaired
    digests = {r.conv_id: r.repaired_sha256 for r in summarise_repairs(turns).collect()}
    for conversation, digest in digests.items():
        text = "\n".join(f"{role}:{text}" for role, text in repaired.get(conversation, []))
        assert digest == hashlib.sha256(text.encode()).hexdigest()


def test_an_empty_table(turns):
    assert plan_repairs(turns.where("false")).collect() == []
    assert summarise_repairs(turns.where("false")).collect() == []
    assert repair_turns(turns.where("false")).collect() == []

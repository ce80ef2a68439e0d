"""Conversation repair: cheapest edits as an exhaustive search finds them, whole and in stretches.

All turns are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from careerlake.llm import conversation_repair as cr

SOUND = re.compile("(s?(ua)+)?")


def cheapest(turns: list[tuple[str, bool, bool]]) -> tuple[int, str]:
    """Least cost and, among its edits, the first in alphabetic order, by trying all edits up to a cost that is enough."""
    best = (3 * len(turns), "D" * len(turns))

    def go(i: int, cost: int, edits: str, roles: str) -> None:
        nonlocal best
        if cost > best[0] or not re.fullmatch("s?(ua)*u?", roles):
            return
        if i == len(turns) and SOUND.fullmatch(roles):
            best = min(best, (cost, edits))
        for role in "ua":
            go(i, cost + 2, edits + "I", roles + role)
        if i < len(turns):
            role, must_go, broken = turns[i]
            go(i + 1, cost + 3, edits + "D", roles)
            if not must_go:
                go(i + 1, cost + broken, edits + "K", roles + role)
                for new in "ua":
                    go(i + 1, cost + 2 + broken, edits + "R", roles + new)

    go(0, 0, "", "")
    return best


def code(turn: tuple[str, bool, bool]) -> int:
    role, must_go, broken = turn
    return "sua?".index(role) * 4 + must_go * 2 + broken


def solve(stretches: list[list[int]]) -> str:
    ways = []
    for codes in stretches:
        repairs = [cr.Repair(state) for state in range(4)]
        for repair in repairs:
            for c in codes:
                repair.read(0, c)
        ways.append([r.costs() for r in repairs])
    edits = ""
    for codes, (before, after) in zip(stretches, cr.chain(ways)):
        repair = cr.Repair(before)
        for c in codes:
            edits += "".join(e for _, e, _ in repair.read(0, c))
        edits += "".join(e for _, e, _ in repair.finish(after))
    return edits + cr._CLOSING[after]


def test_edits_are_the_cheapest_and_first_ones():
    rng = random.Random(4)
    for _ in range(250):
        turns = [(rng.choice("suuaa?"), rng.random() < 0.2, rng.random() < 0.2) for _ in range(rng.randint(1, 5))]
        codes = [code(t) for t in turns]
        want = cheapest(turns)[1]
        assert solve([codes]) == want, turns
        cut = rng.randint(1, len(codes))
        assert solve([s for s in (codes[:cut], codes[cut:]) if s]) == want, turns


def test_final_edits_leave_memory():
    repair = cr.Repair()
    for i in range(10_000):
        repair.read(i, code(("ua"[i % 2], False, False)))
        node, depth = repair.ways[0][2], 0
        while node is not repair.root:
            node, depth = node.parent, depth + 1
        assert depth < 20


def test_stretches_of_a_long_tied_conversation():
    codes = [code(("?", i % 7 == 0, False)) for i in range(3_000)]
    whole = solve([codes])
    assert whole == solve([codes[i:i + 170] for i in range(0, 3_000, 170)])


@pytest.fixture
def many_parts(spark):
    names = {"spark.sql.adaptive.enabled": "false"}
    before = {n: spark.conf.get(n) for n in names}
    for n, v in names.items():
        spark.conf.set(n, v)
    yield
    for n, v in before.items():
        spark.conf.set(n, v)


def test_repaired_conversations(spark, many_parts):
    rows = [(1, 0, "system", "Be brief.", "x"), (1, 1, "user", "Hi there.", "x"), (1, 3, "assistant", "Hello", "x"), (1, 3, "assistant", "Hello", "x"),
            (2, None, None, "Who am I?", "x"), (2, 5, "tool", " \t\n", "x"), (2, 5, "user", None, "x"),
            (None, 0, "assistant", "No one asked.", "x")]
    rows += [(3, i, "ua"[i % 2] + "x", f"Turn {i}.", "x") for i in range(901)]
    edits = cr.repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string"))
    found = {r.conv_id: r for r in cr.summarise_repairs(edits).collect()}

    def digest(*turns: str) -> str:
        return hashlib.sha256("\n".join(turns).encode()).hexdigest()

    assert tuple(found[1])[1:] == (1, 0, 1, 1, 1, 4, "KKKD", digest("system:Be brief.", "user:Hi there.", "assistant:Hello"))
    assert tuple(found[2])[1:] == (0, 2, 0, 0, 2, 9, "DDD", digest())
    assert tuple(found[None])[1:] == (0, 0, 0, 0, 0, 2, "IK", digest("user:", "assistant:No one asked."))
    assert tuple(found[3])[1:] == (0, 0, 0, 0, 0, 2, "K" * 901 + "I", digest(*(f"{'ua'[i % 2]}x:Turn {i}." for i in range(901)), "assistant:"))
    assert edits.filter("conv_id = 3").selectExpr("count(distinct shiftright(place, 33))").first()[0] > 1


def test_no_conversations(spark):
    turns = spark.createDataFrame([], "conv_id string, turn int, role string, text string")
    assert cr.summarise_repairs(cr.repair_conversations(turns)).count() == 0

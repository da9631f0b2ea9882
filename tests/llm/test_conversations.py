"""Conversation repair against a search through all edits. All turns are made up."""

import hashlib
import itertools
import random
import re

import pytest

from ridgeline.llm import conversations as c

SCHEMA = "conv_id long, turn long, role string, text string"
PATTERN = re.compile("(s?(ua)+)?")
NAMES = {"u": "user", "a": "assistant"}


def order(row):
    return row[1] is not None, row[1] or 0, row[2] or " ", row[3] or " "


def cheapest(rows):
    """Cost, audit and lines, from all ways to edit a few rows with at most one turn inserted at each place."""
    ways, seen = [[("", 0, ())] + [("I", 5, ((x, ""),)) for x in "ua"]], set()
    for _, _, role, text in rows:
        role, text = role or " ", " " if text is None else text
        tail = text.rstrip(" \t\n\x0b\f\r")
        late = 5 * (tail[-1:] not in tuple(".!?"))
        choice = [("D", 2, ())]
        if tail and (role, text) not in seen:
            choice += [("K", late, ((role, text),))] + [("R", 1 + late, ((x, text),)) for x in "ua"]
        seen.add((role, text))
        ways += [choice, ways[0]]
    found = []
    for steps in itertools.product(*ways):
        kept = [line for _, _, lines in steps for line in lines]
        if PATTERN.fullmatch("".join(role[:1] for role, _ in kept)):
            lines = "\n".join(f"{NAMES.get(role, role)}:{text}" for role, text in kept)
            found.append((sum(s[1] for s in steps), "".join(s[0] for s in steps), lines))
    return min(found)


@pytest.mark.parametrize("bits", [1, c.BLOCK_BITS], ids=["blocks of two rows", "whole conversations"])
def test_repairs_are_the_cheapest(spark, monkeypatch, bits):
    monkeypatch.setattr(c, "BLOCK_BITS", bits)
    draw = random.Random(4)
    texts = ["Hello.", "Why?", "no end", " \n", "", None, "Yes! ", "x" * 5000 + "."]
    roles = ["system", "user", "user", "assistant", "assistant", "tool", None]
    rows = [
        (i if i else None, draw.choice([t, t, t + 3, None]), draw.choice(roles), draw.choice(texts))
        for i in range(40) for t in range(draw.randrange(1, 5))
    ]
    got = {r.conv_id: r for r in c.report(c.repair(spark.createDataFrame(rows, SCHEMA))).collect()}
    groups = {i: sorted((r for r in rows if r[0] == i), key=order) for i in {r[0] for r in rows}}
    assert got.keys() == groups.keys()
    for i, own in groups.items():
        cost, audit, lines = cheapest(own)
        assert (got[i].cost, got[i].audit) == (cost, audit)
        assert got[i].repaired_sha256 == hashlib.sha256(lines.encode()).hexdigest()
        turns = {r[1] for r in own} - {None}
        assert got[i].gaps == (max(turns) - min(turns) + 1 - len(turns) if turns else 0)
        roles_of = [(r[2] or " ")[0] for r in own]
        assert got[i].illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(roles_of, roles_of[1:]))


def test_a_long_conversation_gives_its_repaired_turns(spark, monkeypatch):
    monkeypatch.setattr(c, "BLOCK_BITS", 4)
    rows = [(1, t, "user" if t % 2 == 0 else "assistant", f"Turn {t}.") for t in range(500)]
    broken = [r for r in rows if r[1] != 321] + [(1, 10, "user", "Turn 10."), (1, 500, "user", "cut o")]
    edits = c.repair(spark.createDataFrame(broken, SCHEMA)).orderBy("at", "step").collect()
    assert [e.edit for e in edits].count("K") == 498
    # Without turn 321 two user turns meet, and deleting one is cheaper than adding an answer.
    assert [(e.turn, e.fault) for e in edits if e.edit == "D"] == [(10, "duplicate"), (320, None), (500, "truncated")]
    left = [e for e in edits if e.edit != "D"]
    assert [e.new_role for e in left] == ["user", "assistant"] * 249
    assert all(e.text == f"Turn {e.turn}." for e in left)


def test_an_empty_table_needs_no_repair(spark):
    assert c.report(c.repair(spark.createDataFrame([], SCHEMA))).count() == 0


def test_audits_compare_like_their_letters(monkeypatch):
    draw = random.Random(2)
    nodes = [c.ROOT]
    for _ in range(400):
        nodes.append(c.Node(draw.choice("DIKR"), draw.choice(nodes[-30:])))
    for prime in (c.PRIME, 3):  # with 3, nearly all hashes collide
        monkeypatch.setattr(c, "PRIME", prime)
        rebuilt = {c.ROOT: c.ROOT}
        for node in nodes[1:]:
            rebuilt[node] = c.Node(node.letter, rebuilt[node.up[0]])
        for _ in range(2000):
            a, b = draw.choice(nodes), draw.choice(nodes)
            x, y = c.letters(a), c.letters(b)
            sign = c.compare(rebuilt[a], rebuilt[b])
            assert (sign > 0) - (sign < 0) == (x > y) - (x < y)

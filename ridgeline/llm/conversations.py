"""Repair the structure of chat conversations at the least cost, and say how.

A repaired conversation starts with at most one system turn, then user and assistant
take turns, and the assistant has the last word. Each row of a conversation has at
most one fault, the first of these:

- blank: its text has nothing but white space;
- duplicate: an earlier row has the same role and text;
- truncated: its last character other than white space is none of ``.!?``.

Edits are Keep (K, costs 0), Rerole to user or assistant (R, 1), Delete (D, 2, the
only choice for blank and duplicate rows) and Insert an empty user or assistant turn
(I, 5). A truncated row that isn't deleted costs 5 more. Of the cheapest audits, the
strings of edit letters in order, the first in ASCII order wins.

The search goes through the rows once and holds the best audit for each state of the
pattern. Audits share their beginnings as linked nodes. A node knows its ancestors at
distances 1, 2, 4, ... and a rolling hash of all letters up to it, so two audits of
equal cost compare by searching for the end of what they have in common; equal hashes
are verified on the letters.

Conversations may be of any length. Rows are cut into blocks; each block is searched
from every state at once, which gives a small table of costs and ranks. The tables of a
conversation, one for each ``2 ** BLOCK_BITS`` rows, tell where its cheapest audit enters
and leaves each block, and blocks then give their edits independently.

Rows are taken by turn, nulls first; equal turns by role, then text. Null roles and texts
count as one space. Roles are told apart by their first letters, and only s, u and a can
be kept. Rows with a null conv_id form one conversation. Other columns are left out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cmp_to_key, lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgeline.llm.shared import stored

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5
BLOCK_BITS = 12

# States of the pattern: nothing yet, after the system turn, after a user turn (an
# assistant must follow), after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: What can be added or rerolled in each state, and where that leads.
WANTED = {START: ("user", USER), SYSTEM: ("user", USER), USER: ("assistant", ASSISTANT), ASSISTANT: ("user", USER)}
COMPLETE = (START, ASSISTANT)

# ---------------------------------------------------------------- audits as linked nodes

BASE, PRIME = 257, (1 << 61) - 1


class Node:
    """The last letter of an audit; ``up[i]`` is its ancestor ``2 ** i`` letters before."""

    __slots__ = ("letter", "depth", "hash", "up")

    def __init__(self, letter: str = "", parent: Node | None = None):
        self.letter = letter
        self.depth = parent.depth + 1 if parent else 0
        self.hash = (parent.hash * BASE + ord(letter)) % PRIME if parent else 0
        self.up = [parent] if parent else []
        while self.up and len(self.up[-1].up) >= len(self.up):
            self.up.append(self.up[-1].up[len(self.up) - 1])


ROOT = Node()


def letters(node: Node) -> str:
    found = []
    while node.up:
        found.append(node.letter)
        node = node.up[0]
    return "".join(reversed(found))


def _at_depth(node: Node, depth: int) -> Node:
    while node.depth > depth:
        node = node.up[(node.depth - depth).bit_length() - 1]
    return node


def _same(a: Node, b: Node) -> bool:
    """Whether two audits of one length are equal, letter by letter up to a shared node."""
    while a is not b:
        if a.letter != b.letter:
            return False
        a, b = a.up[0], b.up[0]
    return True


def compare(a: Node, b: Node) -> int:
    """Below 0 if audit ``a`` comes first in ASCII order, above 0 if ``b`` does."""
    depth = min(a.depth, b.depth)
    x, y = _at_depth(a, depth), _at_depth(b, depth)
    if x.hash == y.hash:
        common = _same(x, y)
        if common:
            return a.depth - b.depth
    else:
        for i in reversed(range(len(x.up))):
            if i < len(x.up) and x.up[i].hash != y.up[i].hash:
                x, y = x.up[i], y.up[i]
        common = _same(x.up[0], y.up[0])
    if not common:  # different letters with one hash: compare them all
        return -1 if letters(a) < letters(b) else 1
    return ord(x.letter) - ord(y.letter)


# --------------------------------------------------------------------------- the search

# A row as the search sees it: the initial of its role (x for other roles), as a capital
# if the row is truncated, or a digit if it must go.
MUST_GO = {"s": "1", "u": "2", "a": "3", "x": "4"}


def _kept(state: int, role: str) -> int | None:
    """The state after a kept row, or None where its role doesn't fit."""
    if role == "s":
        return SYSTEM if state == START else None
    wanted, then = WANTED[state]
    return then if role == wanted[0] else None


def search(rows: str, start: int) -> dict[int, tuple[int, Node]]:
    """Cost and last node of the best audit from ``start`` to each state it can reach.

    A turn may be inserted before each row. Two in a row are never worth their cost.
    """
    best = {start: (0, ROOT)}
    for row in rows:
        role, extra = row.lower(), TRUNCATED_COST * row.isupper()
        before = [(state, cost, node) for state, (cost, node) in best.items()]
        before += [(WANTED[state][1], cost + INSERT_COST, Node(INSERT, node)) for state, cost, node in before]
        offers: dict[int, list[tuple[int, Node, str]]] = {}
        for state, cost, node in before:
            offers.setdefault(state, []).append((cost + DELETE_COST, node, DELETE))
            if not row.isdigit():
                offers.setdefault(WANTED[state][1], []).append((cost + extra + REROLE_COST, node, REROLE))
                kept = _kept(state, role)
                if kept is not None:
                    offers.setdefault(kept, []).append((cost + extra, node, KEEP))
        best = {}
        for state, found in offers.items():
            least = min(cost for cost, _, _ in found)
            first, *ties = [Node(letter, node) for cost, node, letter in found if cost == least]
            for tie in ties:
                if compare(tie, first) < 0:
                    first = tie
            best[state] = (least, first)
    return best


@lru_cache(100_000)
def block_table(rows: str) -> list[int]:
    """For each start state, four costs (-1: can't be reached) and four ranks of end states."""
    table = []
    for start in range(4):
        found = search(rows, start)
        order = sorted(found, key=cmp_to_key(lambda a, b: compare(found[a][1], found[b][1])))
        table += [found[end][0] if end in found else -1 for end in range(4)]
        table += [order.index(end) if end in found else -1 for end in range(4)]
    return table


def route(tables: list[list[int]]) -> list[tuple[int, int, bool]]:
    """The states in which the cheapest audit enters and leaves each block, and whether
    a last turn is inserted behind it.

    Audits of one length in rows differ before either ends, so those up to a block's
    border keep their order whatever follows, and a rank stands for the letters.
    """
    here, came_from = {START: (0, 0)}, []
    for table in tables:
        offers: dict[int, list[tuple[int, int, int, int]]] = {}
        for state, (cost, rank) in here.items():
            costs, ranks = table[8 * state : 8 * state + 4], table[8 * state + 4 : 8 * state + 8]
            for end in range(4):
                if costs[end] >= 0:
                    offers.setdefault(end, []).append((cost + costs[end], rank, ranks[end], state))
        chosen = {end: min(found) for end, found in offers.items()}
        order = sorted((rank, inner, end) for end, (_, rank, inner, _) in chosen.items())
        here = {end: (chosen[end][0], place) for place, (_, _, end) in enumerate(order)}
        came_from.append({end: state for end, (*_, state) in chosen.items()})
    ends = [(*here[state], state, False) for state in COMPLETE if state in here]
    if USER in here:
        ends.append((here[USER][0] + INSERT_COST, here[USER][1], USER, True))
    *_, state, insert = min(ends)
    path = []
    for previous in reversed(came_from):
        path.append((previous[state], state, insert))
        state, insert = previous[state], False
    return path[::-1]


@lru_cache(100_000)
def block_edits(rows: str, start: int, end: int, insert: bool) -> list[dict]:
    """The edits of a block: row (its number in the block), edit and the role it sets."""
    audit, state, row, edits = letters(search(rows, start)[end][1]) + INSERT * insert, start, 0, []
    for edit in audit:
        wanted, then = WANTED[state]
        edits.append({"row": min(row, len(rows) - 1), "edit": edit, "new_role": wanted if edit in (INSERT, REROLE) else None})
        if edit in (INSERT, REROLE):
            state = then
        elif edit == KEEP:
            state = _kept(state, rows[row].lower())
        row += edit != INSERT
    return edits


# ------------------------------------------------------------------------------ on Spark

_SPACE = " \t\n\x0b\f\r"


def with_faults(turns: DataFrame) -> DataFrame:
    """The rows in order: ``at`` grows with conversation, turn, role and text. ``fault`` is
    blank, duplicate, truncated or null."""
    texts = turns.select(
        "conv_id", F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"),
    )
    rows = stored(
        texts.orderBy(F.col("conv_id"), F.col("turn").asc_nulls_first(), "role", "text").withColumn(
            "at", F.monotonically_increasing_id()
        )
    )
    seen = F.sha2(F.concat(F.char_length("role"), F.lit(":"), "role", "text"), 256)
    first = rows.groupBy("conv_id", seen.alias("seen")).agg(F.min("at").alias("at")).select("at", F.lit(True).alias("first"))
    ending = F.rtrim("text", F.lit(_SPACE))
    fault = (
        F.when(ending == "", "blank").when(F.col("first").isNull(), "duplicate")
        .when(~F.right(ending, F.lit(1)).isin(".", "!", "?"), "truncated")
    )
    return rows.join(first, "at", "left").withColumn("fault", fault).drop("first")


def _symbol(role: Column, fault: Column) -> Column:
    initial = F.when(F.left(role, F.lit(1)).isin("s", "u", "a"), F.left(role, F.lit(1))).otherwise("x")
    gone = F.translate(initial, "".join(MUST_GO), "".join(MUST_GO.values()))
    return F.when(fault.isin("blank", "duplicate"), gone).when(fault == "truncated", F.upper(initial)).otherwise(initial)


def repair(turns: DataFrame) -> DataFrame:
    """One row for each edit that repairs ``turns`` (conv_id, turn, role, text).

    Returns conv_id, turn, role, text and fault of the row that is edited, edit, new_role
    (null for deleted rows), and two columns that put a conversation's edits in order: at
    and step. Inserted turns have no turn and role, and an empty text. What is left of
    ``new_role`` and ``text`` without deleted rows is the repaired conversation.
    """
    tables_of = F.pandas_udf(_tables, "array<int>")
    routes_of = F.pandas_udf(_routes, "array<struct<enter: int, leave: int, insert: boolean>>")
    edits_of = F.pandas_udf(_edits, "array<struct<row: int, edit: string, new_role: string>>")
    rows = with_faults(turns)
    listed = F.array_sort(F.collect_list(F.struct("at", _symbol(F.col("role"), F.col("fault")).alias("symbol"))))
    blocks = rows.groupBy("conv_id", F.shiftright("at", BLOCK_BITS).alias("block")).agg(listed.alias("listed"))
    blocks = stored(
        blocks.select("conv_id", "block", F.col("listed.at").alias("places"), F.array_join("listed.symbol", "").alias("rows"))
    )
    # A block holds the end of one conversation and the beginning of the next, so its
    # first row names a conversation's share of it.
    share = F.col("places")[0].alias("share")
    tables = blocks.select("conv_id", share, tables_of("rows").alias("table"))
    joined = tables.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("share", "table"))).alias("tables"))
    routes = joined.select(F.explode(F.arrays_zip(F.col("tables.share"), routes_of("tables.table").alias("route"))).alias("r"))
    routes = routes.select(F.col("r.share").alias("share"), "r.route.*")
    edits = (
        blocks.select(share, "places", "rows").join(routes, "share")
        .select("places", F.posexplode(edits_of("rows", "enter", "leave", "insert")).alias("step", "e"))
        .select(F.get("places", F.col("e.row")).alias("at"), "step", "e.edit", "e.new_role")
    )
    inserted = F.col("edit") == INSERT
    row_only = {name: F.when(~inserted, F.col(name)) for name in ("turn", "role", "fault")}
    return edits.join(rows, "at").withColumns(
        row_only | {
            "text": F.when(inserted, "").otherwise(F.col("text")),
            "new_role": F.when(F.col("edit") == KEEP, F.col("role")).otherwise(F.col("new_role")),
        }
    ).select("conv_id", "at", "step", "turn", "role", "text", "fault", "edit", "new_role")


def _tables(rows: pd.Series) -> pd.Series:
    return rows.map(block_table)


def _routes(tables: pd.Series) -> pd.Series:
    return tables.map(lambda found: [dict(zip(("enter", "leave", "insert"), step)) for step in route([list(t) for t in found])])


def _edits(rows: pd.Series, enter: pd.Series, leave: pd.Series, insert: pd.Series) -> pd.Series:
    return pd.Series([block_edits(*row) for row in zip(rows, enter, leave, insert)])


REPORT = pa.schema(
    [("conv_id", pa.int64())]
    + [(name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    + [("audit", pa.string()), ("repaired_sha256", pa.string())]
)


class _Report:
    """What is known of a conversation while its edits pass by in order."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.turns, self.first, self.last, self.role = conv_id, 0, None, None, None
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.illegal, self.cost, self.audit, self.text = 0, 0, [], hashlib.sha256()
        self.empty = True

    def add(self, turn, role, text, fault, edit, new_role) -> None:
        self.audit.append(edit)
        self.cost += {KEEP: 0, REROLE: REROLE_COST, DELETE: DELETE_COST, INSERT: INSERT_COST}[edit]
        if edit != INSERT:
            if turn is not None and turn != self.last:
                self.first, self.last, self.turns = turn if self.first is None else self.first, turn, self.turns + 1
            if self.role is not None and self.role[:1] + role[:1] not in ("su", "ua", "au"):
                self.illegal += 1
            self.role = role
            if fault:
                self.faults[fault] += 1
            if fault == "truncated" and edit != DELETE:
                self.cost += TRUNCATED_COST
        if edit != DELETE:
            self.text.update(f"{'' if self.empty else chr(10)}{new_role}:{text}".encode())
            self.empty = False

    def row(self) -> dict:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return {
            "conv_id": self.conv_id, "gaps": gaps, **self.faults, "illegal": self.illegal, "cost": self.cost,
            "audit": "".join(self.audit), "repaired_sha256": self.text.hexdigest(),
        }


def report(edits: DataFrame) -> DataFrame:
    """One row for each conversation in the result of ``repair``.

    Returns conv_id, gaps (turn numbers missing between the first and the last), rows by
    fault, illegal (neighbouring roles that may not follow each other), cost, audit, and
    the SHA-256 of the repaired ``role:text`` lines. Texts pass by one after another, so
    a long conversation needs no more memory than its audit.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, done = None, []
        for batch in batches:
            for conv_id, *edit in zip(*(column.to_pylist() for column in batch.columns)):
                if now is None or conv_id != now.conv_id:
                    done += [now.row()] if now else []
                    now = _Report(conv_id)
                now.add(*edit)
            if done:
                yield pa.RecordBatch.from_pylist(done, REPORT)
                done = []
        if now:
            yield pa.RecordBatch.from_pylist([now.row()], REPORT)

    ordered = edits.repartition("conv_id").sortWithinPartitions("conv_id", "at", "step")
    schema = ", ".join(f"{f.name} {'long' if f.type == pa.int64() else 'string'}" for f in REPORT)
    return ordered.select(F.col("conv_id").cast("long"), "turn", "role", "text", "fault", "edit", "new_role").mapInArrow(run, schema)

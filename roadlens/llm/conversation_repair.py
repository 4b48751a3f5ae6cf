"""Repair of chat conversations: the cheapest edits that restore a legal order of roles.

The turns of a conversation and the states of its role order form a lattice: each
arc keeps, re-roles or deletes one turn or inserts an empty one, at a whole-number cost.
An auction finds the cheapest path: every node has a price, a lower bound on
what remains to be paid from it. The path grows along arcs that its prices make tight; where none
is tight, the last node's price rises and the path draws back by one node. Among
tight arcs the path takes the first by letter, so ties fall to the least string of edits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, groupby, islice
from math import inf
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: States of the role order: nothing yet, after a system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state that a turn with a given first letter of its role leads to, where it may stand.
FOLLOWS = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
#: The state and role of a turn that is re-roled or inserted.
NEXT = {START: (USER, "user"), SYSTEM: (USER, "user"), USER: (ASSISTANT, "assistant"), ASSISTANT: (USER, "user")}
#: States from which each state can be reached.
BEFORE = {START: {START}, SYSTEM: {START, SYSTEM}, USER: set(FOLLOWS), ASSISTANT: set(FOLLOWS), None: set(FOLLOWS)}

REROLE, DELETE, INSERT, UNFINISHED = 1, 2, 5, 5
#: Turns that one auction covers.
BLOCK = 16
#: What follows one state can follow any other for this much more: two turns inserted and a system turn deleted.
DETOUR = 2 * INSERT + DELETE
SPACE = " \t\n\v\f\r"
BLANK, DUPLICATE, TRUNCATED, SOUND = "bdt."


class Turn(NamedTuple):
    turn: int | None
    role: str
    text: str
    fault: str


class Edit(NamedTuple):
    """One edit: its letter (Delete, Insert, Keep, Rerole), its cost and the turn after it."""

    letter: str
    cost: int
    turn: int | None
    role: str
    text: str


def _arcs(kinds: str, place: int, state: int, end: int | None) -> Iterator[tuple[str, int, int, int]]:
    """Edits open at a node, by letter: letter, cost, next place, next state.

    ``kinds`` has two characters per turn: first letter of its role, fault. Turns are
    inserted before others, and behind the last one only if the conversation ends there (``end`` is None).
    """
    if place < len(kinds) // 2:
        letter, fault = kinds[2 * place], kinds[2 * place + 1]
        extra = UNFINISHED if fault == TRUNCATED else 0
        yield "D", DELETE, place + 1, state
        yield "I", INSERT, place, NEXT[state][0]
        if fault not in (BLANK, DUPLICATE):
            if letter in FOLLOWS[state]:
                yield "K", extra, place + 1, FOLLOWS[state][letter]
            yield "R", REROLE + extra, place + 1, NEXT[state][0]
    elif end is None:
        yield "I", INSERT, place, NEXT[state][0]


@lru_cache(maxsize=1 << 16)
def auction(kinds: str, start: int, end: int | None) -> tuple[float, str]:
    """Cost and letters of the cheapest edits that lead from state ``start`` to ``end``.

    With ``end`` None the conversation ends here, after an assistant turn or empty.
    Ties go to the least letters. An infinite cost means that no edits lead there.
    """
    turns = len(kinds) // 2
    goals = {(turns, s) for s in ((START, ASSISTANT) if end is None else (end,))}
    due = [0] * (turns + 1)  # a turn with a fault costs a deletion at least
    for i in reversed(range(turns)):
        due[i] = due[i + 1] + (DELETE if kinds[2 * i + 1] != SOUND else 0)
    price: dict[tuple[int, int], float] = {}
    path, letters = [(0, start)], []
    while path[-1] not in goals:
        node = path[-1]
        best, choice = inf, None
        for letter, cost, *after in _arcs(kinds, *node, end):
            if after[1] in BEFORE[end]:
                ask = cost + price.get(tuple(after), due[after[0]])
                if ask < best:
                    best, choice = ask, (letter, tuple(after))
        if price.get(node, due[node[0]]) == best < inf:
            letters.append(choice[0])
            path.append(choice[1])
        else:
            price[node] = best
            if len(path) > 1:
                path.pop()
                letters.pop()
            elif best == inf:
                return inf, ""
    return price.get(path[0], due[0]), "".join(letters)


def _apply(turns: list[Turn], letters: str, state: int) -> Iterator[Edit]:
    """Edited turns of one block."""
    left = iter(turns)
    for letter in letters:
        turn = Turn(None, "", "", SOUND) if letter == "I" else next(left)
        extra = UNFINISHED if turn.fault == TRUNCATED else 0
        if letter == "D":
            yield Edit(letter, DELETE, *turn[:3])
        elif letter == "K":
            state = FOLLOWS[state][turn.role[:1]]
            yield Edit(letter, extra, *turn[:3])
        else:
            state, role = NEXT[state]
            yield Edit(letter, INSERT if letter == "I" else REROLE + extra, turn.turn, role, turn.text)


def repaired(turns: Iterable[Turn]) -> Iterator[Edit]:
    """Cheapest edits of one conversation, in order.

    A long conversation is cut into blocks. For each state at a cut the best way to it is
    kept, unless another state is reached so much cheaper that it can't pay off. Turns are
    given out as soon as all of these ways agree on them, so a long conversation needs little memory.
    """
    turns = iter(turns)
    block = list(islice(turns, BLOCK))
    reached = {START: (0, 0)}  # state at the cut: cost so far, rank of the letters so far
    waiting: list[tuple[list[Turn], dict[int, tuple[int, str]]]] = []
    while block:
        following = list(islice(turns, BLOCK))
        kinds = "".join((t.role[:1] or " ") + t.fault for t in block)
        ways = {}
        for end in list(FOLLOWS) if following else [None]:
            for start, (cost, rank) in reached.items():
                more, letters = auction(kinds, start, end)
                if more < inf:
                    ways[end] = min(ways.get(end, (inf,)), (cost + more, rank, letters, start))
        limit = min(way[0] for way in ways.values()) + DETOUR
        ways = {end: way for end, way in ways.items() if way[0] <= limit}
        ranks = {key: i for i, key in enumerate(sorted({way[1:3] for way in ways.values()}))}
        reached = {end: (way[0], ranks[way[1:3]]) for end, way in ways.items()}
        waiting.append((block, {end: (way[3], way[2]) for end, way in ways.items()}))
        yield from _settled(waiting, set(reached))
        block = following


def _settled(waiting: list[tuple[list[Turn], dict[int, tuple[int, str]]]], ends: set[int | None]) -> Iterator[Edit]:
    """Give out and drop the waiting blocks on which all ways to ``ends`` agree."""
    for count in range(len(waiting), 0, -1):
        if len(ends) == 1:
            steps, end = [], ends.pop()
            for turns, ways in reversed(waiting[:count]):
                start, letters = ways[end]
                steps.append((turns, letters, start))
                end = start
            del waiting[:count]
            for step in reversed(steps):
                yield from _apply(*step)
            return
        ends = {waiting[count - 1][1][end][0] for end in ends}


def _in_order(turns: DataFrame) -> DataFrame:
    """Turns of each conversation together and in order, with ``copy``: how often role and text came before.

    One shuffle serves the search for copies and the order.
    """
    order = F.col("turn").asc_nulls_first()
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(order)) - 1
    return rows.repartition("conv_id").withColumn("copy", copy).sortWithinPartitions("conv_id", order, "role", "text", "copy")


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Iterator[Turn]]]:
    """Each conversation with its turns, read as they come."""

    def turn(turn: int | None, role: str, text: str, copy: int) -> Turn:
        said = text.rstrip(SPACE)
        fault = BLANK if not said else DUPLICATE if copy else SOUND if said[-1] in ".!?" else TRUNCATED
        return Turn(turn, role, text, fault)

    rows = chain.from_iterable(zip(*(c.to_pylist() for c in b.columns)) for b in batches)
    for conversation, own in groupby(rows, lambda row: row[0]):
        yield conversation, (turn(*row[1:]) for row in own)


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 1000) -> Iterator[pa.RecordBatch]:
    while some := list(islice(rows, size)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some), schema)], schema=schema)


def repair_turns(turns: DataFrame) -> DataFrame:
    """The edits of all conversations, one row each: repaired turns, and deleted ones with edit ``D``.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Returns
    ``conv_id``, ``place`` (from 0), ``edit``, ``cost``, ``turn``, ``role`` and ``text``. A null role or
    text counts as one space. Turns go by number, nulls first, then by role and text.
    A turn without text or one said before must go; one that ends without ``.``, ``!`` or ``?``
    costs extra if it stays. An empty table gives an empty result.
    """
    id_type = turns.schema["conv_id"].dataType.simpleString()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edits = ((conversation, place, e.letter, e.cost, e.turn, e.role, e.text)
                 for conversation, own in _conversations(batches) for place, e in enumerate(repaired(own)))
        return _batches(edits, schema)

    schema = pa.schema([("conv_id", _arrow(turns)), ("place", pa.int64()), ("edit", pa.string()), ("cost", pa.int32()),
                        ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string())])
    return _in_order(turns).mapInArrow(
        rows, f"conv_id {id_type}, place long, edit string, cost int, turn long, role string, text string")


def _arrow(turns: DataFrame) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type
    return to_arrow_type(turns.schema["conv_id"].dataType)


def audit_conversations(turns: DataFrame) -> DataFrame:
    """Faults, repair cost and edits of every conversation, with a digest of its repaired text.

    Takes the same rows as ``repair_turns``. Returns ``conv_id``; ``gaps`` in the turn numbers; the counts ``blank``,
    ``duplicate`` and ``truncated`` (first fault of each turn) and ``illegal`` (neighbours whose
    roles may not follow each other); ``cost``; ``audit`` (letters of the edits) and ``repaired_sha256`` over
    the lines ``role:text`` that remain. A conversation's digest needs its whole text in order, so one
    task reads it, turn by turn.
    """
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    schema = pa.schema([("conv_id", _arrow(turns)), *((c, pa.int64()) for c in counts), ("audit", pa.string()),
                        ("repaired_sha256", pa.string())])

    def summary(conversation: int, own: Iterator[Turn]) -> tuple:
        faults, numbers, illegal = dict.fromkeys((BLANK, DUPLICATE, TRUNCATED, SOUND), 0), [], 0

        def seen() -> Iterator[Turn]:
            nonlocal illegal, numbers
            before = None
            for turn in own:
                faults[turn.fault] += 1
                illegal += before is not None and before + turn.role[:1] not in ("su", "ua", "au")
                before = turn.role[:1]
                if turn.turn is not None and (not numbers or turn.turn != numbers[1]):
                    numbers = [numbers[0] if numbers else turn.turn, turn.turn, numbers[2] + 1 if numbers else 1]
                yield turn

        digest, letters, cost, first = hashlib.sha256(), [], 0, True
        for edit in repaired(seen()):
            letters.append(edit.letter)
            cost += edit.cost
            if edit.letter != "D":
                digest.update(f"{'' if first else chr(10)}{edit.role}:{edit.text}".encode("utf-8", "surrogatepass"))
                first = False
        gaps = numbers[1] - numbers[0] + 1 - numbers[2] if numbers else 0
        return (conversation, gaps, faults[BLANK], faults[DUPLICATE], faults[TRUNCATED], illegal, cost,
                "".join(letters), digest.hexdigest())

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches((summary(*c) for c in _conversations(batches)), schema)

    return _in_order(turns).mapInArrow(
        rows, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, {', '.join(f'{c} long' for c in counts)}, "
              "audit string, repaired_sha256 string")

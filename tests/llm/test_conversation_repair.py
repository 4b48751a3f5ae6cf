"""Conversation repair against a plain search on turns made up for the tests."""

import hashlib
import heapq
import random

import pytest

from roadlens.llm import conversation_repair as repair
from roadlens.llm.conversation_repair import Turn

LEGAL = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}


def cheapest(turns):
    """Cost and least letters by a search over all edits, cheapest first."""
    heap, done = [(0, "", 0, "")], set()
    while heap:
        cost, letters, at, last = heapq.heappop(heap)
        if (at, last) in done:
            continue
        done.add((at, last))
        if at == len(turns) and last in ("", "a"):
            return cost, letters
        other = "a" if last == "u" else "u"
        heapq.heappush(heap, (cost + 5, letters + "I", at, other))
        if at < len(turns):
            role, fault = turns[at].role[:1], turns[at].fault
            heapq.heappush(heap, (cost + 2, letters + "D", at + 1, last))
            if fault in "t.":
                extra = 5 if fault == "t" else 0
                heapq.heappush(heap, (cost + extra + 1, letters + "R", at + 1, other))
                if role in LEGAL[last]:
                    heapq.heappush(heap, (cost + extra, letters + "K", at + 1, role))


@pytest.mark.parametrize("block,longest,rounds", [(16, 14, 1500), (3, 14, 300), (16, 90, 12)])
def test_edits_are_the_cheapest_and_least(monkeypatch, block, longest, rounds):
    monkeypatch.setattr(repair, "BLOCK", block)
    rng = random.Random(3)
    for _ in range(rounds):
        turns = [Turn(i, rng.choice(["system", "user", "assistant", "tool", ""]), str(i), rng.choice(".....bdt"))
                 for i in range(rng.randint(0, longest))]
        edits = list(repair.repaired(turns))
        assert (sum(e.cost for e in edits), "".join(e.letter for e in edits)) == cheapest(turns)
        roles = "".join(e.role[0] for e in edits if e.letter != "D")
        assert roles == "" or (roles[0] == "s") + 2 * roles.count("ua") == len(roles)
        assert [e.turn for e in edits if e.letter != "I"] == list(range(len(turns)))


def test_long_conversations_are_given_out_early():
    turns = (Turn(i, "ua"[i % 2], "", ".") for i in range(10_000))
    edits = repair.repaired(turns)
    next(edits)
    assert next(turns).turn < 10 * repair.BLOCK


def test_audit_of_hand_made_conversations(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi there!"), (1, 2, "assistant", "Hello."),
        (2, 0, "user", "One?"), (2, 0, "user", "One?"), (2, 3, "assistant", "Two"), (2, 4, "assistant", "Three. \n"),
        (3, 5, "user", " \t"), (3, None, "user", None),
        (4, 1, "assistant", "Yes."), (4, 2, "user", "No."),
        (5, None, None, "Odd."),
    ]
    turns = spark.createDataFrame([(*r, 0) for r in rows], "conv_id long, turn long, role string, text string, copy int")
    found = {r["conv_id"]: r[1:] for r in repair.audit_conversations(turns).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK", sha("system:Be kind.\nuser:Hi there!\nassistant:Hello.")),
        2: (2, 0, 1, 1, 2, 4, "KDDK", sha("user:One?\nassistant:Three. \n")),
        3: (0, 2, 0, 0, 1, 4, "DD", sha("")),
        4: (0, 0, 0, 0, 0, 2, "RR", sha("user:Yes.\nassistant:No.")),
        5: (0, 0, 0, 0, 0, 2, "D", sha("")),
    }
    edits = repair.repair_turns(turns).where("conv_id = 2").orderBy("place").collect()
    assert [(r["place"], r["edit"], r["cost"], r["role"]) for r in edits] == [
        (0, "K", 0, "user"), (1, "D", 2, "user"), (2, "D", 2, "assistant"), (3, "K", 0, "assistant")]
    assert repair.audit_conversations(turns.limit(0)).count() == repair.repair_turns(turns.limit(0)).count() == 0


def test_many_copies_and_a_long_text(spark):
    rows = [(7, i, "user" if i % 2 == 0 else "assistant", "Same again.") for i in range(500)] + [(8, 1, "user", "x" * 300_000 + ".")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r["conv_id"]: r for r in repair.audit_conversations(turns).collect()}
    assert (found[7]["duplicate"], found[7]["cost"], found[7]["audit"]) == (498, 996, "KK" + "D" * 498)
    assert (found[8]["cost"], found[8]["audit"]) == (2, "D")

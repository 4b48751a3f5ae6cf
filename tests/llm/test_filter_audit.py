"""Interaction of filters against plain removal, order by order, on rows made up for the tests."""

import random
from itertools import permutations

import numpy as np

from roadlens.llm import filter_audit


def test_text_failures():
    fails = filter_audit.text_failures
    words = " ".join(f"w{i}" for i in range(50))
    assert [fails(t) for t in (words, words[:-4], "", " \n")] == [0, 1, 1, 1]
    assert fails(words + " |") == 8
    assert fails(words.replace("w", "W")) == 4
    assert fails("same " * 60) == 2
    assert fails("same same " * 33 + " ".join(f"é{i}" for i in range(50))) == 2


def test_walk_equals_counting_survivors():
    rng = np.random.default_rng(0)
    cells = rng.integers(0, 9, (3, 16, 2))
    states = filter_audit.survivor_states(cells)
    for subset in range(16):
        alive = [f for f in range(16) if f & subset == 0]
        assert (states[:, subset] == cells[:, alive].sum(axis=1)).all()


def test_audit_equals_applying_the_filters(spark):
    rng = random.Random(4)
    pool = ["one two " * 40, "HUGE " * 60, " ".join(map(str, range(70))), " ".join(map(str, range(60))) + " $", "", None, "ab",
            " ".join(f"T{i}" for i in range(90)), "long " * 50_000]
    docs = [(i, rng.choice(pool), rng.choice(["web", "books", None, ""]), "x") for i in range(200)]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 200, 2)] + [(0, 1, 1)]
    docs_df = spark.createDataFrame(docs, "doc_id long, text string, source string, failed string")
    failures = filter_audit.document_failures(docs_df)
    found = {(r["part"], r["filter_order"], r["step"]): r[3:] for r in filter_audit.audit_orders(filter_audit.with_labels(
        failures, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))).collect()}
    good, toxic = {i for i, q, _ in labels if q == 1}, {i for i, _, t in labels if t == 1}
    seen, fails = set(), {}
    for i, text, _, _ in docs:
        text = text or ""
        fails[i] = {f for k, f in enumerate("ABCD") if filter_audit.text_failures(text) >> k & 1} | ({"E"} if text in seen else set())
        seen.add(text)
    expected, shapley = {}, {}
    for part in ("web", "books", ""):
        for order in permutations("ABCDE"):
            left = [i for i, _, source, _ in docs if (source or "") == part]
            all_of_part = left
            for step, name in enumerate(order, 1):
                gone = [i for i in left if name in fails[i]]
                left = [i for i in left if name not in fails[i]]
                shapley[part, name] = shapley.get((part, name), 0) + len(gone)
                expected[part, "".join(order), step] = [
                    len(left), len(gone), sum(name in fails[i] for i in all_of_part) - len(gone),
                    sum(fails[i] == {name} for i in all_of_part), len(good & set(gone)), len(toxic & set(gone))]
    assert found == {(p, o, s): (*v, shapley[p, o[s - 1]]) for (p, o, s), v in expected.items()}
    empty = filter_audit.document_failures(docs_df.limit(0))
    assert filter_audit.audit_orders(empty.selectExpr("part", "failed", "true good", "true toxic")).count() == 0


def test_repeated_and_missing_ids(spark):
    docs = spark.createDataFrame([(1, "a", "s"), (1, "a", "s"), (None, "a", "s"), (None, "b", None)], "doc_id long, text string, source string")
    found = sorted(filter_audit.document_failures(docs).collect(), key=str)
    assert [(r["doc_id"], r["part"], r["failed"] >> 4) for r in found] == [(1, "s", 0), (1, "s", 0), (None, "", 0), (None, "s", 1)]

"""Personal data on texts and numbers made up for the tests."""

import random
import re

from roadlens.llm import personal_data

#: The rules as plain expressions, which may take long on long texts.
PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_spans(text):
    found = {}
    for kind, rule in PLAIN.items():
        found[kind] = []
        for match in re.finditer(rule, text):
            digits = re.sub("[^0-9]", "", match[0])
            doubled = "".join(str(int(d) * (1 + i % 2)) if int(d) * (1 + i % 2) < 10 else str(int(d) * 2 - 9) for i, d in enumerate(reversed(digits)))
            if {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in match[0].split(".")),
                "card": 13 <= len(digits) <= 19 and sum(map(int, doubled)) % 10 == 0, "phone": 9 <= len(digits) <= 15}[kind]:
                found[kind].append(match.span())
    return found


def test_rules_equal_plain_expressions():
    rng = random.Random(1)
    parts = ["4111 1111 1111 1111", "1.2.3.4", "+1 (555) 123-4567", "a@b.c", "@", ".", "-", " ", "+", "(", "x", "é", "9", "300.1.1.1", "0", "é@x.y"]
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 9)))
        assert personal_data.rule_spans(text) == plain_spans(text), text


def test_long_runs_take_little_time():
    for piece in ("1", "a", "(", "+", "1.", "a@", " 1", "+1(", "@a.", "0"):
        text = piece * (400_000 // len(piece))
        found = personal_data.rule_spans(text)
        list(personal_data.candidates(text, sorted(found["email"]), 7))


def card(rng):
    digits = "4" + "".join(rng.choices("0123456789", k=14))
    return next(digits + d for d in "0123456789" if personal_data.passes_checksum(digits + d))


def test_patterns_find_what_the_rules_miss(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    phone = lambda: f"+1 ({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}"
    texts = [f"{word()} {make()} {word()}" for make in (phone, lambda: card(rng)) for _ in range(60)]
    texts += [f"tel: {phone()} {word()}" for _ in range(30)]
    pair = f"{card(rng)} {card(rng)}"
    odd = {1000: f"see {pair} end", 1001: f"{phone()} {card(rng)}", 1002: "tel: 555-0199 now", 1003: "order 4111111111111112 of 2024-01-15",
           1004: None, 1005: "", 1006: "555-0199"}
    docs = spark.createDataFrame([*enumerate(texts), *odd.items()], "doc_id long, text string").selectExpr("*", "1 as kind", "2 as row")
    found = {r["doc_id"]: r for r in personal_data.find_personal_data(docs).collect()}
    spans = {i: [tuple(s) for s in r["spans"]] for i, r in found.items()}
    assert len(found) == len(texts) + len(odd) and all(len(spans[i]) == 1 == len(found[i]["base"]) for i in range(len(texts)))
    assert spans[1000] == [("card", 4, 20), ("card", 21, 37)] and not found[1000]["base"]
    assert spans[1001] == [("card", 18, 34), ("phone", 0, 17)]
    assert spans[1002] == [("phone", 5, 13)]
    assert [spans[i] for i in (1003, 1004, 1005, 1006)] == [[], [], [], [("phone", 0, 8)]]
    assert personal_data.find_personal_data(docs.limit(0)).count() == 0

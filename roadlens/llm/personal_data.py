"""Personal data in texts: fixed rules give seeds, patterns learned from them find the rest.

Rules find e-mail addresses, IP addresses, payment cards and phone numbers. They miss
what doesn't stand alone, such as two card numbers in a row, or is written in a way
that they don't know. So every other number-like string is a candidate. It is tied
to patterns: its own shape, and the word before or after it. Patterns that mostly go with
seeds of one kind are trusted, candidates with trusted patterns count as seeds in the next
round, and what is trusted in the end is personal data too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm.staging import staged

KINDS = ("email", "ip", "card", "phone")

#: The part of an address from its @ on; what stands before it is taken from the text in front.
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
# A number starts where no digit stands before it: later starts in the same run of digits can't do better.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Runs of what numbers are written with; candidates are up to three neighbouring words of a run.
NUMBERS = re.compile(r"(?<![+(])[+(]*+[0-9][0-9 ().+-]*+")
CANDIDATE_WORDS, CONTEXT_CHARS = 3, 40


@dataclass(frozen=True)
class Bootstrap:
    """``min_trust``: share of a pattern's strings that must be of one kind, where ``doubt`` strings of
    no kind are added to all. ``min_digits``: fewer digits identify nobody. ``rounds`` of scoring."""

    min_trust: float = 0.9
    doubt: int = 1
    min_digits: int = 7
    rounds: int = 3


def passes_checksum(digits: str) -> bool:
    """Luhn's checksum of a card number."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _at_most_255(digits: str) -> bool:
    digits = digits.lstrip("0")
    return len(digits) < 4 and int(digits or 0) < 256


def possible_kinds(value: str) -> list[str]:
    """Kinds that a number-like string can be by its digits alone."""
    digits = _digits(value)
    return ((["card"] if 13 <= len(digits) <= 19 and passes_checksum(digits) else [])
            + (["phone"] if len(digits) <= 15 else []))


def rule_spans(text: str) -> dict[str, list[tuple[int, int]]]:
    """What the rules find, by kind: start and end of each match that passes the checks of its kind."""
    emails, last = [], 0
    for match in DOMAIN.finditer(text):
        before = text[last:match.start()]
        local = len(before) - len(before.rstrip(LOCAL))
        if local:
            emails.append((match.start() - local, match.end()))
            last = match.end()
    found = {"email": emails}
    found["ip"] = [m.span() for m in IP.finditer(text) if all(_at_most_255(p) for p in m[0].split("."))]
    found["card"] = [m.span() for m in CARD.finditer(text) if 13 <= len(d := _digits(m[0])) <= 19 and passes_checksum(d)]
    found["phone"] = [m.span() for m in PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return found


def patterns(text: str, start: int, end: int) -> list[str]:
    """Shape of a string (length of each run of digits, and if a long number has a valid checksum) and the words around it."""
    value = text[start:end]
    digits = _digits(value)
    shape = re.sub("[0-9]+", lambda m: str(len(m[0])), value)
    around = text[max(0, start - CONTEXT_CHARS):start].split()[-1:], text[end:end + CONTEXT_CHARS].split()[:1]
    check = " checksum" if len(digits) > 12 and passes_checksum(digits) else ""
    return [f"={shape}{check}", *(f"{mark}{word.lower()}" for mark, side in zip("<>", around) for word in side)]


def candidates(text: str, taken: list[tuple[int, int]], min_digits: int) -> Iterator[tuple[int, int]]:
    """Number-like strings outside the spans ``taken``, which are in order."""
    at = 0
    for run in NUMBERS.finditer(text):
        words = [(run.start() + m.start(), run.start() + m.end()) for m in re.finditer("[^ ]+", run[0])]
        for i, (start, _) in enumerate(words):
            while at < len(taken) and taken[at][1] <= start:
                at += 1
            for _, end in words[i:i + CANDIDATE_WORDS]:
                end -= len(text[start:end]) - len(text[start:end].rstrip(".-+("))
                free = at == len(taken) or end <= taken[at][0]
                if free and len(_digits(text[start:end])) >= min_digits and not _inside_word(text, start, end):
                    yield start, end


def _inside_word(text: str, start: int, end: int) -> bool:
    return text[start - 1:start].isalnum() or text[end:end + 1].isalnum()


def read_texts(docs: DataFrame, min_digits: int) -> DataFrame:
    """``row``, ``doc_id`` and ``found`` per document: spans with their kind, value and patterns.

    A candidate has no ``kind`` but those that it ``could`` be.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column(1).to_pylist():
                text, own = text or "", []
                rules = rule_spans(text)
                for kind, spans in rules.items():
                    own += [(kind, s, e, text[s:e], patterns(text, s, e), []) for s, e in spans]
                taken = sorted(span for spans in rules.values() for span in spans)
                own += [(None, s, e, text[s:e], patterns(text, s, e), possible_kinds(text[s:e]))
                        for s, e in candidates(text, taken, min_digits)]
                found.append([dict(zip(("kind", "start", "end", "value", "patterns", "could"), x)) for x in own])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, span)], ["doc_id", "found"])

    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("value", pa.string()),
                               ("patterns", pa.list_(pa.string())), ("could", pa.list_(pa.string()))]))
    read = docs.select("doc_id", "text").mapInArrow(
        rows, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
              "found array<struct<kind: string, start: long, end: long, value: string, patterns: array<string>, could: array<string>>>")
    return staged(read.withColumn("row", F.monotonically_increasing_id()), "personal-data")


def trusted_values(strings: DataFrame, rules: Bootstrap = Bootstrap()) -> DataFrame:
    """``value`` and ``kind`` of the candidates that patterns of the seeds single out.

    ``strings`` has ``value``, ``kind`` (null for candidates), ``patterns`` and ``could``. Each different string
    counts once per pattern, so copies of a text add no weight.
    """
    links = staged(strings.select("value", "kind", "could", F.explode("patterns").alias("pattern"))
                   .groupBy("value", "pattern").agg(F.max("kind").alias("kind"), F.max("could").alias("could")), "pattern-links")
    known = links
    for _ in range(rules.rounds):
        counts = known.groupBy("pattern", "kind").agg(F.count("*").alias("n"))
        trust = (counts.groupBy("pattern")
                 .agg(F.sum("n").alias("all"), F.max(F.when(F.col("kind").isNotNull(), F.struct("n", "kind"))).alias("top"))
                 .where(F.col("top.n") >= rules.min_trust * (F.col("all") + rules.doubt))
                 .select("pattern", (F.col("top.n") / (F.col("all") + rules.doubt)).alias("trust"), F.col("top.kind").alias("guess")))
        found = (links.where("kind is null").join(trust, "pattern").where("array_contains(could, guess)").groupBy("value")
                 .agg(F.max(F.struct("trust", "guess"))["guess"].alias("guess")))
        found = staged(found, "trusted-values")
        known = links.join(found, "value", "left").select("value", "pattern", F.coalesce("kind", "guess").alias("kind"))
    return found.withColumnRenamed("guess", "kind")


def find_personal_data(docs: DataFrame, rules: Bootstrap = Bootstrap()) -> DataFrame:
    """Spans of personal data in every text.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns one row per input row:
    ``doc_id``, ``base`` (what the rules find) and ``spans`` (with what the patterns add), both arrays of
    ``kind``, ``start``, ``end`` in characters, by kind in the order of ``KINDS``, then start. Added spans don't overlap
    others; of those that overlap, the first and longest stays. A null text counts as empty; an empty
    table gives an empty result.
    """
    read = read_texts(docs, rules.min_digits)
    strings = read.select("row", F.explode("found").alias("s")).select("row", "s.*")
    added = (strings.where("kind is null").select("row", "start", "end", "value").join(trusted_values(strings, rules), "value")
             .groupBy("row").agg(F.collect_list(F.struct("kind", "start", "end")).alias("added")))
    base = F.transform(F.filter("found", lambda x: x["kind"].isNotNull()),
                       lambda x: F.struct(*(x[c].alias(c) for c in ("kind", "start", "end"))))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = {kind: i for i, kind in enumerate(KINDS)}
        order = lambda span: (place[span["kind"]], span["start"])
        for batch in batches:
            known = batch.column(1).to_pylist()
            whole = []
            for own, more in zip(known, batch.column(2).to_pylist()):
                spans, reached = list(own), 0
                for span in sorted(more or [], key=lambda s: (s["start"], -s["end"])):
                    if span["start"] >= reached:
                        spans.append(span)
                        reached = span["end"]
                whole.append(sorted(spans, key=order))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([sorted(own, key=order) for own in known], span_list), pa.array(whole, span_list)],
                ["doc_id", "base", "spans"])

    span_list = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    span_type = "array<struct<kind: string, start: long, end: long>>"
    return (read.withColumn("base", base).join(added, "row", "left").select("doc_id", "base", "added").mapInArrow(
        rows, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, base {span_type}, spans {span_type}"))

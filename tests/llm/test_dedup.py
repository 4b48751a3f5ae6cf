"""Deduplication operators against brute force on small rows made up for the tests."""

import hashlib
import random

import numpy as np
import pytest
import xxhash

from roadlens.llm import exact_dedup, fm_index, simhash, suffix_dedup
from roadlens.llm.components import smallest_reachable
from roadlens.llm.repeats import Repeats, repeated_spans

SCHEMA = "doc_id long, text string, kept string, SPANS int"


def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    """Random words with shared passages, copies, repeats within a text, and odd texts."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(2, 6))) for _ in range(300)]
    some = lambda n: " ".join(rng.choices(words, k=n))
    passages = [some(30) for _ in range(4)]
    out = [f"{some(rng.randint(0, 40))} {rng.choice(passages)} {some(rng.randint(0, 40))}" for _ in range(60)]
    out += [out[3], out[3].upper(), out[7] + " end", None, "", "a", "x" * 3000, "x" * 200, f"{passages[0]} {passages[0]}",
            "\x00" * 60 + passages[1], "\n\t ", some(4000)]
    rng.shuffle(out)
    return out


def test_fingerprints_combine():
    rng = random.Random(1)
    data = rng.randbytes(200_000)
    whole = exact_dedup.fingerprint(data)
    for cut in (0, 1, 77_777, len(data)):
        assert exact_dedup.combine(exact_dedup.fingerprint(data[:cut]), exact_dedup.fingerprint(data[cut:])) == whole


@pytest.mark.parametrize("moduli", [exact_dedup.MODULI, (3,)])
def test_exact_groups(spark, texts, moduli):
    """A tiny modulus makes different texts share fingerprints; the comparison must part them."""
    texts = [*texts, *(f"{i:03d}" for i in range(40))]
    plain = [(t or "").encode().lower() for t in texts]
    found = {r["doc_id"]: r for r in exact_dedup.exact_groups(docs(spark, texts), moduli).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(plain):
        same = [j for j, other in enumerate(plain) if other == text]
        assert (found[i]["keep_id"], found[i]["group_size"], found[i]["kept"]) == (same[-1], len(same), i == same[-1])
        assert found[i]["text_sha256"] == hashlib.sha256(text).hexdigest()


def test_simhash_groups(spark, texts):
    def bits(text):
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    found = {r["doc_id"]: r for r in simhash.near_duplicates(docs(spark, texts), max_bits=8).collect()}
    prints = [bits(t) for t in texts]
    assert [found[i]["bits"] % (1 << 64) for i in range(len(texts))] == prints
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 8) for a in prints]
    assert [found[i]["component_id"] for i in range(len(texts))] == group


@pytest.mark.parametrize("max_bits", [1, 3, 5])
def test_every_near_pair_is_found(spark, max_bits):
    rng = random.Random(max_bits)
    base = [rng.getrandbits(64) for _ in range(40)]
    values = {v ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 6))) for v in base for _ in range(12)}
    signed = [v - (1 << 64) if v >> 63 else v for v in sorted(values)]
    found = simhash.near_pairs(spark.createDataFrame(list(enumerate(signed)), "id long, bits long"), max_bits).collect()
    expected = {(i, j) for i, a in enumerate(sorted(values)) for j, b in enumerate(sorted(values))
                if i < j and (a ^ b).bit_count() <= max_bits}
    assert {tuple(sorted(r)) for r in found} == expected


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(200)] + [(500, 400), (400, 500), (7, 7)], "a long, b long")
    found = {r["node"]: r["smallest"] for r in smallest_reachable(links).collect()}
    assert found == {i: 0 for i in range(1, 201)} | {500: 400}


def repeated(sequences, window, across):
    first, out = {}, []
    for i, sequence in enumerate(sequences):
        gone = np.zeros(len(sequence), bool)
        for at in range(len(sequence) - window + 1):
            seen = first.setdefault(tuple(sequence[at:at + window]), (i, at))
            gone[at:at + window] |= seen[0] < i or (not across and seen < (i, at))
        out.append(gone)
    return out


def test_repeated_strings(spark, texts):
    data = [(t or "").encode() for t in texts]
    found = {r["doc_id"]: r for r in suffix_dedup.drop_repeated_strings(docs(spark, texts)).collect()}
    for i, gone in enumerate(repeated(data, 50, True)):
        assert bytes(found[i]["kept"]) == bytes(b for b, g in zip(data[i], gone) if not g)
        assert found[i]["n_spans"] == sum(g and not h for g, h in zip(gone, [False, *gone]))


def test_repeated_passages(spark, texts):
    words = [(t or "").encode().split() for t in texts]
    found = {r["doc_id"]: r for r in fm_index.drop_repeated_passages(docs(spark, texts)).collect()}
    for i, gone in enumerate(repeated(words, 20, False)):
        assert found[i]["kept"].encode() == b" ".join(w for w, g in zip(words[i], gone) if not g)


def few_at_once(resolve, most):
    """``resolve``, but failing if it gets more than ``most`` rows."""
    def limited(rows, *rest):
        assert len(rows) <= most, f"{len(rows)} rows in one index"
        return resolve(rows, *rest)
    return limited


@pytest.mark.parametrize("across", [True, False])
def test_a_passage_in_many_surroundings_is_compared_in_small_parts(spark, across):
    rng = random.Random(9)
    some = lambda n: " ".join(rng.choice("abcdefgh") * rng.randint(1, 2) for _ in range(n))
    passage = some(40)
    texts = [f"{some(30)} {passage} {some(30)}" for _ in range(800)]
    if across:
        read, window, gram, resolve, kind = suffix_dedup.text_bytes, 50, 24, suffix_dedup.repeated_in_later_documents, "u1"
    else:
        read, window, gram, resolve, kind = fm_index.word_hashes, 20, 12, fm_index.repeated_earlier, "<u8"
    spec = Repeats(read, window, gram, across, few_at_once(resolve, 400), kind, most_rows=100)
    found = {r["doc_id"]: r["spans"] or [] for r in repeated_spans(docs(spark, texts), spec).collect()}
    for i, gone in enumerate(repeated([read(t).tolist() for t in texts], window, across)):
        own = np.zeros(len(gone), bool)
        for start, stop in found[i]:
            own[max(0, start):stop] = True
        assert own.tolist() == gone.tolist()


def test_maximal_repeats_list_all_places():
    texts = np.array([list(b"xabcdy"), list(b"zabcdw"), list(b"qqabc\0")], np.uint8)
    found = {(n, frozenset(zip(r.tolist(), s.tolist()))) for n, r, s in suffix_dedup.maximal_repeats(texts, 3)}
    assert found == {(4, frozenset({(0, 1), (1, 1)})), (3, frozenset({(0, 1), (1, 1), (2, 2)}))}


@pytest.mark.parametrize("operator", [exact_dedup.exact_groups, simhash.near_duplicates,
                                      suffix_dedup.drop_repeated_strings, fm_index.drop_repeated_passages])
def test_empty_table_and_null_ids(spark, operator):
    assert operator(docs(spark, [])).count() == 0
    rows = spark.createDataFrame([(None, "a b c d e"), (None, None), (1, "a b c d e"), (1, "a b c d e")], "doc_id long, text string")
    assert operator(rows).count() == 4

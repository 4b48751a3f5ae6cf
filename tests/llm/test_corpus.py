"""Mixing, sharding, language, tokens, extraction and search on small rows made up for the tests."""

import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from roadlens.llm import bpe, extraction, language, mixing, sharding, topk


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(2)
    data = [(i, " ".join(["word"] * rng.randint(0, 60)), rng.choice(["en", None]), rng.choice(["a", "b", "b", "b", None]), 0)
            for i in range(3000)]
    data += [(3000, None, None, "a", 0), (3001, "", "en", "empty", 0), *[(4000 + i, "copy " * 50, "en", "a", 0) for i in range(30)]]
    return spark.createDataFrame(data, "doc_id long, text string, lang string, source string, shard int")


def test_mix_meets_targets_and_repeats(rows):
    found = mixing.mix(rows).toPandas().sort_values("doc_id")
    assert len(found) == rows.count() and found["copies"].between(0, 3).all()
    taken = (found["size"] * found["copies"]).groupby(found["source"], dropna=False).sum()
    target = found.groupby("source", dropna=False)["target"].first()
    assert (abs(taken - target) <= found["size"].max()).all()
    assert target.sum() == pytest.approx(found["size"].sum())
    again = mixing.mix(rows.repartition(5)).toPandas().sort_values("doc_id")
    assert again["copies"].tolist() == found["copies"].tolist()


def test_targets_equal_a_plain_calculation_and_small_sources_meet_them(spark):
    rng = random.Random(7)
    sources = [f"s{i}" for i in range(7)] + [None, "tiny"]
    data = [(i, "w " * int(rng.lognormvariate(5, 1)), rng.choice(sources[:8])) for i in range(400)] + [(900, "w w w", "tiny"), (901, None, "tiny")]
    found = mixing.mix(spark.createDataFrame(data, "doc_id long, text string, source string")).toPandas()
    size = {s: sum(len((t or "").split()) for _, t, own in data if own == s) for s in sources}
    weight = {s: i % 3 + 1 for i, s in enumerate(sorted(sources[:7]) + ["tiny", None])}
    target, full = {}, set()
    while True:  # share the rest by weight until no source is above three times its size
        rest = sum(size.values()) - sum(3 * size[s] for s in full)
        target = {s: 3 * size[s] if s in full else rest * weight[s] / sum(w for o, w in weight.items() if o not in full) for s in sources}
        above = {s for s in sources if target[s] > 3 * size[s]}
        if not above:
            break
        full |= above
    for source in sources:
        rows = found[found["source"].isna()] if source is None else found[found["source"] == source]
        assert rows["target"].tolist() == pytest.approx([target[source]] * len(rows))
        assert (rows["size"] * rows["copies"]).sum() == pytest.approx(target[source], rel=0.01)


def test_flight_keeps_both_totals():
    rng = np.random.default_rng(0)
    sizes, chances = rng.integers(1, 50, 500).astype(float), np.full(500, 0.3)
    out = mixing.flight(sizes, chances, rng)
    assert ((out > 0) & (out < 1)).sum() <= 2
    assert out.sum() == pytest.approx(150) and (out * sizes).sum() == pytest.approx((chances * sizes).sum())


@pytest.mark.parametrize("dims,bits", [(2, 3), (3, 2)])
def test_hilbert_neighbours_touch(spark, dims, bits):
    from pyspark.sql import functions as F
    cells = spark.range(1 << dims * bits).select(*(
        F.shiftright("id", bits * d).bitwiseAND((1 << bits) - 1).cast("int").alias(f"x{d}") for d in range(dims)))
    order = cells.select("*", sharding.hilbert_index([F.col(f"x{d}") for d in range(dims)], bits).alias("at")).orderBy("at").collect()
    assert [r["at"] for r in order] == list(range(1 << dims * bits))
    assert all(sum(abs(a[d] - b[d]) for d in range(dims)) == 1 for a, b in zip(order, order[1:]))


def test_shards_are_even_and_keep_copies_together(rows):
    found = sharding.shard_by_curve(rows, shards=5).toPandas()
    texts = {r["doc_id"]: r["text"] or "" for r in rows.collect()}
    assert len(found) == len(texts)
    for doc, size, crc in zip(found["doc_id"], found["size"], found["text_crc32"]):
        assert (size, crc) == (len(texts[doc]) + 8, zlib.crc32(texts[doc].encode()))
    bytes_ = found.groupby("shard")["size"].sum()
    assert len(bytes_) == 5 and bytes_.max() - bytes_.min() < 0.5 * bytes_.mean()
    for _, shard in found.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))
    assert found[found["doc_id"] >= 4000]["shard"].nunique() == 1


def test_sources_with_long_common_names_part(spark):
    """Each shard holds one source, though the names differ in their last letter only."""
    docs = spark.createDataFrame([(i, f"text {i:04d}", "en", f"common_crawl_{i % 4}") for i in range(2000)],
                                 "doc_id long, text string, lang string, source string")
    found = sharding.shard_by_curve(docs, shards=4).toPandas()
    held = (found["doc_id"] % 4).groupby(found["shard"]).nunique()
    assert held.tolist() == [1] * 4


def test_language_of_held_out_texts(spark):
    rng = random.Random(4)
    words = {"aa": ["thing", "other", "with", "from"], "bb": ["über", "nicht", "schon", "auch"], "cc": ["что", "это", "как", "они"]}
    data = [(i, " ".join(rng.choices(words[lang], k=12)), lang) for i, lang in enumerate(list(words) * 40)]
    learned = language.learn_prototypes(spark.createDataFrame(data, "doc_id long, text string, lang string"))
    odd = [(1000, None, "aa"), (1001, "12 !?", "aa"), (1002, "", None)]
    found = {r["doc_id"]: r for r in language.identify(
        spark.createDataFrame(data + odd, "doc_id long, text string, lang string"), learned).collect()}
    assert all(found[i]["lang_pred"] == lang and 0 < found[i]["score"] <= 1 for i, _, lang in data)
    assert all(found[i]["lang_pred"] == "und" and found[i]["score"] == 0 for i, _, _ in odd)


def test_tokens_equal_the_library(spark):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, rng = Tokenizer.from_file(path), random.Random(6)
    library.no_truncation()
    library.no_padding()
    alphabet = "abcdefghij   ABC'strve019\n\t éßñ中文😀́#$%&\x00"
    texts = ["".join(rng.choices(alphabet, k=rng.randint(0, 80))) for _ in range(400)]
    texts += ["", "a<|endoftext|>b", "<|endoftext|><|endoftext|>", "  \n\n  x", "aaaaaaaaaaaa" * 300, "$$$$" * 99, "don't we'll"]
    docs = spark.createDataFrame([*enumerate(texts), (9999, None)], "doc_id long, text string")
    encoded = bpe.encode_texts(docs, path)
    ids = {r["doc_id"]: r["ids"] for r in encoded.collect()}
    assert [ids[i] for i in range(len(texts))] == [library.encode(t, add_special_tokens=False).ids for t in texts]
    assert ids[9999] == []
    back = {r["doc_id"]: r["text"] for r in bpe.decode_ids(encoded, path).collect()}
    assert [back[i] for i in range(len(texts))] == texts


def test_main_text_of_unseen_layouts(spark):
    page = """<html><head><title>T</title></head><body><div class="menu"><a>Home</a></div><div class="sidebar"><p>Top posts</p></div>
      <article><h1>Tea &amp; cake</h1><p>Boil   the <b>water</b><br>first.<p>Wait.<div class="ad">Buy cups</div><script>x</script></article>
      <div class="comments"><p>Nice recipe, I will try it.</p></div><form><label>Mail</label></form><footer>(c)</footer></body>"""
    rows = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "<![x" + "<div>" * 5000)],
                                 "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in extraction.extract_pages(rows).collect()}
    assert found == {1: "Tea & cake\nBoil the water first.\nWait.", 2: "", 3: "", 4: ""}


#: Layouts that no page of the training set has. Main text is marked with ``main``, all else is not; the texts are made up.
UNSEEN_LAYOUTS = (
    """<body><table width="100%"><tr><td colspan="2"><a>Home</a> | <a>Forum</a> | <a>Help</a></td></tr><tr><td><a>Old</a><br><a>New</a></td>
      <td><font><h2 main>Mending a clock</h2><p main>Take the hands off first, and note how they stood.</p><p main>Then lift the plate.</p></font></td></tr>
      <tr><td><form><label>Search the site</label></form></td></tr></table>""",
    """<body><div class="wrap"><div class="col"><div><a>Start</a> <a>Shop</a> <a>Team</a></div></div><div class="col"><div main>The ferry left at six with
      forty people on board, and nobody spoke until the coast was gone.</div><div class="promo-box"><p>Book your cruise now and save half of the price.</p></div>
      <div main>At nine the captain came down and told us that we would be late.</div><div class="newsletter"><p>Get our letter every week. It is free.</p></div>
      <div id="disqus_thread"><div><p>I was on that ferry too, and it was very cold.</p></div><div><p>We were four hours late in the end.</p></div></div></div></div>""",
    """<body><div id="masthead" class="site-header"><a>The Paper</a></div><section><header><h1 main>Frost in May</h1></header><p main>Growers lit fires between the
      rows of trees last night.</p><ul class="share-links"><li><a>Mail</a></li><li><a>Print</a></li></ul><blockquote main>We saved half of it, said one of them.</blockquote>
      <p main>More frost is due on Sunday, and wood is short.</p></section><section class="user-reviews"><p>Good report, thank you.</p><p>My trees are lost.</p></section>
      <div class="gdpr-overlay"><p>This page stores data on your device. Do you agree?</p></div>""",
)


def test_words_of_unseen_layouts():
    wanted = found = right = 0
    for html in UNSEEN_LAYOUTS:
        page = extraction.Page(html)
        main = Counter(w for at, text in page.pieces if "main" in page.elements[at].attributes for w in text.split())
        text = Counter(extraction.main_text(html.replace(" main>", ">")).split())
        wanted, found, right = wanted + main.total(), found + text.total(), right + (main & text).total()
    assert right / wanted >= 0.9 and right / found >= 0.9


@pytest.mark.parametrize("html,text", [
    ("Boil the water first.", "Boil the water first."),
    ("long text " * 40, " ".join(["long text"] * 40)),
    ("<b>Tea</b> is <i>hot</i>.<br>Wait.", "Tea is hot. Wait."),
    ("Before <script>x()</script> it", "Before it"),
    ("Top line<div class='menu'><a>Home</a></div>last line", "Top line\nlast line"),
])
def test_text_outside_every_element_stays(html, text):
    assert extraction.main_text(html) == text


def test_marginals_equal_enumeration():
    model = extraction.TreeModel({"a": 1.2, "b": -0.7, "c": 0.3}, (0.2, 0.8))
    parents, features = [-1, 0, 1, 1, 2, 0], [[], ["a"], ["b"], ["a", "c"], ["c"], ["b"]]
    total, on = 0.0, np.zeros(6)
    for k in range(32):
        state = [0, *(k >> i & 1 for i in range(5))]
        weight = 1.0
        for i in range(1, 6):
            p = model.content_below[state[parents[i]]]
            weight *= (p if state[i] else 1 - p) * np.exp(state[i] * sum(model.evidence[f] for f in features[i]))
        total += weight
        on += weight * np.array(state)
    assert model.marginals(parents, features) == pytest.approx((on / total).tolist())


def test_top_matches_equal_brute_force(spark):
    rng = np.random.default_rng(8)
    data = rng.normal(size=(700, 6)).round(1)
    data[100:140] = data[0]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(data)]
    odd = [(900, None, 0), (901, [1.0, None] + [0.0] * 4, 0), (902, [float("nan")] * 6, 0), (903, [0.0] * 6, 0)]
    vectors = topk.usable_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, rank int"))
    found = topk.top_matches(vectors, vectors.where("vec_id % 50 = 0 or vec_id = 903"), k=5).collect()
    whole = np.floor(np.vstack([data, np.zeros(6)]) * 256).astype(int)
    ids = [*range(700), 903]
    for query in [*range(0, 700, 50), 903]:
        scores = whole @ whole[ids.index(query)]
        best = sorted((-s, i) for s, i in zip(scores.tolist(), ids) if i != query)[:5]
        assert sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == query) == [
            (n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert topk.top_matches(vectors.limit(0), vectors.limit(0)).count() == 0


def test_a_repeated_query_keeps_all_its_matches(spark):
    vectors = spark.createDataFrame([(i, [i, 1]) for i in range(10)], "vec_id long, v array<long>")
    queries = spark.createDataFrame([(50, [1, 0])] * 3 + [(50, [-1, 0])], "vec_id long, v array<long>")
    found = topk.top_matches(vectors, queries, k=3).collect()
    assert sorted((r["rank"], r["vec_id"]) for r in found) == [(1, 0), (1, 9), (2, 1), (2, 8), (3, 2), (3, 7)]

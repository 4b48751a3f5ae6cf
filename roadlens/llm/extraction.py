"""Main text of web pages by a graphical model over the page's element tree.

Each element is content or not. What it looks like (tag, text of its own, share of links,
names in its class, id and role and in those around it) speaks for one or the other, and so does
the state of its parent. Messages passed up the tree and down again give every element's
probability under the whole page. The model counts its tables on labelled pages.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from roadlens.llm.labelled_pages import PAGES, composed_pages

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section summary
    table tbody td tfoot th thead title tr ul""".split())
#: Never shown as text.
HIDDEN = frozenset("head iframe noscript script style svg template title".split())
#: Open elements that a new one ends, and the elements that stop the search for them.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}),
        "option": ({"option"}, {"select"})}
#: Block elements that may stand in a paragraph's place, and so end it.
AFTER_P = BLOCKS - {"body", "head", "html", "title", "option", "td", "th", "tr", "tbody", "thead", "tfoot", "legend"}
#: Elements that stand within a line of text.
INLINE = frozenset("a abbr b cite code em i kbd mark q s small span strong sub sup u".split())
#: Tag of the element that text outside every element gets.
BARE = "#text"
#: Feature of bare text in a fragment, which counts as cut out of content.
CUT_OUT = "cut out"
NAMES = re.compile(r"[a-z]+")
#: Names that tell where an element stands, not what it is.
LAYOUT_NAMES = frozenset("center col cols column columns container full grid inner layout left outer page right row site width wrap wrapper".split())
#: Tags that say as much as a name.
TELLING = frozenset("aside footer form menu nav".split())


class Element(NamedTuple):
    parent: int
    tag: str
    attributes: dict[str, str | None]


class Page(HTMLParser):
    """Elements in page order (parents first) and pieces of text with their element.

    A piece without text marks where a block starts or ends.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.elements = [Element(-1, "", {})]
        self.pieces: list[tuple[int, str]] = []
        self.open = [0]
        self.counts = Counter({"": 1})
        self.feed(html)
        self.close()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i, report)

    def _end(self, tags: set[str], stop: set[str]) -> None:
        """Close the innermost open element of ``tags``, unless one of ``stop`` is inside it."""
        if not any(self.counts[t] for t in tags):
            return
        for at in range(len(self.open) - 1, 0, -1):
            tag = self.elements[self.open[at]].tag
            if tag in tags:
                closed = [self.elements[i].tag for i in self.open[at:]]
                self.counts.subtract(closed)
                del self.open[at:]
                if not BLOCKS.isdisjoint(closed):
                    self.pieces.append((0, ""))
                return
            if tag in stop:
                return

    def _open(self, tag: str, attributes: dict[str, str | None]) -> None:
        self.elements.append(Element(self.open[-1], tag, attributes))
        self.open.append(len(self.elements) - 1)
        self.counts[tag] += 1

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in INLINE and len(self.open) == 1:
            self._open(BARE, {})
        elif tag not in INLINE | VOID and self.elements[self.open[-1]].tag == BARE:
            self._end({BARE}, set())
        if tag in AFTER_P:
            self._end({"p"}, {"table", "button"})
        if tag in ENDS:
            self._end(*ENDS[tag])
        if tag in BLOCKS:
            self.pieces.append((0, ""))
        elif tag == "br":
            self.pieces.append((self.open[-1], " "))
        if tag not in VOID:
            self._open(tag, dict(attrs))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.pieces.append((0, ""))
        self._end({tag}, {"table"} if tag not in ("table", "body", "html") and self.counts["table"] and tag in ENDS else set())

    def handle_data(self, data: str) -> None:
        if len(self.open) == 1 and data.strip():
            self._open(BARE, {})
        self.pieces.append((self.open[-1], data))

    def features(self) -> list[list[str]]:
        """What each element looks like."""
        own, line = [0] * len(self.elements), []  # text in a line belongs to the element that holds the line
        for i, (parent, tag, _) in enumerate(self.elements):
            line.append(line[parent] if tag in INLINE else i)
        for element, text in self.pieces:
            own[line[element]] += len(text.strip())
        held, linked, inside = own[:], [0] * len(own), [False] * len(own)
        for i, (parent, tag, _) in enumerate(self.elements):
            inside[i] = tag == "a" or inside[parent]
        for element, text in self.pieces:
            linked[line[element]] += len(text.strip()) * inside[element]
        plain = [n - part for n, part in zip(own, linked)]
        for i in range(len(own) - 1, 0, -1):
            parent = self.elements[i].parent
            held[parent] += held[i]
            linked[parent] += linked[i]
        links = ["" if not n else f"links {3 * part // n}" for n, part in zip(held, linked)]
        named: list[set[str]] = []  # names of an element, or of the closest one around it that has any
        out, fragment = [], not any(e.tag in ("html", "body") for e in self.elements)
        for i, ((parent, tag, attributes), length) in enumerate(zip(self.elements, plain)):
            if line[i] != i:
                links[i], length = links[line[i]], plain[line[i]]

            names = set(NAMES.findall(" ".join(attributes.get(k) or "" for k in ("class", "id", "role")).lower())) - LAYOUT_NAMES
            around = named[parent] if parent >= 0 else set()
            named.append(names | ({tag} & TELLING) or around)
            out.append([f"tag {tag}{' with text' if length else ''}", *filter(None, [links[i]]), f"text {min(length, 160) // 40 if length else -1}",
                        *(f"name {n}" for n in sorted(names)), *(f"in {n}" for n in sorted(around)), *(["text without names"] if length and not names | around else []), *([CUT_OUT] if fragment and tag == BARE else [])])
        return out


class TreeModel(NamedTuple):
    """Evidence of each feature as a log ratio, and the chance to be content under each kind of parent."""

    evidence: dict[str, float]
    content_below: tuple[float, float]

    def marginals(self, parents: list[int], features: list[list[str]]) -> list[float]:
        """Probability of content for each element; sum-product, first up the tree, then down."""
        (p0, p1), n = self.content_below, len(parents)
        own = [max(-30.0, min(30.0, sum(self.evidence.get(f, 0.0) for f in fs))) for fs in features]
        up = [0.0] * n
        below = own[:]  # log odds from an element's looks and all under it
        for i in range(n - 1, 0, -1):
            odds = math.exp(max(-60.0, min(60.0, below[i])))
            up[i] = math.log((1 - p1 + p1 * odds) / (1 - p0 + p0 * odds))
            below[parents[i]] += up[i]
        out = [0.0] * n  # the root is the page itself; its text has an element of its own
        for i in range(1, n):
            parent = 1.0 if CUT_OUT in features[i] else out[parents[i]]
            if 0 < parent < 1:  # without what the element itself sent up
                odds = parent / (1 - parent) * math.exp(-up[i])
                parent = odds / (1 + odds)
            prior = parent * p1 + (1 - parent) * p0
            odds = prior / (1 - prior) * math.exp(max(-60.0, min(60.0, below[i])))
            out[i] = odds / (1 + odds)
        return out


def train(pages: Iterable[str], smoothing: float = 0.05) -> TreeModel:
    """Count a model's tables on pages whose elements carry ``data-main`` and ``data-off``."""
    seen, total, below = (Counter(), Counter()), [0, 0], [[1.0, 1.0], [1.0, 1.0]]
    for html in pages:
        page, labels = Page(html), [0]
        for element in page.elements[1:]:
            label = (0 if "data-off" in element.attributes else
                     1 if "data-main" in element.attributes else labels[element.parent])
            below[labels[element.parent]][label] += 1
            labels.append(label)
        for label, features in zip(labels[1:], page.features()[1:]):
            total[label] += 1
            seen[label].update(features)
    rate = lambda label, f: (seen[label][f] + smoothing) / (total[label] + 2 * smoothing)
    return TreeModel({f: math.log(rate(1, f) / rate(0, f)) for f in sorted({*seen[0], *seen[1]})},
                     tuple(b[1] / sum(b) for b in below))


@lru_cache(maxsize=1)
def default_model() -> TreeModel:
    return train([*PAGES, *composed_pages()])


def main_text(html: str | None, model: TreeModel | None = None) -> str:
    """Main text of a page: its content blocks in page order, one a line.

    White space in a block becomes one space. A null or empty page has none.
    """
    if not html:
        return ""
    page = Page(html)
    parents = [e.parent for e in page.elements]
    shown = [True] * len(parents)
    for i, element in enumerate(page.elements[1:], 1):
        shown[i] = shown[element.parent] and element.tag not in HIDDEN
    chances = (model or default_model()).marginals(parents, page.features())
    blocks, block = [], []
    for element, text in [*page.pieces, (0, "")]:
        if text:
            if shown[element] and chances[element] > 0.5:
                block.append(text)
        elif block:
            blocks.append(" ".join("".join(block).split()))
            block = []
    return "\n".join(filter(None, blocks))


def extract_pages(pages: DataFrame, model: TreeModel | None = None) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every page; takes these columns' names and ``html`` alone.

    A page without main text gets an empty one. Repeated rows are read alike.
    """
    trained = model or default_model()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([main_text(h.as_py(), trained) for h in batch.column(2)], pa.string())],
                ["page_id", "url", "text"])

    return pages.select("page_id", "url", "html").mapInArrow(
        rows, f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string")

"""Main text of web pages: the article without what surrounds it, by a minimum cut.

A page is read into blocks of text, in page order. A block ends where a block-level element
starts or ends. Scripts, styles, controls and hidden elements give no text.

1. Each block gets a score for being content: log odds from a logistic regression over its
   length, its share of links and its punctuation, plus what the markup declares (``nav``,
   ``article``, class names such as ``sidebar``). Scores are the capacities of the edges from
   and to the terminals.
2. Neighbouring blocks, and successive blocks of one parent element, are tied by edges that
   are stronger the closer they are in the document tree.
3. The minimum cut between the terminals separates content from the rest: a short line
   between paragraphs stays, a long teaser among links goes.

The regression learns from blocks whose markup is explicit, in a sample of about
``SAMPLE_PAGES`` pages. It starts from stated coefficients and only moves away from them as far
as the examples tell, so it also works with few examples or none. Every page is then read
whole. A null or empty page has an empty text; repeated pages are each reported.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE_PAGES = 2_000

# Elements that run within a line of text; all others but those below end a block.
_INLINE = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp
    small span strike strong sub sup time tt u var""".split()
)
# Elements without an end tag that hold nothing.
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose text isn't shown as text.
_SILENT = frozenset(
    """audio button canvas datalist head iframe math noscript object optgroup option script select style svg template
    textarea title video""".split()
)
# Elements that a new one of the same group ends, if it isn't nested in one of the others.
_SIBLINGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
}
# What markup says about the text inside: elements, and words or beginnings of words in class, id and role.
_AROUND_TAGS = frozenset("aside dialog footer menu nav".split())
_CONTENT_TAGS = frozenset("article main".split())
_AROUND_WORDS = frozenset("ad ads aside legal nav pager search share social tags toolbar".split())
_AROUND_STEMS = tuple(
    """advert breadcrumb consent contentinfo cookie copyright disclaimer footer login menu modal navbar navig newsletter
    notice notif pagina popup promo recommend related sharing sidebar signup sponsor subscri widget""".split()
)
_COMMENT_STEMS = ("comment", "disqus", "respond")
_HEADER_STEMS = ("header", "banner", "masthead")
_CONTENT_WORDS = frozenset("article content entry main post story".split())

# Inside of an element for surroundings, a name for them, nothing telling, a name for content, an element for content.
AROUND, HINTED, OPEN, NAMED, CONTENT = "around", "hinted", "open", "named", "content"

# Log odds that markup adds, and the strongest that the text alone gives.
_DECLARED = {AROUND: -8.0, HINTED: -8.0, OPEN: 0.0, NAMED: 2.0, CONTENT: 8.0}
_FROM_TEXT = 3.0
# Weight of the tie between neighbours under one parent, and of that between successive blocks of one parent.
_NEIGHBOUR = 1.5
_SIBLING = 0.5
# Capacities are whole numbers, in thousandths.
_UNIT = 1000

# Coefficients before any example, and how firmly they are held: constant, log of characters, share of characters
# in links, ends like a sentence.
_PRIOR = np.array([-2.5, 0.8, -4.0, 1.5])
_PRIOR_WEIGHT = 100.0
_SENTENCE_END = re.compile(r"[.!?…。！？।؟۔።][\"'”’»)\]]*$")


@dataclass
class Block:
    """A block of text: where it is in the document tree, how much of it is links, what its markup declares.

    ``hint`` is the innermost element around it that is named for surroundings, or 0.
    """

    text: str
    path: tuple[int, ...]
    linked: int
    state: str
    hint: int

    def features(self) -> list[float]:
        size = len(self.text)
        return [1.0, float(np.log1p(size)), min(1.0, self.linked / size), float(bool(_SENTENCE_END.search(self.text)))]


@lru_cache(maxsize=10_000)
def _declared(tag: str, names: str, outer: str) -> str:
    """What an element says about its text, given its tag, its class, id and role, and what is said around it."""
    if outer == AROUND or tag in ("html", "body"):
        return outer
    words = re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", names).lower())
    if tag in _AROUND_TAGS or any(w.startswith(_COMMENT_STEMS) for w in words):
        return AROUND
    hinted = any(w in _AROUND_WORDS or w.startswith(_AROUND_STEMS) for w in words)
    if tag in _CONTENT_TAGS:
        return AROUND if hinted else CONTENT
    if outer not in (NAMED, CONTENT) and (tag == "header" or any(w.startswith(_HEADER_STEMS) for w in words)):
        return AROUND if tag == "header" else HINTED
    if hinted or tag == "form" or outer == HINTED:
        return HINTED
    return NAMED if outer == OPEN and any(w in _CONTENT_WORDS for w in words) else outer


@dataclass
class _Element:
    tag: str
    number: int
    state: str
    silent: bool
    hint: int


class PageReader(HTMLParser):
    """Collects the text blocks of one page."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self._open = [_Element("", 0, OPEN, False, 0)]
        self._tags: Counter[str] = Counter()
        self._parts: list[str] = []
        self._links = self._linked = self._elements = 0

    def _end_block(self) -> None:
        text = " ".join("".join(self._parts).split())
        if text:
            path = tuple(e.number for e in self._open[-8:])
            self.blocks.append(Block(text, path, self._linked, self._open[-1].state, self._open[-1].hint))
        self._parts, self._linked = [], 0

    def _close(self, tags: set[str], within: set[str]) -> None:
        """End the innermost open element among ``tags``, unless one of ``within`` lies inside of it."""
        if not any(self._tags[tag] for tag in tags):
            return
        for k in range(len(self._open) - 1, 0, -1):
            if self._open[k].tag in tags:
                for element in self._open[k:]:
                    self._tags[element.tag] -= 1
                del self._open[k:]
                return
            if self._open[k].tag in within:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID:
            if tag == "hr":
                self._end_block()
            self._parts.append(" " if tag == "br" else "")
            return
        if tag in _INLINE:
            self._links += tag == "a"
            return
        outer = self._open[-1]
        if outer.tag == "head" and tag not in _SILENT:
            self._close({"head"}, set())
        if tag not in _SILENT:
            self._end_block()
            self._links = 0
            if self._tags["p"]:
                self._close({"p"}, {"td", "th", "li", "div", "article", "section"})
            if tag in _SIBLINGS:
                self._close(*_SIBLINGS[tag])
        outer, given = self._open[-1], dict(attrs)
        style = (given.get("style") or "").replace(" ", "")
        hidden = "hidden" in given or given.get("aria-hidden") == "true" or "display:none" in style
        names = " ".join(filter(None, (given.get("class"), given.get("id"), given.get("role"))))
        self._elements += 1
        state = _declared(tag, names, outer.state)
        hint = self._elements if _declared(tag, names, OPEN) == HINTED else outer.hint
        self._open.append(_Element(tag, self._elements, state, outer.silent or hidden or tag in _SILENT, hint))
        self._tags[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag in _SILENT:  # a slash ends only these, such as an empty drawing
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in _INLINE:
            self._links = max(0, self._links - (tag == "a"))
            return
        if tag not in _SILENT:
            self._end_block()
        self._close({tag}, set())

    def handle_data(self, data: str) -> None:
        if not self._open[-1].silent:
            self._parts.append(data)
            if self._links:
                self._linked += len(data.strip())

    def close(self) -> None:
        super().close()
        self._end_block()


def page_blocks(html: str | None) -> list[Block]:
    """The text blocks of a page, in page order."""
    reader = PageReader()
    reader.feed(html or "")
    reader.close()
    blocks = reader.blocks
    hinted: Counter[int] = Counter()
    for block in blocks:
        hinted[block.hint] += len(block.text) if block.state == HINTED else 0
    if not any(b.state in (NAMED, CONTENT) for b in blocks):
        # A form or a "with-sidebar" around most of a page says nothing about its text.
        most = {hint for hint, size in hinted.items() if 2 * size > sum(len(b.text) for b in blocks)}
        for block in blocks:
            if block.state == HINTED and block.hint in most:
                block.state = OPEN
    return blocks


@dataclass
class Cut:
    """A graph between two terminals; ``gains`` above 0 tie a node to the source, those below to the sink."""

    gains: list[int]
    edges: list[dict[int, int]] = field(default_factory=list)

    def __post_init__(self) -> None:
        self.edges = self.edges or [{} for _ in self.gains]

    def tie(self, a: int, b: int, weight: int) -> None:
        self.edges[a][b] = self.edges[a].get(b, 0) + weight
        self.edges[b][a] = self.edges[b].get(a, 0) + weight

    def source_side(self) -> list[bool]:
        """Whether each node is on the source's side of a minimum cut."""
        gains, edges = list(self.gains), [dict(e) for e in self.edges]
        side: list[bool | None] = [None] * len(gains)
        # A node tied to a terminal at least as strongly as to all neighbours together is on its side.
        queue = deque(range(len(gains)))
        while queue:
            node = queue.popleft()
            if side[node] is not None or abs(gains[node]) < sum(edges[node].values()) or not gains[node]:
                continue
            side[node] = gains[node] > 0
            for other, weight in edges[node].items():
                gains[other] += weight if side[node] else -weight
                del edges[other][node]
                queue.append(other)
            edges[node] = {}
        self._augment(gains, edges, side)
        # What the source still reaches is on its side.
        reached = deque(k for k, gain in enumerate(gains) if side[k] is None and gain > 0)
        for node in reached:
            side[node] = True
        while reached:
            for other, left in edges[reached.popleft()].items():
                if left > 0 and side[other] is None:
                    side[other] = True
                    reached.append(other)
        return [bool(x) for x in side]

    @staticmethod
    def _augment(gains: list[int], edges: list[dict[int, int]], side: list[bool | None]) -> None:
        """Send flow from nodes with a gain to nodes with a loss along shortest paths, until none is left."""
        undecided = [k for k, x in enumerate(side) if x is None]
        while True:
            level = {k: 0 for k in undecided if gains[k] > 0}
            queue = deque(level)
            while queue:
                node = queue.popleft()
                for other, left in edges[node].items():
                    if left > 0 and other not in level:
                        level[other] = level[node] + 1
                        queue.append(other)
            if not any(gains[k] < 0 for k in level):
                return
            ways = {k: iter(list(edges[k])) for k in level}
            for start in [k for k, depth in level.items() if depth == 0]:
                path = [start]
                while path and gains[start] > 0:
                    node = path[-1]
                    if gains[node] < 0:
                        flow = min(gains[start], -gains[node], *[edges[a][b] for a, b in zip(path, path[1:])])
                        gains[start] -= flow
                        gains[node] += flow
                        full = len(path)
                        for k in range(len(path) - 1, 0, -1):
                            a, b = path[k - 1 : k + 1]
                            edges[a][b] -= flow
                            edges[b][a] += flow
                            full = full if edges[a][b] else k
                        del path[full:]
                        continue
                    deeper = level[node] + 1
                    onward = next((x for x in ways[node] if edges[node][x] > 0 and level.get(x) == deeper), None)
                    if onward is None:
                        path.pop()
                    else:
                        path.append(onward)


def content_blocks(blocks: list[Block], coefficients: np.ndarray) -> list[bool]:
    """Which blocks of a page belong to its main text."""
    if not blocks:
        return []
    odds = np.clip(np.array([b.features() for b in blocks]) @ coefficients, -_FROM_TEXT, _FROM_TEXT)
    cut = Cut([round(_UNIT * (o + _DECLARED[b.state])) for o, b in zip(odds.tolist(), blocks)])
    last: dict[int, int] = {}
    for k, block in enumerate(blocks):
        if k:
            before = blocks[k - 1].path
            common = len(set(before) & set(block.path))
            steps = max(len(before), len(block.path)) - common
            cut.tie(k - 1, k, round(_UNIT * _NEIGHBOUR / max(1, steps)))
        parent = block.path[-2] if len(block.path) > 1 else 0
        if parent in last:
            cut.tie(last[parent], k, round(_UNIT * _SIBLING))
        last[parent] = k
    return cut.source_side()


def fit_blocks(features: np.ndarray, labels: np.ndarray, times: np.ndarray) -> np.ndarray:
    """Coefficients of a logistic regression that is drawn towards the stated ones."""
    found = _PRIOR.copy()
    for _ in range(25):
        chance = 1 / (1 + np.exp(-np.clip(features @ found, -30, 30)))
        slope = features.T @ (times * (labels - chance)) - _PRIOR_WEIGHT * (found - _PRIOR)
        bend = (features * (times * chance * (1 - chance))[:, None]).T @ features + _PRIOR_WEIGHT * np.eye(len(found))
        step = np.linalg.solve(bend, slope)
        found = found + step * min(1.0, 2.0 / max(1e-12, np.abs(step).max()))
    return found


def _learn(pages: DataFrame) -> np.ndarray:
    """Fit the regression on blocks with explicit markup, in a sample of pages chosen by id and address."""
    share = max(1, -(-pages.count() // SAMPLE_PAGES))
    sample = pages.filter(F.pmod(F.xxhash64("page_id", "url"), F.lit(share)) == 0).select("html")
    names = [f"x{k}" for k in range(len(_PRIOR) + 1)]

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Features are rounded and equal blocks counted, so their number is bounded.
        seen: Counter[tuple[float, ...]] = Counter()
        for batch in batches:
            for html in batch.column(0).to_pylist():
                for block in page_blocks(html):
                    if block.state in (AROUND, HINTED, CONTENT):
                        seen[(*(round(x, 1) for x in block.features()), float(block.state == CONTENT))] += 1
        rows = np.array([[*key, n] for key, n in seen.items()]).reshape(-1, len(names) + 1)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in rows.T], [*names, "n"])

    found = sample.mapInArrow(describe, ", ".join(f"{name} double" for name in [*names, "n"]))
    rows = found.groupBy(*names).agg(F.sum("n").alias("n")).orderBy(*names).collect()
    values = np.array([tuple(row) for row in rows]).reshape(-1, len(names) + 1)
    return fit_blocks(values[:, :-2], values[:, -2], values[:, -1])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Per page: ``page_id``, ``url``, its main ``text`` and ``n_chars``, the code points of that text."""
    pages = pages.selectExpr("cast(page_id as long) page_id", "cast(url as string) url", "cast(html as string) html")
    coefficients = _learn(pages)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for html in batch.column("html").to_pylist():
                blocks = page_blocks(html)
                kept = content_blocks(blocks, coefficients)
                texts.append(" ".join(b.text for b, keep in zip(blocks, kept) if keep))
            sizes = pa.array(map(len, texts), pa.int64())
            columns = [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), sizes]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    return pages.mapInArrow(extract, "page_id long, url string, text string, n_chars long")

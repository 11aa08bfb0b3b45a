"""The main text of web pages, by a graphical model on the page's element tree.

Every block element is main text or not. Its own features (element name, class and id, and
its share of links) speak for one or the other, and a
potential between each element and its parent favours equal answers. One upward and one
downward pass of sum-product messages give each element's exact marginal chance to be
main text. The weights maximise the likelihood of labelled pages.
"""

from __future__ import annotations

import functools
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm import labelled_pages

# Elements that hold blocks of text; all others run inside a line.
BLOCKS = frozenset(
    "html body main article section header footer nav aside menu dialog div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd "
    "table caption thead tbody tfoot tr td th form fieldset details summary figure figcaption blockquote pre address center".split()
)
# Elements whose content is never shown as text of the page. An annotation repeats a formula in another notation.
UNSEEN = frozenset(
    "head title script style template noscript svg iframe object select textarea button canvas audio video "
    "annotation annotation-xml".split()
)
# Any other element ends the head, whose end tag may be left out.
IN_HEAD = frozenset("html head title base basefont bgsound link meta script style noscript noframes template".split())
# Unseen elements that may stand in others of their kind, and those in which other elements' end tags mean nothing.
NESTING = frozenset("svg object template".split())
SEALED = frozenset("title textarea iframe noscript template".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# An opening element ends an open one of these kinds, if no element of the last kinds lies between.
ENDS = {
    "li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "tr": ("tr", "table"),
    "td": ("td th", "tr table"), "th": ("td th", "tr table"),
}
EPOCHS, RATE, SHRINKAGE = 60, 0.5, 0.002


@functools.lru_cache(maxsize=50_000)
def _names(words: str) -> tuple[str, ...]:
    """Features of class names: each whole, and the words that a joined name starts and ends with.

    A word means something else in a joined name: `has-sidebar` is no sidebar.
    """
    found: set[str] = set()
    for name in words.split():
        parts = re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", name).lower())
        if len(parts) > 1:
            found |= {"-".join(parts), f"{parts[0]}-", f"-{parts[-1]}"}
        else:
            found |= set(parts)
    return tuple(sorted(found))


@dataclass
class Element:
    tag: str
    parent: int
    names: tuple[str, ...]
    label: int | None
    length: int = 0
    linked: int = 0


@dataclass
class Page(HTMLParser):
    """The element tree of a page in document order, and its blocks of text."""

    elements: list[Element] = field(default_factory=list)
    blocks: list[tuple[int, str]] = field(default_factory=list)  # element and text

    def __post_init__(self):
        super().__init__(convert_charrefs=True)
        self.elements.append(Element("", -1, (), 0))
        self.open, self.links, self.parts = [0], 0, []
        self.open_tags: Counter[str] = Counter()
        # Open elements from the first unseen one on, and whether each has an end tag.
        self.unseen: list[tuple[str, bool]] = []
        self.at, self.last_ends = 0, {}

    def feed(self, data: str) -> None:
        self.last_ends = {m[1].lower(): m.start() for m in re.finditer(rf"(?i)</({'|'.join(NESTING)})\b", data)}
        super().feed(data)

    def parse_starttag(self, i: int) -> int:
        self.at = i
        return super().parse_starttag(i)

    def _has_end(self, tag: str) -> bool:
        """Whether the unseen element that starts here has an end tag."""
        if tag in NESTING:
            return self.last_ends.get(tag, -1) > self.at
        following = re.compile(rf"(?i)<(/?){tag}\b").search(self.rawdata, self.at + 1)
        return following is not None and following[1] == "/"

    def _end_unseen_before(self, tag: str) -> None:
        """End the unseen elements that cannot hold an element that starts here."""
        while self.unseen:
            last, has_end = self.unseen[-1]
            if last == "head":
                ends = tag not in IN_HEAD
            else:
                ends = tag in BLOCKS and last == "svg" or not has_end and (tag in BLOCKS or tag == last)
            if not ends:
                break
            self.unseen.pop()

    def _end_unseen_after(self, tag: str) -> bool:
        """End the unseen elements that an end tag ends; whether it is that of an element around them."""
        for at in range(len(self.unseen) - 1, -1, -1):
            name, has_end = self.unseen[at]
            if name == tag:
                del self.unseen[at:]
                return False
            if name in SEALED and has_end:
                return False
        around = self.links > 0 if tag == "a" else self.open_tags[tag] > 0
        if around:
            self.unseen = []
        return around

    def _close(self, at: int) -> None:
        """End the open elements from the given one on."""
        self.open_tags.subtract(self.elements[i].tag for i in self.open[at:])
        del self.open[at:]

    def _end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append((self.open[-1], text))
        self.parts = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._end_unseen_before(tag)
        if tag in VOID:
            if tag == "hr":
                self._end_block()
            elif tag == "br":
                self.parts.append(" ")
        elif self.unseen or tag in UNSEEN:
            if tag in UNSEEN:
                self.unseen.append((tag, self._has_end(tag)))
            elif tag in BLOCKS or tag in ("a", "foreignobject", "desc"):
                self.unseen.append((tag, True))
        elif tag == "a":
            self.links += 1
        elif tag in BLOCKS or "-" in tag:
            self._end_block()
            if self.elements[self.open[-1]].tag == "p":
                self._close(-1)
            kinds, bounds = map(str.split, ENDS.get(tag, ("", "")))
            if any(self.open_tags[k] for k in kinds):
                for at in range(len(self.open) - 1, 0, -1):
                    name = self.elements[self.open[at]].tag
                    if name in kinds:
                        self._close(at)
                        break
                    if name in bounds:
                        break
            given = dict(attrs)
            names = _names(" ".join(filter(None, (given.get("class"), given.get("id"), given.get("role")))))
            if "hidden" in given or given.get("aria-hidden") == "true":
                names += ("hidden",)
            parent = self.elements[self.open[-1]]
            label = int(given["data-main"]) if given.get("data-main") in ("0", "1") else parent.label
            self.elements.append(Element(tag, self.open[-1], names, label))
            self.open.append(len(self.elements) - 1)
            self.open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self.unseen and not self._end_unseen_after(tag):
            return
        if tag == "a":
            self.links = max(0, self.links - 1)
        elif self.open_tags[tag]:
            for at in range(len(self.open) - 1, 0, -1):
                if self.elements[self.open[at]].tag == tag:
                    self._end_block()
                    self._close(at)
                    break

    def handle_data(self, data: str) -> None:
        if self.unseen and self.unseen[-1][0] == "head" and data.strip():
            self.unseen.pop()
        if not self.unseen:
            self.parts.append(data)
            element = self.elements[self.open[-1]]
            element.length += len(data)
            element.linked += len(data) if self.links else 0


def read_page(html: str) -> Page:
    page = Page()
    page.feed(html)
    page.close()
    page._end_block()
    for element in reversed(page.elements[1:]):
        above = page.elements[element.parent]
        above.length += element.length
        above.linked += element.linked
    return page


def features(page: Page) -> list[list[str]]:
    """The features of every element."""
    found = []
    for e in page.elements:
        share = round(4 * e.linked / e.length) if e.length else 0
        # A header of the text itself is not that of the page, and some pages have no container.
        parent = page.elements[e.parent].tag
        inside = [f"<{e.tag}> in <{parent}>"] if e.tag in ("header", "footer") or parent == "body" else []
        found.append([f"<{e.tag}>", f"links {share}", *inside, *e.names])
    return found


def _log_sum(x: float, y: float) -> float:
    """log(exp(x) + exp(y))"""
    return max(x, y) + math.log1p(math.exp(-abs(x - y)))


def _chance(x: float) -> float:
    return 1 / (1 + math.exp(-x)) if x > -700 else 0.0


@dataclass
class ContentModel:
    """Feature weights, and potentials for how an element and its parent answer.

    The potential of main text inside other content is the measure of the rest: zero.
    """

    weights: dict[str, float]
    both_main: float = 1.0
    both_other: float = 1.0
    other_in_main: float = 0.0

    def _upward(self, odds: float) -> float:
        """What an element's log-odds say about its parent's."""
        return _log_sum(odds + self.both_main, self.other_in_main) - _log_sum(odds, self.both_other)

    def _downward(self, odds: float) -> float:
        """What a parent's log-odds say about its child's."""
        return _log_sum(odds + self.both_main, 0.0) - _log_sum(odds + self.other_in_main, self.both_other)

    def beliefs(self, page: Page, found: list[list[str]]) -> tuple[list[float], list[float], list[float]]:
        """Log-odds of every element: exact, from below alone, and its parent's without it."""
        weight = self.weights.get
        parents = [e.parent for e in page.elements]
        below = [sum(weight(f, 0.0) for f in fs) for fs in found]
        up = [0.0] * len(below)
        for i in range(len(below) - 1, 0, -1):
            up[i] = self._upward(below[i])
            below[parents[i]] += up[i]
        belief, above = below[:], [0.0] * len(below)
        for i in range(1, len(below)):
            above[i] = belief[parents[i]] - up[i]
            belief[i] += self._downward(above[i])
        return belief, below, above


def train(labelled: Iterable[str]) -> ContentModel:
    """The model of pages whose elements are labelled by the attribute `data-main`."""
    pages = [read_page(html) for html in labelled]
    found = [features(p) for p in pages]
    model = ContentModel(defaultdict(float))
    seen: dict[str, float] = defaultdict(lambda: 1e-6)
    for _ in range(EPOCHS):
        for page, fs in zip(pages, found):
            belief, below, above = model.beliefs(page, fs)
            slope: dict[str, float] = defaultdict(float)
            pairs: dict[str, float] = defaultdict(float)
            for i, element in enumerate(page.elements):
                wrong = element.label - _chance(belief[i])
                for f in fs[i]:
                    slope[f] += wrong
                if i:
                    parent = page.elements[element.parent].label
                    terms = {
                        "both_main": above[i] + below[i] + model.both_main, "both_other": model.both_other,
                        "other_in_main": above[i] + model.other_in_main, "": below[i],
                    }
                    top = max(terms.values())
                    total = sum(math.exp(t - top) for t in terms.values())
                    pair = ("both_main" if element.label else "other_in_main") if parent else "" if element.label else "both_other"
                    for name, term in terms.items():
                        pairs[name] += (name == pair) - math.exp(term - top) / total
            for f, s in slope.items():
                s -= SHRINKAGE * model.weights[f]
                seen[f] += s * s
                model.weights[f] += RATE * s / math.sqrt(seen[f])
            for name in ("both_main", "both_other", "other_in_main"):
                seen[name] += pairs[name] ** 2
                setattr(model, name, getattr(model, name) + RATE * pairs[name] / math.sqrt(seen[name]))
    model.weights = dict(model.weights)
    return model


@functools.cache
def default_model() -> ContentModel:
    """The model of the labelled pages that come with the library."""
    return train(labelled_pages.pages())


def main_text(html: str, model: ContentModel) -> str:
    """The blocks of main text in page order, one a line."""
    page = read_page(html)
    belief, _, _ = model.beliefs(page, features(page))
    return "\n".join(text for element, text in page.blocks if belief[element] > 0)


def extract(pages: DataFrame, model: ContentModel | None = None) -> DataFrame:
    """(page_id, url, text, n_chars) of every row of `pages` (page_id, url, html).

    Character references are decoded and white space inside a block becomes one space.
    Null html counts as empty; a page without main text has an empty text. Repeated rows
    are each returned; an empty table gives an empty result; other columns are ignored.
    """
    model = model or default_model()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h.as_py() or "", model) for h in batch["html"]]
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=["page_id", "url", "text", "n_chars"],
            )

    slim = pages.select(F.col("page_id").cast("long"), "url", "html")
    return slim.mapInArrow(run, "page_id long, url string, text string, n_chars long")

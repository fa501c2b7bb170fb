"""Main text of web pages: flat text blocks judged by a small decision tree.

A page is cut at its block-level tags.  Each block is described by its word count and
link density, those of the blocks around it, and its place: inside an article, inside
a part that names itself as something else (menu, footer, advert, comments), or neither.
A classification tree trained on ``labelled_blocks.csv`` keeps or drops each block.

Null pages count as empty; a page without content gives the empty text.  Pages are read
whole, one by one, so length, repeated rows and other columns need no special care.
"""

from __future__ import annotations

import csv
import html
import re
from collections.abc import Iterator
from functools import lru_cache
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = ("place", "words", "link_density", "words_before", "links_before", "words_after", "links_after")

TAG = re.compile(r"</?([a-zA-Z][^\s/>]*)")
# Elements whose content is no markup, and elements whose content is never text of the page.
RAW = frozenset("script style textarea iframe noscript title xmp noembed noframes".split())
UNSEEN = frozenset("svg math template select object canvas audio video datalist".split())
HEAD = frozenset("base link meta noscript script style template title".split())
# A tag of the first kind ends an open one of the second, unless one of the third is between them.
IMPLIED = {"li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "td": ("td th", "table tr"), "th": ("td th", "table tr"),
           "tr": ("td th tr", "table"), "option": ("option", "select")}
IMPLIED = {tag: (frozenset(ends.split()), frozenset(walls.split())) for tag, (ends, walls) in IMPLIED.items()}
REACH = 60  # open elements that an implied end looks back over
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
CONTENT = frozenset("article main".split())
OTHER = frozenset("nav footer aside header dialog menu button".split())
# Words that say what a part is, where a class, id or role ends in them.
OTHER_WORD = re.compile(
    r"(?:ad|ads|advert\w*|banner|breadcrumbs?|comments?(?:area|box|form|list|section|thread)?|consent|cookies?|disqus|footer|header|legal|login|masthead"
    r"|menu|modal|nav|navbar|navigation|newsletter|notice|popup|promo\w*|related|recommend\w*|replies|share|sharing|sidebar"
    r"|signup|social|sponsor\w*|subscribe|toolbar|widgets?)", re.I)
# Words after these tell what a part has around or inside it: "has-sidebar", "no-header".
ABOUT_OTHERS = frozenset("has have with without no hide show".split())
# Endings that leave the meaning as it is: "comments-area", "related-posts".
ENDINGS = frozenset("area author bar block body box button buttons container content form group holder inner item items link links list lists media panel post posts "
                    "row section slot text unit wrap wrapper".split())
CONTENT_NAMES = re.compile(r"(?:^|[\s_-])(?:article|article-?body|content|main|post-?body|story)(?:$|[\s_-])", re.I)
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
HIDDEN = re.compile(r"\shidden(?:\s|=|$)|display\s*:\s*none|aria-hidden\s*=\s*.?true", re.I)


@lru_cache(10_000)
def names_other(names: str) -> bool:
    """Whether one of the names says that a part is something else than content."""
    for name in names.lower().split():
        words = [w for w in re.split("[_-]+", name) if w]
        while len(words) > 1 and (words[-1] in ENDINGS or words[-1].isdigit()):
            words.pop()
        if words and OTHER_WORD.fullmatch(words[-1]) and ABOUT_OTHERS.isdisjoint(words):
            return True
    return False


def _place(tag: str, attributes: str, inside: int) -> int:
    """1 for content, -1 for other parts, else what the part around it is.

    -2 is another part by its name only, outside of content.  Names can mislead, so a main
    element in it is content, and an article is judged by its words and links.
    """
    if tag in OTHER and not (tag == "header" and inside == 1) or attributes and HIDDEN.search(attributes):
        return -1
    if attributes and tag not in ("html", "body"):
        names = " ".join("".join(m) for m in NAMED.findall(attributes))
        if names and names_other(names):
            return -2 if inside in (0, -2) else -1
        if names and inside == 0 and CONTENT_NAMES.search(names):
            return 1
    if tag in CONTENT and inside == -2:
        return 1 if tag == "main" else 0
    return 1 if tag in CONTENT and inside == 0 else inside


def tags_of(page: str) -> Iterator[tuple[int, int, str, bool, str]]:
    """Start, end, name, whether it closes, and attributes of each tag; comments have no name.

    Every character is read once, however broken the page is: what has no end closes with the
    page, and a quote without a partner is an ordinary character.
    """
    at, quotes = 0, "\"'"
    while (at := page.find("<", at)) >= 0:
        if page.startswith("<!--", at):
            end = page.find("-->", at + 4)
            end = len(page) if end < 0 else end + 3
            yield at, end, "", False, ""
        elif tag := TAG.match(page, at):
            end = tag.end()
            stop = re.compile(f"[>{quotes}]")
            while (found := stop.search(page, end)) and found[0] != ">":
                partner = page.find(found[0], found.end())
                if partner < 0:  # nor has any later one
                    quotes = quotes.replace(found[0], "")
                    stop = re.compile(f"[>{quotes}]")
                end = partner + 1 if partner >= 0 else found.end()
            end = found.end() if found else len(page)
            name, closes = tag[1].lower(), page[at + 1] == "/"
            yield at, end, name, closes, page[tag.end():end - 1]
            if name in RAW and not closes:
                close = re.compile(f"</{re.escape(name)}(?=[\\s/>]|$)", re.I).search(page, end)
                start, end = end, close.start() if close else len(page)
                yield start, end, "", False, ""
        elif page[at + 1:at + 2] in ("!", "?", "/"):
            end = page.find(">", at)
            end = len(page) if end < 0 else end + 1
            yield at, end, "", False, ""
        else:
            end = at + 1
        at = end


class Outline:
    """The open elements of a page and the place that they give to text."""

    def __init__(self):
        self.opened: list[tuple[str, int]] = []
        self.counts: dict[str, int] = {}
        self.place = 0

    def open(self, tag: str, place: int) -> None:
        self.opened.append((tag, self.place))
        self.counts[tag] = self.counts.get(tag, 0) + 1
        self.place = place

    def close(self, tag: str) -> None:
        """End the innermost ``tag`` and all in it; a tag that is not open ends nothing."""
        while self.counts.get(tag):
            name, self.place = self.opened.pop()
            self.counts[name] -= 1
            if name == tag:
                return

    def imply_ends(self, tag: str) -> None:
        """End what ``tag`` ends without saying so: the list item before it, the paragraph around it."""
        ends, walls = IMPLIED.get(tag, (frozenset(), frozenset()))
        if any(map(self.counts.get, ends)):
            for name, _ in self.opened[:-REACH:-1]:
                if name in walls:
                    break
                if name in ends:
                    self.close(name)
        if self.opened and self.opened[-1][0] == "p" and tag not in INLINE:
            self.close("p")


def blocks_of(page: str) -> list[tuple[str, int, int, int]]:
    """Text blocks in page order: text, place, words, and words inside links.

    A form is no content, unless it holds most words of the page, as where a whole page is
    one form.
    """
    blocks, parts, linked = [], [], 0
    outline, links, form, forms, at, unseen = Outline(), False, -1, 0, 0, ""

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            words = text.count(" ") + 1
            blocks.append((text, max(outline.place, -1), words, min(words, linked), form))
        parts.clear()
        linked = 0

    for start, end, tag, closes, attributes in tags_of(page):
        if start > at and not unseen:
            parts.append(page[at:start])
            if links:
                linked += len(page[at:start].split())
        at = end
        if unseen:  # inside an element that shows no text
            if closes and tag == unseen or unseen == "head" and tag and tag not in HEAD:
                unseen = ""
            if unseen or closes:
                continue
        if not tag:
            continue
        if not closes and (tag in UNSEEN or tag == "head"):
            if not attributes.endswith("/"):
                unseen = tag
            continue
        if tag == "a":
            links = not closes
        inline = tag in INLINE
        if not inline:
            close()
        if tag == "form":
            form, forms = (-1, forms) if closes else (forms, forms + 1)
        if closes:
            if outline.counts.get(tag):
                close()
                outline.close(tag)
        elif tag not in EMPTY:
            outline.imply_ends(tag)
            place = _place(tag, attributes, outline.place)
            if place != outline.place:
                close()
            if place != outline.place or not inline:
                outline.open(tag, place)
    if not unseen:
        parts.append(page[at:])
    close()
    words = [0] * forms
    for *_, count, _, own in blocks:
        if own >= 0:
            words[own] += count
    most = sum(b[2] for b in blocks) / 2
    return [(text, -1 if own >= 0 and words[own] <= most else place, count, linked) for text, place, count, linked, own in blocks]


def features(blocks: list[tuple[str, int, int, int]]) -> np.ndarray:
    """One row of ``FEATURES`` per block; missing neighbours count as empty."""
    own = np.array([(place, words, linked / words) for _, place, words, linked in blocks], float).reshape(-1, 3)
    none = np.zeros((1, 2))
    return np.hstack([own, np.vstack([none, own[:-1, 1:]]), np.vstack([own[1:, 1:], none])]) if len(own) else np.zeros((0, 7))


class Tree:
    """A classification tree grown by Gini impurity; leaves hold the share of kept blocks."""

    def __init__(self, x: np.ndarray, y: np.ndarray, depth: int = 6, least: int = 2):
        self.share, self.split = float(y.mean()), None
        if depth == 0 or len(y) < 2 * least or self.share in (0.0, 1.0):
            return
        best = self.share * (1 - self.share) * len(y) - 1e-9
        for f in range(x.shape[1]):
            order = np.argsort(x[:, f], kind="stable")
            values, kept = x[order, f], np.cumsum(y[order])
            n = np.arange(1, len(y))
            left, right = kept[:-1] / n, (kept[-1] - kept[:-1]) / (len(y) - n)
            cost = left * (1 - left) * n + right * (1 - right) * (len(y) - n)
            cost[(values[1:] == values[:-1]) | (n < least) | (len(y) - n < least)] = np.inf
            if (i := int(cost.argmin())) is not None and cost[i] < best:
                best, self.split = cost[i], (f, (values[i] + values[i + 1]) / 2)
        if self.split:
            low = x[:, self.split[0]] <= self.split[1]
            self.low, self.high = Tree(x[low], y[low], depth - 1, least), Tree(x[~low], y[~low], depth - 1, least)

    def predict(self, x: np.ndarray) -> np.ndarray:
        if not self.split:
            return np.full(len(x), self.share)
        low = x[:, self.split[0]] <= self.split[1]
        out = np.empty(len(x))
        out[low], out[~low] = self.low.predict(x[low]), self.high.predict(x[~low])
        return out


def labelled_blocks() -> tuple[np.ndarray, np.ndarray]:
    """The labelled table that comes with the library."""
    with resources.files(__package__).joinpath("labelled_blocks.csv").open(encoding="utf-8") as file:
        rows = list(csv.DictReader(file))
    return np.array([[float(r[f]) for f in FEATURES] for r in rows]), np.array([float(r["label"]) for r in rows])


def main_text(page: str | None, tree: Tree) -> str:
    blocks = blocks_of(page or "")
    keep = tree.predict(features(blocks)) >= 0.5
    return " ".join(b[0] for b, k in zip(blocks, keep) if k)


def text_column(page: Column, tree: Tree) -> Column:
    @F.arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array((main_text(page.as_py(), tree) for page in batch), pa.string())

    return extract(page)


def extract_pages(pages: DataFrame, page: str = "html", into: str = "text") -> DataFrame:
    """``pages`` with their main text in column ``into``."""
    return pages.withColumn(into, text_column(F.col(page), Tree(*labelled_blocks())))

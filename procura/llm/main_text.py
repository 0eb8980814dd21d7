"""Main text of web pages from flat text blocks and a decision tree.

A page is read as a flat list of text blocks.  A block is described by its
word count and link density, those of its two neighbours, and where it stands
in the page's outline; a decision tree trained on a small labelled table says
whether it belongs to the article.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements whose content is never text of the page.
RAW = set("script style noscript template svg iframe object head select textarea annotation canvas".split())
# Elements that run inside a line of text.
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q ruby rb rt rp s samp small "
             "span strike strong sub sup time tt u var wbr label img "
             "math semantics mi mn mo ms mrow mtext mfrac msqrt msub msup".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements, and words in class and id names, of parts around the article.
ASIDE_TAGS = set("nav footer aside menu dialog button fieldset".split())
ASIDE_WORDS = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner nav navbar navigation menu "
    "breadcrumb breadcrumbs sidebar aside footer header masthead topbar cookie cookies consent gdpr notice notices alert "
    "popup modal overlay newsletter subscribe subscription signup login share sharing social related recommended "
    "disqus pagination pager toolbar widget copyright legal complementary contentinfo search".split())
COMMENT_WORDS = set("comment comments commentlist reply replies respond".split())
# Names such as no-sidebar, content-sidebar-wrap and entry-header speak of such parts without being one.
WITHOUT_WORDS = set("no not without with has open closed off".split())
LAYOUT_WORDS = set("content main page layout wrap wrapper container inner outer body article story post entry news".split())

# Where a block stands: in a marked part around the article, outside the page's article,
# in a page without article element, or in the article.
AROUND, OUTSIDE, UNKNOWN, INSIDE = range(4)

# Labelled blocks: words, link density, the same of the block before and after (0 words: none),
# place (AROUND a marked part, OUTSIDE the page's article, UNKNOWN without article element, INSIDE it),
# and whether the block is main text.
LABELLED = [
    # Pages with an article element.
    (1, 1.0, 0, 0.0, 1, 1.0, AROUND, 0), (1, 1.0, 1, 1.0, 12, 0.0, AROUND, 0), (12, 0.0, 1, 1.0, 9, 0.0, AROUND, 0),
    (40, 0.0, 95, 0.0, 33, 0.0, AROUND, 0), (120, 0.0, 60, 0.0, 0, 0.0, AROUND, 0), (14, 0.1, 70, 0.0, 0, 0.0, AROUND, 0),
    (6, 0.0, 12, 0.0, 80, 0.0, INSIDE, 1), (9, 0.0, 1, 1.0, 55, 0.0, INSIDE, 1), (60, 0.0, 9, 0.0, 4, 0.0, INSIDE, 1),
    (1, 0.0, 70, 0.0, 90, 0.0, INSIDE, 1), (2, 0.0, 1, 0.0, 1, 0.0, INSIDE, 1), (45, 0.3, 30, 0.0, 8, 0.0, INSIDE, 1),
    (5, 1.0, 60, 0.0, 50, 0.0, INSIDE, 1), (150, 0.05, 0, 0.0, 0, 0.0, INSIDE, 1), (3, 0.0, 88, 0.0, 14, 0.1, INSIDE, 1),
    # Articles that links follow, precede or interrupt.
    (300, 0.0, 80, 0.0, 6, 1.0, INSIDE, 1), (70, 0.0, 4, 1.0, 3, 1.0, INSIDE, 1), (12, 0.0, 70, 0.0, 2, 1.0, INSIDE, 1),
    (4, 0.0, 5, 1.0, 5, 1.0, INSIDE, 1), (3, 0.0, 0, 0.0, 8, 1.0, INSIDE, 1), (6, 1.0, 40, 0.0, 5, 1.0, INSIDE, 1),
    (200, 0.0, 4, 1.0, 0, 0.0, INSIDE, 1), (30, 0.0, 12, 1.0, 0, 0.0, INSIDE, 1), (4, 0.0, 3, 1.0, 0, 0.0, INSIDE, 1),
    (4, 0.0, 1, 1.0, 9, 0.0, OUTSIDE, 0), (25, 0.0, 60, 0.0, 12, 0.0, OUTSIDE, 0), (3, 1.0, 0, 0.0, 2, 1.0, OUTSIDE, 0),
    (80, 0.0, 40, 0.0, 0, 0.0, OUTSIDE, 0), (11, 0.4, 33, 0.0, 6, 1.0, OUTSIDE, 0),
    # Pages without one.
    (1, 1.0, 0, 0.0, 2, 1.0, UNKNOWN, 0), (2, 1.0, 1, 1.0, 3, 1.0, UNKNOWN, 0), (3, 1.0, 2, 1.0, 40, 0.0, UNKNOWN, 0),
    (5, 0.8, 90, 0.0, 3, 1.0, UNKNOWN, 0), (12, 0.7, 4, 1.0, 5, 1.0, UNKNOWN, 0), (30, 0.9, 60, 0.0, 0, 0.0, UNKNOWN, 0),
    (8, 0.0, 3, 1.0, 70, 0.0, UNKNOWN, 1), (60, 0.0, 8, 0.0, 45, 0.1, UNKNOWN, 1), (45, 0.1, 60, 0.0, 2, 0.0, UNKNOWN, 1),
    (2, 0.0, 45, 0.1, 30, 0.0, UNKNOWN, 1), (1, 0.0, 30, 0.0, 25, 0.0, UNKNOWN, 1), (25, 0.2, 1, 0.0, 5, 0.8, UNKNOWN, 1),
    (7, 0.0, 0, 0.0, 6, 0.0, UNKNOWN, 1), (6, 0.0, 7, 0.0, 0, 0.0, UNKNOWN, 1), (90, 0.0, 0, 0.0, 0, 0.0, UNKNOWN, 1),
    (300, 0.0, 80, 0.0, 6, 1.0, UNKNOWN, 1), (70, 0.0, 4, 1.0, 3, 1.0, UNKNOWN, 1), (25, 0.1, 3, 1.0, 2, 1.0, UNKNOWN, 1),
    (12, 0.0, 70, 0.0, 2, 1.0, UNKNOWN, 1), (5, 0.0, 40, 0.0, 3, 1.0, UNKNOWN, 1), (14, 0.0, 6, 0.0, 4, 1.0, UNKNOWN, 1),
    (2, 0.0, 3, 1.0, 60, 0.0, UNKNOWN, 1), (4, 0.0, 12, 1.0, 9, 0.0, UNKNOWN, 1), (6, 0.0, 2, 1.0, 30, 0.1, UNKNOWN, 1),
    (200, 0.0, 4, 1.0, 0, 0.0, UNKNOWN, 1), (30, 0.0, 12, 1.0, 0, 0.0, UNKNOWN, 1), (9, 0.0, 3, 1.0, 0, 0.0, UNKNOWN, 1),
    (4, 0.0, 2, 1.0, 1, 1.0, UNKNOWN, 0), (3, 0.0, 3, 1.0, 4, 1.0, UNKNOWN, 0), (6, 0.0, 12, 0.7, 5, 0.8, UNKNOWN, 0),
]


@dataclass(frozen=True)
class Place:
    """Where an element stands in the outline."""

    article: int = 0      # number of the article or main element around it, 0 without
    aside: bool = False   # in a part that its name marks as no article text
    closed: bool = False  # in a part that holds no article either


@dataclass
class Block:
    at: Place
    place: int = UNKNOWN
    text: list[str] = field(default_factory=list)
    linked: list[str] = field(default_factory=list)
    words: int = 0
    density: float = 0.0


def grow(rows: np.ndarray, labels: np.ndarray):
    """A decision tree: a label, or (feature, limit, tree up to the limit, tree above it)."""
    if labels.min() == labels.max():
        return bool(labels[0])
    best = None
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        for limit in (values[1:] + values[:-1]) / 2:
            low = rows[:, feature] <= limit
            # Gini impurity of both sides, weighted by their rows.
            impurity = sum(s.sum() * (1 - s.mean()) for s in (labels[low], labels[~low]))
            if best is None or impurity < best[0] - 1e-12:
                best = impurity, feature, float(limit), low
    if best is None:
        return bool(labels.mean() >= 0.5)
    _, feature, limit, low = best
    return feature, limit, grow(rows[low], labels[low]), grow(rows[~low], labels[~low])


@lru_cache(maxsize=1)
def tree():
    table = np.array(LABELLED, float)
    return grow(table[:, :-1], table[:, -1])


def decide(node, features: tuple) -> bool:
    while not isinstance(node, bool):
        feature, limit, low, high = node
        node = low if features[feature] <= limit else high
    return node


def names_aside(name: str) -> bool:
    """Whether a class or id names a part around the article."""
    words = [w for w in re.split(r"[^a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", name).lower()) if w]
    own = set(words)
    if not words or own & WITHOUT_WORDS:
        return False
    if words[-1] == "header" or words[-1] not in ASIDE_WORDS:
        return bool(own & ASIDE_WORDS) and not own & LAYOUT_WORDS
    return True


def names_comments(name: str) -> bool:
    own = set(re.split(r"[^a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", name).lower()))
    return bool(own & COMMENT_WORDS) and not own & WITHOUT_WORDS


def place_of(tag: str, attributes: str, around: Place, depth: int, number: int) -> Place:
    """The place of an element's content, given that of the element; ``number`` is free for a new article.

    An article element outweighs the names of what contains it, but not
    elements such as ``nav`` and ``footer``, nor comments.
    """
    if around.closed or tag in ("html", "body"):
        return around
    names = [n for a, b, c in NAMES.findall(attributes) for n in unescape(a or b or c).split()] if attributes else []
    if tag in ASIDE_TAGS or any(map(names_comments, names)):
        return Place(around.article, True, True)
    if tag == "article" or tag == "main" and not around.article:
        return Place(number)
    # A form around the whole page is no form to fill in.
    if tag == "header" and not around.article:
        names = ["-".join([*names, "header"])]
    if tag == "form" and depth > 2 or any(map(names_aside, names)):
        return Place(around.article, True)
    return around


NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
TAG = re.compile(r"/?[a-zA-Z][^\s/>]*")


QUOTE = re.compile(r"""=\s*(["'])""")


def tag_end(page: str, at: int, unpaired: set[str]) -> int:
    """Where the tag that goes on at ``at`` ends: the next bracket outside quoted values; -1 if none.

    Quotes that are never closed hold nothing; ``unpaired`` remembers them.
    """
    while True:
        end = page.find(">", at)
        quote = QUOTE.search(page, at, end) if end >= 0 else None
        if not quote or quote[1] in unpaired:
            return end
        at = page.find(quote[1], quote.end()) + 1
        if not at:
            unpaired.add(quote[1])
            return end


def blocks(page: str) -> list[Block]:
    """The text blocks of a page in order, read in one pass however broken its markup is."""
    place, linked, at, articles = Place(), False, 0, 0
    found = [Block(place)]
    open_tags: list[tuple[str, Place]] = []
    n_open: Counter[str] = Counter()
    unpaired: set[str] = set()
    lowered = page.lower()
    unclosed: set[str] = set()

    def add(text: str) -> None:
        text = unescape(text)
        found[-1].text.append(text)
        if linked:
            found[-1].linked.append(text)

    def close(tag: str) -> None:
        nonlocal place
        while n_open[tag]:
            name, place = open_tags.pop()
            n_open[name] -= 1
            if name == tag:
                return

    while at < len(page):
        start = page.find("<", at)
        if start < 0:
            add(page[at:])
            break
        if start > at:
            add(page[at:start])
        if page.startswith("<!--", start):
            end = page.find("-->", start + 4)
            at = end + 3 if end >= 0 else len(page)
            continue
        name = TAG.match(page, start + 1)
        if not name and page[start + 1 : start + 2] not in ("!", "?", "/"):
            add("<")
            at = start + 1
            continue
        end = tag_end(page, name.end() if name else start, unpaired)
        if end < 0:
            break  # an unfinished tag
        at = end + 1
        if not name:
            continue
        tag = name.group().lower()
        closing = tag[0] == "/"
        tag = tag.lstrip("/")
        if tag in RAW and not closing:
            if page[end - 1] != "/" and tag not in unclosed:
                stop = lowered.find(f"</{tag}", at)
                if stop >= 0:
                    at = page.find(">", stop) + 1 or len(page)
                elif tag == "head":
                    unclosed.add(tag)
                else:
                    at = len(page)
            continue
        if tag == "a":
            linked = not closing
        if tag in INLINE:
            continue
        if closing:
            close(tag)
        elif tag not in VOID:
            if open_tags and open_tags[-1][0] == tag and tag in ("p", "li", "td", "tr", "dt", "dd", "option"):
                close(tag)
            elif open_tags and open_tags[-1][0] == "p":
                close("p")
            open_tags.append((tag, place))
            n_open[tag] += 1
            articles += 1
            place = place_of(tag, page[name.end() : end], place, len(open_tags), articles)
        found.append(Block(place))
    return found


def main_text(page: str) -> str:
    """The blocks of a page that belong to its article, joined by one space."""
    kept = []
    for block in blocks(page):
        words = "".join(block.text).split()
        if words:
            block.text, block.words = words, len(words)
            block.density = min(1.0, len("".join(block.linked).split()) / len(words))
            kept.append(block)
    # The page's article is the one with the most text; others are teasers or comments.
    size: Counter[int] = Counter()
    for block in kept:
        if block.at.article and not block.at.aside:
            size[block.at.article] += round(block.words * (1 - block.density))
    article = max(size, key=lambda a: (size[a], -a), default=0)
    for block in kept:
        if block.at.aside:
            block.place = AROUND
        elif article:
            block.place = INSIDE if block.at.article == article else OUTSIDE
    none = Block(Place())
    around = [none, *kept, none]
    return " ".join(
        " ".join(now.text) for before, now, after in zip(around, kept, around[2:])
        if decide(tree(), (now.words, now.density, before.words, before.density, after.words, after.density, now.place)))


def extract_main_text(pages: DataFrame, html_col: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """The ``keep`` columns of every page and its main ``text``; null and empty pages have an empty text."""
    schema = ", ".join(f"`{c}` {pages.schema[c].dataType.simpleString()}" for c in keep)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, len(batch), 256):
                part = batch.slice(lo, 256)
                texts = [main_text(page.as_py().decode("utf-8", "replace")) for page in part.column(len(keep))]
                clean = [t.encode("utf-8", "replace").decode() for t in texts]  # without lone surrogates
                yield pa.RecordBatch.from_arrays([*part.columns[: len(keep)], pa.array(clean, pa.string())],
                                                 names=[*keep, "text"])

    html = F.coalesce(F.col(html_col).cast("string"), F.lit("")).cast("binary")
    return pages.select(*keep, html.alias("_html")).mapInArrow(run, f"{schema}, text string")

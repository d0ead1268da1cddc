"""Main text of web pages by boosted trees over DOM-node features.

Every block element of a page is one of three kinds: all of its text belongs to
the article, none does, or it holds both. Trees give each element the
probabilities of the three from its text and link density, depth, siblings, tag
and attribute words. The page's labelling is the likeliest consistent one: what
is inside an element of one kind has that kind too.

The trees learn from pages that mark their article with an ``article`` element.
To work on other pages as well, they see these pages in variants: the article in
another container, and side bars, notices, forms, comments and the like added.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomarts.llm.boosting import Trees, fit
from geomarts.llm.sampling import about

NONE, MAIN, MIXED = range(3)

_BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
_HIDDEN = frozenset("script style noscript template textarea select button iframe object canvas svg title annotation annotation-xml".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: An open element of the key's kind ends where one of the values' kinds starts.
_ENDS = {"p": _BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "tbody", "tfoot"},
         "td": {"td", "th", "tr", "tbody", "tfoot"}, "th": {"td", "th", "tr", "tbody", "tfoot"}}
_TAG_GROUPS = [{"article", "main"}, {"nav", "menu"}, {"footer"}, {"header"}, {"aside"}, {"form", "fieldset", "dialog"},
               {"ul", "ol", "li", "dl", "dt", "dd"}, {"p", "blockquote", "pre"}, {"h1", "h2", "h3", "h4", "h5", "h6"},
               {"table", "tbody", "thead", "tfoot", "tr", "td", "th"}, {"html", "body"}]
#: Words of class, id and role attributes, by what they usually stand for.
_ATTRIBUTE_WORDS = [
    set("article articlebody body content entry main post story text".split()),
    set("ad ads adsense advert advertisement banner promo promotion promoted sponsor sponsored".split()),
    set("comment comments discussion disqus replies reply respond responses".split()),
    set("breadcrumb breadcrumbs menu nav navbar navigation pager pagination tabs toc toolbar".split()),
    set("alert consent cookie cookies gdpr modal notice overlay popup subscribe newsletter signup login search".split()),
    set("aside complementary related recommended sidebar share sharing social tags widget widgets".split()),
    set("bottom colophon contentinfo copyright footer header legal masthead top".split()),
]
_FLAGS = {w: 1 << k for k, words in enumerate([*_TAG_GROUPS, *_ATTRIBUTE_WORDS]) for w in ({f"<{t}" for t in words} if k < len(_TAG_GROUPS) else words)}
_ATTRIBUTE_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_SENTENCE_MARKS = re.compile(r"[.,;:!?]")


class _Page(HTMLParser):
    """Block elements in page order, each with the blocks of text right in it."""

    def __init__(self, html: str | None, unclosed: frozenset[str] = frozenset()):
        """Elements of the kinds in ``unclosed`` hide nothing beyond the next block."""
        super().__init__(convert_charrefs=True)
        # One entry for each element; element 0 stands for the page.
        self.parent, self.depth, self.last, self.flags, self.marks = [0], [0], [0], [0], [""]
        self.texts: list[tuple[int, str, int]] = []  # element, text, characters in links
        self._open, self._tags, self._buffer = [0], [""], []
        self._hidden: list[tuple[str, int]] = []  # open hidden elements, and how many blocks were open around each
        self._unclosed, self._left_open = unclosed, set()
        self._link, self._linked = False, 0
        self.feed(html or "")
        self.close()
        self._left_open |= {tag for tag, _ in self._hidden}
        if self._left_open - unclosed:  # known only now
            self.__init__(html, unclosed | self._left_open)
            return
        self._flush()
        while self._open:
            self._end()

    def _flush(self) -> None:
        if self._buffer:
            text = " ".join("".join(self._buffer).split())
            if text:
                self.texts.append((self._open[-1], text, min(self._linked, len(text))))
            self._buffer, self._linked = [], 0

    def _end(self) -> None:
        self.last[self._open.pop()] = len(self.parent)
        self._tags.pop()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _HIDDEN:
            self._hidden.append((tag, len(self._tags)))
        elif tag == "a":
            self._link = True
        elif tag == "br":
            self._buffer.append(" ")
        elif tag in _BLOCKS:
            self._flush()
            while self._hidden and self._hidden[-1][0] in self._unclosed:
                self._hidden.pop()
            while tag in _ENDS.get(self._tags[-1], ()):
                self._end()
            if tag in _VOID:
                return
            flags, mark = _FLAGS.get("<" + tag, 0), ""
            for name, value in attrs:
                if name in ("class", "id", "role") and value:
                    for word in _ATTRIBUTE_WORD.findall(value):
                        flags |= _FLAGS.get(word.lower(), 0)
                elif name == "data-kind":
                    mark = value or ""
            self._open.append(len(self.parent))
            self._tags.append(tag)
            self.parent.append(self._open[-2])
            self.depth.append(len(self._open) - 1)
            self.last.append(0)
            self.flags.append(flags)
            self.marks.append(mark or ("main" if tag == "article" else ""))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in _HIDDEN:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in _HIDDEN:
            while any(tag == t for t, _ in self._hidden) and self._hidden.pop()[0] != tag:
                pass
        elif tag == "a":
            self._link = False
        elif tag in _BLOCKS and tag in self._tags:
            self._flush()
            while self._tags[-1] != tag:
                self._end()
            self._end()
            while self._hidden and self._hidden[-1][1] > len(self._tags):
                self._left_open.add(self._hidden.pop()[0])  # the element around it has ended

    def handle_data(self, data: str) -> None:
        if not self._hidden:
            self._buffer.append(data)
            if self._link:
                self._linked += len(data)


def _features(pages: list[_Page]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Features of all elements of all pages; parents, depths, and where each page starts."""
    sizes = np.array([len(p.parent) for p in pages], np.int64)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    page = np.repeat(np.arange(len(pages)), sizes)

    def joined(name: str) -> np.ndarray:
        return np.fromiter((v for p in pages for v in getattr(p, name)), np.int64, int(starts[-1]))

    parent, last = joined("parent") + starts[page], joined("last") + starts[page]
    depth, flags = joined("depth"), joined("flags")
    where = np.array([starts[k] + e for k, p in enumerate(pages) for e, _, _ in p.texts], np.int64)
    numbers = np.array([(len(t), linked, len(_SENTENCE_MARKS.findall(t)), 1) for p in pages for _, t, linked in p.texts], np.float64).reshape(-1, 4)
    # An element's subtree is a run of elements, so its sums are differences.
    sums = [np.concatenate([[0], np.cumsum(np.bincount(where, v, len(parent)))]) for v in numbers.T]
    chars, linked, marks, texts = (s[last] - s[:-1] for s in sums)
    elements = last - np.arange(len(parent))
    children = np.bincount(parent[starts[page] != np.arange(len(parent))], minlength=len(parent))
    before = sums[0][:-1] - sums[0][starts[page]]
    whole = np.maximum(chars[starts[page]], 1)
    own = np.maximum(chars, 1)
    bits = (flags[:, None] >> np.arange(len(_TAG_GROUPS) + len(_ATTRIBUTE_WORDS))) & 1
    x = np.column_stack([
        depth, np.log1p(chars), chars / whole, chars / np.maximum(chars[parent], 1), linked / own, marks / own,
        np.log1p(chars / elements), np.log1p(chars / np.maximum(texts, 1)), children, children[parent], before / whole,
        chars[parent] / whole, linked[parent] / np.maximum(chars[parent], 1), bits, bits[parent], bits[parent[parent]],
    ])
    return x, parent, depth, starts


def label_elements(trees: Trees, x: np.ndarray, parent: np.ndarray, depth: np.ndarray) -> np.ndarray:
    """The likeliest kinds in which no element contradicts the one around it."""
    best = trees.log_probabilities(x)
    is_leaf = np.ones(len(x), bool)
    inner = np.flatnonzero(depth > 0)
    is_leaf[parent[inner]] = False
    best[is_leaf, MIXED] = -np.inf
    levels = [np.flatnonzero(depth == d) for d in range(int(depth.max(initial=0)) + 1)]
    for level in levels[:0:-1]:
        for kind in (NONE, MAIN):
            np.add.at(best[:, kind], parent[level], best[level, kind])
        np.add.at(best[:, MIXED], parent[level], best[level].max(axis=1))
    kinds = best.argmax(axis=1)
    for level in levels[1:]:
        around = kinds[parent[level]]
        kinds[level] = np.where(around == MIXED, kinds[level], around)
    return kinds


_CONTAINERS = ['article', 'main', 'div', 'section', 'div class="post-content"', 'div id="content"', 'div class="article-body"',
               'section class="story"', 'div class="entry"', 'main role="main"']
_ADDED = {
    "links": ['aside class="sidebar"', 'div class="related"', 'div class="menu"', 'nav class="breadcrumbs"', 'div class="share social"', 'ul class="tags"', 'header'],
    "prose": ['div class="comments"', 'section id="comments"', 'div class="comment"', 'aside', 'div class="sidebar"', 'div class="cookie-notice"',
              'div class="banner ad"', 'div class="newsletter"', 'form', 'div class="popup"', 'div class="sponsored"', 'header class="masthead"', 'footer', 'div class="notice"'],
}


def vary(html: str, chance: random.Random) -> str:
    """A page with its article in some container and parts of other kinds added."""
    start, end = re.search(r"<article\b[^>]*>", html), html.rfind("</article>")
    if not start or end < start.end():
        return html
    article = html[start.end() : end]
    sentences = [s for s in re.split(r"<[^>]*>|(?<=\.) ", article) if s.strip()] or ["."]

    def part() -> str:
        kind = chance.choice(sorted(_ADDED))
        opening = chance.choice(_ADDED[kind])
        if kind == "links":
            inside = "".join(f'<li><a href="/">{chance.choice(sentences)[:25]}</a></li>' for _ in range(chance.randint(2, 8)))
        else:
            inside = "".join(f"<p>{' '.join(chance.choices(sentences, k=chance.randint(1, 3)))}</p>" for _ in range(chance.randint(1, 5)))
        return f'<{opening} data-kind="other">{inside}</{opening.split()[0]}>'

    def parts() -> str:
        return "".join(part() for _ in range(chance.choice([0, 0, 1, 2])))

    # Some parts stand within the article, between two of its paragraphs.
    breaks = [m.end() for m in re.finditer(r"</p>", article)]
    if breaks and chance.random() < 0.3:
        at = chance.choice(breaks)
        article = article[:at] + part() + article[at:]
    opening = chance.choice(_CONTAINERS)
    page = f'{parts()}<{opening} data-kind="main">{article}</{opening.split()[0]}>{parts()}'
    if chance.random() < 0.3:
        page = f"<div>{page}</div>"
    return html[: start.start()] + page + html[end + len("</article>") :]


def _true_kinds(page: _Page) -> np.ndarray:
    """Kinds of a page's elements, from its marked article."""
    inside = np.zeros(len(page.parent), bool)
    for k in range(1, len(inside)):
        inside[k] = page.marks[k] == "main" or inside[page.parent[k]] and page.marks[k] != "other"
    main, other = np.zeros(len(inside)), np.zeros(len(inside))
    for element, text, _ in page.texts:
        (main if inside[element] else other)[element] += len(text)
    for k in range(len(inside) - 1, 0, -1):
        main[page.parent[k]] += main[k]
        other[page.parent[k]] += other[k]
    return np.where((main > 0) & (other > 0), MIXED, np.where(main > 0, MAIN, NONE))


def learn(pages: DataFrame, max_pages: int = 400, max_chars: int = 100_000, html_col: str = "html", seed: int = 7) -> Trees:
    """Train on about ``max_pages`` random pages of those that mark their article and
    have fewer than ``max_chars`` characters, each as it is and in two variants.
    Without any such page, nothing is main text."""
    marked = pages.select(F.col(html_col).alias("html")).where(F.col("html").contains("<article") & (F.length("html") < max_chars))
    chance = random.Random(seed)
    sample = [r["html"] for r in about(marked, max_pages, "html").orderBy(F.xxhash64("html")).collect()]
    parsed = [_Page(h) for html in sample for h in (html, vary(html, chance), vary(html, chance))]
    if not parsed:
        return Trees(np.zeros((3, 1), np.int64), np.zeros((3, 1)), np.array([[9.0, 9.0], [0.0, 0.0], [0.0, 0.0]]), 3)
    return fit(_features(parsed)[0], np.concatenate([_true_kinds(p) for p in parsed]), 3)


def main_text(htmls: list[str | None], trees: Trees) -> list[str]:
    """Main text of each page: its blocks in page order, one on each line."""
    pages = [_Page(h) for h in htmls]
    if not pages:
        return []
    x, parent, depth, starts = _features(pages)
    chosen = label_elements(trees, x, parent, depth)
    either = trees.log_probabilities(x[chosen == MIXED])
    # Text right in an element that holds both kinds goes by the likelier one.
    chosen[chosen == MIXED] = either[:, MAIN] > either[:, NONE]
    return ["\n".join(t for e, t, _ in p.texts if chosen[starts[k] + e] == MAIN) for k, p in enumerate(pages)]


def extract(pages: DataFrame, trees: Trees, keep: tuple[str, ...] = ("page_id", "url"), html_col: str = "html") -> DataFrame:
    """One row per page: the columns in ``keep``, text and n_chars.

    ``text`` is empty for a null or empty page and for one without main text.
    Repeated rows give the same text each; long pages are read whole.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                texts = main_text(part.column(len(keep)).to_pylist(), trees)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[: len(keep)], pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                    [*keep, "text", "n_chars"])

    rows = pages.select(*keep, F.col(html_col).alias("_html"))
    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in rows.schema.fields[: len(keep)])
    return rows.mapInArrow(run, schema + "text string, n_chars long")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    return extract(pages, learn(pages))

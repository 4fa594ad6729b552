"""Main text of web pages by their ratio of text to tags.

A page is read as a stream of parser events and laid out in lines, one per
block element.  Article text has much text per tag; menus and link lists have
little.  The ratios are smoothed with a Gaussian along the page, so a short
paragraph between long ones counts with them, and a threshold between the two
clusters of ratios selects the content lines.  The article is the smallest region
of the page that holds all of them, or all article elements of a page that marks
them.  It is taken as a whole with the title above it, without menus, scripts and
the like.  A class name such as "comments" or "related" alone removes nothing: such
a block does not point out the article, and is left out where it lies beside the
article or has little text per tag.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
# Elements without article text, whatever is in them.
OTHER = set("nav footer aside script style noscript template head title iframe object svg canvas select textarea datalist button dialog menu audio video map".split())
# Elements that delimit regions.
REGION = set("body article main section div td".split())
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
TELLING = HEADINGS | {"a", "article", "main"}
# Words in class, id or role that hint at something else than the article.
OTHER_NAMES = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie cookies "
    "consent disclaimer discussion footer form header login masthead menu modal nav navbar navigation newsletter notice notices pager pagination "
    "popup promo promoted related recommended replies reply respond search share sharing sidebar signup social sponsor sponsored subscribe "
    "subscription tags toolbar widget".split()
)
# Words that leave no doubt: such a block is part of the article only if it holds its title or most of the text.
CERTAIN_NAMES = set("ad ads advert adverts advertisement advertising comments consent cookie cookies footer newsletter notice notices popup share sharing sponsored subscribe".split())
# Beside these words "header" means the head of the article, not of the site.
ARTICLE_NAMES = set("article blog content entry post section story text title".split())
COMMENT_NAMES = {"comment", "comments", "reply", "related", "promo"}
# Elements that are named for their subject or look, or that hold the article itself.
NEVER_DOUBTED = INLINE | HEADINGS | {"html", "body", "main"}
_names = re.compile(r"[a-z]+").findall
SMOOTHING = 1.0
# So many characters a tag are running text on any page, however long its other paragraphs are.
RUNNING = 40.0
# Longer lines do not lend more to their neighbours.
LONG = 100.0


@dataclass
class Line:
    """Text of one block, with the number of tags in it and the region it lies in."""

    region: int
    other: bool
    doubts: tuple[int, ...] = ()
    heading: str = ""
    links_only: bool = True
    parts: list[str] = field(default_factory=list)
    tags: int = 0


@dataclass
class _Open:
    tag: str
    region: int
    other: bool
    doubts: tuple[int, ...] = ()
    # The tags around it, itself included, that tell what its text is.
    within: frozenset[str] = frozenset()


def is_certain(tag: str, attrs: list) -> bool:
    """Whether the names of an element say that it is an advert, a notice, a footer or readers' comments."""
    if tag in NEVER_DOUBTED:
        return False
    for key, value in attrs:
        if key in ("class", "id", "role") and value:
            certain = {"comments"} if tag == "section" and key == "id" else CERTAIN_NAMES
            # A word of the name or the last part of it: "user-comments", but not "has-ads" or "cookie-recipes".
            if any((words := _names(name)) and words[-1] in certain and words[0] not in ("has", "with", "no") for name in value.lower().split()):
                return True
    return False


def hints(tag: str, attrs: list, inside: bool) -> bool:
    """Whether the names of an element hint at something else than the article; ``inside`` one, its header belongs to it."""
    if tag in NEVER_DOUBTED:
        return False
    if tag == "header" and not inside:
        return True
    # The id of a section is the word of its heading.
    keys = ("class", "role") if tag == "section" else ("class", "id", "role")
    for token in (t for key, value in attrs if key in keys and value for t in value.lower().split()):
        words = set(_names(token))
        found = words & (COMMENT_NAMES if tag == "article" else OTHER_NAMES)
        if found - {"header"} or found and not inside and not words & ARTICLE_NAMES:
            return True
    return False


class PageLines(HTMLParser):
    """Collects the lines of a page from parser events."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open = [_Open("", 0, False)]
        self.above = {0: 0}
        self.articles: dict[int, tuple[str, tuple[int, ...]]] = {}
        # Elements that may be something else, by number: whether their names say so, or only that they are forms.
        self.doubted: list[bool] = []
        self.certain: set[int] = set()
        self.lines: list[Line] = []
        self.fresh = True

    def _line(self) -> Line:
        if self.fresh or not self.lines:
            now = self.open[-1]
            self.lines.append(Line(now.region, now.other, now.doubts, min(now.within & HEADINGS, default="")))
            self.fresh = False
        return self.lines[-1]

    def handle_starttag(self, tag, attrs):
        if tag not in INLINE:
            self.fresh = True
        self._line().tags += 1
        if tag in VOID:
            return
        outer = self.open[-1]
        hidden = any(key == "hidden" or key == "aria-hidden" and value == "true" for key, value in attrs)
        hinted = hints(tag, attrs, bool(outer.within & {"article", "main"}))
        # An article within an article is a comment on it, if it is named so.
        other = outer.other or tag in OTHER or hidden or tag == "article" and hinted and "article" in outer.within
        doubts = outer.doubts
        certain = is_certain(tag, attrs)
        if hinted or certain or tag == "form":
            doubts += (len(self.doubted),)
            if certain:
                self.certain.add(len(self.doubted))
            self.doubted.append(hinted or certain)
        region = outer.region
        if tag in REGION:
            region = len(self.above)
            self.above[region] = outer.region
            if tag in ("article", "main") and not other:
                self.articles[region] = tag, doubts
        within = outer.within | {tag} if tag in TELLING else outer.within
        self.open.append(_Open(tag, region, other, doubts, within))
        if tag not in INLINE or other != outer.other:
            self.fresh = True

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.fresh = True
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag == tag:
                if self.open[at].other != self.open[at - 1].other:
                    self.fresh = True
                del self.open[at:]
                break
            if tag in INLINE and self.open[at].tag not in INLINE:
                break  # an inline end tag closes nothing beyond its block

    def handle_data(self, data):
        if data.strip() or not self.fresh:
            line = self._line()
            line.parts.append(data)
            if line.links_only and any(map(str.isalnum, data)):
                line.links_only = "a" in self.open[-1].within


def content_threshold(ratios: np.ndarray) -> float:
    """The value between the two clusters of ratios, found by moving their centres to the means."""
    low, high = ratios.min(), ratios.max()
    for _ in range(50):
        middle = (low + high) / 2
        upper = ratios > middle
        if not upper.any() or upper.all():
            break
        new = ratios[~upper].mean(), ratios[upper].mean()
        if new == (low, high):
            break
        low, high = new
    return (low + high) / 2


def smoothed(ratios: np.ndarray, width: float = SMOOTHING) -> np.ndarray:
    reach = int(np.ceil(3 * width))
    weights = np.exp(-0.5 * (np.arange(-reach, reach + 1) / width) ** 2)
    return np.convolve(np.pad(ratios, reach, mode="edge"), weights / weights.sum(), mode="valid")


def article_regions(marks: dict[int, str], content: list[tuple[set[int], int]]) -> set[int]:
    """The regions that make up the article, from the article and main elements and the
    regions around each content line with its length."""
    articles = {r for r, tag in marks.items() if tag == "article"}
    marked = [(around, length) for around, length in content if around & marks.keys()]
    # Where most content lies outside the article elements, they are only teasers beside it.
    if 2 * sum(length for _, length in marked) >= sum(length for _, length in content):
        return articles | {r for around, _ in marked if not around & articles for r in around & marks.keys()}
    return {max(set.intersection(*[around for around, _ in content]))}


def main_text(html: str) -> str:
    """The text of the article of a page: its blocks in order, joined by single spaces."""
    page = PageLines()
    page.feed(html)
    if page.rawdata.startswith("<!--"):  # a comment without an end goes on to the end of the page
        page.rawdata = ""
    page.close()
    texts = [" ".join("".join(line.parts).split()) for line in page.lines]
    lines = [(line, text) for line, text in zip(page.lines, texts) if text and not line.other]
    if not lines:
        return ""
    around: dict[int, set[int]] = {0: {0}}
    for region, outer in page.above.items():
        around[region] = around[outer] | {region}
    # What holds most of the text is no side matter, whatever its name, unless the article is marked outside it.
    held = Counter()
    for line, text in lines:
        held.update(dict.fromkeys(line.doubts, len(text)))
    named = {d for d, by_name in enumerate(page.doubted) if by_name}
    with_title = {d for line, _ in lines if line.heading == "h1" for d in line.doubts}
    marked = any(around[line.region] & page.articles.keys() and not named.intersection(line.doubts) for line, _ in lines)
    total = sum(len(text) for _, text in lines)
    most = {d for d, length in held.items() if 2 * length >= total}
    beside_article = {d for d in named if d not in most or (marked or d in page.certain) and d not in with_title}
    marks = {r: tag for r, (tag, doubts) in page.articles.items() if not beside_article.intersection(doubts)}
    clear = np.array([not beside_article.intersection(line.doubts) for line, _ in lines])
    if not clear.any():
        clear[:] = True
    ratios = np.array([len(text) / max(line.tags, 1) for line, text in lines], dtype=float)
    smooth = smoothed(np.minimum(ratios, LONG))
    least = min(content_threshold(smooth[clear]), RUNNING) - 1e-9
    # Neighbours count only for lines with text of their own: a menu beside the article stays one.
    content = clear & (np.where([line.links_only for line, _ in lines], ratios, np.maximum(ratios, smooth)) >= least)
    if not content.any():
        content = clear
    regions = article_regions(marks, [(around[line.region], len(text)) for (line, text), chosen in zip(lines, content) if chosen])
    # Doubted elements stay in the article if any of their lines is running text.
    empty = set(range(len(page.doubted))).difference(most - beside_article, *[line.doubts for (line, _), ratio in zip(lines, ratios) if ratio >= least])
    empty |= page.certain - with_title - (most - beside_article)
    kept = [bool(around[line.region] & regions) and not empty.intersection(line.doubts) for line, _ in lines]
    if not any(kept):
        kept = content.tolist()
    # Without article elements the region can begin with menus: blocks of nothing but links.
    own_text = {line.region for line, _ in lines if not line.links_only}
    for n in range(int(content.argmax())):
        region = lines[n][0].region
        kept[n] = kept[n] and (region in own_text or bool(around[region] & marks.keys()))
    if not any(keep and line.heading == "h1" for (line, _), keep in zip(lines, kept)):
        # The title stands above the article: a main heading, or others right beside its regions.
        beside = set().union(*[around[r] for r in regions])
        headed = any(keep and line.heading for (line, _), keep in zip(lines, kept))
        for n in range(kept.index(True)):
            line = lines[n][0]
            # The main heading in the head of a site is the title only if the article has no heading.
            doubted = bool(beside_article.intersection(line.doubts))
            kept[n] = line.heading == "h1" and not (doubted and headed) or bool(line.heading) and line.region in beside and not doubted
    return " ".join(text for (_, text), keep in zip(lines, kept) if keep)


def extract_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` with ``text``, the main text of the whole ``html``, and ``n_chars``, its length.

    Null and empty pages, and pages without an article, have an empty text.  Columns
    of ``pages`` with these two names are replaced.
    """

    @arrow_udf("string")
    def extracted(sources: pa.Array) -> pa.Array:
        return pa.array([main_text(source.as_py()) for source in sources], pa.string())

    return pages.withColumn("text", extracted(F.coalesce(F.col(html), F.lit("")))).withColumn("n_chars", F.length("text").cast("bigint"))

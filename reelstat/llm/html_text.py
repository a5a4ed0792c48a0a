"""Main text of web pages.

A standard-library parser streams through a page and cuts it into lines at block boundaries,
leaving out elements that never hold article text. Class and id names such as ``sidebar-right`` also
stand on elements that wrap the article, and some pages lie in one large form; those are found by what
they hold and stay. A menu that is never closed ends where the article starts. Each line has a text-to-tag ratio; the ratios
are smoothed with a Gaussian and clustered by a threshold, and the dense lines mark the content
regions. A region reaches as far as the article, ``main`` or content element around it, so short
paragraphs and table cells stay wherever they are in it. On pages without such an element a region is
the innermost sectioning element, and whatever lies between two dense lines stays too.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Elements without article text.
SKIPPED = frozenset(
    "head script style noscript template nav footer aside button select textarea iframe object svg canvas "
    "audio video menu dialog".split()
)
#: Elements that start and end a line.
BLOCKS = frozenset(
    "address article blockquote body caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 "
    "header hgroup hr html legend li main ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements that bound a content region, where no element of CONTAINERS or CONTENT_NAMES is around them.
SECTIONS = frozenset("article main section body html div td".split())
#: Elements that hold a whole article; only one of a higher rank bounds a region inside another.
CONTAINERS = {"article": 3, "main": 2}
#: Class and id names of elements that hold an article.
CONTENT_NAMES = re.compile(r"((article|blog|entry|main|page|post|story)[-_]?)?(body|content|text)|article|entry|post|story", re.IGNORECASE)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: An open element of the first kind ends where one of the second kind starts.
ENDED_BY = {
    "p": BLOCKS,
    "li": frozenset(["li"]),
    "dt": frozenset(["dt", "dd"]),
    "dd": frozenset(["dt", "dd"]),
    "td": frozenset(["td", "th", "tr"]),
    "th": frozenset(["td", "th", "tr"]),
    "tr": frozenset(["tr"]),
    "head": frozenset(["body"]),
}
#: Class and id names of menus, notices, adverts, sidebars and reader comments.
SKIPPED_NAMES = re.compile(
    r"(ads?|adverts?|advertisements?|advertising|banners?|breadcrumbs?|comments?|comment-?list|consent|cookies?|disqus.*|"
    r"discussion|footer|gdpr|header|masthead|menus?|nav|navbar|navigation|newsletter|notices?|pagination|popup|promos?|"
    r"related|replies|respond|share|sharing|sidebars?|social|sponsor(ed|s)?|subscribe|toolbar|widgets?)([-_].*)?",
    re.IGNORECASE,
)
#: Elements of running text, which such a name removes only if it is the whole name.
TEXTS = frozenset("section p li td th dt dd figure blockquote pre".split())
#: Names that headings and parts of an article also have.
ARTICLE_PARTS = frozenset(["discussion", "header"])
SKIPPED_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert".split())
#: Those of the names that mark what readers wrote, which can be longer than the article.
READER_NAMES = re.compile(r"(comments?|comment-?list|disqus.*|discussion|replies|respond)([-_].*)?", re.IGNORECASE)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())


@dataclass
class _Line:
    section: int
    parts: list[str] = field(default_factory=list)
    tags: int = 0


@dataclass
class _Named:
    """A form or an element with a skipped name, and what it holds."""

    parent: int  # the named element around it, -1 for none
    readers: bool
    tags: set[str]
    inside: bool = False  # an article, main or content element
    chars: int = 0  # outside links


class _PageLines(HTMLParser):
    """Collects the lines of a page with their tag counts and sections. Elements with a skipped name
    are left out, but for the ``wrappers``, given by their place among all such elements. With
    ``open_menus``, menus end where a heading, paragraph or article starts."""

    def __init__(self, wrappers: frozenset[int] = frozenset(), open_menus: bool = False) -> None:
        super().__init__(convert_charrefs=True)
        self.wrappers, self.open_menus = wrappers, open_menus
        self.menu_left_open = False
        self.named: list[_Named] = []
        self.outside = _Named(-1, False, set())
        self.inside_chars = 0  # of text in an article, main or content element, outside named ones
        self.in_link = False
        # name, whether its text is left out for certain, or by a name, the named element around, section
        self.open: list[tuple[str, bool, bool, int, int]] = []
        self.places: dict[str, list[int]] = defaultdict(list)  # of every open element, by name
        self.bounds: list[int] = []  # places of open SECTIONS
        self.lines = [_Line(0)]
        self.sections = [(0, "", 0)]  # rank, tag, section around

    def _skipped(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag == "header":
            return not (self.places["article"] or self.places["main"])
        given = dict(attrs)
        if tag in SKIPPED or "hidden" in given or given.get("aria-hidden") == "true":
            return True
        if re.search(r"display\s*:\s*none", given.get("style") or ""):
            return True
        return tag not in ("html", "body", "main", "article") and given.get("role") in SKIPPED_ROLES

    def _rank(self, tag: str, attrs: list[tuple[str, str | None]]) -> int:
        given = dict(attrs)
        names = f"{given.get('class') or ''} {given.get('id') or ''}".split()
        named = tag in ("div", "section", "td") and any(CONTENT_NAMES.fullmatch(n) for n in names)
        return max(CONTAINERS.get(tag, 0), CONTAINERS.get(given.get("role") or "", 0), int(named))

    def _named(self, tag: str, attrs: list[tuple[str, str | None]], parent: int, inside: bool) -> _Named | None:
        if tag in ("html", "body", "main") or tag in _HEADINGS:
            return None
        given = dict(attrs)
        names = f"{given.get('class') or ''} {given.get('id') or ''}".lower().split()
        if tag in TEXTS and inside:
            names = [n for n in names if n not in ARTICLE_PARTS and not re.search("[-_]", n.removesuffix("-list"))]
        readers = any(READER_NAMES.fullmatch(n) for n in names)
        if readers or tag == "form" or (tag != "article" and any(SKIPPED_NAMES.fullmatch(n) for n in names)):
            return _Named(parent, readers, {tag} & {"form"}, inside)
        return None

    def found_wrappers(self) -> frozenset[int]:
        """The named elements that hold the article: ``main`` or an article with its title; on a page
        that has neither elsewhere, most of the text; inside of these, nearly all text."""
        chars = [named.chars for named in self.named]
        for i, named in reversed([*enumerate(self.named)]):
            if named.parent >= 0:
                self.named[named.parent].tags |= named.tags - {"form"}
                if not named.readers:
                    chars[named.parent] += chars[i]
        found = frozenset(i for i, named in enumerate(self.named) if "main" in named.tags or {"article", "h1"} <= named.tags)
        elsewhere = bool(found or self.outside.tags & {"main", "article"})
        share = 0.9 if elsewhere else 0.5
        rivals = [named for named in self.named if not named.readers and (named.inside or not elsewhere)]
        total = (self.inside_chars if elsewhere else self.outside.chars) + sum(named.chars for named in rivals)
        # a form without any paragraph or title is one to fill in
        holds = lambda named: "form" not in named.tags or named.tags & {"p", "h1"}
        return found | {i for i, named in enumerate(self.named) if not named.readers and (named.inside or not elsewhere) and holds(named) and chars[i] > share * total}

    def _line_ends(self) -> None:
        section = self.open[-1][4] if self.open else 0
        if self.lines[-1].parts:
            self.lines.append(_Line(section))
        else:
            self.lines[-1].section = section

    def _close(self, place: int) -> bool:
        """Ends the open element at ``place`` and all inside it; returns whether one is a block."""
        blocks = False
        for tag, *_ in reversed(self.open[place:]):
            self.places[tag].pop()
            blocks = blocks or tag in BLOCKS
        del self.open[place:]
        while self.bounds and self.bounds[-1] >= place:
            self.bounds.pop()
        return blocks

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.open_menus and self.places["nav"] and (tag in ("main", "article", "p") or tag in _HEADINGS):
            self._close(self.places["nav"][0])
        while self.open and tag in ENDED_BY.get(self.open[-1][0], ()):
            self._close(len(self.open) - 1)
        skipped, by_name, around, section = self.open[-1][1:] if self.open else (False, False, -1, 0)
        if tag == "br":
            self.handle_data(" ")
        if tag not in VOID:
            skipped = skipped or self._skipped(tag, attrs)
            if not skipped and (named := self._named(tag, attrs, around, self.sections[section][0] > 0)):
                around = len(self.named)
                by_name = by_name or around not in self.wrappers
                self.named.append(named)
            if not skipped and tag in ("main", "article", "h1", "p"):
                (self.named[around] if around >= 0 else self.outside).tags.add(tag)
            self.in_link = self.in_link or tag == "a"
            if tag in SECTIONS:
                rank, rank_around = self._rank(tag, attrs), self.sections[section][0]
                if rank > rank_around or not rank_around:
                    self.sections.append((rank, tag, section))
                    section = len(self.sections) - 1
                self.bounds.append(len(self.open))
            self.places[tag].append(len(self.open))
            self.open.append((tag, skipped, by_name, around, section))
        if tag in BLOCKS:
            self._line_ends()
        if not (skipped or by_name):
            self.lines[-1].tags += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self.in_link = self.in_link and tag != "a" and tag not in BLOCKS
        if not self.places[tag]:
            return
        place = self.places[tag][-1]
        if self.bounds and self.bounds[-1] > place and tag not in SECTIONS and tag not in SKIPPED and tag != "form":
            return  # a stray end tag closes nothing outside its section
        self.menu_left_open = self.menu_left_open or (tag in ("body", "html") and bool(self.places["nav"]))
        if self._close(place):
            self._line_ends()

    def close(self) -> None:
        super().close()
        self.menu_left_open = self.menu_left_open or bool(self.places["nav"])

    def handle_data(self, data: str) -> None:
        _, skipped, by_name, around, section = self.open[-1] if self.open else ("", False, False, -1, 0)
        if skipped:
            return
        if not self.in_link:
            (self.named[around] if around >= 0 else self.outside).chars += len(data.strip())
            self.inside_chars += len(data.strip()) if around < 0 and self.sections[section][0] else 0
        if not by_name:
            self.lines[-1].parts.append(data)


def content_lines(ratios: np.ndarray, sigma: float = 1.0) -> np.ndarray:
    """Which lines are content: text-to-tag ratios, smoothed with a Gaussian of width ``sigma``
    and cut at their standard deviation (or at the mean, where that is lower, so that a page of
    like lines is content throughout)."""
    reach = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    smooth = np.convolve(np.pad(ratios, reach, mode="edge"), kernel / kernel.sum(), mode="valid")
    return smooth >= min(smooth.std(), smooth.mean() * (1 - 1e-9))


def _parsed(html: str, *how) -> _PageLines:
    page = _PageLines(*how)
    page.feed(html)
    page.close()
    return page


def main_text(html: str | None) -> str:
    """The main text of a page: its blocks in page order, one per line, white space inside a
    block as single blanks. Empty for NULL, an empty page or a page without text."""
    if not html:
        return ""
    page = _parsed(html)
    if page.menu_left_open:
        page = _parsed(html, frozenset(), True)
    if wrappers := page.found_wrappers():
        page = _parsed(html, wrappers, page.open_menus)
    lines = [(line, text) for line in page.lines if (text := " ".join("".join(line.parts).split()))]
    if not lines:
        return ""
    dense = content_lines(np.array([len(text) / max(1, line.tags) for line, text in lines]))
    regions = {line.section for (line, _), chosen in zip(lines, dense) if chosen}
    kept = [_region(page, line.section, regions) in regions for line, _ in lines]
    if not any(page.sections[region][0] for region in regions):
        first, last = np.flatnonzero(dense)[[0, -1]]
        kept[first : last + 1] = [True] * (last + 1 - first)
    return "\n".join(text for (_, text), stays in zip(lines, kept) if stays)


def _region(page: _PageLines, section: int, regions: set[int]) -> int:
    """The section that decides on a line: a table cell without dense lines goes with its table."""
    while page.sections[section][:2] == (0, "td") and section not in regions:
        section = page.sections[section][2]
    return section


def extract_text(html: Column) -> Column:
    """:func:`main_text` of a column."""

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pages.map(main_text, na_action=None)

    return extract(html)


def extract_pages(pages: DataFrame, *, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with the main text of each page in place of its html, and its length in code
    points as ``n_chars``. A page without main text keeps its row, with an empty text."""
    found = pages.withColumn(text_col, extract_text(F.col(html_col)))
    return (found if text_col == html_col else found.drop(html_col)).withColumn("n_chars", F.length(text_col).cast("bigint"))

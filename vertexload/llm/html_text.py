"""Main text of web pages by composite text density.

A page is parsed into a tree. Elements that by their tag, role, id or class are
menus, notices, adverts, forms, comments and the like are cut off first, but an
id or class cuts nothing off that holds the article or most of the text. Each
remaining element gets a density: its characters per tag, lowered by the share
that stands in links. The container whose children's densities have the
greatest sum holds the article; other parts are added if they are at least as
dense as the thinnest element between that container and the body. On a page that
marks no article, so are the parts right beside that container, such as a title or
a short last section, unless they are mostly links.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
CONTAINERS = frozenset("article blockquote body center div dl main ol section table tbody td tr ul".split())
#: Elements that never hold the article.
DROPPED_TAGS = frozenset(
    "aside audio button canvas datalist dialog embed footer form head iframe input label legend map menu nav noscript object "
    "optgroup option script select style svg template textarea title video".split()
)
DROPPED_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())
#: Words in an id or class that mark an element beside the article.
DROPPED_NAMES = frozenset(
    "ad ads adsense advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments commentlist consent cookie cookies "
    "disclaimer disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice notices notification overlay pager pagination "
    "popup promo promoted promotion recommended related replies reply respond share sharing sidebar signup skip social sponsor sponsored "
    "subscribe subscription toolbar widget widgets".split()
)
#: Those of them that mark what readers wrote, which can be longer than the article.
COMMENT_NAMES = frozenset("comment comments commentlist disqus replies reply respond".split())
#: What an opening tag closes, if open: an element of this kind that isn't outside the second set.
CLOSES = {
    "li": (frozenset(["li"]), frozenset(["ul", "ol", "menu"])),
    "dt": (frozenset(["dt", "dd"]), frozenset(["dl"])),
    "dd": (frozenset(["dt", "dd"]), frozenset(["dl"])),
    "tr": (frozenset(["tr"]), frozenset(["table"])),
    "td": (frozenset(["td", "th"]), frozenset(["tr", "table"])),
    "th": (frozenset(["td", "th"]), frozenset(["tr", "table"])),
    "option": (frozenset(["option"]), frozenset(["select"])),
}
_IN_P = (frozenset(["p"]), frozenset(["table", "td", "button", "object"]))
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)


class Element:
    __slots__ = ("tag", "parent", "parts", "dropped", "names", "plain_chars", "chars", "tags", "link_chars", "link_tags", "density", "density_sum")

    def __init__(self, tag: str, parent: Element | None, dropped: bool = False, names: frozenset[str] = frozenset()):
        self.tag, self.parent, self.dropped, self.names = tag, parent, dropped, names
        self.parts: list[Element | str] = []
        self.plain_chars = self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.density_sum = 0.0


class _Tree(HTMLParser):
    """Elements in page order, parents first."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Element("html", None)
        self.elements = [self.root]
        self.path = [self.root]  # open elements, and below the depths of those of each tag
        self.depths: defaultdict[str, list[int]] = defaultdict(list, html=[0])

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "body") and self.has_open(tag):
            return
        ends = CLOSES.get(tag) or (_IN_P if tag in BLOCKS else None)
        if ends:
            self.close_open(*ends)
        parent = self.path[-1]
        element = Element(tag, parent, parent.dropped or self.is_dropped(tag, attrs), self.dropped_names(tag, attrs))
        parent.parts.append(element)
        self.elements.append(element)
        if tag not in VOID:
            self.depths[tag].append(len(self.path))
            self.path.append(element)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # a slash doesn't close an HTML element

    def handle_endtag(self, tag: str) -> None:
        if tag not in ("html", "body"):
            self.close_open(frozenset([tag]), frozenset(["td", "table"]) - {tag} if tag not in CONTAINERS else frozenset())

    def handle_data(self, data: str) -> None:
        self.path[-1].parts.append(data)

    def has_open(self, tag: str) -> bool:
        return bool(self.depths[tag])

    def innermost(self, tags: frozenset[str]) -> int:
        return max((self.depths[tag][-1] for tag in tags if self.depths[tag]), default=0)

    def close_open(self, tags: frozenset[str], within: frozenset[str]) -> None:
        depth = self.innermost(tags)
        if depth > self.innermost(within):
            for element in self.path[depth:]:
                self.depths[element.tag].pop()
            del self.path[depth:]

    def is_dropped(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag in DROPPED_TAGS:
            return True
        if tag == "header" and not self.has_open("article") and not self.has_open("main"):
            return True
        if not attrs or tag in ("html", "body", "main"):
            return False
        at = dict(attrs)
        return bool(
            (at.get("role") or "").lower() in DROPPED_ROLES
            or "hidden" in at or at.get("aria-hidden") == "true" or _HIDDEN.search(at.get("style") or "")
        )

    def dropped_names(self, tag: str, attrs: list[tuple[str, str | None]]) -> frozenset[str]:
        if not attrs or tag in ("html", "body", "main"):
            return frozenset()
        at = dict(attrs)
        return DROPPED_NAMES.intersection(x.lower() for x in _NAME_PARTS.findall(f"{at.get('id') or ''} {at.get('class') or ''}"))


def drop_named(elements: list[Element]) -> None:
    """Drop elements by id and class, with all they hold.

    One that holds ``main`` or the longest article is a frame around the content
    and stays. So does one within the longest article (or else ``main``, or else
    the page) that has most of its text outside links, and so do all of a name
    that together have most of it: page builders wrap each paragraph in a
    "widget". Long comments count as a frame only on pages that mark no article.
    """
    named = [e for e in elements if e.names and not e.dropped]
    if not named:
        return
    for e in reversed(elements):
        if e.dropped or e.tag == "a":
            e.plain_chars = 0
            continue
        e.plain_chars += sum(len("".join(x.split())) for x in e.parts if isinstance(x, str))
        if e.parent:
            e.parent.plain_chars += e.plain_chars
    articles = [e for e in elements if e.tag == "article" and not e.dropped]
    marked = [e for e in elements if e.tag == "main" and not e.dropped] + ([max(articles, key=lambda e: e.plain_chars)] if articles else [])
    region = marked[-1] if marked else elements[0]
    within = {id(region)}
    for e in elements[1:]:
        if id(e.parent) in within:
            within.add(id(e))
    frames: set[int] = set()
    for at in marked:
        while at and id(at) not in frames:
            frames.add(id(at))
            at = at.parent
    most = region.plain_chars / 2
    beside = COMMENT_NAMES if marked else frozenset()
    named = [e for e in named if id(e) not in frames and (id(e) not in within or e.plain_chars <= most or e.names & beside)]
    chars: dict[str, int] = {}
    own = {id(e): e.names for e in named}
    around = {id(elements[0]): own.get(id(elements[0]), frozenset())}  # names of each element and those it is in
    for e in elements[1:]:
        outer, names = around[id(e.parent)], own.get(id(e), frozenset())
        around[id(e)] = outer | names if names else outer
        if id(e) in within:
            for name in names - outer:
                chars[name] = chars.get(name, 0) + e.plain_chars
    common = {name for name, n in chars.items() if n > most} - beside
    for e in named:
        e.dropped = id(e) not in within or bool(e.names - common)
    for e in elements[1:]:
        e.dropped = e.dropped or e.parent.dropped


def measure(elements: list[Element]) -> None:
    """Set every element's counts, density and the sum of its children's densities."""
    for e in reversed(elements):
        if e.dropped:
            continue
        e.chars += sum(len("".join(x.split())) for x in e.parts if isinstance(x, str))
        if e.tag == "a":
            e.link_chars, e.link_tags = e.chars, e.tags + 1
        if e.parent:
            up = e.parent
            up.chars, up.tags, up.link_chars, up.link_tags = up.chars + e.chars, up.tags + e.tags + 1, up.link_chars + e.link_chars, up.link_tags + e.link_tags
    page = elements[0]
    page_links = page.link_chars / max(page.chars, 1)
    for e in reversed(elements):
        if e.dropped or not e.chars:
            continue
        tags, link_chars, link_tags, other = max(e.tags, 1), max(e.link_chars, 1), max(e.link_tags, 1), max(e.chars - e.link_chars, 1)
        base = math.log(e.chars / other * link_chars + page_links * e.chars + math.e)
        e.density = e.chars / tags * math.log(max(e.chars / link_chars * tags / link_tags, 1)) / math.log(base)
        if e.parent:
            e.parent.density_sum += e.density


def content(elements: list[Element]) -> set[int]:
    """The roots (by ``id``) of the subtrees that hold the main text."""
    found = [e for e in elements if not e.dropped and e.chars]
    holders = [e for e in found if e.tag in CONTAINERS or e.parent is None]
    if not holders:
        return set()
    best = max(holders, key=lambda e: e.density_sum)  # the first of equals, so the outermost
    threshold, at = best.density, best
    while at.parent and at.tag != "body":
        at = at.parent
        threshold = min(threshold, at.density)
        if at.tag in ("article", "main"):
            best = at
    beside = best.parent if not any(e.tag in ("article", "main") for e in found) else None
    if beside is elements[0] or beside and beside.tag == "body":
        beside = None  # what stands apart from the article there is the site's
    roots = {id(best)}
    above, at = set(), best
    while at:
        above.add(id(at))
        at = at.parent
    inside = {id(best)}
    for e in found:
        if e.parent is not None and id(e.parent) in inside:
            inside.add(id(e))
        elif id(e) not in above and id(e.parent) in above and e.tag in BLOCKS and (e.density >= threshold or e.parent is beside and e.link_chars <= e.chars / 2):
            roots.add(id(e))
            inside.add(id(e))
    return roots


def main_text(html: str | None) -> str:
    """The article's blocks in page order, one line each; empty if there is none."""
    if not html:
        return ""
    tree = _Tree()
    tree.feed(html)
    tree.close()
    drop_named(tree.elements)
    measure(tree.elements)
    roots = content(tree.elements)
    lines: list[str] = []
    run: list[str] = []

    def end_block() -> None:
        if line := " ".join("".join(run).split()):
            lines.append(line)
        run.clear()

    stack: list[tuple[Element | str | None, bool]] = [(tree.root, False)]
    while stack:
        part, wanted = stack.pop()
        if part is None:
            end_block()
        elif isinstance(part, str):
            if wanted:
                run.append(part)
        elif not part.dropped:
            wanted = wanted or id(part) in roots
            if part.tag == "br":
                run.append(" ")
            if part.tag in BLOCKS:
                end_block()
                stack.append((None, False))
            stack.extend((x, wanted) for x in reversed(part.parts))
    end_block()
    return "\n".join(lines)


@F.pandas_udf(StringType())
def _main_text(html: pd.Series) -> pd.Series:
    return html.map(main_text, na_action=None)


def extract_text(pages: DataFrame, html: str | Column = "html", to: str = "text") -> DataFrame:
    """Add column ``to``: the main text of each whole page. NULL, empty and
    broken pages give the text that can be found, at least an empty string."""
    return pages.withColumn(to, _main_text(html))

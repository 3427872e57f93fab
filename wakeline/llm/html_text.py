"""Main text of web pages by composite text density.

A page becomes a tree of elements. Text density is the number of characters
for each tag below an element, lowered where much of the text is links. Summed
over the blocks right below an element it peaks where the paragraphs of an article
meet; the least dense element between there and the body sets the threshold
that other parts of the page must reach to count as content. Density grows with
length, so short parts count as well if most of their text stands in paragraphs,
headings or lists and less than half of it is links. Loose text, such as a
greeting, a copyright line or an advert in a ``div``, counts only where it is dense
or stands between the parts of the article.
Menus, adverts and the like take part in the densities but are never written.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

TAG = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/<>]*+)((?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^<>])*+)>|<[!?/][^<>]*+>",
                 re.DOTALL)
UNFINISHED = re.compile(r"</?[a-zA-Z][^<>]*+\Z")
MARKED = re.compile(r"(?<![\w-])(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)

EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements whose content is text up to their end tag, never markup.
RAW = frozenset("script style textarea title noscript iframe xmp noembed noframes template".split())
INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small
    span strike strong sub sup time tt u var wbr""".split())
# Elements that end an open paragraph when they start.
ENDS_PARAGRAPH = frozenset("""address article aside blockquote details dialog dd div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre section table ul""".split())
# Elements that end an open one of the listed kinds when they start.
ENDS_SIBLING = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"),
                "th": ("td", "th"), "option": ("option",)}
BOUNDARY = frozenset("ul ol dl table article section div body".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
TEXT_BLOCKS = HEADINGS | frozenset("blockquote caption dd dt figcaption li p pre td th".split())

# Elements, and names in class, id or role, that mark what isn't the article.
ASIDE_TAGS = frozenset("nav footer aside form button select dialog menu object svg canvas".split()) | RAW
ASIDE_NAMES = frozenset("""ad ads adv advert advertisement advertising adverts banner banners breadcrumb breadcrumbs
    comment comments consent cookie cookies disqus footer gdpr masthead menu menus modal nav navbar navigation
    newsletter notice popup promo promoted related reply replies respond share sharing sidebar signup social sponsor
    sponsored subscribe toolbar widget widgets""".split())
# Names of what readers and lawyers write, which may be longer than the article.
NEVER_ARTICLE = frozenset("comment comments consent cookie cookies disqus gdpr replies reply respond".split())
# Words that may stand beside those in a longer name, such as post-comments.
PLAIN_WORDS = frozenset("""area article articles bar block bottom box button buttons container dropdown entry google
    header holder icons info inner item items law left links list main media mobile outer page panel post posts primary
    right secondary section site slot stories story sub top wrap wrapper""".split())
# Whether an element is an aside: no, unless it turns out to hold the article, or yes.
NO, LIKELY, SURE = range(3)


@dataclass(eq=False)
class Element:
    """An element with its texts and children in page order, and what lies below it.

    ``densest`` is the element with the largest density sum in its subtree.
    ``kept_chars`` leaves out asides, and ``line_chars`` all blocks below; of
    both, ``kept_links`` and ``line_links`` are the characters in links, and
    ``block_chars`` those that stand in paragraphs, headings or lists.
    """

    tag: str
    parent: Element | None
    aside: int = NO
    linked: bool = False
    parts: list[str | Element] = field(default_factory=list)
    chars: int = 0
    tags: int = 0
    link_chars: int = 0
    link_tags: int = 0
    kept_chars: int = 0
    kept_links: int = 0
    block_chars: int = 0
    line_chars: int = 0
    line_links: int = 0
    density: float = 0.0
    density_sum: float = 0.0
    densest: Element | None = None

    def children(self) -> list[Element]:
        return [p for p in self.parts if isinstance(p, Element)]


def aside_kind(tag: str, attributes: str, within: Element) -> int:
    """Whether an element looks like menus, notices, adverts, comments or the like.

    Names count as a whole: ``post-comments`` holds comments, but ``has-sidebar``
    speaks of something else on the page.
    """
    if tag in ASIDE_TAGS:
        return LIKELY if tag == "form" else SURE
    if tag in ("article", "main"):
        return NO
    node = within
    while tag == "header" and node.tag not in ("article", "main"):
        if node.parent is None:
            return SURE
        node = node.parent
    kind = NO
    for mark in MARKED.finditer(attributes or ""):
        for name in (mark[1] or mark[2] or mark[3] or "").lower().split():
            words = {w for w in re.split(r"[^a-z]+", name) if len(w) > 1}
            if words & ASIDE_NAMES and words <= ASIDE_NAMES | PLAIN_WORDS:
                kind = max(kind, SURE if words & NEVER_ARTICLE else LIKELY)
    return kind


def parse(page: str) -> Element:
    """The tree of a page; unclosed and stray tags are tolerated."""
    root = node = Element("html", None)
    at, still_open = 0, Counter()

    def close(opened: Element) -> Element:
        """End the elements from the current one up to ``opened``."""
        below = node
        while below is not opened.parent:
            still_open[below.tag] -= 1
            below = below.parent
        return below

    found = TAG.search(page)
    while found:
        if found.start() > at:
            node.parts.append(html.unescape(page[at:found.start()]))
        at = found.end()
        tag = (found[2] or "").lower()
        if tag and found[1]:
            opened = node if still_open[tag] else root
            while opened.parent and opened.tag != tag and not (tag in INLINE and opened.tag not in INLINE):
                opened = opened.parent
            if opened.parent and opened.tag == tag:
                node = close(opened)
        elif tag and tag not in ("html", "head", "body"):
            if tag in RAW:
                end = re.compile(rf"</{re.escape(tag)}\s*>", re.IGNORECASE).search(page, at)
                at = end.end() if end else len(page)
            else:
                closes = (("p",) if tag in ENDS_PARAGRAPH else ()) + ENDS_SIBLING.get(tag, ())
                opened = node if any(still_open[c] for c in closes) else root
                while opened.parent and opened.tag not in closes:
                    opened = root if opened.tag in BOUNDARY else opened.parent
                if opened.parent:
                    node = close(opened)
                if tag in EMPTY:
                    node.parts.append("" if tag == "wbr" else " ")
                else:
                    child = Element(tag, node, aside_kind(tag, found[3], node), node.linked or tag == "a")
                    node.parts.append(child)
                    still_open[tag] += 1
                    node = child
        found = TAG.search(page, at)
    node.parts.append(html.unescape(UNFINISHED.sub("", page[at:])))
    return root


def in_order(root: Element) -> list[Element]:
    """All elements, parents before their children."""
    found, waiting = [], [root]
    while waiting:
        node = waiting.pop()
        found.append(node)
        waiting += reversed(node.children())
    return found


def free_article(elements: list[Element]) -> None:
    """Clear the marks of asides that are wrapped around the article.

    The article is the longest ``article`` element, or else ``main`` or the whole
    page. Neither what holds it nor what holds most of its unlinked text is an aside.
    """
    if not any(e.aside for e in elements):
        return
    prose: dict[Element, int] = {}
    for node in reversed(elements):
        own = 0 if node.linked else sum(len(p.strip()) for p in node.parts if isinstance(p, str))
        prose[node] = own + sum(prose[c] for c in node.children() if c.aside != SURE)
    apart: set[Element] = set()
    for node in elements:
        if node.aside == SURE or node.parent in apart:
            apart.add(node)
    mains = [e for e in elements if e.tag == "main" and prose[e]]
    articles = [e for e in elements if e.tag == "article" and prose[e] and e not in apart]
    article = max(articles or mains or elements[:1], key=prose.get)
    for node in (article, *mains):
        while node := node.parent:
            node.aside = NO
    for node in in_order(article):
        if node.aside == LIKELY and 2 * prose[node] > prose[article]:
            node.aside = NO


def weigh(elements: list[Element]) -> None:
    """Fill in counts and densities of a whole page."""
    for node in reversed(elements):
        own = sum(len(p.strip()) for p in node.parts if isinstance(p, str))
        below = node.children()
        node.chars = own + sum(c.chars for c in below)
        node.tags = len(below) + sum(c.tags for c in below)
        node.link_chars = node.chars if node.tag == "a" else sum(c.link_chars for c in below)
        node.link_tags = sum(c.link_tags + (c.tag == "a") for c in below)
        kept = [c for c in below if not c.aside]
        line = [c for c in kept if c.tag in INLINE]
        node.kept_chars = own + sum(c.kept_chars for c in kept)
        node.block_chars = node.kept_chars if node.tag in TEXT_BLOCKS else sum(c.block_chars for c in kept)
        node.kept_links = node.linked * own + sum(c.kept_links for c in kept)
        node.line_chars = own + sum(c.line_chars for c in line)
        node.line_links = node.linked * own + sum(c.line_links for c in line)
    body = elements[0]
    linked = body.link_chars / max(1, body.chars)
    for node in reversed(elements):
        chars, tags, link_chars, link_tags = (
            max(1, n) for n in (node.chars, node.tags, node.link_chars, node.link_tags))
        base = math.log(chars / max(1, node.chars - node.link_chars) * node.link_chars + linked * chars + math.e)
        node.density = node.chars / tags * max(0.0, math.log(chars / link_chars * tags / link_tags)) / base
        below = [c for c in node.children() if not c.aside]
        node.density_sum = sum(c.density for c in below if c.tag not in INLINE)
        node.densest = max([node, *(c.densest for c in below)], key=lambda n: n.density_sum)


def content(elements: list[Element]) -> tuple[set[Element], set[Element]]:
    """The roots of all subtrees that hold main text, and the elements around the densest of them.

    A heading beside the text or around it belongs to it even if it is a link.
    """
    best = elements[0].densest
    threshold, node, around = best.density, best, {best}
    while node.parent:
        node = node.parent
        around.add(node)
        threshold = min(threshold, node.density)
    chosen, waiting = {best}, [elements[0]]
    while waiting:
        node = waiting.pop()
        in_blocks = 2 * node.block_chars > node.kept_chars and 2 * node.kept_links < node.kept_chars
        if node.kept_chars and (node.density >= threshold or in_blocks
                                or node.tag in HEADINGS and node.parent in around):
            chosen.add(node.densest)
        waiting += [c for c in node.children() if c not in chosen and not c.aside]
    return chosen, around


def main_text(page: str | None) -> str:
    """The article of one page as plain text, empty if there is none."""
    elements = in_order(parse(page or ""))
    free_article(elements)
    weigh(elements)
    (chosen, around), pieces = content(elements), []
    # Each part with whether it lies in a chosen subtree and whether its line is written.
    waiting: list[tuple[str | Element, bool, bool]] = [(elements[0], False, False)]
    while waiting:
        part, inside, written = waiting.pop()
        if isinstance(part, str):
            pieces.append(part if written else "")
            continue
        gap = "" if part.tag in INLINE else " "
        if part.aside:
            pieces.append(gap)
            continue
        inside = inside or part in chosen
        if part.tag not in INLINE:
            written = part in around and 2 * part.line_links < part.line_chars
        written = written or inside
        waiting += [(gap, True, True), *((p, inside, written) for p in reversed(part.parts)), (gap, True, True)]
    return " ".join("".join(pieces).split())


@F.pandas_udf(T.StringType())
def extract_main_text(pages: pd.Series) -> pd.Series:
    """The main text of each whole page.

    Character references are decoded, white space becomes single spaces, and
    blocks follow one another in page order. Null, empty and text-free pages
    give an empty text.
    """
    return pages.map(main_text, na_action=None)

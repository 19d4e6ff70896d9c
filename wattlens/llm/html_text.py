"""Main text of web pages by composite text density.

Each element's density is its number of characters per tag, lowered by the share of its text
that lies in links. The element whose children have the largest sum of densities holds the
main text. If it is part of an article or main element, all of that counts, short sections and
headings too. Else the least density on the way from it up to the body is the threshold from
which other parts of the page count as main text, and so does the page's title before it. Menus,
footers, adverts, forms and the like are told by their tags and class names and take no part.
Only names of page layout, such as widget, can also stand around the main text.
"""

from __future__ import annotations

import re
from html import unescape
from math import e, log

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlens.llm.batches import map_texts

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*>|"
    r"""<svg(?=[\s/])(?:[^>"']++|"[^"]*+"|'[^']*+')*+(?<=/)>|"""
    r"<(script|style|title|textarea|noscript|template|svg|iframe|select)\b(?:.*?</\1\s*>|.*\Z)|"
    r"""<(/?)([a-z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+|[^>]*)>""",
    re.IGNORECASE | re.DOTALL,
)
_MARKS = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)

#: Formatting within a line; these tags neither break text nor count.
INLINE = frozenset("abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
OUTSIDE = frozenset("aside button dialog footer form head input menu nav".split())
#: Names in class, id or role that mark parts outside the main text, also several in one name, such as cookie-notice.
OUTSIDE_MARKS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer gdpr login menu "
    "modal nav navbar navigation newsletter notice popup promo related replies respond share sharing sidebar signup social sponsor sponsored subscribe widget".split()
)
#: Words that change nothing in such a name, as in comment-list or site-footer.
NEUTRAL = frozenset("area bar block box button buttons container form item items links list main post posts primary secondary section site thread top bottom wrap wrapper".split())
#: Marks that mean nothing on an element around most of the page's text, if no article or main element stands outside it.
LAYOUT_MARKS = frozenset(("sidebar", "widget"))
#: An open element that ends where another of these begins.
CLOSED_BY = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"},
}
NOT_IN_P = frozenset(
    "address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split()
)


class Element:
    __slots__ = ("tag", "parent", "number", "last", "chars", "link_chars", "tags", "links", "sum", "density", "best", "outside", "marked", "told")

    def __init__(self, tag: str, parent: Element | None, number: int, outside: bool):
        self.tag, self.parent, self.number, self.last, self.outside = tag, parent, number, number, outside
        self.chars = self.link_chars = self.tags = self.links = 0
        self.sum, self.density, self.best, self.marked = 0.0, 0.0, self, False
        self.told = tag in ("article", "main") or (parent is not None and parent.told)


def main_text(html: str) -> str:
    """The blocks of the main text, one line each; empty if the page has no text."""
    elements, lines = _parse(html)
    if not lines:
        return ""
    _weigh(elements, lines)
    top = elements[0].best
    around = [top]
    while around[-1].parent:
        around.append(around[-1].parent)
    articles, mains = ([x for x in around if x.tag == tag] for tag in ("article", "main"))
    if articles or mains:
        chosen = {(articles or mains)[-1]}
    else:
        threshold = min(x.density for x in around)
        chosen = {top} | {x.best for x in elements if not x.outside and x.chars and x.density >= threshold}
    if not articles or mains:
        chosen |= _title_and_beside(elements, lines, around, (mains or around)[-1])
    spans = sorted((x.number, x.last) for x in chosen)
    kept, at, end = [], 0, -1
    for element, text, _ in lines:
        while at < len(spans) and spans[at][0] <= element.number:
            end, at = max(end, spans[at][1]), at + 1
        if element.number <= end:
            kept.append(text)
    return "\n".join(kept)


def _title_and_beside(elements: list[Element], lines: list[tuple[Element, str, int]], around: list[Element], within: Element) -> set[Element]:
    """The last h1 before the main text, if that has none, and what else stands in the element around both but for lists of links."""
    titles = [x for x, _, _ in lines if x.tag == "h1" and within.number <= x.number <= around[0].last]
    if not titles or titles[-1].number >= around[0].number:
        return set()
    way = around[1 : 1 + next(i for i, x in enumerate(around) if x.number < titles[-1].number)]
    beside = () if way[-1] is within else (x for x in elements if x.parent in way and not x.outside and x.chars and 2 * x.link_chars <= x.chars)
    return {titles[-1], *beside}


def _parse(html: str) -> tuple[list[Element], list[tuple[Element, str, int]]]:
    """The elements in page order, and the lines with their element and their characters in links."""
    here = Element("body", None, 0, False)
    elements, lines, parts, linked, links = [here], [], [], [], 0

    def end_line() -> None:
        text = " ".join(unescape("".join(parts)).split())
        if text and not here.outside:
            lines.append((here, text, min(len(text), len(" ".join(unescape("".join(linked)).split())))))
        parts.clear()
        linked.clear()

    def add(text: str) -> None:
        parts.append(text)
        if links:
            linked.append(text)

    def close(element: Element) -> Element:
        nonlocal here
        end_line()
        while here is not element:
            here = here.parent
        here = here.parent or here
        return here

    done = 0
    for match in _TAG.finditer(html):
        if match.start() > done:
            add(html[done : match.start()])
        done = match.end()
        tag = (match[3] or "").lower()
        if not tag or tag in ("html", "body"):
            continue
        if tag == "a":
            links = 0 if match[2] else 1
            here.links += not match[2]
            here.tags += not match[2]
            continue
        if tag in INLINE:
            if tag == "br":
                add(" ")
            continue
        if match[2]:
            found = here
            while found and found.tag != tag:
                found = found.parent
            if found and found.parent:
                close(found)
            continue
        while here.parent and (tag in CLOSED_BY.get(here.tag, ()) or (here.tag == "p" and tag in NOT_IN_P) or here.tag == "head"):
            if here.tag == "head" and tag in ("meta", "link", "base"):
                break
            close(here)
        end_line()
        if tag in VOID:
            here.tags += 1
            continue
        marks = _marks(tag, match[4])
        here = Element(tag, here, len(elements), here.outside or _is_outside(tag, here) or not marks <= LAYOUT_MARKS)
        here.marked = bool(marks)
        elements.append(here)
    add(html[done:])
    end_line()
    _leave_out_marked(elements, lines)
    return elements, [line for line in lines if not line[0].outside]


def _leave_out_marked(elements: list[Element], lines: list[tuple[Element, str, int]]) -> None:
    """Put elements with layout marks outside, but for those around most of the page's unlinked text and all its articles."""
    unlinked, told = [0] * len(elements), [0] * len(elements)
    for element, text, linked in lines:
        unlinked[element.number] += len(text) - linked
        told[element.number] += len(text) * element.told
    for element in reversed(elements[1:]):
        unlinked[element.parent.number] += unlinked[element.number]
        told[element.parent.number] += told[element.number]
    for element in elements[1:]:
        around = 2 * unlinked[element.number] > unlinked[0] and told[element.number] == told[0]
        element.outside |= element.parent.outside or (element.marked and not around)


def _is_outside(tag: str, parent: Element) -> bool:
    if tag in OUTSIDE:
        return True
    if tag == "header":
        while parent and parent.tag not in ("article", "main"):
            parent = parent.parent
        return parent is None
    return False


def _marks(tag: str, attributes: str) -> set[str]:
    """The marks in an element's names; a name with any other word, such as has-sidebar, marks nothing."""
    found: set[str] = set()
    if tag in ("article", "main") or "=" not in attributes:
        return found
    for match in _MARKS.finditer(attributes):
        for name in "".join(match.groups("")).lower().split():
            words = set(re.findall(r"[^\W\d_]+", name))
            if words <= OUTSIDE_MARKS | NEUTRAL:
                found |= words & OUTSIDE_MARKS
    return found


def _weigh(elements: list[Element], lines: list[tuple[Element, str, int]]) -> None:
    """Give every element its density, the sum over its children, and the best element within it."""
    for element, text, linked in lines:
        element.chars += len(text)
        element.link_chars += linked
    for element in reversed(elements):
        if (parent := element.parent) and not element.outside:
            parent.chars += element.chars
            parent.link_chars += element.link_chars
            parent.tags += element.tags + 1
            parent.links += element.links
        if parent:
            parent.last = max(parent.last, element.last)
    body = elements[0]
    share = body.link_chars / max(1, body.chars)
    for element in elements:
        element.density = 0.0 if element.outside else _density(element, share)
    own = {element for element, _, _ in lines}
    for element in reversed(elements):
        if element in own:
            element.sum = max(element.sum, element.density)
        if element.sum >= element.best.sum:
            element.best = element
        if (parent := element.parent) and not element.outside:
            parent.sum += element.density
            if element.best.sum > parent.best.sum or parent.best is parent:
                parent.best = element.best


def _density(element: Element, share: float) -> float:
    chars, linked = element.chars, element.link_chars
    if not chars:
        return 0.0
    tags = max(1, element.tags)
    inner = chars / max(1, chars - linked) * linked + share * chars + e
    adjusted = chars / max(1, linked) * tags / max(1, element.links)
    return chars / tags * log(max(1.0, adjusted) + 1) / log(log(inner) + e - 1)


def extract_text(pages: DataFrame) -> DataFrame:
    """One row per row of ``pages``: page_id, url, text and n_chars. A null page has an empty text."""
    keyed = pages.select(F.struct("page_id", "url").alias("page"), "html")

    def work(keys, texts):
        found = [main_text(t) for t in texts]
        return {"page_id": keys.field("page_id"), "url": keys.field("url"), "text": found, "n_chars": list(map(len, found))}

    return map_texts(keyed, work, "page_id long, url string, text string, n_chars long", key="page", text="html")

"""The main text of web pages by line-block distribution.

Markup is stripped so that every block element stands on a line of its own. The text lengths
summed over a sliding window of lines surge where the article starts and dive where it ends.
Lines inside elements that name themselves as something else than the article (menus, footers,
adverts, forms, comments and the like) weigh nothing and are never kept. Where a page marks its
article, such lines inside it are no lines at all, so that they can't cut it in two, and those
outside it weigh nothing either. Surges and dives then decide on every page which stretches stay.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*+)")
QUOTE_OR_END = re.compile(r"""[>"']""")
NAMES = re.compile(r"""(?<![\w-])(?:class|id|role|aria-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:[\s=]|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)

# HTML elements by what they do to text.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template", "svg", "math"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
OTHER = {"nav", "footer", "aside", "form", "button", "select", "dialog", "menu", "head", "object", "canvas", "audio", "video"}
BLOCK = OTHER | {
    "address", "article", "blockquote", "body", "caption", "center", "dd", "details", "div", "dl", "dt",
    "fieldset", "figcaption", "figure", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "html", "legend",
    "li", "main", "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul",
}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Whole class names, ids, roles and labels of what surrounds an article.
SURROUNDINGS = re.compile(
    r"(?:(?:site|page|main|top|bottom|left|right|global|primary|secondary|cookie|gdpr|social)[_-])?"
    r"(?:ads?|advert|adverts|advertisement|advertising|adsense|banner|sponsor|sponsored|promo|promotion|nav|navbar|"
    r"navigation|menu|breadcrumbs?|sidebar|footer|masthead|header|cookies?|consent|notices?|gdpr|popup|modal|overlay|"
    r"newsletter|subscribe|signup|login|search|searchbox|share|sharing|social|related|recommended|recommendations|"
    r"comments?|disqus|replies|respond|pagination|pager|toolbar|widgets?|complementary|contentinfo|alerts?)"
    r"(?:[_-](?:ads?|area|bar|banner|box|buttons?|container|form|icons?|inner|items?|links?|list|menu|notice|posts|"
    r"section|slot|top|unit|widget|wrapper|\d+))?|skip-(?:link|to-content)|"
    r"(?:[a-z]+[_-])?comments?(?:[_-](?:area|box|container|list|section|thread|wrapper))?",
    re.I,
)
NEVER_NAMED = HEADINGS | {"html", "body", "article", "main"}
WINDOW = 3


class Markup:
    """Walks over the tags of a page in linear time, however badly it is formed."""

    def __init__(self, page: str):
        self.page = page
        self.last_end = page.rfind(">")
        self.quotes_close = True

    def tag_end(self, at: int) -> int:
        """Behind the first > from ``at`` on that is in no quoted value, or the first at all if a
        quote stays open."""
        place = at
        while self.quotes_close:
            found = QUOTE_OR_END.search(self.page, place)
            if found and found[0] == ">":
                return found.end()
            place = self.page.find(found[0], found.end()) + 1 if found else 0
            if not place:
                self.quotes_close = False
        return self.page.find(">", at) + 1

    def __iter__(self) -> Iterator[tuple[str, bool, str, str]]:
        """(text before it, whether it closes, name in lower case, attributes) of each tag; the
        last has no name. Comments and what is in ``RAW`` elements are left out."""
        page, at, text = self.page, 0, []
        while (start := page.find("<", at)) >= 0:
            text.append(page[at:start])
            if page.startswith("<!--", start):
                at = page.find("-->", start + 4) + 3
                if at < 3:  # an open comment hides the rest
                    at = len(page)
                continue
            if start > self.last_end:
                at = start
                break
            if page.startswith(("<!", "<?"), start):
                at = page.find(">", start) + 1
                continue
            found = TAG.match(page, start)
            if not found:
                text.append("<")
                at = start + 1
                continue
            at = self.tag_end(found.end())
            name = found[2].lower()
            if name in RAW:
                if not found[1]:
                    close = re.compile(f"</{re.escape(name)}\\s*>", re.I).search(page, at)
                    at = close.end() if close else len(page)
                continue
            yield "".join(text), bool(found[1]), name, page[found.end() : at - 1]
            text = []
        yield "".join(text) + page[at:], False, "", ""


class Element:
    """An open element, and what it and those around it say of their text."""

    __slots__ = ("name", "around", "other", "named", "article")

    def __init__(self, name: str, around: Element | None, other: bool, named: bool):
        self.name, self.around = name, around
        self.other = other or bool(around and around.other)
        self.article = name in {"article", "main"} or bool(around and around.article)
        self.named = named


def page_lines(page: str) -> Iterator[tuple[str, bool, bool]]:
    """(text, in the article's surroundings, in an article or main element) of each block."""
    inner: Element | None = None
    elements: list[Element] = []
    is_open: Counter[str] = Counter()
    texts: list[str] = []
    lines: list[tuple[str, Element | None]] = []
    met: set[str] = set()

    def leave(element: Element) -> Element | None:
        is_open[element.name] -= 1
        return element.around

    for text, closes, name, attributes in Markup(page):
        texts.append(text)
        if name == "br" or name in {"td", "th"}:
            texts.append(" ")
        elif name in BLOCK or not name:
            lines.append((" ".join(html.unescape("".join(texts)).split()), inner))
            texts.clear()
        if closes:
            if is_open[name]:
                while inner.name != name:
                    inner = leave(inner)
                inner = leave(inner)
        elif name in BLOCK and name not in VOID:
            if name in {"p", "li", "tr", "dt", "dd"} and inner and inner.name == name:
                inner = leave(inner)  # its end tag was left out
            if name in {"article", "main", "h1"} and name not in met:
                # What holds the article or its title is no surroundings, whatever its name. Later
                # ones may be comments or teasers.
                met.add(name)
                element = inner
                while element:
                    element.named = False
                    element = element.around
            other = name in OTHER or (name == "header" and not (inner and inner.article)) or bool(HIDDEN.search(attributes))
            named = bool(attributes) and name not in NEVER_NAMED and any(
                SURROUNDINGS.fullmatch(word) for x in NAMES.findall(attributes) for word in "".join(x).split()
            )
            inner = Element(name, inner, other, named)
            elements.append(inner)
            is_open[name] += 1
    for element in elements:  # the outer ones come first
        element.named = element.named or bool(element.around and element.around.named)
    for text, element in lines:
        yield text, bool(element) and (element.other or element.named), bool(element) and element.article


def main_text(page: str) -> str:
    """The article of one page: blocks in page order, joined by two line breaks."""
    lines = [line for line in page_lines(page) if line[0]]
    if any(inside and not outside for _, outside, inside in lines):
        lines = [(text, not inside, inside) for text, outside, inside in lines if not (inside and outside)]
    weights = [0 if outside else len(text) for text, outside, _ in lines]
    # A stretch of text surges from an empty window and dives back into one.
    stretches: list[tuple[int, int, int]] = []
    start, peak, window = None, 0, 0
    for i in range(len(weights) + WINDOW):
        window += (weights[i] if i < len(weights) else 0) - (weights[i - WINDOW] if i >= WINDOW else 0)
        if window and start is None:
            start, peak = i, 0
        peak = max(peak, window)
        if not window and start is not None:
            stretches.append((peak, start, i))
            start = None
    # Beside the main stretch, only others of some weight belong to the article.
    highest = max((s[0] for s in stretches), default=0)
    return "\n\n".join(
        lines[i][0] for peak, start, end in stretches if 5 * peak >= highest
        for i in range(start, min(end, len(lines))) if weights[i]
    )


def extract_main_text(
    pages: DataFrame, html_col: str = "html", text_col: str = "main_text"
) -> DataFrame:
    """``pages`` with the article of each whole page; null or empty pages give an empty text.

    All rows and columns stay; ``text_col`` replaces a column of that name.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(x or "") for x in batch.column(html_col).to_pylist()], pa.string())
            kept = [c for c in batch.schema.names if c != text_col]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), texts], [*kept, text_col])

    rest = pages.drop(text_col)
    return rest.mapInArrow(extract, rest.withColumn(text_col, F.lit(None).cast("string")).schema)

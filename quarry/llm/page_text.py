"""The main text of web pages by composite text density.

Every element gets a density: its characters per tag, adjusted down the more of them are links.  The element whose children's
densities sum highest holds the article.  The lowest density on the way from there up to the page's body tells content
from the rest: other parts of the page that are at least as dense belong to the article too, and so do running text beside it
and what stands in the same article element, but no teasers of other pages.  Elements that say what they are (menus,
footers, forms, adverts, comments, ...) are left out of the text, but they count in the densities: without them, the body would
be as dense as the article.
"""

from __future__ import annotations

import html
import math
import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import texts

#: Elements without article text; their content is skipped.
SKIPPED = frozenset("nav header footer aside form script style noscript template iframe svg button select textarea dialog menu object canvas head title".split())
#: Words in a class, id or role that mark such elements, whatever stands beside them.
SKIPPED_NAMES = frozenset(
    "advert advertisement breadcrumb breadcrumbs comments complementary consent contentinfo cookie cookies disqus gdpr nav navbar navigation "
    "newsletter pagination popup sidebar sponsored subscribe".split()
)
#: These mark them only alone or beside words about the layout: an "author-box" isn't part of an article, its "social-history" is.
AMBIGUOUS_NAMES = frozenset(
    "ad ads author banner bio comment copyright footer header imprint legal menu modal notice privacy promo promoted promotion related replies "
    "responses share sharing social sponsor teaser teasers widget".split()
)
_LAYOUT = frozenset(
    "area articles bar block bottom box buttons card cards column container content group icons inner item items left links list main outer page "
    "panel posts right section site slot stories top wrapper x".split()
)
#: A name with one of these tells what else there is or isn't on the page.
_ELSEWHERE = frozenset("has no with without".split())
#: Elements with these names can hold more text than the article.
_REPLIES = frozenset("comment comments disqus replies responses".split())
#: Elements that never have an end tag.
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text stands apart from what is around them.
_BLOCKS = frozenset(
    "address article blockquote body caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr html li main ol p pre "
    "section summary table tbody td tfoot th thead tr ul".split()
)
#: These belong to the article next to them, however short they are.
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: An opening tag ends an open element of the listed kinds, up to the nearest of the last kinds.
_ENDS = {"li": ({"li"}, {"ul", "ol"}), "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr"}), "th": ({"td", "th"}, {"tr"})}
_ENDS |= {x: ({"dt", "dd"}, {"dl"}) for x in ("dt", "dd")}

#: Markup is read in time proportional to its length: what is read once is never given back.
_MARKUP = re.compile(r"<(?:!--|[!?]|(/?)([a-zA-Z][^\s/>]*+))")
_ATTRIBUTES = re.compile(r"""((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>""")
_TO_BRACKET = re.compile(r"([^>]*+)>")
_RAW = {x: re.compile(rf"</{x}\s*>", re.I) for x in ("script", "style", "title", "textarea", "noscript", "iframe")}
_ELSEWHERE_LINK = re.compile(r"""\bhref\s*=\s*["']?(?!["'#\s])""", re.I)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)


class _Element:
    __slots__ = ("chars", "density", "hidden", "leads_away", "link_chars", "link_tags", "names", "own", "parent", "parts", "prose", "tag", "tags")

    def __init__(self, tag: str, parent: _Element | None, hidden: bool, names: frozenset[str] = frozenset()) -> None:
        self.tag, self.parent, self.hidden, self.names = tag, parent, hidden, names
        self.parts: list[_Element | str] = []
        self.own = self.chars = self.tags = self.link_chars = self.link_tags = self.prose = 0
        self.density = 0.0
        self.leads_away = False


def _skipped_names(tag: str, attributes: str) -> frozenset[str]:
    """The listed words in an element's names; the id of a heading or paragraph is a link target made of its text."""
    found = set()
    for kind, *values in _NAMES.findall(attributes):
        if kind.lower() != "id" or not (tag == "p" or tag in _HEADINGS):
            for name in "".join(values).lower().split():
                words = set(re.findall("[a-z]+", name))
                if words.isdisjoint(_ELSEWHERE):
                    found |= words & SKIPPED_NAMES
                    if words <= AMBIGUOUS_NAMES | _LAYOUT:
                        found |= words & AMBIGUOUS_NAMES
    return frozenset(found)


class _Open:
    """The elements that are open, the root first, and where those of each kind stand among them."""

    def __init__(self, root: _Element) -> None:
        self.path, self.places = [root], defaultdict(list)

    def add(self, element: _Element) -> None:
        self.places[element.tag].append(len(self.path))
        self.path.append(element)

    def close_from(self, place: int) -> None:
        while len(self.path) > place:
            self.places[self.path.pop().tag].pop()

    def close(self, tag: str) -> None:
        """An end tag closes the innermost element of its kind, and none if there isn't any."""
        if self.places.get(tag):
            self.close_from(self.places[tag][-1])

    def close_within(self, tags: set[str], borders: set[str]) -> None:
        """Close all elements of some kinds that stand within the innermost border."""
        border = max((self.places[x][-1] for x in borders if self.places.get(x)), default=0)
        inner = (self.places[x] for x in tags if self.places.get(x) and self.places[x][-1] > border)
        self.close_from(min((x[bisect_right(x, border)] for x in inner), default=len(self.path)))


def _parse(page: str) -> tuple[_Element, list[_Element]]:
    """The tree of elements, and all of them in page order.

    A tag without an end and an open comment take the rest of the page, as in browsers.  If quotes don't pair up so that no tag could
    end any more, the next bracket ends it.
    """
    root = _Element("html", None, False)
    elements, open_ones, at, last, quoted = [root], _Open(root), 0, page.rfind(">") + 1, _ATTRIBUTES
    while found := _MARKUP.search(page, at):
        here = open_ones.path[-1]
        if found.start() > at:
            here.parts.append(page[at : found.start()])
        closing, tag = found.groups()
        if found[0] == "<!--":
            end = page.find("-->", found.end())
            at = end + 3 if end >= 0 else len(page)
            continue
        if found.end() >= last:
            at = len(page)
            break
        inside = (quoted if tag else _TO_BRACKET).match(page, found.end(), last)
        if not inside:
            quoted = _TO_BRACKET
            inside = quoted.match(page, found.end(), last)
        at, attributes = inside.end(), inside[1]
        if not tag:
            continue
        tag = tag.lower()
        if closing:
            open_ones.close(tag)
            continue
        ends, borders = _ENDS.get(tag, (set(), set()))
        if tag in _BLOCKS:
            ends, borders = ends | {"p"}, borders or {"td", "th", "li", "article", "section", "div"}
        if ends:
            open_ones.close_within(ends, borders)
            here = open_ones.path[-1]
        element = _Element(tag, here, here.hidden or tag in SKIPPED, _skipped_names(tag, attributes) if attributes else frozenset())
        element.leads_away = tag == "a" and bool(_ELSEWHERE_LINK.search(attributes))
        here.parts.append(element)
        elements.append(element)
        if tag in _RAW:
            end = _RAW[tag].search(page, at)
            at = end.end() if end else len(page)
        elif tag not in _VOID and not attributes.endswith("/"):
            open_ones.add(element)
    open_ones.path[-1].parts.append(page[at:])
    return root, elements


def _count(elements: list[_Element], hidden: bool) -> None:
    """Count characters and tags of every element with all it holds, with hidden elements or without."""
    for x in elements:
        x.chars, x.tags, x.link_chars, x.link_tags, x.prose = x.own, 0, 0, 0, 0
    for x in reversed(elements):
        if hidden or not x.hidden:
            if x.tag == "a":
                x.link_chars, x.link_tags = x.chars, x.tags + 1
            elif x.tag == "p":
                x.prose = x.chars - x.link_chars
            if x.parent:
                x.parent.chars += x.chars
                x.parent.tags += x.tags + 1
                x.parent.link_chars += x.link_chars
                x.parent.link_tags += x.link_tags
                x.parent.prose += x.prose


def _density(x: _Element, share: float) -> float:
    """Characters per tag, adjusted by how many are links here and, as ``share``, in the whole page."""
    if not x.chars:
        return 0.0
    tags, links, link_tags = max(x.tags, 1), max(x.link_chars, 1), max(x.link_tags, 1)
    base = math.log(math.log(x.chars / max(x.chars - x.link_chars, 1) * x.link_chars + share * x.chars + math.e) + 1)
    return x.chars / tags * math.log(x.chars / links * tags / link_tags + 1) / base


def _hide_named(elements: list[_Element]) -> None:
    """Hide what has a listed name, with all it holds.

    The word may also describe the layout of a wrapper around the article ("has-sidebar").  So an element stays if it holds the main
    element, the longest article or most of the page's text.
    """
    if not any(x.names for x in elements):
        return
    _count(elements, hidden=False)
    wrappers, articles = set(), [x for x in elements if x.tag == "article" and not x.hidden and not x.names]
    for x in [*(x for x in elements if x.tag == "main"), *sorted(articles, key=lambda x: -x.chars)[:1]]:
        while x and x not in wrappers:
            wrappers.add(x)
            x = x.parent
    for x in elements[1:]:
        stays = not x.names or x in wrappers or x.tag in ("html", "body", "article", "main")
        stays = stays or (x.chars * 2 > elements[0].chars and _REPLIES.isdisjoint(x.names))
        x.hidden = x.hidden or x.parent.hidden or not stays


def _children(x: _Element) -> list[_Element]:
    """The blocks right within an element; bold text and the like are part of its own text."""
    return [p for p in x.parts if not isinstance(p, str) and not p.hidden and p.tag in _BLOCKS]


def _teasers(elements: list[_Element]) -> set[_Element]:
    """Elements that hold a heading that is a link to another page; a page's own title (h1) may link to itself."""
    found = set()
    for x in reversed(elements):
        if x.leads_away and x.parent.tag in _HEADINGS and x.parent.tag != "h1" and x.chars * 2 > x.parent.chars:
            found.add(x.parent)
        elif x.tag in _HEADINGS and x.tag != "h1" and x.parent.leads_away:
            found.add(x)
        if x in found and x.parent:
            found.add(x.parent)
    return found


def _content(root: _Element, elements: list[_Element]) -> set[_Element]:
    """The topmost elements that are content."""
    _count(elements, hidden=True)
    share = root.link_chars / max(root.chars, 1)
    whole = {x: _density(x, share) for x in elements if not x.hidden}
    _count(elements, hidden=False)
    for x in whole:
        x.density = _density(x, share)
    best = max(whole, key=lambda x: sum(c.density for c in _children(x)))
    path = [best]
    while path[-1].parent:
        path.append(path[-1].parent)
    least = min(whole[x] for x in path) if share else 0.0
    chosen, articles, others = {best}, sum(x.tag == "article" for x in path[1:]), _teasers(elements).union(path)
    for x in path[1:]:
        for c in _children(x):
            text = c.prose * 2 > c.chars or (articles and c.link_chars * 2 <= c.chars)
            if c not in others and (c.density >= least or c.tag in _HEADINGS or text):
                chosen.add(c)
        articles -= x.tag == "article"
    return chosen


def main_text(page: str | None) -> str:
    """The article's text, one line for each block; empty if there is none."""
    root, elements = _parse(page or "")
    for x in elements:
        x.own = sum(len(p.strip()) for p in x.parts if isinstance(p, str))
    _hide_named(elements)
    chosen, blocks, todo = _content(root, elements), [[]], [(root, False)]
    if sum(c.density for c in _children(root)) == 0:
        chosen = {root}
    while todo:
        part, inside = todo.pop()
        if part is None:
            blocks.append([])
        elif isinstance(part, str):
            if inside:
                blocks[-1].append(part)
        elif not part.hidden:
            inside = inside or part in chosen
            apart = part.tag in _BLOCKS
            if apart:
                blocks.append([])
                todo.append((None, False))
            elif part.tag == "br":
                blocks[-1].append(" ")
            todo.extend((p, inside) for p in reversed(part.parts))
    lines = (" ".join(html.unescape("".join(b)).split()) for b in blocks)
    return "\n".join(x for x in lines if x)


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in texts.blocks(batches, "html"):
        found = [main_text(x) for x in batch.column("html").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(found, pa.string())], ["page_id", "url", "text"])


def page_texts(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every page, read from its whole ``html``.

    A page that is NULL, empty or has only menus and the like has an empty text.  Broken markup is read as far as it goes.  Other
    columns are ignored.
    """
    pages = pages.select(F.col("page_id").cast("bigint").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    return pages.mapInArrow(_texts, "page_id bigint, url string, text string").withColumn("n_chars", F.length("text").cast("bigint"))


def run_page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of all pages."""
    return page_texts(spark.read.parquet(f"{folder}/pages.parquet"))

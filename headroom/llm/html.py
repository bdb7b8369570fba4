"""Main text of web pages, from text-to-tag ratios over a stream of parser events.

The standard library's HTML parser is fed a page once. Its events cut the page into
lines (paragraphs, headings, list items), each with a ratio of text to tags; the
text of links doesn't count. The ratios are smoothed with a Gaussian, lines above
their standard deviation are dense, and the element in which the dense lines
cluster is the article. It is kept whole, short lines too, but for lines of links
that stand apart from dense text: those are menus.

Tags, roles and class names only mark what may be a menu, footer, form, advert,
notice or comment. A marked element goes unless the page's text shows that it holds
the article, as a form around the whole page does.

Defined results: a null or empty page, and one without any content, gives an
empty text; repeated pages give equal texts. Pages may be cut off anywhere. Only
the named columns are read, so further columns never clash.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headroom.sources.tables import read_table

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol optgroup option p pre search
    section summary table tbody td tfoot th thead tr ul""".split())
#: Elements whose text is never read on the page, or only operates it.
WITHOUT_TEXT = frozenset("""button canvas datalist head iframe noscript object script select style svg template textarea
    title""".split())
MARKED_TAGS = frozenset("aside dialog footer form header menu nav search".split())
MARKED_ROLES = frozenset("alert banner complementary contentinfo dialog form menu menubar navigation search".split())
#: Words of a class or id that mark what is rarely part of an article.
MARKED_NAMES = re.compile(
    r"(?<![a-z])(ads?|advert\w*|banner|breadcrumbs?|comments?|commentlist|consent|cookies?|disqus|footer|gdpr|login|menu|modal"
    r"|nav|navbar|navigation|newsletter|notices?|notification|pagination|popup|promo\w*|related|replies|respond|share|sharing"
    r"|sidebar|signup|social|sponsor\w*|subscribe|subscription|toolbar|widget)(?![a-z])")
#: Of those, the words for text by others, which can be longer than the article itself.
BY_OTHERS = re.compile(r"(?<![a-z])(ads?|advert\w*|comments?|commentlist|disqus|related|replies|respond|sponsor\w*)(?![a-z])")
#: A class that says what a layout has ("with-sidebar") doesn't name the element itself.
LAYOUT_NAMES = re.compile(r"(?<![a-z])(with|without|has|no)[-_][\w-]*")
ARTICLES = frozenset(["article", "main"])
#: Marked elements that hold an article without any title now and then.
WRAPPERS = ["form", "div", "section"]
#: Elements that hold the lines of a text but never a whole article.
LINES = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote figure figcaption caption tr td th".split())
# An element that ends an open one of the same group, up to the element that holds them.
SIBLINGS = {tag: (group, holders) for group, holders in (
    (("li",), ("ul", "ol", "menu")), (("dt", "dd"), ("dl",)), (("td", "th"), ("tr", "table")), (("tr",), ("table",)),
    (("option",), ("select",))) for tag in group}
SMOOTHING = 1.0
#: Share of the dense text that an element must hold to be the article.
CLUSTER = 0.95
#: What is left of a tag where a page was cut off.
CUT_TAG = re.compile(r"<[a-zA-Z/!][^<>]*\Z")


class PageLines(HTMLParser):
    """Collects the lines of a page and the blocks in which they stand.

    ``blocks`` lists (tag, parent, mark) in page order; a mark is 0, 1 for an
    element that may not be content, and 2 for text by others. ``ends`` has the
    number of the first block after each one's contents. ``lines`` lists (text,
    characters outside links, tags, block).
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks = [("html", 0, 0)]
        self.ends = [0]
        self.lines: list[tuple[str, int, int, int]] = []
        # Open elements as (tag, block, silent, silent with all it holds), and where each tag is open.
        self.open: list[tuple[str, int, bool, bool]] = []
        self.places: dict[str, list[int]] = {}
        self.open_blocks: list[int] = []
        self.text: list[str] = []
        self.plain = self.tags = self.links = self.articles = 0

    def end_line(self) -> None:
        if text := " ".join("".join(self.text).split()):
            self.lines.append((text, self.plain, self.tags, self.open[-1][1] if self.open else 0))
            self.tags = 0
        self.text.clear()
        self.plain = 0

    def last(self, tags) -> int:
        """Where the innermost open element of these tags stands, or -1."""
        return max((self.places[t][-1] for t in tags if self.places.get(t)), default=-1)

    def close_to(self, depth: int) -> None:
        if self.open_blocks and self.open_blocks[-1] >= depth:
            self.end_line()
        for tag, block, *_ in reversed(self.open[depth:]):
            self.places[tag].pop()
            self.links -= tag == "a"
            self.articles -= tag in ARTICLES
            if tag in BLOCKS:
                self.open_blocks.pop()
                self.ends[block] = len(self.blocks)
        del self.open[depth:]

    def mark(self, tag: str, attrs) -> tuple[int, bool]:
        """(mark, hidden) of an element."""
        named = {k: (v or "").lower() for k, v in attrs if k in ("class", "id", "role", "hidden", "aria-hidden")}
        if not named:
            return int(tag in MARKED_TAGS and not (tag == "header" and self.articles)), False
        names = LAYOUT_NAMES.sub("", f"{named.get('class', '')} {named.get('id', '')}")
        names = "" if tag in ("html", "body", *ARTICLES) else names
        marked = (tag in MARKED_TAGS and not (tag == "header" and self.articles) or named.get("role") in MARKED_ROLES
                  or MARKED_NAMES.search(names))
        return (2 if BY_OTHERS.search(names) else 1) if marked else 0, "hidden" in named or named.get("aria-hidden") == "true"

    def handle_starttag(self, tag, attrs):
        self.tags += 1
        if tag in BLOCKS:
            self.end_line()
            if self.places.get("p"):
                self.close_to(self.last("p"))
            if tag in SIBLINGS:
                group, holders = SIBLINGS[tag]
                if (depth := self.last(group)) > self.last(holders):
                    self.close_to(depth)
        if tag == "br":
            self.text.append(" ")
        if tag in VOID:
            return
        _, block, silent, gone = self.open[-1] if self.open else ("", 0, False, False)
        mark, hidden = self.mark(tag, attrs)
        gone = gone or hidden or tag in WITHOUT_TEXT
        if tag in BLOCKS:
            self.blocks.append((tag, block, mark))
            self.ends.append(0)
            block, mark = len(self.blocks) - 1, 0
            silent = False
            self.open_blocks.append(len(self.open))
        self.places.setdefault(tag, []).append(len(self.open))
        self.links += tag == "a"
        self.articles += tag in ARTICLES
        self.open.append((tag, block, silent or gone or mark > 0, gone))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        self.tags += 1
        depth = self.last((tag,))
        if depth >= 0 and (tag in BLOCKS or not self.open_blocks or self.open_blocks[-1] < depth):
            self.close_to(depth)

    def handle_data(self, data):
        if not (self.open and self.open[-1][2]):
            self.text.append(data)
            if not self.links:
                self.plain += len(data.strip())


def smoothed(ratios: np.ndarray, sigma: float = SMOOTHING) -> np.ndarray:
    """Gaussian average over neighbouring lines."""
    reach = int(3 * sigma)
    kernel = np.exp(-np.arange(-reach, reach + 1) ** 2 / (2 * sigma**2))
    return np.convolve(np.pad(ratios, reach, mode="edge"), kernel / kernel.sum(), mode="valid")


def left_blocks(page: PageLines) -> np.ndarray:
    """Which blocks stay when marked ones go that don't hold the article."""
    tags, parents, marks = (np.array(x) for x in zip(*page.blocks))
    ends = np.array([end or len(tags) for end in page.ends])
    at = np.array([line[3] for line in page.lines])
    plain = np.bincount(at, [line[1] for line in page.lines], len(tags)).cumsum()
    size = plain[ends - 1] - np.append(0, plain)[:-1]
    titled = np.isin(tags, ["article", "main", "h1"]).cumsum()
    titled = titled[ends - 1] > np.append(0, titled)[:-1]
    goes = (marks > 0) & ~((marks == 1) & titled & (2 * size >= size[0]))
    while True:
        out = np.zeros(len(tags) + 1, dtype=np.int64)
        np.add.at(out, np.flatnonzero(goes), 1)
        np.add.at(out, ends[goes], -1)
        stays = out.cumsum()[:-1] == 0
        # All text is marked: a wrapper around it may hold the article, if that isn't elsewhere and empty.
        outer = np.flatnonzero(goes & (np.append(0, out.cumsum())[:-2] == 0))
        outer = outer[titled[outer] | (marks[outer] == 1) & np.isin(tags[outer], WRAPPERS)]
        if stays[at].any() or not size[outer].any() or (stays & np.isin(tags, list(ARTICLES))).any():
            return stays
        goes[outer[np.lexsort((size[outer], titled[outer], -marks[outer]))[-1]]] = False


def main_text(html: str | None) -> str:
    """The article's lines in page order."""
    page = PageLines()
    page.feed(CUT_TAG.sub("", html or ""))
    page.close()
    page.close_to(0)
    page.end_line()
    if not page.lines:
        return ""
    stays = left_blocks(page)
    lines = [line for line in page.lines if stays[line[3]]]
    if not lines:
        return ""
    texts, plain, tags, at = zip(*lines)
    plain, at = np.array(plain), np.array(at)
    ratios = smoothed(plain / np.maximum(1, tags))
    dense = ratios >= min(ratios.std(), ratios.max())
    first, end = article_block(page, at, np.where(dense, plain, 0))
    # Lines of links belong to the article only between dense lines.
    amid = np.append(False, dense[:-1]) & np.append(dense[1:], False)
    kept = (at >= first) & (at < end) & ((plain > 0) | dense & amid)
    return "\n".join(text for text, keep in zip(texts, kept) if keep)


def article_block(page: PageLines, at: np.ndarray, weights: np.ndarray) -> tuple[int, int]:
    """The (first, end) block numbers of the innermost element in which the dense lines cluster.

    An article or main element needs half of their text, any other nearly all.
    """
    total, chosen = weights.sum(), 0
    before = np.append(0, np.bincount(at, weights, len(page.blocks)).cumsum())
    heading = next((k for k in at if page.blocks[k][0] == "h1"), 0)
    for k, (tag, *_) in enumerate(page.blocks):
        end = page.ends[k] or len(page.blocks)
        if tag in LINES or k >= (page.ends[chosen] or len(page.blocks)):
            continue
        held = before[end] - before[k]
        if tag in ARTICLES and 2 * held >= total:
            return k, end
        if held >= CLUSTER * total and (not heading or k <= heading < end):
            chosen = k
    return chosen, page.ends[chosen] or len(page.blocks)


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add the main text of every page, keeping its other columns."""
    @F.pandas_udf("string")
    def extract(html):
        return html.map(main_text, na_action=None)

    return pages.withColumn("text", extract(F.col(html_col).cast("string"))).drop(html_col)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    texts = extract_main_text(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))

"""Main text of web pages by text-to-tag ratio.

The standard library's parser streams a page as events. They are gathered into lines (one
per block element), each with its text and the number of tags in it. Scripts and controls are
left out, and so are menus, forms and other boilerplate that the markup names, unless they are
wrapped around most of the page's text. The text-to-tag ratios of
the remaining lines are smoothed with a Gaussian, so that a short line among long ones
counts as text and a lone sentence among links does not; lines above a threshold, the
standard deviation of the ratios, mark the regions of the page that hold its content
(after Weninger et al., "CETR: Content Extraction via Tag Ratios"). A region is kept or
dropped whole, so a short paragraph stays with its article. Lists, tables and short blocks
that belong to a region with content stay as well, unless they are mostly links.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Elements whose text is no text of the page.
SKIPPED = frozenset("head title style script noscript template button select textarea iframe svg object canvas audio video".split())
#: Elements that surround a page's main text, unless they hold most of its text.
ASIDE = frozenset("nav header footer aside form menu dialog".split())
#: Words of a class, id or role that name boilerplate.
BOILERPLATE = frozenset("ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments cookie cookies "
                        "consent disqus footer header menu nav navbar navigation newsletter notice popup promo promotion related "
                        "replies share sharing sidebar social sponsor sponsored subscribe toolbar complementary contentinfo".split())
#: First words of names that tell how a page is laid out, like "has-sidebar" or "content-sidebar-wrap".
LAYOUT = frozenset("has no not with without hide content layout".split())
#: Tags and names of elements that are at times wrapped around a whole page; others hold boilerplate alone.
WRAPPER_TAGS = frozenset("form header".split())
WRAPPER_NAMES = frozenset("header menu nav navbar navigation sidebar toolbar banner".split())
#: Shares of a page's text outside links from which on such elements, and all others, stay.
MOST, NEARLY_ALL = 0.5, 0.9
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose lines belong together: they are kept or dropped as one region.
REGIONS = frozenset("article main section div td table ul ol dl body".split())
CONTENT = frozenset(("article", "main"))
#: Elements that end where one of the same family begins: the family, up to the member that is looked for.
ENDS_AT_NEXT = {"li": ("li",), "p": ("p",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "td": ("td", "th"), "th": ("td", "th"), "tr": ("tr",),
                "option": ("option",)}


def boilerplate_word(names: str) -> str | None:
    """The word for boilerplate in a class, id or role, if there is one."""
    for name in names.lower().split():
        words = name.replace("_", "-").split("-")
        if words[0] not in LAYOUT:
            found = next((w for w in words if w in BOILERPLATE), None)
            if found:
                return found
    return None


def inner_first(around: list[int]) -> Iterator[tuple[int, int]]:
    """Pairs of a part and the one around it, from the inside out: parts are numbered in the order in which they begin."""
    return ((k, around[k]) for k in range(len(around) - 1, 0, -1))


class _Lines(HTMLParser):
    """Gathers ``(text, tags, region, in article, letters in links)`` lines from parser events.

    Elements that surround the main text, by their tag or their name, are set aside. Neither may
    cost a page its text: one that holds the main element, the longest article or most of the
    page's text outside links stays. Elements that are no usual wrappers, like comments, adverts
    and footers, must hold nearly all of it, as they can be longer than a short text; so must all
    on a page with an article.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.found: list[tuple[tuple[str, int, int, bool, int], int]] = []  # line, innermost element around it that is set aside
        self.open: list[tuple[str, bool, int, int, int]] = []  # element, whether its text is skipped; region, element set aside and article around it
        self.opened: Counter[str] = Counter()  # open elements by tag
        self.outer = [0]  # for each element set aside the one around it; 0 is none
        self.share = [MOST]  # of all text, that it must hold to stay
        self.articles = [[0, 0, False]]  # letters, element set aside around it, whether it is the main element
        self.around = [-1]  # for each region the one around it
        self.pages = {0}  # regions that are the whole page
        self.aside = self.article = self.links = self.linked = 0
        self.parts: list[str] = []
        self.tags = self.region = self.regions = self.content = self.skipped = 0

    def end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.found.append(((text, self.tags, self.region, self.content > 0, self.linked), self.aside))
            self.articles[self.article][0] += len(text)
        self.parts, self.tags, self.linked = [], 0, 0

    def lines(self) -> list[tuple[str, int, int, bool, int]]:
        """All lines but those in elements that are set aside and do not stay."""
        letters = [0] * len(self.outer)
        for (text, *_, linked), aside in self.found:
            letters[aside] += len(text) - linked
        for k, outer in inner_first(self.outer):
            letters[outer] += letters[k]
        longest = max((n for n, *_ in self.articles[1:]), default=0)
        least = NEARLY_ALL if longest else 0.0  # a short article is not given up for a long header
        kept = {k for k, n in enumerate(letters) if n > max(self.share[k], least) * letters[0]}
        for n, aside, main in self.articles[1:]:
            while n and (main or n == longest) and aside:
                kept.add(aside)
                aside = self.outer[aside]
        stays = [True]
        for k, outer in enumerate(self.outer[1:], 1):
            stays.append(k in kept and stays[outer])
        return [line for line, aside in self.found if stays[aside]]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body":  # a head that was never closed ends here
            while self.open:
                self._close()
        if tag not in INLINE:
            self.end_line()
        self._end_former(tag)
        self.tags += 1
        if tag in VOID:
            return
        skip = tag in SKIPPED
        self.open.append((tag, skip, self.region, self.aside, self.article))
        self.opened[tag] += 1
        if tag in CONTENT:
            self.articles.append([0, self.aside, tag == "main"])
            self.article = len(self.articles) - 1
        elif tag not in ("body", "html"):
            word = boilerplate_word(" ".join(v for k, v in attrs if k in ("class", "id", "role") and v))
            if (tag in ASIDE or word) and (tag != "form" or self.opened["form"] == 1):  # forms cannot be nested
                self.outer.append(self.aside)
                wraps = (tag not in ASIDE or tag in WRAPPER_TAGS) and (not word or word in WRAPPER_NAMES)
                self.share.append(MOST if wraps else NEARLY_ALL)
                self.aside = len(self.outer) - 1
        self.skipped += skip
        self.links += tag == "a"
        self.content += tag in CONTENT
        if tag in REGIONS and (not self.content or tag in CONTENT and self.content == 1):
            self.regions += 1
            self.around.append(self.region)
            self.region = self.regions
            if tag == "body":
                self.pages.add(self.region)

    def _end_former(self, tag: str) -> None:
        """Closes a list item, table cell or the like that has no end tag of its own."""
        family = ENDS_AT_NEXT.get(tag, ())
        if not any(map(self.opened.__getitem__, family)):
            return
        passed = INLINE | {"p"} if tag != "tr" else INLINE | {"p", "td", "th"}
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth][0] in family:
                while len(self.open) > depth:
                    self._close()
                return
            if self.open[depth][0] not in passed:
                return

    def _close(self) -> None:
        tag, skip, self.region, self.aside, self.article = self.open.pop()
        self.opened[tag] -= 1
        self.skipped -= skip
        self.links -= tag == "a"
        self.content -= tag in CONTENT

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_line()
        self.tags += 1
        if not self.opened[tag]:  # an end without a start
            return
        # Look no further than the open block for an inline element.
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth][0] == tag:
                while len(self.open) > depth:
                    self._close()
                return
            if tag in INLINE and self.open[depth][0] not in INLINE:
                return

    def handle_data(self, data: str) -> None:
        if not self.skipped:
            self.parts.append(data)
            if self.links:
                self.linked += len(data.strip())


def smooth(ratios: np.ndarray, sigma: float = 1.0) -> np.ndarray:
    """Gaussian smoothing; beyond both ends the outermost value goes on."""
    reach = max(1, round(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    return np.convolve(np.pad(ratios, reach, mode="edge"), kernel / kernel.sum(), mode="valid")


def with_blocks(lines: list[tuple[str, int, int, bool, int]], content: set[int], around: list[int], pages: set[int]) -> set[int]:
    """Adds to the regions with content the lists, tables and short blocks that belong to them.

    A block belongs to the nearest region around it that has content. It stays if that region's
    own lines are content, or if it stands between content lines. A title or short line right
    above a block with content stays too. What is mostly links goes.
    """
    n = len(around)
    first, last = [len(lines)] * n, [-1] * n  # first and last content line in each region, with all regions inside it
    start, end = [len(lines)] * n, [-1] * n  # first and last line, likewise
    letters, links = [0] * n, [0] * n  # letters and letters in links, likewise
    lone: dict[int, int] = defaultdict(int)  # letters outside links less those in links, of a region's own lines
    for k, (text, _, region, _, linked) in enumerate(lines):
        lone[region] += len(text) - 2 * linked
        letters[region] += len(text)
        links[region] += linked
        start[region], end[region] = min(start[region], k), k
        if region in content:
            first[region], last[region] = min(first[region], k), k
    for region, outer in inner_first(around):
        for least in (first, start):
            least[outer] = min(least[outer], least[region])
        for most in (last, end):
            most[outer] = max(most[outer], most[region])
        for total in (letters, links):
            total[outer] += total[region]
    block = list(range(n))  # the outermost region around each one that has no content in it
    for region, outer in enumerate(around[1:], 1):
        if last[outer] < 0:
            block[region] = block[outer]
    out = set(content)
    for region in lone.keys() - content:
        if last[region] >= 0:
            if region not in pages and lone[region] >= 0:
                out.add(region)
            continue
        own = block[region]
        parent = around[own]
        if parent < 0:
            continue
        inside = parent in content and parent not in pages or first[parent] < start[own] and end[own] < last[parent]
        if inside and 2 * links[own] <= letters[own]:
            out.add(region)
    return out


def article_leads(lines: list[tuple[str, int, int, bool, int]], around: list[int], pages: set[int]) -> bool:
    """Whether the longest article or main element has at least as much text outside links as any block elsewhere."""
    inside: dict[int, int] = defaultdict(int)
    own, whole = [0] * len(around), [0] * len(around)  # text outside articles in a region's own lines, and with all regions inside it
    holders = set(pages)  # of regions around an article only their own lines are rivals to it
    for text, _, region, marked, linked in lines:
        if marked:
            inside[region] += len(text) - linked
            holders.add(region)
        else:
            own[region] += len(text) - linked
            whole[region] += len(text) - linked
    for region, outer in inner_first(around):
        whole[outer] += whole[region]
        if region in holders:
            holders.add(outer)
    rivals = (own[region] if region in holders else n for region, n in enumerate(whole))
    return bool(inside) and max(inside.values()) >= max(rivals)


def main_text(html: str | None) -> str:
    """The main text of a page: blocks in page order, joined by one blank; empty if there is none."""
    page = _Lines()
    page.feed(html or "")
    page.close()
    page.end_line()
    lines = page.lines()
    if article_leads(lines, page.around, page.pages):  # the page says where its content is
        lines = [x for x in lines if x[3]]
    if not lines:
        return ""
    size = np.array([len(text) for text, *_ in lines], float)
    ratios = size / np.array([max(tags, 1) for _, tags, *_ in lines])
    smoothed = smooth(ratios)
    # A region is worth what its typical letter is: a line of links is not lifted by its neighbours.
    names, region = np.unique([x[2] for x in lines], return_inverse=True)
    worth = np.bincount(region, size * np.minimum(ratios, smoothed)) / np.bincount(region, size)
    content = set(names[worth >= min(smoothed.std(), worth.max())].tolist())
    content = with_blocks(lines, content, page.around, page.pages)
    return " ".join(x[0] for x in lines if x[2] in content)


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every page from its whole ``html``; empty text for a null or empty page."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(x.as_py()) for x in batch.column(2)]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                                  ["page_id", "url", "text", "n_chars"])

    return pages.selectExpr("CAST(page_id AS bigint) AS page_id", "url", "html").mapInArrow(
        run, "page_id bigint, url string, text string, n_chars bigint")


def page_texts(spark, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(spark.read.parquet(f"{sf_dir}/pages.parquet"))

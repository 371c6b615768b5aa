"""Main text of web pages.

The standard library's streaming parser turns a page into lines, one for each block of text,
with the number of tags in it.  Content has much text per tag, and comes in clusters: the
text-to-tag ratios are smoothed with a Gaussian and the lines above a threshold are selected.
Short paragraphs and headings of an article have low ratios of their own, so the selection
only decides which region of the page is the content: the innermost element that holds all of
the selected text and the page's title, or all that lies in ``article`` and ``main`` where these hold most of it.
All of its lines are returned, in page order.

Lines of menus, headers, footers, sidebars, notices, adverts, forms, comments, scripts and
styles never count, whether marked by their element, their role or their class.  A class such
as ``post-header`` only makes an element suspect; its place and its share of the text decide.
Null and empty pages, and pages without text, have the empty text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from churnlake.sources.raw import read_source

PIECE = 1 << 16
SMOOTHING = 1.0
# Articles are the content when they hold at least this share of the selected text.
ARTICLE_SHARE = 0.5

# Elements without content of their own.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that may hold a page's content region.
REGIONS = frozenset("html body main article section div td".split())
# Elements that are never content.
ASIDE = frozenset(
    "head title script style noscript template nav header footer aside form button select textarea menu dialog iframe svg".split()
)
# Elements that may be content whatever their class.
CONTENT = frozenset("html body main article".split())
# A class, id or role made of these words only marks an element as no content.  One that has
# some of them makes it suspect.
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement advertising sponsored promo banner cookie cookies consent notice sidebar comment comments"
    " nav navbar navigation menu header footer breadcrumb breadcrumbs newsletter subscribe share social related popup modal"
    " complementary contentinfo search login".split()
)
# Elements that go on in the same line of text.
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup"
    " time tt u var wbr".split()
)

# Elements whose end tag may be left out: which open ones a new one closes, and within what.
ITEMS = {
    "li": ("li", "ul ol menu"),
    "dt": ("dt dd", "dl"),
    "dd": ("dt dd", "dl"),
    "td": ("td th", "tr table"),
    "th": ("td th", "tr table"),
    "tr": ("tr", "table"),
}
# A suspect region is content when it holds more than the first share of the text, with less
# than the second before it.
MAIN_SHARE, BEFORE_SHARE = 0.5, 0.1


@dataclass
class Line:
    text: str
    tags: int
    regions: tuple[int, ...]
    in_article: bool
    is_title: bool


@dataclass
class Open:
    name: str
    aside: bool
    region: int | None = field(default=None)


def aside_words(name: str) -> tuple[bool, bool]:
    """Whether a class name has words of asides, and whether it has no others."""
    words = re.findall(r"[a-z]+", name)
    return not ASIDE_WORDS.isdisjoint(words), bool(words) and ASIDE_WORDS.issuperset(words)


class Lines(HTMLParser):
    """Collects the lines of a page that may be content."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.open: list[Open] = []
        self.hidden = 0
        self.parts: list[str] = []
        self.tags = 0
        self.regions = 0
        self.suspects: set[int] = set()

    def close_from(self, place: int) -> None:
        self.hidden -= sum(o.aside for o in self.open[place:])
        del self.open[place:]

    def close_unended(self, tag: str) -> None:
        """Close the paragraph or item that a new block ends without an end tag."""
        if self.open and self.open[-1].name == "p":
            self.close_from(len(self.open) - 1)
        closes, within = (names.split() for names in ITEMS.get(tag, ("", "")))
        for place in range(len(self.open) - 1 if closes else -1, -1, -1):
            if self.open[place].name in within:
                break
            if self.open[place].name in closes:
                self.close_from(place)
                break

    def end_line(self, is_title: bool = False) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            regions = tuple(o.region for o in self.open if o.region is not None)
            in_article = any(o.name in ("article", "main") for o in self.open)
            self.lines.append(Line(text, self.tags, regions, in_article, is_title))
        self.parts, self.tags = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in INLINE:
            self.tags += 1
            if tag == "br":
                self.parts.append(" ")
        else:
            self.end_line()
            self.close_unended(tag)
        if tag in EMPTY or (tag in INLINE and not attrs):
            return
        marks = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role")).lower()
        some, only = zip((False, False), *map(aside_words, marks.split()), strict=True)
        in_content = any(o.name in ("article", "main") for o in self.open)
        aside = (tag in ASIDE and not (tag == "header" and in_content)) or ("hidden", None) in attrs
        suspect = any(some) and tag not in CONTENT
        aside = aside or (suspect and any(only))
        region = None
        if not aside and (suspect or tag in REGIONS):
            self.regions += 1
            region = self.regions
            if suspect:
                self.suspects.add(region)
        self.hidden += aside
        self.open.append(Open(tag, aside, region))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in EMPTY:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            self.tags += 1
        else:
            self.end_line(is_title=tag == "h1")
        for place in range(len(self.open) - 1, -1, -1):
            if self.open[place].name == tag:
                self.close_from(place)
                break

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.parts.append(data)


def smoothed(values: np.ndarray) -> np.ndarray:
    """Gaussian smoothing, with weights that sum to 1 at the ends too."""
    reach = np.arange(-3, 4)
    kernel = np.exp(-0.5 * (reach / SMOOTHING) ** 2)
    spread = np.convolve(values, kernel)[3:-3]
    return spread / np.convolve(np.ones(len(values)), kernel)[3:-3]


def without_suspects(lines: list[Line], suspects: set[int]) -> list[Line]:
    """The lines outside suspect regions, and in those that are content after all: regions that
    hold all titles of the page, or most of its text and hardly any before it."""
    size = sum(len(line.text) for line in lines)
    titles = {i for i, line in enumerate(lines) if line.is_title}
    dropped = set()
    for region in suspects & {region for line in lines for region in line.regions}:
        inside = [i for i, line in enumerate(lines) if region in line.regions]
        before = sum(len(line.text) for line in lines[: inside[0]])
        is_main = sum(len(lines[i].text) for i in inside) > MAIN_SHARE * size and before < BEFORE_SHARE * size
        if not is_main and not (titles and titles.issubset(inside)):
            dropped.add(region)
    return [line for line in lines if dropped.isdisjoint(line.regions)]


def content_lines(lines: list[Line]) -> list[str]:
    """The lines of the content region."""
    if not lines:
        return []
    ratios = smoothed(np.array([len(line.text) / (1 + line.tags) for line in lines]))
    selected = ratios >= min(ratios.std(), ratios.max())
    chosen = [line for line, is_selected in zip(lines, selected, strict=True) if is_selected or line.is_title]
    articles = [line for line in chosen if line.in_article]
    if sum(len(line.text) for line in articles) >= ARTICLE_SHARE * sum(len(line.text) for line in chosen):
        chosen = articles
    # Regions are numbered as they open, so the innermost of nested ones has the highest number.
    region = max(set.intersection(*(set(line.regions) for line in chosen)), default=None)
    return [line.text for line in lines if region is None or region in line.regions]


def main_text(html: str | None) -> str:
    """The content of a page, one line for each block."""
    parser = Lines()
    html = html or ""
    for start in range(0, len(html), PIECE):
        parser.feed(html[start : start + PIECE])
    parser.close()
    parser.end_line()
    return "\n".join(content_lines(without_suspects(parser.lines, parser.suspects)))


@F.arrow_udf(StringType())
def page_text(pages: pa.Array) -> pa.Array:
    return pa.array([main_text(html) for html in pages.to_pylist()], pa.string())


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages``."""
    texts = pages.select("page_id", "url", page_text("html").alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return extract_text(read_source(spark, folder, "pages"))

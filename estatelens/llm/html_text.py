"""Main text of web pages by text-to-tag ratio.

A page is read as a stream of parser events.  Every block of text is a line
with its ratio of characters to tags; the ratios are smoothed along the page
with a Gaussian and clustered at their standard deviation.  Lines belong to
regions (the article element, or the nearest container).  The region with the
most dense text is the article, short lines included, and other regions join it
if they hold much of it too or lie inside.

What a page says about its parts is a hint that weighs on their ratios: text
that it marks as menu, header, footer, sidebar, notice, advert, form or
comments, or that stands outside of a marked article, counts for little.  Ids
that are made from heading text mark nothing: "related-work" is a section of
the article.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estatelens.llm.tables import free_name, in_pieces, read_corpus

SMOOTHING = 1.0
#: What a character counts for in a part that the page marks as something beside its article.
BESIDE_WEIGHT = 0.01
#: Share of the main region's dense text that another region needs to belong to the article.
JOINING_SHARE = 0.25

#: Elements whose content is not shown as text, or is a control.
HIDDEN = frozenset(
    "head title script style noscript template button select textarea svg math iframe object canvas audio video".split()
)
#: Elements that stand beside the article.
BESIDE = frozenset("nav footer aside form dialog menu".split())
#: Elements that end the block of text before them.
BLOCKS = frozenset(
    "html body article main section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table caption thead tbody tfoot tr td th "
    "blockquote pre figure figcaption address details summary hr header hgroup fieldset center".split()
) | HIDDEN | BESIDE
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINERS = frozenset("body article main section div td header".split()) | BESIDE
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Words that mark an element as something beside the article, if its class, id or role has no others but parts of a page.
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies copyright dialog disqus footer gdpr masthead menu modal nav navbar navigation "
    "newsletter notice notices pagination popup promo promoted related replies search share sharing sidebar signup "
    "social sponsor sponsored subscribe toolbar widget".split()
)
#: Words for parts of a page: an "ad-slot" is an advert, while a "share-price" is no button for sharing.
PART_WORDS = frozenset(
    "area bar block bottom box button buttons card column container content form global group holder inner input item items left "
    "link links list main message mobile module outer overlay panel post posts right row section site slot sticky text thread top "
    "unit wrap wrapper".split()
)
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _has_aside_word(names: str) -> bool:
    for name in names.split():
        parts = {p.lower() for p in _NAME_PARTS.findall(name)}
        if parts & ASIDE_WORDS and parts <= ASIDE_WORDS | PART_WORDS:
            return True
    return False


def _letters(text: str) -> str:
    """What a heading and an id made from it have in common."""
    return "".join(c for c in unicodedata.normalize("NFKD", text).casefold() if c.isalpha())


class _Section:
    """A section of an article that only its id marks as something else: it counts if the id repeats its first heading."""

    def __init__(self, name: str) -> None:
        self.name = _letters(name)
        self.counts: bool | None = None


def _is_aside(tag: str, attributes: list[tuple[str, str | None]], in_article: bool) -> bool:
    if tag in BESIDE or (tag == "header" and not in_article):
        return True
    if tag in ("html", "body", "main", "article"):
        return False
    if not attributes:
        return False
    values = dict(attributes)
    names = ("class", "role") if in_article else ("class", "id", "role")
    return _has_aside_word(" ".join(values.get(k) or "" for k in names))


def _is_hidden(tag: str, attributes: list[tuple[str, str | None]]) -> bool:
    if tag in HIDDEN or not attributes:
        return tag in HIDDEN
    values = dict(attributes)
    return "hidden" in values or "display:none" in (values.get("style") or "").replace(" ", "").lower()


class _Place(NamedTuple):
    """Where text stands: hidden or not, beside the article or not, its region, and whether an article marks that."""

    hidden: bool = False
    beside: bool = False
    region: int = 0
    in_article: bool = False
    #: Sections around it that are in doubt until their first heading.
    sections: tuple[_Section, ...] = ()


@dataclass
class _Line:
    text: str
    tags: int
    place: _Place

    @property
    def beside(self) -> bool:
        return self.place.beside or not all(section.counts for section in self.place.sections)


class _Lines(HTMLParser):
    """Collects every block of text that is shown.  Without ``hints``, a page's marks of its article and other parts are ignored."""

    def __init__(self, hints: bool = True) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[_Line] = []
        self._hints = hints
        self._open: list[tuple[str, _Place]] = []
        self._often: Counter[str] = Counter()
        self._text: list[str] = []
        self._tags = 0
        self._regions = 0

    @property
    def _place(self) -> _Place:
        return self._open[-1][1] if self._open else _Place()

    def _in_heading(self) -> bool:
        return next((tag for tag, _ in reversed(self._open) if tag != "span"), "") in HEADINGS

    def _end_line(self) -> None:
        text = " ".join("".join(self._text).split()) if self._text else ""
        if text:
            place = self._place
            if place.sections and self._in_heading():
                for section in place.sections:
                    if section.counts is None:
                        section.counts = section.name == _letters(text)
            self.lines.append(_Line(text, max(1, self._tags), place))
        self._text, self._tags = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self._text.append(" ")
        if tag in BLOCKS:
            self._end_line()
        self._tags += 1
        if tag in VOID or (tag not in BLOCKS and tag != "span"):
            return
        if tag == "p":
            # A paragraph ends the one before it.
            self._close("p", until=CONTAINERS)
        place = self._place
        if _is_hidden(tag, attrs):
            place = place._replace(hidden=True)
        elif self._hints:
            place = self._marked(tag, attrs, place)
        elif tag in CONTAINERS - {"article", "main"}:
            place = self._new_region(place)
        self._open.append((tag, place))
        self._often[tag] += 1

    def _new_region(self, place: _Place, in_article: bool = False) -> _Place:
        self._regions += 1
        return place._replace(region=self._regions, in_article=in_article)

    def _marked(self, tag: str, attrs: list[tuple[str, str | None]], place: _Place) -> _Place:
        """The place inside of an element, by what the page says about it."""
        in_article = place.in_article
        if not in_article and tag in CONTAINERS:
            place = self._new_region(place, tag in ("article", "main"))
        if _is_aside(tag, attrs, in_article):
            return place._replace(beside=True)
        values = dict(attrs)
        name = values.get("id") or ""
        if in_article and tag not in HEADINGS | {"main", "article"} and _has_aside_word(name) and not self._in_heading():
            if tag == "section" or "section" in (values.get("class") or "").split():
                return place._replace(sections=(*place.sections, _Section(name)))
            return place._replace(beside=True)
        return place

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self._end_line()
        self._tags += 1
        self._close(tag)

    def _close(self, tag: str, until: frozenset[str] = frozenset()) -> None:
        """Close the innermost open ``tag`` and what was left open inside it; a stray end tag costs nothing."""
        if not self._often[tag]:
            return
        for i in range(len(self._open) - 1, -1, -1):
            if self._open[i][0] == tag:
                for name, _ in self._open[i:]:
                    self._often[name] -= 1
                del self._open[i:]
                return
            if self._open[i][0] in until:
                return

    def handle_data(self, data: str) -> None:
        if not self._place.hidden:
            self._text.append(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...]>`` as browsers do, whatever it holds."""
        end = self.rawdata.find(">", i)
        return end + 1 if end >= 0 else -1

    def finish(self) -> None:
        self.close()
        self._end_line()


def _smooth(ratios: np.ndarray, sigma: float) -> np.ndarray:
    reach = max(1, int(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    weights = np.convolve(np.ones(len(ratios)), kernel, mode="full")[reach:-reach]
    return np.convolve(ratios, kernel, mode="full")[reach:-reach] / weights


def main_text(html: str | None, sigma: float = SMOOTHING, hints: bool = True) -> str:
    """The article of one page, blocks in page order joined by a space; empty if there is none.

    Without ``hints``, only the text-to-tag ratios decide, not what the page calls its parts.
    """
    parser = _Lines(hints)
    parser.feed(html or "")
    parser.finish()
    lines = parser.lines
    if not lines:
        return ""
    marked = any(line.place.in_article and not line.beside for line in lines)
    beside = np.array([line.beside or (marked and not line.place.in_article) for line in lines])
    weights = np.where(beside, BESIDE_WEIGHT, 1.0)
    sizes = np.array([len(line.text) for line in lines], dtype=float)
    ratios = _smooth(sizes / np.array([line.tags for line in lines]), sigma) * weights
    dense = ratios >= min(ratios.std(), ratios.max())
    _, of = np.unique([line.place.region for line in lines], return_inverse=True)
    mass = np.bincount(of, sizes * ratios * dense)
    main = mass.argmax()
    joins = mass >= JOINING_SHARE * mass[main]
    inside = np.nonzero(joins[of])[0]
    within = np.zeros(len(lines), bool)
    within[inside[0] : inside[-1] + 1] = True
    # Marked text is judged line by line; it stays only where it is dense all the same.
    chosen = np.where(beside, dense & joins[of], joins[of] | (within & dense))
    return " ".join(line.text for line, i in zip(lines, chosen, strict=True) if i)


def extract_main_text(pages: DataFrame, html: str = "html", sigma: float = SMOOTHING) -> DataFrame:
    """``pages`` with its html column replaced by ``main_text`` (name lengthened if taken).

    Null and empty pages have an empty text; nothing is cut or dropped.
    """
    keep = [c for c in pages.columns if c != html]
    name = free_name(pages, "main_text")
    schema = T.StructType([pages.schema[c] for c in keep] + [T.StructField(name, T.StringType())])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches):
            texts = pa.array([main_text(page.as_py(), sigma) for page in batch.column(html)], pa.string())
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in keep], texts], names=schema.names)

    return pages.mapInArrow(extract, schema)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every crawled page of an export folder."""
    pages = read_corpus(spark, folder, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).select(
        "page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars")
    )

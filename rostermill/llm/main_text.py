"""The main text of a web page, by the distribution of its text over lines.

A page is reduced to lines, one per block element, without the text of menus,
notices, forms and the like. Sliding windows over the line lengths then show
where running text surges and where it dives into a list of short links; every
stretch between two dives that holds a surge is kept.
"""

from __future__ import annotations

import re
from collections.abc import Container, Iterator
from html import unescape
from itertools import dropwhile, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostermill.llm.columns import with_fields

RAW = ("script|style|noscript|template|textarea|iframe|svg|title|select|object|canvas|xmp"
       "|annotation-xml|annotation")  # the last two repeat a formula in another notation
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({RAW})\b(?:[^<>\"']|\"[^\"]*\"|'[^']*')*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/<>]*+)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?/][^<>]*+>", re.IGNORECASE | re.DOTALL)
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr math semantics mrow mfrac msqrt mroot msup msub msubsup munder mover "
    "munderover mstyle mpadded mphantom menclose mtable".split())
SPACE = frozenset("br td th mi mn mo ms mtext mspace mtr mtd".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
TABLE = frozenset("table caption thead tbody tfoot tr td th".split())
CELLS = frozenset("table caption td th".split())
# Start tags before which HTML closes an open paragraph.
ENDS_PARAGRAPH = HEADINGS | frozenset(
    "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "header hgroup hr li main menu nav ol p pre search section summary table ul".split())
# Start tags that close an open element of the same list, and what that element is looked for within.
SIBLINGS = {
    "li": (("li",), frozenset("ul ol menu table td th section article".split())),
    "dt": (("dt", "dd"), frozenset("dl table td th section article".split())),
    "td": (("td", "th"), frozenset(("tr", "table"))),
    "tr": (("tr",), frozenset(("table",))),
    "tbody": (("thead", "tbody", "tfoot"), frozenset(("table",))),
}
SIBLINGS |= {"dd": SIBLINGS["dt"], "th": SIBLINGS["td"], "tfoot": SIBLINGS["tbody"]}
ASIDE = frozenset("nav footer aside button menu dialog".split())
ASIDE_ROLE = re.compile(r"\b(?:class|id|role|aria-label)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
# Words that sites use in class names and ids of what surrounds an article.
HEADER_WORDS = frozenset("banner header masthead".split())
COMMENT_WORDS = frozenset("comment comments commentlist disqus replies respond".split())
ASIDE_WORDS = HEADER_WORDS | COMMENT_WORDS | frozenset(
    "ad ads advert advertisement advertising breadcrumb breadcrumbs consent cookie "
    "cookies footer menu modal nav navbar navigation newsletter notice notices pagination popup "
    "promo promoted related share sharing sidebar social sponsor sponsored subscribe toolbar widget "
    "search complementary contentinfo alert dialog".split())
DEEPEST = 512  # elements below this many open ones are not nested further, as in browsers
# What a notice of rights starts with; such a line counts as empty.
NOTICE = re.compile(r"(?:copyright|©|\(c\))[\s©]*(?:\(c\)\s*)?\d{4}", re.IGNORECASE)


class Line(NamedTuple):
    text: str
    size: int  # characters of text, none for a line that is one link or a notice
    heading: bool
    level: int  # 2 in an <article>, 1 elsewhere in <main>, 0 outside
    part: int  # number of the innermost <article> or <main>
    asides: tuple[int, ...]  # elements around the line that may surround the article


def aside_kind(tag: str, attributes: str, in_article: bool) -> str:
    """How an element may surround the article instead of being part of it; empty if it does not."""
    if tag in ASIDE:
        return "always"
    if tag in ("html", "body", "article", "main", "h1"):
        return ""
    words = {tag} & {"header"}
    if "=" in attributes:
        for m in ASIDE_ROLE.finditer(attributes):
            words.update(re.split(r"[^a-z]+", (m[1] or m[2] or m[3] or "").lower()))
    words &= ASIDE_WORDS
    if words <= HEADER_WORDS:
        return "header" if words and not in_article else "wrapper" if tag == "form" else ""
    return "comments" if words & COMMENT_WORDS else "wrapper"


def innermost(opened: list[tuple], tags: Container[str], within: Container[str]) -> int:
    """Position of the last open element named in ``tags``, not looking beyond one in ``within``; -1 if none."""
    for k in range(len(opened) - 1, -1, -1):
        if opened[k][0] in tags:
            return k
        if opened[k][0] in within:
            return -1
    return -1


def page_lines(html: str) -> list[Line]:
    """The page's lines in order, without those of menus, notices and other surroundings.

    Elements end where HTML ends them, also without an end tag. An element
    that is only named like a surrounding stays if it holds most of the text,
    and a header stays if it holds the page's title.
    """
    lines: list[Line] = []
    kinds, titled = [], set()
    part, opened = [], []  # opened: tag, and the three values below as they were before it
    asides, level, number = (), 0, 0
    parts, at, linked, free, heading = 0, 0, False, False, ""

    def end_line() -> None:
        nonlocal free
        if text := " ".join(unescape("".join(part)).split()):
            size = len(text) if heading or free and not NOTICE.match(text) else 0
            lines.append(Line(text, size, bool(heading), level, number, asides))
            if heading == "h1":
                titled.update(asides)
        part.clear()
        free = False

    def close(k: int) -> None:
        nonlocal asides, level, number
        if k >= 0:
            if opened[k][1] != asides:
                end_line()
            _, asides, level, number = opened[k]
            del opened[k:]

    def add(text: str) -> None:
        nonlocal free
        part.append(text)
        free = free or not linked and not text.isspace() and text != ""

    for m in TOKEN.finditer(html):
        add(html[at:m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if tag in SPACE:
            part.append(" ")
        elif tag not in INLINE:
            end_line()
            heading = tag if tag in HEADINGS and not m[2] else ""
        if tag == "a":
            linked = not m[2]
        if m[2]:
            if tag in INLINE:
                close(innermost(opened, (tag,), ENDS_PARAGRAPH | CELLS))
            else:
                close(innermost(opened, HEADINGS if tag in HEADINGS else (tag,), () if tag in TABLE else CELLS))
            continue
        if tag in ENDS_PARAGRAPH:
            close(innermost(opened, ("p",), CELLS))
        if tag in SIBLINGS:
            close(innermost(opened, *SIBLINGS[tag]))
        if tag in VOID or len(opened) >= DEEPEST:
            continue
        opened.append((tag, asides, level, number))
        if kind := aside_kind(tag, m[4], level == 2):
            end_line()
            asides += (len(kinds),)
            kinds.append(kind)
        if tag in ("article", "main"):
            parts += 1
            level, number = max(level, 2 if tag == "article" else 1), parts
    add(html[at:])
    end_line()
    return without_asides(lines, kinds, titled)


def without_asides(lines: list[Line], kinds: list[str], titled: set[int]) -> list[Line]:
    """The lines outside all elements that do surround the article; ``titled`` are those with a main heading."""
    sizes, counts = [0] * len(kinds), [0] * len(kinds)
    for line in lines:
        for i in line.asides:
            sizes[i] += line.size
            counts[i] += 1
    half = sum(line.size for line in lines) / 2

    def surrounds(i: int) -> bool:
        if kinds[i] == "always":
            return True
        if kinds[i] == "header" and i in titled:
            return False
        most = sizes[i] > half and counts[i] >= 3  # a wrapper has several lines, an advert on a short page few
        return not most or kinds[i] == "comments" and i not in titled

    skipped = {i for i in range(len(kinds)) if surrounds(i)}
    return [line for line in lines if skipped.isdisjoint(line.asides)]


def trimmed(stretch: list[Line]) -> list[Line]:
    """The lines from the first to the last with text of its own."""
    places = [i for i, line in enumerate(stretch) if line.size]
    return stretch[places[0]:places[-1] + 1] if places else []


def stretches(lines: list[Line], window: int) -> Iterator[list[Line]]:
    """The lines between dives: ``window`` or more lines in a row without text of their own.

    Text has to surge before a stretch begins and ends where it dives for good,
    so links and notices at either end are left out.
    """
    stretch: list[Line] = []
    for empty, run in groupby(lines, key=lambda line: not line.size):
        run = list(run)
        if empty and len(run) >= window:
            if stretch := trimmed(stretch):
                yield stretch
            stretch = []
        else:
            stretch += run
    if stretch := trimmed(stretch):
        yield stretch


def main_text(html: str | None, window: int = 3, surge: int = 80) -> str:
    """Blocks of the main text joined by an empty line; empty if the page has none.

    Every stretch in which ``window`` lines hold more than ``surge``
    characters is kept, with what stands between it and its heading or the
    stretch kept before. The marks <article> and <main> only add weight: where
    marked lines hold most of the page's text, short stretches among them are
    kept as well.
    """
    lines = page_lines(html or "")
    sizes = [sum(line.size for line in lines if line.level == level) for level in range(3)]
    trusted = (False, sizes[1] + sizes[2] >= sizes[0], sizes[2] >= max(sizes[:2]))
    kept: list[str] = []
    before: list[Line] = []  # short unmarked stretches that may belong to what follows
    for (level, _), run in groupby(lines, key=lambda line: (line.level, line.part)):
        for stretch in stretches(list(run), window):
            lengths = [line.size for line in stretch]
            if trusted[level] or any(sum(lengths[i:i + window]) > surge for i in range(len(lengths))):
                if not kept:
                    before = list(dropwhile(lambda line: not line.heading, before))
                kept += [line.text for line in before + stretch]
                before = []
            elif not level:
                before += stretch
    return "\n\n".join(kept or [line.text for line in lines])  # no surge anywhere: a page with little text


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add ``text`` and ``n_chars`` (its code points) to every page and drop the html.

    NULL and empty pages have an empty text. Input columns named ``text`` or
    ``n_chars`` are replaced.
    """
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            texts = [main_text(h) for h in column.to_pylist()]
            yield pa.StructArray.from_arrays(
                [pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())], ["text", "n_chars"])

    extract = F.arrow_udf(run, "text string, n_chars long", F.ArrowUDFType.SCALAR_ITER)
    return with_fields(pages, extract(F.col(f"`{html}`")), ["text", "n_chars"]).drop(*{html} - {"text", "n_chars"})

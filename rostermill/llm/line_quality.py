"""Line-first quality rules for web text.

Every line is judged by itself, unless it is part of a paragraph wrapped at a
fixed width that passes as a whole: a line without any sentence end, a line of
menu separators or stray symbols, a shouted line and a boilerplate notice are
removed. A document is then rejected when the removed lines held more than the
allowed share of its words, or when the whole text is too short or repeats
itself. Judging lines first lets a good article survive the menu around it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostermill.llm.columns import WORD_SPACES, computed_once, with_fields

SYMBOLS = "#*$%&|<>"
# Full stops, question and exclamation marks: Latin and Chinese, Armenian, Arabic and Urdu, Syriac, Hindi, Tibetan,
# Burmese, Ethiopic, Khmer, Mongolian.
ENDS = ".!?…。！？｡．։؟۔܀܁܂।॥།༎။።፧፨។៕᠃"
SENTENCE_END = re.compile(rf"[{ENDS}]['\"»«›‹”“’‘)\]」』）】》]*(?:\s|$)")
ENDED = re.compile(rf"[{ENDS}]['\"»«›‹”“’‘)\]」』）】》]*\s*$")
# Phrases of notices that sites repeat around their articles.
BOILERPLATE = re.compile(
    r"enable javascript|javascript is (?:disabled|required)|(?:uses?|accept(?: all)?) cookies|cookie policy"
    r"|privacy policy|terms of (?:use|service)|subscribe to our newsletter"
    r"|sign up for our|log ?in to (?:comment|continue)|share (?:this|on) (?:article|facebook|twitter)"
    r"|lorem ipsum", re.IGNORECASE)


@dataclass(frozen=True)
class LineRules:
    """Limits of the rules; shares are of a line's or document's words."""

    min_words: int = 50
    max_repeated_percent: int = 50
    max_removed_share: float = 0.5
    max_symbols_per_word: float = 0.5
    max_separator_share: float = 0.2
    max_shouted_share: float = 0.5
    max_notice_words: int = 30
    min_width: int = 30  # characters of the longest line in wrapped text
    max_width: int = 120


FIELDS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "base_failed", "kept", "clean_text"]
SCHEMA = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "base_failed boolean, kept boolean, clean_text string")
ARROW = pa.struct([(n, pa.int64()) for n in FIELDS[:5]]
                  + [("base_failed", pa.bool_()), ("kept", pa.bool_()), ("clean_text", pa.string())])


def line_fails(line: str, n_words: int, rules: LineRules) -> bool:
    """Whether one line with ``n_words`` (at least one) words is not running text."""
    if not SENTENCE_END.search(line):
        return True
    if sum(map(line.count, SYMBOLS)) > rules.max_symbols_per_word * n_words:
        return True
    if line.count(" | ") + line.count(" » ") + line.count(" • ") > rules.max_separator_share * n_words:
        return True
    if line.count("!!") > rules.max_shouted_share * n_words:
        return True
    return n_words <= rules.max_notice_words and BOILERPLATE.search(line) is not None


def paragraphs(lines: list[str], rules: LineRules) -> Iterator[list[str]]:
    """The lines in order, with those together that continue an open sentence in wrapped text.

    Text is wrapped where a line has no room for the first word of the next
    one. The width is that of the longest line between two blank ones.
    """
    for blank, block in groupby(lines, key=lambda line: not line.strip()):
        block = list(block)
        width = max(len(line.rstrip()) for line in block)
        if blank or len(block) == 1 or not rules.min_width <= width <= rules.max_width:
            yield from ([line] for line in block)
            continue
        part = block[:1]
        for line, following in zip(block, block[1:]):
            if len(line.rstrip()) + 1 + len(following.split(None, 1)[0]) > width and not ENDED.search(line):
                part.append(following)
            else:
                yield part
                part = [following]
        yield part


def repeated_words(words: list[bytes]) -> int:
    """Words inside a 3-word window that occurs at least twice, its first occurrence included."""
    first: dict = {}
    marked = bytearray(len(words))
    for i, window in enumerate(zip(words, words[1:], words[2:])):
        j = first.setdefault(window, i)
        if j != i:
            marked[j:j + 3] = marked[i:i + 3] = b"\1\1\1"
    return sum(marked)


def judge(text: str | None, rules: LineRules) -> tuple:
    """The values of FIELDS for one text."""
    text = text or ""
    words = text.encode().split()
    seen, good, n_dup, n_kept = set(), [], 0, 0
    for part in paragraphs(text.split("\n"), rules):
        joined = " ".join(part)
        whole = len(part) > 1 and not line_fails(joined, len(joined.encode().split()), rules)
        for line in part:
            n = len(line.encode().split())
            if n:
                n_dup += line in seen
                seen.add(line)
                if not whole and line_fails(line, n, rules):
                    continue
                n_kept += n
            good.append(line)
    n_repeated = repeated_words(words)
    base_failed = (len(words) < rules.min_words
                   or 100 * n_repeated > rules.max_repeated_percent * len(words))
    kept = not base_failed and n_kept >= (1 - rules.max_removed_share) * len(words)
    return (len(words), len(text) - sum(map(text.count, WORD_SPACES)), sum(map(text.count, SYMBOLS)),
            n_dup, n_repeated, base_failed, kept, "\n".join(good))


def judge_lines(docs: DataFrame, text: str = "text", rules: LineRules = LineRules(),
                with_text: bool = True) -> DataFrame:
    """Add counts, the verdict ``kept`` and the cleaned text to every row of ``docs``.

    NULL and empty texts have no words and fail the length rule. An input
    column named like a result column is replaced. ``with_text=False`` leaves
    ``clean_text`` out.
    """
    names = FIELDS if with_text else FIELDS[:-1]

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = [judge(t, rules)[:len(names)] for t in texts.to_pylist()]
            columns = list(zip(*rows)) or [()] * len(names)
            yield pa.StructArray.from_arrays(
                [pa.array(c, type=f.type) for c, f in zip(columns, list(ARROW))],
                fields=list(ARROW)[:len(names)])

    schema = ", ".join(SCHEMA.split(", ")[:len(names)])
    judged = computed_once(F.arrow_udf(run, schema, F.ArrowUDFType.SCALAR_ITER))(F.col(f"`{text}`"))
    return with_fields(docs, judged, names)

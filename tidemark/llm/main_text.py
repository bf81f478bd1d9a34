"""Main text of web pages by the distribution of text over their lines.

Markup is stripped into lines, one per block element. The text lengths of a few
lines in a row are summed; the main text begins where these sums surge and ends
where they drop to nothing. Links and boilerplate elements have no length, so
menus and footers count as gaps.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Lines summed at once, and the characters in them that mark the start of the main text.
WINDOW_LINES = 3
SURGE = 80

#: Elements whose text is never part of the main text.
DROPPED = frozenset(
    "nav header footer aside form button select textarea iframe noscript template svg canvas object audio video dialog menu "
    "title head script style".split())
#: Elements that end a line.
BLOCKS = frozenset(
    "address article blockquote body caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr html "
    "li main ol p pre section summary table tbody td tfoot th thead tr ul".split()) | DROPPED
#: Elements without an end tag.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Block elements that hold others, as far as they tell which lines belong together.
CONTAINERS = frozenset("article main section div td center details".split())
#: Elements that no mark drops.
UNMARKED = frozenset("html body h1 h2 h3 h4 h5 h6".split())
#: Words in classes, ids and roles that mark boilerplate.
MARKS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer gdpr header login masthead menu menubar modal nav navbar navigation newsletter notice pagination pager popup "
    "promo promoted promotion recommended related replies respond search share sharing sidebar signup skip social sponsor "
    "sponsored subscribe toolbar widget contentinfo complementary".split())
#: Words that also stand in the names of real sections, such as ``related-work``: these go only if half of their text is links.
TOPICS = frozenset("banner header menu notice recommended related replies respond search share sharing social".split())
#: Words before a mark that say how a page is laid out, as in ``no-sidebar``.
LAYOUT = frozenset("no not without has with is in".split())

RAW = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style)\b[^>]*>.*?(?:</\1\s*>|\Z)|<![^>]*>|<\?[^>]*>", re.I | re.S)
TAG = re.compile(r"""<(/?)([a-zA-Z][\w:-]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+|[^>]*+)>""")
NAME_WORDS = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+")
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
SIGNED = re.compile(r"\s*(?:©|\(c\)\s|copyright\b|all rights reserved)", re.I)


class Line(NamedTuple):
    text: str
    weight: int
    article: int
    container: int


class Piece(NamedTuple):
    """Text between two tags."""

    text: str
    line: int
    linked: bool


class Marked:
    """An element whose names mark it as boilerplate, from its first piece to its last."""

    def __init__(self, name: str, doubtful: bool, start: int) -> None:
        self.name, self.doubtful, self.start, self.end, self.depth = name, doubtful, start, -1, 1
        self.headed, self.articles = False, 0

    def drops(self, pieces: list[Piece], articles: int) -> bool:
        """Wrappers of the main text stay: they hold its heading, or all of the page's articles."""
        if self.headed or self.articles and self.articles == articles:
            return False
        if not self.doubtful:
            return True
        own = pieces[self.start:self.end]
        return 2 * sum(len(p.text.strip()) for p in own if p.linked) >= sum(len(p.text.strip()) for p in own)


def _mark(attributes: str) -> str:
    """``""`` without a mark, ``"?"`` if the marks may also name a real section, else ``"!"``."""
    found = ""
    for name in " ".join("".join(f) for f in NAMED.findall(attributes)).split():
        words = NAME_WORDS.findall(name)
        marks = {w.lower() for w in words} & MARKS
        if marks and (len(words) == 1 or words[0].lower() not in LAYOUT):
            if len(words) == 1 or marks - TOPICS:
                return "!"
            found = "?"
    return found


def lines(page: str, marks: bool = True) -> list[Line]:
    """The page's blocks without dropped elements; ``weight`` is the text length outside links.

    ``article`` numbers the outermost article or main elements from 1 and is 0
    outside them; ``container`` numbers the elements that hold blocks, and is 0 outside
    all. Without ``marks``, classes, ids and roles drop nothing.
    """
    pieces: list[Piece] = []
    where: list[tuple[int, int]] = []  # article and container of each line
    marked: list[Marked] = []
    stack: list[tuple[str, int]] = []
    dropped, depth, article, articles, containers, linked, end = "", 0, 0, 0, 0, False, 0

    def close() -> None:
        if pieces and pieces[-1].line == len(where):
            where.append((articles if article else 0, stack[-1][1] if stack else 0))

    page = RAW.sub("", page)
    for tag in TAG.finditer(page):
        between, end = page[end:tag.start()], tag.end()
        closing, name, attributes = bool(tag[1]), tag[2].lower(), tag[3]
        mark = _mark(attributes) if marks and attributes and not closing and name not in EMPTY and name not in UNMARKED else ""
        if not depth and between:
            pieces.append(Piece(between, len(where), linked))
        if name in ("article", "main") and (not depth or not mark) and (not depth or dropped not in ("article", "main")):
            close()
            if not closing and not article:
                articles += 1
                for m in marked:
                    m.articles += m.end < 0
            article, depth = max(0, article + (-1 if closing else 1)), 0
        elif depth:
            depth += (name == dropped) * (-1 if closing else not attributes.endswith("/"))
            continue
        elif name in BLOCKS:
            close()
            if not closing and name in DROPPED:
                dropped, depth = name, 1
                continue
        elif name == "a":
            linked = not closing
        elif name == "br":
            pieces.append(Piece(" ", len(where), linked))
        for m in marked:
            if m.end < 0:
                m.headed |= name == "h1"
                m.depth += (name == m.name) * (-1 if closing else not attributes.endswith("/"))
                if m.depth == 0 or m.name == "p" and name in BLOCKS:
                    m.end = len(pieces)
        if mark and name not in ("article", "main"):
            marked.append(Marked(name, mark == "?", len(pieces)))
        if name in CONTAINERS and not closing:
            containers += 1
            stack.append((name, containers))
        elif name in CONTAINERS and any(name == other for other, _ in stack):
            while stack.pop()[0] != name:
                pass
    if not depth and page[end:]:
        pieces.append(Piece(page[end:], len(where), False))
    close()
    for m in marked:
        m.end = len(pieces) if m.end < 0 else m.end
    gone = {i for m in marked if m.drops(pieces, articles) for i in range(m.start, m.end)}
    out = []
    for number, own in groupby((p for i, p in enumerate(pieces) if i not in gone), lambda p: p.line):
        parts = list(own)
        text = " ".join(html.unescape("".join(p.text for p in parts)).split())
        if text:
            weight = 0 if SIGNED.match(text) else max(0, len(text) - sum(len(p.text) for p in parts if p.linked))
            out.append(Line(text, weight, *where[number]))
    return out


def surges(found: list[Line]) -> list[bool]:
    """Which lines lie between a surge of the line sums and the next gap; lines without weight count if text follows them.

    A gap does not end the text of a container: what follows in it belongs to it, up to its last line with weight.
    """
    weights = [line.weight for line in found]
    inside, start, last = [False] * len(found), None, 0
    for i, weight in enumerate(weights):
        total = sum(weights[i:i + WINDOW_LINES])
        if start is None and total >= SURGE and weight:
            start = i
        elif total == 0:
            start = None
        if start is not None and weight:
            last = max(last, start)
            inside[last:i + 1] = [True] * (i + 1 - last)
            last = i
    first, final = {}, {}
    for i, line in enumerate(found):
        if inside[i]:
            first.setdefault(line.container, i)
        if line.weight:
            final[line.container] = i
    for container, i in first.items():
        if container and final.get(container, 0) > i:
            inside[i:final[container] + 1] = [True] * (final[container] + 1 - i)
    return inside


def main_text(page: str | None) -> str:
    """The main text: its blocks in page order, one per line, white space within a block as one space.

    Text is kept from each surge of the line sums to the next gap. An article
    element that such text touches is kept whole, and text outside articles only if more of it surges than they hold. Marks that would leave no surge are
    ignored; a page too short for a surge is kept whole, or its articles if it has any.
    """
    found = lines(page or "")
    inside = surges(found)
    if not any(inside):
        unmarked = lines(page or "", marks=False)
        if any(surges(unmarked)):
            found, inside = unmarked, surges(unmarked)
    articles = {line.article for line, has in zip(found, inside) if has} - {0}
    if articles:
        outside = [part for article, own in groupby(found, lambda line: line.article) if not article for part in [list(own)]]
        plain = sum(line.weight for part in outside for line, has in zip(part, surges(part)) if has) > sum(line.weight for line in found if line.article in articles)
        return "\n".join(line.text for line, has in zip(found, inside) if line.article in articles or plain and has)
    if any(inside):
        return "\n".join(line.text for line, has in zip(found, inside) if has)
    return "\n".join([line.text for line in found if line.article] or [line.text for line in found if line.weight])


def extract(pages: DataFrame) -> DataFrame:
    """``page_id, url, text``, one row per input row; ``text`` is empty for NULL, empty and textless pages."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = pa.array([main_text(p.as_py()) for p in b.column("html")], pa.string())
            yield pa.RecordBatch.from_arrays([b.column("page_id"), b.column("url"), texts], ["page_id", "url", "text"])

    rows = pages.select("page_id", "url", F.col("html").cast("string"))
    return rows.mapInArrow(run, f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string")

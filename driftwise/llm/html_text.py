"""Main text of web pages by markup roles and nearest-URL page differencing.

Pages are sorted by host and URL path, and each is paired with the neighbour in
its host whose path has the longest common beginning. Both pages are cut into
lines, one per block of markup, and aligned by their longest common
subsequence. Lines that both share come from the site's template and go.
Copies of a page share its main text as well, so they are passed over: the
neighbours are the nearest pages before and after a run of copies.

Two rules go with that. Lines inside elements whose markup names them as menus,
adverts, forms and the like always go, since sites fill those differently on
each page. Lines of an ``article`` or ``main`` element stay even if the
neighbour has them too: two pages can carry the same article.
"""

from __future__ import annotations

import html
import re
from collections import deque
from collections.abc import Iterator
from math import isqrt
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwise.llm.common import read_table

_UNSEEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|textarea|select|svg|iframe|title)\b[^>]*>.*?(?:</\1\s*>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
_TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<[/!?a-zA-Z][^>]*>""")
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
#: Elements that never hold main text.
ASIDE_ELEMENTS = frozenset("nav footer aside form menu dialog button".split())
#: Words in an element's class, id or role that mark it as no main text. Those of the second group
#: are everyday words too (``market-share``), so they count only alone or with a word for a part of a page.
ASIDE_WORDS = re.compile(
    r"(?:^|[\s_-])(?:ad|ads|advert|adverts|advertisement|breadcrumbs?|comments?|complementary|contentinfo|cookies?"
    r"|disqus|footer|masthead|modal|nav|navbar|navigation|newsletter|popup|promo|sidebar|sponsored|toolbar)(?:$|[\s_-])"
    r"|(?:^|\s)(?:site[_-]|page[_-]|top[_-]|social[_-])?(?:banner|menu|notices?|promoted|related|replies|search|share|sharing"
    r"|social|sponsors?|subscribe|widgets?)"
    r"(?:[_-](?:area|articles|bar|block|box|buttons?|container|form|icons?|items?|links?|list|media|panel|posts|section|stories|wrapper))?(?:$|\s)",
    re.IGNORECASE,
)
MAIN_ELEMENTS = frozenset(("article", "main"))
#: Elements within a line of text; all others begin a new line.
INLINE_ELEMENTS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike"
    " strong sub sup time tt u var wbr".split()
)
#: A page is a copy of another one that has at least this share of its characters.
COPY_SHARE = 0.9
#: Elements that often lack their end tag.
_OPTIONAL_END = frozenset("p li option tr td th dt dd html".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())


class Line(NamedTuple):
    text: str
    main: bool


def page_lines(page: str) -> list[Line]:
    """The lines of a page outside elements that never hold main text."""
    page = _UNSEEN.sub("\n", page)
    lines, parts, at = [], [], 0
    open_elements: list[tuple[str, bool, bool]] = []  # name, within an aside, within main

    def end_line() -> None:
        if text := " ".join(html.unescape("".join(parts)).split()):
            lines.append(Line(text, state[1]))
        parts.clear()

    state = (False, False)
    for tag in _TAG.finditer(page):
        if not state[0]:
            parts.append(page[at : tag.start()])
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        inline = name in INLINE_ELEMENTS
        names = " ".join("".join(x) for x in _NAMES.findall(tag[3])) if tag[3] and not tag[1] else ""
        aside = name in ASIDE_ELEMENTS or (name == "header" and not state[1]) or bool(ASIDE_WORDS.search(names))
        if not inline:
            end_line()
        if name in _VOID or (tag[3] or "").endswith("/"):
            continue
        if tag[1]:
            depth = 1 if inline else len(open_elements)
            for k in range(len(open_elements) - 1, max(-1, len(open_elements) - 1 - depth), -1):
                if open_elements[k][0] == name:
                    del open_elements[k:]
                    break
        elif name in MAIN_ELEMENTS and not aside and not state[1]:
            open_elements.append((name, False, True))  # also ends an aside that was never closed
        elif aside or not (inline or name in _OPTIONAL_END):
            open_elements.append((name, state[0] or aside, state[1]))
        state = open_elements[-1][1:] if open_elements else (False, False)
    if not state[0]:
        parts.append(page[at:])
    end_line()
    return lines


def _common_subsequence(a: list[str], b: list[str]) -> Iterator[int]:
    """The positions in ``a`` of a longest common subsequence with ``b``, last one first.

    A row of the table of lengths is kept as one integer: bit j is 0 where the
    length grows with b[j]. Only every n-th row is kept, n being the square root
    of their number; the way back computes the rows between them again.
    """
    places: dict[str, int] = {}
    for j, line in enumerate(b):
        places[line] = places.get(line, 0) | 1 << j
    full = (1 << len(b)) - 1

    def rows(row: int, lines: list[str]) -> Iterator[int]:
        for line in lines:
            hit = row & places.get(line, 0)
            row = (row + hit | row - hit) & full
            yield row

    step = max(1, isqrt(len(a)))
    kept = [full]
    for k in range(0, len(a), step):
        *_, last = rows(kept[-1], a[k : k + step])
        kept.append(last)
    j = len(b) - 1
    for k in range((len(a) - 1) // step, -1, -1):
        block = [kept[k], *rows(kept[k], a[k * step : (k + 1) * step])]
        for i in range(len(block) - 1, 0, -1):
            while j >= 0 and block[i] >> j & 1:
                j -= 1
            if j < 0:
                return
            if block[i - 1] >> j & 1:
                yield k * step + i - 1
                j -= 1


def shared_lines(lines: list[str], other: list[str]) -> set[int]:
    """The positions in ``lines`` of a longest common subsequence with ``other``."""
    start = 0
    while start < min(len(lines), len(other)) and lines[start] == other[start]:
        start += 1
    end = 0
    while end < min(len(lines), len(other)) - start and lines[-1 - end] == other[-1 - end]:
        end += 1
    found = {*range(start), *range(len(lines) - end, len(lines))}
    common = set(lines[start : len(lines) - end]) & set(other[start : len(other) - end])
    a = [i for i in range(start, len(lines) - end) if lines[i] in common]
    b = [x for x in other[start : len(other) - end] if x in common]
    found.update(a[i] for i in _common_subsequence([lines[i] for i in a], b))
    return found


def own_lines(lines: list[Line], other: list[Line]) -> list[str] | None:
    """The lines that ``other`` doesn't share, or None if the page is a copy of it."""
    shared = shared_lines([x.text for x in lines], [x.text for x in other])
    own = [line.text for i, line in enumerate(lines) if i not in shared]
    return own if sum(map(len, own)) > (1 - COPY_SHARE) * sum(len(x.text) for x in lines) else None


def main_text(lines: list[Line], *neighbours: list[Line] | None) -> str:
    """The lines of the page's main element, or else those that the first neighbour it isn't a copy of doesn't share."""
    if any(line.main for line in lines):
        return " ".join(line.text for line in lines if line.main)
    for other in neighbours:
        if other and (own := own_lines(lines, other)) is not None:
            return " ".join(own)
    return " ".join(line.text for line in lines)


class Page(NamedTuple):
    host: str
    path: str
    lines: list[Line]

    def copies(self, other: Page) -> bool:
        if self.host != other.host or self.lines == other.lines:
            return self.host == other.host
        if any(line.main for line in (*self.lines, *other.lines)):
            return False
        return own_lines(self.lines, other.lines) is None


def _run_texts(before: Page | None, run: list[Page], after: Page | None) -> Iterator[str]:
    """The main texts of a run of copies between two other pages."""
    others = [x for x in (before, after) if x and x.host == run[0].host]
    for page in run:
        nearest = sorted(others, key=lambda x: -len(commonprefix((x.path, page.path))))
        yield main_text(page.lines, *(x.lines for x in nearest))


def _extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of pages that come sorted by host and path; a run of copies is held until another page follows."""
    before, run = None, []
    waiting, texts = deque(), []

    def finished() -> Iterator[pa.RecordBatch]:
        while waiting and len(texts) >= len(waiting[0]):
            rows = waiting.popleft()
            yield pa.record_batch([*rows.columns, pa.array(texts[: len(rows)], pa.string())], [*rows.schema.names, "text"])
            del texts[: len(rows)]

    for batch in batches:
        *others, hosts, paths, pages = batch.columns
        rows = pa.record_batch(others, batch.schema.names[:-3])
        waiting.append(rows.take(pa.array(range(len(rows)), pa.int64())))  # a copy, which doesn't keep the pages in memory
        for host, path, page in zip(hosts.to_pylist(), paths.to_pylist(), pages):
            page = Page(host, path, page_lines(page.as_py()))
            if run and page.copies(run[0]):
                run.append(page._replace(lines=run[0].lines) if page.lines == run[0].lines else page)
                continue
            if run:
                texts += _run_texts(before, run, page)
                before = run[-1]
            run = [page]
        yield from finished()
    if run:
        texts += _run_texts(before, run, None)
    yield from finished()


def extract_text(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``pages`` without ``html``, but with ``text``, the main text of each page.

    White space within a line becomes one space, and lines are joined by one
    space. A null or empty page has an empty text. A page without a neighbour
    in its host other than copies, or without a URL, keeps all lines that its
    markup doesn't rule out. An existing column ``text`` is replaced; all others pass through.
    Pages are range-partitioned by host and path, so a large host is spread
    over many tasks; a page at the edge of a task is paired within the task.
    """
    kept = [f for f in pages.schema if f.name not in (html_col, "text")]
    url = F.coalesce(F.col(url_col), F.lit(""))
    ordered = (
        pages.select(
            *(f.name for f in kept),
            F.lower(F.regexp_extract(url, r"^[a-zA-Z][\w+.-]*://([^/?#]*)", 1)).alias("_host"),
            F.regexp_extract(url, r"^(?:[a-zA-Z][\w+.-]*://[^/?#]*)?([^?#]*)", 1).alias("_path"),
            F.coalesce(html_col, F.lit("")).alias("_page"),
        )
        .repartitionByRange("_host", "_path", F.xxhash64("_page"))
        .sortWithinPartitions("_host", "_path", F.xxhash64("_page"))
    )
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), "text string"])
    return ordered.mapInArrow(_extracted, schema)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page of ``pages``."""
    texts = extract_text(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))

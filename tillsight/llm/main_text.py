"""The main text of web pages, without menus, headers, footers, sidebars, notices, adverts, forms and comments.

Every page is compared with the page of the nearest URL on the same host: the lines of both are aligned by their longest
common subsequence, and lines that they share belong to the site, not to the page.  Markup has the last word where it says
what a block is: text within ``nav``, ``footer`` and the like never counts, and where a page has an ``article`` or ``main``,
only text within it does.  Its prose stays even if both pages have it, as copied articles do; shared lines of nothing but
links are menus there too.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from hashlib import blake2b
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.durable import durable

#: Elements whose text never belongs to the main text.
OUTSIDE = frozenset(
    "aside button dialog footer form head header iframe menu nav noscript object script select style svg template textarea".split()
)
#: Words in a class or id that say the same of any element.
OUTSIDE_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments cookie cookies disqus footer menu nav navbar"
    " navigation newsletter notice popup promo related share sidebar social sponsored subscribe".split()
)
MAIN = frozenset(("article", "main"))
#: Elements within a line of text; any other one starts a new line.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp small span"
    " strike strong sub sup time tt u var wbr".split()
)
#: Elements without an end tag.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose end tag may be missing: they hold nothing that outlives them.
LOOSE = frozenset("p li dt dd tr td th thead tbody tfoot option optgroup colgroup html body".split())

NAME_WORDS = re.compile(r"[a-z0-9]+")


class _Lines(HTMLParser):
    """Collects a page's lines of text, those of its marked main part apart from the others.

    ``prose`` tells of each line of the main part whether it has text outside links.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.main: list[str] = []
        self.prose: list[bool] = []
        self.other: list[str] = []
        self._open: list[tuple[str, str]] = []
        self._counts: dict[str, int] = {}
        self._inside = {"outside": 0, "main": 0, "": 0}
        self._pieces: list[str] = []
        self._in_link = self._has_prose = False

    def end_line(self) -> None:
        line = " ".join("".join(self._pieces).split())
        self._pieces.clear()
        if line and self._inside["main"]:
            self.main.append(line)
            self.prose.append(self._has_prose)
        elif line:
            self.other.append(line)
        self._in_link = self._has_prose = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in INLINE:
            if tag == "br":
                self._pieces.append(" ")
            self._in_link |= tag == "a"
            if tag in EMPTY or not self._kind(tag, attrs):
                return
        self.end_line()
        if tag not in EMPTY and tag not in LOOSE:
            kind = self._kind(tag, attrs)
            self._open.append((tag, kind))
            self._counts[tag] = self._counts.get(tag, 0) + 1
            self._inside[kind] += 1

    def handle_endtag(self, tag: str) -> None:
        self._in_link &= tag != "a"
        if tag in INLINE and not self._counts.get(tag):
            return
        self.end_line()
        if self._counts.get(tag):
            closed = None
            while closed != tag:
                closed, kind = self._open.pop()
                self._counts[closed] -= 1
                self._inside[kind] -= 1

    def handle_data(self, data: str) -> None:
        if not self._inside["outside"]:
            self._pieces.append(data)
            self._has_prose |= not self._in_link and not data.isspace()

    @staticmethod
    def _kind(tag: str, attrs: list[tuple[str, str | None]]) -> str:
        if tag in OUTSIDE:
            return "outside"
        if tag in MAIN:
            return "main"
        names = " ".join(value for name, value in attrs if name in ("class", "id") and value)
        return "outside" if names and not OUTSIDE_NAMES.isdisjoint(NAME_WORDS.findall(names.lower())) else ""


def _read(html: str | None) -> _Lines:
    parser = _Lines()
    parser.feed(html or "")
    parser.close()
    parser.end_line()
    return parser


def page_lines(html: str | None) -> list[str]:
    """The lines of a page's marked main part or, where it has none, all lines that may be main text."""
    page = _read(html)
    return page.main or page.other


def unshared(lines: Sequence, other: Sequence, name: Callable = lambda line: line) -> list:
    """``lines`` without a longest common subsequence with ``other`` (equal ends first, then by table of lengths).

    ``other`` has the names of another page's lines.
    """
    names = [name(line) for line in lines]
    start = 0
    while start < min(len(names), len(other)) and names[start] == other[start]:
        start += 1
    end = 0
    while end < min(len(names), len(other)) - start and names[-1 - end] == other[-1 - end]:
        end += 1
    both = set(names) & set(other)
    b = [line for line in other[start : len(other) - end] if line in both]
    shared = [i for i in range(start, len(names) - end) if names[i] in both]
    lengths = [[0] * (len(b) + 1) for _ in range(len(shared) + 1)]
    for i in range(len(shared) - 1, -1, -1):
        for j in range(len(b) - 1, -1, -1):
            same = names[shared[i]] == b[j]
            lengths[i][j] = 1 + lengths[i + 1][j + 1] if same else max(lengths[i + 1][j], lengths[i][j + 1])
    i = j = 0
    dropped = set()
    while i < len(shared) and j < len(b):
        if names[shared[i]] == b[j]:
            dropped.add(shared[i])
            i, j = i + 1, j + 1
        elif lengths[i + 1][j] >= lengths[i][j + 1]:
            i += 1
        else:
            j += 1
    return [lines[i] for i in range(start, len(names) - end) if i not in dropped]


def _print(line: str) -> int:
    """A 64-bit hash of a line, by which it is compared with those of another page."""
    return int.from_bytes(blake2b(line.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "big", signed=True)


def _print_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = [[_print(line) for line in page_lines(html)] for html in batch["html"].to_pylist()]
        yield batch.drop_columns("html").append_column("prints", pa.array(prints, pa.list_(pa.int64())))


def _read_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pages = [_read(html) for html in batch["html"].to_pylist()]
        lines = pa.array([page.main or page.other for page in pages], pa.list_(pa.string()))
        prose = pa.array([page.prose or [False] * len(page.other) for page in pages], pa.list_(pa.bool_()))
        yield batch.drop_columns("html").append_column("lines", lines).append_column("prose", prose)


def _own_lines(lines: list[str], prose: list[bool], others: list[int] | None) -> list[str]:
    """The lines that the nearest page does not share, and prose of the marked main part; all lines of a copy."""
    own = set(unshared(range(len(lines)), others or [], lambda i: _print(lines[i])))
    return [line for i, line in enumerate(lines) if i in own or prose[i]] if own else lines


def _drop_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept = [_own_lines(*page) for page in zip(*(batch[c].to_pylist() for c in ("lines", "prose", "others")), strict=True)]
        yield batch.drop_columns(["lines", "prose", "others"]).append_column("lines", pa.array(kept, pa.list_(pa.string())))


def _nearest_paths(paths: DataFrame) -> DataFrame:
    """For every (host, path), both unique together, the path on the same host that has most leading segments in common.

    In sorted order that is one of the two neighbours.  The paths are sorted over all tasks and numbered, so that a host
    with most of the pages is spread like any other.
    """
    placed = durable(paths.repartitionByRange("host", "path").sortWithinPartitions("host", "path"))
    placed = placed.withColumn("row", F.monotonically_increasing_id()).withColumn("task", F.shiftright("row", 33))
    sizes = placed.groupBy("task").agg(F.count(F.lit(1)).alias("rows"), F.min("row").alias("first_row"))
    before = F.coalesce(F.sum("rows").over(Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = sizes.select("task", (before - F.col("first_row")).alias("offset"))  # one row per task of the sort
    numbered = durable(placed.join(F.broadcast(offsets), "task").select("host", "path", (F.col("row") + F.col("offset")).alias("place")))
    after = numbered.select(F.col("host").alias("next_host"), F.col("path").alias("next_path"), (F.col("place") - 1).alias("place"))
    common = "size(filter(sequence(1, size(a)), i -> slice(a, 1, i) = slice(b, 1, i)))"
    pairs = (
        numbered.join(after, "place")
        .where("host = next_host")
        .select("host", "path", "next_path", F.split("path", "/").alias("a"), F.split("next_path", "/").alias("b"))
        .select("host", "path", "next_path", F.expr(common).alias("common"))
    )
    both = pairs.select("host", "path", F.col("next_path").alias("other"), "common", F.lit(0).alias("earlier")).union(
        pairs.select("host", "next_path", "path", "common", F.lit(1))
    )
    return both.groupBy("host", "path").agg(F.max_by("other", F.struct("common", "earlier")).alias("near_path"))


def main_text(pages: DataFrame) -> DataFrame:
    """The main text of each page of ``pages`` (page_id, url, html): one row per page, with ``text`` and ``n_chars``.

    Each line is a block of the page, with white space turned into single spaces; lines are joined by a line feed.  A
    null or empty page gives an empty text.  Repeated rows each return.  Other columns are ignored.

    Each page is compared with the nearest other path of its host, whatever query or fragment follows the path; of several
    pages with that path, with the one of the least page_id.  A page on a host without other paths keeps its lines, and so
    does a page that has no line of its own: it is a copy.
    """
    site = r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)([^?#]*)"
    host, path = F.lower(F.regexp_extract("url", site, 1)), F.rtrim(F.regexp_extract("url", site, 2), F.lit("/"))
    pages = pages.select("page_id", "url", "html", F.coalesce(host, F.lit("")).alias("host"), F.coalesce(path, F.lit("")).alias("path"))
    # Pages are compared by hashes of their lines, so only the lines of the page itself are shuffled as text.
    printed = pages.where("host <> ''").select("page_id", "host", "path", "html").mapInArrow(_print_pages, "page_id long, host string, path string, prints array<long>")
    shown = printed.groupBy("host", "path").agg(F.min(F.struct("page_id", "prints")).alias("page"))
    shown = durable(shown.select("host", "path", F.col("page.prints").alias("others")))
    near = _nearest_paths(shown.select("host", "path"))
    compared = near.join(shown.withColumnRenamed("path", "near_path"), ["host", "near_path"]).drop("near_path")
    lines = pages.mapInArrow(_read_pages, "page_id long, url string, host string, path string, lines array<string>, prose array<boolean>")
    both = lines.join(compared, ["host", "path"], "left").select("page_id", "url", "lines", "prose", "others")
    text = F.array_join("lines", "\n")
    own = both.mapInArrow(_drop_shared, "page_id long, url string, lines array<string>")
    return own.select("page_id", "url", text.alias("text"), F.char_length(text).cast("long").alias("n_chars"))

"""Main text of web pages, by comparing each page with its nearest neighbour.

Pages are sorted by host and URL path, so templates meet.  The text lines of a
page and of the neighbour whose path is most alike are aligned by their longest
common subsequence, and shared lines are deleted.  Markup that says what it
holds is believed first: menus, adverts, forms and the like go in any case, and
what stands in an article stays, even if the neighbour has it too.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_left
from html.parser import HTMLParser

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

#: Elements that never hold an article's text.
DROPPED = frozenset(
    "head script style noscript template nav footer aside form button select textarea iframe object svg canvas dialog menu".split()
)
#: Elements without content or end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that continue the surrounding block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub "
    "sup time tt u var wbr".split()
)
#: Words in class, id or role that mark readers' comments, and those that mark another part beside the article.
COMMENTS = frozenset("comment comments comentarios disqus".split())
BESIDE = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs consent cookie cookies footer form gdpr login masthead menu nav navbar navigation newsletter notice popup promo promoted related search share sharing "
    "sidebar signup social sponsor sponsored subscribe toolbar widget complementary contentinfo".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Why text is left out: its part has a name from BESIDE, which may only describe the layout, or it is no article text for sure.
NAMED, SURELY = 1, 2
#: How text is marked as an article's: in a part that is named as standing beside it, or plainly.
WRAPPED, PLAINLY = 1, 2
_NAME = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_PATH = re.compile(r"^(?:[a-z][a-z0-9+.-]*:)?(?://)?([^/?#]*)([^?#]*)", re.I)


class _Lines(HTMLParser):
    """Collects the text of each block and how it is marked as an article's (0 if it isn't)."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int]] = []
        self.open: list[tuple[str, int, int]] = []  # name, why it is left out, how it is marked
        self.text: list[str] = []

    def state(self) -> tuple[int, int]:
        return self.open[-1][1:] if self.open else (0, 0)

    def flush(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.lines.append((text, self.state()[1]))
        self.text = []

    def handle_starttag(self, tag, attrs):
        if tag not in INLINE and tag != "br":
            self.flush()
        if tag == "br":
            self.text.append(" ")
        if tag in VOID:
            return
        if tag == "p" and self.open and self.open[-1][0] == "p":
            self.open.pop()
        dropped, article = self.state()
        # The id of a heading repeats its text.
        telling = ("class", "role") if tag in HEADINGS else ("class", "id", "role")
        names = {w.lower() for k, v in attrs if k in telling and v for w in _NAME.findall(v)}
        if tag not in ("html", "body") and (names & COMMENTS or tag in DROPPED):
            dropped = SURELY
        elif tag in ("article", "main"):
            if dropped != SURELY:
                dropped, article = 0, WRAPPED if dropped or article == WRAPPED else PLAINLY
        elif tag not in ("html", "body"):
            # The header of an article holds its title; any other header belongs to the site.
            beside = names & BESIDE or not article and (tag == "header" or "header" in names)
            dropped = dropped or (NAMED if beside else 0)
        self.open.append((tag, dropped, article))

    def handle_startendtag(self, tag, attrs):
        if tag in VOID:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.flush()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                break

    def handle_data(self, data):
        if not self.state()[0]:
            self.text.append(data)


def page_lines(html: str | None) -> list[tuple[str, int]]:
    """The text lines of a page outside parts that are marked as no article; white space is collapsed.

    An article in a part that is named like a sidebar or a menu counts if the page
    has no other one and it is longer than the rest of the text: then the name
    describes the layout.
    """
    parser = _Lines()
    html = html or ""
    cut = html.rfind("<")
    # A tag that the end of the page cuts off is markup, not text.
    if cut >= 0 and ">" not in html[cut:] and re.match(r"<[A-Za-z/!?]", html[cut:]):
        html = html[:cut]
    parser.feed(html)
    parser.close()
    parser.flush()
    size = [sum(len(text) for text, mark in parser.lines if mark == own) for own in (0, WRAPPED, PLAINLY)]
    wrapped = not size[PLAINLY] and size[WRAPPED] > size[0]
    return [(text, PLAINLY if mark else 0) for text, mark in parser.lines if wrapped or mark != WRAPPED]


def shared_lines(a: list[str], b: list[str]) -> set[int]:
    """Indices in ``a`` of a longest common subsequence with ``b``."""
    where: dict[str, list[int]] = {}
    for j, line in enumerate(b):
        where.setdefault(line, []).append(j)
    ends: list[int] = []  # smallest end in b of a common subsequence of each length
    links: list[tuple] = []
    for i, line in enumerate(a):
        for j in reversed(where.get(line, ())):
            k = bisect_left(ends, j)
            link = (i, links[k - 1] if k else None)
            if k == len(ends):
                ends.append(j)
                links.append(link)
            elif j < ends[k]:
                ends[k], links[k] = j, link
    found, link = set(), links[-1] if links else None
    while link:
        found.add(link[0])
        link = link[1]
    return found


def _place(url: str | None) -> tuple[str, str]:
    """Host and path of a URL, without what names the same page: query, fragment, final slash and extension."""
    host, path = _PATH.match(url or "").groups()
    return host.lower(), re.sub(r"(/|\.\w+)$", "", path)


def _main_text(page: tuple, neighbours: list) -> str:
    """Lines of the page's article or, if its markup names none, lines that the most similar neighbour lacks."""
    (host, path), lines = page
    marked = [text for text, inside in lines if inside]
    if marked:
        return "\n\n".join(marked)
    near = [n for n in neighbours if n and n[0][0] == host and n[0][1] != path]
    other = max(near, key=lambda n: len(os.path.commonprefix([n[0][1], path])), default=((), []))
    own = [text for text, _ in lines]
    gone = shared_lines(own, [text for text, _ in other[1]])
    return "\n\n".join(text for i, text in enumerate(own) if i not in gone)


def main_text(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Every page in ``row`` with its main ``text``: the remaining blocks in page order, joined by empty lines.

    A null or empty page has the empty text.  A page without a marked article is
    compared with the next page and with the last one before it that has another
    path, if they are on its host.  Each task handles a range of the order, so a large host is spread
    over many tasks; the first and the last page of a range have one neighbour.
    """
    schema = StructType([StructField("row", pages.schema), StructField("text", StringType())])
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), "^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://)?([^/?#]*)", 1))
    order = ["host", "url", "size"]
    keyed = pages.select(F.struct("*").alias("row"), host.alias("host"), F.col(url).alias("url"), F.length(html).alias("size"))
    parts = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def run(batches):
        # A page is written once the next one is known, so the last row of each batch waits.
        before = now = waiting = None  # before: the last page with another path than now
        for batch in batches:
            if not batch.num_rows:
                continue
            texts, row = [], batch.column(0)
            for address, content in zip(pc.struct_field(row, url), pc.struct_field(row, html)):
                after = (_place(address.as_py()), page_lines(content.as_py()))
                if now:
                    texts.append(_main_text(now, [before, after]))
                if not now or now[0] != after[0]:
                    before = now
                now = after
            rows = pa.concat_arrays([*([waiting] if waiting is not None else []), row.slice(0, len(row) - 1)])
            waiting = row.slice(len(row) - 1)
            yield pa.RecordBatch.from_arrays([rows, pa.array(texts, pa.string())], ["row", "text"])
        if now:
            yield pa.RecordBatch.from_arrays([waiting, pa.array([_main_text(now, [before])])], ["row", "text"])

    return keyed.repartitionByRange(parts, *order).sortWithinPartitions(*order).select("row").mapInArrow(run, schema)


def page_main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page, with its length in characters."""
    pages = spark.read.parquet(os.path.join(sf_dir, "pages.parquet")).select("page_id", "url", "html")
    return main_text(pages).select("row.page_id", "row.url", "text", F.length("text").cast("bigint").alias("n_chars"))

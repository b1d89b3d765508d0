"""Main text of web pages, found by the container that most pages of a host agree on.

Each page looks for the lowest container with nearly all of its text outside links and
boilerplate, and votes for its path: tags and classes from the root, with numbers left out.
Spark counts the votes per host. Every page is then read again from all containers on its
host's winning path, or on its own best one where it has no such path.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm.common import table
from stockroom.operators.components import materialized

#: Elements whose content is never text of the page.
RAW = frozenset("script style noscript template textarea title iframe svg".split())
SKIPPED = frozenset("nav header footer aside form button select dialog menu head".split()) | RAW
#: Class or id words of adverts, notices, menus and comments. They count where the name has no other words than these three sets'.
BOILERPLATE = frozenset(
    "ad ads advert advertisement sponsor sponsored nav navbar navigation menu breadcrumb breadcrumbs sidebar newsletter "
    "subscribe signup cookie cookies consent popup modal comment comments disqus replies login pagination".split())
#: Words that parts of an article may carry too. What they name is left out if most of it is links.
DOUBTFUL = frozenset(
    "banner promo header masthead footer aside widget related recommended share sharing social notice overlay form search "
    "pager toolbar".split())
NEUTRAL = frozenset("area bar block bottom box container content inner item left list main outer panel right section top wrap wrapper".split())
CONTAINERS = frozenset("page article main section div td body".split())
BLOCKS = frozenset(
    "address article aside blockquote body center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 "
    "h4 h5 h6 header hr li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
#: Share of a page's unlinked text that its main container holds at least.
NEARLY_ALL = 0.9
#: Most bytes of hosts and paths that every task gets; beyond them, in how many parts a host's pages meet its path.
BROADCAST_BYTES, HOST_SHARES = 16 << 20, 64
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: An open paragraph ends where another block begins; list items and cells end their like.
ENDS = {"li": {"li"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"}, "dd": {"dd", "dt"}, "dt": {"dd", "dt"}}

TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
                 r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|\Z)|</?[a-zA-Z][^>]*(?:>|\Z)", re.DOTALL)
NAMED = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
WORD = re.compile(r"[a-z]+")


@dataclass(eq=False)
class Element:
    tag: str
    label: str
    parent: Element | None
    skipped: bool
    doubtful: bool = False
    place: int = 0  # hash of the labels from the root
    start: tuple[int, int] = (0, 0)  # blocks, and texts in the last one, when it began
    plain: int = 0  # characters outside links
    linked: int = 0  # characters inside links

    def path(self) -> str:
        labels, element = [], self
        while element is not None:
            labels.append(element.label)
            element = element.parent
        return "/".join(reversed(labels))


def place_of(path: str) -> int:
    """The ``place`` of elements with a path."""
    place = 0
    for label in path.split("/"):
        place = hash((place, label))
    return place


def is_boilerplate(names: str) -> bool:
    """Whether a class or id says by all of its words that this is no part of the article."""
    for name in names.split():
        words = set(WORD.findall(name))
        if words & BOILERPLATE and words <= BOILERPLATE | DOUBTFUL | NEUTRAL:
            return True
    return False


def main_container(containers: list[Element]) -> Element | None:
    """The lowest container with nearly all plain text; or one above it that adds plain text,
    such as a heading, but no links, or is the article itself. ``containers`` begin with the root."""
    root = containers[0]
    if not root.plain:
        return root if root.linked else None
    lowest = [e for e in containers if e.plain >= NEARLY_ALL * root.plain][-1]
    above, element = [], lowest.parent
    while element is not None:
        if element.tag in CONTAINERS:
            above.append(element)
        element = element.parent
    best = lowest
    for e in above:
        if e.plain > best.plain and (e.linked == lowest.linked or e.tag in ("article", "main")):
            best = e
    return best


def read_page(page: str, wanted: str | None = None) -> tuple[str | None, str | None]:
    """The best container's path and, if ``wanted`` is a path, the text of all containers
    there (None if the page has none)."""
    root = Element("page", "page", None, False, place=place_of("page"))
    open_elements, containers, open_tags = [root], [root], Counter()
    wanted_place = None if wanted is None else place_of(wanted)
    taking = root if wanted_place == root.place else None  # the open element whose text is taken
    taken = taking is not None
    blocks: list[list[str]] = [[]]
    links = at = 0

    def close(count: int) -> None:
        nonlocal taking, links
        for _ in range(count):
            element = open_elements.pop()
            open_tags[element.tag] -= 1
            links -= element.tag == "a"
            if element.doubtful and element.linked > element.plain:
                element.plain = element.linked = 0
                if taking is not None:
                    whole, texts = element.start
                    del blocks[whole:]
                    del blocks[-1][texts:]
                    blocks.append([])
            element.parent.plain += element.plain
            element.parent.linked += element.linked
            if element is taking:
                taking = None

    def text(raw: str) -> None:
        element = open_elements[-1]
        if not raw or element.skipped:
            return
        value = html.unescape(raw)
        if taking is not None:
            blocks[-1].append(value)
        size = len(value) if not value.isspace() else 0
        if links:
            element.linked += size
        else:
            element.plain += size

    def new_block() -> None:
        if blocks[-1]:
            blocks.append([])

    while m := TAG.search(page, at):
        text(page[at:m.start()])
        at = m.end()
        tag = (m[2] or "").lower()
        if not tag:
            continue
        if tag in BLOCKS:
            new_block()
        if m[1]:
            if open_tags[tag]:
                depth = 1
                while open_elements[-depth].tag != tag:
                    depth += 1
                close(depth)
            continue
        if tag in BLOCKS:
            ends = ENDS.get(tag, {"p"})
            for depth, e in enumerate(reversed(open_elements)):
                if e.tag in ends:
                    close(depth + 1)
                    break
                if e.tag in CONTAINERS or e.tag in ("ul", "ol", "table"):
                    break
        if tag == "br":
            text(" ")
        if tag in VOID:
            continue
        names = {k.lower(): " ".join(v).lower() for k, *v in NAMED.findall(m[3] or "")}
        marks = f"{names.get('class', '')} {names.get('id', '')}"
        parent = open_elements[-1]
        label = ".".join([tag, *sorted(WORD.findall(names.get("class", "")))])
        root_like = tag in ("html", "body")
        element = Element(
            tag, label, parent, parent.skipped or tag in SKIPPED or (is_boilerplate(marks) and not root_like),
            not root_like and not DOUBTFUL.isdisjoint(WORD.findall(marks)), hash((parent.place, label)), (len(blocks), len(blocks[-1])))
        if tag in CONTAINERS:
            containers.append(element)
        open_elements.append(element)
        open_tags[tag] += 1
        links += tag == "a"
        if element.place == wanted_place and not element.skipped and taking is None:
            taking, taken = element, True
        if tag in RAW:
            end = re.compile(f"</{re.escape(tag)}", re.IGNORECASE).search(page, at)
            at = end.start() if end else len(page)
    text(page[at:])
    close(len(open_elements) - 1)
    main = main_container(containers)
    best = None if main is None else main.path()
    if not taken:
        return best, None
    lines = (" ".join("".join(block).split()) for block in blocks)
    return best, "\n".join(line for line in lines if line)


def main_text(page: str | None, consensus: str | None) -> str:
    """Text of the container on the consensus path, or else of the page's own best one."""
    if not page:
        return ""
    best, found = read_page(page, consensus)
    if not found and best is not None and best != consensus:
        found = read_page(page, best)[1]
    return found or ""


def with_winners(pages: DataFrame, winners: DataFrame) -> DataFrame:
    """``pages`` with the path of their host, without moving them where the winners' bytes are few.

    Otherwise the pages of a host are dealt over several tasks, as one host may hold most of them.
    """
    size = winners.agg(F.sum(F.octet_length("host") + F.octet_length("consensus"))).first()[0] or 0
    if size <= BROADCAST_BYTES:
        return pages.join(F.broadcast(winners), "host", "left")
    shares = winners.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(HOST_SHARES - 1))))
    share = F.pmod(F.xxhash64("page_id", "url"), F.lit(HOST_SHARES)).cast("int")
    return pages.withColumn("share", share).join(shares, ["host", "share"], "left")


def extract_text(pages: DataFrame) -> DataFrame:
    """One row per row of ``pages`` (page_id, url, html): page_id, url, text and n_chars.

    White space in a block is one space, and blocks are joined by a line feed. A null or
    empty page, or one without main text, has the empty text. Pages without a URL vote
    together. Other columns are ignored.
    """
    def vote(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(lambda page: read_page(page)[0] if page else None)

    def extract(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for page, path in batches:
            yield pd.Series([main_text(*row) for row in zip(page, path)], dtype=object)

    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[^/]*//(?:[^/@]*@)?([^/:?#]+)", 1)), F.lit(""))
    pages = pages.select("page_id", "url", "html", host.alias("host"))
    votes = (pages.select("host", F.pandas_udf(vote, "string")("html").alias("path"))
             .filter("path is not null").groupBy("host", "path").count())
    winners = votes.groupBy("host").agg(F.max_by("path", F.struct("count", "path")).alias("consensus"))
    text = F.pandas_udf(extract, "string")("html", "consensus")
    return (with_winners(pages, materialized(winners)).select("page_id", "url", text.alias("text"))
            .select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars")))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every row of ``pages``."""
    return extract_text(table(spark, source_dir, "pages"))

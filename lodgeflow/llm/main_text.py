"""The article of every web page, found by what the pages of its host have in common.

1. Each page is parsed once and its containers are scored by the text that they hold, less the text of links.
   The path of the innermost container that holds all of it, written as tag and class with digits generalised,
   is the page's vote.
2. Spark counts the votes per host.
3. Each page is read again with its host's paths, most votes first: the first path that holds all paragraphs and
   headings of this page and nearly all of its other text gives the article, so that stray lines around it are left
   out. A page that fits none keeps its own container.

Menus, headers, footers, side bars, notices, adverts, forms, scripts, styles, mark-up and reader comments are left
out wherever they stand. White space inside a block becomes one space, and blocks are joined by an empty line. A null
or empty page has an empty text; repeated rows are extracted alike. A null address counts as a host of its own.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .url_rules import url_host

PATHS_PER_HOST = 8

# Elements without a closing tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that begin a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
PROSE = frozenset("blockquote h1 h2 h3 h4 h5 h6 p pre".split())
CONTAINERS = frozenset("article body center div main section table td".split())
DROPPED = frozenset(
    "aside button dialog footer form head header iframe input menu nav noscript object script select style svg template textarea title".split()
)
# Words of class names, ids and roles that mark what is not the article.
FURNITURE = re.compile(
    r"(?:^|[-_\s])(?:ads?|advert\w*|alert|banner|breadcrumbs?|comments?|cookies?|consent|disqus|footer|header|masthead|menu|nav\w*|newsletter"
    r"|notices?|pagination|popup|promo\w*|related|replies|respond|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widgets?)(?=$|[-_\s])",
    re.IGNORECASE,
)
SPACES = re.compile(r"\s+")
DIGITS = re.compile(r"\d+")

Block = tuple[tuple[str, ...], str, int, bool]  # paths of the containers around it, text, characters in links, whether a paragraph or heading


class _Reader(HTMLParser):
    """Text blocks of a page in order, each with the containers around it."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, str, bool]] = []  # tag, path so far, left out
        self.blocks: list[Block] = []
        self.text: list[str] = []
        self.linked = self.in_link = 0

    def end_block(self) -> None:
        text = SPACES.sub(" ", "".join(self.text)).strip()
        if text:
            around = tuple(path for tag, path, _ in self.open if tag in CONTAINERS)
            self.blocks.append((around, text, self.linked, any(tag in PROSE for tag, _, _ in self.open)))
        self.text, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in BLOCKS:
            self.end_block()
        if tag == "br":
            self.text.append(" ")
        if tag in VOID:
            return
        if tag in ("p", "li", "td", "th", "tr", "dt", "dd"):  # these end an open one of their kind
            at = len(self.open) - 1
            while at >= 0 and self.open[at][0] not in CONTAINERS | {"ul", "ol", "dl", "tr", "table", tag}:
                at -= 1
            if at >= 0 and self.open[at][0] == tag:
                self.close(at)
        names = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
        dropped = tag in DROPPED or (tag not in ("html", "body", "article", "main") and bool(names and FURNITURE.search(names)))
        above = self.open[-1] if self.open else ("", "", False)
        path = above[1]
        if tag in CONTAINERS:
            label = " ".join(sorted(DIGITS.sub("9", next((v or "" for k, v in attrs if k == "class"), "")).split()))
            path = f"{above[1]}>{tag}.{label}" if label else f"{above[1]}>{tag}"
        self.open.append((tag, path, above[2] or dropped))
        self.in_link += tag == "a"

    def close(self, at: int) -> None:
        self.end_block()
        self.in_link -= sum(tag == "a" for tag, _, _ in self.open[at:])
        del self.open[at:]

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_block()
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                if tag in BLOCKS or tag in DROPPED:
                    self.close(at)
                else:  # an inline element may end while blocks opened after it stay open
                    del self.open[at]
                    self.in_link -= tag == "a"
                return
            if self.open[at][0] in CONTAINERS and tag not in CONTAINERS | DROPPED:
                return

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1][2]):
            self.text.append(data)
            self.linked += len(data) if self.in_link else 0


def page_blocks(html: str) -> list[Block]:
    """Every block that may be article text."""
    reader = _Reader()
    reader.feed(html)
    HTMLParser.close(reader)
    reader.end_block()
    return reader.blocks


def held_text(blocks: list[Block]) -> tuple[Counter[str], Counter[str]]:
    """How much unlinked text each container holds, and how much of it in paragraphs and headings; the whole page is ``""``."""
    text, prose = Counter({"": 0}), Counter()
    for around, content, linked, in_prose in blocks:
        n = max(0, len(content) - 2 * linked)
        for path in {"", *around}:
            text[path] += n
            if in_prose:
                prose[path] += n
    return text, prose


def best_path(text: Counter[str]) -> str:
    """The path of the innermost container that holds all of the page's unlinked text; empty if none does."""
    return max((p for p, n in text.items() if n and n == text[""]), key=lambda p: (p.count(">"), p), default="")


def article(html: str, paths: list[str]) -> str:
    """The text inside the first of ``paths`` that holds this page's article, else inside its own best container."""
    blocks = page_blocks(html)
    text, prose = held_text(blocks)
    fits = (p for p in paths if p in text and text[p] >= 0.9 * text[""] and prose[p] == prose[""])
    chosen = next(fits, None) or best_path(text)
    return "\n\n".join(content for around, content, _, _ in blocks if not chosen or chosen in around)


def extract_main_text(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """(page_id, url, text, n_chars) of every page."""

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        votes: Counter[tuple[str, str]] = Counter()
        for batch in batches:
            for host, page in zip(*(c.to_pylist() for c in batch.columns)):
                path = best_path(held_text(page_blocks(page or ""))[0])
                if path:
                    votes[host, path] += 1
            if len(votes) > 10_000:
                yield ballot(votes)
                votes.clear()
        yield ballot(votes)

    def ballot(votes: Counter) -> pa.RecordBatch:
        columns = [pa.array([k[0] for k in votes], pa.string()), pa.array([k[1] for k in votes], pa.string())]
        return pa.RecordBatch.from_arrays([*columns, pa.array(list(votes.values()), pa.int64())], ["host", "path", "votes"])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [article(page or "", paths or []) for page, paths in zip(batch["html"].to_pylist(), batch["paths"].to_pylist())]
            columns = [batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    host = url_host(F.col(url)).alias("host")
    votes = pages.select(host, html).mapInArrow(vote, "host string, path string, votes bigint")
    counted = votes.groupBy("host", "path").agg(F.sum("votes").alias("votes"))
    rank = F.row_number().over(Window.partitionBy("host").orderBy(F.desc("votes"), "path"))
    winners = (
        counted.withColumn("rank", rank)
        .filter(F.col("rank") <= PATHS_PER_HOST)
        .groupBy("host")
        .agg(F.transform(F.sort_array(F.collect_list(F.struct("rank", "path"))), lambda x: x["path"]).alias("paths"))
    )
    rows = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), F.col(html).alias("html"), host)
    id_type = pages.schema[page_id].dataType.simpleString()
    return (
        rows.join(winners, "host", "left")
        .select("page_id", "url", "html", "paths")
        .mapInArrow(extract, f"page_id {id_type}, url string, text string, n_chars bigint")
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every crawled page, ready to join the corpus."""
    return extract_main_text(read_table(spark, folder, "pages"))

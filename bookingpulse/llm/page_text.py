"""Main text of web pages with a site style tree.

All pages of a host are laid over one another: elements with the same path of
tags and classes are one node of the host's style tree. A node whose text and
layout differ from page to page carries content; one that repeats itself is part
of the site's dress. Both are measured as entropy, from 0 (always the same) to 1
(always different), and branches of low importance are cut from every page.

Menus and adverts can differ on every page too. So a tag or class that is usual for
dress, and a place outside the page's article, each lower a block's importance.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bookingpulse.llm.frames import arrow_function, read_table, stored

INLINE = frozenset("a abbr b bdi bdo big br cite code del dfn em font i ins kbd mark q s samp small span strike strong sub sup "
                   "time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
NEVER_TEXT = frozenset("button dialog head iframe noscript object script select style svg template textarea".split())
OFTEN_DRESS = frozenset("aside footer form menu nav".split())
#: An element of these closes an open one of the same tag, unless another container lies between.
CLOSES_ITSELF = frozenset("dd dt li option p td th tr".split())
MAIN = frozenset(["article", "main"])
DRESS = re.compile(
    r"(?:^|[\s_-])(ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|gdpr|header|masthead|menu|modal|"
    r"nav\w*|newsletter|notice|pagination|popup|promo\w*|related|share|sharing|sidebar|social|sponsor\w*|subscribe|widget)(?=$|[\s_-])",
    re.IGNORECASE)

#: A node is cut when its host has this many pages and its importance stays below the limit.
LEAST_PAGES = 5
LEAST_IMPORTANCE = 0.2
#: Each sign of dress multiplies the importance by this; a node that its host shows too little of has the importance UNPROVEN.
SIGN = 0.4
UNPROVEN = 0.4
#: A host with more than one of so many parts of all pages is spread over several tasks.
PARTS = 200


class _Blocks(HTMLParser):
    """The text blocks of one page, each with the path of its element, whether an article holds it, and signs of dress above it."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, str, bool, int, tuple]] = []  # tag, path, hidden, number, signs: (number, whether by tag)
        self.text: list[str] = []
        self.blocks: list[tuple[str, str, bool, tuple]] = []
        self.started = 0
        self.holders: set[int] = set()  # elements that contain an article

    def flush(self) -> None:
        text = " ".join("".join(self.text).split())
        self.text = []
        if text:
            path, signs = (self.open[-1][1], self.open[-1][4]) if self.open else ("", ())
            self.blocks.append((path, text, any(above[0] in MAIN for above in self.open), signs))

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in INLINE:
            self.text.append(" " if tag == "br" else "")
            return
        self.flush()
        if tag in VOID:
            return
        self.close_before(tag)
        names = {k: v or "" for k, v in attrs if k in ("class", "id", "role", "hidden")}
        style = f"{names.get('class', '')} {names.get('id', '')}".strip()
        inside = any(above[0] in MAIN for above in self.open)
        hidden = tag in NEVER_TEXT or "hidden" in names
        above, was_hidden, signs = (self.open[-1][1], self.open[-1][2], self.open[-1][4]) if self.open else ("", False, ())
        self.started += 1
        if tag in MAIN:
            self.holders.update(o[3] for o in self.open)
        elif (tag in OFTEN_DRESS or (tag == "header" and not inside)
              or names.get("role") in ("navigation", "banner", "contentinfo", "complementary", "search")):
            signs = (*signs, (self.started, True))
        elif tag not in ("html", "body") and any(not inside or word.lower() != "header" for word in DRESS.findall(style)):
            signs = (*signs, (self.started, False))
        own = f"{above}/{tag}" + (f".{names['class']}" if names.get("class") else "")
        self.open.append((tag, own, hidden or was_hidden, self.started, signs))

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE or tag in VOID:
            return
        self.flush()
        if any(above[0] == tag for above in self.open):
            self.close_to(tag)

    def close_before(self, tag: str) -> None:
        """Close what ends without an end tag where ``tag`` starts."""
        if self.open and self.open[-1][0] == "p":
            self.open.pop()
        for above, *_ in reversed(self.open):
            if above not in CLOSES_ITSELF or tag not in CLOSES_ITSELF:
                break
            if above == tag:
                self.close_to(tag)
                break

    def close_to(self, tag: str) -> None:
        while self.open.pop()[0] != tag:
            pass

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1][2]):
            self.text.append(data)


def page_blocks(html: str | None) -> list[tuple[str, str, int]]:
    """Path and text of each block in page order, and how many signs speak against it: dress above it, a place outside the article.

    The article counts only if it holds most of the page's text, so teaser cards are no
    article; class words count only if other text remains.
    """
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.flush()
    blocks = [(path, text, inside, {by_tag for number, by_tag in signs if number not in parser.holders})
              for path, text, inside, signs in parser.blocks]
    if all(signs for _, _, _, signs in blocks):
        blocks = [(path, text, inside, signs - {False}) for path, text, inside, signs in blocks]
    plain = [(len(text), inside) for _, text, inside, signs in blocks if not signs]
    marked = 2 * sum(n for n, inside in plain if inside) > sum(n for n, _ in plain)
    return [(path, text, bool(signs) + (marked and not inside)) for path, text, inside, signs in blocks]


@arrow_function("array<struct<path:string,text:long,layout:long>>")
def _nodes(pages: pa.Array) -> pa.Array:
    """For each node of a page's tree that holds text: a hash of its text, and how many blocks it has as its layout."""
    def number(text: str) -> int:
        return xxhash.xxh3_64_intdigest(text.encode("utf-8", "replace")) - (1 << 63)

    out = []
    for page in pages.to_pylist():
        nodes: dict[str, list[str]] = {}
        for path, text, _ in page_blocks(page):
            nodes.setdefault(path, []).append(text)
        out.append([{"path": p, "text": number("\n".join(t)), "layout": len(t)} for p, t in nodes.items()])
    return pa.array(out, pa.list_(pa.struct([("path", pa.string()), ("text", pa.int64()), ("layout", pa.int64())])))


def host(url: str) -> Column:
    """The host in an address, without its port; empty for a null or odd address."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#:]*)", 1), F.lit("")))


def _entropy(value: str, nodes: DataFrame) -> DataFrame:
    """For each node, how much ``value`` differs between its pages, from 0 to 1."""
    counted = nodes.groupBy("host", "path", value).agg(F.count("*").alias("n"))
    sums = counted.groupBy("host", "path").agg(F.sum("n").alias("pages"), F.sum(F.col("n") * F.log("n")).alias("s"))
    return sums.select("host", "path", "pages",
                       F.when(F.col("pages") > 1, 1 - F.col("s") / (F.col("pages") * F.log("pages"))).otherwise(1.0).alias(value))


def style_tree(pages: DataFrame) -> DataFrame:
    """``(host, path, pages, importance)`` of every node that holds text; copies of a page count once."""
    different = pages.select(host("url").alias("host"), _nodes("html").alias("nodes")).withColumn(
        "page", F.xxhash64("nodes")).dropDuplicates(["host", "page"])
    nodes = stored(different.select("host", F.explode("nodes").alias("n")).select("host", "n.*"))
    return _entropy("text", nodes).join(_entropy("layout", nodes).drop("pages"), ["host", "path"]).select(
        "host", "path", "pages", F.greatest("text", "layout").alias("importance"))


@arrow_function("string")
def _main_text(pages: pa.Array, nodes: pa.Array) -> pa.Array:
    out = []
    for page, known in zip(pages.to_pylist(), nodes.to_pylist()):
        importance = {n["path"]: n["importance"] for n in known or ()}
        out.append("\n".join(text for path, text, signs in page_blocks(page)
                             if importance.get(path, UNPROVEN) * SIGN ** signs >= LEAST_IMPORTANCE))
    return pa.array(out, pa.string())


def main_text(pages: DataFrame) -> DataFrame:
    """Add ``text``: the page's blocks, one a line; empty for a page without any, or a null page.

    A host whose pages are all alike shows nothing about what is dress, so only signs count there.
    """
    tree = style_tree(pages)
    varied = F.max("importance").over(Window.partitionBy("host"))
    known = (tree.withColumn("most", varied)
             .where((F.col("pages") >= LEAST_PAGES) & (F.col("most") > 2 * LEAST_IMPORTANCE))
             .groupBy("host").agg(F.collect_list(F.struct("path", "importance")).alias("_known")).withColumnRenamed("host", "_host"))
    pages = pages.withColumn("_host", host("url"))
    sizes = pages.groupBy("_host").agg(F.count("*").alias("n"))
    parts = F.ceil(F.col("n") * PARTS / F.lit(max(1, pages.count())))
    large = stored(sizes.select("_host", parts.cast("int").alias("_parts")).where("_parts > 1"))  # fewer than PARTS hosts
    parts = F.coalesce("_parts", F.lit(1))
    known = known.join(F.broadcast(large), "_host", "left").select(
        "_host", "_known", F.explode(F.sequence(F.lit(0), parts - 1)).alias("_part"))
    return (pages.join(F.broadcast(large), "_host", "left").withColumn("_part", F.floor(F.rand(0) * parts).cast("int"))
            .join(known, ["_host", "_part"], "left")
            .withColumn("text", _main_text("html", "_known")).drop("_host", "_part", "_parts", "_known"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))

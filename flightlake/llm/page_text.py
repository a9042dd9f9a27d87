"""Main text of web pages, by merging the pages of each site into a style tree.

Pages of one site share a template. Every text block of a page hangs at a style
node: the path of elements, with their classes, that leads to it. Merging the
trees of a site shows on how many pages a node or a text occurs. What nearly all
pages repeat carries no information, so it belongs to the template; text that
differs from page to page is content. This importance is measured by entropy.
Elements that say what they are (navigation, forms, adverts and so on) need no
such evidence.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake.llm.storage import stored

LEAST_IMPORTANCE = 0.05   # 0: on all pages of the site, 1: on one page only
LEAST_PAGES = 3           # what two pages share can as well be a story told twice
LEAST_MAIN = 0.5          # share of a declared main part that no template can take

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|textarea|iframe|noembed|noframes|xmp)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"""|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>"']|"[^"]*"|'[^']*')*+)>"""
    r"|<[!?/][^>]*>", re.DOTALL | re.IGNORECASE)
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
HIDDEN = re.compile(r"""\shidden(?=[\s=/]|\Z)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.IGNORECASE)

EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
          "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time",
          "tt", "u", "var", "wbr"}
MAIN = {"article", "main"}
# Elements and whole class names that mark page furniture; the page's own header isn't that of an article.
FURNITURE = {"nav", "footer", "aside", "form", "noscript", "template", "svg", "math", "button", "select", "dialog",
             "menu", "object", "canvas", "audio", "video", "head"}
FURNITURE_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "banner", "sponsor", "sponsored", "promo", "nav", "navbar",
    "navigation", "menu", "breadcrumb", "breadcrumbs", "footer", "sidebar", "cookie", "cookies", "consent", "notice",
    "notices", "popup", "modal", "subscribe", "newsletter", "signup", "login", "share", "sharing", "social", "related",
    "recommended", "comment", "comments", "replies", "search", "pagination", "pager", "contentinfo", "complementary",
    "site-header", "site-footer", "site-nav", "main-nav", "main-menu", "nav-menu", "ad-banner", "ad-slot", "adsbygoogle",
    "cookie-banner", "cookie-notice", "cookie-consent", "share-buttons", "related-posts", "related-articles",
    "user-comments", "comment-list", "comments-area", "comment-form", "newsletter-signup", "search-form"}
NEVER_NAMED = {"html", "body", *MAIN}   # their classes tell of the page, not of themselves
# An element that opens ends an open one of these kinds, unless a container stands between.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}
CONTAINERS = {"ul", "ol", "dl", "table", "div", "section", "article", "main", "body", "select", "blockquote"}


class Element(NamedTuple):
    tag: str
    path: str
    furniture: bool
    main: bool
    named: tuple[int, ...]   # where the elements around it start that only their names make furniture


class Block(NamedTuple):
    """Text of one block, its style node and whether it lies in a declared main part."""

    node: int
    text: str
    main: bool

    @property
    def content(self) -> int:
        return _signed(f"{self.node} {self.text}")


def _signed(text: str) -> int:
    return int.from_bytes(xxhash.xxh64_digest(text.encode("utf-8", "replace")), "big", signed=True)


def _open(tag: str, attributes: str, parent: Element, at: int) -> Element:
    marks = " ".join(m[2].strip("\"'").lower() for m in ATTRIBUTE.finditer(attributes)) if attributes else ""
    names = set(marks.split()) if tag not in NEVER_NAMED else set()
    furniture = (parent.furniture or tag in FURNITURE or tag == "header" and not parent.main
                 or bool(attributes and HIDDEN.search(attributes)))
    named = bool(names & FURNITURE_NAMES) or "header" in names and not parent.main
    return Element(tag, f"{parent.path}>{tag}.{marks}" if tag not in INLINE else parent.path, furniture,
                   parent.main or tag in MAIN, (*parent.named, at) if named else parent.named)


def _close(stack: list[Element], tags: set[str], stop: set[str]) -> None:
    """End the innermost open element of ``tags``, and all inside, if none of ``stop`` stands before it."""
    for depth in range(len(stack) - 1, 0, -1):
        if stack[depth].tag in tags:
            del stack[depth:]
            return
        if stack[depth].tag in stop:
            return


def blocks(page: str) -> list[Block]:
    """Text blocks of a page in order, without those of page furniture.

    An element that holds the main part is no furniture, whatever its name. An
    article counts as that if none stands elsewhere: comments can be articles too.
    """
    stack = [Element("", "", False, False, ())]
    found: list[tuple[Block, tuple[int, ...]]] = []
    pieces: dict[tuple[int, ...], list[str]] = {}
    holders: set[int] = set()
    article_holders: set[int] = set()

    def add(text: str) -> None:
        if not stack[-1].furniture:
            pieces.setdefault(stack[-1].named, []).append(text)

    def flush(element: Element) -> None:
        for named, parts in pieces.items():
            if text := " ".join("".join(parts).split()):
                found.append((Block(_signed(element.path), text, element.main and not named), named))
        pieces.clear()

    at = 0
    for token in TOKEN.finditer(page):
        if token.start() > at:
            add(html.unescape(page[at:token.start()]))
        at = token.end()
        if not (tag := token["tag"]):
            continue
        tag = tag.lower()
        if tag not in INLINE:
            flush(stack[-1])
        elif tag == "br":
            add(" ")
        if token["end"]:
            _close(stack, {tag}, set())
        elif tag not in EMPTY:
            if tag not in INLINE:
                _close(stack, {"p"}, CONTAINERS)
                _close(stack, CLOSES.get(tag, set()), CONTAINERS)
            element = _open(tag, token["attributes"], stack[-1], at)
            if tag == "main" and not element.furniture:
                holders.update(element.named)
                element = element._replace(named=())
            elif tag == "article" and not element.furniture:
                article_holders.update(element.named)
            stack.append(element)
    add(html.unescape(page[at:]))
    flush(stack[-1])
    if not any(block.main for block, _ in found):
        holders |= article_holders
    return [block for block, named in found if holders.issuperset(named)]


def main_text(page: str, template: set[int]) -> str:
    """Blocks that the site's template doesn't hold; of a declared main part, if there is one.

    A template that would take most of a declared main part is none: the site
    shows one story on many pages. That part then stays whole.
    """
    found = blocks(page)
    main = [b for b in found if b.main]
    kept = [b for b in main or found if b.node not in template and b.content not in template]
    if sum(len(b.text) for b in kept) < LEAST_MAIN * sum(len(b.text) for b in main):
        kept = main
    return "\n".join(b.text for b in kept)


def site_templates(pages: DataFrame) -> DataFrame:
    """Per host, the style nodes and texts of low importance. ``pages`` has host, url and html.

    A text on k of a site's n pages has the importance log(n / k) / log(n). A URL
    counts once, however often and with whatever changes it was fetched, and so do
    URLs with the same texts. A style node has the importance of the texts at it
    on average, which is their entropy. A site of fewer than ``LEAST_PAGES`` such
    pages has no template.
    Only what nearly every page repeats is listed, so the list of a site is about
    as long as one page's.
    """
    @F.arrow_udf("array<struct<node: long, content: long>>")
    def style_nodes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("node", pa.int64()), ("content", pa.int64())]))
        for batch in batches:
            yield pa.array([[{"node": node, "content": content} for node, content in
                             sorted({(b.node, b.content) for b in blocks(page.as_py() or "")})] for page in batch], kind)

    fetched = (pages.filter("host IS NOT NULL").select("host", "url", style_nodes("html").alias("found"))
               .withColumn("page", F.xxhash64("found")))
    versions = fetched.groupBy("host", "url").agg(F.min_by("found", "page").alias("found"), F.min("page").alias("page"))
    different = stored(versions.groupBy("host", "page").agg(F.first("found").alias("found")), "site-pages")
    sites = different.groupBy("host").agg(F.count(F.lit(1)).alias("pages")).filter(F.col("pages") >= LEAST_PAGES)
    counts = (different.select("host", F.explode("found").alias("at"))
              .groupBy("host", "at.node", "at.content").agg(F.count(F.lit(1)).alias("on")))
    importance = F.log(F.col("pages") / F.col("on")) / F.log("pages")
    weighed = counts.join(sites, "host").withColumn("importance", importance)
    texts = weighed.filter(F.col("importance") < LEAST_IMPORTANCE).select("host", F.col("content").alias("id"))
    nodes = (weighed.groupBy("host", F.col("node").alias("id"))
             .agg((F.sum(F.col("importance") * F.col("on")) / F.sum("on")).alias("importance"),
                  F.sum("on").alias("on"), F.first("pages").alias("pages"))
             .filter((F.col("importance") < LEAST_IMPORTANCE) & (F.col("on") * 2 > F.col("pages"))).select("host", "id"))
    return texts.unionByName(nodes).groupBy("host").agg(F.collect_set("id").alias("template"))


def page_texts(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Per row of ``pages``: id, url, ``text`` (its main text) and ``n_chars``.

    Blocks are joined by line ends; inside a block, white space is one space and
    character references are decoded. A page without main text, or without html,
    gives an empty text. Pages without a usable url are judged by themselves.
    """
    source = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"),
                          F.lower(F.try_parse_url(F.col(url_col), F.lit("HOST"))).alias("host"))

    @F.arrow_udf("string")
    def extract(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for sources, templates in batches:
            yield pa.array([main_text(page.as_py() or "", set(template.as_py() or ()))
                            for page, template in zip(sources, templates, strict=True)], pa.string())

    # Stored first, so that the join knows its size: small templates go to the pages, and pages of
    # a very large site are never gathered in one task.
    templates = stored(site_templates(source.select("host", "url", "html")), "site-templates")
    return (source.join(templates, "host", "left")
            .select("id", "url", extract("html", "template").alias("text"))
            .select(F.col("id").alias(id_col), F.col("url").alias(url_col), "text",
                    F.length("text").cast("long").alias("n_chars")))

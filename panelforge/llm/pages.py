"""Main text of web pages, by a style tree for each site.

Pages of one host share a layout. Their element trees are merged: a node is a path of elements
with their classes. A node whose text differs from page to page holds content; one that says the
same everywhere, such as a menu or a notice, is layout. Entropy measures that. Branches of low
importance are removed from each page, and so are those that HTML itself declares to be no content.
A telling class name is a hint: it counts for what surrounds an article, never for what holds one.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelforge.llm.common import read_table, stored

_PART = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*)>|[^<]+|<", re.S)
_CLASS = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
#: Elements whose content isn't markup.
_RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template", "xmp"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that stand within a line of text; all others begin and end a block.
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label",
           "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
_NO_CONTENT = _RAW | {"head", "nav", "footer", "aside", "form", "menu", "dialog", "button", "select", "svg", "object", "canvas", "audio", "video"}
_ARTICLE = {"article", "main"}
#: Elements whose own class names say nothing about being content.
_WHOLE = _ARTICLE | {"html", "body"}
#: What is known of a block: no content, an article inside an element with a telling name, nothing, an article.
_NONE, _HINTED, _OPEN, _DECLARED = -2, -1, 0, 1
#: Words in class names, ids and roles that mark what surrounds an article.
_NO_CONTENT_NAMES = {"ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "cookie",
                     "cookies", "consent", "disqus", "footer", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "popup",
                     "promo", "related", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "widget"}
#: A start tag of the left kind ends an open element of the right kinds.
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


@dataclass
class Block:
    """Text of one block, the path of its elements, and what HTML declares it to be."""

    path: str
    text: str
    kind: int

    @property
    def declared(self) -> bool:
        return self.kind == _DECLARED


#: Start tags that a task has met, since sites repeat them on every page.
_MET: dict[tuple, tuple[str, str, int, bool]] = {}


def _element(tag: str, attributes: str, around: int, named: bool) -> tuple[str, str, int, bool]:
    """An element, its name in paths, what it is declared to be, and whether only class names make it no content.

    `around` and `named` say the same of the element that it stands in.
    """
    key = tag, attributes, around, named
    if key in _MET:
        return _MET[key]
    if len(_MET) > 10_000:
        _MET.clear()
    names = " ".join(x.strip("\"'") for x in _CLASS.findall(attributes)).lower()
    words = {*re.split(r"[^a-z]+", names), *re.sub("[-_]", "", names).split()}
    if tag in _NO_CONTENT or tag == "header" and around != _DECLARED or around == _NONE and not named:
        around, named = _NONE, False
    elif tag in _ARTICLE:
        around, named = _HINTED if named else _DECLARED, named
    elif around != _NONE and tag not in _WHOLE and words & _NO_CONTENT_NAMES:
        around, named = _NONE, around == _OPEN
    _MET[key] = tag, f"{tag}.{names}" if names else tag, around, named
    return _MET[key]


def blocks_of(page: str | None) -> Iterator[Block]:
    """The text blocks of a page in order, with character references decoded.

    Empty blocks and those in elements declared to be no content are left out.
    """
    stack: list[tuple[str, str, int, bool]] = []  # as _element gives them
    text: list[str] = []

    def flush() -> Iterator[Block]:
        kind = stack[-1][2] if stack else _OPEN
        joined = "" if kind == _NONE else " ".join(html.unescape("".join(text)).split())
        text.clear()
        if joined:
            yield Block("/".join(s[1] for s in stack if s[0] not in _INLINE), joined, kind)

    at, page = 0, page or ""
    while m := _PART.match(page, at):
        at, tag = m.end(), (m[2] or "").lower()
        if not tag:
            if m[0][0] != "<" or m[0] == "<":
                text.append(m[0])
            continue
        if tag == "br":
            text.append(" ")
        elif m[1]:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if depth is not None:
                if tag not in _INLINE:
                    yield from flush()
                elif any(s[0] not in _INLINE for s in stack[depth:]):
                    continue  # a stray end tag doesn't close the blocks around it
                del stack[depth:]
        elif tag in _RAW:
            end = re.compile(rf"</{tag}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif tag not in _VOID:
            if tag not in _INLINE:
                yield from flush()
                while stack and stack[-1][0] in _INLINE | {"p"} | _CLOSES.get(tag, set()):
                    stack.pop()
            if not m[3].endswith("/") or tag in _INLINE:
                stack.append(_element(tag, m[3], *(stack[-1][2:] if stack else (_OPEN, False))))
        elif tag not in _INLINE:
            yield from flush()
    yield from flush()


def host_of(url: str | None) -> str:
    m = re.match(r"(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", url or "", re.I)
    return m[1].lower() if m else ""


def node_importance(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """host, path, declared, pages, importance of each node of the merged trees that may hold content.

    A text that n of a node's m pages show has the entropy log n / log m over these pages. The
    importance is one less the mean entropy over all texts shown: 1 if every page has its own, 0
    if all pages say the same. Nodes on a single page have importance 1.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            seen = Counter()
            for url, page in zip(b["url"], b["html"]):
                shown = {(k.declared, k.path, xxhash.xxh64_intdigest(k.text) - (1 << 63)) for k in blocks_of(page)}
                seen.update((host_of(url), *k) for k in shown | {(*node, None) for *node, _ in shown})
            yield pd.DataFrame([(*k, n) for k, n in seen.items()], columns=["host", "declared", "path", "shown", "n"]).astype({"shown": "Int64"})

    rows = pages.select(F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    counts = rows.mapInPandas(run, "host string, declared boolean, path string, shown long, n long") \
        .groupBy("host", "declared", "path", "shown").agg(F.sum("n").alias("n"))
    texts = F.col("shown").isNotNull()
    nodes = counts.groupBy("host", "declared", "path").agg(F.max(F.when(~texts, F.col("n"))).alias("pages"), F.sum(F.when(texts, F.col("n"))).alias("shown"),
                                               F.sum(F.when(texts, F.col("n") * F.log("n"))).alias("spread"))
    entropy = F.when(F.col("pages") > 1, F.col("spread") / F.col("shown") / F.log("pages")).otherwise(0.0)
    return nodes.select("host", "declared", "path", "pages", (1 - entropy).alias("importance"))


def main_text(page: str | None, layout: set[str]) -> str:
    """Content blocks joined by line ends. `layout` holds the paths of unimportant nodes.

    A declared article is the content, with a first-level heading right before it; else an article inside
    an element with a telling class name; on a page without either everything undeclared is. Branches of the
    layout are taken out.
    """
    blocks = list(blocks_of(page))
    for kind in (_DECLARED, _HINTED):
        first = next((i for i, b in enumerate(blocks) if b.kind == kind), None)
        if first is not None:
            headed = first > 0 and blocks[first - 1].kind == _OPEN and blocks[first - 1].path.rpartition("/")[2].split(".")[0] == "h1"
            blocks = blocks[first - 1:first] * headed + [b for b in blocks if b.kind == kind]
            break
    return "\n".join(b.text for b in blocks if b.path not in layout)


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                 least_importance: float = 0.3, many_pages: int = 5) -> DataFrame:
    """id, url, text for every row; a page without content, or a null one, has an empty text.

    A node is layout if `many_pages` or more pages of its host show it with less than `least_importance`,
    or fewer (but at least two) that all say the same there. Inside declared articles a third of that
    importance and many pages are asked. Either way other nodes must differ: where a site repeats whole
    pages, low entropy says nothing about their parts. Rows without a host form a site of their own.
    """
    host = F.lower(F.coalesce(F.regexp_extract(url_col, r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1), F.lit("")))
    site = Window.partitionBy("host", "declared")
    many, differ = F.col("pages") >= many_pages, F.max(F.when(F.col("pages") > 1, F.col("importance"))).over(Window.partitionBy("host")) > 0.5
    differ = F.when(F.col("declared"), F.max("importance").over(site) > 0.5).otherwise(differ | many)
    least = F.when(F.col("declared"), F.when(many, least_importance / 3)).otherwise(F.when(many, least_importance).otherwise(1e-9))
    layout = stored(node_importance(pages, url_col, html_col).withColumn("least", F.when(differ, least))
                    .where((F.col("pages") > 1) & (F.col("importance") < F.col("least")))
                    .groupBy("host").agg(F.collect_list("path").alias("layout")), "layout")

    @F.pandas_udf("string")
    def text(page: pd.Series, layout: pd.Series) -> pd.Series:
        return pd.Series([main_text(p, set(x if x is not None else ())) for p, x in zip(page, layout)], dtype=object)

    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"), host.alias("host"))
    return rows.join(layout, "host", "left").select("id", "url", text("html", "layout").alias("text"))


def run_page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return extract_text(read_table(spark, folder, "pages")) \
        .select(F.col("id").alias("page_id"), "url", "text", F.length("text").cast("long").alias("n_chars"))

"""Main text of web pages by the maximum-scoring subsequence.

A page is read as a sequence of words and tags. Words score by where they stand, tags
score below zero, and one scan finds the contiguous region with the highest sum.
The weights come from pages whose authors marked the content as an article.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tidewatch.llm.shared import read_table, sample_per_class

#: Elements that authors put around the content of a page.
CONTENT = {"article", "main"}
#: Elements and class or id words that by convention hold something else, until labelled pages say otherwise.
ASIDE = {"header", "masthead", "nav", "menu", "navigation", "navbar", "breadcrumb", "breadcrumbs", "footer", "aside", "sidebar", "ad", "ads",
         "advert", "adverts", "advertisement", "sponsored", "promo", "banner", "cookie", "cookies", "consent", "notice",
         "form", "button", "select", "textarea", "comment", "comments", "newsletter", "subscribe", "related", "share",
         "social", "popup", "modal", "dialog", "head"}
#: Elements whose class, id and role describe what stands in them.
CONTAINERS = CONTENT | {"nav", "menu", "footer", "header", "aside", "form", "button", "select", "textarea", "dialog",
                        "head", "div", "section", "ul", "ol", "dl", "table", "a"}
BLOCKS = CONTAINERS - {"a", "button"} | {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "tr", "td", "th",
                                         "blockquote", "pre", "figure", "figcaption", "hr", "address", "fieldset",
                                         "title", "body", "html", "option", "details", "summary", "caption"}
VOID_SCORE = -0.1

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|template|noscript|iframe|svg)\b.*?(?:</\1\s*>|\Z)"""
    r"""|<(/?)([a-z][\w:-]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<[a-z/!?][^<>]*+>""", re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_WORDS = re.compile(r"[^\W_]+")


def read_page(page: str) -> Iterator[tuple[str, str, tuple[str, ...]]]:
    """Yields (kind, content, names of the surroundings): kind is text, tag, or block for tags that end a block."""
    stack: list[tuple[str, tuple[str, ...]]] = []
    around: tuple[str, ...] = ()
    at = 0
    for m in _MARKUP.finditer(page):
        if m.start() > at:
            yield "text", html.unescape(page[at:m.start()]), around
        at = m.end()
        closing, name, attributes = m[2], (m[3] or "").lower(), m[4]
        if not name:
            continue
        yield ("block" if name in BLOCKS else "tag"), "" if name != "br" else " ", around
        if name not in CONTAINERS:
            continue
        if closing:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name), None)
            if depth is not None:
                del stack[depth:]
        elif not attributes.rstrip().endswith("/"):
            words = [w for groups in _NAMES.findall(attributes) for w in _WORDS.findall("".join(groups).lower())]
            stack.append((name, tuple(words) + ((name,) if name not in ("div", "section", "ul", "ol", "dl", "table") else ())))
        around = tuple(dict.fromkeys(n for _, names in stack for n in names))
        if "header" in around and not CONTENT.isdisjoint(around):  # of the article, not of the page
            around = tuple(n for n in around if n != "header")
    if at < len(page):
        yield "text", html.unescape(page[at:]), around


def train_weights(pages: DataFrame, key: str = "page_id", text: str = "html", rows: int = 2000,
                  most_names: int = 5000) -> dict[str, float]:
    """Log-odds of content for each name around a word.

    Learned from about ``rows`` of the pages that mark their content with an article or
    main element. Conventional names start with evidence against them.
    """
    marked = pages.select(F.col(key).alias("_id"), F.col(text).alias("_html")).where(
        F.lower("_html").rlike("<(article|main)[ >]")).withColumn("_class", F.lit(1))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: tuple[Counter[str], Counter[str]] = Counter(), Counter()
            for page in batch.column(0).to_pylist():
                for kind, content, around in read_page(page):
                    if kind == "text" and (n := len(content.split())):
                        inside = not CONTENT.isdisjoint(around) and ASIDE.isdisjoint(around)
                        for name in (*around, ""):
                            seen[inside][name] += n
            names = sorted({*seen[0], *seen[1]})
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array([seen[0][n] for n in names], pa.int64()),
                                              pa.array([seen[1][n] for n in names], pa.int64())], ["name", "outside", "inside"])

    counts = {r[0]: (r[1], r[2]) for r in
              sample_per_class(marked, "_class", "_id", rows).select("_html")
              .mapInArrow(count, "name string, outside long, inside long")
              .groupBy("name").agg(F.sum("outside").alias("outside"), F.sum("inside").alias("inside"))
              .orderBy(F.desc(F.col("inside") + F.col("outside")), "name").limit(most_names).collect()}
    outside, inside = counts.pop("", (0, 0))
    weights = {n: math.log((i + 2) / (inside + 4)) - math.log((o + 2) / (outside + 4)) for n, (o, i) in counts.items()}
    return {n: -2.0 for n in ASIDE} | {n: 2.0 for n in CONTENT} | {n: max(-4.0, min(4.0, w)) for n, w in weights.items()}


def main_text(page: str, weights: dict[str, float]) -> str:
    """The text of the best region: its blocks in page order, one per line."""
    tokens = list(read_page(page))
    best = total = 0.0
    start, region = 0, (0, 0)
    kept = []
    for i, (kind, content, around) in enumerate(tokens):
        names = [weights.get(n, 0.0) for n in around if n != "a"]
        aside = any(n in ASIDE or weights.get(n, 0.0) <= -2 for n in around if n != "a")
        kept.append(not aside)
        if kind != "text":
            total += VOID_SCORE
        elif not aside:
            total += len(content.split()) * max(0.5, 1 + sum(names) - (1.0 if "a" in around and CONTENT.isdisjoint(around) else 0))
        elif CONTENT.isdisjoint(around):  # what interrupts an article doesn't end it
            total -= 0.5 * len(content.split())
        if total <= 0:
            total, start = 0.0, i + 1
        elif total > best:
            best, region = total, (start, i + 1)
    blocks, block = [], []
    for (kind, content, _), keep in zip(tokens[slice(*region)], kept[slice(*region)], strict=True):
        if kind == "block":
            blocks.append("".join(block))
            block = []
        elif keep:
            block.append(content)
    blocks.append("".join(block))
    return "\n".join(b for b in (" ".join(x.split()) for x in blocks) if b)


def extract_main_text(pages: DataFrame, weights: dict[str, float], text: str = "html") -> DataFrame:
    """The other columns of each page, in a struct ``row``, and its main text.

    Null and empty pages, and pages without words of content, give an empty text.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [main_text(p.as_py() or "", weights) for p in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.string())], ["row", "text"])

    rows = pages.select(F.struct(*[c for c in pages.columns if c != text]).alias("row"), F.col(text).alias("_html"))
    return rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, text string")


def main_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    found = extract_main_text(pages, train_weights(pages))
    return found.select("row.page_id", "row.url", "text", F.length("text").cast("long").alias("n_chars"))

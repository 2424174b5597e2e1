"""Main text of web pages by host consensus.

Pages of a host share a template, so they should agree on where the article is.
Each page scores its containers by the text they hold outside links, moves up from
the best one to the container that also holds the headline and other sections, and
votes for that one's path of tags and classes, with numbers taken out. The path with
most votes on a host is then read on all its pages.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.tables import host_of, stored

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|svg|iframe|select)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9-]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>|<[!?/a-z][^>]*(?:>|\Z)", re.I | re.S)
_LABEL = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_FORM_END = re.compile("</form", re.I)
CONTAINERS = frozenset("main article section div td".split())
LEFT_OUT = frozenset("nav header footer aside form button menu dialog".split())
BLOCKS = CONTAINERS | frozenset("body p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table tr th blockquote pre hr figure figcaption address details summary".split())
# Names in a class, id or role that mark what is not the article. Only whole names count: "no-sidebar" is no sidebar.
_SIDE = (r"(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|menu|nav\w*|breadcrumbs?|sidebar|footer|masthead|cookies?|consent|notice|alert|popup|modal"
         r"|comments?|replies|disqus|share|sharing|social|related|recommended|newsletter|subscribe|search|login|complementary|secondary|widgets?)")
SIDE = re.compile(rf"(?<!\S)(?:(?:site|post|article|entry|top|bottom)[_-]+)?{_SIDE}(?:[_-]+(?:{_SIDE}|lists?|items?|box|area|block|links?|posts|articles|bar|buttons?|form|slot|\d+))*(?!\S)", re.I)


def _form_end(html: str, at: int) -> int:
    end = _FORM_END.search(html, at)
    return end.start() if end else at


def blocks(html: str) -> Iterator[tuple[str, str, int]]:
    """(container path, text, characters in links) of each block outside menus, adverts and the like.

    The path is empty for what lies in no container. An element whose end tag is
    missing ends with the one around it. A header inside the article holds its
    headline, and a form around most of a page is no form to fill in; both are read.
    """
    names, path, links = [], [], 0  # open elements, their steps in the path (None where left out), depth of links
    text, linked, at = [], 0, 0

    def close() -> Iterator[tuple[str, str, int]]:
        nonlocal text, linked
        if found := " ".join("".join(text).split()):
            yield "/".join(path), found, linked
        text, linked = [], 0

    for tag in [*_MARKUP.finditer(html), None]:
        run = html[at : tag.start()] if tag else html[at:]
        if run and None not in path:
            text.append(run := unescape(run))
            linked += len(run) if links else 0
        if tag is None:
            break
        at, name = tag.end(), (tag[3] or "").lower()
        if not name:
            continue
        if name == "br" and None not in path:
            text.append(" ")
        elif name == "a":
            links = 0 if tag[2] else 1
        if (name in BLOCKS or name in LEFT_OUT) and None not in path:
            yield from close()
        if name not in LEFT_OUT and name not in CONTAINERS:
            continue
        if name == "header" and not tag[2] and ("article" in names or "main" in names):
            continue
        if name == "form" and not tag[2] and 2 * (_form_end(html, at) - at) > len(html):
            continue
        if tag[2]:
            if name in names:
                last = len(names) - 1 - names[::-1].index(name)
                del names[last:], path[last:]
        else:
            label = " ".join(filter(None, (x for m in _LABEL.findall(tag[4]) for x in m)))
            side = name in LEFT_OUT or (name not in ("main", "article") and SIDE.search(label))
            names.append(name)
            path.append(None if side else ".".join([name, *re.sub(r"[\d/]+", "", label).split()]))
    if None not in path:
        yield from close()


def _steps(path: str) -> list[str]:
    return path.split("/") if path else []


def _around(path: str, found: list[tuple[str, str, int]]) -> str:
    """The outermost container around ``path`` that adds text outside links: a headline, a lead or more sections.

    Side by side at the top of a page, a ``div`` or table cell is another column and adds nothing.
    """
    steps = _steps(path)
    depth = len(steps)
    for other in {q for q, text, linked in found if len(text) > 2 * linked}:
        theirs = _steps(other)
        shared = next((i for i, (a, b) in enumerate(zip(steps, theirs)) if a != b), min(len(steps), len(theirs)))
        if shared or not theirs or theirs[0].split(".")[0] not in ("div", "td"):
            depth = min(depth, shared)
    return "/".join(steps[:depth])


def _best(found: list[tuple[str, str, int]]) -> tuple[str, float] | None:
    """The article's container and its score: text outside links, half of it also for the container around."""
    score: dict[str, float] = {}
    for path, text, linked in found:
        steps, value = _steps(path), len(text) - 2.0 * linked
        while value >= 1:
            path = "/".join(steps)
            score[path] = score.get(path, 0) + value
            if not steps:
                break
            value /= 2
            steps.pop()
    best = max(sorted(score), key=score.get, default=None)
    return None if best is None else (_around(best, found), score[best])


def votes(html: str) -> dict[str, float]:
    """The container of the page's article and its score."""
    best = _best(list(blocks(html)))
    return dict([best]) if best else {}


def read(html: str, path: str | None) -> str:
    """The article in or around ``path``, or in the page's own best container if it has no text there."""
    found = list(blocks(html))
    inside = lambda p: [t for q, t, _ in found if not p or q == p or q.startswith(p + "/")]
    if path is not None and inside(path):
        return "\n".join(inside(_around(path, found)))
    best = _best(found)
    return "\n".join(inside(best[0])) if best else ""


def main_text(pages: DataFrame) -> DataFrame:
    """The article of every page (``page_id``, ``url``, ``html``) as ``text``, one block a line.

    Empty where a page has no text outside menus and the like, or no html. Pages
    without an address vote together. All of a page is read, unfinished markup at
    its end is dropped.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), host_of(F.col("url")).alias("host"))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(h, p, s) for h, html in zip(batch["host"].to_pylist(), batch["html"].to_pylist()) for p, s in votes(html).items()]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate((pa.string(), pa.string(), pa.float64()))], ["host", "path", "score"])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [read(h, p) for h, p in zip(batch["html"].to_pylist(), batch["path"].to_pylist())]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    counted = pages.select("host", "html").mapInArrow(vote, "host string, path string, score double").groupBy("host", "path").agg(F.sum("score").alias("score"))
    # A written table has a known size: Spark broadcasts the winners only below its limit.
    winners = stored(counted.groupBy("host").agg(F.max(F.struct("score", "path"))["path"].alias("path")), "host-paths")
    return pages.join(winners, "host", "left").select("page_id", "url", "html", "path").mapInArrow(
        extract, f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string")

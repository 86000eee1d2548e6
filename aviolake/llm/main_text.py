"""The main text of web pages, found by agreement among the pages of a host.

Pages of one host share a layout, but a single page can mislead: a long comment
thread or a short article changes which part looks most like the main text. So
every page scores its containers, widens the best one to the article around it,
and votes for that by its generalised path (tags and classes, without numbers).
Every page is then extracted from the container that its host agrees on. A page
that lacks it uses its own choice.
"""

from __future__ import annotations

import html as entities
import re
from collections import defaultdict
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aviolake import session
from aviolake.llm.busy_keys import join_facts, rows_per_part
from aviolake.llm.columns import free_name, whole_text

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|svg|textarea|select|iframe|object|title)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[/!?a-zA-Z][^>]*>",
    re.DOTALL | re.IGNORECASE,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_VOID = {"area", "base", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_INLINE = {"a", "abbr", "b", "big", "cite", "code", "em", "font", "i", "kbd", "mark", "q", "s", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "label"}
_CONTAINERS = {"article", "body", "div", "main", "section", "td"}
_NOT_TEXT = {"aside", "button", "dialog", "footer", "menu", "nav"}
#: Words in a class, id or role that mark a part of the page as something other than its article.
_OTHER_PARTS = re.compile(
    r"(?:^|[^a-z])(?:ads?|adverts?|advertisements?|banner|breadcrumbs?|comments?|consent|cookies?|copyright|disqus|footer|masthead|menu|modal|"
    r"nav|navbar|navigation|newsletter|notices?|pagination|popup|promo|related|repl(?:y|ies)|share|sharing|sidebar|social|sponsor(?:ed)?|subscribe|widgets?)(?:$|[^a-z])"
)
#: Elements that hold the article whatever their classes say, such as a body with the class has-sidebar.
_NEVER_OTHER = {"html", "body", "main", "article"}
#: What text counts inside a part that its names mark as another one but that holds most of the page.
_DOUBTFUL = 0.25
#: Paths of all hosts, in characters, that are sent to every worker. With more, pages meet their host's path in a join.
MAX_BROADCAST_CHARS = 20_000_000
_DIGITS = re.compile(r"\d+")


class Container(NamedTuple):
    """A container of a page: its generalised path, tag, the container around it or -1, and the marked parts around it."""

    path: str
    tag: str
    above: int
    parts: frozenset[int]


class Block(NamedTuple):
    """A text block: the containers around it, its text, the share of linked text, and the marked parts around it."""

    around: tuple[int, ...]
    text: str
    linked: float
    parts: frozenset[int]


def blocks(page: str) -> tuple[list[Container], list[Block]]:
    """The containers of a page, and its text blocks outside menus, forms and the like.

    Marked parts are forms and elements whose names say that they are not the article. One
    that holds the page's main heading or its main element is not counted as such.
    """
    open_tags: list[tuple[str, bool, int, frozenset[int]]] = []  # tag, whether its text counts, container or -1, marked parts
    containers: list[Container] = []
    wrappers: set[int] = set()
    out, words, linked, at, marked = [], [], 0, 0, 0
    in_link = False

    def flush() -> None:
        nonlocal words, linked
        text = " ".join(entities.unescape("".join(words)).split())
        if text and (not open_tags or open_tags[-1][1]):
            around = tuple(n for _, _, n, _ in open_tags if n >= 0)
            out.append(Block(around, text, linked / max(1, len(text)), open_tags[-1][3] if open_tags else frozenset()))
        words, linked = [], 0

    for mark in _MARKUP.finditer(page):
        if mark.start() > at:
            words.append(page[at : mark.start()])
            linked += in_link * (mark.start() - at)
        at = mark.end()
        tag = (mark[3] or "").lower()
        if tag == "br":
            words.append(" ")
        if tag in ("", "br", "head"):  # what a head holds is no text, and some pages never close it
            continue
        if tag in _INLINE and not (tag == "span" or _other_part(mark[4])):
            in_link = not mark[2] if tag == "a" else in_link
            continue
        if tag in _INLINE and not _other_part(mark[4]) and not (mark[2] and open_tags and open_tags[-1][0] == tag):
            continue
        flush()
        if mark[2]:
            depth = next((k for k in range(len(open_tags) - 1, -1, -1) if open_tags[k][0] == tag), None)
            if depth is not None:
                del open_tags[depth:]
        elif tag not in _VOID and not mark[4].endswith("/"):
            if open_tags and open_tags[-1][0] in ("p", "li", "td", "tr", "dt", "dd", "option") and (tag == open_tags[-1][0] or open_tags[-1][0] == "p"):
                open_tags.pop()
            counts = (not open_tags or open_tags[-1][1]) and tag not in _NOT_TEXT
            counts = counts and (tag != "header" or any(t in ("article", "main") for t, _, _, _ in open_tags))
            parts = open_tags[-1][3] if open_tags else frozenset()
            if tag in ("h1", "main") and counts:
                wrappers |= parts
            if tag == "form" or (tag not in _NEVER_OTHER and _other_part(mark[4])):
                parts, marked = parts | {marked}, marked + 1
            number = -1
            if tag in _CONTAINERS:
                number = len(containers)
                above = next((n for _, _, n, _ in reversed(open_tags) if n >= 0), -1)
                path = f"{containers[above].path if above >= 0 else ''}/{tag}{_general_class(mark[4])}"
                containers.append(Container(path, tag, above, parts))
            open_tags.append((tag, counts, number, parts))
    words.append(page[at:])
    flush()
    if wrappers:
        containers = [c._replace(parts=c.parts - wrappers) for c in containers]
        out = [b._replace(parts=b.parts - wrappers) for b in out]
    return containers, out


def _other_part(attributes: str) -> bool:
    return bool(attributes) and any(_OTHER_PARTS.search("".join(m).lower()) for m in _NAMES.findall(attributes))


def _general_class(attributes: str) -> str:
    found = re.search(r"\bclass\s*=\s*[\"']?\s*([^\s\"'>]+)", attributes, re.IGNORECASE) if attributes else None
    return "." + _DIGITS.sub("", found[1].lower()) if found else ""


def _scores(containers: list[Container], found: list[Block]) -> dict[str, float]:
    """How much each container path looks like the main text: its own text counts most, linked text against it.

    Marked parts count only if they hold most of the page's text, and then less.
    """
    total = sum(len(b.text) for b in found)
    held: dict[int, int] = defaultdict(int)
    for block in found:
        for part in block.parts:
            held[part] += len(block.text)
    scores: dict[str, float] = defaultdict(float)
    for around, text, linked, parts in found:
        if parts and any(2 * held[p] <= total for p in parts):
            continue
        for up, number in enumerate(reversed(around)):
            if parts <= containers[number].parts:
                scores[containers[number].path] += len(text) * (1 - 2 * linked) * 0.7**up * (_DOUBTFUL if parts else 1)
    return dict(scores)


def _widened(number: int, containers: list[Container], found: list[Block]) -> int:
    """The nearest article or main around a container, or else the widest one that puts mostly unlinked text before it.

    A title and a lead stand before the body of an article; what follows it on its own is as likely another part.
    """
    up = number
    while up >= 0:
        if containers[up].tag in ("article", "main"):
            return up
        up = containers[up].above
    while (up := containers[number].above) >= 0:
        start = next((k for k, b in enumerate(found) if number in b.around), 0)
        before = [b for b in found[:start] if up in b.around and b.parts <= containers[up].parts]
        if sum(len(b.text) * (1 - 2 * b.linked) for b in before) <= 0 or containers[number].parts - containers[up].parts:
            break
        number = up
    return number


def _choice(containers: list[Container], found: list[Block]) -> str | None:
    """The path of the article around the container with the highest score."""
    scores = _scores(containers, found)
    if not scores:
        return None
    best = max(scores, key=lambda p: (scores[p], p))
    return containers[_widened(next(n for n, c in enumerate(containers) if c.path == best), containers, found)].path


def article_path(page: str) -> str | None:
    """The path a page votes for, or None for a page without containers that hold text."""
    return _choice(*blocks(page))


def extract(page: str, path: str | None) -> str:
    """The blocks inside the containers with this path, joined by blank lines.

    Without such a container, those of the page's own choice. Marked parts inside the article are left out.
    """
    containers, found = blocks(page)
    if all(c.path != path for c in containers):
        path = _choice(containers, found)
    if path is None:
        return "\n\n".join(b.text for b in found if not b.parts)
    inside = {n for n, c in enumerate(containers) if c.path == path}
    return "\n\n".join(b.text for b in found if any(n in inside and b.parts <= containers[n].parts for n in b.around))


def host(url: Column) -> Column:
    """The host of a URL in lower case, or the empty string."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))


def host_paths(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Rows (host, path, size): the article's path by the vote of most pages of the host, and how many pages it has."""

    @F.arrow_udf("string")
    def best_path(texts: pa.Array) -> pa.Array:
        return pa.array([article_path(text.as_py()) for text in texts], pa.string())

    votes = pages.select(host(F.col(url)).alias("host"), best_path(whole_text(html)).alias("path"))
    tally = votes.groupBy("host", "path").agg(F.count("*").alias("votes"))
    most = F.max_by("path", F.when(F.col("path").isNotNull(), F.struct("votes", "path")))
    return tally.groupBy("host").agg(most.alias("path"), F.sum("votes").alias("size"))


def with_main_text(
    pages: DataFrame, out: str, url: str = "url", html: str = "html", max_broadcast_chars: int = MAX_BROADCAST_CHARS
) -> DataFrame:
    """``pages`` with the main text in column ``out``: blocks in page order, a blank line between them.

    Character references are decoded and white space inside a block becomes one
    space. A null or empty page has an empty text. Pages without a host vote
    together. All other columns pass through, and repeated rows stay.
    """

    @F.arrow_udf("string")
    def run(texts: pa.Array, paths: pa.Array) -> pa.Array:
        return pa.array([extract(t.as_py(), p.as_py()) for t, p in zip(texts, paths, strict=True)], pa.string())

    session.shared_root(pages.sparkSession)
    name, path = (free_name(pages, c) for c in ("page_host", "page_path"))
    agreed = host_paths(pages, url, html).select(F.col("host").alias(name), F.col("path").alias(path), "size").checkpoint()
    chars, n_pages = agreed.agg(F.sum(F.length(name) + F.coalesce(F.length(path), F.lit(0))), F.sum("size")).first()
    named = pages.withColumn(name, host(F.col(url)))
    if (chars or 0) <= max_broadcast_chars:  # the pages themselves stay where they are
        joined = named.join(F.broadcast(agreed.drop("size")), name, "left")
    else:
        joined = join_facts(named, agreed, name, F.col(html), rows_per_part(n_pages or 0))
    return joined.withColumn(out, run(whole_text(html), F.col(path))).select(*pages.columns, out)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    return with_main_text(pages, "text").select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))

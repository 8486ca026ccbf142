"""Main text of web pages by consensus paths of their hosts.

Pages of one host share their layouts. Each page scores its containers by their running
text, and every generalised path (tags and classes, digits dropped) on which the page has
such text gets a vote: for, if it lies in the page's best container, else against. Votes are
counted by host and path in Spark, and every page is then extracted again from its text on
winning paths. So a sidebar without any mark goes, which is on every page and hardly ever
part of the best container, and a page of another layout keeps its article: paths on fewer
than ``LEAST_PAGES`` pages of a host are not judged. A host's losing paths go along with each
of its pages; if they are very many, each page gets only those that it has itself.

The best container is found from the whole page inwards: one is entered if it has most of the
running text and nothing but other containers without a heading lies beside it. An element
named like an article is never entered further. Three or more blocks in a row without a
word beside their links are a menu, unless they are in such an element.

Navigation, page headers and footers, sidebars, forms, scripts, styles, and containers
whose class or id names notices, adverts or reader comments are never content. Ids
inside an article, and of anything but containers and lists, are link targets and say
nothing; a paragraph or a part of a line needs a class that names nothing else. Each
block of the container (paragraph, heading, list item, cell) gives one line.

A null page counts as empty and gives an empty text; repeated rows are extracted alike,
and pages without a readable host vote together. Markup is read in one pass, closed or not.
"""

from __future__ import annotations

import html
import itertools
import re
from collections import Counter
from collections.abc import Collection, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm.common import cut, free_prefix, read, ship_package

BROADCAST_HOSTS = 5_000    # hosts whose losing paths are small enough to send to every executor
HOST_PATHS = 200           # losing paths up to which all of a host's go along with each of its pages
LEAST_PAGES = 3
ENTERED_SHARE = 0.6        # of a container's running text that an inner one must have to be entered
WON_SHARE = 0.5            # of the votes on a path that must be for it
DEEPEST = 64               # containers further in are not told apart

COMMENT = re.compile(r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*(?:>|\Z)", re.DOTALL)
TAG = re.compile(r"""<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>""")
LOOSE_TAG = re.compile(r"<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)([^>]*+)>")  # for pages with an open quote
TAG_NAME = re.compile(r"</?[a-zA-Z]")
ATTRIBUTE = re.compile(r"""([^\s/>=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")
RAW = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "svg", "math", "select", "object"}
NOT_CONTENT = {"nav", "header", "footer", "aside", "form", "menu", "dialog", "button", "head"}
CONTAINERS = {"div", "section", "article", "main", "table", "tbody", "tr", "td", "center"}
BLOCKS = CONTAINERS | NOT_CONTENT | {"html", "body", "p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "li", "dl", "dt", "dd", "blockquote", "pre", "figure",
                                     "figcaption", "address", "hr", "th", "thead", "tfoot", "caption", "fieldset", "details", "summary"}
VOID = {"br", "hr", "img", "input", "meta", "link", "area", "base", "col", "embed", "source", "track", "wbr", "param"}
SIDE_WORDS = {"ad", "ads", "advert", "adverts", "advertisement", "advertising", "banner", "sponsor", "sponsored", "promo", "promotion", "sidebar", "side", "aside",
              "nav", "navbar", "navigation", "menu", "breadcrumb", "breadcrumbs", "header", "masthead", "footer", "cookie", "cookies", "consent", "notice", "notices",
              "alert", "popup", "modal", "overlay", "newsletter", "subscribe", "subscription", "signup", "login", "search", "share", "sharing", "social", "related",
              "recommended", "widget", "comment", "comments", "disqus", "replies", "respond", "pagination", "pager", "toolbar", "disclaimer", "contentinfo", "complementary"}
ARTICLE_WORDS = {"article", "articlebody", "entry", "post", "story"}
MAIN_WORDS = {"article", "articlebody", "content", "entry", "main", "post", "story", "body", "text"}
LISTS = {"ul", "ol", "dl"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Block(NamedTuple):
    path: tuple[str, ...]  # generalised containers from the outermost in
    text: str
    menu: bool             # no word outside links, and no heading
    heading: bool = False


def _words(text: str) -> set[str]:
    return {w.lower() for w in WORD.findall(text)}


def _describe(tag: str, attributes: str, in_article: bool) -> tuple[str, bool, bool]:
    """(generalised tag and class, whether the element is never content, whether it is an article)."""
    article = tag in ("article", "main")
    if not attributes.strip():
        return tag, tag in NOT_CONTENT and not (in_article and tag == "header"), article
    named: dict[str, str] = {}
    for m in ATTRIBUTE.finditer(attributes):
        named.setdefault(m[1].lower(), m[2] or m[3] or m[4] or "")
    classes = [_words(c) for k in ("class", "role") for c in named.get(k, "").split()]
    if tag in HEADINGS:
        classes = []
    elif tag == "p" or tag not in BLOCKS:
        classes = [c for c in classes if c <= SIDE_WORDS]
    elif not in_article and (tag in CONTAINERS or tag in LISTS):
        classes.append(_words(named.get("id", "")))
    words = set().union(*classes)
    if in_article:
        words -= {"header", "masthead"}  # an article's own head has its title
    hidden = "hidden" in named or named.get("aria-hidden") == "true"
    side = hidden or tag in NOT_CONTENT and not (in_article and tag == "header") or bool(words & SIDE_WORDS) and not (tag in ("html", "body", "main", "article") or (words | _words(named.get("id", ""))) & MAIN_WORDS - {"text", "body"} and not words & {"comment", "comments", "sidebar", "ad", "ads"})
    article = article or tag in CONTAINERS and (named.get("role") in ("article", "main") or bool(_words(named.get("class", "")) & ARTICLE_WORDS))
    names = sorted({re.sub(r"\d+", "", c) for c in named.get("class", "").lower().split()} - {""})
    return ".".join([tag, *names[:3]]), side, article


def tags(page: str) -> Iterator[tuple[int, int, re.Match | None]]:
    """(start, end, match) of every tag, and of every comment with no match; each character is read once or twice."""
    at, pattern = 0, TAG
    while (at := page.find("<", at)) >= 0:
        after = page[at + 1:at + 2]
        if after in ("!", "?") and after:
            m = COMMENT.match(page, at)
            at = yield at, m.end(), None
            continue
        if not (after == "/" or after.isalpha()):
            at += 1
            continue
        m = pattern.match(page, at)
        if m is None and pattern is TAG and TAG_NAME.match(page, at):
            if page.find(">", at) < 0:
                return
            pattern = LOOSE_TAG  # a quote is never closed: take tags up to the next >
            m = pattern.match(page, at)
        at = at + 1 if m is None else (yield at, m.end(), m)


def blocks(page: str) -> list[Block]:
    """The blocks of a page that may be content, in page order."""
    found: list[Block] = []
    # Open containers and elements that are never content: tag, never content, article, path outside.
    stack: list[tuple[str, bool, bool, tuple[str, ...]]] = []
    opened: Counter[str] = Counter()
    path: tuple[str, ...] = ()
    sides = articles = at = 0
    menu, link, heading = True, False, False
    parts: list[str] = []

    def text_until(end: int) -> None:
        nonlocal menu
        if end > at and not sides:
            piece = page[at:end]
            parts.append(piece)
            if menu and not link:
                menu = not re.search(r"\w", html.unescape(piece))

    def close_block() -> None:
        nonlocal menu, link, heading
        if parts:
            if text := " ".join(html.unescape("".join(parts)).split()):
                found.append(Block(path, text, menu, heading))
            parts.clear()
        menu, link, heading = True, False, False  # a link left open does not turn what follows into a menu

    def close(tag: str) -> None:
        nonlocal path, sides, articles
        while opened[tag]:
            name, side, article, path = stack.pop()
            opened[name] -= 1
            sides -= side
            articles -= article
            if name == tag:
                return

    walk = tags(page)
    step = next(walk, None)
    while step:
        start, end, m = step
        text_until(start)
        at, tag = end, m[2].lower() if m else ""
        if tag in BLOCKS:
            close_block()
        if m and m[1]:
            if tag == "a":
                link = False
            close(tag)
        elif tag in RAW and not (tag in ("svg", "math") and m[3].endswith("/")):
            closing = re.compile(rf"</{tag}\s*+>", re.IGNORECASE).search(page, at)
            at = closing.end() if closing else len(page)
        elif tag:
            if tag in HEADINGS:
                menu, heading = False, True
            if tag == "a":
                link = "href" in m[3].lower()
            elif tag == "br":
                parts.append(" ")
            if not (tag in VOID or tag in ("svg", "math") or m[3].endswith("/")):
                if tag in BLOCKS and stack and stack[-1][0] == "p":
                    close("p")
                name, side, article = _describe(tag, m[3], articles > 0)
                if tag in CONTAINERS or side:
                    stack.append((tag, side, article, path))
                    opened[tag] += 1
                    sides += side
                    articles += article
                    if tag in CONTAINERS and len(path) < DEEPEST:
                        path += (name,)
        try:
            step = walk.send(at)
        except StopIteration:
            step = None
    text_until(len(page))
    close_block()
    return found


def is_article(path: tuple[str, ...]) -> bool:
    return bool(path) and bool(set(WORD.findall(path[-1])) & MAIN_WORDS - {"body", "text"})


def best_container(found: list[Block]) -> tuple[str, ...]:
    """Path of the container that holds the article."""
    inside, path = [b for b in found if not b.menu], ()
    while inside and not is_article(path):
        sizes: Counter[str] = Counter()
        for b in inside:
            if len(b.path) > len(path):
                sizes[b.path[len(path)]] += len(b.text)
        name, size = max(sizes.items(), key=lambda x: x[1], default=("", 0))
        beside = [b for b in inside if b.path[len(path):len(path) + 1] != (name,)]
        entered = size >= ENTERED_SHARE * sum(len(b.text) for b in inside) and not any(b.heading or b.path == path for b in beside)
        if not name or not (entered or is_article((name,)) and not any(b.heading for b in beside)):
            break
        path += (name,)
        inside = [b for b in inside if b.path[:len(path)] == path]
    return path


def without_menus(inside: list[Block]) -> list[Block]:
    """The blocks without lists of links: three or more blocks in a row that have no word beside their links."""
    runs = [[*run] for _, run in itertools.groupby(inside, key=lambda b: b.menu)]
    return [b for run in runs for b in run if not (b.menu and len(run) > 2)]


def extract(page: str, lost: Collection[str] = ()) -> str:
    """Text of a page without that on the paths that lost its host's vote."""
    found = [b for b in blocks(page) if ">".join(b.path) not in lost]
    texts = [b.path for b in found if not b.menu] or [()]
    path: tuple[str, ...] = ()
    for name, other in zip(min(texts), max(texts)):  # the innermost container that holds all text but menus
        if name != other or is_article(path):
            break
        path += (name,)
    inside = [b for b in found if b.path[:len(path)] == path]
    return "\n".join(b.text for b in (inside if is_article(path) else without_menus(inside)))


def vote(pages: pa.Array) -> pa.Array:
    """For each page the paths on which it has running text, and whether they lie in its best container."""
    out = []
    for page in pages:
        found = blocks(page.as_py() or "")
        best = best_container(found)
        out.append([{"path": ">".join(p), "won": p[:len(best)] == best} for p in sorted({b.path for b in found if not b.menu})])
    return pa.array(out, pa.list_(pa.struct([("path", pa.string()), ("won", pa.bool_())])))


def paths_of(pages: pa.Array) -> pa.Array:
    """For each page the paths on which it has any block."""
    return pa.array([sorted({">".join(b.path) for b in blocks(p.as_py() or "")}) for p in pages], pa.list_(pa.string()))


def text_at(pages: pa.Array, lost: pa.Array) -> pa.Array:
    return pa.array([extract(p.as_py() or "", frozenset(x.as_py() or ())) for p, x in zip(pages, lost)], pa.string())


def host_of(url: Column) -> Column:
    """Host of an address in lower case; empty if it has none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))


def losing_paths(pages: DataFrame) -> DataFrame:
    """(host, path): the paths that most pages of ``pages(host, html)`` with text there have outside their best container."""
    votes = pages.select("host", F.explode(F.arrow_udf(vote, "array<struct<path string, won boolean>>")("html")).alias("v"))
    counts = votes.groupBy("host", "v.path").agg(F.count_if("v.won").alias("votes"), F.count("*").alias("pages"))
    return counts.where((F.col("pages") >= LEAST_PAGES) & (F.col("votes") < WON_SHARE * F.col("pages"))).select("host", "path")


def losing_paths_on(pages: DataFrame, losing: DataFrame) -> DataFrame:
    """(host, digest, lost): the losing paths that each distinct page of ``pages(host, digest, html)`` has itself."""
    own = pages.select("host", "digest", F.explode(F.arrow_udf(paths_of, "array<string>")("html")).alias("path"))
    return own.join(losing, ["host", "path"]).groupBy("host", "digest").agg(F.collect_set("path").alias("lost"))


def extract_pages(pages: DataFrame, url: str = "url", page: str = "html", into: str = "text") -> DataFrame:
    """The rows with the main text of each page."""
    ship_package(pages.sparkSession)
    own = free_prefix(pages)
    host, lost, many, digest = (own + n for n in ("host", "lost", "many", "digest"))
    losing = cut(losing_paths(pages.select(host_of(F.col(url)).alias("host"), F.col(page).alias("html"))))
    crowded = losing.groupBy("host").agg((F.count("*") > HOST_PATHS).alias("many"))
    # Only the lists of hosts with few losing paths are gathered.
    listed = losing.join(crowded, "host").groupBy("host", "many").agg(F.collect_set(F.when(~F.col("many"), F.col("path"))).alias("lost"))
    hosts = cut(listed.select("host", "lost", "many")).toDF(host, lost, many)
    table = F.broadcast(hosts) if hosts.count() <= BROADCAST_HOSTS else hosts
    found = pages.withColumn(host, host_of(F.col(url))).join(table, host, "left")
    if hosts.where(many).take(1):
        rest = found.where(many).drop(lost).withColumn(digest, F.sha2(F.col(page).cast("binary"), 256))
        on_page = losing_paths_on(rest.select(F.col(host).alias("host"), F.col(digest).alias("digest"), F.col(page).alias("html")), losing)
        rest = rest.join(on_page.toDF(host, digest, lost), [host, digest], "left").drop(digest)
        found = found.where(~F.coalesce(many, F.lit(False))).unionByName(rest)
    return found.withColumn(into, F.arrow_udf(text_at, "string")(page, lost)).drop(host, lost, many)


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    texts = extract_pages(read(spark, sf_dir, "pages").select("page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))

"""Main text of web pages, read through wrappers learned from each host's pages.

A host's pages share a template. Its wrapper is a regular expression without
alternatives over markup tokens, learned by aligning page after page: where
page and wrapper differ, the odd elements become optional, runs of alike
elements become repeated groups, and texts become slots. Outside articles, a text
that stays the same on nearly all pages is a fixed part of the template and is left
out. The wrapper then tells which slots can hold the main text and which hold menus, adverts and
the like. Each page's text is read from those slots: from the ones inside its
articles, or from all where the page has no article.

Wrappers are merged by the same alignment, so that each partition learns its
own and a host's pages never gather in one task.
"""

from __future__ import annotations

import json
import re
from collections.abc import Collection, Iterator
from functools import lru_cache, reduce
from html import unescape
from itertools import takewhile
from typing import NamedTuple

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.sources.workspace import work_dir

MERGE_PARTS = 64  # wrappers of one host are merged by so many tasks, then by one

# Elements that end a block of text. All others are inline.
BLOCKS = frozenset(
    "address article aside blockquote body button dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section select summary "
    "table tbody td tfoot th thead tr ul".split()
)
# An element ends an open one of these kinds that it cannot lie in.
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
FRAMES = frozenset("ul ol dl menu table select".split())  # that search does not leave these

ARTICLE = frozenset(("article", "main"))
ASIDE = frozenset("aside button dialog fieldset footer form head menu nav select".split())
WRAPS = frozenset(("fieldset", "form", "head"))  # of these, the ones that can hold a page's whole body
# Words in class, id or role that mark an element as not part of the text.
ASIDE_HINT = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|banner|cookies?|consent|notices?|alert|sidebar|menu|navigation|nav|navbar|"
    r"breadcrumbs?|comments?|respond|disqus|share|sharing|social|related|promo\w*|newsletter|subscribe|popup|modal|footer|complementary)"
    r"(?:$|[\s_-])",
    re.I,
)
COMMENTS_HINT = re.compile(r"(?:comments?|respond|disqus)(?:$|[_-])", re.I)
HEADER_HINT = re.compile(r"(?:^|[\s_-])(?:header|masthead)(?:$|[\s_-])", re.I)

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|textarea|noscript|template|iframe|svg|object)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<name>[a-z][a-z0-9]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)>"
    r"|<[!?/a-z][^>]*>"
    r"|(?P<text>[^<]+|<)",
    re.I | re.S,
)
NAMING = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

TARGET = re.compile(r"^(?!.*\bhref\b).*\b(?:name|id)\b", re.I | re.S)  # an anchor that links point to, not a link

TEMPLATE_PAGES = 3  # fewer pages do not tell a template's texts from a copied article
TEMPLATE_SHARE = 0.9  # of a host's pages have a template's text; the others are error pages and the like
LEAST_OWN = 0.25  # of a page's main text is its own, unless it is a copy
MAX_DEPTH = 100  # of elements nested deeper, only marks and articles count


class Node(NamedTuple):
    """A piece of a wrapper: an element, a text slot (``#``) or a group (empty label)."""

    label: str
    inside: tuple[Node, ...] = ()
    optional: bool = False
    repeated: bool = False


def _label(name: str, attributes: str) -> str:
    """The element's name, with ``!`` if it is set beside the text and ``^`` if it heads the page."""
    hints = " ".join(a or b or c for a, b, c in NAMING.findall(attributes)) if "=" in attributes else ""
    if name in ASIDE or (name not in ARTICLE | {"body", "html"} and ASIDE_HINT.search(hints)):
        return f"{name}!"
    if name == "header" or (name not in ARTICLE | {"body", "html"} and HEADER_HINT.search(hints)):
        return f"{name}^"
    return name


class Marked(NamedTuple):
    """An element set beside the text or heading the page, and what lies in it."""

    number: int
    name: str
    attributes: str
    size: int  # of its text outside links
    articles: int
    mains: int


def _is_layout(element: Marked, size: int, articles: int) -> bool:
    """Whether a marked element of a page with so much text and so many articles only lays out the main text.

    It does if it holds <main>, all articles and most of the text, or most of the text
    without being named for what it holds: ``has-sidebar`` is layout, ``sidebar-left`` is not.
    """
    hints = " ".join(a or b or c for a, b, c in NAMING.findall(element.attributes)).split()
    if any(COMMENTS_HINT.match(h) for h in hints):
        return False
    most = 2 * element.size > size
    wraps = element.name in WRAPS or element.name not in ASIDE | {"header"}
    named = any(ASIDE_HINT.match(h) or HEADER_HINT.match(h) for h in hints)
    all_articles = 0 < articles == element.articles
    return element.mains > 0 or (all_articles and (most or element.name in WRAPS)) or (most and wraps and not named)


def read_page(html: str | None, layout: frozenset[int] | None = None) -> tuple[tuple[Node, ...], list[tuple[str, str]]]:
    """A page as a wrapper of its own, and its texts in order, each with its slot's path.

    ``layout`` has the numbers of elements whose marks do not count; the page tells if it is not given.
    """
    stack: list[tuple[str, str, list[Node]]] = [("", "", [])]  # name, path, children
    opened: list[Marked | None] = [None]  # for each on the stack, if marked: what came before it
    marked: list[Marked] = []
    deeper: list[tuple[str, str]] = []  # names and labels of open elements that are nested too deep for the stack
    number = size = articles = mains = 0
    texts: list[tuple[str, str]] = []
    parts: list[str] = []
    free, links, link = False, 0, 0  # text outside links; links in this text; depth at which the open link began

    def end_text() -> None:
        nonlocal free, size, links
        if text := " ".join("".join(parts).split()):
            # A paragraph that is one link is text; several links are a menu.
            paragraph = (deeper or stack)[-1][0] == "p" and links == 1
            slot = "#" if free or paragraph else "#a"
            node, path = Node(slot), slot
            told = [label for _, label in deeper if label.endswith("!")] or [label for _, label in deeper if label in ARTICLE]
            if told:
                node, path = Node(told[0], (node,)), f"{told[0]}/{slot}"
            texts.append((f"{stack[-1][1]}/{path}", text))
            size += len(text) if free else 0
            stack[-1][2].append(node)
        parts.clear()
        free, links = False, int(link > 0)

    def close(depth: int) -> None:
        nonlocal link
        if len(stack) > depth:
            deeper.clear()
        if link > depth:  # a link ends with the element it began in
            link = 0
        while len(stack) > depth:
            name, path, children = stack.pop()
            if before := opened.pop():
                marked.append(before._replace(size=size - before.size, articles=articles - before.articles, mains=mains - before.mains))
            stack[-1][2].append(Node(path.rpartition("/")[2], fold(tuple(children))))

    for token in TOKEN.finditer(html or ""):
        if (text := token["text"]) is not None:
            parts.append(unescape(text))
            free = free or (not link and not text.isspace())
            continue
        name = (token["name"] or "").lower()
        if name == "a":
            link = 0 if token["close"] or TARGET.match(token["attributes"]) else len(stack)
            links += link > 0
        elif name == "br":
            parts.append(" ")
        elif name in BLOCKS:
            end_text()
            if token["close"]:
                if (last := next((i for i in range(len(deeper) - 1, -1, -1) if deeper[i][0] == name), None)) is not None:
                    del deeper[last:]
                    continue
                close(next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == name), len(stack)))
                continue
            if stack[-1][0] == "p":
                close(len(stack) - 1)
            for i in range(len(stack) - 1, 0, -1) if name in ENDS else ():
                if stack[i][0] in FRAMES:
                    break
                if stack[i][0] in ENDS[name]:
                    close(i)
                    break
            number += 1
            if name != "hr" and len(stack) >= MAX_DEPTH:
                deeper.append((name, _label(name, token["attributes"])))
            elif name != "hr":
                label = name if layout and number in layout else _label(name, token["attributes"])
                stack.append((name, f"{stack[-1][1]}/{label}", []))
                opened.append(Marked(number, name, token["attributes"], size, articles, mains) if label != name else None)
            articles += name in ARTICLE
            mains += name == "main"
    end_text()
    close(1)
    if layout is None and (found := frozenset(m.number for m in marked if _is_layout(m, size, articles))):
        return read_page(html, found)
    return fold(tuple(stack[0][2])), texts


def _merged(left: Node, right: Node, repeated: bool = False) -> Node:
    return Node(
        left.label,
        align(left.inside, right.inside),
        left.optional or right.optional,
        left.repeated or right.repeated or repeated,
    )


@lru_cache(1 << 14)
def fold(nodes: tuple[Node, ...]) -> tuple[Node, ...]:
    """Turn neighbouring runs of alike elements into one repeated element or group."""
    width = 1
    while 2 * width <= len(nodes) and width <= 8:
        out, at = [], 0
        while at < len(nodes):
            run = nodes[at : at + width]
            at += width
            again = False
            while len(run) == width and [n.label for n in nodes[at : at + width]] == [n.label for n in run]:
                run = tuple(_merged(a, b, width == 1) for a, b in zip(run, nodes[at : at + width]))
                at += width
                again = True
            if again and width > 1:
                out.append(Node("", run, all(n.optional for n in run), True))
            elif again or width == 1:
                out.extend(run)
            else:  # no repeat begins here
                out.append(run[0])
                at -= len(run) - 1
        folded = tuple(out)
        width = width + 1 if len(folded) == len(nodes) else 1
        nodes = folded
    return nodes


@lru_cache(1 << 14)
def align(left: tuple[Node, ...], right: tuple[Node, ...]) -> tuple[Node, ...]:
    """The wrapper that covers both: what only one of them has becomes optional."""
    if left == right:
        return left
    # A repeated group stands for two of itself, which are folded again afterwards.
    left, right = (tuple(m for n in side for m in (n.inside * 2 if not n.label else (n,))) for side in (left, right))
    alike = lambda a, b: sum(1 for _ in takewhile(lambda pair: pair[0].label == pair[1].label, zip(a, b)))
    head = alike(left, right)
    tail = alike(left[head:][::-1], right[head:][::-1])
    first = [_merged(a, b) for a, b in zip(left[:head], right)]
    last = [_merged(a, b) for a, b in zip(left[len(left) - tail :], right[len(right) - tail :])]
    left, right = left[head : len(left) - tail], right[head : len(right) - tail]
    common = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
    for i in range(len(left) - 1, -1, -1):
        for j in range(len(right) - 1, -1, -1):
            same = left[i].label == right[j].label
            common[i][j] = common[i + 1][j + 1] + 1 if same else max(common[i + 1][j], common[i][j + 1])
    out, i, j = [], 0, 0
    while i < len(left) or j < len(right):
        if i < len(left) and j < len(right) and left[i].label == right[j].label:
            out.append(_merged(left[i], right[j]))
            i, j = i + 1, j + 1
        elif j == len(right) or (i < len(left) and common[i + 1][j] >= common[i][j + 1]):
            out.append(left[i]._replace(optional=True))
            i += 1
        else:
            out.append(right[j]._replace(optional=True))
            j += 1
    return fold((*first, *out, *last))


def as_expression(wrapper: tuple[Node, ...]) -> str:
    """The wrapper in the notation of regular expressions, for people to read."""

    def one(node: Node) -> str:
        inner = as_expression(node.inside)
        text = node.label if node.label.startswith("#") else f"<{node.label}>{inner}</{node.label}>" if node.label else inner
        sign = {(0, 0): "", (1, 0): "?", (0, 1): "+", (1, 1): "*"}[node.optional, node.repeated]
        return f"({text}){sign}" if sign else text

    return "".join(map(one, wrapper))


def article_slots(wrapper: tuple[Node, ...]) -> list[str]:
    """Paths of the slots that can hold main text.

    Those are the slots inside articles, and all others but those beside the
    text, in the page's header, or with nothing but links.
    """
    found = set()

    def walk(nodes: tuple[Node, ...], path: str, article: bool) -> None:
        for node in nodes:
            here = f"{path}/{node.label}" if node.label else path
            if node.label.startswith("#"):
                if article or node.label == "#":
                    found.add(here)
            elif not node.label.endswith("!") and (article or not node.label.endswith("^")):
                walk(node.inside, here, article or node.label in ARTICLE)

    walk(wrapper, "", False)
    return sorted(found)


def text_token(path: str, text: str) -> int:
    """A text at its place in the wrapper, as a signed 64-bit number."""
    return xxhash.xxh64_intdigest(f"{path}\n{text}") - (1 << 63)


class Texts(NamedTuple):
    """What a host's pages have in common: at each path, how many pages have text there and which texts all of those share."""

    pages: int
    shared: dict[str, tuple[int, frozenset[int]]]


def page_texts(texts: list[tuple[str, str]]) -> Texts:
    """The texts of one page that are not set beside the main text."""
    found: dict[str, set[int]] = {}
    for path, text in texts:
        if "!" not in path:
            found.setdefault(path, set()).add(text_token(path, text))
    return Texts(int(bool(texts)), {path: (1, frozenset(tokens)) for path, tokens in found.items()})


def common_texts(left: Texts, right: Texts) -> Texts:
    """What the pages of both have in common."""
    shared = dict(left.shared)
    for path, (pages, tokens) in right.shared.items():
        before = shared.get(path)
        shared[path] = (before[0] + pages, before[1] & tokens) if before else (pages, tokens)
    return Texts(left.pages + right.pages, shared)


def fixed_texts(texts: Texts) -> list[int]:
    """Tokens that belong to the template: nearly all pages have text at that path, and this one is always among it."""
    if texts.pages < TEMPLATE_PAGES:
        return []
    return sorted(t for pages, tokens in texts.shared.values() if pages >= TEMPLATE_SHARE * texts.pages for t in tokens)


def main_texts(texts: list[tuple[str, str]], slots: Collection[str], fixed: Collection[int] = ()) -> list[str]:
    """The texts inside a page's articles or, if no article has text, all texts in ``slots`` but the template's ``fixed`` ones.

    Where hardly anything would be left without these, the host's pages are copies
    of each other, and what they share is their main text.
    """
    found = [(path, text) for path, text in texts if path in slots]
    if inside := [text for path, text in found if not ARTICLE.isdisjoint(path.split("/"))]:
        return inside
    own = [text for path, text in found if text_token(path, text) not in fixed] if fixed else []
    if sum(map(len, own)) > LEAST_OWN * sum(len(text) for _, text in found):
        return own
    return [text for _, text in found]


def _dump(wrapper: tuple[Node, ...], texts: Texts) -> str:
    return json.dumps([wrapper, texts.pages, {path: [pages, sorted(tokens)] for path, (pages, tokens) in sorted(texts.shared.items())}])


def _load(text: str) -> tuple[tuple[Node, ...], Texts]:
    node = lambda n: Node(n[0], tuple(map(node, n[1])), n[2], n[3])
    nodes, pages, shared = json.loads(text)
    return tuple(map(node, nodes)), Texts(pages, {path: (n, frozenset(tokens)) for path, (n, tokens) in shared.items()})


def page_host(url: Column) -> Column:
    """The host of a URL in lower case; empty if there is none."""
    return F.coalesce(F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit(""))


def learn_wrappers(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """One row a host: ``host``, ``expression`` (its wrapper, readable), ``slots`` (paths of its main text) and ``fixed`` (the template's own texts, as tokens)."""

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        wrappers: dict[str, tuple[tuple[Node, ...], Texts]] = {}
        for batch in batches:
            for host, html_text in zip(batch["host"], batch["html"]):
                nodes, texts = read_page(html_text)
                page = nodes, page_texts(texts)
                wrappers[host] = both(wrappers[host], page) if host in wrappers else page
        yield pd.DataFrame({"host": list(wrappers), "wrapper": [_dump(*w) for w in wrappers.values()]}, dtype="str")

    def both(left: tuple[tuple[Node, ...], Texts], right: tuple[tuple[Node, ...], Texts]) -> tuple[tuple[Node, ...], Texts]:
        return align(left[0], right[0]), common_texts(left[1], right[1])

    def merge(group: pd.DataFrame) -> tuple[tuple[Node, ...], Texts]:
        return reduce(both, map(_load, sorted(group["wrapper"])))

    def merge_part(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"host": [group["host"].iloc[0]], "wrapper": [_dump(*merge(group))]})

    def finish(group: pd.DataFrame) -> pd.DataFrame:
        nodes, texts = merge(group)
        found = {"expression": as_expression(nodes), "slots": article_slots(nodes), "fixed": fixed_texts(texts)}
        return pd.DataFrame({"host": [group["host"].iloc[0]]} | {name: [value] for name, value in found.items()})

    found = pages.select(page_host(F.col(url)).alias("host"), F.col(html).alias("html")).mapInPandas(learn, "host string, wrapper string")
    part = F.pmod(F.xxhash64("wrapper"), F.lit(MERGE_PARTS))
    parts = found.groupBy("host", part).applyInPandas(merge_part, "host string, wrapper string")
    return parts.groupBy("host").applyInPandas(finish, "host string, expression string, slots array<string>, fixed array<long>")


def extract_main_text(pages: DataFrame, url: str = "url", html: str = "html", text: str = "text") -> DataFrame:
    """``pages`` with the main text of ``html`` in column ``text``, which replaces one of that name.

    Blocks are joined by an empty line. White space within a block becomes one
    space and character references are decoded. Pages without main text, NULL
    ones included, get an empty string. Pages without a host share a wrapper.
    """
    spark = pages.sparkSession
    # Written out, the wrappers have a size that Spark knows when it plans the join.
    path = work_dir(spark, "wrappers")
    learn_wrappers(pages, url, html).write.parquet(path)
    wrappers = spark.read.parquet(path).select(F.col("host").alias("_host"), F.col("slots").alias("_slots"), F.col("fixed").alias("_fixed"))

    @F.pandas_udf("string")
    def read(sources: pd.Series, slots: pd.Series, fixed: pd.Series) -> pd.Series:
        known = ([frozenset(x) if x is not None else frozenset() for x in column] for column in (slots, fixed))
        return pd.Series(["\n\n".join(main_texts(read_page(s)[1], *wrapper)) for s, *wrapper in zip(sources, *known)], dtype="str")

    kept = [c for c in pages.columns if c != text]
    joined = pages.join(wrappers, page_host(F.col(url)) == F.col("_host"), "left")
    return joined.select(*kept, read(F.col(html), F.col("_slots"), F.col("_fixed")).alias(text))

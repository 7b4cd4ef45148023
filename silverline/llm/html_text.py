"""Extract the main text of web pages by a minimum cut between content and boilerplate.

A page is cut into blocks of text.  A classifier gives each block a cost for
being called content or boilerplate, which becomes the capacity of its edge to
one of two terminals.  Blocks that follow each other, and blocks and the
elements around them, are tied by smoothness edges.  The maximum flow between
the terminals gives the cheapest separation.

The classifier adds up what the markup says (the innermost telling element
around a block) and a logistic regression on the looks of its text.  The
regression is trained on the pages themselves: blocks inside telling elements
teach it how content and boilerplate look, for pages whose markup is silent.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Elements without text of their own, and those whose text is not markup.
SILENT = frozenset("script style noscript template iframe object svg math canvas audio video select textarea title head noframes noembed".split())
RAW = frozenset("script style textarea title iframe noembed noframes".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that start and end a block of text.
BLOCKS = HEADINGS | frozenset(
    "html head body address article aside blockquote button center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "header hr legend li main menu nav ol p pre search section summary table caption tbody td tfoot th thead tr ul".split()
)
# An open element of these kinds ends where one of the listed kinds starts.
ENDED_BY = {
    "p": BLOCKS - {"button"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"},
    "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"},
}

# What tag names, and words in class, id and role, say about the text inside.
BOILERPLATE_TAGS = frozenset("nav footer aside header form menu button dialog search fieldset".split())
CONTENT_TAGS = frozenset("article main".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads adv advert adverts advertisement advertising adsense sponsor sponsored promo promotion banner cookie cookies consent gdpr notice notices "
    "notification alert popup modal overlay newsletter subscribe subscription signup login share sharing social sidebar aside menu nav navbar "
    "navigation breadcrumb breadcrumbs pagination pager toolbar footer header masthead contentinfo complementary comment comments disqus reply "
    "replies respond related recommended recommendations trending widget copyright disclaimer legal search form".split()
)
CONTENT_WORDS = frozenset("article main content post entry story body text".split())

MARKUP_COST = 4.0
TEXT_COST = 1.5
NEXT_BLOCK = 0.6
SAME_ELEMENT = 0.4

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(/?)([A-Za-z][^\s/>]*+)((?:[^>=]|=\s*+(?:\"[^\"]*+(?:\"|\Z)|'[^']*+(?:'|\Z))?+)*+)(?:>|\Z)",
    re.S,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_NAME_WORDS = re.compile(r"[a-z]+|[A-Z][a-z]*")


class Block(NamedTuple):
    """A stretch of text: its element's number, what the markup says (1: content, -1: boilerplate, 0: nothing) and its looks."""

    text: str
    element: int
    markup: int
    heading: bool
    linked: int


def markup_says(tag: str, attributes: str) -> int:
    """What an element's names say about its text: 1 content, -1 boilerplate, 0 nothing."""
    if tag in CONTENT_TAGS:
        said = 1
    elif tag in BOILERPLATE_TAGS:
        return -1
    elif tag in ("html", "body"):
        return 0
    else:
        said = 0
    words = {w.lower() for names in _NAMES.findall(attributes) for w in _NAME_WORDS.findall("".join(names))} if attributes else set()
    if words & BOILERPLATE_WORDS:
        return -1
    return 1 if words & CONTENT_WORDS else said


def page_blocks(html: str) -> tuple[list[Block], list[int]]:
    """The blocks of a page in order, and the parent of every element (the first is its own parent)."""
    parents, blocks = [0], []
    # Open block elements: tag, element number, what the markup says.
    open_elements: list[tuple[str, int, int]] = [("", 0, 0)]
    n_open: Counter[str] = Counter()
    known: dict[tuple[str, str], int] = {}
    pieces: list[str] = []
    linked = links = silent = 0

    def finish() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(pieces)).split()) if pieces else ""
        if text:
            tag, element, says = open_elements[-1]
            blocks.append(Block(text, element, says, tag in HEADINGS, linked))
        pieces.clear()
        linked = 0

    position, silent_tag = 0, ""
    while position < len(html):
        token = _TOKEN.search(html, position)
        until = token.start() if token else len(html)
        if until > position and not silent:
            pieces.append(html[position:until])
            if links:
                linked += until - position
        if not token:
            break
        position = token.end()
        if token[2] is None:
            continue
        closing, tag = token[1], token[2].lower()
        if tag in SILENT:
            # The text of these is skipped up to the end tag of the outermost one.
            if closing:
                silent -= silent > 0 and tag == silent_tag
                continue
            if tag in RAW:
                end = re.compile(f"</{tag}(?=[\\s/>])", re.I).search(html, position)
                position = end.start() if end else len(html)
            elif token[3].endswith("/"):
                continue
            if not silent:
                silent_tag = tag
            silent += tag == silent_tag
            continue
        if silent:
            # Any text element ends an unfinished page head.
            if silent_tag != "head" or tag not in BLOCKS:
                continue
            silent = 0
        if tag == "a":
            links = 0 if closing else 1
        elif tag == "br":
            pieces.append(" ")
        elif tag in BLOCKS:
            finish()
            if tag == "hr":
                continue
            if closing:
                while n_open[tag]:
                    ended = open_elements.pop()[0]
                    n_open[ended] -= 1
                    if ended == tag:
                        break
                continue
            while tag in ENDED_BY.get(open_elements[-1][0], ()):
                n_open[open_elements.pop()[0]] -= 1
            n_open[tag] += 1
            above = open_elements[-1]
            key = (tag, token[3])
            said = known.get(key)
            if said is None:
                said = known[key] = markup_says(tag, token[3])
            if above[2] > 0 and tag == "header":
                # A header inside an article may hold its title, so its text decides.
                said = 0
            elif not said or (above[2] < 0 and tag != "main"):
                said = above[2]
            parents.append(above[1])
            open_elements.append((tag, len(parents) - 1, said))
    finish()
    return blocks, parents


def looks(blocks: list[Block]) -> np.ndarray:
    """How the text of each block looks, as numbers of about one size."""
    rows = []
    for block in blocks:
        text = block.text
        n, words = len(text), text.count(" ") + 1
        stops = sum(map(text.count, ".,;!?"))
        rows.append((1.0, min(np.log1p(n) / 3, 3.0), min(1.0, block.linked / n), min(1.0, 5 * stops / words), min(2.0, n / words / 6), float(block.heading)))
    return np.array(rows).reshape(-1, 6)


# What is assumed before any page is seen: long text with sentences and few links is content.
PRIOR = np.array([-2.0, 1.5, -3.0, 1.0, 0.0, 1.5])


def fit_looks(samples: np.ndarray, is_content: np.ndarray, steps: int = 40) -> np.ndarray:
    """Logistic regression weights for :func:`looks`, drawn towards ``PRIOR``; without samples, ``PRIOR`` itself."""
    weights = PRIOR.copy()
    # Both kinds count the same in all.
    share = np.where(is_content, max(1, is_content.sum()), max(1, (~is_content).sum()))
    importance = len(samples) / 2 / share
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(samples @ weights, -30, 30)))
        gradient = samples.T @ (importance * (is_content - p)) - (weights - PRIOR)
        curvature = (samples * (importance * p * (1 - p))[:, None]).T @ samples + np.eye(len(PRIOR))
        change = np.linalg.solve(curvature, gradient)
        # Long steps may overshoot where the curve is flat.
        weights = weights + change / max(1.0, np.abs(change).max())
    return weights


def min_cut(costs: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Split nodes in two at the least cost; True is the side that positive costs pull to.

    A node on the other side than its cost's sign pays the cost's size, and
    every edge between the sides pays its capacity.  Nodes whose cost outweighs
    all their edges are settled first and pull at their neighbours; a maximum
    flow from the positive to the negative nodes decides the rest.  Nodes that no
    cost pulls at all are on the False side.
    """
    n = len(costs)
    pull = list(costs)
    near: list[list[tuple[int, float]]] = [[] for _ in range(n)]
    tied = [0.0] * n
    for a, b, capacity in edges:
        near[a].append((b, capacity))
        near[b].append((a, capacity))
        tied[a] += capacity
        tied[b] += capacity
    side: list[bool | None] = [None] * n
    settled = [i for i in range(n) if abs(pull[i]) > tied[i]]
    while settled:
        i = settled.pop()
        if side[i] is not None:
            continue
        side[i] = pull[i] > 0
        for j, capacity in near[i]:
            if side[j] is None:
                pull[j] += capacity if side[i] else -capacity
                tied[j] -= capacity
                if abs(pull[j]) > tied[j] + 1e-9:
                    settled.append(j)
    rest = [i for i in range(n) if side[i] is None]
    if rest:
        reached = _flow(rest, pull, {i: {j: c for j, c in _summed(near[i]) if side[j] is None} for i in rest})
        for i in rest:
            side[i] = i in reached
    return [bool(s) for s in side]


def _summed(edges: list[tuple[int, float]]) -> Iterator[tuple[int, float]]:
    total: dict[int, float] = {}
    for node, capacity in edges:
        total[node] = total.get(node, 0.0) + capacity
    return iter(total.items())


def _flow(nodes: list[int], pull: list[float], room: dict[int, dict[int, float]]) -> set[int]:
    """Push a maximum flow from nodes with a positive pull to those with a negative one; returns who can still be reached."""
    supply = {i: pull[i] for i in nodes if pull[i] > 1e-9}
    demand = {i: -pull[i] for i in nodes if pull[i] < -1e-9}
    while True:
        # Distances from the suppliers; flow only moves to the next distance.
        level = dict.fromkeys(supply, 0)
        queue = deque(supply)
        while queue:
            i = queue.popleft()
            for j, free in room[i].items():
                if free > 1e-9 and j not in level:
                    level[j] = level[i] + 1
                    queue.append(j)
        if not any(i in level for i in demand):
            return set(level)
        ahead = {i: iter(list(room[i])) for i in level}
        for start in list(supply):
            path = [start]
            while path and start in supply:
                i = path[-1]
                if i in demand:
                    amount = min(supply[start], demand[i], *[room[a][b] for a, b in zip(path, path[1:])])
                    for a, b in zip(path, path[1:]):
                        room[a][b] -= amount
                        room[b][a] += amount
                    for book, node in ((supply, start), (demand, i)):
                        book[node] -= amount
                        if book[node] <= 1e-9:
                            del book[node]
                    # Go on from the last node that flow can still leave.
                    for k, (a, b) in enumerate(zip(path, path[1:])):
                        if room[a][b] <= 1e-9:
                            ahead_again = path[: k + 1]
                            break
                    else:
                        ahead_again = path
                    path = ahead_again
                    continue
                for j in ahead[i]:
                    if room[i][j] > 1e-9 and level.get(j) == level[i] + 1:
                        path.append(j)
                        break
                else:
                    path.pop()


def main_blocks(html: str, weights: np.ndarray) -> list[str]:
    """The texts of a page's content blocks, in page order."""
    blocks, parents = page_blocks(html)
    if not blocks:
        return []
    text_costs = np.clip(looks(blocks) @ weights, -TEXT_COST, TEXT_COST).tolist()
    costs = [MARKUP_COST * b.markup + c for b, c in zip(blocks, text_costs, strict=True)]
    # Elements that hold blocks, directly or not, are nodes after the blocks.
    node: dict[int, int] = {}
    edges = [(i, i + 1, NEXT_BLOCK) for i in range(len(blocks) - 1)]
    for i, block in enumerate(blocks):
        below, element = i, block.element
        while True:
            known = element in node
            above = node.setdefault(element, len(blocks) + len(node))
            edges.append((below, above, SAME_ELEMENT))
            if known or parents[element] == element:
                break
            below, element = above, parents[element]
    content = min_cut(costs + [0.0] * len(node), edges)
    return [block.text for block, keep in zip(blocks, content) if keep]


def fit_extractor(pages: DataFrame, max_pages: int = 1000, max_blocks: int = 100) -> np.ndarray:
    """Train the regression on text looks with blocks whose markup tells what they are.

    At most about ``max_pages`` pages are used, a fixed hash range of their
    distinct ``html``, with up to ``max_blocks`` blocks spread over each page, which
    bounds what the driver receives.  The extraction itself has no such limits.
    """
    share = min(1.0, max_pages / max(1, pages.count()))
    chosen = pages.select("html").where(F.pmod(F.xxhash64("html", F.lit("sample")), F.lit(1_000_000)) < int(share * 1_000_000))

    def samples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for html in batch["html"].dropna():
                blocks = [b for b in page_blocks(html)[0] if b.markup]
                blocks = blocks[:: max(1, -(-len(blocks) // max_blocks))]
                if blocks:
                    yield pd.DataFrame({"looks": list(looks(blocks)), "content": [b.markup > 0 for b in blocks]})

    rows = chosen.distinct().limit(2 * max_pages).mapInPandas(samples, "looks array<double>, content boolean").toPandas()
    if rows.empty:
        return PRIOR
    # Sums of floating-point numbers depend on the order of rows.
    known = np.unique(np.column_stack([np.stack(rows["looks"]), rows["content"]]), axis=0)
    return fit_looks(known[:, :-1], known[:, -1] > 0)


def extract_main_text(pages: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add the main ``text`` of every page's ``html``: its content blocks, joined by line feeds.

    Character references are decoded and white space inside a block becomes one
    space.  Pages that are NULL, empty or without content give ''.  All other
    columns are kept; one named ``text`` is replaced.
    """

    def extract(html: pd.Series) -> pd.Series:
        return pd.Series(["\n".join(main_blocks(page, weights)) if page else "" for page in html], dtype=object)

    return pages.withColumn("text", F.pandas_udf(extract, StringType())(F.col("html").cast("string")))

"""Main text of web pages by their maximum-scoring run of words and tags.

Pages whose markup names their article are labelled pages. They teach how
much text in each kind of element belongs to articles and how often each tag
stands outside of them. On any page, words in elements that hold article text
then score above zero, other words and tags below, and one linear scan finds
the contiguous run with the highest sum: the content region.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: At most so many pages are learned from, chosen by a hash of their id.
MOST_LABELLED = 5_000
TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|select|svg|iframe|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
                   r"|<(/?)([a-zA-Z][\w:-]*)((?:[^\"'>]++|\"[^\"]*+\"|'[^']*+')*+)>|<[/!?][^>]*>|<[a-zA-Z][^>]*>", re.S | re.I)
ATTRIBUTE = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
NAME = re.compile(r"[a-z]+")
CONTAINERS = frozenset("article aside body details dialog div dl fieldset figure footer form header main menu nav ol section table td ul".split())
ARTICLES = frozenset(("article", "main"))
WHOLE = frozenset(("body", "main"))
# Elements that end a block of text; others are white space or nothing within it.
BLOCKS = CONTAINERS | frozenset("address blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 hr legend li p pre summary tbody tfoot th thead tr".split())
SPACES = frozenset(("br", "img", "td", "th"))
# Elements, and words in an element's class, id or role, that name what is not part of an article.
NEVER_TEXT = frozenset("aside button dialog footer form menu nav".split())
NOT_ARTICLE = frozenset(("ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies dialog disqus "
                         "footer form menu nav navbar navigation newsletter notice pagination popup promo promoted related reply replies "
                         "search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget").split())


@dataclass(frozen=True)
class Weights:
    """Log-odds of article text by kind of element, and the cost of each tag."""

    elements: dict[str, float]
    tags: dict[str, float]


def _kind(tag: str, attributes: str) -> tuple[str, bool]:
    """An element's name with its class, id and role words, and whether these name something else than an article."""
    names = [n for m in ATTRIBUTE.finditer(attributes) for n in NAME.findall((m[2] or m[3] or m[4] or "").lower())] if attributes else []
    return ".".join([tag, *sorted(set(names))]), tag in NEVER_TEXT or not NOT_ARTICLE.isdisjoint(names)


def _pieces(page: str) -> Iterator[tuple[str, str, list[tuple[str, str, bool]]]]:
    """Tags and the text between them, with the containers that are open there: (tag, text, open containers)."""
    open_now: list[tuple[str, str, bool]] = []  # name, kind, whether it holds no article text
    at = 0
    for found in TOKEN.finditer(page):
        if found.start() > at:
            yield "", page[at:found.start()], open_now
        at = found.end()
        if not (tag := (found[3] or "").lower()):
            continue
        if tag in CONTAINERS and not found[2] and not found[4].rstrip().endswith("/"):
            kind, other = _kind(tag, found[4])
            within = any(x[0] in ARTICLES for x in open_now)
            if tag in ARTICLES:  # some sites wrap the whole page in a form
                open_now[:] = [(name, k, o and name != "form") for name, k, o in open_now]
            if tag in WHOLE or tag == "article" and not within:  # their names tell what else the page has
                other = False
            other = other or tag == "header" and not within
            open_now.append((tag, kind, other))
        yield found[2] + tag, "", open_now
        if found[2] and any(x[0] == tag for x in open_now):
            while open_now.pop()[0] != tag:
                pass
    if at < len(page):
        yield "", page[at:], open_now


def _count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Words by kind of element, and tags, inside and outside the article of each page that names one."""
    inside, outside = Counter(), Counter()
    for frame in frames:
        for page in frame.html:
            if not re.search(r"<(article|main)\b", page, re.I):
                continue
            for tag, text, containers in _pieces(page):
                if any(x[2] for x in containers):
                    continue  # known by name; lists and links in menus teach nothing about those in articles
                counts = inside if any(x[0] in ARTICLES for x in containers) else outside
                if tag:
                    counts["<" + tag] += 1
                elif words := len(text.split()):
                    counts.update({k: words for k in {x[1] for x in containers}})
    names = list(inside | outside)
    yield pd.DataFrame({"name": pd.Series(names, dtype="str"), "inside": [inside[n] for n in names], "outside": [outside[n] for n in names]})


def fit(pages: DataFrame, most_labelled: int = MOST_LABELLED) -> Weights:
    """Learn from those of ``pages`` (page_id, html) that mark up an article; without any, only names decide."""
    chosen = pages.select("page_id").distinct().orderBy(F.xxhash64("page_id")).limit(most_labelled)
    sample = pages.where("html is not null").join(F.broadcast(chosen), "page_id", "left_semi").select("html")  # one number a row
    counts = sample.mapInPandas(_count, "name string, inside long, outside long").groupBy("name").agg(F.sum("inside").alias("inside"), F.sum("outside").alias("outside")).toPandas()
    odds = {n: math.log((i + 1) / (o + 1)) for n, i, o in zip(counts.name, counts.inside, counts.outside) if i + o >= 20}
    return Weights({n: w for n, w in odds.items() if n[0] != "<"}, {n[1:]: min(3.0, max(0.1, -w)) for n, w in odds.items() if n[0] == "<"})


def extract(page: str, weights: Weights) -> str:
    """The page's main text: blocks in page order, joined by blank lines."""
    pieces, best, total, start, region = [], 0.0, 0.0, 0, (0, 0)
    for tag, text, containers in _pieces(page):
        good, score = False, 0.0  # an advert amid an article does not end it
        if not any(x[2] for x in containers):
            if tag:
                score = -weights.tags.get(tag, 0.2)
            else:
                good = all(weights.elements.get(kind, 0.0) >= 0 or name in ARTICLES for name, kind, _ in containers)
                score = len(text.split()) * (1.0 if good else -1.0)
        pieces.append((tag, text if good else ""))
        total += score
        if total <= 0:
            total, start = 0.0, len(pieces)
        elif total > best:
            best, region = total, (start, len(pieces))
    blocks, block = [], []
    for tag, text in [*pieces[region[0]:region[1]], ("p", "")]:
        name = tag.removeprefix("/")
        if name in BLOCKS:
            if words := html.unescape("".join(block)).split():
                blocks.append(" ".join(words))
            block = []
        else:
            block.append(" " if name in SPACES else text)
    return "\n\n".join(blocks)


def main_text(page: Column, weights: Weights) -> Column:
    """Main text of an html column; empty for null pages and pages without any."""
    @F.pandas_udf("string")
    def content(pages: pd.Series) -> pd.Series:
        return pd.Series([extract(p, weights) for p in pages.fillna("")], dtype="str")

    return content(page)

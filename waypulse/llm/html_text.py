"""Main text of web pages by tag-path ratios.

Text nodes with the same path of enclosing tags play the same role in a page.
Paths whose nodes are long and punctuated hold the article; menus, buttons and
notices have short or linked nodes without punctuation. Names of elements and
classes only lower a path's score.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Share of the strongest path's score that a path needs.
THRESHOLD = 0.2
#: How much more the text counts that shares an article or main element with the page's strongest text.
ARTICLE_BONUS = 5
#: How much the text counts in elements that by their name lie outside the article.
NAME_WEIGHT = 0.01
_TOKENS = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|svg|iframe|title|textarea)\b.*?(?:</\1\s*>|\Z)"
                     r"|<(/?)([a-zA-Z][\w:-]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+'|))*+)(?:>|(\Z))|<[!?][^>]*+(?:>|\Z)",
                     re.S | re.I)
_NAMES = re.compile(r"(?<![\w-])(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s "
                   "samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements, and classes, ids and roles, that usually lie outside the article.
OUTSIDE = frozenset("nav footer aside form button select dialog menu head".split())
BOILERPLATE = frozenset("ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies "
                        "disclaimer footer login menu modal nav navbar navigation newsletter notice pagination popup promo "
                        "related search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget "
                        "ad-banner ad-container ad-slot ad-wrapper comment-form comment-list comments-area comments-section "
                        "cookie-banner cookie-bar cookie-consent cookie-notice footer-widgets main-menu main-nav main-navigation nav-menu "
                        "newsletter-signup page-footer popup-overlay post-navigation primary-sidebar promo-box related-articles "
                        "related-links related-posts search-form share-buttons sidebar-left sidebar-right sidebar-widget site-footer "
                        "site-navigation social-links social-media social-share sponsored-content widget-area complementary "
                        "contentinfo".split())
#: Elements that may hold the whole page or article, whatever their names say.
CONTAINERS = frozenset("html body main article".split())
#: An opening tag of the key ends an open element of the value.
CLOSES = {"li": {"li"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}}
_PUNCTUATION = re.compile(r"[.,;:!?…،؟。、]")


_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())


class Path(NamedTuple):
    """A path of enclosing elements: its last element and the number of the path around that."""

    parent: int
    tag: str
    outside: bool
    in_article: bool


class Block(NamedTuple):
    path: int
    text: str
    linked: float


def _label(tag: str, attributes: str) -> tuple[str, bool]:
    """The element's place in a path, and whether its name puts it outside the article."""
    names = " ".join(filter(None, (x for m in _NAMES.findall(attributes) for x in m))).lower() if attributes else ""
    marked = tag not in CONTAINERS and not BOILERPLATE.isdisjoint(names.replace("_", "-").split())
    return (f"{tag}.{names}" if names else tag), tag in OUTSIDE or marked


def text_blocks(page: str) -> tuple[list[Path], list[Block]]:
    """All paths, outer ones first, and the blocks of text in page order, with the linked share of each.

    The time grows with the page's length, however deep or broken its markup is.
    """
    paths, numbers = [Path(-1, "", False, False)], {}
    stack, opened = [0], Counter()
    blocks, parts, at = [], [], 0
    in_link, linked = False, 0

    def close() -> str:
        tag = paths[stack.pop()].tag
        opened[tag] -= 1
        return tag

    def flush() -> None:
        nonlocal in_link, linked
        raw = "".join(parts)
        text = " ".join(html.unescape(raw).split())
        if text:
            if paths[stack[-1]].tag == "head":
                close()
            blocks.append(Block(stack[-1], text, linked / len(raw)))
        parts.clear()
        in_link, linked = False, 0

    def add(text: str) -> None:
        nonlocal linked
        parts.append(text)
        linked += len(text) if in_link else 0

    for token in _TOKENS.finditer(page):
        add(page[at:token.start()])
        if token[5] is not None:  # no tag ends in the rest of the page, so it is text
            at = token.start()
            break
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            if tag in VOID:
                parts.append(" ")
            elif tag == "a":
                in_link = not token[2]
            continue
        flush()
        if token[2]:
            while opened[tag] and close() != tag:
                pass
            continue
        if tag in VOID:
            continue
        # what may stand in a head is void or skipped as a whole, so any other element ends it
        last = paths[stack[-1]].tag
        if last in ("p", "head") or last in CLOSES.get(tag, ()):
            close()
        around = stack[-1]
        label, outside = _label(tag, token[4])
        number = numbers.setdefault((around, label), len(paths))
        if number == len(paths):
            in_article = paths[around].in_article
            outside = outside or paths[around].outside or (tag == "header" and not in_article)
            paths.append(Path(around, tag, outside, in_article or tag in ("article", "main")))
        stack.append(number)
        opened[tag] += 1
    add(page[at:])
    flush()
    return paths, blocks


def _path_scores(paths: list[Path], blocks: list[Block]) -> list[float]:
    """How much each path looks like the article.

    A path's own strength is the mean number of unlinked characters of its
    blocks, times one more than their mean number of punctuation marks. It is
    smoothed over the parts of the page, which are the elements directly below
    the innermost one that holds all text: a heading or list counts at least
    half as much as the strongest path in its part.
    """
    count, chars, marks, links = ([0.0] * len(paths) for _ in range(4))
    for path, text, linked in blocks:
        count[path] += 1
        chars[path] += len(text) * (1 - linked)
        marks[path] += len(_PUNCTUATION.findall(text))
        links[path] += linked
    weight = [NAME_WEIGHT if path.outside else 1.0 for path in paths]
    own = [w * c / n * (1 + m / n) if n else 0.0 for w, n, c, m in zip(weight, count, chars, marks)]
    strongest, held = own.copy(), count.copy()
    for i in range(len(paths) - 1, 0, -1):
        around = paths[i].parent
        strongest[around] = max(strongest[around], strongest[i])
        held[around] += held[i]
    common = max(i for i, n in enumerate(held) if n == len(blocks))
    best = max(range(len(paths)), key=own.__getitem__)
    part = [0.0] * len(paths)
    for i, path in enumerate(paths):
        if i == common and path.in_article:
            part[i] = strongest[i]
        elif held[i] < len(blocks):
            part[i] = part[path.parent] or strongest[i]
        if best == common or paths[best].parent == common:  # the page has no part of its own for the article
            part[i] = max(part[i], own[best] * (1 - links[i] / count[i]) if count[i] else 0.0)
    scores = [max(o, w * p / 2) for o, w, p in zip(own, weight, part)]
    if paths[best].in_article:
        home = [False] * len(paths)
        top = best
        while paths[paths[top].parent].in_article:
            top = paths[top].parent
        for i, path in enumerate(paths):
            home[i] = i == top or (i > 0 and home[path.parent])
        scores = [score * (ARTICLE_BONUS if inside else 1) for score, inside in zip(scores, home)]
    return scores


def main_text(page: str | None, threshold: float = THRESHOLD) -> str:
    """The article's blocks, separated by an empty line.

    Blocks stay whose path scores at least ``threshold`` times as much as the
    best path. Where the strongest text lies in an ``article`` or ``main``
    element, everything in that element counts more than the text outside. A
    heading also stays if the block after it does, unless its name puts it outside.
    """
    paths, blocks = text_blocks(page or "")
    if not blocks:
        return ""
    scores = _path_scores(paths, blocks)
    limit = threshold * max(scores[block.path] for block in blocks)
    kept, following = [], False
    for path, text, _ in reversed(blocks):
        heading = paths[path].tag in _HEADINGS and not paths[path].outside
        following = scores[path] >= limit or (heading and following)
        if following:
            kept.append(text)
    return "\n\n".join(reversed(kept))


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages (page_id, url, html)``.

    Null, empty and textless pages give an empty text. Other columns are ignored.
    """
    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([main_text(page) for page in batch], dtype=object)

    return (pages.select("page_id", "url", extract(F.col("html").cast("string")).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))

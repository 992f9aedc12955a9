"""Main text of web pages by tag-path ratios.

A page's text lies in blocks, and a block's tag path is the list of elements from
the root down to it.  Blocks that play the same part share a path: all paragraphs
of the article have one, all menu entries another.  For each path the text length
and the punctuation per block are added up, smoothed over neighbouring blocks and
multiplied.  The article lies in the smallest element that holds all blocks whose
path rates high; everything in it belongs to the article but page furniture.  If
that is the whole page, blocks whose path has a very low mean are left out, except
headings.
"""

from __future__ import annotations

import html
import os
import re
from collections import defaultdict
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*)(?:>|\Z)|<[!?][^>]*(?:>|\Z)", re.S)
NAMES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
PUNCTUATION = re.compile(r"[.,;:!?…。，、؟]")

#: Elements whose content isn't text of the page.
UNREAD = {"script", "style", "noscript", "template", "svg", "iframe", "object", "title", "head", "textarea", "select"}
#: Elements inside a line of text; they neither end a block nor count in a path.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "br", "wbr"}
#: An element that ends when another of its kind begins.
SELF_CLOSING = {"p": {"p"}, "li": {"li"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}}
#: Page furniture by element, and by words in an element's class, id or role.
FURNITURE = {"nav", "header", "footer", "aside", "form", "button", "menu", "dialog"}
FURNITURE_WORDS = {
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent", "cookie", "cookies",
    "disqus", "footer", "header", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo",
    "related", "reply", "replies", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}
ARTICLE = {"article", "main"}
#: Paths with the share HIGH of the best path's ratio, in sum and in mean, show where the article is.
#: Right in the body, a path belongs to it from the share LOW of the best path's mean.
HIGH, LOW = 0.2, 0.02
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}


@dataclass
class Block:
    path: tuple[str, ...]
    inside: tuple[int, ...]  # the numbers of the elements that the path names
    text: str
    furniture: bool


def text_blocks(page: str) -> list[Block]:
    """The page's blocks of text in order, white space made single and references decoded."""
    blocks: list[Block] = []
    path: list[tuple[str, str, int, bool]] = []  # element, its name in paths, its number, whether it is furniture
    words: list[str] = []
    unread, at = "", 0

    def end_block() -> None:
        text = " ".join(html.unescape("".join(words)).split())
        words.clear()
        if text:
            blocks.append(Block(tuple(name for _, name, *_ in path), tuple(number for *_, number, _ in path), text, any(f for *_, f in path)))

    def close(names: set[str]) -> None:
        for i in range(len(path) - 1, -1, -1):
            if path[i][0] in names:
                del path[i:]
                return

    for token in TOKEN.finditer(page):
        if not unread:
            words.append(page[at : token.start()])
        at = token.end()
        name = (token[2] or "").lower()
        if unread:
            # A page without the end of its head still has a body.
            if (token[1] and name == unread) or (unread == "head" and name == "body"):
                unread = ""
            if name != "body":
                continue
        if not name:
            continue
        if name in UNREAD and not token[1]:
            unread = "" if token[3].rstrip().endswith("/") else name
        elif name in INLINE:
            if name in ("br", "img", "wbr"):
                words.append(" " if name != "wbr" else "")
        elif token[1]:
            end_block()
            close({name})
        else:
            end_block()
            if name in VOID:
                continue
            parent = path[-1][0] if path else ""
            if parent in SELF_CLOSING.get(name, ()) or (parent == "p" and name not in INLINE):
                path.pop()
            labels = [(kind.lower(), next(filter(None, m), "")) for kind, *m in NAMES.findall(token[3])]
            parts = {part for _, label in labels for part in re.split(r"[^a-z]+", label.lower())}
            own = name in FURNITURE and not (name == "header" and any(e in ARTICLE for e, *_ in path))
            path.append((name, ".".join([name, *(label for kind, label in labels if kind != "id")]), token.start(), own or (bool(parts & FURNITURE_WORDS) and name not in ("html", "body"))))
    if not unread:
        words.append(page[at:] if "<" not in page[at:] else page[at:].split("<", 1)[0])
    end_block()
    return blocks


def main_text(page: str | None) -> str:
    """The article's blocks joined by line feeds; empty if the page has none."""
    blocks = text_blocks(page or "")
    open_blocks = [b for b in blocks if not b.furniture]
    if not open_blocks:
        return ""
    size = [0.0 if b.furniture else float(len(b.text)) for b in blocks]
    marks = [0.0 if b.furniture else 1.0 + len(PUNCTUATION.findall(b.text)) for b in blocks]
    ratios: dict[tuple[str, ...], list[float]] = defaultdict(list)
    for i, block in enumerate(blocks):
        near = range(max(0, i - 1), min(len(blocks), i + 2))
        weight = [2 if j == i else 1 for j in near]
        smooth = [sum(w * v[j] for w, j in zip(weight, near)) / sum(weight) for v in (size, marks)]
        if not block.furniture:
            ratios[block.path].append(smooth[0] * smooth[1] * (10 if any(p.split(".")[0] in ARTICLE for p in block.path) else 1))
    best = max(ratios, key=lambda path: (sum(ratios[path]), path))
    depth = next((i + 1 for i, p in enumerate(best) if p.split(".")[0] in ARTICLE), 0)
    if depth:
        return "\n".join(b.text for b in open_blocks if b.path[:depth] == best[:depth])
    total = {path: sum(own) for path, own in ratios.items()}
    mean = {path: total[path] / len(own) for path, own in ratios.items()}
    high = {path for path in ratios if total[path] >= HIGH * total[best] and mean[path] >= HIGH * mean[best]}
    container = os.path.commonprefix([b.inside[:-1] for b in open_blocks if b.path in high])
    whole_page = all(p.split(".")[0] in ("html", "body") for p in best[: len(container)])
    return "\n".join(
        b.text for b in open_blocks
        if b.inside[: len(container)] == container
        and (not whole_page or mean[b.path] >= LOW * mean[best] or b.path[-1].split(".")[0] in HEADINGS)
    )


def main_text_column(page: Column) -> Column:
    """The main text of a column of HTML pages."""

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(main_text)

    return extract(F.coalesce(page.cast("string"), F.lit("")))


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` of every row of ``pages`` (``page_id, url, html``); NULL pages have no text."""
    return pages.select("page_id", "url", main_text_column(F.col("html")).alias("text"))

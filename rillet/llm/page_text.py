"""Extract the main text of web pages by deducing the template that pages of a host share.

Tags are the tokens, told apart by the elements around them. Tokens that occur equally often
on every page of a host form an equivalence class. The class that occurs once a page is the
frame; its elements nest into the template, and the smallest element whose slots hold all running
text that varies between pages is the article's place. All that stands there is the text, whether or
not other pages say the same, but for what menus, forms, notices, adverts and comments, known by their
tags and names, have inside it.

A host's pages are dealt into groups of bounded size, each of which deduces the template by
itself, so a host with a third of all pages is many groups.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from os.path import commonprefix
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAGES_PER_GROUP = 100
#: Up to this many large hosts are sent to every executor; more are joined by a shuffle.
BROADCAST_ROWS = 1_000_000

TOKENS = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|textarea|noscript|template)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[/!?][^>]*>|[^<]+|<",
    re.DOTALL | re.IGNORECASE)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*["']?([^"'>]*)""", re.IGNORECASE)

#: Elements that hold others; what else is opened inside them ends with them.
CONTAINERS = frozenset("html head body main article section div nav header footer aside form "
                       "menu dialog button select iframe title figure ul ol table".split())
#: Elements inside a line of text; every other tag starts a new block.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
#: Elements that hold nothing and have no end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
#: Open elements that a tag ends where their own end tag was left out. Every block ends a ``p``.
ENDS = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "hr": {"p"},
        "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"td", "th", "tr"}, "option": {"option"},
        **dict.fromkeys(("thead", "tbody", "tfoot"), {"td", "th", "tr", "thead", "tbody", "tfoot"}),
        **dict.fromkeys(HEADINGS, {*HEADINGS, "p"})}
NOT_CONTENT = frozenset("head title nav header footer aside form menu dialog button select iframe".split())
#: Words of a class, id or role that mark what is not the article, and those that may stand beside
#: them: ``share-icon`` is not content, but ``related-work`` and ``side-by-side`` are.
NOT_CONTENT_WORDS = (r"(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu\w*|sidebar|side|header|"
                     r"masthead|footer|notices?|cookie\w*|consent|comments?|disqus|replies|share|sharing|social|"
                     r"related|breadcrumbs?|newsletter|subscribe|popup|modal|form|search|login)")
BESIDE_THEM = (r"(?:site|page|main|global|top|bottom|left|right|inner|outer|box|bar|list|item|icon|button|btn|"
               r"wrap|wrapper|container|widget|area|block|section|slot|unit|text|message|links?|posts?|articles?|"
               r"stories|signup|thread|user|reader|\d+\w*)")
NOT_CONTENT_NAMES = re.compile(
    rf"(?:^|\s)(?:{BESIDE_THEM}[_-]+)*{NOT_CONTENT_WORDS}(?:[_-]+(?:{NOT_CONTENT_WORDS}|{BESIDE_THEM}))*(?=$|\s)",
    re.IGNORECASE)
ARTICLE = ("article", "main")
#: Shorter blocks are titles, labels and links, not running text.
RUNNING_CHARS = 50


class Piece(NamedTuple):
    """A text or a block break, with the path of the elements it stands in."""

    path: tuple[str, ...]
    text: str | None
    hidden: bool


class Open(NamedTuple):
    """An element that is open, with the path of the elements it stands in and itself."""

    tag: str
    path: tuple[str, ...]
    hidden: bool


def _still_open(stack: list[Open], tag: str, closing: str) -> int:
    """How many elements stay open at a tag. Only a container's end tag ends other containers."""
    ended = {tag} if closing else ENDS.get(tag, () if tag in INLINE or tag in VOID else {"p"})
    depth = len(stack)
    for i in range(len(stack) - 1, -1, -1):
        if stack[i].tag in ended:
            depth = i
            if closing:
                break
        elif (stack[i].tag in CONTAINERS or stack[i].tag == "dl") and not (closing and tag in CONTAINERS):
            break
    return depth


def read_page(page: str) -> tuple[list[Piece], Counter]:
    """The texts and block breaks of a page in order, and how often each element path opens."""
    pieces: list[Piece] = []
    opened: Counter = Counter()
    stack: list[Open] = []
    top = Open("", (), False)
    for token in TOKENS.finditer(page):
        closing, tag = token[2], token[3]
        if tag is None:
            if token[0][0] != "<" or token[0] == "<":
                pieces.append(Piece(top.path, token[0], top.hidden))
            continue
        tag = tag.lower()
        if tag not in INLINE:
            pieces.append(Piece(top.path, None, top.hidden))
        del stack[_still_open(stack, tag, closing):]
        top = stack[-1] if stack else Open("", (), False)
        if closing or tag in VOID or token[4].endswith("/"):
            continue
        names = " ".join(NAMES.findall(token[4])) if token[4] else ""
        # An article's own header holds its headline.
        headline = tag == "header" and any(element.tag == "article" for element in stack)
        unwanted = (tag in NOT_CONTENT and not headline) or bool(names and tag not in ("html", "body", *ARTICLE)
                                                                and NOT_CONTENT_NAMES.search(names))
        path = top.path
        if tag in CONTAINERS or unwanted:
            path += (f"{tag}.{names}" if names else tag,)
            opened[path] += 1
        top = Open(tag, path, top.hidden or unwanted)
        stack.append(top)
    return pieces, opened


def deduce_article(pages: list[tuple[list[Piece], Counter]]) -> tuple[str, ...]:
    """The path of the element that holds the article on pages made by one template.

    An ``article`` or ``main`` element of the frame is preferred; otherwise it is the smallest
    element of the frame that holds all running text that varies between pages.
    """
    classes = defaultdict(list)
    for path in set().union(*(opened for _, opened in pages)):
        classes[tuple(opened[path] for _, opened in pages)].append(path)
    frame = classes.get((1,) * len(pages), [])
    held: Counter = Counter()
    for pieces, _ in pages:
        for piece in pieces:
            if piece.text and not piece.hidden:
                for depth in range(len(piece.path) + 1):
                    held[piece.path[:depth]] += len(piece.text)
    named = [p for p in frame if p[-1].split(".")[0] in ARTICLE and held[p]]
    if named:
        return max(named, key=lambda p: (held[p], -len(p), p))
    found = [list(visible_blocks(pieces)) for pieces, _ in pages]
    on_pages = Counter(text for blocks in found for text in {text for _, text in blocks})
    everything = [block for blocks in found for block in blocks]
    running = [block for block in everything if len(block[1]) >= RUNNING_CHARS] or everything
    slots = [path for path, text in running if on_pages[text] < len(pages)] or [p for p, _ in running]
    shared = tuple(commonprefix(slots))
    return max((p for p in [(), *frame] if shared[:len(p)] == p), key=len)


def visible_blocks(pieces: list[Piece], article: tuple[str, ...] = ()) -> Iterator[tuple[tuple[str, ...], str]]:
    """The visible blocks in an element that have text, with single spaces, and where each begins."""
    path, parts = (), []
    for piece in [*pieces, Piece(article, None, False)]:
        if piece.hidden or piece.path[:len(article)] != article:
            continue
        if piece.text is not None:
            if not parts:
                path = piece.path
            if parts or not piece.text.isspace():
                parts.append(piece.text)
        elif parts:
            text = " ".join(html.unescape("".join(parts)).split())
            parts = []
            if text:
                yield path, text


def article_text(pieces: list[Piece], article: tuple[str, ...]) -> str:
    """The visible text in an element: a line per block."""
    return "\n".join(text for _, text in visible_blocks(pieces, article))


def _own_article(pieces: list[Piece]) -> tuple[str, ...]:
    """Where a page that lacks the template's place has its article: its own, or all of it."""
    return next((p.path for p in pieces if p.path and not p.hidden
                 and p.path[-1].split(".")[0] in ARTICLE), ())


def with_shared_names(pages: list[tuple[list[Piece], Counter]]) -> list[tuple[list[Piece], Counter]]:
    """The pages with only those classes, ids and roles in their paths that every page has."""
    on_pages = Counter(name for _, opened in pages for name in {
        name for path in opened for name in path[-1].partition(".")[2].split()})
    known: dict[tuple[str, ...], tuple[str, ...]] = {(): ()}

    def shared(path):
        if path not in known:
            tag, dot, names = path[-1].partition(".")
            kept = " ".join(name for name in names.split() if on_pages[name] == len(pages))
            known[path] = (*shared(path[:-1]), f"{tag}{dot}{kept}")
        return known[path]

    renamed = []
    for pieces, opened in pages:
        times: Counter = Counter()
        for path, n in opened.items():
            times[shared(path)] += n
        renamed.append(([Piece(shared(p.path), p.text, p.hidden) for p in pieces], times))
    return renamed


def page_texts(pages: list[str | None]) -> list[str]:
    """The article's text of each page; all are taken to be made by one template.

    Pages without text say nothing about the template, and equal ones say it once.
    """
    distinct = list(dict.fromkeys(page for page in pages if page))
    read = [(page, found) for page, found in zip(distinct, map(read_page, distinct))
            if any(piece.text and not piece.text.isspace() for piece in found[0])]
    if not read:
        return [""] * len(pages)
    found = with_shared_names([found for _, found in read])
    article = deduce_article(found)
    texts = {page: article_text(pieces, article if not article or opened[article] else _own_article(pieces))
             for (page, _), (pieces, opened) in zip(read, found)}
    return [texts.get(page, "") for page in pages]


def _extract(group: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({"page_id": group["page_id"], "url": group["url"],
                         "text": page_texts([page or "" for page in group["html"]])})


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the article's ``text`` for every row of ``page_id``, ``url``, ``html``.

    Null and empty pages have an empty text. Pages without a host in their url form one host.
    Repeated rows are extracted each. Other columns are left out; an empty table gives no rows.
    """
    rows = pages.select(F.col("page_id").cast("long"), "url", "html", F.coalesce(F.lower(
        F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit("")).alias("host"))
    large = (rows.groupBy("host").agg(F.ceil(F.count(F.lit(1)) / PAGES_PER_GROUP).alias("groups"))
             .where("groups > 1"))
    if large.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS:
        large = F.broadcast(large)
    dealt = rows.join(large, "host", "left").withColumn("part", F.pmod(
        F.xxhash64("page_id", "url", F.length("html")), F.coalesce("groups", F.lit(1))))
    return (dealt.groupBy("host", "part")
            .applyInPandas(_extract, "page_id long, url string, text string"))

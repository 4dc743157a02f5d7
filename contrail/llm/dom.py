"""A page's elements and text blocks, parsed leniently, with features of every element."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

import numpy as np

_REST_OF_TAG = r"((?:\"[^\"]*\"|'[^']*'|[^'\">])*+)>"
#: Comments and elements without page text, then tags. As in browsers, an open script or the like hides the rest of the page.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|template|iframe|textarea)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"|<(title|noscript)(?=[\s/>]).*?(?:</\2\s*>|(?=</head\s*>|<body[\s>])|\Z)"
    rf"|<(/?)([a-z][^\s/>]*){_REST_OF_TAG}|<[!?/][^>]*>",
    re.S | re.I,
)
_ATTRIBUTE = re.compile(r"""(?:class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_TOKEN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements inside a line of text; they belong to the block around them and are no candidates of their own.
INLINE = frozenset("a abbr b big cite code del dfn em font i ins kbd mark q s samp small span strong sub sup time tt u var label bdi bdo".split())
#: An opening tag ends the open elements listed for it.
ENDS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
BLOCKS_END_P = frozenset("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol pre section table ul".split())
ENDS |= {tag: {"p"} for tag in BLOCKS_END_P}
SCOPES = frozenset("ul ol dl table div article section td th body".split())


def _edges(inside: str, outside: frozenset[str]) -> re.Pattern[str]:
    """Tags that tell where an element ends: those of ``inside``, and opening tags of ``outside``, which cannot stand in it."""
    return re.compile(rf"<!--.*?(?:-->|\Z)|<(script|style)(?=[\s>])[^>]*(?<!/)>.*?(?:</\1\s*>|\Z)|<(/?)({inside}|{'|'.join(sorted(outside))})(?=[\s/>]){_REST_OF_TAG}", re.S | re.I)


#: Elements whose text is left out, and that end before an element of the page if their closing tag is missing.
HIDDEN = {
    "svg": _edges("svg|foreignobject|desc|title", BLOCKS_END_P | frozenset("body p li dt dd tr td th span b em i strong img br".split())),
    "select": _edges("select", BLOCKS_END_P - {"div", "hr"} | frozenset("body p li dt dd tr td th input textarea".split())),
}

#: Groups of tags, and beginnings of class, id and role words, that tell content from the rest.
TAG_GROUPS = [
    {"p", "blockquote", "pre", "figure", "figcaption"}, {"h1", "h2", "h3", "h4", "h5", "h6"}, {"article", "main"}, {"div", "section", "td", "body", "html"},
    {"nav", "menu"}, {"footer"}, {"header"}, {"aside", "dialog"}, {"form", "button", "fieldset", "legend"}, {"ul", "ol", "dl"}, {"li", "dt", "dd"}, {"table", "tbody", "tr", "th"},
]
CONTENT_TOKENS = tuple("article body content entry main post story text".split())
OTHER_TOKENS = {
    "navigation": tuple("breadcrumb menu nav pager pagination skip tab toc toolbar".split()),
    "edges": tuple("bottom copyright foot header legal masthead site top".split()),
    "side": tuple("aside more recommend related side teaser trending widget".split()),
    "adverts": tuple("ad advert banner promo sponsor".split()),
    "notices": tuple("alert consent cookie gdpr message modal notice popup warning".split()),
    "forms": tuple("button form login newsletter search signup subscribe".split()),
    "readers": tuple("comment discuss disqus feedback follow rating reply respond review share social".split()),
}
#: Words this short must match whole.
WHOLE = frozenset("ad ads nav top toc tab".split())


@dataclass
class Page:
    """Elements in page order (0 is the root) and the text blocks with the element that holds each."""

    tags: list[str] = field(default_factory=lambda: ["html"])
    parents: list[int] = field(default_factory=lambda: [-1])
    attributes: list[str] = field(default_factory=lambda: [""])
    blocks: list[tuple[int, str]] = field(default_factory=list)
    linked: list[int] = field(default_factory=list)  # characters of each block inside links


def _end_of_hidden(tag: str, html: str, at: int) -> int:
    """Where the element of HIDDEN that opened just before ``at`` ends."""
    depth, holders = 1, 0  # open elements of this tag, and open parts of a drawing that may hold page elements
    for m in HIDDEN[tag].finditer(html, at):
        name, step = (m[3] or "").lower(), -1 if m[2] else 1
        if not name or name in ("svg", "foreignobject", "desc", "title") and m[4].endswith("/"):
            continue
        if name == tag == "svg" or name == tag and m[2]:
            depth += step
            if not depth:
                return m.end()
        elif name in ("foreignobject", "desc", "title"):
            holders = max(0, holders + step)
        elif not m[2] and not holders:
            return m.start()
    return len(html)


def parse(html: str) -> Page:
    """Elements and blocks of a page; white space inside a block is one space, and character references are decoded."""
    page, stack, at, pieces, links = Page(), [(0, "html")], 0, [], 0

    def end_block() -> None:
        nonlocal pieces, links
        if pieces:
            if text := " ".join(unescape("".join(pieces)).split()):
                holder = next(i for i, _ in reversed(stack) if i >= 0)
                page.blocks.append((holder, text))
                page.linked.append(min(links, len(text)))
            pieces, links = [], 0

    while m := _MARKUP.search(html, at):
        if m.start() > at:
            pieces.append(html[at : m.start()])
            if any(tag == "a" for _, tag in stack[-3:]):
                links += m.start() - at
        at = m.end()
        if m[4] is None:
            continue
        tag, attributes = m[4].lower(), m[5]
        if tag == "head":  # all that may stand in a head has no page text, so the first text or other element ends it
            continue
        if tag in HIDDEN:
            if not m[3] and not attributes.endswith("/"):
                at = _end_of_hidden(tag, html, at)
            continue
        plain = tag in INLINE
        if m[3]:
            depth = next((d for d in range(len(stack) - 1, 0, -1) if stack[d][1] == tag), 0)
            if depth:
                if any(i >= 0 for i, _ in stack[depth:]):
                    end_block()
                del stack[depth:]
            continue
        if tag in VOID:
            if tag in ("br", "hr"):
                end_block()
            continue
        if not plain:
            end_block()
            for d in range(len(stack) - 1, 0, -1):
                if stack[d][1] in ENDS.get(tag, ()):
                    del stack[d:]
                    break
                if stack[d][1] in SCOPES:
                    break
            page.tags.append(tag)
            page.parents.append(next(i for i, _ in reversed(stack) if i >= 0))
            page.attributes.append(" ".join(a or b or c for a, b, c in _ATTRIBUTE.findall(attributes)) if "=" in attributes else "")
        if not attributes.endswith("/"):
            stack.append((-1 if plain else len(page.tags) - 1, tag))
    if at < len(html):
        pieces.append(html[at:])
    end_block()
    return page


def _token_groups(attributes: str) -> list[int]:
    """How many attribute words speak for content, and for each kind of other part."""
    words = [w.lower() for w in _TOKEN.findall(attributes)]
    among = lambda group: sum(any(w == t or t not in WHOLE and w.startswith(t) for t in group) for w in words)
    return [among(CONTENT_TOKENS), *(among(group) for group in OTHER_TOKENS.values())]


def features(page: Page) -> np.ndarray:
    """One row for each element: its tag, attribute words, subtree text, links, depth and siblings."""
    n = len(page.tags)
    parents = page.parents
    chars, links, stops, blocks, below = ([0] * n for _ in range(5))
    for (holder, text), linked in zip(page.blocks, page.linked):
        chars[holder] += len(text)
        links[holder] += linked
        stops[holder] += text.count(". ") + text.count(",") + text.endswith(".")
        blocks[holder] += 1
    children: list[list[int]] = [[] for _ in range(n)]
    for i in range(n - 1, 0, -1):
        p = parents[i]
        children[p].append(i)
        for total in (chars, links, stops, blocks):
            total[p] += total[i]
        below[p] += below[i] + 1
    depth, own, around = [0] * n, [_token_groups(a) if a else [0] * (1 + len(OTHER_TOKENS)) for a in page.attributes], [[0] * 4] * n
    group = {tag: k for k, tags in enumerate(TAG_GROUPS) for tag in tags}
    rows, all_chars = [], max(1, chars[0])
    places = [0] * n
    for siblings in children:
        for place, i in enumerate(reversed(siblings)):
            places[i] = place
    for i in range(n):
        p = max(parents[i], 0)
        depth[i] = depth[p] + 1 if i else 0
        kind = group.get(page.tags[i], len(TAG_GROUPS))
        # what the element and those above it say: content words, other words, content tags, other tags
        says = [own[i][0], sum(own[i][1:]), int(kind == 2), int(4 <= kind <= 8)]
        around[i] = [a + b for a, b in zip(around[p], says)] if i else says
        siblings = len(children[p]) if i else 1
        rows.append([
            kind, *own[i], *around[i], depth[i], np.log1p(chars[i]), links[i] / max(1, chars[i]), stops[i] / (1 + chars[i] / 50),
            chars[i] / (1 + blocks[i]), chars[i] / (1 + below[i]), below[i], chars[i] / all_chars, chars[i] / max(1, chars[p]), siblings, places[i] / siblings,
        ])
    return np.array(rows, np.float32)

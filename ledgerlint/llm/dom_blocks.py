"""Leaf blocks of HTML pages, with what surrounds them."""

from __future__ import annotations

import re
from dataclasses import dataclass
from html import unescape

BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 head header hr html iframe legend li main menu nav ol optgroup option p pre section select summary "
    "table tbody td tfoot th thead title tr ul".split())
#: Elements whose content is never text of the page. Up to their end tag, nothing in them is markup.
RAW_TAGS = frozenset("iframe noembed noframes noscript script style template textarea title xmp".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: A start tag of the first kind ends an open element of the second, unless one of the third lies between.
IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
}
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>", re.S)
NAMES = re.compile(r"""\b(class|id|role|data-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
WORD = re.compile(r"[A-Za-z]+")


@dataclass
class Block:
    """Text between two block boundaries."""

    text: str
    #: The different tags around it, the innermost last, and the words in their class, id and role.
    tags: tuple[str, ...]
    names: frozenset[str]
    #: Characters inside links.
    linked: int
    #: The value of ``data-label`` around it, which training pages carry.
    label: str | None


def blocks(html: str) -> list[Block]:
    """The leaf blocks of a page that have text, in page order.

    Character references are decoded and runs of white space become one space.
    Unclosed and stray tags are read as browsers do in the common cases: a
    block ends an open paragraph, an item ends the item before it, an end tag
    without a start is passed over. Time grows with the length of the page,
    also where tags are nested very deep or never end.
    """
    found: list[Block] = []
    #: Open elements: the tag, and the tags, names and label that hold inside.
    stack: list[tuple[str, tuple[str, ...], frozenset[str], str | None]] = []
    places: dict[str, list[int]] = {}
    parts: list[str] = []
    linked = 0
    links = 0

    def close() -> None:
        nonlocal linked
        if parts:
            text = " ".join(unescape("".join(parts)).split())
            if text:
                _, around, named, label = stack[-1] if stack else ("", (), frozenset(), None)
                found.append(Block(text, around, named, linked, label))
            parts.clear()
        linked = 0

    def end(place: int) -> None:
        nonlocal links
        while len(stack) > place:
            tag = stack.pop()[0]
            places[tag].pop()
            links -= tag == "a"

    def last(tags: set[str]) -> int:
        """Where the innermost open element of these tags stands, or -1."""
        return max((places[t][-1] for t in tags if places.get(t)), default=-1)

    at, tags_end = 0, html.rfind(">") + 1  # no tag ends later
    while at < len(html):
        m = TOKEN.search(html, at, tags_end) if at < tags_end else None
        text = html[at:m.start()] if m else html[at:].partition("<!--")[0]
        if text:
            parts.append(text)
            if links:
                linked += len(text.strip())
        if not m:
            break
        at = m.end()
        if m[0].startswith("<!--") and not (m[0].endswith("-->") and len(m[0]) > 6):
            break  # a comment without an end takes the rest
        ending, tag, attributes = (m[1], m[2], m[3]) if m[2] else (m[4], m[5], m[6])
        if not tag:
            continue
        tag = tag.lower()
        if tag in BLOCK_TAGS:
            close()
        elif tag == "br":
            parts.append(" ")
        if ending:
            if places.get(tag):
                end(places[tag][-1])
            continue
        if tag in RAW_TAGS:
            stop = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(html, at)
            at = stop.end() if stop else len(html)
            continue
        if tag in BLOCK_TAGS:
            ended, fence = IMPLIED_ENDS.get(tag, ({"p"}, {"table", "button"}))
            if last(ended) > last(fence):
                end(last(ended))
        if tag in VOID_TAGS or attributes.endswith("/") and tag not in BLOCK_TAGS:
            continue
        names, label = set(), None
        if "=" in attributes:
            for kind, *values in NAMES.findall(attributes):
                value = next(filter(None, values), "")
                if kind.lower() == "data-label":
                    label = value
                else:
                    names.update(w.lower() for w in WORD.findall(value))
        links += tag == "a"
        _, around, named, outer = stack[-1] if stack else ("", (), frozenset(), None)
        if not around or around[-1] != tag:
            around = (*(t for t in around if t != tag), tag)
        places.setdefault(tag, []).append(len(stack))
        stack.append((tag, around, named if names <= named else named | names, label or outer))
    close()
    return found

"""A web page as text blocks, each with its place in the page's tree and the part its markup gives it."""

from __future__ import annotations

import functools
import hashlib
import re
import zlib
from collections import Counter
from html import unescape
from typing import NamedTuple

MAIN, PLAIN, FURNITURE = 1.0, 0.5, 0.0

#: Elements within a line of text; every other element starts and ends a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rt rp s samp small span "
    "strike strong sub sup time tt u var wbr".split())
#: Elements without an end tag.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never shown as text of the page.
SILENT = frozenset("head title script style noscript template textarea select button svg iframe object canvas audio video".split())
FURNITURE_TAGS = frozenset("nav footer aside form dialog menu".split())
FURNITURE_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert menu menubar toolbar".split())
#: Words in a class or id that name what surrounds an article.
FURNITURE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsored sponsor promo nav navbar navigation menu breadcrumb breadcrumbs "
    "footer sidebar comment comments disqus cookie cookies consent notice notices banner newsletter subscribe signup login "
    "related share sharing social popup modal".split())
#: Elements whose ids are often made from a title.
TITLED = frozenset("h1 h2 h3 h4 h5 h6 section".split())
#: An element that starts closes the nearest open one of these, unless a container lies between.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
CONTAINERS = frozenset("ul ol dl table body article main section div".split())
#: Elements that a paragraph may stand in; a block outside them ends the paragraph.
AROUND_TEXT = CONTAINERS | {"li", "td", "th", "dd", "blockquote"}

#: A comment, a declaration, or a tag: its slash, name and attributes.
MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*>|(/?)([a-zA-Z][^\s/<>]*)((?:[^<>"']|"[^"]*"|'[^']*')*+)>)""", re.S)
NAMING = re.compile(r"""(?<![^\s"'/])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Elements whose content is no markup, up to their end tag.
RAW = {tag: re.compile(f"</{tag}(?![a-z])|\\Z", re.I) for tag in ("script", "style", "textarea", "title")}


class Node(NamedTuple):
    tag: str
    place: int
    part: float
    silent: bool


def number(text: str) -> int:
    """A 63-bit number for a text."""
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8).digest()) >> 1


@functools.lru_cache(maxsize=10_000)
def _labels(tag: str, attributes: str) -> int:
    """A number for the tag and class of an element."""
    given = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in NAMING.finditer(attributes)}
    return zlib.crc32(f"{tag}.{given.get('class', '')}".encode("utf-8", "replace"))


@functools.lru_cache(maxsize=10_000)
def part_of(tag: str, attributes: str, around: float) -> float:
    """What an element declares itself to be, inside something of the part ``around``."""
    given = {m[1].lower(): (m[2] or m[3] or m[4] or "").lower() for m in NAMING.finditer(attributes)}
    classes, own_id = given.get("class", ""), given.get("id", "")
    # Of an article, all in it, and ids made from titles, only whole names count: "market-share" is no share button.
    in_parts = "" if around == MAIN or tag == "article" else classes if tag in TITLED else f"{classes} {own_id}"
    words = {*classes.split(), *own_id.split(), *re.split(r"[^a-z]+", in_parts)}
    if around == FURNITURE or tag in FURNITURE_TAGS or given.get("role") in FURNITURE_ROLES:
        return FURNITURE
    if words & FURNITURE_WORDS and tag not in ("html", "body", "main"):
        return FURNITURE
    if tag in ("article", "main"):
        return MAIN
    # An article's own header holds its title.
    return FURNITURE if around != MAIN and (tag == "header" or "header" in words) else around


class PageTree:
    """``blocks``: place in the tree, part of the page and text of every block, in page order.

    Elements of one tag and class under one parent share a place, so that pages
    of one site can be laid over each other; ``looks`` has a number for the
    elements that stand under each.  Missing end tags are supplied as a browser
    does.
    """

    def __init__(self, html: str):
        self.blocks: list[tuple[int, float, str]] = []
        self.looks: dict[int, int] = {}
        self.stack, self.open, self.text = [Node("", 0, PLAIN, False)], Counter(), []
        at = 0
        while found := MARKUP.search(html, at):
            self.add(html[at: found.start()])
            at = found.end()
            slash, tag, attributes = found.groups()
            if tag:
                tag = tag.lower()
                self.end(tag) if slash else self.start(tag, attributes)
                if tag in RAW and not slash:
                    at = RAW[tag].search(html, at).start()
        self.add(html[at:])
        self.end_block()
        if any(part == MAIN for _, part, _ in self.blocks):
            # A page that marks its article says that the rest is none.
            self.blocks = [(place, part if part == MAIN else FURNITURE, text) for place, part, text in self.blocks]

    def add(self, text: str) -> None:
        if text and not self.stack[-1].silent:
            self.text.append(unescape(text) if "&" in text else text)

    def end_block(self) -> None:
        if self.text:
            text = " ".join("".join(self.text).split())
            self.text = []
            if text:
                self.blocks.append((self.stack[-1].place, self.stack[-1].part, text))

    def pop_to(self, depth: int) -> None:
        for node in self.stack[depth:]:
            self.open[node.tag] -= 1
        del self.stack[depth:]

    def close_open(self, tags: set[str], containers: frozenset[str]) -> None:
        """Close the nearest open one of ``tags``, unless a container lies between."""
        if any(self.open[t] for t in tags):
            for depth in range(len(self.stack) - 1, 0, -1):
                if self.stack[depth].tag in tags:
                    return self.pop_to(depth)
                if self.stack[depth].tag in containers:
                    return None

    def start(self, tag: str, attributes: str) -> None:
        if tag in INLINE:
            if tag == "br":
                self.text.append(" ")
        else:
            self.end_block()
            self.close_open({"p"}, AROUND_TEXT)
            if tag in CLOSES:
                self.close_open(CLOSES[tag], CONTAINERS)
        around = self.stack[-1]
        named = attributes if "class" in attributes or "id" in attributes or "role" in attributes else ""
        label = _labels(tag, named)
        self.looks[around.place] = (self.looks.get(around.place, 0) * 31 + label) % (1 << 61)
        if tag not in EMPTY:
            place = around.place if tag in INLINE else (around.place * 1_000_003 + label) % (1 << 61)
            self.stack.append(Node(tag, place, part_of(tag, named, around.part), around.silent or tag in SILENT))
            self.open[tag] += 1

    def end(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        if self.open[tag]:
            depth = len(self.stack) - 1
            while self.stack[depth].tag != tag:
                depth -= 1
            self.pop_to(depth)

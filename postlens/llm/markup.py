"""Text blocks of HTML pages, each with its place in the page's element tree.

The reader forgives what browsers forgive: missing end tags, stray ones, comments and
tags cut off by the end of the page.  It needs no tree of the whole page: the open
elements are a stack, and equal paths of elements share one ``Node``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from html import unescape
from typing import NamedTuple

MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:"[^"]*"|'[^']*'|[^>"'])*+>|[^>]*+(?:>|\Z))""", re.S)
ATTRIBUTE = re.compile(r"""\b(class|id|role|style|hidden|itemprop)\b(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.I)
LABEL_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|\d+")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Their content is no text of the page.
SILENT = frozenset("script style title textarea noscript iframe template noembed noframes xmp".split())
#: Controls and graphics, whose text isn't read as running text.
CONTROLS = frozenset("button select option datalist svg canvas object audio video map dialog head".split())
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol p pre search section summary table tbody tfoot thead tr ul""".split())
#: Start tags that end an open element of the same kind, and where the search for it stops.
SIBLINGS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
            "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"table", "tr"}), "th": ({"td", "th"}, {"table", "tr"})}

#: Elements, roles and words in class names or ids that mark everything inside as no part of an article.
ASIDE_TAGS = frozenset("nav aside footer menu search".split())
ASIDE_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert".split())
ASIDE_WORDS = frozenset("""nav navbar navigation menu breadcrumb breadcrumbs sidebar footer comment comments disqus replies
    related recommended share sharing social pagination pager toolbar""".split())
#: The same, but often put on a wrapper: an article inside still counts.
WRAPPER_WORDS = frozenset("""ad ads adv advert adverts advertisement advertising banner sponsor sponsored promo promotion cookie cookies
    consent gdpr notice notices popup modal overlay newsletter subscribe subscription signup login widget search masthead""".split())
NEGATED = frozenset("has no with without is".split())


class Node:
    """An element as its path from the root tells it: tag, class and id of itself and all around it."""

    __slots__ = ("tag", "key", "article", "aside", "wrapper", "children")

    def __init__(self, tag: str = "", label: str = "", parent: Node | None = None):
        self.tag, self.children = tag, {}
        self.key = int.from_bytes(blake2b(f"{parent.key if parent else 0} {tag} {label}".encode(), digest_size=8).digest(), signed=True)
        self.article, self.aside, self.wrapper = (parent.article, parent.aside, parent.wrapper) if parent else (False, False, False)
        if tag in ("", "html", "body"):
            return
        named = {k.lower(): v.strip("\"'") for k, v in ATTRIBUTE.findall(label)}
        words = [w.lower() for w in LABEL_WORD.findall(f"{named.get('class', '')} {named.get('id', '')}")]
        words = {w for before, w in zip(["", *words], words) if before not in NEGATED}
        role = named.get("role", "").lower()
        hidden = "hidden" in named or re.search(r"display\s*:\s*none", named.get("style", ""), re.I)
        header = tag == "header" or words == {"header"} or {"site", "header"} <= words or {"page", "header"} <= words
        if tag in ASIDE_TAGS or tag in CONTROLS or role in ASIDE_ROLES or hidden or (words & ASIDE_WORDS and tag != "main"):
            self.aside = True
        elif tag in ("article", "main") or role == "main" or named.get("itemprop") == "articleBody":
            self.article, self.wrapper = True, False
        elif tag == "form" or words & WRAPPER_WORDS or (header and not self.article):
            self.wrapper = True

    def child(self, tag: str, attributes: str) -> Node:
        label = " ".join(m[0] for m in ATTRIBUTE.finditer(attributes)) if attributes else ""
        found = self.children.get((tag, label))
        if found is None:
            found = self.children[tag, label] = Node(tag, label, self)
        return found


class Block(NamedTuple):
    """White space in ``text`` is single blanks; ``style`` lists the elements inside the block."""

    node: Node
    text: str
    style: str


def blocks(html: str, root: Node) -> Iterator[Block]:
    """All text blocks of a page in order.  ``root`` keeps the nodes of earlier pages."""
    stack, held, style = [root], [], []
    place = root
    at, end = 0, len(html)

    def flush():
        text = " ".join(unescape("".join(held)).split())
        found = Block(place, text, " ".join(style)) if text else None
        held.clear()
        style.clear()
        return found

    while at < end:
        mark = MARKUP.search(html, at)
        text = html[at:mark.start()] if mark else html[at:]
        if text:
            if not held:
                place = next(n for n in reversed(stack) if n.tag in BLOCKS or n is root)
            held.append(text)
        if not mark:
            break
        at = mark.end()
        closing, tag = mark[1], (mark[2] or "").lower()
        if not tag:
            continue
        if tag in BLOCKS:
            if found := flush():
                yield found
        elif tag in ("br", "td", "th"):
            held.append(" ") if held else None
        if closing:
            for k in range(len(stack) - 1, 0, -1):
                if stack[k].tag == tag:
                    del stack[k:]
                    break
                if tag not in BLOCKS and stack[k].tag in BLOCKS:
                    break
            continue
        if tag in SILENT:
            close = re.compile(f"</{tag}(?=[\\s/>]|\\Z)", re.I).search(html, at)
            at = close.start() if close else end
            continue
        ends, stops = ({"p"}, {"table", "button"}) if tag in BLOCKS and tag not in SIBLINGS else SIBLINGS.get(tag, ((), ()))
        for k in range(len(stack) - 1, 0, -1) if ends else ():
            if stack[k].tag in stops:
                break
            if stack[k].tag in ends:
                del stack[k:]
                break
        if tag not in BLOCKS:
            style.append(tag)
        if tag not in VOID:
            stack.append(stack[-1].child(tag, mark[3][:-1]))
    if found := flush():
        yield found

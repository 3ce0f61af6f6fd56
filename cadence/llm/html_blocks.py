"""Reads a web page as text blocks, each with the branch of containers that it stands in."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from html import unescape
from typing import NamedTuple

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?:(?P<raw>script|style|title|textarea|template|noscript|iframe|svg|math)\b[^>]*+>.*?(?:</(?P=raw)\s*>|\Z))"
    # A quote counts only where a value starts; a tag that the page cuts off ends with it.
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)(?:>|\Z)"
    r"|<[!?][^>]*+(?:>|\Z)", re.S | re.I)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

#: Elements that hold other blocks and so are the branches of a page.
CONTAINERS = frozenset("body div article section main header footer nav aside form table ul ol dl fieldset dialog details".split())
#: Elements that hold text and end a block where they start and end.
LEAVES = frozenset("p h1 h2 h3 h4 h5 h6 li tr td th dt dd pre blockquote figure figcaption address hr center summary "
                   "tbody thead tfoot caption legend option html head".split())
#: What an opening tag closes, if it is open in the same container.
CLOSED_BY_NEXT = {"li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th", "option": "option"}
#: Elements that are never the article, and those that mostly aren't.
FURNITURE_TAGS = frozenset("nav footer aside dialog head select button".split())
DOUBTFUL_TAGS = frozenset(["form"])
#: Whole values in class, id or role that say that an element isn't the article.
FURNITURE_NAMES = frozenset("ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments comment-list cookie "
                            "cookies cookie-banner cookie-notice disqus disqus_thread footer site-footer menu main-menu modal nav "
                            "navbar navigation newsletter notice popup promo related related-posts share share-buttons sharing "
                            "sidebar signup social social-share sponsored subscribe toolbar widget".split())
#: Elements that hold the article, whatever their class says; it often numbers the page, so it isn't part of their branch's name.
CONTENT_TAGS = frozenset("html body main article".split())
#: The branch of text that stands in no container.
ROOT = 0


class Block(NamedTuple):
    branch: int
    #: The outermost branch around the block that says it is furniture, and whether its element leaves no doubt.
    furniture: int | None
    certain: bool
    text: str


@lru_cache(1 << 16)
def branch_key(parent: int, name: str) -> int:
    """Key of the branch ``name`` in the branch ``parent``: a hash of all names from the root down."""
    return int.from_bytes(blake2b(f"{parent}/{name}".encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def read_blocks(html: str | None) -> Iterator[Block]:
    """Text blocks in page order: references decoded, white space inside made one space, empty ones left out.

    Unclosed and stray tags are tolerated. Elements of one name in the same
    container are one branch.
    """
    html = html or ""
    stack: list[tuple[str, int, int | None, bool, bool]] = [("", ROOT, None, False, False)]  # tag, branch, furniture, certain, in article
    parts: list[str] = []
    at = 0

    def block() -> Iterator[Block]:
        text = " ".join(unescape("".join(parts)).split())
        parts.clear()
        if text:
            yield Block(*stack[-1][1:4], text)

    for token in TOKEN.finditer(html):
        if token.start() > at:
            parts.append(html[at:token.start()])
        at = token.end()
        tag = (token["tag"] or "").lower()
        if tag == "br":
            parts.append(" ")
        if tag not in CONTAINERS and tag not in LEAVES:
            continue
        yield from block()
        if token["end"]:
            depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k][0] == tag), 0)
            if depth:
                del stack[depth:]
            continue
        if stack[-1][0] == "p":
            stack.pop()
        while stack[-1][0] and stack[-1][0] in CLOSED_BY_NEXT.get(tag, "").split():
            stack.pop()
        _, branch, furniture, certain, inside = stack[-1]
        names = [w for m in NAMES.finditer(token["attributes"]) for w in "".join(m.groups("")).lower().split()]
        sure = tag in FURNITURE_TAGS or tag == "header" and not inside
        named = sure or tag in DOUBTFUL_TAGS or tag not in CONTENT_TAGS and not FURNITURE_NAMES.isdisjoint(names)
        if tag in CONTAINERS or named:
            branch = branch_key(branch, tag if tag in CONTENT_TAGS else ".".join([tag, *names]))
        if named and furniture is None:
            furniture = branch
        if tag != "hr":
            stack.append((tag, branch, furniture, certain or sure, inside or tag in ("article", "main")))
    parts.append(html[at:])
    yield from block()

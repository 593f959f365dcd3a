"""Split a web page into text blocks, each with the containers it stands in."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

_TAG = re.compile(
    r"<!--.*?-->|<!\[CDATA\[.*?\]\]>|<[!?][^>]*>"
    r"|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<rest>(?:\"[^\"]*\"|'[^']*'|[^>\"'])*+)>"
    r"|<(?P<end2>/?)(?P<name2>[a-zA-Z][^\s/>]*)[^>]*>", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_WORD = re.compile(r"[a-z]+")
_SPACE = re.compile(r"\s+")

#: Elements whose text is not read as markup, or is never shown.
_OPAQUE = {"script", "style", "textarea", "title", "noscript", "iframe", "template", "svg", "object"}
#: Elements that hold other blocks.
_CONTAINERS = {"article", "aside", "blockquote", "body", "button", "dialog", "div", "dl", "fieldset", "footer",
               "form", "head", "header", "main", "menu", "nav", "ol", "section", "select", "table", "ul"}
#: Elements that begin and end a block without holding others.
_BREAKS = {"address", "caption", "center", "dd", "details", "dt", "figcaption", "figure", "h1", "h2", "h3", "h4",
           "h5", "h6", "hr", "html", "legend", "li", "option", "p", "pre", "summary", "tbody", "td", "tfoot", "th",
           "thead", "tr"}
#: Containers that never hold the main text, by element and by words of their class, id or role.
_ASIDE_TAGS = {"aside", "button", "dialog", "footer", "form", "head", "header", "menu", "nav", "select"}
_ASIDE_WORDS = {"ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment",
                "comments", "complementary", "consent", "contentinfo", "cookie", "cookies", "discussion", "disqus",
                "footer", "gdpr", "login", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice",
                "popup", "promo", "related", "replies", "search", "share", "sharing", "sidebar", "signup", "social",
                "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
#: Of these, the ones whose containers may hold more text than the article.
_TALK_WORDS = {"comment", "comments", "discussion", "disqus", "replies"}
#: A name with one of these, such as ``with-sidebar``, tells what a container has, not what it is.
_STATE_WORDS = {"closed", "disabled", "enabled", "has", "hide", "no", "open", "show", "with", "without"}


class Block(NamedTuple):
    """White space in ``text`` is squeezed and character references are decoded."""

    text: str
    path: str
    #: In a container that names itself as menu, notice, advert and so on.
    aside: bool
    #: In an article or main element.
    main: bool


@dataclass
class _Container:
    tag: str
    path: str
    main: bool
    parent: _Container | None
    #: Named as menu, notice, advert and so on, and whether it can still be a wrapper of the main text.
    aside: bool = False
    may_wrap: bool = False
    talk: bool = False
    #: The blocks inside, by number.
    start: int = 0
    end: int = 0
    #: In a container that is surely aside.
    surely: bool = False


def _opened(parent: _Container, tag: str, attributes: str, start: int) -> _Container:
    names = [n for found in _NAMES.findall(attributes) for n in "".join(found).lower().split()]
    words = [w for n in names for w in _WORD.findall(n)]
    telling = {w for n in names if _STATE_WORDS.isdisjoint(found := _WORD.findall(n)) for w in found}
    # An article may have a header of its own, which holds its title.
    by_tag = tag in _ASIDE_TAGS and not (tag == "header" and parent.main)
    aside = by_tag or (tag != "body" and not _ASIDE_WORDS.isdisjoint(telling))
    may_wrap = aside and (not by_tag or tag == "form")
    label = ".".join([tag, *words])
    return _Container(tag, f"{parent.path}/{label}", parent.main or tag in ("article", "main") or "main" in words,
                      parent, aside, may_wrap, not _TALK_WORDS.isdisjoint(telling), start, start,
                      parent.surely or (aside and not may_wrap))


def _drop_marks_of_wrappers(containers: list[_Container], sizes: list[int]) -> None:
    """Unmark containers that hold the article or, without one, most of the page's text.

    ``containers`` are in the order of their start tags.  ``sizes`` has the length of each
    block, and 0 for those that are surely aside.
    """
    upto = [0, *accumulate(sizes)]

    def size(c: _Container) -> int:
        return upto[c.end] - upto[c.start]

    articles: list[_Container] = []
    for c in containers:
        if c.tag == "article" and not c.surely and not (articles and c.start < articles[-1].end):
            articles.append(c)
    # Of several small articles, such as teasers, none is the page's own.
    largest = max(articles, key=size, default=None)
    article = largest if largest and 2 * size(largest) > sum(map(size, articles)) else None
    for c in containers:
        if c.may_wrap and not (c.talk and upto[c.start]):
            if article:
                wraps = c.start <= article.start and article.end <= c.end
            else:
                wraps = 2 * size(c) > upto[-1]
            c.aside = not wraps
        c.aside = c.aside or (c.parent is not None and c.parent.aside)


def read_blocks(page: str) -> list[Block]:
    """The text blocks of a page in order; unclosed and stray tags are tolerated."""
    found_blocks: list[tuple[str, _Container]] = []
    containers = [_Container("", "", False, None)]
    open_containers = containers[:]
    pieces: list[str] = []

    def close_block() -> None:
        if pieces:
            text = _SPACE.sub(" ", html.unescape("".join(pieces))).strip()
            pieces.clear()
            if text:
                found_blocks.append((text, open_containers[-1]))

    def close_containers(depth: int) -> None:
        for container in open_containers[depth:]:
            container.end = len(found_blocks)
        del open_containers[depth:]

    at = 0
    while found := _TAG.search(page, at):
        if found.start() > at:
            pieces.append(page[at:found.start()])
        at = found.end()
        tag = (found["name"] or found["name2"] or "").lower()
        ends = bool(found["end"] or found["end2"])
        if tag in _OPAQUE:
            if not ends and not found[0].endswith("/>"):
                close = re.compile(rf"</{tag}\b[^>]*>", re.I).search(page, at)
                at = close.end() if close else len(page)
        elif tag == "br":
            pieces.append(" ")
        elif tag in _BREAKS:
            close_block()
        elif tag in _CONTAINERS:
            close_block()
            if not ends:
                containers.append(_opened(open_containers[-1], tag, found["rest"] or "", len(found_blocks)))
                open_containers.append(containers[-1])
            else:
                for depth in range(len(open_containers) - 1, 0, -1):
                    if open_containers[depth].tag == tag:
                        close_containers(depth)
                        break
    pieces.append(page[at:])
    close_block()
    close_containers(0)
    _drop_marks_of_wrappers(containers, [0 if c.surely else len(text) for text, c in found_blocks])
    return [Block(text, c.path, c.aside, c.main) for text, c in found_blocks]

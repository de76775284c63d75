"""Cut HTML pages into their leaf blocks: runs of text between block-level tags."""

from __future__ import annotations

import re
from html import unescape
from typing import NamedTuple

#: Comments, elements whose content is never text of the page, tags, and other declarations.
#: Of these elements only ``<svg/>`` can close itself; HTML ignores the slash in the others.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg(?=[\s/>])[^>]*+(?<=/)>"
    r"|<(script|style|template|noscript|textarea|title|svg|iframe)(?=[\s/>])[^>]*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*\"|'[^']*')*+)>"
    r"|</?[a-z!?][^>]*+>",
    re.I | re.S,
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
NO_CONTENT = frozenset("area base col embed hr link meta param source track".split())
#: Elements that the next one of their group closes.
CLOSED_BY_NEXT = {"li": "li", "dt": "d", "dd": "d", "tr": "tr", "td": "td", "th": "td", "option": "option"}


class Block(NamedTuple):
    """Its text, and the tags around it from the outside in, each with its names as ``#name``."""

    path: tuple[str, ...]
    text: str


def page_blocks(html: str | None) -> list[Block]:
    """All blocks with text, in page order; references decoded, white space made single spaces."""
    html = html or ""
    blocks: list[Block] = []
    parts: list[str] = []
    tags: list[str] = []
    paths: list[tuple[str, ...]] = [()]
    at = 0

    def end_block() -> None:
        if parts:
            text = " ".join(unescape("".join(parts)).split())
            parts.clear()
            if text:
                blocks.append(Block(paths[-1], text))

    for found in MARKUP.finditer(html):
        if found.start() > at:
            parts.append(html[at : found.start()])
        at = found.end()
        _, closing, name, attributes = found.groups()
        if name is None:
            continue
        name = name.lower()
        if name in INLINE:
            if name == "br":
                parts.append(" ")
            continue
        end_block()
        if closing:
            if name in tags:
                last = len(tags) - 1 - tags[::-1].index(name)
                del tags[last:], paths[last + 1 :]
        elif name not in NO_CONTENT:
            group = CLOSED_BY_NEXT.get(name)
            if tags and (tags[-1] == "p" or group and CLOSED_BY_NEXT.get(tags[-1]) == group):
                del tags[-1], paths[-1]
            values = " ".join(filter(None, (v for m in NAMES.findall(attributes) for v in m)))
            names = re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", values).lower())
            tags.append(name)
            paths.append((*paths[-1], name, *("#" + n for n in names)))
    parts.append(html[at:])
    end_block()
    return blocks

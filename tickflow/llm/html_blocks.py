"""Text blocks of a web page, each with the path of elements around it."""

from __future__ import annotations

import html
import re

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(?P<raw>script|style|noscript|template|svg)\b.*?(?:</(?P=raw)\s*>|\Z)
    |<(?P<end>/?)(?P<tag>[a-z][a-z0-9]*)(?P<attributes>[^>"']*+(?:(?:"[^"]*"|'[^']*')[^>"']*+)*+)(?:>|\Z)
    |</?[a-z!?][^>]*(?:>|\Z)""", re.S | re.I | re.X)
_NAMES = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_NAME = re.compile(r"[a-z]+", re.I)
_SPACE = re.compile(r"[\x20\x09-\x0D]+")
_OTHER_SPACE = frozenset("\t\n\v\f\r")

# Elements that stay inside a line of text; all others separate blocks.
_INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby "
                    "s samp small span strike strong sub sup time tt u var wbr".split())
_EMPTY = frozenset("area base col embed hr img input link meta param source track wbr br".split())
# An open element of the first kind ends where one of the second begins.
_CLOSED_BY = {"p": frozenset("p div ul ol table h1 h2 h3 h4 h5 h6 section article aside nav header footer form blockquote pre "
                             "main figure hr dl".split()),
              "li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]),
              "td": frozenset(["td", "th", "tr"]), "th": frozenset(["td", "th", "tr"]), "tr": frozenset(["tr"]),
              "option": frozenset(["option"])}


def _own_names(attributes: str) -> list[str]:
    values = " ".join(a or b or c for a, b, c in _NAMES.findall(attributes))
    return ["." + name.lower() for name in _NAME.findall(values)]


def text_blocks(page: str) -> list[tuple[tuple[str, ...], str, float]]:
    """``(path, text, link share)`` of every block of text, in page order.

    The path names the elements around the block from the outside in, each
    followed by the words of its class, id, role and itemprop. Character
    references are decoded and white space is one blank. The link share is the
    part of the text inside links. Scripts, styles and comments have no blocks.
    """
    blocks, open_tags, names = [], [], []
    pieces: list[str] = []
    linked = in_link = 0

    def finish():
        nonlocal linked
        text = html.unescape("".join(pieces))
        if "  " in text or not _OTHER_SPACE.isdisjoint(text):
            text = _SPACE.sub(" ", text)
        text = text.strip(" ")
        if text:
            blocks.append((tuple(n for group in names for n in group), text, min(1.0, linked / len(text))))
        pieces.clear()
        linked = 0

    at = 0
    for match in _TOKEN.finditer(page):
        pieces.append(page[at:match.start()])
        linked += in_link * (match.start() - at)
        at = match.end()
        tag = (match["tag"] or "").lower()
        if not tag:
            continue
        if tag in _INLINE:
            in_link = int(not match["end"]) if tag == "a" else in_link
            if tag == "br":
                pieces.append(" ")
            continue
        finish()
        if match["end"]:
            if tag in open_tags:
                while open_tags.pop() != tag:
                    names.pop()
                names.pop()
            continue
        if open_tags and tag in _CLOSED_BY.get(open_tags[-1], ()):
            open_tags.pop()
            names.pop()
        if tag not in _EMPTY:
            open_tags.append(tag)
            names.append([tag, *_own_names(match["attributes"])] if match["attributes"] else [tag])
    pieces.append(page[at:])
    finish()
    return blocks

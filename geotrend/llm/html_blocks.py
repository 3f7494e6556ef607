"""Leaf text blocks of an HTML page, with the features of where they stand.

The page is read tag by tag, as browsers forgive it: missing end tags, stray ones and pages cut
short are fine.  Text between two block boundaries is one block; inline tags do not cut it.
The time a page takes grows with its length, whatever its markup.
"""

from __future__ import annotations

import html
import re
from collections import Counter

#: A comment, a declaration, or a tag: slash, name, attributes.  Quotes count only around a whole
#: value, and one that is never closed is an ordinary character.  What the page cuts off runs to its end.
TAG = re.compile(r"""
    <!--.*?(?:-->|\Z)
    | <(?:[!?]|/(?![a-zA-Z]))[^>]*+(?:>|\Z)
    | <(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*"|'[^']*'|[^\s>"'][^\s>]*+)|=)*+)(?:>|\Z)""", re.S | re.X)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Elements whose content is not text of the page.
RAW = {"script", "style", "template", "noscript", "title", "textarea", "svg", "select", "iframe", "object"}
#: Those that run to the end of the page when their end tag is missing; of the others only the tag is skipped.
UNENDED = {"script", "style", "title", "textarea", "iframe"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark",
          "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "img", "wbr"}


def blocks(page: str) -> list[tuple[str, list[str]]]:
    """(text, features) of every block that has text, in page order."""
    stack: list[tuple[str, list[str]]] = []
    opened: Counter[str] = Counter()  # features of the open elements
    endless: set[str] = set()  # elements without another end tag
    found: list[tuple[str, list[str]]] = []
    parts: list[str] = []
    linked = total = at = 0

    def flush() -> None:
        nonlocal linked, total
        text = "".join(parts)
        parts.clear()
        text = " ".join((html.unescape(text) if "&" in text else text).split())
        if text:
            found.append((text, _features(text, opened, linked / max(1, total))))
        linked = total = 0

    def close() -> str:
        name, words = stack.pop()
        for feature in _names(name, words):
            opened[feature] -= 1
            if not opened[feature]:
                del opened[feature]
        return name

    while at < len(page):
        tag = TAG.search(page, at)
        text = page[at:tag.start() if tag else len(page)]
        if text:
            parts.append(text)
            total += len(text)
            linked += len(text) * any(name == "a" for name, _ in stack[-4:])
        if not tag:
            break
        at = tag.end()
        if not tag[2]:
            continue
        name = tag[2].lower()
        if name not in INLINE:
            flush()
        if tag[1]:
            if f"in:{name}" in opened:
                while close() != name:
                    pass
        elif name in RAW:
            if name == "svg" and tag[3].endswith("/"):
                continue
            end = None if name in endless else re.compile(f"</{name}\\s*+>", re.I).search(page, at)
            if not end:
                endless.add(name)
            if end or name in UNENDED:
                at = end.end() if end else len(page)
        elif name not in VOID and not tag[3].endswith("/"):
            if name in ("p", "li") and stack and stack[-1][0] == name:
                close()
            words = [w for m in NAMES.finditer(tag[3]) for w in re.split(r"[\s_-]+", (m[1] or m[2] or m[3] or "").lower()) if w]
            stack.append((name, words))
            opened.update(_names(name, words))
    flush()
    return found


def _names(name: str, words: list[str]) -> list[str]:
    return [f"in:{name}", *(f"name:{word}" for word in words)]


def _features(text: str, opened: Counter[str], linked: float) -> list[str]:
    """Ancestors and their names, and what the text itself is like."""
    features = set(opened)
    words = text.count(" ") + 1
    features |= {f"words:{min(6, words.bit_length())}", f"linked:{round(linked * 2)}"}
    if text[-1] in ".!?…。":
        features.add("sentence")
    return sorted(features)

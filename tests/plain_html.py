"""Plain-Python page scanning with the standard library's HTML parser.

Used as an independent definition of the page jobs in tests: start tags are
located by the parser, attribute values are read from the raw start tag (no
entity decoding) and an anchor's text runs verbatim to the next ``</a>``.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

HREF = re.compile(r'\shref\s*=\s*"([^"]*)"', re.I)
SRC = re.compile(r'\ssrc\s*=\s*"([^"]*)"', re.I)
END_A = re.compile(r"</a\s*>", re.I)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())


class _Scan(HTMLParser):
    def __init__(self, html: str):
        super().__init__(convert_charrefs=False)
        self.html = html
        self.line_starts = [0]
        for m in re.finditer("\n", html):
            self.line_starts.append(m.end())
        self.stack: list[tuple[str, str | None]] = []
        self.tags: list[tuple[int, str, str, list[tuple[str, str | None]]]] = []

    def abs_pos(self) -> int:
        line, col = self.getpos()
        return self.line_starts[line - 1] + col

    def handle_starttag(self, tag, attrs):
        raw = self.get_starttag_text() or ""
        start = self.abs_pos()
        self.tags.append((start, tag, raw, list(self.stack)))
        if tag == "li" and self.stack and self.stack[-1][0] == "li":
            self.stack.pop()
        if tag not in VOID and not raw.rstrip(">").rstrip().endswith("/"):
            self.stack.append((tag, dict(attrs).get("id")))

    def handle_startendtag(self, tag, attrs):
        raw = self.get_starttag_text() or ""
        self.tags.append((self.abs_pos(), tag, raw, list(self.stack)))

    def handle_endtag(self, tag):
        for depth in range(len(self.stack) - 1, -1, -1):
            if self.stack[depth][0] == tag:
                del self.stack[depth:]
                return


def scan(html: str):
    p = _Scan(html)
    p.feed(html)
    p.close()
    return p.tags


def _anchor(html: str, start: int, raw: str):
    href = HREF.search(" " + raw[2:])
    end = END_A.search(html, start + len(raw))
    if href is None or end is None:
        return None
    return href.group(1), html[start + len(raw):end.start()]


def all_anchors(html: str) -> list[tuple[str, str]]:
    out = []
    for start, tag, raw, _ in scan(html):
        if tag == "a":
            a = _anchor(html, start, raw)
            if a is not None:
                out.append(a)
    return out


def region_anchors(html: str, ids: list[str]) -> list[tuple[str, str]]:
    """Anchors nested in elements with the given ids, by id order then document order."""
    found = []
    for start, tag, raw, stack in scan(html):
        if tag != "a":
            continue
        a = _anchor(html, start, raw)
        if a is None:
            continue
        inside = [i for _, i in stack if i in ids]
        if inside:
            found.append((ids.index(inside[-1]), start, a))
    return [a for _, _, a in sorted(found)]


def list_child_anchors(html: str, list_id: str) -> list[tuple[str, str]]:
    """Anchors that are direct children of an <li> directly inside element ``list_id``."""
    out = []
    for start, tag, raw, stack in scan(html):
        if tag == "a" and len(stack) >= 2 and stack[-1][0] == "li" and stack[-2][1] == list_id:
            a = _anchor(html, start, raw)
            if a is not None:
                out.append(a)
    return out


def video_sources(html: str) -> list[str]:
    out = []
    for _, tag, raw, _ in scan(html):
        if tag == "video":
            m = SRC.search(" " + raw[6:])
            if m:
                out.append(m.group(1))
    return out

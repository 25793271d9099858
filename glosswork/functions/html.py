"""HTML extraction columns.

Flat extraction (every anchor of a page, the ``src`` of every ``<video>``)
is done with Java regular expressions inside Spark. Extraction that depends
on element nesting (anchors inside an element with a given id, or direct
children of a list) uses a small tag-stack scanner that runs in Arrow
batches through a pandas UDF; callers filter to the page kinds that need it
first so that only those pages reach Python.
"""

from __future__ import annotations

import re
import sys
from bisect import bisect_left
from collections import Counter

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Attribute list of a start tag: quoted values may hold '>'.
_ATTRS = r"""(\s(?:[^>"']|"[^"]*+"|'[^']*+')*+)?"""
# An <a> start tag, with its inner text up to the next </a> captured in a
# look-ahead so that an anchor lacking its own end tag does not swallow the
# next anchor. Without any later </a> the anchor is not matched at all.
ANCHOR_RE = r"(?is)<a" + _ATTRS + r"/?>(?=(.*?)</a\s*>)"
HREF_RE = r'(?is)(?:^|\s)href\s*=\s*"([^"]*)"'
VIDEO_RE = r"(?is)<video" + _ATTRS + r"/?>"
SRC_RE = r'(?is)(?:^|\s)src\s*=\s*"([^"]*)"'

# Ship this module's code to the Python workers with the UDFs, so workers
# need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ANCHOR_TYPE = T.ArrayType(T.StructType([
    T.StructField("pos", T.IntegerType()),
    T.StructField("href", T.StringType()),
    T.StructField("text", T.StringType()),
]))


def anchors(html: Column) -> Column:
    """All ``<a>`` with a double-quoted href, in document order.

    Returns ``array<struct<pos int, href string, text string>>``; ``pos`` is
    the 0-based rank among anchors that carry an href. What follows the last
    end tag holds no whole anchor and is cut off first; otherwise each anchor
    there would search the rest of the page in vain.
    """
    html = F.regexp_extract(html, r"(?is)^.*</a\s*>", 0)
    attrs = F.regexp_extract_all(html, F.lit(ANCHOR_RE), 1)
    texts = F.regexp_extract_all(html, F.lit(ANCHOR_RE), 2)
    pairs = F.arrays_zip(attrs.alias("attrs"), texts.alias("text"))
    with_href = F.filter(pairs, lambda p: p["attrs"].rlike(HREF_RE))
    return F.transform(
        with_href,
        lambda p, i: F.struct(
            i.cast("int").alias("pos"),
            F.regexp_extract(p["attrs"], HREF_RE, 1).alias("href"),
            p["text"].alias("text"),
        ),
    )


def video_sources(html: Column) -> Column:
    """Double-quoted ``src`` values of the ``<video>`` start tags, in order.

    A ``<video>`` without its own ``src`` contributes nothing; nested
    ``<source>`` elements are not looked at.
    """
    attrs = F.regexp_extract_all(html, F.lit(VIDEO_RE), 1)
    with_src = F.filter(attrs, lambda a: a.rlike(SRC_RE))
    return F.transform(with_src, lambda a: F.regexp_extract(a, SRC_RE, 1))


# ---------------------------------------------------------------------------
# Nesting-aware extraction (pandas UDF)

_TAG = re.compile(r"""<(/?)([A-Za-z][A-Za-z0-9-]*)((?:[^>"']|"[^"]*"|'[^']*')*)>""")
_ID = re.compile(r"""(?:^|\s)id\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_HREF = re.compile(HREF_RE[5:], re.I | re.S)
_END_A = re.compile(r"</a\s*>", re.I)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())


def _attr_id(attrs: str) -> str | None:
    m = _ID.search(attrs)
    if not m:
        return None
    return next(g for g in m.groups() if g is not None)


def scan_anchors(html: str | None, ids: tuple[str, ...], list_children: bool) -> list[dict]:
    """Anchors of the elements whose id is in ``ids``.

    ``list_children=False``: every ``<a href="...">`` nested anywhere inside
    such an element, ordered by the position of the id in ``ids``, then by
    document order. ``list_children=True``: only ``<a>`` that are direct
    children of an ``<li>`` that is itself a direct child of the element.
    Anchors need a later ``</a>``; the text is everything up to it, verbatim.
    """
    if html is None:
        return []
    rank = {v: k for k, v in enumerate(ids)}
    ends = [m.start() for m in _END_A.finditer(html)]
    # Open elements: name, id, and the rank of the innermost element around or at it that has one.
    stack: list[tuple[str, str | None, int | None]] = []
    n_open: Counter[str] = Counter()
    found: list[tuple[int, int, str, str]] = []
    for m in _TAG.finditer(html):
        closing, name, attrs = m.group(1), m.group(2).lower(), m.group(3)
        if closing:
            while n_open[name]:
                top = stack.pop()[0]
                n_open[top] -= 1
                if top == name:
                    break
            continue
        if name == "li" and stack and stack[-1][0] == "li":
            n_open[stack.pop()[0]] -= 1
        if name == "a":
            href = _HREF.search(attrs)
            end = bisect_left(ends, m.end())
            if href is not None and end < len(ends):
                if list_children:
                    in_item = len(stack) >= 2 and stack[-1][0] == "li"
                    container = rank.get(stack[-2][1]) if in_item else None
                else:
                    container = stack[-1][2] if stack else None
                if container is not None:
                    found.append((container, m.start(), href.group(1), html[m.end():ends[end]]))
        if name not in _VOID and not attrs.rstrip().endswith("/"):
            own = _attr_id(attrs)
            stack.append((name, own, rank.get(own, stack[-1][2] if stack else None)))
            n_open[name] += 1
    found.sort(key=lambda f: (f[0], f[1]))
    return [{"pos": i, "href": f[2], "text": f[3]} for i, f in enumerate(found)]


def region_anchors(html: Column, ids: tuple[str, ...], list_children: bool = False) -> Column:
    """Column form of :func:`scan_anchors`, evaluated in Arrow batches."""

    @F.pandas_udf(ANCHOR_TYPE)
    def _scan(pages: pd.Series) -> pd.Series:
        return pages.map(lambda h: scan_anchors(h, ids, list_children))

    # Marked non-deterministic so that the optimizer never splits the call
    # (for example when pruning struct fields), which would scan each page twice.
    return _scan.asNondeterministic()(html)

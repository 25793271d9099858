"""Page-graph jobs against a sequential plain-Python crawl."""

from __future__ import annotations

import os
from collections import deque

import pytest

from glosswork.plans import site
from plain import fold
from plain_html import list_child_anchors, region_anchors, video_sources
from test_pages_plain import label, latest_good

from compare import diff, rows_of, spark_rows

ROOT = "https://signs.example.org"
FOLDERS = ["odd", "sf0.001", "sf0.01"]


@pytest.fixture(params=FOLDERS)
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def check(df, expected):
    got = spark_rows(df)
    want = rows_of(expected, df.columns)
    assert got == want, diff(got, want)


class Site:
    def __init__(self, folder):
        self.good = {p["url"]: p for p in latest_good(folder, lambda u: True)}

    def categories(self):
        out = []
        for url in sorted(u for u in self.good if u.endswith("/sign-categories/")):
            seen = set()
            for pos, (h, t) in enumerate(list_child_anchors(self.good[url]["html"], "categories")):
                g = fold(t).lower()
                if g not in seen:
                    seen.add(g)
                    out.append((url, pos, g, h))
        return out

    def links(self, url):
        """(signs, next_url, no_newline_hrefs) of a fetched category page, else None."""
        p = self.good.get(url)
        if p is None or "/sign-category/" not in url:
            return None
        signs, nexts, plain = [], None, []
        base = url.split("#")[0].split("?")[0]
        for h, t in region_anchors(p["html"], ["search-row"]):
            g, k = label(t)
            if k == "next-page":
                nexts = base + h
            else:
                signs.append((h, g, k))
            if "\n" not in t:
                plain.append(h)
        return signs, nexts, plain


def test_page_link_edges(spark, folder):
    s = Site(folder)
    edges = {(u, ROOT + h, "category") for u, _, _, h in s.categories()}
    for url in s.good:
        got = s.links(url)
        if got:
            edges |= {(url, ROOT + h, "theme") for h, _, _ in got[0]}
            if got[1]:
                edges.add((url, got[1], "next"))
    check(site.page_link_edges(spark, folder), [dict(zip(("src", "dst", "kind"), e)) for e in edges])


def test_reachable_pages(spark, folder):
    s = Site(folder)
    adj = {}
    for u, _, _, h in s.categories():
        adj.setdefault(u, set()).add(ROOT + h)
    for url in s.good:
        got = s.links(url)
        if got:
            adj.setdefault(url, set()).update(ROOT + h for h, _, _ in got[0])
            if got[1]:
                adj[url].add(got[1])
    depth = {u: 0 for u in s.good if u.endswith("/sign-categories/")}
    queue = deque(depth)
    while queue:
        u = queue.popleft()
        for v in adj.get(u, ()):
            if v not in depth:
                depth[v] = depth[u] + 1
                queue.append(v)
    want = [{"url": u, "depth": d, "fetched": u in s.good} for u, d in depth.items()]
    check(site.reachable_pages(spark, folder), want)


def region_anchors_with_newline(s, url):
    return [h for h, t in region_anchors(s.good[url]["html"], ["search-row"]) if "\n" in t]


def test_category_page_chains(spark, folder):
    s = Site(folder)
    want = []
    for start in s.good:
        if "/sign-category/" not in start or "?" in start:
            continue
        seen, n_signs, last, cur = set(), 0, None, start
        while cur not in seen and s.good.get(cur) is not None:
            seen.add(cur)
            signs, _, plain = s.links(cur)
            n_signs += sum(1 for _ in region_anchors_with_newline(s, cur))
            last = cur
            if not plain:
                break
            cur = start + plain[-1]
        want.append({"category_url": start, "n_pages": len(seen), "n_signs": n_signs, "last_url": last})
    check(site.category_page_chains(spark, folder), want)


def plain_crawl(folder):
    s = Site(folder)
    followed, rows = set(), {}
    for index_url, _, cat, href in s.categories():
        cur, chain = ROOT + href, set()
        while cur is not None and cur not in chain:
            chain.add(cur)
            got = s.links(cur)
            if got is None:
                break
            for h, g, k in got[0]:
                rows.setdefault((index_url, cat, h), (g, k))
            nxt = got[1]
            if nxt is None or nxt in followed:
                break
            followed.add(nxt)
            cur = nxt
    out = []
    for (index_url, cat, h), (g, k) in rows.items():
        page = s.good.get(ROOT + h)
        out.append({"index_url": index_url, "categorie": cat, "href": h, "gloss": g,
                    "grammar_categorie": k, "videos": video_sources(page["html"]) if page else []})
    return out


def test_sign_site_crawl(spark, folder):
    check(site.sign_site_crawl(spark, folder), plain_crawl(folder))


def test_category_backup_files(spark, folder):
    counts = {}
    for r in plain_crawl(folder):
        counts[r["categorie"]] = counts.get(r["categorie"], 0) + 1
    want = [{"categorie": c, "file_name": c.replace(" ", "-") + ".txt", "n_lines": n}
            for c, n in counts.items()]
    check(site.category_backup_files(spark, folder), want)


def test_backups_read_back_into_clean_records(spark, data_root, scratch_dir):
    from glosswork.operators import records as R
    from glosswork.sources.files import read_backup_lines
    folder = os.path.join(data_root, "sf0.001")
    records = site.sign_site_crawl(spark, folder, out_dir=scratch_dir)
    clean = R.clean_records(read_backup_lines(spark, scratch_dir))
    got = sorted((r.categorie, r.href, r.text, r.grammar_categorie) for r in clean.collect())
    # Pages with two videos give list lines, which cleaning sets aside.
    want = sorted((r.categorie.replace(" ", "-"), r.href, r.gloss, r.grammar_categorie)
                  for r in records.collect() if len(r.videos) <= 1)
    assert got == want
    assert clean.where("video is null").count() == 0

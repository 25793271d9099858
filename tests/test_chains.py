"""Chains of category pages: stored walks, stops and resumed runs, against plain loops."""

from __future__ import annotations

import os

import pytest

from glosswork.operators import chains as C
from glosswork.plans import site

from compare import diff, rows_of, spark_rows
from test_graph_plain import Site, region_anchors_with_newline

FOLDERS = ["odd", "sf0.001"]


def plain_walk(start, next_href, fetched):
    """Pages in the order visited, and the page after the last one, if it may be visited."""
    walk, cur = [], start
    while cur in fetched and cur not in walk:
        walk.append(cur)
        if next_href.get(cur) is None:
            break
        cur = start + next_href[cur]
    return walk


@pytest.mark.parametrize("name", FOLDERS)
@pytest.mark.parametrize("r", [1, 2, 1000])
def test_crawl_stop_report(spark, data_root, name, r):
    folder = os.path.join(data_root, name)
    s = Site(folder)
    pages = {u for u in s.good if "/sign-category/" in u}
    hrefs = {u: (s.links(u)[2] or [None])[-1] for u in pages}
    want = []
    for start in (u for u in pages if "?" not in u):
        walk = plain_walk(start, hrefs, pages)
        signs = {h for u in walk[:r] for h in region_anchors_with_newline(s, u)}
        want.append({"category_url": start, "n_pages": min(r, len(walk)), "n_signs": len(signs), "done": len(walk) <= r,
                     "next_url": walk[r] if len(walk) > r else None})
    report = site.crawl_stop_report(spark, folder, r)
    got = spark_rows(report)
    assert got == rows_of(want, report.columns), diff(got, rows_of(want, report.columns))


ROOT = "https://x/sign-category/"
#: Last next-page link of each page: a long chain, a cycle, one into itself, a missing page, and a start inside another's URL.
LINKS = ({ROOT + "a/" + (f"?p={i}" if i else ""): f"?p={i + 1}" for i in range(37)} | {ROOT + "a/?p=37": None}
         | {ROOT + "b/": "?p=1", ROOT + "b/?p=1": "?p=2", ROOT + "b/?p=2": "?p=1", ROOT + "c/": "?p=9", ROOT + "d/": "?p=1", ROOT + "d/?p=1": "?p=1"}
         | {ROOT + "a/b/": "?p=1", ROOT + "a/b/?p=1": None, ROOT + "e/": "f/", ROOT + "e/f/": "?p=2", ROOT + "e/?p=2": None})


@pytest.fixture(scope="module")
def chains(spark):
    rows = [(i, url, 200, f'<div id="search-row"><a href="/w/{i}">\n g\n\n T\n</a>' + (f'<a href="{href}">&gt;</a>' if href else "") + "</div>")
            for i, (url, href) in enumerate(LINKS.items())]
    pages = spark.createDataFrame(rows, "page_id long, url string, status int, html string").selectExpr("*", "timestamp'2024-01-01' AS fetched_at")
    return C.materialize(C.chain_pages(pages), "chains"), pages


def test_chains_end_at_repeats(chains):
    want = {s: plain_walk(s, LINKS, LINKS) for s in LINKS if "?" not in s}
    got = {r.category_url: (r.n_pages, r.n_signs, r.last_url) for r in C.category_page_chains(chains[1]).collect()}
    assert got == {s: (len(w), len(w), w[-1]) for s, w in want.items()}


def test_a_stopped_walk_repeats_nothing(spark, chains, scratch_dir):
    table, want = chains[0], {(s, i, u) for s in LINKS if "?" not in s for i, u in enumerate(plain_walk(s, LINKS, LINKS))}

    def rows(df):
        return sorted((r.category_url, r.step, r.url) for r in df.collect())

    for most in (1, 3, 4, 20):
        got = rows(C.walk_chains(table, scratch_dir, most))
        assert got == sorted(w for w in want if w[1] < most)
    # A round that broke off before it was recorded leaves pages that don't count.
    C.visited_pages(spark, scratch_dir).limit(3).write.parquet(f"{scratch_dir}/pages/attempt=broken")
    assert rows(C.visited_pages(spark, scratch_dir)) == got
    assert rows(C.walk_chains(table, scratch_dir)) == sorted(want)
    attempts = len(os.listdir(f"{scratch_dir}/pages"))
    assert rows(C.walk_chains(table, scratch_dir)) == sorted(want) and len(os.listdir(f"{scratch_dir}/pages")) == attempts

"""Page and vocabulary jobs against plain-Python definitions."""

from __future__ import annotations

import json
import os

import pyarrow.parquet as pq
import pytest

from glosswork.plans import site
from plain import fold, headword_trim, tokens, url_gloss
from plain_html import all_anchors, list_child_anchors, region_anchors, video_sources

from compare import diff, rows_of, spark_rows

ROOT = "https://signs.example.org"
FOLDERS = ["odd", "sf0.001", "sf0.01"]


@pytest.fixture(params=FOLDERS)
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def check(df, expected: list[dict]):
    got = spark_rows(df)
    want = rows_of(expected, df.columns)
    assert got == want, diff(got, want)


def pages(folder, table="site_pages"):
    return pq.read_table(os.path.join(folder, f"{table}.parquet")).to_pylist()


def latest_good(folder, keep):
    best = {}
    for p in pages(folder):
        if p["status"] == 200 and p["html"] is not None and keep(p["url"]):
            k = (p["fetched_at"], p["page_id"])
            if p["url"] not in best or k > best[p["url"]][0]:
                best[p["url"]] = (k, p)
    return [v[1] for v in best.values()]


def label(text):
    if "\n" not in text:
        return text, "next-page"
    pieces = text.split("\n")
    if len(pieces) == 5:
        return pieces[1].split(" ")[-1], pieces[3].split(" ")[-1]
    return text, "unknow"


def test_page_anchors(spark, folder):
    want = [{"page_id": p["page_id"], "pos": i, "href": h, "text": t}
            for p in pages(folder) if p["html"] is not None
            for i, (h, t) in enumerate(all_anchors(p["html"]))]
    check(site.page_anchors(spark, folder), want)


def category_candidates(folder):
    for p in latest_good(folder, lambda u: u.endswith("/sign-categories/")):
        first = {}
        for i, (h, t) in enumerate(list_child_anchors(p["html"], "categories")):
            g = fold(t).lower()
            first.setdefault(g, i)
            yield {"page_id": p["page_id"], "url": p["url"], "pos": i, "href": h, "gloss": g,
                   "kept_pos": first[g]}


def test_category_links(spark, folder):
    want = [c for c in category_candidates(folder) if c["pos"] == c["kept_pos"]]
    check(site.category_links(spark, folder), want)


def test_dropped_category_links(spark, folder):
    want = [c for c in category_candidates(folder) if c["pos"] != c["kept_pos"]]
    check(site.dropped_category_links(spark, folder), want)


def sign_list(folder):
    for p in latest_good(folder, lambda u: "/sign-category/" in u):
        for i, (h, t) in enumerate(region_anchors(p["html"], ["search-row"])):
            g, k = label(t)
            yield {"page_id": p["page_id"], "page_url": p["url"], "pos": i, "href": h, "text": t,
                   "gloss": g, "grammar_categorie": k}


def test_label_cells(spark, folder):
    check(site.label_cells(spark, folder), list(sign_list(folder)))


def test_theme_links(spark, folder):
    rows = list(sign_list(folder))
    last_next = {}
    for r in rows:
        if r["grammar_categorie"] == "next-page":
            last_next[r["page_id"]] = max(last_next.get(r["page_id"], -1), r["pos"])
    want = []
    for r in rows:
        theme = r["grammar_categorie"] != "next-page"
        if theme or last_next[r["page_id"]] == r["pos"]:
            base = ROOT if theme else r["page_url"].split("#")[0].split("?")[0]
            want.append(dict(r, is_theme=theme, url=base + r["href"]))
    check(site.theme_links(spark, folder), want)


def test_crawl_gloss_repair(spark, folder):
    want = []
    for r in sign_list(folder):
        if "\n" in r["text"]:
            pieces = r["text"].split("\n")
            want.append(dict(r, label_gloss=pieces[1].split(" ")[-1] if len(pieces) == 5 else None,
                             url_gloss=url_gloss(r["href"])))
    check(site.crawl_gloss_repair(spark, folder), want)


def test_sign_category_spread(spark, folder):
    cats, links = {}, {}
    for r in sign_list(folder):
        if "\n" in r["text"]:
            url = ROOT + r["href"]
            cats.setdefault(url, set()).add(r["page_url"].split("#")[0].split("?")[0])
            links[url] = links.get(url, 0) + 1
    want = [{"url": u, "n_categories": len(c), "n_links": links[u]} for u, c in cats.items()]
    check(site.sign_category_spread(spark, folder), want)


def test_sign_page_videos(spark, folder):
    want = []
    for p in latest_good(folder, lambda u: "/word/" in u):
        v = video_sources(p["html"])
        want.append({"url": p["url"], "page_id": p["page_id"], "videos": v,
                     "video": json.dumps(v) if v else "no-video"})
    check(site.sign_page_videos(spark, folder), want)


HEAD_IDS = ["cat"] + [f"cat{k}" for k in range(2, 13)]


def plain_headwords(folder):
    for p in pages(folder, "lexicon_pages"):
        for i, (h, t) in enumerate(region_anchors(p["html"], HEAD_IDS)):
            yield {"page_id": p["page_id"], "pos": i, "href": h,
                   "text": headword_trim(fold(t).lower())}


def plain_tokens(folder):
    return [{"page_id": h["page_id"], "pos": h["pos"], "tok_no": k, "token": t}
            for h in plain_headwords(folder) for k, t in enumerate(tokens(h["text"]))]


def plain_words(folder):
    return {t["value"] for t in pages(folder, "suggest_terms") if t["value"] is not None}


def plain_lookup(folder, skip=frozenset()):
    toks = {t["token"] for t in plain_tokens(folder)} - set(skip)
    words = plain_words(folder)
    return [{"token": t, "value": w} for t in toks if t for w in words if w.startswith(t)]


def test_unclosed_anchors_take_linear_time(spark):
    """Pages of anchors that never end are read in time that grows with their length, not its square."""
    import time

    from pyspark.sql import functions as F

    from glosswork.functions.html import anchors, scan_anchors

    start = time.time()
    page = '<div id="x"><a href="u">one</a>' + '<a href="u">' * 100_000 + "</p>" * 100_000
    assert scan_anchors(page, ("x",), False) == [{"pos": 0, "href": "u", "text": "one"}]
    table = spark.createDataFrame([(page,)], "html string")
    assert [(a.pos, a.href, a.text) for a in table.select(anchors(F.col("html")).alias("a")).first().a] == [(0, "u", "one")]
    assert time.time() - start < 20

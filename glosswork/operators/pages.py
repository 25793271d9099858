"""Operators over crawled pages ``(page_id, url, fetched_at, status, html)``.

Per-page link lists are kept as arrays inside the page row for as long as
possible: first-wins de-duplication and next-page selection only ever look
at one page, so doing them with higher-order functions on the array avoids
a shuffle that an exploded ``Window`` would need.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glosswork.functions.html import anchors, region_anchors, video_sources
from glosswork.functions.text import (NEXT_PAGE, NO_VIDEO, SITE_ROOT, fold_lower,
                                      label_cell, label_gloss, strip_query, url_gloss)

INDEX_SUFFIX = "/sign-categories/"
CATEGORY_MARK = "/sign-category/"
SIGN_MARK = "/word/"
CATEGORY_LIST_ID = "categories"
SIGN_LIST_ID = "search-row"


def good_fetches(pages: DataFrame) -> DataFrame:
    """Fetches that succeeded: status 200 with a page body."""
    return pages.where((F.col("status") == 200) & F.col("html").isNotNull())


def latest_by_url(fetches: DataFrame) -> DataFrame:
    """One row per URL: the latest of the given fetches (ties: larger page_id).

    ``row_number() = 1`` lets Spark insert a map-side group limit before the
    shuffle, so a URL fetched many times sends one row per map task.
    """
    w = Window.partitionBy("url").orderBy(F.col("fetched_at").desc(), F.col("page_id").desc())
    return fetches.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def latest_good_fetch(pages: DataFrame) -> DataFrame:
    """One row per URL: its latest successful fetch (ties: larger page_id)."""
    return latest_by_url(good_fetches(pages))


def index_pages(pages: DataFrame) -> DataFrame:
    return latest_good_fetch(pages.where(F.col("url").endswith(INDEX_SUFFIX)))


def latest_links(pages: DataFrame, links: Column) -> DataFrame:
    """Latest successful fetch per URL with its ``links`` as ``raw``.

    Links are taken from each fetch before the latest one is chosen, so the
    shuffle moves short lists instead of page bodies.
    """
    fetches = good_fetches(pages).select("page_id", "url", "fetched_at", links.alias("raw"))
    return latest_by_url(fetches).drop("fetched_at")


def page_anchors(pages: DataFrame) -> DataFrame:
    """Every anchor with an href of every fetched page, in document order."""
    return (pages.where(F.col("html").isNotNull())
            .select("page_id", F.explode(anchors(F.col("html"))).alias("a"))
            .select("page_id", "a.pos", "a.href", "a.text"))


# ---------------------------------------------------------------------------
# Category index pages


def _first_wins(links: DataFrame) -> DataFrame:
    """Mark each link with the position of the page's first link of equal gloss."""
    same = Window.partitionBy("page_id", "url", "gloss")
    return links.withColumn("kept_pos", F.when(F.col("gloss").isNotNull(), F.min("pos").over(same)))


def category_candidates(pages: DataFrame) -> DataFrame:
    """Index pages with their category links marked by first-wins rank.

    Candidates are the ``<a>`` direct children of the ``<li>`` children of
    the ``categories`` list; gloss is the text folded to ASCII, lower-cased.
    """
    idx = latest_links(pages.where(F.col("url").endswith(INDEX_SUFFIX)),
                       region_anchors(F.col("html"), (CATEGORY_LIST_ID,), list_children=True))
    links = F.transform(
        F.col("raw"),
        lambda a: F.struct(a["pos"].alias("pos"), a["href"].alias("href"),
                           fold_lower(a["text"]).alias("gloss")))
    return _first_wins(idx.select("page_id", "url", F.explode(links).alias("c"))
                       .select("page_id", "url", "c.pos", "c.href", "c.gloss"))


def category_links(pages: DataFrame) -> DataFrame:
    """Category links of each index page, de-duplicated first-wins by gloss."""
    return (category_candidates(pages).where(F.col("pos") == F.col("kept_pos"))
            .select("page_id", "url", "pos", "href", "gloss"))


def dropped_category_links(pages: DataFrame) -> DataFrame:
    """Category links dropped because an earlier link folds to the same text."""
    return (category_candidates(pages).where(F.col("pos") != F.col("kept_pos"))
            .select("page_id", "pos", "href", "gloss", "kept_pos"))


# ---------------------------------------------------------------------------
# Category pages


def category_page_links(pages: DataFrame) -> DataFrame:
    """Category pages with the parsed ``search-row`` anchors as an array.

    Each element is ``struct(pos, href, text, gloss, grammar_categorie)``.
    """
    cat = latest_links(pages.where(F.col("url").contains(CATEGORY_MARK)),
                       region_anchors(F.col("html"), (SIGN_LIST_ID,)))
    links = F.transform(
        F.col("raw"),
        lambda a: F.struct(a["pos"].alias("pos"), a["href"].alias("href"), a["text"].alias("text"),
                           label_cell(a["text"]).alias("cell")))
    return cat.select("page_id", "url", links.alias("links"))


def label_cells(pages: DataFrame) -> DataFrame:
    """One row per sign-list anchor: gloss and grammar category, or next-page."""
    return (category_page_links(pages)
            .select("page_id", F.explode("links").alias("a"))
            .select("page_id", "a.pos", "a.href", "a.cell.gloss", "a.cell.grammar_categorie"))


def _kept_themes(links: Column) -> Column:
    """Sign links in order plus only the last next-page link."""
    def is_next(a: Column) -> Column:
        return a["cell"]["grammar_categorie"] == NEXT_PAGE

    last_next = F.array_max(F.transform(F.filter(links, is_next), lambda a: a["pos"]))
    return F.filter(links, lambda a: ~is_next(a) | (a["pos"] == last_next))


def theme_links_wide(pages: DataFrame, root: str = SITE_ROOT) -> DataFrame:
    """Category pages with their kept links, resolved, as an array column."""
    def resolve(a: Column) -> Column:
        theme = a["cell"]["grammar_categorie"] != NEXT_PAGE
        return F.struct(
            a["pos"].alias("pos"), a["href"].alias("href"), a["text"].alias("text"),
            a["cell"]["gloss"].alias("gloss"),
            a["cell"]["grammar_categorie"].alias("grammar_categorie"),
            theme.alias("is_theme"),
            F.when(theme, F.concat(F.lit(root), a["href"]))
             .otherwise(F.concat(strip_query(F.col("url")), a["href"])).alias("url"))
    return category_page_links(pages).select(
        "page_id", "url", F.transform(_kept_themes(F.col("links")), resolve).alias("themes"))


def theme_links(pages: DataFrame, root: str = SITE_ROOT) -> DataFrame:
    """Per category page, its sign links plus the last next-page link."""
    return (theme_links_wide(pages, root)
            .select("page_id", F.explode("themes").alias("t"))
            .select("page_id", "t.pos", "t.href", "t.gloss", "t.grammar_categorie",
                    "t.is_theme", "t.url"))


def sign_links(pages: DataFrame, root: str = SITE_ROOT) -> DataFrame:
    """Sign links (anchor text with a newline) of every category page."""
    return (category_page_links(pages)
            .select("page_id", F.col("url").alias("page_url"), F.explode("links").alias("a"))
            .where(F.col("a.text").contains("\n"))
            .select("page_id", "page_url", "a.pos", "a.href", "a.text",
                    F.concat(F.lit(root), F.col("a.href")).alias("url")))


def crawl_gloss_repair(pages: DataFrame, root: str = SITE_ROOT) -> DataFrame:
    """Label-cell gloss of each sign link beside the gloss in its URL."""
    return sign_links(pages, root).select(
        "page_id", "pos", "href", label_gloss(F.col("text")).alias("label_gloss"),
        url_gloss(F.col("href")).alias("url_gloss"))


def sign_category_spread(pages: DataFrame, root: str = SITE_ROOT) -> DataFrame:
    """How many distinct categories list each sign page, and how often."""
    return (sign_links(pages, root)
            .groupBy("url")
            .agg(F.count_distinct(strip_query(F.col("page_url"))).alias("n_categories"),
                 F.count(F.lit(1)).alias("n_links")))


# ---------------------------------------------------------------------------
# Sign pages


def video_list_json(videos: Column) -> Column:
    """JSON text of a list of strings, written as ``["a", "b"]``."""
    items = F.transform(videos, lambda v: F.regexp_replace(F.to_json(F.array(v)), r"^\[|\]$", ""))
    return F.concat(F.lit("["), F.array_join(items, ", "), F.lit("]"))


def sign_page_videos(pages: DataFrame) -> DataFrame:
    """Media URLs of each sign page, or the no-video sentinel.

    The media list is extracted from each fetch before the latest fetch per
    URL is chosen, so the shuffle moves short lists instead of page bodies.
    """
    fetches = good_fetches(pages.where(F.col("url").contains(SIGN_MARK))).select(
        "url", "page_id", "fetched_at", video_sources(F.col("html")).alias("videos"))
    return (latest_by_url(fetches).select("url", "page_id", "videos")
            .withColumn("video", F.when(F.size("videos") == 0, F.lit(NO_VIDEO))
                        .otherwise(video_list_json(F.col("videos")))))


# ---------------------------------------------------------------------------
# Fetch bookkeeping


def crawl_failures(pages: DataFrame) -> DataFrame:
    """URLs that never fetched successfully, with their last status."""
    ok = (F.col("status") == 200) & F.col("html").isNotNull()
    return (pages.groupBy("url")
            .agg(F.count(F.lit(1)).alias("n_fetches"),
                 F.max_by("status", F.struct("fetched_at", "page_id")).alias("last_status"),
                 F.bool_or(ok).alias("ok"))
            .where(~F.col("ok"))
            .select("url", "n_fetches", "last_status"))


STORE_COLUMNS = ("url", "page_id", "fetched_at", "html")


def latest_page_store(pages: DataFrame) -> DataFrame:
    """Page store: the latest successful fetch of every URL."""
    return latest_good_fetch(pages).select(*STORE_COLUMNS)


def merge_page_store(store: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert a batch of fetches into a store; order- and repeat-insensitive.

    The result depends only on the union of the rows, so merging batches in
    any order, or the same batch twice, gives the same store.
    """
    fresh = latest_page_store(batch)
    both = store.select(*STORE_COLUMNS).unionByName(fresh)
    w = Window.partitionBy("url").orderBy(F.col("fetched_at").desc(), F.col("page_id").desc())
    return (both.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn"))

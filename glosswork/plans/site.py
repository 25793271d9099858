"""Jobs over the crawled sign-dictionary site (``site_pages``)."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glosswork.functions.text import SITE_ROOT, category_from_file, url_gloss
from glosswork.operators import chains as C
from glosswork.operators import graph as G
from glosswork.operators import pages as P
from glosswork.operators.changes import sign_changes
from glosswork.operators.labels import dense_index, file_label
from glosswork.operators.records import parse_lines, repair_grammar
from glosswork.plans import records
from glosswork.session import materialize, scratch_path
from glosswork.sources.tables import sign_records, site_pages
from glosswork.sources.writers import write_csv


def page_anchors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every anchor with an href of every fetch, in document order."""
    return P.page_anchors(site_pages(spark, base_dir))


def category_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Folded, first-wins category links of the category index pages."""
    return P.category_links(site_pages(spark, base_dir))


def dropped_category_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Category links dropped as repeats of an earlier folded text."""
    return P.dropped_category_links(site_pages(spark, base_dir))


def label_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gloss and grammar category parsed from every sign-list anchor."""
    return P.label_cells(site_pages(spark, base_dir))


def theme_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sign links plus the last next-page link of every category page."""
    return P.theme_links(site_pages(spark, base_dir))


def sign_page_videos(spark: SparkSession, base_dir: str) -> DataFrame:
    """Media URLs of each sign page, or the no-video sentinel."""
    return P.sign_page_videos(site_pages(spark, base_dir))


def crawl_failures(spark: SparkSession, base_dir: str) -> DataFrame:
    """URLs that never fetched successfully, by last status."""
    return P.crawl_failures(site_pages(spark, base_dir))


def latest_page_store(spark: SparkSession, base_dir: str, store_dir: str | None = None,
                      out_dir: str | None = None) -> DataFrame:
    """The page store after upserting every fetch.

    With ``store_dir`` the fetches are merged into the existing store table
    there (one row per URL); with ``out_dir`` the merged store is written
    there, ready to be the next run's ``store_dir``. Merging the same fetches
    again changes nothing.
    """
    fetches = site_pages(spark, base_dir)
    if store_dir is None:
        store = P.latest_page_store(fetches)
    else:
        store = P.merge_page_store(spark.read.parquet(store_dir), fetches)
    if out_dir is not None:
        store.write.mode("error").parquet(out_dir)
        store = spark.read.parquet(out_dir)
    return store


def crawl_gloss_repair(spark: SparkSession, base_dir: str) -> DataFrame:
    """Label-cell gloss beside the URL gloss for every sign link."""
    return P.crawl_gloss_repair(site_pages(spark, base_dir))


def sign_category_spread(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of distinct categories that list each sign page."""
    return P.sign_category_spread(site_pages(spark, base_dir))


def page_link_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Directed edges between page URLs as the crawl follows them."""
    return G.page_link_edges(site_pages(spark, base_dir))


def reachable_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Breadth-first reachability from the index pages, with depth."""
    return G.reachable_pages(site_pages(spark, base_dir))


def category_page_chains(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per category, the chain of pages reached through next-page links."""
    return C.category_page_chains(site_pages(spark, base_dir))


def crawl_stop_report(spark: SparkSession, base_dir: str, r: int = 2) -> DataFrame:
    """Break off the walk of every category after ``r`` pages, and report where each goes on.

    The walk is then finished from what was stored. Fails if its pages and
    signs differ from those of a walk without a stop, or if a page was visited again.
    """
    chains = materialize(C.chain_pages(site_pages(spark, base_dir)), "chain-pages")
    stopped, whole = (scratch_path(spark, f"glosswork-{name}-{uuid.uuid4().hex}") for name in ("stopped", "whole"))
    report = materialize(C.stop_report(C.walk_chains(chains, stopped, max_pages=r), chains), "stop-report")
    resumed, at_once = C.walk_chains(chains, stopped), C.walk_chains(chains, whole)
    if not (resumed.exceptAll(at_once).isEmpty() and at_once.exceptAll(resumed).isEmpty()):
        raise ValueError("the resumed walk differs from an uninterrupted one")
    return report


def sign_site_crawl(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                    groups: int = G.GROUPS) -> DataFrame:
    """Whole crawl: one sign record per index page, category and sign link.

    With ``out_dir`` the records are also written as one JSON-lines backup per
    category (see ``write_backups``), in ``groups`` passes.
    The walk is kept in ``out_dir/_crawl``, so a run that stopped while writing
    goes on after the last finished file and does not walk again.
    """
    if out_dir is None:
        return G.sign_site_crawl(site_pages(spark, base_dir))
    signs = G.resume_crawl(site_pages(spark, base_dir), f"{out_dir}/_crawl").drop("finished_before")
    G.write_backups(signs, out_dir, groups)
    return signs


def category_backup_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """File name and line count of each per-category backup of the crawl."""
    return G.crawled_lines_per_file(site_pages(spark, base_dir))


def crawl_resume_check(spark: SparkSession, base_dir: str, k: int | None = None) -> DataFrame:
    """Stop a crawl after ``k`` categories (default: half), resume it, and compare with one whole crawl.

    Returns the stored records with the run, 1 or 2, that stored them. Fails if
    they differ from those of the uninterrupted crawl.
    """
    pages = site_pages(spark, base_dir)
    if k is None:
        k = G.crawl_categories(pages).count() // 2
    store = scratch_path(spark, f"glosswork-resumed-{uuid.uuid4().hex}")
    G.resume_crawl(pages, store, stop_after=k)
    both = G.resume_crawl(pages, store)
    whole = materialize(G.sign_site_crawl(pages), "crawl")
    stored = both.drop("finished_before")
    if not (stored.exceptAll(whole).isEmpty() and whole.exceptAll(stored).isEmpty()):
        raise ValueError("the resumed crawl differs from an uninterrupted one")
    return both.select(*stored.columns, F.when(F.col("finished_before") < k, 1).otherwise(2).alias("run"))


def dataset_refresh_job(spark: SparkSession, base_dir: str, existing: DataFrame | None = None,
                        out_dir: str | None = None) -> DataFrame:
    """Crawl the site again and extend the labelled manifest by the videos it lacks.

    ``existing`` is the manifest to extend, by default that of the backup lines.
    Crawled signs with no video or several are set aside. New entries are
    numbered on from the existing ones. With ``out_dir`` the manifest is written
    as CSV and the signs with several videos as a table.
    """
    columns = ("path", "gloss", "grammar_categorie", "categorie", "video")
    old = materialize((records.video_manifest(spark, base_dir) if existing is None else existing).select(*columns), "old")
    crawled = materialize(G.sign_site_crawl(site_pages(spark, base_dir)), "crawl")
    single = crawled.where(F.size("videos") == 1).withColumn("video", F.col("videos")[0])
    new = dense_index(single.join(old.select("video"), "video", "left_anti"), ["index_url", "categorie", "href"], "_i")
    added = new.select(
        F.concat(F.lit(records.VIDEOS_DIR), file_label(F.col("_i") + old.count())).alias("path"),
        url_gloss(F.col("href")).alias("gloss"), repair_grammar(F.col("grammar_categorie")).alias("grammar_categorie"),
        category_from_file(F.regexp_replace("categorie", " ", "-")).alias("categorie"), "video",
        F.lit(True).alias("is_new"))
    extended = old.withColumn("is_new", F.lit(False)).unionByName(added)
    if out_dir is not None:
        crawled.where(F.size("videos") > 1).write.mode("overwrite").parquet(f"{out_dir}/several_videos")
        write_csv(extended.select("path", "gloss", "grammar_categorie", "categorie"), f"{out_dir}/manifest",
                  {"grammar_categorie": "grammar-categorie"})
    return extended


def site_change_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Signs that a new crawl finds new, gone, changed or the same as in the backup lines.

    Lines with several videos, or none, count too. A sign is ``unread`` if the crawl
    met a link to it whose page was never fetched successfully.
    """
    pages = site_pages(spark, base_dir)
    old = parse_lines(sign_records(spark, base_dir)).where("reason IS NULL OR reason <> 'unparseable'")
    read = P.good_fetches(pages).select(F.col("url").alias("_url")).distinct()
    new = G.sign_site_crawl(pages).join(read, F.concat(F.lit(SITE_ROOT), "href") == F.col("_url"), "left")
    return sign_changes(old.select("href", "videos"), new.select("href", "videos", F.isnull("_url").alias("unread")))

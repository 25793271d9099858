"""Chains of category pages, followed from each category's first page.

The next page of a chain is the first page's URL and the last next-page link of
the current page, so it depends on both. A chain's pages are therefore nodes
``(start, url)``, of which only those that can occur are built: a page's URL begins
with the URL of its first page. On these nodes chains are followed in jumps of
1, 2, 4, ... pages.

A walk can be stored as it goes. It then runs in rounds, each of which visits
twice as many pages of every open chain as the one before, and ends by recording
that it is complete. A run that stops loses the round it was in.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glosswork.operators import pages as P
from glosswork.operators.graph import follow, stored_table
from glosswork.session import materialize

SIGN = "struct<pos: int, href: string, gloss: string, grammar_categorie: string>"
VISITED = f"category_url string, step int, url string, signs array<{SIGN}>, attempt string"


def _node(start: str | Column, url: str | Column) -> Column:
    """One key for a page of a chain; the first page's URL is the beginning of the page's own."""
    return F.concat(F.length(start), F.lit(":"), url)


def chain_pages(pages: DataFrame) -> DataFrame:
    """All pages that the chain of a category may hold: ``(start, url, node, next_url, signs)``.

    ``next_url`` is null if the page has no next-page link or that page was never
    fetched. ``signs`` are the page's sign links in order.
    """
    def is_sign(a: Column) -> Column:
        return a["text"].contains("\n")

    links = P.category_page_links(pages)
    sign = lambda a: F.struct(a["pos"].alias("pos"), a["href"].alias("href"), a["cell"]["gloss"].alias("gloss"),
                              a["cell"]["grammar_categorie"].alias("grammar_categorie"))
    fetched = materialize(links.select(
        "url", F.try_element_at(F.filter("links", lambda a: ~is_sign(a)), F.lit(-1))["href"].alias("last_href"),
        F.transform(F.filter("links", is_sign), sign).alias("signs")), "category-pages")
    starts = fetched.where(~F.col("url").contains("?")).select(F.col("url").alias("start"))
    # A page's URL is that of its first page and a link, so it may begin where a link of some length is cut off.
    cuts = [0, *(r.n for r in fetched.select(F.length("last_href").alias("n")).distinct().where("n > 0").collect())]
    begins = F.transform(F.array(*map(F.lit, cuts)), lambda n: F.expr("url").substr(F.lit(1), F.length("url") - n))
    placed = fetched.withColumn("start", F.explode(F.array_distinct(begins))).join(starts, "start", "left_semi")
    ahead = placed.select("start", F.concat("start", "last_href").alias("next_url")).where("next_url IS NOT NULL").distinct()
    known = ahead.join(fetched.select(F.col("url").alias("next_url")), "next_url").withColumn("_known", F.lit(True))
    linked = placed.withColumn("next_url", F.concat("start", "last_href")).join(known, ["start", "next_url"], "left")
    return linked.select("start", "url", _node("start", "url").alias("node"), F.when(F.col("_known"), F.col("next_url")).alias("next_url"), "signs")


def _jumps(chains: DataFrame) -> DataFrame:
    return chains.where("next_url IS NOT NULL").select(F.col("node").alias("url"), _node("start", "next_url").alias("next_url"))


def category_page_chains(pages: DataFrame) -> DataFrame:
    """Per category start page, the chain reached through the last next-page link.

    The chain ends at a repeat, an unfetched URL or a page without such a link.
    """
    chains = materialize(chain_pages(pages), "chain-pages")
    starts = chains.where("start = url").select(F.col("node").alias("url"), F.lit(0).alias("step"))
    reached = follow(starts, [materialize(_jumps(chains), "chain-jumps")]).withColumnRenamed("url", "node")
    return chains.join(reached, "node").groupBy(F.col("start").alias("category_url")).agg(
        F.count(F.lit(1)).alias("n_pages"), F.sum(F.size("signs")).cast("bigint").alias("n_signs"), F.max_by("url", "step").alias("last_url"))


def visited_pages(spark, store_dir: str) -> DataFrame:
    """Pages that complete rounds have stored: ``(category_url, step, url, signs)``."""
    complete = [r.attempt for r in stored_table(spark, f"{store_dir}/complete", "attempt string").collect()]
    return stored_table(spark, f"{store_dir}/pages", VISITED).where(F.col("attempt").isin(complete)).drop("attempt")


def open_chains(visited: DataFrame, chains: DataFrame) -> DataFrame:
    """Where each visited chain stands: ``(category_url, n_pages, next_url)``; no next URL if it has ended."""
    last = visited.groupBy("category_url").agg(F.count(F.lit(1)).alias("n_pages"), F.max_by("url", "step").alias("url"))
    ahead = last.join(chains.select(F.col("start").alias("category_url"), "url", "next_url"), ["category_url", "url"])
    seen = visited.select("category_url", F.col("url").alias("next_url"), F.lit(True).alias("_seen"))
    return (ahead.join(seen, ["category_url", "next_url"], "left")
            .select("category_url", "n_pages", F.when(F.col("_seen").isNull(), F.col("next_url")).alias("next_url")))


def walk_chains(chains: DataFrame, store_dir: str, max_pages: int | None = None) -> DataFrame:
    """Visit the pages of all chains, going on from what ``store_dir`` holds; return all that it holds then.

    ``chains`` is a stored table of :func:`chain_pages`. With ``max_pages`` the run
    ends once each chain has that many pages or is at its end. No page of a chain
    is visited twice, also over several runs.
    """
    spark = chains.sparkSession
    jumps, doublings = [materialize(_jumps(chains), "chain-jumps")], 0
    while True:
        visited = visited_pages(spark, store_dir)
        new = chains.where("start = url").select(F.col("start").alias("category_url")).join(visited, "category_url", "left_anti")
        ahead = open_chains(visited, chains).where("next_url IS NOT NULL")
        frontier = new.select("category_url", F.col("category_url").alias("url"), F.lit(0).alias("step")).unionByName(
            ahead.select("category_url", F.col("next_url").alias("url"), F.col("n_pages").cast("int").alias("step")))
        if max_pages is not None:
            frontier = frontier.where(F.col("step") < max_pages)
        reached = materialize(frontier.select(_node("category_url", "url").alias("url"), "step"), "chain-frontier")
        if reached.isEmpty():
            return visited
        for k in range(doublings):
            if k == len(jumps):
                onward = jumps[-1].select(F.col("url").alias("_mid"), F.col("next_url").alias("_far"))
                jumps.append(materialize(jumps[-1].join(onward, F.col("next_url") == F.col("_mid"))
                                         .select("url", F.col("_far").alias("next_url")), "chain-jumps"))
            far = reached.join(jumps[k], "url").select(F.col("next_url").alias("url"), (F.col("step") + 2 ** k).alias("step"))
            reached = reached.unionByName(far).groupBy("url").agg(F.min("step").alias("step"))
        found = chains.join(reached.withColumnRenamed("url", "node"), "node").select(
            F.col("start").alias("category_url"), "step", "url", "signs").join(visited, ["category_url", "url"], "left_anti")
        if max_pages is not None:
            found = found.where(F.col("step") < max_pages)
        attempt = uuid.uuid4().hex
        found.select("category_url", "step", "url", "signs").write.parquet(f"{store_dir}/pages/attempt={attempt}")
        spark.createDataFrame([(attempt,)], "attempt string").coalesce(1).write.mode("append").parquet(f"{store_dir}/complete")
        doublings += 1


def stop_report(visited: DataFrame, chains: DataFrame) -> DataFrame:
    """Per category: pages visited, distinct signs on them, whether the walk is done, and where it goes on."""
    signs = (visited.select("category_url", F.explode("signs.href").alias("href")).distinct()
             .groupBy("category_url").agg(F.count(F.lit(1)).alias("n_signs")))
    return (open_chains(visited, chains).join(signs, "category_url", "left")
            .select("category_url", "n_pages", F.coalesce("n_signs", F.lit(0).cast("bigint")).alias("n_signs"),
                    F.col("next_url").isNull().alias("done"), "next_url"))

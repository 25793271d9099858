"""What changed on the site since an earlier crawl."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glosswork.functions.text import url_gloss
from glosswork.operators.records import has_video


def videos_per_gloss(records: DataFrame, side: str) -> DataFrame:
    """Different media URLs of each gloss, in byte order, as ``<side>_videos``.

    ``records`` has ``href``, ``videos`` and, if some pages may not have been read, ``unread``.
    """
    unread = [F.bool_or("unread").alias("unread")] if "unread" in records.columns else []
    held = records.select("*", url_gloss(F.col("href")).alias("gloss")).where(F.col("gloss").isNotNull())
    return (held.select(*(c for c in ("gloss", "unread") if c in held.columns), F.explode_outer("videos").alias("_video"))
            .groupBy("gloss").agg(F.sort_array(F.collect_set(F.when(has_video(F.col("_video")), F.col("_video"))))
                                  .alias(f"{side}_videos"), *unread))


def sign_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Each gloss of two crawls as ``gone``, ``new``, ``unread``, ``same`` or ``changed``, with its videos.

    ``unread`` are signs of which a page was not fetched this time, so that nobody knows whether they changed.
    """
    both = videos_per_gloss(old, "old").join(videos_per_gloss(new, "new"), "gloss", "full")
    status = (F.when(F.col("new_videos").isNull(), "gone").when(F.col("old_videos").isNull(), "new")
              .when(F.col("unread"), "unread").when(F.col("old_videos") == F.col("new_videos"), "same")
              .otherwise("changed"))
    none = F.array().cast("array<string>")
    return both.select("gloss", status.alias("status"), F.coalesce("old_videos", none).alias("old_videos"),
                       F.coalesce("new_videos", none).alias("new_videos"))

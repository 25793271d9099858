"""Operators over the per-category backup lines ``sign_records``.

A line is one JSON object written by the crawl. Two key spellings exist
(``text``/``type`` and ``gloss``/``grammar-categorie``) and ``video`` is a
string, null, or a list of URLs. Parsing happens once, with Spark's JSON
functions, and every line either becomes a clean record or is set aside with
the first reason that applies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glosswork.functions.text import (NO_VIDEO, UNKNOWN_GRAMMAR, category_from_file,
                                      lower_fold, url_gloss)

REPAIRED_GRAMMAR = "Nombre"   # value that replaces the unknown marker
CLEAN_COLUMNS = ("rec_id", "categorie", "href", "text", "grammar_categorie", "video")


def parse_lines(raw: DataFrame) -> DataFrame:
    """Parse every backup line; add the clean fields and a quarantine reason.

    ``reason`` is null for a good line, else the first of ``unparseable``
    (not one JSON object, blanks around it allowed), ``no_video`` (key absent)
    and ``video_list`` (a list of other than one element). ``videos`` lists what
    the line has under ``video``, also if that is not one string.
    """
    # In brackets, a line with one object and nothing else is a list of one.
    held = F.try_variant_get(F.expr("try_parse_json(concat('[', line, ']'))"), "$", "array<map<string, variant>>")
    # As a generated row, the parsed line is not parsed again for each filter on it.
    parsed = (raw.select("*", F.explode(F.array(held)).alias("_held"))
              .withColumn("_line", F.when(F.size("_held") == 1, F.get("_held", F.lit(0)))))

    def has(key: str) -> Column:
        return F.map_contains_key("_line", key)

    def value(key: str) -> Column:
        return F.try_element_at("_line", F.lit(key))

    def text(held: Column) -> Column:
        return F.try_variant_get(held, "$", "string")

    videos = F.try_variant_get(value("video"), "$", "array<variant>")
    reason = (F.when(F.col("_line").isNull(), "unparseable")
              .when(~has("video"), "no_video")
              .when(videos.isNotNull() & (F.size(videos) != 1), "video_list"))
    return parsed.select(
        *raw.columns,
        category_from_file(F.col("file_name")).alias("categorie"),
        text(value("href")).alias("href"),
        text(F.when(has("text"), value("text")).otherwise(value("gloss"))).alias("text"),
        text(F.when(has("type"), value("type")).otherwise(value("grammar-categorie"))).alias("grammar_categorie"),
        text(F.when(videos.isNotNull(), F.get(videos, F.lit(0))).otherwise(value("video"))).alias("video"),
        F.when(has("text") | has("type"), "text_type")
         .when(has("gloss") | has("grammar-categorie"), "gloss_grammar")
         .otherwise("none").alias("spelling"),
        F.coalesce(F.try_variant_get(value("video"), "$", "array<string>"), F.array(text(value("video")))).alias("videos"),
        reason.alias("reason"),
    )


def clean_records(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Good lines as clean records, key spellings reconciled, video scalar."""
    return parse_lines(raw).where(F.col("reason").isNull()).select(*CLEAN_COLUMNS, *keep)


def quarantine(raw: DataFrame) -> DataFrame:
    """Lines that cannot be cleaned, with the reason."""
    return (parse_lines(raw).where(F.col("reason").isNotNull())
            .select("rec_id", "file_name", "line", "reason"))


def schema_drift_counts(raw: DataFrame) -> DataFrame:
    """Parseable lines per category and key spelling."""
    return (parse_lines(raw).where(F.col("reason").isNull() | (F.col("reason") != "unparseable"))
            .groupBy("categorie", "spelling").agg(F.count(F.lit(1)).alias("n")))


def with_gloss(records: DataFrame) -> DataFrame:
    """Add the true gloss recovered from the link URL."""
    return records.withColumn("gloss", url_gloss(F.col("href")))


def has_video(video: Column) -> Column:
    return video.isNotNull() & (video != NO_VIDEO)


def repair_grammar(col: Column) -> Column:
    """Unknown marker -> 'Nombre', then lower-case and fold accents."""
    return lower_fold(F.when(col == UNKNOWN_GRAMMAR, F.lit(REPAIRED_GRAMMAR)).otherwise(col))


def sign_dictionary(records: DataFrame) -> DataFrame:
    """Distinct glosses over all clean records, byte order, null first."""
    return (with_gloss(records).select("gloss").distinct()
            .orderBy(F.col("gloss").asc_nulls_first()))


def clean_videos(records: DataFrame) -> DataFrame:
    """Records with a video: gloss, repaired grammar category, category, video."""
    return (with_gloss(records).where(has_video(F.col("video")))
            .select("rec_id", "gloss", repair_grammar(F.col("grammar_categorie"))
                    .alias("grammar_categorie"), "categorie", "video"))


def unknown_grammar_rows(records: DataFrame) -> DataFrame:
    """Records with a video whose grammar category is the unknown marker."""
    return (with_gloss(records)
            .where(has_video(F.col("video")) & (F.col("grammar_categorie") == UNKNOWN_GRAMMAR))
            .select("rec_id", "gloss", "grammar_categorie", "categorie", "video"))


def category_video_counts(records: DataFrame) -> DataFrame:
    """Number of records with a video per category."""
    return (records.where(has_video(F.col("video")))
            .groupBy("categorie").agg(F.count(F.lit(1)).alias("count")))


def counts_wide(counts: DataFrame, key: str = "categorie", value: str = "count") -> DataFrame:
    """Transpose ``(key, value)`` rows into one row with a column per key.

    The distinct keys, which become the columns, are found first and passed to
    the pivot, so their number has no limit but that of columns. A null key
    becomes the column ``null``.
    """
    named = counts.withColumn(key, F.coalesce(F.col(key), F.lit("null")))
    keys = [r[0] for r in named.select(key).distinct().orderBy(key).collect()]
    return named.groupBy().pivot(key, keys).agg(F.sum(value))


def grammar_category_counts(records: DataFrame) -> DataFrame:
    """Counts of repaired, folded grammar categories among video records."""
    return (records.where(has_video(F.col("video")))
            .groupBy(repair_grammar(F.col("grammar_categorie")).alias("grammar_categorie"))
            .agg(F.count(F.lit(1)).alias("n")))


def gloss_text_mismatch(records: DataFrame) -> DataFrame:
    """Per category: records, stored text differing from the URL gloss, empty text."""
    g = with_gloss(records)
    differs = F.col("text").isNotNull() & F.col("gloss").isNotNull() & (F.col("text") != F.col("gloss"))
    return g.groupBy("categorie").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(differs).alias("n_mismatch"),
        F.count_if(F.col("text") == "").alias("n_empty_text"))


def homonym_glosses(records: DataFrame) -> DataFrame:
    """URL glosses shared by more than one distinct link."""
    g = with_gloss(records).where(F.col("href").isNotNull() & F.col("gloss").isNotNull())
    return (g.select("gloss", "href").distinct()
            .groupBy("gloss").agg(F.count(F.lit(1)).alias("n_hrefs"))
            .where(F.col("n_hrefs") > 1))


def approx_distinct_glosses(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct glosses per category.

    ``rsd=0.01`` keeps the error far inside 5% while the sketch stays a few
    KB per category, merged map-side before the shuffle.
    """
    return (with_gloss(records).groupBy("categorie")
            .agg(F.approx_count_distinct("gloss", rsd).cast("double").alias("n_glosses")))


UPSERT_COLUMNS = ("href", "rec_id", "categorie", "text", "grammar_categorie", "video", "written_at")


def latest_by_href(records: DataFrame) -> DataFrame:
    """One record per href: the latest written (ties: larger rec_id)."""
    w = Window.partitionBy("href").orderBy(F.col("written_at").desc(), F.col("rec_id").desc())
    return (records.where(F.col("href").isNotNull()).select(*UPSERT_COLUMNS)
            .withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn"))


def merge_by_href(table: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch of clean records into a table keyed by href.

    Depends only on the union of rows, so batch order and replays do not
    change the result.
    """
    return latest_by_href(table.select(*UPSERT_COLUMNS).unionByName(batch.select(*UPSERT_COLUMNS)))


def video_url_links(records: DataFrame, videos: DataFrame) -> DataFrame:
    """Each clean record with a video, linked to the decoded videos of its URL."""
    recs = records.where(has_video(F.col("video"))).select("rec_id", "video")
    vids = videos.select("video_id", F.col("url").alias("video"))
    return recs.join(vids, "video").select("rec_id", "video_id", "video")


def dataset_coverage(raw: DataFrame, videos: DataFrame, usable: DataFrame) -> DataFrame:
    """Lines per category: all, bad, without video, with one, decoded, and with usable frames.

    ``usable`` lists the ``video_id`` of videos with a valid frame. Lines are
    counted per category and media URL before the join, so a URL that many
    lines share is one row per category there.
    """
    good = F.col("reason").isNull()
    shown = good & has_video(F.col("video"))
    lines = (parse_lines(raw).groupBy("categorie", F.when(shown, F.col("video")).alias("url"))
             .agg(F.count(F.lit(1)).alias("_n"), F.count_if(~good).alias("_bad")))
    urls = (videos.join(usable.withColumn("_ok", F.lit(True)), "video_id", "left")
            .groupBy("url").agg(F.count("_ok").alias("_n_ok")))

    def total(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("_n")).otherwise(0))

    return lines.join(urls, "url", "left").groupBy("categorie").agg(
        F.sum("_n").alias("n_lines"), F.sum("_bad").alias("n_bad"),
        (total(F.col("url").isNull()) - F.sum("_bad")).alias("n_no_video"),
        total(F.col("url").isNotNull()).alias("n_video"),
        total(F.col("_n_ok").isNotNull()).alias("n_decoded"), total(F.col("_n_ok") > 0).alias("n_usable"))


PROFILE_COLUMNS = ("gloss", "grammar_categorie", "categorie", "video")


def column_profile(df: DataFrame, columns: tuple[str, ...] = PROFILE_COLUMNS) -> DataFrame:
    """Rows, nulls, distinct values, min and max per column, one row per column.

    Columns are unpivoted first so one grouped aggregation (with a single
    distinct aggregate) profiles them all.
    """
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in columns])).alias("kv")).select("kv.column_name", "kv.value")
    return long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("value").isNull()).alias("n_null"),
        F.count_distinct("value").alias("n_distinct"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"))

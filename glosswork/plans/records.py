"""Jobs over the per-category backup lines (``sign_records``)."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glosswork.operators import records as R
from glosswork.operators.downloads import download_entries
from glosswork.operators.labels import dense_index, file_label
from glosswork.session import materialize, scratch_path
from glosswork.sources.files import read_clean_json
from glosswork.sources.tables import sign_records, sign_videos
from glosswork.sources.writers import write_csv, write_json_by

VIDEOS_DIR = "videos/"


def _clean(spark: SparkSession, base_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return R.clean_records(sign_records(spark, base_dir), keep)


def sign_records_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean records: key spellings reconciled, video made scalar.

    With ``out_dir`` the bad lines are written to ``quarantine`` (rec_id,
    file name, line, reason) and the clean records as JSON lines under
    ``records/categorie=<name>/``.
    """
    if out_dir is None:
        return _clean(spark, base_dir)
    parsed = materialize(R.parse_lines(sign_records(spark, base_dir)), "parsed-lines")
    clean = parsed.where(F.col("reason").isNull()).select(*R.CLEAN_COLUMNS)
    (parsed.where(F.col("reason").isNotNull()).select("rec_id", "file_name", "line", "reason")
     .write.mode("overwrite").parquet(f"{out_dir}/quarantine"))
    write_json_by(clean, f"{out_dir}/records", "categorie")
    return clean


def record_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Backup lines set aside, with the first reason that applies."""
    return R.quarantine(sign_records(spark, base_dir))


def schema_drift_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parseable lines per category and key spelling."""
    return R.schema_drift_counts(sign_records(spark, base_dir))


def sign_gloss_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean records with the gloss recovered from the link URL."""
    return R.with_gloss(_clean(spark, base_dir)).select(
        "rec_id", "categorie", "href", "text", "grammar_categorie", "video", "gloss")


def gloss_table_from_files(spark: SparkSession, path: str) -> DataFrame:
    """The gloss table of cleaned per-category JSON files, each one array of records."""
    records = read_clean_json(spark, path).withColumnRenamed("type", "grammar_categorie")
    return R.with_gloss(records).select("href", "text", "grammar_categorie", "video", "categorie", "gloss")


def sign_dictionary(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Sorted distinct glosses over all clean records (CSV with header in ``out_dir``)."""
    glosses = R.sign_dictionary(_clean(spark, base_dir))
    if out_dir is not None:
        write_csv(glosses, out_dir)
    return glosses


def clean_videos(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Records with a video, projected and with the grammar category repaired.

    With ``out_dir`` the table is written as CSV with the header
    ``gloss,grammar-categorie,categorie,video``, blanks kept.
    """
    videos = R.clean_videos(_clean(spark, base_dir))
    if out_dir is not None:
        write_csv(videos.select("gloss", "grammar_categorie", "categorie", "video"), out_dir,
                  {"grammar_categorie": "grammar-categorie"})
    return videos


def unknown_grammar_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Video records whose grammar category is the unknown marker."""
    return R.unknown_grammar_rows(_clean(spark, base_dir))


def category_video_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records with a video per category."""
    return R.category_video_counts(_clean(spark, base_dir))


def category_counts_wide(spark: SparkSession, base_dir: str) -> DataFrame:
    """Video counts per category as one wide row."""
    return R.counts_wide(R.category_video_counts(_clean(spark, base_dir)))


def grammar_category_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repaired, folded grammar categories among video records."""
    return R.grammar_category_counts(_clean(spark, base_dir))


def gloss_text_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per category, stored texts that differ from the URL gloss."""
    return R.gloss_text_mismatch(_clean(spark, base_dir))


def homonym_glosses(spark: SparkSession, base_dir: str) -> DataFrame:
    """URL glosses shared by more than one link."""
    return R.homonym_glosses(_clean(spark, base_dir))


def approx_distinct_glosses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct glosses per category."""
    return R.approx_distinct_glosses(_clean(spark, base_dir))


def record_upsert_by_href(spark: SparkSession, base_dir: str, table: DataFrame | None = None) -> DataFrame:
    """Latest written record per link, merged into ``table`` (an earlier result) if one is given."""
    clean = _clean(spark, base_dir, keep=("written_at",))
    return R.latest_by_href(clean) if table is None else R.merge_by_href(table, clean)


def video_url_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean video records linked to the decoded videos of their URL."""
    return R.video_url_links(_clean(spark, base_dir), sign_videos(spark, base_dir))


def manifest(videos: DataFrame, videos_dir: str = VIDEOS_DIR) -> DataFrame:
    """Label clean video rows densely in rec_id order: ``videos/00000.mp4`` ..."""
    labelled = dense_index(videos, ["rec_id"], name="_i")
    return labelled.select(
        F.concat(F.lit(videos_dir), file_label(F.col("_i"))).alias("path"),
        "gloss", "grammar_categorie", "categorie", "video", "rec_id")


def video_manifest(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                   videos_dir: str = VIDEOS_DIR) -> DataFrame:
    """Sequential zero-padded file labels for every clean video record.

    With ``out_dir`` the manifest is written as CSV with the header
    ``path,gloss,grammar-categorie,categorie``.
    """
    labelled = manifest(R.clean_videos(_clean(spark, base_dir)), videos_dir)
    if out_dir is not None:
        write_csv(labelled.select("path", "gloss", "grammar_categorie", "categorie"), out_dir,
                  {"grammar_categorie": "grammar-categorie"})
    return labelled


def video_download_job(spark: SparkSession, base_dir: str, fetch: Callable[[str], bytes],
                       out_dir: str | None = None) -> DataFrame:
    """Fetch the videos of the manifest and report each entry's outcome.

    ``fetch`` returns the contents of a media URL or raises an error. Files lie in
    ``out_dir`` (by default a fresh shared folder) under their manifest path, next to
    ``manifest``, the stored entries as CSV. Run again with the same
    ``out_dir``, the job requests only what is not stored yet.
    """
    out_dir = out_dir or scratch_path(spark, f"glosswork-downloads-{uuid.uuid4().hex}")
    entries = materialize(video_manifest(spark, base_dir).drop("rec_id"), "manifest")
    done = download_entries(entries, fetch, out_dir)
    write_csv(done.where("status = 'stored'").select("path", "gloss", "grammar_categorie", "categorie"),
              f"{out_dir}/manifest", {"grammar_categorie": "grammar-categorie"})
    return done.select("path", "video", "status", "n_bytes", "sha256")


def column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, nulls, distinct, min and max per column of the clean video table."""
    return R.column_profile(R.clean_videos(_clean(spark, base_dir)))


def sign_dataset_build(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                       videos_dir: str = VIDEOS_DIR) -> DataFrame:
    """Whole cleaning job from backup lines to the labelled manifest.

    Returns the manifest. With ``out_dir`` it also writes, under that
    folder: the quarantined lines, the clean records as JSON per category,
    the sorted gloss dictionary, the clean video table, the video counts per
    category and the manifest, the tables as CSV with a header.
    """
    raw = sign_records(spark, base_dir)
    if out_dir is None:
        return manifest(R.clean_videos(R.clean_records(raw)), videos_dir)
    # Every output derives from the parsed lines: parse once, write once.
    parsed = materialize(R.parse_lines(raw), "parsed-lines")
    clean = parsed.where(F.col("reason").isNull()).select(*R.CLEAN_COLUMNS)
    videos = R.clean_videos(clean)
    labelled = materialize(manifest(videos, videos_dir), "manifest")
    (parsed.where(F.col("reason").isNotNull()).select("rec_id", "file_name", "line", "reason")
     .write.mode("overwrite").parquet(f"{out_dir}/quarantine"))
    write_json_by(clean, f"{out_dir}/records", "categorie")
    write_csv(R.sign_dictionary(clean), f"{out_dir}/dictionary")
    write_csv(labelled.select("gloss", "grammar_categorie", "categorie", "video"),
              f"{out_dir}/clean_videos", {"grammar_categorie": "grammar-categorie"})
    write_csv(R.category_video_counts(clean), f"{out_dir}/category_counts")
    write_csv(labelled.select("path", "gloss", "grammar_categorie", "categorie"),
              f"{out_dir}/manifest", {"grammar_categorie": "grammar-categorie"})
    return labelled

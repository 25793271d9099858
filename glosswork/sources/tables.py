"""Read the input tables of a dataset folder.

Each table is one parquet dataset named ``<name>.parquet`` inside the
folder. Reads are lazy; Catalyst prunes columns and pushes filters into the
parquet scan, so callers should select only what they use.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = ("site_pages", "sign_records", "lexicon_pages", "suggest_terms",
          "sign_videos", "clip_frames", "source_videos", "source_frames")


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Lazily read one input table of ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))


def site_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "site_pages")


def sign_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "sign_records")


def lexicon_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "lexicon_pages")


def suggest_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "suggest_terms")


def sign_videos(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "sign_videos")


def clip_frames(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "clip_frames")


def source_videos(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "source_videos")


def source_frames(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "source_frames")

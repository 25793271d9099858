"""A stored frame table that joins and groupings read in place.

Frames are by far the largest table, and every frame job joins them with their
videos and groups them by position. Stored in buckets by video and block of
positions, they need no shuffle for either; only the videos' few columns move.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from glosswork.operators.frames import BLOCK_COLUMN, block_of

FRAME_COLUMNS = ("video_id", "idx", "feat")


def store_frames(frames: DataFrame, table: str, buckets: int, mode: str = "error") -> None:
    """Write frames to the catalogue's table ``table`` in ``buckets`` buckets.

    Choose ``buckets`` so that a bucket fits in one task, such as a GB. A long
    recording is spread over buckets by its blocks. With ``mode="append"``, frames
    that arrive later join those of the same bucket; ``buckets`` must stay the same.
    """
    placed = frames.select(*FRAME_COLUMNS, block_of("idx").alias(BLOCK_COLUMN))
    # Dealt like the buckets, each task writes one file.
    (placed.repartition(buckets, "video_id", BLOCK_COLUMN).write.mode(mode).format("parquet")
     .bucketBy(buckets, "video_id", BLOCK_COLUMN).sortBy("video_id", BLOCK_COLUMN, "idx").saveAsTable(table))


def stored_frames(spark: SparkSession, table: str) -> DataFrame:
    """Frames of a stored table, with the block that operators on frames join and group by."""
    return spark.table(table)

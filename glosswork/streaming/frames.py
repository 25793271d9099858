"""Stream decoded frames and keep the sliding windows of every video current.

Frames may arrive in any order and batches. The stream's state holds, for each
block of positions of a video, which positions have come and a digest of their
contents. A micro-batch reads and changes the state of only those blocks that
it brings frames for, and writes their usable positions under its batch id, so
a replayed batch overwrites its own output. Frame contents are neither stored
again nor read again.

Windows are cut when they are read, from the latest list of each block, with
the operators of the batch jobs. A window that later frames change is thus never
written in its early form. The output folder and the query's checkpoint in it
let a stopped run resume without losing or repeating frames.

State takes about 100 bytes a frame. Spark holds it in the executors' memory
unless ``spark.sql.streaming.stateStore.providerClass`` names the RocksDB store.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glosswork.operators import frames as W
from glosswork.session import materialize
from glosswork.sources.files import file_stream

FRAME_SCHEMA = "video_id bigint, idx int, feat array<float>"
#: Positions whose state is kept together; fixed for the life of an output folder.
BLOCK = 1024
#: Only copies of one length are compared, since a video's frames have one length.
BLOCK_KEY = ("video_id", "block", "size")
BLOCK_SCHEMA = "video_id bigint, block bigint, size int, positions array<int>, batch bigint"


def frame_stream(spark: SparkSession, source_dir: str, glob: str = "*.parquet",
                 files_per_batch: int | None = None) -> DataFrame:
    """Decoded frames as a stream of the parquet files in ``source_dir``; see :func:`file_stream`."""
    return file_stream(spark, FRAME_SCHEMA, source_dir, glob, files_per_batch)


def seen_copies(frames: DataFrame) -> DataFrame:
    """Per block of positions and frame length: the different copies of each position.

    Frames without contents are left out. Zeros of either sign are equal.
    """
    contents = F.transform("feat", lambda x: x + F.lit(0).cast("float")).cast("string")
    copy = F.struct("idx", F.sha2(contents, 256).alias("digest"))
    return (frames.where(F.col("feat").isNotNull())
            .groupBy("video_id", W.block_of("idx", BLOCK).alias("block"), F.size("feat").alias("size"))
            .agg(F.collect_set(copy).alias("copies")))


def usable_positions(blocks: DataFrame) -> DataFrame:
    """Positions of each block whose copies are all equal; a block without any keeps an empty list."""
    copies = (blocks.select(*BLOCK_KEY, F.explode("copies.idx").alias("idx"))
              .groupBy(*BLOCK_KEY, "idx").agg(F.count(F.lit(1)).alias("n")))
    return copies.groupBy(*BLOCK_KEY).agg(
        F.sort_array(F.collect_list(F.when(F.col("n") == 1, F.col("idx")))).alias("positions"))


def run_frame_windows(spark: SparkSession, source_dir: str, out_dir: str, glob: str = "*.parquet",
                      files_per_batch: int | None = None, once: bool = True):
    """Start (or resume) the frame stream; its blocks and checkpoint live in ``out_dir``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        usable_positions(batch).write.mode("overwrite").parquet(os.path.join(out_dir, "blocks", f"batch={batch_id}"))

    writer = (seen_copies(frame_stream(spark, source_dir, glob, files_per_batch)).writeStream
              .outputMode("update").foreachBatch(write)
              .option("checkpointLocation", os.path.join(out_dir, "_checkpoint")))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_positions(spark: SparkSession, out_dir: str, videos: DataFrame) -> DataFrame:
    """Positions ``(video_id, idx, fps)`` of the valid frames that have arrived so far.

    ``videos`` gives the frame sizes. Frames may arrive before their video is listed there.
    """
    blocks = (spark.read.schema(BLOCK_SCHEMA).parquet(os.path.join(out_dir, "blocks"))
              .groupBy(*BLOCK_KEY).agg(F.max_by("positions", "batch").alias("positions")))
    sizes = videos.select("video_id", "fps", W.frame_size(F.col("height"), F.col("width"), F.col("channels")).alias("size"))
    return blocks.join(sizes, ["video_id", "size"]).select("video_id", F.explode("positions").alias("idx"), "fps")


def read_windows(spark: SparkSession, out_dir: str, videos: DataFrame, n: int = 16, stride: int = 1) -> DataFrame:
    """Current windows: ``video_id``, ``clip``, ``t_beg``, ``t_mid`` and ``frames``.

    ``frames`` lists the stored positions that the window shows, as many as ``n``.
    """
    plan = materialize(W.resample_plan(read_positions(spark, out_dir, videos)), "resampled")
    return W.sliding_windows(plan, "src_idx", n, stride)

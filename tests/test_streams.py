"""Streaming jobs resume from their checkpoint without loss or repeats."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from glosswork.operators import frames as W
from glosswork.plans import records
from glosswork.sources.tables import clip_frames, sign_records, sign_videos
from glosswork.streaming import frames as SF
from glosswork.streaming import records as SR

from compare import spark_rows


def test_record_ingest_resumes_after_new_files(spark, data_root, scratch_dir):
    folder = os.path.join(data_root, "odd")
    raw = sign_records(spark, folder)
    source = os.path.join(scratch_dir, "incoming")
    out = os.path.join(scratch_dir, "table")
    raw.where(F.col("rec_id") % 2 == 0).write.parquet(os.path.join(source, "part-a"))
    SR.run_record_ingest(spark, os.path.join(source, "*"), out).awaitTermination()
    first = SR.read_ingested(spark, out).count()
    raw.where(F.col("rec_id") % 2 == 1).write.parquet(os.path.join(source, "part-b"))
    SR.run_record_ingest(spark, os.path.join(source, "*"), out).awaitTermination()
    SR.run_record_ingest(spark, os.path.join(source, "*"), out).awaitTermination()
    got = SR.read_ingested(spark, out)
    assert 0 < first < got.count()
    assert spark_rows(got) == spark_rows(records.sign_records_ingest(spark, folder))
    assert spark.read.parquet(os.path.join(out, "quarantine")).count() > 0


def test_frame_windows_replace_early_windows(spark, data_root, scratch_dir):
    folder = os.path.join(data_root, "sf0.001")
    frames = clip_frames(spark, folder)
    videos = sign_videos(spark, folder)
    source = os.path.join(scratch_dir, "incoming")
    out = os.path.join(scratch_dir, "windows")
    # Later positions arrive first, so early windows must be replaced.
    frames.where(F.col("idx") >= 20).write.parquet(os.path.join(source, "part-a"))
    SF.run_frame_windows(spark, os.path.join(source, "*"), out).awaitTermination()
    early = SF.read_windows(spark, out, videos).count()
    frames.where(F.col("idx") < 20).write.parquet(os.path.join(source, "part-b"))
    SF.run_frame_windows(spark, os.path.join(source, "*"), out).awaitTermination()
    want = W.sliding_windows(W.resample_plan(W.valid_frames(frames, videos)), "src_idx")
    assert 0 < early < want.count()
    assert spark_rows(SF.read_windows(spark, out, videos)) == spark_rows(want)


def test_a_batch_of_frames_changes_only_its_own_blocks(spark, scratch_dir):
    source, out = os.path.join(scratch_dir, "incoming"), os.path.join(scratch_dir, "windows")
    videos = spark.createDataFrame([(1, 16.0, 1, 2, 1), (2, 16.0, 1, 2, 1)],
                                   "video_id long, fps double, height int, width int, channels int")

    def arrive(name, rows):
        spark.createDataFrame(rows, SF.FRAME_SCHEMA).coalesce(1).write.parquet(os.path.join(source, name))
        SF.run_frame_windows(spark, os.path.join(source, "*"), out).awaitTermination()
        blocks = spark.read.schema(SF.BLOCK_SCHEMA).parquet(os.path.join(out, "blocks"))
        last = blocks.agg(F.max("batch")).first()[0]
        return {(r.video_id, r.block, r.size): r.positions for r in blocks.where(F.col("batch") == last).collect()}

    far = 3 * SF.BLOCK
    first = arrive("a", [(1, 0, [0.0, 1.0]), (1, 1, [2.0, 2.0]), (1, far, [3.0, 3.0]), (2, 0, [4.0, 4.0]), (2, 1, None)])
    assert first == {(1, 0, 2): [0, 1], (1, 3, 2): [far], (2, 0, 2): [0]}
    # An equal copy changes nothing; a differing one takes the position away, here the block's only one.
    second = arrive("b", [(1, far, [3.0, 9.0])])
    assert second == {(1, 3, 2): []}
    third = arrive("c", [(1, 0, [-0.0, 1.0]), (1, 2, [5.0, 5.0]), (1, 3, [5.0])])
    assert third == {(1, 0, 2): [0, 1, 2], (1, 0, 1): [3]}
    got = {(r.video_id, r.idx) for r in SF.read_positions(spark, out, videos).collect()}
    assert got == {(1, 0), (1, 1), (1, 2), (2, 0)}


def test_files_that_wait_together_are_one_batch(spark, data_root, scratch_dir):
    folder = os.path.join(data_root, "sf0.001")
    for table, run, written in ((clip_frames, SF.run_frame_windows, "blocks"), (sign_records, SR.run_record_ingest, "records")):
        source, out = os.path.join(scratch_dir, written, "incoming"), os.path.join(scratch_dir, written, "out")
        table(spark, folder).repartition(5).write.parquet(source)
        run(spark, source, out).awaitTermination()
        assert [f for f in os.listdir(os.path.join(out, written)) if f.startswith("batch=")] == ["batch=0"]

"""Plan shape: no nested-loop or cartesian joins; scans read only what they use."""

from __future__ import annotations

import os

import pytest

from glosswork.plans import frames, records
from glosswork.sources.tables import clip_frames, sign_videos


def executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_record_scans_prune_columns(spark, data_root):
    plan = executed(records.clean_videos(spark, os.path.join(data_root, "sf0.001")))
    scan = next(line for line in plan.split("\n") if "FileScan parquet" in line)
    assert "written_at" not in scan and "line_no" not in scan


def test_manifest_numbering_keeps_rows_spread(spark, data_root):
    plan = executed(records.video_manifest(spark, os.path.join(data_root, "sf0.001")))
    # The only single-partition step is the per-partition offset table.
    assert plan.count("SinglePartition") <= 1


def test_frame_contents_are_shuffled_once(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = frames.frame_preprocess(spark, folder)
        found = df._jdf.queryExecution().executedPlan().toString().split("\n")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # The branch that scans the contents has one exchange; the others only hold video attributes.
    scan = next(i for i, line in enumerate(found) if "FileScan" in line and "feat" in line)
    depth = found[scan].index("FileScan")
    above = 0
    for line in reversed(found[:scan]):
        start = len(line) - len(line.lstrip(" :+-*()0123456789"))
        if start < depth:
            depth = start
            above += line[start:].startswith("Exchange")
    assert above == 1


def test_written_windows_lie_in_order_without_being_shuffled(spark, data_root):
    tables = [read(spark, os.path.join(data_root, "sf0.001")) for read in (clip_frames, sign_videos)]
    windows = frames.clip_windows(*tables, ordered=True)
    after_cut, cut, _ = executed(windows).partition("Generate explode(_begins")
    assert cut and "Exchange" not in after_cut and "Sort" not in after_cut
    parts = windows.select("video_id", "clip").rdd.glom().collect()
    found = [tuple(row) for part in sorted(filter(None, parts)) for row in part]
    assert len(found) > 100 and found == sorted(found)
    assert sorted(map(tuple, frames.clip_windows(*tables).collect())) == sorted(map(tuple, windows.collect()))


def test_columns_of_a_video_join_its_blocks_before_the_cut(spark):
    # Video 1 fills several blocks, video 2 less than a window; video 3 has no row of its own, video 4 no frames.
    rows = [(v, i, 16.0, [float(i)]) for v, t in ((1, 600), (2, 3), (3, 20)) for i in range(t)]
    prepared = spark.createDataFrame(rows, "video_id bigint, idx int, fps double, feat array<float>")
    named = spark.createDataFrame([(1, ["a", "b"]), (2, None), (4, ["c"])], "video_id bigint, glosses array<string>")
    windows = frames.windows_of(prepared, named)
    after_cut, cut, _ = executed(windows).partition("Generate explode(_begins")
    assert cut and "Join" not in after_cut and "Sort" not in after_cut
    found = {(r.video_id, r.clip): r.glosses for r in windows.collect()}
    assert found == {(v, clip): names for v, n, names in ((1, 585, ["a", "b"]), (2, 1, None), (3, 5, None)) for clip in range(n)}
    assert windows.count() == len(found)

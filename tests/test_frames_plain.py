"""Frame jobs against numpy definitions over the valid frames."""

from __future__ import annotations

import os

import numpy as np
import pyarrow.parquet as pq
import pytest

from glosswork.operators import medians
from glosswork.plans import frames, streams

from compare import diff, rows_of, spark_rows

FOLDERS = ["odd", "sf0.001", "sf0.01"]


@pytest.fixture(params=FOLDERS)
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def check(df, expected, digits=4):
    got = spark_rows(df, digits)
    want = rows_of(expected, df.columns, digits)
    assert got == want, diff(got, want)


def valid(folder):
    vids = {v["video_id"]: v for v in pq.read_table(os.path.join(folder, "sign_videos.parquet")).to_pylist()}
    copies = {}
    for f in pq.read_table(os.path.join(folder, "clip_frames.parquet")).to_pylist():
        v = vids.get(f["video_id"])
        if v is None or f["feat"] is None or len(f["feat"]) != v["height"] * v["width"] * v["channels"]:
            continue
        copies.setdefault((f["video_id"], f["idx"]), set()).add(tuple(f["feat"]))
    for (vid, idx), feats in copies.items():
        if len(feats) == 1:
            yield vid, idx, np.array(next(iter(feats)), dtype=np.float32), vids[vid]


def chw_rgb(feat, v):
    h, w, c = v["height"], v["width"], v["channels"]
    img = feat.reshape(h, w, c)
    if c == 3:
        img = img[:, :, ::-1]
    return np.transpose(img, (2, 0, 1))


def prep(feat, v, crop=4):
    x = chw_rgb(feat, v)
    if x.max() > 1:
        x = (x / np.float32(255)).astype(np.float32)
    oh, ow = (v["height"] - crop) // 2, (v["width"] - crop) // 2
    x = x[:, oh:oh + crop, ow:ow + crop]
    if x.shape[0] == 1:
        x = np.repeat(x, 3, axis=0)
    return (x - np.float32(0.5)) / np.float32(1.0)


def test_center_crop(spark, folder):
    want = []
    for vid, idx, feat, v in valid(folder):
        x = chw_rgb(feat, v)
        oh, ow = (v["height"] - 4) // 2, (v["width"] - 4) // 2
        want.append({"video_id": vid, "idx": idx, "feat": x[:, oh:oh + 4, ow:ow + 4].ravel().tolist()})
    check(frames.center_crop(spark, folder), want)


def test_channel_normalize(spark, folder):
    want = []
    for vid, idx, feat, v in valid(folder):
        x = chw_rgb(feat, v)
        if x.shape[0] == 1:
            x = np.repeat(x, 3, axis=0)
        want.append({"video_id": vid, "idx": idx, "feat": (x - 0.5).ravel().tolist()})
    check(frames.channel_normalize(spark, folder), want)


def test_frame_preprocess(spark, folder):
    want = [{"video_id": vid, "idx": idx, "feat": prep(feat, v).ravel().tolist()}
            for vid, idx, feat, v in valid(folder)]
    check(frames.frame_preprocess(spark, folder), want)


def plain_resample(folder):
    per = {}
    for vid, idx, feat, v in valid(folder):
        per.setdefault(vid, (v, {}))[1][idx] = feat
    out = {}
    for vid, (v, fr) in per.items():
        if abs(v["fps"] - 16) <= 0.01:
            out[vid] = [(i, i, fr[i]) for i in sorted(fr)]
            continue
        o = {i: int(np.floor(i * 16 / v["fps"] + 0.5)) for i in fr}
        rows = []
        for k in range(max(o.values()) + 1):
            src = [i for i in fr if o[i] <= k]
            if src:
                rows.append((k, max(src), fr[max(src)]))
        out[vid] = rows
    return out


def plain_windows(folder, n=16):
    for vid, rows in plain_resample(folder).items():
        t = len(rows)
        big = max(t, n)
        for j in range(-(-(big - n) // 1) + 1):
            beg = min(j, big - n)
            members = [rows[min(r, t - 1)] for r in range(beg, beg + n)]
            yield vid, j, beg, members


def test_clip_windows_job(spark, folder, scratch_dir):
    per_video = {}
    for vid, idx, feat, v in valid(folder):
        per_video[(vid, idx)] = prep(feat, v).ravel().tolist()
    want = [{"video_id": vid, "clip": j, "t_beg": beg, "t_mid": beg + 8.0,
             "frames": [per_video[(vid, m[1])] for m in members]}
            for vid, j, beg, members in plain_windows(folder)]
    check(frames.clip_windows_job(spark, folder, out_dir=scratch_dir), want)
    for part in ("quarantine", "videos_without_valid_frames", "windows"):
        assert os.path.isdir(os.path.join(scratch_dir, part))


def test_approx_frame_median_rank_within_one_percent(spark, folder):
    values = {}
    for vid, idx, feat, v in valid(folder):
        for ch in range(v["channels"]):
            values.setdefault((vid, ch), []).append(feat[ch::v["channels"]])
    got = {(r.video_id, r.channel): r.median for r in frames.approx_frame_median(spark, folder).collect()}
    assert set(got) == set(values)
    for key, parts in values.items():
        vals = np.sort(np.concatenate(parts).astype(np.float64))
        n = len(vals)
        lo = np.searchsorted(vals, got[key], "left")
        hi = np.searchsorted(vals, got[key], "right")
        mid = (n - 1) / 2
        assert lo - 0.01 * n - 1 <= mid <= hi + 0.01 * n


def test_window_scores_one_row_per_window(spark, folder):
    scores = frames.window_scores(spark, folder)
    n_windows = sum(1 for _ in plain_windows(folder))
    rows = scores.collect()
    assert len(rows) == n_windows
    assert len({(r.video_id, r.clip) for r in rows}) == n_windows
    assert all(r.logits is not None and len(r.logits) > 0 for r in rows)


def test_streaming_frame_windows_equal_the_batch_windows(spark, folder):
    batch = frames.sliding_windows(spark, folder).drop("frames")
    check(streams.streaming_frame_windows(spark, folder), [r.asDict() for r in batch.collect()])


def test_streaming_record_ingest_equals_the_batch_ingest(spark, folder):
    from glosswork.plans import records
    batch = records.sign_records_ingest(spark, folder)
    check(streams.streaming_record_ingest(spark, folder), [r.asDict() for r in batch.collect()])


def test_window_scores_equal_the_model_applied_in_numpy(spark, data_root):
    from glosswork.operators.scoring import linear_model_factory
    folder = os.path.join(data_root, "sf0.001")
    model = linear_model_factory()()
    windows = {(r.video_id, r.clip): np.array(r.frames, dtype=np.float32)
               for r in frames.clip_windows_job(spark, folder).collect()}
    scores = frames.window_scores(spark, folder).collect()
    assert len(scores) == len(windows)
    for r in scores:
        want = model(windows[(r.video_id, r.clip)].reshape(1, -1))
        assert np.allclose(r.logits, want["logits"][0], atol=1e-4)
        assert np.allclose(r.embds, want["embds"][0], atol=1e-4)


def test_medians_shuffle_a_few_values_of_each_video(spark):
    # More values than a summary holds, in several tasks; a null is no value.
    made = spark.range(4000, numPartitions=5).selectExpr(
        "id % 2 AS video_id", "3 AS channels",
        "array(float(id), float(-id), float(7), float(id + 4000), null, float(7)) AS feat")
    found = medians.approx_channel_median(made, points=101)
    assert "Generate explode" not in (plan := found._jdf.queryExecution().toString()) and "posexplode" not in plan
    got = {(r.video_id, r.channel): r.median for r in found.collect()}
    for video in (0, 1):
        ids = np.arange(video, 4000, 2)
        for channel, values in enumerate((np.concatenate([ids, ids + 4000]), -ids, np.full(4000, 7))):
            below, upto = (values < got[video, channel]).mean(), (values <= got[video, channel]).mean()
            assert below - 0.005 <= 0.5 <= upto + 0.005
            assert got[video, channel] in values

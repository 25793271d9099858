"""Inputs beyond the common ones: folder tables, late frames, odd JSON, shared file names."""

from __future__ import annotations

import time

import numpy as np
from pyspark.sql import functions as F

from glosswork.functions.text import fold_ascii
from glosswork.operators import frames, pages, records, scoring
from glosswork.plans import streams
from glosswork.plans.records import record_upsert_by_href
from glosswork.sources.tables import read_table
from glosswork.streaming import frames as SF

from compare import spark_rows


def test_every_letter_that_decomposes_is_folded(spark):
    df = spark.createDataFrame([("ἀ が é é Å ắ 한",)], "t string").select(fold_ascii(F.col("t")))
    assert df.first()[0] == "α か e e A a 한"


def test_lines_that_are_not_one_object_are_unparseable(spark):
    # Deliberately broken lines, made up for the test.
    good = '{"href": "h", "text": "t", "type": "n", "video": "v"}'
    lines = [good, f" {good} ", good.replace('"', "'"), good + " " + good, good + "}", good.replace('"t"', '"a\tb"'),
             "[" + good + "]", good + "," + good, good[:-5], ""]
    raw = spark.createDataFrame([(i, "a.txt", i, x) for i, x in enumerate(lines)], "rec_id long, file_name string, line_no int, line string")
    reasons = {r.rec_id: r.reason for r in records.parse_lines(raw).collect()}
    assert reasons == {i: None if i < 2 else "unparseable" for i in range(len(lines))}


def test_counts_become_any_number_of_columns(spark):
    counts = spark.createDataFrame([(None, 1), ("b", 2), ("a", 3)], "categorie string, count long")
    assert records.counts_wide(counts).first().asDict() == {"a": 3, "b": 2, "null": 1}


def _sign(categorie, gloss):
    return categorie, f"/word/{gloss}", gloss, "Nombre", ["v.mp4"]


def test_first_links_win_on_a_long_page(spark):
    links = spark.createDataFrame([(1, "u", i, "h", f"g{i % 1600}") for i in range(3200)], "page_id long, url string, pos int, href string, gloss string")
    start = time.time()
    kept = {r.pos: r.kept_pos for r in pages._first_wins(links).collect()}
    assert kept == {i: i % 1600 for i in range(3200)} and time.time() - start < 10


def test_streams_read_tables_of_several_files(spark, data_root, scratch_dir):
    odd = f"{data_root}/odd"
    for name in ("sign_records", "clip_frames", "sign_videos"):
        read_table(spark, odd, name).repartition(3).write.parquet(f"{scratch_dir}/{name}.parquet")
    for job in (streams.streaming_record_ingest, streams.streaming_frame_windows):
        assert spark_rows(job(spark, scratch_dir)) == spark_rows(job(spark, odd))


def test_late_frame_takes_back_windows(spark, scratch_dir):
    videos = spark.createDataFrame([(1, "u", 16.0, 1, 1, 3, 1, None)], "video_id long, url string, fps double, height int, width int, channels int, n_frames int, decoded_at timestamp")
    frame = lambda *f: spark.createDataFrame([(1, 0, list(f))], SF.FRAME_SCHEMA)
    source, out = f"{scratch_dir}/frames", f"{scratch_dir}/windows"
    frame(1.0, 2.0, 3.0).coalesce(1).write.parquet(source)
    SF.run_frame_windows(spark, source, out).awaitTermination()
    assert SF.read_windows(spark, out, videos, n=1).count() == 1
    frame(9.0, 9.0, 9.0).coalesce(1).write.mode("append").parquet(source)
    SF.run_frame_windows(spark, source, out).awaitTermination()
    left = SF.read_windows(spark, out, videos, n=1).count()
    assert left == frames.valid_frames(spark.read.parquet(source), videos).count() == 0


def test_models_may_return_logits_alone(spark):
    windows = spark.createDataFrame([(1, 0, 0.5, [[1.0, 2.0], [3.0, 4.0]])], "video_id long, clip int, t_mid double, frames array<array<float>>")

    def make_model():
        return lambda x: {"logits": np.stack([x.sum(axis=1), x[:, 0]], axis=1)}

    row = scoring.score_windows(windows, make_model, 2, 2).first()
    assert row.logits == [10.0, 1.0] and row.embds is None


def test_upsert_into_an_earlier_result(spark, data_root):
    odd = f"{data_root}/odd"
    whole = record_upsert_by_href(spark, odd)
    assert spark_rows(record_upsert_by_href(spark, odd, whole)) == spark_rows(whole)

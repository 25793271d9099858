"""Timelines, coverage reports, lookups that fail, and cleaned files, on small rows made up for the tests."""

from __future__ import annotations

import json
import os
import random
from itertools import groupby

import numpy as np
import pytest

from glosswork.operators import records as R
from glosswork.operators import scoring as S
from glosswork.plans.records import gloss_table_from_files


@pytest.mark.parametrize("block", [1, 3, 4096])
def test_timeline_merges_runs_of_one_class(spark, block):
    rnd = random.Random(5)
    rows = [(v, c, c + 8.0, rnd.choice([1, 1, 1, 2]), rnd.random()) for v in range(4) for c in range(v * 9 + 1)]
    want = set()
    for (v, k), run in groupby(rows, key=lambda r: (r[0], r[3])):
        run = list(run)
        want.add((v, run[0][1], run[-1][1], run[0][2], run[-1][2], k, max(r[4] for r in run)))
    tops = spark.createDataFrame(rows, "video_id long, clip int, t_mid double, class_id int, peak double")
    got = S.timeline(tops, block).select("video_id", "first_clip", "last_clip", "t_from", "t_to", "class_id", "peak")
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_top_class_takes_the_smaller_of_equals(spark):
    frame = [float(k % 5) / 4 for k in range(48)]
    windows = spark.createDataFrame([(1, 0, 8.0, [frame] * 16), (2, 0, 8.0, [[0.0] * 48] * 16)],
                                    "video_id long, clip int, t_mid double, frames array<array<float>>")
    got = {r.video_id: (r.class_id, r.peak) for r in S.top_classes(windows).collect()}
    logits = [sum((((c + 1) * (k + 1)) % 1069 / 1069 - 0.5) * frame[k] for k in range(48)) for c in range(1064)]
    assert got[1][0] == int(np.argmax(logits)) and got[1][1] == pytest.approx(max(logits))
    assert got[2] == (0, 0.0)


def test_dataset_coverage_counts_each_step(spark):
    def line(video):
        return json.dumps({"href": "/w/?q=a", "text": "a", "type": "Nombre", "video": video})

    lines = [("a.txt", line("u1")), ("a.txt", line("u1")), ("a.txt", line("u2")), ("a.txt", line("u3")),
             ("a.txt", line("no-video")), ("a.txt", line(None)), ("a.txt", "{"), ("A.txt", "")]
    raw = spark.createDataFrame([(i, f, x) for i, (f, x) in enumerate(lines)], "rec_id long, file_name string, line string")
    videos = spark.createDataFrame([(1, "u1"), (2, "u1"), (3, "u2")], "video_id long, url string")
    usable = spark.createDataFrame([(1,), (2,)], "video_id long")
    got = {tuple(r) for r in R.dataset_coverage(raw, videos, usable).collect()}
    assert got == {("a", 7, 1, 2, 4, 3, 2), ("A", 1, 1, 0, 0, 0, 0)}


def test_video_links_and_shared_urls(spark):
    from glosswork.operators.frames import media_url_reuse

    videos = spark.createDataFrame([(1, "u1"), (2, "u1"), (3, "u2")], "video_id long, url string")
    records = spark.createDataFrame([(10, "u1"), (11, "u2"), (12, "no-video"), (13, None), (14, "u4")],
                                    "rec_id long, video string")
    assert sorted(map(tuple, R.video_url_links(records, videos).collect())) == [
        (10, 1, "u1"), (10, 2, "u1"), (11, 3, "u2")]
    assert [tuple(r) for r in media_url_reuse(videos).collect()] == [("u1", 2, [1, 2])]


def test_cleaned_files_become_a_gloss_table(spark, scratch_dir):
    first = {"href": "/w/?q=dos%20d%C3%ADas", "text": "días \n\"x\" ", "type": None, "video": "u", "categorie": "a b"}
    other = first | {"href": None, "categorie": "c"}

    def write(name, rows):
        with open(os.path.join(scratch_dir, name), "w", encoding="utf-8") as f:
            json.dump(rows, f, indent=4, ensure_ascii=False)

    write("a.json", [first, first])
    write("b.json", [other])
    got = gloss_table_from_files(spark, scratch_dir).collect()
    assert sorted((r.categorie, r.href, r.text, r.grammar_categorie, r.gloss) for r in got) == [
        ("a b", first["href"], first["text"], None, "dos días")] * 2 + [("c", None, first["text"], None, None)]
    write("c.json", [{k: v for k, v in first.items() if k != "text"}])
    with pytest.raises(ValueError, match="differ in their keys"):
        gloss_table_from_files(spark, scratch_dir)
    write("c.json", [first | {"more": 1}])
    with pytest.raises(ValueError, match="more"):
        gloss_table_from_files(spark, scratch_dir)

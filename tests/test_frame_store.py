"""Frames stored in buckets give the same results without being shuffled."""

from __future__ import annotations

import re
import uuid

import pytest

from glosswork.plans import frames as jobs
from glosswork.operators import frames as W
from glosswork.sources.frame_store import store_frames, stored_frames
from glosswork.sources.tables import clip_frames, sign_videos

from compare import spark_rows


@pytest.fixture(scope="module")
def table(spark, data_root):
    name = f"frames_{uuid.uuid4().hex}"
    frames = clip_frames(spark, f"{data_root}/odd")
    # The second half arrives later.
    store_frames(frames.where("idx % 2 = 0"), name, 12)
    store_frames(frames.where("idx % 2 = 1 OR idx IS NULL"), name, 12, mode="append")
    yield name
    spark.sql(f"DROP TABLE {name}")


def shuffled_columns(df) -> list[str]:
    """Inputs of each shuffle in the plan."""
    plan = df._jdf.queryExecution().explainString(df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    return re.findall(r"^\(\d+\) Exchange\nInput \[\d+\]: \[(.*)\]", plan, re.M)


def test_preprocessing_stored_frames_moves_no_contents(spark, data_root, table):
    odd = f"{data_root}/odd"
    plain, stored = jobs.frame_preprocess(spark, odd), jobs.frame_preprocess(spark, odd, stored_frames(spark, table))
    assert any("feat" in columns for columns in shuffled_columns(plain))
    assert not any("feat" in columns for columns in shuffled_columns(stored))
    assert spark_rows(stored) == spark_rows(plain)


def test_other_jobs_read_stored_frames(spark, data_root, table):
    odd = f"{data_root}/odd"
    frames, videos = stored_frames(spark, table), sign_videos(spark, odd)
    assert spark_rows(W.frame_validation(frames, videos)) == spark_rows(jobs.frame_validation(spark, odd))
    windows = jobs.clip_windows_job(spark, odd, frames=frames)
    assert spark_rows(windows) == spark_rows(jobs.clip_windows_job(spark, odd))
    assert spark_rows(W.frame_quarantine(frames, videos)) == spark_rows(W.frame_quarantine(clip_frames(spark, odd), videos))

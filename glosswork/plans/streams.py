"""Streaming jobs over a folder of input tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from glosswork.session import scratch_path
from glosswork.sources.tables import sign_videos, table_path
from glosswork.streaming import frames as SF
from glosswork.streaming import records as SR


def _stream_path(base_dir: str, name: str) -> str:
    """A pattern for the table alone, which a stream reads whether it is a file or a folder of files."""
    return table_path(base_dir, name)[:-1] + "[t]"


def streaming_record_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream ``sign_records`` into the clean record table and return it.

    Without ``out_dir`` a fresh folder in the shared checkpoint folder holds
    the table and the stream's checkpoint; pass the same ``out_dir`` again
    to resume a stopped run.
    """
    out_dir = out_dir or scratch_path(spark, f"glosswork-record-stream-{uuid.uuid4().hex}")
    SR.run_record_ingest(spark, _stream_path(base_dir, "sign_records"), out_dir).awaitTermination()
    return SR.read_ingested(spark, out_dir)


def streaming_frame_windows(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream ``clip_frames`` into per-video windows and return the current windows."""
    out_dir = out_dir or scratch_path(spark, f"glosswork-window-stream-{uuid.uuid4().hex}")
    SF.run_frame_windows(spark, _stream_path(base_dir, "clip_frames"), out_dir).awaitTermination()
    return SF.read_windows(spark, out_dir, sign_videos(spark, base_dir)).drop("frames")

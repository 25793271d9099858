"""Approximate medians of frame values.

A task sums up the frames of a video by a few of their sorted values, and only
those are shuffled and merged. One row per value would be a hundred times the frames.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The summaries are made on the workers, to which this module travels by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SUMMARIES = "video_id long, channel int, points array<double>, weight double"


def evenly(values: np.ndarray, points: int) -> tuple[np.ndarray, float]:
    """At most ``points`` of the values, at even distances in their order, and how many each stands for."""
    k = min(points, len(values))
    at = ((2 * np.arange(k) + 1) * len(values) - 1) // (2 * k) if k else np.arange(0)
    return np.sort(values)[at], len(values) / max(k, 1)


def approx_channel_median(valid: DataFrame, points: int = 255) -> DataFrame:
    """Approximate median of the raw values per video and channel.

    The result is one of the values. Its rank is off by at most 1 / (2 ``points``) of
    their number. With odd ``points`` it is exact for a video whose frames one task reads together.
    """
    def summarise(batches):
        for batch in batches:
            videos, channels = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("video_id", "channels"))
            found = []
            for video in np.unique(videos):
                rows = np.flatnonzero(videos == video)
                count = int(channels[rows[0]])
                held = batch.column("feat").take(pa.array(rows)).flatten()
                values, known = held.to_numpy(zero_copy_only=False).astype(float), held.is_valid().to_numpy(zero_copy_only=False)
                found += [(video, c, *evenly(values[c::count][known[c::count]], points)) for c in range(min(count, len(values)))]
            yield pa.RecordBatch.from_arrays(
                [pa.array([f[i] for f in found], t) for i, t in enumerate((pa.int64(), pa.int32(), pa.list_(pa.float64()), pa.float64()))],
                ["video_id", "channel", "points", "weight"])

    merged = (valid.select("video_id", "channels", "feat").mapInArrow(summarise, SUMMARIES)
              .groupBy("video_id", "channel")
              .agg(F.collect_list(F.struct("points", "weight")).alias("held"), F.sum(F.size("points") * F.col("weight")).alias("total")))
    weighed = F.flatten(F.transform("held", lambda h: F.transform(
        h["points"], lambda p: F.struct(p.alias("value"), h["weight"].alias("weight")))))
    # Sums of weights are rounded, so the middle counts as reached a little before.
    middle = F.col("total") / 2 * (1 - 1e-12)
    start = F.struct(F.lit(0.0).alias("upto"), F.lit(None).cast("double").alias("median"))

    def step(done, p):
        upto = done["upto"] + p["weight"]
        return F.struct(upto.alias("upto"), F.coalesce(done["median"], F.when(upto >= middle, p["value"])).alias("median"))

    return merged.select("video_id", "channel", F.aggregate(F.sort_array(weighed), start, step)["median"].alias("median"))

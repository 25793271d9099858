"""Bring frames of any size to one square size, by bilinear interpolation.

Frames of one size are stretched together with numpy inside each Arrow batch:
an interpolated frame is a few array lookups, where the same sum written with
array functions would be interpreted anew for each value.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The stretching UDF travels to the workers by value, like the HTML scanner.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Values of frames that a task stretches at once.
CHUNK_VALUES = 1 << 18


def sample_points(length: int, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each of ``size`` output positions: the source positions beside its centre and how far it is past the first."""
    at = np.clip((np.arange(size) + 0.5) * length / size - 0.5, 0, length - 1)
    first = np.floor(at).astype(np.int64)
    return first, np.minimum(first + 1, length - 1), at - first


def stretch(frames: np.ndarray, size: int) -> np.ndarray:
    """Stored frames (n, height, width, BGR or grey) as (n, channels, size, size), RGB, scaled to 0..1.

    A frame is divided by 255 if its maximum exceeds 1. Mixing a value with an
    equal one leaves it as it is, and no result lies outside the two.
    """
    scaled = np.where(frames.max(axis=(1, 2, 3), keepdims=True) > 1, (frames / 255.0).astype(np.float32), frames)
    x = scaled[..., ::-1].transpose(0, 3, 1, 2).astype(np.float64)
    top, bottom, down = sample_points(x.shape[2], size)
    left, right, across = sample_points(x.shape[3], size)

    def mix(a: np.ndarray, b: np.ndarray, share: np.ndarray) -> np.ndarray:
        return a + share * (b - a)

    rows = mix(x[:, :, top], x[:, :, bottom], down[:, None])
    return mix(rows[..., left], rows[..., right], across).astype(np.float32)


def stretched(feat: Column, height: Column, width: Column, channels: Column, size: int) -> Column:
    """``feat`` of a stored frame as ``channels`` x ``size`` x ``size`` values, channel-major RGB."""
    @F.arrow_udf("array<float>")
    def run(feat: pa.Array, height: pa.Array, width: pa.Array, channels: pa.Array) -> pa.Array:
        shapes = np.stack([c.to_numpy(zero_copy_only=False) for c in (height, width, channels)], axis=1).astype(np.int64)
        values = feat.flatten().to_numpy(zero_copy_only=False)
        starts = np.cumsum(shapes.prod(1)) - shapes.prod(1)
        ends = np.concatenate([[0], np.cumsum(shapes[:, 2] * size * size)])
        out = np.empty(ends[-1], np.float32)
        for h, w, c in np.unique(shapes, axis=0).tolist():
            same = np.flatnonzero((shapes == (h, w, c)).all(1))
            step = max(1, CHUNK_VALUES // (h * w * c))
            for rows in (same[i:i + step] for i in range(0, len(same), step)):
                frames = values[starts[rows][:, None] + np.arange(h * w * c)].reshape(-1, h, w, c)
                out[ends[rows][:, None] + np.arange(c * size * size)] = stretch(frames, size).reshape(len(rows), -1)
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(out))

    return run(feat, height, width, channels)


def resize(valid: DataFrame, size: int) -> DataFrame:
    """Valid frames brought to ``size`` x ``size``; ``height`` and ``width`` are set to it.

    Left out are frames without values or with null or NaN among them, and those
    with other than one or three channels. All other columns stay.
    """
    whole = ~F.exists("feat", lambda x: x.isNull() | F.isnan(x))
    usable = valid.where((F.size("feat") > 0) & whole & F.col("channels").isin(1, 3))
    square = F.lit(size).cast("int")
    return (usable.withColumn("feat", stretched(F.col("feat"), F.col("height"), F.col("width"), F.col("channels"), size))
            .withColumn("height", square).withColumn("width", square))

"""Batch scoring of frame windows with a caller-supplied video model.

Scoring goes through ``predict_batch_udf``: Spark hands the model Arrow
batches of windows as numpy tensors, and the model is built once per
Python worker. Any callable mapping a ``(batch, n, values)`` float array to
``{"logits": (batch, classes)[, "embds": (batch, d)]}`` can be plugged in.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

SCORE_TYPE = T.StructType([
    T.StructField("logits", T.ArrayType(T.FloatType())),
    T.StructField("embds", T.ArrayType(T.FloatType())),
])

TOP_TYPE = T.StructType([T.StructField("class_id", T.IntegerType()), T.StructField("peak", T.DoubleType())])


def linear_model_factory(n_frames: int = 16, n_values: int = 48, n_classes: int = 16,
                         n_embed: int = 8, seed: int = 7) -> Callable[[], Callable]:
    """A fixed random linear video model, useful as a stand-in scorer.

    The window is averaged over time, projected to an embedding, then to
    class logits. Weights come from ``seed`` so every worker builds the same
    model.
    """

    def make():
        rng = np.random.default_rng(seed)
        w_embed = rng.standard_normal((n_values, n_embed)).astype(np.float32)
        w_out = rng.standard_normal((n_embed, n_classes)).astype(np.float32)

        def predict(windows: np.ndarray) -> dict[str, np.ndarray]:
            x = windows.reshape(len(windows), n_frames, n_values).mean(axis=1)
            embds = x @ w_embed
            return {"logits": embds @ w_out, "embds": embds}

        return predict

    return make


def periodic_model_factory(n_frames: int = 16, n_values: int = 48, n_classes: int = 1064,
                           period: int = 1069) -> Callable[[], Callable]:
    """A linear video model with weights from a formula, the stand-in for timelines.

    Class c weighs the window's mean of value k by
    ``((c + 1) * (k + 1) mod period) / period - 0.5``. The whole-number part is
    summed first, so classes that tie do so exactly.
    """

    def make():
        whole = (np.outer(np.arange(1, n_values + 1), np.arange(1, n_classes + 1)) % period).astype(np.float64)

        def predict(windows: np.ndarray) -> dict[str, np.ndarray]:
            means = windows.reshape(len(windows), n_frames, n_values).astype(np.float64).mean(axis=1)
            return {"logits": means @ whole / period - 0.5 * means.sum(axis=1, keepdims=True)}

        return predict

    return make


def score_column(frames: Column, make_model: Callable[[], Callable], n_frames: int,
                 n_values: int, batch_size: int = 256) -> Column:
    """Model output struct for a column of windows (``array<array<float>>``)."""
    def make():
        predict = make_model()

        def scored(windows: np.ndarray) -> dict[str, np.ndarray]:
            # A model without embeddings has empty ones, which become null below.
            return {"embds": np.zeros((len(windows), 0), np.float32)} | predict(windows)

        return scored

    udf = predict_batch_udf(make, return_type=SCORE_TYPE, batch_size=batch_size,
                            input_tensor_shapes=[[n_frames * n_values]])
    return udf(F.flatten(frames))


def score_windows(windows: DataFrame, make_model: Callable[[], Callable] | None = None,
                  n_frames: int = 16, n_values: int = 48, batch_size: int = 256) -> DataFrame:
    """``(video_id, clip, t_mid, logits, embds)`` for every window.

    ``embds`` is null for a model that returns logits alone.
    """
    model = make_model or linear_model_factory(n_frames, n_values)
    scored = windows.select("video_id", "clip", "t_mid",
                            score_column(F.col("frames"), model, n_frames, n_values,
                                         batch_size).alias("s"))
    return scored.select("video_id", "clip", "t_mid", "s.logits",
                         F.when(F.size("s.embds") > 0, F.col("s.embds")).alias("embds"))


def top_classes(windows: DataFrame, make_model: Callable[[], Callable] | None = None,
                n_frames: int = 16, n_values: int = 48, batch_size: int = 256) -> DataFrame:
    """``(video_id, clip, t_mid, class_id, peak)``: each window's class of largest logit.

    Ties go to the smaller class. Only the winner leaves the model's worker;
    embeddings, if the model has them, are not used.
    """
    model = make_model or periodic_model_factory(n_frames, n_values)

    def make():
        predict = model()

        def top(batch: np.ndarray) -> dict[str, np.ndarray]:
            logits = np.asarray(predict(batch)["logits"])
            return {"class_id": logits.argmax(axis=1).astype(np.int32), "peak": logits.max(axis=1).astype(np.float64)}

        return top

    udf = predict_batch_udf(make, return_type=TOP_TYPE, batch_size=batch_size,
                            input_tensor_shapes=[[n_frames * n_values]])
    return (windows.select("video_id", "clip", "t_mid", udf(F.flatten("frames")).alias("s"))
            .select("video_id", "clip", "t_mid", "s.class_id", "s.peak"))


def _merged(rows: DataFrame, group: list[str]) -> DataFrame:
    """Join neighbouring segments of one class inside each group."""
    order = Window.partitionBy(*group).orderBy("first_clip")
    follows = ((F.lag("class_id").over(order) == F.col("class_id"))
               & (F.lag("last_clip").over(order) + 1 == F.col("first_clip")))
    marked = rows.withColumn("_new", F.when(follows, 0).otherwise(1))
    numbered = marked.withColumn("_seg", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*group, "_seg").agg(
        F.min("first_clip").alias("first_clip"), F.max("last_clip").alias("last_clip"),
        F.min("t_from").alias("t_from"), F.max("t_to").alias("t_to"),
        F.first("class_id").alias("class_id"), F.max("peak").alias("peak")).drop("_seg")


def timeline(tops: DataFrame, block: int = 4096) -> DataFrame:
    """Merge neighbouring clips of equal top class into segments per video.

    Clips are merged inside blocks of ``block`` clips. Then only the first and
    the last segment of each block can go on in another block, so just those
    are compared along the whole video.
    """
    clips = tops.select("video_id", F.floor(F.col("clip") / block).alias("_b"), F.col("clip").alias("first_clip"),
                        F.col("clip").alias("last_clip"), F.col("t_mid").alias("t_from"),
                        F.col("t_mid").alias("t_to"), "class_id", "peak")
    whole = Window.partitionBy("video_id", "_b")
    local = _merged(clips, ["video_id", "_b"]).withColumn(
        "_border", (F.col("first_clip") == F.min("first_clip").over(whole))
        | (F.col("last_clip") == F.max("last_clip").over(whole))).drop("_b")
    joined = _merged(local.where("_border").drop("_border"), ["video_id"])
    return joined.unionByName(local.where("NOT _border").drop("_border"))

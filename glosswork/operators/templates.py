"""Recognise signs by the nearest of learned templates.

A window of frames becomes a vector by a model that the caller may supply. The
template of a sign is the mean vector of all its windows.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.functions import array_to_vector, predict_batch_udf, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from glosswork.operators.labels import dense_index
from glosswork.session import materialize

# The search travels to the workers by value, like the HTML scanner.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Templates compared in one pass; their vectors are sent to all executors.
TEMPLATES_PER_PASS = 1 << 16
#: Distances that a task holds at once.
CHUNK = 1 << 19


def mean_model() -> Callable[[np.ndarray], np.ndarray]:
    """The plain model: each value of the frames, averaged over the window."""
    return lambda windows: windows.astype(np.float64).mean(axis=1)


def window_vectors(windows: DataFrame, make_model: Callable[[], Callable] | None = None, n_frames: int = 16,
                   n_values: int = 48, batch_size: int = 256) -> DataFrame:
    """Replace ``frames`` by ``vector``, the model's output for the window.

    ``make_model`` builds, once per worker, a function from windows (batch,
    n_frames, n_values) to vectors (batch, any length).
    """
    build = make_model or mean_model

    def make() -> Callable:
        model = build()
        return lambda flat: np.asarray(model(flat.reshape(-1, n_frames, n_values)), np.float64)

    udf = predict_batch_udf(make, return_type=ArrayType(DoubleType()), batch_size=batch_size,
                            input_tensor_shapes=[[n_frames * n_values]])
    return windows.withColumn("vector", udf(F.flatten("frames"))).drop("frames")


def learn_templates(vectors: DataFrame, by: str = "url") -> DataFrame:
    """Mean vector of each value of ``by``; partial means are formed before the shuffle."""
    means = vectors.groupBy(by).agg(Summarizer.mean(array_to_vector("vector")).alias("_mean"))
    return means.select(by, vector_to_array("_mean").alias("template"))


def nearest_rows(vectors: np.ndarray, templates: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest template of each vector, the first of equally near ones, and its distance."""
    best, distance = np.empty(len(vectors), np.int64), np.empty(len(vectors))
    squares = (templates ** 2).sum(1)
    step = max(1, CHUNK // len(templates))
    for at in range(0, len(vectors), step):
        v = vectors[at:at + step]
        rough = (v ** 2).sum(1)[:, None] - 2 * v @ templates.T + squares
        # The product is quick but rounds; whatever it can't tell apart is measured exactly.
        slack = 1e-9 * ((v ** 2).sum(1) + squares.max())
        row, found = np.nonzero(rough <= (rough.min(1) + slack)[:, None])
        exact = np.sqrt(((v[row] - templates[found]) ** 2).sum(1))
        order = np.lexsort((found, exact, row))
        first = order[np.concatenate([[True], np.diff(row[order]) > 0])]
        best[at:at + step], distance[at:at + step] = found[first], exact[first]
    return best, distance


def nearest_template(vectors: DataFrame, templates: DataFrame, by: str = "url", per_pass: int = TEMPLATES_PER_PASS) -> DataFrame:
    """Add the nearest template to each row: ``sign_url`` and ``distance``; both null without templates.

    Of equally near templates the first by name (as bytes) is taken. Templates
    are sent to the executors ``per_pass`` at a time, so their size stays bounded
    however many signs there are; as a rule one pass is enough.
    """
    numbered = materialize(dense_index(templates, [by], "_i"), "templates")
    rows = vectors.withColumn("sign_url", F.lit(None).cast("string")).withColumn("distance", F.lit(None).cast("double"))
    schema, sc = rows.schema, vectors.sparkSession.sparkContext
    for start in range(0, numbered.count(), per_pass):
        block = numbered.where(F.col("_i").between(start, start + per_pass - 1)).orderBy("_i").collect()
        sent = sc.broadcast(([r[by] for r in block], np.array([r["template"] for r in block])))

        def search(batches, sent=sent):
            names, matrix = sent.value
            for batch in batches:
                if not batch.num_rows:
                    continue
                v = batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
                best, distance = nearest_rows(v, matrix)
                before = batch.column("distance").to_numpy(zero_copy_only=False).astype(float)
                nearer = ~(before <= distance)
                url = [names[b] if n else u for b, n, u in zip(best, nearer, batch.column("sign_url").to_pylist())]
                new = {"sign_url": pa.array(url, pa.string()), "distance": pa.array(np.where(nearer, distance, before))}
                yield pa.RecordBatch.from_pydict({n: new.get(n, batch.column(n)) for n in batch.schema.names})

        rows = rows.mapInArrow(search, schema)
    return rows

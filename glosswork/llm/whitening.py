"""Whitening of embedding vectors: components without correlation, each of variance 1.

The covariance matrix is never formed. Each block of vectors is centred and
reduced to a small triangle by a QR factorisation, and triangles are merged with
the distance between their blocks' means, a few at a time, until one is left.
Its singular values and vectors give the components.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from glosswork.llm.bidiagonal import right_singular
from glosswork.session import materialize_counted

COMPONENTS = 32
#: Triangles that one task merges.
MERGED = 8
CHUNK_VALUES = 1 << 20

#: Vectors so far: how many, their sums by dimension, and a triangle R with R'R = n x their covariance.
State = tuple[int, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Whitening:
    """Fitted components, by falling variance. ``sums`` are exact for whole numbers."""

    n: int
    sums: list
    directions: np.ndarray
    variances: np.ndarray
    explained: list[float]
    identity_error: float


def reduce_rows(x: np.ndarray) -> State:
    """The state of a block of vectors, centred before anything is multiplied."""
    near = (x - x[0]).astype(float)
    return len(x), x.sum(0), np.linalg.qr(near - near.mean(0), mode="r")


def merge(states: list[State]) -> State:
    """The state of all blocks together."""
    n = sum(s[0] for s in states)
    # Python's whole numbers don't overflow, and their differences lose nothing.
    sums = [s[1].astype(object) for s in states]
    total = sum(sums)
    apart = [((own * n - total * k) / (k * n)).astype(float) * k ** 0.5 for own, (k, *_) in zip(sums, states)]
    return n, total.astype(states[0][1].dtype), np.linalg.qr(np.vstack([*(s[2] for s in states), *apart]), mode="r")


def usable(vector: str | Column) -> Column:
    """True for vectors that are not null and hold only finite numbers."""
    return F.coalesce(F.forall(vector, lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False))), F.lit(False))


def _matrix(column: pa.Array, length: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, length)


def _state_table(length: int, block: int, state: State) -> pa.RecordBatch:
    n, sums, r = state
    return pa.RecordBatch.from_pydict({"length": pa.array([length], pa.int32()), "block": pa.array([block], pa.int32()),
                                       "n": pa.array([n], pa.int64()), "sums": pa.array([sums]), "r": pa.array([r.ravel()])})


def _states(rows: list[dict]) -> list[State]:
    kind = np.int64 if isinstance(rows[0]["sums"][0], int) else np.float64
    return [(r["n"], np.array(r["sums"], kind), np.array(r["r"]).reshape(-1, r["length"])) for r in rows]


def fit(rows: DataFrame, vector: str = "embedding", components: int = COMPONENTS) -> Whitening | None:
    """Fit the components to all usable vectors; None if there are none.

    The dimension is the length that most vectors have (of equal counts, the
    longer); vectors of other lengths and empty ones are left out. Components
    without variance are not given, so there may be fewer than asked for.
    Repeated vectors count as often as they occur. Only one triangle for every
    :data:`MERGED` blocks at most reaches the driver at the end, at any size of the table.
    """
    element = rows.schema[vector].dataType.elementType
    number = "double" if isinstance(element, (FloatType, DoubleType)) else "long"
    schema = f"length int, block int, n long, sums array<{number}>, r array<double>"

    def reduce_all(batches):
        held: dict[int, list[State]] = {}
        for batch in batches:
            lengths = batch.column("length").to_numpy()
            for length in np.unique(lengths).tolist():
                x = _matrix(batch.column("v").filter(pa.array(lengths == length)), length)
                step = max(length, CHUNK_VALUES // length)
                for at in range(0, len(x), step):
                    states = held.setdefault(length, [])
                    states.append(reduce_rows(x[at:at + step]))
                    if len(states) == MERGED:
                        held[length] = [merge(states)]
        for length, states in held.items():
            yield _state_table(length, TaskContext.get().partitionId(), merge(states))

    def merge_group(table: pa.Table) -> pa.Table:
        found = table.sort_by("block").to_pylist()
        merged = _state_table(found[0]["length"], found[0]["block"] // MERGED, merge(_states(found)))
        return pa.Table.from_batches([merged])

    vectors = (rows.where(usable(vector)).select(F.col(vector).cast(f"array<{number}>").alias("v"))
               .withColumn("length", F.size("v")).where("length > 0"))
    states, _ = materialize_counted(vectors.mapInArrow(reduce_all, schema), "triangles")
    most = states.groupBy("length").agg(F.sum("n").alias("n"), F.count("*").alias("rows")).orderBy(F.desc("n"), F.desc("length")).first()
    if most is None:
        return None
    states, left = states.where(F.col("length") == most["length"]), most["rows"]
    while left > MERGED:
        by_block = states.groupBy("length", F.floor(F.col("block") / MERGED))
        states, left = materialize_counted(by_block.applyInArrow(merge_group, schema), "triangles")
    n, sums, r = merge(_states([s.asDict() for s in states.orderBy("block").collect()]))
    return solve(n, sums, r, components)


def solve(n: int, sums: np.ndarray, r: np.ndarray, components: int = COMPONENTS) -> Whitening:
    """Components from the merged state of all vectors."""
    square = np.zeros((r.shape[1], r.shape[1]))
    square[:len(r)] = r
    values, directions = right_singular(square, components)
    # The sign is free; the largest entry is made positive, however the rows were dealt.
    largest = np.abs(directions).argmax(0) if directions.size else []
    directions = directions * np.sign(directions[largest, np.arange(directions.shape[1])])
    values, total = values[:directions.shape[1]], values.sum()
    white = square @ directions / np.sqrt(values)
    error = np.abs(white.T @ white - np.eye(len(values))).max(initial=0.0)
    return Whitening(n, sums.tolist(), directions, values / n, (values / total if total else values).tolist(), float(error))


def whiten(rows: DataFrame, model: Whitening | None, vector: str = "embedding", output: str = "whitened") -> DataFrame:
    """Add the whitened vector of each row as ``output``, which replaces a column of that name.

    Rows whose vector :func:`fit` leaves out are dropped; all of them without a model.
    """
    if model is None:
        return rows.where("false").withColumn(output, F.lit(None).cast("array<double>"))
    whole_numbers = isinstance(model.sums[0], int)
    near = np.array([s // model.n if whole_numbers else s / model.n for s in model.sums])
    rest = np.array([s % model.n / model.n if whole_numbers else 0.0 for s in model.sums])
    scaled = model.directions / np.sqrt(model.variances)

    @F.arrow_udf("array<double>")
    def project(v: pa.Array) -> pa.Array:
        out = ((_matrix(v, len(near)) - near).astype(float) - rest) @ scaled
        return pa.ListArray.from_arrays(np.arange(len(v) + 1, dtype=np.int32) * out.shape[1], out.ravel())

    kind = "long" if whole_numbers else "double"
    same = rows.where(usable(vector) & (F.size(vector) == len(near)))
    return same.withColumn(output, project(F.col(vector).cast(f"array<{kind}>")))

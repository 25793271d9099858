"""Document fingerprints by winnowing.

Every run of ``GRAM`` characters is hashed with a rolling hash. Of each
``WINDOW`` successive hashes the smallest is chosen, the rightmost of equal
ones, and its position is kept. Two texts that share a passage of
``GRAM + WINDOW - 1`` characters therefore share a chosen hash.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glosswork.llm.tokens import mix

GRAM = 12
WINDOW = 32

_BASE = np.uint64(0x9E3779B97F4A7C15)


def gram_hashes(codes: np.ndarray, gram: int = GRAM) -> np.ndarray:
    """32-bit hashes of all runs of ``gram`` characters; a shorter text is one run."""
    h = mix(codes.astype(np.uint64) + _BASE)
    length = 1
    # A run of n characters hashes as two overlapping or adjacent shorter runs.
    while length < min(gram, len(codes)):
        step = min(length, min(gram, len(codes)) - length)
        h = h[:-step] * _BASE + (h[step:] ^ (h[step:] >> np.uint64(29)))
        length += step
    return (mix(h) >> np.uint64(32)).astype(np.uint32)


def winnow(text: str | None, gram: int = GRAM, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Chosen hashes of a text and their positions in characters; none for an empty text."""
    codes = np.frombuffer((text or "").encode("utf-32-le"), np.uint32)
    if not len(codes):
        return np.zeros(0, np.uint32), np.zeros(0, np.int64)
    hashes = gram_hashes(codes, gram)
    # The smallest key is the smallest hash, and of equal ones the rightmost.
    keys = (hashes.astype(np.uint64) << np.uint64(32)) | np.arange(len(hashes), 0, -1).astype(np.uint64)
    length = 1
    while length < min(window, len(hashes)):
        step = min(length, min(window, len(hashes)) - length)
        keys = np.minimum(keys[:-step], keys[step:])
        length += step
    keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])]
    return (keys >> np.uint64(32)).astype(np.uint32), len(hashes) - (keys & np.uint64(0xFFFFFFFF)).astype(np.int64)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of the different hashes of both texts that both have; 1 for two empty texts."""
    a, b = np.unique(a), np.unique(b)
    if not len(a) and not len(b):
        return 1.0
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both / (len(a) + len(b) - both)


def as_text(hashes: np.ndarray) -> str:
    """The hashes in text order, each as eight hexadecimal digits."""
    return hashes.astype(">u4").tobytes().hex(" ", 4) if len(hashes) else ""


def document_fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text",
                          gram: int = GRAM, window: int = WINDOW) -> DataFrame:
    """One row per document: ``doc_id``, ``hashes`` and ``positions`` as equally long arrays.

    A null text counts as empty and gets empty arrays; a text shorter than
    ``gram`` gets one hash of the whole text. Equal texts get equal rows.
    Repeated rows stay, and other columns are not looked at.
    """
    def scan(batches):
        for b in batches:
            chosen = [winnow(t, gram, window) for t in b.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id"), pa.array([h.astype(np.int64) for h, _ in chosen], pa.list_(pa.int64())),
                 pa.array([p for _, p in chosen], pa.list_(pa.int64()))], ["doc_id", "hashes", "positions"])

    rows = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(scan, "doc_id long, hashes array<long>, positions array<long>")


def compare_fingerprints(rows: DataFrame, text: str, others: tuple[str, ...], gram: int = GRAM, window: int = WINDOW) -> DataFrame:
    """Fingerprint a column of texts and compare it with other texts in the same row.

    The text columns give way to ``fingerprint`` (the chosen hashes), its
    ``positions`` and, for each of ``others``, ``<name>_fingerprint`` and
    ``near_<name>``, their likeness from 0 to 1. All other columns stay. Null texts
    count as empty.
    """
    kept = [f for f in rows.schema.fields if f.name not in (text, *others)]
    added = [f"{o}_fingerprint string, near_{o} double" for o in others]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), "fingerprint string", "positions array<long>", *added])

    def scan(batches):
        for whole in batches:
            for at in range(0, whole.num_rows, 512):
                b = whole.slice(at, 512)
                own = [winnow(t, gram, window) for t in b.column(text).to_pylist()]
                out = {f.name: b.column(f.name) for f in kept}
                out["fingerprint"] = pa.array([as_text(h) for h, _ in own], pa.string())
                out["positions"] = pa.array([p for _, p in own], pa.list_(pa.int64()))
                for o in others:
                    found = [winnow(t, gram, window)[0] for t in b.column(o).to_pylist()]
                    out[f"{o}_fingerprint"] = pa.array(map(as_text, found), pa.string())
                    out[f"near_{o}"] = pa.array([likeness(h, x) for (h, _), x in zip(own, found)], pa.float64())
                yield pa.RecordBatch.from_pydict(out)

    return rows.mapInArrow(scan, schema)

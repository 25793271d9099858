"""Groups of texts that have most of their wording in common, by MinHash.

Each text is described by the smallest hashes of its three-word shingles under
many orders. These are joined four at a time into bands, and texts that share a
band are linked. Of two texts with 95 % of their words alike nearly all pairs
share one; texts with only a passage in common rarely do. SimHash groups are
stricter: they suit dropping copies, these suit keeping copies apart.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glosswork.llm.components import connected_components
from glosswork.llm.tokens import Runs, in_slices, mix, utf8
from glosswork.session import materialize

SHINGLE = 3
BANDS = 16
ROWS = 4

# Multiplying by an odd number puts the hashes in another order.
_ORDERS = np.random.default_rng(11).integers(1, 1 << 63, (BANDS, ROWS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def bands(texts: list[bytes | None]) -> np.ndarray:
    """A row of ``BANDS`` hashes for each text; one with fewer words than a shingle is hashed whole."""
    out = np.zeros((len(texts), BANDS), np.uint64)
    for lo, hi in in_slices(texts):
        runs = Runs(texts[lo:hi])
        counts = np.diff(runs.first)
        for i in np.flatnonzero(counts < SHINGLE):
            out[lo + i] = xxhash.xxh64_intdigest(b" ".join((texts[lo + i] or b"").split()))
        long = np.flatnonzero(counts >= SHINGLE)
        if not len(long):
            continue
        first, hashes = runs.windows(SHINGLE)
        begin = np.searchsorted(first, runs.first[long])
        for band, orders in enumerate(_ORDERS):
            joined = np.full(len(long), band + 1, np.uint64)
            for order in orders:
                joined = mix(joined ^ np.minimum.reduceat(hashes * order, begin)) + np.uint64(band)
            out[lo + long, band] = joined
    return out


def grouped(docs: DataFrame, text: str = "text", name: str = "group") -> DataFrame:
    """Replace the column ``text`` by the group of texts that each row's text belongs to.

    Texts are linked directly or over others. Capitals and white space make no
    difference. Texts without a word are one group.
    """
    others = [c for c in docs.columns if c != text]

    def scan(batches):
        for b in batches:
            found = bands(utf8(b.column("_small"))).view(np.int64)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(found) + 1) * BANDS, pa.int32()), pa.array(found.ravel()))
            yield pa.RecordBatch.from_arrays([*(b.column(c) for c in others), lists], [*others, "_bands"])

    rows = docs.select(*others, F.lower(text).alias("_small"))
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*others).schema), "_bands array<long>"])
    banded = materialize(rows.mapInArrow(scan, schema).withColumn("_node", F.xxhash64("_bands")), "banded-texts")
    # Equal texts are one node, and each band links its nodes to the smallest: never all pairs.
    nodes = banded.groupBy("_node").agg(F.first("_bands").alias("_bands")).select("_node", F.explode("_bands").alias("band"))
    shared = nodes.groupBy("band").agg(F.min("_node").alias("b"), F.max("_node").alias("last")).where("b <> last")
    links = nodes.join(shared, "band").select(F.col("_node").alias("a"), "b")
    roots = connected_components(links).withColumnRenamed("node", "_node")
    return banded.join(roots, "_node", "left").select(*others, F.coalesce("root", "_node").alias(name))

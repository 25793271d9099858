"""Deal documents into blocks of consecutive ids.

Block borders come from dealing the ids alone into ranges, so the blocks hold
about equal numbers of rows whatever the ids look like, and no task sees more ids
than a block has. One id for each block reaches the driver.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Text in one block while the corpus is small.
BLOCK_BYTES = 16 << 20


def block_borders(docs: DataFrame, key: str, text: str, block_bytes: int = BLOCK_BYTES) -> list[int]:
    """The largest id of each block, in rising order; empty if there are no ids.

    A block's text grows with the square root of the corpus once that exceeds
    64 GB, so that blocks and the pieces that blocks exchange grow alike.
    """
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    blocks = math.ceil((total + 1) / max(block_bytes, math.isqrt(total) * 64))
    ranges = (docs.where(F.col(key).isNotNull()).select(F.col(key).alias("id")).repartitionByRange(blocks, "id")
              .withColumn("range", F.spark_partition_id()))
    return sorted(r[0] for r in ranges.groupBy("range").agg(F.max("id")).select("max(id)").collect())


def block_of(key: Column, borders: list[int]) -> Column:
    """Number of the block that an id belongs to; ids that are null go to block 0."""
    edges = np.array(borders[:-1], dtype=np.int64)

    @F.pandas_udf("int")
    def find(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(edges, ids.to_numpy(np.int64)).astype(np.int32))

    return F.when(key.isNull(), 0).otherwise(find(F.coalesce(key, F.lit(0)).cast("long")))


def follower_of(key: Column, borders: list[int]) -> Column:
    """For the largest id of a block, the number of the next block; null for other ids.

    The last block is followed by the first.
    """
    edges = np.array(borders, dtype=np.int64)

    @F.pandas_udf("int")
    def find(ids: pd.Series) -> pd.Series:
        values = ids.to_numpy(np.int64)
        at = np.searchsorted(edges, values)
        border = (at < len(edges)) & (edges[np.minimum(at, len(edges) - 1)] == values)
        return pd.Series(np.where(border, (at + 1) % len(edges), -1).astype(np.int32))

    found = find(F.coalesce(key, F.lit(0)).cast("long")) if borders else F.lit(-1)
    return F.when(key.isNotNull(), F.nullif(found, F.lit(-1)))

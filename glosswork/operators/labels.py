"""Dense sequential labels without gathering the rows in one task.

``row_number() over (order by key)`` moves every row into one partition.
Instead the rows are range-partitioned by the key and sorted inside each
partition; a tiny per-partition count table (one row per partition) gives
each partition its starting offset, and a row's number is that offset plus
its position inside the partition. The partitioned, numbered rows are
written once to the shared checkpoint folder, so the count and the final
numbering read the same rows and a lost executor does not re-run the sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glosswork.session import materialize


def dense_index(df: DataFrame, order_by: list[str], name: str = "i",
                num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: 0-based dense position of each row in ``order_by`` order.

    ``order_by`` must be a total order (unique keys), which also makes the
    numbering deterministic when a task is re-run.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id()))
    ranged = materialize(ranged, "dense-index")
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    # One row per partition: a global window over it is cheap and bounded.
    offsets = counts.withColumn(
        "_offset", F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
    offsets = offsets.select("_pid", "_first", F.coalesce("_offset", F.lit(0)).alias("_offset"))
    return (ranged.join(F.broadcast(offsets), "_pid")
            .withColumn(name, F.col("_offset") + F.col("_mid") - F.col("_first"))
            .drop("_pid", "_mid", "_first", "_offset"))


def file_label(i, width: int = 5, suffix: str = ".mp4"):
    """Zero-padded label of at least ``width`` digits; wider numbers are kept whole."""
    return F.format_string(f"%0{width}d{suffix}", i)

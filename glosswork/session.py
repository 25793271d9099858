"""Session helpers: a tuned SparkSession and the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Intermediate tables written by this process, so that they (and only they)
# can be removed once their results are no longer needed.
_WRITTEN: list[str] = []


def build_session(master: str = "local[*]", app_name: str = "glosswork",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with AQE, UTC time and the UI off.

    Without ``shuffle_partitions``, a local session gets 8 and a cluster keeps its own setting.
    """
    if shuffle_partitions is None and master.startswith("local"):
        shuffle_partitions = 8
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        # A backup line that repeats a key is still one JSON object.
        .config("spark.sql.variant.allowDuplicateKeys", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the cluster.

    The folder comes from ``spark.checkpoint.dir``. Only when the session
    names none and runs in local mode is a fresh folder created under the
    system temporary directory, and recorded in the session so later calls
    agree; on a cluster the setting is required, since a machine-local
    folder is not visible to the other executors.
    """
    conf_dir = spark.conf.get(CHECKPOINT_CONF, None)
    sc = spark.sparkContext
    if conf_dir:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(conf_dir)
        return conf_dir
    existing = sc.getCheckpointDir()
    if existing:
        return existing
    if not sc.master.startswith("local"):
        raise ValueError(f"set {CHECKPOINT_CONF} to a folder shared by the cluster")
    local_dir = tempfile.mkdtemp(prefix="glosswork-ckpt-")
    spark.conf.set(CHECKPOINT_CONF, local_dir)
    sc.setCheckpointDir(local_dir)
    return local_dir


def scratch_path(spark: SparkSession, name: str) -> str:
    """A path for an intermediate table inside the shared checkpoint folder."""
    base = checkpoint_dir(spark)
    return os.path.join(base, name)


def materialize(df, label: str = "table", partition_by: str | None = None):
    """Write ``df`` once as parquet in the shared checkpoint folder and read it back.

    With ``partition_by``, a later filter on that column reads only its own files.

    Used to cut lineage in iterative jobs: the result survives lost
    executors, costs a single pass (a reliable RDD checkpoint would compute
    its input twice) and keeps columnar compression.
    """
    spark = df.sparkSession
    path = scratch_path(spark, f"glosswork-{label}-{uuid.uuid4().hex}")
    df.write.mode("error").parquet(path, partitionBy=partition_by)
    _WRITTEN.append(path)
    return spark.read.parquet(path)


def materialize_counted(df, label: str = "table"):
    """Like :func:`materialize`, and also return the number of rows written.

    The count is observed during the write itself (``DataFrame.observe``),
    so no second job reads the table just to count it.
    """
    from pyspark.sql import Observation
    from pyspark.sql import functions as F

    spark = df.sparkSession
    path = scratch_path(spark, f"glosswork-{label}-{uuid.uuid4().hex}")
    seen = Observation(f"rows-{uuid.uuid4().hex}")
    df.observe(seen, F.count(F.lit(1)).alias("n")).write.mode("error").parquet(path)
    _WRITTEN.append(path)
    return spark.read.parquet(path), int(seen.get["n"])


def drop_intermediate(spark: SparkSession) -> list[str]:
    """Delete the intermediate tables this process wrote; return their paths.

    Call it only after the results built on them have been used: the
    DataFrames returned by the jobs read those tables lazily. Nothing else
    in the checkpoint folder is touched.
    """
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    removed = []
    while _WRITTEN:
        path = _WRITTEN.pop()
        p = hadoop_path(path)
        p.getFileSystem(conf).delete(p, True)
        removed.append(path)
    return removed

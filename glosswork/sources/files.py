"""Readers for the file formats the crawl writes.

The crawl's own outputs are per-category folders of JSON lines (backups)
and JSON arrays (cleaned records). These readers turn them into the same
shapes as the input tables, so the cleaning jobs run on them unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Size of the files that one batch of a stream takes.
BATCH_BYTES = 4 << 30

CLEAN_JSON_SCHEMA = ("href string, text string, type string, video string, categorie string")


def read_backup_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of every backup file under ``path`` as ``sign_records`` rows.

    ``file_name`` is the name of the file holding the line (or, for folders
    written with one sub-folder per file, the ``file`` partition value);
    ``rec_id`` is an ingest id, unique within one read.
    """
    raw = spark.read.text(path).select("*", F.col("_metadata.file_name").alias("_file"))
    name = F.col("file") if "file" in raw.columns else F.col("_file")
    return raw.select(F.monotonically_increasing_id().alias("rec_id"), name.alias("file_name"),
                      F.col("value").alias("line"),
                      F.current_timestamp().cast("timestamp_ntz").alias("written_at"))


def read_clean_json(spark: SparkSession, path: str) -> DataFrame:
    """Cleaned records stored as one JSON array per file (multi-line JSON).

    Fails if a file lacks a key that it should have or holds another one. The
    check reads the values as variants, which tell a null from a missing key.
    """
    files = spark.read.option("multiLine", True)
    want = [f.split()[0] for f in CLEAN_JSON_SCHEMA.split(", ")]
    # Folder names of a partitioned path add columns; they are not keys of the files.
    extra = set(files.json(path).columns) - set(files.schema(CLEAN_JSON_SCHEMA).json(path).columns)
    held = files.schema(", ".join(f"{k} variant" for k in want)).json(path)
    lacking = (held.groupBy(F.col("_metadata.file_path").alias("file"))
               .agg(*[F.count(k).alias(k) for k in want])
               .where(" OR ".join(f"{k} = 0" for k in want)).first())
    if extra or lacking:
        raise ValueError(f"files differ in their keys: {sorted(extra) or lacking}")
    return files.schema(CLEAN_JSON_SCHEMA).json(path).select(*want)


def file_stream(spark: SparkSession, schema: str, source_dir: str, glob: str = "*.parquet",
                files_per_batch: int | None = None) -> DataFrame:
    """A stream of the parquet files in ``source_dir``.

    A batch takes all files that wait, up to ``BATCH_BYTES``, or ``files_per_batch``
    of them. Each batch has a fixed cost, which many small ones would repeat.
    """
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)
    return spark.readStream.schema(schema).option("pathGlobFilter", glob).option(*limit).parquet(source_dir)

"""Stream the per-category backup lines into the clean record table.

Lines arrive as files of ``sign_records`` rows. Each micro-batch is cleaned
with the batch operators; good records and quarantined lines are written to
a folder named by the batch id, overwriting what a replay of that batch
wrote before. Progress lives in the query's checkpoint, so a restarted run
resumes after the last committed batch; a batch replayed after a failure
rewrites the same folder, and rows delivered twice are collapsed by
``rec_id`` when the table is read.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from glosswork.operators import records as R
from glosswork.sources.files import file_stream

RAW_SCHEMA = "rec_id bigint, file_name string, line_no int, line string, written_at timestamp_ntz"


def record_stream(spark: SparkSession, source_dir: str, glob: str = "*.parquet",
                  files_per_batch: int | None = None) -> DataFrame:
    """Backup lines as a stream of the parquet files in ``source_dir``; see :func:`file_stream`."""
    return file_stream(spark, RAW_SCHEMA, source_dir, glob, files_per_batch)


def _write_batch(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = R.parse_lines(batch).persist()
        (parsed.where("reason is null").select(*R.CLEAN_COLUMNS)
         .write.mode("overwrite").parquet(os.path.join(out_dir, "records", f"batch={batch_id}")))
        (parsed.where("reason is not null").select("rec_id", "file_name", "line", "reason")
         .write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine", f"batch={batch_id}")))
        parsed.unpersist()
    return write


def run_record_ingest(spark: SparkSession, source_dir: str, out_dir: str, glob: str = "*.parquet",
                      files_per_batch: int | None = None, once: bool = True):
    """Start (or resume) the ingest of ``source_dir`` into ``out_dir``.

    The checkpoint is ``out_dir/_checkpoint``. With ``once`` the query
    processes everything available and stops; otherwise it keeps running.
    """
    writer = (record_stream(spark, source_dir, glob, files_per_batch).writeStream
              .foreachBatch(_write_batch(out_dir))
              .option("checkpointLocation", os.path.join(out_dir, "_checkpoint")))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    """The clean record table written by the stream, one row per ``rec_id``."""
    schema = ("rec_id bigint, categorie string, href string, text string, "
              "grammar_categorie string, video string, batch bigint")
    return (spark.read.schema(schema).parquet(os.path.join(out_dir, "records"))
            .drop("batch").dropDuplicates(["rec_id"]))

"""Fetch media files with a caller's service and store a copy for each entry of a manifest.

Contents never pass through a shuffle. Each URL is fetched by one task into a file
named by the URL's digest; entries are then dealt by path and copy from there, so a
URL that many entries share is copied by many tasks. Files get their name only when
they are complete. A task that is run again finds them and requests nothing twice.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glosswork.operators.graph import stored_table
from glosswork.session import materialize

FETCHED_SCHEMA = "video string, n_bytes long, sha256 string"
CHUNK = 8 << 20


def _is_file(files: fs.FileSystem, path: str) -> bool:
    return files.get_file_info(path).type == fs.FileType.File


def _store(files: fs.FileSystem, path: str, parts: Iterator[bytes]) -> None:
    """Write a file under another name in its folder, and name it once it is whole."""
    files.create_dir(path.rpartition("/")[0])
    part = f"{path}.{uuid.uuid4().hex}.part"
    with files.open_output_stream(part) as out:
        for data in parts:
            out.write(data)
    files.move(part, path)


def _read(files: fs.FileSystem, path: str) -> Iterator[bytes]:
    with files.open_input_stream(path) as source:
        while data := source.read(CHUNK):
            yield data


def _original(root: str, url: str) -> str:
    return f"{root}/originals/{hashlib.sha256(url.encode()).hexdigest()}"


def fetch_urls(urls: DataFrame, fetch: Callable[[str], bytes], out_dir: str) -> DataFrame:
    """Fetch each ``video`` URL; size and SHA-256 of its file, null where the service failed."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = fs.FileSystem.from_uri(out_dir)
        for batch in batches:
            for url in batch["video"]:
                path, digest, size = _original(root, url), hashlib.sha256(), 0
                if not _is_file(files, path):
                    try:
                        content = fetch(url)
                    except Exception:  # whatever the service raises concerns this URL alone
                        yield pd.DataFrame({"video": [url], "n_bytes": [None], "sha256": [None]})
                        continue
                    _store(files, path, iter([content]))
                for data in _read(files, path):
                    digest.update(data)
                    size += len(data)
                yield pd.DataFrame({"video": [url], "n_bytes": [size], "sha256": [digest.hexdigest()]})

    return urls.select("video").mapInPandas(run, FETCHED_SCHEMA)


def copy_entries(entries: DataFrame, out_dir: str) -> DataFrame:
    """Copy the file of each entry's ``video`` to its ``path`` below ``out_dir``, unless it is there."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = fs.FileSystem.from_uri(out_dir)
        for batch in batches:
            for path, url in zip(batch["path"], batch["video"]):
                if not _is_file(files, f"{root}/{path}"):
                    _store(files, f"{root}/{path}", _read(files, _original(root, url)))
            yield batch

    return entries.mapInPandas(run, entries.schema)


def download_entries(entries: DataFrame, fetch: Callable[[str], bytes], out_dir: str) -> DataFrame:
    """Store the media of every entry (``path``, ``video``) and return the entries with their outcome.

    Adds ``status`` (``stored`` or ``failed``), ``n_bytes`` and ``sha256``. ``out_dir``, an
    absolute path or URI that all executors reach, serves one manifest, to which entries
    may be added: a path keeps its URL, and the job fails if it has another one than in an
    earlier run. URLs stored by an earlier run are not requested again; failed ones are.
    """
    spark = entries.sparkSession
    outcomes = f"{out_dir}/outcomes"
    earlier = stored_table(spark, outcomes, "path string, video string, " + FETCHED_SCHEMA.partition(", ")[2])
    moved = earlier.join(entries.select("path", F.col("video").alias("_now")), "path").where("video <> _now").first()
    if moved:
        raise ValueError(f"{moved.path} held {moved.video} before; use a folder of its own for each manifest")
    known = earlier.select("video", "n_bytes", "sha256").distinct()
    urls = entries.select("video").where("video IS NOT NULL").distinct()
    fetched = materialize(fetch_urls(urls.join(known, "video", "left_anti"), fetch, out_dir), "fetched")
    found = entries.join(known.unionByName(fetched), "video", "left").select(*entries.columns, "n_bytes", "sha256")
    stored = found.where("sha256 IS NOT NULL").repartition("path")
    done = materialize(copy_entries(stored, out_dir), "copied")
    (done.join(earlier, "path", "left_anti").select("path", "video", "n_bytes", "sha256")
     .write.mode("append").parquet(outcomes))
    return (done.withColumn("status", F.lit("stored"))
            .unionByName(materialize(found.where("sha256 IS NULL"), "failed").withColumn("status", F.lit("failed"))))

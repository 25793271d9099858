"""File sinks of the jobs: CSV with header, JSON lines, plain text listings.

Spark's CSV writer trims blanks around values by default; glosses such as
``"¿Qué hay? "`` must keep them, so both trimming options are switched off
and quotes are escaped by doubling, as other CSV readers expect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str, header_names: dict[str, str] | None = None,
              single_file: bool = False, mode: str = "overwrite") -> None:
    """Write ``df`` as CSV with a header; ``header_names`` renames columns.

    ``single_file`` coalesces to one output file, only for outputs known to
    be small (a dictionary or a count table).
    """
    out = df
    for old, new in (header_names or {}).items():
        out = out.withColumnRenamed(old, new)
    if single_file:
        out = out.coalesce(1)
    out.write.mode(mode).options(**CSV_OPTIONS).csv(path)


def read_csv(spark, path: str, schema: str) -> DataFrame:
    """Read back a CSV written by :func:`write_csv` (quoted values may span lines)."""
    return spark.read.options(**CSV_OPTIONS).option("multiLine", "true").schema(schema).csv(path)


def spread_by(df: DataFrame, column: str) -> DataFrame:
    """Range-partition by ``column``, then by a hash of the whole row.

    Rows of one value stay together in sorted ranges, but a value holding a
    large share of all rows is split over several tasks instead of one.
    """
    return df.repartitionByRange(column, F.xxhash64(*df.columns))


def write_json_by(df: DataFrame, path: str, column: str, mode: str = "overwrite") -> None:
    """JSON lines grouped into one folder per value of ``column``."""
    spread_by(df, column).write.mode(mode).partitionBy(column).json(path)


def write_lines(df: DataFrame, column: str, path: str, mode: str = "overwrite") -> None:
    """One value per line, as text files."""
    df.select(F.col(column).cast("string")).write.mode(mode).text(path)

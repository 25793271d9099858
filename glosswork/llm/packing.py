"""Pack documents into training sequences of fixed length.

Best fit, longest first: each document goes to the sequence that it fills
best. No sequence holds two documents of one source, nor two of one group of
duplicates. Open sequences are kept in order of the room left, with a bitmap of
their sources and one of their duplicate groups. The search starts at the
document's length and goes on to the next larger room until both bitmaps allow
the document.

Documents are dealt at random into shards, and each shard is packed on its own.
A shard has as many documents at any size of the corpus.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left, insort
from collections import Counter
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glosswork.llm.minhash import grouped
from glosswork.llm.mixing import n_words
from glosswork.llm.tokens import WORD

CAPACITY = 2048
SHARD_ROWS = 4096

PLACED = "doc_id long, row_key long, part int, start long, size long, shard int, bin int, place long"


def best_fit(sizes: list[int], sources: list, groups: list, capacity: int) -> list[int]:
    """The bin of each document; sizes are from 0 to ``capacity``.

    Documents that share a source or a group never share a bin; a source or
    group that is None conflicts with nothing. Ties go to the document and the
    bin that come first.
    """
    source_bit = {s: 1 << i for i, s in enumerate(dict.fromkeys(s for s in sources if s is not None))}
    # A group with one document can't conflict and needs no bit.
    common = [g for g, n in Counter(g for g in groups if g is not None).items() if n > 1]
    group_bit = {g: 1 << i for i, g in enumerate(common)}
    open_bins: list[tuple[int, int]] = []
    in_sources: list[int] = []
    in_groups: list[int] = []
    placed = [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        size, source, group = sizes[i], source_bit.get(sources[i], 0), group_bit.get(groups[i], 0)
        for at in range(bisect_left(open_bins, (size, -1)), len(open_bins)):
            room, b = open_bins[at]
            if not (in_sources[b] & source or in_groups[b] & group):
                del open_bins[at]
                break
        else:
            room, b = capacity, len(in_sources)
            in_sources.append(0)
            in_groups.append(0)
        in_sources[b] |= source
        in_groups[b] |= group
        if room > size:
            insort(open_bins, (room - size, b))
        placed[i] = b
    return placed


def pack_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
                   capacity: int = CAPACITY, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Assign every word of every document to a sequence of at most ``capacity`` words.

    Returns a row per placed part: ``doc_id``, ``row_key`` (a hash of id and
    text), ``part``, ``start`` (its first word in the document), ``size`` in
    words, ``shard`` and ``bin``, which name the sequence, and ``place`` (its first
    word in the sequence). A document longer than a sequence fills whole ones,
    and its rest is packed like a short document.

    Texts with most of their wording in common are one group of duplicates, also
    over other texts between them. Null sources conflict with nothing. A null or empty text has
    size 0 and is placed too. Repeated rows are placed apart. Columns other
    than those named are not looked at.
    """
    rows = grouped(docs.select(F.col(key).cast("long").alias("doc_id"), F.xxhash64(key, text).alias("row_key"),
                               F.col(source).cast("string").alias("source"), n_words(text).alias("words"),
                               F.col(text).alias("text")))
    shards = math.ceil((docs.count() + 1) / shard_rows)
    # Copies under other ids have other keys, so a large group of copies spreads over all shards.
    dealt = rows.withColumn("shard", F.pmod(F.xxhash64(F.lit("shard"), "row_key"), F.lit(shards)).cast("int"))

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by([("row_key", "ascending"), ("doc_id", "ascending")])
        words = table.column("words").to_pylist()
        rest = [n % capacity if n else 0 for n in words]
        packed = [i for i, n in enumerate(words) if n == 0 or rest[i]]
        sources, groups = table.column("source").to_pylist(), table.column("group").to_pylist()
        bins = best_fit([rest[i] for i in packed], [sources[i] for i in packed], [groups[i] for i in packed], capacity)
        out = [(i, words[i] // capacity, words[i] - rest[i], rest[i], b) for i, b in zip(packed, bins)]
        used = max(bins, default=-1) + 1
        for i, n in enumerate(words):
            for part in range(n // capacity):
                out.append((i, part, part * capacity, capacity, used))
                used += 1
        filled: Counter[int] = Counter()
        place = []
        for _, _, _, size, b in out:
            place.append(filled[b])
            filled[b] += size
        row, part, start, size, bin_ = zip(*out)
        return pa.table({"doc_id": table.column("doc_id").take(pa.array(row)), "row_key": table.column("row_key").take(pa.array(row)),
                         "part": pa.array(part, pa.int32()), "start": pa.array(start, pa.int64()), "size": pa.array(size, pa.int64()),
                         "shard": table.column("shard").take(pa.array(row)), "bin": pa.array(bin_, pa.int32()),
                         "place": pa.array(place, pa.int64())})

    return dealt.groupBy("shard").applyInArrow(pack, PLACED)


def cut_text(text: str, capacity: int) -> list[str]:
    """A text in parts of ``capacity`` words, the last one shorter; together they are the text."""
    starts = [m.start() for m in islice(re.finditer(WORD, text), capacity, None, capacity)]
    return [text[a:b] for a, b in zip([0, *starts], [*starts, len(text)])]


def with_texts(placed: DataFrame, docs: DataFrame, key: str = "doc_id", text: str = "text", capacity: int = CAPACITY) -> DataFrame:
    """Add the column ``text`` to the parts that :func:`pack_documents` placed: the part's own text.

    In order of ``place``, the texts of one ``shard`` and ``bin`` are a training
    sequence. A null text gives an empty one. Repeated rows get their text each.
    """
    def cut(batches):
        for b in batches:
            found = [cut_text(t or "", capacity) for t in b.column("text").to_pylist()]
            row = pa.array([i for i, parts in enumerate(found) for _ in parts], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [b.column("_id").take(row), b.column("_row").take(row), pa.array([k for parts in found for k in range(len(parts))], pa.int32()),
                 pa.array([t for parts in found for t in parts], pa.string())], ["_id", "_row", "_part", "text"])

    rows = docs.select(F.col(key).cast("long").alias("_id"), F.xxhash64(key, text).alias("_row"), F.col(text).alias("text"))
    parts = rows.mapInArrow(cut, "_id long, _row long, _part int, text string").dropDuplicates(["_row", "_part", "_id"])
    same = (F.col("row_key") == F.col("_row")) & (F.col("part") == F.col("_part")) & F.col("doc_id").eqNullSafe(F.col("_id"))
    return placed.join(parts, same).select(*placed.columns, "text")

"""Find and remove passages that already occur earlier in the corpus.

The documents, in order of id, are cut into reference blocks. Each block's
index is the sorted set of hashes of its word windows. Every document is then
parsed, relative to its own block so far and to every earlier block's index,
into words of its own and factors copied from earlier text. A factor is a run
of windows that all occur earlier; a window that straddles two factors is
looked up like any other, so nothing is missed at factor borders.

Instead of comparing blocks with each other, the indexes are merged: each is
split by hash range, and one task per range finds, for each hash, the first
block that has it. What comes back to a block is one bit for each of its
different windows. A passage repeated any number of times is one entry in each
block's index.

Windows count as equal if 96 bits of two independent hashes agree. Among the 10^13
windows of a corpus of 100 TB, two different ones do so with a chance below 1 in 1,000.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glosswork.llm.ordered import BLOCK_BYTES, block_borders, block_of
from glosswork.llm.tokens import Runs, in_slices, utf8

WINDOW = 20

RESULT = "doc_id long, n_words long, n_removed long, factors array<struct<start: long, words: long>>, kept string"


def _hash_ranges(hashes: np.ndarray, ranges: int) -> np.ndarray:
    """Where each of ``ranges`` equal ranges of 64-bit hashes begins in a sorted array."""
    edges = [(i << 64) // ranges for i in range(1, ranges)]
    return np.concatenate([[0], np.searchsorted(hashes, np.array(edges, np.uint64)), [len(hashes)]])


def pack(hashes: np.ndarray) -> bytes:
    """Sorted hashes as differences, byte by byte, which compresses well when shuffled."""
    return np.diff(hashes, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(data: bytes) -> np.ndarray:
    return np.cumsum(np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.uint64).ravel())


def _windows(texts: list[bytes | None], window: int):
    """Slices of the texts: their words, and each window's first word, hash and check bits."""
    for lo, hi in in_slices(texts):
        runs = Runs(texts[lo:hi])
        first, hashes = runs.windows(window)
        yield lo, runs, first, hashes, runs.checks(first, window)


def _joined(slices: list) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and check bits of all windows of the slices."""
    return (np.concatenate([h for *_, h, _ in slices] or [np.zeros(0, np.uint64)]),
            np.concatenate([c for *_, c in slices] or [np.zeros(0, np.uint32)]))


def in_order(hashes: np.ndarray, checks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order that brings equal windows together, earliest first, and whether each is the first of its kind."""
    order = np.argsort(hashes, kind="stable")
    same, agree = (x[order][1:] == x[order][:-1] for x in (hashes, checks))
    if (same & ~agree).any():  # different windows share a hash
        order = np.lexsort((checks, hashes))
        same, agree = (x[order][1:] == x[order][:-1] for x in (hashes, checks))
    new = np.ones(len(hashes), bool)
    new[1:] = ~(same & agree)
    return order, new


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW,
                   digest: bool = False, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Remove each word covered by a window of ``window`` words that also starts earlier.

    Earlier means in a document with a smaller id, or before it in the same
    document. Windows are judged on the input texts. Returns one row per
    document: ``doc_id``, ``n_words``, ``n_removed``, ``factors`` (first word
    and length of each removed run) and ``kept``, the remaining words joined by
    one space, or its SHA-256 if ``digest`` is set.

    A null text has no words. Texts shorter than a window stay whole. Rows with
    equal ids count in order of their text, and null ids come first. Columns
    other than key and text are not looked at.
    """
    rows = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    borders = block_borders(rows, "doc_id", "text", block_bytes)
    ranges = max(1, len(borders))
    dealt = rows.select("doc_id", "text", block_of(F.col("doc_id"), borders).alias("block"))
    order = [("doc_id", "ascending"), ("text", "ascending")]

    def index(table: pa.Table) -> pa.Table:
        texts = utf8(table.column("text"))
        hashes, checks = _joined([(h, c) for *_, h, c in _windows(texts, window)])
        order, new = in_order(hashes, checks)
        hashes, checks = hashes[order[new]], checks[order[new]]
        at = _hash_ranges(hashes, ranges)
        return pa.table({"part": pa.array(range(ranges), pa.int32()),
                         "block": pa.array([table.column("block")[0].as_py()] * ranges, pa.int32()),
                         "hashes": pa.array([pack(hashes[a:b]) for a, b in zip(at, at[1:])], pa.binary()),
                         "checks": pa.array([checks[a:b].tobytes() for a, b in zip(at, at[1:])], pa.binary())})

    def merge(table: pa.Table) -> pa.Table:
        table = table.sort_by("block")
        lists = [unpack(x) for x in table.column("hashes").to_pylist()]
        checks = np.frombuffer(b"".join(table.column("checks").to_pylist()), np.uint32)
        # Blocks follow each other, so the earliest one comes first among equal windows.
        order, new = in_order(np.concatenate(lists), checks)
        again = np.empty(len(order), bool)
        again[order] = ~new
        ends = np.cumsum([len(x) for x in lists])
        return pa.table({"part": table.column("part"), "block": table.column("block"),
                         "seen": pa.array([np.packbits(x).tobytes() for x in np.split(again, ends[:-1])], pa.binary())})

    def parse(table: pa.Table, found: pa.Table) -> pa.Table:
        # Blocks without a document have no row to parse.
        null_first = table.append_column("known", pa.array([x is not None for x in table.column("doc_id").to_pylist()]))
        table = null_first.sort_by([("known", "ascending"), *order])
        texts = utf8(table.column("text"))
        slices = list(_windows(texts, window))
        every, checks = _joined(slices)
        by_hash, new = in_order(every, checks)
        at = _hash_ranges(every[by_hash[new]], ranges)
        seen = [np.unpackbits(np.frombuffer(x, np.uint8), count=b - a)
                for x, a, b in zip(found.sort_by("part").column("seen").to_pylist(), at, at[1:])]
        in_earlier_block = np.concatenate(seen).astype(bool)
        copied = np.empty(len(every), bool)
        copied[by_hash] = ~new | in_earlier_block[np.cumsum(new) - 1]
        out, done = [], 0
        for lo, runs, first, hashes, _ in slices:
            starts = first[copied[done:done + len(hashes)]]
            done += len(hashes)
            depth = np.zeros(runs.first[-1] + 1, np.int64)
            np.add.at(depth, starts, 1)
            np.add.at(depth, starts + window, -1)
            covered = np.cumsum(depth[:-1]) > 0
            for i, (a, b) in enumerate(zip(runs.first, runs.first[1:])):
                gone = covered[a:b]
                words = texts[lo + i].split() if texts[lo + i] else []
                turns = np.flatnonzero(np.diff(gone, prepend=False, append=False))
                kept = b" ".join(words if not len(turns) else [w for w, g in zip(words, gone.tolist()) if not g])
                out.append((table.column("doc_id")[lo + i].as_py(), len(words), int(gone.sum()),
                            [{"start": int(s), "words": int(e - s)} for s, e in turns.reshape(-1, 2)],
                            sha256(kept).hexdigest() if digest else kept.decode()))
        factor = pa.list_(pa.struct([("start", pa.int64()), ("words", pa.int64())]))
        names, kinds = ("doc_id", "n_words", "n_removed", "factors", "kept"), (*[pa.int64()] * 3, factor, pa.string())
        return pa.table({c: pa.array(v, k) for c, v, k in zip(names, zip(*out) if out else [()] * 5, kinds)})

    indexes = dealt.groupBy("block").applyInArrow(index, "part int, block int, hashes binary, checks binary")
    seen = indexes.groupBy("part").applyInArrow(merge, "part int, block int, seen binary")
    return dealt.groupBy("block").cogroup(seen.groupBy("block")).applyInArrow(parse, RESULT)

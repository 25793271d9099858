"""Near-duplicate groups by SimHash.

Each text gets a 64-bit fingerprint: the majority, bit by bit, of the XXH64
hashes of its word shingles. Texts whose fingerprints differ in few bits are
linked, and documents reachable over links form one group.

Only different fingerprints are compared, so exact copies cost nothing
extra. Two fingerprints within ``radius`` bits agree on all but ``radius`` of
``radius + 4`` bit ranges, so each is filed under every choice of four
ranges and compared only inside its files. There, bit planes are stored
vertically: one machine word holds the same bit of 64 fingerprints, and
carry-save counters add up 64 distances at once.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glosswork.llm.components import connected_components
from glosswork.llm.tokens import utf8, whole_groups
from glosswork.session import materialize

SHINGLE = 3
RADIUS = 2
SEED = 42

_ONE = np.uint64(1)
_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)
_QUERIES = 4096


def fingerprint(text: bytes | None, shingle: int = SHINGLE) -> int:
    """SimHash of a text; 0 if it has no word.

    ASCII capitals count as small letters. A text with fewer words than a
    shingle is one shingle. A bit is set if it is set in over half the hashes.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    n = min(shingle, len(words))
    starts = [0, *(ends[:len(words) - n] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[s:e], SEED) for s, e in zip(starts, ends[n - 1:].tolist())], ">u8")
    set_bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_bits > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """One row per document: ``doc_id``, ``row_key`` (a hash of id and text), ``fingerprint``."""
    def scan(batches):
        for b in batches:
            prints = np.array([fingerprint(t, shingle) for t in utf8(b.column("text"))], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id"), b.column("row_key"), pa.array(prints.view(np.int64))],
                ["doc_id", "row_key", "fingerprint"])

    rows = docs.select(F.col(key).cast("long").alias("doc_id"), F.xxhash64(key, text).alias("row_key"),
                       F.col(text).alias("text"))
    return rows.mapInArrow(scan, "doc_id long, row_key long, fingerprint long")


def _beyond(counters: list[np.ndarray], over: np.ndarray, radius: int) -> np.ndarray:
    """Lanes whose count exceeds ``radius``; ``counters`` hold the counts' bits, lowest first."""
    more, same = over.copy(), ~over
    for k in reversed(range(len(counters))):
        if radius >> k & 1:
            same &= counters[k]
        else:
            more |= same & counters[k]
            same &= ~counters[k]
    return more


def near(queries: np.ndarray, planes: np.ndarray, wanted: np.ndarray, radius: int) -> np.ndarray:
    """Lanes of ``wanted`` within ``radius`` bits of each query.

    ``planes[b, i]`` holds bit ``b`` of the 64 fingerprints that query ``i``
    is compared with. Queries drop out once all their lanes are too far.
    """
    found = np.zeros(len(queries), np.uint64)
    at = np.flatnonzero(wanted)
    over = np.zeros(len(at), np.uint64)
    counters = [over.copy() for _ in range((radius + 1).bit_length())]
    for bit in range(64):
        carry = planes[bit, at] ^ (np.uint64(0) - (queries[at] >> np.uint64(bit) & _ONE))
        for c in counters:
            c ^= carry
            carry &= ~c
        over |= carry
        if bit % 8 == 7:
            alive = wanted[at] & ~_beyond(counters, over, radius)
            keep = alive != 0
            if bit == 63:
                found[at] = alive
            elif not keep.all():
                at, over, counters = at[keep], over[keep], [c[keep] for c in counters]
            if not len(at):
                break
    return found


def _planes(prints: np.ndarray) -> np.ndarray:
    """Bit planes of blocks of 64 fingerprints: a row for each bit, a word for each block."""
    padded = np.zeros(-(-len(prints) // 64) * 64, np.uint64)
    padded[:len(prints)] = prints
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 64, 8), axis=2, bitorder="little")
    return np.ascontiguousarray(np.packbits(bits.transpose(2, 0, 1), axis=2, bitorder="little")).view(np.uint64)[:, :, 0]


def _join(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the groups of ``a[i]`` and ``b[i]``; ``root`` maps each item to its group's smallest."""
    while len(a):
        ra, rb = root[a], root[b]
        apart = ra != rb
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
        while (root != (up := root[root])).any():
            root[:] = up


def group_links(files: np.ndarray, prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all fingerprints within ``radius`` bits inside each file.

    ``files`` is sorted. Returns one link for each fingerprint that is not the
    first of its group, never all pairs.
    """
    ends = np.searchsorted(files, files, side="right")
    root = np.arange(len(prints))
    planes = _planes(prints)
    last_block = (ends - 1) >> 6
    for lo in range(0, len(prints), _QUERIES):
        i = np.arange(lo, min(lo + _QUERIES, len(prints)))
        block = (i + 1) >> 6
        while len(i := i[(open_ := (block <= last_block[i]) & (i + 1 < ends[i]))]):
            block = block[open_]
            # Lanes after the query and inside its file.
            low = np.maximum(i + 1 - (block << 6), 0).astype(np.uint64)
            high = np.minimum(ends[i] - (block << 6), 64).astype(np.uint64)
            wanted = (_ALL << low) & (_ALL >> (np.uint64(64) - high))
            lanes = near(prints[i], planes[:, block], wanted, radius)
            hit = np.flatnonzero(lanes)
            bits = np.unpackbits(lanes[hit].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            q, lane = np.nonzero(bits)
            _join(root, i[hit[q]], (block[hit[q]] << 6) + lane)
            block = block + 1
    linked = np.flatnonzero(root != np.arange(len(root)))
    return prints[linked], prints[root[linked]]


def links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (``a``, ``b``) between different fingerprints within ``radius`` bits.

    ``prints`` has distinct values in ``fingerprint``. The links connect what
    lies within the radius, directly or over other fingerprints.
    """
    edges = [round(i * 64 / (radius + 4)) for i in range(radius + 5)]
    ranges = [((1 << hi) - (1 << lo)) for lo, hi in zip(edges, edges[1:])]
    masks = [sum(kept) for kept in combinations(ranges, 4)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    filed = prints.select("fingerprint", F.explode(F.array(
        *(F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m))) for i, m in enumerate(signed)))).alias("file"))

    def compare(batches):
        for t in whole_groups(batches, "file"):
            files = t.column("file").to_numpy()
            prints = t.column("fingerprint").to_numpy().view(np.uint64)
            edge = np.concatenate([[True], files[1:] != files[:-1], [True]])
            shared = ~(edge[1:] & edge[:-1])
            a, b = group_links(files[shared], prints[shared], radius)
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    return (filed.repartition("file").sortWithinPartitions("file", "fingerprint")
            .mapInArrow(compare, "a long, b long").distinct())


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or over others.

    Returns one row per input row: ``doc_id``, ``row_key`` (a hash of id and
    text), ``fingerprint``, ``root`` (one fingerprint of the group, which names
    it) and ``component_id``, the smallest id of the group.

    A null text counts as empty; texts without a word share fingerprint 0 and
    so form one group. Repeated rows stay repeated. Null ids are ignored when
    the smallest id is chosen, and a group of null ids alone has none. Columns
    of ``docs`` other than key and text are not looked at, whatever their names.
    """
    rows = materialize(fingerprints(docs, key, text, shingle), "fingerprints")
    prints = materialize(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "distinct-fingerprints")
    roots = connected_components(links(prints, radius))
    rooted = prints.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    rooted = rooted.withColumn("root", F.coalesce("root", "fingerprint"))
    least = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = rooted.join(least, "root").select("fingerprint", "root", "component_id")
    return rows.join(named, "fingerprint").select("doc_id", "row_key", "fingerprint", "root", "component_id")


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                         shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """Keep one document of each near-duplicate group, with all its columns.

    The one with the smallest id stays; of rows with the same id the choice
    is by text, and of fully equal rows one stays.
    """
    found = near_duplicates(docs, key, text, shingle, radius)
    first = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
    # The id beside the hash keeps different documents apart even if their hashes are equal.
    kept = (found.groupBy("root").agg(F.min_by(F.struct("doc_id", "row_key"), first).alias("_kept"))
            .select(F.col("_kept.doc_id").alias("_id"), F.col("_kept.row_key").alias("_row")))
    keyed = docs.withColumn("_kept_id", F.col(key).cast("long")).withColumn("_kept_row", F.xxhash64(key, text))
    same = (F.col("_kept_row") == F.col("_row")) & F.col("_kept_id").eqNullSafe(F.col("_id"))
    return keyed.join(kept, same, "left_semi").dropDuplicates(["_kept_id", "_kept_row"]).drop("_kept_id", "_kept_row")

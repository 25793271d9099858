"""Pack tokenized documents into windows of fixed length, online, by sums of squares.

A level array counts the partly filled windows at each fill level. Each
document goes where the sum of the squared counts becomes smallest, be it into
an open window or a new one. That keeps all levels thinly populated, so almost
any length finds a window it fills to the end, without looking ahead.

Every task packs the rows of its own partition as they come, so no text is
shuffled. Windows still open at the end are joined and cut again at full
length. What then remains is cut at powers of two, which need no padding.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glosswork.llm.token_ids import TokenIds, read_tokenizer
from glosswork.llm.tokens import in_slices, utf8

CAPACITY = 4096
END_ID = 2
#: Tokens that open windows may hold before they are closed early, which bounds a task's memory.
OPEN_TOKENS = 16 << 20

PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, tokens binary"

#: A piece of a document: (document's id, start, the document's tokens, the piece's ids).
Piece = tuple[int | None, int, int, np.ndarray]


class Packer:
    """Open windows by fill level; ``add`` and ``close`` yield finished windows as lists of pieces."""

    def __init__(self, capacity: int = CAPACITY, open_tokens: int = OPEN_TOKENS):
        self.capacity, self.open_tokens = capacity, open_tokens
        # New and full windows are not counted: both ends stay 0.
        self.counts = np.zeros(capacity + 1, np.int64)
        self.windows: dict[int, list[list[Piece]]] = defaultdict(list)
        self.held = 0

    def level_for(self, size: int) -> int:
        """The fill level whose window is to take ``size`` more tokens; 0 is a new window.

        Moving a window from level a to b changes the sum of squares by
        2 (count of b - count of a + 1); a full window leaves the array. Of equal
        choices the fullest window is taken.
        """
        n, top = self.counts, self.capacity - size
        levels = np.flatnonzero(n[:top + 1])
        if not len(levels):
            return 0
        change = 2 * (n[levels + size] - n[levels]) + np.where(levels == top, 1, 2)
        best = len(levels) - 1 - int(np.argmin(change[::-1]))
        return int(levels[best]) if change[best] <= 2 * n[size] + 1 else 0

    def add(self, doc: int | None, ids: np.ndarray) -> Iterator[list[Piece]]:
        """Place a document; what fills whole windows gets its own."""
        full = len(ids) // self.capacity * self.capacity
        for at in range(0, full, self.capacity):
            yield [(doc, at, len(ids), ids[at:at + self.capacity])]
        size = len(ids) - full
        if not size:
            return
        level = self.level_for(size)
        window = self.windows[level].pop() if level else []
        # A copy, since a slice would keep the whole batch's ids in memory.
        window.append((doc, full, len(ids), ids[full:].copy()))
        self.counts[level] -= level > 0
        self.held += size
        if level + size == self.capacity:
            self.held -= self.capacity
            yield window
        else:
            self.windows[level + size].append(window)
            self.counts[level + size] += 1
        if self.held > self.open_tokens:
            yield from self.close()

    def close(self) -> Iterator[list[Piece]]:
        """Finish all open windows so that none needs padding."""
        rest: list[Piece] = []
        for level in sorted(self.windows, reverse=True):
            for window in self.windows[level]:
                if level & (level - 1):
                    rest += window
                else:
                    yield window
        self.windows.clear()
        self.counts[:] = 0
        self.held = 0
        left = sum(len(ids) for *_, ids in rest)
        window, room = [], self._next_length(left)
        for doc, start, total, ids in rest:
            while len(ids):
                part, ids = ids[:room], ids[room:]
                window.append((doc, start, total, part))
                start, room, left = start + len(part), room - len(part), left - len(part)
                if not room:
                    yield window
                    window, room = [], self._next_length(left)

    def _next_length(self, left: int) -> int:
        """Length of the next window if ``left`` tokens remain: full, else the largest power of two."""
        return self.capacity if left >= self.capacity else 1 << max(left, 1).bit_length() - 1


def pack_windows(docs: DataFrame, key: str = "doc_id", text: str = "text", tokenizer: str | None = None,
                 capacity: int = CAPACITY, end_id: int = END_ID, open_tokens: int = OPEN_TOKENS) -> DataFrame:
    """Cut documents into pieces and place each in a sequence of at most ``capacity`` tokens.

    A document is its text's token ids and ``end_id``. Returns a row per piece:
    ``doc_id``, ``start`` (tokens of its document before it), ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` (its place in the sequence) and
    ``tokens``, its ids as little-endian unsigned 32-bit numbers. A sequence's
    length is ``capacity`` or a power of two.

    ``tokenizer`` is the path of a tokenizer file that the calling process can
    read; see :func:`read_tokenizer` for the default. Null and empty texts are
    documents of one token. Repeated rows and null ids are packed like any
    others; other columns are not looked at; an empty table gives no rows.

    Sequences are numbered within partitions. A retried task gives the same
    sequences if it reads its rows in the same order, as it does from a stored table.
    """
    contents = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(contents)
        packer = Packer(capacity, open_tokens)
        number = TaskContext.get().partitionId() << 33
        end = np.array([end_id], np.uint32)
        for batch in batches:
            ids, texts = batch.column("doc_id").to_pylist(), utf8(batch.column("text"))
            for lo, hi in in_slices(texts):
                encoded = encoder.encode(texts[lo:hi])
                done = [w for i, e in zip(ids[lo:hi], encoded) for w in packer.add(i, np.append(e, end))]
                yield as_rows(done, number)
                number += len(done)
        yield as_rows(list(packer.close()), number)

    rows = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(pack, PIECES)


_ENCODERS: dict[int, TokenIds] = {}


def shared_encoder(contents) -> TokenIds:
    """This process's encoder for a broadcast tokenizer, with the words that earlier tasks met."""
    known = hash(contents.value)
    if known not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[known] = TokenIds(contents.value)
    return _ENCODERS[known]


def as_rows(windows: list[list[Piece]], number: int) -> pa.RecordBatch:
    """Finished windows as rows, numbered from ``number``."""
    pieces = [p for w in windows for p in w]
    lengths = [len(ids) for *_, ids in pieces]
    sizes = [len(w) for w in windows]
    ends = np.cumsum(lengths, dtype=np.int64)
    starts = ends - lengths
    first = np.cumsum([0, *sizes[:-1]]) if windows else []
    columns = {"doc_id": [p[0] for p in pieces], "start": [p[1] for p in pieces], "length": lengths,
               "doc_tokens": [p[2] for p in pieces], "sequence_id": np.repeat(np.arange(len(windows)) + number, sizes),
               "offset": starts - np.repeat(starts[first], sizes) if windows else []}
    return pa.RecordBatch.from_pydict({k: pa.array(v, pa.int64()) for k, v in columns.items()}
                                      | {"tokens": pa.array([p[3].astype("<u4").tobytes() for p in pieces], pa.binary())})
